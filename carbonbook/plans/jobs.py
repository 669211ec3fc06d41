"""Report jobs: each reads the star tables under a folder and returns one report as a DataFrame.

These are the entry points a scheduler calls: ``job(spark, star_path)``. Each validates the
default catalog, discovers the classifiers from the classifier-set table and composes the report
plan; nothing runs until the caller writes or collects the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.operators import analysis as an
from carbonbook.operators import catalog as cat
from carbonbook.operators import flat as fl
from carbonbook.operators import quarantine as qu
from carbonbook.operators import star as st
from carbonbook.plans import stored_runs
from carbonbook.plans.exports import export_flat, export_reports
from carbonbook.plans.flat import compile_flat, flat_report_plan, flat_reports
from carbonbook.plans.star import compile_star, compile_star_reports as compile_star_reports_to
from carbonbook.session import run_folder
from carbonbook.sources.catalog import Catalog, default_catalog, read_catalog
from carbonbook.sources.flat import flat_from_tables, star_to_flat
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import StarTables, merge_runs, read_star


def load(spark: SparkSession, star_path: str, catalog: Catalog | None = None) -> tuple[StarTables, Catalog]:
    """Open the star tables and the (validated) catalog."""
    catalog = catalog or default_catalog()
    cat.validate_catalog(catalog)
    return read_star(spark, star_path), catalog


# Catalog lookups -------------------------------------------------------------------------------

def discover_classifiers(spark: SparkSession, star_path: str) -> DataFrame:
    """The classifier columns of the classifier-set table: (position, classifier).

    They come from the table's schema, so no data is read.
    """
    star, _ = load(spark, star_path)
    rows = [(i + 1, c) for i, c in enumerate(star.classifiers)]
    return spark.createDataFrame(rows, "position int, classifier string")


def catalog_validation(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return cat.catalog_problems(spark, catalog, star.pooldimension)


def pool_membership(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return cat.pool_membership(spark, catalog, star.pooldimension)


def flux_routes(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return cat.flux_routes(spark, catalog, cat.pool_membership(spark, catalog, star.pooldimension))


def flux_collection_members(spark: SparkSession, star_path: str) -> DataFrame:
    _, catalog = load(spark, star_path)
    return cat.flux_collection_members(spark, catalog)


def stock_change_terms(spark: SparkSession, star_path: str) -> DataFrame:
    _, catalog = load(spark, star_path)
    return cat.stock_change_terms(spark, catalog)


def flat_stock_change_terms(spark: SparkSession, star_path: str) -> DataFrame:
    _, catalog = load(spark, star_path)
    return cat.flat_stock_change_terms(spark, catalog)


def pool_indicator_members(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return cat.pool_indicator_members(spark, catalog, cat.pool_membership(spark, catalog, star.pooldimension))


# Star reports ----------------------------------------------------------------------------------

def stand_area(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return st.stand_area(star)


def location_context(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return st.location_context(star)


def flux_indicators(spark: SparkSession, star_path: str, precision: int | None = None,
                    catalog_path: str | None = None) -> DataFrame:
    star, catalog = load(spark, star_path, read_catalog(spark, catalog_path))
    return st.flux_indicators(spark, star, catalog, precision)


def flux_indicators_rounded(spark: SparkSession, star_path: str) -> DataFrame:
    return flux_indicators(spark, star_path, precision=6)


def flux_aggregates(spark: SparkSession, star_path: str, precision: int | None = None,
                    catalog_path: str | None = None) -> DataFrame:
    star, catalog = load(spark, star_path, read_catalog(spark, catalog_path))
    flux = st.flux_indicators(spark, star, catalog, precision)
    return st.flux_aggregates(spark, star, catalog, flux, precision)


def stock_changes(spark: SparkSession, star_path: str, precision: int | None = None,
                  catalog_path: str | None = None) -> DataFrame:
    star, catalog = load(spark, star_path, read_catalog(spark, catalog_path))
    return star_stock_changes(spark, star, catalog, precision)


def star_stock_changes(spark: SparkSession, star: StarTables, catalog: Catalog,
                       precision: int | None = None) -> DataFrame:
    return st.stock_changes_of_fluxes(spark, star, catalog, precision)


def stock_changes_rounded(spark: SparkSession, star_path: str) -> DataFrame:
    return stock_changes(spark, star_path, precision=6)


def pool_indicators(spark: SparkSession, star_path: str, catalog_path: str | None = None) -> DataFrame:
    star, catalog = load(spark, star_path, read_catalog(spark, catalog_path))
    return st.pool_indicators(spark, star, catalog)


def age_indicators(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return st.age_indicators(star)


def disturbance_indicators(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return st.disturbance_indicators(star)


def total_disturbed_areas(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return st.total_disturbed_areas(star)


def disturbance_fluxes(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return st.disturbance_fluxes(star)


def flat_error_indicators(spark: SparkSession, path: str) -> DataFrame:
    """The error table that a flat run stored (``raw_errors``), as its error report."""
    return fl.flat_error_indicators(spark.read.parquet(f"{path}/raw_errors.parquet"))


def error_indicators(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    if not (star.has("errordimension") and star.has("locationerrordimension")):
        raise ValueError("error_indicators needs errordimension and locationerrordimension")
    return st.error_indicators(star)


def flux_density(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    flux = st.flux_indicators(spark, star, catalog)
    return st.yearly_density(flux, st.age_indicators(star), star.part)


def flux_aggregate_density(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    agg = st.flux_aggregates(spark, star, catalog, st.flux_indicators(spark, star, catalog))
    return st.yearly_density(agg, st.age_indicators(star), star.part)


def stock_change_density(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return st.yearly_density(star_stock_changes(spark, star, catalog), st.age_indicators(star), star.part)


def nbp_per_hectare(spark: SparkSession, star_path: str) -> DataFrame:
    """Net biome production each simulated year: landscape total and per hectare."""
    star, catalog = load(spark, star_path)
    changes = star_stock_changes(spark, star, catalog).where(F.col("indicator") == "NBP")
    dens = st.yearly_density(changes, st.age_indicators(star), star.part)
    return dens.where(F.col("indicator") == "NBP").select("year", "flux_tc", "flux_tc_per_ha").orderBy("year")


# Flat reports, from flat tables built from the star tables --------------------------------------

def _flat(spark: SparkSession, star_path: str, catalog_path: str | None = None):
    star, catalog = load(spark, star_path, read_catalog(spark, catalog_path))
    return star_to_flat(star), catalog


def _written_raw(spark: SparkSession, star_path: str, name: str) -> DataFrame:
    """Build one flat table from the star tables, write it, and return the written table."""
    star, _ = load(spark, star_path)
    sink = ReportSink(spark, run_folder(spark, "flat_tables"))
    return sink.write(name, star_to_flat(star).get(name))


def flat_raw_ages(spark: SparkSession, star_path: str) -> DataFrame:
    return _written_raw(spark, star_path, "raw_ages")


def flat_raw_pools(spark: SparkSession, star_path: str) -> DataFrame:
    return _written_raw(spark, star_path, "raw_pools")


def flat_raw_fluxes(spark: SparkSession, star_path: str) -> DataFrame:
    return _written_raw(spark, star_path, "raw_fluxes")


def flat_raw_disturbances(spark: SparkSession, star_path: str) -> DataFrame:
    return _written_raw(spark, star_path, "raw_disturbances")


def spinup_year(spark: SparkSession, star_path: str) -> DataFrame:
    flat, _ = _flat(spark, star_path)
    return fl.spinup_year(flat.get("raw_ages"))


def flat_flux_indicators(spark: SparkSession, star_path: str, catalog_path: str | None = None) -> DataFrame:
    flat, catalog = _flat(spark, star_path, catalog_path)
    return fl.flat_flux_indicators(spark, flat.get("raw_fluxes"), catalog, flat.classifiers)


def flat_flux_aggregates(spark: SparkSession, star_path: str, catalog_path: str | None = None) -> DataFrame:
    flat, catalog = _flat(spark, star_path, catalog_path)
    return flat_reports(spark, flat, catalog)["v_flux_indicator_aggregates"]


def flat_stock_changes(spark: SparkSession, star_path: str, catalog_path: str | None = None) -> DataFrame:
    flat, catalog = _flat(spark, star_path, catalog_path)
    return fl.flat_stock_changes_of_fluxes(spark, flat.get("raw_fluxes"), catalog, flat.classifiers)


def flat_pool_indicators(spark: SparkSession, star_path: str, catalog_path: str | None = None) -> DataFrame:
    flat, catalog = _flat(spark, star_path, catalog_path)
    return flat_reports(spark, flat, catalog)["v_pool_indicators"]


def flat_age_indicators(spark: SparkSession, star_path: str) -> DataFrame:
    flat, catalog = _flat(spark, star_path)
    return flat_reports(spark, flat, catalog)["v_age_indicators"]


def flat_disturbance_fluxes(spark: SparkSession, star_path: str) -> DataFrame:
    flat, catalog = _flat(spark, star_path)
    return flat_reports(spark, flat, catalog)["v_disturbance_fluxes"]


def flat_disturbance_indicators(spark: SparkSession, star_path: str) -> DataFrame:
    flat, catalog = _flat(spark, star_path)
    return flat_reports(spark, flat, catalog)["v_disturbance_indicators"]


def flat_total_disturbed_areas(spark: SparkSession, star_path: str) -> DataFrame:
    flat, catalog = _flat(spark, star_path)
    return flat_reports(spark, flat, catalog)["v_total_disturbed_areas"]


def flat_report_plan_job(spark: SparkSession, star_path: str) -> DataFrame:
    """Which flat reports the flat tables built from the star tables allow."""
    flat, _ = _flat(spark, star_path)
    plan = flat_report_plan(flat.tables.keys())
    return spark.createDataFrame(list(plan.items()), "report string, produced boolean")


def quarantine_star_tables(spark: SparkSession, star_path: str, target: str | None = None) -> DataFrame:
    """Split off rows that no report can use, with their reasons; (source_table, reason, rows, total)."""
    star, _ = load(spark, star_path)
    return qu.quarantine(star, ReportSink(spark, target or run_folder(spark, "quarantine")))


# Whole compiles, writes and copies --------------------------------------------------------------

def compile_star_reports(spark: SparkSession, star_path: str, target: str | None = None,
                         precision: int | None = None) -> DataFrame:
    """Write every star report under ``target`` (a new run folder by default); (report, rows)."""
    star, catalog = load(spark, star_path)
    return compile_star_reports_to(spark, star, catalog, target or run_folder(spark, "star_reports"), precision)


def compile_with_catalog(spark: SparkSession, star_path: str, catalog_path: str, target: str | None = None) -> DataFrame:
    """Write every star report with the catalog file at ``catalog_path`` in place of the default catalog.

    Returns (report, indicator, year, rows, total_tc) of the written stock changes and pool indicators.
    """
    star, catalog = load(spark, star_path, read_catalog(spark, catalog_path))
    sink = compile_star(spark, star, catalog, ReportSink(spark, target or run_folder(spark, "star_reports")))
    return _indicator_totals(sink, ["v_stock_change_indicators", "v_pool_indicators"])


def _indicator_totals(sink: ReportSink, reports: list[str]) -> DataFrame:
    """(report, indicator, year, rows, total_tc) of written indicator reports."""
    parts = [sink.read(r).groupBy(F.lit(r).alias("report"), "indicator", "year")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("pool_tc" if r == "v_pool_indicators" else "flux_tc").alias("total_tc"))
             for r in reports]
    return reduce(DataFrame.unionByName, parts)


def compile_flat_with_catalog(spark: SparkSession, root: str, title: str, catalog_path: str) -> DataFrame:
    """Compile a stored flat run with a catalog file in place of the default catalog.

    Returns (report, indicator, year, rows, total_tc) of the written flux, stock-change and pool reports.
    """
    stored_runs.compile_stored_flat_run(spark, root, title, read_catalog(spark, catalog_path))
    return _indicator_totals(stored_runs.flat_run_store(spark, root, title), [
        "v_flux_indicators", "v_flux_indicator_aggregates", "v_stock_change_indicators", "v_pool_indicators"])


def compile_merged_batches(spark: SparkSession, star: StarTables, target: str | None = None) -> DataFrame:
    """Compile several runs that are parts of one landscape into one set of reports.

    ``star`` holds all runs, told apart by its partition columns. Returns (report, year, rows, total).
    """
    catalog = default_catalog()
    sink = compile_star(spark, merge_runs(star), catalog, ReportSink(spark, target or run_folder(spark, "merged_reports")))
    return sink.totals(by=["year"])


def compile_star_reports_rounded(spark: SparkSession, star_path: str, target: str | None = None) -> DataFrame:
    return compile_star_reports(spark, star_path, target, precision=6)


def _compile_flat_run(spark: SparkSession, star_path: str, target: str) -> ReportSink:
    """Write the four flat tables into ``target``, then compile the flat reports from them."""
    star, catalog = load(spark, star_path)
    sink = ReportSink(spark, target)
    built = star_to_flat(star)
    for name in ("raw_ages", "raw_pools", "raw_fluxes", "raw_disturbances"):
        sink.write(name, built.get(name), read_back=False)
    written = flat_from_tables({n: sink.read(n) for n in sink.written})
    reports = ReportSink(spark, target)
    return compile_flat(spark, written, catalog, reports)


def compile_flat_reports(spark: SparkSession, star_path: str, target: str | None = None) -> DataFrame:
    """Build the flat tables from the star tables and write every flat report; (report, rows)."""
    return _compile_flat_run(spark, star_path, target or run_folder(spark, "flat_reports")).counts()


def compile_stored_flat_run(spark: SparkSession, root: str, title: str, catalog_path: str | None = None) -> DataFrame:
    """Compile the flat run called ``title`` from its stored tables alone; (report, rows, total)."""
    return stored_runs.compile_stored_flat_run(spark, root, title, read_catalog(spark, catalog_path))


def compile_csv_run(spark: SparkSession, delivery: str, target: str | None = None, catalog_path: str | None = None) -> DataFrame:
    """Compile a flat run delivered as CSV files, one folder per table; (table_name, rows, total)."""
    return stored_runs.compile_csv_run(spark, delivery, target or run_folder(spark, "csv_run"), read_catalog(spark, catalog_path))


def compile_stored_batches(spark: SparkSession, root: str, batches: list[int], catalog_path: str | None = None) -> DataFrame:
    """Compile stored batches by their numbers; (batch, report, rows, total)."""
    return stored_runs.compile_stored_batches(spark, root, batches, read_catalog(spark, catalog_path))


def export_star_reports(spark: SparkSession, star_path: str, target: str | None = None,
                        schema: str | None = None) -> DataFrame:
    """Compile the star reports, then copy every ``v_`` table to ``target``; (report, rows)."""
    source = run_folder(spark, "star_reports")
    compile_star_reports(spark, star_path, source)
    return export_reports(spark, source, target or run_folder(spark, "star_export"), schema)


def export_flat_reports(spark: SparkSession, star_path: str, target: str | None = None,
                        include_raw: bool = False) -> DataFrame:
    """Compile a flat run, then copy its tables (raw tables only when asked); (report, rows)."""
    source = run_folder(spark, "flat_reports")
    run = _compile_flat_run(spark, star_path, source)
    names = ["raw_ages", "raw_pools", "raw_fluxes", "raw_disturbances"] + run.written
    return export_flat(spark, source, names, target or run_folder(spark, "flat_export"), include_raw)


# Checks and summaries ---------------------------------------------------------------------------

def stock_change_identities(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.stock_change_identities(star_stock_changes(spark, star, catalog), st.label_keys(star))


def carbon_balance_check(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.carbon_balance_check(st.pool_indicators(spark, star, catalog),
                                   star_stock_changes(spark, star, catalog))


def pool_indicator_density(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.pool_indicator_density(st.pool_indicators(spark, star, catalog), st.age_indicators(star))


def landscape_summary(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.landscape_summary(st.age_indicators(star), st.pool_indicators(spark, star, catalog),
                                star_stock_changes(spark, star, catalog))


def age_class_distribution(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.age_class_distribution(st.age_indicators(star))


def stock_changes_by_eco_zone(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.stock_changes_by_classifier(star_stock_changes(spark, star, catalog), "eco_zone")


def top_emitting_strata(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.top_emitting_strata(star_stock_changes(spark, star, catalog), star.classifiers)


def classifier_text_variants(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.classifier_text_variants(star.classifiersetdimension, star.classifiers)


def pool_flow_reachability(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.pool_flow_reachability(spark, star.pooldimension, star.fluxes)


def stratum_nbp_quantiles(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.stratum_nbp_quantiles(star_stock_changes(spark, star, catalog), st.age_indicators(star),
                                    star.classifiers)


def star_flat_flux_reconciliation(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    flat = star_to_flat(star)
    return an.reconcile(st.flux_indicators(spark, star, catalog),
                        fl.flat_flux_indicators(spark, flat.get("raw_fluxes"), catalog, flat.classifiers),
                        fl.flat_keys(star.classifiers), "flux_tc", [f.name for f in catalog.fluxes])


def star_flat_pool_reconciliation(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    flat = star_to_flat(star)
    spin = fl.spinup_value(flat.get("raw_ages"))
    flat_pools = fl.flat_pool_indicators(spark, flat.get("raw_pools"), catalog, spin, flat.classifiers)
    return an.reconcile(st.pool_indicators(spark, star, catalog).withColumnRenamed("pool_tc", "flux_tc"),
                        flat_pools.where(F.col("year") > spin).withColumnRenamed("pool_tc", "flux_tc"),
                        fl.flat_keys(star.classifiers), "flux_tc", [name for name, _ in catalog.pool_indicators])


def disturbance_flux_coverage(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.disturbance_flux_coverage(star)


def land_class_transitions(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.land_class_transitions(star)


def disturbance_emissions_by_type(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.disturbance_emissions_by_type(st.disturbance_fluxes(star))


def star_input_check(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.star_input_check(star)


def pool_stock_change_check(spark: SparkSession, star_path: str) -> DataFrame:
    """Per label and year, what of each carbon stock's change the stock-change report leaves unexplained."""
    star, catalog = load(spark, star_path)
    return an.pool_stock_change_check(st.pool_indicators(spark, star, catalog), star_stock_changes(spark, star, catalog),
                                      star.classifiers)


def disturbance_carbon_by_pool_collection(spark: SparkSession, star_path: str) -> DataFrame:
    """Carbon that disturbances moved out of and into every pool collection of the catalog."""
    star, catalog = load(spark, star_path)
    return an.disturbance_carbon_by_collection(st.disturbance_fluxes(star), cat.pool_collection_names(spark, catalog),
                                               st.transition_keys(star))


def disturbance_stock_effect(spark: SparkSession, star_path: str) -> DataFrame:
    """Total ecosystem carbon of disturbed land before and after the event."""
    star, catalog = load(spark, star_path)
    return an.disturbance_stock_effect(star, _ecosystem_pools(spark, star, catalog))


def _ecosystem_pools(spark: SparkSession, star: StarTables, catalog: Catalog) -> DataFrame:
    """(poolid) of the pools in the total ecosystem stock."""
    members = cat.pool_indicator_members(spark, catalog, cat.pool_membership(spark, catalog, star.pooldimension))
    return members.where(F.col("indicator") == "Total Ecosystem").select(F.col("pool_id").alias("poolid"))


def greenhouse_gas_balance(spark: SparkSession, star_path: str) -> DataFrame:
    star, catalog = load(spark, star_path)
    return an.greenhouse_gas_balance(star_stock_changes(spark, star, catalog))


def error_impact(spark: SparkSession, star_path: str) -> DataFrame:
    """How much of each year's land and carbon stock every simulation error touches."""
    star, catalog = load(spark, star_path)
    return an.error_impact(star, st.location_labels(star), _ecosystem_pools(spark, star, catalog))


def carbon_source_periods(spark: SparkSession, star_path: str) -> DataFrame:
    """Periods in which an administrative unit's part of an ecological zone loses carbon."""
    star, catalog = load(spark, star_path)
    return an.carbon_source_periods(star_stock_changes(spark, star, catalog), ["admin_unit", "eco_zone"])


def disturbance_return_intervals(spark: SparkSession, star_path: str) -> DataFrame:
    star, _ = load(spark, star_path)
    return an.disturbance_return_intervals(st.total_disturbed_areas(star), st.age_indicators(star), "eco_zone")
