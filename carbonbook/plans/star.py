"""Whole star compile: every star report, written in dependency order.

Each report is written as soon as it is built and later stages read the written table, so the
flux scan behind the flux indicators runs once, lineage stays short, and a lost executor
recomputes only the stage it was running. With ``precision`` every stage is rounded before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonbook.operators import star as st
from carbonbook.operators.catalog import validate_catalog
from carbonbook.session import run_folder
from carbonbook.sources.catalog import Catalog
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import StarTables

STAR_REPORTS = (
    "v_flux_indicators", "v_flux_indicator_aggregates", "v_stock_change_indicators", "v_pool_indicators",
    "v_age_indicators", "v_error_indicators", "v_disturbance_indicators", "v_total_disturbed_areas",
    "v_disturbance_fluxes", "v_flux_indicators_density", "v_flux_indicator_aggregates_density",
    "v_stock_change_indicators_density",
)


def compile_star(spark: SparkSession, star: StarTables, catalog: Catalog, sink: ReportSink,
                 precision: int | None = None) -> ReportSink:
    """Build and write every star report; the error report only when the error tables exist.

    The catalog is validated before any report. Inputs are only read, never changed.
    """
    validate_catalog(catalog)
    part = star.part
    flux = sink.write("v_flux_indicators", st.flux_indicators(spark, star, catalog, precision))
    agg = sink.write("v_flux_indicator_aggregates", st.flux_aggregates(spark, star, catalog, flux, precision))
    changes = sink.write("v_stock_change_indicators", st.stock_changes(spark, star, catalog, agg, precision))
    sink.write("v_pool_indicators", st.pool_indicators(spark, star, catalog, precision), read_back=False)
    ages = sink.write("v_age_indicators", st.age_indicators(star, precision))
    if star.has("errordimension") and star.has("locationerrordimension"):
        sink.write("v_error_indicators", st.error_indicators(star, precision), read_back=False)
    # Both disturbance reports read the fluxes of events, which are summed and written once.
    events = ReportSink(spark, run_folder(spark, "event_fluxes")).write("fluxes", st.summed_disturbance_fluxes(star))
    disturbed = star.with_tables(fluxes=events)
    sink.write("v_disturbance_indicators", st.disturbance_indicators(disturbed, precision), read_back=False)
    sink.write("v_total_disturbed_areas", st.total_disturbed_areas(star, precision), read_back=False)
    sink.write("v_disturbance_fluxes", st.disturbance_fluxes(disturbed, precision), read_back=False)
    sink.write("v_flux_indicators_density", st.yearly_density(flux, ages, part), read_back=False)
    sink.write("v_flux_indicator_aggregates_density", st.yearly_density(agg, ages, part), read_back=False)
    sink.write("v_stock_change_indicators_density", st.yearly_density(changes, ages, part), read_back=False)
    return sink


def compile_star_reports(spark: SparkSession, star: StarTables, catalog: Catalog, target: str,
                         precision: int | None = None) -> DataFrame:
    """Compile into ``target``; returns (report, rows) read from the written tables.

    With several runs, each of them that has classifier sets is replaced in every report, also by no rows.
    """
    runs = [tuple(row) for row in star.classifiersetdimension.select(*star.part).distinct().collect()] if star.part else []
    sink = compile_star(spark, star, catalog, ReportSink(spark, target, star.part, replaces=runs), precision)
    return sink.partition_counts() if star.part else sink.counts()
