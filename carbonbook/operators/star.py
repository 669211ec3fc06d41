"""Star reports: stratum labels, flux, pool, age, disturbance and error reports.

Notation: C is the list of classifier columns and K the report key
``(C, unfccc_land_class, year, age_range)``. Every function keeps the partition columns of
``StarTables.part`` (such as ``batch``) as leading key columns and joins on them, so several
independent runs compile in one plan.

Plan shape, chosen for fact tables far larger than memory:

* Facts are matched to small catalog lookups first (broadcast, after a size check), then summed
  per location (and event) before any join to labels, all indicators side by side in one row. The
  partial aggregation runs map-side, so a location holding a large share of all rows collapses to a
  few rows before the shuffle.
* Labels (``location_labels``) are one row per location; Spark picks a broadcast or a shuffle
  join from their size. Only the error report needs the stratum area (``location_context``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.functions.joins import catalog_broadcast, join_optional, sized_broadcast
from carbonbook.functions.labels import age_range, maybe_round, null_safe_on, per_hectare, previous, q
from carbonbook.functions.sums import WEIGHTS, merged, one_row_each, side_by_side, weight_lookup, weights_of_ids, with_counted
from carbonbook.operators.catalog import (
    flux_collection_weights, flux_routes, pool_indicator_members, pool_membership, stock_change_weights,
)
from carbonbook.sources.catalog import ANNUAL_PROCESS, COMBINED, DISTURBANCE, Catalog
from carbonbook.sources.star import StarTables


def _classifier_cols(star: StarTables) -> list:
    return [q(c) for c in star.classifiers]


def labelled_locations(star: StarTables) -> DataFrame:
    """Locations joined (inner) to classifier set, date, land class and age class.

    Columns: part, locationdimid, C, year, land_class, age_class_start, age_class_end, loc_area.
    """
    p = star.part
    loc = star.locationdimension.select(
        *p, F.col("id").alias("locationdimid"), F.col("classifiersetdimid").alias("_cb_cs"),
        F.col("datedimid").alias("_cb_dd"), F.col("landclassdimid").alias("_cb_lc"),
        F.col("ageclassdimid").alias("_cb_ac"), F.col("area").cast("double").alias("loc_area"))
    cs = star.classifiersetdimension.select(
        *p, F.col("id").alias("_cb_cs"), *[q(c).cast("string").alias(c) for c in star.classifiers])
    dd = star.datedimension.select(*p, F.col("id").alias("_cb_dd"), F.col("year").cast("int").alias("year"))
    lc = star.landclassdimension.select(*p, F.col("id").alias("_cb_lc"), F.col("name").alias("land_class"))
    ac = star.ageclassdimension.select(*p, F.col("id").alias("_cb_ac"),
                                       F.col("startage").cast("int").alias("age_class_start"),
                                       F.col("endage").cast("int").alias("age_class_end"))
    joined = (loc.join(cs, [*p, "_cb_cs"]).join(dd, [*p, "_cb_dd"])
              .join(lc, [*p, "_cb_lc"]).join(ac, [*p, "_cb_ac"]))
    return joined.select(*p, "locationdimid", *_classifier_cols(star), "year", "land_class",
                         "age_class_start", "age_class_end", "loc_area")


def stand_area(star: StarTables) -> DataFrame:
    """Total location area per stratum: (C, year, land_class, age_class_start, age_class_end, area).

    Null keys form their own groups; spin-up years stay.
    """
    keys = [*star.part, *_classifier_cols(star), "year", "land_class", "age_class_start", "age_class_end"]
    return labelled_locations(star).groupBy(*keys).agg(F.sum("loc_area").alias("area"))


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("year").isNotNull() & F.col("land_class").isNotNull()
                    & F.col("age_class_start").isNotNull() & F.col("age_class_end").isNotNull())


def location_labels(star: StarTables, simulated_only: bool = False) -> DataFrame:
    """One label per location: (part, locationdimid, C, unfccc_land_class, year, age_range).

    A location whose year, land class name or age bounds are null has no label; null
    classifiers are kept. ``simulated_only`` keeps years > 0.
    """
    df = _complete(labelled_locations(star))
    if simulated_only:
        df = df.where(F.col("year") > 0)
    return df.select(*star.part, "locationdimid", *_classifier_cols(star),
                     F.col("land_class").alias("unfccc_land_class"), "year",
                     age_range(F.col("age_class_start"), F.col("age_class_end")).alias("age_range"))


def location_context(star: StarTables) -> DataFrame:
    """Each labelled location with its whole stratum's area.

    Columns: part, locationdimid, C, year, land_class, age_range, area. The area is the sum over
    all locations with equal classifiers (nulls equal), year, land class and age bounds, not the
    location's own area.
    """
    p, C = star.part, star.classifiers
    labelled = _complete(labelled_locations(star))
    strata = _complete(stand_area(star))
    cond = null_safe_on(labelled, strata, C, [*p, "year", "land_class", "age_class_start", "age_class_end"])
    joined = labelled.join(strata, cond)
    return joined.select(*[labelled[x] for x in p], labelled["locationdimid"],
                         *[labelled[f"`{c}`"].alias(c) for c in C], labelled["year"],
                         labelled["land_class"],
                         age_range(labelled["age_class_start"], labelled["age_class_end"]).alias("age_range"),
                         strata["area"])


def label_keys(star: StarTables) -> list[str]:
    """K: (C, unfccc_land_class, year, age_range)."""
    return [*star.classifiers, "unfccc_land_class", "year", "age_range"]


def _event_types(star: StarTables) -> DataFrame:
    """(part, disturbancedimid, disturbance_code, disturbance_type); a missing type gives nulls."""
    p = star.part
    ev = star.disturbancedimension.select(*p, F.col("id").alias("disturbancedimid"),
                                          F.col("disturbancetypedimid").alias("_cb_dt"))
    types = star.disturbancetypedimension.select(
        *p, F.col("id").alias("_cb_dt"), F.col("disturbancetype").cast("int").alias("disturbance_code"),
        F.col("disturbancetypename").alias("disturbance_type"))
    return ev.join(types, [*p, "_cb_dt"], "left").drop("_cb_dt")


def cause_fits(cause, event_id):
    """Annual Process needs no event id, Disturbance needs one (even dangling), Combined takes all."""
    return ((cause == COMBINED)
            | ((cause == ANNUAL_PROCESS) & event_id.isNull())
            | ((cause == DISTURBANCE) & event_id.isNotNull()))


def flux_indicators(spark: SparkSession, star: StarTables, catalog: Catalog,
                    precision: int | None = None) -> DataFrame:
    """Carbon moved per flux indicator, K and disturbance type, keeping positive totals only.

    Columns: flux_indicator_id, C, unfccc_land_class, indicator, year, disturbance_code,
    disturbance_type, age_range, flux_tc. The > 0 test uses the unrounded sum; with
    ``precision`` the kept totals are rounded half away from zero.
    """
    totals = labelled_flux_totals(event_flux_totals(spark, star, catalog), star)
    return positive_flux_indicators(totals, star, catalog, precision)


def event_flux_totals(spark: SparkSession, star: StarTables, catalog: Catalog) -> DataFrame:
    """Totals of all flux indicators side by side, per location and event: ``_total1`` is that of indicator 1.

    A total is null where no flux counts. A location with very many fluxes collapses map-side to a
    row for each event. ``star.fluxes`` may be a stream.
    """
    p = star.part
    fl = star.fluxes.select(*p, "locationdimid", "disturbancedimid",
                            F.col("poolsrcdimid").alias("src_pool_id"),
                            F.col("pooldstdimid").alias("dst_pool_id"),
                            F.col("disturbancedimid").isNotNull().alias("_event"),
                            F.col("fluxvalue").cast("double").alias("_v"))
    routed = fl.join(sized_broadcast(_flux_weights(spark, star, catalog)), ["src_pool_id", "dst_pool_id", "_event"])
    return routed.groupBy(*p, "locationdimid", "disturbancedimid").agg(
        *[F.expr(f"sum(_v * {WEIGHTS}[{i - 1}]) as _total{i}") for i in range(1, len(catalog.fluxes) + 1)])


def _flux_weights(spark: SparkSession, star: StarTables, catalog: Catalog) -> DataFrame:
    """How often a flux counts for each flux indicator, by its pools and whether it has an event id."""
    routes = flux_routes(spark, catalog, pool_membership(spark, catalog, star.pooldimension))
    kinds = spark.createDataFrame([(True,), (False,)], "_event boolean")
    return (routes.crossJoin(F.broadcast(kinds)).where(cause_fits(F.col("cause"), F.when(F.col("_event"), 1)))
            .groupBy("src_pool_id", "dst_pool_id", "_event").agg(F.collect_list("flux_indicator_id").alias("_ids"))
            .select("src_pool_id", "dst_pool_id", "_event", weights_of_ids("_ids", len(catalog.fluxes)).alias(WEIGHTS)))


def labelled_event_totals(totals: DataFrame, star: StarTables) -> DataFrame:
    """``event_flux_totals`` with K and the disturbance's code and type; unlabelled locations drop out."""
    p = star.part
    return (join_optional(totals, _event_types(star), [*p, "disturbancedimid"], "disturbancedimid", ["locationdimid"])
            .join(location_labels(star), [*p, "locationdimid"]))


def labelled_flux_totals(totals: DataFrame, star: StarTables) -> DataFrame:
    """``event_flux_totals`` summed per K and disturbance type, still side by side."""
    return flux_totals_by_label(labelled_event_totals(totals, star), star)


def flux_totals_by_label(labelled: DataFrame, star: StarTables) -> DataFrame:
    keys = [*star.part, *label_keys(star), "disturbance_code", "disturbance_type"]
    return labelled.groupBy(*[q(k) for k in keys]).agg(
        *[F.expr(f"sum({c}) as {c}") for c in labelled.columns if c.startswith("_total")])


def positive_flux_indicators(totals: DataFrame, star: StarTables, catalog: Catalog,
                             precision: int | None = None) -> DataFrame:
    """Keep totals > 0, a row for each, and lay the flux indicator report out in its column order."""
    p, C = star.part, star.classifiers
    keys = [q(c) for c in totals.columns if not c.startswith("_total")]
    each = ", ".join(f"_total{i}" for i in range(1, len(catalog.fluxes) + 1))
    names = F.lit([f.name for f in catalog.fluxes])
    return (totals.select(*keys, F.expr(f"posexplode(array({each})) as (_cb_at, _total)")).where(F.col("_total") > 0).select(
        *p, (F.col("_cb_at") + 1).alias("flux_indicator_id"), *[q(c) for c in C], "unfccc_land_class",
        names[F.col("_cb_at")].alias("indicator"), "year", "disturbance_code", "disturbance_type", "age_range",
        maybe_round(F.col("_total"), precision).alias("flux_tc")))


def flux_aggregates(spark: SparkSession, star: StarTables, catalog: Catalog, flux: DataFrame,
                    precision: int | None = None) -> DataFrame:
    """Flux indicators summed per flux collection and K, over all disturbance types.

    Columns: flux_indicator_collection_id, indicator (the collection), year, C,
    unfccc_land_class, age_range, flux_tc.
    """
    p, C = star.part, star.classifiers
    members, collections = flux_collection_weights(catalog)
    out = weighted_rollup(spark, flux, members, "flux_indicator_id", collections, [*p, *label_keys(star)], precision)
    return out.select(*p, "flux_indicator_collection_id", "indicator", "year",
                      *[q(c) for c in C], "unfccc_land_class", "age_range", "flux_tc")


def weighted_rollup(spark: SparkSession, rows: DataFrame, weights: dict[int, dict], on: str, indicators: list[dict],
                    keys: list[str], precision: int | None = None) -> DataFrame:
    """Sum ``flux_tc`` of report rows into the indicators that each counts for, per ``keys``.

    ``weights`` gives the factor of each counted row by its id in column ``on`` and the indicator's place.
    """
    columns = [q(k) for k in keys]
    if not weights:
        return rows.where(F.lit(False)).select(*columns, *[F.lit(v).alias(k) for k, v in (indicators or [{"indicator": ""}])[0].items()],
                                               "flux_tc")
    lookup = weight_lookup(spark, {(k,): row for k, row in weights.items()}, list(range(len(indicators))), f"{on} int")
    sums = side_by_side(rows.select(*columns, on, "flux_tc").join(catalog_broadcast(lookup), on), columns, "flux_tc", len(indicators))
    out = one_row_each(sums, columns, indicators, "flux_tc")
    return out if precision is None else out.withColumn("flux_tc", F.round("flux_tc", precision))


def stock_changes(spark: SparkSession, star: StarTables, catalog: Catalog, aggregates: DataFrame,
                  precision: int | None = None) -> DataFrame:
    """Signed sums of flux collections per stock change and K (NPP, NEP, NBP, ...).

    Columns: indicator, C, unfccc_land_class, year, age_range, flux_tc. Zero and negative
    results stay; a missing term adds nothing.
    """
    p, C = star.part, star.classifiers
    terms, changes = stock_change_weights(catalog)
    out = weighted_rollup(spark, aggregates, terms, "flux_indicator_collection_id", changes, [*p, *label_keys(star)], precision)
    return out.select(*p, "indicator", *[q(c) for c in C], "unfccc_land_class", "year", "age_range", "flux_tc")


def stock_changes_of_fluxes(spark: SparkSession, star: StarTables, catalog: Catalog, precision: int | None = None) -> DataFrame:
    """``stock_changes`` from the flux table, by way of the flux indicators and their collections."""
    totals = labelled_event_totals(event_flux_totals(spark, star, catalog), star)
    return stock_changes_of_totals(spark, totals, star, catalog, precision)


def stock_changes_of_totals(spark: SparkSession, totals: DataFrame, star: StarTables, catalog: Catalog,
                            precision: int | None = None) -> DataFrame:
    """``stock_changes`` from ``labelled_event_totals``.

    The totals are dealt out by K once. All three sums have K in their keys, so none of them shuffles again.
    """
    dealt = totals.repartition(*[q(k) for k in label_keys(star)])
    flux = positive_flux_indicators(flux_totals_by_label(dealt, star), star, catalog, precision)
    return stock_changes(spark, star, catalog, flux_aggregates(spark, star, catalog, flux, precision), precision)


def pool_indicators(spark: SparkSession, star: StarTables, catalog: Catalog,
                    precision: int | None = None) -> DataFrame:
    """Carbon stock per pool indicator and K for simulated years (year > 0).

    Columns: indicator_id, C, unfccc_land_class, indicator, year, age_range, pool_tc.
    """
    p, C, n = star.part, star.classifiers, len(catalog.pool_indicators)
    members = pool_indicator_members(spark, catalog, pool_membership(spark, catalog, star.pooldimension))
    weights = sized_broadcast(with_counted(members.groupBy(F.col("pool_id").alias("poolid")).agg(F.collect_list("indicator_id").alias("_ids"))
                                           .select("poolid", weights_of_ids("_ids", n).alias(WEIGHTS)), n))
    pools = star.pools.select(*p, "locationdimid", "poolid", F.col("poolvalue").cast("double").alias("_v")).join(weights, "poolid")
    per_location = side_by_side(pools, [q(k) for k in (*p, "locationdimid")], "_v", n)
    labelled = per_location.join(location_labels(star, simulated_only=True), [*p, "locationdimid"])
    keys = [q(k) for k in (*p, *label_keys(star))]
    names = [{"indicator_id": i, "indicator": name} for i, (name, _) in enumerate(catalog.pool_indicators, 1)]
    out = one_row_each(merged(labelled, keys, n), keys, names, "pool_tc")
    return out.select(*p, "indicator_id", *[q(c) for c in C], "unfccc_land_class", "indicator", "year",
                      "age_range", maybe_round(F.col("pool_tc"), precision).alias("pool_tc"))


def age_indicators(star: StarTables, precision: int | None = None) -> DataFrame:
    """Area per K from the age-area table, for simulated years.

    The label is the location's age range; the age-area row's own class only has to exist.
    Columns: year, C, unfccc_land_class, age_range, area.
    """
    p, C = star.part, star.classifiers
    classes = star.ageclassdimension.select(*p, F.col("id").alias("ageclassdimid"))
    per_location = (star.agearea.select(*p, "locationdimid", "ageclassdimid", F.col("area").cast("double").alias("_a"))
                    .join(classes, [*p, "ageclassdimid"], "left_semi")
                    .groupBy(*p, "locationdimid").agg(F.sum("_a").alias("_a")))
    labelled = per_location.join(location_labels(star, simulated_only=True), [*p, "locationdimid"])
    keys = [*p, "year", *C, "unfccc_land_class", "age_range"]
    return labelled.groupBy(*[q(k) for k in keys]).agg(maybe_round(F.sum("_a"), precision).alias("area"))


def _current_and_previous(star: StarTables, simulated_only: bool, with_ages: bool):
    """Label projections for the state after an event and the state before it."""
    p, C = star.part, star.classifiers
    cur = location_labels(star, simulated_only=simulated_only)
    prev = location_labels(star)
    cur_cols = [*p, "locationdimid", *[q(c) for c in C], "unfccc_land_class", "year"]
    prev_cols = [*p, F.col("locationdimid").alias("previouslocationdimid"),
                 *[q(c).alias(previous(c)) for c in C],
                 F.col("unfccc_land_class").alias("unfccc_land_class_previous")]
    if with_ages:
        cur_cols.append(F.col("age_range").alias("post_dist_age_range"))
        prev_cols.append(F.col("age_range").alias("pre_dist_age_range"))
    return cur.select(*cur_cols), prev.select(*prev_cols)


def transition_keys(star: StarTables) -> list[str]:
    """T: (C, C_previous, unfccc_land_class, unfccc_land_class_previous, year, code, type)."""
    C = star.classifiers
    return [*C, *[previous(c) for c in C], "unfccc_land_class", "unfccc_land_class_previous", "year",
            "disturbance_code", "disturbance_type"]


def _events(star: StarTables) -> DataFrame:
    """Events with an existing type: (part, disturbancedimid, locationdimid, previouslocationdimid,
    disturbance_code, disturbance_type, dist_area)."""
    p = star.part
    ev = star.disturbancedimension.select(
        *p, F.col("id").alias("disturbancedimid"), F.col("locationdimid").alias("_cb_event_loc"),
        "previouslocationdimid", F.col("disturbancetypedimid").alias("_cb_dt"),
        F.col("area").cast("double").alias("dist_area"))
    types = star.disturbancetypedimension.select(
        *p, F.col("id").alias("_cb_dt"), F.col("disturbancetype").cast("int").alias("disturbance_code"),
        F.col("disturbancetypename").alias("disturbance_type"))
    return ev.join(types, [*p, "_cb_dt"]).drop("_cb_dt")


def summed_disturbance_fluxes(star: StarTables) -> DataFrame:
    """The fluxes of events, summed per location, module, event and pool pair, with the columns of ``fluxes``.

    Both disturbance reports give the same rows from it as from the whole flux table.
    """
    return (star.fluxes.where(F.col("disturbancedimid").isNotNull())
            .groupBy(*star.part, "locationdimid", "moduleinfodimid", "disturbancedimid", "poolsrcdimid", "pooldstdimid")
            .agg(F.sum(F.col("fluxvalue").cast("double")).alias("fluxvalue")))


def disturbance_indicators(star: StarTables, precision: int | None = None) -> DataFrame:
    """Area, carbon and carbon per hectare per transition and age change, for events with fluxes.

    Fluxes are summed per (location, module, event) first; each kept sum adds its event's area
    once, so an event with fluxes from two modules counts its area twice. The current state is
    the flux's location, which must be labelled with year > 0.
    """
    p = star.part
    sums = (star.fluxes.where(F.col("disturbancedimid").isNotNull())
            .groupBy(*p, "locationdimid", "moduleinfodimid", "disturbancedimid")
            .agg(F.sum(F.col("fluxvalue").cast("double")).alias("_carbon")))
    cur, prev = _current_and_previous(star, simulated_only=True, with_ages=True)
    rows = (sums.join(_events(star).drop("_cb_event_loc"), [*p, "disturbancedimid"])
            .join(cur, [*p, "locationdimid"]).join(prev, [*p, "previouslocationdimid"]))
    keys = [*p, *transition_keys(star), "pre_dist_age_range", "post_dist_age_range"]
    out = rows.groupBy(*[q(k) for k in keys]).agg(
        maybe_round(F.sum("dist_area"), precision).alias("dist_area"),
        maybe_round(F.sum("_carbon"), precision).alias("dist_carbon"))
    return out.withColumn("dist_carbon_per_ha",
                          maybe_round(per_hectare(F.col("dist_carbon"), F.col("dist_area")), precision))


def total_disturbed_areas(star: StarTables, precision: int | None = None) -> DataFrame:
    """Event area per transition, for events with or without fluxes, in every year.

    The current state is the event's own location.
    """
    p = star.part
    cur, prev = _current_and_previous(star, simulated_only=False, with_ages=False)
    rows = (_events(star).withColumnRenamed("_cb_event_loc", "locationdimid")
            .join(cur, [*p, "locationdimid"]).join(prev, [*p, "previouslocationdimid"]))
    keys = [*p, *transition_keys(star)]
    return rows.groupBy(*[q(k) for k in keys]).agg(maybe_round(F.sum("dist_area"), precision).alias("dist_area"))


def _pool_names(star: StarTables, id_col: str, name_col: str) -> DataFrame:
    return star.pooldimension.select(F.col("id").alias(id_col), F.col("poolname").alias(name_col))


def disturbance_fluxes(star: StarTables, precision: int | None = None) -> DataFrame:
    """Disturbance carbon per pool pair, transition and age change, for simulated years.

    No catalog and no sign filter. Fluxes are summed per (location, event, pool pair) before
    the label joins.
    """
    p = star.part
    sums = (star.fluxes.where(F.col("disturbancedimid").isNotNull())
            .groupBy(*p, "locationdimid", "disturbancedimid", "poolsrcdimid", "pooldstdimid")
            .agg(F.sum(F.col("fluxvalue").cast("double")).alias("_v")))
    cur, prev = _current_and_previous(star, simulated_only=True, with_ages=True)
    rows = (sums.join(_events(star).drop("_cb_event_loc", "dist_area"), [*p, "disturbancedimid"])
            .join(_pool_names(star, "poolsrcdimid", "from_pool"), "poolsrcdimid")
            .join(_pool_names(star, "pooldstdimid", "to_pool"), "pooldstdimid")
            .join(cur, [*p, "locationdimid"]).join(prev, [*p, "previouslocationdimid"]))
    keys = [*p, *transition_keys(star), "pre_dist_age_range", "post_dist_age_range", "from_pool", "to_pool"]
    return rows.groupBy(*[q(k) for k in keys]).agg(maybe_round(F.sum("_v"), precision).alias("flux_tc"))


def error_indicators(star: StarTables, precision: int | None = None) -> DataFrame:
    """Area per year, C, module and error over each error's linked locations.

    Each link adds its location's whole stratum area, so two failing locations of one stratum
    report that area twice. An error linked to no location stays, with null labels and area.
    Needs ``errordimension`` (id, module, error) and ``locationerrordimension``
    (locationdimid, errordimid).
    """
    p, C = star.part, star.classifiers
    errors = star.errordimension.select(*p, F.col("id").alias("errordimid"), "module", "error")
    links = star.locationerrordimension.select(*p, "locationdimid", "errordimid")
    ctx = location_context(star).select(*p, "locationdimid", "year", *[q(c) for c in C], "area")
    rows = errors.join(links, [*p, "errordimid"], "left").join(ctx, [*p, "locationdimid"], "left")
    keys = [*p, "year", *C, "module", "error"]
    return rows.groupBy(*[q(k) for k in keys]).agg(maybe_round(F.sum("area"), precision).alias("area"))


def yearly_density(totals: DataFrame, ages: DataFrame, part: list[str], value: str = "flux_tc") -> DataFrame:
    """Landscape total per indicator and year over the year's whole age-indicator area.

    One row per year of ``ages`` and indicator with a total that year; a year with area but no
    total gives one row with null indicator and zeros. Per hectare is 0 on zero area. Rows are
    ordered by indicator (nulls first), then year.
    """
    area = ages.groupBy(*part, "year").agg(F.sum("area").alias("_area"))
    tot = totals.groupBy(*part, "indicator", "year").agg(F.sum(value).alias("_tot"))
    out = area.join(tot, [*part, "year"], "left").select(
        *part, "indicator", "year", F.coalesce(F.col("_tot"), F.lit(0.0)).alias(value),
        F.coalesce(per_hectare(F.col("_tot"), F.col("_area")), F.lit(0.0)).alias(f"{value}_per_ha"))
    return out.orderBy(*part, F.asc_nulls_first("indicator"), "year")
