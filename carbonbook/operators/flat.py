"""Flat reports: the same indicator chain over denormalised tables, with the flat rules.

The flat rules differ from the star ones on purpose: every sign and year is kept, a flux is a
disturbance when its type is non-empty, the first-listed sign of a stock-change term wins, and
spin-up years (<= 0) are relabelled with the year before the first simulated year.

All indicators are computed by one join of the facts to a catalog-sized table of weights and one
aggregation, so each fact table is scanned and shuffled once however many indicators the catalog has.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.functions.joins import catalog_broadcast
from carbonbook.functions.labels import per_hectare, q
from carbonbook.functions.sums import one_row_each, side_by_side, weight_lookup
from carbonbook.operators.catalog import flat_stock_change_signs, normalise_cause
from carbonbook.sources.catalog import ANNUAL_PROCESS, ANY, COMBINED, DISTURBANCE, Catalog
from carbonbook.sources.flat import disturbance_key


def flat_keys(classifiers: list[str]) -> list[str]:
    """Flat report key: (year, C, unfccc_land_class, age_range)."""
    return ["year", *classifiers, "unfccc_land_class", "age_range"]


def spinup_year(raw_ages: DataFrame) -> DataFrame:
    """One row: the first positive year minus one, or 0 when there is none."""
    return raw_ages.where(F.col("year") > 0).agg(
        F.coalesce(F.min("year") - 1, F.lit(0)).cast("int").alias("spinup_year"))


def spinup_value(raw_ages: DataFrame) -> Column:
    """The spin-up year as a scalar subquery, for use inside other plans."""
    return spinup_year(raw_ages).scalar()


def relabel_spinup(year: Column, spinup: Column) -> Column:
    return F.when(year <= 0, spinup).otherwise(year)


def _collection_pools(catalog: Catalog) -> dict[str, list[str] | None]:
    """Pool names per collection (lower-cased name); ``None`` means every pool (``Any``)."""
    out: dict[str, list[str] | None] = {ANY.lower(): None}
    for name, pools in catalog.pool_collections:
        out.setdefault(name.lower(), list(dict.fromkeys(pools)))
    return out


def _lookup(pools: dict[str, list[str] | None], name: str) -> list[str] | None:
    try:
        return pools[name.lower()]
    except KeyError:
        raise ValueError(f"unknown pool collection {name!r}") from None


def _is_disturbance(dtype: Column) -> Column:
    return dtype.isNotNull() & (dtype != "")


def _flux_weights(catalog: Catalog, counts_in: dict[str, dict[str, int]]) -> dict[tuple[str | None, str | None, bool], dict[str, int]]:
    """What a flux adds to each indicator, by its pools and whether it is a disturbance.

    ``counts_in`` gives the factors of each flux indicator of the catalog. The weight is the sum over all flux
    indicators that count the flux; 0 if they cancel. ``None`` stands for any pool that no collection lists.
    """
    pools = _collection_pools(catalog)
    every = [*dict.fromkeys(p for names in pools.values() for p in names or []), None]
    weights: dict[tuple[str | None, str | None, bool], dict[str, int]] = defaultdict(lambda: defaultdict(int))
    for f in catalog.fluxes:
        cause = normalise_cause(f.source)
        kinds = {COMBINED: (True, False), DISTURBANCE: (True,), ANNUAL_PROCESS: (False,)}.get(cause, ())
        ends = [every if names is None else names for names in (_lookup(pools, f.src), _lookup(pools, f.dst))]
        for indicator, factor in counts_in.get(f.name, {}).items():
            for key in [(s, d, kind) for s in ends[0] for d in ends[1] for kind in kinds]:
                weights[key][indicator] += factor
    return weights


def _known(pool: str, listed: set[str | None]) -> Column:
    """The pool's name if a collection lists it, else null."""
    return F.when(F.col(pool).isin(sorted(p for p in listed if p is not None)), F.col(pool))


def _sums_of_fluxes(spark: SparkSession, raw_fluxes: DataFrame, weights: dict[tuple[str | None, str | None, bool], dict[str, int]],
                    keys: list[str]) -> DataFrame:
    """(indicator, keys, flux_tc) of the fluxes by their weights, in one scan and one shuffle."""
    indicators = list(dict.fromkeys(name for row in weights.values() for name in row))
    columns = [q(k) for k in keys]
    if not indicators:
        return raw_fluxes.where(F.lit(False)).select(F.lit("").alias("indicator"), *columns, "flux_tc")
    lookup = weight_lookup(spark, weights, indicators, "_src string, _dst string, _dist boolean")
    facts = raw_fluxes.select(*columns, "flux_tc", _known("from_pool", {k[0] for k in weights}).alias("_from"),
                              _known("to_pool", {k[1] for k in weights}).alias("_to"),
                              _is_disturbance(F.col("disturbance_type")).alias("_is_dist"))
    matched = facts.join(catalog_broadcast(lookup), F.col("_from").eqNullSafe(F.col("_src")) & F.col("_to").eqNullSafe(F.col("_dst"))
                         & (F.col("_is_dist") == F.col("_dist")))
    sums = side_by_side(matched, columns, "flux_tc", len(indicators))
    return one_row_each(sums, columns, [{"indicator": name} for name in indicators], "flux_tc").select("indicator", *columns, "flux_tc")


def flat_flux_indicators(spark: SparkSession, raw_fluxes: DataFrame, catalog: Catalog,
                         classifiers: list[str]) -> DataFrame:
    """Carbon moved per indicator, key and disturbance type and code, keeping every sign.

    A row counts for an indicator when from_pool is one of its source collection's pool names
    and to_pool one of its sink's (``Any`` matches every value, null included) and its type fits
    the cause: Disturbance needs a non-empty type, Annual Process a null or empty one.
    """
    weights = _flux_weights(catalog, {f.name: {f.name: 1} for f in catalog.fluxes})
    return _sums_of_fluxes(spark, raw_fluxes, weights, [*flat_keys(classifiers), "disturbance_type", "disturbance_code"])


def _weighted_rollup(spark: SparkSession, rows: DataFrame, weights: dict[str, dict[str, int]], keys: list[str]) -> DataFrame:
    """Sum report rows into the indicators that each counts for, given by the name in its column ``indicator``."""
    indicators = list(dict.fromkeys(name for row in weights.values() for name in row))
    columns = [q(k) for k in keys]
    if not indicators:
        return rows.where(F.lit(False)).select("indicator", *columns, "flux_tc")
    lookup = weight_lookup(spark, {(k,): row for k, row in weights.items()}, indicators, "indicator string")
    sums = side_by_side(rows.join(catalog_broadcast(lookup), "indicator"), columns, "flux_tc", len(indicators))
    return one_row_each(sums, columns, [{"indicator": name} for name in indicators], "flux_tc").select("indicator", *columns, "flux_tc")


def flat_flux_aggregates(spark: SparkSession, flux: DataFrame, catalog: Catalog,
                         classifiers: list[str]) -> DataFrame:
    """Flat flux indicators summed per flux collection and key, over all disturbance types."""
    weights: dict[str, dict[str, int]] = defaultdict(dict)
    for name, members in catalog.flux_collections:
        for member in members:
            weights[member][name] = 1
    return _weighted_rollup(spark, flux, weights, flat_keys(classifiers))


def _signs_by_collection(catalog: Catalog) -> dict[str, dict[str, int]]:
    signs: dict[str, dict[str, int]] = defaultdict(dict)
    for (change, collection), sign in flat_stock_change_signs(catalog).items():
        signs[collection][change] = sign
    return signs


def flat_stock_changes(spark: SparkSession, aggregates: DataFrame, catalog: Catalog,
                       classifiers: list[str]) -> DataFrame:
    """Signed sums of flat flux collections per stock change and key."""
    return _weighted_rollup(spark, aggregates, _signs_by_collection(catalog), flat_keys(classifiers))


def flat_stock_changes_of_fluxes(spark: SparkSession, raw_fluxes: DataFrame, catalog: Catalog,
                                 classifiers: list[str]) -> DataFrame:
    """``flat_stock_changes`` straight from the fluxes: one scan and one shuffle.

    The flat rules are linear, so routes, collections and signs multiply into one weight per pool pair and
    kind of flux.
    """
    signs = _signs_by_collection(catalog)
    counts_in: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
    for collection, member in dict.fromkeys((name, m) for name, members in catalog.flux_collections for m in members):
        for change, sign in signs.get(collection, {}).items():
            counts_in[member][change] += sign
    return _sums_of_fluxes(spark, raw_fluxes, _flux_weights(catalog, counts_in), flat_keys(classifiers))


def flat_pool_indicators(spark: SparkSession, raw_pools: DataFrame, catalog: Catalog, spinup: Column,
                         classifiers: list[str]) -> DataFrame:
    """Carbon stock per pool indicator and key, grouped on the original year, then relabelled.

    Years -1 and 0 of one label therefore give two rows with the spin-up year.
    """
    pools = _collection_pools(catalog)
    every = [*dict.fromkeys(p for names in pools.values() for p in names or []), None]
    weights: dict[tuple[str | None], dict[str, int]] = defaultdict(dict)
    for name, coll in catalog.pool_indicators:
        names = _lookup(pools, coll)
        for pool in every if names is None else names:
            weights[(pool,)][name] = 1
    keys = flat_keys(classifiers)
    columns, indicators = [q(k) for k in keys], list(dict.fromkeys(name for row in weights.values() for name in row))
    if not indicators:
        return raw_pools.where(F.lit(False)).select(F.lit("").alias("indicator"), *columns, "pool_tc")
    lookup = weight_lookup(spark, weights, indicators, "_pool string")
    facts = raw_pools.select(*columns, _known("pool", {k[0] for k in weights}).alias("_known"), "pool_tc")
    matched = facts.join(catalog_broadcast(lookup), F.col("_known").eqNullSafe(F.col("_pool")))
    grouped = one_row_each(side_by_side(matched, columns, "pool_tc", len(indicators)), columns,
                           [{"indicator": name} for name in indicators], "pool_tc")
    return grouped.select("indicator", relabel_spinup(F.col("year"), spinup).alias("year"),
                          *[q(k) for k in keys[1:]], "pool_tc")


def flat_age_indicators(raw_ages: DataFrame, spinup: Column) -> DataFrame:
    """raw_ages row by row, year first, with spin-up years relabelled."""
    others = [c for c in raw_ages.columns if c != "year"]
    return raw_ages.select(relabel_spinup(F.col("year"), spinup).alias("year"), *[q(c) for c in others])


def flat_error_indicators(raw_errors: DataFrame) -> DataFrame:
    """The flat error table, unchanged."""
    return raw_errors.select(*[q(c) for c in raw_errors.columns])


def flat_disturbance_fluxes(raw_fluxes: DataFrame) -> DataFrame:
    """Rows with a non-empty type; the two ages renamed pre/post and moved last."""
    rest = [c for c in raw_fluxes.columns if c not in ("age_range", "age_range_previous")]
    return (raw_fluxes.where(_is_disturbance(F.col("disturbance_type")))
            .select(*[q(c) for c in rest], F.col("age_range_previous").alias("pre_dist_age_range"),
                    F.col("age_range").alias("post_dist_age_range")))


def flat_disturbance_indicators(raw_disturbances: DataFrame, raw_fluxes: DataFrame) -> DataFrame:
    """Each event row with the summed carbon of its key and its carbon per hectare.

    Sums are per (D, age_range, age_range_previous); events match null-safe on D and exactly on
    both ages, so a null age matches nothing. Events are not pre-aggregated: identical event
    rows each receive the full sum.
    """
    d_cols = disturbance_key(raw_fluxes)
    sums = (raw_fluxes.where(_is_disturbance(F.col("disturbance_type")))
            .groupBy(*[q(c) for c in d_cols], "age_range", "age_range_previous")
            .agg(F.sum("flux_tc").alias("dist_carbon")))
    ev, sm = raw_disturbances.alias("ev"), sums.alias("sm")
    cond = None
    for c in d_cols:
        part = F.col(f"ev.`{c}`").eqNullSafe(F.col(f"sm.`{c}`"))
        cond = part if cond is None else cond & part
    for c in ("age_range", "age_range_previous"):
        part = F.col(f"ev.{c}") == F.col(f"sm.{c}")
        cond = part if cond is None else cond & part
    joined = ev.join(sm, cond)
    return joined.select(*[F.col(f"ev.`{c}`").alias(c) for c in d_cols],
                         F.col("ev.age_range_previous").alias("pre_dist_age_range"),
                         F.col("ev.age_range").alias("post_dist_age_range"),
                         F.col("ev.area").alias("dist_area"), F.col("sm.dist_carbon"),
                         per_hectare(F.col("sm.dist_carbon"), F.col("ev.area")).alias("dist_carbon_per_ha"))


def flat_total_disturbed_areas(raw_disturbances: DataFrame, d_cols: list[str]) -> DataFrame:
    """Event area per D, with no filter; ages are not part of the key."""
    return raw_disturbances.groupBy(*[q(c) for c in d_cols]).agg(F.sum("area").alias("dist_area"))
