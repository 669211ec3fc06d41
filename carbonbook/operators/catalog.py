"""Catalog expansion: the small lookup tables that route facts to indicators.

Every lookup here is built from the catalog (a few hundred names) and, for pools, joined to
``pooldimension`` by exact pool name. Ids follow catalog order, starting at 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.sources.catalog import (
    ANNUAL_PROCESS, ANY, CAUSES, COMBINED, DISTURBANCE, Catalog,
)

_CAUSE_BY_LOWER = {c.lower(): c for c in (ANNUAL_PROCESS, DISTURBANCE, COMBINED)}


class CatalogError(ValueError):
    """The catalog names something that does not exist, in a way that would change the reports."""


def normalise_cause(cause: str) -> str:
    """Canonical cause name; ``Any`` means ``Combined``. Raises on an unknown cause."""
    low = cause.strip().lower()
    if low == ANY.lower():
        return COMBINED
    if low in _CAUSE_BY_LOWER:
        return _CAUSE_BY_LOWER[low]
    raise CatalogError(f"unknown flux cause {cause!r}")


def _unique(names: list[str]) -> list[str]:
    return list(dict.fromkeys(names))


def pool_collection_names(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """(pool_collection_id, pool_collection, pool_name) for the catalog's own collections, ids 2.."""
    rows = [(i + 2, name, pool)
            for i, (name, pools) in enumerate(catalog.pool_collections)
            for pool in _unique(pools)]
    return spark.createDataFrame(rows, "pool_collection_id int, pool_collection string, pool_name string")


def pool_membership(spark: SparkSession, catalog: Catalog, pooldimension: DataFrame) -> DataFrame:
    """Resolve each pool collection to pool ids; collection ``Any`` (id 1) holds every pool.

    Listed names absent from the pool table are ignored and a name listed twice counts once.
    """
    pools = pooldimension.select(F.col("id").cast("bigint").alias("pool_id"),
                                 F.col("poolname").alias("pool_name"))
    named = (F.broadcast(pool_collection_names(spark, catalog))
             .join(pools, "pool_name")
             .select("pool_collection_id", "pool_collection", "pool_id", "pool_name"))
    every = pools.select(F.lit(1).alias("pool_collection_id"), F.lit(ANY).alias("pool_collection"),
                         "pool_id", "pool_name")
    return every.unionByName(named)


def flux_indicator_table(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """(flux_indicator_id, indicator, cause, src_collection, dst_collection) in catalog order."""
    rows = [(i + 1, f.name, normalise_cause(f.source), f.src, f.dst) for i, f in enumerate(catalog.fluxes)]
    return spark.createDataFrame(
        rows, "flux_indicator_id int, indicator string, cause string, src_collection string, "
              "dst_collection string")


def flux_routes(spark: SparkSession, catalog: Catalog, membership: DataFrame) -> DataFrame:
    """Each flux indicator with its cause and every (source pool, sink pool) pair it counts.

    Collection names match ignoring case; an indicator whose collections resolve to no pool has
    no rows.
    """
    ind = (flux_indicator_table(spark, catalog)
           .withColumn("_src", F.lower("src_collection")).withColumn("_dst", F.lower("dst_collection")))
    mem = membership.select(F.lower("pool_collection").alias("_coll"), "pool_id")
    src = mem.withColumnRenamed("pool_id", "src_pool_id").withColumnRenamed("_coll", "_src")
    dst = mem.withColumnRenamed("pool_id", "dst_pool_id").withColumnRenamed("_coll", "_dst")
    # The indicator list and its source pools are catalog-sized: broadcast them, stream the pools.
    with_src = src.join(F.broadcast(ind), "_src")
    return (dst.join(F.broadcast(with_src), "_dst")
            .select("flux_indicator_id", "indicator", "cause", "src_pool_id", "dst_pool_id"))


def _collection_member_rows(catalog: Catalog) -> list[tuple[int, str, int, str]]:
    ids = {}
    for i, f in enumerate(catalog.fluxes):
        ids.setdefault(f.name, i + 1)
    return [(i + 1, name, ids[m], m)
            for i, (name, members) in enumerate(catalog.flux_collections)
            for m in _unique(members) if m in ids]


def flux_collection_members(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """(flux_indicator_collection_id, flux_collection, flux_indicator_id, indicator).

    Members match flux indicators by exact name; unknown members are ignored and a repeated
    member counts once.
    """
    return spark.createDataFrame(
        _collection_member_rows(catalog), "flux_indicator_collection_id int, flux_collection string, flux_indicator_id int, "
                                          "indicator string")


def flux_collection_weights(catalog: Catalog) -> tuple[dict[int, dict[int, int]], list[dict]]:
    """For each flux indicator id, the places of the collections it belongs to; and those collections, in order."""
    weights: dict[int, dict[int, int]] = {}
    for collection, _, flux, _ in _collection_member_rows(catalog):
        weights.setdefault(flux, {})[collection - 1] = 1
    return weights, [{"flux_indicator_collection_id": i + 1, "indicator": name} for i, (name, _) in enumerate(catalog.flux_collections)]


def _collection_ids(catalog: Catalog) -> dict[str, int]:
    ids: dict[str, int] = {}
    for i, (name, _) in enumerate(catalog.flux_collections):
        ids.setdefault(name, i + 1)
    return ids


def _sign(key: str) -> int | None:
    return {"+": 1, "-": -1}.get(key.strip())


def _stock_change_rows(catalog: Catalog) -> list[tuple[str, str, int, int]]:
    ids = _collection_ids(catalog)
    rows = []
    for name, terms in catalog.stock_changes:
        for key, members in terms:
            sign = _sign(key)
            if sign is None:
                continue
            rows += [(name, m, ids[m], sign) for m in members if m in ids]
    return list(dict.fromkeys(rows))


def stock_change_terms(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Signed flux-collection terms of each stock change, as the star reports use them.

    One row per distinct (stock change, collection, sign). A collection under both signs gives
    two rows, which cancel.
    """
    return spark.createDataFrame(
        _stock_change_rows(catalog),
        "indicator string, flux_collection string, flux_indicator_collection_id int, sign int")


def stock_change_weights(catalog: Catalog) -> tuple[dict[int, dict[int, int]], list[dict]]:
    """For each flux collection id, its sign in the stock changes it is a term of; and those stock changes, in order.

    A collection under both signs has weight 0.
    """
    names = _unique([name for name, _ in catalog.stock_changes])
    weights: dict[int, dict[int, int]] = {}
    for name, _, collection, sign in _stock_change_rows(catalog):
        row = weights.setdefault(collection, {})
        row[names.index(name)] = row.get(names.index(name), 0) + sign
    return weights, [{"indicator": name} for name in names]


def flat_stock_change_signs(catalog: Catalog) -> dict[tuple[str, str], int]:
    """Sign of each (stock change, flux collection) as the flat reports use it: the first-listed sign wins."""
    ids = _collection_ids(catalog)
    signs: dict[tuple[str, str], int] = {}
    for name, terms in catalog.stock_changes:
        for key, members in terms:
            sign = _sign(key)
            if sign is None:
                continue
            for m in members:
                if m in ids:
                    signs.setdefault((name, m), sign)
    return signs


def flat_stock_change_terms(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Signed terms as the flat reports use them, one row per stock change and flux collection."""
    return spark.createDataFrame([(*term, sign) for term, sign in flat_stock_change_signs(catalog).items()],
                                 "indicator string, flux_collection string, sign int")


def pool_indicator_table(spark: SparkSession, catalog: Catalog) -> DataFrame:
    rows = [(i + 1, name, coll) for i, (name, coll) in enumerate(catalog.pool_indicators)]
    return spark.createDataFrame(rows, "indicator_id int, indicator string, collection string")


def pool_indicator_members(spark: SparkSession, catalog: Catalog, membership: DataFrame) -> DataFrame:
    """(indicator_id, indicator, pool_collection, pool_id): each pool indicator's pools."""
    ind = pool_indicator_table(spark, catalog).withColumn("_coll", F.lower("collection"))
    mem = membership.select(F.lower("pool_collection").alias("_coll"), "pool_collection", "pool_id")
    return mem.join(F.broadcast(ind), "_coll").select("indicator_id", "indicator", "pool_collection", "pool_id")


# Problems that stop a compile: they would silently drop or misroute indicators.
FATAL_PROBLEMS = ("unknown_collection", "unknown_cause", "unknown_sign")


def static_problems(catalog: Catalog) -> list[tuple[str, str, str, str]]:
    """Problems found by comparing the catalog with itself: every kind except unknown_pool."""
    collections = {name.lower() for name, _ in catalog.pool_collections} | {ANY.lower()}
    flux_names = {f.name for f in catalog.fluxes}
    flux_colls = {name for name, _ in catalog.flux_collections}
    causes = {c.lower() for c in CAUSES}
    rows: list[tuple[str, str, str, str]] = []
    for f in catalog.fluxes:
        for coll in (f.src, f.dst):
            if coll.lower() not in collections:
                rows.append(("unknown_collection", "fluxes", f.name, coll))
        if f.source.strip().lower() not in causes:
            rows.append(("unknown_cause", "fluxes", f.name, f.source))
    for name, coll in catalog.pool_indicators:
        if coll.lower() not in collections:
            rows.append(("unknown_collection", "pool_indicators", name, coll))
    for name, members in catalog.flux_collections:
        rows += [("unknown_flux", "flux_collections", name, m) for m in members if m not in flux_names]
    for name, terms in catalog.stock_changes:
        signed: dict[int, set[str]] = {1: set(), -1: set()}
        for key, members in terms:
            sign = _sign(key)
            if sign is None:
                rows.append(("unknown_sign", "stock_changes", name, key))
                continue
            signed[sign].update(members)
            rows += [("unknown_flux_collection", "stock_changes", name, m)
                     for m in members if m not in flux_colls]
        rows += [("both_signs", "stock_changes", name, m) for m in sorted(signed[1] & signed[-1])]
    return list(dict.fromkeys(rows))


def catalog_problems(spark: SparkSession, catalog: Catalog, pooldimension: DataFrame) -> DataFrame:
    """One row per problem: (kind, section, entry, item).

    Kinds: unknown_pool, unknown_collection, unknown_flux, unknown_flux_collection,
    unknown_cause, unknown_sign and both_signs. The pool check joins the listed names to
    ``pooldimension``; the rest compares the catalog with itself.
    """
    schema = "kind string, section string, entry string, item string"
    static = spark.createDataFrame(static_problems(catalog), schema)
    listed = pool_collection_names(spark, catalog)
    unknown_pools = (listed.join(pooldimension.select(F.col("poolname").alias("pool_name")),
                                 "pool_name", "left_anti")
                     .select(F.lit("unknown_pool").alias("kind"), F.lit("pool_collections").alias("section"),
                             F.col("pool_collection").alias("entry"), F.col("pool_name").alias("item")))
    return static.unionByName(unknown_pools).distinct()


def validate_catalog(catalog: Catalog) -> None:
    """Raise ``CatalogError`` on a fatal problem. The check reads the catalog only; no job runs."""
    fatal = [p for p in static_problems(catalog) if p[0] in FATAL_PROBLEMS]
    if fatal:
        listed = "; ".join(f"{kind} {section}/{entry}: {item}" for kind, section, entry, item in fatal)
        raise CatalogError(f"catalog problems: {listed}")
