"""Flat input: denormalised tables whose facts carry their labels inline.

``raw_ages`` is required; ``raw_pools``, ``raw_fluxes``, ``raw_disturbances`` and ``raw_errors``
are optional. Classifiers are every column of ``raw_ages`` except year, unfccc_land_class,
age_range and area, in table order.

``star_to_flat`` builds the first four tables from star tables, so that a star run can be
reported, and reconciled, through the flat pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.functions.joins import busy_keys, join_busy, join_optional
from carbonbook.functions.labels import previous, q
from carbonbook.operators.star import location_labels
from carbonbook.sources.star import StarTables, check_classifier_names, read_if_present

FLAT_TABLES = ("raw_ages", "raw_pools", "raw_fluxes", "raw_disturbances", "raw_errors")
_AGE_FIXED = {"year", "unfccc_land_class", "age_range", "area"}
# raw_fluxes columns that are not part of the disturbance key D.
_NOT_D = {"age_range", "age_range_previous", "flux_tc", "from_pool", "to_pool"}


@dataclass(frozen=True)
class FlatTables:
    tables: dict[str, DataFrame]
    classifiers: list[str]

    def get(self, name: str) -> DataFrame | None:
        return self.tables.get(name)

    def has(self, name: str) -> bool:
        return name in self.tables


def flat_classifiers(raw_ages: DataFrame) -> list[str]:
    names = [c for c in raw_ages.columns if c not in _AGE_FIXED]
    check_classifier_names(names)
    return names


def disturbance_key(raw_fluxes: DataFrame) -> list[str]:
    """D: every raw_fluxes column except the ages, the pools and flux_tc, in table order."""
    return [c for c in raw_fluxes.columns if c not in _NOT_D]


def flat_from_tables(tables: dict[str, DataFrame]) -> FlatTables:
    present = {k: v for k, v in tables.items() if k in FLAT_TABLES and v is not None}
    classifiers = flat_classifiers(present["raw_ages"]) if "raw_ages" in present else []
    return FlatTables(present, classifiers)


def read_flat(spark: SparkSession, source: str, fmt: str = "parquet") -> FlatTables:
    """Open whichever flat tables exist: ``<source>/<table>.parquet`` or catalog tables."""
    tables: dict[str, DataFrame] = {}
    for name in FLAT_TABLES:
        if fmt == "parquet":
            table = read_if_present(spark, f"{source.rstrip('/')}/{name}.parquet")
            if table is not None:
                tables[name] = table
        elif fmt == "table":
            qualified = f"{source}.{name}" if source else name
            if spark.catalog.tableExists(qualified):
                tables[name] = spark.table(qualified)
        else:
            raise ValueError(f"unknown flat format {fmt!r}")
    return flat_from_tables(tables)


def _prev_labels(star: StarTables) -> DataFrame:
    return location_labels(star).select(
        *star.part, F.col("locationdimid").alias("previouslocationdimid"),
        *[q(c).alias(previous(c)) for c in star.classifiers],
        F.col("unfccc_land_class").alias("unfccc_land_class_previous"),
        F.col("age_range").alias("age_range_previous"))


def _types(star: StarTables) -> DataFrame:
    return star.disturbancetypedimension.select(
        *star.part, F.col("id").alias("_cb_dt"), F.col("disturbancetypename").alias("disturbance_type"),
        F.col("disturbancetype").cast("int").alias("disturbance_code"))


def raw_ages(star: StarTables) -> DataFrame:
    """One labelled row per age-area record with a known age class, in any year."""
    p, C = star.part, star.classifiers
    classes = star.ageclassdimension.select(*p, F.col("id").alias("ageclassdimid"))
    rows = (star.agearea.join(classes, [*p, "ageclassdimid"], "left_semi")
            .select(*p, "locationdimid", F.col("area").cast("double").alias("_a"))
            .join(location_labels(star), [*p, "locationdimid"]))
    return rows.select(*p, "year", *[q(c) for c in C], "unfccc_land_class", "age_range", F.col("_a").alias("area"))


def raw_pools(star: StarTables) -> DataFrame:
    """One labelled row per pool record whose pool exists, in any year."""
    p, C = star.part, star.classifiers
    names = star.pooldimension.select(F.col("id").alias("poolid"), F.col("poolname").alias("pool"))
    rows = star.pools.join(names, "poolid").join(location_labels(star), [*p, "locationdimid"])
    return rows.select(*p, "year", *[q(c) for c in C], "unfccc_land_class", "age_range", "pool",
                       F.col("poolvalue").cast("double").alias("pool_tc"))


def raw_fluxes(star: StarTables) -> DataFrame:
    """Each labelled flux with pool names, event type and the pre-event state.

    Rows of an existing event take the previous location's labels (null when unlabelled) and
    the event type (null when missing). Other rows have all of these null, except that annual
    rows (no event id) of module 1 get the empty type ``''``.
    """
    p, C = star.part, star.classifiers
    src = star.pooldimension.select(F.col("id").alias("poolsrcdimid"), F.col("poolname").alias("from_pool"))
    dst = star.pooldimension.select(F.col("id").alias("pooldstdimid"), F.col("poolname").alias("to_pool"))
    events = star.disturbancedimension.select(
        *p, F.col("id").alias("disturbancedimid"), "previouslocationdimid",
        F.col("disturbancetypedimid").alias("_cb_dt"), F.lit(True).alias("_cb_event"))
    # Events take their type and previous labels first, so the fluxes meet them in one join. That join comes before
    # the fluxes have labels of their own: it moves ids and numbers only.
    events = (events.join(_prev_labels(star), [*p, "previouslocationdimid"], "left")
              .join(_types(star), [*p, "_cb_dt"], "left").drop("previouslocationdimid", "_cb_dt"))
    rows = join_optional(star.fluxes.join(src, "poolsrcdimid").join(dst, "pooldstdimid"), events, [*p, "disturbancedimid"],
                         "disturbancedimid", ["locationdimid", "poolsrcdimid", "pooldstdimid", "fluxvalue"])
    # Every flux keeps its own row, so those of a busy location cannot be summed before the join.
    rows = join_busy(rows, location_labels(star), [*p, "locationdimid"], "locationdimid", busy_keys(star.fluxes, "locationdimid"),
                     ["disturbancedimid", "poolsrcdimid", "pooldstdimid", "fluxvalue"])
    dtype = (F.when(F.col("_cb_event"), F.col("disturbance_type"))
             .when(F.col("disturbancedimid").isNull() & (F.col("moduleinfodimid") == 1), F.lit("")))
    return rows.select(*p, "year", *[q(c) for c in C], "unfccc_land_class",
                       *[q(previous(c)) for c in C], "unfccc_land_class_previous",
                       dtype.alias("disturbance_type"), "disturbance_code", "age_range", "age_range_previous",
                       "from_pool", "to_pool", F.col("fluxvalue").cast("double").alias("flux_tc"))


def raw_disturbances(star: StarTables) -> DataFrame:
    """Each event whose current and previous locations are labelled and whose type exists."""
    p, C = star.part, star.classifiers
    events = star.disturbancedimension.select(
        *p, "locationdimid", "previouslocationdimid", F.col("disturbancetypedimid").alias("_cb_dt"),
        F.col("area").cast("double").alias("_a"))
    rows = (events.join(_types(star), [*p, "_cb_dt"])
            .join(location_labels(star), [*p, "locationdimid"])
            .join(_prev_labels(star), [*p, "previouslocationdimid"]))
    return rows.select(*p, "year", *[q(c) for c in C], "unfccc_land_class",
                       *[q(previous(c)) for c in C], "unfccc_land_class_previous",
                       "disturbance_type", "disturbance_code", "age_range", "age_range_previous",
                       F.col("_a").alias("area"))


def star_to_flat(star: StarTables) -> FlatTables:
    """The flat tables of a star run: raw_ages, raw_pools, raw_fluxes and raw_disturbances."""
    return flat_from_tables({
        "raw_ages": raw_ages(star), "raw_pools": raw_pools(star),
        "raw_fluxes": raw_fluxes(star), "raw_disturbances": raw_disturbances(star),
    })
