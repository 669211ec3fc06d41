"""Star-schema input: the simulator's fact and dimension tables.

Facts (``fluxes``, ``pools``, ``agearea``) point at a location, which points at a classifier set, a
date, a land class and an age class. Disturbance events link a location to the location before
the event. The classifier columns are discovered at run time from ``classifiersetdimension``.

Every table may carry extra partition columns (``part``), such as ``batch``: then each value of
those columns is an independent run whose ids never join another run's rows. ``pooldimension`` is
shared by all runs and carries no partition column.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

REQUIRED_TABLES = (
    "classifiersetdimension", "datedimension", "landclassdimension", "ageclassdimension",
    "locationdimension", "pooldimension", "pools", "fluxes", "disturbancedimension",
    "disturbancetypedimension", "agearea",
)
OPTIONAL_TABLES = ("errordimension", "locationerrordimension")

# Report column names that a classifier may not take (compared ignoring case).
RESERVED_COLUMNS = (
    "year", "indicator", "area", "age_range", "land_class", "unfccc_land_class",
    "disturbance_code", "disturbance_type", "flux_tc", "pool_tc", "dist_area", "dist_carbon",
    "dist_carbon_per_ha", "from_pool", "to_pool",
)


class ClassifierNameError(ValueError):
    """A classifier column would collide with a report column."""


def discover_classifiers(classifiersetdimension: DataFrame, part: list[str] | tuple = ()) -> list[str]:
    """Classifier columns: every column except ``id`` and ``jobid`` (ignoring case), in table order.

    Raises ``ClassifierNameError`` when a name equals a report column, or a classifier name
    followed by ``_previous``, ignoring case. No job runs: only the schema is read.
    """
    skip = {"id", "jobid"} | {p.lower() for p in part}
    names = [c for c in classifiersetdimension.columns if c.lower() not in skip]
    check_classifier_names(names)
    return names


def check_classifier_names(names: list[str]) -> None:
    lowered = [n.lower() for n in names]
    reserved = set(RESERVED_COLUMNS) | {f"{n}_previous" for n in lowered}
    for name in names:
        if name.lower() in reserved:
            raise ClassifierNameError(f"classifier {name!r} clashes with a report column")
    if len(set(lowered)) != len(lowered):
        raise ClassifierNameError(f"classifier names repeat ignoring case: {names}")


@dataclass(frozen=True)
class StarTables:
    """The star tables of one or more runs, with the discovered classifiers."""

    tables: dict[str, DataFrame]
    classifiers: list[str]
    part: list[str] = field(default_factory=list)

    def __getattr__(self, name: str) -> DataFrame:
        tables = object.__getattribute__(self, "tables")
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def has(self, name: str) -> bool:
        return name in self.tables

    def only_required(self) -> "StarTables":
        """Without the error tables."""
        return replace(self, tables={name: self.tables[name] for name in REQUIRED_TABLES})

    def with_tables(self, **changes: DataFrame) -> "StarTables":
        return replace(self, tables={**self.tables, **changes})


def star_from_tables(tables: dict[str, DataFrame], part: list[str] | tuple = ()) -> StarTables:
    """Wrap already-loaded DataFrames, checking that the required tables are present."""
    missing = [t for t in REQUIRED_TABLES if t not in tables]
    if missing:
        raise ValueError(f"star tables missing: {missing}")
    classifiers = discover_classifiers(tables["classifiersetdimension"], part)
    return StarTables(dict(tables), classifiers, list(part))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where there is none; a table that cannot be read raises an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_star(spark: SparkSession, source: str, *, fmt: str = "parquet", schema: str | None = None,
              jdbc_options: dict | None = None, fact_partitions: int | None = None) -> StarTables:
    """Open the star tables.

    ``fmt="parquet"``: ``source`` is a folder holding ``<table>.parquet`` for each table.
    ``fmt="table"``: ``source`` is a catalog database (or ``None`` prefix) holding the tables.
    ``fmt="jdbc"``: ``source`` is a JDBC URL; fact tables are read in ``fact_partitions``
    parallel ranges of ``locationdimid`` when given.
    The optional error tables are opened when present.
    """
    if fmt not in ("parquet", "table", "jdbc"):
        raise ValueError(f"unknown star format {fmt!r}")

    def open_one(name: str) -> DataFrame | None:
        if fmt == "parquet":
            return read_if_present(spark, f"{source.rstrip('/')}/{name}.parquet")
        if fmt == "table":
            qualified = f"{source}.{name}" if source else name
            return spark.table(qualified) if spark.catalog.tableExists(qualified) else None
        return _read_jdbc(spark, source, name, schema, jdbc_options or {}, fact_partitions)

    names = REQUIRED_TABLES + OPTIONAL_TABLES
    # Opening a table lists its files and reads a footer; do the thirteen in parallel.
    with ThreadPoolExecutor(max_workers=8) as pool:
        opened = dict(zip(names, pool.map(open_one, names)))
    tables: dict[str, DataFrame] = {}
    for name in names:
        df = opened[name]
        if df is None:
            if name in REQUIRED_TABLES:
                raise ValueError(f"star table {name} not found in {source}")
            continue
        tables[name] = df
    return star_from_tables(tables)


def _read_jdbc(spark: SparkSession, url: str, name: str, schema: str | None, options: dict,
               fact_partitions: int | None) -> DataFrame | None:
    table = f"{schema}.{name}" if schema else name
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", options.get("fetchsize", 50000))
    for k, v in options.items():
        reader = reader.option(k, v)
    if fact_partitions and name in ("fluxes", "pools", "agearea"):
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"select min(locationdimid) lo, max(locationdimid) hi from {table}")
                  .options(**options).load().first())
        if bounds is not None and bounds[0] is not None:
            reader = (reader.option("partitionColumn", "locationdimid")
                      .option("lowerBound", int(bounds[0])).option("upperBound", int(bounds[1]) + 1)
                      .option("numPartitions", fact_partitions))
    try:
        return reader.load()
    except Exception as exc:  # a missing optional table surfaces as a driver error
        if name in OPTIONAL_TABLES:
            return None
        raise ValueError(f"cannot read {table} from {url}: {exc}") from exc


# The id that each table's rows have, and the columns that refer to rows of the same run. Pool ids are shared.
RUN_IDS = {
    "classifiersetdimension": ("id",), "datedimension": ("id",), "landclassdimension": ("id",), "ageclassdimension": ("id",),
    "locationdimension": ("id", "classifiersetdimid", "datedimid", "landclassdimid", "ageclassdimid"),
    "disturbancetypedimension": ("id",),
    "disturbancedimension": ("id", "locationdimid", "previouslocationdimid", "disturbancetypedimid"),
    "fluxes": ("locationdimid", "disturbancedimid"), "pools": ("locationdimid",), "agearea": ("locationdimid", "ageclassdimid"),
    "errordimension": ("id",), "locationerrordimension": ("locationdimid", "errordimid"),
}


def merge_runs(star: StarTables) -> StarTables:
    """One run out of several that are parts of one landscape, although their ids collide.

    With n runs, id x of the k-th becomes n * x + k, so equal ids of two runs differ and references stay
    within their run, dangling ones too. An id that no longer fits a long is an error.
    """
    runs = sorted(star.classifiersetdimension.select(*star.part).distinct().collect())
    number = F.lit(None).cast("long")
    for k, values in enumerate(runs):
        same = reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(star.part, values)])
        number = F.when(same, k).otherwise(number)
    merged = {name: table.withColumns({c: F.col(c).cast("long") * len(runs) + number for c in RUN_IDS[name]}).drop(*star.part)
              for name, table in star.tables.items() if name in RUN_IDS}
    return star_from_tables({**star.tables, **merged})
