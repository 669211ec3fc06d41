"""Incremental maintenance of stored reports: per-batch upserts and per-year refreshes.

Both rely on Parquet's dynamic partition overwrite: a write replaces exactly the partitions
present in the new rows and leaves all others as they are, so a repeated write of the same
rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.operators import star as st
from carbonbook.sources.catalog import Catalog
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import StarTables


def replace_partitions(df: DataFrame, target: str, partition_by: list[str], replaces: list[tuple] = ()) -> None:
    """Replace the partitions of ``target`` present in ``df`` and those in ``replaces``; other partitions stay."""
    folder, name = target.rstrip("/").rsplit("/", 1)
    ReportSink(df.sparkSession, folder, partition_by, replaces=replaces).write(name, df, read_back=False)


def read_partitioned(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target).select(*[f"`{c}`" for c in columns])


def merge_batch_report(report: DataFrame, target: str, batch_col: str = "batch", batch: int | None = None) -> None:
    """Upsert one batch's report rows into a shared table partitioned by ``batch_col``.

    Every earlier row of that batch is replaced; rows of other batches are untouched. With ``batch``
    given, a report without rows empties that batch.
    """
    replace_partitions(report, target, [batch_col], [] if batch is None else [(batch,)])


def refresh_report_years(spark: SparkSession, star: StarTables, catalog: Catalog, new_fluxes: DataFrame,
                         target: str) -> DataFrame:
    """Recompute the stock-change report for the years of newly arrived flux rows only.

    ``star`` holds all flux rows, the new ones included. The years come from the new rows'
    location labels; only fluxes of locations in those years are read again, and the stored
    report (partitioned by year) gets exactly those years replaced. Returns the stored report.
    """
    p = star.part
    labels = st.location_labels(star)
    years = (new_fluxes.select(*p, "locationdimid").join(labels.select(*p, "locationdimid", "year"),
                                                         [*p, "locationdimid"])
             .select(*p, "year").distinct())
    locations = labels.join(years, [*p, "year"], "left_semi").select(*p, "locationdimid")
    scoped = star.with_tables(fluxes=star.fluxes.join(locations, [*p, "locationdimid"], "left_semi"))
    changes = st.stock_changes_of_fluxes(spark, scoped, catalog)
    # One row a simulated year; some may have no stratum with a positive total any more.
    replace_partitions(changes, target, [*p, "year"], [tuple(row) for row in years.collect()])
    return read_partitioned(spark, target, changes.columns)


def store_report_by_year(report: DataFrame, target: str, part: list[str] = ()) -> None:
    """Write a full report partitioned by year, as ``refresh_report_years`` maintains it."""
    report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*part, "year").parquet(target)


def with_batch(df: DataFrame, batch: int, batch_col: str = "batch") -> DataFrame:
    return df.withColumn(batch_col, F.lit(batch).cast("int"))
