"""Writing and copying report tables.

A target is one of:

* a folder path: each table is ``<folder>/<name>`` in Parquet;
* ``table:<database>``: each table is a catalog table ``<database>.<name>``;
* ``jdbc:...``: a JDBC URL; each table is written with ``batchsize`` rows per round trip.

Every write replaces the table in full, so a rerun (also after a stop half way) leaves the same
tables. With partition columns (such as ``batch``), only the partitions present in the new rows
are replaced and all others stay. A sink that is told which partitions it ``replaces`` also empties those
without new rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from carbonbook.sources.star import read_if_present

# What the reports measure; a report's total sums the first of these columns that it has.
MEASURES = ("flux_tc", "pool_tc", "dist_area", "area")


class ReportSink:
    """Writes report tables to one target and reads them back for later stages.

    A ``suffix``, such as a batch number, is added to each table's name in the target only. ``replaces`` lists
    the values of the partition columns that each write replaces; by default those in the new rows.
    """

    def __init__(self, spark: SparkSession, target: str, partition_by: list[str] | tuple = (),
                 jdbc_options: dict | None = None, schema: str | None = None, suffix: str = "",
                 replaces: list[tuple] = ()):
        self.spark = spark
        self.target = target
        self.partition_by = list(partition_by)
        self.jdbc_options = dict(jdbc_options or {})
        self.schema = schema
        self.suffix = suffix
        self.replaces = list(replaces)
        self.written: list[str] = []

    def _kind(self) -> str:
        if self.target.startswith("jdbc:"):
            return "jdbc"
        if self.target.startswith("table:"):
            return "table"
        return "parquet"

    def location(self, name: str) -> str:
        kind = self._kind()
        name += self.suffix
        if kind == "parquet":
            base = self.target.rstrip("/")
            return f"{base}/{self.schema}/{name}" if self.schema else f"{base}/{name}"
        if kind == "table":
            db = self.target[len("table:"):]
            return f"{db}.{name}" if db else name
        return f"{self.schema}.{name}" if self.schema else name

    def write(self, name: str, df: DataFrame, read_back: bool = True) -> DataFrame | None:
        """Replace table ``name`` with ``df``; return the written table, columns in ``df`` order."""
        kind, loc = self._kind(), self.location(name)
        if kind == "jdbc":
            opts = {"batchsize": "10000", **self.jdbc_options, "truncate": "false"}
            df.write.mode("overwrite").options(**opts).jdbc(self.target, loc)
        else:
            seen = Observation()
            if self.replaces:
                df = df.observe(seen, F.collect_set(F.struct(*self.partition_by)).alias("written"))
            writer = df.write.mode("overwrite")
            if self.partition_by:
                writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by)
            if kind == "parquet":
                writer.parquet(loc)
            else:
                self._save_table(writer, df, loc)
            if self.replaces:
                written = {tuple(row) for row in seen.get["written"]}
                for values in self.replaces:
                    if values not in written:
                        self._empty_partition(df, loc, dict(zip(self.partition_by, values)))
        self.written.append(name)
        return self.read(name, df.columns) if read_back else None

    def _empty_partition(self, like: DataFrame, loc: str, values: dict[str, object]) -> None:
        if self._kind() == "table":
            named = ", ".join(f"`{k}` = {v!r}" for k, v in values.items())
            self.spark.sql(f"ALTER TABLE {loc} DROP IF EXISTS PARTITION ({named})")
        else:
            folder = "/".join([loc, *(f"{k}={v}" for k, v in values.items())])
            like.drop(*values).limit(0).write.mode("overwrite").parquet(folder)

    def _save_table(self, writer, df: DataFrame, loc: str) -> None:
        if self.partition_by and self.spark.catalog.tableExists(loc):
            df = df.select(*[f"`{c}`" for c in self.spark.table(loc).columns])  # values go in by position
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(loc, overwrite=True)
        else:
            writer.saveAsTable(loc)

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        kind, loc = self._kind(), self.location(name)
        if kind == "parquet":
            df = self.spark.read.parquet(loc)
        elif kind == "table":
            df = self.spark.table(loc)
        else:
            df = self.spark.read.options(**self.jdbc_options).jdbc(self.target, loc)
        return df.select(*[f"`{c}`" for c in columns]) if columns else df

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except AnalysisException:
            return False

    def open(self, name: str) -> DataFrame | None:
        """A stored table, or None where there is none. Files may also be called ``<name>.parquet``."""
        kind, loc = self._kind(), self.location(name)
        if kind == "table":
            return self.spark.table(loc) if self.spark.catalog.tableExists(loc) else None
        if kind == "parquet":
            found = read_if_present(self.spark, loc)
            return found if found is not None else read_if_present(self.spark, f"{loc}.parquet")
        raise ValueError("stored runs are opened from folders or catalog databases")

    def names(self) -> list[str]:
        """The tables of a folder or catalog database, sorted by name."""
        kind = self._kind()
        if kind == "table":
            found = [t.name for t in self.spark.catalog.listTables(self.target[len("table:"):] or None) if not t.isTemporary]
        elif kind == "parquet":
            jvm = self.spark.sparkContext._jvm
            folder = jvm.org.apache.hadoop.fs.Path("/".join(filter(None, [self.target.rstrip("/"), self.schema])))
            files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            found = [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()]
        else:
            raise ValueError("name the tables to read from a JDBC source")
        return sorted(found)

    def counts(self, names: list[str] | None = None) -> DataFrame:
        """(report, rows) per written table, counted from the stored tables."""
        names = names if names is not None else self.written
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("report"), F.col("rows").cast("bigint").alias("rows"))
                 for n in names]
        if not parts:
            return self.spark.createDataFrame([], "report string, rows bigint")
        return reduce(DataFrame.unionByName, parts)

    def totals(self, names: list[str] | None = None, by: list[str] | tuple = ()) -> DataFrame:
        """(report, rows, total) per written table, and for each value of the columns ``by``.

        The total sums what the table measures; it is null if that has no values.
        """
        parts = []
        for name in self.written if names is None else names:
            table = self.read(name)
            measure = next((F.col(c).cast("double") for c in MEASURES if c in table.columns), F.lit(None).cast("double"))
            parts.append(table.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).alias("total"))
                         .select(F.lit(name).alias("report"), *by, "rows", "total"))
        if not parts:
            return self.spark.createDataFrame([], "report string, rows bigint, total double")
        return reduce(DataFrame.unionByName, parts)

    def partition_counts(self, names: list[str] | None = None) -> DataFrame:
        """(partition columns..., report, rows) per written table and partition, 0 for those replaced by nothing."""
        names = names if names is not None else self.written
        parts = [self.read(n).groupBy(*self.partition_by).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                 .select(*self.partition_by, F.lit(n).alias("report"), "rows") for n in names]
        if self.replaces and parts:
            kinds = ", ".join(f"{c} {parts[0].schema[c].dataType.simpleString()}" for c in self.partition_by)
            parts.append(self.spark.createDataFrame([(*values, n, 0) for values in self.replaces for n in names],
                                                    f"{kinds}, report string, rows bigint"))
        return reduce(DataFrame.unionByName, parts).groupBy(*self.partition_by, "report").agg(F.sum("rows").alias("rows"))


def copy_tables(spark: SparkSession, source: ReportSink, names: list[str], target: ReportSink) -> DataFrame:
    """Copy tables from one target to another, replacing same-named tables; (report, rows) back.

    Columns, their order and rows are unchanged. The returned counts are read from the target.
    """
    for name in names:
        target.write(name, source.read(name), read_back=False)
    return target.counts(names)
