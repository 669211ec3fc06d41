"""Reports maintained from facts that arrive as a stream while a simulation runs.

Flux rows (or disturbance events) are read with Structured Streaming from a folder of Parquet
files; the dimension tables are static. Each query keeps one stateful aggregation, the running
totals per report key, in the checkpointed state store. Every micro-batch hands the complete
current totals to ``foreachBatch``, which applies the rules that need final totals (the
positive-total rule of flux indicators, then the collection and stock-change roll-ups) and
replaces the years whose totals changed; the files of other years stay untouched. Replaying a
micro-batch after a failure rewrites the same years, and a restart from the checkpoint resumes
after the last committed files, so rows are neither lost nor counted twice.

The state holds one row per report key, which is the size of the report, not of the stream. It is kept on
disk (RocksDB) with a bounded part in memory, and so are the totals that a micro-batch reads twice.
The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when the query
first starts from an empty checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from carbonbook.operators import star as st
from carbonbook.session import run_folder
from carbonbook.sources.catalog import Catalog, default_catalog
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import StarTables, read_star


# Settings of the streams' state, taken when a query first starts; one that continues a checkpoint keeps its own.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_fact_stream(spark: SparkSession, folder: str, like: DataFrame, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``, with ``like``'s schema.

    Files are found in sub-folders too, so each arrival may be a folder of part files.
    """
    reader = spark.readStream.schema(like.schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class YearlyReport:
    """A report partitioned by year, of which only the years with changed totals are rewritten.

    ``marks`` is a folder for one small record per year, a digest of the totals behind its rows. It is written
    after the report: if a run stops in between, the same years are written again.
    """

    def __init__(self, spark: SparkSession, output: str, name: str, marks: str, build: Callable[[DataFrame], DataFrame]):
        self.spark, self.output, self.name, self.marks, self.build = spark, output, name, marks, build

    def _marked(self) -> dict[int, tuple | None]:
        """Digest of each stored year; None where it is not known."""
        try:
            return {r.year: (r.rows, r.digest) for r in self.spark.read.parquet(self.marks).collect()}
        except AnalysisException:
            stored = ReportSink(self.spark, self.output)
            years = stored.read(self.name).select("year").distinct().collect() if stored.exists(self.name) else []
            return {r.year: None for r in years}

    def update(self, totals: DataFrame, epoch_id: int) -> None:
        """Bring the report in line with the complete current ``totals``."""
        totals = totals.persist(StorageLevel.DISK_ONLY)
        try:
            before = self._marked()
            digests = totals.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*totals.columns)).alias("digest"))
            now = {r.year: (r.rows, r.digest) for r in digests.collect()}
            changed = [year for year in {**before, **now} if year not in now or before.get(year) != now[year]]
            if not before and not now:
                changed = [0]  # An empty year, so that readers find a table with columns.
            if changed:
                sink = ReportSink(self.spark, self.output, ["year"], replaces=[(year,) for year in changed])
                sink.write(self.name, self.build(totals.where(F.col("year").isin(changed))), read_back=False)
                marks = self.spark.createDataFrame([(year, *mark) for year, mark in now.items()], "year int, rows bigint, digest bigint")
                marks.coalesce(1).write.mode("overwrite").parquet(self.marks)
        finally:
            totals.unpersist()


def _start(totals: DataFrame, write_batch, checkpoint: str, name: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .queryName(name).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    conf = totals.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def _start_fluxes(spark: SparkSession, star: StarTables, catalog: Catalog, flux_stream: DataFrame, report: YearlyReport,
                  checkpoint: str, name: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Stream fluxes into totals per location and event, which each micro-batch labels for ``report``.

    The state so holds numbers only; labels, which may be long texts, are joined to the finished totals.
    """
    totals = st.event_flux_totals(spark, star.with_tables(fluxes=flux_stream), catalog)
    return _start(totals, lambda batch, epoch: report.update(st.labelled_event_totals(batch, star), epoch), checkpoint, name,
                  available_now, processing_time)


def stream_flux_indicators(spark: SparkSession, star: StarTables, catalog: Catalog, flux_stream: DataFrame,
                           output: str, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep the flux indicator report at ``output`` up to date with the streamed flux rows.

    A group appears once its running total is positive and disappears again when negative rows
    bring it to zero or below.
    """
    report = YearlyReport(spark, output, "v_flux_indicators", f"{checkpoint}/written_years",
                          lambda batch: st.positive_flux_indicators(st.flux_totals_by_label(batch, star), star, catalog))
    return _start_fluxes(spark, star, catalog, flux_stream, report, checkpoint, "flux_indicators", available_now, processing_time)


def stream_stock_changes(spark: SparkSession, star: StarTables, catalog: Catalog, flux_stream: DataFrame,
                         output: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep the stock-change report at ``output`` up to date with the streamed flux rows.

    The state holds flux indicator totals over all rows so far; the positive-total rule and the
    roll-ups run on those totals in every micro-batch, so the result is that of the whole table
    and not a sum of per-batch results.
    """
    report = YearlyReport(spark, output, "v_stock_change_indicators", f"{checkpoint}/written_years",
                          lambda batch: st.stock_changes_of_totals(spark, batch, star, catalog))
    return _start_fluxes(spark, star, catalog, flux_stream, report, checkpoint, "stock_changes", available_now, processing_time)


def stream_disturbed_areas(spark: SparkSession, star: StarTables, event_stream: DataFrame, output: str,
                           checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep the total disturbed area report at ``output`` up to date with streamed events."""
    totals = st.total_disturbed_areas(star.with_tables(disturbancedimension=event_stream))
    report = YearlyReport(spark, output, "v_total_disturbed_areas", f"{checkpoint}/written_years", lambda batch: batch)
    return _start(totals, report.update, checkpoint, "disturbed_areas", available_now, processing_time)


def _run(spark: SparkSession, star_path: str, table: str, start, report: str,
         columns: Callable[[StarTables], list[str]]) -> DataFrame:
    """Stream ``table`` of ``star_path`` to completion and return the report it maintains, with ``columns`` in order."""
    star = read_star(spark, star_path)
    folder = run_folder(spark, f"stream_{report}")
    # As a pattern, the path may name a single file or a folder of part files.
    stream = read_fact_stream(spark, f"{star_path.rstrip('/')}/{{{table}}}.parquet", star.tables[table])
    query = start(star, stream, f"{folder}/report", f"{folder}/checkpoint")
    query.awaitTermination()
    return ReportSink(spark, f"{folder}/report").read(report, columns(star))


def streaming_flux_indicators_job(spark: SparkSession, star_path: str) -> DataFrame:
    """Stream the flux table of ``star_path`` into the flux indicator report."""
    catalog = default_catalog()
    return _run(spark, star_path, "fluxes",
                lambda star, s, out, ck: stream_flux_indicators(spark, star, catalog, s, out, ck),
                "v_flux_indicators",
                lambda star: ["flux_indicator_id", *star.classifiers, "unfccc_land_class", "indicator", "year", "disturbance_code",
                              "disturbance_type", "age_range", "flux_tc"])


def streaming_stock_changes_job(spark: SparkSession, star_path: str) -> DataFrame:
    """Stream the flux table of ``star_path`` into the stock-change report."""
    catalog = default_catalog()
    return _run(spark, star_path, "fluxes",
                lambda star, s, out, ck: stream_stock_changes(spark, star, catalog, s, out, ck),
                "v_stock_change_indicators", lambda star: ["indicator", *st.label_keys(star), "flux_tc"])


def streaming_disturbed_areas_job(spark: SparkSession, star_path: str) -> DataFrame:
    """Stream the disturbance events of ``star_path`` into the total disturbed area report."""
    return _run(spark, star_path, "disturbancedimension",
                lambda star, s, out, ck: stream_disturbed_areas(spark, star, s, out, ck),
                "v_total_disturbed_areas", lambda star: [*st.transition_keys(star), "dist_area"])
