"""Streamed reports equal the batch reports, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel

from carbonbook.operators import star as st
from carbonbook.plans.jobs import load, star_stock_changes
from carbonbook.sources.sinks import ReportSink
from carbonbook.streaming.reports import (
    YearlyReport, read_fact_stream, stream_disturbed_areas, stream_flux_indicators, stream_stock_changes,
    streaming_disturbed_areas_job,
)
from tests.compare import _close, _key


def _same(a, b):
    ra = sorted((tuple(r) for r in a.collect()), key=_key)
    rb = sorted((tuple(r) for r in b.select(*a.columns).collect()), key=_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)


def _split(spark, df, folder, pieces):
    """Write ``df`` as ``pieces`` parquet files, one folder each, with repeated rows kept."""
    parts = df.randomSplit([1.0] * pieces, seed=7)
    out = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part{i}")
        part.write.mode("overwrite").parquet(path)
        out.append(path)
    return out


def _arrive(spark, part_path, stream_dir, i):
    spark.read.parquet(part_path).write.parquet(os.path.join(stream_dir, f"batch{i}"))


def test_flux_and_stock_streams_survive_restart(spark, sf001):
    star, catalog = load(spark, sf001)
    work = tempfile.mkdtemp(prefix="carbonbook-stream-")
    parts = _split(spark, star.fluxes, os.path.join(work, "parts"), 3)
    stream_dir = os.path.join(work, "incoming")
    os.makedirs(stream_dir)
    _arrive(spark, parts[0], stream_dir, 0)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    out2, ck2 = os.path.join(work, "out2"), os.path.join(work, "ck2")

    def run():
        s = read_fact_stream(spark, stream_dir, star.fluxes)
        stream_flux_indicators(spark, star, catalog, s, out, ck).awaitTermination()
        s2 = read_fact_stream(spark, stream_dir, star.fluxes)
        stream_stock_changes(spark, star, catalog, s2, out2, ck2).awaitTermination()

    run()
    for i in (1, 2):
        _arrive(spark, parts[i], stream_dir, i)
    run()
    run()
    _same(st.flux_indicators(spark, star, catalog), ReportSink(spark, out).read("v_flux_indicators"))
    _same(star_stock_changes(spark, star, catalog), ReportSink(spark, out2).read("v_stock_change_indicators"))


def test_disturbed_area_stream(spark, sf001):
    star, _ = load(spark, sf001)
    work = tempfile.mkdtemp(prefix="carbonbook-stream-")
    parts = _split(spark, star.disturbancedimension, os.path.join(work, "parts"), 2)
    stream_dir = os.path.join(work, "incoming")
    os.makedirs(stream_dir)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, p in enumerate(parts):
        _arrive(spark, p, stream_dir, i)
        s = read_fact_stream(spark, stream_dir, star.disturbancedimension)
        stream_disturbed_areas(spark, star, s, out, ck).awaitTermination()
    _same(st.total_disturbed_areas(star), ReportSink(spark, out).read("v_total_disturbed_areas"))


def test_job_streams_tables_stored_as_files_or_folders(spark, sf001):
    star, _ = load(spark, sf001)
    folder = tempfile.mkdtemp(prefix="carbonbook-stream-")
    for name, table in star.tables.items():
        (table.repartition(3) if name == "disturbancedimension" else table).write.parquet(f"{folder}/{name}.parquet")
    for path in (sf001, folder):
        _same(st.total_disturbed_areas(star), streaming_disturbed_areas_job(spark, path))


def test_only_years_with_changed_totals_are_rewritten(spark, tmp_path):
    report = YearlyReport(spark, f"{tmp_path}/out", "areas", f"{tmp_path}/years", lambda totals: totals.where("dist_area > 0"))

    def update(*rows):
        report.update(spark.createDataFrame(rows, "place string, year int, dist_area double").coalesce(1), 0)
        stored = sorted(tuple(r) for r in ReportSink(spark, f"{tmp_path}/out").read("areas", ["place", "year", "dist_area"]).collect())
        return stored, {f.parent.name: f.name for f in tmp_path.glob("out/areas/year=*/*.parquet")}

    assert update()[0] == []
    first, files = update(("a", 2001, 1.0), ("b", 2001, 2.0), ("a", 2002, 3.0), ("a", -1, 4.0))
    assert first == [("a", -1, 4.0), ("a", 2001, 1.0), ("a", 2002, 3.0), ("b", 2001, 2.0)]
    changed = [("a", 2001, 1.0), ("b", 2001, 2.5), ("a", 2002, 3.0), ("a", -1, -4.0)]
    second, later = update(*changed)
    assert second == [("a", 2001, 1.0), ("a", 2002, 3.0), ("b", 2001, 2.5)]
    assert later["year=2002"] == files["year=2002"] and later["year=2001"] != files["year=2001"]
    assert update(*changed) == (second, later)


def test_state_and_totals_stay_out_of_memory(spark, sf001, tmp_path, monkeypatch):
    star, catalog = load(spark, sf001)
    levels, update = [], YearlyReport.update

    def watched(report, totals, epoch_id):
        persist = type(totals).persist
        monkeypatch.setattr(type(totals), "persist", lambda frame, *level: levels.append(level) or persist(frame, *level))
        update(report, totals, epoch_id)

    monkeypatch.setattr(YearlyReport, "update", watched)
    stream = read_fact_stream(spark, f"{sf001}/{{fluxes}}.parquet", star.fluxes)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    stream_flux_indicators(spark, star, catalog, stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    assert levels and all(level == (StorageLevel.DISK_ONLY,) for level in levels)
    assert list((tmp_path / "checkpoint/state").rglob("*.zip")) and not list((tmp_path / "checkpoint/state").rglob("*.delta"))
