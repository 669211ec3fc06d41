"""Runs compiled from storage, published sets of reports, and quarantined rows."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from carbonbook.operators import quarantine as qu
from carbonbook.plans import jobs
from carbonbook.plans.star import compile_star
from carbonbook.session import run_folder
from carbonbook.sources.catalog import default_catalog
from carbonbook.sources.flat import star_to_flat
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import read_star
from tests.compare import assert_same, duck


def contents(folder: str) -> dict[str, str]:
    """Every file under a folder with its digest."""
    folder = folder.removeprefix("file:")
    files = [f for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f)]
    return {f: hashlib.sha256(open(f, "rb").read()).hexdigest() for f in files}


@pytest.fixture(scope="module")
def flat_run(spark, sf001):
    """The raw tables of a run called Spring_B, in a folder named spring_b."""
    root = run_folder(spark, "test_runs")
    store = ReportSink(spark, f"{root}/spring_b")
    for name, table in star_to_flat(read_star(spark, sf001)).tables.items():
        store.write(name, table, read_back=False)
    store.write("raw_errors", spark.read.parquet(f"{sf001}/raw_errors.parquet"), read_back=False)
    return root


def test_missing_raw_tables(spark, flat_run):
    root = run_folder(spark, "test_partial")
    ages = spark.read.parquet(f"{flat_run}/spring_b/raw_ages")
    events = spark.read.parquet(f"{flat_run}/spring_b/raw_disturbances")
    ReportSink(spark, f"{root}/no_ages").write("raw_disturbances", events)
    assert jobs.compile_stored_flat_run(spark, root, "No_Ages").count() == 0
    ReportSink(spark, f"{root}/ages").write("raw_ages", ages)
    assert [r.report for r in jobs.compile_stored_flat_run(spark, root, "ages").collect()] == ["v_age_indicators"]
    ReportSink(spark, f"{root}/no_fluxes").write("raw_ages", ages)
    ReportSink(spark, f"{root}/no_fluxes").write("raw_disturbances", events)
    with pytest.raises(ValueError, match="raw_fluxes"):
        jobs.compile_stored_flat_run(spark, root, "no_fluxes")
    assert ReportSink(spark, f"{root}/no_fluxes").names() == ["raw_ages", "raw_disturbances"]


def test_a_flat_run_in_a_database(spark, flat_run):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS summer_c LOCATION '{run_folder(spark, 'summer_c')}'")
    ReportSink(spark, "table:summer_c").write("raw_ages", spark.read.parquet(f"{flat_run}/spring_b/raw_ages"))
    assert [r.report for r in jobs.compile_stored_flat_run(spark, "table:", "Summer_C").collect()] == ["v_age_indicators"]
    spark.sql("DROP DATABASE summer_c CASCADE")


def test_stored_batches(spark, sf001):
    root, star = run_folder(spark, "test_batches"), read_star(spark, sf001)
    ReportSink(spark, root).write("pooldimension", star.pooldimension)
    alone = {}
    for batch in (3, 12):
        part = {n: t.where(F.col("locationdimid") % 2 == batch % 2) if "locationdimid" in t.columns else t for n, t in star.tables.items()}
        for name, table in part.items():
            if name != "pooldimension":
                ReportSink(spark, root, suffix=f"_{batch}").write(name, table, read_back=False)
        if batch == 12:
            alone[batch] = compile_star(spark, star.with_tables(**part), default_catalog(), ReportSink(spark, run_folder(spark, "alone")))
    before = contents(root)
    with pytest.raises(ValueError, match="missing"):
        jobs.compile_stored_batches(spark, root, [3, 4])
    assert contents(root) == before
    rows = jobs.compile_stored_batches(spark, root, [3, 12]).collect()
    assert len(rows) == 24 and before.items() <= contents(root).items()
    for batch, sink in alone.items():
        for name in sink.written:
            assert_same(ReportSink(spark, root, suffix=f"_{batch}").read(name), sink.read(name))


LABELLED = """labelled AS (SELECT l.id FROM locationdimension l JOIN classifiersetdimension c ON c.id = l.classifiersetdimid
    JOIN datedimension d ON d.id = l.datedimid AND d.year IS NOT NULL JOIN landclassdimension k ON k.id = l.landclassdimid AND k.name IS NOT NULL
    JOIN ageclassdimension a ON a.id = l.ageclassdimid AND a.startage IS NOT NULL AND a.endage IS NOT NULL)"""
QUARANTINED_SQL = f"""WITH {LABELLED}, judged AS (
    SELECT 'locationdimension' AS source_table, CASE WHEN id NOT IN (FROM labelled) THEN 'missing_label' END AS reason, area AS amount FROM locationdimension
    UNION ALL SELECT 'fluxes', CASE WHEN locationdimid NOT IN (FROM labelled) THEN 'missing_location' END, fluxvalue FROM fluxes
    UNION ALL SELECT 'pools', CASE WHEN locationdimid NOT IN (FROM labelled) THEN 'missing_location'
        WHEN poolid NOT IN (SELECT id FROM pooldimension) THEN 'missing_pool' END, poolvalue FROM pools
    UNION ALL SELECT 'agearea', CASE WHEN locationdimid NOT IN (FROM labelled) THEN 'missing_location'
        WHEN ageclassdimid NOT IN (SELECT id FROM ageclassdimension) THEN 'missing_age_class' END, area FROM agearea
    UNION ALL SELECT 'disturbancedimension', CASE WHEN disturbancetypedimid NOT IN (SELECT id FROM disturbancetypedimension) THEN 'missing_type' END, area
        FROM disturbancedimension)
SELECT source_table, coalesce(reason, 'kept') AS reason, count(*) AS rows, coalesce(sum(amount), 0) AS total FROM judged GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_moves_only_rows_that_no_report_uses(spark, request, folder):
    folder = request.getfixturevalue(folder)
    star, sink = read_star(spark, folder), ReportSink(spark, run_folder(spark, "test_quarantine"))
    found = {(r.source_table, r.reason): (r.rows, r.total) for r in qu.quarantine(star, sink).collect()}
    want = {(t, r): (n, total) for t, r, n, total in duck(folder, QUARANTINED_SQL)[1]}
    assert len(found) == 12 and found.keys() >= want.keys()
    for key, (rows, total) in found.items():
        assert rows == want.get(key, (0, 0))[0] and total == pytest.approx(want.get(key, (0, 0))[1], abs=1e-6)
    for name in qu.RULES:
        clean, moved = sink.read(f"{name}_clean"), sink.read(f"{name}_quarantine")
        assert clean.columns == star.tables[name].columns
        assert_same(clean.unionByName(moved.drop("reason")), star.tables[name])
    if not folder.endswith("odd"):
        return
    given, cleaned = (compile_star(spark, s.only_required(), default_catalog(), ReportSink(spark, run_folder(spark, "law")))
                      for s in (star, qu.clean_tables(star, sink)))
    for name in given.written:
        assert_same(cleaned.read(name), given.read(name))
