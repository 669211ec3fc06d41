"""Replacing one partition of a stored report, and joins on keys that are mostly null."""

import pytest
from pyspark.sql import functions as F

from carbonbook.functions.joins import busy_keys, join_busy, join_optional
from carbonbook.operators.star import location_labels
from carbonbook.plans import jobs
from carbonbook.plans.batches import merge_batch_report, read_partitioned, refresh_report_years, store_report_by_year
from carbonbook.sources.catalog import default_catalog
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import read_star


def test_an_empty_report_empties_its_batch_only(spark, tmp_path):
    target = str(tmp_path / "report")
    for batch in (1, 2):
        merge_batch_report(spark.createDataFrame([(10, batch)], "value int, batch int"), target, batch=batch)
    merge_batch_report(spark.createDataFrame([], "value int, batch int"), target, batch=1)
    assert [tuple(r) for r in read_partitioned(spark, target, ["value", "batch"]).collect()] == [(10, 2)]


@pytest.mark.parametrize("kind", ["folder", "table"])
def test_a_run_without_rows_is_emptied_and_counted(spark, tmp_path, kind):
    target = str(tmp_path / "reports")
    if kind == "table":
        spark.sql(f"CREATE DATABASE emptied LOCATION '{target}'")
        target = "table:emptied"
    schema = "value int, batch int"
    ReportSink(spark, target, ["batch"]).write("v_ages", spark.createDataFrame([(10, 1), (20, 2), (30, 3)], schema))
    sink = ReportSink(spark, target, ["batch"], replaces=[(1,), (2,)])
    sink.write("v_ages", spark.createDataFrame([(40, 2)], schema))
    assert sorted(tuple(r) for r in sink.read("v_ages", ["value", "batch"]).collect()) == [(30, 3), (40, 2)]
    assert {r.batch: r.rows for r in sink.partition_counts().collect()} == {1: 0, 2: 1, 3: 1}
    spark.sql("DROP DATABASE IF EXISTS emptied CASCADE")


def test_refreshed_years_may_lose_all_rows(spark, sf001, tmp_path):
    star, catalog, target = read_star(spark, sf001), default_catalog(), str(tmp_path / "report")
    store_report_by_year(jobs.star_stock_changes(spark, star, catalog), target)
    before = {r.year: r["count"] for r in spark.read.parquet(target).groupBy("year").count().collect()}
    gone = [0, max(before)]
    labels = location_labels(star).where(F.col("year").isin(gone))
    arrived = star.fluxes.join(labels, "locationdimid", "left_semi")
    assert 0 in before
    after = refresh_report_years(spark, star.with_tables(fluxes=star.fluxes.join(labels, "locationdimid", "left_anti")), catalog, arrived, target)
    assert {r.year: r["count"] for r in after.groupBy("year").count().collect()} == {y: n for y, n in before.items() if y not in gone}


def test_busy_keys_are_spread_over_partitions(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 7, id % 997) as place", "id")
    lookup = spark.range(900).selectExpr("id as place", "'known' as name")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        busy = busy_keys(rows, "place")
        joined = join_busy(rows, lookup, ["place"], "place", busy, ["id"], "left")
        sizes = joined.rdd.glom().map(len).collect()
        assert list(busy) == [7] and sum(sizes) == 20_000 and max(sizes) < 2 * sorted(sizes)[len(sizes) // 2]
        assert joined.where("name is null").count() == rows.where("place >= 900").count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_full_store_drops_old_years(spark, tmp_path):
    target = str(tmp_path / "report")
    store_report_by_year(spark.createDataFrame([(1, 2000), (2, 2001)], "value int, year int"), target)
    store_report_by_year(spark.createDataFrame([(3, 2001)], "value int, year int"), target)
    assert [tuple(r) for r in read_partitioned(spark, target, ["value", "year"]).collect()] == [(3, 2001)]


def test_null_keys_are_spread_and_match_nothing(spark):
    rows = spark.range(1000).selectExpr("id as place", "if(id % 10 = 0, id, null) as event")
    lookup = spark.range(0, 1000, 20).selectExpr("id as event", "'known' as name")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        joined = join_optional(rows, lookup, ["event"], "event", ["place"])
        sizes = joined.rdd.glom().map(len).collect()
        assert joined.where("name = 'known'").count() == 50 and sum(sizes) == 1000
        assert max(sizes) < 2 * sorted(sizes)[len(sizes) // 2]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
