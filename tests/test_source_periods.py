"""Periods in which a region loses carbon; every input here is made up for the test."""

from __future__ import annotations

from carbonbook.operators import analysis as an


def test_stock_changes_are_computed_once_for_source_periods(spark, tmp_path):
    rows = [("NBP", None, 1, -1.0), ("NBP", None, 2, -2.0), ("NBP", "north", 2, 3.0), ("NBP", "north", 3, 4.0),
            ("NBP", "south", 1, -5.0), ("NBP", "south", 3, -6.0), ("NPP", "north", 4, -7.0)]
    spark.createDataFrame(rows, "indicator string, zone string, year int, flux_tc double").write.parquet(f"{tmp_path}/changes")
    periods = an.carbon_source_periods(spark.read.parquet(f"{tmp_path}/changes"), ["zone"])
    assert periods._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 1
    assert {tuple(r) for r in periods.collect()} == {
        (None, 1, 2, 2, -3.0, False), ("south", 1, 1, 1, -5.0, False), ("south", 3, 3, 1, -6.0, True)}
