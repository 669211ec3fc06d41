"""Sums of many indicators side by side; every input here is made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from carbonbook.functions.sums import merged, one_row_each, side_by_side, weight_lookup


def test_sums_keep_null_totals_signs_and_more_indicators_than_a_number_has_bits(spark):
    names = [f"i{k}" for k in range(130)]
    lookup = weight_lookup(spark, {("a",): {"i0": 1, "i62": -1, "i129": 2}, ("b",): {"i62": 1, "i61": 0}, ("c",): {"i5": 1}}, names, "kind string")
    rows = spark.createDataFrame([("x", "a", 3.0), ("x", "b", 1.0), (None, "c", None), (None, "d", 9.0)], "place string, kind string, v double")
    sums = side_by_side(rows.join(lookup, "kind"), [F.col("place")], "v", 130)
    for part in (sums, merged(sums, [F.col("place")], 130)):
        got = one_row_each(part, [F.col("place")], [{"name": n} for n in names], "v").collect()
        assert {tuple(r) for r in got} == {("x", "i0", 3.0), ("x", "i62", -2.0), ("x", "i129", 6.0), ("x", "i61", 0.0), (None, "i5", None)}
        assert len(got) == 5


def _shuffled_rows(df) -> int:
    """Aggregations over labels that a plan shuffles."""
    return len(re.findall(r"hashpartitioning\([^)]*growth_curve", df._jdf.queryExecution().executedPlan().toString()))
