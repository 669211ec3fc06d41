"""How often the flux totals of a stock-change report are shuffled, and keys that stand for classifier values."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from carbonbook.operators.strata import KEY, keyed, stratum_key
from carbonbook.operators import star as st
from carbonbook.plans import jobs


def test_stock_changes_shuffle_labelled_totals_once(spark, sf001):
    star, catalog = jobs.load(spark, sf001)
    one_run = star.with_tables(**{name: t.withColumn("run", F.lit(1)) for name, t in star.tables.items() if name != "pooldimension"})
    for tables in (star, st.StarTables(one_run.tables, star.classifiers, ["run"])):
        plan = jobs.star_stock_changes(spark, tables, catalog)._jdf.queryExecution().executedPlan().toString()
        dealt = [line for line in plan.splitlines() if re.search(r"hashpartitioning\(.*age_range", line)]
        assert len(dealt) == 1


def test_stratum_keys_differ_as_the_values_do(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("ab", None), (None, None), ("-", None), ("1:a", "b"), ("a", "1:b")]
    keys = spark.createDataFrame(rows + rows, "x string, `y.z` string").select(stratum_key(["x", "y.z"]).alias("key"))
    assert keys.distinct().count() == len(rows)


def test_landscape_totals_by_stratum_key(spark, sf001):
    star, catalog = jobs.load(spark, sf001)
    short = st.stock_changes_of_fluxes(spark, keyed(star), catalog)
    assert KEY in short.columns and "growth_curve" not in short.columns
    totals = [{(r.indicator, r.year): (r.n, r.total) for r in changes.groupBy("indicator", "year").agg(
        F.count("*").alias("n"), F.sum("flux_tc").alias("total")).collect()} for changes in (short, jobs.stock_changes(spark, sf001))]
    assert totals[0].keys() == totals[1].keys()
    assert all(n == totals[1][k][0] and abs(total - totals[1][k][1]) < 1e-6 * max(1, abs(total)) for k, (n, total) in totals[0].items())
