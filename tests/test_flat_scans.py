"""Flat reports read their facts once; every input here is made up for the test."""

from __future__ import annotations

from carbonbook.operators import flat as fl
from carbonbook.sources.catalog import default_catalog


def test_flat_fluxes_are_read_once_for_all_indicators(spark, tmp_path):
    spark.createDataFrame([(2020, "FL", "0-19", "", 1, "Atmosphere", "SoftwoodMerch", 1.0)],
                          "year int, unfccc_land_class string, age_range string, disturbance_type string, disturbance_code int, "
                          "from_pool string, to_pool string, flux_tc double").write.parquet(f"{tmp_path}/raw")
    flux = fl.flat_flux_indicators(spark, spark.read.parquet(f"{tmp_path}/raw"), default_catalog(), [])
    assert flux._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.indicator for r in flux.collect()} >= {"GrossGrowth_AG"}
