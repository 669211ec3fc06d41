"""Comparing report sets, compiling runs of one landscape together, and catalogs for flat runs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from carbonbook.operators.catalog import CatalogError
from carbonbook.plans import jobs
from carbonbook.session import run_folder
from carbonbook.sources.catalog import default_catalog
from carbonbook.sources.flat import star_to_flat
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import merge_runs, read_star, star_from_tables
from tests.compare import assert_same

SCHEMA = "indicator_id int, indicator string, zone string, year int, flux_tc double"


def stored(spark, rows) -> ReportSink:
    sink = ReportSink(spark, run_folder(spark, "test_sets"))
    sink.write("v_fluxes", spark.createDataFrame(rows, SCHEMA))
    return sink


def test_parts_of_a_landscape_give_the_reports_of_the_whole(spark, sf001):
    star = read_star(spark, sf001)
    halves = {name: table if name == "pooldimension" else
              table.crossJoin(spark.createDataFrame([(4,), (9,)], "run int")).where(
                  (F.col("locationdimid") % 2 == F.col("run") % 2) if "locationdimid" in table.columns and name != "disturbancedimension" else F.lit(True))
              for name, table in star.tables.items()}
    merged = merge_runs(star_from_tables(halves, ["run"]))
    assert merged.part == [] and merged.locationdimension.count() == 2 * star.locationdimension.count()
    catalog = default_catalog()
    assert_same(jobs.star_stock_changes(spark, merged, catalog), jobs.star_stock_changes(spark, star, catalog))


def test_flat_runs_with_a_catalog_file(spark, sf001, tmp_path):
    catalog = {"pool_collections": {"Stems": ["SoftwoodMerch"]}, "fluxes": {"Loss": {"source": "Combined", "from": "Stems", "to": "Any"}},
               "flux_collections": {"Out": ["Loss"]}, "stock_changes": {"Less": {"-": ["Out"], "+": ["Out"]}}, "pool_indicators": {"Stock": "Stems"}}
    store = ReportSink(spark, f"{tmp_path}/mine")
    for name, table in star_to_flat(read_star(spark, sf001)).tables.items():
        store.write(name, table, read_back=False)
    for section, wrong in (("pool_indicators", {"Stock": "Roots"}), ("stock_changes", {"Less": {"*": ["Out"]}}),
                           ("fluxes", {"Loss": {"source": "Magic", "from": "Stems", "to": "Any"}})):
        (tmp_path / "wrong.json").write_text(json.dumps(catalog | {section: wrong}))
        with pytest.raises(CatalogError):
            jobs.compile_flat_with_catalog(spark, str(tmp_path), "Mine", str(tmp_path / "wrong.json"))
    assert not [name for name in store.names() if name.startswith("v_")]
    (tmp_path / "catalog.json").write_text(json.dumps(catalog))
    rows = jobs.compile_flat_with_catalog(spark, str(tmp_path), "Mine", str(tmp_path / "catalog.json")).collect()
    total = {name: sum(r.total_tc for r in rows if r.indicator == name) for name in ("Loss", "Out", "Less", "Stock")}
    moved = store.read("raw_fluxes").where("from_pool = 'SoftwoodMerch'").agg(F.sum("flux_tc")).first()[0]
    assert {r.indicator for r in rows} == set(total) and total["Loss"] == total["Out"] == pytest.approx(moved) == pytest.approx(-total["Less"])
    assert_same(jobs.flat_stock_changes(spark, sf001, str(tmp_path / "catalog.json")), store.read("v_stock_change_indicators"))
