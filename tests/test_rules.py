"""One small input per reporting rule: signs, causes, spin-up, catalog names, rounding, gating.

Every input here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carbonbook.operators import catalog as cat
from carbonbook.operators import flat as fl
from carbonbook.operators import star as st
from carbonbook.sources.catalog import Catalog, default_catalog
from carbonbook.sources.star import ClassifierNameError, discover_classifiers, star_from_tables


def _star(spark, fluxes, classifiers=("species",), years=(2020,)):
    mk = spark.createDataFrame
    cls_schema = ", ".join(f"`{c}` string" for c in classifiers)
    cs_schema = "id long, jobid long" + (", " + cls_schema if classifiers else "")
    t = {
        "classifiersetdimension": mk([(1, 1, *["pine"] * len(classifiers))], cs_schema),
        "datedimension": mk([(i + 1, y) for i, y in enumerate(years)], "id long, year int"),
        "landclassdimension": mk([(1, "FL")], "id long, name string"),
        "ageclassdimension": mk([(1, 0, 19)], "id long, startage int, endage int"),
        "locationdimension": mk([(i + 1, 1, i + 1, 1, 1, 1.0) for i in range(len(years))],
                                "id long, classifiersetdimid long, datedimid long, landclassdimid long, "
                                "ageclassdimid long, area double"),
        "pooldimension": mk([(1, "Atmosphere"), (2, "SoftwoodMerch"), (3, "CO2")], "id long, poolname string"),
        "pools": mk([], "locationdimid long, poolid long, poolvalue double"),
        "fluxes": mk(fluxes, "locationdimid long, moduleinfodimid long, disturbancedimid long, "
                             "poolsrcdimid long, pooldstdimid long, fluxvalue double"),
        "disturbancedimension": mk([], "id long, locationdimid long, previouslocationdimid long, "
                                       "disturbancetypedimid long, area double"),
        "disturbancetypedimension": mk([], "id long, disturbancetype int, disturbancetypename string"),
        "agearea": mk([(1, 1, 1.0)], "locationdimid long, ageclassdimid long, area double"),
    }
    return star_from_tables(t)


def test_star_keeps_only_positive_totals_but_sums_signs_first(spark):
    # Growth 5 and -2 in one group (kept as 3); SoftwoodMerch->CO2 2 and -2 in another (dropped).
    star = _star(spark, [(1, 1, None, 1, 2, 5.0), (1, 1, None, 1, 2, -2.0),
                         (1, 1, None, 2, 3, 2.0), (1, 1, None, 2, 3, -2.0)])
    got = {r.indicator: r.flux_tc for r in st.flux_indicators(spark, star, default_catalog()).collect()}
    assert got == {"GrossGrowth_AG": 3.0}


def test_dangling_event_counts_as_disturbance_in_star(spark):
    star = _star(spark, [(1, 1, -1, 2, 3, 4.0)])
    got = {(r.indicator, r.disturbance_type) for r in st.flux_indicators(spark, star, default_catalog()).collect()}
    assert ("CO2Production", None) in got and ("BioCO2Emission", None) in got


def test_flat_types_null_and_empty_are_both_annual(spark):
    raw = spark.createDataFrame(
        [(2020, "pine", "FL", "0-19", None, None, "Atmosphere", "SoftwoodMerch", 1.0),
         (2020, "pine", "FL", "0-19", "", None, "Atmosphere", "SoftwoodMerch", 2.0),
         (2020, "pine", "FL", "0-19", "Fire", 1, "SoftwoodMerch", "CO2", -3.0)],
        "year int, species string, unfccc_land_class string, age_range string, disturbance_type string, "
        "disturbance_code int, from_pool string, to_pool string, flux_tc double")
    flux = fl.flat_flux_indicators(spark, raw, default_catalog(), ["species"])
    growth = sorted(r.flux_tc for r in flux.where(F.col("indicator") == "GrossGrowth_AG").collect())
    assert growth == [1.0, 2.0]
    assert [r.flux_tc for r in flux.where(F.col("indicator") == "CO2Production").collect()] == [-3.0]
    agg = fl.flat_flux_aggregates(spark, flux, default_catalog(), ["species"])
    assert [r.flux_tc for r in agg.where(F.col("indicator") == "Gross Growth").collect()] == [3.0]


def test_spinup_year_and_relabelling(spark):
    ages = spark.createDataFrame([(-1, 1.0), (0, 2.0), (2001, 3.0), (None, 4.0)], "year int, area double")
    assert fl.spinup_year(ages).first().spinup_year == 2000
    relabelled = [r.year for r in fl.flat_age_indicators(ages, fl.spinup_value(ages)).collect()]
    assert sorted(relabelled, key=lambda y: (y is None, y)) == [2000, 2000, 2001, None]
    none_positive = spark.createDataFrame([(0, 1.0)], "year int, area double")
    assert fl.spinup_year(none_positive).first().spinup_year == 0


def test_flat_pools_group_before_relabelling(spark):
    pools = spark.createDataFrame([(-1, "pine", "FL", "0-19", "SoftwoodMerch", 1.0),
                                   (0, "pine", "FL", "0-19", "SoftwoodMerch", 2.0)],
                                  "year int, species string, unfccc_land_class string, age_range string, "
                                  "pool string, pool_tc double")
    out = fl.flat_pool_indicators(spark, pools, default_catalog(), F.lit(2019), ["species"])
    rows = sorted(r.pool_tc for r in out.where(F.col("indicator") == "Total Ecosystem").collect())
    assert rows == [1.0, 2.0]
    assert {r.year for r in out.collect()} == {2019}


def _catalog_with(**changes) -> Catalog:
    d = default_catalog().to_dict()
    d.update(changes)
    return Catalog.from_dict(d)


def test_both_signs_cancel_in_star_and_first_wins_in_flat(spark):
    catalog = _catalog_with(stock_changes={"X": {"+": ["Gross Growth"], "-": ["Gross Growth"]}})
    star_terms = {(r.flux_collection, r.sign) for r in cat.stock_change_terms(spark, catalog).collect()}
    assert star_terms == {("Gross Growth", 1), ("Gross Growth", -1)}
    flat_terms = [(r.flux_collection, r.sign) for r in cat.flat_stock_change_terms(spark, catalog).collect()]
    assert flat_terms == [("Gross Growth", 1)]
    kinds = {p[0] for p in cat.static_problems(catalog)}
    assert "both_signs" in kinds


def test_collection_names_ignore_case_and_unknown_ones_stop_the_compile(spark):
    lower = _catalog_with(pool_indicators={"Dead": "dom"})
    pools = spark.createDataFrame([(1, "MediumSoil")], "id long, poolname string")
    members = cat.pool_indicator_members(spark, lower, cat.pool_membership(spark, lower, pools)).collect()
    assert [(m.indicator, m.pool_collection, m.pool_id) for m in members] == [("Dead", "DOM", 1)]
    missing = _catalog_with(pool_indicators={"Gone": "Missing"})
    with pytest.raises(cat.CatalogError):
        cat.validate_catalog(missing)
    bad_cause = Catalog.from_dict({**default_catalog().to_dict(),
                                   "fluxes": {"F": {"source": "Sometimes", "from": "CO2", "to": "CO2"}}})
    with pytest.raises(cat.CatalogError):
        cat.validate_catalog(bad_cause)
    assert cat.catalog_problems(spark, default_catalog(), pools.limit(0)).where("kind = 'unknown_pool'").count() > 0


def test_rounding_keeps_tiny_positive_totals(spark):
    star = _star(spark, [(1, 1, None, 1, 2, 1e-7)])
    got = st.flux_indicators(spark, star, default_catalog(), precision=6).collect()
    assert [(r.indicator, r.flux_tc) for r in got] == [("GrossGrowth_AG", 0.0)]


def test_classifier_names(spark):
    none = _star(spark, [(1, 1, None, 1, 2, 1.0)], classifiers=())
    assert none.classifiers == []
    assert st.flux_indicators(spark, none, default_catalog()).count() == 1
    dotted = _star(spark, [(1, 1, None, 1, 2, 1.0)], classifiers=("a.b",))
    assert st.flux_indicators(spark, dotted, default_catalog()).first()["a.b"] == "pine"
    clash = spark.createDataFrame([], "id long, jobid long, year string")
    with pytest.raises(ClassifierNameError):
        discover_classifiers(clash)


def test_any_to_any_counts_every_flux_once(spark):
    catalog = Catalog.from_dict({"pool_collections": {}, "flux_collections": {}, "stock_changes": {},
                                 "pool_indicators": {},
                                 "fluxes": {"All": {"source": "Combined", "from": "Any", "to": "Any"}}})
    raw = spark.createDataFrame([(2020, "FL", "0-19", None, None, None, "CO2", 1.0),
                                 (2020, "FL", "0-19", None, None, "Peat", None, 2.0)],
                                "year int, unfccc_land_class string, age_range string, disturbance_type string, "
                                "disturbance_code int, from_pool string, to_pool string, flux_tc double")
    flux = fl.flat_flux_indicators(spark, raw, catalog, [])
    assert [r.flux_tc for r in flux.collect()] == [3.0]
