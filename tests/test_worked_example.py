"""A six-location landscape whose report values were worked out by hand.

One classifier (species), one land class (FL), the default catalog. Location 1 is the spin-up
state; event 1 is a fire at location 4 with fluxes from two modules; event 2 is an insect
outbreak at location 3 with no fluxes. The landscape is made up for the test.
"""

from __future__ import annotations

import pytest
from carbonbook.operators import star as st
from carbonbook.sources.catalog import default_catalog
from carbonbook.sources.star import star_from_tables

POOLS = {"SoftwoodMerch": 1, "MediumSoil": 2, "Atmosphere": 3, "CO2": 4}


@pytest.fixture(scope="module")
def star(spark):
    mk = spark.createDataFrame
    t = {
        "classifiersetdimension": mk([(1, 1, "pine"), (2, 1, None)], "id long, jobid long, species string"),
        "datedimension": mk([(1, 0), (2, 2020), (3, 2021)], "id long, year int"),
        "landclassdimension": mk([(1, "FL")], "id long, name string"),
        "ageclassdimension": mk([(1, 20, -1), (2, 0, 19), (3, -1, -1)], "id long, startage int, endage int"),
        "locationdimension": mk([(1, 1, 1, 1, 1, 10.0), (2, 1, 2, 1, 1, 6.0), (3, 1, 2, 1, 1, 4.0),
                                 (4, 1, 2, 1, 2, 2.0), (5, 2, 2, 1, 3, 8.0), (6, 1, 3, 1, 1, 10.0)],
                                "id long, classifiersetdimid long, datedimid long, landclassdimid long, "
                                "ageclassdimid long, area double"),
        "pooldimension": mk([(v, k) for k, v in POOLS.items()], "id long, poolname string"),
        "pools": mk([(1, 1, 90.0), (2, 1, 60.0), (3, 1, 40.0), (5, 2, 16.0)],
                    "locationdimid long, poolid long, poolvalue double"),
        "fluxes": mk([(1, 1, None, 3, 1, 9.0), (2, 1, None, 3, 1, 12.0), (3, 1, None, 3, 1, 8.0),
                      (2, 1, None, 2, 4, 5.0), (4, 1, 1, 1, 4, 3.0), (4, 2, 1, 1, 2, 7.0),
                      (5, 1, None, 3, 1, -1.0)],
                     "locationdimid long, moduleinfodimid long, disturbancedimid long, poolsrcdimid long, "
                     "pooldstdimid long, fluxvalue double"),
        "disturbancedimension": mk([(1, 4, 1, 1, 2.0), (2, 3, 1, 2, 4.0)],
                                   "id long, locationdimid long, previouslocationdimid long, "
                                   "disturbancetypedimid long, area double"),
        "disturbancetypedimension": mk([(1, 1, "Fire"), (2, 3, "Insects")],
                                       "id long, disturbancetype int, disturbancetypename string"),
        "agearea": mk([(1, 1, 10.0), (2, 1, 6.0), (3, 1, 4.0), (4, 2, 2.0), (5, 3, 8.0), (6, 1, 10.0)],
                      "locationdimid long, ageclassdimid long, area double"),
        "errordimension": mk([(1, "growth", "no yield"), (2, "decay", "no params")],
                             "id long, module string, error string"),
        "locationerrordimension": mk([(2, 1), (3, 1)], "locationdimid long, errordimid long"),
    }
    return star_from_tables(t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, "" if v is None else str(v)) for v in t))


def test_location_context_carries_stratum_area(star):
    ctx = {r.locationdimid: r for r in st.location_context(star).collect()}
    assert ctx[2].area == 10 and ctx[3].area == 10
    assert ctx[5].age_range == "N/A" and ctx[4].age_range == "0-19" and ctx[1].age_range == "20+"


def test_flux_indicators(spark, star):
    f = st.flux_indicators(spark, star, default_catalog())
    got = rows(f, "indicator", "year", "disturbance_type", "flux_tc")
    assert len(got) == 11
    assert ("GrossGrowth_AG", 0, None, 9.0) in got and ("GrossGrowth_AG", 2020, None, 20.0) in got
    for name in ("DOMCO2Emission", "DOMCO2Emission - Annual Process", "MediumToAir"):
        assert (name, 2020, None, 5.0) in got
    for name in ("CO2Production", "BioCO2Emission", "MerchToAir"):
        assert (name, 2020, "Fire", 3.0) in got
    for name in ("BiomassToDOM", "Mortality - Combined", "MerchLitterInput"):
        assert (name, 2020, "Fire", 7.0) in got


def _changes(spark, star):
    cat = default_catalog()
    flux = st.flux_indicators(spark, star, cat)
    agg = st.flux_aggregates(spark, star, cat, flux)
    return agg, st.stock_changes(spark, star, cat, agg)


def test_aggregates_and_stock_changes(spark, star):
    agg, sc = _changes(spark, star)
    assert agg.count() == 19
    assert sc.count() == 27
    got = {(r.indicator, r.year, r.age_range): r.flux_tc for r in sc.collect()}
    assert got[("NPP", 2020, "20+")] == 20 and got[("Rh", 2020, "20+")] == 5
    assert got[("NEP", 2020, "20+")] == 15 and got[("NBP", 2020, "20+")] == 15
    assert got[("NBP", 2020, "0-19")] == -3 and got[("Disturbance Losses", 2020, "0-19")] == 3
    assert ("NEP", 2020, "0-19") not in got
    assert got[("NPP", 0, "20+")] == got[("NEP", 0, "20+")] == got[("NBP", 0, "20+")] == 9


def test_pool_indicators(spark, star):
    pools = st.pool_indicators(spark, star, default_catalog())
    got = rows(pools, "indicator", "species", "pool_tc")
    assert len(got) == 6
    for name in ("Total Ecosystem", "Total Biomass", "Merch/Other", "Aboveground Biomass"):
        assert (name, "pine", 100.0) in got
    assert ("Total Ecosystem", None, 16.0) in got and ("Deadwood", None, 16.0) in got


def test_disturbance_reports(star):
    di = st.disturbance_indicators(star).collect()
    assert len(di) == 1
    r = di[0]
    assert (r.disturbance_type, r.pre_dist_age_range, r.post_dist_age_range) == ("Fire", "20+", "0-19")
    assert (r.dist_area, r.dist_carbon, r.dist_carbon_per_ha) == (4.0, 10.0, 2.5)
    assert rows(st.total_disturbed_areas(star), "disturbance_type", "dist_area") == [("Fire", 2.0), ("Insects", 4.0)]
    assert rows(st.disturbance_fluxes(star), "from_pool", "to_pool", "flux_tc") == [
        ("SoftwoodMerch", "CO2", 3.0), ("SoftwoodMerch", "MediumSoil", 7.0)]


def test_age_and_error_indicators(star):
    got_ages = {tuple(r) for r in st.age_indicators(star).select("year", "species", "age_range", "area").collect()}
    assert got_ages == {(2020, "pine", "20+", 10.0), (2020, "pine", "0-19", 2.0), (2020, None, "N/A", 8.0),
                        (2021, "pine", "20+", 10.0)}
    got = {r.module: r for r in st.error_indicators(star).collect()}
    assert got["growth"].area == 20.0
    assert got["decay"].year is None and got["decay"].species is None and got["decay"].area is None


def test_stock_change_density(spark, star):
    _, sc = _changes(spark, star)
    dens = st.yearly_density(sc, st.age_indicators(star), [])
    got = {(r.indicator, r.year): (r.flux_tc, r.flux_tc_per_ha) for r in dens.collect()}
    assert got[("NBP", 2020)] == (12.0, 0.6)
    assert got[("NEP", 2020)] == (15.0, 0.75)
    assert got[(None, 2021)] == (0.0, 0.0)
    assert not any(year == 0 for _, year in got)
