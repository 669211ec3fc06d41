"""Each star report and lookup against its SQL statement, on generated and on irregular tables."""

from __future__ import annotations

import pytest

from carbonbook.operators import star as st
from carbonbook.operators import star_sql
from carbonbook.plans import jobs
from carbonbook.sources.star import read_star
from tests.compare import assert_same, same_rows

CASES = [
    ("pool_membership", star_sql.POOL_MEMBERSHIP_SQL),
    ("flux_routes", star_sql.FLUX_ROUTES_SQL),
    ("error_indicators", star_sql.ERROR_INDICATORS_SQL),
    ("flux_collection_members", star_sql.FLUX_COLLECTION_MEMBERS_SQL),
    ("stock_change_terms", star_sql.STOCK_CHANGE_TERMS_SQL),
    ("flat_stock_change_terms", star_sql.FLAT_STOCK_CHANGE_TERMS_SQL),
    ("pool_indicator_members", star_sql.POOL_INDICATOR_MEMBERS_SQL),
    ("stand_area", star_sql.STAND_AREA_SQL),
    ("location_context", star_sql.LOCATION_CONTEXT_SQL),
    ("flux_indicators", star_sql.FLUX_INDICATORS_SQL),
    ("flux_aggregates", star_sql.FLUX_AGGREGATES_SQL),
    ("stock_changes", star_sql.STOCK_CHANGES_SQL),
    ("pool_indicators", star_sql.POOL_INDICATORS_SQL),
    ("age_indicators", star_sql.AGE_INDICATORS_SQL),
    ("flux_density", star_sql.FLUX_DENSITY_SQL),
    ("flux_aggregate_density", star_sql.FLUX_AGGREGATE_DENSITY_SQL),
    ("stock_change_density", star_sql.STOCK_CHANGE_DENSITY_SQL),
    ("nbp_per_hectare", star_sql.NBP_PER_HECTARE_SQL),
    ("disturbance_indicators", star_sql.DISTURBANCE_INDICATORS_SQL),
    ("total_disturbed_areas", star_sql.TOTAL_DISTURBED_AREAS_SQL),
    ("disturbance_fluxes", star_sql.DISTURBANCE_FLUXES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_star_report_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    same_rows(getattr(jobs, name)(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_disturbance_reports_from_summed_fluxes(spark, request, folder):
    star = read_star(spark, request.getfixturevalue(folder))
    summed = star.with_tables(fluxes=st.summed_disturbance_fluxes(star))
    for report in (st.disturbance_indicators, st.disturbance_fluxes):
        assert_same(report(summed), report(star))
