"""Flat tables and flat reports against their SQL statements."""

from __future__ import annotations

import pytest

from carbonbook.operators import flat_sql
from carbonbook.plans import jobs
from tests.compare import same_rows

CASES = [
    ("flat_raw_ages", flat_sql.FLAT_RAW_AGES_SQL),
    ("flat_raw_pools", flat_sql.FLAT_RAW_POOLS_SQL),
    ("flat_raw_fluxes", flat_sql.FLAT_RAW_FLUXES_SQL),
    ("flat_raw_disturbances", flat_sql.FLAT_RAW_DISTURBANCES_SQL),
    ("spinup_year", flat_sql.SPINUP_YEAR_SQL),
    ("flat_flux_indicators", flat_sql.FLAT_FLUX_INDICATORS_SQL),
    ("flat_flux_aggregates", flat_sql.FLAT_FLUX_AGGREGATES_SQL),
    ("flat_stock_changes", flat_sql.FLAT_STOCK_CHANGES_SQL),
    ("flat_pool_indicators", flat_sql.FLAT_POOL_INDICATORS_SQL),
    ("flat_age_indicators", flat_sql.FLAT_AGE_INDICATORS_SQL),
    ("flat_disturbance_fluxes", flat_sql.FLAT_DISTURBANCE_FLUXES_SQL),
    ("flat_disturbance_indicators", flat_sql.FLAT_DISTURBANCE_INDICATORS_SQL),
    ("flat_total_disturbed_areas", flat_sql.FLAT_TOTAL_DISTURBED_AREAS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flat_report_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    same_rows(getattr(jobs, name)(spark, path), path, sql)
