"""Checks and summaries against their SQL statements."""

from __future__ import annotations

import pytest

from carbonbook.operators import analysis_sql as sql
from carbonbook.plans import jobs
from tests.compare import same_rows

CASES = [
    ("stock_changes_by_eco_zone", sql.STOCK_CHANGES_BY_ECO_ZONE_SQL),
    ("age_class_distribution", sql.AGE_CLASS_DISTRIBUTION_SQL),
    ("pool_indicator_density", sql.POOL_INDICATOR_DENSITY_SQL),
    ("landscape_summary", sql.LANDSCAPE_SUMMARY_SQL),
    ("carbon_balance_check", sql.CARBON_BALANCE_CHECK_SQL),
    ("top_emitting_strata", sql.TOP_EMITTING_STRATA_SQL),
    ("stock_change_identities", sql.STOCK_CHANGE_IDENTITIES_SQL),
    ("disturbance_flux_coverage", sql.DISTURBANCE_FLUX_COVERAGE_SQL),
    ("land_class_transitions", sql.LAND_CLASS_TRANSITIONS_SQL),
    ("disturbance_emissions_by_type", sql.DISTURBANCE_EMISSIONS_BY_TYPE_SQL),
    ("star_input_check", sql.STAR_INPUT_CHECK_SQL),
    ("pool_flow_reachability", sql.POOL_FLOW_REACHABILITY_SQL),
    ("star_flat_flux_reconciliation", sql.STAR_FLAT_FLUX_RECONCILIATION_SQL),
    ("pool_stock_change_check", sql.POOL_STOCK_CHANGE_CHECK_SQL),
    ("disturbance_carbon_by_pool_collection", sql.DISTURBANCE_CARBON_BY_POOL_COLLECTION_SQL),
    ("disturbance_stock_effect", sql.DISTURBANCE_STOCK_EFFECT_SQL),
    ("greenhouse_gas_balance", sql.GREENHOUSE_GAS_BALANCE_SQL),
    ("error_impact", sql.ERROR_IMPACT_SQL),
    ("carbon_source_periods", sql.CARBON_SOURCE_PERIODS_SQL),
    ("disturbance_return_intervals", sql.DISTURBANCE_RETURN_INTERVALS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analysis_matches_sql(spark, request, folder, name, statement):
    path = request.getfixturevalue(folder)
    same_rows(getattr(jobs, name)(spark, path), path, statement)
