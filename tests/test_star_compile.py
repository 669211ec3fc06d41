"""Every report that a star compile writes against its own job, rounded and copied ones included."""

from __future__ import annotations

import pytest

from carbonbook.plans import jobs
from carbonbook.plans.star import STAR_REPORTS, compile_star_reports
from carbonbook.session import run_folder
from carbonbook.sources.catalog import default_catalog
from carbonbook.sources.sinks import ReportSink
from carbonbook.sources.star import read_star
from tests.compare import assert_same

JOBS = {
    "v_flux_indicators": jobs.flux_indicators, "v_flux_indicator_aggregates": jobs.flux_aggregates,
    "v_stock_change_indicators": jobs.stock_changes, "v_pool_indicators": jobs.pool_indicators, "v_age_indicators": jobs.age_indicators,
    "v_error_indicators": jobs.error_indicators, "v_disturbance_indicators": jobs.disturbance_indicators,
    "v_total_disturbed_areas": jobs.total_disturbed_areas, "v_disturbance_fluxes": jobs.disturbance_fluxes,
    "v_flux_indicators_density": jobs.flux_density, "v_flux_indicator_aggregates_density": jobs.flux_aggregate_density,
    "v_stock_change_indicators_density": jobs.stock_change_density,
}


@pytest.fixture(scope="module")
def compiled(spark, odd):
    folder = run_folder(spark, "test_compile")
    counts = {r.report: r.rows for r in jobs.compile_star_reports(spark, odd, folder).collect()}
    return ReportSink(spark, folder), counts


def test_written_reports_equal_their_jobs(spark, odd, compiled):
    sink, counts = compiled
    assert set(counts) == set(STAR_REPORTS) == set(JOBS)
    for name, job in JOBS.items():
        assert_same(sink.read(name), job(spark, odd))
        assert counts[name] == sink.read(name).count()


def test_rounded_reports_equal_their_jobs(spark, odd):
    folder = run_folder(spark, "test_rounded")
    compile_star_reports(spark, read_star(spark, odd), default_catalog(), folder, precision=6)
    for name, job in (("v_flux_indicators", jobs.flux_indicators_rounded), ("v_stock_change_indicators", jobs.stock_changes_rounded)):
        assert_same(ReportSink(spark, folder).read(name), job(spark, odd))
