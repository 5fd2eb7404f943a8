"""Runs that store many reports: each stored table equals the report by itself."""

from __future__ import annotations

import os

import pytest
from storelens.plans import jobs, runs
from tests.helpers import rows_of

REPORTS = {
    runs.kpi_query_batch: ("monthly_revenue_trend", "category_revenue", "cohort_retention", "device_conversion"),
    runs.dashboard_refresh: ("kpi_summary", "dashboard_forecast", "forecast_summary"),
    runs.eda_chart_report: ("peak_period", "price_distribution", "data_quality_report", "top_cities"),
}


@pytest.mark.parametrize("run", REPORTS)
def test_stored_reports_equal_the_single_ones(spark, data_root, tmp_path, run):
    path, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    manifest = {r.dataset: r.rows for r in run(spark, path, out=out).collect()}
    assert all(name in manifest for name in REPORTS[run]) and len(manifest) >= 12
    if run is runs.kpi_query_batch:
        # It reads the tables it has curated, without their broken rows.
        path, out = os.path.join(out, "curated"), os.path.join(out, "kpi")
    for name in REPORTS[run]:
        stored = spark.read.parquet(os.path.join(out, name)).collect()
        assert len(stored) == manifest[name]
        assert rows_of(stored) == rows_of(getattr(jobs, name)(spark, path).collect())


def test_residuals_are_what_the_fit_leaves(spark, data_root):
    rows = jobs.forecast_residuals(spark, os.path.join(data_root, "sf0.01")).orderBy("ds").collect()
    assert all(abs(r.y - r.fitted - r.residual) < 1e-6 * max(1, abs(r.y)) for r in rows)
    trained = [r for r in rows if r.in_training]
    # A fit with an intercept leaves residuals that add up to nothing.
    assert len(trained) == 15 and abs(sum(r.residual for r in trained)) < 1e-6 * sum(r.y for r in trained)
    assert [r.in_training for r in rows] == [i < 15 for i in range(len(rows))]
