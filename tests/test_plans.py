"""Plan checks: the reports stay on the JVM, tiles avoid single-task windows,
and filters and column choices reach the Parquet scans."""

from __future__ import annotations

import pytest

from storelens.__main__ import main
from storelens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")

JVM_ONLY = [
    "monthly_revenue_trend",
    "category_revenue",
    "cohort_retention",
    "rfm_ntile",
    "exit_page_analysis",
    "top_products",
    "channel_order_value",
    "customer_ltv",
    "payment_share_by_city",
    "weekly_rolling_revenue",
    "category_cancellations",
    "device_conversion",
    "customer_features",
    "roc_auc",
    "constraint_violations",
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_report_runs_without_python_workers(name, spark, sf001):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["rfm_ntile", "customer_ltv"])
def test_tiles_use_range_partitioning_not_a_global_ntile(name, spark, sf001):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert "ntile(" not in plan


def test_date_and_status_filters_reach_the_scan(spark, sf001):
    plan = executed_plan(jobs.kpi_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line][0]
    assert "order_date" in scan.split("DataFilters:")[1]
    plan = executed_plan(jobs.category_revenue(spark, sf001))
    scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line][0]
    assert "Delivered" in scan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = executed_plan(jobs.session_funnel(spark, sf001))
    scan = [line for line in plan.splitlines() if "web_sessions.parquet" in line][0]
    assert "pages_viewed" in scan and "device" not in scan and "duration_seconds" not in scan


def test_command_line_passes_dates_and_cities(spark, sf001, duck, tmp_path):
    out = str(tmp_path / "orders")
    chosen = ["--start", "2024-04-01", "--end", "2024-04-30", "--city", "Kelmora"]
    assert main(["run", "filter_orders", sf001, out, *chosen]) == 0
    wanted = """SELECT count(DISTINCT order_id) FROM shop_orders WHERE CAST(order_date AS DATE) BETWEEN '2024-04-01' AND '2024-04-30'
                AND customer_id IN (SELECT customer_id FROM shoppers WHERE city = 'Kelmora')"""
    assert spark.read.parquet(out).count() == duck.execute(wanted).fetchone()[0] > 0
    assert main(["run", "order_status_mix", sf001, out, *chosen]) == 2
