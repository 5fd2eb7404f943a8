"""Filtered dashboard reports, stock forecasts, suggestions and the segment report."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from storelens.operators import baskets, customers, funnel, inventory, products, revenue
from storelens.plans import jobs
from storelens.sources.versions import home_of, latest
from tests.conftest import duck_views

FILTERED_SQL = {
    "monthly_revenue_trend": ("month", revenue.MONTHLY_REVENUE_TREND_SQL),
    "category_revenue": ("category", products.CATEGORY_REVENUE_SQL),
    "category_discounts": ("category", products.CATEGORY_DISCOUNTS_SQL),
    "product_leaderboard": ("product_id", products.PRODUCT_LEADERBOARD_SQL),
    "payment_mix": ("payment_method", revenue.PAYMENT_MIX_SQL),
    "rfm_segment_counts": ("rfm_segment", customers.RFM_SEGMENT_COUNTS_SQL),
    "buyers_by_channel": ("acquisition_channel", customers.BUYERS_BY_CHANNEL_SQL),
    "session_funnel": ("depth", funnel.SESSION_FUNNEL_SQL),
    "device_conversion": ("device", funnel.DEVICE_CONVERSION_SQL),
    "channel_conversion": ("channel", funnel.CHANNEL_CONVERSION_SQL),
}


@pytest.mark.parametrize("cities", [revenue.FILTER_CITIES, ()])
def test_filtered_reports_are_the_reports_over_filtered_tables(spark, data_root, cities):
    path = os.path.join(data_root, "sf0.001")
    start, end = revenue.FILTER_START, revenue.FILTER_END
    con = duck_views(path)
    for table, date in (("shop_orders", "order_date"), ("web_sessions", "session_start")):
        chosen = f"AND customer_id IN (SELECT customer_id FROM shoppers WHERE city IN {tuple(cities)})" if cities else ""
        con.execute(f"CREATE TABLE chosen_{table} AS SELECT * FROM {table} WHERE CAST({date} AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' {chosen}")
    for table in ("shop_orders", "web_sessions"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM chosen_{table}")
    expected = {}
    for report, (key, sql) in FILTERED_SQL.items():
        result = con.execute(sql)
        names = [d[0] for d in result.description]
        kinds = [str(d[1]) for d in result.description]
        for row in result.fetchall():
            item = str(row[names.index(key)]) if row[names.index(key)] is not None else None
            for name, kind, value in zip(names, kinds, row, strict=True):
                if name != key and kind not in ("VARCHAR", "STRING"):
                    expected[report, item, name] = None if value is None else float(value)
    found = {(r.report, r.item, r.metric): r.value for r in jobs.filtered_reports(spark, path, start, end, cities).collect()}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == (None if value is None else pytest.approx(value, abs=1e-6)), key


def test_demand_equals_a_fit_per_product(spark):
    draw = np.random.default_rng(5)
    units = {1: draw.integers(0, 40, 18), 2: np.zeros(18, int), 3: np.arange(36, 0, -2), 4: np.full(18, 7)}
    rows = [(p, int(n), dt.datetime(2023 + i // 12, i % 12 + 1, 9)) for p, months in units.items() for i, n in enumerate(months) if n]
    rows += [(1, 500, dt.datetime(2022, 12, 31)), (1, 500, dt.datetime(2024, 7, 1)), (5, 3, dt.datetime(2024, 1, 1))]
    sold = spark.createDataFrame(rows, "product_id long, quantity int, order_date timestamp_ntz")
    catalog = spark.createDataFrame([(1, 60, 1), (2, 0, 1), (3, 5, 1), (4, None, 1), (5, 1, 0), (6, 1, None)], "product_id long, stock int, is_active int")
    monthly = inventory.monthly_demand(inventory.product_demand(sold, catalog))
    found = {r.product_id: r for r in inventory.stock_outlook(monthly, catalog).collect()}
    assert found.keys() == {1, 2, 3, 4}

    t, month = np.arange(24), np.arange(24) % 12 + 1
    x = np.column_stack([t, np.sin(np.pi * t / 6), np.cos(np.pi * t / 6), month >= 10, (month == 4) | (month == 5)]).astype(float)
    mean = x[:18].mean(axis=0)
    for product, y in units.items():
        past = x[:18] - mean
        beta = np.linalg.solve(past.T @ past + np.eye(5), past.T @ (y - y.mean()))
        forecast = np.maximum(y.mean() + (x[18:] - mean) @ beta, 0)
        row = found[product]
        assert row.forecast_units == pytest.approx(forecast.sum(), abs=1e-8)
        if row.stock is None:
            assert (row.stockout_month, row.shortfall_units) == (None, None)
            continue
        over = np.flatnonzero(forecast.cumsum() > row.stock + 1e-6)
        assert row.stockout_month == (f"2024-{7 + over[0]:02d}" if len(over) else None)
        assert row.shortfall_units == pytest.approx(max(forecast.sum() - row.stock, 0), abs=1e-8)


def test_inventory_forecast_stores_six_months_of_every_listed_product(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = jobs.inventory_forecast(spark, path).collect()
    monthly = spark.read.parquet(latest(spark, home_of(spark, "inventory_forecast", path)) + "/monthly")
    assert rows and monthly.count() == 6 * len(rows)
    assert {str(r.month) for r in monthly.select("month").distinct().collect()} == {f"2024-{m:02d}-01" for m in range(7, 13)}


def test_suggestions_add_up_over_purchases(spark):
    # A lists C and B, B lists C and D.
    tips = spark.createDataFrame([(1, 3, 40.0), (1, 2, 30.0), (2, 3, 10.0), (2, 4, 45.0)], "product_id long, recommended_id long, confidence_pct double")
    bought = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (8, 4), (9, 1)], "customer_id long, product_id long")
    rows = baskets.shopper_recommendations(bought, tips).collect()
    assert sorted(tuple(r) for r in rows) == [(7, 1, 3, 50.0, 1), (7, 2, 4, 45.0, 2), (9, 1, 3, 40.0, 1), (9, 2, 2, 30.0, 1)]
