"""Hand-made cases for the rules that are easy to get wrong, on small tables
built in the test (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.functions.numeric import money_mean
from storelens.functions.calendar import monday_week_label, week_ending_sunday
from storelens.functions.ranking import add_ntile, global_row_index, running_totals
from storelens.functions.stats import box_statistics, equal_width_histogram, exact_quantiles
from storelens.operators import accounts, churn, customers, features, funnel, pricing, products, quality, revenue
from storelens.plans import jobs
from storelens.sources.tables import LINES_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, SESSIONS_SCHEMA, SHOPPERS_SCHEMA

TS = dt.datetime


def orders_df(spark, rows):
    """rows: (order_id, customer_id, order_date, status, total_amount)."""
    full = [
        (oid, cid, ts, status, "UPI", Decimal(total), Decimal("0.00"), Decimal("0.00"), Decimal(total), None)
        for oid, cid, ts, status, total in rows
    ]
    return spark.createDataFrame(full, ORDERS_SCHEMA)


def shoppers_df(spark, rows):
    """rows: (customer_id, city, signup_date)."""
    full = [(cid, f"n{cid}", f"e{cid}", city, 30, "M", "New", "Organic", signup, 1) for cid, city, signup in rows]
    return spark.createDataFrame(full, SHOPPERS_SCHEMA)


def test_shipping_edge(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, Decimal("499.00"), None, Decimal("499.00")), (2, 2, 1, 1, Decimal("500.00"), None, Decimal("500.00"))],
        LINES_SCHEMA,
    )
    out = {r.order_id: r.total_amount for r in pricing.order_totals(lines).collect()}
    assert out == {1: Decimal("637.82"), 2: Decimal("590.00")}


def test_price_lines_null_discount(spark):
    lines = spark.createDataFrame(
        [(1, 1, 7, 3, Decimal("1.00"), None, Decimal("1.00")), (2, 1, 7, 1, Decimal("1.00"), Decimal("0.05"), Decimal("1.00"))],
        LINES_SCHEMA,
    )
    catalog = spark.createDataFrame(
        [(7, "x", "c", Decimal("10.10"), None, None, None, None, 1)], PRODUCTS_SCHEMA
    )
    out = {r.item_id: (r.line_total, r.discount_pct) for r in pricing.price_lines(lines, catalog).collect()}
    assert out == {1: (Decimal("30.30"), None), 2: (Decimal("9.60"), Decimal("0.05"))}


def test_recency_truncates_toward_zero(spark):
    o = orders_df(
        spark,
        [(1, 1, TS(2024, 5, 30, 10), "Delivered", "10.00"), (2, 2, TS(2024, 5, 30), "Delivered", "10.00"),
         (3, 3, TS(2024, 7, 2, 10), "Delivered", "10.00")],
    )
    rec = {r.customer_id: r.recency_days for r in customers.delivered_rfm(o).collect()}
    assert rec == {1: 30, 2: 31, 3: -2}


def test_inverted_ntile_scores_and_quantile_scores(spark):
    # Customer 1 is best on all three measures, customer 5 worst.
    rows = []
    oid = 0
    for cid in range(1, 6):
        for k in range(6 - cid):
            oid += 1
            rows.append((oid, cid, TS(2024, 6, 1) - dt.timedelta(days=10 * cid + k), "Delivered", str(1000 * (6 - cid))))
    o = orders_df(spark, rows)
    base = customers.delivered_rfm(o)
    tiles = {r.customer_id: (r.rfm_total, r.rfm_segment) for r in customers.rfm_ntile(base).collect()}
    assert tiles[1] == (3, "Needs Attention")
    s = shoppers_df(spark, [(c, "A", dt.date(2023, 1, 1)) for c in range(1, 6)])
    q = {r.customer_id: (r.rfm_score, r.rfm_segment) for r in customers.rfm_quantile(customers.rfm_base(o, s)).collect()}
    assert q[1] == (15, "Champions")


def test_tied_values_share_a_quantile_bin(spark):
    o = orders_df(spark, [(i, i, TS(2024, 6, 20), "Delivered", "100.00") for i in range(1, 11)])
    s = shoppers_df(spark, [(i, "A", dt.date(2023, 1, 1)) for i in range(1, 11)])
    base = customers.rfm_base(o, s)
    q = customers.rfm_quantile(base).collect()
    assert {r.r for r in q} == {5} and {r.m for r in q} == {1}
    nt = customers.rfm_ntile(customers.delivered_rfm(o)).collect()
    assert sorted(r.r_score for r in nt) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_zero_span_ltv_is_null(spark):
    o = orders_df(spark, [(1, 1, TS(2024, 1, 1), "Delivered", "50.00")])
    s = shoppers_df(spark, [(1, "A", dt.date(2023, 1, 1))])
    r = customers.customer_ltv(o, s).collect()[0]
    assert r.monthly_revenue_rate is None and r.ltv_quartile == 1


def test_status_scope_of_monetary(spark):
    o = orders_df(spark, [(1, 1, TS(2024, 1, 1), "Delivered", "100.00"), (2, 1, TS(2024, 1, 2), "Cancelled", "50.00")])
    assert customers.delivered_rfm(o).collect()[0].monetary == Decimal("100.00")
    assert features.order_features(o).collect()[0].monetary == Decimal("150.00")


def test_category_diversity_is_not_per_order(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a", 1), (2, 1, "b", 2)], "order_id long, customer_id long, category string, item_id long"
    )
    assert features.category_diversity(lines).collect()[0].avg_categories_per_order == 2.0
    assert features.category_diversity(lines, per_order=True).collect()[0].avg_categories_per_order == 1.0


def test_shopper_without_activity_is_zero_and_retained(spark):
    s = shoppers_df(spark, [(1, "A", dt.date(2024, 6, 1))])
    tenure = features.customer_tenure(s)
    empty_orders = features.order_features(orders_df(spark, []))
    div = features.category_diversity(
        spark.createDataFrame([], "order_id long, customer_id long, category string, item_id long")
    )
    sess = features.session_features(spark.createDataFrame([], SESSIONS_SCHEMA))
    f = features.customer_features(tenure, empty_orders, div, sess)
    row = f.collect()[0]
    assert row.frequency == 0 and row.session_count == 0 and row.recency_days == 0 and row.tenure_days == 29
    assert features.churn_label(f).collect()[0].churned == 0


def test_cancellations_count_lines(spark):
    sold = spark.createDataFrame(
        [(1, 1, "c", "Cancelled"), (2, 1, "c", "Cancelled"), (3, 2, "c", "Delivered")],
        "item_id long, order_id long, category string, status string",
    )
    r = products.category_cancellations(sold).collect()[0]
    assert (r.total_orders, r.cancelled, r.cancel_rate_pct) == (2, 2, 66.7)


def test_week_labels_and_week_ends(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2024, 12, 31), dt.date(2025, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(monday_week_label("d").alias("w"), week_ending_sunday("d").alias("s")).collect()
    assert [r.w for r in out] == ["2023-W00", "2023-W01", "2024-W53", "2025-W00"]
    assert out[2].s == out[3].s == dt.date(2025, 1, 5)


def test_gaps_are_skipped_by_trend_and_filled_by_series(spark):
    o = orders_df(spark, [(1, 1, TS(2024, 1, 5), "Delivered", "100.00"), (2, 1, TS(2024, 3, 5), "Delivered", "150.00")])
    trend = revenue.monthly_revenue_trend(o).orderBy("month").collect()
    assert [r.mom_growth_pct for r in trend] == [None, 50.0]
    series = revenue.delivered_series(o, "month").orderBy("ds").collect()
    assert [r.y for r in series] == [Decimal("100.00"), Decimal("0.00"), Decimal("150.00")]


def test_centered_mean(spark):
    s = spark.createDataFrame([(dt.date(2024, 1, i), float(i)) for i in range(1, 6)], "ds date, y double")
    out = [r.centered_mean for r in revenue.centered_rolling_mean(s).orderBy("ds").collect()]
    assert out == [None, None, 2.5, 3.5, None]


def test_band_edges(spark):
    s = spark.createDataFrame([(0.0,), (0.3,), (0.6,), (1.0,)], "score double")
    out = [r.b for r in s.select(churn.risk_band(F.col("score")).alias("b")).collect()]
    assert out == [None, "Low", "Medium", "High"]


def test_previous_window_ignores_cities(spark):
    o = orders_df(
        spark,
        [(1, 1, TS(2024, 3, 15), "Delivered", "100.00"), (2, 2, TS(2024, 3, 2), "Delivered", "50.00"),
         (3, 2, TS(2024, 3, 1, 23), "Delivered", "70.00")],
    )
    s = shoppers_df(spark, [(1, "A", dt.date(2023, 1, 1)), (2, "B", dt.date(2023, 1, 1))])
    r = revenue.period_over_period(o, s, dt.date(2024, 3, 11), dt.date(2024, 3, 20), ["A"]).collect()[0]
    assert (r.current_revenue, r.previous_revenue, r.previous_orders) == (Decimal("100.00"), Decimal("50.00"), 1)
    assert r.revenue_change_pct == 100.0


def test_previous_revenue_of_zero_counts_as_one(spark):
    o = orders_df(spark, [(1, 1, TS(2024, 3, 15), "Delivered", "50.00")])
    s = shoppers_df(spark, [(1, "A", dt.date(2023, 1, 1))])
    r = revenue.period_over_period(o, s, dt.date(2024, 3, 11), dt.date(2024, 3, 20), ["A"]).collect()[0]
    assert r.revenue_change_pct == 4900.0


def test_money_means_round_ties_up(spark):
    rows = [(Decimal("38706.95"), 2, 19353.48), (Decimal("-0.01"), 2, -0.01), (Decimal("1.00"), 3, 0.33), (Decimal("5.00"), 0, None)]
    df = spark.createDataFrame(rows, "total decimal(18,2), n long, mean double")
    assert [r[0] for r in df.select(money_mean("total", "n")).collect()] == [r[2] for r in rows]


def test_funnel_depths(spark):
    rows = [(i, None, TS(2024, 1, 1), 60, "mobile", "Direct", "home", "home", d, int(d == 6)) for i, d in enumerate([1, 1, 3, 6])]
    s = spark.createDataFrame(rows, SESSIONS_SCHEMA)
    out = [r.reached for r in funnel.session_funnel(s).orderBy("depth").collect()]
    assert out == [4, 2, 2, 1, 1, 1]


def test_dirty_rows_counted_once_each(spark):
    s = shoppers_df(spark, [(1, "A", dt.date(2024, 1, 10)), (1, "A", dt.date(2024, 1, 10))])
    o = orders_df(spark, [(1, 1, TS(2024, 1, 1), "Delivered", "1.00"), (2, 99, TS(2024, 1, 1), "Delivered", "1.00")])
    p = spark.createDataFrame([(1, "x", "c", Decimal("0.00"), None, None, None, None, 1)], PRODUCTS_SCHEMA)
    tables = {
        "shoppers": s,
        "catalog_products": p,
        "shop_orders": o,
        "order_lines": spark.createDataFrame([], LINES_SCHEMA),
        "web_sessions": spark.createDataFrame([], SESSIONS_SCHEMA),
    }
    prof = {r.table_name: r.duplicate_rows for r in quality.table_profile(tables).collect()}
    assert prof["shoppers"] == 1 and prof["shop_orders"] == 0
    v = {(r.rule, r.table_name, r.column_name): r.violations for r in quality.constraint_violations(tables).collect()}
    assert v[("foreign_key", "shop_orders", "customer_id")] == 1
    assert v[("primary_key", "shoppers", "customer_id")] == 2
    early = quality.orders_before_signup(o, s.dropDuplicates(["customer_id"])).collect()[0]
    assert (early.orders_before_signup, early.unknown_customer) == (1, 1)
    assert quality.invalid_prices(p).collect()[0].price_not_positive == 1
    assert quality.gross_margin(p).collect()[0].products == 0


def test_distributed_ntile_equals_ntile(spark):
    rng = np.random.default_rng(3)
    vals = [(int(i), int(x)) for i, x in enumerate(rng.integers(0, 5, 203))]
    df = spark.createDataFrame(vals, "id long, x long")
    ours = add_ntile(df, [F.col("x").desc(), F.col("id").asc()], 5, "t", buckets=7)
    from pyspark.sql import Window

    ref = df.select("id", F.ntile(5).over(Window.orderBy(F.col("x").desc(), "id")).alias("t"))
    assert sorted(ours.select("id", "t").collect()) == sorted(ref.collect())
    idx = global_row_index(df, [F.col("id").asc()], buckets=4).select("id", "row_index").collect()
    assert all(r.id == r.row_index for r in idx)


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(5)
    vals = [(float(x), int(y)) for x, y in zip(rng.random(50), rng.integers(0, 9, 50), strict=True)]
    df = spark.createDataFrame(vals, "s double, v long")
    out = running_totals(df, [F.col("s").desc()], ["v"], buckets=3).orderBy(F.col("s").desc()).collect()
    expected = np.cumsum([v for _, v in sorted(vals, key=lambda p: -p[0])])
    assert [r.v_cum for r in out] == list(expected)
    assert out[0].v_all == sum(v for _, v in vals)


def test_exact_quantiles_and_box_match_numpy(spark):
    rng = np.random.default_rng(7)
    xs = rng.normal(size=101).tolist() + [25.0]
    df = spark.createDataFrame([(i, "g", float(x)) for i, x in enumerate(xs)], "id long, g string, x double")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75], ["a", "b", "c"], ["g"]).collect()[0]
    assert np.allclose([q.a, q.b, q.c], np.quantile(xs, [0.25, 0.5, 0.75]), rtol=1e-12)
    box = box_statistics(df, "x", ["g"]).collect()[0]
    q1, q3 = np.quantile(xs, [0.25, 0.75])
    hi = q3 + 1.5 * (q3 - q1)
    assert box.upper_whisker == max(x for x in xs if x <= hi) and box.outliers >= 1


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 10]], "x double")
    h = {r.bin: r["count"] for r in equal_width_histogram(df, "x", 5).collect()}
    assert h == {1: 2, 2: 1, 3: 0, 4: 0, 5: 1}
    one = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert {r.bin: r["count"] for r in equal_width_histogram(one, "x", 4).collect()}[1] == 2


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(11)
    s = rng.integers(0, 6, 80) / 5.0
    y = rng.integers(0, 2, 80)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y, strict=True)], "score double, churned int")
    auc = churn.roc_auc(df).collect()[0].auc
    pos, neg = s[y == 1], s[y == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc == pytest.approx(brute, abs=1e-12)
    curve = churn.roc_curve(df).collect()
    assert max(r.tpr for r in curve) == 1.0 and max(r.fpr for r in curve) == 1.0


def test_stratified_split_quotas(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 211)]
    df = spark.createDataFrame(rows, "customer_id long, churned int")
    out = churn.stratified_split(df).collect()
    test = [r for r in out if r.split == "test"]
    assert len(out) == 210 and len(test) == 42
    pos = sum(1 for r in test if r.churned == 1)
    assert abs(pos - 0.2 * 30) <= 1
    again = churn.stratified_split(df.repartition(5)).collect()
    assert sorted(out) == sorted(again)


def test_quantiles_of_repeated_values_match_numpy(spark):
    rng = np.random.default_rng(0)
    xs = [float(x) for x in rng.integers(0, 30, 97)] + [100.0] + [7.0] * 60
    df = spark.createDataFrame([("g" if i % 3 else None, x) for i, x in enumerate(xs)], "g string, x double")
    probs = [0.2, 0.5, 0.75]
    found = {r.g: r for r in exact_quantiles(df, "x", probs, ["a", "b", "c"], ["g"]).collect()}
    for group, keep in (("g", lambda i: i % 3), (None, lambda i: not i % 3)):
        values = [x for i, x in enumerate(xs) if keep(i)]
        assert found[group].n == len(values)
        assert np.allclose(found[group][2:], np.quantile(values, probs))


def test_like_for_like_previous_window(spark):
    o = orders_df(
        spark,
        [(1, 1, TS(2024, 3, 15), "Delivered", "100.00"), (2, 2, TS(2024, 3, 2), "Delivered", "50.00"),
         (3, 1, TS(2024, 3, 1, 23), "Delivered", "70.00")],
    )
    s = shoppers_df(spark, [(1, "A", dt.date(2023, 1, 1)), (2, "B", dt.date(2023, 1, 1))])
    r = revenue.period_over_period(o, s, dt.date(2024, 3, 11), dt.date(2024, 3, 20), ["A"], like_for_like=True).collect()[0]
    assert (r.previous_revenue, r.previous_orders) == (Decimal("70.00"), 1)


def test_zero_score_band_option(spark):
    s = spark.createDataFrame([(0.0, 1.0, 3), (0.5, 2.0, 5)], "score double, monetary double, recency_days int")
    assert {r.band for r in churn.churn_risk_bands(s).collect()} == {"Medium"}
    assert {r.band for r in churn.churn_risk_bands(s, include_lowest=True).collect()} == {"Low", "Medium"}


def test_category_diversity_per_order_weighs_orders_equally(spark):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "a"), (1, 2, "a")], "customer_id long, order_id long, category string")
    assert features.category_diversity(lines, per_order=True).collect() == [(1, 1.5)]


def test_orders_are_credited_to_the_last_visit(spark):
    orders = orders_df(spark, [(i, 1, TS(2024, 1, 2, h), "Delivered", "1.00") for i, h in enumerate((8, 12, 15))] + [(9, 1, TS(2024, 2, 1), "Delivered", "1.00")])
    visits = [(1, 1, TS(2024, 1, 2, 9), "Email"), (2, 1, TS(2024, 1, 2, 12), "Search"), (3, 1, TS(2024, 1, 2, 12), "Social"), (4, None, TS(2024, 1, 3), "Direct")]
    sessions = spark.createDataFrame(visits, "session_id long, customer_id long, session_start timestamp_ntz, channel string")
    found = accounts.attribute_orders(orders, sessions)
    assert {r.order_id: r.channel for r in found.collect()} == {0: None, 1: "Social", 2: "Social", 9: "Social"}
    assert {(r.credited, r.channel, r.orders) for r in accounts.credited_channels(found).collect()} == {(False, None, 1), (True, "Social", 3)}


def test_accounts_with_one_address_are_one_person(spark):
    rows = [(5, "É@x.y "), (3, "é@X.y"), (3, "é@X.y"), (7, " "), (8, ""), (9, "e@x.y")]
    found = accounts.account_persons(spark.createDataFrame(rows, "customer_id long, email string"))
    assert {tuple(r) for r in found.collect()} == {(5, 3), (3, 3), (7, 7), (8, 8), (9, 9)}


@pytest.mark.parametrize(
    ("job", "scanned"),
    [
        (jobs.order_status_mix, {"shop_orders": {"order_id", "status"}}),
        (jobs.top_cities, {"shop_orders": {"order_id", "customer_id", "status", "total_amount"}, "shoppers": {"customer_id", "city"}}),
        (jobs.order_totals, {"order_lines": {"item_id", "order_id", "line_total"}}),
        (jobs.price_lines, {"order_lines": {"item_id", "order_id", "product_id", "quantity", "discount_pct"}}),
        (jobs.category_revenue, {"order_lines": {"item_id", "order_id", "product_id", "line_total"}, "shop_orders": {"order_id", "status"}}),
    ],
)
def test_reports_scan_only_their_columns(spark, sf001, capsys, job, scanned):
    job(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    found = {}
    for table, schema in re.findall(r"Location: \S+ \[\S*?/(\w+)\.parquet\].*?ReadSchema: struct<(.*?)>\n", plan, re.DOTALL):
        found[table] = set(re.findall(r"(\w+):", schema))
    assert {t: found[t] for t in scanned} == scanned
