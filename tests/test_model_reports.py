"""Laws and hand-made cases of the model reports."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import churn, revenue
from storelens.plans import jobs
from storelens.sources.tables import load_tables


def test_next_month_churn_is_forecast_from_the_past(spark, data_root):
    rows = jobs.next_month_churn(spark, os.path.join(data_root, "sf0.1"))
    test = rows.where("split = 'test'").withColumnRenamed("churn_probability", "score").toPandas()
    assert len(test) >= 1000 and test["score"].between(0, 1).all()
    assert (test["predicted"] == (test["score"] >= 0.5)).all()
    bad, good = (test["score"][test["churned"] == c].to_numpy() for c in (1, 0))
    auc = np.mean(np.sign(bad[:, None] - good) / 2 + 0.5)
    assert auc >= 0.75


def test_later_rows_change_no_input(spark, data_root):
    t, as_of = load_tables(spark, os.path.join(data_root, "sf0.001")), churn.FORECAST_FROM
    past = type(t)(t.shoppers, t.products, t.orders.where(F.col("order_date") < F.lit(as_of)), t.lines, t.sessions.where(F.col("session_start") < F.lit(as_of)))
    table = lambda tables: sorted(map(str, jobs._features(tables, as_of, before=as_of).collect()))
    assert table(t) == table(past)


def test_next_orders_label_has_half_open_days(spark):
    start = dt.datetime(2024, 5, 31)
    days = [(1, start), (2, start + dt.timedelta(days=30)), (3, start - dt.timedelta(seconds=1)), (4, start + dt.timedelta(days=29, hours=23)), (1, start)]
    orders = spark.createDataFrame(days, "customer_id long, order_date timestamp_ntz")
    rows = churn.label_next_orders(spark.createDataFrame([(i,) for i in range(1, 6)], "customer_id long"), orders, start).collect()
    assert {r.customer_id: r.churned for r in rows} == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_model_run_report_meets_its_acceptance(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    rows = jobs.model_run_report(spark, path).collect()
    assert len(rows) == 1 and rows[0].test_auc >= 0.95 and rows[0].cv_auc_mean >= 0.95
    rate = jobs.churn_label(spark, path).first()["churn_rate"]
    assert abs(rows[0].churn_rate - rate) < 1e-12 and -1 <= rows[0].silhouette <= 1


def test_kpi_cards_count_each_shopper_once(spark):
    ids = [1, 1, 32768, 32769, 10**12, 10**12, 0, None]
    rows = [(i, "Delivered" if n % 2 else "Cancelled", 10) for n, i in enumerate(ids)]
    orders = spark.createDataFrame(rows, "customer_id long, status string, total_amount int").withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    row = revenue.kpi_summary(orders).first()
    assert (row.customers, row.delivered_orders, float(row.delivered_revenue), row.avg_order_value, row.cancelled_pct) == (5, 4, 40.0, 10.0, 50.0)
    assert tuple(map(float, revenue.kpi_summary(orders.limit(0)).first())) == (0, 0, 0, 0, 0)


def test_cross_validation_scores_each_fold_with_a_model_of_the_others(spark):
    draw = np.random.default_rng(5)
    rows = [(i, int(i % 4 == 0), float(i % 4 == 0) + draw.normal() / 9, draw.normal()) for i in range(400)]
    labelled = spark.createDataFrame(rows, "customer_id long, churned int, told double, noise double")
    folded = churn.fold_of(labelled).cache()
    informed = churn.cross_validate(folded, inputs=("told", "noise"), trees=5).collect()
    guessed = churn.cross_validate(folded, inputs=("noise",), trees=5).collect()
    assert [r.fold for r in informed] == [1, 2, 3, 4, 5] and sum(r.test_rows for r in informed) == 400
    assert informed[0].mean_auc > 0.99 and 0.3 < guessed[0].mean_auc < 0.7
    aucs = [r.auc for r in guessed]
    assert guessed[0].mean_auc == pytest.approx(np.mean(aucs)) and guessed[0].std_auc == pytest.approx(np.std(aucs))


def test_every_task_has_its_share_of_each_fold(spark):
    labelled = spark.range(4000).select(F.col("id").alias("customer_id"), (F.col("id") % 4 == 0).cast("int").alias("churned"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = churn.fold_of(labelled).groupBy(F.spark_partition_id()).agg(F.count_distinct("fold", "churned").alias("kinds")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) == 8 and all(p.kinds == 10 for p in parts)
