"""Model jobs: acceptance laws of the churn forest, k-means, silhouettes and
PCA, plus the live tables' restart behaviour and curation reruns."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import churn
from storelens.plans import jobs
from storelens.sources.curate import curate_raw_tables, load_curated
from storelens.streaming import live
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def scored_all(spark, sf001):
    return jobs.score_churn(spark, sf001).collect()


def test_churn_forest_scores_every_shopper(scored_all, spark, sf001):
    n = jobs.customer_features(spark, sf001).count()
    assert len(scored_all) == n
    assert all(0.0 <= r.churn_probability <= 1.0 for r in scored_all)
    agree = np.mean([r.predicted == r.churned for r in scored_all])
    assert agree >= 0.95
    df = spark.createDataFrame([(r.churn_probability, r.churned) for r in scored_all], "score double, churned int")
    assert churn.roc_auc(df).first().auc >= 0.95


def test_train_churn_holds_out_a_fifth(spark, sf001):
    test_rows = jobs.train_churn(spark, sf001)
    n = jobs.customer_features(spark, sf001).count()
    assert test_rows.count() == -(-n // 5)
    assert churn.roc_auc(test_rows, score="churn_probability").first().auc >= 0.95


def test_feature_importance_law(spark, sf001):
    rows = jobs.feature_importance(spark, sf001).orderBy("rank").collect()
    assert len(rows) == 12 and rows[0].feature == "recency_days"
    values = [r.importance for r in rows]
    assert all(0 <= v <= 1 for v in values) and values == sorted(values, reverse=True)


def test_silhouette_estimate_is_exact_on_small_tables(spark, sf001):
    exact = jobs.silhouette_score(spark, sf001).first().silhouette
    est = jobs.silhouette_approx(spark, sf001).first().silhouette
    assert abs(exact - est) < 1e-9


def test_pca_signs_and_variance(spark, sf001):
    rows = jobs.pca_projection(spark, sf001).collect()
    z = jobs.standardize_features(spark, sf001).toPandas().drop(columns="customer_id").to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(z.T))
    order = np.argsort(vals)[::-1]
    assert rows[0].explained_pct_1 == pytest.approx(100 * vals[order[0]] / vals.sum(), rel=1e-6)
    assert np.var([r.pc1 for r in rows]) >= np.var([r.pc2 for r in rows])


def test_live_revenue_restart_counts_each_row_once(spark, sf001):
    src = tempfile.mkdtemp(prefix="live-src-")
    run_dir = tempfile.mkdtemp(prefix="live-run-")
    run = live.LiveRun(checkpoint=os.path.join(run_dir, "cp"), result=os.path.join(run_dir, "out"))
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    first, second = orders.randomSplit([0.5, 0.5], seed=4)
    first.toPandas().to_parquet(os.path.join(src, "shop_orders-part1.parquet"), index=False, coerce_timestamps="us")
    before = live.live_monthly_revenue(spark, src, run).agg(F.sum("orders")).first()[0]
    # Second arrival repeats some rows of the first (made-up redelivery).
    second.unionByName(first.limit(50)).toPandas().to_parquet(
        os.path.join(src, "shop_orders-part2.parquet"), index=False, coerce_timestamps="us"
    )
    after = live.live_monthly_revenue(spark, src, run)
    again = live.live_monthly_revenue(spark, src, run)
    distinct = orders.select("order_id").distinct().count()
    assert before <= distinct
    assert after.agg(F.sum("orders")).first()[0] == distinct
    assert sorted(after.collect()) == sorted(again.collect())
    shutil.rmtree(src)
    shutil.rmtree(run_dir)


def test_curation_rerun_is_stable(spark, data_root):
    out = tempfile.mkdtemp(prefix="curated-")
    odd = os.path.join(data_root, "odd")
    first = sorted(curate_raw_tables(spark, odd, out).collect())
    curated = load_curated(spark, out)
    n1 = curated.orders.count()
    assert curated.orders.groupBy("order_id").count().where("count > 1").count() == 0
    second = sorted(curate_raw_tables(spark, odd, out).collect())
    assert first == second and load_curated(spark, out).orders.count() == n1
    shutil.rmtree(out)


def test_approximate_rfm_edges_match_exact_on_small_tables(spark, sf001):
    exact = {r.customer_id: (r.r, r.f, r.m) for r in jobs.rfm_quantile(spark, sf001).collect()}
    approx = {r.customer_id: (r.r, r.f, r.m) for r in jobs.rfm_quantile_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(exact[k][1] == approx[k][1] for k in exact)
    agree = sum(exact[k] == approx[k] for k in exact) / len(exact)
    assert agree >= 0.95


def test_discount_sample_rows_are_real_delivered_lines(spark, sf001, duck):
    rows = jobs.discount_sample(spark, sf001).collect()
    again = jobs.discount_sample(spark, sf001).collect()
    assert sorted(rows) == sorted(again)
    truth = {
        r[0]: r[1:]
        for r in duck.execute(
            """SELECT l.item_id, p.category, CAST(l.discount_pct AS DOUBLE) * 100.0, l.line_total
               FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
               JOIN catalog_products p USING (product_id) WHERE o.status = 'Delivered'"""
        ).fetchall()
    }
    assert len({r.item_id for r in rows}) == len(rows)
    for r in rows:
        category, disc, total = truth[r.item_id]
        assert r.category == category and r.line_total == total
        assert (r.discount_pct_x100 is None and disc is None) or abs(r.discount_pct_x100 - disc) < 1e-9
    share = duck.execute(
        """SELECT avg(CASE WHEN o.status = 'Delivered' AND p.product_id IS NOT NULL THEN 1.0 ELSE 0.0 END)
           FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
           LEFT JOIN catalog_products p USING (product_id)"""
    ).fetchone()[0]
    assert abs(len(rows) / 5000 - share) < 0.05


def test_live_funnel_keeps_late_sessions_of_later_files(spark, sf001, duck):
    import pyarrow.parquet as pq

    src = tempfile.mkdtemp(prefix="live-src-")
    run_dir = tempfile.mkdtemp(prefix="live-run-")
    run = live.LiveRun(checkpoint=os.path.join(run_dir, "cp"), result=os.path.join(run_dir, "out"))
    stored = pq.read_table(os.path.join(sf001, "web_sessions.parquet"))
    third = stored.num_rows // 3
    # Files arrive one after another, in a table that is a folder.
    os.makedirs(os.path.join(src, "web_sessions.parquet"))
    for i in range(3):
        part = stored.slice(i * third, None if i == 2 else third)
        pq.write_table(part, os.path.join(src, "web_sessions.parquet", f"part-{i}.parquet"))
        out = live.live_funnel(spark, src, run)
    assert_same_rows(out, duck.execute(live.LIVE_FUNNEL_SQL))
    shutil.rmtree(src)
    shutil.rmtree(run_dir)
