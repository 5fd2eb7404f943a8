"""Stored results: homes, versions, reuse and replacement."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from storelens.plans import jobs
from storelens.sources import versions
from storelens.sources.curate import load_curated
from storelens.sources.tables import TABLES


@pytest.fixture
def shop(data_root) -> str:
    folder = tempfile.mkdtemp(prefix="shop-")
    for name in TABLES:
        # Without the mode of the source, which may be read-only.
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_model_jobs_share_one_feature_table_until_a_source_changes(spark, shop):
    first = jobs.customer_feature_table(spark, shop)
    home = versions.home_of(spark, "customer_features", shop)
    before = versions.latest(spark, home)
    assert jobs.customer_feature_table(spark, f"{shop}/").inputFiles() == first.inputFiles()
    jobs.churn_label(spark, shop).count()
    assert versions.latest(spark, home) == before
    # Twice as many sessions as files, with the same rows twice.
    sessions = os.path.join(shop, "web_sessions.parquet")
    more = spark.read.parquet(sessions).withColumn("session_id", F.col("session_id") + 10**9)
    more.coalesce(1).write.parquet(os.path.join(shop, "more"))
    part = next(f for f in os.listdir(os.path.join(shop, "more")) if f.endswith(".parquet"))
    shutil.copy(os.path.join(shop, "more", part), sessions)
    changed = jobs.customer_feature_table(spark, shop)
    assert versions.latest(spark, home) != before and changed.count() == first.count()


def test_a_stopped_write_leaves_the_earlier_result(spark):
    home = versions.home_of(spark, "test", tempfile.mkdtemp())
    assert versions.latest(spark, home) is None
    for n in (3, 5):
        with versions.new_version(spark, home, f"n{n}") as folder:
            spark.range(n).write.parquet(f"{folder}/rows")
    with pytest.raises(RuntimeError), versions.new_version(spark, home) as folder:
        spark.range(7).write.parquet(f"{folder}/rows")
        raise RuntimeError("stopped")
    assert spark.read.parquet(f"{versions.latest(spark, home)}/rows").count() == 5
    assert spark.read.parquet(f"{versions.latest(spark, home, 'n3')}/rows").count() == 3


def test_a_second_curation_replaces_the_first(spark, shop):
    home = versions.home_of(spark, "curated", shop)
    first = sorted(jobs.curate_raw_tables(spark, shop).collect())
    before = versions.latest(spark, home)
    assert sorted(jobs.curate_raw_tables(spark, shop).collect()) == first
    after = versions.latest(spark, home)
    assert after != before and load_curated(spark, after).orders.count() == load_curated(spark, before).orders.count() > 0


def test_a_live_job_goes_on_where_it_stopped(spark, shop):
    first = jobs.live_funnel(spark, shop).agg(F.sum("sessions")).first()[0]
    more = spark.read.parquet(os.path.join(shop, "web_sessions.parquet")).limit(10).withColumn("session_id", F.col("session_id") + 10**9)
    more.coalesce(1).write.parquet(os.path.join(shop, "new"))
    part = next(f for f in os.listdir(os.path.join(shop, "new")) if f.endswith(".parquet"))
    shutil.copy(os.path.join(shop, "new", part), os.path.join(shop, "web_sessions-2.parquet"))
    query = jobs.live_funnel(spark, shop)
    assert query.agg(F.sum("sessions")).first()[0] == first + 10
    progress = os.listdir(os.path.join(versions.home_of(spark, "live_funnel", shop).removeprefix("file:"), "checkpoint", "commits"))
    assert {"0", "1"} <= set(progress)
