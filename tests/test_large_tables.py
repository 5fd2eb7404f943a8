"""How large tables are divided among tasks, and work that is done once."""

from __future__ import annotations

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from storelens.operators import products, quality
from storelens.plans import runs
from storelens.sources import tables
from storelens.sources.tables import load_tables
from storelens.streaming import live


def test_each_part_of_a_live_result_is_merged_by_a_task_of_its_own(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    live._overwrite(str(tmp_path / "out"))(spark.range(0, 40, 1, 4).select(task("id").alias("task")), 0)
    assert spark.read.parquet(str(tmp_path / "out")).distinct().count() == 4
    assert len([f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]) == 1


def test_no_task_gets_much_more_than_its_share_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 1000)
    lines = spark.range(40_000).select(F.col("id").alias("item_id"), (F.col("id") / 3).cast("long").alias("order_id"))
    out = products.lines_by_order(lines.union(lines.limit(10)))
    per_task = out.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < 2000 and per_task[1] == 40_000


def test_checks_of_large_tables_find_the_same(spark, sf001, monkeypatch):
    raw = load_tables(spark, sf001).raw()
    found = lambda: [sorted(map(tuple, check(raw).collect())) for check in (quality.constraint_violations, quality.table_profile)]
    small = found()
    monkeypatch.setattr(tables, "TASK_ROWS", 1000)
    assert found() == small
    values = quality._key_values("order_lines", raw["order_lines"])
    assert values.groupBy(F.spark_partition_id().alias("part")).agg(F.count_if(F.col("key") == "order_lines.item_id").alias("n")).agg(F.max("n")).first()[0] < 2000


def test_the_dashboard_reads_stored_orders(spark, sf001):
    t = load_tables(spark, sf001)
    made = runs.dashboard_datasets(t, runs.revenue.FILTER_START, runs.revenue.FILTER_END, runs.revenue.FILTER_CITIES)
    for name in ("monthly_revenue_scaled", "category_revenue", "device_conversion", "payment_mix"):
        assert not any(f.startswith(f"file://{sf001}/shop_orders") or f.startswith(f"file://{sf001}/web_sessions") for f in made[name].inputFiles())


def test_chart_data_reads_stored_orders(spark, sf001):
    made = runs.eda_datasets(load_tables(spark, sf001))
    for name in ("order_status_mix", "payment_mix", "session_funnel"):
        assert not any("/shop_orders.parquet" in f or "/web_sessions.parquet" in f for f in made[name].inputFiles())
