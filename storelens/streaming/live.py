"""Live dashboards fed by Structured Streaming.

Both jobs read a table folder as a file stream with its declared schema,
drop repeated deliveries of a row with streaming deduplication, keep running
totals in Spark's state store and, after every micro-batch, rewrite a small
result table (one row per month or day) from the complete aggregate. The
checkpoint records offsets and state, so a restart after a stop resumes at
the last committed batch and rewrites the same result: nothing is lost or
counted twice.

* Monthly revenue keeps one deduplication key per order ever seen, because
  a copy may arrive arbitrarily late; state lives in RocksDB on local disk
  and in the checkpoint, not in memory.
* The daily funnel does the same with one key per session. An age limit would
  lose sessions: one early row with a late date would close the days of every
  file still to come.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.calendar import month_label
from storelens.sources.tables import TABLES
from storelens.sources.versions import home_of

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class LiveRun:
    """Where a live job keeps its checkpoint and result table."""

    checkpoint: str
    result: str


def default_run(spark: SparkSession, name: str, folder: str) -> LiveRun:
    """The home of the live job `name` over `folder`, the same at every start,
    so that a later start goes on where the last one stopped."""
    base = home_of(spark, name, folder)
    return LiveRun(checkpoint=os.path.join(base, "checkpoint"), result=os.path.join(base, "result"))


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The stored table `table` under `folder` as a stream of its files, in
    arrival order, with the declared schema. The table is one file, several
    files with its name in front, or a folder of files."""
    schema, _ = TABLES[table]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _overwrite(result: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The complete aggregate is one row per period, so rewriting it is cheap
        # and idempotent: a replayed batch writes the same table again. With coalesce,
        # one task would merge all state partitions and hold the memory of each.
        batch.repartition(1).write.mode("overwrite").parquet(result)

    return write


def monthly_revenue_stream(orders: DataFrame) -> DataFrame:
    """Streaming monthly orders and revenue over distinct orders."""
    distinct = orders.dropDuplicates(["order_id"])
    return distinct.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("gross_revenue"),
        F.coalesce(
            F.sum(F.when(F.col("status") == "Delivered", F.col("total_amount"))), F.lit(0)
        ).cast("decimal(28,2)").alias("delivered_revenue"),
    )


def daily_funnel_stream(sessions: DataFrame) -> DataFrame:
    """Streaming daily session, conversion, cart-depth and anonymous counts
    over distinct sessions."""
    distinct = sessions.dropDuplicates(["session_id"])
    return distinct.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted") == 1).alias("conversions"),
        F.count_if(F.col("pages_viewed") >= 4).alias("reached_cart"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous"),
    )


def run_to_result(stream: DataFrame, run: LiveRun, name: str) -> None:
    """Process everything available, committing a checkpoint per batch."""
    query = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(_overwrite(run.result))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()


def live_monthly_revenue(spark: SparkSession, folder: str, run: LiveRun | None = None) -> DataFrame:
    """Bring the monthly revenue table up to date with every order file under
    `folder` and return it."""
    _use_rocksdb(spark)
    run = run or default_run(spark, "live_monthly_revenue", folder)
    run_to_result(monthly_revenue_stream(read_stream(spark, folder, "shop_orders")), run, "live_monthly_revenue")
    return spark.read.parquet(run.result)


def live_funnel(spark: SparkSession, folder: str, run: LiveRun | None = None) -> DataFrame:
    """Bring the daily funnel table up to date with every session file under
    `folder` and return it."""
    _use_rocksdb(spark)
    run = run or default_run(spark, "live_funnel", folder)
    run_to_result(daily_funnel_stream(read_stream(spark, folder, "web_sessions")), run, "live_funnel")
    return spark.read.parquet(run.result)


LIVE_MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'Delivered'), 0) AS DECIMAL(28,2)) AS delivered_revenue
FROM (SELECT DISTINCT * FROM shop_orders) o GROUP BY 1
"""

LIVE_FUNNEL_SQL = """
SELECT CAST(session_start AS DATE) AS day, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE converted = 1) AS BIGINT) AS conversions,
       CAST(count(*) FILTER (WHERE pages_viewed >= 4) AS BIGINT) AS reached_cart,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS anonymous
FROM (SELECT DISTINCT * FROM web_sessions) s GROUP BY 1
"""
