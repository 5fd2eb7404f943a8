"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every storelens job relies on: zone-less timestamps are compared in
# UTC, adaptive execution re-plans joins and partition counts at run time and
# splits skewed join partitions (one shopper may hold a large share of rows).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "storelens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the storelens defaults.

    On a cluster, pass the master of the cluster manager. Spark's own shuffle
    partition count stays unless one is given; a good one leaves roughly
    128-256 MB in each partition.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every machine of the cluster sees.

    It comes from `spark.checkpoint.dir` (shared storage on a cluster). Only
    when the session names none, as in a local test run, a new local folder is
    made and registered as the checkpoint folder.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        base = tempfile.mkdtemp(prefix="storelens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for `name` in the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_STORED_NODES = {"Project", "Filter", "Relation", "LogicalRelation"}


def reads_stored_files(df: DataFrame) -> bool:
    """True when `df` only filters and projects stored files, so reading it
    again costs one scan and returns the same rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        node = line.lstrip(" :+-").split(" ", 1)[0]
        if node and node not in _STORED_NODES:
            return False
    return True


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and
    continue from the stored copy.

    Used for intermediate tables that several steps read (customer scores,
    the customer feature table, inputs of exact ranks): they are computed
    once, lineage is cut, and a lost executor re-reads the stored copy instead
    of recomputing it. Parquet keeps the copy columnar and compressed.
    """
    spark = df.sparkSession
    target = work_dir(spark, "table")
    df.write.mode("errorifexists").parquet(target)
    _STORED_TABLES.append(target)
    return spark.read.parquet(target)


_STORED_TABLES: list[str] = []


def release_work_tables(spark: SparkSession) -> int:
    """Delete the intermediate tables this process stored with `materialize`
    (and only those); returns how many were removed. Call it once the results
    that read them have been written or collected."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _STORED_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(_STORED_TABLES.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed


def stored(df: DataFrame) -> DataFrame:
    """`df` itself when it already reads stored files, else a stored copy."""
    return df if reads_stored_files(df) else materialize(df)
