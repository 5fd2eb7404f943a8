"""Curation of raw tables: declared types, one copy per row, quarantine of
rows that break required-column or reference rules.

Output layout under `out`:

    curated/<table>.parquet/      one row per distinct raw row that passed
                                  (orders and sessions partitioned by month)
    quarantine/<table>.parquet/   rejected rows with the first rule they broke

Writes replace earlier output, and every step is a deterministic function of
the raw tables, so a rerun after a stop yields the same tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import materialize
from storelens.sources.tables import FOREIGN_KEYS, REQUIRED_COLUMNS, TABLES, ShopTables, read_table

# Curated fact tables are partitioned by the month of their timestamp so
# date-range reports prune whole folders.
MONTH_PARTITIONS = {"shop_orders": ("order_date", "order_month"), "web_sessions": ("session_start", "session_month")}


def _flag(df: DataFrame, name: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Add `rule`: the first broken rule of the row, NULL when it passes.

    Unknown ids are found among distinct ids and stored. Few ids are unknown, so
    Spark can send them to the rows by their size in bytes, and the rows of a
    shopper with a large share of the table stay where they are.
    """
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in REQUIRED_COLUMNS[name]]
    flagged = df
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != name:
            continue
        named = raw[name].select(col).where(F.col(col).isNotNull()).distinct()
        unknown = materialize(named.join(raw[parent].select(F.col(pcol).alias(col)), col, "left_anti"))
        marker = f"_unknown_{col}"
        flagged = flagged.join(unknown.withColumn(marker, F.lit(True)), col, "left")
        checks.append((F.col(marker).isNotNull(), f"foreign_key:{col}"))
    rule = reduce(lambda acc, c: acc.when(c[0], c[1]), checks[1:], F.when(checks[0][0], checks[0][1]))
    return flagged.withColumn("rule", rule).drop(*[c for c in flagged.columns if c.startswith("_unknown_")])


def curate_table(spark: SparkSession, name: str, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Curate one table and return its one-row summary."""
    schema, _ = TABLES[name]
    cols = schema.fieldNames()
    distinct = raw[name].distinct()
    flagged = materialize(_flag(distinct, name, raw).select(*cols, "rule"))
    good = flagged.where(F.col("rule").isNull()).select(*cols)
    bad = flagged.where(F.col("rule").isNotNull())
    writer_target = os.path.join(out, "curated", f"{name}.parquet")
    if name in MONTH_PARTITIONS:
        ts, part = MONTH_PARTITIONS[name]
        good.withColumn(part, F.date_format(ts, "yyyy-MM")).write.mode("overwrite").partitionBy(part).parquet(
            writer_target
        )
    else:
        good.write.mode("overwrite").parquet(writer_target)
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"{name}.parquet"))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.count_if(F.col("rule").isNotNull()).alias("quarantined")
    )
    read = raw[name].agg(F.count(F.lit(1)).alias("rows_read"))
    return (
        read.withColumn("_k", F.lit(1))
        .join(counts.withColumn("_k", F.lit(1)), "_k")
        .select(
            F.lit(name).alias("table_name"),
            "rows_read",
            "distinct_rows",
            "quarantined",
            (F.col("distinct_rows") - F.col("quarantined")).alias("rows_written"),
        )
    )


def curate_raw_tables(spark: SparkSession, raw_path: str, out: str) -> DataFrame:
    """Curate the five raw tables under `raw_path` into `out`; one summary row
    per table (rows read, distinct rows, quarantined, written)."""
    raw = {name: read_table(spark, raw_path, name) for name in TABLES}
    parts = [curate_table(spark, name, raw, out) for name in TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_curated(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A curated table with its declared columns (partition folders dropped)."""
    schema, _ = TABLES[name]
    return spark.read.parquet(os.path.join(out, "curated", f"{name}.parquet")).select(*schema.fieldNames())


def _summary_sql() -> str:
    parts = []
    for name in TABLES:
        req = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[name])
        fks = [
            f"({col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))"
            for child, col, parent, pcol in FOREIGN_KEYS
            if child == name
        ]
        bad = " OR ".join([req, *fks])
        parts.append(
            f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM {name}) AS BIGINT) AS rows_read, "
            f"CAST(count(*) AS BIGINT) AS distinct_rows, CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS quarantined, "
            f"CAST(count(*) - count(*) FILTER (WHERE {bad}) AS BIGINT) AS rows_written "
            f"FROM (SELECT DISTINCT * FROM {name}) d"
        )
    return "\nUNION ALL\n".join(parts)


CURATE_RAW_TABLES_SQL = _summary_sql()


def load_curated(spark: SparkSession, out: str) -> ShopTables:
    """The curated tables under `out` as a `ShopTables` that skips dedupes."""
    return ShopTables(
        shoppers=read_curated(spark, out, "shoppers"),
        products=read_curated(spark, out, "catalog_products"),
        orders=read_curated(spark, out, "shop_orders"),
        lines=read_curated(spark, out, "order_lines"),
        sessions=read_curated(spark, out, "web_sessions"),
        curated=True,
    )
