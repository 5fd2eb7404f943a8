"""Declared schemas of the five shop tables, how to read them and how to write results.

Sources deliver rows as they arrive: a row may be delivered twice (identical in
every column), and keys and references are declared but not enforced. Readers
therefore expose both the raw table and a `unique_*` view that keeps one copy
per declared key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Rows that a task can join, sort and add up in a few hundred MB.
TASK_ROWS = 500_000

SHOPPERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("stock", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("subtotal", MONEY),
        T.StructField("shipping_fee", MONEY),
        T.StructField("tax", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_pct", T.DecimalType(4, 2)),
        T.StructField("line_total", MONEY),
    ]
)

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("exit_page", T.StringType()),
        T.StructField("pages_viewed", T.IntegerType()),
        T.StructField("converted", T.IntegerType()),
    ]
)

# Stored table name -> (declared schema, declared key column).
TABLES = {
    "shoppers": (SHOPPERS_SCHEMA, "customer_id"),
    "catalog_products": (PRODUCTS_SCHEMA, "product_id"),
    "shop_orders": (ORDERS_SCHEMA, "order_id"),
    "order_lines": (LINES_SCHEMA, "item_id"),
    "web_sessions": (SESSIONS_SCHEMA, "session_id"),
}

# Columns the business declares NOT NULL, per table.
REQUIRED_COLUMNS = {
    "shoppers": ["customer_id", "name", "email"],
    "catalog_products": ["product_id", "name", "category", "price"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status", "total_amount"],
    "order_lines": ["item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
    "web_sessions": ["session_id", "session_start"],
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("web_sessions", "customer_id", "shoppers", "customer_id"),
]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table with its declared column types (no inference)."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(path, f"{name}.parquet"))


def unique_by_key(df: DataFrame, key: str, cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per key value, keeping `key` and `cols` (all columns if none).

    Rows that share a key are identical copies, so a plain distinct over the
    kept columns is exact. Written as select-then-distinct, the kept columns
    are pruned at the Parquet scan, the distinct is a hash aggregate with
    map-side combining, and later filters on any kept column are pushed below
    it into the scan.
    """
    keep = list(dict.fromkeys([key, *cols])) if cols else df.columns
    return df.select(*keep).distinct()


def partitions_of(df: DataFrame) -> int | None:
    """How many partitions keep those of a large stored table at about `TASK_ROWS`
    rows or fewer. None for a small table, which adaptive execution divides well.

    Adaptive execution goes by compressed bytes. Rows that compress well can take
    forty times as much in the memory of a task.
    """
    needed = -(-df.count() // TASK_ROWS)
    # With fewer partitions than the session's, Spark would shuffle again for a join.
    return max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if needed > 4 else None


@dataclass(frozen=True)
class ShopTables:
    """The five raw tables of one data set, read lazily."""

    shoppers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    sessions: DataFrame
    curated: bool = False

    def raw(self) -> dict[str, DataFrame]:
        return {
            "shoppers": self.shoppers,
            "catalog_products": self.products,
            "shop_orders": self.orders,
            "order_lines": self.lines,
            "web_sessions": self.sessions,
        }

    def _unique(self, df: DataFrame, key: str, cols: tuple[str, ...]) -> DataFrame:
        if self.curated:
            return df.select(*dict.fromkeys([key, *cols])) if cols else df
        return unique_by_key(df, key, cols)

    def unique_shoppers(self, *cols: str) -> DataFrame:
        return self._unique(self.shoppers, "customer_id", cols)

    def unique_products(self, *cols: str) -> DataFrame:
        return self._unique(self.products, "product_id", cols)

    def unique_orders(self, *cols: str) -> DataFrame:
        return self._unique(self.orders, "order_id", cols)

    def unique_lines(self, *cols: str) -> DataFrame:
        return self._unique(self.lines, "item_id", cols)

    def unique_sessions(self, *cols: str) -> DataFrame:
        return self._unique(self.sessions, "session_id", cols)


def load_tables(spark: SparkSession, path: str, curated: bool = False) -> ShopTables:
    """Read the five shop tables from `path` (one Parquet file or folder each).

    With `curated=True` the tables are the output of `curate_raw_tables`, which
    already holds one row per key, so the `unique_*` views skip the dedupe
    shuffle.
    """
    return ShopTables(
        shoppers=read_table(spark, path, "shoppers"),
        products=read_table(spark, path, "catalog_products"),
        orders=read_table(spark, path, "shop_orders"),
        lines=read_table(spark, path, "order_lines"),
        sessions=read_table(spark, path, "web_sessions"),
        curated=curated,
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at `path` with `df` (Parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
