"""Product and category reports over order lines.

"Sold lines" are distinct order lines joined to a distinct order (delivered
ones for revenue reports) and to a known catalogue product.

Plan shape, chosen for fact tables far larger than memory:

* lines are shuffled once, by order_id, and deduplicated inside that
  partitioning (a copy of a line shares its order_id, so hash partitioning on
  order_id already clusters the copies); the deduplicated orders are
  partitioned on order_id too, so the line-order join needs no further
  exchange;
* the catalogue is a fixed set that does not grow with the business (tens of
  thousands of rows at most), so Spark broadcasts it by its size in bytes;
* per-category distinct order counts first reduce to (category, order_id)
  inside the same order_id partitioning, then a small shuffle by category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import percent, ratio, round_half_away
from storelens.functions.sqltext import UNIQUE_LINES, UNIQUE_ORDERS, UNIQUE_PRODUCTS, box_stats_sql, half_away, pct
from storelens.functions.stats import box_statistics, exact_quantiles
from storelens.sources.tables import partitions_of

MONEY_SUM = "decimal(28,2)"


def lines_by_order(lines: DataFrame) -> DataFrame:
    """Distinct order lines, hash-partitioned by order_id.

    Copies of a line are identical, so a distinct over the line's columns
    keeps one copy per item_id; hash partitioning on order_id already clusters
    every group of copies, so the distinct adds no second shuffle.
    """
    parts = partitions_of(lines)
    return (lines.repartition(parts, "order_id") if parts else lines.repartition("order_id")).distinct()


def sold_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    status: str | None = "Delivered",
    line_cols: tuple[str, ...] = ("item_id", "order_id", "product_id", "quantity", "discount_pct", "line_total"),
    product_cols: tuple[str, ...] = ("product_id", "category", "price"),
    order_cols: tuple[str, ...] = ("order_id", "status"),
    distinct: bool = True,
) -> DataFrame:
    """Distinct lines of distinct orders (of `status`, or any status when None)
    with a known product; carries the order columns `order_cols`. Lines that hold
    one row per key already, as curated ones do, need no `distinct`."""
    picked = orders.select(*order_cols)
    if status is not None:
        picked = picked.where(F.col("status") == status)
    return (
        (lines_by_order(lines.select(*line_cols)) if distinct else lines.select(*line_cols))
        .join(picked, "order_id")
        .join(products.select(*product_cols), "product_id")
    )


_SOLD_SQL = f"""(SELECT l.*, p.category, p.price, p.name, p.rating, o.status
   FROM {UNIQUE_LINES} l JOIN {UNIQUE_ORDERS} o USING (order_id) JOIN {UNIQUE_PRODUCTS} p USING (product_id)
   WHERE o.status = 'Delivered')"""
_ALL_STATUS_SQL = f"""(SELECT l.*, p.category, p.price, o.status
   FROM {UNIQUE_LINES} l JOIN {UNIQUE_ORDERS} o USING (order_id) JOIN {UNIQUE_PRODUCTS} p USING (product_id))"""


def category_revenue(sold: DataFrame) -> DataFrame:
    """Per category of sold lines: distinct orders, line revenue, share of all
    line revenue (1 place) and the line-weighted mean list price (0 places)."""
    per_order = sold.groupBy("category", "order_id").agg(
        F.sum("line_total").alias("_rev"), F.sum("price").alias("_price"), F.count(F.lit(1)).alias("_lines")
    )
    per_cat = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_rev").cast(MONEY_SUM).alias("revenue"),
        F.sum("_price").alias("_price"),
        F.sum("_lines").alias("_lines"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per_cat.select(
        "category",
        "orders",
        "revenue",
        round_half_away(percent("revenue", total), 1).alias("pct_of_total"),
        round_half_away(ratio("_price", "_lines"), 0).alias("avg_price"),
    )


CATEGORY_REVENUE_SQL = f"""
WITH c AS (
  SELECT category, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
  FROM {_SOLD_SQL} s GROUP BY category
)
SELECT category, orders, revenue, {half_away(pct('revenue', 'sum(revenue) OVER ()'), 1)} AS pct_of_total,
       {half_away('avg_price', 0)} AS avg_price
FROM c
"""


def _per_product(sold: DataFrame) -> DataFrame:
    return sold.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
        F.sum("discount_pct").alias("_disc_sum"),
        F.count("discount_pct").alias("_disc_n"),
    )


def top_products(sold: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most delivered line revenue (ties by id), with
    units sold and a revenue rank where equal revenue shares a rank."""
    top = _per_product(sold).orderBy(F.col("revenue").desc(), F.col("product_id")).limit(k)
    attrs = products.select("product_id", "name", "category", "price", "rating")
    return top.join(attrs, "product_id").select(
        "product_id",
        "name",
        "category",
        "price",
        "rating",
        F.col("units").alias("units_sold"),
        F.col("revenue").alias("total_revenue"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"),
    )


TOP_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT product_id, any_value(name) AS name, any_value(category) AS category, any_value(price) AS price,
         any_value(rating) AS rating, CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(sum(line_total) AS DECIMAL(28,2)) AS total_revenue
  FROM {_SOLD_SQL} s GROUP BY product_id
), t AS (SELECT * FROM p ORDER BY total_revenue DESC, product_id LIMIT 10)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM t
"""


def product_leaderboard(sold: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the largest delivered line revenue in thousands
    (rounded to 1 place before ranking, ties by id), with units and the mean
    discount percent."""
    per = _per_product(sold).select(
        "product_id",
        "units",
        round_half_away(ratio("revenue", F.lit(1000.0)), 1).alias("revenue_k"),
        round_half_away(F.try_divide(F.lit(100.0) * F.col("_disc_sum").cast("double"), F.col("_disc_n").cast("double")), 1).alias(
            "avg_discount_pct"
        ),
    )
    order = [F.col("revenue_k").desc(), F.col("product_id")]
    top = per.orderBy(*order).limit(k)
    attrs = products.select("product_id", "name", "category", "price", "rating")
    return top.join(attrs, "product_id").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "name",
        "category",
        "price",
        "rating",
        "units",
        "revenue_k",
        "avg_discount_pct",
    )


PRODUCT_LEADERBOARD_SQL = f"""
WITH p AS (
  SELECT product_id, any_value(name) AS name, any_value(category) AS category, any_value(price) AS price,
         any_value(rating) AS rating, CAST(sum(quantity) AS BIGINT) AS units,
         {half_away('CAST(sum(line_total) AS DOUBLE) / 1000.0', 1)} AS revenue_k,
         {half_away('100.0 * CAST(sum(discount_pct) AS DOUBLE) / NULLIF(CAST(count(discount_pct) AS DOUBLE), 0)', 1)}
           AS avg_discount_pct
  FROM {_SOLD_SQL} s GROUP BY product_id
), r AS (SELECT *, row_number() OVER (ORDER BY revenue_k DESC, product_id) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, product_id, name, category, price, rating, units, revenue_k, avg_discount_pct
FROM r WHERE rank <= 20
"""


def category_discounts(sold: DataFrame) -> DataFrame:
    """Per category of sold lines: plain mean discount in percent (1 place,
    NULL discounts skipped) and line revenue in millions (2 places)."""
    per = sold.groupBy("category").agg(
        F.sum("discount_pct").alias("_disc_sum"),
        F.count("discount_pct").alias("_disc_n"),
        F.sum("line_total").alias("_rev"),
    )
    return per.select(
        "category",
        round_half_away(F.try_divide(F.lit(100.0) * F.col("_disc_sum").cast("double"), F.col("_disc_n").cast("double")), 1).alias(
            "avg_discount_pct"
        ),
        round_half_away(ratio("_rev", F.lit(1_000_000.0)), 2).alias("revenue_m"),
    )


CATEGORY_DISCOUNTS_SQL = f"""
SELECT category,
  {half_away('100.0 * CAST(sum(discount_pct) AS DOUBLE) / NULLIF(CAST(count(discount_pct) AS DOUBLE), 0)', 1)}
    AS avg_discount_pct,
  {half_away('CAST(sum(line_total) AS DOUBLE) / 1000000.0', 2)} AS revenue_m
FROM {_SOLD_SQL} s GROUP BY category
"""


def category_cancellations(all_lines: DataFrame) -> DataFrame:
    """Per category over all statuses: distinct orders, lines of cancelled
    orders and their share of the category's lines (1 place)."""
    per_order = all_lines.groupBy("category", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("status") == "Cancelled").alias("_cancelled")
    )
    per = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_cancelled").cast("long").alias("cancelled"),
        F.sum("_lines").alias("_lines"),
    )
    return per.select(
        "category", "total_orders", "cancelled", round_half_away(percent("cancelled", "_lines"), 1).alias("cancel_rate_pct")
    )


CATEGORY_CANCELLATIONS_SQL = f"""
SELECT category, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled,
       {half_away(pct("count(*) FILTER (WHERE status = 'Cancelled')", 'count(*)'), 1)} AS cancel_rate_pct
FROM {_ALL_STATUS_SQL} s GROUP BY category
"""


def price_distribution(products: DataFrame) -> DataFrame:
    """Box statistics of log10 list price per category over listed products
    with a positive price, and the median raw price."""
    listed = products.where((F.col("is_active") == 1) & (F.col("price") > 0)).select(
        "category", "product_id", F.log10(F.col("price").cast("double")).alias("x"), F.col("price").cast("double").alias("p")
    )
    box = box_statistics(listed, "x", ["category"])
    med = exact_quantiles(listed, "p", [0.5], ["median_price"], ["category"]).drop("n")
    return box.join(med, "category").select(
        "category", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers", "median_price"
    )


_LISTED_SQL = "(SELECT * FROM catalog_products WHERE is_active = 1 AND price > 0)"

PRICE_DISTRIBUTION_SQL = f"""
WITH box AS ({box_stats_sql(_LISTED_SQL, 'category', 'log10(CAST(price AS DOUBLE))')}),
pr AS (
  SELECT category, CAST(price AS DOUBLE) AS p, row_number() OVER (PARTITION BY category ORDER BY price) - 1 AS i,
         count(*) OVER (PARTITION BY category) AS n
  FROM {_LISTED_SQL} l
), med AS (
  SELECT category,
    max(p) FILTER (WHERE i = floor(0.5 * (n - 1)))
      + (max(p) FILTER (WHERE i = ceil(0.5 * (n - 1))) - max(p) FILTER (WHERE i = floor(0.5 * (n - 1))))
      * (0.5 * (any_value(n) - 1) - floor(0.5 * (any_value(n) - 1))) AS median_price
  FROM pr GROUP BY category
)
SELECT box.*, med.median_price FROM box JOIN med USING (category)
"""


def discount_sample(
    lines: DataFrame, orders: DataFrame, products: DataFrame, n: int = 5000, seed: int = 42
) -> DataFrame:
    """A uniform sample of n distinct order lines, kept where the order was
    delivered and the product is known.

    Each distinct line gets a pseudo-random 64-bit hash of (seed, item_id); the
    n lines with the smallest hashes are a uniform draw without replacement
    that does not depend on row order or partitioning. The draw is a
    distributed top-n, so only n rows ever meet in one place.
    """
    key = F.xxhash64(F.lit(seed), F.col("item_id"))
    drawn = (
        lines.select("item_id", "order_id", "product_id", "discount_pct", "line_total")
        .dropDuplicates(["item_id"])
        .withColumn("_h", key)
        .orderBy("_h", "item_id")
        .limit(n)
    )
    delivered = orders.where(F.col("status") == "Delivered").select("order_id")
    return (
        drawn.join(delivered, "order_id", "left_semi")
        .join(products.select("product_id", "category"), "product_id")
        .select(
            "item_id",
            "category",
            (F.col("discount_pct").cast("double") * F.lit(100.0)).alias("discount_pct_x100"),
            "line_total",
        )
    )


def active_catalog(products: DataFrame) -> DataFrame:
    """Listed products (is_active = 1) with price, rating, category and review count."""
    return products.where(F.col("is_active") == 1).select("product_id", "price", "rating", "category", "review_count")


ACTIVE_CATALOG_SQL = """
SELECT product_id, price, rating, category, review_count FROM catalog_products WHERE is_active = 1
"""
