"""Reports over whole baskets: products bought together, and the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import round_half_away
from storelens.functions.sqltext import UNIQUE_LINES, UNIQUE_ORDERS, UNIQUE_PRODUCTS, UNIQUE_SHOPPERS

MONEY_SUM = "decimal(28,2)"


def product_recommendations(sold: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the `k` listed products found in most baskets with it
    (ties by id), with confidence and lift. `sold` has the order_id and
    product_id of delivered lines.

    Equal baskets are counted first, so pairs are formed once per distinct
    basket and not once per order.
    """
    baskets = sold.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    one = baskets.select(F.explode("basket").alias("product_id"), "n").groupBy("product_id").agg(F.sum("n").alias("baskets"))
    all_baskets = baskets.agg(F.sum("n").alias("_all")).withColumn("_k", F.lit(1))

    listed = products.where("is_active = 1").select(F.col("product_id").alias("recommended_id")).distinct()
    pairs = baskets.where(F.size("basket") > 1).select("basket", "n", F.explode("basket").alias("product_id"))
    pairs = pairs.select("product_id", F.explode("basket").alias("recommended_id"), "n").where("product_id <> recommended_id")
    together = pairs.groupBy("product_id", "recommended_id").agg(F.sum("n").alias("together")).join(listed, "recommended_id")
    # A product has at most one row per catalogue product here.
    best = Window.partitionBy("product_id").orderBy(F.col("together").desc(), "recommended_id")
    top = together.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).withColumn("_k", F.lit(1))
    other = one.select(F.col("product_id").alias("recommended_id"), F.col("baskets").alias("_other"))
    x = F.col("together").cast("double")
    return (
        top.join(one, "product_id")
        .join(other, "recommended_id")
        .join(F.broadcast(all_baskets), "_k")
        .select(
            "product_id",
            F.col("rank").cast("int").alias("rank"),
            "recommended_id",
            "together",
            (F.lit(100.0) * x / F.col("baskets")).alias("confidence_pct"),
            (x * F.col("_all") / (F.col("baskets").cast("double") * F.col("_other"))).alias("lift"),
        )
    )


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (
  SELECT DISTINCT l.order_id, l.product_id, p.is_active
  FROM order_lines l JOIN {UNIQUE_ORDERS} o USING (order_id) JOIN {UNIQUE_PRODUCTS} p USING (product_id)
  WHERE o.status = 'Delivered'
), n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
t AS (
  SELECT x.product_id, y.product_id AS recommended_id, count(*) AS together
  FROM b x JOIN b y USING (order_id) WHERE x.product_id <> y.product_id AND y.is_active = 1 GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, recommended_id) AS rank FROM t)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, recommended_id, together, 100.0 * together / nx.baskets AS confidence_pct,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(nx.baskets AS DOUBLE) * ny.baskets) AS lift
FROM r JOIN n nx ON nx.product_id = r.product_id JOIN n ny ON ny.product_id = recommended_id WHERE rank <= 5
"""


def shopper_recommendations(bought: DataFrame, recommended: DataFrame, k: int = 10) -> DataFrame:
    """For each shopper, the `k` products that go best with all they have bought,
    and the purchase that speaks most for each.

    `bought` has a row for each purchase (customer_id, product_id) and
    `recommended` is the result of `product_recommendations`. A product's score
    is the sum of its confidence over the shopper's products; products that they
    have bought are left out, and equal scores go to the smaller id.
    """
    owned = bought.select("customer_id", "product_id").distinct()
    tips = recommended.select("product_id", "recommended_id", "confidence_pct")
    # Owned products join the sum as rows of their own, so leaving them out needs no
    # second join of the shoppers.
    hints = owned.join(tips, "product_id").select("customer_id", F.col("recommended_id").alias("candidate"), "product_id", "confidence_pct")
    owned = owned.select("customer_id", F.col("product_id").alias("candidate"), F.lit(None).cast("long").alias("product_id"), F.lit(None).cast("double").alias("confidence_pct"))
    scored = (
        hints.unionByName(owned)
        .groupBy("customer_id", "candidate")
        .agg(
            round_half_away(F.sum("confidence_pct"), 6).alias("score"),
            F.max_by("product_id", F.when(F.col("product_id").isNotNull(), F.struct("confidence_pct", F.negative("product_id")))).alias("because_of"),
            F.count_if(F.col("product_id").isNull()).alias("_owned"),
        )
        .where(F.col("_owned") == 0)
    )
    # A shopper has at most one row per catalogue product here.
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "candidate")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "customer_id", "rank", F.col("candidate").alias("product_id"), "score", "because_of"
    )


SHOPPER_RECOMMENDATIONS_SQL = f"""
WITH r AS ({PRODUCT_RECOMMENDATIONS_SQL}),
b AS (
  SELECT DISTINCT o.customer_id, l.product_id
  FROM order_lines l JOIN {UNIQUE_ORDERS} o USING (order_id) JOIN {UNIQUE_PRODUCTS} p USING (product_id)
  WHERE o.status = 'Delivered' AND o.customer_id IN (SELECT customer_id FROM shoppers)
), c AS (
  SELECT b.customer_id, r.recommended_id AS candidate, floor(sum(r.confidence_pct) * 1000000.0 + 0.5) / 1000000.0 AS score,
         first(b.product_id ORDER BY r.confidence_pct DESC, b.product_id) AS because_of
  FROM b JOIN r USING (product_id)
  WHERE NOT EXISTS (SELECT 1 FROM b own WHERE own.customer_id = b.customer_id AND own.product_id = r.recommended_id)
  GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, candidate) AS rank FROM c)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, candidate AS product_id, score, because_of FROM ranked WHERE rank <= 10
"""


def profit_cube(sold: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales, profit and margin for all combinations of month, city and
    category. `sold` has delivered lines with order_date, customer_id, category
    and cost.

    An order has one month and one shopper, and a shopper one city. Lines are
    therefore reduced per order, then per shopper, and every distinct count
    becomes a plain sum; only totals per shopper are copied into subtotals.
    """
    sums = ("units", "revenue", "profit", "costed")
    margin = F.when(F.col("cost").isNotNull(), F.col("line_total"))
    per_order = sold.groupBy("order_id", "customer_id", F.date_format("order_date", "yyyy-MM").alias("month"), "category").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").cast(MONEY_SUM).alias("revenue"),
        F.sum(margin - F.col("quantity") * F.col("cost")).cast(MONEY_SUM).alias("profit"),
        F.sum(margin).cast(MONEY_SUM).alias("costed"),
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    per_shopper = (
        per_order.withColumn("first", first.cast("int"))
        .groupBy("customer_id", "month", "category")
        .agg(F.count(F.lit(1)).alias("in_category"), F.sum("first").alias("first"), *[F.sum(c).cast("long" if c == "units" else MONEY_SUM).alias(c) for c in sums])
    )
    both = F.array(F.lit(False), F.lit(True))
    split = per_shopper.select("*", F.explode(both).alias("by_month")).select("*", F.explode(both).alias("by_category"))
    kept = lambda flag, name: F.when(F.col(flag), F.col(name)).alias(name)
    orders = F.when(F.col("by_category"), F.col("in_category")).otherwise(F.col("first"))
    totals = lambda: [F.sum(c).cast("long" if c == "units" else MONEY_SUM).alias(c) for c in sums]
    split = split.groupBy("customer_id", "by_month", "by_category", kept("by_month", "month"), kept("by_category", "category")).agg(
        F.sum(orders).alias("orders"), *totals()
    )
    cities = split.join(shoppers.select("customer_id", "city"), "customer_id", "left").select("*", F.explode(both).alias("by_city"))
    cube = cities.groupBy("by_month", "by_city", "by_category", "month", kept("by_city", "city"), "category").agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"), *totals()
    )
    pct = F.try_divide(F.lit(100.0) * F.col("profit").cast("double"), F.col("costed").cast("double"))
    return cube.select(
        "by_month", "by_city", "by_category", "month", "city", "category", "orders", "customers", "units", "revenue", "profit", pct.alias("margin_pct")
    )


PROFIT_CUBE_SQL = f"""
WITH s AS (
  SELECT l.*, strftime(o.order_date, '%Y-%m') AS month, h.city, p.category, o.customer_id,
         CASE WHEN p.cost IS NOT NULL THEN l.line_total END AS costed, l.line_total - l.quantity * p.cost AS gain
  FROM {UNIQUE_LINES} l JOIN {UNIQUE_ORDERS} o USING (order_id) JOIN {UNIQUE_PRODUCTS} p USING (product_id)
  LEFT JOIN {UNIQUE_SHOPPERS} h ON h.customer_id = o.customer_id
  WHERE o.status = 'Delivered'
)
SELECT grouping(month) = 0 AS by_month, grouping(city) = 0 AS by_city, grouping(category) = 0 AS by_category, month, city, category,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue, CAST(sum(gain) AS DECIMAL(28,2)) AS profit,
       100.0 * CAST(sum(gain) AS DOUBLE) / nullif(CAST(sum(costed) AS DOUBLE), 0) AS margin_pct
FROM s GROUP BY CUBE (month, city, category)
"""
