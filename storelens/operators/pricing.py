"""The shop's pricing and funnel rules applied to stored rows.

These recompute what the shop front derives when a line or an order is
placed, so stored values can be checked or rebuilt: a line's price from the
catalogue, an order's shipping and tax from its lines, and a session's exit
page and conversion flag from the depth it reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.sqltext import UNIQUE_LINES, UNIQUE_SESSIONS

MONEY = "decimal(18,2)"

# Shop pricing rules: free shipping above this subtotal, else a flat fee; tax on the subtotal.
FREE_SHIPPING_OVER = 499
SHIPPING_FEE = 49
TAX_RATE = "0.18"

# The six funnel stages in order; a session's depth d ends on stage d.
STAGES = ("home", "category", "product", "cart", "checkout", "confirmation")


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Reprice distinct lines from the catalogue: unit price = list price,
    line total = price x quantity x (1 - discount) rounded half away from zero
    to 2 places (a NULL discount counts as 0 and stays NULL). Lines of unknown
    products drop out. Decimal arithmetic keeps the cents exact."""
    discount = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(4,2)"))
    total = F.round(F.col("price") * F.col("quantity") * (F.lit(1) - discount), 2)
    return (
        lines.select("item_id", "order_id", "product_id", "quantity", "discount_pct")
        .join(products.select("product_id", "price"), "product_id")
        .select(
            "item_id",
            "order_id",
            "product_id",
            "quantity",
            F.col("price").cast(MONEY).alias("unit_price"),
            "discount_pct",
            total.cast(MONEY).alias("line_total"),
        )
    )


PRICE_LINES_SQL = f"""
SELECT l.item_id, l.order_id, l.product_id, l.quantity, CAST(p.price AS DECIMAL(18,2)) AS unit_price, l.discount_pct,
       CAST(round(p.price * l.quantity * (1 - coalesce(l.discount_pct, 0)), 2) AS DECIMAL(18,2)) AS line_total
FROM {UNIQUE_LINES} l JOIN catalog_products p USING (product_id)
"""


def order_totals(
    lines: DataFrame,
    free_over: int = FREE_SHIPPING_OVER,
    fee: int = SHIPPING_FEE,
    tax_rate: str = TAX_RATE,
) -> DataFrame:
    """Recompute each order's subtotal, shipping fee, tax and total from its
    distinct stored lines (orders are those named by lines)."""
    sub = lines.groupBy("order_id").agg(F.sum("line_total").alias("_sub"))
    shipping = F.when(F.col("_sub") > F.lit(free_over), F.lit(0)).otherwise(F.lit(fee)).cast(MONEY)
    tax = F.round(F.col("_sub") * F.lit(tax_rate).cast("decimal(4,2)"), 2).cast(MONEY)
    return sub.select(
        "order_id",
        F.col("_sub").cast(MONEY).alias("subtotal"),
        shipping.alias("shipping_fee"),
        tax.alias("tax"),
        (F.col("_sub") + shipping + tax).cast(MONEY).alias("total_amount"),
    )


ORDER_TOTALS_SQL = f"""
WITH s AS (SELECT order_id, sum(line_total) AS sub FROM {UNIQUE_LINES} l GROUP BY order_id)
SELECT order_id, CAST(sub AS DECIMAL(18,2)) AS subtotal,
       CAST(CASE WHEN sub > 499 THEN 0 ELSE 49 END AS DECIMAL(18,2)) AS shipping_fee,
       CAST(round(sub * 0.18, 2) AS DECIMAL(18,2)) AS tax,
       CAST(sub + CASE WHEN sub > 499 THEN 0 ELSE 49 END + round(sub * 0.18, 2) AS DECIMAL(18,2)) AS total_amount
FROM s
"""


def label_sessions(sessions: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Landing page, exit page and conversion flag of each distinct session
    from its depth; stored exit pages and flags are ignored. A depth outside
    1..len(stages) gives NULL exit page and flag."""
    depth = F.col("pages_viewed")
    valid = depth.between(1, len(stages))
    exit_page = F.when(valid, F.element_at(F.array(*[F.lit(s) for s in stages]), depth))
    converted = F.when(valid, (depth == len(stages)).cast("int"))
    return sessions.select(
        "session_id",
        "pages_viewed",
        F.lit(stages[0]).alias("landing_page"),
        exit_page.alias("exit_page"),
        converted.alias("converted"),
    )


LABEL_SESSIONS_SQL = f"""
SELECT session_id, pages_viewed, 'home' AS landing_page,
  CASE WHEN pages_viewed BETWEEN 1 AND 6
       THEN (['home', 'category', 'product', 'cart', 'checkout', 'confirmation'])[pages_viewed] END AS exit_page,
  CASE WHEN pages_viewed BETWEEN 1 AND 6 THEN CAST(pages_viewed = 6 AS INTEGER) END AS converted
FROM {UNIQUE_SESSIONS} s
"""
