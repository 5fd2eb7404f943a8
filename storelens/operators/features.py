"""The one-row-per-shopper feature table behind churn, segmentation and reports.

Each block is one aggregate keyed by customer_id: order behaviour, category
breadth, web sessions and tenure. The blocks come out of their aggregates
already hash-partitioned by customer_id, so assembling them is a chain of
co-partitioned joins without further shuffles. Blocks are aggregated before
they are joined, so a shopper with a huge share of orders or sessions reaches
the joins as a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.calendar import month_label
from storelens.functions.numeric import money_mean, ratio, round_half_away
from storelens.functions.sqltext import UNIQUE_LINES, UNIQUE_ORDERS, UNIQUE_PRODUCTS, UNIQUE_SESSIONS, UNIQUE_SHOPPERS, half_away, money_mean_sql
from storelens.operators.customers import AS_OF, _sql_days_since, whole_days_since

MONEY_SUM = "decimal(28,2)"

# Churn: a shopper whose last order of any status is older than this many days.
CHURN_AFTER_DAYS = 30


def order_features(orders: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per customer_id over orders of every status: recency, frequency,
    monetary value, order value mean/max/min, cancellations, returns,
    shipping paid and distinct active months."""
    per = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(MONEY_SUM).alias("monetary"),
        F.max("total_amount").alias("max_order_value"),
        F.min("total_amount").alias("min_order_value"),
        F.count_if(F.col("status") == "Cancelled").alias("cancellations"),
        F.count_if(F.col("status") == "Returned").alias("returns"),
        F.sum("shipping_fee").cast(MONEY_SUM).alias("total_shipping_paid"),
        # A shopper's months are bounded by the calendar span, so the set stays small.
        F.size(F.collect_set(month_label("order_date"))).cast("long").alias("active_months"),
    )
    return per.select(
        "customer_id",
        whole_days_since("_last", as_of).alias("recency_days"),
        "frequency",
        "monetary",
        money_mean("monetary", "frequency").alias("avg_order_value"),
        "max_order_value",
        "min_order_value",
        "cancellations",
        "returns",
        "total_shipping_paid",
        "active_months",
    )


ORDER_FEATURES_SQL = f"""
SELECT customer_id, {_sql_days_since('max(order_date)')} AS recency_days, CAST(count(*) AS BIGINT) AS frequency,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS monetary,
  {money_mean_sql('sum(total_amount)', 'count(*)')} AS avg_order_value,
  CAST(max(total_amount) AS DECIMAL(18,2)) AS max_order_value, CAST(min(total_amount) AS DECIMAL(18,2)) AS min_order_value,
  CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancellations,
  CAST(count(*) FILTER (WHERE status = 'Returned') AS BIGINT) AS returns,
  CAST(sum(shipping_fee) AS DECIMAL(28,2)) AS total_shipping_paid,
  CAST(count(DISTINCT strftime(order_date, '%Y-%m')) AS BIGINT) AS active_months
FROM {UNIQUE_ORDERS} o GROUP BY customer_id
"""


def category_diversity(lines_with_category: DataFrame, per_order: bool = False) -> DataFrame:
    """Distinct product categories a customer ever ordered, under its historical
    name `avg_categories_per_order` (it is not a per-order mean).

    `lines_with_category` holds distinct lines of known orders and products
    with the order's customer. With `per_order=True` the mean over the
    customer's orders of each order's distinct categories is returned instead.
    """
    if per_order:
        per = lines_with_category.groupBy("customer_id", "order_id").agg(
            F.size(F.collect_set("category")).alias("_c")
        )
        out = per.groupBy("customer_id").agg(F.avg("_c").alias("avg_categories_per_order"))
    else:
        out = lines_with_category.groupBy("customer_id").agg(
            # Bounded by the number of catalogue categories.
            F.size(F.collect_set("category")).cast("double").alias("avg_categories_per_order")
        )
    return out


CATEGORY_DIVERSITY_SQL = f"""
SELECT o.customer_id, CAST(count(DISTINCT p.category) AS DOUBLE) AS avg_categories_per_order
FROM {UNIQUE_LINES} l JOIN {UNIQUE_ORDERS} o USING (order_id) JOIN {UNIQUE_PRODUCTS} p USING (product_id)
GROUP BY o.customer_id
"""


def session_features(sessions: DataFrame) -> DataFrame:
    """Per logged-in customer_id: sessions, mean minutes and depth (1 place),
    conversions and distinct devices."""
    per = sessions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("duration_seconds").alias("_dur"),
        F.count("duration_seconds").alias("_dur_n"),
        F.sum("pages_viewed").alias("_pages"),
        F.count("pages_viewed").alias("_pages_n"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("long").alias("total_conversions"),
        F.size(F.collect_set("device")).cast("long").alias("devices_used"),
    )
    return per.select(
        "customer_id",
        "session_count",
        round_half_away(ratio("_dur", "_dur_n") / F.lit(60.0), 1).alias("avg_session_min"),
        round_half_away(ratio("_pages", "_pages_n"), 1).alias("avg_pages"),
        "total_conversions",
        "devices_used",
    )


SESSION_FEATURES_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS session_count,
  {half_away('CAST(sum(duration_seconds) AS DOUBLE) / NULLIF(CAST(count(duration_seconds) AS DOUBLE), 0) / 60.0', 1)}
    AS avg_session_min,
  {half_away('CAST(sum(pages_viewed) AS DOUBLE) / NULLIF(CAST(count(pages_viewed) AS DOUBLE), 0)', 1)} AS avg_pages,
  CAST(coalesce(sum(converted), 0) AS BIGINT) AS total_conversions,
  CAST(count(DISTINCT device) AS BIGINT) AS devices_used
FROM {UNIQUE_SESSIONS} s WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_tenure(shoppers: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per shopper: stored attributes and whole days since signup."""
    return shoppers.select(
        "customer_id",
        "age",
        "gender",
        "city",
        "segment",
        "acquisition_channel",
        "is_active",
        F.datediff(F.lit(as_of.date()), F.col("signup_date")).cast("int").alias("tenure_days"),
    )


CUSTOMER_TENURE_SQL = f"""
SELECT customer_id, age, gender, city, segment, acquisition_channel, is_active,
       CAST(DATE '{AS_OF.date()}' - signup_date AS INTEGER) AS tenure_days
FROM {UNIQUE_SHOPPERS} s
"""

FEATURE_COLUMNS = [
    ("customer_id", T.LongType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("city", T.StringType()),
    ("segment", T.StringType()),
    ("acquisition_channel", T.StringType()),
    ("is_active", T.IntegerType()),
    ("tenure_days", T.IntegerType()),
    ("recency_days", T.IntegerType()),
    ("frequency", T.LongType()),
    ("monetary", T.DoubleType()),
    ("avg_order_value", T.DoubleType()),
    ("max_order_value", T.DoubleType()),
    ("min_order_value", T.DoubleType()),
    ("cancellations", T.LongType()),
    ("returns", T.LongType()),
    ("total_shipping_paid", T.DoubleType()),
    ("active_months", T.LongType()),
    ("avg_categories_per_order", T.DoubleType()),
    ("session_count", T.LongType()),
    ("avg_session_min", T.DoubleType()),
    ("avg_pages", T.DoubleType()),
    ("total_conversions", T.LongType()),
    ("devices_used", T.LongType()),
]


def customer_features(
    tenure: DataFrame, order_feats: DataFrame, diversity: DataFrame, session_feats: DataFrame
) -> DataFrame:
    """One row per shopper: tenure left-joined to the order, category and
    session blocks; numeric gaps become 0, strings keep NULL; rates use
    denominators floored at 1."""
    joined = (
        tenure.join(order_feats, "customer_id", "left")
        .join(diversity, "customer_id", "left")
        .join(session_feats, "customer_id", "left")
    )
    cols = []
    for name, dtype in FEATURE_COLUMNS:
        c = F.col(name)
        if isinstance(dtype, T.StringType) or name == "customer_id":
            cols.append(c.cast(dtype).alias(name))
        else:
            cols.append(F.coalesce(c.cast(dtype), F.lit(0).cast(dtype)).alias(name))
    base = joined.select(*cols)

    def floor1(c: str) -> F.Column:
        return F.greatest(F.col(c), F.lit(1)).cast("double")

    return base.select(
        "*",
        (F.col("cancellations").cast("double") / floor1("frequency")).alias("cancel_rate"),
        (F.col("returns").cast("double") / floor1("frequency")).alias("return_rate"),
        (F.col("monetary") / floor1("active_months")).alias("revenue_per_month"),
        (F.col("total_conversions").cast("double") / floor1("session_count")).alias("conversion_rate"),
        (F.col("max_order_value") - F.col("min_order_value")).alias("order_spread"),
    )


def _zero_filled(expr: str, sql_type: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS {sql_type})"


def _feature_sql() -> str:
    z = _zero_filled
    return f"""
WITH t AS ({CUSTOMER_TENURE_SQL}), o AS ({ORDER_FEATURES_SQL}), d AS ({CATEGORY_DIVERSITY_SQL}),
s AS ({SESSION_FEATURES_SQL}),
b AS (
  SELECT t.customer_id, {z('t.age', 'INTEGER')} AS age, t.gender, t.city, t.segment, t.acquisition_channel,
    {z('t.is_active', 'INTEGER')} AS is_active, {z('t.tenure_days', 'INTEGER')} AS tenure_days,
    {z('o.recency_days', 'INTEGER')} AS recency_days, {z('o.frequency', 'BIGINT')} AS frequency,
    {z('CAST(o.monetary AS DOUBLE)', 'DOUBLE')} AS monetary, {z('o.avg_order_value', 'DOUBLE')} AS avg_order_value,
    {z('CAST(o.max_order_value AS DOUBLE)', 'DOUBLE')} AS max_order_value,
    {z('CAST(o.min_order_value AS DOUBLE)', 'DOUBLE')} AS min_order_value,
    {z('o.cancellations', 'BIGINT')} AS cancellations, {z('o.returns', 'BIGINT')} AS returns,
    {z('CAST(o.total_shipping_paid AS DOUBLE)', 'DOUBLE')} AS total_shipping_paid,
    {z('o.active_months', 'BIGINT')} AS active_months,
    {z('d.avg_categories_per_order', 'DOUBLE')} AS avg_categories_per_order,
    {z('s.session_count', 'BIGINT')} AS session_count, {z('s.avg_session_min', 'DOUBLE')} AS avg_session_min,
    {z('s.avg_pages', 'DOUBLE')} AS avg_pages, {z('s.total_conversions', 'BIGINT')} AS total_conversions,
    {z('s.devices_used', 'BIGINT')} AS devices_used
  FROM t LEFT JOIN o USING (customer_id) LEFT JOIN d USING (customer_id) LEFT JOIN s USING (customer_id)
)
SELECT *, CAST(cancellations AS DOUBLE) / greatest(frequency, 1) AS cancel_rate,
  CAST(returns AS DOUBLE) / greatest(frequency, 1) AS return_rate,
  monetary / greatest(active_months, 1) AS revenue_per_month,
  CAST(total_conversions AS DOUBLE) / greatest(session_count, 1) AS conversion_rate,
  max_order_value - min_order_value AS order_spread
FROM b
"""


CUSTOMER_FEATURES_SQL = _feature_sql()


def churn_label(features: DataFrame, after_days: int = CHURN_AFTER_DAYS) -> DataFrame:
    """churned = 1 when the last order is more than `after_days` old, and the
    overall churn rate on every row. Shoppers without orders have recency 0
    and count as retained. The label is a threshold on an input feature."""
    labelled = features.select("customer_id", "recency_days", (F.col("recency_days") > after_days).cast("int").alias("churned"))
    rate = labelled.agg(ratio(F.sum("churned"), F.count(F.lit(1))).alias("churn_rate"))
    # One-row rate paired with every shopper on a constant key.
    return (
        labelled.withColumn("_k", F.lit(1))
        .join(F.broadcast(rate.withColumn("_k", F.lit(1))), "_k")
        .select("customer_id", "recency_days", "churned", "churn_rate")
    )


CHURN_LABEL_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}), l AS (SELECT customer_id, recency_days, CAST(recency_days > 30 AS INTEGER) AS churned FROM f)
SELECT *, (SELECT CAST(sum(churned) AS DOUBLE) / count(*) FROM l) AS churn_rate FROM l
"""
