"""Customer scores: cohorts, RFM (two scorings), lifetime value and the
dashboard's customer charts.

All per-customer results are keyed by customer_id and computed with
distributed aggregates. Tiles and ranks over the whole customer table use
`functions.ranking` (range-partitioned exact ranks), never a window without a
partition key, because a customer table does not fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import month_label
from storelens.functions.numeric import money_mean, percent, ratio, round_half_away
from storelens.functions.ranking import add_ntile, global_row_index, group_row_index, tile_of_index
from storelens.functions.sqltext import UNIQUE_ORDERS, UNIQUE_SHOPPERS, box_stats_sql, half_away, histogram_sql, money_mean_sql, pct
from storelens.functions.stats import box_statistics, equal_width_histogram, exact_quantiles
from storelens.operators.revenue import ntz_literal
from storelens.session import stored

AS_OF = dt.datetime(2024, 6, 30)
MONEY_SUM = "decimal(28,2)"

# Segment labels of the quantile-edge RFM score, from worst to best.
RFM_LABELS = ("Hibernating", "At-Risk", "Loyal", "Champions")


def as_of_literal(as_of: dt.datetime = AS_OF) -> Column:
    return ntz_literal(as_of)


def whole_days_since(ts: Column | str, as_of: dt.datetime = AS_OF) -> Column:
    """Elapsed whole days from `ts` to `as_of`, truncated toward zero (an order
    at 05-30 10:00 is 30 days old at 06-30 00:00)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("DAY", c, as_of_literal(as_of)).cast("int")


def _sql_days_since(expr: str) -> str:
    return f"CAST(trunc((epoch(TIMESTAMP '{AS_OF}') - epoch({expr})) / 86400.0) AS INTEGER)"


# ---------------------------------------------------------------- cohorts


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Distinct active customers per (first-order month, activity month) over
    orders that were not cancelled.

    Repeated order rows need no dedupe here: the result only depends on the
    set of (customer, month) pairs. Each customer's months are gathered in one
    shuffle by customer (a set bounded by the calendar span), the cohort is
    the earliest of them, and the pairs are counted in a second, small
    aggregate.
    """
    months = (
        orders.where(F.col("status") != "Cancelled")
        .groupBy("customer_id")
        .agg(F.collect_set(month_label("order_date")).alias("_months"))
    )
    return (
        months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("activity_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS m FROM shop_orders WHERE status <> 'Cancelled'
), c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id)
SELECT c.cohort AS cohort_month, a.m AS activity_month, CAST(count(*) AS BIGINT) AS active_customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""

# ---------------------------------------------------------------- RFM


def delivered_rfm(orders: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per customer_id with a delivered order: recency in whole days, delivered
    order count, their total and mean order value (2 places)."""
    per = orders.where(F.col("status") == "Delivered").groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(MONEY_SUM).alias("monetary"),
    )
    return per.select(
        "customer_id",
        whole_days_since("_last", as_of).alias("recency_days"),
        "frequency",
        "monetary",
        money_mean("monetary", "frequency").alias("avg_order_value"),
    )


def rfm_base(orders: DataFrame, shoppers: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """RFM measures of buyers who are known shoppers, with profile attributes."""
    attrs = shoppers.select("customer_id", "segment", "city", "acquisition_channel", "age", "gender")
    return delivered_rfm(orders, as_of).join(attrs, "customer_id")


_RFM_BASE_CTE = f"""
  SELECT o.customer_id, {_sql_days_since('max(o.order_date)')} AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS monetary,
         {money_mean_sql('sum(o.total_amount)', 'count(*)')} AS avg_order_value
  FROM {UNIQUE_ORDERS} o WHERE o.status = 'Delivered' GROUP BY o.customer_id
"""

RFM_BASE_SQL = f"""
SELECT b.*, s.segment, s.city, s.acquisition_channel, s.age, s.gender
FROM ({_RFM_BASE_CTE}) b JOIN {UNIQUE_SHOPPERS} s USING (customer_id)
"""


def rfm_segment_inverted(total: Column, r: Column, f: Column) -> Column:
    """Segment label of the five-tile score where tile 1 is best; the high
    totals it calls Champions are in fact the weakest customers."""
    return (
        F.when(total >= 13, "Champions")
        .when(total >= 10, "Loyal")
        .when((r >= 4) & (f <= 2), "New Customer")
        .when((r <= 2) & (f >= 3), "At-Risk")
        .otherwise("Needs Attention")
    )


def rfm_ntile(base: DataFrame, tiles: int = 5) -> DataFrame:
    """Five-tile recency, frequency and monetary scores where tile 1 holds the
    most recent, most frequent and highest-spending buyers (ties by
    customer_id), their sum and a segment label."""
    key = F.col("customer_id").asc()
    base = stored(base.select("customer_id", "recency_days", "frequency", "monetary"))
    # The three scores are independent ranks of the same rows, joined back on
    # the customer key.
    r = add_ntile(base, [F.col("recency_days").asc(), key], tiles, "r_score")
    f = add_ntile(base.select("customer_id", "frequency"), [F.col("frequency").desc(), key], tiles, "f_score")
    m = add_ntile(base.select("customer_id", "monetary"), [F.col("monetary").desc(), key], tiles, "m_score")
    scored = r.join(f.select("customer_id", "f_score"), "customer_id").join(m.select("customer_id", "m_score"), "customer_id")
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        total.alias("rfm_total"),
        rfm_segment_inverted(total, F.col("r_score"), F.col("f_score")).alias("rfm_segment"),
    )


RFM_NTILE_SQL = f"""
WITH b AS ({_RFM_BASE_CTE}),
s AS (
  SELECT customer_id, recency_days, frequency, monetary,
    CAST(ntile(5) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score
  FROM b
)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
  CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
       WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
       WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customer'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'At-Risk'
       ELSE 'Needs Attention' END AS rfm_segment
FROM s
"""

HISTORY_FROM, HISTORY_TO = dt.date(2023, 1, 1), dt.date(2024, 6, 1)


def segment_history(orders: DataFrame, first: dt.date = HISTORY_FROM, last: dt.date = HISTORY_TO) -> DataFrame:
    """RFM scores (5 is best) and segment of every buyer at the start of the
    last day of each month from `first` to `last`, with the segment before.

    Orders are reduced to one row per buyer and snapshot in which they first
    count; running totals over a buyer's few rows give each snapshot.
    """
    month_end = F.last_day("order_date")
    # An order on the last day of a month first counts at the next one.
    counted = F.when(F.to_date("order_date") < month_end, month_end).otherwise(F.last_day(F.date_add(month_end, 1)))
    start, end = F.last_day(F.lit(first)), F.last_day(F.lit(last))
    per = (
        orders.where(F.col("status") == "Delivered")
        .groupBy("customer_id", F.greatest(counted, start).alias("_from"))
        .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_sum"))
        .where(F.col("_from") <= end)
    )
    buyer = Window.partitionBy("customer_id").orderBy("_from")
    before = buyer.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.trunc(F.lead("_from").over(buyer), "month"), 1), end)
    # Months from this row's first snapshot to the one before the next row's.
    months = F.sequence(F.trunc("_from", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    standing = per.select(
        "customer_id",
        F.max("_last").over(before).alias("_last"),
        F.sum("_n").over(before).alias("frequency"),
        F.sum("_sum").over(before).cast(MONEY_SUM).alias("monetary"),
        F.transform(months, F.last_day).alias("_months"),
    ).select("customer_id", "_last", "frequency", "monetary", F.explode("_months").alias("as_of"))
    days = F.timestamp_diff("DAY", F.col("_last"), F.col("as_of").cast("timestamp_ntz")).cast("int")
    scored = standing.withColumn("recency_days", days).drop("_last")
    for name, by in (("r", F.col("recency_days").asc()), ("f", F.col("frequency").desc()), ("m", F.col("monetary").desc())):
        ranked = group_row_index(scored, ["as_of"], [by, F.col("customer_id").asc()], "_i", "_n", few_groups=True)
        scored = ranked.withColumn(f"{name}_score", 6 - tile_of_index("_i", "_n", 5)).drop("_i", "_n")
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    # The same rules as the inverted score; here high totals are the best buyers.
    segment = rfm_segment_inverted(total, F.col("r_score"), F.col("f_score"))
    return scored.select(
        "as_of", "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", total.alias("rfm_total"), segment.alias("rfm_segment")
    ).withColumn("previous_segment", F.lag("rfm_segment").over(Window.partitionBy("customer_id").orderBy("as_of")))


def segment_moves(history: DataFrame) -> DataFrame:
    """Customers per snapshot, previous segment and segment."""
    return history.groupBy("as_of", "previous_segment", "rfm_segment").agg(F.count(F.lit(1)).alias("customers"))


SEGMENT_HISTORY_SQL = f"""
WITH d AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '{HISTORY_FROM}', TIMESTAMP '{HISTORY_TO}', INTERVAL 1 MONTH) g(m)
), b AS (
  SELECT as_of, customer_id,
         CAST(trunc((epoch(CAST(as_of AS TIMESTAMP)) - epoch(max(order_date))) / 86400.0) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(28,2)) AS monetary
  FROM d JOIN {UNIQUE_ORDERS} o ON order_date < as_of WHERE status = 'Delivered' GROUP BY as_of, customer_id
), s AS (
  SELECT *, CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY recency_days, customer_id) AS INTEGER) AS r_score,
    CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
    CAST(6 - ntile(5) OVER (PARTITION BY as_of ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score
  FROM b
), t AS (
  SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
    CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions' WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customer' WHEN r_score <= 2 AND f_score >= 3 THEN 'At-Risk'
         ELSE 'Needs Attention' END AS rfm_segment
  FROM s
)
SELECT *, lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY as_of) AS previous_segment FROM t
"""

_EDGE_PROBS = (0.2, 0.4, 0.6, 0.8)


def _edge_bin(x: Column, edges: list[Column]) -> Column:
    """Smallest i in 1..5 with x <= e_i: 1 + the number of inner edges below x."""
    total = F.lit(1)
    for e in edges:
        total = total + F.when(x.cast("double") > e, 1).otherwise(0)
    return total.cast("int")


def rfm_segment_label(score: Column) -> Column:
    return (
        F.when(score <= 6, RFM_LABELS[0])
        .when(score <= 9, RFM_LABELS[1])
        .when(score <= 12, RFM_LABELS[2])
        .otherwise(RFM_LABELS[3])
    )


def _frequency_score(base: DataFrame) -> DataFrame:
    """f = max(1, ceil(5 x (rank - 1) / (n - 1))) for the 1-based rank of
    (frequency, customer_id); 1 when n = 1. Integer arithmetic keeps it exact."""
    ranked = global_row_index(
        base, [F.col("frequency").asc(), F.col("customer_id").asc()], index_col="_i", total_col="_n"
    )
    den = F.col("_n") - 1
    f = F.when(den <= 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor((F.lit(5) * F.col("_i") + den - 1) / den))
    )
    return ranked.withColumn("f", f.cast("int")).drop("_i", "_n")


def _score(with_edges: DataFrame, carry: list[str]) -> DataFrame:
    r_edges = [F.col(f"_r{i}") for i in range(1, 5)]
    m_edges = [F.col(f"_m{i}") for i in range(1, 5)]
    r = (F.lit(6) - _edge_bin(F.col("recency_days"), r_edges)).cast("int")
    m = _edge_bin(F.col("monetary"), m_edges)
    score = (r + F.col("f") + m).cast("int")
    return with_edges.select(
        *carry, r.alias("r"), "f", m.alias("m"), score.alias("rfm_score"), rfm_segment_label(score).alias("rfm_segment")
    )


def _attach_edges(scored: DataFrame, edges: DataFrame) -> DataFrame:
    # The edges table is a single row; pair it with every customer on a constant key.
    return scored.withColumn("_k", F.lit(1)).join(F.broadcast(edges.withColumn("_k", F.lit(1))), "_k").drop("_k")


def rfm_quantile(base: DataFrame) -> DataFrame:
    """Quintile-edge RFM scores where 5 is best, as the dashboard scores them.

    Edges are exact quantiles (linear interpolation) of recency and monetary;
    equal values share a bin, so a bin may be empty. f is the quintile of the
    rank of (frequency, customer_id).
    """
    base = stored(base)
    names_r = [f"_r{i}" for i in range(1, 5)]
    names_m = [f"_m{i}" for i in range(1, 5)]
    er = exact_quantiles(base, "recency_days", _EDGE_PROBS, names_r).drop("n")
    em = exact_quantiles(base, "monetary", _EDGE_PROBS, names_m).drop("n")
    edges = er.withColumn("_k", F.lit(1)).join(em.withColumn("_k", F.lit(1)), "_k").drop("_k")
    carry = ["customer_id", "recency_days", "frequency", "monetary", "city", "acquisition_channel"]
    return _score(_attach_edges(_frequency_score(base), edges), carry)


def rfm_quantile_approx(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """`rfm_quantile` with quintile edges of recency and monetary from
    `percentile_approx` (rank error at most n / accuracy), for customer tables
    too large for exact edges; f stays exact."""
    base = stored(base)
    probs = F.array(*[F.lit(p) for p in _EDGE_PROBS])
    raw = base.agg(
        F.percentile_approx(F.col("recency_days").cast("double"), probs, accuracy).alias("_re"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("_me"),
    )
    edges = raw.select(
        *[F.col("_re")[i - 1].alias(f"_r{i}") for i in range(1, 5)],
        *[F.col("_me")[i - 1].alias(f"_m{i}") for i in range(1, 5)],
    )
    carry = ["customer_id", "recency_days", "frequency", "monetary"]
    return _score(_attach_edges(_frequency_score(base), edges), carry)


def _sql_edges(col: str, prefix: str) -> str:
    parts = []
    for i, p in enumerate(_EDGE_PROBS, start=1):
        lo = f"max(x) FILTER (WHERE i = floor({p} * (n - 1)))"
        hi = f"max(x) FILTER (WHERE i = ceil({p} * (n - 1)))"
        frac = f"({p} * (any_value(n) - 1) - floor({p} * (any_value(n) - 1)))"
        parts.append(f"{lo} + ({hi} - {lo}) * {frac} AS {prefix}{i}")
    return f"""(SELECT {', '.join(parts)} FROM (
      SELECT CAST({col} AS DOUBLE) AS x, row_number() OVER (ORDER BY {col}, customer_id) - 1 AS i, count(*) OVER () AS n
      FROM b))"""


def _sql_bin(x: str, prefix: str) -> str:
    return "(1 + " + " + ".join(f"CASE WHEN CAST({x} AS DOUBLE) > {prefix}{i} THEN 1 ELSE 0 END" for i in range(1, 5)) + ")"


RFM_QUANTILE_SQL = f"""
WITH b AS ({RFM_BASE_SQL}),
fr AS (SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS rk, count(*) OVER () AS n FROM b),
s AS (
  SELECT b.customer_id, b.recency_days, b.frequency, b.monetary, b.city, b.acquisition_channel,
    CAST(6 - {_sql_bin('b.recency_days', 'er.r')} AS INTEGER) AS r,
    CAST(CASE WHEN fr.n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (fr.rk - 1) / (fr.n - 1)) AS BIGINT)) END AS INTEGER) AS f,
    CAST({_sql_bin('b.monetary', 'em.m')} AS INTEGER) AS m
  FROM b JOIN fr USING (customer_id), {_sql_edges('recency_days', 'r')} er, {_sql_edges('monetary', 'm')} em
)
SELECT *, CAST(r + f + m AS INTEGER) AS rfm_score,
  CASE WHEN r + f + m <= 6 THEN 'Hibernating' WHEN r + f + m <= 9 THEN 'At-Risk'
       WHEN r + f + m <= 12 THEN 'Loyal' ELSE 'Champions' END AS rfm_segment
FROM s
"""

# ---------------------------------------------------------------- lifetime value


def customer_ltv(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per known shopper with delivered orders: spend, mean order value, first
    and last order, monthly revenue rate over the fractional-day span between
    them (NULL for a zero span) and a spend quartile (4 = highest)."""
    per = orders.where(F.col("status") == "Delivered").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_placed"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_spent"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    attrs = shoppers.select("customer_id", "segment", "city", "acquisition_channel")
    joined = per.join(attrs, "customer_id")
    span_days = F.timestamp_diff("SECOND", F.col("first_order"), F.col("last_order")).cast("double") / F.lit(86400.0)
    rate = F.when(span_days != 0, round_half_away(F.col("total_spent").cast("double") / (span_days / F.lit(30.0)), 2))
    tiled = add_ntile(joined, [F.col("total_spent").asc(), F.col("customer_id").asc()], 4, "ltv_quartile")
    return tiled.select(
        "customer_id",
        "segment",
        "city",
        "acquisition_channel",
        "orders_placed",
        "total_spent",
        money_mean("total_spent", "orders_placed").alias("avg_order_value"),
        "first_order",
        "last_order",
        rate.alias("monthly_revenue_rate"),
        "ltv_quartile",
    )


CUSTOMER_LTV_SQL = f"""
WITH p AS (
  SELECT o.customer_id, any_value(s.segment) AS segment, any_value(s.city) AS city,
         any_value(s.acquisition_channel) AS acquisition_channel,
         CAST(count(*) AS BIGINT) AS orders_placed, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS total_spent,
         min(o.order_date) AS first_order, max(o.order_date) AS last_order
  FROM {UNIQUE_ORDERS} o JOIN {UNIQUE_SHOPPERS} s USING (customer_id)
  WHERE o.status = 'Delivered' GROUP BY o.customer_id
)
SELECT customer_id, segment, city, acquisition_channel, orders_placed, total_spent,
  {money_mean_sql('total_spent', 'orders_placed')} AS avg_order_value, first_order, last_order,
  CASE WHEN epoch(last_order) - epoch(first_order) <> 0 THEN
    {half_away('CAST(total_spent AS DOUBLE) / ((epoch(last_order) - epoch(first_order)) / 86400.0 / 30.0)', 2)} END
    AS monthly_revenue_rate,
  CAST(ntile(4) OVER (ORDER BY total_spent, customer_id) AS INTEGER) AS ltv_quartile
FROM p
"""

# ---------------------------------------------------------------- shopper charts


def customer_segment_mix(shoppers: DataFrame) -> DataFrame:
    """Count and share (1 place) of shoppers per stored marketing segment."""
    per = shoppers.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return per.select("segment", "customers", round_half_away(percent("customers", total), 1).alias("pct"))


CUSTOMER_SEGMENT_MIX_SQL = f"""
WITH c AS (SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM {UNIQUE_SHOPPERS} s GROUP BY segment)
SELECT segment, customers, {half_away(pct('customers', 'sum(customers) OVER ()'), 1)} AS pct FROM c
"""


def age_histogram_by_gender(shoppers: DataFrame, bins: int = 20) -> DataFrame:
    """Twenty-bin age histogram per gender M and F over each gender's own range,
    with the mean age of both together on every row."""
    mf = shoppers.where(F.col("gender").isin("M", "F") & F.col("age").isNotNull())
    hist = equal_width_histogram(mf, "age", bins, ["gender"], count_col="shoppers")
    mean = mf.agg(ratio(F.sum("age"), F.count("age")).alias("mean_age"))
    return (
        hist.withColumn("_k", F.lit(1))
        .join(F.broadcast(mean.withColumn("_k", F.lit(1))), "_k")
        .select("gender", F.col("bin").cast("int").alias("bin"), "bin_start", "bin_end", "shoppers", "mean_age")
    )


_MF_SQL = f"(SELECT * FROM {UNIQUE_SHOPPERS} s WHERE gender IN ('M', 'F') AND age IS NOT NULL)"

AGE_HISTOGRAM_BY_GENDER_SQL = f"""
WITH h AS ({histogram_sql(_MF_SQL, 'age', 20, 'gender', 'shoppers')})
SELECT h.*, (SELECT CAST(sum(age) AS DOUBLE) / count(age) FROM {_MF_SQL} m) AS mean_age FROM h
"""


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers and unrounded share per quantile-RFM segment; all four labels
    always appear."""
    counts = rfm.agg(
        *[F.count_if(F.col("rfm_segment") == lab).alias(f"_c{i}") for i, lab in enumerate(RFM_LABELS)],
        F.count(F.lit(1)).alias("_n"),
    )
    pairs = ", ".join(f"'{lab}', _c{i}" for i, lab in enumerate(RFM_LABELS))
    long = counts.selectExpr(f"stack({len(RFM_LABELS)}, {pairs}) AS (rfm_segment, customers)", "_n")
    return long.select(
        "rfm_segment",
        F.col("customers").cast("long").alias("customers"),
        F.coalesce(percent("customers", "_n"), F.lit(0.0)).alias("share_pct"),
    )


def buyers_by_channel(base: DataFrame) -> DataFrame:
    """Buyers (known shoppers with a delivered order) per acquisition channel."""
    return base.groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("customers"))


BUYERS_BY_CHANNEL_SQL = f"""
SELECT acquisition_channel, CAST(count(*) AS BIGINT) AS customers FROM ({RFM_BASE_SQL}) b GROUP BY acquisition_channel
"""


def buyer_age_histogram(base: DataFrame, bins: int = 25) -> DataFrame:
    """Twenty-five-bin age histogram of buyers."""
    hist = equal_width_histogram(base.where(F.col("age").isNotNull()), "age", bins, count_col="customers")
    return hist.select(F.col("bin").cast("int").alias("bin"), "bin_start", "bin_end", "customers")


BUYER_AGE_HISTOGRAM_SQL = histogram_sql(f"({RFM_BASE_SQL}) b WHERE age IS NOT NULL", "age", 25, None, "customers")


def rfm_heatmap(rfm: DataFrame) -> DataFrame:
    """Mean monetary value by recency score (rows) and frequency score
    (columns f1..f5); NULL where no customer has the pair."""
    cells = rfm.groupBy("r", "f").agg(ratio(F.sum("monetary"), F.count(F.lit(1))).alias("_mean"))
    return cells.groupBy("r").agg(*[F.max(F.when(F.col("f") == i, F.col("_mean"))).alias(f"f{i}") for i in range(1, 6)])


RFM_HEATMAP_SQL = f"""
WITH q AS ({RFM_QUANTILE_SQL})
SELECT r, {', '.join(f'CAST(sum(monetary) FILTER (WHERE f = {i}) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE f = {i}), 0) AS f{i}' for i in range(1, 6))}
FROM q GROUP BY r
"""


def city_segment_counts(rfm: DataFrame) -> DataFrame:
    """Buyers per stored city (NULL its own city) and quantile-RFM segment,
    with a zero for every city and segment pair that has none."""
    counts = rfm.groupBy("city", "rfm_segment").agg(F.count(F.lit(1)).alias("_n"))
    labels = F.array(*[F.lit(lab) for lab in RFM_LABELS])
    grid = rfm.select("city").distinct().select("city", F.explode(labels).alias("rfm_segment"))
    cond = grid["city"].eqNullSafe(counts["city"]) & (grid["rfm_segment"] == counts["rfm_segment"])
    return grid.join(counts, cond, "left").select(
        grid["city"], grid["rfm_segment"], F.coalesce(counts["_n"], F.lit(0)).cast("long").alias("customers")
    )


CITY_SEGMENT_COUNTS_SQL = f"""
WITH q AS ({RFM_QUANTILE_SQL}),
grid AS (SELECT c.city, l.rfm_segment FROM (SELECT DISTINCT city FROM q) c,
         (VALUES ('Hibernating'), ('At-Risk'), ('Loyal'), ('Champions')) l(rfm_segment))
SELECT g.city, g.rfm_segment, CAST(count(q.customer_id) AS BIGINT) AS customers
FROM grid g LEFT JOIN q ON g.city IS NOT DISTINCT FROM q.city AND g.rfm_segment = q.rfm_segment
GROUP BY g.city, g.rfm_segment
"""


def segment_spend_distribution(rfm: DataFrame) -> DataFrame:
    """Box statistics of raw monetary value per quantile-RFM segment."""
    values = rfm.select("rfm_segment", "customer_id", F.col("monetary").cast("double").alias("x"))
    box = box_statistics(values, "x", ["rfm_segment"])
    return box.select("rfm_segment", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


RFM_SEGMENT_COUNTS_SQL = f"""
WITH q AS ({RFM_QUANTILE_SQL}),
l AS (SELECT * FROM (VALUES ('Hibernating'), ('At-Risk'), ('Loyal'), ('Champions')) v(rfm_segment))
SELECT l.rfm_segment, CAST(count(q.customer_id) AS BIGINT) AS customers,
       coalesce(100.0 * CAST(count(q.customer_id) AS DOUBLE) / NULLIF(CAST((SELECT count(*) FROM q) AS DOUBLE), 0), 0.0)
         AS share_pct
FROM l LEFT JOIN q USING (rfm_segment) GROUP BY l.rfm_segment
"""

SEGMENT_SPEND_DISTRIBUTION_SQL = box_stats_sql(f"({RFM_QUANTILE_SQL}) q", "rfm_segment", "monetary")
