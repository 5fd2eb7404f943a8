"""Revenue and order KPIs: monthly trend, resampled series, rolling weeks,
dashboard cards, status, payment and city mixes.

Inputs hold one row per order (`ShopTables.unique_orders()`) and one row per
shopper. Order-level measures are aggregated per shopper before any join to
shoppers, so the join sees one row per buyer rather than one per order, and a
very active shopper cannot skew the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import month_label, month_start, monday_week_label, period_label, period_spine
from storelens.functions.numeric import money_mean, percent, ratio, round_half_away
from storelens.functions.sqltext import UNIQUE_ORDERS, UNIQUE_SHOPPERS, half_away, money_mean_sql, pct

DELIVERED = "Delivered"
CANCELLED = "Cancelled"
MONEY_SUM = "decimal(28,2)"


def is_delivered() -> F.Column:
    return F.col("status") == F.lit(DELIVERED)


def _money_sum(col: str | F.Column) -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


# ---------------------------------------------------------------- monthly trend


def monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Per 'YYYY-MM' with an order: orders, gross and delivered revenue, and the
    month-over-month change of gross revenue in percent (1 place).

    The window runs over the month rows only (one row per month), so it is a
    small single-partition step after the distributed aggregate.
    """
    monthly = orders.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        _money_sum("total_amount").alias("gross_revenue"),
        _money_sum(F.when(is_delivered(), F.col("total_amount"))).alias("delivered_revenue"),
    )
    prev = F.lag("gross_revenue").over(Window.orderBy("month"))
    return monthly.select(
        "month",
        "total_orders",
        "gross_revenue",
        "delivered_revenue",
        round_half_away(percent(F.col("gross_revenue") - prev, prev), 1).alias("mom_growth_pct"),
    )


MONTHLY_REVENUE_TREND_SQL = f"""
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS month,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS gross_revenue,
         CAST(sum(CASE WHEN status = 'Delivered' THEN total_amount END) AS DECIMAL(28,2)) AS delivered_revenue
  FROM {UNIQUE_ORDERS} o GROUP BY 1
), w AS (SELECT *, lag(gross_revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, total_orders, gross_revenue, delivered_revenue,
       {half_away(pct('gross_revenue - prev', 'prev'), 1)} AS mom_growth_pct
FROM w
"""


def monthly_revenue_scaled(orders: DataFrame, unit: float = 1_000_000.0) -> DataFrame:
    """Per calendar month (first day): orders and revenue in millions (2 places);
    growth in percent is taken from the rounded monthly figures, unrounded."""
    monthly = orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("_gross"),
        F.sum(F.when(is_delivered(), F.col("total_amount"))).alias("_delivered"),
    )
    scaled = monthly.select(
        "month",
        "orders",
        round_half_away(ratio("_gross", F.lit(unit)), 2).alias("revenue_m"),
        round_half_away(ratio("_delivered", F.lit(unit)), 2).alias("del_rev_m"),
    )
    prev = F.lag("revenue_m").over(Window.orderBy("month"))
    growth = F.when(prev != 0, F.lit(100.0) * (F.col("revenue_m") / prev - F.lit(1.0)))
    return scaled.withColumn("mom_growth", growth)


MONTHLY_REVENUE_SCALED_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS orders,
         {half_away('sum(total_amount) / 1000000.0', 2)} AS revenue_m,
         {half_away("sum(CASE WHEN status = 'Delivered' THEN total_amount END) / 1000000.0", 2)} AS del_rev_m
  FROM {UNIQUE_ORDERS} o GROUP BY 1
), w AS (SELECT *, lag(revenue_m) OVER (ORDER BY month) AS prev FROM m)
SELECT month, orders, revenue_m, del_rev_m,
       CASE WHEN prev <> 0 THEN 100.0 * (revenue_m / prev - 1.0) END AS mom_growth
FROM w
"""

# ---------------------------------------------------------------- resampled series


def period_revenue(orders: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Delivered revenue per (keys, period label `ds`) for periods with an order."""
    return (
        orders.where(is_delivered())
        .groupBy(*keys, period_label("order_date", grain).alias("ds"))
        .agg(_money_sum("total_amount").alias("y"))
    )


def fill_periods(per: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add the missing periods between each key's first and last one with
    y = 0.00. The spine grows with the time span, not the row count, and is
    joined to already-aggregated totals."""
    keys = list(keys)
    bounds = per.groupBy(*keys).agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    spine = period_spine(bounds, grain, keys)
    return spine.join(per, [*keys, "ds"], "left").select(
        *keys, "ds", F.coalesce("y", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("y")
    )


def delivered_series(orders: DataFrame, grain: str, keys: Sequence[str] = ()) -> DataFrame:
    """Gap-free delivered revenue per period (`ds`, `y`) and optional keys.

    day = calendar date; week = Monday to Sunday labelled by its Sunday (weeks
    do not split at New Year); month = labelled by its last day. Periods with
    no delivered order between a key's first and last one get 0.00.
    """
    return fill_periods(period_revenue(orders, grain, keys), grain, keys)


def resample_revenue(orders: DataFrame, grains: Sequence[str] = ("day", "week", "month")) -> DataFrame:
    """The gap-free delivered revenue series at each grain, marked by `grain`."""
    parts = [delivered_series(orders, g).select(F.lit(g).alias("grain"), "ds", "y") for g in grains]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_RESAMPLE_DELIVERED = f"(SELECT * FROM {UNIQUE_ORDERS} u WHERE status = 'Delivered')"

RESAMPLE_REVENUE_SQL = f"""
WITH d AS (
  SELECT CAST(order_date AS DATE) AS day,
         CAST(order_date AS DATE) + CAST(6 - ((dayofweek(order_date) + 6) % 7) AS INTEGER) AS week,
         last_day(CAST(order_date AS DATE)) AS month,
         total_amount
  FROM {_RESAMPLE_DELIVERED} o
), days AS (
  SELECT CAST(g AS DATE) AS ds FROM (SELECT min(day) lo, max(day) hi FROM d),
    generate_series(lo, hi, INTERVAL 1 DAY) t(g)
), weeks AS (
  SELECT CAST(g AS DATE) AS ds FROM (SELECT min(week) lo, max(week) hi FROM d),
    generate_series(lo, hi, INTERVAL 7 DAY) t(g)
), months AS (
  SELECT last_day(CAST(g AS DATE)) AS ds
  FROM (SELECT date_trunc('month', min(month)) lo, date_trunc('month', max(month)) hi FROM d),
    generate_series(lo, hi, INTERVAL 1 MONTH) t(g)
)
SELECT 'day' AS grain, s.ds, CAST(coalesce(sum(d.total_amount), 0) AS DECIMAL(28,2)) AS y
FROM days s LEFT JOIN d ON d.day = s.ds GROUP BY s.ds
UNION ALL
SELECT 'week', s.ds, CAST(coalesce(sum(d.total_amount), 0) AS DECIMAL(28,2))
FROM weeks s LEFT JOIN d ON d.week = s.ds GROUP BY s.ds
UNION ALL
SELECT 'month', s.ds, CAST(coalesce(sum(d.total_amount), 0) AS DECIMAL(28,2))
FROM months s LEFT JOIN d ON d.month = s.ds GROUP BY s.ds
"""


def peak_period(series: DataFrame) -> DataFrame:
    """Per grain: the period with the largest revenue, the earliest on a tie."""
    return series.groupBy("grain").agg(
        F.min_by(F.struct("ds", "y"), F.struct(F.negative("y"), F.col("ds"))).alias("_best")
    ).select("grain", F.col("_best.ds").alias("ds"), F.col("_best.y").alias("y"))


PEAK_PERIOD_SQL = f"""
WITH s AS ({RESAMPLE_REVENUE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY grain ORDER BY y DESC, ds) AS rn FROM s)
SELECT grain, ds, y FROM r WHERE rn = 1
"""


def weekly_rolling_revenue(orders: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Delivered revenue per Monday-start 'YYYY-Www' label and its trailing mean
    over this and up to three earlier labels present (absent weeks skipped)."""
    weekly = (
        orders.where(is_delivered())
        .groupBy(monday_week_label("order_date").alias("week"))
        .agg(_money_sum("total_amount").alias("weekly_revenue"))
    )
    frame = Window.orderBy("week").rowsBetween(-(window_weeks - 1), 0)
    return weekly.select(
        "week",
        "weekly_revenue",
        money_mean(F.sum("weekly_revenue").over(frame), F.count("weekly_revenue").over(frame)).alias("rolling_4w_avg"),
    )


WEEKLY_ROLLING_REVENUE_SQL = f"""
WITH w AS (
  SELECT strftime(order_date, '%Y-W%W') AS week, CAST(sum(total_amount) AS DECIMAL(28,2)) AS weekly_revenue
  FROM {UNIQUE_ORDERS} o WHERE status = 'Delivered' GROUP BY 1
)
SELECT week, weekly_revenue,
  {money_mean_sql('sum(weekly_revenue) OVER f', 'count(weekly_revenue) OVER f')}
    AS rolling_4w_avg
FROM w WINDOW f AS (ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def centered_rolling_mean(series: DataFrame, before: int = 2, after: int = 1) -> DataFrame:
    """Mean of y over `before` rows, this row and `after` rows of a gap-free
    series; NULL unless the whole frame exists."""
    width = before + after + 1
    frame = Window.orderBy("ds").rowsBetween(-before, after)
    y = F.col("y").cast("double")
    return series.select(
        "ds",
        "y",
        F.when(F.count(y).over(frame) == width, F.avg(y).over(frame)).alias("centered_mean"),
    )


CENTERED_ROLLING_MEAN_SQL = f"""
WITH s AS ({RESAMPLE_REVENUE_SQL})
SELECT ds, y,
  CASE WHEN count(y) OVER f = 4 THEN avg(CAST(y AS DOUBLE)) OVER f END AS centered_mean
FROM s WHERE grain = 'week'
WINDOW f AS (ORDER BY ds ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
"""

# ---------------------------------------------------------------- dashboard filter and cards

FILTER_START = dt.date(2024, 1, 1)
FILTER_END = dt.date(2024, 3, 31)
FILTER_CITIES = ("Varnapur", "Kelmora")


def _date_range(start: dt.date, end: dt.date) -> F.Column:
    """Calendar date of order_date in [start, end], written on the raw timestamp
    so the Parquet reader can skip row groups."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    ts = F.col("order_date")
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def ntz_literal(value: dt.datetime) -> F.Column:
    """A zone-less timestamp literal, built from text so no time zone of the
    Python process or the session can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def shoppers_in_cities(shoppers: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Distinct customer_ids of shoppers whose stored city equals a listed city."""
    return shoppers.where(F.col("city").isin(list(cities))).select("customer_id").distinct()


def filter_orders(
    orders: DataFrame,
    shoppers: DataFrame,
    start: dt.date = FILTER_START,
    end: dt.date = FILTER_END,
    cities: Sequence[str] = FILTER_CITIES,
) -> DataFrame:
    """Orders placed on a calendar date in [start, end] by shoppers of the
    listed cities (exact match); an empty list keeps every order in range."""
    picked = orders.where(_date_range(start, end))
    if cities:
        picked = picked.join(shoppers_in_cities(shoppers, cities), "customer_id", "left_semi")
    return picked.select(*orders.columns)


def _sql_cities(cities: Sequence[str]) -> str:
    return ", ".join("'" + c.replace("'", "''") + "'" for c in cities)


FILTER_ORDERS_SQL = f"""
SELECT * FROM {UNIQUE_ORDERS} o
WHERE CAST(order_date AS DATE) BETWEEN DATE '{FILTER_START}' AND DATE '{FILTER_END}'
  AND customer_id IN (SELECT customer_id FROM shoppers WHERE city IN ({_sql_cities(FILTER_CITIES)}))
"""


def filter_domain(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Filter bounds: first and last order date and the sorted distinct cities.

    The city list is one small array by design (a picker's options); cities are
    deduplicated in a distributed aggregate before they are collected into it.
    """
    dates = orders.agg(
        F.to_date(F.min("order_date")).alias("first_date"), F.to_date(F.max("order_date")).alias("last_date")
    )
    cities = (
        shoppers.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.lit(1).alias("_k"))
        .agg(F.array_sort(F.collect_list("city")).alias("cities"))
    )
    # Both sides are single rows; pair them on a constant key.
    return dates.withColumn("_k", F.lit(1)).join(cities.withColumn("_k", F.lit(1)), "_k").drop("_k")


FILTER_DOMAIN_SQL = """
SELECT (SELECT CAST(min(order_date) AS DATE) FROM shop_orders) AS first_date,
       (SELECT CAST(max(order_date) AS DATE) FROM shop_orders) AS last_date,
       (SELECT list(city ORDER BY city) FROM (SELECT DISTINCT city FROM shoppers WHERE city IS NOT NULL)) AS cities
"""


def kpi_summary(selected: DataFrame) -> DataFrame:
    """Headline cards over already-filtered orders (one row).

    Distinct shoppers are counted exactly with one bitmap for each 32,768
    neighbouring ids. Each task sends its bitmaps and sums, not its shoppers, so
    a shopper with many orders costs no more than others.
    """
    parts = selected.groupBy(F.bitmap_bucket_number("customer_id").alias("ids")).agg(
        F.sum(F.when(is_delivered(), F.col("total_amount"))).alias("revenue"),
        F.count_if(is_delivered()).alias("delivered"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.count(F.lit(1)).alias("orders"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id"))).alias("customers"),
    )
    revenue, delivered = F.sum("revenue"), F.coalesce(F.sum("delivered"), F.lit(0))
    return parts.agg(
        F.coalesce(revenue, F.lit(0)).cast(MONEY_SUM).alias("delivered_revenue"),
        delivered.alias("delivered_orders"),
        F.coalesce(ratio(revenue, delivered), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(percent(F.sum("cancelled"), F.sum("orders")), F.lit(0.0)).alias("cancelled_pct"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
    )


KPI_SUMMARY_SQL = f"""
WITH f AS ({FILTER_ORDERS_SQL})
SELECT CAST(coalesce(sum(CASE WHEN status = 'Delivered' THEN total_amount END), 0) AS DECIMAL(28,2)) AS delivered_revenue,
       CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered_orders,
       coalesce(CAST(sum(CASE WHEN status = 'Delivered' THEN total_amount END) AS DOUBLE)
                / NULLIF(CAST(count(*) FILTER (WHERE status = 'Delivered') AS DOUBLE), 0), 0.0) AS avg_order_value,
       coalesce({pct("count(*) FILTER (WHERE status = 'Cancelled')", 'count(*)')}, 0.0) AS cancelled_pct,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM f
"""


def period_over_period(
    orders: DataFrame,
    shoppers: DataFrame,
    start: dt.date = FILTER_START,
    end: dt.date = FILTER_END,
    cities: Sequence[str] = FILTER_CITIES,
    like_for_like: bool = False,
) -> DataFrame:
    """Delivered revenue and order count of the filtered window against the
    window just before it.

    The previous window is [start - d, start) with d = max(end - start, 1) days
    and ignores the city filter; a previous revenue of 0 is replaced by 1. With
    `like_for_like`, the previous window has the current window's full length
    (end - start + 1 days) and the same city filter. Both windows come from one
    scan of the delivered orders.
    """
    span = (end - start).days + 1 if like_for_like else max((end - start).days, 1)
    prev_start = start - dt.timedelta(days=span)
    delivered = orders.where(is_delivered() & _date_range(prev_start, end))
    if cities:
        flagged = delivered.join(
            shoppers_in_cities(shoppers, cities).withColumn("_in_city", F.lit(True)), "customer_id", "left"
        )
        in_city = F.coalesce(F.col("_in_city"), F.lit(False))
    else:
        flagged, in_city = delivered, F.lit(True)
    day = F.to_date("order_date")
    current = (day >= F.lit(start)) & (day <= F.lit(end)) & in_city
    previous = (day < F.lit(start)) & (in_city if like_for_like else F.lit(True))
    sums = flagged.agg(
        F.coalesce(F.sum(F.when(current, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM).alias("current_revenue"),
        F.coalesce(F.sum(F.when(previous, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM).alias("previous_revenue"),
        F.count_if(current).alias("current_orders"),
        F.count_if(previous).alias("previous_orders"),
    )
    base = F.when(F.col("previous_revenue") == 0, F.lit(1)).otherwise(F.col("previous_revenue")).cast(MONEY_SUM)
    return sums.select(
        "current_revenue",
        "previous_revenue",
        (F.lit(100.0) * (F.col("current_revenue") - base).cast("double") / base.cast("double")).alias(
            "revenue_change_pct"
        ),
        "current_orders",
        "previous_orders",
        (F.col("current_orders") - F.col("previous_orders")).alias("order_change"),
    )


PERIOD_OVER_PERIOD_SQL = f"""
WITH cur AS (
  SELECT coalesce(sum(total_amount), 0) AS rev, count(*) AS n FROM ({FILTER_ORDERS_SQL}) f WHERE status = 'Delivered'
), prev AS (
  SELECT coalesce(sum(total_amount), 0) AS rev, count(*) AS n FROM {UNIQUE_ORDERS} o
  WHERE status = 'Delivered'
    AND CAST(order_date AS DATE) >= DATE '{FILTER_START}' - INTERVAL {max((FILTER_END - FILTER_START).days, 1)} DAY
    AND CAST(order_date AS DATE) < DATE '{FILTER_START}'
)
SELECT CAST(cur.rev AS DECIMAL(28,2)) AS current_revenue, CAST(prev.rev AS DECIMAL(28,2)) AS previous_revenue,
       100.0 * CAST(cur.rev - (CASE WHEN prev.rev = 0 THEN 1 ELSE prev.rev END) AS DOUBLE)
         / (CASE WHEN prev.rev = 0 THEN 1.0 ELSE CAST(prev.rev AS DOUBLE) END)
         AS revenue_change_pct,
       CAST(cur.n AS BIGINT) AS current_orders, CAST(prev.n AS BIGINT) AS previous_orders,
       CAST(cur.n - prev.n AS BIGINT) AS order_change
FROM cur, prev
"""

# ---------------------------------------------------------------- mixes


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Orders and percentage share (1 place) per stored status."""
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("status", "orders", round_half_away(percent("orders", total), 1).alias("pct"))


ORDER_STATUS_MIX_SQL = f"""
WITH c AS (SELECT status, CAST(count(*) AS BIGINT) AS orders FROM {UNIQUE_ORDERS} o GROUP BY status)
SELECT status, orders, {half_away(pct('orders', 'sum(orders) OVER ()'), 1)} AS pct FROM c
"""


def payment_mix(orders: DataFrame) -> DataFrame:
    """Delivered orders, revenue and unrounded revenue share per payment method."""
    per = orders.where(is_delivered()).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("payment_method", "orders", "revenue", percent("revenue", total).alias("revenue_share_pct"))


PAYMENT_MIX_SQL = f"""
WITH c AS (
  SELECT payment_method, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
  FROM {UNIQUE_ORDERS} o WHERE status = 'Delivered' GROUP BY payment_method
)
SELECT payment_method, orders, revenue, {pct('revenue', 'sum(revenue) OVER ()')} AS revenue_share_pct FROM c
"""


def _delivered_per_customer(orders: DataFrame) -> DataFrame:
    """Delivered order count and revenue per customer: the join-side reduction
    used by the city and channel reports."""
    return orders.where(is_delivered()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue")
    )


def top_cities(orders: DataFrame, shoppers: DataFrame, k: int = 10) -> DataFrame:
    """The k shopper cities (as stored, NULL its own group) with the most
    delivered revenue; ties by city ascending with NULL last."""
    per_city = (
        _delivered_per_customer(orders)
        .join(shoppers.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(_money_sum("_revenue").alias("revenue"))
    )
    order = [F.col("revenue").desc(), F.col("city").asc_nulls_last()]
    top = per_city.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "city", "revenue")


TOP_CITIES_SQL = f"""
WITH c AS (
  SELECT s.city, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
  FROM {UNIQUE_ORDERS} o JOIN {UNIQUE_SHOPPERS} s USING (customer_id)
  WHERE o.status = 'Delivered' GROUP BY s.city
), r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, city ASC NULLS LAST) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, city, revenue FROM r WHERE rank <= 10
"""


def channel_order_value(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per acquisition channel: delivered orders, distinct buyers, average order
    value (2 places) and total delivered revenue."""
    per = (
        _delivered_per_customer(orders)
        .join(shoppers.select("customer_id", "acquisition_channel"), "customer_id")
        .groupBy("acquisition_channel")
        .agg(
            F.sum("_orders").alias("total_orders"),
            F.count(F.lit(1)).alias("unique_customers"),
            _money_sum("_revenue").alias("total_revenue"),
        )
    )
    return per.select(
        "acquisition_channel",
        "total_orders",
        "unique_customers",
        money_mean("total_revenue", "total_orders").alias("avg_order_value"),
        "total_revenue",
    )


CHANNEL_ORDER_VALUE_SQL = f"""
SELECT s.acquisition_channel,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS unique_customers,
       {money_mean_sql('sum(o.total_amount)', 'count(DISTINCT o.order_id)')} AS avg_order_value,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM {UNIQUE_ORDERS} o JOIN {UNIQUE_SHOPPERS} s USING (customer_id)
WHERE o.status = 'Delivered'
GROUP BY s.acquisition_channel
"""


def payment_share_by_city(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders of any status per shopper city and payment method, with each
    method's share (1 place) within its city."""
    per_customer = orders.groupBy("customer_id", "payment_method").agg(F.count(F.lit(1)).alias("_n"))
    per = (
        per_customer.join(shoppers.select("customer_id", "city"), "customer_id")
        .groupBy("city", "payment_method")
        .agg(F.sum("_n").alias("orders"))
    )
    city_total = F.sum("orders").over(Window.partitionBy("city"))
    return per.select(
        "city", "payment_method", "orders", round_half_away(percent("orders", city_total), 1).alias("city_share_pct")
    )


PAYMENT_SHARE_BY_CITY_SQL = f"""
WITH c AS (
  SELECT s.city, o.payment_method, CAST(count(*) AS BIGINT) AS orders
  FROM {UNIQUE_ORDERS} o JOIN {UNIQUE_SHOPPERS} s USING (customer_id)
  GROUP BY s.city, o.payment_method
)
SELECT city, payment_method, orders,
       {half_away(pct('orders', 'sum(orders) OVER (PARTITION BY city)'), 1)} AS city_share_pct
FROM c
"""
