"""Reports that link the shop tables with each other: the visit that brought an
order, the person behind several accounts, and amounts that do not add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.sqltext import UNIQUE_LINES, UNIQUE_ORDERS, UNIQUE_SESSIONS, UNIQUE_SHOPPERS
from storelens.operators.pricing import FREE_SHIPPING_OVER, SHIPPING_FEE, TAX_RATE

MONEY_SUM = "decimal(28,2)"

# ---------------------------------------------------------------- visits behind orders


def attribute_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each delivered order with the shopper's last visit at or before it (ties
    by the largest session_id), or NULLs if there is none.

    Visits and orders are ordered per shopper and day, and each day takes over
    the last visit of the days before it, so a shopper with a large share of
    all visits is spread over as many groups as there are days.
    """
    visit = F.struct(F.col("session_start").alias("at"), "session_id", "channel")
    day = lambda at: F.to_date(at).alias("_day")
    visits = sessions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", day("session_start"), F.col("session_start").alias("_at"), visit.alias("_visit")
    )
    placed = orders.where(F.col("status") == "Delivered").select(
        "customer_id", day("order_date"), F.col("order_date").alias("_at"), "order_id", "total_amount"
    )
    events = visits.unionByName(placed, allowMissingColumns=True)
    same_day = Window.partitionBy("customer_id", "_day").orderBy("_at", F.col("order_id").asc_nulls_first(), "_visit.session_id")
    today = F.last("_visit", ignorenulls=True).over(same_day.rowsBetween(Window.unboundedPreceding, 0))
    rows = events.withColumn("_today", today).where(F.col("order_id").isNotNull())

    # One row per shopper and day: bounded by the calendar.
    days = events.groupBy("customer_id", "_day").agg(F.max("_visit").alias("_last"))
    earlier = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    credited = F.coalesce("_today", "_before")
    return rows.join(days, ["customer_id", "_day"], "left").select(
        "order_id",
        "customer_id",
        "total_amount",
        credited["session_id"].alias("session_id"),
        credited["at"].alias("session_start"),
        credited["channel"].alias("channel"),
    )


ATTRIBUTE_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.total_amount, s.session_id, s.session_start, s.channel
FROM {UNIQUE_ORDERS} o LEFT JOIN {UNIQUE_SESSIONS} s
  ON s.customer_id = o.customer_id AND s.session_start <= o.order_date
WHERE o.status = 'Delivered'
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.session_start DESC, s.session_id DESC) = 1
"""


def credited_channels(attributed: DataFrame) -> DataFrame:
    """Delivered orders and revenue per credited channel. Orders without a
    visit are a group of their own, apart from visits without a channel."""
    credited = F.col("session_id").isNotNull().alias("credited")
    return attributed.groupBy(credited, "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    )


# ---------------------------------------------------------------- one person, several accounts


def account_persons(shoppers: DataFrame) -> DataFrame:
    """`person_id` of every account: the smallest customer_id among accounts
    with the same email address, ignoring case and spaces around it. Accounts
    without an address are persons of their own."""
    email = F.lower(F.trim("email"))
    accounts = shoppers.select("customer_id", F.nullif(email, F.lit("")).alias("_email")).distinct()
    persons = accounts.where("_email is not null").groupBy("_email").agg(F.min("customer_id").alias("_first"))
    return accounts.join(persons, "_email", "left").select("customer_id", F.coalesce("_first", "customer_id").alias("person_id"))


def unified_customers(persons: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Accounts, orders, delivered revenue and visits per person. Orders and
    visits are totalled per account before they meet the accounts."""
    bought = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(F.when(F.col("status") == "Delivered", F.col("total_amount"))).alias("_revenue"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    visits = sessions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_sessions"))
    none = F.lit(0)
    return (
        persons.join(bought, "customer_id", "left")
        .join(visits, "customer_id", "left")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("_orders"), none).cast("long").alias("orders"),
            F.coalesce(F.sum("_revenue"), none).cast(MONEY_SUM).alias("delivered_revenue"),
            F.coalesce(F.sum("_sessions"), none).cast("long").alias("sessions"),
            F.min("_first").alias("first_order"),
            F.max("_last").alias("last_order"),
        )
    )


UNIFIED_CUSTOMERS_SQL = f"""
WITH a AS (
  SELECT customer_id, coalesce(min(customer_id) OVER (PARTITION BY nullif(lower(trim(email)), '')), customer_id) AS first_id,
         nullif(lower(trim(email)), '') IS NULL AS alone
  FROM {UNIQUE_SHOPPERS} s
), p AS (SELECT customer_id, CASE WHEN alone THEN customer_id ELSE first_id END AS person_id FROM a),
o AS (
  SELECT person_id, count(*) AS n, sum(total_amount) FILTER (WHERE status = 'Delivered') AS revenue,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM {UNIQUE_ORDERS} o JOIN p USING (customer_id) GROUP BY person_id
), v AS (SELECT person_id, count(*) AS n FROM {UNIQUE_SESSIONS} s JOIN p USING (customer_id) GROUP BY person_id)
SELECT person_id, count(*) AS accounts, coalesce(any_value(o.n), 0) AS orders,
       CAST(coalesce(any_value(o.revenue), 0) AS DECIMAL(28,2)) AS delivered_revenue,
       coalesce(any_value(v.n), 0) AS sessions, any_value(first_order) AS first_order, any_value(last_order) AS last_order
FROM p LEFT JOIN o USING (person_id) LEFT JOIN v USING (person_id) GROUP BY person_id
"""

# ---------------------------------------------------------------- amounts that disagree


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order and fault: amounts that differ from the order's lines
    or from the pricing rules, orders without lines and lines without an order.

    A NULL stored amount is a fault; a check that would need one is skipped.
    """
    sums = lines.groupBy(F.col("order_id").alias("_line_order")).agg(F.sum("line_total").alias("_lines"))
    both = orders.withColumn("_known", F.lit(True)).join(sums, F.col("order_id") == F.col("_line_order"), "full")
    known, lined = F.col("_known").isNotNull(), F.col("_line_order").isNotNull()
    nothing = F.lit(None).cast(MONEY_SUM)

    def issue(name: str, found: Column, stored: Column | str, computed: Column) -> Column:
        stored = F.col(stored) if isinstance(stored, str) else stored
        fault = F.struct(F.lit(name).alias("issue"), stored.cast(MONEY_SUM).alias("stored"), computed.cast(MONEY_SUM).alias("computed"))
        return F.when(found, fault)

    def differs(name: str, computed: Column, when: Column) -> Column:
        return issue(name, when & computed.isNotNull() & ~F.col(name).eqNullSafe(computed), name, computed)

    fee = F.when(F.col("subtotal") > FREE_SHIPPING_OVER, 0).when(F.col("subtotal").isNotNull(), SHIPPING_FEE).cast("decimal(18,2)")
    issues = F.array_compact(
        F.array(
            issue("missing_lines", known & ~lined, "subtotal", nothing),
            issue("missing_order", ~known, nothing, F.col("_lines")),
            differs("subtotal", F.col("_lines"), known & lined),
            differs("shipping_fee", fee, known),
            differs("tax", F.round(F.col("subtotal") * F.lit(TAX_RATE).cast("decimal(4,2)"), 2), known),
            differs("total_amount", F.col("subtotal") + F.col("shipping_fee") + F.col("tax"), known),
        )
    )
    return both.select(F.coalesce("order_id", "_line_order").alias("order_id"), F.inline(issues))


RECONCILE_ORDERS_SQL = f"""
WITH l AS (SELECT order_id, sum(line_total) AS lines FROM {UNIQUE_LINES} l GROUP BY order_id),
o AS (
  SELECT *, CASE WHEN subtotal > {FREE_SHIPPING_OVER} THEN 0 WHEN subtotal <= {FREE_SHIPPING_OVER} THEN {SHIPPING_FEE} END AS fee,
         round(subtotal * {TAX_RATE}, 2) AS vat, subtotal + shipping_fee + tax AS total
  FROM {UNIQUE_ORDERS} o
), i AS (
  SELECT order_id, 'missing_lines' AS issue, subtotal AS stored, NULL AS computed FROM o ANTI JOIN l USING (order_id)
  UNION ALL SELECT order_id, 'missing_order', NULL, lines FROM l ANTI JOIN o USING (order_id)
  UNION ALL SELECT order_id, 'subtotal', subtotal, lines FROM o JOIN l USING (order_id) WHERE subtotal IS DISTINCT FROM lines
  UNION ALL SELECT order_id, 'shipping_fee', shipping_fee, fee FROM o WHERE fee IS NOT NULL AND shipping_fee IS DISTINCT FROM fee
  UNION ALL SELECT order_id, 'tax', tax, vat FROM o WHERE vat IS NOT NULL AND tax IS DISTINCT FROM vat
  UNION ALL SELECT order_id, 'total_amount', total_amount, total FROM o WHERE total IS NOT NULL AND total_amount IS DISTINCT FROM total
)
SELECT order_id, issue, CAST(stored AS DECIMAL(28,2)) AS stored, CAST(computed AS DECIMAL(28,2)) AS computed FROM i
"""
