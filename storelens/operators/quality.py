"""Data-quality checks: table profiles, declared-constraint violations, dated
anomalies, catalogue price checks and the one-row load summary.

Every check is a distributed aggregate that adds up equal keys before it
shuffles them, so a hot key travels once per task rather than once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import percent, ratio, round_half_away
from storelens.functions.sqltext import UNIQUE_LINES, UNIQUE_ORDERS, UNIQUE_PRODUCTS, UNIQUE_SESSIONS, half_away
from storelens.sources.tables import FOREIGN_KEYS, REQUIRED_COLUMNS, TABLES, partitions_of


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_one(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, NULL cells and repeated rows of one table in one shuffle.

    Rows are grouped on every column (NULLs compare equal in a grouping), so
    each group is a distinct row with its multiplicity.
    """
    cols = df.columns
    parts = partitions_of(df)
    df = df.repartition(parts, *cols) if parts else df
    nulls_in_row = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in cols])
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).select(
        "_copies", (nulls_in_row * F.col("_copies")).alias("_nulls")
    )
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(cols)).alias("column_count"),
        "null_cells",
        "duplicate_rows",
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count, column count, NULL cells and rows that repeat an
    earlier identical row."""
    return _union_all([profile_one(name, df) for name, df in tables.items()])


def _profile_sql(name: str) -> str:
    cols = [f.name for f in TABLES[name][0].fields]
    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in cols)
    return f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, {len(cols)} AS column_count,
      CAST(coalesce(sum({nulls}), 0) AS BIGINT) AS null_cells,
      CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS duplicate_rows
    FROM {name}"""


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in TABLES)


def orders_before_signup(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders dated (calendar date) before their shopper's signup, and the
    orders whose shopper is unknown or has no signup date.

    Orders are first reduced to counts per (customer, day), so a very active
    shopper reaches the join as a few rows.
    """
    per_day = orders.groupBy("customer_id", F.to_date("order_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    signup = shoppers.select("customer_id", "signup_date", F.lit(True).alias("_known"))
    joined = per_day.join(signup, "customer_id", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_day") < F.col("signup_date"), F.col("_n"))), F.lit(0)).cast("long").alias(
            "orders_before_signup"
        ),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias(
            "unknown_customer"
        ),
        F.coalesce(
            F.sum(F.when(F.col("_known") & F.col("signup_date").isNull(), F.col("_n"))), F.lit(0)
        ).cast("long").alias("null_signup"),
    )


ORDERS_BEFORE_SIGNUP_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE CAST(o.order_date AS DATE) < s.signup_date) AS BIGINT) AS orders_before_signup,
       CAST(count(*) FILTER (WHERE s.customer_id IS NULL) AS BIGINT) AS unknown_customer,
       CAST(count(*) FILTER (WHERE s.customer_id IS NOT NULL AND s.signup_date IS NULL) AS BIGINT) AS null_signup
FROM {UNIQUE_ORDERS} o LEFT JOIN (SELECT DISTINCT * FROM shoppers) s USING (customer_id)
"""


def invalid_prices(products: DataFrame) -> DataFrame:
    """Products with a non-positive price or cost, and with no cost."""
    return products.agg(
        F.count_if(F.col("price") <= 0).alias("price_not_positive"),
        F.count_if(F.col("cost") <= 0).alias("cost_not_positive"),
        F.count_if(F.col("cost").isNull()).alias("null_cost"),
    )


INVALID_PRICES_SQL = """
SELECT CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS price_not_positive,
       CAST(count(*) FILTER (WHERE cost <= 0) AS BIGINT) AS cost_not_positive,
       CAST(count(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS null_cost
FROM catalog_products
"""


def margin_pct() -> F.Column:
    """(price - cost) / price x 100 per product; NULL without a cost or price."""
    return F.try_divide((F.col("price") - F.col("cost")).cast("double"), F.col("price").cast("double")) * F.lit(100.0)


_MARGIN_SQL = "(CAST(price - cost AS DOUBLE) / NULLIF(CAST(price AS DOUBLE), 0) * 100.0)"


def gross_margin(products: DataFrame) -> DataFrame:
    """Mean and minimum gross margin percent over products with a margin."""
    m = products.select(margin_pct().alias("_m"))
    return m.agg(
        F.count("_m").alias("products"),
        ratio(F.sum("_m"), F.count("_m")).alias("mean_margin_pct"),
        F.min("_m").alias("min_margin_pct"),
    )


GROSS_MARGIN_SQL = f"""
SELECT CAST(count(m) AS BIGINT) AS products, sum(m) / NULLIF(CAST(count(m) AS DOUBLE), 0) AS mean_margin_pct,
       min(m) AS min_margin_pct
FROM (SELECT {_MARGIN_SQL} AS m FROM catalog_products)
"""


# A column that others refer to, or that has to be unique, with the columns that
# refer to it.
_KEYS = {f"{name}.{key}": [f"{name}.{key}"] for name, (_, key) in TABLES.items()} | {"shoppers.email": ["shoppers.email"]}
for _child, _column, _parent, _parent_column in FOREIGN_KEYS:
    _KEYS[f"{_parent}.{_parent_column}"].append(f"{_child}.{_column}")
_ROLES = max(map(len, _KEYS.values()))


def _key_values(name: str, df: DataFrame) -> DataFrame:
    """One row for each value that a rule about values looks at in a row of the
    table: the key it belongs to, the place of its column among the columns of
    that key, and the value. Other required columns add a row where they are
    NULL."""
    values = []
    for key, columns in _KEYS.items():
        for role, column in enumerate(columns):
            table, column = column.split(".")
            if table == name:
                text = df.schema[column].dataType.typeName() == "string"
                value = [F.lit(None).cast("long"), F.col(column)] if text else [F.col(column).cast("long"), F.lit(None).cast("string")]
                values.append(F.struct(F.lit(key).alias("key"), F.lit(role).alias("role"), value[0].alias("id"), value[1].alias("text")))
    covered = {column for columns in _KEYS.values() for column in columns}
    for column in REQUIRED_COLUMNS[name]:
        if f"{name}.{column}" not in covered:
            missing = F.struct(F.lit(f"{name}.{column}").alias("key"), F.lit(0).alias("role"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("text"))
            values.append(F.when(F.col(column).isNull(), missing))
    # Nearly every row has a key of its own, so a task holds as many values as rows.
    parts = partitions_of(df)
    df = df.repartition(parts, TABLES[name][1]) if parts else df
    return df.select(F.inline(F.array_compact(F.array(*values))))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per declared key, unique email, required column and
    reference of the five tables, counting rows as stored.

    Each table is read once. A key and all columns that refer to it are counted
    together, value by value, so no rule needs a join, and a hot value is added
    up before the one shuffle.
    """
    counts = [F.count_if(F.col("role") == r).alias(f"n{r}") for r in range(_ROLES)]
    per_value = _union_all([_key_values(name, df) for name, df in tables.items()]).groupBy("key", "id", "text").agg(*counts)
    known = F.col("id").isNotNull() | F.col("text").isNotNull()
    measures = {"repeated": F.sum(F.when(known & (F.col("n0") > 1), F.col("n0")))}
    for r in range(_ROLES):
        measures[f"null {r}"] = F.sum(F.when(~known, F.col(f"n{r}")))
        measures[f"orphan {r}"] = F.sum(F.when(known & (F.col("n0") == 0), F.col(f"n{r}")))
    per_key = per_value.groupBy("key").agg(*[m.alias(name) for name, m in measures.items()]).unpivot("key", list(measures), "measure", "violations")

    place = {column: (key, role) for key, columns in _KEYS.items() for role, column in enumerate(columns)}
    rules = [("primary_key", name, key, f"{name}.{key}", "repeated") for name, (_, key) in TABLES.items()]
    rules.append(("unique", "shoppers", "email", "shoppers.email", "repeated"))
    for name, columns in REQUIRED_COLUMNS.items():
        for column in columns:
            key, role = place.get(f"{name}.{column}", (f"{name}.{column}", 0))
            rules.append(("not_null", name, column, key, f"null {role}"))
    for child, column, _, _ in FOREIGN_KEYS:
        key, role = place[f"{child}.{column}"]
        rules.append(("foreign_key", child, column, key, f"orphan {role}"))
    spark = per_key.sparkSession
    declared = spark.createDataFrame(rules, "rule string, table_name string, column_name string, key string, measure string")
    return declared.join(per_key, ["key", "measure"], "left").select(
        "rule", "table_name", "column_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )


def _constraint_sql() -> str:
    parts = []
    for name, (_, key) in TABLES.items():
        parts.append(
            f"SELECT 'primary_key' AS rule, '{name}' AS table_name, '{key}' AS column_name, "
            f"CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS violations "
            f"FROM (SELECT count(*) c FROM {name} WHERE {key} IS NOT NULL GROUP BY {key})"
        )
    parts.append(
        "SELECT 'unique', 'shoppers', 'email', CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) "
        "FROM (SELECT count(*) c FROM shoppers WHERE email IS NOT NULL GROUP BY email)"
    )
    for name, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT 'not_null', '{name}', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {name}"
            )
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT 'foreign_key', '{child}', '{col}', CAST(count(*) AS BIGINT) FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()


def load_summary(
    orders: DataFrame, lines_with_category: DataFrame, sessions: DataFrame
) -> DataFrame:
    """One row after a load: delivered revenue in millions (2 places), the
    category with the most line revenue over all statuses (ties to the first
    name) and its revenue, and the session conversion rate (1 place).

    `lines_with_category` holds distinct lines of known orders and products
    (any status) with their category.
    """
    revenue = orders.agg(
        round_half_away(
            ratio(F.sum(F.when(F.col("status") == "Delivered", F.col("total_amount"))), F.lit(1_000_000.0)), 2
        ).alias("delivered_revenue_m")
    )
    per_cat = lines_with_category.groupBy("category").agg(F.sum("line_total").cast("decimal(28,2)").alias("_rev"))
    top = per_cat.agg(
        F.min_by(F.struct("category", "_rev"), F.struct(F.negative("_rev"), F.col("category"))).alias("_top")
    ).select(F.col("_top.category").alias("top_category"), F.col("_top._rev").alias("top_category_revenue"))
    conv = sessions.agg(
        round_half_away(percent(F.count_if(F.col("converted") == 1), F.count(F.lit(1))), 1).alias("conversion_pct")
    )
    # Three single-row aggregates paired on a constant key.
    k = F.lit(1).alias("_k")
    return (
        revenue.select("*", k)
        .join(top.select("*", k), "_k")
        .join(conv.select("*", k), "_k")
        .select("delivered_revenue_m", "top_category", "top_category_revenue", "conversion_pct")
    )


LOAD_SUMMARY_SQL = f"""
WITH r AS (SELECT {half_away("CAST(sum(total_amount) FILTER (WHERE status = 'Delivered') AS DOUBLE) / 1000000.0", 2)}
                    AS delivered_revenue_m FROM {UNIQUE_ORDERS} o),
c AS (
  SELECT p.category, CAST(sum(l.line_total) AS DECIMAL(28,2)) AS rev
  FROM {UNIQUE_LINES} l JOIN {UNIQUE_ORDERS} o USING (order_id) JOIN {UNIQUE_PRODUCTS} p USING (product_id)
  GROUP BY p.category ORDER BY rev DESC, p.category LIMIT 1
),
s AS (SELECT {half_away("100.0 * CAST(count(*) FILTER (WHERE converted = 1) AS DOUBLE) / count(*)", 1)}
             AS conversion_pct FROM {UNIQUE_SESSIONS} u)
SELECT r.delivered_revenue_m, c.category AS top_category, c.rev AS top_category_revenue, s.conversion_pct
FROM r, c, s
"""


def data_quality_report(
    tables: dict[str, DataFrame], unique_orders: DataFrame, unique_shoppers: DataFrame
) -> DataFrame:
    """One long table (check_name, table_name, value) of profile figures,
    orders dated before signup and catalogue price and margin checks."""
    prof = table_profile(tables)
    long = prof.select(
        "table_name",
        F.expr(
            "stack(4, 'rows', CAST(row_count AS DOUBLE), 'columns', CAST(column_count AS DOUBLE), "
            "'null_cells', CAST(null_cells AS DOUBLE), 'duplicate_rows', CAST(duplicate_rows AS DOUBLE))"
        ).alias("check_name", "value"),
    ).select("check_name", "table_name", "value")
    early = orders_before_signup(unique_orders, unique_shoppers).select(
        F.lit("orders_before_signup").alias("check_name"),
        F.lit("shop_orders").alias("table_name"),
        F.col("orders_before_signup").cast("double").alias("value"),
    )
    products = tables["catalog_products"]
    k = F.lit(1).alias("_k")
    prices = invalid_prices(products).select("*", k).join(gross_margin(products).select("*", k), "_k").select(
        F.expr(
            "stack(4, 'price_not_positive', CAST(price_not_positive AS DOUBLE), "
            "'cost_not_positive', CAST(cost_not_positive AS DOUBLE), "
            "'mean_margin_pct', mean_margin_pct, 'min_margin_pct', min_margin_pct)"
        ).alias("check_name", "value")
    ).select("check_name", F.lit("catalog_products").alias("table_name"), "value")
    return long.unionByName(early).unionByName(prices)


def _dq_sql() -> str:
    parts = []
    for name in TABLES:
        p = f"({_profile_sql(name)})"
        for check, col in [("rows", "row_count"), ("columns", "column_count"), ("null_cells", "null_cells"),
                           ("duplicate_rows", "duplicate_rows")]:
            parts.append(f"SELECT '{check}' AS check_name, '{name}' AS table_name, CAST({col} AS DOUBLE) AS value FROM {p}")
    parts.append(
        "SELECT 'orders_before_signup', 'shop_orders', CAST(count(DISTINCT o.order_id) AS DOUBLE) FROM shop_orders o "
        "WHERE EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id "
        "AND CAST(o.order_date AS DATE) < s.signup_date)"
    )
    parts.append("SELECT 'price_not_positive', 'catalog_products', CAST(count(*) FILTER (WHERE price <= 0) AS DOUBLE) "
                 "FROM catalog_products")
    parts.append("SELECT 'cost_not_positive', 'catalog_products', CAST(count(*) FILTER (WHERE cost <= 0) AS DOUBLE) "
                 "FROM catalog_products")
    parts.append(f"SELECT 'mean_margin_pct', 'catalog_products', sum({_MARGIN_SQL}) / count({_MARGIN_SQL}) "
                 "FROM catalog_products")
    parts.append(f"SELECT 'min_margin_pct', 'catalog_products', min({_MARGIN_SQL}) FROM catalog_products")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = _dq_sql()
