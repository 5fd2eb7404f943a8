"""Builders for the SQL text of reference queries (DuckDB dialect).

Reference SQL states what a report returns in plain SQL so tests can compare
the Spark job with an independent engine. These helpers spell the shared
rounding and ratio rules the same way the Spark side computes them.
"""

from __future__ import annotations


def half_away(expr: str, places: int) -> str:
    """SQL for rounding `expr` half away from zero, as a double."""
    factor = f"CAST({10**places} AS DOUBLE)"
    return f"(sign(CAST({expr} AS DOUBLE)) * floor(abs(CAST({expr} AS DOUBLE)) * {factor} + 0.5) / {factor})"


def pct(numerator: str, denominator: str) -> str:
    """SQL for 100 x numerator / denominator in doubles, NULL on a zero denominator."""
    return f"(100.0 * CAST({numerator} AS DOUBLE) / NULLIF(CAST({denominator} AS DOUBLE), 0))"


def money_mean_sql(total: str, count: str) -> str:
    """SQL for a mean of money rounded half away from zero to hundredths, in whole numbers."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return f"(sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * ({count}))) / 100.0)"


# One copy per declared key; copies are identical in every column.
UNIQUE_ORDERS = "(SELECT DISTINCT * FROM shop_orders)"
UNIQUE_SHOPPERS = "(SELECT DISTINCT * FROM shoppers)"
UNIQUE_LINES = "(SELECT DISTINCT * FROM order_lines)"
UNIQUE_SESSIONS = "(SELECT DISTINCT * FROM web_sessions)"
UNIQUE_PRODUCTS = "(SELECT DISTINCT * FROM catalog_products)"


def box_stats_sql(source: str, group: str, value: str, extra_cols: str = "") -> str:
    """Reference SQL for box statistics with linear-interpolated quartiles."""
    return f"""
WITH src AS (SELECT {group} AS g, CAST({value} AS DOUBLE) AS x {extra_cols} FROM {source} WHERE {value} IS NOT NULL),
r AS (SELECT g, x, row_number() OVER (PARTITION BY g ORDER BY x) - 1 AS i, count(*) OVER (PARTITION BY g) AS n FROM src),
q AS (
  SELECT g, any_value(n) AS n,
    max(x) FILTER (WHERE i = floor(0.25 * (n - 1))) AS q1lo, max(x) FILTER (WHERE i = ceil(0.25 * (n - 1))) AS q1hi,
    max(x) FILTER (WHERE i = floor(0.5 * (n - 1))) AS q2lo, max(x) FILTER (WHERE i = ceil(0.5 * (n - 1))) AS q2hi,
    max(x) FILTER (WHERE i = floor(0.75 * (n - 1))) AS q3lo, max(x) FILTER (WHERE i = ceil(0.75 * (n - 1))) AS q3hi,
    0.25 * (any_value(n) - 1) - floor(0.25 * (any_value(n) - 1)) AS f1,
    0.5 * (any_value(n) - 1) - floor(0.5 * (any_value(n) - 1)) AS f2,
    0.75 * (any_value(n) - 1) - floor(0.75 * (any_value(n) - 1)) AS f3
  FROM r GROUP BY g
), b AS (
  SELECT g, n, q1lo + (q1hi - q1lo) * f1 AS q1, q2lo + (q2hi - q2lo) * f2 AS median, q3lo + (q3hi - q3lo) * f3 AS q3
  FROM q
), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM b)
SELECT f.g AS {group}, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(s.x) FILTER (WHERE s.x >= f.lf) AS lower_whisker, max(s.x) FILTER (WHERE s.x <= f.hf) AS upper_whisker,
       CAST(count(*) FILTER (WHERE s.x < f.lf OR s.x > f.hf) AS BIGINT) AS outliers
FROM f JOIN src s ON s.g = f.g
GROUP BY f.g, f.n, f.q1, f.median, f.q3
"""


def histogram_sql(source: str, value: str, bins: int, group: str | None, count_name: str) -> str:
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    return f"""
WITH src AS (SELECT {g}CAST({value} AS DOUBLE) AS x FROM {source}),
rg AS (SELECT {g}min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {float(bins)} AS w FROM src GROUP BY ALL),
b AS (
  SELECT {g}CAST(CASE WHEN rg.hi = rg.lo THEN 1 ELSE least(floor((src.x - rg.lo) / rg.w) + 1, {bins}) END AS INTEGER) AS bin,
         count(*) AS c
  FROM src JOIN rg {on} GROUP BY ALL
), grid AS (SELECT {g}lo, w, CAST(unnest(range(1, {bins + 1})) AS INTEGER) AS bin FROM rg)
SELECT {g}grid.bin, grid.lo + CAST(grid.bin - 1 AS DOUBLE) * grid.w AS bin_start,
       grid.lo + CAST(grid.bin AS DOUBLE) * grid.w AS bin_end, CAST(coalesce(b.c, 0) AS BIGINT) AS {count_name}
FROM grid LEFT JOIN b USING ({g}bin)
"""
