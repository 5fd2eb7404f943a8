"""Web funnel reports over finished sessions (one row per distinct session)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import percent, ratio, round_half_away
from storelens.functions.sqltext import UNIQUE_SESSIONS, half_away, pct
from storelens.operators.pricing import STAGES


def exit_page_analysis(sessions: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Per stored exit page: sessions that ended there, their share of all
    sessions and their conversion rate (both 1 place), in funnel order."""
    per = sessions.groupBy("exit_page").agg(
        F.count(F.lit(1)).alias("sessions_exited"), F.sum("converted").alias("_conv")
    )
    total = F.sum("sessions_exited").over(Window.partitionBy())
    position = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("exit_page"))
    stage_order = F.when(position > 0, position.cast("int"))
    return per.select(
        "exit_page",
        stage_order.alias("stage_order"),
        "sessions_exited",
        round_half_away(percent("sessions_exited", total), 1).alias("pct_of_exits"),
        round_half_away(percent("_conv", "sessions_exited"), 1).alias("conversion_rate"),
    ).orderBy(F.col("stage_order").asc_nulls_last(), F.col("exit_page").asc_nulls_last())


EXIT_PAGE_ANALYSIS_SQL = f"""
WITH c AS (SELECT exit_page, CAST(count(*) AS BIGINT) AS sessions_exited, sum(converted) AS conv
           FROM {UNIQUE_SESSIONS} s GROUP BY exit_page)
SELECT exit_page,
  CAST(CASE exit_page WHEN 'home' THEN 1 WHEN 'category' THEN 2 WHEN 'product' THEN 3 WHEN 'cart' THEN 4
       WHEN 'checkout' THEN 5 WHEN 'confirmation' THEN 6 END AS INTEGER) AS stage_order,
  sessions_exited,
  {half_away(pct('sessions_exited', 'sum(sessions_exited) OVER ()'), 1)} AS pct_of_exits,
  {half_away(pct('conv', 'sessions_exited'), 1)} AS conversion_rate
FROM c
"""


def session_funnel(sessions: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Sessions reaching each depth 1..6, share of the top stage and drop-off
    from the previous stage (0 at depth 1), unrounded. One pass over the
    sessions computes all six counts; always six rows."""
    counts = sessions.agg(
        *[F.count_if(F.col("pages_viewed") >= d).alias(f"d{d}") for d in range(1, len(stages) + 1)]
    )
    rows = ", ".join(f"{d}, '{s.title()}', d{d}" for d, s in enumerate(stages, start=1))
    long = counts.selectExpr(f"stack({len(stages)}, {rows}) AS (depth, stage, reached)")
    w = Window.orderBy("depth")
    top = F.first("reached").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("reached").over(w)
    drop = F.when(F.col("depth") == 1, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - ratio("reached", prev))
    )
    return long.select(
        F.col("depth").cast("int").alias("depth"),
        "stage",
        F.col("reached").cast("long").alias("reached"),
        percent("reached", top).alias("pct_of_top"),
        drop.alias("drop_pct"),
    )


SESSION_FUNNEL_SQL = f"""
WITH s AS (SELECT * FROM {UNIQUE_SESSIONS} u),
d AS (SELECT * FROM (VALUES (1, 'Home'), (2, 'Category'), (3, 'Product'), (4, 'Cart'), (5, 'Checkout'),
                            (6, 'Confirmation')) v(depth, stage)),
r AS (SELECT d.depth, d.stage, (SELECT count(*) FROM s WHERE s.pages_viewed >= d.depth) AS reached FROM d)
SELECT CAST(depth AS INTEGER) AS depth, stage, CAST(reached AS BIGINT) AS reached,
  {pct('reached', 'first_value(reached) OVER (ORDER BY depth)')} AS pct_of_top,
  CASE WHEN depth = 1 THEN 0.0
       ELSE 100.0 * (1.0 - CAST(reached AS DOUBLE) / NULLIF(CAST(lag(reached) OVER (ORDER BY depth) AS DOUBLE), 0))
  END AS drop_pct
FROM r
"""


def device_conversion(sessions: DataFrame) -> DataFrame:
    """Per device: sessions, conversions, conversion rate (2 places), mean visit
    length in minutes (1 place) and unrounded share of all sessions."""
    per = sessions.groupBy("device").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("converted").cast("long").alias("conversions"),
        F.sum("duration_seconds").alias("_dur"),
        F.count("duration_seconds").alias("_dur_n"),
    )
    total = F.sum("total_sessions").over(Window.partitionBy())
    return per.select(
        "device",
        "total_sessions",
        "conversions",
        round_half_away(percent("conversions", "total_sessions"), 2).alias("conversion_rate_pct"),
        round_half_away(ratio("_dur", "_dur_n") / F.lit(60.0), 1).alias("avg_duration_min"),
        percent("total_sessions", total).alias("session_share_pct"),
    )


DEVICE_CONVERSION_SQL = f"""
WITH c AS (
  SELECT device, CAST(count(*) AS BIGINT) AS total_sessions, CAST(sum(converted) AS BIGINT) AS conversions,
         CAST(sum(duration_seconds) AS DOUBLE) / NULLIF(CAST(count(duration_seconds) AS DOUBLE), 0) / 60.0 AS dur
  FROM {UNIQUE_SESSIONS} s GROUP BY device
)
SELECT device, total_sessions, conversions,
  {half_away(pct('conversions', 'total_sessions'), 2)} AS conversion_rate_pct,
  {half_away('dur', 1)} AS avg_duration_min,
  {pct('total_sessions', 'sum(total_sessions) OVER ()')} AS session_share_pct
FROM c
"""


def channel_conversion(sessions: DataFrame) -> DataFrame:
    """Per session traffic channel: sessions with a known outcome, conversions
    and the unrounded conversion rate."""
    per = sessions.groupBy("channel").agg(
        F.count("converted").alias("sessions"), F.sum("converted").cast("long").alias("conversions")
    )
    return per.select("channel", "sessions", "conversions", percent("conversions", "sessions").alias("cvr"))


CHANNEL_CONVERSION_SQL = f"""
SELECT channel, CAST(count(converted) AS BIGINT) AS sessions, CAST(sum(converted) AS BIGINT) AS conversions,
       {pct('sum(converted)', 'count(converted)')} AS cvr
FROM {UNIQUE_SESSIONS} s GROUP BY channel
"""
