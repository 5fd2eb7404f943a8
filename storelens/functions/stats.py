"""Exact quantiles, box-plot statistics and equal-width histograms.

Quantiles use linear interpolation between order statistics at position
p x (n - 1) counted from 0. They are taken from running totals over the counts
of equal values (see `ranking`), not from an aggregate buffer that would hold
every distinct value of a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.ranking import running_totals
from storelens.session import stored

_NO_GROUP = "_all"


def _interpolate(lo_val: Column, hi_val: Column, frac: Column) -> Column:
    return lo_val + (hi_val - lo_val) * frac


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """One row per group with the value's quantiles at `probs`, named `names`,
    plus the group size `n`.

    Equal values are counted first, so a value that fills a third of the rows
    is one row from then on. Running totals over these counts, kept in range
    partitions, give the positions that each value covers in its group.
    """
    source = df if group_by else df.withColumn(_NO_GROUP, F.lit(1))
    keys = list(group_by) or [_NO_GROUP]
    counts = source.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(c).asc() for c in (*keys, value)]
    running = running_totals(counts, order, ["_c"]).withColumn("_start", F.col("_c_cum") - F.col("_c"))
    groups = running.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(
        F.min("_start").alias("_first"), F.sum("_c").alias("_n")
    )
    # NULL is a group of its own, so match keys null-safely.
    same = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    placed = running.join(groups if group_by else F.broadcast(groups), same)
    first, upto = F.col("_start") - F.col("_first"), F.col("_c_cum") - F.col("_first")
    x = F.col(value).cast("double")
    aggs = [F.first("_n").alias("n")]
    for p, name in zip(probs, names, strict=True):
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")
        for end, at in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((first <= at) & (at < upto), x)).alias(f"_{name}_{end}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_{name}_frac"))
    out = placed.groupBy(*keys).agg(*aggs).select(
        *keys, "n", *[_interpolate(F.col(f"_{n}_lo"), F.col(f"_{n}_hi"), F.col(f"_{n}_frac")).alias(n) for n in names]
    )
    return out if group_by else out.drop(_NO_GROUP)


def box_statistics(df: DataFrame, value: str, group_by: Sequence[str]) -> DataFrame:
    """Per group: n, q1, median, q3, iqr, whiskers (1.5 x IQR rule) and outlier count.

    The whiskers are the most extreme values still inside the fences.
    """
    df = stored(df)
    quart = exact_quantiles(df, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], group_by)
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    x = F.col(value).cast("double")
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    fences = (
        df.select(*group_by, value)
        .where(F.col(value).isNotNull())
        .join(quart, list(group_by))
        .groupBy(*group_by)
        .agg(
            F.min(F.when(x >= low_fence, x)).alias("lower_whisker"),
            F.max(F.when(x <= high_fence, x)).alias("upper_whisker"),
            F.count_if((x < low_fence) | (x > high_fence)).alias("outliers"),
        )
    )
    return quart.join(fences, list(group_by)).select(
        *group_by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def equal_width_histogram(
    df: DataFrame, value: str, bins: int, group_by: Sequence[str] = (), count_col: str = "count"
) -> DataFrame:
    """Equal-width histogram of `value` per group, over each group's own range.

    Bin i (1-based) covers [lo + (i-1)w, lo + iw) with w = (hi - lo) / bins; the
    last bin is closed, and when hi = lo every value falls in bin 1. Every bin
    1..bins appears, empty ones with 0.
    """
    keys = list(group_by) or [_NO_GROUP]
    source = df if group_by else df.withColumn(_NO_GROUP, F.lit(1))
    base = source.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    ranges = base.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    bucket = F.when(
        F.col("_hi") == F.col("_lo"), F.lit(1)
    ).otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + F.lit(1), F.lit(bins)))
    joined = base.join(ranges if group_by else F.broadcast(ranges), keys)
    counts = joined.groupBy(*keys, bucket.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias(count_col))
    grid = ranges.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("_lo") + (F.col("bin") - F.lit(1)).cast("double") * F.col("_w")).alias("bin_start"),
            (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("bin_end"),
            F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col),
        )
    )
    return out if group_by else out.drop(_NO_GROUP)
