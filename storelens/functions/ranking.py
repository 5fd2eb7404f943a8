"""Exact global ranks and tiles without a single-partition window.

`row_number().over(Window.orderBy(...))` moves every row into one task. At
customer-table scale that task would hold billions of rows, so ranks here are
computed the way a distributed sort does it:

1. range-partition the rows on the full sort key (the key must include a
   unique tie-breaker, so no range holds more than its share even when a
   single value repeats a third of the rows);
2. sort inside each partition and take the position inside the partition from
   `monotonically_increasing_id` (partition index in the upper bits, local
   position in the lower 33 bits);
3. store the numbered rows once, so the per-partition counts and the final
   numbering read the very same partition assignment (range bounds come from
   sampling, and two evaluations of the same plan could sample differently);
4. count rows per partition, turn the counts into running offsets (one row per
   partition, so the offsets table is bounded by the partition count) and
   broadcast them back.

A row's final index is the number of rows before it in the total order, so it
does not depend on where the range bounds fall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import materialize, stored

_LOCAL_BITS = 33


def _partition_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_index(
    df: DataFrame,
    order_by: Sequence[Column],
    index_col: str = "row_index",
    total_col: str | None = "row_total",
    buckets: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the order `order_by`.

    `order_by` must be a total order (end it with a unique key). With
    `total_col`, the number of rows is added too.
    """
    parts = _partition_count(df, buckets)
    # The rows are read three times (range sampling, per-partition counts and
    # numbering); a stored copy makes all three see the same rows and keeps
    # the input's own plan from running three times.
    rows = stored(df)
    ordered = materialize(
        rows.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mono", _LOCAL_BITS))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per range partition: a bounded table, safe to window and broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"),
    )
    local = F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(index_col, F.col("_offset") + local)
    if total_col:
        out = out.withColumn(total_col, F.col("_total"))
    return out.drop("_mono", "_part", "_offset", "_total")


def group_row_index(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    index_col: str = "row_index",
    total_col: str = "row_total",
    buckets: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """0-based position of each row inside its group, and the group size.

    Ranks over the key (group, order) globally, then subtracts each group's
    first position. `few_groups` says that the number of groups has a small
    bound (classes, months), so their table is sent to every task.
    """
    keyed = global_row_index(
        df,
        [F.col(g).asc_nulls_first() for g in group_by] + list(order_by),
        index_col="_global",
        total_col=None,
        buckets=buckets,
    )
    firsts = keyed.groupBy(*group_by).agg(
        F.min("_global").alias("_first"), F.count(F.lit(1)).alias(total_col)
    )
    renamed = firsts.select(*[F.col(g).alias(f"_g_{g}") for g in group_by], "_first", total_col)
    # NULL is a group of its own, so match keys null-safely.
    cond = [keyed[g].eqNullSafe(renamed[f"_g_{g}"]) for g in group_by]
    return (
        keyed.join(F.broadcast(renamed) if few_groups else renamed, cond, "inner")
        .withColumn(index_col, F.col("_global") - F.col("_first"))
        .drop("_global", "_first", *[f"_g_{g}" for g in group_by])
    )


def tile_of_index(index: Column | str, total: Column | str, tiles: int) -> Column:
    """The `ntile(tiles)` bucket (1-based) of a 0-based position among `total` rows.

    Tiles are consecutive and differ in size by at most one, larger tiles first.
    """
    i = F.col(index) if isinstance(index, str) else index
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / F.lit(tiles)).cast("long")
    r = n - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    first_part = F.floor(i / (q + F.lit(1))).cast("long") + F.lit(1)
    second_part = r + F.floor((i - big) / F.greatest(q, F.lit(1))).cast("long") + F.lit(1)
    return F.when(i < big, first_part).otherwise(second_part).cast("int")


def add_ntile(
    df: DataFrame, order_by: Sequence[Column], tiles: int, tile_col: str, buckets: int | None = None
) -> DataFrame:
    """`ntile(tiles)` over the whole table in the order `order_by`, computed without one task."""
    ranked = global_row_index(df, order_by, index_col="_idx", total_col="_n", buckets=buckets)
    return ranked.withColumn(tile_col, tile_of_index("_idx", "_n", tiles)).drop("_idx", "_n")


def running_totals(
    df: DataFrame, order_by: Sequence[Column], value_cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Inclusive running sums of `value_cols` in the order `order_by` (a total
    order), plus the grand totals as `<col>_all`.

    Rows are range-partitioned on the order; each partition sums its own rows
    in order, and the partition totals (one row per partition) are turned into
    offsets and broadcast back.
    """
    parts = _partition_count(df, buckets)
    # Stored once so the in-partition sums and the partition totals see the
    # same partition assignment.
    ranged = materialize(stored(df).repartitionByRange(parts, *order_by).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_run_{c}") for c in value_cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
        *[F.sum(f"_tot_{c}").over(everything).alias(f"{c}_all") for c in value_cols],
    )
    out = local.join(F.broadcast(offsets), "_part")
    for c in value_cols:
        out = out.withColumn(f"{c}_cum", F.col(f"_run_{c}") + F.col(f"_off_{c}"))
    return out.drop("_part", *[f"_run_{c}" for c in value_cols], *[f"_off_{c}" for c in value_cols])
