"""Mixing sources to target weights by proportionate-fair scheduling.

Documents of each source are dealt into blocks of fixed length. A source of
weight w may release its k-th block at time k / w and must place it by
(k + 1) / w; always placing the released block with the earliest deadline keeps
every prefix of the mix within one block of each target weight.

When a source runs out, the others share its time in proportion. Times follow
from the exact weights over the whole mix, so nothing adds up with its length.

The schedule is made block by block from one row count per source, in time
proportional to the number of blocks; numbering the documents and looking up
their places are DataFrame operations. Every document appears exactly once.

Defined results: a null source is mixed as the source ''; repeated rows take
places of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import accumulate, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.ranking import group_row_index
from storelens.llm.common import free_name
from storelens.session import materialize

BLOCK_DOCS = 16
# Blocks of the schedule held in memory at a time.
PART_BLOCKS = 1_000_000


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[tuple[str, int]]:
    """The blocks of the whole mix in order, as (source, block of the source)."""
    # The time at which each source runs out, and the weight left until then.
    ends = sorted((n / weights[s], s) for s, n in blocks.items() if n)
    left = list(accumulate(weights[s] for _, s in reversed(ends)))
    waiting = [(0.0, s, 0) for _, s in ends]
    heapq.heapify(waiting)
    ready: list[tuple[float, str, int]] = []
    # `time` is when a perfectly even mix would be `place` blocks long.
    phase, time, place = 0, 0.0, 0.0
    for now in range(1, sum(blocks.values()) + 1):
        while phase < len(ends) - 1 and place + (ends[phase][0] - time) * left[-1 - phase] <= now:
            place += (ends[phase][0] - time) * left[-1 - phase]
            time, phase = ends[phase][0], phase + 1
        until = (time + (now - place) / left[-1 - phase]) * (1 - 1e-12)
        # Rounding alone can leave nothing released.
        while waiting and (waiting[0][0] < until or not ready):
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, ((k + 1) / weights[s], s, k))
        _, s, k = heapq.heappop(ready)
        yield s, k
        if k + 1 < blocks[s]:
            heapq.heappush(waiting, ((k + 1) / weights[s], s, k + 1))


def _stored_schedule(spark: SparkSession, blocks: Mapping[str, int], weights: Mapping[str, float]) -> DataFrame:
    """The schedule as a table (`_source`, `_block`, `mix_block`), written in parts."""
    order, start, table = schedule(blocks, weights), 0, None
    while part := list(islice(order, PART_BLOCKS)):
        frame = pd.DataFrame(part, columns=["_source", "_block"]).assign(mix_block=range(start, start + len(part)))
        stored = materialize(spark.createDataFrame(frame, "_source string, _block long, mix_block long"))
        table, start = stored if table is None else table.union(stored), start + len(part)
    return table if table is not None else spark.createDataFrame([], "_source string, _block long, mix_block long")


def smoothed_weights(counts: Mapping[str, int], smoothing: float) -> dict[str, float]:
    """Target weights between the natural shares (1.0) and equal shares (0.0)."""
    return {s: float(n) ** smoothing for s, n in counts.items()}


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.7,
    block_docs: int = BLOCK_DOCS,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """The place of every document in the mix.

    `weights` gives positive target weights by source; without it, or for
    sources it leaves out, weights are the document counts raised to
    `smoothing`, scaled to the same total. Returns the id, the source,
    `source_block` (its block within the source), `mix_block` (the place of
    that block in the mix, from 0) and `mix_row` (its place in the block).
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("source"))
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = group_row_index(rows, ["source"], [F.xxhash64("doc_id"), F.col("doc_id")], "_at", "_n")
    ranked = ranked.withColumn("source_block", F.floor(F.col("_at") / block_docs))
    target = smoothed_weights(sizes, smoothing)
    if weights:
        named = {s: w for s, w in weights.items() if s in sizes}
        scale = sum(named.values()) / (sum(target[s] for s in named) or 1.0) or 1.0
        target = {s: named.get(s, t * scale) for s, t in target.items()}
    places = _stored_schedule(docs.sparkSession, {s: -(-n // block_docs) for s, n in sizes.items()}, target)
    here = (F.col("source") == F.col("_source")) & (F.col("source_block") == F.col("_block"))
    return ranked.join(places, here).select("doc_id", "source", "source_block", "mix_block", (F.col("_at") % block_docs).cast("int").alias("mix_row"))


def stored_place() -> Column:
    """Where a row of stored documents stands in their order: the number of its
    file, then its row. For tables read from Parquet files that Spark wrote."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return F.shiftleft(part, 40) + F.col("_metadata.row_index")


def in_mixed_order(docs: DataFrame, doc_id: str = "doc_id", partitions: int | None = None, **options) -> DataFrame:
    """`docs` with its own columns, laid out in the order of the mix: partition
    after partition, and row after row inside each.

    Repeated rows of one id stay together at the place of the first.
    """
    spark = docs.sparkSession
    places = mix(docs, doc_id=doc_id, **options)
    key, at = free_name(docs, "_mix_id"), free_name(docs, "_mix_at")
    first = F.min(F.struct("mix_block", "mix_row"))
    places = places.groupBy(F.col("doc_id").alias(key)).agg(first.alias(at))
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sizes = docs.groupBy(F.coalesce(F.col(f"`{options.get('source', 'source')}`").cast("string"), F.lit(""))).agg(F.count(F.lit(1)).alias("n"))
    end = sizes.agg(F.sum(F.ceil(F.col("n") / options.get("block_docs", BLOCK_DOCS)))).first()[0] or 1
    joined = docs.join(places, F.col(f"`{doc_id}`").eqNullSafe(F.col(key)))
    part = F.least(F.floor(F.col(at)["mix_block"] * parts / F.lit(end)), F.lit(parts - 1)).cast("int")
    return joined.repartitionById(parts, part).sortWithinPartitions(at).select(*[f"`{c}`" for c in docs.columns])
