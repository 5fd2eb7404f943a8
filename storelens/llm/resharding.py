"""Resharding that moves as few bytes as possible.

Documents already lie in shards of uneven sizes. New capacities (row counts at
most one apart) are met by a minimum-cost flow: each old shard is cut into
blocks of rows of like size, a block may stay at no cost or move at the price
of its bytes, and the cheapest flow says how many rows of each block go where.
The flow graph has one node per shard and block, so its size depends on the
number of shards, not on the data; the rows themselves are numbered and placed
by Spark. `write_affected` then writes the files of the shards that changed.

Defined results: a null text counts as empty (its size is the fixed row
overhead); a null old shard counts as shard 0; repeated rows take places of
their own; an empty table gives an empty placement.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.ranking import group_row_index

ROW_OVERHEAD = 16
# Most rows in one file of a shard; a task writes about as many.
FILE_ROWS = 10_000


def cheapest_flow(arcs: list[tuple[str, str, int, float]], source: str, sink: str) -> dict[tuple[str, str], int]:
    """Maximum flow of least cost over `arcs` (from, to, capacity, cost per
    unit), as the flow on each used (from, to), parallel arcs added up.

    Successive shortest paths: the cheapest path with room is filled until
    none is left.
    """
    head, left, price, out = [], [], [], defaultdict(list)
    for a, b, capacity, cost in arcs:
        for x, y, room, c in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(head))
            head.append(y)
            left.append(room)
            price.append(c)
    while True:
        best, via, queue, queued = {source: 0.0}, {}, deque([source]), {source}
        while queue:
            x = queue.popleft()
            queued.discard(x)
            for e in out[x]:
                y = head[e]
                if left[e] and best[x] + price[e] < best.get(y, float("inf")) - 1e-6:
                    best[y], via[y] = best[x] + price[e], e
                    if y not in queued:
                        queued.add(y)
                        queue.append(y)
        if sink not in via:
            break
        path, x = [], sink
        while x != source:
            path.append(via[x])
            x = head[via[x] ^ 1]
        room = min(left[e] for e in path)
        for e in path:
            left[e] -= room
            left[e ^ 1] += room
    flow: dict[tuple[str, str], int] = defaultdict(int)
    for e, (a, b, _, _) in enumerate(arcs):
        flow[a, b] += left[2 * e + 1]
    return flow


def plan_transfers(blocks: list[tuple[int, int, int, int]], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where each run of rows goes, given `blocks` (old shard, first position,
    rows, bytes), positions counting an old shard's rows from the smallest.

    Returns (old shard, first position, end position, new shard, first slot).
    Every new shard gets total // n_shards rows or one more, and the moved
    bytes are the fewest at the grain of the blocks.
    """
    total = sum(b[2] for b in blocks)
    least, spare = divmod(total, n_shards)
    # Filling every shard to `least` comes before anything else, then the
    # cheapest shards take one row more.
    first = -1.0 - 4.0 * max([b[3] / b[2] for b in blocks], default=0.0)
    arcs = [("blocks", f"b{k}", b[2], 0.0) for k, b in enumerate(blocks)]
    arcs += [(f"b{k}", f"s{b[0]}", b[2], 0.0) for k, b in enumerate(blocks) if b[0] < n_shards]
    arcs += [(f"b{k}", "moved", b[2], b[3] / b[2]) for k, b in enumerate(blocks)]
    for s in range(n_shards):
        arcs += [("moved", f"s{s}", total, 0.0), (f"s{s}", "base", least, first), (f"s{s}", "extra", 1, 0.0)]
    arcs += [("base", "end", least * n_shards, 0.0), ("extra", "end", spare, 0.0)]
    flow = cheapest_flow(arcs, "blocks", "end")

    wanted = [[s, flow["moved", f"s{s}"]] for s in range(n_shards) if flow["moved", f"s{s}"]]
    runs: list[list[int]] = []
    for k, (old, start, rows, _) in enumerate(blocks):
        moving, at = flow[f"b{k}", "moved"], start
        while moving:
            shard, room = wanted[-1]
            n = min(moving, room)
            runs.append([old, at, at + n, shard])
            moving, at = moving - n, at + n
            wanted[-1][1] -= n
            if not wanted[-1][1]:
                wanted.pop()
        if at < start + rows:
            runs.append([old, at, start + rows, old])
    slots, placed = defaultdict(int), []
    for old, start, end, shard in sorted(runs):
        if placed and placed[-1][0] == old and placed[-1][3] == shard and placed[-1][2] == start:
            placed[-1][2] = end
        else:
            placed.append([old, start, end, shard, slots[shard]])
        slots[shard] += end - start
    # Runs of one old shard that were joined keep consecutive slots, because
    # no other run of the same new shard lies between them.
    return [tuple(p) for p in placed]


def measures(doc_id: str = "doc_id", text: str = "text", old_shard: str = "shard") -> list[Column]:
    """What placement needs to know of a document: `doc_id`, `size`, `text_crc32` and `old_shard`."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return [
        F.col(f"`{doc_id}`").alias("doc_id"),
        (F.octet_length(whole) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.coalesce(F.col(f"`{old_shard}`").cast("int"), F.lit(0)).alias("old_shard"),
    ]


def reshard(docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text", old_shard: str = "shard") -> DataFrame:
    """Place every row of `docs` in one of `n_shards` shards.

    Returns the id, `size` (UTF-8 bytes of the text plus the row overhead),
    `text_crc32`, `old_shard`, `shard` and `slot` (its place in the shard, from
    0 without gaps). Row counts of the new shards differ by one at most.
    """
    rows = docs.select(*measures(doc_id, text, old_shard))
    # The hash spreads rows of one size (large groups of copies) over ranges.
    ranked = group_row_index(rows, ["old_shard"], [F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")], "_at", "_rows")
    # One row per old shard and power of two in size: bounded by the shards.
    sized = ranked.groupBy("old_shard", F.floor(F.log2("size")).alias("_class"))
    found = sized.agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    blocks = sorted((r["old_shard"], r["first"], r["rows"], r["bytes"]) for r in found.collect())
    schema = "_old int, _from long, _to long, shard int, _slot long"
    runs = docs.sparkSession.createDataFrame(plan_transfers(blocks, n_shards), schema)
    here = (F.col("old_shard") == F.col("_old")) & (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to"))
    # A few runs per shard, whatever the data size.
    placed = ranked.join(F.broadcast(runs), here)
    slot = F.col("_slot") + F.col("_at") - F.col("_from")
    return placed.select("doc_id", "size", "text_crc32", "old_shard", "shard", slot.alias("slot"))


def put_in_place(docs: DataFrame, placement: DataFrame, doc_id: str = "doc_id", text: str = "text", old_shard: str = "shard") -> DataFrame:
    """The columns of `docs`, with `old_shard`, `shard` and `slot` from `placement`,
    which has a row for each row of `docs`.

    Both are dealt out in the order in which old shards are cut, so neighbours in a
    new shard stay together and the texts are shuffled once.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (old_shard, "old_shard", "shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("_doc"), *measures(doc_id, text, old_shard), F.lit(True).alias("_whole"))
    places = placement.select("doc_id", "size", "text_crc32", "old_shard", F.lit(False).alias("_whole"), "shard", "slot")
    both = rows.unionByName(places, allowMissingColumns=True).withColumn("_hash", F.xxhash64("doc_id"))
    order = ["old_shard", "size", "_hash", "doc_id"]
    both = both.repartitionByRange(max(1, -(-placement.count() // FILE_ROWS)), *order)
    same = [*order, "text_crc32"]
    # Rows with equal measures take the places of their kind one by one.
    both = both.withColumn("_copy", F.row_number().over(Window.partitionBy(*same, "_whole").orderBy("slot")))
    pair = Window.partitionBy(*same, "_copy")
    found = both.select("_doc", "_whole", "old_shard", *[F.max(c).over(pair).alias(c) for c in ("shard", "slot")])
    return found.where("_whole").select("_doc.*", "old_shard", "shard", "slot")


def write_affected(docs: DataFrame, placement: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", old_shard: str = "shard") -> list[int]:
    """Write the shards that gained or lost rows as `folder`/shard=N, and
    return their numbers; the files of all other shards stay valid.

    `placement` is the stored result of `reshard` for `docs`. Files hold the
    columns of `docs`, `old_shard` and `slot`, in the order of the slots. `folder`
    must not exist yet; without changes it is not made.
    """
    ends = F.explode(F.array("old_shard", "shard")).alias("shard")
    changed = sorted(r["shard"] for r in placement.where("old_shard <> shard").select(ends).distinct().collect())
    if not changed:
        return []
    # A row that starts in an affected shard ends in one, and the other way round.
    affected = F.col("old_shard").isin(changed)
    starts = F.coalesce(F.col(f"`{old_shard}`").cast("int"), F.lit(0)).isin(changed)
    files = put_in_place(docs.where(starts), placement.where(affected), doc_id, text, old_shard).sortWithinPartitions("shard", "slot")
    files.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("shard").parquet(folder)
    return changed
