"""Passages that repeat across documents, deleted from the later document.

1. The hash of a long line is rare. Short lines are taken together with their
   neighbours, onward and back, until they hold `MIN_WORDS` words. Documents
   that share such a run of lines overlap.
2. Each run points to the first document (smallest id) that has it, so a
   passage in a million documents gives a million pairs and not their square.
3. Each pair is aligned by patience diff: lines that occur once on both sides
   and keep their order are anchors, and grow into blocks of equal lines. Blocks
   of `MIN_WORDS` words or more are deleted, and what is left is aligned again.
4. Passages that occur in another order or several times need one alignment
   each. When a round leaves most of the shared runs, those are deleted as they
   are, so nothing shared remains and the time does not grow with the square.

Only shared lines take part in an alignment. They are the same on both sides, so
the earlier document's text is never sent to the later one's.

Short shared lines, such as a licence notice between different texts, stay.
Blank lines do not count when passages are compared, and go with the line
before them.

Defined results: null and empty texts come back unchanged, as do rows with a
null id; rows of one id are never compared with each other, and equal ones get
the same deletions; a text that is wholly repeated becomes ''; an empty table
stays empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from storelens.llm.common import free_name
from storelens.llm.hashing import mix
from storelens.session import materialize

MIN_WORDS = 25

# Stand for lines that match nothing: a gap in the earlier document, and a line
# of the later one that is deleted or lies between shared runs.
GAP, TAKEN = np.uint64(0), np.uint64(1)


def runs_of(lines: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and key of the shortest runs with `MIN_WORDS` words that begin
    or end at each line. `lines` and `words` are hashes and word counts.

    Every line of a longer passage is in one of the passage's own runs, so the
    runs two documents share cover all that they have in common.
    """
    n, before = len(words), np.r_[0, np.cumsum(words)]
    end = np.searchsorted(before, before[:-1] + MIN_WORDS)
    start = np.searchsorted(before, before[1:] - MIN_WORDS, side="right") - 1
    onward, back = np.flatnonzero(end <= n), np.flatnonzero(start >= 0)
    both = np.unique(np.r_[onward * (n + 1) + end[onward], start[back] * (n + 1) + back + 1])
    start, end = both // (n + 1), both % (n + 1)
    # Sums of scrambled hashes and places identify a run's content and order.
    keys, reach = np.zeros(len(start), np.uint64), end - start
    for i in range(int(reach.max(initial=0))):
        on = reach > i
        keys[on] = mix(keys[on] + lines[start[on] + i])
    return start, end, keys


def longest_rising(values: list[int]) -> list[int]:
    """Places of a longest rising chain in `values`, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [value], [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = below[i]
    return chain[::-1]


def common_blocks(later: np.ndarray, earlier: np.ndarray) -> list[tuple[int, int, int]]:
    """Blocks of equal lines (start in `later`, start in `earlier`, length), in
    order, as patience diff aligns them."""
    a, in_a, n_a = np.unique(later, return_index=True, return_counts=True)
    b, in_b, n_b = np.unique(earlier, return_index=True, return_counts=True)
    _, i, j = np.intersect1d(a[n_a == 1], b[n_b == 1], assume_unique=True, return_indices=True)
    i, j = in_a[n_a == 1][i], in_b[n_b == 1][j]
    order = np.argsort(i)
    i, j = i[order].tolist(), j[order].tolist()
    later, earlier = later.tolist(), earlier.tolist()
    blocks, end_a, end_b = [], 0, 0
    for at in longest_rising(j):
        if i[at] < end_a:
            continue
        start_a, start_b = i[at], j[at]
        while start_a > end_a and start_b > end_b and later[start_a - 1] == earlier[start_b - 1]:
            start_a, start_b = start_a - 1, start_b - 1
        end_a, end_b = i[at] + 1, j[at] + 1
        while end_a < len(later) and end_b < len(earlier) and later[end_a] == earlier[end_b]:
            end_a, end_b = end_a + 1, end_b + 1
        blocks.append((start_a, start_b, end_a - start_a))
    return blocks


def _packed(start: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, int]:
    """Where runs start once everything between them shrinks to a single gap,
    and how many lines that makes."""
    order = np.argsort(start, kind="stable")
    first, end = start[order], np.maximum.accumulate((start + reach)[order])
    new = np.r_[True, first[1:] > end[:-1]]
    # Lines left out before each run, less the gaps that stand for them.
    skipped = np.cumsum(np.where(new, first - np.r_[-1, end[:-1]] - 1, 0))
    place = np.empty_like(start)
    place[order] = first - skipped
    return place, int(end[-1] - skipped[-1]) + 1


def repeated_ranges(lines: np.ndarray, words: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> list[tuple[int, int]]:
    """Line ranges of a document that repeat passages of one earlier document.

    `lines` and `words` are hashes and word counts. The runs from `start` to
    `end` stand in the earlier document too, from its line `at` onward.
    """
    reach = end - start
    (here, n_here), (there, n_there) = _packed(start, reach), _packed(at, reach)
    origin, later, earlier = np.full(n_here, -1), np.full(n_here, TAKEN), np.full(n_there, GAP)
    for i in range(int(reach.max())):
        on = reach > i
        origin[here[on] + i] = start[on] + i
        later[here[on] + i] = earlier[there[on] + i] = lines[start[on] + i]
    size = np.r_[0, np.cumsum(np.where(origin < 0, 0, words[origin]))]
    gone = np.zeros(n_here, bool)
    while len(here):
        for block, _, n in common_blocks(later, earlier):
            if size[block + n] - size[block] >= MIN_WORDS:
                gone[block : block + n] = True
        later[gone] = TAKEN
        done = np.r_[0, np.cumsum(gone)]
        left = done[here + reach] - done[here] < reach
        if 2 * left.sum() > len(here):
            for i in range(int(reach.max())):
                gone[here[left & (reach > i)] + i] = True
            break
        here, reach = here[left], reach[left]
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    return [(int(origin[a]), int(origin[b - 1]) + 1) for a, b in edges.reshape(-1, 2)]


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document: its lines that are not blank, where they stand, and its runs."""
    for frame in frames:
        rows = []
        for doc_id, version, text in zip(frame["doc_id"], frame["version"], frame["text"], strict=True):
            lines = text.split("\n")
            words = np.array([len(line.split()) for line in lines], np.int32)
            full = np.flatnonzero(words)
            if words.sum() < MIN_WORDS:
                continue
            hashes = np.array([xxh3_64_intdigest(lines[i].strip()) for i in full], np.uint64)
            start, end, keys = runs_of(hashes, words[full])
            # Blank lines belong to the line before them, leading ones to the first.
            place = np.r_[0, full[1:], len(lines)].astype(np.int32)
            rows.append((doc_id, version, hashes.view(np.int64), words[full], place, keys.view(np.int64), start.astype(np.int32), end.astype(np.int32)))
        yield pd.DataFrame(rows, columns=["doc_id", "version", "lines", "words", "place", "key", "start", "end"])


def _alignments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align each document with every earlier one it shares runs with."""
    for frame in frames:
        rows = []
        for doc in frame.itertuples(index=False):
            order = np.argsort(doc.first, kind="stable")
            first, start, end, at = (np.asarray(c, np.int64)[order] for c in (doc.first, doc.start, doc.end, doc.at))
            cuts = np.r_[0, np.flatnonzero(np.diff(first)) + 1, len(first)].tolist()
            lines = doc.lines.view(np.uint64)
            for a, b in zip(cuts, cuts[1:]):
                for low, high in repeated_ranges(lines, doc.words, start[a:b], end[a:b], at[a:b]):
                    rows.append((doc.doc_id, doc.version, int(first[a]), doc.place[low], doc.place[high]))
        yield pd.DataFrame(rows, columns=["doc_id", "version", "earlier_id", "start", "end"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Line ranges (`start`, `end`, from 0, end excluded) of `docs` that repeat a
    passage of the document `earlier_id`. Ranges may overlap. `version` is the
    hash of the text, for rows that share an id and differ."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("version"), F.col(f"`{text}`").alias("text")).dropna()
    schema = "doc_id long, version long, lines array<long>, words array<int>, place array<int>, key array<long>, start array<int>, end array<int>"
    # Hashes and places only, a small part of the text; read by the steps below.
    found = materialize(rows.mapInPandas(_runs, schema))
    runs = found.select("doc_id", "version", F.inline(F.arrays_zip("key", "start", "end")))
    firsts = runs.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min_by("start", "doc_id").alias("at"))
    shared = runs.join(firsts.where("first < last").drop("last"), "key").where("doc_id > first")
    # A document has at most two runs a line, so no group outgrows its text.
    shared = shared.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "start", "end", "at")).alias("runs"))
    shared = shared.select("doc_id", "version", *[F.col("runs")[c].alias(c) for c in ("first", "start", "end", "at")])
    pairs = shared.join(found.select("doc_id", "version", "lines", "words", "place").dropDuplicates(["doc_id", "version"]), ["doc_id", "version"])
    return pairs.mapInPandas(_alignments, "doc_id long, version long, earlier_id long, start int, end int")


def _merged(ranges: Column) -> Column:
    """Ranges (start, end) in order, with those that touch or overlap made one."""
    kind = "array<struct<start:int,end:int>>"

    def add(done: Column, new: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        touches = (F.size(done) > 0) & (new["start"] <= last["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(new))).cast(kind)

    return F.aggregate(F.array_sort(ranges), F.array().cast(kind), add)


def delete_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", deleted: str = "deleted_lines") -> DataFrame:
    """`docs` without passages repeated from earlier documents, and the number
    of lines each row lost as the column `deleted`, which replaces one of that name."""
    key, version, cuts = (free_name(docs, c) for c in ("_cut_id", "_cut_version", "_cuts"))
    blocks = repeated_passages(docs, doc_id, text).groupBy(F.col("doc_id").alias(key), F.col("version").alias(version))
    blocks = blocks.agg(_merged(F.collect_set(F.struct("start", "end"))).alias(cuts))
    same = (F.col(f"`{doc_id}`").cast("long") == F.col(key)) & (F.xxhash64(F.col(f"`{text}`")) == F.col(version))
    joined = docs.join(blocks, same, "left")
    lines = F.split(F.col(f"`{text}`"), "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.exists(cuts, lambda c: (c["start"] <= i) & (i < c["end"])))
    out = joined.withColumn(key, F.when(F.col(cuts).isNotNull(), kept))
    lost = F.coalesce(F.size(lines) - F.size(F.col(key)), F.lit(0))
    return out.withColumns({deleted: F.when(F.col(key).isNull(), 0).otherwise(lost), text: F.coalesce(F.array_join(key, "\n"), F.col(f"`{text}`"))}).drop(key, version, cuts)
