"""Ranked search of documents by pipelined term partitioning.

The words of the searched items are dealt to a few owners by how rare they are.
Documents are dealt into blocks. For every block, a bundle of items passes one
owner after the other, the rarest words first, and carries the scores its items
have gathered so far for the documents of that block. Each owner adds the whole
contributions of its words, and drops documents that can no longer reach the
best `k` of their block, whatever the later owners add. The best of all blocks
are the result, so nothing is lost by the dropping.

Scores are 64-bit integers: a word held by few documents weighs more, repeats
count less and less, and long documents need more repeats.

Defined results: a null or wordless text is found by nothing and counts as no
document; rows that share an id are documents of their own; equal items count
once and items without words find nothing; equal scores go to the smaller id;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import materialize, stored

# Whatever is no letter, digit or non-ASCII character ends a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The least weight of the words of each owner but the last.
OWNERS = (4000, 2000, 700)
BLOCK_DOCS = 5_000
BUNDLE_ITEMS = 250
# A word adds less than this times its weight.
MOST = 1_000_000

RANKED_SEARCH_SQL = r"""
WITH doc AS (
    SELECT row_number() OVER () AS row, doc_id, list_filter(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'), lambda x: x <> '') AS words
    FROM documents
), sized AS (SELECT *, len(words) AS n FROM doc WHERE len(words) > 0),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sized),
tf AS (SELECT row, doc_id, n, word, count(*) AS tf FROM (SELECT row, doc_id, n, unnest(words) AS word FROM sized) GROUP BY ALL),
weight AS (SELECT word, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY word),
item AS (
    SELECT item_id, word, count(*) AS times
    FROM (SELECT item_id, unnest(list_filter(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'), lambda x: x <> '')) AS word
        FROM (SELECT DISTINCT item_id, text FROM benchmark))
    GROUP BY ALL
), scored AS (
    SELECT item_id, row, doc_id, sum(times * w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total.words))))::BIGINT AS score
    FROM item JOIN tf USING (word) JOIN weight USING (word), total
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def words_of(text: Column) -> Column:
    """The words of `text`, with A to Z in lower case. The first or last may be ''."""
    return F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _owner(stage: int, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """What the owner number `stage` does for one bundle and block."""
    return lambda carried, postings: _add(carried, postings, stage, k)


def _add(carried: pd.DataFrame, postings: pd.DataFrame, stage: int, k: int) -> pd.DataFrame:
    """`carried` after one owner: its scores with those of `postings` added, but
    for documents that cannot be among the best `k` any more."""
    if carried.empty or postings.empty:
        return carried
    row, word = postings["row"].to_numpy(), postings["word"]
    known, place = np.unique(row, return_inverse=True)
    ids = np.empty(len(known), np.int64)
    ids[place] = postings["doc_id"]
    codes, names = pd.factorize(word)
    order = np.argsort(codes, kind="stable")
    ends = np.searchsorted(codes[order], np.arange(len(names) + 1))
    place, gain = place[order], postings["gain"].to_numpy()[order]
    lists = {name: slice(a, b) for name, a, b in zip(names, ends, ends[1:], strict=False)}
    found = []
    for words, times, left, rows, docs, scores in zip(*(carried[c] for c in ("words", "times", "left", "rows", "docs", "scores")), strict=True):
        added = np.zeros(len(known), np.int64)
        for name, often in zip(words, times, strict=True):
            at = lists.get(name)
            if at is not None:
                # A word occurs once in each document's postings.
                added[place[at]] += often * gain[at]
        on = np.flatnonzero(added)
        all_rows, at = np.unique(np.concatenate([rows, known[on]]), return_inverse=True)
        all_docs, total = np.empty(len(all_rows), np.int64), np.zeros(len(all_rows), np.int64)
        all_docs[at] = np.concatenate([docs, ids[on]])
        np.add.at(total, at, np.concatenate([scores, added[on]]))
        if len(total) > k:
            keep = total + left[stage] >= np.partition(total, -k)[-k]
            all_rows, all_docs, total = all_rows[keep], all_docs[keep], total[keep]
        found.append((all_rows, all_docs, total))
    return carried.assign(**{c: [f[i] for f in found] for i, c in enumerate(("rows", "docs", "scores"))})


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The `k` highest-scoring rows of `docs` for each item: `item_id`, `rank`
    from 1, `doc_id` and `score`."""
    asked = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text")).distinct()
    asked = asked.select("item_id", F.explode(words_of(F.col("text"))).alias("word")).where("word <> ''")
    asked = materialize(asked.groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("times")))

    # Occurrences of the asked words in each document. The word '' stands for
    # the document itself, so one pass over the texts finds all there is to count.
    rows = stored(docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")))
    rows = rows.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    rows = rows.select("doc_id", "row", F.array_remove("words", "").alias("words")).where("size(words) > 0")
    rows = rows.select("doc_id", "row", F.size("words").cast("long").alias("n"), F.explode(F.array_append("words", F.lit(""))).alias("word"))
    vocabulary = asked.select("word").distinct().union(docs.sparkSession.range(1).select(F.lit("").alias("word")))
    counted = materialize(rows.join(vocabulary, "word").groupBy("row", "doc_id", "n", "word").agg(F.count(F.lit(1)).alias("tf")))
    n_docs, n_words = counted.where("word = ''").agg(F.count(F.lit(1)), F.sum("n")).first()
    n_words = n_words or 1

    weights = counted.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weights = weights.select("word", F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.col("df") + 1))).alias("w"))
    owner = F.lit(len(OWNERS))
    for i, least in reversed(list(enumerate(OWNERS))):
        owner = F.when(F.col("w") >= least, i).otherwise(owner)
    weights = materialize(weights.withColumn("owner", owner))

    bundles, blocks = -(-asked.select("item_id").distinct().count() // BUNDLE_ITEMS) or 1, -(-n_docs // BLOCK_DOCS) or 1
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle")
    length = 25 + _div(75 * F.col("n") * F.lit(n_docs), F.lit(n_words))
    gain = F.col("w") * _div(F.lit(1_000_000_000) * F.col("tf"), 1000 * F.col("tf") + 8 * length)
    wanted = asked.select(bundle, "word").distinct().join(weights, "word")
    postings = counted.join(wanted, "word").select(
        "bundle", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), "owner", "row", "doc_id", "word", gain.alias("gain")
    )

    # What the owners after each one can still add.
    later = [F.sum(F.when(F.col("owner") > i, F.col("times") * F.col("w") * MOST).otherwise(0)) for i in range(len(OWNERS) + 1)]
    none = F.array().cast("array<long>")
    carried = asked.join(weights, "word").groupBy(bundle, "item_id").agg(
        F.collect_list(F.struct("word", "times")).alias("asked"), F.array(*later).alias("left")
    )
    carried = carried.select(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "item_id", F.col("asked.word").alias("words"),
        F.col("asked.times").alias("times"), "left", none.alias("rows"), none.alias("docs"), none.alias("scores"),
    )
    for stage in range(len(OWNERS) + 1):
        owned = postings.where(F.col("owner") == stage).drop("owner")
        carried = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInPandas(_owner(stage, k), carried.schema)

    best = carried.select("item_id", F.inline(F.arrays_zip("docs", "scores"))).where("scores > 0")
    order = Window.partitionBy("item_id").orderBy(F.desc("scores"), "docs")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", F.col("docs").alias("doc_id"), F.col("scores").alias("score"))
