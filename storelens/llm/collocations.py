"""Phrases whose words belong together, mined from word-level FM-indexes.

1. Texts are cut into pieces at punctuation. The pieces of one language in one
   task fill shards of bounded size, and each shard gets the Burrows-Wheeler
   transform of its words. Rows of the transform are sorted by the words that
   follow, so every phrase is one interval of rows.
2. An interval grows to the left through the transform and is nested in the
   interval of the phrase without its last word. So each step finds all phrases
   of one more word, with their counts, in time linear in the shard.
3. Shards first count pairs of words. A longer phrase can only be frequent if
   all its pairs are, so each shard gets back which of its pairs are frequent
   and lists longer phrases of those only, whose counts are summed over the
   shards. A pair is counted by then, and only one of its shards lists it.

The counts of a phrase and of the two parts of each cut give its score, and are
whole counts. Pairs travel as hashes of 80 bits: among a billion different pairs,
the chance that any two are taken for one is below one in a million.

Defined results: a null text has no words, a null language is `und`; repeated
rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from storelens.llm.hashing import mix
from storelens.session import materialize

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase goes if a longer one has at least this share of its occurrences, in percent.
ABSORBED = 80
# Text in one shard, in bytes. A piece is never cut, however long it is.
SHARD_BYTES = 6_000_000

# Where pieces end, in bytes; the mark occurs in no UTF-8 text.
PIECE_END = b"\xff"
LOWER = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))

SHARD = "shard long, lang string, words array<string>, counts array<long>, transform binary"

COLLOCATIONS_SQL = r"""
WITH piece AS (
    SELECT lang, row_number() OVER () AS piece, words FROM (
        SELECT coalesce(lang, 'und') AS lang, list_filter(regexp_split_to_array(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')), '[\x20\x09]+'), lambda x: x <> '') AS words
        FROM documents)
), place AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM piece),
phrase AS (
    SELECT lang, k, words[i:i + k - 1] AS p, count(*) AS f
    FROM place, (SELECT unnest([1, 2, 3, 4]) AS k) WHERE i + k - 1 <= len(words) GROUP BY ALL
), total AS (SELECT lang, sum(f)::BIGINT AS n FROM phrase WHERE k = 1 GROUP BY lang),
often AS (SELECT * FROM phrase WHERE f >= 30),
cut AS (
    SELECT c.lang, c.p, c.f AS a, l.f AS l, r.f AS r, l.k AS first, (2000000::HUGEINT * c.f) // (l.f + r.f) AS score
    FROM often c JOIN often l ON l.lang = c.lang AND l.k < c.k AND l.p = c.p[1:l.k]
    JOIN often r ON r.lang = c.lang AND r.p = c.p[l.k + 1:]
), worst AS (SELECT * FROM cut QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, first) = 1),
inside AS (
    SELECT DISTINCT s.lang, s.p FROM often s JOIN (
        SELECT lang, k, f, p[i:i + m - 1] AS p FROM often, (SELECT unnest([2, 3]) AS m), (SELECT unnest([1, 2, 3]) AS i)
        WHERE m < k AND i + m - 1 <= k) b ON b.lang = s.lang AND b.p = s.p
    WHERE 100 * b.f >= 80 * s.f
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(p, ' '))::INT AS rank,
    array_to_string(p, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
FROM worst ANTI JOIN inside USING (lang, p) JOIN total USING (lang)
QUALIFY rank <= 2000
"""


def transform_of(words: np.ndarray, size: int) -> np.ndarray:
    """The Burrows-Wheeler transform of `words` (numbers below `size`), sorted by
    the `MOST_WORDS` words that follow and read as a ring."""
    rank, reach = words.astype(np.int64), 1
    while reach < MOST_WORDS:
        pair = rank * size + np.roll(rank, -reach)
        known, rank = np.unique(pair, return_inverse=True)
        size, reach = len(known), 2 * reach
    return words[np.argsort(rank, kind="stable") - 1]


def _shard(text: bytes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, their counts and the transform of a shard. The end of a
    piece is the first word."""
    coded = pa.array((PIECE_END + text).replace(PIECE_END, b" \xff ").split(), pa.binary()).dictionary_encode()
    words = coded.indices.to_numpy()
    known = [w.decode() if w != PIECE_END else "" for w in coded.dictionary.to_pylist()]
    return known, np.bincount(words, minlength=len(known)), transform_of(words, len(known))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shards of one task's texts."""
    context, made = TaskContext.get(), 0
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    held = 0

    def flush(lang: str) -> pa.RecordBatch:
        nonlocal made, held
        words, counts, transform = _shard(PIECE_END.join(waiting.pop(lang)))
        held -= sizes.pop(lang)
        made += 1
        number = (context.partitionId() << 32) + made
        columns = [[number], [lang], [words], [counts], [transform.astype(np.int32).tobytes()]]
        kinds = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["shard", "lang", "words", "counts", "transform"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            left = text.encode().translate(LOWER)
            while left:
                # A long text goes on in the next shard after the end of a piece.
                end = left.find(PIECE_END, SHARD_BYTES) if len(left) > SHARD_BYTES else -1
                part, left = (left, b"") if end < 0 else (left[:end], left[end + 1 :])
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                held += len(part)
                if sizes[lang] >= SHARD_BYTES:
                    yield flush(lang)
                elif held >= 2 * SHARD_BYTES:
                    yield flush(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield flush(lang)


class Intervals:
    """The phrases of a shard by length, as intervals of rows of its transform."""

    def __init__(self, transform: np.ndarray):
        # Where each row, taken with the word before it, stands among the rows.
        self.follower = np.argsort(transform, kind="stable")
        self.first = transform[self.follower]
        self.start = np.flatnonzero(np.r_[True, self.first[1:] != self.first[:-1]])
        self.label = np.repeat(np.arange(len(self.start)), np.diff(np.r_[self.start, len(self.first)]))
        self.phrases = self.first[self.start][:, None]

    def grow(self) -> None:
        """Go on to the phrases with one more word on their left."""
        rest = self.label[self.follower]
        self.start = np.flatnonzero(np.r_[True, (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])])
        self.label = np.repeat(np.arange(len(self.start)), self.counts())
        self.phrases = np.c_[self.first[self.start], self.phrases[rest[self.start]]]

    def counts(self) -> np.ndarray:
        return np.diff(np.r_[self.start, len(self.first)])


def _pair_keys(lang: str, words: list[str], pairs: np.ndarray) -> pd.DataFrame:
    """Two independent hashes of each pair, of 64 and 16 bits."""
    seed = xxh3_64_intdigest(lang)
    hashes = np.fromiter((xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
    left, right = hashes[pairs[:, 0]], hashes[pairs[:, 1]]
    return pd.DataFrame({"pair": mix(mix(left) + right).view(np.int64), "mark": (mix(mix(right) + left) >> np.uint64(48)).astype(np.uint16).view(np.int16)})


def _pairs(lang: str, words: list[str], transform: bytes) -> tuple[Intervals, np.ndarray, pd.DataFrame]:
    """The intervals of all pairs, which of them hold no end of a piece, and their keys."""
    found = Intervals(np.frombuffer(transform, np.int32))
    found.grow()
    whole = found.phrases.all(axis=1)
    return found, whole, _pair_keys(lang, words, found.phrases)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found, whole, keys = _pairs(row["lang"], row["words"], row["transform"])
            yield pa.RecordBatch.from_pandas(keys[whole].assign(shard=np.full(whole.sum(), row["shard"]), n=found.counts()[whole]), preserve_index=False)


def _list_phrases(shards: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
    """Phrases of one shard whose pairs of words are all frequent. A pair comes
    with its count in all shards, and only if `frequent` gives this shard the count."""
    out = []
    for lang, words, transform in zip(shards["lang"], shards["words"], shards["transform"], strict=True):
        found, whole, keys = _pairs(lang, words, transform)
        totals = keys.merge(frequent.drop_duplicates(["pair", "mark"]), "left", ["pair", "mark"])["total"].to_numpy(float)
        good = whole & ~np.isnan(totals)
        names = np.array(words, object)
        # For each row, whether it begins with a phrase of frequent pairs only.
        begins = good[found.label]
        pair_at, on = begins, begins
        for length in range(2, MOST_WORDS + 1):
            if length > 2:
                found.grow()
                on = pair_at & on[found.follower]
            keep, counts = on[found.start], found.counts()
            if length == 2:
                keep, counts = keep & (totals > 0), totals
            text = names[found.phrases[keep, 0]]
            for i in range(1, length):
                text = text + " " + names[found.phrases[keep, i]]
            out.append(pd.DataFrame({"lang": lang, "phrase": text, "n": counts[keep].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame([], columns=["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Counts of all words (`lang`, `phrase`, `f`), and of the phrases of 2 to
    `MOST_WORDS` words that occur `least` times or more."""
    rows = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text")).where("text <> ''")
    shards = materialize(rows.mapInArrow(_index, SHARD))
    words = shards.select("lang", F.inline(F.arrays_zip("words", "counts"))).where("words <> ''")
    words = words.groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("counts").alias("f"))
    # A frequent pair has a row for each shard that holds it, not for each occurrence.
    pairs = shards.select("shard", "lang", "words", "transform").mapInArrow(_count_pairs, "pair long, mark short, shard long, n long")
    same = Window.partitionBy("pair", "mark")
    pairs = pairs.select("*", F.sum("n").over(same).alias("f"), F.min("shard").over(same).alias("lister")).where(F.col("f") >= least)
    # The first shard with a pair gets its count, the others get 0.
    pairs = pairs.select("pair", "mark", "shard", F.when(F.col("shard") == F.col("lister"), F.col("f")).otherwise(0).alias("total"))
    found = shards.select("shard", "lang", "words", "transform").groupBy("shard").cogroup(pairs.groupBy("shard"))
    phrases = found.applyInPandas(_list_phrases, "lang string, phrase string, n long")
    phrases = phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    return materialize(words), materialize(phrases)


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language whose words go together most.

    Returns `lang`, `rank` from 1, `phrase`, its count `a`, the counts `l` and `r`
    of the parts of its weakest cut, the words `n` of the language, and `score`,
    two million times a / (l + r) rounded down.
    """
    words, phrases = phrase_counts(docs, least, text, lang)
    parts = phrases.union(words.where(F.col("f") >= least))
    split = phrases.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    piece = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    cuts = split.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("at"))
    cuts = cuts.select("lang", "phrase", "a", "at", piece(F.lit(1), F.col("at")).alias("left"), piece(F.col("at") + 1, F.size("w")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide("a"), wide("l") + wide("r")).alias("score")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "at", "l", "r")).alias("cut"))

    # The phrases inside each phrase, with the count of the longer one.
    size = F.size("w")
    inner = split.where(size > 2).select("lang", "a", "w", F.explode(F.sequence(F.lit(2), size - 1)).alias("size"))
    inner = inner.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("start"))
    longer = inner.groupBy("lang", piece(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = worst.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < ABSORBED * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
