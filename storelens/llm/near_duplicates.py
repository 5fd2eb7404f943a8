"""Near-duplicate texts by weighted minimum hashing with darts.

A text is the multiset of its five-word windows; two texts are near duplicates
when they share at least 0.8 of both multisets together. Each copy of a window
is a region of area one at which hashed darts are thrown over time, and every
coordinate of a signature keeps its earliest dart. The darts depend on the
region alone, so two texts agree in a coordinate exactly as often as they are
similar, and a text needs a few darts per coordinate however long it is.

1. Equal texts are reduced to the one with the smallest id.
2. Signatures are cut into bands; texts that agree in a band share a bucket.
3. Buckets are compared in blocks of bounded size on short signatures. Only a
   spanning forest and the closest partners of each text leave a block, never
   all pairs.
4. Those links are checked on the full window sets, and connected texts form a
   class.
5. Texts of one block that are in different classes but look alike are all
   checked, so no true pair is crowded out by closer-looking ones.

Defined results: texts with fewer than five words are one window; texts
without words, and null ones, are classes of their own; repeated rows of one id
share its class; rows with a null id have a null class; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from storelens.llm.common import free_name
from storelens.llm.components import components
from storelens.llm.hashing import mix, occurrences, window_hashes, word_hashes
from storelens.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
BLOCK_TEXTS = 2000
# Signatures of this many coordinates estimate a similarity within 0.1 but for
# one pair in a thousand; the full sets decide.
SLACK = 0.1
PARTNERS = 3


def signature(cells: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate over the regions `cells`.

    The darts of a region arrive at random intervals of mean one, hashed from
    the region and the dart's number. The horizon is chosen so that every
    coordinate is hit; if one is not, it doubles.
    """
    horizon = coordinates * (np.log(coordinates) + 4) / len(cells)
    while True:
        step = int(horizon + 1.5 * np.sqrt(horizon)) + 1
        at, alive, thrown = np.zeros(len(cells)), cells, 0
        times, darts = [], []
        while len(alive):
            number = np.arange(thrown + 1, thrown + step + 1, dtype=np.uint64)
            dart = mix(alive[:, None] + number * np.uint64(0xA24BAED4963EE407))
            gap = -np.log1p(-((dart >> np.uint64(11)) * 2.0**-53))
            arrival = at[:, None] + np.cumsum(gap, axis=1)
            inside = arrival <= horizon
            times.append(arrival[inside])
            darts.append(dart[inside])
            alive, at, thrown = alive[inside[:, -1]], arrival[inside[:, -1], -1], thrown + step
        time, dart = np.concatenate(times), mix(np.concatenate(darts))
        coordinate = (dart % np.uint64(coordinates)).astype(np.intp)
        earliest = np.full(coordinates, np.inf)
        np.minimum.at(earliest, coordinate, time)
        if earliest.max() < np.inf:
            first = time == earliest[coordinate]
            found = np.zeros(coordinates, np.uint64)
            found[coordinate[first]] = dart[first]
            return mix(found)
        horizon *= 2


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), 500):
            rows = []
            part = frame.iloc[start : start + 500]
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                words = text.split() if text else []
                if not words:
                    continue
                cells = occurrences(window_hashes(word_hashes(words), SHINGLE_WORDS))
                found = signature(cells)
                bands = np.zeros(BANDS, np.uint64)
                for row in found.reshape(BANDS, ROWS).T:
                    bands = mix(bands + row)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                short = np.sort((cells >> np.uint64(32)).astype(np.uint32))
                short = short[np.diff(short, prepend=short[0] ^ np.uint32(1)) != 0]
                rows.append((doc_id, xxh3_128_hexdigest(" ".join(words)), bands, found.astype(np.uint8).tobytes(), short.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "bands", "signature", "windows"])


def _candidates(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows inside one block, or between its two halves, that may be
    near duplicates by their signatures, the most alike first."""
    ids, side = frame["doc_id"].to_numpy(), frame["side"].to_numpy()
    group = frame["class"].to_numpy() if "class" in frame else ids
    marks = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(len(frame), -1)
    left, right = (np.arange(len(ids)),) * 2 if side.min() == side.max() else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    # Agreement of all pairs, a slice of rows at a time. One byte per
    # coordinate agrees by chance once in 256.
    near, found = (THRESHOLD - SLACK) * marks.shape[1], []
    columns = np.ascontiguousarray(marks[right].T)
    for at in range(0, len(left), 64):
        rows = left[at : at + 64]
        same = np.zeros((len(rows), len(right)), np.uint8)
        for k in range(len(columns)):
            same += marks[rows, k][:, None] == columns[k]
        same[group[rows][:, None] == group[right]] = 0
        r, c = np.nonzero(same >= near)
        found.append((rows[r], right[c], same[r, c]))
    a, b, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(-score.astype(int), kind="stable")
    return a[order], b[order], score[order]


def _top(root: list[int], x: int) -> int:
    while root[x] != x:
        root[x] = root[root[x]]
        x = root[x]
    return x


def _links(frame: pd.DataFrame) -> pd.DataFrame:
    """The closest partners of each text, and a spanning forest of best links."""
    frame = frame.drop_duplicates("doc_id")
    ids, (a, b, _) = frame["doc_id"].to_numpy(), _candidates(frame)
    root, taken, keep = list(range(len(ids))), np.zeros(len(ids), int), []
    for e, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        joins = _top(root, x) != _top(root, y)
        if joins or taken[x] < PARTNERS:
            keep.append(e)
            taken[x] += 1
            root[_top(root, x)] = _top(root, y)
    a, b = ids[a[keep]], ids[b[keep]]
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _open(frame: pd.DataFrame) -> pd.DataFrame:
    """The texts of a block that may be near duplicates of another class."""
    frame = frame.drop_duplicates("doc_id")
    if frame["class"].nunique() < 2:
        return frame[:0]
    a, b, _ = _candidates(frame)
    return frame.iloc[np.union1d(a, b)]


def _missing_links(frame: pd.DataFrame) -> pd.DataFrame:
    """Links between the classes of a block. Every candidate is compared on the
    full window sets until its two classes are one."""
    ids, (a, b, _) = frame["doc_id"].to_numpy(), _candidates(frame)
    _, group = np.unique(frame["class"], return_inverse=True)
    root, keep = list(range(len(ids))), []
    sets = [np.frombuffer(w, np.uint32) for w in frame["windows"]]
    sizes = np.array([len(w) for w in sets])
    names, cells = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    cells = [cells[end - n : end] for end, n in zip(ends, sizes, strict=True)]
    inside = np.zeros(len(names), bool)
    # All partners of one text at a time, so that its windows are marked once.
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    for x, start, n in zip(*np.unique(a, return_index=True, return_counts=True), strict=True):
        inside[cells[x]] = True
        for y in b[start : start + n].tolist():
            if _top(root, group[x]) != _top(root, group[y]):
                both = np.count_nonzero(inside[cells[y]])
                if both >= THRESHOLD * (sizes[x] + sizes[y] - both):
                    keep.append((min(ids[x], ids[y]), max(ids[x], ids[y])))
                    root[_top(root, group[x])] = _top(root, group[y])
        inside[cells[x]] = False
    return pd.DataFrame(keep, columns=["a", "b"], dtype=np.int64)


def _similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        keep = []
        for x, y in zip(frame["x"], frame["y"], strict=True):
            x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both >= THRESHOLD * (len(x) + len(y) - both))
        yield frame.loc[np.array(keep, bool), ["a", "b"]]


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document: `doc_id` and `class_id`, the smallest id
    among its near duplicates. `doc_id` must be a whole number."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kinds = "doc_id long, content string, bands array<long>, signature binary, windows binary"
    # Read four times below, each time with other columns.
    sketches = materialize(rows.where("doc_id is not null").mapInPandas(_sketch, kinds))
    firsts = sketches.groupBy("content").agg(F.min("doc_id").alias("first"))
    texts = firsts.select(F.col("first").alias("doc_id"))

    bands = sketches.select("doc_id", "bands").join(texts, "doc_id").select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    # Most buckets hold two texts, which are a link as they are. A bucket of
    # more than one block is compared block against block.
    twos = shared.where("n = 2").select("a", "b")
    members = bands.join(shared.where("n > 2").select("band", "n"), "band").join(sketches.select("doc_id", "signature").dropDuplicates(["doc_id"]), "doc_id")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("doc_id", "band"), blocks).cast("int")
    pairs = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pairs = pairs.select(
        "doc_id", "signature", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side")
    )
    # Few bytes but much work: a fixed count keeps the partitions apart.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(parts, "band", "i", "j")
    links = pairs.groupBy("band", "i", "j").applyInPandas(_links, "a long, b long").union(twos).distinct()
    sets = sketches.select("doc_id", "windows")
    links = links.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    checked = materialize(links.mapInPandas(_similar, "a long, b long"))
    roots = components(checked)

    # A link that fails the check may have taken the place of a true one, so
    # blocks that still hold several classes are compared again, without a limit.
    of_text = roots.select(F.col("node").alias("doc_id"), "root")
    mixed = pairs.join(of_text, "doc_id", "left").withColumn("class", F.coalesce("root", "doc_id")).drop("root")
    several = mixed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("band")
    mixed = mixed.join(several, "band").repartition(parts, "band", "i", "j")
    kinds = "doc_id long, signature binary, band long, i int, j int, side int, class long"
    still = materialize(mixed.select("doc_id", "signature", "band", "i", "j", "side", "class").groupBy("band", "i", "j").applyInPandas(_open, kinds))
    if not still.isEmpty():
        still = still.join(sets.dropDuplicates(["doc_id"]), "doc_id").repartition(parts, "band", "i", "j")
        more = still.groupBy("band", "i", "j").applyInPandas(_missing_links, "a long, b long")
        roots = components(checked.union(more))

    classes = firsts.join(roots, F.col("first") == F.col("node"), "left").select("content", F.coalesce("root", "first").alias("class"))
    of_doc = sketches.select("doc_id", "content").distinct().join(classes, "content").groupBy(F.col("doc_id").alias("_id")).agg(F.min("class").alias("class"))
    return rows.select("doc_id").join(of_doc, F.col("doc_id") == F.col("_id"), "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document of each class, the one with the smallest id.

    Repeated rows of that id are reduced to one; rows with a null id stay.
    """
    other = free_name(docs, "_later")
    classes = near_duplicate_classes(docs, doc_id, text)
    later = classes.where("class_id <> doc_id").select(F.col("doc_id").alias(other)).distinct()
    kept = docs.join(later, F.col(f"`{doc_id}`").cast("long") == F.col(other), "left_anti")
    repeated = kept.groupBy(F.col(f"`{doc_id}`").alias(other)).agg(F.count(F.lit(1)).alias("_n")).where(f"_n > 1 and {other} is not null")
    if repeated.isEmpty():
        return kept
    return kept.where(F.col(f"`{doc_id}`").isNotNull()).dropDuplicates([doc_id]).unionByName(kept.where(F.col(f"`{doc_id}`").isNull()))
