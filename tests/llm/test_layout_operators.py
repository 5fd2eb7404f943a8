"""Mixing, resharding and nearest vectors against plain versions."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import mixing, nearest, queries, resharding
from storelens.session import materialize


def test_every_prefix_of_the_mix_is_within_a_block_of_the_weights():
    quotas = {"a": 37, "b": 5, "c": 1, "d": 57}
    seen = Counter()
    for at, (source, _) in enumerate(mixing.schedule(quotas, quotas)):
        seen[source] += 1
        assert all(abs(seen[s] - q * (at + 1) / 100) < 1 for s, q in quotas.items())


def test_long_mixes_keep_uneven_and_tiny_weights():
    weights = {"a": 2.0, "b": 1.0, "tiny": 0.0003}
    total, seen = sum(weights.values()), Counter()
    for at, (source, block) in enumerate(mixing.schedule({"a": 40_000, "b": 20_000, "tiny": 6}, weights), 1):
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - w / total * at) < 1 + 1e-6 for s, w in weights.items())


def test_each_of_many_sources_keeps_its_own_weight(spark):
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), F.concat(F.lit("site"), F.col("id") % 150).alias("source"))
    found = mixing.mix(docs, {"site98": 9.0, "site99": 1.0}, block_docs=1)
    last = dict(found.groupBy("source").agg(F.max("mix_block")).collect())
    # At nearly twice its natural weight a source is used up in little over half the mix.
    assert len(last) == 150 and last["site98"] < 800 and last["site99"] > 1100


def test_mix_places_every_document_once(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}") for i in range(900)] + [(5000, None), (5001, ""), (5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    found = mixing.mix(docs, {"big": 1.0}, block_docs=4).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    blocks = {}
    for r in found:
        blocks.setdefault(r.mix_block, set()).add((r.source, r.source_block))
    assert all(len(b) == 1 for b in blocks.values()) and sorted(blocks) == list(range(len(blocks)))
    ordered = mixing.in_mixed_order(docs, block_docs=4)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_resharding_balances_rows_and_moves_the_fewest_bytes(spark):
    rows = [(i, "x" * (1 << (i % 6)), 0 if i % 3 else 1) for i in range(100)] + [(200, None, None), (201, "é", 9)]
    out = resharding.reshard(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 4).collect()
    counts = Counter(r.shard for r in out)
    assert sum(counts.values()) == len(rows) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    text = {r[0]: (r[1] or "").encode() for r in rows}
    assert all(r.size == len(text[r.doc_id]) + 16 and r.text_crc32 == crc32(text[r.doc_id]) for r in out)
    sizes = {s: sorted(r.size for r in out if r.old_shard == s) for s in (0, 1, 9)}
    keep = {0: (25, 26), 1: (25, 26), 9: (0, 0)}
    least = sum(sum(sizes[s][: max(0, len(sizes[s]) - keep[s][1])]) for s in sizes)
    assert least <= sum(r.size for r in out if r.shard != r.old_shard) <= least * 1.05


def test_affected_shards_are_written_and_others_left_alone(spark, tmp_path):
    rows = [(i, "x" * (i % 7), i % 2, f"note {i}") for i in range(40)] + [(i, "y", 2, "-") for i in range(100, 114)]
    rows += [(0, "", 0, "note 0"), (None, None, 0, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, note string")
    placed = resharding.reshard(docs, 4).cache()
    changed = resharding.write_affected(docs, placed, str(tmp_path / "new"))
    found = spark.read.parquet(str(tmp_path / "new")).collect()
    assert changed == sorted({s for r in placed.collect() if r.shard != r.old_shard for s in (r.shard, r.old_shard)})
    place = lambda r: (r.doc_id, r.old_shard, r.shard, r.slot)
    assert Counter(map(place, found)) == Counter(place(r) for r in placed.collect() if r.shard in changed)
    assert Counter((r.doc_id, r.text, r.old_shard, r.note) for r in found) == Counter(r for r in rows if r[2] in changed)
    still = resharding.reshard(docs.where("doc_id < 40 AND note <> 'no id'").dropDuplicates(["doc_id"]), 2).cache()
    assert resharding.write_affected(docs, still, str(tmp_path / "none")) == [] and not (tmp_path / "none").exists()


def test_the_shards_of_a_table_are_rewritten(spark, tmp_path, monkeypatch):
    rows = [(i, "x" * i, f"site{i % 3}") for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "work_dir", lambda spark, name: str(tmp_path / name))
    out = queries.balanced_shards(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.size) for r in out) == [(i, i + 16) for i in range(90)]
    files = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in files} <= {(r.doc_id, r.shard, r.slot) for r in out} and len(files) > 60


def test_nearest_vectors_match_a_full_search(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 16)).astype(np.float32).astype(float)
    vectors[50:70] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (420, [0.0] * 16), (440, [float("nan")] * 16), (460, [None] * 16), (480, [1.0, 2.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest.nearest(docs, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in out] == expected


def test_texts_are_shuffled_once_to_their_shards(spark, monkeypatch):
    monkeypatch.setattr(resharding, "FILE_ROWS", 10)
    docs = spark.createDataFrame([(i, "x" * (i % 7), i % 2) for i in range(40)], "doc_id long, text string, shard int")
    placed = materialize(resharding.reshard(docs, 4))
    moved = resharding.put_in_place(docs, placed)
    assert moved._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    place = lambda r: (r.doc_id, r.shard, r.slot)
    assert sorted(map(place, moved.collect())) == sorted(map(place, placed.collect()))
