"""Ranked search and phrase mining against reference SQL, on stored tables and
on small odd rows that are made up for the tests."""

from __future__ import annotations

import os

import duckdb
import pytest

from storelens.llm import collocations, ranked_search

DOCS = "doc_id long, text string, lang string, row int, score int"


def reference(sql: str, **tables) -> list[tuple]:
    con = duckdb.connect()
    for name, table in tables.items():
        if isinstance(table, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table}'")
        else:
            con.register(name, table)
    return sorted(con.execute(sql).fetchall())


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_search_and_phrases_match_reference_sql(spark, data_root, folder):
    path = lambda name: os.path.join(data_root, folder, f"{name}.parquet")
    docs, items = spark.read.parquet(path("documents")), spark.read.parquet(path("benchmark"))
    assert found(ranked_search.rank_documents(docs, items)) == reference(ranked_search.RANKED_SEARCH_SQL, documents=path("documents"), benchmark=path("benchmark"))
    assert found(collocations.collocations(docs)) == reference(collocations.COLLOCATIONS_SQL, documents=path("documents"))


def test_search_keeps_the_best_of_every_block(spark, monkeypatch):
    # Blocks smaller than the result, and words of every rarity.
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 7)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 2)
    rows = [(i, " ".join(["the"] + ["wood"] * (i % 3) + ["river"] * (i % 7 == 0) + [f"name{i % 50}"] + ["x"] * (i % 11)), None, 0, 0) for i in range(300)]
    rows += [(300, None, None, 0, 0), (301, " ., ", None, 0, 0), (5, rows[5][1], None, 0, 0), (302, "É é River RIVER " * 500, None, 0, 0)]
    items = [(1, "The River, the name7!"), (2, "wood"), (3, None), (4, "..."), (5, "the"), (5, "the"), (6, "nowhere é")]
    docs, asked = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    expected = reference(ranked_search.RANKED_SEARCH_SQL, documents=docs.toPandas(), benchmark=asked.toPandas())
    assert found(ranked_search.rank_documents(docs, asked)) == expected
    assert ranked_search.rank_documents(docs.limit(0), asked).count() == ranked_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_phrases_of_small_shards(spark, monkeypatch):
    text = "New York is big. new york\tis  old, new York! a a a a a; É new york"
    rows = [(i, text if i % 2 else f"is big {i} new york is", ["en", None, "fr"][i % 3], 0, 0) for i in range(200)]
    rows += [(200, None, "en", 0, 0), (201, "", "en", 0, 0), (202, " . ", "en", 0, 0), (203, "a long text. " * 3000, "en", 0, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    expected = reference(collocations.COLLOCATIONS_SQL, documents=docs.toPandas())
    assert len(expected) > 5 and found(collocations.collocations(docs)) == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_long_text_is_split_between_pieces_only(monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 20)
    monkeypatch.setattr(collocations.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    import pyarrow as pa

    texts = ["one two three four five six. one two. " * 9, "one two"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "text": texts})
    shards = [s.to_pylist()[0] for s in collocations._index(iter([batch]))]
    counts = {}
    for shard in shards:
        pairs = collocations.Intervals(collocations.np.frombuffer(shard["transform"], "int32"))
        pairs.grow()
        for (a, b), n in zip(pairs.phrases, pairs.counts(), strict=True):
            if a and b:
                pair = shard["lang"], shard["words"][a], shard["words"][b]
                counts[pair] = counts.get(pair, 0) + int(n)
    assert len(shards) > 5 and counts["en", "one", "two"] == 18 and counts["en", "five", "six"] == 9 and counts["de", "one", "two"] == 1


def test_only_one_shard_lists_a_pair():
    words, _, transform = collocations._shard(b"red fox hid\xffred fox hid")
    transform = transform.astype("int32").tobytes()
    _, whole, keys = collocations._pairs("en", words, transform)
    shards = collocations.pd.DataFrame({"lang": ["en"], "words": [words], "transform": [transform]})
    listed = lambda total: sorted(collocations._list_phrases(shards, keys[whole].assign(total=total))[["phrase", "n"]].itertuples(index=False, name=None))
    assert listed(90) == [("fox hid", 90), ("red fox", 90), ("red fox hid", 2)]
    assert listed(0) == [("red fox hid", 2)]
