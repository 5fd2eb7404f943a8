"""The corpus pipeline as a whole."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from storelens.llm import mixing


def test_the_corpus_comes_in_the_order_of_the_mix(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    corpus = corpus_pipeline.run(spark, path).select("doc_id", "source", "place", F.size("token_ids").alias("n")).toPandas()
    assert len(corpus) > 300 and corpus["doc_id"].is_unique and corpus["place"].is_unique and (corpus["n"] > 0).all()
    found = corpus.sort_values("place")["doc_id"].tolist()
    places = mixing.mix(spark.createDataFrame(corpus[["doc_id", "source"]])).toPandas()
    assert found == places.sort_values(["mix_block", "mix_row"])["doc_id"].tolist()


def test_stages_keep_columns_and_take_odd_rows(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).withColumns({"_ledger": F.lit(1), "_deleted": F.lit("x")})
    for name, rows in (("odd", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/0")
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            given = spark.read.parquet(f"{tmp_path}/{name}/{i}")
            out = stage(spark, given, "")
            assert i == 4 or out.columns == docs.columns
            out.write.parquet(f"{tmp_path}/{name}/{i + 1}")
        assert (spark.read.parquet(f"{tmp_path}/{name}/5").count() == 0) == (name == "empty")
