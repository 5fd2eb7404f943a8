"""A training corpus from raw documents, in five stages.

Each stage is a function (spark, docs, data_dir) that returns a DataFrame; its
result is stored as Parquet and read again as the documents of the next stage.
All but the last return the columns they were given.

Defined results: a null text, or one of under 20 words, is rejected by the
quality rules; rows that share an id are one document, of which near-duplicate
removal keeps one row; a null source is mixed as a source of its own; further
columns pass through whatever their names; an empty table gives an empty corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import line_dedup, mixing, near_duplicates, pieces, quality_rules
from storelens.llm.common import free_name, read_table
from storelens.llm.queries import MODEL_FILE
from storelens.session import materialize


def quality_rules_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    ledger = free_name(docs, "_ledger")
    judged = quality_rules.with_ledger(docs, ledger=ledger)
    return judged.where(quality_rules.passes(F.col(ledger))).drop(ledger)


def line_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they repeat from earlier ones. Those that
    held nothing else are left out, and `n_chars` follows the new text."""
    deleted = free_name(docs, "_deleted")
    out = line_dedup.delete_repeated_passages(docs, deleted=deleted)
    out = out.where((F.col(deleted) == 0) | (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""))
    if "n_chars" in out.columns:
        length = F.length("text").cast(out.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col(deleted) > 0, length).otherwise(F.col("n_chars")))
    return out.drop(deleted)


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, laid out so that any prefix holds the sources in their
    target weights."""
    return mixing.in_mixed_order(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its id, source and place in the mix.

    Spark reads stored files in any order, so the place is taken from where a
    row stands in them; `docs` must be read from Parquet files. Places grow in
    the order of the mix, with gaps between files.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return pieces.encode(docs.select("doc_id", "source", mixing.stored_place().alias("place"), "text"), model).drop("text")


STAGES = [
    ("quality rules", quality_rules_stage),
    ("line dedup", line_dedup_stage),
    ("near duplicates", near_duplicates_stage),
    ("mixing sources", mixing_stage),
    ("piece encoding", encoding_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents` in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
