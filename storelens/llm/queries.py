"""The training-data operators applied to whole stored tables.

Each function takes the session and the folder holding the tables, runs one
operator with its production settings and returns its full result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import mixing, pieces, pseudonyms, quality_rules, resharding
from storelens.llm.collocations import collocations
from storelens.llm.common import read_table
from storelens.llm.html_text import extract_text
from storelens.llm.line_dedup import delete_repeated_passages
from storelens.llm.near_duplicates import near_duplicate_classes
from storelens.llm.nearest import nearest
from storelens.llm.ranked_search import rank_documents
from storelens.llm.url_filter import Rule, judge_addresses
from storelens.llm.weak_quality import classify
from storelens.session import materialize, work_dir

SHARDS = 40
ADDRESS_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
MODEL_FILE = "piece_bpe_32k.model"


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = quality_rules.with_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = quality_rules.passes(F.col("ledger"), "base")
    measured = [F.col("ledger")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    verdicts = [(~base).alias("base_failed"), (base & quality_rules.passes(F.col("ledger"))).alias("kept")]
    return docs.select("doc_id", *measured, *verdicts, F.col("ledger")["failed"].alias("failed_rules"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of its sources."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents delivered in one shard per source, moved into 40 shards of
    equal row counts with the fewest bytes moved. The affected shards are
    written anew, and their rows are described from the new files."""
    delivered = F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(SHARDS))
    docs = read_table(spark, data_dir, "documents").withColumn("shard", delivered)
    placed = materialize(resharding.reshard(docs, SHARDS))
    folder = work_dir(spark, "shards")
    changed = resharding.write_affected(docs, placed, folder)
    if changed:
        written = spark.read.parquet(folder).select(*resharding.measures(old_shard="old_shard"), "shard", "slot")
        placed = placed.where(~F.col("shard").isin(changed)).unionByName(written)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms.

    The key comes from PSEUDONYM_KEY. Without one, a random key links equal
    values within this result only.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages it repeats from earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_passages(docs)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to. The model is
    `piece_bpe_32k.model` in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, model, decoded="decoded").drop("text").withColumn("n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of the weakly trained classifier for every document."""
    return classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that hold the words of each benchmark item best, to
    show where test questions may have leaked into the training texts."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return collocations(read_table(spark, data_dir, "documents"))


def judged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to accept or block the address of every page."""
    return judge_addresses(read_table(spark, data_dir, "pages"), ADDRESS_RULES)
