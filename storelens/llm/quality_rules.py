"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a new policy (which rules reject a document)
is a bitwise test over the stored ledger, and the effect of each rule is a sum
over the few distinct bit patterns instead of another pass over the texts.

All work happens in built-in array and string functions, row by row: there is
no shuffle, and a long document costs time in proportion to its words (plus a
sort of its repeated windows).

Defined results: a null text has no words and fails `few_words`; an empty table
gives an empty ledger; repeated rows get equal entries; other columns pass
through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import BLANKS, free_name

WINDOW_WORDS = 8

# Bit position of each rule.
RULES = {
    "few_words": 0,
    "repeated_windows": 1,
    "many_symbols": 2,
    "repeated_lines": 3,
    "upper_case": 4,
    "word_length": 5,
    "stuttering": 6,
}

# A policy rejects a document that fails any of its rules.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2": tuple(RULES),
}
CURRENT_POLICY = "2"


def policy_mask(policy: str = CURRENT_POLICY) -> int:
    """The bits that reject a document under `policy`."""
    return sum(1 << RULES[rule] for rule in POLICIES[policy])


def _failures(m: Column) -> dict[str, Column]:
    words = m["n_words"]
    return {
        "few_words": words < 20,
        "repeated_windows": 100 * m["n_repeat_words"] > 30 * words,
        "many_symbols": 10 * m["n_symbols"] > words,
        "repeated_lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "upper_case": 10 * m["n_upper"] > 4 * m["word_chars"],
        "word_length": (m["word_chars"] < 2 * words) | (m["word_chars"] > 20 * words),
        "stuttering": 10 * m["n_stutters"] > 3 * words,
    }


def with_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add the struct column `ledger`: the measurements of `text` and `failed`,
    the bits of the rules it fails.

    Measurements: `n_words`, `word_chars` (code points in words), `n_symbols`
    (characters of ``#*$%&|<>``), `n_lines` (lines with a word), `n_dup_lines`
    (those equal to an earlier one), `n_repeat_words` (words inside windows of
    eight words that occur twice or more), `n_upper` (capital letters) and
    `n_stutters` (words equal to the word before).
    """
    tmp = free_name(docs, "_work")
    col = F.col(tmp)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.btrim(whole, F.lit(BLANKS))
    has_word = lambda line: F.btrim(line, F.lit(BLANKS)) != ""
    # Each step is a projection of its own, so an array that a later lambda
    # reads is built once per row and not once per element.
    out = docs.withColumn(
        tmp,
        F.struct(
            F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("words"),
            F.filter(F.split(whole, "\n"), has_word).alias("lines"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        ),
    )
    words = col["words"]
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    out = out.withColumn(
        tmp,
        F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            col["n_symbols"].alias("n_symbols"),
            F.size(col["lines"]).cast("long").alias("n_lines"),
            (F.size(col["lines"]) - F.size(F.array_distinct(col["lines"]))).cast("long").alias("n_dup_lines"),
            col["n_upper"].alias("n_upper"),
            F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))).cast("long").alias("n_stutters"),
            F.transform(starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, WINDOW_WORDS))).alias("windows"),
        ),
    )
    # Windows in order of their hash: equal ones are neighbours. Most texts
    # repeat no window and skip the sort.
    windows = col["windows"]
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    by_hash = free_name(docs, "_by_hash")
    out = out.withColumn(
        by_hash,
        F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(none),
    )
    ordered = F.col(by_hash)
    same = lambda a, b: F.coalesce(a["h"] == F.get(ordered, b)["h"], F.lit(False))
    out = out.withColumn(
        by_hash,
        F.sort_array(F.transform(F.filter(ordered, lambda w, j: same(w, j - 1) | same(w, j + 1)), lambda w: w["i"])),
    )
    # A repeated window covers its eight words, less those that the next
    # repeated window covers too.
    reach = F.transform(ordered, lambda s, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(ordered, k + 1) - s, F.lit(WINDOW_WORDS))))
    out = out.withColumn(
        tmp,
        F.struct(
            *[col[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_upper", "n_stutters")],
            F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        ),
    )
    bits = [F.when(fails, F.lit(1 << RULES[rule])).otherwise(F.lit(0)).cast("long") for rule, fails in _failures(col).items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # The row number is always positive. It keeps the optimizer from rewriting a
    # later filter on the ledger in terms of the texts, with every step repeated.
    failed = F.when(F.monotonically_increasing_id() >= 0, failed)
    return out.withColumn(tmp, F.struct(f"{tmp}.*", failed.alias("failed"))).drop(by_hash).withColumnRenamed(tmp, ledger)


def passes(ledger: Column, policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger entry passes `policy`."""
    return ledger["failed"].bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledgers: DataFrame, ledger: str = "ledger", policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of `policy`: how many documents fail it, and how many it alone
    rejects (those that would return if the rule were dropped).

    The documents are first counted by bit pattern, at most one row per
    combination of rules; everything after that reads those few rows.
    """
    mask = policy_mask(policy)
    patterns = ledgers.groupBy(F.col(ledger)["failed"].bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r]).cast("long").alias("bit")) for r in POLICIES[policy]]))
    each = patterns.select("failed", "n", rules.alias("r"))
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias
    return each.groupBy("r.rule").agg(
        count(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)("n_failed"),
        count(F.col("failed") == F.col("r.bit"))("n_only_this"),
    )
