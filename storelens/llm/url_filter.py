"""Web addresses accepted or blocked by rules and by character models.

A short list of rules decides the addresses it names. They also show what
accepted and blocked addresses look like: one Markov model over characters is
trained on each kind. A character's chance is taken from the longest run of
characters before it and smoothed with that from shorter runs. An address no
rule names is blocked if the blocked model explains it better than the accepted
one, by more per character than a limit allows.

Both models learn from every address under a rule. For the limit, the hosts are
dealt to two halves, and every accepted address is judged by what the other
half teaches: at most `FALSE_BLOCKS` of them would be blocked.

Counts lie in tables of `SLOTS` numbers, so what is sent to the tasks has one
size whatever the data. Every address is judged in one scan without a shuffle.

Defined results: a null address, or one without `://`, has an empty host and
path and is allowed; repeated rows get equal results; without addresses of both
kinds nothing is learnt and all that no rule names is allowed; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.stats import exact_quantiles
from storelens.llm.hashing import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FALSE_BLOCKS = 0.01
# A character is judged by up to this many characters before it.
ORDER = 5
SLOTS = 1 << 21
# How many sightings the chance from the next shorter run counts for.
SMOOTHING = 2.0
BEFORE, AFTER = "\x02" * ORDER, "\x03"


class Rule(NamedTuple):
    """Allows or blocks the paths of a host and its subdomains that start with `path`."""

    verdict: str
    host: str
    path: str


def address_parts(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of an address."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def places(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each character of `texts` is counted: the table places of the 0 to
    `ORDER` characters before it, those of the same runs with the character
    itself, and the number of its text. The end of a text is a character too."""
    codes = np.frombuffer("".join(f"{BEFORE}{t}{AFTER}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(t) + ORDER + 1 for t in texts], np.int64)
    offset = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(offset >= ORDER)
    run, before, whole = np.zeros(len(at), np.uint64), [], []
    for length in range(ORDER + 1):
        if length:
            run = mix(run + codes[at - length] + np.uint64(1))
        here = mix(run + np.uint64(length << 32))
        before.append(here % np.uint64(SLOTS))
        whole.append(mix(here + codes[at] + np.uint64(1)) % np.uint64(SLOTS))
    return np.array(before, np.int64), np.array(whole, np.int64), np.repeat(np.arange(len(texts)), sizes)[at]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The table entries of one task's training texts."""
    counts = np.zeros(4 * SLOTS, np.int64)
    for batch in batches:
        table = batch["table"].to_numpy().astype(np.int64)
        before, whole, text = places(batch["address"].to_pylist())
        slots, n = np.unique(np.concatenate([before, whole]) + SLOTS * table[text], return_counts=True)
        counts[slots] += n
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def odds_per_character(texts: Sequence[str], counts: np.ndarray) -> np.ndarray:
    """How much better the blocked model explains each text than the accepted
    one: the difference of their log-likelihoods, divided by the length."""
    if not texts:
        return np.zeros(0)
    before, whole, text = places(texts)
    logs = []
    for table in counts:
        chance = np.full(len(text), 1 / 128)
        for b, w in zip(before, whole, strict=True):
            # Other runs may share a place, which never makes a chance exceed 1.
            chance = np.minimum(1.0, (table[w] + SMOOTHING * chance) / (table[b] + SMOOTHING))
        logs.append(np.log(chance))
    return np.bincount(text, logs[1] - logs[0], len(texts)) / np.bincount(text, minlength=len(texts))


def _with_odds(rows: DataFrame, counts: Broadcast) -> DataFrame:
    """`rows` with `odds` filled in from their `address`."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = odds_per_character(batch["address"].to_pylist(), counts.value)
            yield batch.set_column(batch.schema.get_field_index("odds"), "odds", pa.array(odds, pa.float64()))

    return rows.withColumn("odds", F.lit(None).cast("double")).mapInArrow(judge, rows.withColumn("odds", F.lit(None).cast("double")).schema)


def fit(ruled: DataFrame) -> tuple[Broadcast, float] | None:
    """The counts of both models and the limit, from `ruled` with columns `host`,
    `address` and `blocked`. Without addresses of both kinds there is no model."""
    if ruled.select("blocked").distinct().count() < 2:
        return None
    halved = ruled.withColumn("half", F.pmod(F.xxhash64("host", F.lit("half")), F.lit(2)).cast("int"))
    entries = halved.select("address", (2 * F.col("half") + F.col("blocked").cast("int")).alias("table")).mapInArrow(_count, "slot long, n long")
    entries = entries.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(4 * SLOTS, np.int64)
    counts[entries["slot"].to_numpy()] = entries["n"].to_numpy()
    halves = counts.reshape(2, 2, SLOTS)
    # Every machine keeps what is shared on its disk, so numbers take no more bytes than the largest needs.
    share = lambda table: ruled.sparkSession.sparkContext.broadcast(table.astype(np.min_scalar_type(table.max())))
    taught = [share(halves[1 - h]) for h in (0, 1)]
    first, second = (_with_odds(halved.where(~F.col("blocked") & (F.col("half") == h)).select("address"), taught[h]) for h in (0, 1))
    limit = exact_quantiles(first.union(second).select("odds"), "odds", [1 - FALSE_BLOCKS], ["limit"]).first()
    for table in taught:
        table.destroy()
    # An address the accepted model explains better is never blocked.
    return share(halves.sum(axis=0)), max(0.0, limit["limit"])


def judge_addresses(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """`page_id`, `host`, `path`, the `rule` that decides, the `verdict` (allow
    or block) and the models' `odds` of every row."""
    host, path = address_parts(F.col(f"`{url}`"))
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("ruled", rule_of(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    known = rows.where(F.col("ruled").isNotNull()).select("host", "address", (F.col("ruled.verdict") == "block").alias("blocked"))
    model = fit(known)
    if model is None:
        rows, limit = rows.withColumn("odds", F.lit(0.0)), 0.0
    else:
        rows, limit = _with_odds(rows, model[0]), model[1]
    learnt = F.when((F.col("odds") > limit) & (F.col("address") != ""), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", learnt).alias("verdict"), "odds")
