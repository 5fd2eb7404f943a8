"""Quality classifier trained from overlapping weak labellers.

Heuristic labellers each notice one kind of bad text, and reviewers have judged
some documents. None is always right, and no document has a sure label. From how
often the votes agree, expectation-maximisation estimates how reliable each
labeller is, how many documents are bad, and how likely each one is. Those probabilities train a
linear scorer over hashed words, which then judges every document, also those
no labeller voted on.

The fit uses at most about `FIT_ROWS` documents, drawn by a hash of their id: up
to half are reviewed ones, however few of all documents that is. Scoring is one
pass over all documents without a shuffle.

Defined results: a null text is scored like an empty one; repeated rows get
equal scores; documents without a review have none; an empty table gives an
empty result; without votes for both classes nothing is learnt and every document is
kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import BLANKS, free_name
from storelens.llm.quality_rules import RULES, with_ledger
from storelens.session import materialize

FIT_ROWS = 20_000
HASH_SIZE = 1 << 17
REGULARISATION = 1e-4

# Words of personal attack in English. A document with one of them gets a vote.
ATTACKS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

# Each of these rules votes "bad" when it fails and is silent otherwise.
VOTING_RULES = ("repeated_windows", "many_symbols", "repeated_lines", "upper_case", "stuttering")
LABELLERS = (*VOTING_RULES, "attacks", "reviewed")

# How often a reviewer is right. Votes alone cannot tell a reviewer's slip from
# a bad document that no rule notices.
REVIEW_ACCURACY = 0.99

# Share of invented votes that keeps the estimated rates inside 0 and 1.
INVENTED = 1e-4


class Labellers(NamedTuple):
    """What labellers do about each class of documents: good ones first, then
    the kinds of bad ones.

    `shares` holds the share of each class, and `rates[c][l][o]` how often
    labeller l gives outcome o (0 good, 1 bad, 2 silent) on class c.
    """

    shares: np.ndarray
    rates: np.ndarray

    def chances(self, votes: np.ndarray) -> np.ndarray:
        """How likely documents with these outcomes, one row each, are of each class."""
        seen = np.log(self.shares)[:, None] + np.log(self.rates)[:, np.arange(votes.shape[1]), votes].sum(axis=2)
        found = np.exp(seen - seen.max(axis=0))
        return (found / found.sum(axis=0)).T

    def accuracies(self) -> np.ndarray:
        """How often each labeller is right when it votes."""
        right = np.r_[self.rates[:1, :, 0], self.rates[1:, :, 1]]
        return self.shares @ right / (self.shares @ self.rates[:, :, :2].sum(axis=2))


def outcomes(patterns: Iterable[tuple[int | None, ...]]) -> np.ndarray:
    """Patterns of votes as an array, one row each, with 2 for silence."""
    return np.array([[2 if v is None else v for v in p] for p in patterns])


def fit_labellers(patterns: Mapping[tuple[int | None, ...], float], known: Mapping[int, float] | None = None) -> Labellers:
    """Estimate the labellers from how often each pattern of votes (1 bad, 0
    good, None silent) occurs, by expectation-maximisation.

    Silence is an outcome with its own rate. A labeller that never says good is
    a specialist: it looks for one kind of bad document and is silent on the
    others, so each specialist gets a kind of its own, and one more kind holds
    what none of them looks for. `known` gives accuracies, by place, that are
    known beforehand. Only the shares of the patterns count: ten times the rows
    give the same result.
    """
    votes, share = outcomes(patterns), np.array(list(patterns.values()), float)
    share /= share.sum()
    cast = np.eye(3)[votes]
    noticed = (votes == 1)[:, ~(votes == 0).any(axis=0)]
    kinds = np.c_[noticed, ~noticed.any(axis=1)]
    # Starts from the majority of the votes.
    bad = np.where((votes == 1).sum(axis=1) > (votes == 0).sum(axis=1), 0.9, 0.1)[:, None]
    chances = np.c_[1 - bad, bad * kinds / kinds.sum(axis=1, keepdims=True)]
    while True:
        weights = share[:, None] * chances
        totals = weights.sum(axis=0) + INVENTED
        rates = (np.einsum("pc,plo->clo", weights, cast) + INVENTED / 3) / totals[:, None, None]
        for labeller, accuracy in (known or {}).items():
            voted = rates[:, labeller, :2].sum(axis=1)
            rates[:, labeller, 0], rates[:, labeller, 1] = voted * (1 - accuracy), voted * accuracy
            rates[0, labeller, :2] = rates[0, labeller, 1::-1]
        found = Labellers(totals / totals.sum(), rates)
        new = found.chances(votes)
        if np.abs(new - chances).max() < 1e-6:
            return found
        chances = new


def _features(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add the hashed features: words, shapes of words (letters as one letter,
    so ``wow***`` becomes ``a***``) and how varied the words are."""
    words = free_name(docs, "_words")
    trimmed = F.btrim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(BLANKS))
    shapes = F.regexp_replace(F.regexp_replace(F.regexp_replace(trimmed, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), r"\d+", "0")
    split = lambda c, between: F.array_distinct(F.split(c, between))
    out = docs.withColumn(words, F.struct(split(F.lower(trimmed), r"[^\p{L}\d]+").alias("distinct"), F.regexp_count(trimmed, F.lit(r"[ \t-\r]+")).alias("n")))
    distinct, n = F.col(words)["distinct"], F.col(words)["n"] + 1
    variety = F.concat(F.lit("variety "), F.floor(10 * F.size(distinct) / n).cast("string"), F.lit(" of "), F.floor(F.log10(n)).cast("string"))
    out = out.withColumn(words, F.concat(distinct, F.transform(split(shapes, r"[ \t-\r]+"), lambda s: F.concat(F.lit("shape "), s)), F.array(variety)))
    return HashingTF(numFeatures=HASH_SIZE, binary=True, inputCol=words, outputCol=into).transform(out).drop(words)


def with_votes(docs: DataFrame, reviews: DataFrame) -> DataFrame:
    """`doc_id`, `text` and the array `votes` of `docs`, in the order of `LABELLERS`.

    `reviews` has `doc_id`, `quality` and `toxic`; good means quality 1 and not toxic.
    """
    judged = reviews.groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("reviewed"))
    docs = with_ledger(docs.select("doc_id", "text")).join(judged, "doc_id", "left")
    rules = [F.col("ledger")["failed"].bitwiseAND(F.lit(1 << RULES[r]))!= 0 for r in VOTING_RULES]
    attacks = F.lower("text").rlike(rf"\b(?:{'|'.join(ATTACKS)})\b")
    return docs.select("doc_id", "text", F.array(*[F.when(c, 1) for c in (*rules, attacks)], "reviewed").alias("votes"))


def _draw(docs: DataFrame, rows: int) -> tuple[DataFrame, float]:
    """About `rows` of `docs`, drawn by a hash of their id, and their share."""
    share = min(1.0, rows / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000_000)) < F.lit(share * 1_000_000_000)), share


def fit(docs: DataFrame, reviews: DataFrame, rows: int = FIT_ROWS) -> tuple[Labellers | None, LogisticRegressionModel | None]:
    """The labellers and the scorer, from about `rows` documents of `docs`: up to
    half of them reviewed, the others not."""
    texts, ids = docs.select("doc_id", "text"), reviews.select("doc_id").distinct()
    parts = [_draw(texts.join(ids, "doc_id", how), rows // 2) for how in ("left_semi", "left_anti")]
    # Each row stands for as many documents as its part was thinned by.
    voted = materialize(reduce(DataFrame.union, [with_votes(part, reviews).withColumn("stands_for", F.lit(1 / share)) for part, share in parts]))
    # At most 3 to the number of labellers, whatever the data size.
    patterns = {tuple(r["votes"]): r["n"] for r in voted.groupBy("votes").agg(F.sum("stands_for").alias("n")).collect()}
    if not patterns:
        return None, None
    labellers = fit_labellers(patterns, {LABELLERS.index("reviewed"): REVIEW_ACCURACY})
    chances = (1 - labellers.chances(outcomes(patterns))[:, 0]).tolist()
    if len({c > 0.5 for c in chances}) < 2:
        return labellers, None
    table = docs.sparkSession.createDataFrame(list(zip(map(list, patterns), chances, strict=True)), "pattern array<int>, bad double")
    labelled = voted.join(F.broadcast(table), F.to_json("votes") == F.to_json("pattern"))
    labelled = labelled.select("text", (F.col("bad") <= 0.5).cast("double").alias("label"), F.abs(2 * F.col("bad") - 1).alias("sure"))
    scorer = LogisticRegression(weightCol="sure", regParam=REGULARISATION, maxIter=100, standardization=False)
    return labellers, scorer.fit(_features(labelled, "text", "features"))


def classify(docs: DataFrame, reviews: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """`doc_id`, `score` (how likely the text is good) and `kept` for every document."""
    _, model = fit(docs, reviews, rows)
    texts = docs.select("doc_id", "text")
    if model is None:
        return texts.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    scored = model.transform(_features(texts, "text", "features"))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score")).withColumn("kept", F.col("score") >= 0.5)
