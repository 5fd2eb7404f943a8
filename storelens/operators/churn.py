"""Churn model and its evaluation.

The classifier is MLlib's random forest on the customer feature table. The
evaluation operators (ROC curve, AUC, confusion matrix, classification report,
score histogram, risk bands) take any table of (score, label) rows, so they
serve the forest's probabilities and any other score alike. They are exact
and distributed: cumulative counts come from range-partitioned running sums,
and the AUC numerator is summed as an exact integer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.functions.ranking import group_row_index, running_totals, tile_of_index
from storelens.functions.stats import equal_width_histogram

# The twenty inputs of the churn classifier, in model order.
CHURN_INPUTS = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "cancellations",
    "returns",
    "cancel_rate",
    "return_rate",
    "active_months",
    "revenue_per_month",
    "avg_categories_per_order",
    "session_count",
    "avg_session_min",
    "avg_pages",
    "devices_used",
    "conversion_rate",
    "tenure_days",
    "age",
    "total_shipping_paid",
    "order_spread",
)

CLASS_NAMES = ("Retained", "Churned")


def cancel_return_score(features: DataFrame) -> DataFrame:
    """A transparent churn-risk score in [0, 1]: the share of a shopper's
    orders that were cancelled or returned (cancel_rate + return_rate)."""
    return features.select("*", (F.col("cancel_rate") + F.col("return_rate")).alias("score"))


# The last 30 days before the snapshot can be forecast and checked.
FORECAST_FROM = dt.datetime(2024, 5, 31)


def label_next_orders(features: DataFrame, orders: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """`features` with churned = 1 for shoppers without an order of any status
    in the `days` days from `as_of` on."""
    coming = orders.where((F.col("order_date") >= F.lit(as_of)) & (F.col("order_date") < F.lit(as_of + dt.timedelta(days=days))))
    coming = coming.select("customer_id").distinct().withColumn("_ordered", F.lit(True))
    return features.join(coming, "customer_id", "left").withColumn("churned", F.col("_ordered").isNull().cast("int")).drop("_ordered")


# ---------------------------------------------------------------- split and fit


def stratified_split(labelled: DataFrame, label: str = "churned", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Assign each row to 'train' or 'test' so each class keeps its share.

    The test set holds ceil(test x n) rows; a class of size c gets floor or
    ceil of test x c rows, the extra rows going to the classes with the
    largest remainders. Within a class, rows are ordered by a seeded hash of
    customer_id, so the draw is repeatable and independent of row order and
    partitioning.
    """
    denom = round(1 / test)
    if abs(1 / denom - test) > 1e-12:
        raise ValueError("test must be 1/k for an integer k")
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    # One row per class: a tiny table, fine to rank in one task.
    everything = Window.partitionBy()
    by_remainder = Window.orderBy(F.col("_rem").desc(), F.col(label).asc())
    quota = (
        sizes.select(
            label,
            F.floor(F.col("_c") / denom).alias("_base"),
            (F.col("_c") % denom).alias("_rem"),
            F.floor((F.sum("_c").over(everything) + denom - 1) / denom).alias("_target"),
            F.sum(F.floor(F.col("_c") / denom)).over(everything).alias("_base_all"),
        )
        .withColumn("_rank", F.row_number().over(by_remainder))
        .select(
            label,
            (F.col("_base") + F.when(F.col("_rank") <= F.col("_target") - F.col("_base_all"), 1).otherwise(0)).alias(
                "_q"
            ),
        )
    )
    hashed = labelled.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ranked = group_row_index(hashed, [label], [F.col("_h").asc(), F.col("customer_id").asc()], "_i", "_n")
    return (
        ranked.join(F.broadcast(quota), label)
        .select(*labelled.columns, F.when(F.col("_i") < F.col("_q"), "test").otherwise("train").alias("split"))
    )


def class_weights(train: DataFrame, label: str = "churned") -> DataFrame:
    """Balanced weights n / (2 x class size), one row per class."""
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    n = F.sum("_c").over(Window.partitionBy())
    return sizes.select(label, (n.cast("double") / (F.lit(2.0) * F.col("_c"))).alias("weight"))


def train_churn(
    train: DataFrame,
    inputs: Sequence[str] = CHURN_INPUTS,
    label: str = "churned",
    trees: int = 300,
    depth: int = 8,
    min_leaf: int = 5,
    seed: int = 42,
) -> PipelineModel:
    """Random forest with balanced class weights on the given inputs.

    The fit keeps the node that each row has reached in each tree; otherwise
    every pass would walk all trees from the root again.
    """
    weighted = train.join(F.broadcast(class_weights(train, label)), label)
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    data = weighted.select(*inputs, F.col(label).cast("double").alias(label), "weight")
    return Pipeline(stages=[assembler, forest]).fit(data)


def score_churn(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Churn probability (class 1) and predicted class (probability >= 0.5)."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "customer_id",
        *keep,
        prob.alias("churn_probability"),
        (prob >= 0.5).cast("int").alias("predicted"),
    )


def feature_importance(model: PipelineModel, inputs: Sequence[str] = CHURN_INPUTS, k: int = 12) -> list[tuple]:
    """The k inputs with the largest impurity importance (normalised to sum 1),
    as (rank, feature, importance) tuples, ties by name."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    pairs = sorted(zip(inputs, (float(v) for v in values)), key=lambda p: (-p[1], p[0]))[:k]
    return [(i + 1, name, value) for i, (name, value) in enumerate(pairs)]


# ---------------------------------------------------------------- evaluation


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "churned") -> DataFrame:
    """False and true positive rate for every distinct score threshold t (rows
    with score >= t predicted positive), plus the (NULL, 0, 0) start point.
    Collinear points are kept."""
    run = running_totals(_score_counts(scored, score, label), [F.col(score).desc()], ["pos", "neg"])
    points = run.select(
        F.col(score).cast("double").alias("threshold"),
        ratio("neg_cum", "neg_all").alias("fpr"),
        ratio("pos_cum", "pos_all").alias("tpr"),
    )
    start = scored.agg(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(points)


def roc_auc(scored: DataFrame, score: str = "score", label: str = "churned") -> DataFrame:
    """Probability that a random positive outranks a random negative, ties
    counting one half; NULL when a class is empty."""
    run = running_totals(_score_counts(scored, score, label), [F.col(score).desc()], ["pos", "neg"])
    # Twice the Mann-Whitney count, kept as an exact integer.
    twice = F.col("neg") * (F.lit(2) * (F.col("pos_cum") - F.col("pos")) + F.col("pos"))
    agg = run.agg(
        F.sum(twice.cast("decimal(38,0)")).alias("_num2"),
        F.max("pos_all").alias("positives"),
        F.max("neg_all").alias("negatives"),
    )
    return agg.select(
        F.try_divide(
            F.col("_num2").cast("double"),
            F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double"),
        ).alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
    )


def confusion_matrix(scored: DataFrame, predicted: str = "predicted", label: str = "churned") -> DataFrame:
    """Counts of actual by predicted class; always the four cells."""
    counts = scored.agg(
        *[
            F.count_if((F.col(label) == a) & (F.col(predicted) == p)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.selectExpr(
        "stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) AS (actual, predicted, customers)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("customers").cast("long"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and
    support-weighted averages; an undefined ratio is 0."""
    def cell(a: int, p: int) -> F.Column:
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("customers")))

    wide = confusion.agg(
        F.coalesce(cell(0, 0), F.lit(0)).alias("tn"),
        F.coalesce(cell(0, 1), F.lit(0)).alias("fp"),
        F.coalesce(cell(1, 0), F.lit(0)).alias("fn"),
        F.coalesce(cell(1, 1), F.lit(0)).alias("tp"),
    )

    def safe(n, d):
        return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    f0 = safe(F.lit(2.0) * p0 * r0, p0 + r0)
    f1 = safe(F.lit(2.0) * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    acc = safe(tp + tn, total)

    def wavg(a: F.Column, b: F.Column) -> F.Column:
        return safe(a * s0.cast("double") + b * s1.cast("double"), total)

    m = wide.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        acc.alias("acc"), total.alias("n"),
        ((p0 + p1) / 2).alias("mp"), ((r0 + r1) / 2).alias("mr"), ((f0 + f1) / 2).alias("mf"),
        wavg(p0, p1).alias("wp"), wavg(r0, r1).alias("wr"), wavg(f0, f1).alias("wf"),
    )
    return m.selectExpr(
        f"stack(5, '{CLASS_NAMES[0]}', p0, r0, f0, s0, '{CLASS_NAMES[1]}', p1, r1, f1, s1, "
        "'accuracy', acc, acc, acc, n, 'macro avg', mp, mr, mf, n, 'weighted avg', wp, wr, wf, n) "
        "AS (label, precision, recall, f1, support)"
    ).select("label", "precision", "recall", "f1", F.col("support").cast("long"))


def score_histogram(scored: DataFrame, score: str = "score", label: str = "churned", bins: int = 40) -> DataFrame:
    """Equal-width histogram of the score per true class, each over its own range."""
    hist = equal_width_histogram(scored, score, bins, [label], count_col="customers")
    return hist.select(F.col(label).cast("int").alias(label), F.col("bin").cast("int"), "bin_start", "bin_end", "customers")


RISK_BANDS = (("Low", 0.0, 0.3), ("Medium", 0.3, 0.6), ("High", 0.6, 1.0))


def risk_band(score: F.Column, include_lowest: bool = False) -> F.Column:
    """Right-closed bands (0, .3], (.3, .6], (.6, 1]; a score of exactly 0 is
    in no band unless `include_lowest`."""
    expr = None
    for i, (name, lo, hi) in enumerate(RISK_BANDS):
        low_ok = (score >= lo) if (include_lowest and i == 0) else (score > lo)
        cond = low_ok & (score <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def churn_risk_bands(scored: DataFrame, score: str = "score", include_lowest: bool = False) -> DataFrame:
    """Shoppers, mean monetary value and mean recency per non-empty band; with
    `include_lowest`, a score of exactly 0 counts as Low."""
    banded = scored.select(risk_band(F.col(score), include_lowest).alias("band"), "monetary", "recency_days").where(
        F.col("band").isNotNull()
    )
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("customers"),
        ratio(F.sum(F.col("monetary").cast("decimal(28,2)")), F.count("monetary")).alias("avg_monetary"),
        ratio(F.sum("recency_days"), F.count("recency_days")).alias("avg_recency"),
    )


def revenue_at_risk(scored: DataFrame, score: str = "score", above: float = 0.6) -> DataFrame:
    """Shoppers whose score exceeds `above` and their total monetary value."""
    return scored.agg(
        F.count_if(F.col(score) > above).alias("high_risk_customers"),
        F.coalesce(
            F.sum(F.when(F.col(score) > above, F.col("monetary").cast("decimal(28,2)"))), F.lit(0)
        ).cast("double").alias("revenue_at_risk"),
    )


def fold_of(labelled: DataFrame, label: str = "churned", folds: int = 5) -> DataFrame:
    """Stratified, unshuffled folds: within each class, rows ordered by
    customer_id are cut into `folds` consecutive parts (larger parts first).

    The rows are dealt out by customer_id again, so that each task has its
    share of every fold and class. Rows with similar inputs come next to each
    other: they take the same way through the trees, which speeds up the fits.
    """
    ranked = group_row_index(labelled, [label], [F.col("customer_id").asc()], "_i", "_n", few_groups=True)
    folded = ranked.withColumn("fold", tile_of_index("_i", "_n", folds)).drop("_i", "_n")
    inputs = [c for c in CHURN_INPUTS if c in labelled.columns]
    return folded.repartition("customer_id").sortWithinPartitions(*inputs, label)


# ---------------------------------------------------------------- reference SQL for the cancel-return score

_SCORED_SQL = """(SELECT customer_id, monetary, recency_days, CAST(recency_days > 30 AS INTEGER) AS churned,
   cancel_rate + return_rate AS s, CAST(cancel_rate + return_rate >= 0.5 AS INTEGER) AS predicted
 FROM ({features}))"""


def _scored_sql() -> str:
    from storelens.operators.features import CUSTOMER_FEATURES_SQL

    return _SCORED_SQL.format(features=CUSTOMER_FEATURES_SQL)


ROC_CURVE_SQL = f"""
WITH sc AS {_scored_sql()},
g AS (SELECT s, count(*) FILTER (WHERE churned = 1) AS pos, count(*) FILTER (WHERE churned = 0) AS neg FROM sc GROUP BY s),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn,
             sum(pos) OVER () AS tp, sum(neg) OVER () AS tn FROM g)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT s, CAST(cn AS DOUBLE) / NULLIF(CAST(tn AS DOUBLE), 0), CAST(cp AS DOUBLE) / NULLIF(CAST(tp AS DOUBLE), 0) FROM c
"""

ROC_AUC_SQL = f"""
WITH sc AS {_scored_sql()},
p AS (SELECT s FROM sc WHERE churned = 1), n AS (SELECT s FROM sc WHERE churned = 0)
SELECT (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) FROM p, n)
         / NULLIF(CAST((SELECT count(*) FROM p) AS DOUBLE) * (SELECT count(*) FROM n), 0) AS auc,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS positives, CAST((SELECT count(*) FROM n) AS BIGINT) AS negatives
"""

CONFUSION_MATRIX_SQL = f"""
WITH sc AS {_scored_sql()},
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(count(sc.customer_id) AS BIGINT) AS customers
FROM g LEFT JOIN sc ON sc.churned = g.actual AND sc.predicted = g.predicted GROUP BY g.actual, g.predicted
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH sc AS {_scored_sql()},
c AS (SELECT count(*) FILTER (WHERE churned = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE churned = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE churned = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE churned = 1 AND predicted = 1) AS tp FROM sc),
m AS (SELECT tn, fp, fn, tp,
  coalesce(CAST(tn AS DOUBLE) / NULLIF(CAST(tn + fn AS DOUBLE), 0), 0.0) AS p0, coalesce(CAST(tn AS DOUBLE) / NULLIF(CAST(tn + fp AS DOUBLE), 0), 0.0) AS r0,
  coalesce(CAST(tp AS DOUBLE) / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0.0) AS p1, coalesce(CAST(tp AS DOUBLE) / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0.0) AS r1,
  tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, coalesce(2.0 * p0 * r0 / NULLIF(p0 + r0, 0), 0.0) AS f0, coalesce(2.0 * p1 * r1 / NULLIF(p1 + r1, 0), 0.0) AS f1,
             coalesce(CAST(tp + tn AS DOUBLE) / NULLIF(CAST(s0 + s1 AS DOUBLE), 0), 0.0) AS acc, s0 + s1 AS n FROM m)
SELECT 'Retained' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'Churned', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(CAST(n AS DOUBLE), 0), 0.0),
  coalesce((r0 * s0 + r1 * s1) / NULLIF(CAST(n AS DOUBLE), 0), 0.0), coalesce((f0 * s0 + f1 * s1) / NULLIF(CAST(n AS DOUBLE), 0), 0.0),
  CAST(n AS BIGINT) FROM f
"""


def _histogram_by_class_sql() -> str:
    from storelens.functions.sqltext import histogram_sql

    return histogram_sql(f"{_scored_sql()} sc", "s", 40, "churned", "customers")


SCORE_HISTOGRAM_SQL = f"""
WITH h AS ({_histogram_by_class_sql()})
SELECT CAST(churned AS INTEGER) AS churned, bin, bin_start, bin_end, customers FROM h
"""

CHURN_RISK_BANDS_SQL = f"""
WITH sc AS {_scored_sql()},
b AS (SELECT CASE WHEN s > 0 AND s <= 0.3 THEN 'Low' WHEN s > 0.3 AND s <= 0.6 THEN 'Medium'
                  WHEN s > 0.6 AND s <= 1.0 THEN 'High' END AS band, monetary, recency_days FROM sc)
SELECT band, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CAST(monetary AS DECIMAL(28,2))) AS DOUBLE) / count(monetary) AS avg_monetary,
       CAST(sum(recency_days) AS DOUBLE) / count(recency_days) AS avg_recency
FROM b WHERE band IS NOT NULL GROUP BY band
"""

REVENUE_AT_RISK_SQL = f"""
WITH sc AS {_scored_sql()}
SELECT CAST(count(*) FILTER (WHERE s > 0.6) AS BIGINT) AS high_risk_customers,
       CAST(coalesce(sum(CAST(monetary AS DECIMAL(28,2))) FILTER (WHERE s > 0.6), 0) AS DOUBLE) AS revenue_at_risk
FROM sc
"""


def cross_validate(folded: DataFrame, folds: int = 5, **fit_args) -> DataFrame:
    """Fit on all folds but one and score the held-out fold, for each fold:
    fold, held-out rows and AUC, with the mean and population deviation of
    the AUCs on every row. Each fit is a distributed MLlib job."""
    per_fold = []
    for f in range(1, folds + 1):
        model = train_churn(folded.where(F.col("fold") != f), **fit_args)
        held = score_churn(model, folded.where(F.col("fold") == f), keep=["churned"])
        auc = roc_auc(held, score="churn_probability")
        per_fold.append(auc.select(F.lit(f).alias("fold"), (F.col("positives") + F.col("negatives")).alias("test_rows"), "auc"))
    out = per_fold[0]
    for part in per_fold[1:]:
        out = out.unionByName(part)
    # One row per fold: a tiny table.
    everything = Window.partitionBy()
    return out.select(
        F.col("fold").cast("int"),
        F.col("test_rows").cast("long"),
        "auc",
        F.avg("auc").over(everything).alias("mean_auc"),
        F.stddev_pop("auc").over(everything).alias("std_auc"),
    )
