"""Evaluation of churn scores: exact and approximate ROC AUC, the ROC
curve and confusion counts, as DataFrame aggregates.

Exact AUC with ties counting half is
    sum over scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N).
The scores are first grouped (a partial aggregate), then cut into score
ranges at approximate quantiles; cumulative negatives inside a range come
from a window over that range only, and the totals of earlier ranges from
a window over the few range totals.  No step puts all scores in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.operators.sizing import cut_lineage

RANGES = 64
BINS_PER_STEP = 256  # of the log-odds


def score_counts(scored: DataFrame, score: str = "score", label: str = "label", by: tuple = (), weight: str | None = None) -> DataFrame:
    """Positives and negatives per distinct score (per group of `by`).  `weight` names
    a column that says how many rows a row stands for."""
    n, zero = F.col(weight) if weight else F.lit(1), F.lit(0)
    return scored.groupBy(*by, F.col(score).cast("double").alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, n).otherwise(zero)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0, n).otherwise(zero)).cast("bigint").alias("neg"))


def _with_cumulative(counts: DataFrame, by: tuple = (), ranges: int = RANGES) -> DataFrame:
    """Adds neg_below / pos_below: negatives and positives at strictly lower
    scores of the same group, and neg_above / pos_above at strictly higher
    scores."""
    cuts = sorted(set(counts.approxQuantile("s", [i / ranges for i in range(1, ranges)], 0.001)))
    b = _bucketize(counts, "s", cuts, "b")
    totals = b.groupBy(*by, "b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    ordered = Window.partitionBy(*by).orderBy("b")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "b",
        F.sum("bp").over(whole).alias("pos_total"),
        F.sum("bn").over(whole).alias("neg_total"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("off_neg_below"),
        F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("off_pos_below"))
    w = Window.partitionBy(*by, "b").orderBy("s")
    lower = w.rowsBetween(Window.unboundedPreceding, -1)
    local = b.select(
        *by, "b", "s", "pos", "neg",
        F.coalesce(F.sum("neg").over(lower), F.lit(0)).alias("ln"),
        F.coalesce(F.sum("pos").over(lower), F.lit(0)).alias("lp"))
    # `offsets` holds one row per group and score range.
    neg_below, pos_below = F.col("ln") + F.col("off_neg_below"), F.col("lp") + F.col("off_pos_below")
    return local.join(F.broadcast(offsets), [*by, "b"]).select(
        *by, "s", "pos", "neg", neg_below.alias("neg_below"), pos_below.alias("pos_below"),
        (F.col("neg_total") - neg_below - F.col("neg")).alias("neg_above"),
        (F.col("pos_total") - pos_below - F.col("pos")).alias("pos_above"),
        "pos_total", "neg_total")


def _auc_expr() -> F.Column:
    return F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                  F.col("num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", weight: str | None = None) -> DataFrame:
    """One row: exact roc_auc (ties half; NULL when a class is absent),
    n_pos, n_neg; `weight` as in `score_counts`."""
    cum = _with_cumulative(cut_lineage(score_counts(scored, score, label, weight=weight)))
    agg = cum.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("num"),
                  F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"))
    # A global aggregate always yields one row; empty input gives NULL sums.
    agg = agg.select(F.coalesce("num", F.lit(0.0)).alias("num"),
                     F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                     F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"))
    return agg.select(_auc_expr().alias("roc_auc"), "n_pos", "n_neg")


def grouped_roc_auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
                    weight: str | None = None) -> DataFrame:
    """Exact roc_auc, n_pos and n_neg per group of `by`; `weight` as in `score_counts`."""
    cum = _with_cumulative(cut_lineage(score_counts(scored, score, label, tuple(by), weight)), tuple(by))
    agg = cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("num"),
        F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"))
    return agg.select(*by, _auc_expr().alias("roc_auc"), "n_pos", "n_neg")


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "label", error: float = 0.01) -> DataFrame:
    """One row: roc_auc within a relative `error`, and exact n_pos and n_neg.

    One pass counts both labels in a histogram that tasks build for themselves and
    Spark adds up.  Its bins are narrow where scores crowd, near 0 and 1.  Pairs in a
    common bin count as ties, so they also tell how far the result can be off; where
    that is more than `error`, the exact query runs."""
    s = F.col(score).cast("double")
    place = (F.when(s <= 0, -1000 - F.log1p(-s)).when(s >= 1, 1000 + F.log(s)).otherwise(F.log(s / (1 - s))))
    bins = scored.groupBy(F.floor(BINS_PER_STEP * place).alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    below = F.coalesce(F.sum("neg").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = (bins.withColumn("below", below)  # the number of bins does not depend on that of scores
             .agg(F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)).alias("num"), F.sum("pos").alias("n_pos"),
                  F.sum("neg").alias("n_neg"), F.sum(F.col("pos") * F.col("neg") / 2).alias("open")).first())
    if found.num and found.open > error * (found.num - found.open):
        return roc_auc(scored, score, label)
    n_pos, n_neg = found.n_pos or 0, found.n_neg or 0
    auc = found.num / (n_pos * n_neg) if n_pos and n_neg else None
    return scored.sparkSession.createDataFrame([(auc, n_pos, n_neg)], "roc_auc double, n_pos bigint, n_neg bigint")


def _bucketize(df: DataFrame, col: str, cuts: list[float], out: str) -> DataFrame:
    """Index of the score range holding `col`, from the sorted cut points
    (a JVM-side binary search)."""
    splits = [float("-inf"), *[c for c in cuts if c not in (float("-inf"), float("inf"))], float("inf")]
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score s: tpr and fpr of the rule score >= s
    (NULL when that class is absent)."""
    out = _with_cumulative(cut_lineage(score_counts(scored, score, label)))
    tpr = F.when(F.col("pos_total") > 0, (F.col("pos") + F.col("pos_above")) / F.col("pos_total"))
    fpr = F.when(F.col("neg_total") > 0, (F.col("neg") + F.col("neg_above")) / F.col("neg_total"))
    return out.select(F.col("s").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def confusion_counts(scored: DataFrame, prediction: str = "prediction", label: str = "label",
                     weight: str | None = None) -> DataFrame:
    """One row of the four confusion counts (0 when a class is absent); `weight` as in
    `score_counts`."""
    p, y, n, zero = F.col(prediction), F.col(label), F.col(weight) if weight else F.lit(1), F.lit(0)
    kinds = {"true_positive": (1, 1), "true_negative": (0, 0), "false_positive": (1, 0), "false_negative": (0, 1)}
    return scored.agg(*(F.coalesce(F.sum(F.when((p == guess) & (y == truth), n)), zero).cast("bigint").alias(name)
                        for name, (guess, truth) in kinds.items()))


def evaluate(scored: DataFrame, label: str, proba: str = "pred_proba", prediction: str = "prediction",
             weight: str | None = None) -> DataFrame:
    """The five run metrics in one row: roc_auc and the confusion counts; `weight` as in
    `score_counts`."""
    auc = roc_auc(scored, proba, label, weight).select("roc_auc")
    counts = confusion_counts(scored, prediction, label, weight)
    return auc.join(counts, F.lit(True)).select("roc_auc", "true_positive", "true_negative",
                                                "false_positive", "false_negative")
