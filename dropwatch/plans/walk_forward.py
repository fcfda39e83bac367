"""Boosted models of many days in one go: the report's history, the choice of
settings, and the correction of predicted chances against known outcomes.

Every model learns from the days before a cut-off of its own.  The feature rows
are counted once per cell and day; each training set is a sum over those counts,
and Spark fits the models side by side.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions import round2
from dropwatch.operators.boosting import fit_boosted, score_boosted
from dropwatch.operators.cells import cell, cell_counts, grid_steps
from dropwatch.operators.cleaning import exclude_users, staff_ids
from dropwatch.operators.features import SplitError
from dropwatch.operators.metrics import grouped_roc_auc
from dropwatch.operators.models import TrainingError
from dropwatch.operators.ranking import rank_within
from dropwatch.operators.sizing import cut_lineage, held, small_side
from dropwatch.plans.pipeline import CoursePipeline

# No label looks farther ahead than this many observed days.
LABEL_DAYS = 14


def counts_before(placed: DataFrame, cutoffs: list[dt.date], label: str) -> DataFrame:
    """`cell_counts` of one training set per cut-off (`before`), which holds the
    rows of all earlier days.  A cell's days are bounded by the length of the
    course, so they fit one row."""
    days = (cell_counts(placed, ["day"], label).groupBy("cell")
            .agg(F.collect_list(F.struct("day", "rows", "ones")).alias("days")))
    sets = days.withColumn("before", F.explode(F.array(*map(F.lit, cutoffs))))
    earlier = F.filter("days", lambda d: d["day"] < F.col("before"))

    def total(name: str) -> F.Column:
        return F.aggregate(earlier, F.lit(0).cast("long"), lambda s, d: s + d[name]).alias(name)

    return sets.select("before", "cell", total("rows"), total("ones")).where("rows > 0")


def observed_days(pipeline: CoursePipeline) -> list[dt.date]:
    """All observed days in order; one value per calendar day of the course."""
    return [r.day for r in pipeline.calendar.select("day").orderBy("day").collect()]


def settled_before(days: list[dt.date], day: dt.date, gap: int = LABEL_DAYS) -> dt.date:
    """The cut-off for a model that is tested on `day`: at least `gap` observed days
    lie between the last training day and the tested one, so that no training
    label looks at it.  Fails when `day` is not an observed day."""
    if day not in days:
        raise SplitError(f"{day.isoformat()} is not an observed day: no cleaned attempt on it")
    return days[max(0, days.index(day) - gap)]


def _placed(features: DataFrame, inputs: list[str]) -> DataFrame:
    return features.withColumn("cell", cell(inputs, grid_steps(features, inputs)))


def risk_report_history(pipeline: CoursePipeline, gradebook_exports: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The at-risk report of every observed day from `start` to `end`: `day`,
    `user_id` as text, `total`, `pred_proba` and `rank` within the day.

    Each day has a model of its own, trained on the days before it, and the
    gradebook of the latest export until then; days before the first export have no
    rows.  Learners without a feature row on the day, and all learners of a day
    whose earlier rows carry one label only, get a chance of 0."""
    p = pipeline.params
    days = [day for day in observed_days(pipeline) if start <= day <= end]
    exported = sorted(r.export_day for r in gradebook_exports.select("export_day").distinct().collect())
    latest = [(day, exported[bisect_right(exported, day) - 1]) for day in days if exported and exported[0] <= day]
    spark = gradebook_exports.sparkSession
    schema = "day date, user_id string, total double, pred_proba double, rank int"
    if not latest:
        return spark.createDataFrame([], schema)
    learners = gradebook_exports.select("user_id", "export_day", round2("total").alias("total")).dropDuplicates(["user_id", "export_day"])
    below = exclude_users(learners.where(F.col("total") < p.certificate_threshold), staff_ids(pipeline.tables.course_staff))
    listed = below.join(F.broadcast(spark.createDataFrame(latest, "day date, export_day date")), "export_day").drop("export_day")
    with held(pipeline.features) as features:
        placed = _placed(features, list(p.features))
        fitted = cut_lineage(fit_boosted(counts_before(placed, days, p.target), ["before"], {}))
        asked = placed.where(F.col("day").isin(days)).select("user_id", "day", "cell", F.col("day").alias("before"))
        scores = cut_lineage(score_boosted(asked, fitted, ["before"]).select("user_id", "day", "pred_proba"))
    report = listed.join(scores, ["day", "user_id"], "left").na.fill(0.0, ["pred_proba"])
    ranked = rank_within(report, ["day"], [F.desc("total"), F.desc("pred_proba"), F.col("user_id")])
    return ranked.select("day", F.col("user_id").cast("string").alias("user_id"), "total", "pred_proba", "rank")


def tune_boosted(pipeline: CoursePipeline, tested: list[dt.date], depths: list[int], rates: list[float]) -> DataFrame:
    """One row per pair of tree depth and learning rate: `validation_auc`, the mean
    AUC over the `tested` days, and `chosen` for the best pair (ties go to the
    smaller depth, then to the smaller rate).  `checkpoint_auc` is the chosen
    pair's AUC on the checkpoint, which has no part in the choice."""
    p = pipeline.params
    days = observed_days(pipeline)
    cutoffs = {day: settled_before(days, day) for day in [*tested, p.checkpoint]}
    spark = pipeline.tables.submissions.sparkSession
    by = ["maxDepth", "stepSize", "before"]
    with held(pipeline.features) as features:
        placed = _placed(features, list(p.features))

        def aucs(asked: list[dt.date], settings: list[tuple[int, float]]) -> dict:
            choices = F.broadcast(spark.createDataFrame([(d, r, cutoffs[day], day) for d, r in settings for day in asked],
                                                        "maxDepth int, stepSize double, before date, day date"))
            sets = counts_before(placed, sorted({cutoffs[day] for day in asked}), p.target)
            fitted = cut_lineage(fit_boosted(sets.join(choices.drop("day").distinct(), "before"), by, {}))
            scored = score_boosted(placed.join(choices, "day"), fitted, by)
            found = grouped_roc_auc(scored, ["maxDepth", "stepSize", "day"], "pred_proba", p.target).collect()
            return {(r.maxDepth, r.stepSize, r.day): r.roc_auc for r in found}

        pairs = [(depth, rate) for depth in sorted(depths) for rate in sorted(rates)]
        found = aucs(tested, pairs)
        means = {}
        for pair in pairs:
            known = [auc for day in tested if (auc := found.get((*pair, day))) is not None]
            means[pair] = float(np.mean(known)) if known else None
        chosen = max(pairs, key=lambda pair: -1 if means[pair] is None else means[pair])  # the first of equals
        final = aucs([p.checkpoint], [chosen]).get((*chosen, p.checkpoint))
    return spark.createDataFrame([(*pair, means[pair], pair == chosen, final if pair == chosen else None) for pair in pairs],
                                 "depth int, learning_rate double, validation_auc double, chosen boolean, checkpoint_auc double")


def rising_means(rows: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The never falling values with the least squared distance from the labels of
    groups in order: neighbours that fall are pooled until none do."""
    pools: list[list[float]] = []
    for n, k in zip(rows.tolist(), ones.tolist()):
        pools.append([k, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(size), k / n) for k, n, size in pools])


def _calibrate(scores: pa.Table) -> pa.Table:
    scores = scores.sort_by("pred_proba")
    chance, rows, ones = (scores[name].to_numpy() for name in ("pred_proba", "rows", "ones"))
    known = rows > 0
    at = np.searchsorted(chance[known], chance, side="right") - 1
    return pa.table({"pred_proba": chance, "calibrated_proba": rising_means(rows[known], ones[known])[np.maximum(at, 0)]})


def calibrate_churn_risk(pipeline: CoursePipeline, start: dt.date) -> DataFrame:
    """Predicted chances next to the share of learners who really left.

    The model learns from days whose outcome was known on `start`.  Later days whose
    outcome is known by the checkpoint (calibration rows) show how often each
    predicted chance came true: `calibrated_proba` is the rising function of
    `pred_proba` that is closest to their labels.  Rows of the checkpoint take the
    value of the greatest known chance not above their own.  Returns `user_id`, `day`,
    `pred_proba` and `calibrated_proba` of both."""
    p = pipeline.params
    days = observed_days(pipeline)
    settled = settled_before(days, p.checkpoint)
    first = next((day for day in days if day >= start), p.checkpoint)
    cutoff = days[max(0, days.index(first) - LABEL_DAYS)]
    with held(pipeline.features) as features:
        placed = _placed(features, list(p.features)).withColumn("before", F.lit(cutoff))
        learned = F.col("day").between(F.lit(start), F.date_sub(F.lit(settled), 1))
        rows = placed.where(learned | (F.col("day") == F.lit(p.checkpoint)))
        fitted = cut_lineage(fit_boosted(counts_before(placed.drop("before"), [cutoff], p.target), ["before"], {}))
        if fitted.isEmpty():
            raise TrainingError(f"the days before {cutoff.isoformat()} do not carry both labels")
        scored = cut_lineage(score_boosted(rows, fitted, ["before"]).select("user_id", "day", "pred_proba", learned.alias("learned"), p.target))
    if scored.where("learned").isEmpty():
        raise SplitError(f"no day from {start.isoformat()} on has a known outcome by {p.checkpoint.isoformat()}")
    # A model has no more chances than cells, so they fit one task.
    chances = scored.groupBy("pred_proba").agg(F.count_if("learned").alias("rows"),
                                               F.sum(F.when(F.col("learned"), F.col(p.target)).otherwise(0)).alias("ones"))
    curve = chances.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(lambda scores: _calibrate(scores), "pred_proba double, calibrated_proba double")
    return scored.join(small_side(curve), "pred_proba").select("user_id", "day", "pred_proba", "calibrated_proba")
