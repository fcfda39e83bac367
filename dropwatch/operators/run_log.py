"""Summaries of the log of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.operators.ranking import rank_within

METRICS = ["roc_auc", "true_positive", "true_negative", "false_positive", "false_negative"]


def run_log_summary(run_log: DataFrame) -> DataFrame:
    """How far each metric spreads over the runs of one model and checkpoint: one
    row per `model_name`, `checkpoint` and `metric`, with the number of `runs`, of
    runs that `measured` the metric (neither null nor NaN), and minimum, median,
    maximum, mean and sample standard deviation of the measured values.

    Medians are exact.  They come from the ranks of a distributed sort, so one model
    and checkpoint may have any number of runs."""
    key = ["model_name", "checkpoint", "metric"]
    values = (run_log.select("model_name", "checkpoint", *(F.col(m).cast("double").alias(m) for m in METRICS))
              .unpivot(["model_name", "checkpoint"], METRICS, "metric", "value")
              .withColumn("value", F.when(~F.isnan("value"), F.col("value"))))
    spread = values.groupBy(*key).agg(
        F.count(F.lit(1)).alias("runs"), F.count("value").alias("measured"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.when(F.count("value") > 1, F.stddev_samp("value")).alias("stddev_value"))
    ranked = rank_within(values.where("value is not null"), key, [F.col("value")])
    middle = (ranked.join(F.broadcast(spread.select(*key, "measured")), key)  # one row per model, checkpoint and metric
              .where(F.abs(2 * F.col("rank") - F.col("measured") - 1) <= 1)
              .groupBy(*key).agg(F.avg("value").alias("median_value")))
    return spread.join(middle, key, "left").select(*key, "runs", "measured", "min_value", "median_value", "max_value",
                                                   "mean_value", "stddev_value")
