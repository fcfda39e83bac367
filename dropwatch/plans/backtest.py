"""Rolling back-test of the logistic churn model over a range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.operators.logistic import fit_logistic_checkpoints, logistic_scores
from dropwatch.operators.metrics import grouped_roc_auc
from dropwatch.operators.sizing import cut_lineage, for_many_passes, held
from dropwatch.plans.pipeline import CoursePipeline


def backtest_checkpoints(pipeline: CoursePipeline, start: dt.date, end: dt.date, C: float = 1.0) -> DataFrame:
    """For each observed day d in [start, end]: fit the L2 logistic model
    on feature rows before d, score the rows of d, and report the row
    counts, positives and exact ROC AUC of the scores.

    A feature row trains all checkpoints after its day, and one aggregate per
    Newton step fits them all."""
    p = pipeline.params
    feats = list(p.features)
    days = [r[0] for r in pipeline.calendar.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
            .select("day").orderBy("day").collect()]
    spark = pipeline.tables.submissions.sparkSession
    schema = T.StructType([T.StructField("checkpoint", T.DateType()), T.StructField("train_rows", T.LongType()),
                           T.StructField("test_rows", T.LongType()), T.StructField("positives", T.LongType()),
                           T.StructField("roc_auc", T.DoubleType())])
    if not days:
        return spark.createDataFrame([], schema)
    # Identical rows of a day carry the same loss terms and the same score, so they
    # are counted.  The fits, the scoring and the counts read them: build them once.
    with held(pipeline.features.groupBy("day", *feats, p.target).agg(F.count(F.lit(1)).alias("n"))) as counted:
        return cut_lineage(_backtest(counted, feats, p.target, days, C))


def _backtest(counted: DataFrame, feats: list[str], target: str, days: list[dt.date], C: float) -> DataFrame:
    spark = counted.sparkSession
    # The first checkpoint after the day of a row, by its place in `days`.
    since = F.size(F.filter(F.array(*map(F.lit, days)), lambda d: d <= F.col("day")))
    kinds = (counted.where(F.col("day") < F.lit(days[-1])).groupBy(since.alias("since"), *feats, target)
             .agg(F.sum("n").alias("n")).groupBy(*feats, target).agg(F.collect_list(F.struct("since", "n")).alias("seen")))
    with held(for_many_passes(kinds)) as kinds:
        fits = dict(zip(days, map(fit_logistic_checkpoints(kinds, feats, target, len(days), C=C).get, range(len(days)))))
    test = counted.where(F.col("day").isin(days)).withColumnRenamed("day", "checkpoint")
    auc = grouped_roc_auc(logistic_scores(test, fits, feats, "checkpoint"), ["checkpoint"], "pred_proba", target, "n")
    counts = spark.createDataFrame([(d, fits[d][2]) for d in days], "checkpoint date, train_rows bigint")
    tests = test.groupBy("checkpoint").agg(F.sum("n").cast("bigint").alias("test_rows"),
                                           F.sum(F.col("n") * F.col(target)).cast("bigint").alias("positives"))
    out = counts.join(tests, "checkpoint", "left").join(auc.select("checkpoint", "roc_auc"), "checkpoint", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("checkpoint", "train_rows", F.coalesce("test_rows", zero).alias("test_rows"),
                      F.coalesce("positives", zero).alias("positives"),
                      F.when(F.col("train_rows") > 0, F.col("roc_auc")).alias("roc_auc"))
