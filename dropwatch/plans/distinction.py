"""Who can still reach the distinction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions import round2
from dropwatch.operators.cleaning import exclude_users, staff_ids
from dropwatch.operators.features import SplitError
from dropwatch.operators.models import fit_churn_model, score_rows
from dropwatch.operators.sizing import cut_lineage, held
from dropwatch.plans.pipeline import CoursePipeline


def predict_distinction(pipeline: CoursePipeline, gradebook_exports: DataFrame, horizon: int = 14) -> DataFrame:
    """For every learner below the threshold in the checkpoint's gradebook export,
    the `total` and the chance of reaching the threshold within `horizon` days.

    A logistic model learns it from earlier exports that have another one `horizon`
    days later, until the checkpoint: the learners below the threshold, their totals
    and engagement on the export day, and whether they had reached it by then.
    Learners without a feature row get a chance of 0."""
    p = pipeline.params
    books = gradebook_exports.select("user_id", "export_day", round2("total").alias("total")).dropDuplicates(["user_id", "export_day"])
    exported = {r.export_day for r in books.select("export_day").distinct().collect()}  # one a week
    if p.checkpoint not in exported:
        raise SplitError(f"no gradebook export on {p.checkpoint.isoformat()}")
    ahead = dt.timedelta(days=horizon)
    learned = [day for day in exported if day + ahead in exported and day + ahead <= p.checkpoint]
    below = (exclude_users(books, staff_ids(pipeline.tables.course_staff)).where(F.col("total") < p.certificate_threshold)
             .where(F.col("export_day").isin(*learned, p.checkpoint)).withColumnRenamed("export_day", "day"))
    later = books.select("user_id", F.date_sub("export_day", horizon).alias("day"), F.col("total").alias("later_total"),
                         F.lit(True).alias("listed"))
    reached = F.when(F.col("listed").isNull(), 0).otherwise((F.col("later_total") >= p.certificate_threshold).cast("int"))
    inputs = ["total", *p.features]
    with held(below.join(pipeline.features.select("user_id", "day", *p.features), ["user_id", "day"])) as rows:
        train = (rows.where(F.col("day").isin(learned)).join(later, ["user_id", "day"], "left")
                 .withColumn("reached", reached).where("reached is not null"))
        model = fit_churn_model(train, inputs, "reached", "LogisticRegression", {"C": 1.0})
        today = F.col("day") == F.lit(p.checkpoint)
        scores = cut_lineage(score_rows(model, rows.where(today), ["user_id"]))
    return below.where(today).join(scores, "user_id", "left").select("user_id", "total",
                                                                     F.coalesce("pred_proba", F.lit(0.0)).alias("reach_proba"))
