"""The at-risk report: learners below the distinction threshold, ranked by
points, then churn probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions import round2
from dropwatch.operators.cleaning import exclude_users, staff_ids
from dropwatch.operators.ranking import global_rank
from dropwatch.sources.runs import write_table

# Display names of the report page for its two value columns.
DISPLAY_LABELS = {"total": "Количество баллов", "pred_proba": "Вероятность оттока"}


def risk_report(gradebook: DataFrame, predictions: DataFrame, course_staff: DataFrame,
                threshold: float) -> DataFrame:
    """One row per non-staff gradebook learner whose total, rounded to two
    places, is non-null and below `threshold`.  pred_proba is the learner's
    churn probability, 0.0 when the learner was not scored.  rank orders by
    total and pred_proba descending, then numeric user_id; user_id is
    written as text.  Rows come out in rank order."""
    learners = exclude_users(gradebook.select("user_id", round2("total").alias("total")), staff_ids(course_staff))
    below = learners.where(F.col("total") < F.lit(float(threshold)))
    scored = (below.join(predictions.select("user_id", "pred_proba"), "user_id", "left")
              .withColumn("pred_proba", F.coalesce("pred_proba", F.lit(0.0))))
    ranked = global_rank(scored, [F.col("total").desc(), F.col("pred_proba").desc(), F.col("user_id")])
    return (ranked.orderBy("rank")
            .select(F.col("user_id").cast("string").alias("user_id"), "total", "pred_proba", "rank"))


def with_display_labels(report: DataFrame) -> DataFrame:
    """The report with the page's display names for points and probability."""
    return report.withColumnsRenamed(DISPLAY_LABELS)


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write the report table at `path`, rows in rank order (the sort is
    range-partitioned, so files and the rows inside them follow the rank), and
    return it as written."""
    return write_table(report_df.orderBy("rank"), path)
