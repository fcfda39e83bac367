"""Cleaning of the submissions export.

`clean_submissions` attaches step costs, weights scores, takes the UTC day
and drops attempts before the course start and attempts by staff.  Every
exported row counts (copies and re-exported versions alike), as the
feature definitions require.

`kept_attempts` is the one-row-per-submission-row view the dashboards use:
each kept row counts once even when its step is listed twice in the course
structure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions import day_start, solves, utc_day
from dropwatch.operators.sizing import small_side

CLEAN_COLUMNS = ["submission_id", "step_id", "user_id", "day", "status", "score", "step_cost"]


def staff_ids(course_staff: DataFrame) -> DataFrame:
    """Staff user ids, a small table.  Used only on the right of anti
    joins, where repeated ids change nothing, so no distinct (and no
    shuffle) is needed."""
    return course_staff.select("user_id").where(F.col("user_id").isNotNull())


def exclude_users(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose user_id is in `excluded` (one `user_id` column).
    Rows with a NULL user_id are kept: an anti join never matches NULL."""
    return df.join(small_side(excluded), "user_id", "left_anti")


def clean_submissions(submissions: DataFrame, course_structure: DataFrame, course_staff: DataFrame,
                      first_course_day: dt.date) -> DataFrame:
    """Pair every submission row with every course-structure row of its
    step_id (a null or unlisted step drops out; a step listed twice yields
    two rows), weight the score by the step cost, take the UTC day and keep
    rows on or after `first_course_day` whose user is not staff.  Rows with
    a NULL user_id stay; they still put their day into the calendar."""
    return _paired(submissions, course_structure, course_staff, first_course_day, []).select(*CLEAN_COLUMNS)


def lesson_attempts(submissions: DataFrame, course_structure: DataFrame, course_staff: DataFrame,
                    first_course_day: dt.date) -> DataFrame:
    """`clean_submissions` with the `lesson_id` of the listing that each row was
    paired with.  A step of two lessons counts in both."""
    return _paired(submissions, course_structure, course_staff, first_course_day, ["lesson_id"])


def _paired(submissions: DataFrame, course_structure: DataFrame, course_staff: DataFrame, first_course_day: dt.date,
            more: list[str]) -> DataFrame:
    steps = small_side(course_structure.select("step_id", "step_cost", *more).where(F.col("step_id").isNotNull()))
    joined = (submissions
              .select("submission_id", "step_id", "user_id", "submission_time", "status", "score")
              .where(F.col("step_id").isNotNull())
              .where(F.col("submission_time") >= day_start(first_course_day))
              .join(steps, "step_id", "inner"))
    out = exclude_users(joined, staff_ids(course_staff))
    return out.select(
        "submission_id", "step_id", "user_id",
        utc_day("submission_time").alias("day"),
        "status",
        (F.col("score") * F.col("step_cost")).alias("score"),
        "step_cost", *more)


def kept_attempts(submissions: DataFrame, course_structure: DataFrame, course_staff: DataFrame,
                  first_course_day: dt.date) -> DataFrame:
    """One row per submission row that survives cleaning with a non-null
    user_id, however many listings its step has.  `solving` is true when
    the row solves under any of its step's listings.

    Columns: submission_id, step_id, user_id, submission_time, day, solving.
    """
    listings = (course_structure.select("step_id", "step_cost").where(F.col("step_id").isNotNull())
                .groupBy("step_id").agg(F.collect_set("step_cost").alias("costs")))
    rows = (submissions
            .select("submission_id", "step_id", "user_id", "submission_time", "status", "score")
            .where(F.col("step_id").isNotNull() & F.col("user_id").isNotNull())
            .where(F.col("submission_time") >= day_start(first_course_day))
            .join(small_side(listings), "step_id", "inner"))
    rows = exclude_users(rows, staff_ids(course_staff))
    # A row solves when status is exactly 'correct' and score * cost == cost
    # for some listed cost of its step.
    solving = F.coalesce(
        (F.col("status") == F.lit("correct")) & F.exists(
            "costs", lambda c: F.coalesce(F.col("score") * c == c, F.lit(False))),
        F.lit(False))
    return rows.select("submission_id", "step_id", "user_id", "submission_time",
                       utc_day("submission_time").alias("day"), solving.alias("solving"))


__all__ = ["CLEAN_COLUMNS", "clean_submissions", "exclude_users", "kept_attempts", "solves", "staff_ids"]
