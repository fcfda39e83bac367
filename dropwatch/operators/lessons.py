"""Engagement at lesson boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.functions import solves


def lesson_windows(attempts: DataFrame, daily: DataFrame, calendar: DataFrame, window: int = 14,
                   horizon: int = 14) -> DataFrame:
    """One row per learner and lesson of `lesson_attempts`: the last day in the
    lesson, the attempts, tasks and solved tasks in it over the `window` observed
    days up to then, and whether the learner stays away from all lessons for the
    `horizon` observed days after it.

    Days are compared by their number in the calendar, so no panel is built.
    Copies of an attempt collapse before the first shuffle, and a learner has at
    most one row a day after it."""
    numbers = F.broadcast(calendar.select("day", "day_number", "last_day_number"))  # one row per calendar day
    steps = (attempts.where(F.col("user_id").isNotNull()).groupBy("user_id", "lesson_id", "day", "step_id")
             .agg(F.count("submission_id").alias("n_rows"), F.max(solves().cast("int")).alias("solved")))
    days = (steps.groupBy("user_id", "lesson_id", "day")
            .agg(F.sum("n_rows").alias("attempts"), F.count("step_id").alias("tasks"), F.sum("solved").alias("solved"))
            .join(numbers, "day"))
    last = Window.partitionBy("user_id", "lesson_id")
    recent = (days.withColumn("boundary", F.max("day_number").over(last))
              .where(F.col("day_number") > F.col("boundary") - window)
              .groupBy("user_id", "lesson_id")
              .agg(F.max("day").alias("boundary_day"), *(F.sum(c).cast("long").alias(f"{c}_14d") for c in ("attempts", "tasks", "solved"))))
    later = Window.partitionBy("user_id").orderBy("day_number").rowsBetween(1, Window.unboundedFollowing)
    active = F.when(F.col("n_submits") > 0, F.col("day_number"))
    following = daily.join(numbers, "day").select("user_id", F.col("day").alias("boundary_day"), "day_number", "last_day_number",
                                                  F.min(active).over(later).alias("next_number"))
    away = (F.col("day_number") < F.col("last_day_number")) & (
        F.col("next_number").isNull() | (F.col("next_number") > F.col("day_number") + horizon))
    return recent.join(following, ["user_id", "boundary_day"]).select(
        "user_id", "lesson_id", "boundary_day", "attempts_14d", "tasks_14d", "solved_14d", away.cast("int").alias("target_14d"))
