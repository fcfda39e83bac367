"""Daily activity and the gap-filled learner-by-day panel.

Plan shape: one shuffle brings the attempts of a learner's day together, in as
many tasks as there are attempts for.  They are counted by (user_id, day, step_id)
first, which turns the two distinct counts into plain counts (two `countDistinct`
in one aggregate would add an `Expand` that multiplies rows).  The panel is then
built from those counts per learner, with no learner-by-day cross join: each active
day is exploded over the observed days up to the learner's next active day.
The observed calendar has one row per day, so it is small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.functions import solves
from dropwatch.operators.sizing import cut_lineage

ATTEMPTS = 500_000      # that one task counts by day, about
PANEL_ROWS = 1_000_000  # that one task sorts, about


def _parts(rows: int, most: int, df: DataFrame) -> int:
    """Partitions of at most about `most` rows, and no fewer than the session's number."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // most))


def observed_calendar(clean: DataFrame) -> DataFrame:
    """Distinct days of the cleaned attempts (null users included),
    numbered 1..n in ascending order.  Days nobody worked on are absent.
    Columns: day, day_number, last_day_number, last_day.

    Tasks drop repeated days before the shuffle."""
    return number_days(clean.select("day"))


def number_days(days: DataFrame) -> DataFrame:
    """Distinct days numbered 1..n, with n on every row.  One row per
    calendar day, so the single ordered partition this needs is small."""
    w = Window.orderBy("day")
    whole = Window.partitionBy()
    return (days.select("day").distinct().select("day", F.row_number().over(w).cast("int").alias("day_number"))
            .withColumn("last_day_number", F.max("day_number").over(whole).cast("int"))
            .withColumn("last_day", F.max("day").over(whole)))


def step_days(clean: DataFrame, include_null_users: bool = False) -> DataFrame:
    """Per (user_id, day, step_id): attempt rows with a non-null submission
    id, and whether any row solved the step.  Partial aggregation collapses
    repeated attempts before the shuffle, so a hot learner or step does not
    pile raw rows into one task."""
    agg = (clean.groupBy("user_id", "day", "step_id")
           .agg(F.count("submission_id").alias("n_rows"),
                F.max(solves().cast("int")).alias("solved")))
    return agg if include_null_users else agg.where(F.col("user_id").isNotNull())


def daily_activity(clean: DataFrame) -> DataFrame:
    """One row per (user_id, day) with attempts: n_submits (every copy
    counts), n_tasks (distinct steps) and n_solved_tasks (distinct solved
    steps).  Distinct counts are per day."""
    attempts = clean.where(F.col("user_id").isNotNull()).select(
        "user_id", "day", "step_id", F.col("submission_id").isNotNull().cast("int").alias("n_rows"),
        solves().cast("int").alias("solved"))
    steps = (attempts.repartition(_parts(attempts.count(), ATTEMPTS, clean), "user_id", "day")
             .groupBy("user_id", "day", "step_id").agg(F.sum("n_rows").alias("n_rows"), F.max("solved").alias("solved")))
    return steps.groupBy("user_id", "day").agg(
        F.sum("n_rows").cast("bigint").alias("n_submits"),
        F.count(F.col("step_id")).cast("bigint").alias("n_tasks"),
        F.count(F.when(F.col("solved") == 1, F.col("step_id"))).cast("bigint").alias("n_solved_tasks"))


def solved_task_days(clean: DataFrame) -> DataFrame:
    """Distinct (user_id, day, step_id) of solving rows of non-null users."""
    return (clean.where(F.col("user_id").isNotNull() & solves())
            .select("user_id", "day", "step_id").distinct())


def first_active_day(clean: DataFrame) -> DataFrame:
    """Each learner's earliest cleaned day."""
    return (clean.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("day").alias("first_day")))


def active_learners(clean: DataFrame) -> DataFrame:
    """Learners with at least one cleaned attempt: rows and distinct days."""
    per_day = (clean.where(F.col("user_id").isNotNull())
               .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n")))
    return per_day.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("submissions"),
                                          F.count(F.lit(1)).cast("bigint").alias("active_days"))


def activity_panel(clean: DataFrame, calendar: DataFrame | None = None,
                   daily: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Gap-filled panel: for each learner, one row per observed day from the
    learner's first day on, with the day's counts or zeros.  With `by`, every value
    of these columns has a calendar of its own, and learners are told apart by it.

    Each active day i of a learner whose next active day is j covers the
    observed days i .. j-1 (the last one covers i .. n), so the explode
    produces exactly the panel rows and the plan needs no cross join."""
    calendar = cut_lineage(observed_calendar(clean) if calendar is None else calendar)
    daily = daily_activity(clean) if daily is None else daily
    # The calendar has one row per distinct date, so its size is bounded by
    # the span of days covered, not by the number of attempts.
    cal = F.broadcast(calendar) if not by else calendar
    w = Window.partitionBy(*by, "user_id").orderBy("day_number")
    active = cut_lineage(daily.join(cal, [*by, "day"], "inner").select(
        *by, "user_id", "day_number", "last_day_number", "n_submits", "n_tasks", "n_solved_tasks"))
    # The explode makes many rows of one, which later steps sort by learner.  So the
    # number of partitions follows from the rows after it.
    rows = (active.groupBy(*by, "user_id").agg((F.max("last_day_number") - F.min("day_number") + 1).alias("n"))
            .agg(F.sum("n")).first()[0] or 0)
    exploded = active.repartition(_parts(rows, PANEL_ROWS, active), *by, "user_id").select(
        *by, "user_id", "day_number", "n_submits", "n_tasks", "n_solved_tasks",
        F.coalesce(F.lead("day_number").over(w) - F.lit(1), F.col("last_day_number")).alias("span_end")).select(
        *by, "user_id", "day_number", "n_submits", "n_tasks", "n_solved_tasks",
        F.explode(F.sequence(F.col("day_number"), F.col("span_end"))).alias("panel_number"))
    same = F.col("panel_number") == F.col("day_number")
    zero = F.lit(0).cast("bigint")
    filled = exploded.select(
        *by, "user_id",
        F.col("panel_number").alias("day_number"),
        F.when(same, F.col("n_submits")).otherwise(zero).alias("n_submits"),
        F.when(same, F.col("n_tasks")).otherwise(zero).alias("n_tasks"),
        F.when(same, F.col("n_solved_tasks")).otherwise(zero).alias("n_solved_tasks"))
    return (filled.join(cal.select(*by, "day", "day_number"), [*by, "day_number"], "inner")
            .select(*by, "user_id", "day", "n_submits", "n_tasks", "n_solved_tasks"))
