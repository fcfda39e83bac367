"""Rolling engagement features and the churn label.

All frames run over one `Window.partitionBy("user_id").orderBy("day")`, so
one sort serves them all.  Sums over the last or next rows are differences of
running sums, so their cost does not depend on the length of the frame.  A
learner's panel has at most one row per observed day, so a partition never grows
with the number of attempts, only with the length of the course.

Frames count *panel rows* (observed days), not calendar days, except in
`calendar_window_features`, which uses day ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.functions import round2, safe_ratio

FEATURE_COLUMNS = ["user_id", "day", "solved_total", "days_offline", "success_rate_14d",
                   "avg_submits_14d", "target_14d"]


def window_sums(panel: DataFrame, window: int = 14, horizon: int = 14, by: tuple[str, ...] = ()) -> DataFrame:
    """Running and trailing/leading sums per learner.

    solved_total: running sum of n_solved_tasks.
    sum_submits_14d, sum_solved_14d, sum_tasks_14d: this row and up to
        `window - 1` rows before it.
    sum_submits_future14d: the next 1..`horizon` rows, NULL on a learner's
        last row.
    last_active_day: latest day so far with n_submits > 0.
    (Column names keep the 14 suffix whatever the window and horizon.)
    Learners are told apart by the columns of `by` as well.
    """
    w = Window.partitionBy(*by, "user_id").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = panel.select(
        *by, "user_id", "day", "n_submits", "n_tasks", "n_solved_tasks",
        F.sum("n_solved_tasks").over(running).cast("bigint").alias("solved_total"),
        F.sum("n_submits").over(running).cast("bigint").alias("submits"),
        F.sum("n_tasks").over(running).cast("bigint").alias("tasks"),
        F.sum("n_submits").over(whole).cast("bigint").alias("all_submits"),
        F.max(F.when(F.col("n_submits") > 0, F.col("day"))).over(running).alias("last_active_day"))

    def trailing(total: str) -> Column:
        return F.col(total) - F.coalesce(F.lag(total, window).over(w), F.lit(0))

    future = F.coalesce(F.lead("submits", horizon).over(w), F.col("all_submits")) - F.col("submits")
    return totals.select(
        *by, "user_id", "day", "n_submits", "n_tasks", "n_solved_tasks", "solved_total",
        trailing("submits").alias("sum_submits_14d"),
        trailing("solved_total").alias("sum_solved_14d"),
        trailing("tasks").alias("sum_tasks_14d"),
        F.when(F.lead("submits").over(w).isNotNull(), future).alias("sum_submits_future14d"),
        "last_active_day")


def _derive(sums: DataFrame, window: int, future_positive: Column, rate: str, avg: str,
            target: str, by: tuple[str, ...] = ()) -> DataFrame:
    return sums.select(
        *by, "user_id", "day", "solved_total",
        F.datediff("day", "last_active_day").cast("int").alias("days_offline"),
        round2(safe_ratio("sum_solved_14d", "sum_tasks_14d")).alias(rate),
        round2(F.col("sum_submits_14d").cast("double") / F.lit(float(window))).alias(avg),
        F.when(future_positive, F.lit(1)).otherwise(F.lit(0)).cast("int").alias(target),
    )


def churn_features(panel: DataFrame, window: int = 14, horizon: int = 14,
                   suffixes: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Features and label per panel row.

    days_offline: calendar days since the latest active day (0 when active).
    avg_submits: trailing attempts / `window`, even with fewer rows.
    success_rate: trailing solved steps / attempted steps, 0 for 0/0.
    Both rounded to 2 places, half to even.
    target: 1 when the next `horizon` rows hold no attempt, 0 when they
    hold some or the learner has no next row (the last row is censored).

    Labels look past any later split date; train/test splits must be taken
    after this step, never before.

    With `suffixes`, the columns are named after the window and horizon
    (success_rate_7d, avg_submits_7d, target_28d); otherwise they keep the
    standard 14-day names.  Learners are told apart by the columns of `by` as well.
    """
    sums = window_sums(panel, window, horizon, by)
    rate, avg, target = ("success_rate_14d", "avg_submits_14d", "target_14d")
    if suffixes:
        rate, avg, target = (f"success_rate_{window}d", f"avg_submits_{window}d", f"target_{horizon}d")
    return _derive(sums, window, F.col("sum_submits_future14d") == 0, rate, avg, target, by)


def derive_features(sums: DataFrame, window: int = 14, horizon_col: str = "sum_submits_future14d") -> DataFrame:
    """The standard feature columns from `window_sums` output."""
    return _derive(sums, window, F.col(horizon_col) == 0, "success_rate_14d", "avg_submits_14d", "target_14d")


def calendar_window_features(panel: DataFrame, window_days: int = 14, horizon_days: int = 14) -> DataFrame:
    """As `churn_features`, but the trailing frame spans the calendar days
    d - (window_days - 1) .. d and the label frame d + 1 .. d + horizon_days.
    The label is 1 only when that future frame has panel rows and none of
    them has an attempt."""
    day_num = F.unix_date("day")
    w = Window.partitionBy("user_id").orderBy(day_num)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = w.rangeBetween(-(window_days - 1), Window.currentRow)
    future = w.rangeBetween(1, horizon_days)
    sums = panel.select(
        "user_id", "day",
        F.sum("n_solved_tasks").over(running).cast("bigint").alias("solved_total"),
        F.sum("n_submits").over(trailing).cast("bigint").alias("sum_submits_14d"),
        F.sum("n_solved_tasks").over(trailing).cast("bigint").alias("sum_solved_14d"),
        F.sum("n_tasks").over(trailing).cast("bigint").alias("sum_tasks_14d"),
        F.sum("n_submits").over(future).cast("bigint").alias("sum_submits_future14d"),
        F.count(F.lit(1)).over(future).alias("future_rows"),
        F.max(F.when(F.col("n_submits") > 0, F.col("day"))).over(running).alias("last_active_day"),
    )
    positive = (F.col("future_rows") > 0) & (F.col("sum_submits_future14d") == 0)
    return _derive(sums, window_days, positive, "success_rate_14d", "avg_submits_14d", "target_14d")


class SplitError(ValueError):
    """A train/test split cannot be used."""


def train_rows(features: DataFrame, checkpoint: dt.date) -> DataFrame:
    """Feature rows before the checkpoint (labels already computed on all
    data, so the last rows before it see activity on or after it)."""
    return features.where(F.col("day") < F.lit(checkpoint))


def checkpoint_rows(features: DataFrame, checkpoint: dt.date, calendar: DataFrame | None = None) -> DataFrame:
    """Feature rows of the checkpoint day.  With `calendar`, a checkpoint
    that is not an observed day raises SplitError naming the date."""
    if calendar is not None:
        require_observed_day(calendar, checkpoint)
    return features.where(F.col("day") == F.lit(checkpoint))


def require_observed_day(calendar: DataFrame, day: dt.date) -> None:
    """Raise SplitError unless `day` is in the observed calendar."""
    if calendar.where(F.col("day") == F.lit(day)).limit(1).count() == 0:
        raise SplitError(f"checkpoint {day.isoformat()} is not an observed day: no cleaned attempt on it")
