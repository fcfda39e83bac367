"""Streaming activity counts and the incremental feature refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.operators import activity, features
from dropwatch.operators.cleaning import clean_submissions
from dropwatch.operators.sizing import cut_lineage
from dropwatch.sources.exports import SUBMISSIONS, bind_columns
from dropwatch.sources.runs import read_if_there
from dropwatch.streaming.latest import landed

STEP_DAY_KEYS = ["user_id", "day", "step_id"]


def _source(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    return bind_columns(landed(spark, landing_dir, files_per_batch), SUBMISSIONS)


def _run(df: DataFrame, fn, checkpoint_path: str, mode: str = "update"):
    query = (df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _append_to(table_path: str):
    """A sink that appends each batch with its number."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(table_path)
    return write


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *(F.col(f"v.{c}").alias(c) for c in values))


def _per_day(steps: DataFrame) -> DataFrame:
    """Daily counts of each learner from rows per learner, day and step."""
    return (steps.where(F.col("user_id").isNotNull()).groupBy("user_id", "day")
            .agg(F.sum("n_rows").cast("bigint").alias("n_submits"),
                 F.count("step_id").cast("bigint").alias("n_tasks"),
                 F.count(F.when(F.col("solved") == 1, F.col("step_id"))).cast("bigint").alias("n_solved_tasks")))


def stream_daily_activity(spark: SparkSession, landing_dir: str, course_structure: DataFrame,
                          course_staff: DataFrame, first_course_day: dt.date, table_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None):
    """Each batch appends its own counts per learner, day and step, and
    `read_daily_activity` adds them up per day.  A late row counts for its day
    however late it is, and no task keeps counts between batches."""
    append = _append_to(table_path)

    def count(batch: DataFrame, batch_id: int) -> None:
        append(activity.step_days(clean_submissions(batch, course_structure, course_staff, first_course_day)), batch_id)

    return _run(_source(spark, landing_dir, files_per_batch), count, checkpoint_path, mode="append")


def read_daily_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """Daily counts over all batches."""
    return _per_day(_summed(spark.read.parquet(table_path)))


def stream_learner_last_seen(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                             files_per_batch: int | None = None):
    """Per account: first and last submission time and attempts, as a
    running aggregate in the state store; each batch appends changed
    accounts.  Values never move backwards."""
    src = _source(spark, landing_dir, files_per_batch).where(F.col("user_id").isNotNull())
    agg = src.groupBy("user_id").agg(F.min("submission_time").alias("first_submission_time"),
                                     F.max("submission_time").alias("last_submission_time"),
                                     F.count(F.lit(1)).cast("bigint").alias("submissions"))
    return _run(agg, _append_to(table_path), checkpoint_path)


def read_learner_last_seen(spark: SparkSession, table_path: str) -> DataFrame:
    return newest(spark.read.parquet(table_path), ["user_id"])


def stream_hourly_submissions(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                              lateness: str = "1 day", files_per_batch: int | None = None):
    """Attempts per hour of submission time.  The watermark trails the
    latest submission time seen by `lateness`; rows older than that are
    dropped.  Every batch appends the new counts of its hours, open ones too."""
    src = _source(spark, landing_dir, files_per_batch).withColumn(
        "event_time", F.timestamp_seconds("submission_time"))
    hourly = (src.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("submissions"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "submissions"))
    return _run(hourly, _append_to(table_path), checkpoint_path)


def read_hourly_submissions(spark: SparkSession, table_path: str) -> DataFrame:
    return newest(spark.read.parquet(table_path), ["window_start", "window_end"])


def stream_feature_refresh(spark: SparkSession, landing_dir: str, course_structure: DataFrame,
                           course_staff: DataFrame, first_course_day: dt.date, state_path: str,
                           features_path: str, checkpoint_path: str, window: int = 14, horizon: int = 14,
                           files_per_batch: int | None = None):
    """Keep the churn features current, without building the panel anew.

    Each batch adds its cleaned rows, counted per learner, day and step, to
    `state_path`.  A learner's feature rows can change from `horizon` observed days
    before the earliest day that the batch touches: a day on which the learner has
    new attempts, or one that nobody had worked on before, which concerns every
    learner.  Only the rows from there on are computed.  Their running values
    continue from the stored row before the first day that their frames read, so a
    batch of one new day reads and writes the last weeks of the course, however long
    it has run.  Both tables are partitioned by day."""
    src = _source(spark, landing_dir, files_per_batch)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        clean = clean_submissions(batch, course_structure, course_staff, first_course_day)
        _append_days(activity.step_days(clean, include_null_users=True).withColumn("batch", F.lit(batch_id)), state_path)
        state = read_if_there(spark, state_path)
        if state is None:
            return
        state = state.where(F.col("batch") <= batch_id)
        stored = read_if_there(spark, features_path)
        # One row per calendar day: its number, and whether this batch brought it.
        days = state.groupBy("day").agg(F.min("batch").alias("since")).orderBy("day").collect()
        numbers = {row.day: number for number, row in enumerate(days, 1)}
        added = min((number for number, row in enumerate(days, 1) if row.since == batch_id), default=None)
        calendar = F.broadcast(activity.number_days(spark.createDataFrame([(day,) for day in numbers], "day date")))
        touched = (state.where((F.col("batch") == batch_id) & F.col("user_id").isNotNull()).join(calendar, "day")
                   .groupBy("user_id").agg(F.min("day_number").alias("changed")))
        if added is not None and stored is not None:
            # All learners so far have a row on the last day that was known before.
            known = max((row.day for row in days if row.since < batch_id), default=None)
            everyone = stored.where(F.col("day") == F.lit(known)).select("user_id", F.lit(added).alias("changed")).distinct()
            touched = touched.union(everyone).groupBy("user_id").agg(F.least(F.min("changed"), F.lit(added)).alias("changed"))
        starts = cut_lineage(touched.select("user_id", F.greatest(F.col("changed") - horizon, F.lit(1)).alias("first_written"),
                                            F.greatest(F.col("changed") - horizon - window + 1, F.lit(1)).alias("first_read")))
        earliest = starts.agg(F.min("first_read")).first()[0]
        if earliest is None:
            return
        since = days[earliest - 1].day
        before = days[earliest - 2].day if earliest > 1 else since
        daily = (_per_day(_summed(state.where(F.col("day") >= F.lit(since)))).join(calendar, "day").join(starts, "user_id")
                 .where("day_number >= first_read"))
        rows = _revised(daily, _carried(stored, starts, calendar, before), starts, calendar, window, horizon)
        _append_days(rows.withColumn("batch", F.lit(batch_id)), features_path)

    return _run(src, refresh, checkpoint_path, mode="append")


def _append_days(rows: DataFrame, path: str) -> None:
    rows.repartition("day").write.mode("append").partitionBy("day").parquet(path)


def _summed(state: DataFrame) -> DataFrame:
    """Counts over all batches.  A repeated batch has equal rows, which count once."""
    once = state.groupBy(*STEP_DAY_KEYS, "batch").agg(F.max("n_rows").alias("n_rows"), F.max("solved").alias("solved"))
    return once.groupBy(*STEP_DAY_KEYS).agg(F.sum("n_rows").alias("n_rows"), F.max("solved").alias("solved"))


def _carried(stored: DataFrame | None, starts: DataFrame, calendar: DataFrame, before: dt.date) -> DataFrame:
    """Solved tasks and last active day of each learner on the day before the first
    one read.  Learners without such a row start later."""
    if stored is None:
        return starts.select("user_id", F.lit(0).cast("long").alias("solved_before"), F.lit(None).cast("date").alias("active_before")).limit(0)
    rows = (stored.where(F.col("day") >= F.lit(before)).join(calendar, "day").join(starts, "user_id")
            .where("day_number = first_read - 1").select("user_id", "day", "solved_total", "days_offline", "batch"))
    return newest(rows, ["user_id", "day"]).select("user_id", F.col("solved_total").alias("solved_before"),
                                                   F.date_sub("day", F.col("days_offline")).alias("active_before"))


def _revised(daily: DataFrame, carried: DataFrame, starts: DataFrame, calendar: DataFrame, window: int, horizon: int) -> DataFrame:
    """Feature rows from `first_written` on, from the daily counts since `first_read`."""
    counts = ["n_submits", "n_tasks", "n_solved_tasks"]
    daily = daily.select("user_id", "day", *counts)
    # A learner who was there before has rows from the first day read on, also when idle.
    opening = (carried.join(starts, "user_id").join(calendar, F.col("day_number") == F.col("first_read"))
               .select("user_id", "day", *(F.lit(0).cast("long").alias(c) for c in counts)))
    daily = daily.union(opening).groupBy("user_id", "day").agg(*(F.sum(c).alias(c) for c in counts))
    panel = activity.activity_panel(daily, calendar, daily)
    sums = features.window_sums(panel, window, horizon).join(carried, "user_id", "left").withColumns({
        "solved_total": F.col("solved_total") + F.coalesce("solved_before", F.lit(0)),
        "last_active_day": F.coalesce("last_active_day", "active_before")})
    rows = features.derive_features(sums.drop("solved_before", "active_before"), window)
    return (rows.join(calendar.select("day", "day_number"), "day").join(starts, "user_id")
            .where("day_number >= first_written").select(*features.FEATURE_COLUMNS))


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    """The refreshed features: the newest row of each learner and day."""
    return newest(spark.read.parquet(features_path), ["user_id", "day"]).select(*features.FEATURE_COLUMNS)
