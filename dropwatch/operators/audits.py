"""Audits of the raw export: what cleaning drops, copies and versions,
status values, unknown steps, export delays and staff testing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.functions import epoch_seconds, utc_day
from dropwatch.operators.sizing import cut_lineage, small_side

# A set of as many ids takes some 400 MB of a task's executor.
MAX_REPEATED = 8_000_000
MAP_ROWS = 1 << 22  # of 64 bits each: the map that marks more ids than that


def latest_versions(submissions: DataFrame) -> DataFrame:
    """The latest export of each submission id: the row with the greatest
    exported_at (rows equal in id and exported_at are identical copies, so
    any one of them).  Merging again, in any order or in batches, gives the same
    table.

    Most submissions are exported once.  Ids are counted first, and only rows whose
    id came again are shuffled whole.  Very many such ids are marked in a bit map of
    bounded size; ids that share a bit with one of them are shuffled too."""
    counts = submissions.groupBy("submission_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = cut_lineage(counts.select("submission_id", F.lit(True).alias("again")))
    if repeated.limit(MAX_REPEATED + 1).count() > MAX_REPEATED:
        marked = _marked_in_map(submissions, repeated)
    else:
        marked = submissions.join(F.broadcast(repeated), "submission_id", "left")
    alone = F.col("again").isNull() & F.col("submission_id").isNotNull() & F.col("exported_at").isNotNull()
    order = ["submission_id", *(c for c in submissions.columns if c != "submission_id")]
    return marked.where(alone).select(*order).union(_newest(marked.where(~alone).select(*order)))


def _marked_in_map(submissions: DataFrame, repeated: DataFrame) -> DataFrame:
    """`submissions` with `again`: true for every repeated id and for a few others,
    null for the rest."""
    place = F.xxhash64("submission_id")
    row, bit = F.pmod(F.shiftright(place, 6), F.lit(MAP_ROWS)), F.pmod(place, F.lit(64)).cast("int")
    bits = repeated.groupBy(row.alias("map_row")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("map_bits"))
    return (submissions.withColumn("map_row", row).join(F.broadcast(bits), "map_row", "left")
            .withColumn("again", F.when(F.getbit("map_bits", bit) == 1, True)))


def _newest(submissions: DataFrame) -> DataFrame:
    value_cols = [c for c in submissions.columns if c != "submission_id"]
    latest = submissions.groupBy("submission_id").agg(
        F.max_by(F.struct(*value_cols), F.col("exported_at")).alias("v"))
    return latest.select("submission_id", *[F.col(f"v.{c}").alias(c) for c in value_cols])


def pending_evaluations(latest: DataFrame) -> DataFrame:
    """Submissions whose latest version still waits for a verdict."""
    return (latest.where(F.col("status") == "evaluation")
            .select("submission_id", "user_id", "step_id", "submission_time", "exported_at"))


def duplicate_submission_audit(submissions: DataFrame) -> DataFrame:
    """Submission ids exported more than once: copies, distinct export
    times, first and last export, and whether the verdict (status or
    score, nulls equal) changed between the first and the last export."""
    verdict = F.struct("status", "score")
    per = (submissions.groupBy("submission_id", "exported_at")
           .agg(F.count(F.lit(1)).alias("n"), F.first(verdict).alias("verdict")))
    agg = per.groupBy("submission_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by("verdict", "exported_at").alias("first_v"),
        F.max_by("verdict", "exported_at").alias("last_v"))
    return (agg.where(F.col("copies") > 1)
            .select("submission_id", "copies", "versions", "first_exported_at", "last_exported_at",
                    (~F.col("first_v").eqNullSafe(F.col("last_v"))).alias("verdict_changed")))


def unknown_step_attempts(submissions: DataFrame, course_structure: DataFrame) -> DataFrame:
    """Attempts at non-null step ids that no course-structure row lists."""
    steps = small_side(course_structure.select("step_id").where(F.col("step_id").isNotNull()).distinct())
    unknown = submissions.where(F.col("step_id").isNotNull()).join(steps, "step_id", "left_anti")
    per = unknown.groupBy("step_id", "user_id").agg(F.count(F.lit(1)).alias("n"),
                                                    F.min("submission_time").alias("lo"),
                                                    F.max("submission_time").alias("hi"))
    return per.groupBy("step_id").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.count("user_id").cast("bigint").alias("learners"),
        F.min("lo").alias("first_submission_time"),
        F.max("hi").alias("last_submission_time"))


def status_profile(submissions: DataFrame) -> DataFrame:
    """Rows per raw status value (NULL its own value) and whether the value
    counts as correct under the exact-match rule."""
    per = submissions.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return per.select("status", "rows", F.coalesce(F.col("status") == "correct", F.lit(False)).alias("counts_as_correct"))


def late_arrival_profile(submissions: DataFrame) -> DataFrame:
    """Rows and distinct learners per whole day of delay between sending
    and export."""
    delay = F.floor((epoch_seconds("exported_at") - F.col("submission_time")) / F.lit(86400.0)).cast("bigint")
    per = submissions.groupBy(delay.alias("delay_days"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("delay_days").agg(F.sum("n").cast("bigint").alias("rows"),
                                         F.count("user_id").cast("bigint").alias("learners"))


def staff_test_activity(submissions: DataFrame, course_staff: DataFrame, first_course_day: dt.date) -> DataFrame:
    """Per staff account (also without attempts): attempts, attempts before
    the course start, and the first and last attempt time."""
    staff = small_side(course_staff.select("user_id", "role"))
    rows = submissions.join(staff.select("user_id"), "user_id", "left_semi")
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count(F.when(utc_day("submission_time") < F.lit(first_course_day), True)).cast("bigint").alias("before_start"),
        F.min("submission_time").alias("first_submission_time"),
        F.max("submission_time").alias("last_submission_time"))
    out = staff.join(agg, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("user_id", "role", F.coalesce("attempts", zero).alias("attempts"),
                      F.coalesce("before_start", zero).alias("before_start"),
                      "first_submission_time", "last_submission_time")


def submission_drop_audit(submissions: DataFrame, course_structure: DataFrame, course_staff: DataFrame,
                          first_course_day: dt.date) -> DataFrame:
    """Every submission row that yields no cleaned row with a user, with the
    first reason: unknown_step, before_course_start, staff, no_user."""
    steps = small_side(course_structure.select("step_id").where(F.col("step_id").isNotNull()).distinct()
                       .withColumn("_listed", F.lit(True)))
    staff = small_side(course_staff.select("user_id").distinct().withColumn("_staff", F.lit(True)))
    rows = (submissions.select("submission_id", "step_id", "user_id", "submission_time")
            .join(steps, "step_id", "left").join(staff, "user_id", "left"))
    day = utc_day("submission_time")
    reason = (F.when(F.col("_listed").isNull(), F.lit("unknown_step"))
              .when(day < F.lit(first_course_day), F.lit("before_course_start"))
              .when(F.col("_staff").isNotNull(), F.lit("staff"))
              .when(F.col("user_id").isNull(), F.lit("no_user")))
    return (rows.select("submission_id", "user_id", day.alias("day"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
