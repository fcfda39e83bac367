"""Course dashboards over the cleaned attempts.

Most of them read `kept_attempts` (one row per surviving submission row).
Each first aggregates per (key, learner) so that partial aggregation
collapses a hot learner's rows map-side, then aggregates again per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.functions import day_start, round2, safe_ratio, utc_hour, utc_weekday, week_start
from dropwatch.operators.cleaning import exclude_users, staff_ids
from dropwatch.operators.ranking import global_rank, top_n
from dropwatch.operators.sizing import small_side


def _per_learner(kept: DataFrame, *keys: str) -> DataFrame:
    return (kept.groupBy(*keys, "user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("solving").cast("int")).alias("solved")))


def daily_active_learners(kept: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per observed day: distinct active learners, kept rows, and learners
    who solved something.  Days with only null-user rows show zeros."""
    per_day = (_per_learner(kept, "day").groupBy("day")
               .agg(F.count(F.lit(1)).alias("learners"), F.sum("n").alias("submissions"),
                    F.count(F.when(F.col("solved") == 1, True)).alias("solvers")))
    zero = F.lit(0).cast("bigint")
    return (calendar.select("day").join(per_day, "day", "left")
            .select("day", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                             for c in ("learners", "submissions", "solvers")]))


def approx_daily_active_learners(kept: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per observed day: a HyperLogLog++ estimate of distinct learners
    (relative standard deviation `rsd`) and the exact kept-row count.
    One pass with a fixed-size sketch per day, no per-learner shuffle."""
    per_day = kept.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("est"),
                                      F.count(F.lit(1)).alias("submissions"))
    return (calendar.select("day").join(per_day, "day", "left")
            .select("day", F.coalesce(F.col("est").cast("double"), F.lit(0.0)).alias("learners_estimate"),
                    F.coalesce(F.col("submissions"), F.lit(0)).cast("bigint").alias("submissions")))


def weekly_active_learners(kept: DataFrame, first_days: DataFrame) -> DataFrame:
    """Per Monday-based UTC week with kept rows: active learners, learners
    whose first day falls in it, and kept rows."""
    per = (kept.withColumn("week_start", week_start("day"))
           .groupBy("week_start", "user_id").agg(F.count(F.lit(1)).alias("n")))
    weeks = per.groupBy("week_start").agg(F.count(F.lit(1)).cast("bigint").alias("learners"),
                                          F.sum("n").cast("bigint").alias("submissions"))
    new = (first_days.groupBy(week_start("first_day").alias("week_start"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("new_learners")))
    return (weeks.join(new, "week_start", "left")
            .select("week_start", "learners", F.coalesce("new_learners", F.lit(0)).cast("bigint").alias("new_learners"),
                    "submissions"))


def cohort_retention(kept: DataFrame, first_days: DataFrame) -> DataFrame:
    """Weekly retention of cohorts by start week: share of the cohort with a
    kept row in the week `week_offset` weeks after the cohort's week."""
    cohorts = first_days.select("user_id", week_start("first_day").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    weeks = kept.select("user_id", week_start("day").alias("week")).distinct()
    active = (weeks.join(cohorts, "user_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .where(F.col("week_offset") >= 0)
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).cast("bigint").alias("active")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def step_difficulty(kept: DataFrame) -> DataFrame:
    """Per attempted step: kept rows, learners, solvers, solve rate and mean
    attempts per learner."""
    per = _per_learner(kept, "step_id")
    agg = per.groupBy("step_id").agg(F.sum("n").cast("bigint").alias("attempts"),
                                     F.count(F.lit(1)).cast("bigint").alias("learners"),
                                     F.count(F.when(F.col("solved") == 1, True)).cast("bigint").alias("solvers"))
    return agg.select("step_id", "attempts", "learners", "solvers",
                      (F.col("solvers") / F.col("learners")).alias("solve_rate"),
                      (F.col("attempts") / F.col("learners")).alias("mean_attempts"))


def course_order(course_structure: DataFrame) -> DataFrame:
    """Each step's earliest listing by (module, lesson, step position)."""
    first = (course_structure.groupBy("step_id")
             .agg(F.min(F.struct("module_position", "lesson_position", "step_position", "step_type")).alias("l")))
    return first.select("step_id", "l.module_position", "l.lesson_position", "l.step_position", "l.step_type")


def step_funnel(kept: DataFrame, course_structure: DataFrame) -> DataFrame:
    """Attempted-type steps in course order, with learners who reached and
    who solved each, including steps nobody tried."""
    listed = course_structure.where(~F.col("step_type").isin("text", "video"))
    steps = course_order(listed)
    per = _per_learner(kept, "step_id").groupBy("step_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reached"),
        F.count(F.when(F.col("solved") == 1, True)).cast("bigint").alias("solved"))
    joined = steps.join(per, "step_id", "left")
    ranked = global_rank(joined, [F.col("module_position"), F.col("lesson_position"), F.col("step_position"),
                                  F.col("step_id")], "position")
    zero = F.lit(0).cast("bigint")
    return ranked.select("position", "step_id", "step_type", F.coalesce("reached", zero).alias("reached"),
                         F.coalesce("solved", zero).alias("solved"))


def last_step_distribution(kept: DataFrame) -> DataFrame:
    """For each step, learners whose latest kept row (greatest time, then
    greatest submission id) is on it."""
    last = kept.groupBy("user_id").agg(
        F.max_by("step_id", F.struct("submission_time", "submission_id")).alias("step_id"))
    return last.groupBy("step_id").agg(F.count(F.lit(1)).cast("bigint").alias("learners"))


def first_solve_per_step(kept: DataFrame) -> DataFrame:
    """Per (learner, solved step): time of the first solve, attempts up to
    and including it (copies count), and seconds from the first try."""
    per_time = (kept.groupBy("user_id", "step_id", "submission_time")
                .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("solving").cast("int")).alias("solved")))
    firsts = (per_time.groupBy("user_id", "step_id")
              .agg(F.min(F.when(F.col("solved") == 1, F.col("submission_time"))).alias("first_solved_at"),
                   F.min("submission_time").alias("first_try"))
              .where(F.col("first_solved_at").isNotNull()))
    upto = (per_time.join(firsts, ["user_id", "step_id"])
            .where(F.col("submission_time") <= F.col("first_solved_at"))
            .groupBy("user_id", "step_id", "first_solved_at", "first_try")
            .agg(F.sum("n").cast("bigint").alias("attempts_to_solve")))
    return upto.select("user_id", "step_id", "first_solved_at", "attempts_to_solve",
                       (F.col("first_solved_at") - F.col("first_try")).alias("seconds_to_solve"))


def learner_summary(daily: DataFrame, first_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """One profile row per learner: first and last active day, active days,
    attempts, solved steps (per day) and days since the last active day at
    the end of the observed calendar."""
    agg = daily.groupBy("user_id").agg(F.max("day").alias("last_active_day"),
                                       F.count(F.lit(1)).cast("bigint").alias("active_days"),
                                       F.sum("n_submits").cast("bigint").alias("submissions"),
                                       F.sum("n_solved_tasks").cast("bigint").alias("solved_total"))
    # Every last active day is an observed day, so an equi-join with the
    # broadcast calendar attaches the calendar's last day to each learner.
    ends = F.broadcast(calendar.select(F.col("day").alias("last_active_day"), F.col("last_day").alias("last_observed")))
    out = first_days.join(agg, "user_id", "left").join(ends, "last_active_day", "left")
    return out.select("user_id", "first_day", "last_active_day", "active_days", "submissions", "solved_total",
                      F.datediff("last_observed", "last_active_day").cast("int").alias("days_offline_now"))


def retention_curve(summary: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of learners still active k days after their first day, among
    learners observed for at least k days."""
    ends = F.broadcast(calendar.select(F.col("day").alias("last_active_day"), F.col("last_day").alias("last_observed")))
    spans = summary.join(ends, "last_active_day").select(
        F.datediff("last_observed", "first_day").alias("observed"),
        F.datediff("last_active_day", "first_day").alias("active"))
    observed = spans.groupBy(F.col("observed").alias("k")).agg(F.count(F.lit(1)).alias("n_obs"))
    active = spans.groupBy(F.col("active").alias("k")).agg(F.count(F.lit(1)).alias("n_act"))
    # One row per day offset: bounded by the length of the course.
    hist = observed.join(active, "k", "full").fillna(0, ["n_obs", "n_act"])
    suffix = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    max_k = hist.agg(F.max("k").alias("m"))
    ks = max_k.select(F.explode(F.sequence(F.lit(0), F.col("m"))).alias("k"))
    curve = ks.join(hist, "k", "left").fillna(0, ["n_obs", "n_act"]).select(
        "k", F.sum("n_obs").over(suffix).alias("at_risk"), F.sum("n_act").over(suffix).alias("still_active"))
    return curve.where(F.col("at_risk") > 0).select(
        F.col("k").cast("int").alias("day_offset"), F.col("at_risk").cast("bigint"),
        F.col("still_active").cast("bigint"), (F.col("still_active") / F.col("at_risk")).alias("share"))


def study_sessions(kept: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """Sessions of attempts per learner, split where the silence since the
    previous attempt exceeds `gap_seconds` (exactly the gap continues).

    Rows are ordered per (learner, hour) rather than per learner, so a hot
    learner's attempts spread over many tasks; the previous attempt of an
    hour's first row and the session in progress at an hour's start are
    carried from earlier hours with per-learner windows over hours, whose
    count grows with the course length, not with the attempts."""
    times = (kept.groupBy("user_id", "submission_time").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("hour", F.floor(F.col("submission_time") / F.lit(3600.0))))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("submission_time")
    hours = (times.groupBy("user_id", "hour").agg(F.max("submission_time").alias("hour_last"))
             .withColumn("prev_hour_last", F.lag("hour_last").over(Window.partitionBy("user_id").orderBy("hour"))))
    rows = (times.join(hours.select("user_id", "hour", "prev_hour_last"), ["user_id", "hour"])
            .withColumn("prev", F.coalesce(F.lag("submission_time").over(in_hour), F.col("prev_hour_last"))))
    rows = rows.withColumn("starts", F.col("prev").isNull() | (F.col("submission_time") - F.col("prev") > gap_seconds))
    start_time = F.when(F.col("starts"), F.col("submission_time"))
    rows = rows.withColumn("open_start", F.max(start_time).over(
        in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    carry = (rows.groupBy("user_id", "hour").agg(F.max(start_time).alias("hour_start"))
             .withColumn("carried", F.max("hour_start").over(
                 Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))))
    rows = rows.join(carry.select("user_id", "hour", "carried"), ["user_id", "hour"])
    sessions = rows.withColumn("session_start", F.coalesce("open_start", "carried"))
    return (sessions.groupBy("user_id", "session_start")
            .agg(F.max("submission_time").alias("session_end"), F.sum("n").cast("bigint").alias("attempts"))
            .select("user_id", "session_start", "session_end", "attempts"))


def activity_streaks(panel: DataFrame) -> DataFrame:
    """Longest and current runs of consecutive active panel rows (observed
    days) per learner."""
    w = Window.partitionBy("user_id").orderBy("day")
    rows = panel.select("user_id", "day", (F.col("n_submits") > 0).alias("active"),
                        F.row_number().over(w).alias("rn"))
    last = rows.groupBy("user_id").agg(F.max("rn").alias("last_rn"),
                                       F.max_by("active", "rn").alias("last_active"))
    wa = Window.partitionBy("user_id", "active").orderBy("day")
    runs = (rows.where("active").withColumn("island", F.col("rn") - F.row_number().over(wa))
            .groupBy("user_id", "island").agg(F.count(F.lit(1)).alias("len"), F.max("rn").alias("end_rn")))
    per = runs.groupBy("user_id").agg(F.max("len").alias("longest"),
                                      F.max_by("len", "end_rn").alias("tail_len"),
                                      F.max("end_rn").alias("tail_end"))
    out = last.join(per, "user_id", "left")
    current = F.when(F.col("last_active") & (F.col("tail_end") == F.col("last_rn")), F.col("tail_len")).otherwise(0)
    return out.select("user_id", F.coalesce("longest", F.lit(0)).cast("int").alias("longest_streak"),
                      current.cast("int").alias("current_streak"))


def gradebook_reconciliation(clean: DataFrame, gradebook: DataFrame, course_staff: DataFrame) -> DataFrame:
    """Gradebook total against the points implied by correct attempts: per
    distinct step the best weighted score of a 'correct' attempt."""
    best = (clean.where((F.col("status") == "correct") & F.col("score").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("user_id", "step_id").agg(F.max("score").alias("best")))
    earned = best.groupBy("user_id").agg(F.sum("best").alias("earned"))
    learners = exclude_users(gradebook.select("user_id", "total"), staff_ids(course_staff))
    out = learners.join(earned, "user_id", "left").withColumn("earned", F.coalesce("earned", F.lit(0.0)))
    return out.select("user_id", "total", "earned", (F.col("total") - F.col("earned")).alias("difference"))


def certificate_candidates(gradebook: DataFrame, course_staff: DataFrame, threshold: float) -> DataFrame:
    """Non-staff learners whose total, rounded to 2 places, reaches the
    distinction threshold; names exactly as stored."""
    learners = exclude_users(gradebook, staff_ids(course_staff))
    return (learners.select("user_id", "last_name", "first_name", round2("total").alias("total"))
            .where(F.col("total") >= F.lit(float(threshold))))


def _graded_listing(course_structure: DataFrame, unit: str) -> DataFrame:
    return (course_structure.groupBy(unit, "step_id")
            .agg(F.max((F.col("step_cost") > 0).cast("int")).alias("graded")))


def module_progress(kept: DataFrame, course_structure: DataFrame) -> DataFrame:
    """Per (learner, module with a kept row of the learner): graded steps of
    the module, those the learner solved, and the share."""
    listing = small_side(_graded_listing(course_structure, "module_position"))
    per = _per_learner(kept, "step_id").join(listing, "step_id")
    agg = per.groupBy("user_id", "module_position").agg(
        F.count(F.when((F.col("graded") == 1) & (F.col("solved") == 1), True)).cast("bigint").alias("solved_steps"))
    graded = (listing.where(F.col("graded") == 1).groupBy("module_position")
              .agg(F.count(F.lit(1)).cast("bigint").alias("graded_steps")))
    out = agg.join(F.broadcast(graded), "module_position", "left").withColumn(
        "graded_steps", F.coalesce("graded_steps", F.lit(0)).cast("bigint"))
    return out.select("user_id", "module_position", "graded_steps", "solved_steps",
                      safe_ratio("solved_steps", "graded_steps", zero=None).alias("share"))


def lesson_completion(kept: DataFrame, course_structure: DataFrame) -> DataFrame:
    """Per lesson with graded steps: learners who started it and learners
    who solved every graded step of it."""
    listing = small_side(_graded_listing(course_structure, "lesson_id"))
    graded = (listing.where(F.col("graded") == 1).groupBy("lesson_id")
              .agg(F.count(F.lit(1)).alias("graded_steps")))
    per = _per_learner(kept, "step_id").join(listing, "step_id")
    learner = per.groupBy("lesson_id", "user_id").agg(
        F.count(F.when((F.col("graded") == 1) & (F.col("solved") == 1), True)).alias("solved_graded"))
    withg = learner.join(F.broadcast(graded), "lesson_id")
    agg = withg.groupBy("lesson_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("started"),
        F.count(F.when(F.col("solved_graded") == F.col("graded_steps"), True)).cast("bigint").alias("completed"))
    out = graded.select("lesson_id").join(agg, "lesson_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("lesson_id", F.coalesce("started", zero).alias("started"),
                      F.coalesce("completed", zero).alias("completed"),
                      safe_ratio("completed", "started", zero=None).alias("completion_rate"))


def hourly_activity_profile(kept: DataFrame) -> DataFrame:
    """Kept rows and distinct learners by UTC ISO weekday and hour."""
    per = (kept.groupBy(utc_weekday("submission_time").alias("weekday"), utc_hour("submission_time").alias("hour"),
                        "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy("weekday", "hour").agg(F.sum("n").cast("bigint").alias("submissions"),
                                              F.count(F.lit(1)).cast("bigint").alias("learners"))


def top_attempted_steps(kept: DataFrame, n: int = 20) -> DataFrame:
    """The `n` steps with the most kept rows, ties by smaller step id."""
    per = kept.groupBy("step_id").agg(F.count(F.lit(1)).cast("bigint").alias("attempts"))
    return top_n(per, [F.col("attempts").desc(), F.col("step_id")], n).select("rank", "step_id", "attempts")


def approx_top_steps(kept: DataFrame, n: int = 20) -> DataFrame:
    """Heavy-hitter steps by kept rows.  The step domain does not grow with
    learners, so map-side partial counts in one pass over the attempts are
    both exact and smaller than a sketch; estimates are the exact counts."""
    return (top_attempted_steps(kept, n).withColumnRenamed("attempts", "attempts_estimate")
            .select("rank", "step_id", "attempts_estimate"))


def stuck_learners(kept: DataFrame, min_attempts: int = 5) -> DataFrame:
    """(learner, step) pairs with at least `min_attempts` kept rows and no
    solving row."""
    per = kept.groupBy("user_id", "step_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(F.col("solving").cast("int")).alias("solved"),
        F.max("submission_time").alias("last_attempt_at"))
    return (per.where((F.col("attempts") >= min_attempts) & (F.col("solved") == 0))
            .select("user_id", "step_id", "attempts", "last_attempt_at"))


def common_wrong_answers(latest: DataFrame, course_structure: DataFrame, course_staff: DataFrame, first_course_day: dt.date,
                         top: int = 5) -> DataFrame:
    """The `top` wrong replies of each step that most learners gave, at least two:
    `rank`, `reply`, `learners`, and their `share` of all who answered the step
    wrongly.  Replies are compared as stored, and ties go by their characters'
    code points.  `latest` has the newest version of each submission."""
    steps = small_side(course_structure.select("step_id").distinct())
    wrong = (latest.where((F.col("status") == "wrong") & F.col("reply").isNotNull() & F.col("user_id").isNotNull()
                          & (F.col("submission_time") >= day_start(first_course_day)))
             .select("step_id", "user_id", "reply").join(steps, "step_id", "left_semi"))
    given = exclude_users(wrong, staff_ids(course_staff)).distinct()
    answering = given.groupBy("step_id", "user_id").agg(F.count(F.lit(1)).alias("n")).groupBy("step_id").agg(
        F.count(F.lit(1)).alias("answering"))
    common = given.groupBy("step_id", "reply").agg(F.count(F.lit(1)).alias("learners")).where("learners > 1")
    order = Window.partitionBy("step_id").orderBy(F.desc("learners"), "reply")
    ranked = common.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(small_side(answering), "step_id").select("step_id", "rank", "reply", "learners",
                                                                (F.col("learners") / F.col("answering")).alias("share"))


def gradebook_coverage(kept: DataFrame, gradebook: DataFrame, course_staff: DataFrame) -> DataFrame:
    """Learners in the gradebook or with kept rows (staff excluded), with
    both flags and the kept-row count."""
    attempts = kept.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("kept_rows"))
    enrolled = exclude_users(gradebook.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
                             staff_ids(course_staff)).withColumn("in_gradebook", F.lit(True))
    out = enrolled.join(attempts, "user_id", "full")
    return out.select("user_id", F.coalesce("in_gradebook", F.lit(False)).alias("in_gradebook"),
                      F.col("kept_rows").isNotNull().alias("has_attempts"),
                      F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"))


def churn_rate_by_day(features: DataFrame) -> DataFrame:
    """Per feature day: learners, churn-labelled learners and their share."""
    agg = features.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("learners"),
                                      F.sum("target_14d").cast("bigint").alias("churned"))
    return agg.select("day", "learners", "churned", (F.col("churned") / F.col("learners")).alias("churn_rate"))


def feature_daily_profile(features: DataFrame) -> DataFrame:
    """Per feature day: rows and the means of the four features."""
    return features.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("days_offline").alias("mean_days_offline"),
        F.avg("solved_total").alias("mean_solved_total"),
        F.avg("success_rate_14d").alias("mean_success_rate_14d"),
        F.avg("avg_submits_14d").alias("mean_avg_submits_14d"))


def approx_feature_quantiles(features: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000,
                             columns=("days_offline", "solved_total", "success_rate_14d", "avg_submits_14d")) -> DataFrame:
    """Approximate quantiles of each feature in one aggregation (Greenwald-
    Khanna sketches, rank error about n / `accuracy`)."""
    qs = [float(q) for q in quantiles]
    aggs = [F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c) for c in columns]
    wide = features.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                         F.col(c).alias("v")).alias("pairs"))
        for c in columns])).alias("f"))
    return (stacked.select("f.feature", F.explode("f.pairs").alias("p"))
            .select("feature", F.col("p.q").alias("quantile"), F.col("p.v").alias("value")))
