"""Hand-worked cases for the rules that are easy to get wrong: observed
calendar frames, censored labels, rounding, UTC days, nulls, doubled step
listings, metrics with ties, report ordering and CSV binding.  All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dropwatch.operators import activity, features, metrics, report
from dropwatch.operators.features import SplitError
from dropwatch.params import CourseParams
from dropwatch.plans.pipeline import CoursePipeline
from dropwatch.sources.exports import COURSE_STRUCTURE, SUBMISSIONS, CourseTables, MissingColumnError, read_export

STRUCTURE_CSV = """step_id,step_cost
10,1
11,2
12,0
"""

# `note` is an extra column the reader must ignore.
SUBMISSIONS_CSV = """submission_id,step_id,user_id,submission_time,status,score,note,exported_at
1,10,1,1704067199,correct,1.0,one second before the course starts,2024-02-01 00:00:00
2,10,1,1704067200,wrong,0.0,first second of Jan 1,2024-02-01 00:00:00
3,10,1,1704070800,correct,1.0,solved,2024-02-01 00:00:00
4,10,1,1704074400,correct,1.0,same task and day so counted once,2024-02-01 00:00:00
5,11,1,1704153599,correct,0.5,partial credit in the last second of Jan 1,2024-02-01 00:00:00
6,10,1,1704153600,correct,1.0,solved again on Jan 2 so counted again,2024-02-01 00:00:00
7,12,2,1704157200,correct,0.0,zero-cost task counts as solved,2024-02-01 00:00:00
8,10,99,1704240000,correct,1.0,admin so Jan 3 is not in the calendar,2024-02-01 00:00:00
9,77,2,1704326400,correct,1.0,unknown task so Jan 4 is not in the calendar,2024-02-01 00:00:00
10,11,2,1704412800,wrong,1.0,full score but wrong status,2024-02-01 00:00:00
11,10,,1704499200,correct,1.0,no user but puts Jan 6 in the calendar,2024-02-01 00:00:00
12,11,3,1705708800,correct,,no score so not solved,2024-02-01 00:00:00
13,11,2,1705712400,correct,1.0,returns on Jan 20,2024-02-01 00:00:00
"""

EXPECTED_F1 = """user_id,day,n_submits,n_tasks,n_solved_tasks,solved_total,days_offline,success_rate_14d,avg_submits_14d,target_14d
1,2024-01-01,4,2,1,1,0,0.5,0.29,0
1,2024-01-02,1,1,1,2,0,0.67,0.36,1
1,2024-01-05,0,0,0,2,3,0.67,0.36,1
1,2024-01-06,0,0,0,2,4,0.67,0.36,1
1,2024-01-20,0,0,0,2,18,0.67,0.36,0
2,2024-01-02,1,1,1,1,0,1.0,0.07,0
2,2024-01-05,1,1,0,1,0,0.5,0.14,0
2,2024-01-06,0,0,0,1,1,0.5,0.14,0
2,2024-01-20,1,1,1,2,0,0.67,0.21,0
3,2024-01-20,1,1,0,0,0,0.0,0.07,0
"""

START = dt.date(2024, 1, 1)


def _write(tmp: str, name: str, text: str) -> str:
    path = os.path.join(tmp, f"{name}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _f1_tables(spark, tmp, structure=STRUCTURE_CSV, submissions=SUBMISSIONS_CSV) -> CourseTables:
    subs = read_export(spark, _write(tmp, "submissions", submissions), SUBMISSIONS, fmt="csv")
    steps = read_export(spark, _write(tmp, "course_structure", structure), COURSE_STRUCTURE, fmt="csv")
    staff = spark.createDataFrame([(99, "tester", dt.datetime(2023, 1, 1))], "user_id bigint, role string, added_at timestamp")
    return CourseTables(subs, steps, staff)


def _f1_pipeline(spark, tmp, **kw) -> CoursePipeline:
    return CoursePipeline(_f1_tables(spark, tmp, **kw), CourseParams(first_course_day=START))


def _expected(text: str) -> list[tuple]:
    lines = text.strip().splitlines()[1:]
    out = []
    for line in lines:
        v = line.split(",")
        out.append((int(v[0]), dt.date.fromisoformat(v[1]), *[int(x) for x in v[2:7]], float(v[7]), float(v[8]),
                    int(v[9])))
    return out


def test_f1_raw_submissions_to_features(spark, scratch_dir):
    p = _f1_pipeline(spark, scratch_dir)
    got = (p.panel.join(p.features, ["user_id", "day"])
           .select("user_id", "day", "n_submits", "n_tasks", "n_solved_tasks", "solved_total", "days_offline",
                   "success_rate_14d", "avg_submits_14d", "target_14d")
           .orderBy("user_id", "day").collect())
    assert [tuple(r) for r in got] == _expected(EXPECTED_F1)
    days = [r.day for r in p.calendar.orderBy("day").collect()]
    assert days == [dt.date(2024, 1, d) for d in (1, 2, 5, 6, 20)]


def test_f1_is_independent_of_the_session_time_zone(spark, scratch_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = sorted(tuple(r) for r in _f1_pipeline(spark, scratch_dir).features.collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = sorted(tuple(r) for r in _f1_pipeline(spark, scratch_dir).features.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert west == east


def test_f1_with_a_step_listed_twice_doubles_its_attempts(spark, scratch_dir):
    p = _f1_pipeline(spark, scratch_dir, structure=STRUCTURE_CSV + "10,1\n")
    row = p.daily.where((F.col("user_id") == 1) & (F.col("day") == START)).first()
    assert (row.n_submits, row.n_tasks, row.n_solved_tasks) == (7, 2, 1)


def test_csv_binding_by_name_with_quotes_and_newlines(spark, scratch_dir):
    reordered = ('note,score,status,submission_time,user_id,step_id,submission_id,exported_at\n'
                 '"a ""quoted"", multi\nline note",1.0,correct,1704070800,1,10,3,2024-02-01 00:00:00\n')
    rows = read_export(spark, _write(scratch_dir, "reordered", reordered), SUBMISSIONS, fmt="csv").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.submission_id, r.step_id, r.user_id, r.status, r.score) == (3, 10, 1, "correct", 1.0)


def test_missing_required_column_is_named(spark, scratch_dir):
    path = _write(scratch_dir, "bad", "step_id,cost\n1,2\n")
    with pytest.raises(MissingColumnError, match="step_cost"):
        read_export(spark, path, COURSE_STRUCTURE, fmt="csv")


def test_nan_score_becomes_null(spark):
    df = spark.createDataFrame([(1, 1, 1, 0.0, "correct", float("nan"), dt.datetime(2024, 1, 1))],
                               "submission_id bigint, step_id bigint, user_id bigint, submission_time double, "
                               "status string, score double, exported_at timestamp")
    from dropwatch.sources.exports import bind_columns
    assert bind_columns(df, SUBMISSIONS).first().score is None


def _panel(spark, counts):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), c, c, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "user_id bigint, day date, n_submits bigint, n_tasks bigint, n_solved_tasks bigint")


def test_f2_frame_boundaries(spark):
    counts = [1 if d in (1, 16) else 0 for d in range(1, 18)]
    got = {r.day.day: r for r in features.churn_features(_panel(spark, counts)).collect()}
    want = {1: (1, 0, 1.0, 0.07, 1), 2: (1, 1, 1.0, 0.07, 0), 14: (1, 13, 1.0, 0.07, 0),
            15: (1, 14, 0.0, 0.0, 0), 16: (2, 0, 1.0, 0.07, 1), 17: (2, 1, 1.0, 0.07, 0)}
    for d, w in want.items():
        r = got[d]
        assert (r.solved_total, r.days_offline, r.success_rate_14d, r.avg_submits_14d, r.target_14d) == w, d


@pytest.mark.parametrize("num,den,want", [(23, 40, 0.57), (1, 8, 0.12), (1, 3, 0.33), (5, 8, 0.62)])
def test_rounding_is_half_to_even_after_scaling(spark, num, den, want):
    from dropwatch.functions import round2
    got = spark.range(1).select(round2(F.lit(num / den)).alias("r")).first().r
    assert got == want


def test_rounding_matches_numpy_on_many_fractions(spark):
    import numpy as np
    from dropwatch.functions import round2
    pairs = [(a, b) for b in range(1, 120) for a in range(0, b + 1)]
    df = spark.createDataFrame(pairs, "a int, b int").select("a", "b", round2(F.col("a") / F.col("b")).alias("r"))
    for r in df.collect():
        assert r.r == float(np.round(r.a / r.b, 2)), (r.a, r.b)


F3 = [(1, 0.9, 1), (0, 0.8, 1), (1, 0.8, 1), (1, 0.5, 0), (0, 0.3, 0), (0, 0.1, 0)]


def test_f3_metrics(spark):
    df = spark.createDataFrame(F3, "label int, pred_proba double, prediction int")
    m = metrics.evaluate(df, "label").first()
    assert m.roc_auc == pytest.approx(7.5 / 9)
    assert (m.true_positive, m.true_negative, m.false_positive, m.false_negative) == (2, 2, 1, 1)


def test_one_class_test_rows_give_null_auc_and_counts(spark):
    df = spark.createDataFrame([(0, 0.2, 0), (0, 0.7, 1)], "label int, pred_proba double, prediction int")
    m = metrics.evaluate(df, "label").first()
    assert m.roc_auc is None
    assert (m.true_positive, m.true_negative, m.false_positive, m.false_negative) == (0, 1, 1, 0)


def test_f4_report_order(spark):
    gradebook = spark.createDataFrame(
        [(1, "A", "a", 10.004), (2, "B", "b", 10.0), (3, "C", "c", 49.996), (4, "D", "d", 10.0),
         (5, "E", "e", None), (6, "F", "f", 20.5), (99, "G", "g", 5.0)],
        "user_id bigint, last_name string, first_name string, total double")
    preds = spark.createDataFrame([(1, 0.2), (2, 0.7), (3, 0.9), (7, 0.6)], "user_id bigint, pred_proba double")
    staff = spark.createDataFrame([(99,)], "user_id bigint")
    got = [tuple(r) for r in report.risk_report(gradebook, preds, staff, 50).collect()]
    assert got == [("6", 20.5, 0.0, 1), ("2", 10.0, 0.7, 2), ("1", 10.0, 0.2, 3), ("4", 10.0, 0.0, 4)]


def test_checkpoint_that_is_not_an_observed_day_is_an_error(spark, scratch_dir):
    p = _f1_pipeline(spark, scratch_dir).with_params(checkpoint=dt.date(2024, 1, 3))
    with pytest.raises(SplitError, match="2024-01-03"):
        p.checkpoint_rows().collect()


def test_null_user_rows_survive_cleaning_but_get_no_panel_row(spark, scratch_dir):
    p = _f1_pipeline(spark, scratch_dir)
    assert p.clean.where(F.col("user_id").isNull()).count() == 1
    assert p.panel.where(F.col("user_id").isNull()).count() == 0


def test_calendar_window_variant_equals_rows_without_gaps(spark):
    counts = [1 if d in (1, 16) else 0 for d in range(1, 18)]
    panel = _panel(spark, counts)
    by_rows = sorted(tuple(r) for r in features.churn_features(panel).collect())
    by_days = sorted(tuple(r) for r in features.calendar_window_features(panel).collect())
    assert by_rows == by_days


def test_small_shuffles_before_the_panel_are_not_merged(spark):
    """One active day can stand for hundreds of panel rows, so their number counts."""
    days = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in range(40)]
    daily = spark.createDataFrame([(user, days[0], 1, 1, 1) for user in range(60)],
                                  "user_id bigint, day date, n_submits bigint, n_tasks bigint, n_solved_tasks bigint")
    panel = activity.activity_panel(daily, activity.number_days(spark.createDataFrame([(d,) for d in days], "day date")), daily)
    tasks = panel.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 60 * 40 and len(tasks) > 1
