"""Streaming jobs: the final tables equal the batch jobs, and a restart
from the checkpoint gives the same result as one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dropwatch.operators import audits
from dropwatch.operators.audits import latest_versions
from dropwatch.params import CourseParams
from dropwatch.plans.pipeline import CoursePipeline
from dropwatch.sources.exports import load_course_tables, read_raw_submissions
from dropwatch.streaming import activity as sa
from dropwatch.streaming import latest as sl

PARTS = 6


def _landing(spark, data_dir: str, root: str) -> list[str]:
    """The export split into PARTS folders by ranges of export time."""
    subs = read_raw_submissions(spark, data_dir)
    runs = subs.select("exported_at").distinct().withColumn("part", F.ntile(PARTS).over(Window.orderBy("exported_at")))
    tagged = subs.join(F.broadcast(runs), "exported_at")
    out = []
    for i in range(1, PARTS + 1):
        path = os.path.join(root, "staged", f"part-{i}")
        tagged.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _arrive(folders: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for folder in folders:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(landing, f"{os.path.basename(folder)}-{name}"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def staged(spark, sf001, scratch_dir):
    return scratch_dir, _landing(spark, sf001, scratch_dir)


def test_latest_submissions_stream_with_restart(spark, sf001, staged):
    root, parts = staged
    landing = os.path.join(root, "landing")
    _arrive(parts[:2], landing)
    sl.stream_latest_submissions(spark, landing, os.path.join(root, "t"), os.path.join(root, "ck"), files_per_batch=1)
    _arrive(parts[2:], landing)
    sl.stream_latest_submissions(spark, landing, os.path.join(root, "t"), os.path.join(root, "ck"), files_per_batch=1)
    want = latest_versions(read_raw_submissions(spark, sf001))
    assert _rows(sl.read_latest(spark, os.path.join(root, "t"))) == _rows(want)


def test_upsert_is_idempotent_and_order_free(spark, sf001, scratch_dir):
    subs = read_raw_submissions(spark, sf001)
    path = os.path.join(scratch_dir, "t")
    late, early = subs.randomSplit([0.5, 0.5], seed=7)
    sl.merge_latest(late, path)
    sl.merge_latest(early, path)
    sl.merge_latest(subs, path)
    assert _rows(sl.read_latest(spark, path)) == _rows(latest_versions(subs))


def test_daily_activity_stream_equals_batch(spark, sf001, staged):
    root, parts = staged
    landing = os.path.join(root, "landing")
    t = load_course_tables(spark, sf001)
    start = CourseParams().first_course_day
    for batch in (parts[:3], parts[3:]):
        _arrive(batch, landing)
        sa.stream_daily_activity(spark, landing, t.course_structure, t.course_staff, start,
                                 os.path.join(root, "daily"), os.path.join(root, "ck"), files_per_batch=2)
    want = CoursePipeline(t).daily
    assert _rows(sa.read_daily_activity(spark, os.path.join(root, "daily"))) == _rows(want)


def test_last_seen_stream_equals_batch(spark, sf001, staged):
    root, parts = staged
    landing = os.path.join(root, "landing")
    _arrive(parts, landing)
    sa.stream_learner_last_seen(spark, landing, os.path.join(root, "seen"), os.path.join(root, "ck"),
                                files_per_batch=2)
    subs = read_raw_submissions(spark, sf001).where(F.col("user_id").isNotNull())
    want = subs.groupBy("user_id").agg(F.min("submission_time"), F.max("submission_time"),
                                       F.count(F.lit(1)).cast("bigint"))
    assert _rows(sa.read_learner_last_seen(spark, os.path.join(root, "seen"))) == _rows(want)


def test_feature_refresh_equals_full_build(spark, sf001, staged):
    root, parts = staged
    landing = os.path.join(root, "landing")
    t = load_course_tables(spark, sf001)
    start = CourseParams().first_course_day
    for batch in (parts[:3], parts[3:]):
        _arrive(batch, landing)
        sa.stream_feature_refresh(spark, landing, t.course_structure, t.course_staff, start,
                                  os.path.join(root, "state"), os.path.join(root, "features"),
                                  os.path.join(root, "ck"), files_per_batch=2)
    got = sa.read_features(spark, os.path.join(root, "features"))
    assert _rows(got) == _rows(CoursePipeline(t).features)


def test_hourly_stream_counts_only_rows_within_the_watermark(spark, sf001, staged):
    root, parts = staged
    landing = os.path.join(root, "landing")
    _arrive(parts, landing)
    sa.stream_hourly_submissions(spark, landing, os.path.join(root, "hourly"), os.path.join(root, "ck"),
                                 files_per_batch=1)
    got = sa.read_hourly_submissions(spark, os.path.join(root, "hourly"))
    total = read_raw_submissions(spark, sf001).count()
    assert got.where(F.col("submissions") <= 0).count() == 0
    assert got.agg(F.sum("submissions")).first()[0] <= total
    assert got.select("window_start").distinct().count() == got.count()


def test_hourly_stream_has_the_hours_still_open(spark, sf001, staged):
    root, parts = staged
    landing = os.path.join(root, "landing")
    for arrived in (parts[:3], parts[3:]):
        _arrive(arrived, landing)
        sa.stream_hourly_submissions(spark, landing, os.path.join(root, "hourly"), os.path.join(root, "ck"),
                                     lateness="3650 days", files_per_batch=1)
    got = sa.read_hourly_submissions(spark, os.path.join(root, "hourly")).select("window_start", "submissions")
    hour = F.date_trunc("hour", F.timestamp_seconds("submission_time"))
    known = read_raw_submissions(spark, sf001).where("submission_time is not null")
    assert _rows(got) == _rows(known.groupBy(hour.alias("window_start")).count())


def test_a_later_batch_leaves_older_days_alone(spark, sf001, scratch_dir):
    """One more day of attempts writes the last weeks only, and a repeated batch
    changes nothing."""
    subs = read_raw_submissions(spark, sf001)
    t = load_course_tables(spark, sf001)
    start = CourseParams().first_course_day
    last = subs.agg(F.max("submission_time")).first()[0] - 86_400
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "features")

    def refresh(checkpoint: str) -> None:
        sa.stream_feature_refresh(spark, landing, t.course_structure, t.course_staff, start, os.path.join(scratch_dir, "state"),
                                  out, os.path.join(scratch_dir, checkpoint), files_per_batch=100)

    subs.where(F.col("submission_time") <= last).coalesce(1).write.mode("append").parquet(landing)
    refresh("ck")
    days = [r.day for r in CoursePipeline(t).calendar.orderBy("day").collect()]
    subs.where(F.col("submission_time") > last).coalesce(1).write.mode("append").parquet(landing)
    refresh("ck")
    assert spark.read.parquet(out).where("batch = 1").agg(F.min("day")).first()[0] >= days[-16]
    want = _rows(CoursePipeline(t).features)
    assert _rows(sa.read_features(spark, out)) == want


def test_a_repeated_batch_counts_once(spark):
    rows = [(1, dt.date(2025, 10, 1), 5, 2, 1, 0)] * 2 + [(1, dt.date(2025, 10, 1), 5, 3, 0, 1)]
    state = spark.createDataFrame(rows, "user_id long, day date, step_id long, n_rows long, solved int, batch int")
    assert [(r.n_rows, r.solved) for r in sa._summed(state).collect()] == [(5, 1)]


def test_a_run_takes_all_new_files_as_one_batch(spark, sf001, staged):
    root, parts = staged
    landing = os.path.join(root, "landing")
    t = load_course_tables(spark, sf001)
    start = CourseParams().first_course_day
    _arrive(parts, landing)
    read_raw_submissions(spark, sf001).repartition(12).write.mode("append").parquet(landing)
    out = os.path.join(root, "daily")
    sa.stream_daily_activity(spark, landing, t.course_structure, t.course_staff, start, out, os.path.join(root, "ck"))
    assert [r.batch for r in spark.read.parquet(out).select("batch").distinct().collect()] == [0]


def test_daily_counts_keep_no_state_between_batches(spark, sf001, staged):
    root, parts = staged
    landing, progress = os.path.join(root, "landing"), os.path.join(root, "ck")
    t = load_course_tables(spark, sf001)
    _arrive(parts, landing)
    sa.stream_daily_activity(spark, landing, t.course_structure, t.course_staff, CourseParams().first_course_day,
                             os.path.join(root, "daily"), progress)
    assert not os.path.exists(os.path.join(progress, "state"))


@pytest.mark.parametrize("most", [8_000_000, 0])
def test_only_repeated_submissions_are_shuffled_whole(spark, monkeypatch, most):
    monkeypatch.setattr(audits, "MAX_REPEATED", most)
    day = [dt.datetime(2025, 10, d) for d in range(1, 5)]
    rows = [(1, "a", day[0]), (2, "b", day[0]), (2, "c", day[2]), (2, "d", day[1]), (3, "e", day[3]), (3, "e", day[3]),
            (None, "f", day[0]), (None, "g", day[1])]
    latest = latest_versions(spark.createDataFrame(rows, "submission_id long, reply string, exported_at timestamp"))
    got = {(r.submission_id, r.reply) for r in latest.collect()}
    assert got == {(1, "a"), (2, "c"), (3, "e"), (None, "g")} and latest.count() == 4
    assert "BroadcastHashJoin" in latest._jdf.queryExecution().executedPlan().toString()


def test_the_map_marks_all_repeated_ids_and_few_others(spark):
    rows = spark.range(20_000).select(F.col("id").alias("submission_id"))
    marked = audits._marked_in_map(rows, rows.where("submission_id % 20 = 0")).where("again")
    assert marked.where("submission_id % 20 = 0").count() == 1000
    assert marked.count() < 1010
