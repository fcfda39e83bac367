"""Results follow the export folder, also within one session."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from dropwatch.params import CourseParams
from dropwatch.plans import jobs


def test_features_see_exports_that_arrive_after_training(spark, sf001, scratch_dir):
    for name in ("course_structure", "course_staff"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    submissions = spark.read.parquet(f"{sf001}/submissions.parquet")
    early = F.col("user_id") % 2 == 0
    submissions.where(early).write.parquet(f"{scratch_dir}/submissions.parquet")
    before = jobs.build_churn_features(spark, scratch_dir).count()
    assert jobs.predict_logistic(spark, scratch_dir).count() > 0
    submissions.where(~early).write.mode("append").parquet(f"{scratch_dir}/submissions.parquet")
    after = jobs.build_churn_features(spark, scratch_dir).count()
    assert after == jobs.build_churn_features(spark, sf001).count() > before


def test_features_from_csv_files_in_parts(spark, sf001, scratch_dir):
    """Parts of an export may differ in the order of their columns, and replies hold
    line breaks, commas and quotes; staff come as a list."""
    subs = spark.read.parquet(f"{sf001}/submissions.parquet").withColumn("reply", F.lit('made up, "quoted"\nreply\\'))
    csv = lambda rows, name: rows.write.mode("append").option("header", True).option("escape", '"').csv(f"{scratch_dir}/{name}")
    csv(subs.where("step_id % 2 = 0").coalesce(2), "attempts")
    csv(subs.where("step_id % 2 = 1 or step_id is null").select(F.lit("x").alias("more"), *reversed(subs.columns)), "attempts")
    csv(spark.read.parquet(f"{sf001}/course_structure.parquet"), "steps")
    staff = [r.user_id for r in spark.read.parquet(f"{sf001}/course_staff.parquet").collect()]
    got = jobs.churn_features_from_files(spark, f"{scratch_dir}/attempts", f"{scratch_dir}/steps", staff)
    want = jobs.build_churn_features(spark, sf001)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_features_from_csv_exports_with_own_parameters(spark, sf001, scratch_dir):
    for name in ("submissions", "course_structure", "course_staff"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.option("header", True).option("escape", '"').csv(
            f"{scratch_dir}/{name}.csv")
    late = CourseParams(first_course_day=dt.date(2025, 11, 1))
    from_csv = jobs.build_churn_features(spark, scratch_dir, params=late, fmt="csv")
    from_parquet = jobs.build_churn_features(spark, sf001, params=late)
    assert from_csv.count() == from_parquet.count() > 0
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_csv.agg(F.min("day")).first()[0] >= late.first_course_day


def test_course_start_reaches_the_scan(spark, sf001):
    plan = jobs.clean_submissions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(submission_time" in plan
