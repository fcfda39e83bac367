"""Physical plan checks for the feature job: everything stays in the JVM,
there is no cartesian product, and the windows share one shuffle by
learner."""

from __future__ import annotations

import os
import re

from dropwatch.operators import activity
from dropwatch.plans.pipeline import CoursePipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shape(spark, sf001):
    # A persisted identical plan from another test would be substituted in.
    spark.catalog.clearCache()
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(CoursePipeline.from_dir(spark, sf001).features)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    by_learner = re.findall(r"Exchange hashpartitioning\(user_id#\d+L, \d+\)", plan)
    assert len(by_learner) == 1
    assert "reply" not in plan


def test_panel_partitions_follow_from_its_rows(spark, sf001, monkeypatch):
    rows = CoursePipeline.from_dir(spark, sf001).panel.count()
    monkeypatch.setattr(activity, "PANEL_ROWS", rows // 40)
    panel = CoursePipeline.from_dir(spark, sf001).panel
    assert panel.rdd.getNumPartitions() >= 40 and panel.count() == rows


def test_tasks_of_the_daily_counts_follow_from_the_attempts(spark, sf001, monkeypatch):
    clean = CoursePipeline.from_dir(spark, sf001).clean
    want = sorted(tuple(r) for r in activity.daily_activity(clean).collect())
    monkeypatch.setattr(activity, "ATTEMPTS", clean.count() // 40)
    daily = activity.daily_activity(clean)
    assert daily.rdd.getNumPartitions() >= 39 and sorted(tuple(r) for r in daily.collect()) == want
