"""Approximate queries against exact answers, and laws of the feature job
that must hold whatever the data, row order or partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dropwatch.operators import metrics
from dropwatch.plans import jobs
from dropwatch.plans.pipeline import CoursePipeline
from dropwatch.sources.exports import CourseTables


def test_approx_daily_active_learners_within_five_percent(spark, sf01):
    exact = {r.day: (r.learners, r.submissions) for r in jobs.daily_active_learners(spark, sf01).collect()}
    for r in jobs.approx_daily_active_learners(spark, sf01).collect():
        learners, subs = exact[r.day]
        assert r.submissions == subs
        assert abs(r.learners_estimate - learners) <= 0.05 * learners
        if learners == 0:
            assert r.learners_estimate == 0.0


def test_approx_feature_quantiles_rank_error(spark, sf01):
    feats = jobs.build_churn_features(spark, sf01).toPandas()
    n = len(feats)
    got = jobs.approx_feature_quantiles(spark, sf01).collect()
    assert len(got) == 12
    for r in got:
        values = feats[r.feature].astype(float)
        lo, hi = int((values < r.value).sum()) + 1, int((values <= r.value).sum())
        target = math.ceil(r.quantile * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.feature, r.quantile)


def test_approx_top_steps_cover_heavy_hitters(spark, sf01):
    kept = CoursePipeline.from_dir(spark, sf01).kept
    n = kept.count()
    exact = {r.step_id: r["count"] for r in kept.groupBy("step_id").count().collect()}
    got = jobs.approx_top_steps(spark, sf01).collect()
    assert len(got) <= 20
    for r in got:
        assert abs(r.attempts_estimate - exact[r.step_id]) <= 0.01 * n
    heavy = {s for s, c in exact.items() if c > 0.05 * n}
    assert heavy <= {r.step_id for r in got}


@pytest.mark.parametrize("spread", [1.0, 1e-9])
def test_approx_roc_auc_of_crowded_scores(spark, spread):
    """Scores that share a bin are ranked exactly."""
    rng = np.random.default_rng(2)
    label = rng.integers(0, 2, 3000)
    score = 0.4 + spread * 0.1 * (rng.normal(size=3000) + label)
    rows = spark.createDataFrame([(float(s), int(y)) for s, y in zip(score, label)], "score double, label int")
    exact, approx = metrics.roc_auc(rows).first(), metrics.approx_roc_auc(rows).first()
    assert approx.roc_auc == pytest.approx(exact.roc_auc, rel=0.01) and 0.6 < exact.roc_auc < 0.95
    assert metrics.approx_roc_auc(rows.where("label = 1")).first().roc_auc is None
    assert tuple(metrics.approx_roc_auc(rows.where("false")).first()) == (None, 0, 0)


def test_approx_roc_auc_within_one_percent(spark, sf01):
    exact = jobs.roc_auc(spark, sf01).first()
    approx = jobs.approx_roc_auc(spark, sf01).first()
    assert (approx.n_pos, approx.n_neg) == (exact.n_pos, exact.n_neg)
    assert approx.roc_auc == pytest.approx(exact.roc_auc, rel=0.01)


def test_roc_curve_is_monotone_and_ends_at_one(spark, sf01):
    pts = sorted(jobs.roc_curve(spark, sf01).collect(), key=lambda r: -r.threshold)
    for a, b in zip(pts, pts[1:]):
        assert b.tpr >= a.tpr and b.fpr >= a.fpr
    assert pts[-1].tpr == 1.0 and pts[-1].fpr == 1.0


def test_backtest_matches_the_single_logistic_fit(spark, sf01):
    import datetime as dt
    row = [r for r in jobs.backtest_checkpoints(spark, sf01).collect() if r.checkpoint == dt.date(2025, 12, 1)][0]
    from dropwatch.operators import metrics
    scored = jobs.predict_logistic(spark, sf01).join(jobs.checkpoint_rows(spark, sf01), "user_id")
    auc = metrics.roc_auc(scored, "pred_proba", "target_14d").first()
    assert row.test_rows == auc.n_pos + auc.n_neg and row.positives == auc.n_pos
    assert row.train_rows == jobs.train_rows(spark, sf01).count()
    assert row.roc_auc == pytest.approx(auc.roc_auc, abs=1e-9)


def test_panel_and_feature_laws(spark, sf01):
    p = CoursePipeline.from_dir(spark, sf01)
    panel = p.panel
    assert panel.count() == panel.select("user_id", "day").distinct().count()
    assert panel.where("n_solved_tasks > n_tasks OR n_tasks > n_submits").count() == 0
    assert (panel.agg(F.sum("n_submits")).first()[0] == p.daily.agg(F.sum("n_submits")).first()[0])
    f = p.features
    assert f.where("success_rate_14d < 0 OR success_rate_14d > 1 OR days_offline < 0").count() == 0
    w = Window.partitionBy("user_id").orderBy("day")
    falls = f.withColumn("prev", F.lag("solved_total").over(w)).where("solved_total < prev")
    assert falls.count() == 0
    per_learner = panel.groupBy("user_id").count().join(p.first_days, "user_id")
    cal = p.calendar.select("day")
    expected = per_learner.join(cal, cal.day >= per_learner.first_day).groupBy("user_id", "count").agg(
        F.count(F.lit(1)).alias("days"))
    assert expected.where("days != count").count() == 0


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    p = CoursePipeline.from_dir(spark, sf001)
    t = p.tables
    shuffled = CourseTables(t.submissions.repartition(5, F.rand(3)).orderBy(F.rand(4)),
                            t.course_structure.repartition(3), t.course_staff.repartition(2))
    a = sorted(tuple(r) for r in p.features.collect())
    b = sorted(tuple(r) for r in CoursePipeline(shuffled).features.collect())
    assert a == b
