"""Histories, tuning, calibration, explanations, lesson windows and run summaries."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropwatch.functions import round2
from dropwatch.operators import metrics
from dropwatch.operators.features import SplitError
from dropwatch.operators.run_log import METRICS, run_log_summary
from dropwatch.params import DEFAULT_FEATURES
from dropwatch.plans import jobs, training, walk_forward
from dropwatch.plans.pipeline import CoursePipeline
from dropwatch.sources import MissingColumnError
from test_models import newton_logistic

CHECKPOINT = dt.date(2025, 12, 1)


def test_history_has_each_days_report(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/history"
    days = (dt.date(2025, 11, 24), dt.date(2025, 12, 1))
    rows = jobs.at_risk_report_history(spark, sf001, path, days=days).collect()
    exports = spark.read.parquet(f"{sf001}/gradebook_exports.parquet").select("user_id", "export_day", round2("total").alias("total"))
    exports = exports.distinct().toPandas()
    staff = {r.user_id for r in spark.read.parquet(f"{sf001}/course_staff.parquet").collect()}
    observed = [r.day for r in jobs.observed_calendar(spark, sf001).collect() if days[0] <= r.day <= days[1]]
    predicted = {r.user_id: r.pred_proba for r in jobs.predict_churn(spark, sf001).collect()}
    assert {r.day for r in rows} == set(observed)
    for day in observed:
        book = exports[exports.export_day == max(d for d in exports.export_day if d <= day)]
        want = {int(u): t for u, t in zip(book.user_id, book.total) if t < 60 and u not in staff}
        got = sorted((r for r in rows if r.day == day), key=lambda r: r["rank"])
        assert {int(r.user_id): r.total for r in got} == want
        order = [(-r.total, -r.pred_proba, int(r.user_id)) for r in got]
        assert order == sorted(order) and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in rows:
        if r.day == CHECKPOINT:
            assert r.pred_proba == pytest.approx(predicted.get(int(r.user_id), 0.0))
    again = jobs.at_risk_report_history(spark, sf001, path, days=(CHECKPOINT, CHECKPOINT)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_no_training_label_looks_at_a_tested_day(spark, sf001):
    p = CoursePipeline.from_dir(spark, sf001)
    days = walk_forward.observed_days(p)
    for tested in jobs.TUNING_DAYS:
        cutoff = walk_forward.settled_before(days, tested)
        last_trained = days[days.index(cutoff) - 1]
        assert sum(last_trained < day < tested for day in days) == 14
        assert days[days.index(last_trained) + p.params.horizon] < tested
    with pytest.raises(SplitError, match="2025-10-14"):
        walk_forward.settled_before(days, dt.date(2025, 10, 14))


def test_tuning_chooses_the_best_of_past_days(spark, sf01):
    p = CoursePipeline.from_dir(spark, sf01)
    rows = {(r.depth, r.learning_rate): r for r in jobs.tune_churn_model(spark, sf01).collect()}
    assert set(rows) == {(d, r) for d in (4, 6, 8) for r in (0.03, 0.1)}
    chosen = [r for r in rows.values() if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_auc == max(r.validation_auc for r in rows.values())
    assert [r.checkpoint_auc is not None for r in rows.values()] == [r.chosen for r in rows.values()]
    days = walk_forward.observed_days(p)
    plain = []
    for day in jobs.TUNING_DAYS:  # the same model through the single-model path
        train = p.features.where(F.col("day") < F.lit(walk_forward.settled_before(days, day)))
        model = training.models.fit_churn_model(train, list(DEFAULT_FEATURES), "target_14d", "CatBoost", {"depth": 4})
        scored = training.models.score_rows(model, p.features.where(F.col("day") == F.lit(day)), ["target_14d"])
        plain.append(metrics.roc_auc(scored, "pred_proba", "target_14d").first().roc_auc)
    assert rows[4, 0.1].validation_auc == pytest.approx(np.mean(plain), abs=1e-6)


def test_rising_means_are_the_closest_rising_values():
    rng = np.random.default_rng(4)
    for _ in range(20):
        rows = rng.integers(1, 6, 12)
        ones = rng.binomial(rows, np.sort(rng.random(12)))
        got = walk_forward.rising_means(rows, ones)
        share = ones / rows
        # the largest mean from a group on, over the smallest of all ends: the min-max formula
        mean = lambda a, b: ones[a:b + 1].sum() / rows[a:b + 1].sum()
        want = [max(min(mean(a, b) for b in range(i, 12)) for a in range(i + 1)) for i in range(12)]
        assert got == pytest.approx(want) and (np.diff(got) >= -1e-12).all() and len(share) == 12


def test_calibrated_risks_match_outcomes(spark, sf01):
    rows = jobs.calibrate_churn_risk(spark, sf01).join(jobs.build_churn_features(spark, sf01), ["user_id", "day"]).toPandas()
    assert rows[["pred_proba", "calibrated_proba"]].stack().between(0, 1).all()
    past = rows[rows.day < CHECKPOINT]
    assert past.day.min() == jobs.CALIBRATION_START
    assert past.calibrated_proba.mean() == pytest.approx(past.target_14d.mean())
    ordered = rows.sort_values("pred_proba").calibrated_proba.to_numpy()
    assert (np.diff(ordered) >= -1e-12).all()
    assert len(rows[rows.day == CHECKPOINT]) == jobs.checkpoint_rows(spark, sf01).count()


def test_effects_explain_the_log_odds(spark, sf01):
    rows = jobs.explain_churn_risk(spark, sf01).collect()
    predicted = {r.user_id: r.pred_proba for r in jobs.predict_logistic(spark, sf01).collect()}
    effects = np.array([[r[f"{x}_effect"] for x in DEFAULT_FEATURES] for r in rows])
    assert effects.mean(axis=0) == pytest.approx(np.zeros(4), abs=1e-9)
    odds = np.array([math.log(r.pred_proba / (1 - r.pred_proba)) for r in rows])
    assert odds - effects.sum(axis=1) == pytest.approx(np.full(len(rows), odds.mean()), abs=1e-6)
    for r, own in zip(rows, effects):
        assert r.pred_proba == pytest.approx(predicted[r.user_id])
        assert r.main_reason == (DEFAULT_FEATURES[own.argmax()] if own.max() > 0 else None)


def test_run_log_summary_equals_plain_statistics(spark):
    nan, day = float("nan"), dt.date(2025, 12, 1)
    # Made-up runs, some without metrics.
    runs = [("A", day, [0.5, 0.7, None, nan, 0.9, 0.6]), ("A", dt.date(2025, 12, 2), [0.8]), ("a ", day, [None, nan])]
    rows = [(name, when, auc, 3, None, i, 7) for name, when, aucs in runs for i, auc in enumerate(aucs)]
    log = spark.createDataFrame(rows, "model_name string, checkpoint date, roc_auc double, true_positive long, "
                                      "true_negative long, false_positive long, false_negative long")
    want = defaultdict(list)
    for name, when, *values in rows:
        for metric, value in zip(METRICS, values):
            want[name, when, metric].append(value)
    got = run_log_summary(log).collect()
    assert {(r.model_name, r.checkpoint, r.metric) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        values = want[r.model_name, r.checkpoint, r.metric]
        known = [v for v in values if v is not None and v == v]
        assert (r.runs, r.measured) == (len(values), len(known))
        if known:
            assert (r.min_value, r.max_value) == (min(known), max(known))
            assert (r.median_value, r.mean_value) == (pytest.approx(statistics.median(known)), pytest.approx(statistics.mean(known)))
        else:
            assert {r.min_value, r.median_value, r.max_value, r.mean_value} == {None}
        assert r.stddev_value == (pytest.approx(statistics.stdev(known)) if len(known) > 1 else None)


def test_chances_of_a_distinction_come_from_earlier_exports(spark, sf01):
    got = {r.user_id: r for r in jobs.predict_distinction(spark, sf01).collect()}
    staff = {r.user_id for r in spark.read.parquet(f"{sf01}/course_staff.parquet").collect()}
    books = defaultdict(dict)
    for r in spark.read.parquet(f"{sf01}/gradebook_exports.parquet").select("user_id", "export_day", round2("total").alias("t")).collect():
        books[r.export_day][r.user_id] = r.t
    below = lambda day: {u: t for u, t in books[day].items() if t is not None and t < 60 and u not in staff}
    assert {u: r.total for u, r in got.items()} == below(CHECKPOINT)
    features = {(r.user_id, r.day): [r[x] for x in DEFAULT_FEATURES] for r in jobs.build_churn_features(spark, sf01).collect()}
    x, y = [], []
    for day in list(books):
        then = day + dt.timedelta(days=14)
        if then in books and then <= CHECKPOINT:
            for user, total in below(day).items():
                if (user, day) in features and books[then].get(user, 0) is not None:
                    x.append([total, *features[user, day]])
                    y.append(books[then].get(user, 0) >= 60)
    w = newton_logistic(np.array(x), np.array(y).astype(int))
    for user, r in got.items():
        known = features.get((user, CHECKPOINT))
        want = 1 / (1 + math.exp(-np.dot(w, [r.total, *known, 1]))) if known else 0.0
        assert r.reach_proba == pytest.approx(want, rel=1e-4, abs=1e-6)


def test_a_saved_model_scores_like_the_fitted_one(spark, sf001, scratch_dir):
    args = (spark, sf001, f"{scratch_dir}/model", f"{scratch_dir}/scores")
    scored = jobs.score_with_saved_model(*args).toPandas()
    later = jobs.build_churn_features(spark, sf001).where(F.col("day") >= F.lit(CHECKPOINT))
    assert len(scored) == later.count() and scored.day.min() == CHECKPOINT
    fresh = {r.user_id: r.pred_proba for r in jobs.predict_churn(spark, sf001).collect()}
    first = scored[scored.day == CHECKPOINT]
    assert dict(zip(first.user_id, first.pred_proba)) == pytest.approx(fresh)
    assert len(jobs.score_with_saved_model(*args).toPandas()) == len(scored)  # a rerun replaces its days
    model = jobs.saved_models.load_model(spark, f"{scratch_dir}/model")
    with pytest.raises(MissingColumnError, match="solved_total"):
        training.models.score_rows(model, later.drop("solved_total"), ["user_id"])
