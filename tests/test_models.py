"""Model fitting, scoring, the run log and run configurations."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropwatch.operators import  metrics
from dropwatch.plans import configs, jobs, pipeline, training
from dropwatch.plans.pipeline import CoursePipeline

FEATURES = ["days_offline", "solved_total", "success_rate_14d", "avg_submits_14d"]


def newton_logistic(x: np.ndarray, y01: np.ndarray, C: float = 1.0) -> np.ndarray:
    """Reference solution of 0.5 |w|^2 + C sum log(1 + exp(-y(b + w.x)))."""
    X = np.c_[x, np.ones(len(x))]
    y = np.where(y01 == 1, 1.0, -1.0)
    w = np.zeros(X.shape[1])
    for _ in range(100):
        s = 1.0 / (1.0 + np.exp(y * (X @ w)))
        g = -C * (X.T @ (y * s))
        g[:-1] += w[:-1]
        H = C * (X.T @ (X * (s * (1 - s))[:, None]))
        H[np.arange(X.shape[1] - 1), np.arange(X.shape[1] - 1)] += 1.0
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_logistic_coefficients_are_the_l2_optimum(spark, sf01):
    got = {r.term: r.coefficient for r in jobs.fit_logistic_coefficients(spark, sf01).collect()}
    train = jobs.train_rows(spark, sf01).toPandas()
    w = newton_logistic(train[FEATURES].to_numpy(float), train["target_14d"].to_numpy())
    for name, value in zip([*FEATURES, "intercept"], w):
        assert got[name] == pytest.approx(value, rel=1e-4, abs=1e-6)


def _auc(df, score, label="target_14d"):
    return metrics.roc_auc(df, score, label).first().roc_auc


@pytest.mark.parametrize("model", ["CatBoost", "RandomForest"])
def test_tree_models_follow_the_laws(spark, sf01, model):
    p = CoursePipeline.from_dir(spark, sf01)
    _, scored = training.fit_and_score(p, model, {"random_state": 2023})
    rows = p.checkpoint_rows()
    assert scored.count() == rows.count() >= 200
    assert scored.select("user_id").subtract(rows.select("user_id")).count() == 0
    assert scored.where((F.col("pred_proba") < 0) | (F.col("pred_proba") > 1)).count() == 0
    assert scored.where((F.col("pred_proba") > 0.5) != (F.col("prediction") == 1)).count() == 0
    base = rows.select(F.col("days_offline").cast("double").alias("s"), "target_14d")
    assert _auc(scored, "pred_proba") >= _auc(base, "s") - 0.05
    same_inputs = (rows.join(scored, "user_id").groupBy(*FEATURES)
                   .agg(F.countDistinct("pred_proba").alias("k")).where("k > 1"))
    assert same_inputs.count() == 0


def test_evaluation_counts_are_consistent(spark, sf001):
    m = jobs.train_and_evaluate(spark, sf001).first()
    rows = jobs.checkpoint_rows(spark, sf001)
    assert m.true_positive + m.true_negative + m.false_positive + m.false_negative == rows.count()
    assert m.true_positive + m.false_negative == rows.where("target_14d = 1").count()
    assert m.roc_auc is None or 0.0 <= m.roc_auc <= 1.0


def test_unknown_model_is_rejected(spark, sf001):
    with pytest.raises(ValueError, match="Unsupported model name"):
        training.train_and_evaluate(CoursePipeline.from_dir(spark, sf001), "XGBoost", {})


def test_run_log_appends_one_record_per_run(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "run_log")
    a = jobs.train_and_log_run(spark, sf001, path).first()
    b = jobs.train_and_log_run(spark, sf001, path).first()
    log = spark.read.parquet(path).collect()
    assert len(log) == 2 and a.run_id != b.run_id
    assert a.model_params == {"random_state": "2023", "verbose": "False"}
    assert a.model_name == "CatBoost" and list(a.features) == FEATURES


def test_failed_run_writes_nothing(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "run_log")
    p = CoursePipeline.from_dir(spark, sf001).with_params(checkpoint=dt.date(2025, 10, 14))
    with pytest.raises(ValueError):
        training.train_and_log_run(p, path)
    assert not os.path.exists(path)


def test_run_config_verdicts(spark, sf001):
    got = {r.config_id: r.reason for r in jobs.validate_run_configs(spark, sf001).collect()}
    assert got[114] == "unknown_model"
    assert got[113] == "checkpoint_not_observed"
    assert got[101] is None


def test_run_config_batch_resumes_without_duplicates(spark, sf001, scratch_dir, monkeypatch):
    """A batch that stops half way goes on with what is missing."""
    tables = CoursePipeline.from_dir(spark, sf001).tables
    accepted = {r.config_id for r in jobs.validate_run_configs(spark, sf001).collect() if r.accepted}
    results, log = os.path.join(scratch_dir, "results"), os.path.join(scratch_dir, "run_log")
    wanted = tables.run_configs.where(F.col("config_id").isin(*sorted(accepted)[:4])).withColumn("log_run", F.lit(True))
    evaluate, calls = training.train_and_evaluate, []

    def stops_at_the_third(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return evaluate(*args, **kwargs)

    monkeypatch.setattr(training, "train_and_evaluate", stops_at_the_third)
    with pytest.raises(RuntimeError, match="stopped"):
        configs.run_config_batch(spark, tables, wanted, results, log, parallelism=1)
    monkeypatch.setattr(training, "train_and_evaluate", evaluate)
    logged = spark.read.parquet(log).collect()
    assert 2 <= len(logged) < 4
    assert spark.read.parquet(results).count() == len(logged)
    rows = configs.run_config_batch(spark, tables, wanted, results, log).collect()
    assert sorted(r.config_id for r in rows) == sorted(accepted)[:4]
    records = spark.read.parquet(log).collect()
    assert len(records) == len({r.run_id for r in records}) == 4


def test_run_config_reasons(spark, sf001):
    """Made-up configurations, one for each reason."""
    tables = CoursePipeline.from_dir(spark, sf001).tables
    day, start = dt.date(2025, 12, 1), dt.date(2025, 9, 1)
    first = jobs.observed_calendar(spark, sf001).where("day_number = 1").first().day
    asked = [(1, "CatBoost", start, day, FEATURES, "target_14d"), (2, "Oracle", start, day, FEATURES, "target_14d"),
             (3, "CatBoost", start, day, ["age"], "target_14d"), (4, "CatBoost", start, day, FEATURES, "target_7d"),
             (5, "CatBoost", start, dt.date(2024, 1, 1), FEATURES, "target_14d"),
             (6, "CatBoost", start, first, FEATURES, "target_14d")]
    frame = spark.createDataFrame(asked, "config_id long, model_name string, first_course_day date, checkpoint date, "
                                         "features array<string>, target string")
    got = {r.config_id: r.reason for r in configs.validate_run_configs(tables, frame).collect()}
    assert got == {1: None, 2: "unknown_model", 3: "unknown_feature", 4: "unknown_target", 5: "checkpoint_not_observed",
                   6: "degenerate_training"}


@pytest.mark.parametrize("name", ["CatBoost", "LogisticRegression", "RandomForest"])
def test_counted_rows_give_the_same_model_and_metrics(spark, sf001, name):
    p = CoursePipeline.from_dir(spark, sf001)
    settings = {"random_state": 2023}
    _, counted = training.train_and_evaluate(p, name, settings)
    _, scored = training.fit_and_score(p, name, settings)
    got, want = counted.first(), metrics.evaluate(scored, "target_14d").first()
    assert got[1:] == want[1:] and got.roc_auc == pytest.approx(want.roc_auc, abs=1e-9)
    assert p.kinds.agg(F.sum("rows")).first()[0] == p.features.count() > p.kinds.count()


def test_a_batch_builds_the_features_of_a_course_start_once(spark, sf001, scratch_dir, monkeypatch):
    p = CoursePipeline.from_dir(spark, sf001)
    wanted = p.tables.run_configs.where("model_name = 'LogisticRegression'").orderBy("config_id").limit(2)
    built, build = [], pipeline.features.churn_features
    monkeypatch.setattr(pipeline.features, "churn_features", lambda *args: built.append(1) or build(*args))
    configs.run_config_batch(spark, p.tables, wanted, os.path.join(scratch_dir, "results"), os.path.join(scratch_dir, "log"))
    assert len(built) == wanted.select("first_course_day").distinct().count()
