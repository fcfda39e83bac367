"""Ready-to-run jobs over a folder of course exports.

Every job takes a Spark session and the folder holding the exports as
`<table>.parquet` (submissions, course_structure, course_staff, gradebook,
run_configs), applies this course's parameters (course start 2025-09-01,
checkpoint 2025-12-01, distinction threshold 60, staff from course_staff)
and returns a lazy DataFrame.  Jobs that must write (the feature table,
the run log, the latest-version table) take the output folder as well; the
variants here without one write to a folder under the session's
checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.operators import activity, analytics, audits, explain, features, lessons, metrics, models, report, run_log
from dropwatch.operators.sizing import cut_lineage, held
from dropwatch.params import CourseParams
from dropwatch.operators.cleaning import lesson_attempts
from dropwatch.plans import backtest, configs, distinction, saved_models, training, walk_forward
from dropwatch.plans.pipeline import CoursePipeline
from dropwatch.sources.exports import (COURSE_STRUCTURE, GRADEBOOK, GRADEBOOK_EXPORTS, SUBMISSIONS, load_course_exports,
                                       read_export, read_raw_submissions, table_path)
from dropwatch.sources.runs import read_days, write_days, write_table
from dropwatch.streaming.latest import merge_latest, read_latest

PARAMS = CourseParams()
BACKTEST_RANGE = (dt.date(2025, 10, 1), dt.date(2025, 12, 31))
TUNING_DAYS = [dt.date(2025, 10, 13), dt.date(2025, 10, 27), dt.date(2025, 11, 10)]
CALIBRATION_START = dt.date(2025, 11, 3)


def _pipe(spark: SparkSession, data_dir: str, **changes) -> CoursePipeline:
    p = CoursePipeline.from_dir(spark, data_dir)
    return p.with_params(**changes) if changes else p


def output_root(spark: SparkSession) -> str:
    """A fresh folder for job outputs under the cluster's shared checkpoint
    directory (`spark.checkpoint.dir`).  A local-mode session without one
    gets a new temporary folder on this machine; on a cluster the setting
    is required, since every executor must see the folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="dropwatch-")
    return f"{base.rstrip('/')}/dropwatch-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


# ---- inputs ---------------------------------------------------------------

def _written(df: DataFrame, name: str, output_path: str | None) -> DataFrame:
    """Make `df` the content of the table at `output_path` and return it as written.
    A run that stops before the end leaves the earlier table as it was."""
    return write_table(df, output_path or f"{output_root(df.sparkSession)}/{name}")


def ingest_submissions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    return _written(read_export(spark, table_path(data_dir, "submissions"), SUBMISSIONS), "submissions", output_path)


def ingest_course_structure(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    return _written(read_export(spark, table_path(data_dir, "course_structure"), COURSE_STRUCTURE),
                    "course_structure", output_path)


def ingest_gradebook(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    return _written(read_export(spark, table_path(data_dir, "gradebook"), GRADEBOOK), "gradebook", output_path)


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "submissions"), SUBMISSIONS)


# ---- the feature job ------------------------------------------------------

def clean_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).clean


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).daily


def first_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).first_days


def observed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).calendar.select("day", "day_number")


def active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_learners(_pipe(spark, data_dir).clean)


def activity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).panel


def solved_task_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.solved_task_days(_pipe(spark, data_dir).clean)


def window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).window_sums


def build_churn_features(spark: SparkSession, data_dir: str, output_path: str | None = None,
                         params: CourseParams = PARAMS, fmt: str = "parquet") -> DataFrame:
    """Build the features, replace the table at `output_path` and return it."""
    return _written(CoursePipeline.from_dir(spark, data_dir, params, fmt).features, "features", output_path)


def churn_features_from_files(spark: SparkSession, submissions: str, course_structure: str, staff: str | list[int] = (),
                              first_course_day: dt.date = PARAMS.first_course_day, output_path: str | None = None,
                              fmt: str = "csv") -> DataFrame:
    """The feature job as course teams start it: from single export files.  `staff`
    is a list of user ids or the path of a staff export."""
    tables = load_course_exports(spark, submissions, course_structure, staff, fmt)
    params = dataclasses.replace(PARAMS, first_course_day=first_course_day)
    return _written(CoursePipeline(tables, params).features, "features", output_path)


def churn_features_for_lesson_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    t = p.tables
    attempts = lesson_attempts(t.submissions, t.course_structure, t.course_staff, p.params.first_course_day)
    return lessons.lesson_windows(attempts, p.daily, p.calendar, p.params.window, p.params.horizon)


def churn_features_custom_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_features(_pipe(spark, data_dir).panel, window=7, horizon=28, suffixes=True)


def churn_features_calendar_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_window_features(_pipe(spark, data_dir).panel, 14, 14)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).train_rows()


def checkpoint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).checkpoint_rows()


# ---- evaluation with a stand-in score -------------------------------------

def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint rows scored by days_offline / (days_offline + 1)."""
    rows = _pipe(spark, data_dir).checkpoint_rows()
    score = F.col("days_offline").cast("double") / (F.col("days_offline") + F.lit(1)).cast("double")
    return rows.select("user_id", score.alias("score"), F.col("target_14d").alias("label"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_stand_in(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(_stand_in(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_stand_in(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _stand_in(spark, data_dir).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    return metrics.confusion_counts(scored)


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    preds = _stand_in(spark, data_dir).select("user_id", F.col("score").alias("pred_proba"))
    return report.risk_report(p.tables.gradebook, preds, p.tables.course_staff, p.params.certificate_threshold)


# ---- models -----------------------------------------------------------------

def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.train_and_evaluate(_pipe(spark, data_dir))[1]


def train_and_log_run(spark: SparkSession, data_dir: str, run_log_path: str | None = None) -> DataFrame:
    path = run_log_path or f"{output_root(spark)}/run_log"
    return training.train_and_log_run(_pipe(spark, data_dir), path)


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.predict_churn(_pipe(spark, data_dir))


def predict_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.predict_churn(_pipe(spark, data_dir), "LogisticRegression", {"C": 1.0})


def predict_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.predict_churn(_pipe(spark, data_dir), "RandomForest", {"random_state": 2023})


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    model = models.fit_churn_model(p.train_rows(), list(p.params.features), p.params.target,
                                   "LogisticRegression", {"C": 1.0})
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def explain_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raises or lowers each learner's predicted risk on the checkpoint."""
    p = _pipe(spark, data_dir)
    with held(p.features):
        model = models.fit_churn_model(p.train_rows(), list(p.params.features), p.params.target, "LogisticRegression", {"C": 1.0})
        return cut_lineage(explain.explain_risk(model, p.checkpoint_rows()))


def tune_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and learning rate of the boosted model, chosen on three past days."""
    return walk_forward.tune_boosted(_pipe(spark, data_dir), TUNING_DAYS, depths=[4, 6, 8], rates=[0.03, 0.1])


def calibrate_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted risks next to the share of such learners who really left."""
    return walk_forward.calibrate_churn_risk(_pipe(spark, data_dir), CALIBRATION_START)


def score_with_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           output_path: str | None = None) -> DataFrame:
    """Fit and save the churn model once, then score all days from the checkpoint on
    with the saved copy.  A rerun replaces the scores of the days that it covers."""
    root = output_root(spark)
    model_path, output_path = model_path or f"{root}/model", output_path or f"{root}/scores"
    p = _pipe(spark, data_dir)
    with held(p.features):
        model = models.fit_churn_model(p.train_rows(), list(p.params.features), p.params.target, p.params.model_name,
                                       p.params.model_params)
        saved_models.save_model(model, model_path, p.params.checkpoint, p.params.model_params)
        rows = p.features.where(F.col("day") >= F.lit(p.params.checkpoint))
        write_days(models.score_rows(saved_models.load_model(spark, model_path), rows, ["user_id", "day"]), output_path,
                   rows.select("day"))
    return read_days(spark, output_path).select("user_id", "day", "pred_proba", "prediction")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.model_comparison(_pipe(spark, data_dir))


def backtest_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.backtest_checkpoints(_pipe(spark, data_dir), *BACKTEST_RANGE)


def at_risk_report(spark: SparkSession, data_dir: str, output_path: str | None = None,
                   params: CourseParams = PARAMS, fmt: str = "parquet") -> DataFrame:
    """Build the at-risk report, replace the table at `output_path` in rank
    order and return it."""
    p = CoursePipeline.from_dir(spark, data_dir, params, fmt)
    preds = training.predict_churn(p)
    ranked = report.risk_report(p.tables.gradebook, preds, p.tables.course_staff, p.params.certificate_threshold)
    return report.write_report(ranked, output_path or f"{output_root(spark)}/at_risk_report")


def at_risk_report_history(spark: SparkSession, data_dir: str, output_path: str | None = None,
                           params: CourseParams = PARAMS, days: tuple[dt.date, dt.date] = BACKTEST_RANGE) -> DataFrame:
    """The at-risk report of every observed day of a range.  A rerun replaces the
    days that it covers in the table at `output_path` and no others."""
    p = CoursePipeline.from_dir(spark, data_dir, params)
    exports = read_export(spark, table_path(data_dir, "gradebook_exports"), GRADEBOOK_EXPORTS)
    path = output_path or f"{output_root(spark)}/at_risk_report_history"
    write_days(walk_forward.risk_report_history(p, exports, *days), path,
               p.calendar.where(F.col("day").between(*map(F.lit, days))))
    return read_days(spark, path).select("day", "user_id", "total", "pred_proba", "rank")


def predict_distinction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners below the distinction threshold, with their chance to reach it in time."""
    exports = read_export(spark, table_path(data_dir, "gradebook_exports"), GRADEBOOK_EXPORTS)
    return distinction.predict_distinction(_pipe(spark, data_dir), exports)


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return configs.validate_run_configs(p.tables, p.tables.run_configs)


def run_config_batch(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = output_dir or output_root(spark)
    p = _pipe(spark, data_dir)
    return configs.run_config_batch(spark, p.tables, p.tables.run_configs, f"{root}/batch_results",
                                    f"{root}/run_log")


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the logged metrics of each model and checkpoint spread over its runs."""
    return run_log.run_log_summary(spark.read.parquet(table_path(data_dir, "run_log")))


# ---- dashboards -------------------------------------------------------------

def daily_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.daily_active_learners(p.kept, p.calendar)


def approx_daily_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.approx_daily_active_learners(p.kept, p.calendar)


def weekly_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.weekly_active_learners(p.kept, p.first_days)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.cohort_retention(p.kept, p.first_days)


def churn_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.churn_rate_by_day(_pipe(spark, data_dir).features)


def feature_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.feature_daily_profile(_pipe(spark, data_dir).features)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_feature_quantiles(_pipe(spark, data_dir).features)


def step_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.step_difficulty(_pipe(spark, data_dir).kept)


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.step_funnel(p.kept, p.tables.course_structure)


def last_step_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.last_step_distribution(_pipe(spark, data_dir).kept)


def first_solve_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_solve_per_step(_pipe(spark, data_dir).kept)


def learner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.learner_summary(p.daily, p.first_days, p.calendar)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.retention_curve(analytics.learner_summary(p.daily, p.first_days, p.calendar), p.calendar)


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.study_sessions(_pipe(spark, data_dir).kept)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.activity_streaks(_pipe(spark, data_dir).panel)


def gradebook_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.gradebook_reconciliation(p.clean, p.tables.gradebook, p.tables.course_staff)


def certificate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.certificate_candidates(p.tables.gradebook, p.tables.course_staff, p.params.certificate_threshold)


def module_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.module_progress(p.kept, p.tables.course_structure)


def lesson_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.lesson_completion(p.kept, p.tables.course_structure)


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_activity_profile(_pipe(spark, data_dir).kept)


def top_attempted_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_attempted_steps(_pipe(spark, data_dir).kept, 20)


def approx_top_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_steps(_pipe(spark, data_dir).kept, 20)


def stuck_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stuck_learners(_pipe(spark, data_dir).kept, 5)


def common_wrong_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wrong answers that most learners give, step by step."""
    p = _pipe(spark, data_dir)
    needed = ["submission_id", "step_id", "user_id", "submission_time", "status", "reply", "exported_at"]
    latest = audits.latest_versions(read_raw_submissions(spark, data_dir).select(*needed))
    return analytics.common_wrong_answers(latest, p.tables.course_structure, p.tables.course_staff, p.params.first_course_day)


def gradebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.gradebook_coverage(p.kept, p.tables.gradebook, p.tables.course_staff)


# ---- audits -----------------------------------------------------------------

def upsert_latest_submissions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the export into the latest-version table at `table_dir` (a
    fresh folder when not given) and return the merged table."""
    path = table_dir or f"{output_root(spark)}/latest_submissions"
    merge_latest(read_raw_submissions(spark, data_dir), path)
    return read_latest(spark, path)


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.latest_versions(read_raw_submissions(spark, data_dir))


def pending_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    needed = ["submission_id", "user_id", "step_id", "submission_time", "status", "exported_at"]
    return audits.pending_evaluations(audits.latest_versions(read_raw_submissions(spark, data_dir).select(*needed)))


def duplicate_submission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_submission_audit(_submissions(spark, data_dir))


def unknown_step_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return audits.unknown_step_attempts(p.tables.submissions, p.tables.course_structure)


def status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.status_profile(_submissions(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_profile(_submissions(spark, data_dir))


def staff_test_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return audits.staff_test_activity(p.tables.submissions, p.tables.course_staff, p.params.first_course_day)


def submission_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    t = p.tables
    return audits.submission_drop_audit(t.submissions, t.course_structure, t.course_staff, p.params.first_course_day)


def write_typed_export(spark: SparkSession, data_dir: str, table: str, output_path: str) -> DataFrame:
    """Read one export with its declared types and replace the typed table
    at `output_path`; returns the written table."""
    readers = {"submissions": ingest_submissions, "course_structure": ingest_course_structure,
               "gradebook": ingest_gradebook}
    return readers[table](spark, data_dir, output_path)
