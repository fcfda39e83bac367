"""Each relational job against an independent DuckDB statement over the
same parquet tables, on the regular tables and on the copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dropwatch.plans import jobs
from dropwatch.plans import reference_sql as sql
from oracle import assert_same

CASES = {
    "ingest_submissions": sql.INGEST_SUBMISSIONS_SQL,
    "ingest_course_structure": sql.INGEST_COURSE_STRUCTURE_SQL,
    "ingest_gradebook": sql.INGEST_GRADEBOOK_SQL,
    "clean_submissions": sql.CLEAN_SUBMISSIONS_SQL,
    "daily_activity": sql.DAILY_ACTIVITY_SQL,
    "first_active_day": sql.FIRST_ACTIVE_DAY_SQL,
    "observed_calendar": sql.OBSERVED_CALENDAR_SQL,
    "active_learners": sql.ACTIVE_LEARNERS_SQL,
    "activity_panel": sql.ACTIVITY_PANEL_SQL,
    "solved_task_days": sql.SOLVED_TASK_DAYS_SQL,
    "window_sums": sql.WINDOW_SUMS_SQL,
    "build_churn_features": sql.BUILD_CHURN_FEATURES_SQL,
    "churn_features_custom_window": sql.CHURN_FEATURES_CUSTOM_WINDOW_SQL,
    "churn_features_calendar_window": sql.CHURN_FEATURES_CALENDAR_WINDOW_SQL,
    "churn_features_for_lesson_windows": sql.CHURN_FEATURES_FOR_LESSON_WINDOWS_SQL,
    "common_wrong_answers": sql.COMMON_WRONG_ANSWERS_SQL,
    "run_log_summary": sql.RUN_LOG_SUMMARY_SQL,
    "train_rows": sql.TRAIN_ROWS_SQL,
    "checkpoint_rows": sql.CHECKPOINT_ROWS_SQL,
    "daily_active_learners": sql.DAILY_ACTIVE_LEARNERS_SQL,
    "weekly_active_learners": sql.WEEKLY_ACTIVE_LEARNERS_SQL,
    "cohort_retention": sql.COHORT_RETENTION_SQL,
    "step_difficulty": sql.STEP_DIFFICULTY_SQL,
    "step_funnel": sql.STEP_FUNNEL_SQL,
    "last_step_distribution": sql.LAST_STEP_DISTRIBUTION_SQL,
    "first_solve_per_step": sql.FIRST_SOLVE_PER_STEP_SQL,
    "stuck_learners": sql.STUCK_LEARNERS_SQL,
    "hourly_activity_profile": sql.HOURLY_ACTIVITY_PROFILE_SQL,
    "top_attempted_steps": sql.TOP_ATTEMPTED_STEPS_SQL,
    "gradebook_coverage": sql.GRADEBOOK_COVERAGE_SQL,
    "study_sessions": sql.STUDY_SESSIONS_SQL,
    "module_progress": sql.MODULE_PROGRESS_SQL,
    "lesson_completion": sql.LESSON_COMPLETION_SQL,
    "learner_summary": sql.LEARNER_SUMMARY_SQL,
    "retention_curve": sql.RETENTION_CURVE_SQL,
    "activity_streaks": sql.ACTIVITY_STREAKS_SQL,
    "gradebook_reconciliation": sql.GRADEBOOK_RECONCILIATION_SQL,
    "certificate_candidates": sql.CERTIFICATE_CANDIDATES_SQL,
    "churn_rate_by_day": sql.CHURN_RATE_BY_DAY_SQL,
    "feature_daily_profile": sql.FEATURE_DAILY_PROFILE_SQL,
    "roc_auc": sql.ROC_AUC_SQL,
    "confusion_counts": sql.CONFUSION_COUNTS_SQL,
    "roc_curve": sql.ROC_CURVE_SQL,
    "risk_report": sql.RISK_REPORT_SQL,
    "latest_submissions": sql.LATEST_SUBMISSIONS_SQL,
    "pending_evaluations": sql.PENDING_EVALUATIONS_SQL,
    "duplicate_submission_audit": sql.DUPLICATE_SUBMISSION_AUDIT_SQL,
    "unknown_step_attempts": sql.UNKNOWN_STEP_ATTEMPTS_SQL,
    "status_profile": sql.STATUS_PROFILE_SQL,
    "late_arrival_profile": sql.LATE_ARRIVAL_PROFILE_SQL,
    "staff_test_activity": sql.STAFF_TEST_ACTIVITY_SQL,
    "submission_drop_audit": sql.SUBMISSION_DROP_AUDIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])
