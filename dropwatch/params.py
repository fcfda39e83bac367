"""Run parameters shared by the course jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four engagement features the churn models use, in the order the
# report page passes them, and the label they predict.
DEFAULT_FEATURES = ("days_offline", "solved_total", "success_rate_14d", "avg_submits_14d")
DEFAULT_TARGET = "target_14d"
SUPPORTED_MODELS = ("CatBoost", "LogisticRegression", "RandomForest")


@dataclass(frozen=True)
class CourseParams:
    """Parameters of one course run.

    first_course_day: attempts on earlier UTC days are dropped.
    checkpoint: the day that is scored; models train on earlier days.
    certificate_threshold: points needed for a distinction; the at-risk
        report lists learners below it.
    window, horizon: trailing feature window and label horizon, in panel rows.
    """

    first_course_day: dt.date = dt.date(2025, 9, 1)
    checkpoint: dt.date = dt.date(2025, 12, 1)
    certificate_threshold: float = 60.0
    window: int = 14
    horizon: int = 14
    features: tuple[str, ...] = DEFAULT_FEATURES
    target: str = DEFAULT_TARGET
    model_name: str = "CatBoost"
    model_params: dict = field(default_factory=lambda: {"random_state": 2023, "verbose": False})
