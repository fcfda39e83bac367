"""The feature job: raw exports to one feature row per learner and
observed day.

`CoursePipeline` holds the typed inputs and parameters and exposes each
intermediate table as a lazy DataFrame, so one job can reuse another's
plan (Spark reuses identical exchanges within a query).
"""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.operators import activity, cleaning, features
from dropwatch.operators.sizing import cut_lineage
from dropwatch.params import CourseParams
from dropwatch.sources.exports import CourseTables, load_course_tables


# Parameters that change the feature table; the others only change the
# split and the model.
_FEATURE_PARAMS = {"first_course_day", "window", "horizon"}
_SHARED = ("clean", "kept", "calendar", "daily", "first_days", "panel", "window_sums", "features", "kinds")


class CoursePipeline:
    """Lazy intermediate tables of one course run."""

    def __init__(self, tables: CourseTables, params: CourseParams | None = None):
        self.tables = tables
        self.params = params or CourseParams()

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, params: CourseParams | None = None,
                 fmt: str = "parquet") -> "CoursePipeline":
        return cls(load_course_tables(spark, data_dir, fmt), params)

    def with_params(self, **changes) -> "CoursePipeline":
        """A pipeline with changed parameters.  When the changes only concern
        the split and the model, the new pipeline shares this one's feature
        plan (and any persisted data behind it)."""
        out = CoursePipeline(self.tables, dataclasses.replace(self.params, **changes))
        if not set(changes) & _FEATURE_PARAMS:
            for name in _SHARED:
                if name in self.__dict__:
                    out.__dict__[name] = self.__dict__[name]
        return out

    @cached_property
    def clean(self) -> DataFrame:
        t = self.tables
        return cleaning.clean_submissions(t.submissions, t.course_structure, t.course_staff,
                                          self.params.first_course_day)

    @cached_property
    def kept(self) -> DataFrame:
        t = self.tables
        return cleaning.kept_attempts(t.submissions, t.course_structure, t.course_staff,
                                      self.params.first_course_day)

    @cached_property
    def calendar(self) -> DataFrame:
        # One row per day, made from all attempts: many steps ask for it.
        return cut_lineage(activity.observed_calendar(self.clean))

    @cached_property
    def daily(self) -> DataFrame:
        return activity.daily_activity(self.clean)

    @cached_property
    def first_days(self) -> DataFrame:
        return activity.first_active_day(self.clean)

    @cached_property
    def panel(self) -> DataFrame:
        return activity.activity_panel(self.clean, self.calendar, self.daily)

    @cached_property
    def window_sums(self) -> DataFrame:
        return features.window_sums(self.panel, self.params.window, self.params.horizon)

    @cached_property
    def features(self) -> DataFrame:
        return features.churn_features(self.panel, self.params.window, self.params.horizon)

    @cached_property
    def kinds(self) -> DataFrame:
        """The feature rows without their learners: identical rows of a day are one,
        and `rows` says how many they are."""
        return self.features.groupBy(*(c for c in features.FEATURE_COLUMNS if c != "user_id")).agg(
            F.count(F.lit(1)).alias("rows"))

    def train_rows(self) -> DataFrame:
        return features.train_rows(self.features, self.params.checkpoint)

    def checkpoint_rows(self, check: bool = True) -> DataFrame:
        return features.checkpoint_rows(self.features, self.params.checkpoint,
                                        self.calendar if check else None)


def build_churn_features(tables: CourseTables, params: CourseParams | None = None) -> DataFrame:
    """Raw attempts, course structure and staff list to the feature table:
    user_id, day, solved_total, days_offline, success_rate_14d,
    avg_submits_14d, target_14d."""
    return CoursePipeline(tables, params).features

