"""Learner churn analytics on Spark.

Turns a course's submission exports into a gap-filled learner-by-day
activity panel, rolling engagement features and a churn label, trains
and evaluates churn classifiers, and produces a ranked
at-risk report, course dashboards, cleaning audits and streaming
refreshes.  Every job is a lazy DataFrame plan over the input tables.
"""

from dropwatch.params import CourseParams

__all__ = ["CourseParams"]
