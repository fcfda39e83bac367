"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from dropwatch.functions.columns import (
    day_start,
    epoch_seconds,
    round2,
    safe_ratio,
    solves,
    utc_day,
    utc_hour,
    utc_weekday,
    week_start,
)

__all__ = [
    "day_start",
    "epoch_seconds",
    "round2",
    "safe_ratio",
    "solves",
    "utc_day",
    "utc_hour",
    "utc_weekday",
    "week_start",
]
