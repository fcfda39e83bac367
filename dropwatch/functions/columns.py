"""Scalar column helpers.

All helpers return `Column` expressions built from `pyspark.sql.functions`,
so they stay inside whole-stage codegen and never start a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round to two places the way NumPy does: scale by 100 in double
    precision, round half to even, unscale.  Spark's `round` rounds half up
    and `bround` works on the decimal value, and both differ (23/40 gives
    0.58 there, 0.57 here)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def utc_day(epoch: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time
    zone: whole days since 1970-01-01."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(SECONDS_PER_DAY)).cast("int"))


def day_start(day: dt.date) -> float:
    """Epoch seconds at which a UTC date begins.  A plain number next to a
    plain column lets the Parquet reader skip row groups."""
    return float((day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY)


def utc_hour(epoch: str | Column) -> Column:
    """Hour of day (0 to 23) of epoch seconds in UTC, whatever the session
    time zone."""
    return F.pmod(F.floor(_col(epoch) / F.lit(3600)), F.lit(24)).cast("int")


def utc_weekday(epoch: str | Column) -> Column:
    """ISO weekday (1 = Monday ... 7 = Sunday) of epoch seconds in UTC."""
    return (F.pmod(F.dayofweek(utc_day(epoch)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch of a timestamp (with fractional part)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def solves(status: str | Column = "status", score: str | Column = "score",
           step_cost: str | Column = "step_cost") -> Column:
    """A solving attempt: status is exactly 'correct' (no trimming or case
    folding) and the weighted score equals the step cost exactly.  A null
    score never solves; on a zero-cost step any non-null score solves.
    Never null."""
    return F.coalesce((_col(status) == F.lit("correct")) & (_col(score) == _col(step_cost)), F.lit(False))


def safe_ratio(num: str | Column, den: str | Column, zero: float | None = 0.0) -> Column:
    """num / den in double, with division by zero giving `zero` (or NULL
    when `zero` is None).  Safe under ANSI mode."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(float(zero)))


def week_start(day: str | Column) -> Column:
    """Monday on or before a date (weeks run Monday to Sunday)."""
    d = _col(day)
    # dayofweek: 1 = Sunday ... 7 = Saturday; Monday-based offset is (dow + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
