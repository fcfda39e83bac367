"""Compare a Spark result with a DuckDB statement over the same parquet."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("submissions", "course_structure", "course_staff", "gradebook", "run_configs", "run_log", "documents", "benchmark",
          "embeddings")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _timestamps_as_micros(spark_df):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    return spark_df.select(*[F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                             else F.col(f.name) for f in spark_df.schema.fields])


def _duck_timestamps_as_micros(df: pd.DataFrame) -> pd.DataFrame:
    """Instants (timestamps with time zone) become epoch microseconds;
    naive values, which DuckDB returns for DATE columns, become dates."""
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            if df[c].dt.tz is not None:
                df[c] = [None if pd.isna(v) else int(v.value // 1000) for v in df[c].dt.tz_convert("UTC")]
            else:
                df[c] = [None if pd.isna(v) else v.date() for v in df[c]]
    return df


def assert_same(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    """Same rows (as a multiset) and column names; doubles agree to
    `rel_tol`; timestamps are compared as instants."""
    cols = spark_df.columns
    got = _timestamps_as_micros(spark_df).toPandas()
    want = _duck_timestamps_as_micros(duck(data_dir, sql))
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
