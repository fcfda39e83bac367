"""Distributed ranking.

A `row_number()` over a window with no partition moves every row into one
task.  `global_rank` instead sorts with Spark's range-partitioned sort,
numbers rows inside each sorted partition and adds the row counts of the
partitions before it.  Only one row per partition (a few thousand at most)
is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.operators.sizing import cut_lineage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based `name` column giving each row's position in `order`.
    `order` must be a total order (end it with a unique key) for the rank to
    be deterministic."""
    return _with_place(df, order, name).withColumn(name, F.col(name).cast("int"))


def _with_place(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    numbered = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    # The sort's range boundaries come from sampling; materialise once so that
    # the counts and the rows below see the same partitions.
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1))
    return ranked.withColumn(name, rank).drop("_part", "_mid", "_first", "_offset")


def rank_within(df: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Like `global_rank`, but numbered from 1 within each value of `by`, which may
    hold any share of the rows.  There must be few values."""
    ranked = _with_place(df, [*map(F.col, by), *order], "_place")
    first = ranked.groupBy(*by).agg(F.min("_place").alias("_start"))
    return (ranked.join(F.broadcast(first), by)
            .withColumn(name, (F.col("_place") - F.col("_start") + 1).cast("int")).drop("_place", "_start"))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first `n` rows of `order` with their 1-based rank.  Spark runs
    this as a distributed top-k (each task keeps its best `n`)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
