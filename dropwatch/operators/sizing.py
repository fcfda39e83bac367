"""Size-checked broadcast and lineage cuts."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or under this many rows are broadcast to every task.
# The course structure (a few thousand steps per unit of scale), the staff
# list and the observed calendar (one row per day) fit easily.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after proving it has at most `max_rows`
    rows.  The check reads at most `max_rows + 1` rows.  A larger table is
    returned unchanged, and the planner and AQE choose a shuffled join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` so that later steps neither recompute nor re-plan it.

    The data goes to the shared `spark.checkpoint.dir` of the cluster and
    survives executor loss.  A local-mode session without that setting gets a
    new temporary folder.  Nothing stays cached, so a later query over the same
    folder reads it anew."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="dropwatch-"))
    return df.checkpoint(eager=True)


def for_many_passes(df: DataFrame) -> DataFrame:
    """`df` in a few partitions for each core.  Fits read their rows again in every
    step, and with many small partitions the start of tasks would take most of it."""
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keep `df` cached within a `with` block.  Spark finds cached rows by plan
    and folder, so rows kept longer would hide files that arrive later.  A
    table that an outer block holds stays until that one ends."""
    mine = not df.storageLevel.useMemory
    if mine:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        if mine:
            df.unpersist()
