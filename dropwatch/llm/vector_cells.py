"""Searches of many query vectors over many rows, cut into cells.

Rows are dealt into blocks and queries into chunks, both by a hash of their id.
Every pair of a block and a chunk is one cell: a task that holds a bounded share
of either side, so no side is broadcast or gathered whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536    # rows of a cell, on average
CHUNK_QUERIES = 16_384


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles.  Shorter ones end in zeros, up to the longest
    or to `width`."""
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    width = max(width, int(lengths.max(initial=0)))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def distinct_rows(ids: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Places of the rows without exact repeats of one id and vector."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    return np.unique(np.column_stack((np.unique(ids, return_inverse=True)[1], x)), axis=0, return_index=True)[1]


def search_cells(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """Results of `search(rows of the block, queries of the chunk)` over all
    cells.  Both tables have a column `vec_id`.  Small tables are cut by query
    only, into as many cells as there are cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    chunks = max(-(-cores // blocks), -(-queries.count() // CHUNK_QUERIES))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        share = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(parts)).cast("int")
        return table.select("*", share.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    left = dealt(rows, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    right = dealt(queries, "chunk", chunks, "block", blocks).groupBy("block", "chunk")
    return left.cogroup(right).applyInArrow(search, schema)
