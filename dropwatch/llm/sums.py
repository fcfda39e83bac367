"""Sums of equally long arrays over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOTAL = "total binary"


def packed(total: np.ndarray) -> pa.RecordBatch:
    """One row of a table that `added_up` takes."""
    return pa.RecordBatch.from_pydict({"total": [total.astype(np.float32).tobytes()]})


def added_up(parts: DataFrame, layers: tuple[int, ...] = (8, 1)) -> np.ndarray:
    """The sum of the arrays in `parts`, as 32-bit floats.  Layers of ever fewer tasks
    add them up, so Spark's driver gets a single array however many tasks there are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0):
                own = np.frombuffer(part.as_buffer(), dtype=np.float32)
                total = own.copy() if total is None else np.add(total, own, out=total)
        if total is not None:
            yield packed(total)

    for tasks in layers:
        parts = parts.repartition(tasks).mapInArrow(add, TOTAL)
    return np.frombuffer(parts.first().total, dtype=np.float32)
