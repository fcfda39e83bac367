"""Nearest vectors by inner product, from counted collisions of projections.

Every projection keeps its rows as one sorted array.  A query opens a window
around its own place in each array; rows that fall into enough of the windows
are verified by their exact score.  Widening the windows is all it takes to look
farther (virtual rehashing), so one index serves every distance.

One more component lifts all rows to the same norm.  The largest inner product
is then the smallest distance, also where norms differ.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.llm.vector_cells import distinct_rows, finite, matrix, search_cells

PROJECTIONS = 64     # at least; whole rotations of the space are used
HALF_WINDOW = 0.8    # of a window, in standard deviations of a row at the radius
MISSED = 0.1         # share of rows at exactly the radius that fail the threshold
_START_SAMPLE = 256  # rows that set a query's first radius


class CollisionIndex:
    """Sorted projections of the rows of `x`, none of them zero."""

    def __init__(self, x: np.ndarray):
        rng = np.random.default_rng(20)
        self.x, self.scale = x, np.abs(x).max()
        unit = x / self.scale
        norms = (unit ** 2).sum(axis=1)
        self.radius = np.sqrt(norms.max())
        lifted = np.column_stack((unit, np.sqrt(np.maximum(self.radius ** 2 - norms, 0))))
        dims = lifted.shape[1]
        self.axes = np.hstack([np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(-(-PROJECTIONS // dims))])
        places = np.ascontiguousarray((lifted @ self.axes).T)
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)
        self.rough = unit.astype(np.float32)
        self.sample = lifted[rng.choice(len(x), min(len(x), _START_SAMPLE), replace=False)]
        # The collisions of a row at the radius depend on its direction alone.
        directions = rng.normal(size=(4000, dims))
        directions /= np.linalg.norm(directions, axis=1)[:, None]
        self.half = HALF_WINDOW / np.sqrt(dims)
        collisions = (np.abs(directions @ self.axes) <= self.half).sum(axis=1)
        self.threshold = max(1, int(np.quantile(collisions, MISSED, method="lower")))

    def candidates(self, center: np.ndarray, radius: float) -> np.ndarray:
        """Rows within enough windows of the given radius around `center`."""
        reach = self.half * radius
        windows = [order[slice(np.searchsorted(line, at - reach), np.searchsorted(line, at + reach, side="right"))]
                   for order, line, at in zip(self.order, self.places, center @ self.axes)]
        return np.flatnonzero(np.bincount(np.concatenate(windows), minlength=len(self.x)) >= self.threshold)

    def nearest(self, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows, in no order, among them the `top` nearest found with all ties of
        the last one, and their scores."""
        unit = query / np.abs(query).max()
        unit *= self.radius / np.linalg.norm(unit)
        center = np.append(unit, 0)
        known = np.sort(np.sqrt(((self.sample - center) ** 2).sum(axis=1)))
        radius = max(known[min(1, len(known) - 1)], 1e-6 * self.radius)
        while True:
            found = self.candidates(center, radius) if radius < 2 * self.radius else np.arange(len(self.x))
            if len(found) >= min(top, len(self.x)):
                rough = self.rough[found] @ unit.astype(np.float32)
                last = np.partition(rough, -top)[-top] if len(found) > top else rough.min()
                last -= 1e-5 * self.radius ** 2
                farthest = np.sqrt(max(2 * self.radius ** 2 - 2 * last, 0))
                if farthest <= radius * (1 + 1e-4) or len(found) == len(self.x):
                    found = found[rough >= last]
                    return found, (self.x[found] * query).sum(axis=1)
                radius = farthest
            else:
                radius *= 1.2


def _search(rows: pa.Table, queries: pa.Table, top: int) -> pa.Table:
    parts: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(rows) and len(queries):
        width = matrix(queries["embedding"]).shape[1]
        x, ids = matrix(rows["embedding"], width), rows["vec_id"].to_numpy()
        kept = distinct_rows(ids, x)
        x, ids = x[kept], ids[kept]
        index = CollisionIndex(x)
        for query, own in zip(matrix(queries["embedding"], x.shape[1]), queries["vec_id"].to_numpy()):
            found, scores = index.nearest(query, top + 1)  # one of them may be the query itself
            found, scores = found[ids[found] != own], scores[ids[found] != own]
            best = np.lexsort((ids[found], -scores))[:top]
            parts.append((np.full(len(best), own), ids[found[best]], scores[best]))
    return pa.table([np.concatenate(column) for column in zip(*parts)], names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The `top` rows of `vectors` with the largest inner product for every row of
    `queries`: `query_id`, `rank` from 1, `vec_id` and `score`.  Both tables have
    `vec_id` and `embedding`; other columns are ignored.

    Rows with the query's own id are no candidates.  Ties go to the smaller id.
    Rows without an id, and vectors that are null, zero, or hold a null or
    non-finite component, take no part.  Repeated rows count once.  Where lengths differ, missing components
    count as zero.  A true neighbour is missed with a chance of `MISSED` at most;
    scores are exact."""
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    if dict(vectors.dtypes)["embedding"] == "array<float>":
        columns = columns[0], "embedding"  # half the size on the way
    found = search_cells(vectors.where(usable).select(*columns), queries.where(usable).select(*columns).distinct(),
                         partial(_search, top=top), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
