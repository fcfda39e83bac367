"""Hard negatives for contrastive training, from an exact metric tree.

A node of the tree has several split points, and every row hangs below the
closest one.  Each split point also stores the range of its distances to every
sibling's rows.  A search for rows between two distances from an anchor skips a
sibling as soon as one split point proves that none of its rows can lie there.

Distances are taken with one more component that lifts all rows to one norm, so
that a window of inner products is a ring around the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.llm.vector_cells import distinct_rows, finite, matrix, search_cells
from dropwatch.operators.sizing import cut_lineage

STEPS = 256       # of a component, which becomes a whole number
LEAF_ROWS = 1024
SPLITS = 8
_SLACK = 1e-6     # of a distance, for rounding


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class _Node:
    """`rows` of a leaf, or split points with the `low` and `high` distance of
    each one (first axis) to the rows below each one (second axis)."""

    rows: np.ndarray
    points: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    low: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    high: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    below: list[_Node] = field(default_factory=list)


def build_tree(lifted: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> _Node:
    """A tree over the given rows of `lifted`.  Rows that no split point tells
    apart share a leaf."""
    if len(rows) <= LEAF_ROWS:
        return _Node(rows)
    points = np.unique(lifted[rng.choice(rows, SPLITS, replace=False)], axis=0)
    distances = _distances(lifted[rows], points)
    closest = distances.argmin(axis=1)
    parts = [np.flatnonzero(closest == i) for i in range(len(points))]
    if max(map(len, parts)) == len(rows):
        return _Node(rows)
    kept = [i for i, part in enumerate(parts) if len(part)]
    low = np.array([distances[parts[i]].min(axis=0) for i in kept]).T
    high = np.array([distances[parts[i]].max(axis=0) for i in kept]).T
    return _Node(rows[:0], points, low, high, [build_tree(lifted, rows[parts[i]], rng) for i in kept])


class WindowSearch:
    """The first `top` rows of whole-number vectors `x` by inner product with an
    anchor, within a window of scores and among the rows of its label or of all
    others."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.x, self.ids, self.labels = x, ids, labels
        norms = (x ** 2).sum(axis=1)
        self.square = norms.max()
        self.lifted = np.column_stack((x, np.sqrt(self.square - norms)))
        self.root = build_tree(self.lifted, np.arange(len(x)), np.random.default_rng(12))

    def find(self, anchors: np.ndarray, own: np.ndarray, labels: np.ndarray, same: bool, low: np.ndarray,
             high: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the anchor, row and score of every hit, best first."""
        self.anchors, self.own, self.wanted, self.same = anchors, own, labels, same
        self.low, self.high, self.top = low.astype(float), high.astype(float), top
        self.center = np.column_stack((anchors, np.zeros(len(anchors))))
        self.reach = self.square + (anchors ** 2).sum(axis=1)
        self.hits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self._visit(self.root, np.arange(len(anchors)))
        return self.hits

    def _visit(self, node: _Node, active: np.ndarray) -> None:
        if not node.below:
            self._scan(node.rows, active)
            return
        distances = _distances(self.center[active], node.points)
        home = distances.argmin(axis=1)
        for at_home in (True, False):  # close rows first: they narrow the windows
            for i, child in enumerate(node.below):
                turn = np.flatnonzero((home == i) == at_home)
                inner = np.sqrt(np.maximum(self.reach[active[turn]] - 2 * self.high[active[turn]], 0)) * (1 - _SLACK)
                outer = np.sqrt(np.maximum(self.reach[active[turn]] - 2 * self.low[active[turn]], 0)) * (1 + _SLACK)
                d, slack = distances[turn], _SLACK * np.sqrt(self.square)
                near = np.maximum(np.maximum(d - node.high[:, i], node.low[:, i] - d), 0).max(axis=1) - slack
                far = (d + node.high[:, i]).min(axis=1) + slack
                turn = turn[(near <= outer) & (far >= inner)]
                if len(turn):
                    self._visit(child, active[turn])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Score a leaf, and keep the best rows of each anchor."""
        scores = self.anchors[active] @ self.x[rows].T  # whole numbers, so exact in any order
        fits = (scores >= self.low[active, None]) & (scores <= self.high[active, None])
        fits &= (self.labels[rows] == self.wanted[active, None]) == self.same
        fits &= self.ids[rows] != self.own[active, None]
        a, b = np.nonzero(fits)
        if not len(a):
            return
        who, row, score = (np.concatenate(pair) for pair in zip(self.hits, (active[a], rows[b], scores[a, b])))
        order = np.lexsort((self.ids[row], -score, who))
        who, row, score = who[order], row[order], score[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        last = place == self.top - 1
        self.low[who[last]] = score[last]
        self.hits = tuple(column[place < self.top] for column in (who, row, score))


def _search(rows: pa.Table, queries: pa.Table, same: bool, top: int) -> pa.Table:
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    if not len(rows) or not len(queries):
        return pa.table([pa.array([], pa.int64())] * 5, names=names)
    width = matrix(queries["embedding"]).shape[1]
    x = matrix(rows["embedding"], width)
    anchors = matrix(queries["embedding"], x.shape[1])
    own, ids, labels = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    kept = distinct_rows(ids, np.column_stack((x, labels)))
    ids = ids[kept]
    search = WindowSearch(x[kept], ids, labels[kept])
    who, row, score = search.find(anchors, own, queries["label"].to_numpy(), same, queries["low"].to_numpy(),
                                  queries["high"].to_numpy(), top)
    return pa.table([own[who], queries["positive_id"].to_numpy()[who], queries["high"].to_numpy()[who].astype(np.int64),
                     ids[row], score.astype(np.int64)], names=names)


def _first(found: DataFrame, key: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For every row of `anchors`, its `positives` best rows of the same label, and
    for each of those the `negatives` best rows of other labels whose score is at
    least `percent` % of the positive's and not above it.  Both tables have `vec_id`,
    `embedding` and `label`; other columns are ignored.

    Returns `anchor_id`, `positive_id`, `rank` from 1, `negative_id`,
    `positive_score` and `negative_score`.  A score is the inner product after
    each component x became floor(256 x), and ties go to the smaller id.  Rows
    with a null id or label, or with a null vector or one that holds a null or
    non-finite component, take no part.  Repeated rows count once.  Where lengths differ, missing components
    count as zero.  Results are exact for scores below 2^53."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    columns = F.col("vec_id").cast("long").alias("vec_id"), whole.alias("embedding"), F.col("label").cast("long").alias("label")
    rows, queries = vectors.where(usable).select(*columns), anchors.where(usable).select(*columns).distinct()
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    everything = queries.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("low"),
                                F.lit(2.0 ** 53).alias("high"))
    best = _first(search_cells(rows, everything, partial(_search, same=True, top=positives), schema), ["anchor_id"], positives)
    pairs = cut_lineage(best.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), "score"))
    low = F.ceil(F.col("score") * percent / 100)
    windows = queries.join(pairs, F.col("anchor_id") == F.col("vec_id")).select(
        *queries.columns, "positive_id", low.cast("double").alias("low"), F.col("score").cast("double").alias("high"))
    found = search_cells(rows, windows, partial(_search, same=False, top=negatives), schema)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
