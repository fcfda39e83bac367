"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.operators.sizing import cut_lineage

LINKS_PER_TASK = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component` (the smallest node reachable) for every
    node of `links` (columns `a`, `b`).

    Links that fit one task are joined there.  More of them shrink by repeated star
    contraction, in which no task holds all of anything."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(links.distinct())
    if edges.count() <= LINKS_PER_TASK:
        return cut_lineage(edges.coalesce(1).mapInArrow(_joined, "node long, component long"))
    return _contracted(edges)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links of this task."""
    ends = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
    if not ends:
        return
    a, b = (np.concatenate(side) for side in zip(*ends))
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, root = place[:len(a)], place[len(a):], np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "component"])


def _contracted(edges: DataFrame) -> DataFrame:
    """Each step hangs neighbours on the smallest node they know of: first the
    larger neighbours of every node, then the smaller ones.  The links shrink
    to one star per component in a number of steps that grows with the
    logarithm of the longest path.  Minima are pre-aggregated, and the joins
    can be split where one node has very many links."""
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = cut_lineage(edges.join(lowest, "a").select("b", "low").where("b <> low").toDF("a", "b")
                            .union(lowest.toDF("a", "b")).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct().toDF("node", "component"))
