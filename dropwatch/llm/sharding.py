"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters rows over buckets by a seeded hash, each small enough
for one task's memory.  The second shuffles every bucket (Fisher-Yates, by the
SQL function `shuffle`) and deals the rows out to the shards in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.operators.sizing import BROADCAST_MAX_ROWS

BUCKET_BYTES = 16 << 20
MOST_TASKS = 20_000  # of the second pass; larger tables have several buckets a task


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of `docs` (`doc_id`, `text`, any others) with `shard` (int,
    from 0) and `slot` (long), its place in the shard's random order.  Slots
    are gapless and shard sizes differ by one row at most.

    The same seed and table give the same order, under any session settings and
    when a lost task runs again.  Rows are scattered by `doc_id` and text, so only
    copies of a whole document share a bucket; their order among each other is open.
    Null texts count as empty.  Older `shard` and `slot` columns are replaced."""
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = math.ceil(total / bucket_bytes) or 1
    draw = F.xxhash64(F.lit(seed), "doc_id", F.coalesce("text", F.lit("")))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    scattered = docs.select(F.pmod(draw, F.lit(buckets)).cast("int").alias("bucket"), draw.alias("draw"), row.alias("row"))
    before = _rows_before(scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")))

    # `shuffle` draws one stream of random numbers a task: tasks and the order of
    # their buckets must not depend on the session.  Rows are shuffled by their place
    # in the order of draws, since not every column can be compared.
    held = (scattered.repartition(min(buckets, MOST_TASKS), "bucket").groupBy("bucket")
            .agg(F.collect_list(F.struct("draw", "row")).alias("rows")).sortWithinPartitions("bucket"))
    draws = F.transform("rows", lambda r, i: F.struct(r["draw"].alias("draw"), i.alias("at")))
    order = F.shuffle(F.sort_array(draws), F.lit(seed))
    mixed = (held.select("bucket", "rows", order.alias("order")).join(F.broadcast(before) if buckets <= BROADCAST_MAX_ROWS else before, "bucket")
             .select("before", F.posexplode(F.transform("order", lambda o: F.get("rows", o["at"])["row"])).alias("at", "row")))
    place: Column = F.col("before") + F.col("at")
    return mixed.select(*(F.col(f"row.`{c}`") for c in docs.columns), (place % shards).cast("int").alias("shard"),
                        F.floor(place / shards).alias("slot"))


def _rows_before(sizes: DataFrame, block: int = 1000) -> DataFrame:
    """Rows in all lower buckets, summed in blocks of buckets and then over
    the far fewer blocks."""
    sizes = sizes.withColumn("block", F.floor(F.col("bucket") / block))
    blocks = sizes.groupBy("block").agg(F.sum("members").alias("all"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("start"))
    lower = Window.partitionBy("block").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.join(blocks, "block")
            .select("bucket", (F.col("start") + F.coalesce(F.sum("members").over(lower), F.lit(0))).alias("before")))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one folder of Parquet files per shard, and return the table as written.
    Every task writes its own buckets, in the order of their slots, so nothing is
    shuffled again and no task writes all of a shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
