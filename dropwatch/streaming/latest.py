"""The latest-version submissions table, merged in batch or as a stream.

The table is a Parquet folder that only grows: a merge appends the versions that
it does not hold yet, and readers take the newest version of each submission.
A merge reads two columns of the table and writes the new rows only.  Merging rows
again, in any order or number of batches, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.operators.audits import latest_versions
from dropwatch.operators.sizing import cut_lineage, small_side
from dropwatch.sources.exports import SUBMISSIONS_FULL, bind_columns
from dropwatch.sources.runs import read_if_there


def landed(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    """The stream of export rows in a landing folder.  Batches also read what earlier
    ones wrote, so a run takes all new files as one batch unless told otherwise:
    the number of batches should not grow with that of files."""
    rows = spark.readStream.schema(SUBMISSIONS_FULL.ddl)
    if files_per_batch:
        rows = rows.option("maxFilesPerTrigger", files_per_batch)
    return rows.parquet(landing_dir)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The version of each submission with the greatest `exported_at`."""
    return latest_versions(spark.read.parquet(path))


def merge_latest(rows: DataFrame, path: str) -> None:
    """Add the versions in `rows` that the table at `path` lacks."""
    new, known = latest_versions(rows), read_if_there(rows.sparkSession, path)
    if known is not None:
        # Two columns say what is held already, so whole rows need no shuffle for it.
        keys, held = new.select("submission_id", "exported_at"), known.select("submission_id", F.col("exported_at").alias("held_at"))
        stale = keys.join(held, (keys.submission_id == held.submission_id) & (keys.exported_at <= held.held_at), "left_semi")
        new = new.join(small_side(cut_lineage(stale.select("submission_id"))), "submission_id", "left_anti")
    new.write.mode("append").parquet(path)


def stream_latest_submissions(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                              files_per_batch: int | None = None):
    """Merge the export files in `landing_dir` into the table until all files there
    are processed.  A batch that Spark repeats after a stop adds only what is
    missing.  Returns the finished StreamingQuery."""
    query = (bind_columns(landed(spark, landing_dir, files_per_batch), SUBMISSIONS_FULL).writeStream
             .foreachBatch(lambda batch, batch_id: merge_latest(batch, table_path))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
