"""Cleans a document corpus for training and turns it into token ids.

Each stage gets all documents that the one before kept.  `run` writes every
stage's result as Parquet and reads it again, so a lost executor costs at most
one stage, and nothing is computed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.llm.byte_bpe import with_round_trip
from dropwatch.llm.decontamination import benchmark_matches
from dropwatch.llm.jaccard_join import similar_groups
from dropwatch.llm.queries import tokenizer_file
from dropwatch.llm.secret_scan import mask_secrets, scan_secrets
from dropwatch.llm.toxicity import train_toxicity, training_texts, with_toxicity
from dropwatch.operators.sizing import cut_lineage, small_side
from dropwatch.plans.jobs import output_root


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without the given ids; rows with a null id stay.  The ids are
    written first: the size check and the join would each search anew."""
    found = small_side(cut_lineage(ids.select("doc_id").distinct()))
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return with_toxicity(docs, train_toxicity(training_texts(docs, labels))).where("score < 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near copies."""
    return _without(docs, similar_groups(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return _without(docs, benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and `n_chars` counted anew."""
    return mask_secrets(docs, scan_secrets(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    decoded = with_round_trip(docs, tokenizer_file("byte_bpe_50k.json"))
    return decoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex[:8]}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
