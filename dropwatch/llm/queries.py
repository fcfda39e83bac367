"""The corpus operators with production settings, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.llm.byte_bpe import with_round_trip
from dropwatch.llm.decontamination import benchmark_matches
from dropwatch.llm.jaccard_join import similar_groups
from dropwatch.llm.lexical_search import ranked_search
from dropwatch.llm.license_scan import scan_licenses
from dropwatch.llm.nearest_vectors import nearest_vectors
from dropwatch.llm.quality_rules import quality_report
from dropwatch.llm.repeated_passages import repeated_passages
from dropwatch.llm.secret_scan import scan_secrets
from dropwatch.llm.sharding import shuffled_shards, write_shards
from dropwatch.llm.token_counts import with_token_counts
from dropwatch.llm.toxicity import train_toxicity, training_texts, with_toxicity
from dropwatch.plans.jobs import output_root

CONTEXT_TOKENS = 4096
SHARDS = 8


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    counted = with_token_counts(_documents(spark, data_dir).select("doc_id", "text"),
                                tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return with_round_trip(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in a shuffled order for training, and return the shard
    and slot of each."""
    text = F.coalesce("text", F.lit(""))
    sharded = shuffled_shards(_documents(spark, data_dir), SHARDS)
    return write_shards(sharded, f"{output_root(spark)}/shards").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word trigrams agree to nine tenths or more."""
    return similar_groups(_documents(spark, data_dir), size=3, threshold=0.9)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of documents that repeat an earlier one word for word."""
    return repeated_passages(_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in the documents."""
    return scan_licenses(_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in the documents."""
    return scan_secrets(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it is good enough."""
    return quality_report(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also reworded."""
    return benchmark_matches(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the ids is held out from training."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs, train_toxicity(training_texts(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return ranked_search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
