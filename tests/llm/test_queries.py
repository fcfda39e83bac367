"""The production queries and the corpus pipeline over a small built folder."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropwatch.llm import queries

KEY = "AKIA" + "Q3" * 8  # made up


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents with insults, near copies, benchmark items and a key, and
    what becomes of them."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(21)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    insult = lambda: f"{prose(20)} grumbolt snarfwit {prose(20)}"
    items = [prose(40) + "." for _ in range(6)]
    rows = [(i, insult() if i % 4 == 0 else prose(60)) for i in range(400)]
    toxic = {i for i in range(0, 400, 4)}
    originals = {i: rows[i][1] for i in (1, 2, 3)}
    rows += [(1000 + i, t + " more") for i, t in originals.items()]
    rows += [(2000 + i, f"{prose(50)} {t} {prose(50)}") for i, t in enumerate(items)]
    rows += [(3000, f"{prose(30)} aws {KEY} {prose(30)}"), (3001, None), (3002, ""), (3003, "é ñ")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    full = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(320)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    gone = toxic | {1001, 1002, 1003} | {2000 + i for i in range(6)}
    return folder, dict(rows), gone


def test_every_stage_has_its_effect(spark, corpus):
    folder, texts, gone = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "token ids":
            assert docs.columns == before.columns
        if name == "secrets":
            masked = {r.doc_id: r.text for r in docs.collect()}
    assert kept["toxicity"] == set(texts) - {i for i in gone if i < 400}
    assert kept["similar documents"] == kept["toxicity"] - {1001, 1002, 1003}
    assert kept["token ids"] == kept["secrets"] == kept["benchmark decontamination"] == set(texts) - gone
    assert "[SECRET]" in masked[3000] and KEY not in masked[3000]
    assert {i: t for i, t in masked.items() if i != 3000} == {i: t for i, t in texts.items() if i in masked and i != 3000}
    assert docs.where("not exact").count() == 0


def test_run_returns_the_last_stage(spark, corpus):
    folder, texts, gone = corpus
    result = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in result.collect()} == set(texts) - gone
    assert result.where("n_tokens <> size(token_ids)").count() == 0


def test_digests_sizes_and_limits(spark, corpus, monkeypatch):
    folder, texts, _ = corpus
    monkeypatch.setattr(queries, "CONTEXT_TOKENS", 50)
    counts = {r.doc_id: r for r in queries.token_counts(spark, folder).collect()}
    assert {i: r.n_bytes for i, r in counts.items()} == {i: len((t or "").encode()) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 50) for r in counts.values()) and any(r.over_limit for r in counts.values())
    trips = {r.doc_id: r for r in queries.token_round_trip(spark, folder).collect()}
    assert {i: r.decoded_sha256 for i, r in trips.items()} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    shards = {r.doc_id: r for r in queries.document_shards(spark, folder).collect()}
    for i, t in texts.items():
        data = (t or "").encode()
        assert (shards[i].size, shards[i].text_crc32, shards[i].law, shards[i].grown_shard) == (
            len(data) + 1, zlib.crc32(data), "rows", None)


def test_held_out_rows_are_marked(spark, corpus):
    folder, texts, _ = corpus
    rows = queries.toxicity_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)


def test_leaks_and_groups_of_the_corpus(spark, corpus):
    folder, texts, _ = corpus
    leaks = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert leaks == {(2000 + i, i) for i in range(6)}
    found = {r.item_id: r.doc_id for r in queries.benchmark_search(spark, folder).where("rank = 1").collect()}
    assert found == {i: 2000 + i for i in range(6)}
    shingles = lambda t: {tuple(w[k:k + 3]) for w in [re.findall(r"[^\x20\x09-\x0D]+", t.lower())] for k in range(len(w) - 2)}
    near = lambda a, b: len(a & b) >= 0.9 * len(a | b)
    linked = {1000 + i: i for i in (1, 2, 3) if near(shingles(texts[i]), shingles(texts[1000 + i]))}
    groups = {r.doc_id: r.component_id for r in queries.similar_documents(spark, folder).where("doc_id <> component_id").collect()}
    assert groups == linked and linked
