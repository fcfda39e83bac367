"""Vector and lexical searches against plain versions, on small built tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from dropwatch.llm import hard_negatives as negatives
from dropwatch.llm import lexical_search, vector_cells
from dropwatch.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def vectors(spark, count, dims=12, seed=3):
    """Random vectors in loose groups, some repeated, and odd rows."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(5, dims))
    x = (centers[rng.integers(0, 5, count)] + rng.normal(size=(count, dims))) * rng.uniform(0.2, 1.5, (count, 1))
    x[count // 2: count // 2 + count // 3] = x[0]  # one vector holds a third of the rows
    rows = [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 4)), "x", 7) for i, v in enumerate(x)]
    odd = [(None, rows[0][1], 1, "x", 7), (count + 1, None, 1, "x", 7), (count + 2, [None] * dims, 1, "x", 7),
           (count + 3, [float("nan")] * dims, 1, "x", 7), (count + 4, [float("-inf")] * dims, 1, "x", 7),
           (count + 5, [0.0] * dims, 1, "x", 7), (count + 6, [], 1, "x", 7), rows[1]]
    return rows, spark.createDataFrame(rows + odd, SCHEMA).repartition(5)


@pytest.mark.parametrize("block_rows", [65_536, 150])
def test_nearest_vectors_finds_nine_tenths_with_exact_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_cells, "BLOCK_ROWS", block_rows)
    rows, table = vectors(spark, 600)
    x = np.array([v for _, v, *_ in rows])
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), top=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == {*range(0, 600, 20)}  # the zero vector, 605, takes no part
    hits = 0
    for q, ranked in found.items():
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:10]
        assert sorted(ranked) == list(range(1, 11))
        hits += len({i for i, _ in ranked.values()} & set(order))
        for i, score in ranked.values():
            assert score == pytest.approx(scores[i], rel=1e-12, abs=1e-12)
        listed = [(-score, i) for _, (i, score) in sorted(ranked.items())]
        assert listed == sorted(listed)
    assert hits >= 0.9 * 10 * len(found)


def test_nearest_vectors_of_few_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0]), (3, [0.0, 3.0])], "vec_id int, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id = 1")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 2, 2.0), (2, 3, 0.0)]
    assert nearest_vectors(table.limit(0), table).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0


def plain_negatives(rows, anchors):
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, *_ in rows}
    label = {i: k for i, _, k, *_ in rows}
    for a in anchors:
        ranked = sorted((-int(whole[a] @ whole[i]), i) for i in whole if i != a)
        for p, positive in [(-s, i) for s, i in ranked if label[i] == label[a]][:5]:
            fits = [(i, -s) for s, i in ranked if label[i] != label[a] and 80 * p <= -100 * s <= 100 * p][:5]
            yield from ((a, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits, 1))


@pytest.mark.parametrize("leaf, block_rows", [(1024, 65_536), (16, 65_536), (8, 200)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, leaf, block_rows):
    monkeypatch.setattr(vector_cells, "BLOCK_ROWS", block_rows)
    rows, _ = vectors(spark, 700, dims=6)
    # Threads of the cluster don't see patched values; the search itself is tried here too.
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf)
    x = np.floor(256 * np.array([v for _, v, *_ in rows]))
    ids, labels = np.arange(700), np.array([k for _, _, k, *_ in rows])
    anchors = ids[::50]
    search = negatives.WindowSearch(x, ids, labels)
    bound = np.full(len(anchors), 90_000.0)
    who, row, score = search.find(x[anchors], anchors, labels[anchors], False, bound / 3, bound, 5)
    for k, a in enumerate(anchors):
        s = x @ x[a]
        want = [i for i in np.lexsort((ids, -s)) if 30_000 <= s[i] <= 90_000 and labels[i] != labels[a]][:5]
        assert row[who == k].tolist() == want and score[who == k].tolist() == s[want].tolist()


def test_hard_negatives_of_a_table_with_odd_rows(spark):
    rows, table = vectors(spark, 500, dims=6)
    got = negatives.hard_negatives(table.where("vec_id < 500 or vec_id is null or vec_id in (501, 502, 503, 504)"),
                                   table.where("vec_id % 50 = 0 and vec_id < 500")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows, range(0, 500, 50)))
    assert negatives.hard_negatives(table.limit(0), table).count() == 0


def plain_ranking(docs, text, top=10):
    def terms(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total = sum(sum(c.values()) for _, c in counted)
    n = len(counted)
    scores = []
    for i, c in counted:
        m = 25 + 75 * sum(c.values()) * n // total
        score = 0
        for t in terms(text):
            if c[t]:
                df = sum(t in other for _, other in counted)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
        scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]


@pytest.mark.parametrize("items_per_pass", [10_000, 3])
def test_ranked_search_equals_plain_scores(spark, documents, prose, monkeypatch, items_per_pass):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", items_per_pass)
    docs = [(i, prose(5 + i % 60) + " The, the THE Ñandú" * (i % 3)) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(150)] + [(600, None), (601, ""), (602, "!?"), (603, prose(40_000))]
    texts = [docs[7][1], docs[100][1] + " the the", "ñandú the Ñandú", "unheard-of", "", None]
    items = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(2, texts[2], 2)],
                                  "item_id int, text string, score int")
    found = {}
    for r in lexical_search.ranked_search(documents(docs).withColumnRenamed("n_chars", "score"), items).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert {i: sorted(rows) for i, rows in found.items()} == {
        i: want for i, t in enumerate(texts) if (want := plain_ranking(docs, t))}


def test_ranked_search_of_empty_tables(spark, documents):
    docs = documents([(1, "some text")])
    items = docs.selectExpr("doc_id item_id", "text")
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0
