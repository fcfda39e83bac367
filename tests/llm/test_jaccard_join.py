"""The similarity join against a comparison of every pair."""

from __future__ import annotations

import random

import pytest

from dropwatch.llm import components, jaccard_join
from dropwatch.llm.jaccard_join import shingle_set, similar_groups


def brute_force(rows, size, threshold):
    sets = [(i, shingle_set(t, size)) for i, t in rows if i is not None]
    low = {i: i for i, _ in sets}
    links = [(i, j) for k, (i, x) in enumerate(sets) for j, y in sets[k + 1:]
             if x and y and len(x & y) >= threshold * len(x | y) - 1e-9]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return low


def edited(text, edits, rng):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size,threshold,block", [(3, 0.9, 1500), (3, 0.9, 40), (5, 0.8, 1500)])
def test_groups_equal_brute_force(documents, prose, monkeypatch, size, threshold, block):
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", block)
    rng = random.Random(5)
    texts = [prose(rng.randint(1, 200)) for _ in range(60)]
    base = prose(170)
    texts += [edited(base, rng.randint(0, 9), rng) for _ in range(150)]
    texts += [edited(texts[k], rng.randint(0, 4), rng) for k in range(60)]
    texts += [prose(6) + " " + " ".join(base.split(" ")[:60]) for _ in range(30)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "one  Two", "a b c", "A b\nc", "é É", "É é"]
    rows = list(enumerate(texts, start=100))
    rng.shuffle(rows)
    got = {r.doc_id: r for r in similar_groups(documents(rows), size, threshold).collect()}
    expected = brute_force(rows, size, threshold)
    assert len(set(expected.values())) < len(rows) - 50
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingle_set(t, size)) for i, t in rows}


@pytest.mark.parametrize("links_per_task", [2_000_000, 0])
def test_components_reach_the_smallest_node(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(3)
    chain = [(k, k + 1) for k in range(100, 160)]
    links = [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(220)] + [(5, 5), (160, 7)] + chain
    low = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in low:
        for a, b in links:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r.node: r.component for r in got} == low and len(got) == len(low)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(documents):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, None), (3, "a b c d")]
    got = sorted(((r.doc_id, r.component_id) for r in similar_groups(documents(rows), 3, 0.9).collect()), key=str)
    assert got == [(1, 1), (1, 1), (2, 2), (3, 1), (None, None)]
    assert similar_groups(documents([(1, "a")]).where("false"), 3, 0.9).count() == 0
