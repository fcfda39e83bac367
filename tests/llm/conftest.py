"""Helpers for tests over small document tables that the tests build."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) rows, spread over partitions."""

    def make(rows, parts: int = 3):
        full = [(i, t, "en", f"src{k % 3}", None if t is None else len(t)) for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long"
                                     ).repartition(parts)

    return make


@pytest.fixture()
def prose():
    """Made-up prose from a fixed seed: a function of a length in words."""
    rng = random.Random(11)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))
