"""Benchmark passages in documents, also reworded ones, by latent semantics.

The passages of all documents and items give TF-IDF vectors; a distributed
randomised SVD finds the few directions that explain them.  Every window of every document
is projected and compared with the benchmark items by cosine.  Candidates are
confirmed word by word: the longest common subsequence must cover most of the
item, and also most of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dropwatch.llm.sums import TOTAL, added_up, packed
from dropwatch.llm.text_scan import TextSlice, text_slices
from dropwatch.operators.sizing import for_many_passes

TERMS = 1 << 15          # hashed vocabulary
DIMENSIONS = 64
PASSAGE_WORDS = 32       # a power of 2
SKETCH_ROWS = 2 * DIMENSIONS
ITEMS_PER_PASS = 50_000  # benchmark items that every task holds at a time, about
STEP = 4                 # words between window starts
_WINDOWS = tuple(1 << k for k in range(4, 13))  # words; an item meets windows of the size next below its own
_RESULT = "doc_id long, item_id long, similarity double, overlap double"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _terms(texts: TextSlice) -> np.ndarray:
    return (texts.lowered().word_hashes & np.uint64(TERMS - 1)).astype(np.int64)


def _summed(texts: DataFrame, size: int, add_to: Callable[..., None]) -> np.ndarray:
    """An array of `size` numbers to which `add_to` adds the terms and passage
    numbers of every slice of `texts`.  A few tasks for each core make one each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, random = np.zeros(size), np.random.default_rng([7, TaskContext.get().partitionId()])
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                terms = _terms(texts)
                if len(terms):
                    doc = np.repeat(np.arange(len(texts)), np.diff(texts.first_word))
                    starts = (np.arange(len(terms)) - texts.first_word[doc]) & (PASSAGE_WORDS - 1) == 0
                    add_to(total, terms, np.cumsum(starts) - 1, random)
        yield packed(total)

    return added_up(for_many_passes(texts).mapInArrow(add, TOTAL))


def latent_directions(texts: DataFrame) -> np.ndarray:
    """One vector per term, so that the sum over a passage's words is its place
    in latent space.  The directions are the leading right singular vectors of
    the TF-IDF matrix of all passages in `texts` (column `text`), by a randomised
    sketch: every passage is added, with a random sign, to one of `SKETCH_ROWS`
    rows, which keep the matrix's leading directions.  Each is divided by its singular
    value: otherwise the language of a passage would outweigh its content."""

    def count(total: np.ndarray, terms: np.ndarray, passage: np.ndarray, random: np.random.Generator) -> None:
        place = np.sort((passage * TERMS + terms).astype(np.int32 if passage[-1] < 1 << 16 else np.int64))
        total[:-1] += np.bincount(place[np.diff(place, prepend=-1) > 0] & (TERMS - 1), minlength=TERMS)
        total[-1] += passage[-1] + 1

    *seen, passages = _summed(texts, TERMS + 1, count)
    weight = np.log((passages + 1) / (np.array(seen) + 1)).astype(np.float32)

    def sketch(total: np.ndarray, terms: np.ndarray, passage: np.ndarray, random: np.random.Generator) -> None:
        own = weight[terms]
        length = np.sqrt(np.bincount(passage, own ** 2)) + 1e-9
        row, sign = random.integers(SKETCH_ROWS, size=len(length)), random.choice((-1.0, 1.0), len(length))
        np.add.at(total, row[passage] * TERMS + terms, own * (sign / length)[passage])

    rows = _summed(texts, SKETCH_ROWS * TERMS, sketch).reshape(SKETCH_ROWS, TERMS)
    values, turn = np.linalg.eigh(rows @ rows.T)
    values, turn = values[-DIMENSIONS:], turn[:, -DIMENSIONS:]
    return rows.T @ (turn / np.maximum(values, 1e-6 * values[-1] + 1e-12)) * weight[:, None]


def common_subsequence(text: list[str], item: list[str]) -> list[bool]:
    """Which words of `item` a longest common subsequence with `text` uses, by
    the bit-parallel recurrence over the words of `text`."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, row = (1 << len(item)) - 1, (1 << len(item)) - 1
    rows = [row]
    for word in text:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    used, j = [False] * len(item), len(item)
    length = lambda k, j: (~rows[k] & ((1 << j) - 1)).bit_count()
    k = len(text)
    while j and k:
        here = length(k, j)
        if length(k - 1, j) == here:
            k -= 1
        elif length(k, j - 1) == here:
            j -= 1
        else:
            used[j - 1], k, j = True, k - 1, j - 1
    return used


def _answer_start(text: str, answer: str | None) -> int:
    """First word of the item's answer: the given one, put after the text, or
    else its last sentence."""
    if answer:
        return len(_WORD.findall(text))
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    return len(_WORD.findall(text)) - len(_WORD.findall(sentences[-1]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.5, overlap: float = 0.7) -> DataFrame:
    """Benchmark items found in `docs` (`doc_id`, `text`): one row per document
    and item with `similarity` (cosine) and `overlap` (share of the item's
    words, in order).  `benchmark` has `item_id`, `text` and optionally
    `answer`, half of which must be there too; without one the last sentence
    counts as the answer.

    Items and documents without words match nothing.  Null ids are kept, and
    repeated rows give repeated matches.  Every window of every document is
    compared, in one pass for each `ITEMS_PER_PASS` items."""
    columns = ["item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])]
    items = benchmark.select(*columns).where(F.length(F.trim("text")) > 0)
    known = items.count()
    if not known:
        return docs.sparkSession.createDataFrame([], _RESULT)
    vectors = latent_directions(docs.select("text").union(items.select("text"))).astype(np.float32)
    passes = -(-known // ITEMS_PER_PASS)
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    blocks = (items.where(share == part).collect() for part in range(passes))
    return reduce(DataFrame.union, [_matches(docs, block, vectors, cosine, overlap) for block in blocks if block])


def _matches(docs: DataFrame, items: list[Row], vectors: np.ndarray, cosine: float, overlap: float) -> DataFrame:
    """The given items in all documents."""
    answers = [r["answer"] if "answer" in r else None for r in items]
    full = [r.text + (f" {a}" if a else "") for r, a in zip(items, answers)]
    words = [[w.lower() for w in _WORD.findall(t)] for t in full]
    latent, maps = np.zeros((len(items), DIMENSIONS), np.float32), np.zeros((len(items), 8), np.uint64)
    for texts in text_slices(pa.array(full)):
        owner, terms = np.repeat(np.arange(len(texts)), np.diff(texts.first_word)) + texts.row, _terms(texts)
        np.add.at(latent, owner, vectors[terms])
        maps |= _sets(terms, owner, len(items))
    latent /= np.linalg.norm(latent, axis=1, keepdims=True) + 1e-9
    size = np.array([max([w for w in _WINDOWS if w <= len(x)], default=_WINDOWS[0]) for x in words])
    bits = np.bitwise_count(maps).sum(axis=1).astype(np.int64)
    wanted = np.floor(bits - (1 - overlap) * np.array([len(x) for x in words]))
    starts = [_answer_start(r.text, a) for r, a in zip(items, answers)]
    shared = docs.sparkSession.sparkContext.broadcast((vectors, latent, size, maps, wanted, words, starts, [r.item_id for r in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, latent, size, maps, wanted, words, starts, ids = shared.value
        for batch in batches:
            for texts in text_slices(batch.column(1), 1 << 20):
                found = {}
                for at, item, close in _candidates(texts, vectors, latent, size, maps, wanted, cosine):
                    doc = int(np.searchsorted(texts.first_word, min(at + size[item] // 2, texts.first_word[-1] - 1),
                                              side="right")) - 1
                    if found.get((doc, item), (0, 0))[1] >= overlap:
                        continue
                    low = max(at - len(words[item]), texts.first_word[doc])
                    high = min(at + size[item] + len(words[item]), texts.first_word[doc + 1])
                    span = texts.data[texts.words[0][low]:texts.words[1][high - 1]].tobytes().decode()
                    used = common_subsequence([w.lower() for w in _WORD.findall(span)], words[item])
                    answer = used[starts[item]:]
                    if sum(used) >= overlap * len(used) and 2 * sum(answer) >= len(answer):
                        found[doc, item] = close, sum(used) / len(used)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([doc + texts.row for doc, _ in found])),
                         pa.array([ids[item] for _, item in found], pa.int64()),
                         *(pa.array([v[k] for v in found.values()], pa.float64()) for k in (0, 1))],
                        names=["doc_id", "item_id", "similarity", "overlap"])

    return docs.select("doc_id", "text").mapInArrow(search, _RESULT)


def _sets(terms: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """The terms of each group as a 512-bit map."""
    out = np.zeros((groups, 8), np.uint64)
    np.bitwise_or.at(out, (group, terms >> 6 & 7), np.uint64(1) << (terms & 63).astype(np.uint64))
    return out


def _candidates(texts: TextSlice, vectors: np.ndarray, latent: np.ndarray, size: np.ndarray, maps: np.ndarray,
                wanted: np.ndarray, cosine: float) -> Iterator[tuple[int, int, float]]:
    """First word, item and cosine of each close window, the closest first.  A
    window is passed over when the words around it lack too many of the item's
    for the overlap that is asked for; equal map bits only hide that."""
    terms = _terms(texts)
    if not len(terms):
        return
    steps = vectors[terms[::STEP]]
    for k in range(1, STEP):
        further = vectors[terms[k::STEP]]
        steps[:len(further)] += further
    sums = np.concatenate((np.zeros((1, DIMENSIONS)), np.cumsum(steps, axis=0, dtype=np.float64)))
    near = _sets(terms, np.arange(len(terms)) // STEP, len(steps))
    hits = []
    reach = 1
    for window in sorted(set(size.tolist())):
        n = min(window // STEP, len(steps))
        windows = (sums[n:] - sums[:-n]).astype(np.float32)
        windows /= np.linalg.norm(windows, axis=1, keepdims=True) + 1e-9
        items = np.flatnonzero(size == window)
        close = windows @ latent[items].T
        at, item = np.nonzero(close >= cosine)
        while reach < 4 * n and reach < len(near):  # maps of the `reach` steps from each one on
            near[:-reach] |= near[reach:]
            reach *= 2
        around = near[np.maximum(at - n - 1, 0)]
        enough = np.bitwise_count(around & maps[items[item]]).sum(axis=1) >= wanted[items[item]]
        at, item = at[enough], item[enough]
        hits.extend(zip((at * STEP).tolist(), items[item].tolist(), close[at, item].tolist()))
    yield from sorted(hits, key=lambda h: -h[2])
