"""Ranked search of documents for the terms of short queries.

Each task turns its documents into posting lists and answers every query from
them.  A query first adds up its short lists, term by term, into one list of
documents and sums.  That list then counts as a single term among the long ones,
which are walked document by document: a long list is only looked into where the
sum so far, with the most that the remaining lists can add, may still reach the
best results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.llm.text_scan import TextSlice, text_slices
from dropwatch.operators.sizing import cut_lineage

ITEMS_PER_PASS = 10_000      # queries that tasks hold at a time
POSTINGS_PER_INDEX = 4_000_000
LENGTH_PERCENT = 75          # how far a document's length tempers its term counts
_SHORT = 1 / 16              # of the documents, all short lists of a query together
_STEP = 4096                 # documents walked between two looks at the best results

# Terms are runs of ASCII letters and digits and of all other characters beyond
# ASCII; only A-Z are lower-cased.
_TERM_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _terms(texts: TextSlice) -> TextSlice:
    return TextSlice(texts.row, _TERM_BYTE[texts.data], texts.offsets)


def query_terms(texts: list[str | None]) -> list[Counter]:
    """Hashes of the terms of each text, with their number."""
    found = []
    for part in map(_terms, text_slices(pa.array(texts, pa.string()))):
        found += [Counter(part.word_hashes[a:b].tolist()) for a, b in zip(part.first_word, part.first_word[1:])]
    return found


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """`doc_id`, number of all terms `n`, and places in the sorted `vocabulary` with
    their `counts`, for every document with a term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            for texts in map(_terms, text_slices(batch.column(1))):
                lengths = np.diff(texts.first_word)
                place = np.searchsorted(vocabulary, texts.word_hashes).clip(max=len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[place] == texts.word_hashes)
                doc = np.repeat(np.arange(len(texts)), lengths)[hit]
                pairs, counts = np.unique(doc * len(vocabulary) + place[hit], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
                rows = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                    names=["doc_id", "n", "terms", "counts"])
                yield rows.filter(pa.array(lengths > 0))

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class PostingLists:
    """Documents, in order of their number, and scores of each term."""

    def __init__(self, n: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray,
                 documents: int, all_terms: int):
        self.documents = len(n)
        tempered = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // all_terms
        doc = np.repeat(np.arange(len(n)), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        doc, terms, counts = doc[order], terms[order], counts[order].astype(np.int64)
        self.doc, self.score = doc, weights[terms] * (10 ** 9 * counts // (1000 * counts + 8 * tempered[doc]))
        self.first = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, self.score)

    def best(self, query: list[tuple[int, int]], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the `top` by score, with all ties of the last
        one, and their scores.  `query` has places of terms and their number."""
        lists = sorted((self.first[t + 1] - self.first[t], t, times) for t, times in query if self.most[t])
        size = np.cumsum([length for length, *_ in lists])
        short = max(1, int(np.searchsorted(size, self.documents * _SHORT, side="right")))
        sums = np.zeros(self.documents, np.int64)
        for _, t, times in lists[:short]:
            sums[self.doc[self.first[t]:self.first[t + 1]]] += times * self.score[self.first[t]:self.first[t + 1]]
        docs = np.flatnonzero(sums)
        walked = [(docs, sums[docs], int(sums.max(initial=0)))]
        for _, t, times in lists[short:]:
            part = slice(self.first[t], self.first[t + 1])
            walked.append((self.doc[part], times * self.score[part], int(times * self.most[t])))
        walked.sort(key=lambda entry: -entry[2])
        rest = np.cumsum([0, *(most for *_, most in reversed(walked))])[::-1]  # most that the lists from each on can add
        found, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for start in range(0, self.documents, _STEP):
            # Only lists that can lift a document above the least by themselves open new ones.
            opening = [docs[slice(*np.searchsorted(docs, (start, start + _STEP)))]
                       for (docs, _, _), most in zip(walked, rest) if most >= least]
            if not opening:
                break
            here = np.zeros(_STEP, bool)
            for docs in opening:
                here[docs - start] = True
            here = np.flatnonzero(here) + start
            total = np.zeros(len(here), np.int64)
            for (docs, values, _), most in zip(walked, rest):
                able = total + most >= least
                here, total = here[able], total[able]
                if not len(docs):
                    continue
                place = np.searchsorted(docs, here).clip(max=len(docs) - 1)
                total += np.where(docs[place] == here, values[place], 0)
            found, scores = np.append(found, here[total >= least]), np.append(scores, total[total >= least])
            if len(found) > top:
                least = max(least, int(np.partition(scores, -top)[-top]))
                found, scores = found[scores >= least], scores[scores >= least]
        return found, scores


def _search_pass(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """The best documents of each task for each of the few `items`."""
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    items = items.toArrow()
    ids, queries = items["item_id"].combine_chunks(), query_terms(items["text"].to_pylist())
    vocabulary = np.array(sorted(set().union(*queries)), dtype=np.uint64)
    spark = docs.sparkSession
    if not len(vocabulary):
        return spark.createDataFrame([], schema)
    counted = cut_lineage(term_counts(docs, vocabulary))
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], dtype=np.int64)
    place = {h: i for i, h in enumerate(vocabulary.tolist())}
    asked = [[(place[h], times) for h, times in terms.items()] for terms in queries]
    shared = spark.sparkContext.broadcast((ids, asked, weights))

    def answer(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids_asked, asked, weights = shared.value
        table = pa.Table.from_batches(held).combine_chunks()
        ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
        terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
        if isinstance(terms, pa.ChunkedArray):
            terms, counts = pa.concat_arrays(terms.chunks), pa.concat_arrays(counts.chunks)
        offsets = np.cumsum([0, *np.diff(terms.offsets.to_numpy())])
        lists = PostingLists(n, offsets, terms.flatten().to_numpy(), counts.flatten().to_numpy(), weights, documents, all_terms)
        out = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for number, query in enumerate(asked):
            found, scores = lists.best(query, top)
            order = np.lexsort((ids[found], -scores))[:top]
            out.append((np.full(len(order), number, np.int32), ids[found[order]], scores[order]))
        number, doc, score = (pa.array(np.concatenate(column)) for column in zip(*out))
        return pa.RecordBatch.from_arrays([ids_asked.take(number), doc, score], names=["item_id", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows + len(batch.column(2).flatten())
            if size > POSTINGS_PER_INDEX:
                yield answer(held)
                held, size = [], 0
        if size:
            yield answer(held)

    return counted.mapInArrow(search, schema)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The `top` documents of `docs` (`doc_id`, `text`) for every item of `items`
    (`item_id`, `text`): `item_id`, `rank` from 1, `doc_id` and `score`.

    A term scores more the rarer it is and the more often it stands in a document,
    with less for each further time and for long documents; an item's repeated
    terms count as often.  Scores are whole numbers and equal on every cluster.
    Only documents with a score above 0 are returned; equal scores go by ascending
    `doc_id`.  Null and empty texts have no terms: such documents count nowhere,
    and such items find nothing.  Equal items count once; several texts under one
    `item_id`, null included, are one item with all their terms.  Other columns
    are ignored.

    Items are answered in passes of about `ITEMS_PER_PASS`, each over all documents."""
    texts = cut_lineage(items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")))
    passes = max(1, -(-texts.count() // ITEMS_PER_PASS))
    share = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = reduce(DataFrame.union, [_search_pass(docs, texts.where(share == part), top) for part in range(passes)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
