"""Similarity join of documents on word n-gram Jaccard, with adaptive prefixes.

Two sets whose Jaccard similarity is at least t share, under any common order
of tokens, at least L of the first |s| - ceil(t |s|) + L tokens of each.  Every
document picks its own L: a longer prefix is read from more posting lists but
asks for more shared tokens before a pair is verified.  The join returns
groups, not pairs, so a group of copies costs work in proportion to its size:

1. texts with equal token sets collapse into one class;
2. classes meet in the posting lists of their prefix tokens, rare ones first;
3. each list proposes a spanning forest of plausible links, which is verified
   on the texts; a second round proposes what could still join two components.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.components import connected_components
from dropwatch.llm.sums import TOTAL, added_up, packed
from dropwatch.llm.text_scan import TextSlice, mix, text_slices
from dropwatch.operators.sizing import cut_lineage, small_side

COUNTERS = 1 << 20     # cells of the word frequency sketch, 4 MB for any corpus
MAX_SHARED = 4         # the largest L a document may choose
VERIFY_COST = 8        # cost of one candidate, in posting-list entries
PARITY_BITS = 2048     # largest sketches that posting-list entries carry
PREFIX_BITS = 1024
LIST_BLOCK = 1500      # longer posting lists are dealt out in pairs of blocks
_TOKEN_BITS = np.uint64(58)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER_CASE = {c: c + 32 for c in range(0x41, 0x5B)}


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """Occurrences of every word in the whole table, in a fixed number of
    cells.  Words share cells, so counts are upper bounds; they only set the
    order in which tokens are looked at."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COUNTERS)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                cell = texts.lowered().word_hashes & np.uint64(COUNTERS - 1)
                cells += np.bincount(cell.astype(np.int64), minlength=COUNTERS)
        yield packed(cells)

    if docs.isEmpty():
        return np.zeros(COUNTERS, np.float32)
    return added_up(docs.select("text").mapInArrow(count, TOTAL))


def _distinct_tokens(texts: TextSlice, size: int, frequencies: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct 58-bit n-gram tokens of each text with their text number,
    sorted by both, and the frequency of the rarest word in each: no n-gram is
    more frequent than its rarest word."""
    texts = texts.lowered()
    tokens, doc, first = texts.windows(size)
    tokens = tokens >> (np.uint64(64) - _TOKEN_BITS)
    order = np.lexsort((tokens, doc))
    tokens, doc, first = tokens[order], doc[order], first[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (doc[1:] != doc[:-1])
    tokens, doc, first = tokens[new], doc[new], first[new]
    seen = frequencies[texts.word_hashes & np.uint64(COUNTERS - 1)]
    last = texts.first_word[doc + 1] - 1
    rarest = seen[first]
    for k in range(1, size):
        rarest = np.minimum(rarest, seen[np.minimum(first + k, last)])
    return tokens, doc, rarest


def _profiles(docs: DataFrame, size: int, threshold: float, frequencies: np.ndarray) -> DataFrame:
    """Per text: its number of tokens, two digests of the token set, its L,
    the prefix tokens, and two sketches that rule pairs out unread."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                tokens, doc, seen = _distinct_tokens(texts, size, shared.value)
                bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(salt)))))
                        for salt in (1, 2)]
                rarity = np.frexp(seen.astype(np.float64))[1]
                chosen = [_choose_prefix(tokens[a:b], rarity[a:b], seen[a:b], threshold)
                          for a, b in zip(bounds[:-1], bounds[1:])]
                wanted, prefixes, prefix_bits, parities = zip(*chosen)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)).cast(pa.int64()),
                     pa.array(np.diff(bounds), pa.int64()),
                     *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                     pa.array(wanted, pa.int32()), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array(prefix_bits, pa.binary()), pa.array(parities, pa.binary())],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "wanted", "prefix", "prefix_bits",
                           "parity"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, digest_a long, digest_b long, wanted int, prefix array<long>, "
                 "prefix_bits binary, parity binary")


def _base_prefix(n: int, threshold: float) -> int:
    """Tokens of a set of n that a similar set may lack."""
    return n - math.ceil(threshold * n - 1e-9)


def _choose_prefix(tokens: np.ndarray, rarity: np.ndarray, seen: np.ndarray,
                   threshold: float) -> tuple[int, np.ndarray, bytes, bytes]:
    """The L of lowest estimated cost, the prefix in order, a bitmap of the
    prefix, and a parity sketch of the whole set: sets that differ in k tokens
    differ in at most k parity bits."""
    n = len(tokens)
    if n == 0:
        return 0, np.zeros(0, np.int64), b"", b""
    base = _base_prefix(n, threshold)
    order = np.lexsort((tokens, rarity))[:base + MAX_SHARED]
    entries = np.cumsum(seen[order].astype(np.float64))
    wanted = min(range(1, min(MAX_SHARED, n - base) + 1),
                 key=lambda k: entries[base + k - 1] * (1 + VERIFY_COST / k))
    prefix = tokens[order[:base + wanted]]
    return (wanted, prefix.astype(np.int64), _sketch(prefix, 4 * len(prefix), PREFIX_BITS, parity=False),
            _sketch(tokens, n, PARITY_BITS, parity=True))


def _sketch(tokens: np.ndarray, bits: int, most: int, parity: bool) -> bytes:
    bits = min(most, 1 << max(6, (bits - 1).bit_length()))
    cells = np.bincount((tokens >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits)
    return np.packbits(cells & 1 if parity else cells > 0, bitorder="little").tobytes()


def _same_size(x: int, x_bits: int, y: int, y_bits: int, join) -> tuple[int, int]:
    """Fold the longer of two sketches onto the shorter one's cells."""
    while x_bits > y_bits:
        x_bits //= 2
        x = join(x >> x_bits, x & ((1 << x_bits) - 1))
    while y_bits > x_bits:
        y_bits //= 2
        y = join(y >> y_bits, y & ((1 << y_bits) - 1))
    return x, y


def _postings(classes: DataFrame) -> DataFrame:
    """Prefix tokens that two or more classes share, with what the candidate
    step needs to know of each class."""
    entries = classes.select("doc_id", F.posexplode("prefix").alias("at", "token"))
    met = entries.groupBy("token").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return (entries.join(met, "token")
            .join(classes.select("doc_id", "n_shingles", "wanted", "prefix_bits", "parity"), "doc_id"))


def _plausible_links(postings: DataFrame, threshold: float, forest: bool) -> DataFrame:
    """Links (`a`, `b`) between different components that some posting list
    suggests.  A list longer than a block is dealt out in pairs of blocks, so that
    no task holds all of it.  With `forest`, a link between documents that the list
    connects already is left out, and a row with the list's token as `a` and a null
    `b` says so."""
    blocks = F.ceil(F.col("members") / LIST_BLOCK).cast("int")
    dealt = (postings.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[tuple[int, int]] = set()
        for members in _lists(batches):
            fresh = [pair for pair in dict.fromkeys(_links_of_list(members, threshold, forest)) if pair not in given]
            given = given if len(given) < 200_000 else set()
            given.update(fresh)
            if fresh:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*fresh)],
                                                 names=["a", "b"])

    return (dealt.select("token", "low", "high", "doc_id", "n_shingles", "wanted", "at", "own", "component",
                         "prefix_bits", "parity")
            .repartition("token", "low", "high")
            .sortWithinPartitions("token", "low", "high", "n_shingles", "doc_id")
            .mapInArrow(links, "a long, b long").distinct())


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of equal (token, low, high), which arrive next to one another."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:3] != key:
                if len(rows) > 1:
                    yield rows
                key, rows = row[:3], []
            rows.append(row)
    if len(rows) > 1:
        yield rows


def _links_of_list(rows: list[tuple], threshold: float, forest: bool) -> Iterator[tuple[int, int | None]]:
    """Pairs that size, shared prefix tokens and parity allow.  Rows come in
    order of size."""
    split = rows[0][1] != rows[0][2]
    slack = (1 - threshold) / (1 + threshold)
    read = lambda b: (int.from_bytes(b, "little"), 8 * len(b))
    seen: list[tuple] = []
    root: list[int] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for j, (_, _, _, doc, n, wanted, at, own, component, prefix_bits, parity) in enumerate(rows):
        base = _base_prefix(n, threshold)
        level = at - base + 1  # the smallest L whose prefix has this token
        seen.append((doc, n, wanted, level, own, component, base + wanted, read(prefix_bits), read(parity)))
        root.append(j)
        for i in range(j - 1, -1, -1):
            doc_i, n_i, wanted_i, level_i, own_i, component_i, length_i, bits_i, parity_i = seen[i]
            if n_i < threshold * n - 1e-9:
                break
            if component == component_i or split and own == own_i:
                continue
            if forest and find(i) == find(j):
                yield rows[0][0], None
                continue
            least = min(wanted, wanted_i)
            if level > least or level_i > least:
                continue
            x, y = _same_size(*seen[j][8], *parity_i, int.__xor__)
            if (x ^ y).bit_count() > slack * (n + n_i) + 1e-9:
                continue
            x, y = _same_size(*seen[j][7], *bits_i, int.__or__)
            hidden = min(base + wanted - x.bit_count(), length_i - y.bit_count())
            if (x & y).bit_count() + hidden < least:
                continue
            yield (doc_i, doc) if doc_i < doc else (doc, doc_i)
            if forest:
                root[find(j)] = find(i)


def _verified(links: DataFrame, docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """The links whose texts reach the threshold, compared word by word."""
    ends = links.select(F.col("a").alias("doc_id")).union(links.select("b")).distinct()
    texts = cut_lineage(docs.select("doc_id", "text").join(small_side(ends), "doc_id", "left_semi"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(text, size))
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = shingles(x.as_py()), shingles(y.as_py())
                common = len(x & y)
                keep.append(common > 0 and common >= threshold * (len(x) + len(y) - common) - 1e-9)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (links.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def shingle_set(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    """Distinct runs of `size` words after lower-casing A-Z; a shorter text
    gives its whole sequence, and one without words nothing."""
    words = _WORD.findall((text or "").translate(_LOWER_CASE))
    if len(words) < size:
        return frozenset([tuple(words)] if words else ())
    return frozenset(zip(*(words[k:] for k in range(size))))


def similar_groups(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """For every row of `docs` (`doc_id`, `text`): `n_shingles`, and
    `component_id`, the smallest id reachable over links.  Two documents link
    when the Jaccard similarity of their sets of `size` words reaches
    `threshold`.

    Null and empty texts have no words, size 0 and no links.  Rows that share
    an id count as one document.  A row with a null id keeps a null component.
    Other columns are ignored."""
    docs = docs.select("doc_id", "text")
    profiles = cut_lineage(_profiles(docs, size, threshold, word_frequencies(docs)))
    key = ["n_shingles", "digest_a", "digest_b"]
    known = profiles.where("n_shingles > 0 and doc_id is not null")
    members = known.select("doc_id", *key).distinct()
    classes = members.groupBy(*key).agg(F.min("doc_id").alias("doc_id"))
    same_text = (members.join(classes.withColumnRenamed("doc_id", "first"), key)
                 .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b"))
    postings = cut_lineage(_postings(known.join(classes, ["doc_id", *key], "left_semi")
                                     .dropDuplicates(["doc_id", *key])))

    suggested = cut_lineage(_plausible_links(postings.withColumn("component", F.col("doc_id")), threshold, forest=True))
    tried = suggested.where("b is not null")
    # All links of the other lists have been tried.
    crowded = small_side(suggested.where("b is null").select(F.col("a").alias("token")))
    links = cut_lineage(_verified(tried, docs, size, threshold))
    found = connected_components(links)
    labelled = (postings.join(crowded, "token", "left_semi").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    rest = cut_lineage(_plausible_links(labelled, threshold, forest=False).join(tried, ["a", "b"], "left_anti"))
    links = links.union(_verified(rest, docs, size, threshold)).union(same_text)

    found = connected_components(links)
    return (profiles.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
