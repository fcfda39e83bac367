"""Token counts of a SentencePiece BPE model, without producing token ids.

Only lengths are needed, so the merge loop keeps no pieces: it starts from the
characters of a chunk, merges the best adjacent pair until none is left, and
the count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

CACHED_CHUNKS = 1_000_000  # per Python worker, about 160 MB
CACHED_LENGTH = 48
_SPACE = "▁"
_PLACE_BITS = 32
_PLACE = (1 << _PLACE_BITS) - 1
_CHUNK = re.compile(f"{_SPACE}+[^{_SPACE}]*")


def read_pieces(model_path: str) -> dict[str, int]:
    """Merge order of every ordinary piece of the model: lower merges first.
    The model must use the settings that the counter implements."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    normal, trained = model.normalizer_spec, model.trainer_spec
    if (trained.model_type != trained.BPE or not trained.byte_fallback or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces or not normal.add_dummy_prefix or trained.treat_whitespace_as_suffix):
        raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
    pieces = [(p.piece, p.score) for p in model.pieces if p.type == p.NORMAL]
    if any(_SPACE in piece.lstrip(_SPACE) for piece, _ in pieces):
        raise ValueError("a piece continues over a space")
    order = {score: k for k, score in enumerate(sorted({score for _, score in pieces}, reverse=True))}
    return {piece: order[score] for piece, score in pieces}


def merged_length(chunk: str, order: dict[str, int]) -> int:
    """Tokens of one chunk.  Symbols form a linked list over their first
    characters; the heap holds mergeable pairs, best first and leftmost among
    equals.  `pair_at` has the current pair of every symbol, which tells
    outdated heap entries.  A character outside the vocabulary counts its
    UTF-8 bytes and never merges."""
    n = len(chunk)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    rank_of = order.get
    pair_at = [-1] * n
    heap = []
    for i in range(n - 1):
        if (rank := rank_of(chunk[i:i + 2])) is not None:
            pair_at[i] = entry = rank << _PLACE_BITS | i
            heap.append(entry)
    heapq.heapify(heap)
    merges = 0
    while heap:
        entry = heappop(heap)
        i = entry & _PLACE
        if pair_at[i] != entry:
            continue
        merges += 1
        j = after[i]
        after[i] = k = after[j]
        pair_at[i] = pair_at[j] = -1
        if k < n:
            before[k] = i
            if (rank := rank_of(chunk[i:after[k]])) is not None:
                pair_at[i] = entry = rank << _PLACE_BITS | i
                heappush(heap, entry)
        if i:
            h = before[i]
            if (rank := rank_of(chunk[h:k])) is not None:
                pair_at[h] = entry = rank << _PLACE_BITS | h
                heappush(heap, entry)
            else:
                pair_at[h] = -1
    unknown = {c: len(c.encode()) - 1 for c in set(chunk) if c not in order}
    return n + sum(chunk.count(c) * extra for c, extra in unknown.items()) - merges


class _Lengths(dict):
    """Lengths of chunks seen by this worker; emptied when full."""

    def __init__(self, order: dict[str, int]):
        super().__init__()
        self.order = order

    def __missing__(self, chunk: str) -> int:
        length = merged_length(chunk, self.order)
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = length
        return length


def count_tokens(text: str | None, lengths: _Lengths) -> int:
    """Tokens of a whole text.  No piece goes from a letter to a space, so
    the stretches that start with spaces can be counted one by one."""
    if not text:
        return 0
    return sum(map(lengths.__getitem__, _CHUNK.findall(_SPACE + text.replace(" ", _SPACE))))


_by_model: dict[str, _Lengths] = {}  # a worker serves many tasks


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `n_tokens` (long), as the SentencePiece library counts each whole
    text without begin and end tokens.  Null and empty texts have none.  All
    other columns pass through; an `n_tokens` column already there is replaced."""
    order = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _by_model:
            _by_model[model_path] = _Lengths(order.value)
        lengths = _by_model[model_path]
        for batch in batches:
            counts = [count_tokens(t.as_py(), lengths) for t in batch.column(batch.schema.get_field_index(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             names=[*batch.schema.names, "n_tokens"])

    kept = docs.drop("n_tokens")
    return kept.mapInArrow(count, StructType([*kept.schema.fields, StructField("n_tokens", LongType())]))
