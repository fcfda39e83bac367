"""Byte-level BPE encoding and decoding over batches of texts.

The new pieces of a batch are merged together: an index maps every mergeable
pair to all the places where it occurs, the active ranks are applied in
ascending order, and each merge updates the lists of the pairs around it.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from dropwatch.llm.text_scan import text_slices

CACHED_CHUNKS = 750_000  # per Python worker, about 150 MB
CACHED_LENGTH = 48
SLICE_BYTES = 2 << 20
DECODED_ROWS = 500
_ID_BITS = 24
_BREAK = b"\xff"  # between pieces; UTF-8 never has this byte
_GONE = -2
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer read from its JSON file."""

    byte_ids: np.ndarray                             # id of each single byte
    ranks: dict[int, int]                            # left and right id in one number -> rank of their merge
    merges: list[tuple[int, int, int]]               # left, right and merged id of each rank
    token_bytes: dict[int, bytes]
    added: dict[str, int]                            # strings that are one token wherever they occur

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]
                or not split["use_regex"] or model.get("ignore_merges") or model.get("dropout")):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        ids = model["vocab"]
        letters = _byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        ranks = {a << _ID_BITS | b: rank for rank, (a, b, _) in enumerate(merges)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes = {i: bytes(value[c] for c in token) for token, i in ids.items()}
        token_bytes |= {i: text.encode() for text, i in added.items()}
        byte_ids = np.array([ids[c] for c in letters])
        byte_ids[_BREAK[0]] = -1
        return cls(byte_ids, ranks, merges, token_bytes, added)


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge_pieces(pieces: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each piece as packed 32-bit integers.  All pieces lie in one
    list of symbols, with -1 between them, so that a pair's occurrences span
    the whole batch."""
    ranks, merges = vocabulary.ranks, vocabulary.merges
    ids = vocabulary.byte_ids[np.frombuffer(_BREAK.join([b"", *(p.encode() for p in pieces), b""]), dtype=np.uint8)]
    symbols = ids.tolist()
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    index = _first_places(ids, ranks)
    active = list(index)
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        left, right, merged = merges[rank]
        places = index.pop(rank)
        if left == right:
            places.sort()  # in a run of equal symbols the leftmost pair goes first
        to_left, to_right = merged, merged << _ID_BITS
        for i in places:
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue  # one side has merged since
            k, h = after[j], before[i]
            symbols[i], symbols[j] = merged, _GONE
            after[i], before[k] = k, i
            near = ranks.get(symbols[h] << _ID_BITS | to_left)
            if near is not None:
                if near in index:
                    index[near].append(h)
                else:
                    index[near] = [h]
                    heapq.heappush(active, near)
            near = ranks.get(to_right | symbols[k])
            if near is not None:
                if near in index:
                    index[near].append(i)
                else:
                    index[near] = [i]
                    heapq.heappush(active, near)
    ids = np.array(symbols[1:], dtype=np.int32)
    ids = ids[ids != _GONE]
    ends = np.flatnonzero(ids == -1) * 4
    packed = ids.tobytes()
    return [packed[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]


def _first_places(ids: np.ndarray, ranks: dict[int, int]) -> dict[int, list[int]]:
    """Places of every mergeable pair of neighbouring bytes, by rank."""
    pairs = ids[:-1] << _ID_BITS | ids[1:]
    order = np.argsort(pairs, kind="stable")
    first = np.flatnonzero(np.diff(pairs[order], prepend=pairs.min(initial=0) - 1))
    found = ((ranks.get(pair), places) for pair, places in zip(pairs[order[first]].tolist(), np.split(order, first[1:])))
    return {rank: places.tolist() for rank, places in found if rank is not None}


class Encoder:
    """Encodes batches of texts and remembers the chunks and pieces it has seen.
    A chunk is a run of white space with the word after it: no piece ends in
    both.  A piece on its own is split no further, so both share one table."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        names = sorted(vocabulary.added, key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _chunks(self, text: str) -> list[str]:
        if self.added is None or not self.added.search(text):
            return _CHUNKS.findall(text)
        return [chunk for k, part in enumerate(self.added.split(text))
                for chunk in ([part] if k % 2 else _CHUNKS.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers."""
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        known, added = self.known, self.vocabulary.added
        split = [self._chunks(text) for text in texts]
        new = list(set(chain.from_iterable(split)) - known.keys())
        pieces = [[] if chunk in added else _PIECES.findall(chunk) for chunk in new]
        fresh = list(set(chain.from_iterable(pieces)) - known.keys())
        known.update(zip(fresh, merge_pieces(fresh, self.vocabulary)))
        for chunk, parts in zip(new, pieces):
            if len(parts) != 1:  # a single piece is the chunk itself
                known[chunk] = (array("i", [added[chunk]]).tobytes() if chunk in added
                                else b"".join(map(known.__getitem__, parts)))
        packed = [b"".join(map(known.__getitem__, chunks)) for chunks in split]
        for part in chain(new, fresh):
            if len(part) > CACHED_LENGTH:
                known.pop(part, None)
        return packed


_encoders: dict[str, Encoder] = {}  # a worker serves many tasks
_TOKEN_IDS = StructField("token_ids", ArrayType(IntegerType()))
_DECODED = StructField("decoded", StringType())


def with_token_ids(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `token_ids` (array of int), the ids that the tokenizers library
    gives each whole text without extra special tokens.  Special strings in a
    text become their own token.  Null and empty texts give an empty array.
    Other columns pass through; an older `token_ids` column is replaced."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_file(tokenizer_path))
    kept = docs.drop("token_ids")
    return kept.mapInArrow(lambda batches: _encoded(batches, tokenizer_path, vocabulary.value, text),
                           StructType([*kept.schema.fields, _TOKEN_IDS]))


def with_decoded_text(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded`, the text of `token_ids`, special tokens included.  Bytes
    that are not UTF-8 become U+FFFD, ids outside the vocabulary are left out
    and null arrays give null.  An older `decoded` column is replaced."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.from_file(tokenizer_path))
    kept = encoded.drop("decoded")
    return kept.mapInArrow(lambda batches: _decoded(batches, vocabulary.value),
                           StructType([*kept.schema.fields, _DECODED]))


def with_round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `token_ids` and `decoded`, as the two functions above do one after
    the other, in one pass: half as many Python workers share an executor."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_file(tokenizer_path))
    kept = docs.drop("token_ids", "decoded")
    return kept.mapInArrow(
        lambda batches: _decoded(_encoded(batches, tokenizer_path, vocabulary.value, text), vocabulary.value),
        StructType([*kept.schema.fields, _TOKEN_IDS, _DECODED]))


def _encoded(batches: Iterator[pa.RecordBatch], path: str, vocabulary: Vocabulary, text: str) -> Iterator[pa.RecordBatch]:
    if path not in _encoders:
        _encoders[path] = Encoder(vocabulary)
    for batch in batches:
        for texts in text_slices(batch.column(batch.schema.get_field_index(text)), SLICE_BYTES):
            part = batch.slice(texts.row, len(texts))
            packed = _encoders[path].encode([t.as_py() or "" for t in part.column(part.schema.get_field_index(text))])
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    table = defaultdict(bytes, vocabulary.token_bytes)
    for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, b.num_rows, DECODED_ROWS)):
        ids = batch.column(batch.schema.get_field_index("token_ids"))
        texts = [None if not x.is_valid else
                 b"".join(map(table.__getitem__, x.values.to_numpy(zero_copy_only=False).tolist()))
                 .decode("utf-8", "replace") for x in ids]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         names=[*batch.schema.names, "decoded"])
