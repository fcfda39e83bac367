"""Vectorised scanning of Arrow text columns: words, lines and their hashes.

A slice of texts is one byte buffer with document offsets, so splitting and
hashing are whole-array steps.  Words are runs of bytes other than space and
0x09 to 0x0D; UTF-8 never uses those bytes inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class TextSlice:
    """Consecutive texts of one Arrow batch.  `row` is the first one's place
    in the batch, `offsets` the start of each text and the end of the last."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextSlice:
        """The same texts with A-Z in lower case."""
        return TextSlice(self.row, _LOWER[self.data], self.offsets)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word; a word never spans two texts."""
        inside = np.concatenate(([False], ~_SEPARATOR[self.data], [False]))
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words."""
        return np.searchsorted(self.words[0], self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes, equal hash."""
        up, down = _powers_up_to(max(len(self.data), SLICE_BYTES) + 1)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[:len(self.data)], out=self._sums[1:])
        spans = (self._sums[ends] - self._sums[starts]) * down[starts]
        return mix(spans + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number and first word of every run of `size` words within
        a text.  A text with fewer words, but at least one, gives them all."""
        h = self.word_hashes
        n = len(h)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(min(size, n)):
            rolled[:n - k] = mix(rolled[:n - k] * _BASE + h[k:])
        counts = np.diff(self.first_word)
        doc = np.repeat(np.arange(len(self)), counts)
        whole = np.flatnonzero(np.arange(n) + size <= self.first_word[doc + 1])
        short = np.flatnonzero((counts > 0) & (counts < size))
        if not len(short):
            return rolled[whole], doc[whole], whole
        first = self.first_word[short]
        sequences = np.array([_sequence_hash(h[a:a + n]) for a, n in zip(first, counts[short])], dtype=np.uint64)
        return (np.concatenate((rolled[whole], sequences)), np.concatenate((doc[whole], short)),
                np.concatenate((whole, first)))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)


def _sequence_hash(words: np.ndarray) -> np.uint64:
    total = np.zeros(1, dtype=np.uint64)
    for w in words:
        total = mix(total * _BASE + w)
    return mix(total + np.uint64(len(words)))[0]


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of at most `max_bytes`, or one longer text.
    Null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    _, places, data = column.buffers()
    places = np.frombuffer(places, dtype=np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(places, places[at] + max_bytes, side="right")) - 1)
        end = min(end, n)
        yield TextSlice(at, data[places[at]:places[end]], places[at:end + 1] - places[at])
        at = end
