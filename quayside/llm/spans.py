"""Vectorised hashing of words, lines and word windows inside Arrow batches.

A batch of texts is handled as one byte array. Every byte gets a random
64-bit weight times a power of an odd base; the running sum of these terms
gives the hash of any byte range by one subtraction and one multiplication.
Ranges of equal bytes get equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)

IDENTITY = np.arange(256, dtype=np.uint8)
LOWER = IDENTITY.copy()
LOWER[65:91] += 32
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def need(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 1)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE, np.uint64)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE_INVERSE, np.uint64)], dtype=np.uint64)


_POWERS = _Powers()


class Chunk:
    """A run of texts from one batch: bytes, text boundaries and range hashes."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray, table: np.ndarray = IDENTITY):
        self.first = first            # index of the first text in the batch
        self.data = table[data]
        self.bounds = bounds          # text i is data[bounds[i]:bounds[i + 1]]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ranges(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of True, broken at text boundaries."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before = np.r_[False, inside[:-1]]
        after = np.r_[inside[1:], False]
        edges = self.bounds[1:-1]
        before[edges[edges < len(inside)]] = False
        after[edges[edges > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """For each byte position, the index of its text within the chunk."""
        return np.searchsorted(self.bounds, starts, side="right") - 1

    def counts(self, starts: np.ndarray) -> np.ndarray:
        """For ascending positions, how many fall into each text."""
        return np.diff(np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self._sums is None:
            _POWERS.need(len(self.data) + 1)
            terms = _WEIGHTS[self.data]
            terms *= _POWERS.up[: len(terms)]
            self._sums = np.zeros(len(terms) + 1, np.uint64)
            np.cumsum(terms, out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))


def chunks(texts: pa.Array, table: np.ndarray = IDENTITY) -> Iterator[Chunk]:
    """Cut a string array into runs of whole texts of about CHUNK_BYTES; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], table)
        first = last


def smaller(batches: Iterator[pa.RecordBatch], rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into smaller ones, for steps that hold several arrays per text."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes (none if there are fewer words)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k: k + n]
    return mix(out)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its index and the sorted distinct hashes of its word shingles.

    Words are runs of non-space characters after lower-casing A-Z. A text with
    fewer words than ``length`` has its whole word sequence as its one shingle;
    a text without words has none.
    """
    for chunk in chunks(texts, LOWER):
        starts, ends = chunk.ranges(~WHITE[chunk.data])
        words = chunk.hashes(starts, ends)
        at = np.r_[0, np.cumsum(chunk.counts(starts))]
        every = windows(words, length)
        for i in range(len(chunk)):
            low, high = at[i], at[i + 1]
            if high - low >= length:
                found = np.unique(every[low: high - length + 1])
            else:
                found = windows(words[low:high], int(high - low)) if high > low else np.zeros(0, np.uint64)
            yield chunk.first + i, found
