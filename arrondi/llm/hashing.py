"""Vectorised word and shingle hashes of Arrow text batches.

A word is a run of bytes other than space and U+0009 to U+000D, with A-Z lower-cased.
All functions work on slices of a few megabytes, so their memory does not depend on
the size of a batch; only a single longer text makes a slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_POSITION_VALUES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) of slices of about SLICE_BYTES; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class Words:
    """The words of a slice of texts: hashes, byte spans and the first word of every text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        n = len(data)
        inside = ~_SPACE[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        before = np.concatenate(([False], inside[:-1])) if n else inside
        after = np.concatenate((inside[1:], [False])) if n else inside
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        power, self._inverse = _power_tables(n)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[data]] * power[:n], out=self._sums[1:])
        self.first = np.searchsorted(self.start, offsets)
        self.hash = self.span_hash(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of lower-cased byte spans; equal bytes give equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


def sequence_hash(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` successive word hashes."""
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * _POSITION_VALUES[k]
    return mix(total + np.uint64(size))


def shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts laid end to end, and the first shingle of every text.

    A text of fewer than ``size`` words has its whole sequence as one shingle; a text
    without words has none. Repeated shingles are kept.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    starts = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], n)
    full = sequence_hash(words, size)
    out = full[np.minimum(at, max(len(full) - 1, 0))] if len(full) else np.zeros(len(at), dtype=np.uint64)
    for k in np.flatnonzero((counts > 0) & (counts < size)):
        out[starts[k]] = sequence_hash(words[first[k] : first[k + 1]], int(counts[k]))[0]
    return out, starts


def partition_bounds(keys: np.ndarray, partitions: int) -> np.ndarray:
    """Where the keys of each partition begin among sorted keys, and their end."""
    edges = (np.arange(1, partitions, dtype=object) * (1 << 64) // partitions).astype(np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
