"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space and the control characters tab to
carriage return. Each word gets a 64-bit hash computed with prefix sums over
the raw bytes, so no Python object is made per word, except for words so long
that sums of different ones could agree; those get a digest. Texts of any length are
processed whole, in blocks of bytes, with memory in proportion to the words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SLICE_BYTES = 4 << 20
#: Words of more bytes are hashed by a digest; sums of odd powers repeat on regular patterns from 512 bytes on.
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        p = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        p[0] = 1
        _POWERS[base] = np.multiply.accumulate(p)
    return _POWERS[base][:n]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; texts are ``data[offsets[i]:offsets[i + 1]]``, ``between`` marks separators."""
    filled = ~between[data]
    begins, stops = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    stops[:-1] &= ~filled[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = filled[cuts]
    stops[cuts - 1] = filled[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, side="right")))
        block = data[first:ends[to - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values[block] * _powers(_BASE, len(block)), out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, len(block))[s]
        at = to
    out = mix(out)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[i]:ends[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
    return out


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, end row, bytes, offsets) for runs of rows of about ``limit`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def hashed_texts(texts: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """Yields (row, word hashes) for every text of an Arrow column."""
    for first, _, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets)
        hashes = hash_words(data, starts, ends, fold_case)
        bounds = np.searchsorted(starts, offsets)
        for i in range(len(offsets) - 1):
            yield first + i, hashes[bounds[i]:bounds[i + 1]]


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, in order; none if the text is shorter."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    rolled = words[:count].copy()
    for k in range(1, size):
        rolled = mix(rolled * np.uint64(0x2545F4914F6CDD1D) + words[k:count + k])
    return rolled


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run, an empty one has none."""
    return np.unique(runs(words, max(1, min(size, len(words)))))
