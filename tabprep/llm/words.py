"""Hashes of the words in Arrow text columns, computed over whole byte buffers with numpy.

A word is a maximal run of bytes outside a set of separator bytes. Every word gets a
64-bit polynomial hash, so that later steps (shingles, document frequencies, feature
weights) work on integer arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes hashed at a time; bounds the temporary arrays to about 30 times as much.
PIECE = 1 << 20
#: White space of plain text: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII bytes but letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, PIECE), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def keys(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit numbers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


_BYTE_CODES = keys(256, 1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


@dataclass
class Words:
    """Words of consecutive texts: those of text i are ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """One hash per word, the same for words that differ only in the case of A-Z."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the byte spans, which are in order of their ends, ignoring the case of A-Z."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_LOWER_CODES[data[low:high]] * _power_table(_BASE, high - low), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        spread = (sums[b] - sums[a]) * _power_table(_INVERSE, high - low + 1)[a]
        out[i:j] = mix(spread + (b - a).astype(np.uint64) * np.uint64(_INVERSE))
        i = j
    return out


def find_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Locate the words of every text; NULL and empty texts have none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, dtype=np.uint8)
    data = data[offsets[0] : offsets[-1]] if len(offsets) else data[:0]
    offsets = offsets - offsets[0]
    inside_byte = np.ones(256, dtype=bool)
    inside_byte[list(separators)] = False
    inside = inside_byte[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    lasts = edges[edges > 0] - 1
    finishes[lasts] = inside[lasts]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets), offsets)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``, or one row."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
