"""Words of whole batches of texts as 64-bit hashes, computed on Arrow buffers.

Tasks that only need to know which words are equal never build Python strings:
the bytes of a batch are hashed together and a text is a slice of the result.
A batch is handled in parts of a few megabytes, so memory follows the longest
single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """One code per byte value: 0 for separators; A-Z share a-z's when folding."""
    values = np.arange(256, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    codes = mix(values + np.uint64(_BASE)) | np.uint64(1)
    codes[list(separators)] = 0
    return codes


SPACES = bytes([0x20, *range(0x09, 0x0E)])
SPACED = byte_codes(SPACES)
SPACED_CASED = byte_codes(SPACES, fold_case=False)
ALPHANUMERIC = byte_codes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and each text's range of words."""
    inside = (codes != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, a + _BLOCK)))
        b = starts[j] if j < len(starts) else len(data)
        up, down = _powers(max(2 * _BLOCK, 1 << int(b - a).bit_length()))
        at = starts[i:j] - a
        hashes[i:j] = np.add.reduceat(codes[data[a:b]] * up[: b - a], at) * down[at]
        i = j
    return mix(hashes), starts, np.searchsorted(starts, offsets)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; n - 1 positions fewer."""
    out = hashes[: max(0, len(hashes) - n + 1)].copy()
    for k in range(1, n):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out)


def parts(batches: Iterator[pa.RecordBatch], column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a part holds about ``limit`` bytes of text, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        i = 0
        while i < len(sizes):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + limit, side="right")))
            yield batch.slice(i, j - i)
            i = j
