"""Vectorised hashing of words and substrings over Arrow text columns.

Texts are handled as UTF-8 bytes, many documents at a time. Substrings are hashed with one
polynomial modulo 2**64 whose prefix sums give the hash of any substring in constant time;
`mix` then spreads the result over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd 64-bit multiplier of the polynomial, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64 (at least n values)."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; np.unique, which hashes first, takes many times as long."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offsets in them; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text",
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about `limit` bytes of text each, so that the arrays
    made from them stay small. A longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial over the bytes, for `substring_hashes`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[:len(data)],
              out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end) of the bytes behind `sums`."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, ASCII capitals lowered, and the offsets of each text's
    words in them. Words are runs of bytes other than space and U+0009 to U+000D."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = ~gap[1:]
    starts = np.flatnonzero(word & (gap[:-1] | edge[:-1]))
    after = np.append(~word[1:] | edge[1:-1], True)
    ends = np.flatnonzero(word & after) + 1
    hashes = substring_hashes(prefix_sums(LOWER[data]), starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def word_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's `size`-word shingles; a shorter text with words is one
    shingle, a text without words has none."""
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    h = np.full(count, width, np.uint64)
    for i in range(width):
        h = (h + words[i:i + count]) * np.uint64(BASE)
        h ^= h >> np.uint64(32)
    return distinct(mix(h))
