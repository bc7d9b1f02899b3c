"""Words of Arrow text columns and their polynomial hashes, computed with numpy.

Every hash is a polynomial of its symbols modulo 2**64 with an odd base, the
form that Rabin and Karp roll over a text; prefix sums give the hash of any
range, so no step loops over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
CHUNK_BYTES = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER_ASCII = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1)."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Words(NamedTuple):
    """Words of consecutive texts: hash, and position of the text in the column."""

    hashes: np.ndarray
    text: np.ndarray
    first: int
    last: int


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and where each text starts; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """White-space separated words of every text, in chunks that hold whole texts."""
    data, offsets = buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        chunk, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if lower:
            chunk = LOWER_ASCII[chunk]
        word = ~WHITE_SPACE[chunk]
        edge = np.zeros(len(chunk) + 1, dtype=bool)
        edge[at] = True
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1] | edge[1:-1]
        ends[:-1] &= ~word[1:] | edge[1:-1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(SYMBOLS[chunk] * powers(BASE, len(chunk)), out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * powers(INVERSE, len(chunk) + 1)[begins])
        yield Words(hashes, np.searchsorted(at, begins, "right") - 1, first, last)
        first = last


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of one text, and where each run starts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(text[:n] == text[width - 1:])
    rolled = hashes[:n].copy()
    for k in range(1, width):
        rolled *= BASE
        rolled += hashes[k:k + n]
    return mix(rolled[at]), at
