"""Vectorised word splitting and hashing of Arrow text columns, for use inside Spark tasks.

A word is a maximal run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``; UTF-8
never uses these bytes inside a character, so byte words are character words.  All texts of a
slice are handled in one numpy pass; a slice holds about ``SLICE_BYTES`` of text, or one longer
text, which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INV = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and ranges of them behave like random ones."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = np.full(max(n, SLICE_BYTES + 1), _P if kind == "up" else _P_INV, dtype=np.uint64)
        base[0] = 1
        _powers[kind] = np.cumprod(base, dtype=np.uint64)
    return _powers[kind][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``starts[i]`` to ``ends[i]`` of non-zero values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts])


class Slice:
    """The texts of rows ``first`` to ``last`` of a batch, with their words.

    ``starts`` and ``ends`` are byte positions of the words in ``data``; the words of row ``i``
    (from 0) are ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, first: int, last: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.last, self.data, self.offsets = first, last, data, offsets
        space = _SPACE[data]
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:-1] = space[:-1]
        edge[offsets] = True
        self.starts = np.flatnonzero(edge[:-1] & ~space)
        closes = np.ones(len(data) + 1, dtype=bool)
        closes[:-1] = space
        closes[offsets] = True
        self.ends = np.flatnonzero(closes[1:] & ~space) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return self.last - self.first

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        data = _LOWER[self.data] if lower else self.data
        return span_hashes(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def slices(column: pa.Array, limit: int = SLICE_BYTES, table: np.ndarray | None = None) -> Iterator[Slice]:
    """Cut a text column into slices of ``limit`` bytes; null texts count as empty.

    ``table`` replaces each byte by another one before words are looked for.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first]:offsets[last]]
        yield Slice(first, last, part if table is None else table[part], offsets[first:last + 1] - offsets[first])
        first = last


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all windows of ``n`` consecutive words."""
    out = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
    for k in range(n):
        out = out * _P + words[k:k + len(out)]
    return mix(out)


def ragged(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``begins[i]`` to ``begins[i] + counts[i]`` of all ``i``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - counts), counts)
