"""Exact nearest vectors by inner product, from a bit-sliced index.

The index holds, per block of vectors and component, one bitmap for each binary digit of the component
above its smallest value in the block.  A query multiplies by adding bitmaps: each binary digit of a query component selects
the bitmaps of that component at its own weight, and full adders on whole bitmaps reduce them to one
bitmap per digit of the score.  The best rows follow from the most significant digit downward; rows
that tie at the boundary are told apart by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.vectors import Best, pack, search_index, valid_rows, whole_numbers
from eddy.session import run_dir

#: Vectors of a block, and queries that add up their bitmaps together: about 10 MB of bitmaps.
BLOCK_ROWS = 8192
TOGETHER = 16

INDEX_SCHEMA = "n INT, ids BINARY, low BINARY, digits BINARY, slices BINARY"


def _bitmaps(rows: pa.Table, scale: int) -> list[dict]:
    """The index of one block: ids in order, and the bitmaps of all components."""
    vectors, good = whole_numbers(rows["embedding"], scale)
    ids, vectors = rows["vec_id"].to_numpy()[good], vectors[good]
    if not len(ids):
        return []
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(np.int64)
    low = vectors.min(axis=0)
    above = vectors - low
    digits = np.array([int(x).bit_length() for x in above.max(axis=0)], dtype=np.int64)
    bits = np.zeros((int(digits.sum()), -(-len(ids) // 64) * 64), dtype=np.uint8)
    at = 0
    for column, n in zip(above.T, digits):
        bits[at:at + n, :len(ids)] = column >> np.arange(n)[:, None] & 1
        at += n
    return [{"n": len(ids), "ids": ids.tobytes(), "low": low.tobytes(), "digits": digits.tobytes(),
             "slices": np.packbits(bits, axis=1, bitorder="little").tobytes()}]


def _signed_digits(q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as the difference of two, written with as few binary ones as possible."""
    size = np.abs(q)
    half = size >> 1
    total = size + half
    change = half ^ total
    return np.where(q < 0, half & change, total & change), np.where(q < 0, total & change, half & change)


_memory: dict[str, np.ndarray] = {}


def _scratch(name: str, *shape: int) -> np.ndarray:
    """Working memory that is kept between calls, as fresh memory costs more than the additions."""
    size = math.prod(shape)
    if name not in _memory or len(_memory[name]) < size:
        _memory[name] = np.concatenate([_memory.get(name, np.zeros(0, np.uint64)), np.zeros(size, np.uint64)])
    return _memory[name][:size].reshape(shape)


class _Block:
    """One block of the index, read from its record."""

    def __init__(self, record: dict):
        self.n = record["n"]
        self.ids = np.frombuffer(record["ids"], dtype=np.int64)
        self.low = np.frombuffer(record["low"], dtype=np.int64)
        self.digits = np.frombuffer(record["digits"], dtype=np.int64)
        slices = np.frombuffer(record["slices"], dtype=np.uint64).reshape(int(self.digits.sum()), -(-self.n // 64))
        self.first = np.cumsum(self.digits) - self.digits
        # Bitmap 0 is empty; the complements follow the slices.
        self.maps = np.concatenate([np.zeros((1, -(-self.n // 64)), dtype=np.uint64), slices, ~slices])
        self.rows = np.packbits(np.arange(self.maps.shape[1] * 64) < self.n, bitorder="little").view(np.uint64)

    def _terms(self, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Per digit of the score, the bitmaps that each query adds up, and each query's constant.

        A negative digit adds the complement, which exceeds the negated value by a constant.
        """
        plus, minus = _signed_digits(queries)
        constant = queries @ self.low - minus @ ((1 << self.digits) - 1)
        places = np.arange(int(np.abs(queries).max(initial=0)).bit_length() + 1)
        found = []
        for values, shift in ((plus, 1), (minus, 1 + len(self.maps) // 2)):
            query, part, place = np.nonzero(values[:, :, None] >> places & 1)
            n = self.digits[part]
            digit = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append((np.repeat(query, n), np.repeat(place, n) + digit, np.repeat(self.first[part] + shift, n) + digit))
        query, weight, bitmap = (np.concatenate(x) for x in zip(*found))
        terms = []
        for w in range(int(weight.max(initial=-1)) + 1):
            here = np.flatnonzero(weight == w)
            here = here[np.argsort(query[here], kind="stable")]
            counts = np.bincount(query[here], minlength=len(queries))
            wanted = np.zeros((len(queries), int(counts.max())), dtype=np.int64)
            wanted[query[here], np.arange(len(here)) - np.repeat(np.cumsum(counts) - counts, counts)] = bitmap[here]
            terms.append(wanted)
        return terms, constant

    def scores(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The digits of all rows' scores, lowest first, as bitmaps per query; and the constants."""
        terms, constant = self._terms(queries)
        shape, sums, n_carries = (len(queries), len(self.rows)), [], 0
        while len(terms) > len(sums) or n_carries:
            wanted = terms[len(sums)].T if len(sums) < len(terms) else np.zeros((0, len(queries)), np.int64)
            left = _scratch("left", n_carries + len(wanted), *shape)
            left[:n_carries] = _scratch("carries", n_carries, *shape)
            np.take(self.maps, wanted, axis=0, out=left[n_carries:], mode="clip")
            n_carries, done = len(left) // 2, 0
            carries, spare = _scratch("carries", n_carries, *shape), _scratch("spare", len(left) // 3, *shape)
            while len(left) > 2:
                # Full adders: three bitmaps become their sum, kept in place of the third, and a carry.
                k = len(left) // 3
                a, b, c, odd, carry = left[:k], left[k:2 * k], left[2 * k:3 * k], spare[:k], carries[done:done + k]
                np.bitwise_xor(a, b, out=odd)
                np.bitwise_and(a, b, out=carry)
                np.bitwise_and(odd, c, out=a)
                np.bitwise_or(carry, a, out=carry)
                np.bitwise_xor(odd, c, out=c)
                left, done = left[2 * k:], done + k
            if len(left) == 2:
                np.bitwise_and(left[0], left[1], out=carries[done])
                left[0] ^= left[1]
            sums.append(left[0].copy() if len(left) else np.zeros(shape, np.uint64))
        return np.array(sums, np.uint64).reshape(len(sums), *shape), constant

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query other than itself: query number, score and id."""
        width = min(queries.shape[1], len(self.low))
        full = np.zeros((len(queries), len(self.low)), dtype=np.int64)
        full[:, :width] = queries[:, :width]
        sums, constant = self.scores(full)
        tied = np.tile(self.rows, (len(queries), 1))
        own, past = np.searchsorted(self.ids, ids), np.searchsorted(self.ids, ids, side="right")
        for q in np.flatnonzero(past > own):
            for row in range(own[q], past[q]):
                tied[q, row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        sure = np.zeros_like(tied)
        for digit in sums[::-1]:
            ones = tied & digit
            more = sure | ones
            many = (np.bitwise_count(more).sum(axis=1, dtype=np.int64) > k)[:, None]
            sure = np.where(many, sure, more)
            tied = np.where(many, ones, tied & ~digit)
        need = k - np.bitwise_count(sure).sum(axis=1, dtype=np.int64)
        ties = np.unpackbits(tied.view(np.uint8), axis=1, bitorder="little")
        taken = np.unpackbits(sure.view(np.uint8), axis=1, bitorder="little")
        taken |= ties & (np.cumsum(ties, axis=1, dtype=np.int32) <= need[:, None])
        query, row = np.nonzero(taken)
        ones = (sums[:, query, row // 64] >> (row % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64)
        return query, constant[query] + (ones << np.arange(len(sums))[:, None]).sum(axis=0), self.ids[row]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both tables have the columns ``vec_id`` and ``embedding``; others are ignored, and
    `eddy.llm.vectors` says which rows take part.  Components count as ``floor(scale * x)``.  Rows
    with the query's own id are left out.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, higher scores first and ties by smaller id; fewer rows than ``k`` if the table has no
    more, none for empty tables.  A repeated row is a candidate of its own; a repeated query gets its result once.

    The index and the hits of each group of queries are tables in the shared folder.  Every task
    reads a part of the index and returns at most ``k`` rows per query, however large its part is.
    """
    def search(known: np.ndarray, wanted: np.ndarray, records: Iterator[dict]) -> list[np.ndarray]:
        ids, best = known[:, 0], Best(len(known), k)
        for block in map(_Block, records):
            for q in range(0, len(ids), TOGETHER):
                query, score, near = block.best(ids[q:q + TOGETHER], wanted[q:q + TOGETHER].astype(np.int64), k)
                best.add(query + q, score, near)
        query, score, near = best.found()
        return [ids[query], near, score]

    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "nearest")
    pack(valid_rows(vectors), BLOCK_ROWS, lambda run: _bitmaps(run, scale), INDEX_SCHEMA).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    found = search_index(index, queries.dropDuplicates(["vec_id"]), scale, [], search,
                         "query_id BIGINT, vec_id BIGINT, score BIGINT", f"{folder}/hits")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
