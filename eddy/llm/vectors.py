"""Embeddings as blocks of whole-number vectors, and searches of all blocks by bounded groups of queries.

A table of vectors has the columns ``vec_id`` and ``embedding`` (an array of numbers).  Rows without
an id, and vectors that are null or hold a null, NaN or infinite component, take no part.  A missing
component at the end of a shorter vector counts as 0.  Scaled components beyond ``LIMIT`` count as
``LIMIT``, so that sums of their products stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: The largest scaled component: products of 64 pairs add up below 2**53, where doubles are exact.
LIMIT = 2**23

#: Queries sent to the tasks at once: 16 MB with 64 components.
GROUP_QUERIES = 32_768


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every component, one row per vector, and which rows take part."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    x = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    grid = np.zeros((len(column), int(lengths.max(initial=0))))
    row = np.repeat(np.arange(len(column)), lengths)
    grid[row, np.arange(len(x)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = x
    good = np.isfinite(grid).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    grid[~good] = 0
    return np.clip(np.floor(grid * scale), -LIMIT, LIMIT).astype(np.int32), good


def pack(rows: DataFrame, size: int, build: Callable[[pa.Table], list[dict]], schema: str) -> DataFrame:
    """Turn runs of up to ``size`` rows into the records that ``build`` makes of them.

    Partitions are merged without a shuffle until they hold a whole run; a task keeps one run.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out_schema = to_arrow_schema(StructType.fromDDL(schema))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            while held.num_rows >= size:
                yield pa.RecordBatch.from_pylist(build(held.slice(0, size)), schema=out_schema)
                held = held.slice(size)
        if held is not None and held.num_rows:
            yield pa.RecordBatch.from_pylist(build(held), schema=out_schema)

    return rows.coalesce(max(1, -(-rows.count() // size))).mapInArrow(packed, schema)


def _groups(queries: DataFrame, scale: int, extra: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The queries, at most ``GROUP_QUERIES`` at a time: id and extra columns, and components."""
    def build(rows: pa.Table) -> list[dict]:
        vectors, good = whole_numbers(rows["embedding"], scale)
        known = np.stack([rows[c].to_numpy()[good] for c in ("vec_id", *extra)], axis=1)
        return [{"known": known.astype(np.int64).tobytes(), "vectors": vectors[good].tobytes()}]

    rows = valid_rows(queries, extra)
    for group in pack(rows, GROUP_QUERIES, build, "known BINARY, vectors BINARY").toLocalIterator():
        known = np.frombuffer(group["known"], dtype=np.int64).reshape(-1, 1 + len(extra))
        if len(known):
            yield known, np.frombuffer(group["vectors"], dtype=np.int32).reshape(len(known), -1)


def valid_rows(vectors: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Id, vector and extra whole-number columns of the rows in which none of them is null."""
    columns = ["CAST(vec_id AS BIGINT) vec_id", *[f"CAST({c} AS BIGINT) {c}" for c in extra], "embedding"]
    return vectors.selectExpr(*columns).dropna()


def search_index(index: DataFrame, queries: DataFrame, scale: int, extra: Sequence[str],
                 search: Callable[[np.ndarray, np.ndarray, Iterator[dict]], list[np.ndarray]],
                 schema: str, folder: str) -> DataFrame:
    """Search every record of ``index`` for every query, and return the hits, written under ``folder``.

    ``search`` gets a group of queries (id and extra columns, and components) and the index records
    of a task; it returns the columns of ``schema``, all of them BIGINT.  A group is sent to all
    executors; only one is in the driver at a time, whatever the number of queries.  Each task keeps
    and returns its own best hits, so no vector is shuffled.
    """
    spark = index.sparkSession
    names = [c.split()[0] for c in schema.split(", ")]
    hits = spark.createDataFrame([], schema)
    for number, group in enumerate(_groups(queries, scale, extra)):
        sent = spark.sparkContext.broadcast(group)

        def found(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, vectors = sent.value
            records = (record for batch in batches for record in batch.to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in search(known, vectors, records)], names=names)

        index.mapInArrow(found, schema).write.parquet(f"{folder}/{number}")
        sent.unpersist()
        hits = hits.unionByName(spark.read.schema(schema).parquet(f"{folder}/{number}"))
    return hits


class Best:
    """The ``k`` best candidates of each of ``n`` searches: higher scores first, then smaller ids."""

    NONE = np.iinfo(np.int64).min

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), self.NONE)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer candidates: ``scores[i]`` and ``ids[i]`` to search number ``search[i]``."""
        touched, row = np.unique(search, return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(touched)), self.k), row])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, ~scores, row))
        first = np.searchsorted(row[order], np.arange(len(touched)))
        order = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[order], ids[order]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search number, score and id of all candidates kept."""
        search, place = np.nonzero(self.scores != self.NONE)
        return search, self.scores[search, place], self.ids[search, place]
