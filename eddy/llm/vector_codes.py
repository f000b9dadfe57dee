"""Short codes for vectors: each of several equal parts becomes the number of its codebook's nearest entry.

Codebooks are learnt in rounds of k-means on whole numbers.  The vectors are stored once, in slices of
neighbouring rows.  In a slice, every part's rows are sorted along a Hilbert curve and cut into flat
blocks that keep the smallest and largest value of each component, and their sums.  A round
compares entries with a block's box first: entries that are farther than another one wherever a row
lies in the box are out.  If one entry is left, the block's sums are all that the round needs; else an
exact kernel compares the rows with the entries left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.vectors import pack, valid_rows, whole_numbers
from eddy.session import run_dir, work_dir

#: Vectors of a slice, and of a flat block inside it.
SLICE_ROWS = 8192
BLOCK_ROWS = 32

SLICE_SCHEMA = "ids BINARY, rows BINARY, vectors BINARY, low BINARY, high BINARY, sums BINARY"
SUM_SCHEMA = "part INT, entry INT, n BIGINT, sums ARRAY<BIGINT>"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers along a Hilbert curve through the box of the points, with at most 64 bits of key."""
    n, dims = points.shape
    bits = max(1, min(8, 64 // max(dims, 1)))
    x = points.astype(np.int64) - points.min(axis=0)
    x = (x >> max(int(x.max(initial=0)).bit_length() - bits, 0)).astype(np.uint64).T.copy()
    for bit in (np.uint64(1 << b) for b in range(bits - 1, 0, -1)):
        below = bit - np.uint64(1)
        for d in range(dims):
            swap = np.where(x[d] & bit, 0, (x[0] ^ x[d]) & below).astype(np.uint64)
            x[0] ^= np.where(x[d] & bit, below, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros(n, np.uint64)
    for bit in (np.uint64(1 << b) for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - np.uint64(1), 0).astype(np.uint64)
    x ^= turn
    key = np.zeros(n, np.uint64)
    for b in range(bits - 1, -1, -1):
        for d in range(min(dims, 64)):
            key = key << np.uint64(1) | x[d] >> np.uint64(b) & np.uint64(1)
    return np.argsort(key, kind="stable")


def _slice(rows: pa.Table, scale: int, parts: int, width: int) -> list[dict]:
    """One slice: for each part its row order, sorted components, and the blocks' boxes and sums."""
    vectors, good = whole_numbers(rows["embedding"], scale)
    ids = rows["vec_id"].to_numpy()[good]
    if not len(ids):
        return []
    full = np.zeros((len(ids), parts * width), dtype=np.int32)
    full[:, :vectors.shape[1]] = vectors[good]
    cuts = np.arange(0, len(ids), BLOCK_ROWS)
    saved = {name: [] for name in ("rows", "vectors", "low", "high", "sums")}
    for part in full.reshape(len(ids), parts, width).transpose(1, 0, 2):
        order = hilbert_order(part)
        part = part[order]
        saved["rows"].append(order.astype(np.int32))
        saved["vectors"].append(part)
        saved["low"].append(np.minimum.reduceat(part, cuts))
        saved["high"].append(np.maximum.reduceat(part, cuts))
        saved["sums"].append(np.add.reduceat(part.astype(np.int64), cuts))
    return [{"ids": ids.tobytes()} | {name: np.array(x).tobytes() for name, x in saved.items()}]


def _shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be the nearest one of a point in it."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


class _Part:
    """One part position of a slice."""

    def __init__(self, record: dict, part: int, parts: int, width: int):
        def read(name: str, kind: type, columns: int) -> np.ndarray:
            flat = np.frombuffer(record[name], dtype=kind)
            return flat.reshape(parts, -1, columns)[part]

        self.rows = read("rows", np.int32, 1)[:, 0]
        self.vectors = read("vectors", np.int32, width)
        self.low, self.high = (read(name, np.int32, width).astype(np.int64) for name in ("low", "high"))
        self.sums = read("sums", np.int64, width)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, -1 where its whole block has the same one; and the blocks' entry or -1."""
        lists = _shortlists(self.low, self.high, entries)
        whole = np.where(lists.sum(axis=1) == 1, lists.argmax(axis=1), -1)
        chosen = np.full(len(self.vectors), -1)
        # Blocks with the same shortlist go through the kernel together.
        keys, group = np.unique(lists[whole < 0], axis=0, return_inverse=True)
        open_blocks = np.flatnonzero(whole < 0)
        for key, listed in enumerate(keys):
            blocks = open_blocks[group == key]
            rows = (blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
            rows, short = rows[rows < len(self.vectors)], np.flatnonzero(listed)
            # Doubles hold these distances, less the row's own square, exactly.
            near = entries[short].astype(np.float64)
            chosen[rows] = short[((near ** 2).sum(axis=1) - 2 * self.vectors[rows].astype(np.float64) @ near.T).argmin(axis=1)]
        return chosen, whole


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part (a matrix with one entry per row).

    ``vectors`` has the columns ``vec_id`` and ``embedding``; others are ignored, and `eddy.llm.vectors`
    says which rows take part.  Components become ``floor(scale * x)``; a vector is cut into ``parts``
    equal parts, with zeros at the end if its length is no multiple.  A codebook starts as that part of the
    ``entries`` smallest ids (fewer if the table has no more).  Each round assigns every part to the nearest
    entry, ties to the first, and moves each entry to the rounded-down mean of its parts; entries
    without parts stay.  Returns ``vec_id``, ``code`` (two hex digits a part) and ``error``, the squared
    distance summed over the parts.  An empty table gives no rows and no codebooks.

    The slices are a table in the shared folder.  A round returns at most one row per part and entry
    from each task; the driver sees their totals only.
    """
    spark = vectors.sparkSession
    rows = valid_rows(vectors)
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    rows = rows.where(finite)
    first = rows.orderBy("vec_id", "embedding").limit(entries).toArrow()
    codes = "vec_id BIGINT, code STRING, error BIGINT"
    if not len(first):
        return spark.createDataFrame([], codes), []
    width = max(1, -(-(rows.agg(F.max(F.size("embedding"))).first()[0]) // parts))
    start = np.zeros((len(first), parts * width), dtype=np.int64)
    known, _ = whole_numbers(first["embedding"], scale)
    start[:, :known.shape[1]] = known
    books = list(start.reshape(len(first), parts, width).transpose(1, 0, 2))

    folder = run_dir(spark, "vector-codes")
    pack(rows, SLICE_ROWS, lambda run: _slice(run, scale, parts, width), SLICE_SCHEMA).write.parquet(folder)
    slices = spark.read.schema(SLICE_SCHEMA).parquet(folder)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((parts, len(first)), np.int64)
        sums = np.zeros((parts, len(first), width), np.int64)
        for batch in batches:
            for record in batch.to_pylist():
                for p in range(parts):
                    part = _Part(record, p, parts, width)
                    chosen, whole = part.nearest(books[p])
                    sizes = np.minimum(BLOCK_ROWS, len(chosen) - np.arange(len(whole)) * BLOCK_ROWS)
                    np.add.at(n[p], whole[whole >= 0], sizes[whole >= 0])
                    np.add.at(sums[p], whole[whole >= 0], part.sums[whole >= 0])
                    for e in np.unique(chosen[chosen >= 0]):
                        mine = part.vectors[chosen == e]
                        n[p, e] += len(mine)
                        sums[p, e] += mine.sum(axis=0, dtype=np.int64)
        p, e = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(n[p, e]),
                                          pa.array(list(sums[p, e]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    for _ in range(rounds):
        moved = slices.mapInArrow(totals, SUM_SCHEMA).groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
        for row in moved.collect():
            books[row["part"]][row["entry"]] = [total // row["n"] for total in row["sums"]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                ids = np.frombuffer(record["ids"], dtype=np.int64)
                code, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for p in range(parts):
                    part = _Part(record, p, parts, width)
                    chosen, whole = part.nearest(books[p])
                    chosen = np.where(chosen < 0, np.repeat(whole, BLOCK_ROWS)[:len(chosen)], chosen)
                    code[part.rows, p] = chosen
                    error[part.rows] += ((part.vectors - books[p][chosen]) ** 2).sum(axis=1)
                text = code.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]), pa.array(error)],
                    names=["vec_id", "code", "error"])

    return slices.mapInArrow(encode, codes), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components, written in decimal and joined by commas."""
    return sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def label_errors(codes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all codes whose rows in ``labels`` share a label.

    ``labels`` has the columns ``vec_id`` and ``label``; null labels count as one label, and codes without
    a row in ``labels`` count there too.
    """
    work_dir(codes.sparkSession)
    labelled = codes.join(labels.select("vec_id", "label").dropDuplicates(["vec_id"]), "vec_id", "left").checkpoint()
    sums = labelled.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return labelled.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("label", "same")
