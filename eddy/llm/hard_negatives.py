"""Hard negatives for contrastive training: vectors of another label that score almost like a positive.

Vectors are stored by component.  An anchor reads the components in the order of its own largest
ones.  After each few, the smallest and largest values of the components still unread say how far
any score can still move.  Rows that can no longer enter a result leave the candidates, and the
rest are read on until their scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.vectors import Best, pack, search_index, valid_rows, whole_numbers
from eddy.session import run_dir

#: Vectors of a block, and components read between two looks at the candidates.
BLOCK_ROWS = 4096
STEP = 8

#: Anchors whose first components are read together, and a score below all others.
TOGETHER = 64
LOWEST = -2.0**62

INDEX_SCHEMA = "ids BINARY, labels BINARY, columns BINARY"


def _columns(rows: pa.Table, scale: int) -> list[dict]:
    """One block by component; rows of a label lie together."""
    vectors, good = whole_numbers(rows["embedding"], scale)
    ids, labels, vectors = rows["vec_id"].to_numpy()[good], rows["label"].to_numpy()[good], vectors[good]
    if not len(ids):
        return []
    order = np.lexsort((ids, labels))
    return [{"ids": ids[order].tobytes(), "labels": labels[order].tobytes(), "columns": vectors[order].T.tobytes()}]


class _Block:
    """One block of the index, read from its record."""

    def __init__(self, record: dict, largest: int):
        self.ids = np.frombuffer(record["ids"], dtype=np.int64)
        self.labels = np.frombuffer(record["labels"], dtype=np.int64)
        columns = np.frombuffer(record["columns"], dtype=np.int32).reshape(-1, len(self.ids))
        # Sums of whole numbers are exact in single precision up to 2**24.
        exact = len(columns) * int(np.abs(columns).max(initial=0)) * largest < 2**24
        self.columns = columns.astype(np.float32 if exact else np.float64)
        self.low, self.high = columns.min(axis=1).astype(np.float64), columns.max(axis=1).astype(np.float64)

    def label_rows(self, label: int) -> tuple[int, int]:
        return int(np.searchsorted(self.labels, label)), int(np.searchsorted(self.labels, label, side="right"))

    def first_scores(self, anchors: np.ndarray) -> Iterator[tuple]:
        """Per anchor: itself, its order of components, how many are read at once, how far the rest can move a score
        down and up from each place in the order on, and all rows' scores so far.

        The first look comes when the rest can move a score by an eighth of the full range.
        """
        cut = np.zeros((len(anchors), len(self.columns)), self.columns.dtype)
        cut[:, :anchors.shape[1]] = anchors[:, :cut.shape[1]]
        for part in (cut[i:i + TOGETHER] for i in range(0, len(cut), TOGETHER)):
            order = np.argsort(-np.abs(part), axis=1, kind="stable")
            ends = [np.take_along_axis(part * side, order, axis=1)[:, ::-1] for side in (self.low, self.high)]
            least, most = (np.pad(np.cumsum(pick(*ends), axis=1)[:, ::-1], ((0, 0), (0, 1))) for pick in (np.minimum, np.maximum))
            read = (most - least <= (most - least)[:, :1] / 8).argmax(axis=1)
            place = np.argsort(order, axis=1)
            scores = np.where(place < read[:, None], part, 0) @ self.columns
            yield from zip(part, order, read.tolist(), least.tolist(), most.tolist(), scores)

    def scan(self, first: tuple, start: int, stop: int, out: tuple[int, int], k: int,
             low: float, first_top: float, last_top: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows from ``start`` to ``stop``, without those in the range ``out``, and their exact scores.

        ``first`` comes from `first_scores`.  Left out are rows that score above ``last_top``, below
        ``low``, or below the ``k`` best of those that score at most ``first_top``.
        """
        anchor, order, at, least, most, scores = first
        rows, scores = np.arange(start, stop), scores[start:stop]
        scores[max(out[0] - start, 0):max(out[1] - start, 0)] = -np.inf
        while True:
            sure = scores[scores <= first_top - most[at]]
            if len(sure) >= k:
                low = max(low, float(np.partition(sure, len(sure) - k)[len(sure) - k]) + least[at])
            kept = np.flatnonzero((scores >= max(low - most[at], LOWEST)) & (scores <= last_top - least[at]))
            rows, scores = rows[kept], scores[kept]
            if at >= len(order):
                return rows, scores.astype(np.int64)
            part, at = order[at:at + STEP], min(at + STEP, len(order))
            scores += anchor[part] @ self.columns[part[:, None], rows]


def _best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, ~scores))[:k] if len(ids) > k else np.arange(len(ids))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label within a band.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label`` (a whole number); others are
    ignored.  Rows with a null in one of them take no part, nor do those that `eddy.llm.vectors`
    leaves out.  ``anchors`` is a condition on these columns.  A score is the inner product of the
    components ``floor(scale * x)``; higher scores come first, ties by smaller id.  The positives of
    an anchor are its ``positives`` best other rows of its label.  A negative scores from ``band[0]``
    to ``band[1]`` per cent of the positive's score; a negative positive score leaves no such row.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; a pair without negatives gives no row.  Rows that share an id are told apart
    by score only; of anchors that share an id, one is used.  The stored columns and
    the hits of each group of anchors are tables in the shared folder.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard-negatives")
    rows = valid_rows(vectors, ["label"])
    pack(rows, BLOCK_ROWS, lambda run: _columns(run, scale), INDEX_SCHEMA).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    anchor_rows = rows.where(anchors).dropDuplicates(["vec_id"])

    def same_label(known: np.ndarray, wanted: np.ndarray, records: Iterator[dict]) -> list[np.ndarray]:
        best, largest = Best(len(known), positives), int(np.abs(wanted).max(initial=0))
        for block in (_Block(record, largest) for record in records):
            found = []
            for a, ((anchor, label), first) in enumerate(zip(known, block.first_scores(wanted))):
                start, stop = block.label_rows(label)
                own = (start + int(np.searchsorted(block.ids[start:stop], anchor)),
                       start + int(np.searchsorted(block.ids[start:stop], anchor, side="right")))
                near, scores = block.scan(first, start, stop, own, positives, float(best.scores[a, -1]), np.inf, np.inf)
                top = _best_rows(block.ids[near], scores, positives)
                found.append((np.full(len(top), a), scores[top], block.ids[near[top]]))
            best.add(*(np.concatenate(x) for x in zip(*found)))
        anchor, score, row = best.found()
        return [known[anchor, 0], row, score]

    found = search_index(index, anchor_rows, scale, ["label"], same_label,
                         "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT", f"{folder}/positives")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place").checkpoint()

    # A band is searched once for all positives of an anchor with the same score.
    bands = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    tops = [f"top_{i}" for i in range(positives)]
    wide = anchor_rows.join(bands, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "embedding", "label", *[F.coalesce(F.get("scores", F.lit(i)), F.lit(-1)).alias(c) for i, c in enumerate(tops)])

    def other_labels(known: np.ndarray, wanted: np.ndarray, records: Iterator[dict]) -> list[np.ndarray]:
        best, largest = Best(len(known) * positives, negatives), int(np.abs(wanted).max(initial=0))
        low, high = -(-known[:, 2:] * band[0] // 100), known[:, 2:] * band[1] // 100
        for block in (_Block(record, largest) for record in records):
            found = [(np.zeros(0, np.int64),) * 3]
            for a, (label, first) in enumerate(zip(known[:, 1], block.first_scores(wanted))):
                used = np.flatnonzero(known[a, 2:] >= 0)
                if not len(used):
                    continue
                least = max(low[a, used[0]], best.scores[a * positives + used[0], -1])
                near, scores = block.scan(first, 0, len(block.ids), block.label_rows(label), negatives,
                                          float(least), float(high[a, used[0]]), float(high[a, used[-1]]))
                for i in used:
                    inside = np.flatnonzero((scores >= low[a, i]) & (scores <= high[a, i]))
                    top = inside[_best_rows(block.ids[near[inside]], scores[inside], negatives)]
                    found.append((np.full(len(top), a * positives + i), scores[top], block.ids[near[top]]))
            best.add(*(np.concatenate(x) for x in zip(*found)))
        search, score, row = best.found()
        return [known[search // positives, 0], known[search // positives, 2 + search % positives], row, score]

    found = search_index(index, wide, scale, ["label", *tops], other_labels,
                         "anchor_id BIGINT, positive_score BIGINT, negative_id BIGINT, negative_score BIGINT", f"{folder}/negatives")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return pairs.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
