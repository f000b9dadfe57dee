"""Score documents for toxicity with two class-conditional Kneser-Ney character models.

One model learns the letters of words in toxic documents, the other those in ordinary ones.  Both
back off to one shared model of shorter sequences, built from how many different letters precede
each, so an expression too rare for either class is judged alike by both.  Most words of a toxic
document are harmless: a second pass over the toxic documents keeps only the words that the first
models find telling, however many, and the toxic model is learned anew from these.

A document's evidence is the log-likelihood difference of its most telling words, divided by their
number.  They are a fixed share of its words, so more text of the same kind does not change it.  A logistic curve, fitted on labelled documents that the models have not seen, turns it
into a score.

Letters are folded into 32 symbols, so there are at most ``32 ** ORDER`` sequences.  Every task looks
their differences up in one table of that fixed size (64 MB), whatever the size of the corpus; only
the sequences seen are sent.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import Slice, slices
from eddy.session import run_dir

ORDER = 5
DISCOUNT = 0.75
#: One of so many words of a document is judged, the most telling ones.
SHARE = 50
#: Log-likelihood difference from which a word of a toxic document is learned from.
TELLING = 1.0
#: About how many labelled documents the models learn from, and the logistic curve is fitted on, at most.
MAX_LEARNT = 500_000
MAX_FITTED = 50_000

#: Symbols: 0 before the word, 1-26 letters, 27 digits, 28 other ASCII, 29-31 bytes of other letters.
_SYMBOL = np.full(256, 28, dtype=np.int32)
_SYMBOL[ord("0"):ord("9") + 1] = 27
_SYMBOL[ord("a"):ord("z") + 1] = _SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = 29 + np.arange(64) % 2
_SYMBOL[0xC0:] = 31


def sequences(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` symbols of the word at each byte, and which bytes lie in words."""
    n = len(part.data)
    symbols, change, begin = _SYMBOL[part.data], np.zeros(n + 1, dtype=np.int8), np.zeros(n, dtype=np.int32)
    change[part.starts] += 1
    change[part.ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    begin[part.starts] = part.starts
    depth = np.arange(n, dtype=np.int32) - np.maximum.accumulate(begin)
    codes = symbols.copy()
    for k in range(1, ORDER):
        codes[k:] |= np.where(depth[k:] >= k, symbols[:-k] << (5 * k), 0)
    return codes, inside


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each sequence in ordinary and toxic documents."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy().astype(bool)
        for part in slices(batch["text"]):
            codes, inside = sequences(part)
            codes = (codes.astype(np.int64) << 1 | np.repeat(toxic[part.first:part.last], np.diff(part.offsets)))[inside]
            found, counts = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(found & 1), pa.array(counts)],
                                             names=["code", "toxic", "n"])


def word_evidence(part: Slice, table: np.ndarray) -> np.ndarray:
    """Log-likelihood difference of each word."""
    codes, inside = sequences(part)
    sums = np.concatenate(([0.0], np.cumsum(np.where(inside, table[codes], 0), dtype=np.float64)))
    return sums[part.ends] - sums[part.starts]


def document_evidence(words: np.ndarray) -> float:
    """Mean evidence of the most telling share of a document's words."""
    n = -(-len(words) // SHARE)
    return float(np.partition(words, len(words) - n)[len(words) - n:].mean()) if n else 0.0


def _keep_telling(table: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                evidence, texts = word_evidence(part, table.value.table), []
                for i in range(len(part)):
                    first, last = part.bounds[i], part.bounds[i + 1]
                    texts.append(b" ".join(part.data[part.starts[j]:part.ends[j]].tobytes()
                                           for j in first + np.flatnonzero(evidence[first:last] >= TELLING)).decode("utf-8"))
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array([1] * len(texts), pa.int32())],
                                                 names=["text", "toxic"])
    return run


def _judge(table: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words, found = word_evidence(part, table.value.table), []
                for i in range(len(part)):
                    found.append(document_evidence(words[part.bounds[i]:part.bounds[i + 1]]))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), pa.array(found, pa.float64())], names=["id", "evidence"])
    return run


def count_sequences(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sequences in order, with their counts in ordinary (first row) and toxic texts."""
    counts = (texts.select("text", "toxic").mapInArrow(_count, "code long, toxic long, n long").groupBy("code")
              .agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
                   F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic")).toArrow())
    codes = counts["code"].to_numpy()
    order = np.argsort(codes)
    return codes[order], np.stack([counts[c].to_numpy()[order].astype(float) for c in ("ordinary", "toxic")])


def shared_backoff(codes: np.ndarray) -> np.ndarray:
    """Probability of the last symbol of each sequence after all but its first, from both classes."""
    levels, longer = [], codes
    for k in range(ORDER - 1, 0, -1):
        longer, preceding = np.unique(longer & ((1 << 5 * k) - 1), return_counts=True)
        levels.append((longer, preceding.astype(float)))
    guess, shorter = np.full(1, 1 / 32), np.zeros(1, dtype=np.int64)
    for k, (grams, preceding) in enumerate(reversed(levels), start=1):
        _, context = np.unique(grams >> 5, return_inverse=True)
        total, kinds = np.bincount(context, preceding), np.bincount(context)
        lower = guess[np.searchsorted(shorter, grams & ((1 << 5 * (k - 1)) - 1))]
        guess = (np.maximum(preceding - DISCOUNT, 0) + DISCOUNT * kinds[context] * lower) / total[context]
        shorter = grams
    return guess[np.searchsorted(shorter, codes & ((1 << 5 * (ORDER - 1)) - 1))] if len(codes) else np.zeros(0)


class Differences:
    """Toxic minus ordinary log-likelihood of every possible sequence."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, backoff: np.ndarray):
        self.codes = codes
        self.contexts, context = np.unique(codes >> 5, return_inverse=True)
        seen, unseen = [], []
        for own in counts:
            total = np.bincount(context, own, minlength=len(self.contexts))
            kinds = np.bincount(context, own > 0, minlength=len(self.contexts))
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            seen.append(np.log(np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1)[context] + rest[context] * backoff))
            unseen.append(np.log(rest))
        self.seen, self.unseen = seen[1] - seen[0], unseen[1] - unseen[0]

    @functools.cached_property
    def table(self) -> np.ndarray:
        """The differences by sequence; built once in each worker."""
        table = np.zeros((1 << 5 * (ORDER - 1), 32), dtype=np.float16)
        table[self.contexts] = self.unseen[:, None]
        table = table.reshape(-1)
        table[self.codes] = self.seen
        return table


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a weak pull of the slope to 0."""
    if not len(y) or y.min() == y.max():
        return 1.0, -5.0
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (y - p) - np.array([0.1, 0.001]) * w
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.1, 0.001])
        w = w + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(w[0]), float(w[1])


def _bounded(known: DataFrame, chosen: Column, most: int) -> DataFrame:
    """The labelled ids that fit a condition, or about ``most`` of them, spread by hash."""
    found = known.where(chosen)
    share = int(min(most / max(found.count(), 1), 1) * 1_000_000)
    return found.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``score`` from 0 to 1, and ``predicted``.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 ordinary).  ``learn`` and ``calibrate``
    are conditions on the id, here named ``id``, that choose the labelled rows for the models and
    for the curve; they should not overlap.  Ids with several labels count as toxic if one says so;
    null labels are ignored.  Of many labelled documents, about ``MAX_LEARNT`` and ``MAX_FITTED`` are used.
    Null, empty and blank texts give no evidence and get the curve's value
    for that.  Without labels of both classes the evidence is 0 or uncalibrated.  Repeated rows stay
    repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .where("toxic IS NOT NULL").groupBy("id").agg(F.max("toxic").alias("toxic")))
    path = run_dir(spark, "labelled-texts")
    known = known.checkpoint()
    known = _bounded(known, learn, MAX_LEARNT).unionByName(_bounded(known, calibrate & ~learn, MAX_FITTED))
    # The bounds above keep this broadcast within some 10 MB.
    (source.join(F.broadcast(known), "id")
     .withColumn("part", F.when(~learn, "calibrate").when(F.col("toxic") == 1, "toxic").otherwise("ordinary"))
     .write.partitionBy("part").parquet(path))
    labelled = spark.read.schema("id long, text string, toxic int, part string").parquet(path)

    codes, counts = count_sequences(labelled.where("part <> 'calibrate'"))
    backoff = shared_backoff(codes)
    first = spark.sparkContext.broadcast(Differences(codes, counts, backoff))
    telling = labelled.where("part = 'toxic'").select("text").mapInArrow(_keep_telling(first), "text string, toxic int")
    kept, again = count_sequences(telling)
    counts[1] = 0
    counts[1, np.searchsorted(codes, kept)] = again[1]
    table = spark.sparkContext.broadcast(Differences(codes, counts, backoff))

    sample = (labelled.where("part = 'calibrate'").select(F.col("toxic").cast("long").alias("id"), "text")
              .mapInArrow(_judge(table), "id long, evidence double").toArrow())
    slope, offset = fit_logistic(sample["evidence"].to_numpy(), sample["id"].to_numpy().astype(float))
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))
    return (source.mapInArrow(_judge(table), "id long, evidence double")
            .select(F.col("id").alias(id_col), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
