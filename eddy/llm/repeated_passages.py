"""Remove word passages that occurred earlier in the corpus, found by recompression.

Recompression names runs of equal words and then pairs of neighbours, round after round.  A name
is a hash of its parts, and whether two neighbours become a pair depends on their names alone, so
equal passages get equal names inside, wherever they stand and on whichever machine.  Comparing a
few high-level names of each passage thus replaces comparing all its windows:

1. Each document reports, for every window of ``width`` words, the longest high-level name that the
   window fully determines; neighbouring windows mostly share one.
2. Names reported by a single document are dropped: their windows occur nowhere else.
3. Windows under the names left are verified through hashes of all their words, and all but the
   document with the smallest id lose them.  Repeats within a document are found in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.words import Slice, mix, ngram_hashes, slices

#: Rounds of pair naming; each makes names longer by a third or more.
ROUNDS = 3
#: Names of this many words or more rank alike.
LONG = 60

_NONE = np.uint64(2**64 - 1)


def recompress(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """High-level names of a slice: ``name``, first word, and the span of words that determines each.

    ``bounds`` are the word positions at which documents begin and end.  A span that reaches past
    its document's edge depends on a neighbour that is not there.
    """
    edge = np.zeros(len(words) + 1, dtype=bool)
    edge[bounds] = True
    name, start, closes = words, np.arange(len(words)), edge[1:]
    low, high = start, start + 1

    def neighbours(low, high, closes):
        opens = np.concatenate(([True], closes[:-1]))
        return (np.where(opens, low - 1, np.concatenate((low[:1], low[:-1]))),
                np.where(closes, high + 1, np.concatenate((high[1:], high[-1:]))))

    if len(words):
        begins = np.flatnonzero(np.concatenate(([True], (name[1:] != name[:-1]) | closes[:-1])))
        lengths = np.diff(np.append(begins, len(name)))
        before, after = neighbours(low, high, closes)
        low, high, closes = before[begins], after[begins + lengths - 1], closes[begins + lengths - 1]
        name = np.where(lengths > 1, mix(name[begins] + lengths.astype(np.uint64)), name[begins])
        start = start[begins]
    for level in range(1, rounds + 1):
        if not len(name):
            break
        right = (mix(name + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & ~closes[:-1], False)
        second = np.concatenate(([False], pair[:-1]))
        before, after = neighbours(low, high, closes)
        partner = np.append(name[1:], name[-1:])
        name = np.where(pair, mix(name * np.uint64(3) + mix(partner + np.uint64(level))), name)
        low = np.where(~pair & right, np.minimum(before, low), low)
        high = np.where(pair | ~right, np.maximum(after, high), high)
        closes = np.where(pair, np.append(closes[1:], True), closes)
        name, start, low, high, closes = (x[~second] for x in (name, start, low, high, closes))
    return name, start, low, high


def window_names(words: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """For the window at each word, the longest name it determines; its own hash if there is none.

    Of equally long names the one with the smallest hash counts.
    Windows that would cross a document's end get no use and are left to the caller to skip.
    """
    name, start, low, high = recompress(words, bounds)
    lengths = np.minimum(np.diff(np.append(start, len(words))), LONG).astype(np.uint64)
    name = (np.uint64(LONG) - lengths) << np.uint64(57) | name >> np.uint64(7)
    at, lows, highs = np.full(len(words) + width, _NONE), np.zeros(len(words) + width, np.int64), np.zeros(len(words) + width, np.int64)
    at[start], lows[start], highs[start] = name, low, high
    best, first = np.full(len(words), _NONE), np.arange(len(words))
    for k in range(width):
        part = slice(k, k + len(words))
        usable = (lows[part] >= first) & (highs[part] <= first + width)
        np.minimum(best, at[part], out=best, where=usable)
    bare = np.flatnonzero(best == _NONE)
    bare = bare[bare <= len(words) - width]
    if len(bare):
        best[bare] = ngram_hashes(words, width)[bare]
    return best


def _windows_of(part: Slice, i: int, width: int) -> tuple[int, int]:
    first, last = part.bounds[i], part.bounds[i + 1]
    return first, max(first, last - width + 1)


def _report_names(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for part in slices(batch["text"]):
                names = window_names(part.hashes(), part.bounds, width)
                own = [np.unique(names[slice(*_windows_of(part, i, width))]) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own).view(np.int64)),
                     pa.array(np.repeat(rows[part.first:part.last], [len(x) for x in own]))], names=["name", "row"])
    return run


def _report_windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = batch["row"].to_numpy(), batch["id"]
            shared = batch["names"]
            for part in slices(batch["text"]):
                words = part.hashes()
                names, windows = window_names(words, part.bounds, width), ngram_hashes(words, width)
                found, places = [], []
                for i in range(len(part)):
                    first, last = _windows_of(part, i, width)
                    known = shared[part.first + i].values.to_numpy().view(np.uint64)
                    place = np.flatnonzero(np.isin(names[first:last], known))
                    own, once = np.unique(windows[first:last][place], return_index=True)
                    found.append(own)
                    places.append(place[once])
                counts = [len(x) for x in found]
                which = np.repeat(np.arange(part.first, part.last), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), ids.take(pa.array(which)), pa.array(rows[which]),
                     pa.array(np.concatenate(places).astype(np.int32))], names=["window", "id", "row", "place"])
    return run


def keep_words(words: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Which words of one document stay: those in no repeated window.

    ``places`` are starts of windows that an earlier document has; each stands for all windows of
    the same words here.
    """
    windows = ngram_hashes(words, width)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    if len(windows):
        _, once, which = np.unique(windows, return_index=True, return_inverse=True)
        repeated = once[which] != np.arange(len(windows))
        if len(places):
            taken = np.zeros(len(once), dtype=bool)
            taken[which[places]] = True
            repeated |= taken[which]
        starts = np.flatnonzero(repeated)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + width, -1)
    return np.cumsum(covered[:-1]) == 0


def _remove(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"]
            for part in slices(batch["text"]):
                hashes, texts, counts, removed, digests = part.hashes(), [], [], [], []
                for i in range(len(part)):
                    own = places[part.first + i]
                    own = own.values.to_numpy() if own.is_valid else np.zeros(0, np.int64)
                    keep = keep_words(hashes[part.bounds[i]:part.bounds[i + 1]], own, width)
                    text = b" ".join(compress(part.text(i).split(), keep.tolist()))
                    texts.append(text)
                    counts.append(len(keep))
                    removed.append(int(len(keep) - keep.sum()))
                    digests.append(sha256(text).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)],
                    names=["id", "text", "n_words", "n_removed", "kept_sha256"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``text``, ``n_words``, ``n_removed``, ``kept_sha256``.

    Words are split at ASCII white space and compared as they are.  A word goes if some window of
    ``width`` words over it has the same words as a window that starts earlier: in a document with a
    smaller id, or earlier in the same one.  ``text`` holds the words left, joined by one space.

    Null and empty texts have no words; texts shorter than a window stay whole.  A null id counts as
    the smallest.  Rows with the same id do not take passages from each other, so repeated rows have
    equal results.  Other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    source = source.withColumn("row", F.xxhash64("id", "text"))

    same_name = Window.partitionBy("name").orderBy("row")
    names = (source.select("row", "text").mapInArrow(_report_names(width), "name long, row long")
             .withColumns({"before": F.lag("row").over(same_name), "after": F.lead("row").over(same_name)})
             .where("before IS NOT NULL OR after IS NOT NULL")
             .groupBy("row").agg(F.collect_list("name").alias("names")))

    same_window = Window.partitionBy("window").orderBy(F.col("id").asc_nulls_first())
    places = (source.join(names, "row").mapInArrow(_report_windows(width), "window long, id long, row long, place int")
              .withColumn("first", F.first("id").over(same_window)).where("NOT (first <=> id)")
              .groupBy("row").agg(F.collect_list("place").alias("places")))
    return (source.join(places, "row", "left").select("id", "text", "places")
            .mapInArrow(_remove(width), "id long, text string, n_words long, n_removed long, kept_sha256 string")
            .withColumnRenamed("id", id_col))
