"""Pack documents into token sequences, each document next to its lexical neighbours.

The documents of a task are packed shard by shard.  A shard is a run of rows with about
``SHARD_BYTES`` of text, with its own BM25 inverted index.  The document that opens a sequence is the
query: its best-ranked unused neighbours follow until the sequence is full.  The last of them is cut
and its rest opens the next sequence.  What is left at a shard's end fills sequences of powers of
two, so no sequence needs padding.

Nothing is shuffled: a shard never leaves its task, and a lost task is packed again in the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.word_tokens import WordTokens, lowercase_bpe
from eddy.llm.words import ragged, slices

SHARD_BYTES = 2_000_000
#: Usual BM25 constants: how soon repeats of a term saturate, and the weight of document length.
K1, B = 1.2, 0.75

_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, ids array<int>")
_encoders: dict[str, WordTokens] = {}


class Index:
    """BM25 inverted index over documents given as arrays of term numbers."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray):
        n, lengths = len(bounds) - 1, np.diff(bounds)
        owner = np.repeat(np.arange(n), lengths)
        pairs, counts = np.unique(terms * n + owner, return_counts=True)
        term, self.documents = np.divmod(pairs, n)
        self.begins = np.searchsorted(term, np.arange(term[-1] + 2 if len(term) else 1))
        spread = np.diff(self.begins)
        rarity = np.log((n - spread + 0.5) / (spread + 0.5))
        saturation = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.documents] / max(lengths.mean(), 1)))
        self.weights = saturation * rarity[term]
        useful = (rarity > 0) & (spread > 1)
        order = np.argsort(self.documents, kind="stable")
        order = order[useful[term[order]]]
        self.terms, self.term_bounds = term[order], np.searchsorted(self.documents[order], np.arange(n + 1))

    def scores(self, document: int) -> np.ndarray:
        """BM25 of all documents for the terms of one; terms in half of them or more say nothing."""
        terms = self.terms[self.term_bounds[document]:self.term_bounds[document + 1]]
        at = ragged(self.begins[terms], self.begins[terms + 1] - self.begins[terms])
        return np.bincount(self.documents[at], self.weights[at], minlength=len(self.term_bounds) - 1)


def packing_order(index: Index, lengths: np.ndarray, size: int) -> list[int]:
    """All documents, so that each sequence of ``size`` tokens holds neighbours of its first one."""
    free, order, filled, following = np.ones(len(lengths), dtype=bool), [], size, 0
    scores = None
    while len(order) < len(lengths):
        if filled >= size:
            filled %= size
            scores = index.scores(order[-1]) * free if filled else None
        best = int(scores.argmax()) if scores is not None else 0
        if scores is None or scores[best] <= 0:
            while not free[following]:
                following += 1
            best = following
            if scores is None:
                scores = index.scores(best) * free
        free[best], scores[best] = False, 0
        order.append(best)
        filled += int(lengths[best])
    return order


def sequence_ends(total: int, size: int) -> np.ndarray:
    """Full sequences, then powers of two for the rest."""
    rest = [1 << k for k in range(size.bit_length() - 1, -1, -1) if total % size & (1 << k)]
    return np.cumsum([size] * (total // size) + rest)


def _pack(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = WordTokens(lowercase_bpe(path))
        encoder, sequence = _encoders[path], TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch["text"], SHARD_BYTES):
                numbers = encoder.numbers(part)
                sums = np.concatenate(([0], np.cumsum(encoder.lengths(numbers))))
                lengths = np.diff(sums[part.bounds]) + 1
                present = np.bincount(numbers) > 0
                terms = (np.cumsum(present) - 1)[numbers]
                order = np.array(packing_order(Index(terms, part.bounds), lengths, size))
                stops = np.cumsum(lengths[order])
                ends = sequence_ends(int(stops[-1]), size)
                cuts = np.unique(np.concatenate((stops, ends)))
                begins = np.concatenate(([0], cuts[:-1]))
                place, number = np.searchsorted(stops, cuts), np.searchsorted(ends, cuts)
                document = order[place]
                start = begins - (stops - lengths[order])[place]
                inner = np.ones(stops[-1], dtype=bool)
                inner[stops - 1] = False
                ids = np.full(stops[-1], end_id, dtype="<u4")
                ids[inner] = encoder.tokens(numbers[ragged(part.bounds[order], np.diff(part.bounds)[order])])
                sums_of = [crc32(ids[a:b]) for a, b in zip(begins.tolist(), cuts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(document + part.first)), pa.array(start), pa.array(cuts - begins),
                    pa.array(sums_of, pa.int64()), pa.array(lengths[document]), pa.array(number + sequence),
                    pa.array(begins - np.concatenate(([0], ends))[number]),
                    pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
                sequence += len(ends)
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document.

    A document is its token ids and ``end_id``; ``start`` counts its ids before the piece, ``length``
    those in it, ``doc_tokens`` all of them.  ``sequence_id`` and ``offset`` say where the piece lies,
    ``ids`` holds it and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    Pieces fill every sequence without gaps.  ``size`` is a power of two.

    ``tokenizer_path`` is a lower-casing word tokeniser file that every executor can read; by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.  Null and empty texts are
    documents of one id.  Repeated rows are packed each for itself.  Other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_pack(path, size, end_id), _SCHEMA).withColumnRenamed("doc_id", id_col))
