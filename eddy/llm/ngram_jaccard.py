"""Groups of documents whose word n-gram sets are similar, by a blocked sparse matrix product.

Think of a 0/1 matrix with a row for each document and a column for each n-gram.  Its product
with its own transpose holds every overlap, but almost all pairs lie below the similarity asked
for.  Sizes alone tell how many n-grams two similar documents may differ in, at most.  The
columns are therefore dealt into more blocks than that number: two similar documents must agree
on at least one whole block.  Only documents that share such a block, directly or through others,
are multiplied, and pairs whose overlap falls below the bound given by their sizes are discarded.

Stages: one pass over the texts counts their n-grams, another makes the block keys; a sort by key links documents with equal
blocks into families; each family's documents are multiplied in tiles of bounded size; the links
found are closed into groups.  Equal n-gram sets are one row of the matrix from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.words import mix, ngram_hashes, ragged, slices
from eddy.session import frees_shuffles, run_dir

#: Ratio of the largest to the smallest set size that share one division into blocks.
CLASS_RATIO = 1.5
#: Further divisions tried for a document that leaves more blocks empty than the spare ones.
DIVISIONS = 8
#: N-grams in one side of a tile of the product, about.
TILE_NGRAMS = 500_000


def ngram_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word n-grams; fewer words count as one n-gram."""
    if not len(words):
        return words
    return np.unique(ngram_hashes(words, min(width, len(words))))


def size_class(size: int) -> int:
    return int(np.ceil(np.log(size) / np.log(CLASS_RATIO) - 1e-9))


def block_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with a Jaccard similarity of ``percent`` or more share at least one.

    Sets of sizes a and b differ in at most (a + b) (100 - percent) / (100 + percent) n-grams.
    With more blocks than that, one block at least is equal in both.  An equal block could be an
    empty one, so there are spare blocks, about as many as a set may leave empty; a set with more
    empty blocks than these adds the keys of another division, which all such sets share.
    """
    size, keys = len(ngrams), []
    for c in range(size_class(size), size_class(size * 100 // percent) + 1):
        differing = int(2 * np.floor(CLASS_RATIO**c + 1e-6)) * (100 - percent) // (100 + percent)
        blocks = differing + 1
        for _ in range(5):
            empty = blocks * np.exp(-(CLASS_RATIO ** (c - 1)) / blocks)
            spare = int(empty + 3 * np.sqrt(empty))
            blocks = differing + 1 + spare
        for division in range(DIVISIONS):
            values = np.sort(mix(ngrams + np.uint64(division))) if division else ngrams
            edges = (np.arange(1, blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(np.uint64)
            bounds = np.concatenate(([0], np.searchsorted(values, edges), [size]))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))))
            filled = bounds[1:] > bounds[:-1]
            label = mix(np.arange(blocks, dtype=np.uint64) + np.uint64((c * DIVISIONS + division) << 40))
            key = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ label)
            few_empty = blocks - filled.sum() <= spare
            keys.append(key[filled] if few_empty or division < DIVISIONS - 1 else key)
            if few_empty:
                break
    return np.concatenate(keys)


def _node(ngrams: np.ndarray) -> int:
    """A number that stands for a set of n-grams."""
    total = mix(ngrams).sum(dtype=np.uint64) + np.uint64(len(ngrams))
    return int(mix(np.array([total]))[0].view(np.int64))


def _counted(width: int):
    """Size and node of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words = part.hashes(lower=True)
                sets = [ngram_set(words[part.bounds[i]:part.bounds[i + 1]], width) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), pa.array(map(len, sets), pa.int64()),
                     pa.array([_node(s) if len(s) else None for s in sets], pa.int64())], names=["id", "n_ngrams", "node"])
    return run


def _keyed(width: int, percent: int):
    """A row for each block key of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words = part.hashes(lower=True)
                sets = [ngram_set(words[part.bounds[i]:part.bounds[i + 1]], width) for i in range(len(part))]
                sets = [s for s in sets if len(s)]
                keys = [block_keys(s, percent).view(np.int64) for s in sets]
                nodes = np.repeat(np.array([_node(s) for s in sets], dtype=np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])), pa.array(nodes)], names=["key", "node"])
    return run


class _Rows:
    """Documents of one side of a tile as rows of a sparse matrix."""

    def __init__(self, nodes: np.ndarray, sets: list[np.ndarray]):
        self.nodes, self.sets = nodes, sets
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        self.columns, self.begins = np.unique(grams[order], return_index=True)
        self.begins = np.append(self.begins, len(grams))
        self.documents = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def overlaps(self, ngrams: np.ndarray) -> np.ndarray:
        """One row of the product: the overlap of a set with each document."""
        at = np.searchsorted(self.columns, ngrams)
        at = at[at < len(self.columns)] if len(at) and at[-1] == len(self.columns) else at
        at = at[self.columns[at] == ngrams[:len(at)]]
        begins, counts = self.begins[at], self.begins[at + 1] - self.begins[at]
        return np.bincount(self.documents[ragged(begins, counts)], minlength=len(self.nodes))


def tile_links(left: _Rows, right: _Rows, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the similar documents of two sides into groups, one for each document at most."""
    nodes, where = np.unique(np.concatenate((left.nodes, right.nodes)), return_inverse=True)
    group = np.arange(len(nodes))
    at_left, at_right = where[:len(left.nodes)], where[len(left.nodes):]
    for i, ngrams in enumerate(left.sets):
        overlap = right.overlaps(ngrams)
        similar = 100 * overlap >= percent * (len(ngrams) + right.sizes - overlap)
        joined = np.unique(np.append(group[at_right[similar]], group[at_left[i]]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    moved = group != np.arange(len(nodes))
    return nodes[moved], nodes[group[moved]]


def _multiply(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = []
        for part in slices(table["text"]):
            words = part.hashes(lower=True)
            sets += [ngram_set(words[part.bounds[i]:part.bounds[i + 1]], width) for i in range(len(part))]
        nodes, tile = table["node"].to_numpy(), table["tile"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        side = {t: _Rows(nodes[tile == t], [s for s, x in zip(sets, tile, strict=True) if x == t])
                for t in {low, high} & set(tile.tolist())}
        a, b = tile_links(side[low], side[high], percent) if len(side) == len({low, high}) else (nodes[:0], nodes[:0])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


@frees_shuffles
def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_ngrams`` and ``component_id``.

    Words are split at ASCII white space, with A-Z lower-cased.  Two documents are linked when
    the Jaccard similarity of their sets of ``width``-word n-grams is at least ``percent``
    hundredths; ``component_id`` is the smallest id reachable by links.  A document with fewer
    words has one n-gram, its whole word sequence.  Null, empty and blank texts have none and are
    linked with nothing: their component is their own id.  Repeated rows stay repeated.  Other
    columns of ``docs`` are ignored.  No link is missed; only 64-bit hash collisions could add one.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = run_dir(spark, "ngram-sets")
    source.mapInArrow(_counted(width), "id long, n_ngrams long, node long").write.parquet(path)
    rows = spark.read.parquet(path)

    by_key = Window.partitionBy("key").orderBy("node")
    # All keys together may be larger than the texts, so they are shuffled without being stored first.
    shared = (source.select("text").mapInArrow(_keyed(width, percent), "key long, node long")
              .withColumn("first", F.first("node").over(by_key)).where("node <> first")
              .select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())
    families = connected_components(shared)
    families = families.unionByName(
        families.select(F.col("component").alias("node"), "component").distinct())

    members = rows.where("node IS NOT NULL").select("id", "node", "n_ngrams")
    chosen = (members.join(families, "node").groupBy("node", "component", "n_ngrams").agg(F.min("id").alias("id")))
    tiles = chosen.groupBy("component").agg(F.ceil(F.sum("n_ngrams") / TILE_NGRAMS).cast("int").alias("n_tiles"))
    placed = (chosen.join(tiles, "component")
              .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("n_tiles")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
              .select("id", "node", "component", "tile",
                      F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    links = (source.join(placed, "id")
             .groupBy("component", "low", "high").applyInArrow(_multiply(width, percent), "a long, b long"))
    groups = connected_components(links)

    least = members.groupBy("node").agg(F.min("id").alias("least"))
    least = least.join(groups, "node", "left").select("node", "least", F.coalesce("component", "node").alias("group"))
    named = least.groupBy("group").agg(F.min("least").alias("component_id"))
    named = least.join(named, "group").select("node", "component_id")
    linked = members.join(named, "node").select("id", "n_ngrams", "component_id")
    alone = rows.where("node IS NULL").select("id", "n_ngrams", F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", id_col)
