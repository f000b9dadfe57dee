"""Find passages of benchmark items in documents, with some words replaced, by spaced seeds.

A seed looks at fixed positions of a stretch of words and ignores the others, so a replaced word
spoils only the seeds that look at it.  Seeds of all positions of all items are joined with those of
the documents; each hit fixes an alignment, and the words around it are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.native_text import broadcast_if_small, plain_words
from eddy.session import work_dir

#: Positions that each seed looks at.  However the replaced words lie in a passage of 12 to 20 words of
#: which 80 % agree, one of these masks fits between them somewhere.
MASKS = ("1110111", "10110001011", "11010010011")
#: Words of the shortest item that is looked for.
LEAST_WORDS = 12


def _seed(mask: str) -> Column:
    """Hash of the words that a mask looks at; null where the mask reaches past the text."""
    return F.when(F.col("at") + len(mask) <= F.size("hashes"),
                  F.xxhash64(*[F.get("hashes", F.col("at") + k) for k, c in enumerate(mask) if c == "1"]))


def _seeds(texts: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``at`` and ``seed`` for every mask at every position of the texts' ``words``."""
    return (texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
            .where(F.size("hashes") >= min(map(len, MASKS)))
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("hashes") - min(map(len, MASKS)))))
            .select(*columns, "at", F.explode(F.array(*map(_seed, MASKS))).alias("seed")).where("seed IS NOT NULL"))


def item_seeds(items: DataFrame) -> DataFrame:
    return _seeds(items, "item").withColumnRenamed("at", "item_at").distinct()


def document_seeds(docs: DataFrame) -> DataFrame:
    return _seeds(docs, "row")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 20, percent: int = 80) -> DataFrame:
    """One row per document and leaked item: ``id_col``, ``item_col``, ``begins_at``, ``n_matched``, ``n_item_words``.

    An item has leaked into a document if, at some alignment, ``window`` consecutive words of the item
    (all, if it has fewer) agree with the document's in ``percent`` hundredths of the places.  Words
    are compared lower-cased and without punctuation.  ``begins_at`` is the document's word at which
    the item would begin, which can lie before the document; of several alignments the one with most
    matches is given.

    With ``window`` and ``percent`` as they are by default, every such alignment is found; with a smaller
    ``percent``, some can be missed.  Items of fewer than ``LEAST_WORDS`` words, null and empty ones
    included, match nothing: so few words also meet by chance.  Repeated rows on either side give one result.  Other columns are
    ignored.  A third of all documents may hold the same item: hits are never gathered by item.
    """
    work_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    items = benchmark.select(F.col(item_col).alias("item"), plain_words(F.col(item_text_col)).alias("words"))
    items = items.where(F.size("words") >= LEAST_WORDS).distinct().checkpoint()
    hits = (document_seeds(source.select("row", plain_words(F.col("text")).alias("words")))
            .join(broadcast_if_small(item_seeds(items).checkpoint(), 1_500_000), "seed")
            .select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint())

    equal = F.transform("item_words", lambda word, j: F.coalesce(
        F.when(F.col("shift") + j >= 0, F.get("words", F.col("shift") + j) == word), F.lit(False)).cast("int"))
    span = F.least(F.size("item_words"), F.lit(window))
    leaked = F.exists(F.sequence(F.lit(1), F.size("item_words") - F.col("span") + 1), lambda s: 100 * F.aggregate(
        F.slice("equal", s, F.col("span")), F.lit(0), lambda a, b: a + b) >= percent * F.col("span"))
    found = (source.join(broadcast_if_small(hits), "row").select("id", "item", "shift", plain_words(F.col("text")).alias("words"))
             .join(broadcast_if_small(items.withColumnRenamed("words", "item_words"), 100_000), "item")
             .withColumn("equal", equal).withColumn("span", span).where(leaked)
             .select("id", "item", "shift", F.aggregate("equal", F.lit(0), lambda a, b: a + b).alias("n"),
                     F.size("item_words").alias("n_item_words")))
    best = F.max_by(F.struct("shift", "n", "n_item_words"), F.struct("n", -F.col("shift"))).alias("best")
    return found.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("best.shift").alias("begins_at"),
        F.col("best.n").alias("n_matched"), "best.n_item_words")
