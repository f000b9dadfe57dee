"""Remove lines that nearly repeat a line elsewhere in the corpus.

Lines are compared without case, punctuation and the values of digits.  Each is filed under its rarest pairs of
neighbouring words: so many that the edits allowed cannot change them all, hence no two similar lines are
missed (see ``_ordered``).  Lines that share a pair are candidates; those whose edit similarity is high enough are
linked, and of each connected group the first occurrence stays.

Where many lines share even a rare pair, they quote a phrase or are near copies.  They are filed anew by what else
they hold, and those that still crowd are mostly near copies.  They are first compared with a few lines of
their bucket, which joins nearly all of a large group without pairing them up.  After that, all lines of different
groups are compared.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.native_text import broadcast_if_small
from eddy.session import run_dir

#: Lines that may share a pair of words before another way is taken than comparing all with each other.
CROWD = 40

#: Lines of a bucket that all its others are compared with: the least after flipping these bits.
REPRESENTATIVES = [k * 0x0F1E2D3C4B5A6978 % 2**63 for k in range(12)]

#: Order of lines: by id with null last, then by row and line number.
PLACE = "struct(id IS NULL AS last, id, row, at)"

_SEPARATORS = "\t\x0b\x0c\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Bits of a word's hash.  Two of them and a weight make a long.
_WORD_BITS = 26

#: One character stands for a word when lines are compared.
_ALPHABET = "".join(map(chr, range(0x4E00, 0x9E00)))


def _words(line: Column, digits: bool) -> Column:
    """The words of a lower-cased line; without ``digits``, every digit counts as 0."""
    same = line if digits else F.regexp_replace(line, "[1-9]", "0")
    return F.array_remove(F.split(same, f"[ {re.escape(_SEPARATORS)}]+"), "")


def _lines(source: DataFrame, least_words: int) -> DataFrame:
    """The lines with a word of ``id``, ``row``, ``text``: place, ``words`` and hash ``line``.

    Lines of fewer than ``least_words`` words tell digits apart.
    """
    split = source.select("id", "row", F.posexplode(F.split(F.lower("text"), "\n")).alias("at", "raw"))
    worded = split.where(F.col("raw").rlike(f"[^ {re.escape(_SEPARATORS)}]")).withColumn("words", _words(F.col("raw"), digits=False))
    words = F.when(F.size("words") < least_words, _words(F.col("raw"), digits=True)).otherwise(F.col("words"))
    return worded.select("id", "row", "at", words.alias("words")).select("id", "row", "at", "words", F.xxhash64("words").alias("line"))


def _word(word: Column) -> Column:
    return F.hash(word).bitwiseAND(2**_WORD_BITS - 1)


def _letters(words: Column) -> Column:
    """One character for each word."""
    return F.array_join(F.transform(words, lambda w: F.get(F.split(F.lit(_ALPHABET), ""), w % len(_ALPHABET))), "")


def _parity(words: Column, half: int) -> Column:
    """64 of 128 bits, each telling whether an odd number of the words belongs to it."""
    bit = F.lit(1 - half).cast("long"), F.lit(half).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.when(w.bitwiseAND(64) == 0, bit[0]).otherwise(bit[1]), w.bitwiseAND(63))))


def _most_edits(size: Column, percent: int) -> Column:
    return F.floor(size * (100 - percent) / 100).cast("int")


def _possible(percent: int) -> Column:
    """Whether sizes and parities of ``a`` and ``b`` allow them to be similar: an edit flips two bits at most."""
    most = _most_edits(F.greatest("a.size", "b.size"), percent)
    flipped = sum(F.bit_count(F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}"))) for bits in ("even", "odd"))
    return (F.abs(F.col("a.size") - F.col("b.size")) <= most) & (flipped <= 2 * most)


def _verified(lines: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose edit distance in words is within ``100 - percent`` hundredths of the longer line."""
    pairs = pairs.distinct().checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().checkpoint()
    texts = lines.join(broadcast_if_small(ends), "line").select("line", _letters(F.col("words")).alias("letters")).checkpoint()
    left, right = (texts.select(F.col("line").alias(end), F.col("letters").alias(f"{end}_letters")) for end in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("most", _most_edits(F.greatest(F.length("a_letters"), F.length("b_letters")), percent))
            # Long lines mostly differ in a few words, which a narrow comparison finds much faster.
            .withColumn("few", F.expr("least(most, 4 + most div 16)"))
            .where("levenshtein(a_letters, b_letters, few) >= 0 OR levenshtein(a_letters, b_letters, most) >= 0").select("a", "b"))


def _word_weights(lines: DataFrame) -> Column:
    """How frequent words are, as an array.  Words are counted in as many classes as the alphabet has letters."""
    classes = len(_ALPHABET)
    counts = dict(lines.select(F.explode("words").alias("word")).groupBy((F.col("word") % classes).alias("class")).count().collect())
    return F.split(F.lit(",".join(str(round(8 * math.log2(counts.get(c, 1)))) for c in range(classes))), ",").cast("array<long>")


def _ordered(lines: DataFrame, weights: Column, percent: int, *others: str) -> DataFrame:
    """``line``, its distinct ``pairs`` of neighbouring words from rare to frequent, ``reach`` and ``others``.

    One edit changes two pairs at most.  If two lines are within the edits allowed, fewer than ``reach`` pairs of
    either are not in the other.  So whatever the order of pairs, if it is one for all lines, the first ``reach`` of
    both have one in common; the order decides only how many other lines share it.  Below 75 percent, short lines
    could have no common pair, so single words are taken.
    """
    width, one = 2 if percent >= 75 else 1, 2**_WORD_BITS
    # A weighed word has its weight above the bits of its hash, and a pair its weight above both hashes.
    words = F.transform("words", lambda w: F.get(weights, w % len(_ALPHABET)) * one + w)
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")),
                       lambda a, b: (F.shiftright(a, _WORD_BITS) + F.shiftright(b, _WORD_BITS)) * one**2 + a.bitwiseAND(one - 1) * one + b.bitwiseAND(one - 1))
    return (lines.select("line", words.alias("words"), *others)
            .select("line", *others, F.sort_array(F.array_distinct(pairs if width == 2 else F.col("words"))).alias("pairs"),
                    (width * (_most_edits(F.size("words"), percent) + 1)).alias("reach")))


def _shared(filed: DataFrame, path: str) -> DataFrame:
    """Rows ``line``, ``bucket`` of buckets with several lines, and their number ``n``."""
    filed = filed.repartition("bucket")
    # Counting a column that the join needs too lets both read one shuffle.
    crowds = filed.groupBy("bucket").agg(F.count("line").alias("n")).where("n > 1")
    filed.join(crowds.hint("shuffle_hash"), "bucket").write.parquet(path)
    return filed.sparkSession.read.parquet(path)


def _buckets(lines: DataFrame, percent: int, folder: str) -> DataFrame:
    """``line``, ``bucket`` and ``n``: two similar lines have a bucket in common.

    Lines are filed under their rarest pairs of words.  A phrase that many lines quote crowds the buckets of its
    pairs.  The lines in crowded buckets are filed anew among themselves, with the pairs of all such buckets last in
    order: most then need none of them, as similar lines share more than a phrase.
    """
    weights = _word_weights(lines)
    start = F.slice("pairs", 1, F.col("reach"))
    first = _shared(_ordered(lines, weights, percent).select("line", F.explode(start).alias("bucket")), f"{folder}/one")
    crowded = first.where(F.col("n") > CROWD)
    again = lines.join(broadcast_if_small(crowded.select("line").distinct().checkpoint()), "line", "left_semi")
    phrases = (_ordered(again, weights, percent).select("line", F.explode_outer("pairs").alias("bucket"))
               .join(broadcast_if_small(crowded.select("bucket").distinct().checkpoint()), "bucket", "left_semi")
               .groupBy("line").agg(F.collect_set("bucket").alias("last")))
    second = (_ordered(again.join(phrases, "line"), weights, percent, "last")
              .withColumn("pairs", F.concat(F.array_except("pairs", "last"), F.array_intersect("pairs", "last")))
              .select("line", F.explode(start).alias("bucket")))
    # The same pair names another bucket here.
    return first.where(F.col("n") <= CROWD).unionByName(_shared(second.withColumn("bucket", -F.col("bucket")), f"{folder}/two"))


def line_groups(lines: DataFrame, percent: int) -> DataFrame:
    """``line`` and ``group`` for every distinct line that is linked with a smaller one."""
    spark, folder = lines.sparkSession, run_dir(lines.sparkSession, "line-pairs")
    (lines.select("line", F.size("words").alias("size"), *[_parity(F.col("words"), half).alias(bits) for half, bits in enumerate(("even", "odd"))])
     .write.parquet(f"{folder}/traits"))
    shared = _buckets(lines, percent, folder).join(spark.read.parquet(f"{folder}/traits"), "line")

    few, met = shared.where(F.col("n") <= CROWD), shared.where(F.col("n") > CROWD).checkpoint()
    pairs = (few.alias("a").join(few.alias("b"), (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.line") < F.col("b.line")) & _possible(percent))
             .select(F.col("a.line").alias("a"), F.col("b.line").alias("b")))
    chosen = met.groupBy("bucket").agg(*[F.min(F.col("line").bitwiseXOR(F.lit(bits))).bitwiseXOR(F.lit(bits)).alias(f"r{k}")
                                         for k, bits in enumerate(REPRESENTATIVES)])
    near = (met.join(chosen, "bucket").select("line", F.explode(F.array(*[f"r{k}" for k in range(len(REPRESENTATIVES))])).alias("other"))
            .where("line <> other").select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")))
    links = _verified(lines, pairs.unionByName(near), percent).checkpoint()
    groups = connected_components(links).select(F.col("node").alias("line"), F.col("component").alias("group"))

    sides = met.join(groups, "line", "left").withColumn("group", F.coalesce("group", "line")).checkpoint()
    held = sides.select("bucket", "group").distinct()
    across = (held.withColumnRenamed("group", "low").join(held.withColumnRenamed("group", "high"), "bucket").where("low < high").alias("g")
              .join(sides.alias("a"), (F.col("g.bucket") == F.col("a.bucket")) & (F.col("g.low") == F.col("a.group")))
              .join(sides.alias("b"), (F.col("g.bucket") == F.col("b.bucket")) & (F.col("g.high") == F.col("b.group")) & _possible(percent))
              .select(F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b")))
    more = _verified(lines, across, percent).checkpoint()
    if more.isEmpty():
        return groups
    return connected_components(links.unionByName(more)).select(F.col("node").alias("line"), F.col("component").alias("group"))


def remove_fuzzy_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least_words: int = 5, percent: int = 80) -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines gone from ``text_col``, and ``lines_removed``.

    Lines end at ``\\n``.  A line with a word goes if its group has an earlier line: in a document with a
    smaller id, or earlier in the same one.  Lines of fewer than ``least_words`` words are grouped with
    equal ones only, digits included.  Longer lines are in one group if at least ``percent`` hundredths of
    their words stay in an edit, directly or through others.

    A document whose lines all go keeps its row, with an empty text.  Null texts stay null.  Rows that
    repeat id and text are one document and are treated alike; null ids come last.  A column of
    ``docs`` named ``lines_removed`` is replaced.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lines")
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    source = docs.select(F.col(id_col).alias("id"), row.alias("row"), F.col(text_col).alias("text"))
    (_lines(source, least_words).select("id", "row", "at", "line", F.monotonically_increasing_id().alias("nth"),
                                        F.when(F.size("words") >= least_words, F.transform("words", _word)).alias("words"))
     .write.option("compression", "zstd").parquet(f"{folder}/all"))
    every = spark.read.parquet(f"{folder}/all")

    # Of equal lines one is compared with others.
    every.groupBy("line").agg(F.min("nth").alias("one"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(f"{folder}/equal")
    equal = broadcast_if_small(spark.read.parquet(f"{folder}/equal"))
    lines = every.where("words IS NOT NULL").join(equal, "line", "left").where("one IS NULL OR one = nth").drop("one")
    # Row numbers take less room in a shuffle than hashes.
    groups = line_groups(lines.select(F.col("nth").alias("line"), "words"), percent).withColumnRenamed("line", "nth")
    groups = every.join(broadcast_if_small(groups), "nth").select("line", F.col("group").alias("nth")).checkpoint()
    groups = every.select("nth", F.col("line").alias("group")).join(broadcast_if_small(groups), "nth").select("line", "group").checkpoint()
    groups = broadcast_if_small(groups)

    places = (every.select("line", F.expr(PLACE).alias("place")).join(groups, "line", "left")
              .select(F.coalesce("group", "line").alias("group"), "place"))
    kept = places.groupBy("group").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    repeated = (places.join(broadcast_if_small(kept), "group").where("place <> kept")
                .groupBy(F.col("place.row").alias("__row")).agg(F.collect_set("place.at").alias("__gone")).checkpoint())
    lines_left = F.filter(F.split(F.col(text_col), "\n"), lambda _, at: ~F.array_contains("__gone", at))
    return (docs.drop("lines_removed").withColumn("__row", row).join(broadcast_if_small(repeated, values="__gone"), "__row", "left")
            .withColumn(text_col, F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(lines_left, "\n")))
            .withColumn("lines_removed", F.coalesce(F.size("__gone"), F.lit(0)).cast("long")).drop("__row", "__gone"))
