"""Word counting: token streams, counts, vocabularies, stop-word filters and line statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import WORD_SEPARATOR, drop_trailing_run, word_tokens
from eddy.operators.joins import fits_broadcast


def tokens(lines: DataFrame, text: str = "line", lower: bool = True, keep_empty: bool = False,
           separator: str = WORD_SEPARATOR, out: str = "word") -> DataFrame:
    """One row per token of each line (see ``eddy.functions.word_tokens``).

    Keeping empty tokens needs the split array several times, so it is computed in its own
    projection first and the trailing empty token is dropped from that column.
    """
    if not keep_empty or not separator.endswith("+"):
        return lines.select(F.explode(word_tokens(text, lower, keep_empty, separator)).alias(out))
    t = F.lower(text) if lower else F.col(text)
    staged = lines.select(t.alias("_t")).select("_t", F.split("_t", separator).alias("_parts"))
    return staged.select(F.explode(drop_trailing_run(F.col("_parts"), F.col("_t"))).alias(out))


def word_count(lines: DataFrame, text: str = "line", lower: bool = True, keep_empty: bool = False,
               out: str = "cnt") -> DataFrame:
    """word, count of its occurrences.  Counts combine map-side before the shuffle, so a very
    frequent word costs one row per task."""
    return tokens(lines, text, lower, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias(out))


def line_index(lines: DataFrame, file: str, line_no: str, text: str = "line", block: int = 100_000) -> DataFrame:
    """word, file, cnt, line_nos: for each word and file, its occurrences and the lines that hold it, in order.

    Words are lower-cased.  Occurrences combine map-side, and the numbers of a very frequent word are put in
    order by blocks of ``block`` lines in separate tasks; only finished lists meet in the last step.
    """
    found = lines.select(file, line_no, F.explode(word_tokens(text)).alias("word"))
    per_line = found.groupBy("word", file, line_no).agg(F.count(F.lit(1)).alias("_n"))
    per_block = per_line.groupBy("word", file, F.floor(F.col(line_no) / block).alias("_block")).agg(
        F.sum("_n").alias("_n"), F.array_sort(F.collect_list(line_no)).alias("_lines"))
    whole = per_block.groupBy("word", file).agg(
        F.sum("_n").alias("cnt"), F.array_sort(F.collect_list(F.struct("_block", "_lines"))).alias("_blocks"))
    return whole.select("word", file, "cnt", F.flatten("_blocks._lines").alias("line_nos"))


def vocabulary(lines: DataFrame, text: str = "line", lower: bool = False, keep_empty: bool = True) -> DataFrame:
    """Distinct tokens."""
    return tokens(lines, text, lower, keep_empty).distinct()


def stop_words(side: DataFrame, text: str = "line") -> DataFrame:
    """The side list as a one-column table of distinct lower-cased words."""
    return side.select(F.lower(text).alias("word")).distinct()


def word_count_without(lines: DataFrame, stops: DataFrame, text: str = "line") -> DataFrame:
    """Lower-cased word counts leaving out ``stops``; the stop list is broadcast when small."""
    counts = word_count(lines, text)
    small = F.broadcast(stops) if fits_broadcast(stops) else stops
    return counts.join(small, "word", "left_anti")


def stop_word_hits(lines: DataFrame, stops: DataFrame, text: str = "line") -> DataFrame:
    """Add n_tokens and n_hits (tokens, with repeats, that are stop words) to every line.

    The stop list is attached to the lines as one map, which is broadcast when its size allows.
    """
    lookup = stops.agg(F.collect_set("word").alias("_s")).select(
        F.map_from_entries(F.transform("_s", lambda w: F.struct(w.alias("k"), F.lit(True).alias("v"))))
        .alias("_stops"))
    toks = word_tokens(text)
    hits = F.size(F.filter(toks, lambda t: F.coalesce(F.try_element_at(F.col("_stops"), t), F.lit(False))))
    return (lines.crossJoin(F.broadcast(lookup) if fits_broadcast(stops) else lookup)
            .withColumn("n_tokens", F.size(toks))
            .withColumn("n_hits", hits)
            .drop("_stops"))


def line_stats(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add n_chars, trimmed, n_tokens, tokens (distinct, sorted), first_token, last_token."""
    toks = word_tokens(text)
    return (lines.withColumn("_t", toks)
            .withColumn("n_chars", F.char_length(text))
            .withColumn("trimmed", F.trim(text))
            .withColumn("n_tokens", F.size("_t"))
            .withColumn("tokens", F.array_sort(F.array_distinct("_t")))
            .withColumn("first_token", F.get("_t", 0))
            .withColumn("last_token", F.get("_t", F.size("_t") - 1))
            .drop("_t"))
