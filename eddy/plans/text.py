"""Prose text-file jobs: word counts in several tokenizer variants, vocabularies, stop words,
side files, per-line statistics and two streaming jobs over incoming lines.

The text table holds ``file_name, line_no, line``; the file ``stopwords.txt`` is the side file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import is_blank, word_tokens
from eddy.operators.joins import enrich_with_list
from eddy.operators.words import line_index, line_stats, stop_word_hits, stop_words, tokens, vocabulary, word_count, word_count_without
from eddy.session import run_dir
from eddy.sources.keyed import PartsTable, merged_by
from eddy.sources.sinks import write_pair_lines
from eddy.sources.tables import read_table, stream_table
from eddy.streaming.jobs import append_files, merge_into, run_until_done

SIDE_FILE = "stopwords.txt"

# Word frequencies over a view of (word, frequency) rows.
FREQUENCY_SQL = "SELECT word, SUM(frequency) AS frequency FROM words GROUP BY word"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def prose(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines(spark, data_dir).where(F.col("file_name") != SIDE_FILE)


def side_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines(spark, data_dir).where(F.col("file_name") == SIDE_FILE)


def read_pair_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(word,cnt)`` lines written by :func:`write_pair_lines` back into rows."""
    t = spark.read.text(path)
    m = "^\\((.*),(-?[0-9]+)\\)$"
    return t.select(F.regexp_extract("value", m, 1).alias("word"),
                    F.regexp_extract("value", m, 2).cast("bigint").alias("cnt"))


def _counts_to_text(spark: SparkSession, counts: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = f"{out_dir or run_dir(spark, name)}/counts"
    write_pair_lines(counts, "word", "cnt", path)
    return read_pair_lines(spark, path)


def word_count_to_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower-cased word counts of all lines written as ``(word,cnt)`` text part files; returns
    the rows read back from those files."""
    return _counts_to_text(spark, word_count(lines(spark, data_dir)), "word-count", out_dir)


def word_count_lower_keep_empty(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower-cased token counts that keep the empty token of a leading separator or empty line;
    written as ``(word,cnt)`` lines and read back."""
    counts = word_count(lines(spark, data_dir), keep_empty=True)
    return _counts_to_text(spark, counts, "word-count-empty", out_dir)


def word_frequency_case_kept(spark: SparkSession, data_dir: str, view: str = "words") -> DataFrame:
    """Case-kept word frequencies summed by SQL over a view of (word, 1) rows."""
    rows = tokens(lines(spark, data_dir), lower=False, keep_empty=True).withColumn("frequency", F.lit(1).cast("bigint"))
    rows.createOrReplaceTempView(view)
    return spark.sql(FREQUENCY_SQL.replace("FROM words", f"FROM {view}"))


def vocabulary_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct case-kept tokens (the empty token included)."""
    return vocabulary(lines(spark, data_dir))


def lines_with_side_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prose line with the side file's lines, in file order, as one array."""
    out = enrich_with_list(prose(spark, data_dir).select("file_name", "line_no", "line"),
                           side_file(spark, data_dir), "line", "side_words", order=[F.col("line_no")])
    return out.select("file_name", "line_no", "line", "side_words")


def word_count_without_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts of the prose, minus the side file's words."""
    return word_count_without(prose(spark, data_dir), stop_words(side_file(spark, data_dir)))


def line_stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prose line: token count and how many tokens are side-file words."""
    out = stop_word_hits(prose(spark, data_dir), stop_words(side_file(spark, data_dir)))
    return out.select("file_name", "line_no", F.col("n_tokens").cast("int"), F.col("n_hits").cast("int"))


def line_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: code points, space-trimmed text, token count, sorted distinct tokens, first and
    last token."""
    out = line_stats(lines(spark, data_dir))
    return out.select("file_name", "line_no", F.col("n_chars").cast("int"), "trimmed",
                      F.col("n_tokens").cast("int"), "tokens", "first_token", "last_token")


def word_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index of the text files: for every word and file, its count and the lines that hold it."""
    return line_index(read_table(spark, data_dir, "text_lines"), "file_name", "line_no")


# ---------------------------------------------------------------------------------------------
# Streaming jobs.

def count_table(path: str) -> PartsTable:
    """A table of running word counts, to which micro-batches add theirs."""
    return PartsTable(path, "word STRING, cnt BIGINT", merged_by(["word"], {"cnt": F.sum}))


def running_counts(lines: DataFrame) -> DataFrame:
    """Word counts of some lines, to be added to those of earlier ones."""
    toks = lines.select(F.explode(word_tokens("line")).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the text table, keep running counts in a keyed table; return the table's state.

    Restarting with the same ``out_dir`` resumes from its checkpoint without recounting.
    """
    out = out_dir or run_dir(spark, "running-word-count")
    table = count_table(f"{out}/table")
    run_until_done(merge_into(stream_table(spark, data_dir, "text_lines"), running_counts, table, f"{out}/checkpoint",
                              available_now=True))
    return table.read(spark)


def text_lines_nonblank_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the text table into a line table without blank lines; returns the line table."""
    out = out_dir or run_dir(spark, "nonblank-lines")
    s = stream_table(spark, data_dir, "text_lines").where(~is_blank("line")).select("file_name", "line_no", "line")
    run_until_done(append_files(s, f"{out}/table", f"{out}/checkpoint", available_now=True))
    return spark.read.schema("file_name STRING, line_no BIGINT, line STRING").parquet(f"{out}/table")
