"""Plain text files: one row per line, batch or streaming, with the file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``file_name``, ``line``.  Splits large files across tasks."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))


def scan_text_numbered(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its 1-based line number inside its file.

    Each file is read whole by one task (``wholetext``) so the numbering is exact; use it for
    files of moderate size, and :func:`scan_text` when numbers are not needed.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    lines = F.split(F.regexp_replace("text", "\\r?\\n$", ""), "\\r?\\n")
    return files.select("file_name", F.posexplode(lines).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files dropped into ``folder`` as a stream of ``file_name``, ``line`` rows."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_side_file(spark: SparkSession, path: str) -> DataFrame:
    """A small file as one row holding the array of its lines in file order, repeats kept.

    An empty file still gives one row with an empty array, so joining it never drops rows.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.split(F.regexp_replace("value", "\\r?\\n$", ""), "\\r?\\n").alias("lines"))
    return whole.agg(F.flatten(F.collect_list("lines")).alias("side_words"))
