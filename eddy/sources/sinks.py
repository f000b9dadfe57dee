"""File and table sinks: pair-formatted text lines, delimited files, declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_lines(df: DataFrame, first: str, second: str) -> DataFrame:
    """One ``(a,b)`` text line per row, in a single ``value`` column."""
    return df.select(F.format_string("(%s,%s)", F.col(first).cast("string"),
                                     F.col(second).cast("string")).alias("value"))


def write_pair_lines(df: DataFrame, first: str, second: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``(a,b)`` lines into a folder of text part files, one file per task."""
    pair_lines(df, first, second).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "errorifexists",
                    single_file: bool = False) -> None:
    """Write a separated text file.  Values holding the separator or a quote are quoted.

    Leading and trailing spaces are written as they are.  ``single_file`` funnels the rows
    through one task; use it only for small results.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode)
     .option("sep", sep)
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|") -> DataFrame:
    """Read back a file written by :func:`write_delimited`."""
    return (spark.read.schema(schema).option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def declare_table(spark: SparkSession, name: str, columns_ddl: str, location: str,
                  fmt: str = "parquet") -> None:
    """Declare a typed output table (``CREATE TABLE IF NOT EXISTS``) stored at ``location``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING {fmt} LOCATION '{location}'")


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert rows into a declared table by column position (types are cast to the table's)."""
    df.write.insertInto(name, overwrite=overwrite)
