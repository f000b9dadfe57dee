"""Database tables over JDBC: typed create-and-load, filtered scans and split scans.

Every scan returns a DataFrame; filters given here are sent to the database inside the
query, so only matching rows travel.  A split scan reads one predicate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, column_types: str | None = None,
                mode: str = "overwrite", properties: dict[str, str] | None = None) -> None:
    """Create ``table`` (declared column types, when given) and load every row.

    ``mode="overwrite"`` with ``truncate`` keeps a declared table and replaces its rows, so a
    rerun never doubles the table.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_table(spark: SparkSession, url: str, table: str, predicate: str | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table, with an optional SQL predicate evaluated by the database."""
    source = f"(SELECT * FROM {table} WHERE {predicate}) filtered" if predicate else table
    return spark.read.jdbc(url, source, properties=properties or {})


def read_splits(spark: SparkSession, url: str, table: str, predicates: list[str],
                properties: dict[str, str] | None = None) -> DataFrame:
    """One task per predicate, each a separate query; overlapping predicates repeat rows.

    Adds ``split_no`` (1-based) naming the predicate each row came from.
    """
    parts = [read_table(spark, url, table, p, properties).withColumn("split_no", F.lit(i + 1))
             for i, p in enumerate(predicates)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_predicates(column: str, ranges: list[tuple[int, int]]) -> list[str]:
    """Inclusive ``column BETWEEN lo AND hi`` predicates, one per range."""
    return [f"{column} BETWEEN {lo} AND {hi}" for lo, hi in ranges]


def value_predicates(column: str, values: list) -> list[str]:
    """Predicates for rows that hold each value: text in SQL quotes, None as ``IS NULL``."""
    def equals(value) -> str:
        if value is None:
            return f"{column} IS NULL"
        return f"{column} = " + ("'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value))
    return [equals(v) for v in values]


def append_batches(url: str, table: str, properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function appending each micro-batch with its batch id.

    The database sees a plain insert, so a batch replayed after a failure arrives twice; the
    ``batch_id`` column lets readers keep one copy per batch.
    """
    def _append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.format("jdbc")
         .option("url", url).option("dbtable", table).options(**(properties or {}))
         .mode("append").save())
    return _append
