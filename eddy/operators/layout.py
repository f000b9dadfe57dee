"""Data placement: round-robin, hash, range, caller-chosen and random partitioning.

Each returns the repartitioned rows plus ``partition_id`` (the task that holds the row), so the
placement can be inspected with :func:`rows_per_partition`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("partition_id", F.spark_partition_id())


def repartition_even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` partitions: sizes differ by at most one row per input task."""
    return _tag(df.repartition(n))


def repartition_hash(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash the keys: equal keys land in the same partition."""
    return _tag(df.repartition(n, *keys))


def repartition_range(df: DataFrame, n: int, keys: Sequence[Column | str]) -> DataFrame:
    """Disjoint, ordered key ranges, bounds chosen by sampling."""
    return _tag(df.repartitionByRange(n, *keys))


def repartition_custom(df: DataFrame, n: int, partition_of: Column) -> DataFrame:
    """The caller names the partition of each row with an integer expression in [0, n)."""
    return _tag(df.repartitionById(n, partition_of.cast("int")))


def repartition_random(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Random placement, repeatable for a given seed and input."""
    return _tag(df.repartition(n, F.rand(seed)))


def sort_within_partitions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort rows inside each partition; no global order and no shuffle."""
    return _tag(df.sortWithinPartitions(*order))


def rows_per_partition(placed: DataFrame) -> DataFrame:
    """partition_id, n_rows for a frame tagged by the functions above."""
    return placed.groupBy("partition_id").agg(F.count(F.lit(1)).alias("n_rows"))
