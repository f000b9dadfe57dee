"""Prefix scans over a global order, computed in parallel.

A running maximum or sum "over everything that arrived earlier" has no partition key, so a
plain window would put the whole table in one task.  Instead the rows are range-partitioned
on the order into chunks of similar size (hot keys cannot concentrate: the order columns are
close to unique), each chunk is summarised, the summaries - one row per chunk - are scanned
in order, and every row combines its chunk's prefix with the scan inside its chunk.

The chunked table is checkpointed to the shared work folder, which fixes chunk membership for
the two passes and cuts the lineage, so a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import work_dir

CHUNK = "_chunk"


def _chunk_count(df: DataFrame, chunks: int | None) -> int:
    if chunks:
        return chunks
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def chunked(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = (),
            chunks: int | None = None) -> DataFrame:
    """Range-partition rows on ``groups`` then ``order``; tag each row with its chunk number.

    Chunk numbers increase along the order.  The result is checkpointed (reliably, in the
    shared work folder) so that every later pass sees the same chunks.
    """
    work_dir(df.sparkSession)
    n = _chunk_count(df, chunks)
    ranged = df.repartitionByRange(n, *groups, *order).withColumn(CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _combine(how: str, before: Column, local: Column) -> Column:
    if how == "max":
        return F.greatest(before, local)
    if how == "min":
        return F.least(before, local)
    if how == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    raise ValueError(f"unsupported scan: {how}")


def _agg(how: str):
    return {"max": F.max, "min": F.min, "sum": F.sum}[how]


def prefix_scan(df: DataFrame, order: Sequence[Column | str], value: Column | str, how: str = "max",
                out: str = "prefix", inclusive: bool = False, groups: Sequence[str] = (),
                chunks: int | None = None) -> DataFrame:
    """Add ``out``: the max, min or sum of ``value`` over the rows before this one in ``order``
    (and this row too when ``inclusive``), restarting for each combination of ``groups``.

    NULL values are ignored; a row with nothing before it gets NULL for max and min and 0 for
    sum.  ``order`` must be a total order for the result to be deterministic.
    """
    value = F.col(value) if isinstance(value, str) else value
    base = chunked(df.withColumn("_ps_value", value), order, groups, chunks)
    agg = _agg(how)
    per_chunk = base.groupBy(*groups, CHUNK).agg(agg("_ps_value").alias("_ps_chunk_value"))
    earlier_chunks = (Window.partitionBy(*groups).orderBy(CHUNK)
                      .rowsBetween(Window.unboundedPreceding, -1))
    before = per_chunk.select(*groups, CHUNK, agg("_ps_chunk_value").over(earlier_chunks).alias("_ps_before"))
    if not groups:
        # One summary row per chunk: its size is bounded by the chunk count.
        before = F.broadcast(before)
    in_chunk = (Window.partitionBy(*groups, CHUNK).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = base.withColumn("_ps_local", agg("_ps_value").over(in_chunk))
    joined = local.join(before, [*groups, CHUNK], "left")
    result = _combine(how, F.col("_ps_before"), F.col("_ps_local"))
    if how == "sum" and not inclusive:
        result = F.coalesce(result, F.lit(0))
    return joined.withColumn(out, result).drop("_ps_before", "_ps_local", "_ps_value", CHUNK)


def row_numbers(df: DataFrame, order: Sequence[Column | str], out: str = "rnk",
                chunks: int | None = None) -> DataFrame:
    """Add a dense 1-based position along ``order`` over the whole table (a global
    ``row_number``), without funnelling the table through one task."""
    base = chunked(df, order, (), chunks)
    sizes = base.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(sizes.select(CHUNK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    local = base.withColumn("_pos", F.row_number().over(Window.partitionBy(CHUNK).orderBy(*order)))
    return (local.join(offsets, CHUNK)
            .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop(CHUNK, "_offset", "_pos"))
