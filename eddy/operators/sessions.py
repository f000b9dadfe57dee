"""Histories per key: sessions separated by gaps, and periods in which values stay the same.

Both survive a key that holds a large part of all rows: no step gathers the rows of a key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.scan import prefix_scan
from eddy.session import work_dir


def sessions(rows: DataFrame, key: str, ts: str, item: str, gap_ms: int) -> DataFrame:
    """key, session_start, session_end, n_rows and n_items (distinct values of ``item``).

    A row more than ``gap_ms`` after the one before it starts a new session; the order of the rows does
    not matter.  Two rows in the same stretch of ``gap_ms`` always share a session, so rows are first
    summed up per stretch, and only stretches are put in order.
    """
    work_dir(rows.sparkSession)
    gap = F.lit(gap_ms * 1000)
    t = F.unix_micros(ts)
    cells = (rows.groupBy(key, F.floor(t / gap).alias("_stretch"), F.col(item).alias("_item"))
             .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.count(F.lit(1)).alias("_n")).checkpoint())
    stretches = cells.groupBy(key, "_stretch").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    order = Window.partitionBy(key).orderBy("_stretch")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(order) > gap, F.lit(True))
    start = F.max(F.when(F.col("_opens"), F.col("_first"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    started = stretches.withColumn("_opens", opens).select(key, "_stretch", start.alias("_start"))
    per_item = cells.join(started, [key, "_stretch"]).groupBy(key, "_start", "_item").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
    found = per_item.groupBy(key, "_start").agg(F.max("_last").alias("_last"), F.sum("_n").alias("n_rows"),
                                                F.count("_item").alias("n_items"))
    return found.select(key, F.timestamp_micros("_start").alias("session_start"),
                        F.timestamp_micros("_last").alias("session_end"), "n_rows", "n_items")


def periods(rows: DataFrame, key: str, order: str, ts: str, values: Sequence[str]) -> DataFrame:
    """key, values..., from_order, valid_from, valid_to, n_rows: the runs of rows with equal values.

    Rows of a key follow the unique number ``order``.  Going back to earlier values opens a new
    period.  ``valid_to`` is the ``ts`` of the key's next period, NULL for the last one.
    """
    state = F.struct(F.col(order).alias("at"), *[F.col(v) for v in values])
    marked = prefix_scan(rows.select(key, order, ts, *values), [order], state, "max", "_before", groups=[key])
    marked = prefix_scan(marked, [order], F.lit(1), "sum", "_rows", groups=[key])
    changed = F.col("_before").isNull()
    for v in values:
        changed = changed | ~F.col(v).eqNullSafe(F.col(f"_before.{v}"))
    totals = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_total"))
    following = Window.partitionBy(key).orderBy(order)
    found = marked.where(changed).withColumn("_next", F.lead(F.struct(F.col("_rows").alias("rows"), F.col(ts).alias("ts"))).over(following))
    return found.join(totals, key).select(
        key, *values, F.col(order).alias("from_order"), F.col(ts).alias("valid_from"), F.col("_next.ts").alias("valid_to"),
        (F.coalesce("_next.rows", "_total") - F.col("_rows")).cast("bigint").alias("n_rows"))
