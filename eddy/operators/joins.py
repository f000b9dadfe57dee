"""Joins: inner and outer joins with text padding, enrichment with small tables, as-of totals.

Small-side joins broadcast only after checking the small side's row count against a bound;
above it they fall back to a shuffle join (AQE still converts it when the runtime size is small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.scan import prefix_scan

# Largest row count shipped to every task by the enrichment joins.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` has at most ``limit`` rows (default ``BROADCAST_ROW_LIMIT``); counts at
    most ``limit + 1`` rows."""
    bound = BROADCAST_ROW_LIMIT if limit is None else limit
    return df.limit(bound + 1).count() <= bound


def maybe_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its size is within the bound, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def padded_join(left: DataFrame, right: DataFrame, on: str, how: str,
                left_cols: Sequence[str], right_cols: Sequence[str], pad: str = "null",
                keep_null: Sequence[str] = ()) -> DataFrame:
    """Equi-join on ``on``; columns of a missing side become the text ``pad``.

    Padding applies only when the other row is absent: a matched row keeps its own NULLs.
    Columns listed in ``keep_null`` are padded with a real NULL instead (non-text columns).
    The key comes from whichever side exists.

    When ``right`` is within the broadcast bound, the large left side is never shuffled: a
    broadcast left join gives the matched and left-only rows, and the right-only rows come
    from ``right`` anti-joined with the distinct keys of ``left`` (aggregated map-side).
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join: {how}")

    def fill(c: str, present: str) -> Column:
        if c in keep_null:
            return F.col(c)
        return F.when(F.col(present).isNull(), F.lit(pad)).otherwise(F.col(c))

    def shape(j: DataFrame) -> DataFrame:
        return j.select(F.col(on), *[fill(c, "_l").alias(c) for c in left_cols],
                        *[fill(c, "_r").alias(c) for c in right_cols])

    l = left.withColumn("_l", F.lit(True))
    r = right.withColumn("_r", F.lit(True))
    if not fits_broadcast(right):
        return shape(l.join(r, on, how))
    small = F.broadcast(r)
    if how in ("inner", "right"):
        main = l.join(small, on, "inner")
    else:
        main = l.join(small, on, "left")
    if how in ("inner", "left"):
        return shape(main)
    keys = left.select(on).distinct()
    right_only = r.join(F.broadcast(keys) if fits_broadcast(keys) else keys, on, "left_anti")
    missing = right_only.select(on, *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols],
                                F.lit(None).cast("boolean").alias("_l"), *right_cols, "_r")
    return shape(main.unionByName(missing))


def enrich_with_list(df: DataFrame, small: DataFrame, value: str, out: str,
                     order: Sequence[Column] | None = None, sort_values: bool = False) -> DataFrame:
    """Give every row of ``df`` the whole column ``value`` of ``small`` as one array.

    The array keeps repeats; it is in ``order`` (e.g. file order) or sorted when
    ``sort_values``.  An empty ``small`` gives an empty array and keeps every row.  The
    one-row array is broadcast when ``small``'s size allows.
    """
    if order is not None:
        items = F.transform(F.array_sort(F.collect_list(F.struct(*order, F.col(value).alias("_v")))),
                            lambda s: s["_v"])
    else:
        items = F.collect_list(value)
        if sort_values:
            items = F.array_sort(items)
    one_row = small.agg(items.alias(out))
    return df.crossJoin(F.broadcast(one_row) if fits_broadcast(small) else one_row)


def all_pairs(left: DataFrame, right: DataFrame, limit: int | None = None) -> DataFrame:
    """Every pair of a row of ``left`` and a row of ``right`` (a cross product).

    A side within the broadcast bound is sent to every task; two larger ones are paired
    partition by partition.
    """
    if fits_broadcast(right, limit):
        return left.crossJoin(F.broadcast(right))
    if fits_broadcast(left, limit):
        return F.broadcast(left).crossJoin(right)
    return left.crossJoin(right)


def asof_running_total(data: DataFrame, data_ts: str, control: DataFrame, ctrl_ts: str,
                       ctrl_value: str, out: str = "ctrl_total") -> DataFrame:
    """Tag each data row with the sum of control values whose time is at or before its own.

    The control side becomes time ranges with their running totals, listed under each time bucket that
    they touch; a data row looks at the ranges of its own bucket only.  There are at most nine times as
    many entries as control times.  Only the control side is ordered, so ``data`` can be a stream.
    Rows before the first control value get 0.  Rows without a time get 0 too.
    """
    totals = control.where(F.col(ctrl_ts).isNotNull()).groupBy(F.unix_micros(ctrl_ts).alias("_from")).agg(
        F.sum(ctrl_value).cast("bigint").alias("_v"))
    if fits_broadcast(totals):
        w = Window.orderBy("_from")
        ranges = totals.select("_from", F.lead("_from").over(w).alias("_until"),
                               F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_total"))
    else:
        summed = prefix_scan(totals, ["_from"], "_v", "sum", "_total", inclusive=True)
        ranges = prefix_scan(summed, [F.col("_from").desc()], "_from", "min", "_until")
    first, last, n, total = totals.agg(F.min("_from"), F.max("_from"), F.count("*"), F.sum("_v")).first()
    if not n:
        return data.withColumn(out, F.lit(0).cast("bigint"))
    width = F.lit(max((last - first) // (8 * n), 1))

    def bucket(t: Column) -> Column:
        return F.floor((t - F.lit(first)) / width).cast("bigint")

    # The last range has no end; its rows are told by their time alone.
    listed = ranges.where("_until IS NOT NULL").select(
        "_from", "_until", "_total", F.explode(F.sequence(bucket(F.col("_from")), bucket(F.col("_until")))).alias("_bucket"))
    time = F.unix_micros(data_ts)
    here = (bucket(time) == F.col("_bucket")) & (time >= F.col("_from")) & (time < F.col("_until"))
    joined = data.join(maybe_broadcast(listed), here, "left")
    value = F.when(time >= F.lit(last), F.lit(total)).otherwise(F.coalesce("_total", F.lit(0))).cast("bigint")
    return joined.withColumn(out, value).drop("_from", "_until", "_total", "_bucket")


def cogroup_summary(left: DataFrame, right: DataFrame, key: str, right_value: str,
                    count_col: str, list_col: str) -> DataFrame:
    """For every key on either side: the number of ``left`` rows and the sorted list of
    ``right_value`` (repeats and NULLs kept, NULLs last).  Both sides are aggregated before the join, so a hot key
    costs one row per side."""
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    # Wrapping each value in a struct keeps NULL values in the list (sorted last).
    values = F.transform(F.collect_list(F.struct(F.col(right_value).alias("v"))), lambda x: x["v"])
    lists = right.groupBy(key).agg(F.array_sort(values).alias(list_col))
    j = counts.join(lists, key, "full")
    return j.select(key, F.coalesce(count_col, F.lit(0)).cast("bigint").alias(count_col),
                    F.coalesce(list_col, F.array().cast("array<string>")).alias(list_col))
