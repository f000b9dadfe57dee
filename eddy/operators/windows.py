"""Event-time and processing-time windows: tumbling and sliding, half-open, epoch-aligned.

Window bounds are computed in integer milliseconds, so every width aligns to the epoch.
Sliding windows are built from slide-sized panes (Li et al., "No Pane, No Gain"): rows are
first aggregated per pane and key, then each pane contributes to the windows covering it.
A hot key collapses to one row per pane before the fan-out, so the fan-out is bounded by the
number of panes, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import MAX_TS_MS, MIN_TS_MS, epoch_ms, floor_ms, ms_to_ts


def _ms(ts: Column | str) -> Column:
    return epoch_ms(F.col(ts) if isinstance(ts, str) else ts)


def with_tumbling(df: DataFrame, ts: Column | str, size_ms: int, ms: bool = False) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (TIMESTAMP) of the tumbling window holding ``ts``.

    ``ms=True`` means ``ts`` is already epoch milliseconds.
    """
    t = (F.col(ts) if isinstance(ts, str) else ts) if ms else _ms(ts)
    start = floor_ms(t, size_ms)
    return (df.withColumn("window_start", ms_to_ts(start))
            .withColumn("window_end", ms_to_ts(F.try_add(start, F.lit(size_ms)))))


def tumbling_agg(df: DataFrame, ts: Column | str, size_ms: int, keys: Sequence[str],
                 aggs: Sequence[Column], ms: bool = False) -> DataFrame:
    """Group rows by ``keys`` and tumbling window; one row per non-empty window and key.

    Rows whose window no TIMESTAMP can hold (with ``ms=True``) belong to no window.  They are dropped
    after grouping: Spark would move a condition on the rows below the parsing that gave ``ts``, and
    parse each row again for every time the condition names it.
    """
    w = with_tumbling(df, ts, size_ms, ms)
    if not ms:
        return w.groupBy(*keys, "window_start", "window_end").agg(*aggs)
    end = F.max(F.when(F.col("window_start").isNotNull(), F.col("window_end"))).alias("window_end")
    return w.groupBy(*keys, "window_start").agg(end, *aggs).where("window_end IS NOT NULL")


def pane_sums(df: DataFrame, ts: Column | str, slide_ms: int, size_ms: int, keys: Sequence[str],
              windows: Column | None = None, ms: bool = False, value: Column | None = None) -> DataFrame:
    """Pre-aggregate rows per key and slide-sized pane: keys..., _pane, _n_win, _v.

    ``_n_win`` is how many of the pane's windows (latest-starting first) the rows count in.
    """
    per_row = size_ms // slide_ms
    t = (F.col(ts) if isinstance(ts, str) else ts) if ms else _ms(ts)
    v = F.lit(1).cast("bigint") if value is None else value
    n_win = F.lit(per_row) if windows is None else F.least(F.greatest(windows, F.lit(0)), F.lit(per_row))
    rows = df.select(*keys, floor_ms(t, slide_ms).alias("_pane"), n_win.cast("int").alias("_n_win"), v.alias("_v"))
    if ms:
        rows = rows.where(F.col("_pane").between(MIN_TS_MS - size_ms, MAX_TS_MS))
    if windows is not None:
        rows = rows.where(F.col("_n_win") > 0)
    return rows.groupBy(*keys, "_pane", "_n_win").agg(F.sum("_v").alias("_v"))


# Panes are grouped into blocks of this many window lengths before the fan-out.
BLOCK_WINDOWS = 16


def fan_out(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, out: str = "cnt") -> DataFrame:
    """Spread pane sums over the windows covering each pane and add them up per window.

    The pane table is hash-partitioned by key and time block (``BLOCK_WINDOWS`` window lengths)
    with the session's shuffle partition count, which adaptive execution keeps, so a small pane
    table is not coalesced into a few tasks before a large fan-out, and a hot key spreads over
    its blocks.  Each task holds whole blocks, so the partial aggregate after the fan-out
    collapses a block's windows to one row each; only windows crossing a block edge meet again
    in the final shuffle.
    """
    n = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.floor(F.col("_pane") / F.lit(size_ms * BLOCK_WINDOWS))
    fanned = (panes.repartition(n, *keys, block)
              .select(*keys, "_v", "_pane", F.explode(F.sequence(F.lit(0), F.col("_n_win") - 1)).alias("_i"))
              .select(*keys, "_v", (F.col("_pane") - F.col("_i") * F.lit(slide_ms)).alias("_start")))
    sums = fanned.where(holds_window("_start", size_ms)).groupBy(*keys, "_start").agg(F.sum("_v").alias(out))
    return sums.select(*keys, ms_to_ts("_start").alias("window_start"),
                       ms_to_ts(F.col("_start") + F.lit(size_ms)).alias("window_end"), out)


def sliding_sums(df: DataFrame, ts: Column | str, size_ms: int, slide_ms: int, keys: Sequence[str],
                 value: Column | None = None, out: str = "cnt", windows: Column | None = None,
                 ms: bool = False) -> DataFrame:
    """Sum ``value`` (default: count rows) per key in sliding windows of ``size_ms`` every ``slide_ms``.

    ``windows`` optionally limits a row to its latest-starting N windows (0 to size/slide);
    lateness rules use it to keep a row out of windows that had already closed.
    Returns ``keys..., window_start, window_end, out`` for windows holding at least one row.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    panes = pane_sums(df, ts, slide_ms, size_ms, keys, windows, ms, value)
    return fan_out(panes, keys, size_ms, slide_ms, out)


def holds_window(start_ms: Column | str, size_ms: int) -> Column:
    """True when TIMESTAMPs can hold the start and end of the window that begins at ``start_ms``."""
    start = F.col(start_ms) if isinstance(start_ms, str) else start_ms
    return start.between(MIN_TS_MS, MAX_TS_MS - size_ms)


def with_sliding(df: DataFrame, event_ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per sliding window that holds a row's ``event_ms``, with its start as ``_start`` (ms).

    For aggregates that do not decompose into pane sums, or rules that look at row and window.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    near = df.where(F.col(event_ms).between(MIN_TS_MS, MAX_TS_MS))
    steps = F.explode(F.sequence(F.lit(0), F.lit(size_ms - slide_ms), F.lit(slide_ms)))
    return (near.withColumn("_back", steps).withColumn("_start", floor_ms(event_ms, slide_ms) - F.col("_back"))
            .drop("_back").where(holds_window("_start", size_ms)))
