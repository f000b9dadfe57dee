"""Watermarks evaluated row by row, offline, with the exact per-row rule.

The watermark before a row is the largest event time among the rows that arrived earlier,
minus the allowed delay.  A window is closed for a row when the window's end minus 1 ms is at
or before that watermark.  Structured Streaming applies the same rule per micro-batch (its
late-row filter lags by one batch), so these operators give the exact answer that a stream
converges to, and the tool to audit how much data a given delay would lose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import prefix_scan


def with_watermark_before(df: DataFrame, event_ms: str, arrival: Sequence[Column | str], delay_ms: int,
                          groups: Sequence[str] = (), out: str = "watermark") -> DataFrame:
    """Add ``out``: the largest ``event_ms`` of earlier arrivals minus ``delay_ms`` (NULL for
    the first row of each group)."""
    scanned = prefix_scan(df, arrival, event_ms, "max", "_max_before", groups=groups)
    return scanned.withColumn(out, F.try_subtract("_max_before", F.lit(delay_ms))).drop("_max_before")


def is_late(window_end_ms: Column, watermark: Column) -> Column:
    """A row is late for a window when the window's end minus 1 ms is at or before the watermark."""
    return F.coalesce(window_end_ms - F.lit(1) <= watermark, F.lit(False))


def open_sliding_windows(event_ms: Column, watermark: Column, size_ms: int, slide_ms: int) -> Column:
    """How many of a row's sliding windows are still open, counting from the latest-starting one.

    Window ``i`` (0 = latest start) ends at ``pane + size - i * slide``; it is open while
    ``end - 1 > watermark``.
    """
    per_row = size_ms // slide_ms
    pane = event_ms - F.pmod(event_ms, F.lit(slide_ms))
    room = pane + F.lit(size_ms - 1) - watermark
    open_count = F.when(room > 0, F.floor((room + F.lit(slide_ms - 1)) / F.lit(slide_ms))).otherwise(F.lit(0))
    return F.when(watermark.isNull(), F.lit(per_row)).otherwise(
        F.least(open_count.cast("bigint"), F.lit(per_row)))
