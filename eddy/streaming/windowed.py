"""Windowed aggregates on streams: each window is emitted once, when the watermark passes it.

Append mode keeps a window's partial result in the state store until the watermark (largest
event time seen, minus the allowed delay, advanced between micro-batches) passes the window's
end; the window is then written exactly once and its state dropped.  Rows arriving for a window
the watermark has already passed are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.ranking import top_n_per_group


def windowed(stream: DataFrame, ts: str, delay: str, keys: Sequence[str], size: str,
             aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Append-mode aggregate per key and (tumbling or sliding) window of the event time ``ts``.

    Returns keys..., window_start, window_end and the aggregates.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = stream.withWatermark(ts, delay).groupBy(*keys, w.alias("_w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in keys and c != "_w"]
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *rest)


def ranked_window_writer(item: str, n: int, path: str):
    """A ``foreachBatch`` function ranking the finished windows of each micro-batch.

    In append mode all counts of a window arrive in the same micro-batch, so ranking a batch
    ranks whole windows.  Each batch lands in its own ``batch_id=<n>`` folder, replaced if the
    batch is replayed, so a restart never writes a window twice.
    """
    def _write(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(batch, ["window_start"], [F.col("cnt").desc(), F.col(item).asc()], n)
        out = ranked.select("window_start", "window_end", item, "cnt", F.col("rnk").cast("int"))
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return _write


def hot_items_stream(stream: DataFrame, clock: str, item: str, size: str = "600 seconds",
                     slide: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Counts per item and sliding window of ``clock``, ready for :func:`ranked_window_writer`."""
    rows = stream.where(F.col(item).isNotNull())
    return windowed(rows, clock, delay, [item], size, [F.count(F.lit(1)).alias("cnt")], slide)
