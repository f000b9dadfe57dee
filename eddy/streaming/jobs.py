"""Start, run and restart streaming queries with checkpointed, exactly-once outputs.

Every writer here takes a checkpoint folder.  File sinks and merged tables record
which batches they hold, so a query stopped at any point and started again from the same
checkpoint neither loses nor repeats input rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.sources.keyed import PartsTable


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                 interval: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append rows to a file table; the sink's log makes every batch land exactly once."""
    w = (stream.writeStream.format(fmt).outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def merge_into(stream: DataFrame, summary: Callable[[DataFrame], DataFrame], table: PartsTable, checkpoint: str,
               available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Add a summary of each micro-batch to a table that merges them on reading.

    The stream itself keeps no state, and a row counts however late it comes.
    """
    return for_each_batch(stream, lambda batch, batch_id: table.add(summary(batch), batch_id), checkpoint,
                          available_now=available_now, interval=interval)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append", available_now: bool = False,
                   interval: str | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch; ``fn`` must be idempotent per batch id."""
    w = (stream.writeStream.outputMode(mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def with_quarantine(writer: Callable[[DataFrame, int], None], path: str, columns: list[str],
                    flag: str = "is_malformed") -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` function: rows flagged malformed go to ``path/batch_id=<n>``
    (their ``columns`` only, replaced on replay); the others, without the flag, go on to
    ``writer``."""
    def _split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col(flag)).select(*columns).write.mode("overwrite").parquet(
                f"{path.rstrip('/')}/batch_id={batch_id}")
            writer(batch.where(~F.col(flag)).drop(flag), batch_id)
        finally:
            batch.unpersist()
    return _split
