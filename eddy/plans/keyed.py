"""Keyed socket-line jobs: event-time windows under a watermark, lateness audits, sliding
windows with an arrival-clock cut-off.  Lines are ``key,event_ms`` in ``arrival_seq`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import epoch_ms, ms_to_ts, window_end_ms
from eddy.operators.lateness import is_late, with_watermark_before
from eddy.operators.parse import keyed, keyed_with_status
from eddy.operators.scan import prefix_scan
from eddy.operators.windows import sliding_sums, tumbling_agg, with_sliding
from eddy.sources.tables import read_table

DELAY_MS = 10_000
SUMMARY_WINDOW_MS = 3_000
SLIDE_SIZE_MS = 10_000
SLIDE_MS = 5_000
CUTOFF_MS = 5_000


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed(read_table(spark, data_dir, "keyed_lines"))


def keyed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a key and a strict 64-bit event time."""
    s = keyed_with_status(read_table(spark, data_dir, "keyed_lines"))
    return s.where(F.col("is_malformed")).select("arrival_seq", "arrival_ts")


def keyed_window_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         flush_at_end: bool = True) -> DataFrame:
    """Count, first and last event time per key in 3 s windows, from the lines read as a stream
    in arrival order (malformed lines go to ``quarantine/``); a row is dropped when the 10 s watermark of the rows before it has passed
    its window, and each window is written once, when the watermark passes its end (with
    ``flush_at_end``, windows still open when the input ends are written too)."""
    from eddy.session import run_dir
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import for_each_batch, run_until_done, with_quarantine
    from eddy.streaming.row_watermark import TumblingWindows

    out = out_dir or run_dir(spark, "keyed-summary")
    aggs = {"n": ("count", "event_ms"), "first_ms": ("min", "event_ms"), "last_ms": ("max", "event_ms")}
    job = TumblingWindows("event_ms", ["arrival_seq"], DELAY_MS, SUMMARY_WINDOW_MS, "key STRING", aggs, out)
    rows = keyed_with_status(stream_table(spark, data_dir, "keyed_lines"))
    run_until_done(for_each_batch(rows, with_quarantine(job, f"{out}/quarantine", ["arrival_seq", "arrival_ts"]),
                                  f"{out}/checkpoint", available_now=True))
    return job.results(spark, flush_at_end)


def keyed_window_summary_emitted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The windows that the keyed-line stream has written while reading: those the watermark had
    passed by the last line.  Windows still open then are left out."""
    return keyed_window_summary(spark, data_dir, out_dir, flush_at_end=False)


def keyed_window_summary_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary computed offline in one batch plan."""
    k = keyed_rows(spark, data_dir)
    marked = with_watermark_before(k, "event_ms", ["arrival_seq"], DELAY_MS)
    kept = marked.where(~is_late(window_end_ms("event_ms", SUMMARY_WINDOW_MS), F.col("watermark")))
    return tumbling_agg(kept, "event_ms", SUMMARY_WINDOW_MS, ["key"],
                        [F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("first_ms"),
                         F.max("event_ms").alias("last_ms")], ms=True)


def keyed_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well-formed line: running maximum event time, watermark, window end and lateness."""
    k = keyed_rows(spark, data_dir).select("arrival_seq", "key", "event_ms")
    scanned = prefix_scan(k, ["arrival_seq"], "event_ms", "max", "_before")
    max_ts = F.greatest("_before", "event_ms")
    end = window_end_ms("event_ms", SUMMARY_WINDOW_MS)
    return scanned.select(
        "arrival_seq", "key", "event_ms", max_ts.alias("max_ts"), F.try_subtract(max_ts, F.lit(DELAY_MS)).alias("watermark"),
        end.alias("window_end"), is_late(end, F.try_subtract("_before", F.lit(DELAY_MS))).alias("is_late"))


def keyed_slide_max_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest event time per key in 10 s / 5 s windows; a window stops accepting rows once the
    arrival clock is 5 s past its end."""
    rows = with_sliding(keyed_rows(spark, data_dir), "event_ms", SLIDE_SIZE_MS, SLIDE_MS)
    end = F.col("_start") + F.lit(SLIDE_SIZE_MS)
    accepted = rows.where(end - F.lit(1) > epoch_ms("arrival_ts") - F.lit(CUTOFF_MS))
    out = accepted.groupBy("key", "_start").agg(F.max("event_ms").alias("max_ms"))
    return out.select("key", ms_to_ts("_start").alias("window_start"), ms_to_ts(end).alias("window_end"), "max_ms")


def keyed_slide_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of event-time values per key in 10 s windows sliding every 5 s."""
    k = keyed_rows(spark, data_dir)
    out = sliding_sums(k, "event_ms", SLIDE_SIZE_MS, SLIDE_MS, ["key"], value=F.col("event_ms"), out="total", ms=True)
    return out.select("key", "window_start", "window_end", F.col("total").cast("bigint"))
