"""Book-sales topic jobs: hot titles in sliding windows, distinct titles, control totals.

The topic's records carry the title as the whole message, the broker time (event time) and
the time the consumer read the record (the processing clock).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import epoch_ms
from eddy.operators.hot_items import sliding_item_counts, top_items
from eddy.operators.joins import asof_running_total
from eddy.operators.lateness import open_sliding_windows, with_watermark_before
from eddy.operators.sketches import distinct_estimate
from eddy.operators.windows import with_tumbling
from eddy.session import run_dir
from eddy.sources.tables import read_table, stream_table
from eddy.streaming.jobs import for_each_batch, run_until_done
from eddy.streaming.row_watermark import RankedWindows
from eddy.streaming.state import ArrivalOrder

WINDOW_MS = 600_000
SLIDE_MS = 5_000
TOP_N = 3
WATERMARK_DELAY_MS = 10_000
HOUR_MS = 3_600_000
# Arrival order of sale records: consumer time, then partition, then offset.
ARRIVAL = ["ingest_ts", "kafka_partition", "kafka_offset"]
# Partitions of the topic, and how far apart records of one partition can come out of order.
PARTITIONS = 6
ARRIVAL_LAG_MS = 5_000


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered sale record with a title (redeliveries included)."""
    return read_table(spark, data_dir, "title_messages").where(F.col("msg_value").isNotNull())


def title_slide_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per title in 600 s windows sliding every 5 s on the consumer clock."""
    s = sales(spark, data_dir).select(F.col("msg_value").alias("title"), "ingest_ts")
    return sliding_item_counts(s, "ingest_ts", "title", WINDOW_MS, SLIDE_MS)


def hot_titles_top3_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling titles of every 600 s processing-time window sliding every 5 s,
    computed in one batch plan."""
    s = sales(spark, data_dir).select(F.col("msg_value").alias("title"), "ingest_ts")
    return top_items(s, "ingest_ts", "title", WINDOW_MS, SLIDE_MS, TOP_N)


def hot_titles_top3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three best-selling titles of every 600 s processing-time window sliding every 5 s,
    from the topic read as a stream: each window is ranked once, when the consumer clock
    reaches its end, and the windows still open when the input ends are ranked last.
    Restarting with the same ``out_dir`` resumes from the checkpoint."""
    return _hot_titles_stream(spark, data_dir, out_dir or run_dir(spark, "hot-titles"), flush_at_end=True)


def hot_titles_event_time_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three titles per 600 s / 5 s event-time window under the per-row 10 s watermark,
    computed offline in one batch plan (arrival: consumer time, partition, offset)."""
    s = sales(spark, data_dir).select(
        F.col("msg_value").alias("title"), epoch_ms("broker_ts").alias("event_ms"),
        "ingest_ts", "kafka_partition", "kafka_offset")
    marked = with_watermark_before(s, "event_ms", ARRIVAL, WATERMARK_DELAY_MS)
    n_open = open_sliding_windows(F.col("event_ms"), F.col("watermark"), WINDOW_MS, SLIDE_MS)
    return top_items(marked, "event_ms", "title", WINDOW_MS, SLIDE_MS, TOP_N, windows=n_open, ms=True)


def hot_titles_event_time(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          flush_at_end: bool = True) -> DataFrame:
    """Top three titles per 600 s / 5 s event-time window from the topic read as a stream: a
    row counts only in the windows still open under the 10 s watermark of the rows that arrived
    before it, and each window is ranked once, when the watermark passes its end (with
    ``flush_at_end``, windows still open when the input ends are ranked too)."""
    return _ranked_stream(spark, data_dir, out_dir or run_dir(spark, "hot-titles-event"), epoch_ms("broker_ts"),
                          WATERMARK_DELAY_MS, late=True, flush_at_end=flush_at_end)


def title_distinct_approx_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct titles per hour of event time, from HLL sketches built map-side."""
    s = with_tumbling(sales(spark, data_dir), "broker_ts", HOUR_MS)
    return distinct_estimate(s, ["window_start", "window_end"], "msg_value", "approx_titles")


def titles_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale record (all of them) tagged with the sum of control values received at or
    before its event time."""
    data = read_table(spark, data_dir, "title_messages").select(
        "kafka_partition", "kafka_offset", "msg_value", "broker_ts", "ingest_ts")
    control = read_table(spark, data_dir, "control_values")
    return asof_running_total(data, "broker_ts", control, "ctrl_ts", "ctrl_value", "ctrl_total")


def _ranked_stream(spark: SparkSession, data_dir: str, out: str, event_ms: Column, delay_ms: int, late: bool,
                   flush_at_end: bool) -> DataFrame:
    """Run the topic through a ranking of its sliding windows, and return the windows ranked so far."""
    rows = stream_table(spark, data_dir, "title_messages").where("msg_value IS NOT NULL").select(
        F.col("msg_value").alias("title"), event_ms.alias("event_ms"), *ARRIVAL)
    order = ArrivalOrder("ingest_ts", "kafka_partition", PARTITIONS, ARRIVAL_LAG_MS, f"{out}/order",
                         "title STRING, event_ms BIGINT, ingest_ts TIMESTAMP, kafka_partition INT, kafka_offset BIGINT")
    job = RankedWindows("event_ms", ARRIVAL, delay_ms, "title", WINDOW_MS, SLIDE_MS, TOP_N, out, order, late)
    run_until_done(for_each_batch(rows, job, f"{out}/checkpoint", available_now=True))
    return job.results(spark, flush_at_end)


def _hot_titles_stream(spark: SparkSession, data_dir: str, out: str, flush_at_end: bool) -> DataFrame:
    # A window is complete once the clock reaches its end: a delay of 1 ms after its last one.
    return _ranked_stream(spark, data_dir, out, epoch_ms("ingest_ts"), 1, late=False, flush_at_end=flush_at_end)


def hot_titles_stream_closed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The processing-time top three titles as the streaming job emits them while running: the
    topic read as a stream, per-pane counts kept as state, and each window ranked once when the
    consumer clock reaches its end.  Windows still open when the input ends are held back;
    restarting with the same ``out_dir`` resumes and emits them as the clock moves on."""
    return _hot_titles_stream(spark, data_dir, out_dir or run_dir(spark, "hot-titles-stream"), flush_at_end=False)
