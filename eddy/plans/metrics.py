"""Metric topic jobs: lenient parsing, per-minute aggregates, a watermarked database sink and
running totals per metric name.  Lines look like ``(name,num,etime)`` with etime in epoch ms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import ms_to_ts, window_end_ms
from eddy.operators.lateness import is_late, with_watermark_before
from eddy.operators.parse import metrics_lenient
from eddy.operators.windows import tumbling_agg
from eddy.sources.tables import read_table

MINUTE_MS = 60_000
SINK_DELAY_MS = 3_500
# Partitions of the topic, and how much later than its first copy a record can be delivered again.
PARTITIONS = 4
ARRIVAL_LAG_MS = 900_000


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_lenient(read_table(spark, data_dir, "metric_lines"))


def metric_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line as (etime, name, num); bad numbers fall back and are flagged."""
    return metric_rows(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "etime", "name", "num", "is_malformed")


def _per_minute(rows: DataFrame, agg) -> DataFrame:
    out = tumbling_agg(rows, "etime", MINUTE_MS, [], [agg], ms=True)
    return out.select(F.col("window_end").alias("w_end"), *[c for c in out.columns if c not in
                                                             ("window_start", "window_end")])


def metric_minute_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest number per one-minute event-time window."""
    return _per_minute(metric_rows(spark, data_dir), F.min("num").alias("min_num"))


def metric_minute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number per one-minute event-time window."""
    return _per_minute(metric_rows(spark, data_dir), F.max("num").alias("max_num"))


def metric_minute_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average per minute: exact (decimal) sum over count, truncated towards zero."""
    avg = F.expr("sum(cast(num AS decimal(20,0))) div count(1)").alias("avg_num")
    return _per_minute(metric_rows(spark, data_dir), avg)


def metric_minute_min_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest number per minute over the rows still on time for a 3.5 s watermark advanced in
    arrival order (broker time, partition, offset)."""
    rows = metric_rows(spark, data_dir)
    marked = with_watermark_before(rows, "etime", ["broker_ts", "kafka_partition", "kafka_offset"], SINK_DELAY_MS)
    kept = marked.where(~is_late(window_end_ms("etime", MINUTE_MS), F.col("watermark")))
    return _per_minute(kept, F.min("num").alias("min_num"))


def name_totals(rows: DataFrame) -> DataFrame:
    """Running sum and row count per metric name (a combinable streaming aggregate)."""
    return rows.groupBy("name").agg(F.sum("num").alias("total"), F.count(F.lit(1)).alias("n_rows"))


def metric_name_totals_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the metric topic and keep each name's running total and row count in a keyed
    table; returns the table's state.  Restarting with the same ``out_dir`` resumes."""
    from eddy.session import run_dir
    from eddy.sources.keyed import PartsTable, merged_by
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import merge_into, run_until_done

    out = out_dir or run_dir(spark, "metric-totals")
    table = PartsTable(f"{out}/table", "name STRING, total BIGINT, n_rows BIGINT",
                       merged_by(["name"], {"total": F.sum, "n_rows": F.sum}))
    run_until_done(merge_into(metrics_lenient(stream_table(spark, data_dir, "metric_lines")), name_totals, table,
                              f"{out}/checkpoint", available_now=True))
    return table.read(spark)


def minute_min_stream(metric_stream: DataFrame, delay: str = "3500 milliseconds") -> DataFrame:
    """Streaming per-minute minimum under a watermark: append mode emits each minute once,
    after the watermark passes its end.  Structured Streaming advances the watermark between
    micro-batches; :func:`metric_minute_min_on_time` gives the per-row answer."""
    rows = metrics_lenient(metric_stream).withColumn("_et", ms_to_ts("etime"))
    out = (rows.withWatermark("_et", delay).groupBy(F.window("_et", "1 minute").alias("_w"))
           .agg(F.min("num").alias("min_num")))
    return out.select(F.col("_w.end").alias("w_end"), "min_num")


def metric_minute_min_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           flush_at_end: bool = True) -> DataFrame:
    """Stream the metric topic, keep the rows on time under a 3.5 s watermark applied row by row
    in arrival order (broker time, partition, offset), and append each minute's smallest number
    once, when the watermark passes the minute.  Returns the appended windows; with
    ``flush_at_end`` the minutes still open when the input ends are appended too.  Restarting
    with the same ``out_dir`` resumes from the checkpoint and window state."""
    from eddy.session import run_dir
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import for_each_batch, run_until_done
    from eddy.streaming.row_watermark import TumblingWindows
    from eddy.streaming.state import ArrivalOrder

    out = out_dir or run_dir(spark, "metric-minute-min")
    arrival = ["broker_ts", "kafka_partition", "kafka_offset"]
    order = ArrivalOrder("broker_ts", "kafka_partition", PARTITIONS, ARRIVAL_LAG_MS, f"{out}/order",
                         "etime BIGINT, num BIGINT, broker_ts TIMESTAMP, kafka_partition INT, kafka_offset BIGINT")
    job = TumblingWindows("etime", arrival, SINK_DELAY_MS, MINUTE_MS, "", {"min_num": ("min", "num")}, out, order)
    rows = metrics_lenient(stream_table(spark, data_dir, "metric_lines")).select("etime", "num", *arrival)
    run_until_done(for_each_batch(rows, job, f"{out}/checkpoint", available_now=True))
    return job.results(spark, flush_at_end).select(F.col("window_end").alias("w_end"), "min_num")
