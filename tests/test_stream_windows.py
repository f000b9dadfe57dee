"""Windowed streams emit each finished window once and agree with the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eddy.plans import titles
from eddy.sources.tables import read_table
from eddy.streaming.jobs import append_files, for_each_batch, run_until_done
from eddy.streaming.windowed import hot_items_stream, ranked_window_writer, windowed
from tests.conftest import assert_same_rows, spark_rows


def test_ranked_hot_items_equal_batch_on_closed_windows(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(src, "title_messages.parquet")).sort_by("ingest_ts")
    folder = tempfile.mkdtemp(prefix="eddy-titles-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    stream = spark.readStream.schema(read_table(spark, src, "title_messages").schema) \
        .option("maxFilesPerTrigger", 1).parquet(folder)
    counts = hot_items_stream(stream.select(F.col("msg_value").alias("title"), "ingest_ts"), "ingest_ts", "title")
    out = tempfile.mkdtemp(prefix="eddy-out-")
    run_until_done(for_each_batch(counts, ranked_window_writer("title", 3, f"{out}/t"), f"{out}/c",
                                  available_now=True))
    got = spark.read.parquet(f"{out}/t").drop("batch_id")
    batch = titles.hot_titles_top3_batch(spark, src)
    last = spark.read.parquet(os.path.join(folder, "part-1.parquet")).agg(F.max("ingest_ts")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(last))
    assert got.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(closed.where(F.col("window_end") <= got.agg(F.max("window_end")).first()[0])))


def test_watermark_drops_rows_for_passed_windows(spark):
    # One row per micro-batch.  A batch can still admit rows behind the newest watermark, so each late
    # row comes two batches after the row that closed its window.
    seconds = [5, 9, 30, 31, 4, 12, 60, 61, 32, 90]
    base = 1_700_000_100_000
    folder = tempfile.mkdtemp(prefix="eddy-trace-")
    for i, s in enumerate(seconds):
        pq.write_table(pa.table({"key": ["k"], "event_ms": [base + s * 1000]}),
                       os.path.join(folder, f"part-{i:03d}.parquet"))
        # The file stream takes files in modification-time order: one second apart each.
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    rows = (spark.readStream.schema("key string, event_ms bigint").option("maxFilesPerTrigger", 1)
            .parquet(folder).withColumn("ts", F.timestamp_millis("event_ms")))
    summary = windowed(rows, "ts", "10 seconds", ["key"], "3 seconds",
                       [F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("first_ms"),
                        F.max("event_ms").alias("last_ms")])
    out = tempfile.mkdtemp(prefix="eddy-out-")
    run_until_done(append_files(summary, f"{out}/t", f"{out}/c", available_now=True))
    got = {int((r.window_start.timestamp() * 1000 - base) / 1000): (r.n, r.first_ms - base, r.last_ms - base)
           for r in spark.read.parquet(f"{out}/t").collect()}
    assert got[3] == (1, 5000, 5000) and got[9] == (1, 9000, 9000) and 12 not in got
    assert got[30] == (2, 30000, 31000)
    assert got[60] == (2, 60000, 61000)


def test_hot_titles_stream_job_emits_closed_windows(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    got = titles.hot_titles_stream_closed(spark, src)
    batch = titles.hot_titles_top3_batch(spark, src)
    last = got.agg(F.max("window_end")).first()[0]
    assert got.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(batch.where(F.col("window_end") <= F.lit(last))))


def test_ranked_panes_over_batches_equal_batch_on_closed_windows(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(src, "title_messages.parquet")).sort_by("ingest_ts")
    folder = tempfile.mkdtemp(prefix="eddy-titles-")
    os.makedirs(os.path.join(folder, "title_messages.parquet"))
    out = tempfile.mkdtemp(prefix="eddy-out-")
    third = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * third, third), os.path.join(folder, "title_messages.parquet", f"part-{i}.parquet"))
        got = titles.hot_titles_stream_closed(spark, folder, out)
    batch = titles.hot_titles_top3_batch(spark, src)
    last = got.agg(F.max("window_end")).first()[0]
    assert got.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(batch.where(F.col("window_end") <= F.lit(last))))


def test_event_time_ranking_stream_over_batches_equals_batch_rule(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(src, "title_messages.parquet")).sort_by(
        [("ingest_ts", "ascending"), ("kafka_partition", "ascending"), ("kafka_offset", "ascending")])
    folder = tempfile.mkdtemp(prefix="eddy-titles-")
    os.makedirs(os.path.join(folder, "title_messages.parquet"))
    out = tempfile.mkdtemp(prefix="eddy-out-")
    third = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * third, third), os.path.join(folder, "title_messages.parquet", f"part-{i}.parquet"))
        titles.hot_titles_event_time(spark, folder, out, flush_at_end=False)
    got = titles.hot_titles_event_time(spark, folder, out, flush_at_end=True)
    assert_same_rows(spark_rows(got), spark_rows(titles.hot_titles_event_time_batch(spark, src)))


def test_flagship_stream_with_flush_equals_batch(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    assert_same_rows(spark_rows(titles.hot_titles_top3(spark, src)), spark_rows(titles.hot_titles_top3_batch(spark, src)))
