"""Windows under the per-row watermark: exact across micro-batches and runs, whatever partition is read first."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eddy.plans import keyed, metrics, titles
from eddy.streaming.jobs import for_each_batch, run_until_done
from eddy.streaming.row_watermark import RankedWindows, TumblingWindows
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

SUMMARY = {"n": ("count", "event_ms"), "first_ms": ("min", "event_ms"), "last_ms": ("max", "event_ms")}


def trace(seconds, base):
    """A folder with one row per file, in this order of modification times."""
    folder = tempfile.mkdtemp(prefix="eddy-trace-")
    for i, s in enumerate(seconds):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.table({"seq": [i], "key": ["k"], "event_ms": [base + s * 1000]}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_trace_one_row_per_batch_follows_the_row_rule(spark):
    seconds, size, delay = [4, 19, 8, 31, 13, 22, 40, 27, 36, 25, 52, 44], 3, 11
    base = 1_700_000_100_000
    want, high = Counter(), seconds[0]
    for s in seconds:
        if s - s % size + size > high - delay:
            want[s - s % size] += 1
        high = max(s, high)
    stream = spark.readStream.schema("seq bigint, key string, event_ms bigint").option(
        "maxFilesPerTrigger", 1).parquet(trace(seconds, base))
    out = tempfile.mkdtemp(prefix="eddy-out-")
    job = TumblingWindows("event_ms", ["seq"], delay * 1000, size * 1000, "key STRING", SUMMARY, out)
    run_until_done(for_each_batch(stream, job, f"{out}/checkpoint", available_now=True))

    def counts(at_end):
        return {int((r.window_start.timestamp() * 1000 - base) / 1000): r.n for r in job.results(spark, at_end).collect()}

    # Windows the watermark passed were written once; asking for the open ones changes nothing.
    assert counts(False) == {w: n for w, n in want.items() if w + size <= high - delay}
    assert counts(True) == counts(True) == dict(want)
    assert counts(False) == {w: n for w, n in want.items() if w + size <= high - delay}


def test_state_files_do_not_grow_and_a_replayed_batch_changes_nothing(spark):
    out = tempfile.mkdtemp(prefix="eddy-out-")
    job = TumblingWindows("event_ms", ["seq"], 2_000, 1_000, "key STRING", SUMMARY, out)

    def state_folders():
        return sum(len(os.listdir(os.path.join(out, name))) for name in ("open", "clock"))

    schema = "seq bigint, key string, event_ms bigint"
    for i in range(7):
        job(spark.createDataFrame([(i, "k", i * 700)], schema), i)
        if i == 2:
            early = state_folders()
    before = spark_rows(job.results(spark))
    job(spark.createDataFrame([(6, "k", 6 * 700)], schema), 6)
    assert spark_rows(job.results(spark)) == before
    assert state_folders() == early


def deliver(spark, data_dir, table, parts, job):
    """Run a job after each part of its table has arrived; return the last result."""
    folder = tempfile.mkdtemp(prefix="eddy-parts-")
    os.makedirs(os.path.join(folder, f"{table}.parquet"))
    out = tempfile.mkdtemp(prefix="eddy-out-")
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    for i, part in enumerate(parts(rows)):
        pq.write_table(part, os.path.join(folder, f"{table}.parquet", f"part-{i}.parquet"))
        got = job(spark, folder, out)
    return got


def by_partition(rows):
    """Half of the topic's partitions first, then the others."""
    half = (pc.max(rows["kafka_partition"]).as_py() + 1) // 2
    return [rows.filter(pc.less(rows["kafka_partition"], half)), rows.filter(pc.greater_equal(rows["kafka_partition"], half))]


def thirds(rows):
    step = rows.num_rows // 3 + 1
    return [rows.slice(i * step, step) for i in range(3)]


@pytest.mark.parametrize("parts", [by_partition, thirds])
@pytest.mark.parametrize("table, job, batch", [
    ("title_messages", titles.hot_titles_top3, titles.hot_titles_top3_batch),
    ("title_messages", titles.hot_titles_event_time, titles.hot_titles_event_time_batch),
    ("metric_lines", metrics.metric_minute_min_sink, metrics.metric_minute_min_on_time),
])
def test_input_over_several_runs_gives_the_batch_result(spark, data_root, table, job, batch, parts):
    src = os.path.join(data_root, "sf0.001")
    assert_same_rows(spark_rows(deliver(spark, src, table, parts, job)), spark_rows(batch(spark, src)))


def test_keyed_lines_over_several_runs_give_the_batch_result(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    got = deliver(spark, src, "keyed_lines", thirds, keyed.keyed_window_summary)
    assert_same_rows(spark_rows(got), spark_rows(keyed.keyed_window_summary_batch(spark, src)))


def test_event_times_of_any_size(spark):
    """Made-up lines: the largest and smallest 64-bit times move the watermark but have no window."""
    folder = tempfile.mkdtemp(prefix="eddy-times-")
    times = ["-9223372036854775808", "-9000000000000000000", "-5000", "1000", "1700000000000", "253402300800000",
             "9000000000000000000", "12000", "9223372036854775807", "9223372036854775808"]
    table = pa.table({"arrival_seq": list(range(len(times))), "line": [f"k,{t}" for t in times],
                      "arrival_ts": pa.array([1_000_000] * len(times), pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, "keyed_lines.parquet"))
    from eddy.plans.sql import statements
    audit = spark_rows(keyed.keyed_lateness_audit(spark, folder))
    assert len(audit) == len(times) - 1
    assert_same_rows(audit, duck_rows(duck(folder), statements()["keyed_lateness_audit"])[1])
    for name in ("keyed_window_summary", "keyed_slide_sum", "keyed_slide_max_cutoff"):
        bounds = ["key", "unix_millis(window_start) AS s", "unix_millis(window_end) AS e"]
        got = getattr(keyed, name)(spark, folder)
        rest = [c for c in got.columns if c not in ("key", "window_start", "window_end")]
        want = duck_rows(duck(folder), f"SELECT key, epoch_ms(window_start), epoch_ms(window_end), {', '.join(rest)} "
                                       f"FROM ({statements()[name].rstrip().rstrip(';')})")[1]
        assert_same_rows(spark_rows(got.selectExpr(*bounds, *rest)), want)


def test_finished_windows_reach_a_custom_sink(spark):
    received = {}
    job = TumblingWindows("event_ms", ["seq"], 0, 3_000, "key STRING", {"n": ("count", "event_ms")},
                          tempfile.mkdtemp(prefix="eddy-out-"), sink=lambda rows, i: received.update({i: rows.collect()}))
    job(spark.createDataFrame([(0, "k", 1000), (1, "k", 2000), (2, "k", 7000)], "seq bigint, key string, event_ms bigint"), 0)
    assert [(r.key, int(r.window_start.timestamp() * 1000), r.n) for r in received[0]] == [("k", 0, 2)]


def test_window_size_must_be_a_multiple_of_the_slide():
    with pytest.raises(ValueError):
        RankedWindows("ms", ["ms"], 0, "item", 10_000, 3_000, 3, "unused")
