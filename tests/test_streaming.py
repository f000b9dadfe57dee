"""Streaming jobs resume from their checkpoints: a stop between two input files neither loses
nor recounts rows, and the final state equals the batch answer over all rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddy.operators.parse import members, metrics_lenient
from eddy.operators.words import word_count
from eddy.plans import members as member_jobs
from eddy.plans import metrics as metric_jobs
from eddy.plans import text
from eddy.plans.members import latest_members
from eddy.plans.metrics import name_totals
from eddy.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows


def split_table(src_dir: str, name: str, parts: int = 2) -> tuple[str, list]:
    """Copy a table into a new folder as ``<name>.parquet/`` holding only its first part file;
    returns the folder and a function adding the next part."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    work = tempfile.mkdtemp(prefix="eddy-stream-")
    folder = os.path.join(work, f"{name}.parquet")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]

    def add(i: int) -> None:
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:05d}.parquet"))
    return work, add


@pytest.fixture
def src(data_root):
    return os.path.join(data_root, "sf0.001")


def test_running_word_count_resumes(spark, src):
    work, add = split_table(src, "text_lines")
    out = tempfile.mkdtemp(prefix="eddy-out-")
    add(0)
    first = text.running_word_count_upsert(spark, work, out).count()
    assert first > 0
    add(1)
    text.running_word_count_upsert(spark, work, out)
    final = text.running_word_count_upsert(spark, work, out)
    want = word_count(read_table(spark, src, "text_lines"))
    assert_same_rows(spark_rows(final), spark_rows(want))


def test_member_latest_resumes(spark, src):
    work, add = split_table(src, "member_lines")
    out = tempfile.mkdtemp(prefix="eddy-out-")
    add(0)
    member_jobs.member_latest_upsert(spark, work, out)
    add(1)
    final = member_jobs.member_latest_upsert(spark, work, out)
    want = latest_members(members(read_table(spark, src, "member_lines")))
    assert_same_rows(spark_rows(final), spark_rows(want))


def test_metric_totals_resume(spark, src):
    work, add = split_table(src, "metric_lines", parts=3)
    out = tempfile.mkdtemp(prefix="eddy-out-")
    for i in range(3):
        add(i)
        final = metric_jobs.metric_name_totals_upsert(spark, work, out)
    want = name_totals(metrics_lenient(read_table(spark, src, "metric_lines")))
    assert_same_rows(spark_rows(final), spark_rows(want))


def test_nonblank_lines_land_once(spark, src):
    work, add = split_table(src, "text_lines")
    out = tempfile.mkdtemp(prefix="eddy-out-")
    add(0)
    text.text_lines_nonblank_stream(spark, work, out)
    add(1)
    text.text_lines_nonblank_stream(spark, work, out)
    final = text.text_lines_nonblank_stream(spark, work, out)
    assert_same_rows(spark_rows(final), spark_rows(text.text_lines_nonblank_stream(spark, src)))
    assert final.count() == final.dropDuplicates(["file_name", "line_no"]).count()


def test_minute_min_stream_closes_windows(spark, src):
    rows = read_table(spark, src, "metric_lines")
    work = tempfile.mkdtemp(prefix="eddy-stream-")
    rows.write.parquet(os.path.join(work, "metric_lines.parquet"))
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import append_files, run_until_done
    out = tempfile.mkdtemp(prefix="eddy-out-")
    stream = metric_jobs.minute_min_stream(stream_table(spark, work, "metric_lines"))
    run_until_done(append_files(stream, f"{out}/t", f"{out}/c", available_now=True))
    got = spark.read.parquet(f"{out}/t")
    # One micro-batch: nothing is late, and every window the watermark passed is final.
    batch = metric_jobs.metric_minute_min(spark, src)
    closed = batch.join(got.select("w_end"), "w_end")
    assert_same_rows(spark_rows(got.select("w_end", "min_num")), spark_rows(closed.select("w_end", "min_num")))
    assert got.count() > 0 and got.agg(F.max("w_end")).first()[0] <= batch.agg(F.max("w_end")).first()[0]


def test_changelog_stream_over_batches_equals_batch_changelog(spark, src):
    members_t = pq.read_table(os.path.join(src, "member_lines.parquet"))
    depts_t = pq.read_table(os.path.join(src, "departments.parquet"))
    work = tempfile.mkdtemp(prefix="eddy-stream-")
    for name in ("member_lines", "departments"):
        os.makedirs(os.path.join(work, f"{name}.parquet"))
    times = sorted(members_t.column("broker_ts").to_pylist())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    import pyarrow.compute as pc

    def piece(table, col, lo, hi):
        c = table.column(col)
        mask = pc.and_(pc.greater_equal(c, lo) if lo else pc.is_valid(c), pc.less(c, hi) if hi else pc.is_valid(c))
        return table.filter(mask)
    out = tempfile.mkdtemp(prefix="eddy-out-")
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for i, (lo, hi) in enumerate(bounds):
        pq.write_table(piece(members_t, "broker_ts", lo, hi), os.path.join(work, "member_lines.parquet", f"part-{i}.parquet"))
        pq.write_table(piece(depts_t, "arrival_ts", lo, hi), os.path.join(work, "departments.parquet", f"part-{i}.parquet"))
        got = member_jobs.member_dept_changelog(spark, work, out)
    want = member_jobs.member_dept_changelog_batch(spark, src)
    assert_same_rows(spark_rows(got), spark_rows(want))
    present, withdrawn = Counter(), 0
    for r in got.collect():
        row = (r.kafka_offset, r.dept_id, r.dept_name)
        assert r.is_add or present[row] > 0, f"{row} is withdrawn before it is added"
        assert r.is_add is False or r.dept_name is None or not present[(r.kafka_offset, r.dept_id, None)], f"{row} is added before its padded row is withdrawn"
        present[row] += 1 if r.is_add else -1
        withdrawn += not r.is_add
    assert withdrawn


def test_visit_dedup_and_sketches_resume(spark, src):
    from eddy.plans import visits
    work, add = split_table(src, "visit_messages")
    dedup_out, sketch_out = tempfile.mkdtemp(prefix="eddy-out-"), tempfile.mkdtemp(prefix="eddy-out-")
    add(0)
    visits.visit_dedup_redeliveries(spark, work, dedup_out)
    visits.visit_sketch_buckets(spark, work, sketch_out)
    add(1)
    visits.visit_dedup_redeliveries(spark, work, dedup_out)
    final = visits.visit_dedup_redeliveries(spark, work, dedup_out)
    want = visits.dedup_records(read_table(spark, src, "visit_messages"))
    assert_same_rows(spark_rows(final), spark_rows(want))
    sketches = visits.visit_sketch_buckets(spark, work, sketch_out).select("user", "bucket_start", "est")
    assert_same_rows(spark_rows(sketches),
                     spark_rows(visits.visit_sketch_batch(spark, src).select("user", "bucket_start", "est")))


def test_event_time_upserts_resume(spark, src):
    from eddy.plans import edits, visits
    for job, batch, table in [(edits.editor_bytes_5s, edits.editor_bytes_5s_batch, "edit_events"),
                              (visits.visit_distinct_hotels, visits.visit_distinct_hotels_batch, "visit_messages")]:
        work, add = split_table(src, table)
        out = tempfile.mkdtemp(prefix="eddy-out-")
        add(0)
        job(spark, work, out)
        add(1)
        final = job(spark, work, out)
        assert_same_rows(spark_rows(final), spark_rows(batch(spark, src)))


def test_control_total_on_a_stream(spark, src):
    from eddy.operators.joins import asof_running_total
    from eddy.plans import titles
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import append_files, run_until_done
    data = stream_table(spark, src, "title_messages").select(
        "kafka_partition", "kafka_offset", "msg_value", "broker_ts", "ingest_ts")
    tagged = asof_running_total(data, "broker_ts", read_table(spark, src, "control_values"), "ctrl_ts",
                                "ctrl_value", "ctrl_total")
    out = tempfile.mkdtemp(prefix="eddy-out-")
    run_until_done(append_files(tagged, f"{out}/t", f"{out}/c", available_now=True))
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/t")), spark_rows(titles.titles_control_total(spark, src)))


def test_text_files_stream_line_by_line(spark, src):
    rows = read_table(spark, src, "text_lines").where(F.col("file_name") != "stopwords.txt")
    folder = tempfile.mkdtemp(prefix="eddy-text-")
    by_file = {}
    for r in rows.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    from eddy.sources.text_files import scan_text_numbered, stream_lines
    from eddy.streaming.jobs import merge_into, run_until_done
    numbered = scan_text_numbered(spark, folder)
    assert_same_rows(spark_rows(numbered), spark_rows(rows.select("file_name", "line_no", "line")))
    out = tempfile.mkdtemp(prefix="eddy-out-")
    table = text.count_table(f"{out}/t")
    run_until_done(merge_into(stream_lines(spark, folder), text.running_counts, table, f"{out}/c", available_now=True))
    assert_same_rows(spark_rows(table.read(spark)), spark_rows(word_count(rows)))


def test_changelog_stream_orders_by_batch_then_time(spark):
    import pyarrow as pa
    from eddy.streaming.changelog import changelog_writer, read_changes, tag_sides
    from eddy.streaming.jobs import for_each_batch, run_until_done
    # Made-up rows: department d1 arrives at t=100 in the first batch; member 7 arrives in the
    # second batch stamped t=50 (older), member 8 in the first batch at t=10 for d2, which comes
    # at t=200 in the second batch.
    work = tempfile.mkdtemp(prefix="eddy-cl-")
    left_dir, right_dir = os.path.join(work, "left"), os.path.join(work, "right")
    os.makedirs(left_dir)
    os.makedirs(right_dir)
    batches = [
        ([(8, "m8", "lin", "d2", 10)], [("d1", "one", 100)]),
        ([(7, "m7", "lin", "d1", 50)], [("d2", "two", 200)]),
    ]
    out = tempfile.mkdtemp(prefix="eddy-out-")
    for i, (lefts, rights) in enumerate(batches):
        pq.write_table(pa.table({"kafka_offset": [r[0] for r in lefts], "member_id": [r[1] for r in lefts],
                                 "name": [r[2] for r in lefts], "dept_id": [r[3] for r in lefts],
                                 "t": [r[4] for r in lefts]}), os.path.join(left_dir, f"part-{i}.parquet"))
        pq.write_table(pa.table({"dept_id": [r[0] for r in rights], "dept_name": [r[1] for r in rights],
                                 "t": [r[2] for r in rights]}), os.path.join(right_dir, f"part-{i}.parquet"))
        left = spark.readStream.schema("kafka_offset long, member_id string, name string, dept_id string, t long") \
            .parquet(left_dir).withColumn("lt", F.timestamp_millis("t")).drop("t")
        right = spark.readStream.schema("dept_id string, dept_name string, t long").parquet(right_dir) \
            .withColumn("rt", F.timestamp_millis("t")).drop("t")
        writer = changelog_writer("dept_id", "kafka_offset", "change_ts",
                                  ["kafka_offset", "member_id", "name", "dept_id"], ["dept_name"],
                                  f"{out}/state", f"{out}/changes")
        run_until_done(for_each_batch(tag_sides(left, right, "lt", "rt", "change_ts"), writer, f"{out}/ckpt",
                                      available_now=True))
    schema = ("kafka_offset BIGINT, member_id STRING, name STRING, dept_id STRING, dept_name STRING, "
              "is_add BOOLEAN, change_ts TIMESTAMP")
    got = sorted(((r.kafka_offset, r.dept_name or "", r.is_add, int(r.change_ts.timestamp() * 1000))
                  for r in read_changes(spark, f"{out}/changes", schema).collect()))
    assert got == [(7, "one", True, 50), (8, "", False, 200), (8, "", True, 10), (8, "two", True, 200)]


def test_jobs_write_their_quarantine(spark, src):
    from eddy.plans import keyed, visits
    out = tempfile.mkdtemp(prefix="eddy-out-")
    keyed.keyed_window_summary(spark, src, out)
    got = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(keyed.keyed_quarantine(spark, src)))
    out = tempfile.mkdtemp(prefix="eddy-out-")
    events = visits.visit_decode_events(spark, src, out)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert_same_rows(spark_rows(bad), spark_rows(visits.visit_quarantine(spark, src)))
    assert events.count() + bad.count() == read_table(spark, src, "visit_messages").count()
