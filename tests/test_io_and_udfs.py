"""Sinks round-trip exactly; user functions run once per partition or once per key."""

from __future__ import annotations

import os
import struct
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from eddy.operators.joins import cogroup_summary
from eddy.operators.udfs import cogroup, map_partitions
from eddy.sources.keyed import PartsTable, merged_by
from eddy.sources.sinks import declare_table, insert_into, read_delimited, write_delimited, write_pair_lines
from eddy.sources.text_files import read_side_file
from eddy.sources.topics import to_topic_records
from tests.conftest import assert_same_rows, spark_rows


def test_delimited_file_round_trip(spark):
    rows = [("a|b", 1.5, 1), ("  lead", -2.0, 2), ("", 0.0, 3), ('quote"d', 10.25, 4), (None, 3.0, 5)]
    df = spark.createDataFrame(rows, "buyer string, total double, rnk int")
    path = os.path.join(tempfile.mkdtemp(prefix="eddy-csv-"), "out")
    write_delimited(df, path, sep="|")
    back = read_delimited(spark, path, "buyer string, total double, rnk int", sep="|")
    got = {r.rnk: r.buyer for r in back.collect()}
    assert got[1] == "a|b" and got[2] == "  lead" and got[4] == 'quote"d' and got[5] is None
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part"))
    assert '"a|b"|1.5|1' in text


def test_declared_table_insert(spark):
    loc = tempfile.mkdtemp(prefix="eddy-table-")
    declare_table(spark, "totals_test", "buyer STRING, total DOUBLE", loc)
    df = spark.createDataFrame([("x", 1.0), ("y", None)], "buyer string, total double")
    insert_into(df, "totals_test", overwrite=True)
    insert_into(df, "totals_test", overwrite=True)
    assert sorted(tuple(r) for r in spark.table("totals_test").collect()) == [("x", 1.0), ("y", None)]


def test_pair_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="eddy-pairs-"), "out")
    write_pair_lines(spark.createDataFrame([("hello", 2), ("", 1)], "word string, cnt bigint"), "word", "cnt", path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["(,1)", "(hello,2)"]


def test_side_file_keeps_order_repeats_and_empty_lines(spark):
    folder = tempfile.mkdtemp(prefix="eddy-side-")
    with open(os.path.join(folder, "side.txt"), "w", encoding="utf-8") as f:
        f.write("hello\nworld\n\nhello\nWORLD\n")
    assert read_side_file(spark, os.path.join(folder, "side.txt")).first()[0] == ["hello", "world", "", "hello", "WORLD"]


def test_parts_table_merges_replays_and_folds(spark):
    path = tempfile.mkdtemp(prefix="eddy-keyed-")
    table = PartsTable(path, "k string, v bigint", merged_by(["k"], {"v": F.sum}), bucket="k", every=4)
    files = []
    for n in range(14):
        for _ in range(2 if n in (3, 7, 13) else 1):  # some batches are replayed, folding ones too
            table.add(spark.createDataFrame([("a", 1), (f"k{n}", n)], "k string, v bigint"), n)
        files.append(len(table.rows(spark).inputFiles()))
    want = [("a", 14)] + [(f"k{n}", n) for n in range(14)]
    assert sorted(tuple(r) for r in table.read(spark).collect()) == sorted(want)
    assert max(files[8:]) <= 16 + 3 * 2
    # A new process goes on with the same folder.
    again = PartsTable(path, "k string, v bigint", merged_by(["k"], {"v": F.sum}), bucket="k", every=4)
    again.add(spark.createDataFrame([("a", 5)], "k string, v bigint"), 14)
    assert dict(tuple(r) for r in again.read(spark).collect())["a"] == 19
    # Only the bucket of the wanted key is opened.
    wanted = again.rows(spark, values=spark.createDataFrame([("a",)], "k string"))
    assert "a" in {r.k for r in wanted.collect()} and wanted.count() < again.rows(spark).count()


def test_topic_records_use_big_endian_long_keys(spark):
    df = spark.createDataFrame([(1771200301250, "7_4187"), (-5, "x")], "ms bigint, v string")
    got = [tuple(r) for r in to_topic_records(df, "v", "out", key_ms="ms").collect()]
    assert got == [(struct.pack(">q", 1771200301250), "7_4187", "out"), (struct.pack(">q", -5), "x", "out")]


def test_map_partitions_sets_up_once_per_task(spark):
    df = spark.range(0, 1000, numPartitions=4)
    calls = []

    def setup():
        return {"seen": 0}

    def fn(state, batch: pd.DataFrame) -> pd.DataFrame:
        state["seen"] += len(batch)
        return pd.DataFrame({"id": batch["id"], "running": state["seen"]})
    out = map_partitions(df, setup, fn, "id long, running long")
    got = out.groupBy(F.spark_partition_id().alias("p")).agg(F.max("running").alias("m"), F.count("id").alias("n"))
    assert all(r.m == r.n for r in got.collect()) and not calls


def test_cogroup_matches_the_aggregated_summary(spark):
    left = spark.createDataFrame([("1",), ("1",), ("2",), ("9",)], "k string")
    right = spark.createDataFrame([("1", "b"), ("1", "a"), ("3", "c")], "k string, name string")

    def summarise(l: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        key = l["k"].iloc[0] if len(l) else r["k"].iloc[0]
        return pd.DataFrame({"k": [key], "n": [len(l)], "names": [sorted(r["name"].tolist())]})
    got = cogroup(left, right, "k", summarise, "k string, n long, names array<string>")
    want = cogroup_summary(left, right, "k", "name", "n", "names")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_book_table_reload_replaces_rows(spark, data_root):
    from eddy.plans.books import load_book_table
    src = os.path.join(data_root, "sf0.001")
    loc = tempfile.mkdtemp(prefix="eddy-books-")
    name = load_book_table(spark, src, "books_reload_test", loc)
    first = spark.table(name).count()
    load_book_table(spark, src, "books_reload_test", loc)
    assert spark.table(name).count() == first == spark.read.parquet(os.path.join(src, "book_catalog.parquet")).count()
    nulls = spark.table(name).where("author IS NULL OR price IS NULL").count()
    assert nulls == spark.read.parquet(os.path.join(src, "book_catalog.parquet")).where(
        "author IS NULL OR price IS NULL").count()


def test_scan_text_reads_every_line_with_its_file(spark):
    from eddy.sources.text_files import scan_text
    folder = tempfile.mkdtemp(prefix="eddy-lines-")
    # Made-up file contents for the test.
    files = {"a.txt": ["rain until noon", "", "then wind"], "b.txt": ["  spaced  ", "last"]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    got = sorted((r.file_name, r.line) for r in scan_text(spark, folder).collect())
    assert got == sorted((n, line) for n, lines in files.items() for line in lines)


def test_jdbc_split_predicates():
    from eddy.sources.jdbc import range_predicates, value_predicates
    assert range_predicates("book_id", [(1, 20100), (20051, 99999999)]) == [
        "book_id BETWEEN 1 AND 20100", "book_id BETWEEN 20051 AND 99999999"]
    assert value_predicates("qty", [0, 1]) == ["qty = 0", "qty = 1"]


def test_kafka_rows_become_records(spark):
    import datetime as dt
    from eddy.operators.parse import visits
    from eddy.sources.topics import as_records
    # A made-up frame shaped like the Kafka source's output.
    raw = spark.createDataFrame(
        [(None, bytearray(b"7_4187"), "hotel-visits", 3, 10, dt.datetime(2026, 3, 7, 6, 0, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rec = as_records(raw)
    assert rec.columns == ["msg_key", "msg_value", "topic", "kafka_partition", "kafka_offset", "broker_ts", "ts_type"]
    assert [tuple(r) for r in visits(rec, keep=("kafka_offset",)).collect()] == [(10, "7", "4187")]
