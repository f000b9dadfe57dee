"""Sessions, periods and companions against brute force, with one key on a large part of all rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import groupby, permutations

import pytest
from pyspark.sql import functions as F

from eddy.operators import companions as companions_module
from eddy.operators.companions import companions
from eddy.operators.sessions import periods, sessions
from eddy.plans import visits
from tests.conftest import assert_same_rows, spark_rows
from tests.test_visits import decoded, json_int, parse_json


def brute_sessions(rows, gap):
    """(user, start, end, rows, distinct items) from (user, time, item) rows."""
    found = []
    for user, times in groupby(sorted(rows), key=lambda r: r[0]):
        last = None
        for _, t, item in times:
            if last is None or t - last > gap:
                found.append([user, t, t, 0, set()])
            found[-1][2], last = t, t
            found[-1][3] += 1
            found[-1][4].add(item)
    return [(u, s, e, n, len(items)) for u, s, e, n, items in found]


def test_sessions_split_after_the_gap_only(spark):
    rng = random.Random(2)
    rows = [("busy" if rng.random() < 0.4 else f"u{rng.randrange(9)}", rng.randrange(0, 90_000), f"p{rng.randrange(4)}") for _ in range(600)]
    rows += [("exact", t, "x") for t in (0, 1000, 2000, 3001, 3001)]
    df = spark.createDataFrame(rows, "user string, ms bigint, item string").withColumn("ts", F.timestamp_millis("ms"))
    got = sessions(df, "user", "ts", "item", 1000)
    ms = [F.unix_millis("session_start"), F.unix_millis("session_end")]
    want = brute_sessions(rows, 1000)
    assert ("exact", 0, 2000, 3, 1) in want
    assert_same_rows(spark_rows(got.select("user", *ms, "n_rows", "n_items")), want)
    assert_same_rows(spark_rows(sessions(df.orderBy(F.rand(1)), "user", "ts", "item", 1000)), spark_rows(got))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visit_sessions(spark, data_root, scale):
    src = os.path.join(data_root, scale)
    unique = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r for r in decoded(src)}.values()
    want = brute_sessions([(r["user"], r["event_ms"], r["payload"]) for r in unique], 1_800_000)
    got = visits.visit_sessions(spark, src)
    assert got.columns == ["user", "session_start", "session_end", "n_visits", "n_payloads"]
    assert_same_rows(spark_rows(got.select("user", F.unix_millis("session_start"), F.unix_millis("session_end"), "n_visits", "n_payloads")), want)


def test_periods_reopen_when_values_return(spark):
    rng = random.Random(4)
    rows = [("big" if rng.random() < 0.5 else f"m{rng.randrange(8)}", i, 1000 - i, rng.choice([None, "a", "b"]), "z") for i in range(400)]
    want = []
    for key in {r[0] for r in rows}:
        runs = [list(g) for _, g in groupby([r for r in rows if r[0] == key], key=lambda r: r[3:])]
        for run, following in zip(runs, runs[1:] + [None]):
            want.append((key, *run[0][3:], run[0][1], run[0][2], following and following[0][2], len(run)))
    df = spark.createDataFrame(rows, "id string, seq bigint, t bigint, name string, dept string").orderBy(F.rand(3))
    assert_same_rows(spark_rows(periods(df, "id", "seq", "t", ["name", "dept"])), want)


def top_companions(owned, n):
    counts = defaultdict(Counter)
    for items in owned.values():
        for a, b in permutations(items, 2):
            counts[a][b] += 1
    return [(a, b, c, k + 1) for a, found in counts.items()
            for k, (b, c) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:n])]


def test_companions_with_a_user_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(companions_module, "BLOCK_ITEMS", 7)
    rng = random.Random(6)
    rows = [("all", i) for i in range(60)] + [(f"u{rng.randrange(40)}", int(rng.expovariate(0.1)) % 60) for _ in range(500)]
    rows += [("lone", 3), (None, 4), ("u1", None)]
    owned = defaultdict(set)
    for user, item in rows:
        if user is not None and item is not None:
            owned[user].add(item)
    df = spark.createDataFrame(rows, "user string, item bigint")
    assert_same_rows(spark_rows(companions(df, "user", "item", 5)), top_companions(owned, 5))


@pytest.fixture
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [1, 12, 80], indirect=True)
def test_companions_of_an_item_that_most_users_have(spark, monkeypatch, partitions):
    monkeypatch.setattr(companions_module, "BLOCK_ITEMS", 2)
    rng = random.Random(8)
    owned = {f"u{u}": {rng.randrange(-20, 20) for _ in range(rng.randrange(1, 12))} | ({7} if u % 5 else set()) for u in range(60)}
    owned["all"] = set(range(-20, 20))
    rows = [(user, item) for user, items in owned.items() for item in items] * 2 + [(None, 7), ("u1", None), (None, None)]
    df = spark.createDataFrame(rows, "user string, item bigint")
    assert_same_rows(spark_rows(companions(df, "user", "item", 5)), top_companions(owned, 5))


@pytest.mark.parametrize("partitions", [12], indirect=True)
def test_pairs_of_items_are_counted_without_a_shuffle(spark, partitions):
    df = spark.createDataFrame([("u", 1), ("u", 2), ("v", 1)], "user string, item bigint")
    plan = companions(df, "user", "item", 5)._jdf.queryExecution().executedPlan().toString()
    after_pairing = plan[:plan.index("explode(_b")]  # the last steps stand first
    assert after_pairing.count("Exchange") == 1 and "Exchange hashpartitioning(item" in after_pairing


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hotel_companions(spark, data_root, scale):
    src, owned = os.path.join(data_root, scale), defaultdict(set)
    for r in decoded(src):
        value = parse_json(r["payload"])
        hotel = json_int(value.get("hotel") if isinstance(value, dict) else value)
        if hotel is not None:
            owned[r["user"]].add(hotel)
    got = visits.hotel_companions(spark, src)
    assert got.columns == ["hotel", "companion", "n_users", "rnk"]
    assert_same_rows(spark_rows(got), top_companions(owned, 5))
