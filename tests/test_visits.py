"""Visit-topic jobs checked against a direct Python reading of the same records.

UTF-8 decoding with replacement characters has no SQL form, so these tests decode every
record in Python and compute each result by brute force.
"""

from __future__ import annotations

import json
import os
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from eddy.plans import titles, visits
from tests.conftest import assert_same_rows, norm, spark_rows

SCALES = ["sf0.001", "odd"]


def decoded(data_dir: str) -> list[dict]:
    """Decodable visits, decoded record by record."""
    out = []
    for r in pq.read_table(os.path.join(data_dir, "visit_messages.parquet")).to_pylist():
        v = r["msg_value"]
        if v is None:
            continue
        text = bytes(v).decode("utf-8", "replace")
        if "_" not in text:
            continue
        user, rest = text.split("_", 1)
        if rest.strip("_") == "":
            continue
        r = dict(r, user=user, payload=rest.split("_", 1)[0],
                 event_ms=int(r["broker_ts"].timestamp() * 1000 + 0.5) if r["broker_ts"].timestamp() >= 0 else None)
        out.append(r)
    return out


def parse_json(s: str):
    try:
        return json.loads(s)
    except ValueError:
        return None


def json_int(v):
    return v if type(v) is int and -2**63 <= v < 2**63 else None


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_events(spark, scale):
    rows = decoded(scale)
    df = visits.visit_decode_events(spark, scale)
    got = [(r.kafka_partition, r.kafka_offset, r.event_ms, r.epoch_s, r.dc, r.type, r.persona,
            r.src_partition, r.user, r.payload) for r in df.collect()]
    want = [(r["kafka_partition"], r["kafka_offset"], r["event_ms"], r["event_ms"] // 1000, None, None, None,
             0, r["user"], r["payload"]) for r in rows]
    assert_same_rows(got, want)
    docs = df.selectExpr("payload", "to_json(document) AS doc").collect()
    for payload, doc in docs:
        assert (doc is None) == (parse_json(payload) is None), payload
        if doc is not None:
            assert json.loads(doc) == parse_json(payload)


def test_payload_fields(spark, scale):
    want = []
    for r in decoded(scale):
        doc = parse_json(r["payload"])
        obj = doc if isinstance(doc, dict) else {}
        hotel = json_int(doc) if not isinstance(doc, dict) else json_int(obj.get("hotel"))
        channel = obj.get("channel") if isinstance(obj.get("channel"), str) else None
        want.append((r["kafka_partition"], r["kafka_offset"], r["user"], hotel, json_int(obj.get("nights")), channel))
    assert_same_rows(spark_rows(visits.visit_payload_fields(spark, scale)), [tuple(norm(x) for x in w) for w in want])


def test_distinct_hotels(spark, scale):
    sets = defaultdict(set)
    for r in decoded(scale):
        sets[(r["user"], r["event_ms"] - r["event_ms"] % 20000)].add(r["payload"])
    want = [(u, ws, len(s), tuple(sorted(s))) for (u, ws), s in sets.items()]
    got = [(r.user, int(r.window_start.timestamp() * 1000), r.n_items, tuple(r.items))
           for r in visits.visit_distinct_hotels(spark, scale).collect()]
    assert_same_rows(got, want)


def within(est: float, exact: int, tol: float = 0.03) -> bool:
    return abs(est - exact) <= tol * exact


def test_sketch_buckets_and_recent_distinct(spark, scale):
    per_bucket = defaultdict(set)
    for r in decoded(scale):
        per_bucket[(r["user"], r["event_ms"] - r["event_ms"] % 20000)].add(r["payload"])
    got = {(r.user, int(r.bucket_start.timestamp() * 1000)): r.est
           for r in visits.visit_sketch_buckets(spark, scale).collect()}
    assert set(got) == set(per_bucket)
    assert all(within(got[k], len(v)) for k, v in per_bucket.items())
    last = {}
    for (u, b) in per_bucket:
        last[u] = max(last.get(u, b), b)
    recent = visits.visit_recent_distinct(spark, scale).collect()
    assert {r.user for r in recent} == set(last)
    for r in recent:
        lb = last[r.user]
        exact = set().union(*[s for (u, b), s in per_bucket.items() if u == r.user and lb - 179 * 20000 <= b <= lb])
        assert int(r.last_bucket.timestamp() * 1000) == lb
        assert within(r.approx_distinct, len(exact)), (r.user, r.approx_distinct, len(exact))


def test_hot_hotels_top3(spark, scale):
    counts = Counter()
    for r in decoded(scale):
        pane = r["event_ms"] - r["event_ms"] % 5000
        for i in range(120):
            counts[(pane - i * 5000, r["payload"])] += 1
    per_window = defaultdict(list)
    for (ws, p), c in counts.items():
        per_window[ws].append((-c, p))
    want = []
    for ws, items in per_window.items():
        for k, (neg, p) in enumerate(sorted(items)[:3]):
            want.append((ws, ws + 600000, p, -neg, k + 1))
    got = [(int(r.window_start.timestamp() * 1000), int(r.window_end.timestamp() * 1000), r.payload, r.cnt, r.rnk)
           for r in visits.visit_hot_hotels_top3(spark, scale).collect()]
    assert_same_rows(got, want)


def test_dedup_redeliveries(spark, scale):
    rows = pq.read_table(os.path.join(scale, "visit_messages.parquet")).to_pylist()
    first = {}
    for r in rows:
        first.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), r)
    want = [tuple(norm(x) for x in r.values()) for r in first.values()]
    assert_same_rows(spark_rows(visits.visit_dedup_redeliveries(spark, scale)), want)


def test_lateness_by_partition(spark, scale):
    rows = pq.read_table(os.path.join(scale, "visit_messages.parquet")).to_pylist()
    recs = {}
    for r in rows:
        recs[(r["kafka_partition"], r["kafka_offset"])] = int(r["broker_ts"].timestamp() * 1000 + 0.5)
    stats = defaultdict(lambda: [0, 0])
    running = {}
    for (p, o) in sorted(recs):
        ms = recs[(p, o)]
        wm = running[p] - 10000 if p in running else None
        end = ms - ms % 20000 + 20000
        stats[p][0] += 1
        stats[p][1] += int(wm is not None and end - 1 <= wm)
        running[p] = max(running.get(p, ms), ms)
    want = [(p, n, late) for p, (n, late) in stats.items()]
    assert_same_rows(spark_rows(visits.visit_lateness_by_partition(spark, scale)), want)


def test_events_to_topic(spark, scale):
    want = [(struct.pack(">q", r["event_ms"]), f"{r['user']}_{r['payload']}", "visits-clean") for r in decoded(scale)]
    assert_same_rows(spark_rows(visits.visit_events_to_topic(spark, scale)), want)


def test_distinct_users_per_hotel(spark, scale):
    users = defaultdict(set)
    for r in decoded(scale):
        doc = parse_json(r["payload"])
        hotel = json_int(doc.get("hotel")) if isinstance(doc, dict) else json_int(doc)
        if hotel is not None:
            users[hotel].add(r["user"])
    got = {r.hotel: r.approx_users for r in visits.visit_distinct_users_approx(spark, scale).collect()}
    assert set(got) == set(users)
    assert all(within(got[h], len(u)) for h, u in users.items())


def test_distinct_titles_hourly(spark, scale):
    per_hour = defaultdict(set)
    for r in pq.read_table(os.path.join(scale, "title_messages.parquet")).to_pylist():
        if r["msg_value"] is not None:
            ms = int(r["broker_ts"].timestamp() * 1000 + 0.5)
            per_hour[ms - ms % 3600000].add(r["msg_value"])
    got = {int(r.window_start.timestamp() * 1000): r.approx_titles
           for r in titles.title_distinct_approx_hourly(spark, scale).collect()}
    assert set(got) == set(per_hour)
    assert all(within(got[h], len(s)) for h, s in per_hour.items())


def test_quarantine_is_the_rest(spark, scale):
    rows = pq.read_table(os.path.join(scale, "visit_messages.parquet")).to_pylist()
    good = Counter((r["kafka_partition"], r["kafka_offset"]) for r in decoded(scale))
    every = Counter((r["kafka_partition"], r["kafka_offset"]) for r in rows)
    got = Counter((r.kafka_partition, r.kafka_offset) for r in visits.visit_quarantine(spark, scale).collect())
    assert got == every - good


def test_recent_distinct_for_requested_users(spark, data_root):
    """Every request gets its answer: repeated, unknown, NULL and badly written users too."""
    for scale in ("sf0.001", "odd"):
        src = os.path.join(data_root, scale)
        all_users = {r.user: r.approx_distinct for r in visits.visit_recent_distinct(spark, src).collect()}
        requests = [tuple(r) for r in spark.read.parquet(f"{src}/user_lookups.parquet").select("request_id", "user_id").collect()]
        got = visits.visit_recent_distinct_for_users(spark, src)
        assert got.columns == ["request_id", "user_id", "approx_distinct"]
        assert_same_rows([tuple(r) for r in got.collect()], [(i, u, all_users.get(u, 0.0)) for i, u in requests])
