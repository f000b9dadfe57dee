"""Operators on small hand-made inputs (all rows are made up for the tests), each checked against a direct Python computation.

Inputs include the awkward rows: empty and separator-only lines, NULLs, ties, repeated keys,
rows on window boundaries, out-of-order and late rows.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eddy.functions import decimal_double, is_blank, split_fields, strict_int, strict_long, word_tokens
from eddy.operators.changelog import changelog_left_join
from eddy.operators.joins import all_pairs, asof_running_total, enrich_with_list, padded_join
from eddy.operators.lateness import is_late, open_sliding_windows, with_watermark_before
from eddy.operators.parse import metrics_lenient, strict_json
from eddy.operators.ranking import top_k, top_n_per_group
from eddy.operators.scan import prefix_scan, row_numbers
from eddy.operators.windows import sliding_sums, tumbling_agg
from eddy.operators.words import stop_word_hits
from eddy.plans import metrics
from eddy.plans.purchases import TOTALS_SQL


def test_split_keeps_leading_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a b,",), (",a",), ("",), ("!!",), ("Green Tea Green MUG",)], "line string")
    got = [r[0] for r in df.select(word_tokens("line", lower=False, keep_empty=True)).collect()]
    assert got == [["a", "b"], ["", "a"], [""], [], ["Green", "Tea", "Green", "MUG"]]
    dropped = [r[0] for r in df.select(word_tokens("line")).collect()]
    assert dropped == [["a", "b"], ["a"], [], [], ["green", "tea", "green", "mug"]]
    fields = [r[0] for r in spark.createDataFrame([("1,a,,",), (",,",), ("x",)], "s string")
              .select(split_fields("s", ",")).collect()]
    assert fields == [["1", "a"], [], ["x"]]


def test_non_ascii_letters_separate_words(spark):
    df = spark.createDataFrame([("Café 中文 naïve",)], "line string")
    assert df.select(word_tokens("line")).first()[0] == ["caf", "na", "ve"]


def test_strict_numbers(spark):
    vals = [" 5", "5", "+5", "-0", "5.0", "x", "", None, "9223372036854775808", "-9223372036854775808", "2147483648"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [tuple(r) for r in df.select(strict_long("s"), strict_int("s"), decimal_double("s")).collect()]
    assert [g[0] for g in got] == [None, 5, 5, 0, None, None, None, None, None, -9223372036854775808, 2147483648]
    assert [g[1] for g in got][:4] == [None, 5, 5, 0] and got[-1][1] is None
    assert [g[2] for g in got][:5] == [None, 5.0, 5.0, 0.0, 5.0]
    more = spark.createDataFrame([("12e0",), ("n/a",), ("-",), ("3.",), (".5",), ("-1.5E+2",)], "s string")
    assert [r[0] for r in more.select(decimal_double("s")).collect()] == [12.0, None, None, None, None, -150.0]


def test_blank_lines(spark):
    vals = ["", " ", "\t", " \t ", " ", "　", "a", None, " "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, True, True, False, True, False, True, False]


def test_metric_lines_lenient(spark):
    base = 1771200345600
    rows = [("(ann,5,1771200301250)", 0, 1), ("( bob ,-12,1771200399999)", 0, 2), ("(cat,x,1771200310000)", 0, 3),
            ("(dan, 5,1771200320000)", 0, 4), (" \t ", 0, 5), (",,", 0, 6), (None, 0, 7), ("(eve,1)", 0, 8),
            ("(fay,1,9223372036854775807)", 0, 9), ("(lin \u0085,1,7)", 0, 10), ("(gus,1,9223372036854775808)", 0, 11)]
    df = spark.createDataFrame(rows, "line string, kafka_partition int, kafka_offset bigint").withColumn(
        "broker_ts", F.timestamp_millis(F.lit(base + 60000)))
    got = {r.kafka_offset: (r.etime, r.name, r.num, r.is_malformed) for r in metrics_lenient(df).collect()}
    fb = base + 60000
    assert got == {1: (1771200301250, "ann", 5, False), 2: (1771200399999, "bob", -12, False),
                   3: (fb, "cat", 0, True), 4: (fb, "dan", 0, True), 6: (fb, "", 0, True), 8: (fb, "eve", 0, True),
                   9: (9223372036854775807, "fay", 1, False), 10: (7, "lin \u0085", 1, False), 11: (fb, "gus", 0, True)}


def test_metric_minutes_of_odd_lines(spark, tmp_path):
    late = 3 * 60_000 + 5  # broker time in ms, which counts for lines without a valid number and time
    lines = ["(a,5,0)", "(a,5,0)", "(b,-7,59999)", "(c,9,60000)", "(d,-3,-1)", "(e,x,60001)", "(f, 1,60001)", ",,", "", " \t", None,
             "(g,99,9223372036854775807)", "(h,-99,-9223372036854775808)", "(i,99,9223372036854775808)", "(j,4,180000)"]
    df = spark.createDataFrame([(x, 0, i) for i, x in enumerate(lines)], "line string, kafka_partition int, kafka_offset bigint")
    df.withColumn("broker_ts", F.timestamp_millis(F.lit(late))).write.parquet(f"{tmp_path}/metric_lines.parquet")
    want = {0: (-3, -3), 60_000: (-7, 5), 120_000: (9, 9), 240_000: (0, 4)}
    for job, k in ((metrics.metric_minute_min, 0), (metrics.metric_minute_max, 1)):
        out = job(spark, str(tmp_path))
        got = out.select(F.unix_millis("w_end"), out.columns[1]).collect()
        assert sorted(map(tuple, got)) == [(end, v[k]) for end, v in want.items()]


@pytest.mark.parametrize("how", ["max", "sum"])
def test_prefix_scan_matches_running_computation(spark, how):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", "c"]), rnd.choice([None, rnd.randint(-50, 50)])) for i in range(500)]
    df = spark.createDataFrame(rows, "seq bigint, g string, v bigint")
    got = {(r.seq): r.p for r in prefix_scan(df, ["seq"], "v", how, "p", groups=["g"], chunks=7).collect()}
    state = {}
    for seq, g, v in rows:
        prev = state.get(g)
        want = (prev if how == "max" else (prev or 0))
        assert got[seq] == want, (seq, got[seq], want)
        if v is not None:
            state[g] = v if prev is None else (max(prev, v) if how == "max" else prev + v)
        elif how == "sum" and prev is None:
            state[g] = None


def test_row_numbers_are_dense_and_ordered(spark):
    rows = [(i % 17, f"k{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "v int, k string")
    got = sorted((r.rnk, r.v, r.k) for r in row_numbers(df, [F.col("v").desc(), F.col("k")], chunks=6).collect())
    want = sorted(rows, key=lambda x: (-x[0], x[1]))
    assert [(g[1], g[2]) for g in got] == want and [g[0] for g in got] == list(range(1, 301))


def test_tumbling_windows_of_any_64_bit_time(spark):
    most, size = 9223372036854775, 60_000  # epoch milliseconds that a TIMESTAMP can hold, on both sides of 0
    first, last = -(most // size) * size, most // size * size
    times = [0, 0, 59_999, 60_000, -1, None, 2**63 - 1, -2**63, first, first - 1, first - size - 1, last - 1, last, most, most + 1]
    df = spark.createDataFrame([(k, t, i) for i, t in enumerate(times) for k in ("a", None)], "k string, t bigint, v int")
    want = defaultdict(list)
    for i, t in enumerate(times):
        if t is not None and first <= t < last:
            for k in ("a", None):
                want[k, t // size * size].append(i)
    out = tumbling_agg(df, "t", size, ["k"], [F.min("v").alias("low"), F.count("v").alias("n")], ms=True)
    assert out.columns == ["k", "window_start", "window_end", "low", "n"]
    got = out.select("k", F.unix_millis("window_start"), F.unix_millis("window_end"), "low", "n").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((k, s, s + size, min(v), len(v))) for (k, s), v in want.items())


def test_sliding_sums_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", "z", ""]), rnd.randint(0, 60_000)) for _ in range(400)] + [("x", 10_000), ("x", 9_999)]
    df = spark.createDataFrame(rows, "item string, ms bigint")
    got = {(r.item, int(r.window_start.timestamp() * 1000)): r.cnt
           for r in sliding_sums(df, "ms", 10_000, 2_000, ["item"], ms=True).collect()}
    want = Counter()
    for item, ms in rows:
        for start in range(ms - ms % 2000 - 8000, ms - ms % 2000 + 1, 2000):
            want[(item, start)] += 1
    assert got == dict(want)


def test_open_windows_follow_the_per_row_rule(spark):
    seconds, size, delay = [5, 17, 9, 28, 11, 14, 41, 26, 33, 30, 55, 45], 3, 12
    base = 1_700_000_100_000
    want, late, high = Counter(), set(), None
    for i, s in enumerate(seconds):
        if high is not None and s - s % size + size <= high - delay:
            late.add(i)
        else:
            want[s - s % size] += 1
        high = max(s, high or s)
    assert len(late) > 2
    df = spark.createDataFrame([(i, base + s * 1000) for i, s in enumerate(seconds)], "seq bigint, ms bigint")
    marked = with_watermark_before(df, "ms", ["seq"], delay * 1000)
    start = F.col("ms") - F.pmod("ms", F.lit(size * 1000))
    kept = marked.where(~is_late(start + size * 1000, F.col("watermark"))).groupBy(start.alias("w")).agg(F.count("*").alias("n"))
    assert {(r.w - base) // 1000: r.n for r in kept.collect()} == dict(want)
    n_open = marked.select("seq", open_sliding_windows(F.col("ms"), F.col("watermark"), size * 1000, size * 1000).alias("n"))
    assert {r.seq for r in n_open.collect() if r.n == 0} == late


def test_top_n_ties_and_first_n(spark):
    df = spark.createDataFrame([(5, "plum"), (3, "fig"), (8, "kiwi"), (3, "pear"), (9, "lime"), (3, "date"), (5, "sloe")], "k int, v string")
    top = [(r.k, r.v) for r in top_k(df, [F.col("k").asc(), F.col("v").desc()], 3).orderBy("rnk").collect()]
    assert top == [(3, "pear"), (3, "fig"), (3, "date")]
    per = sorted((r.k, r.v) for r in top_n_per_group(df, ["k"], [F.col("v")], 2).collect())
    assert per == [(3, "date"), (3, "fig"), (5, "plum"), (5, "sloe"), (8, "kiwi"), (9, "lime")]


@pytest.mark.parametrize("bound", [None, 0])
def test_padded_joins(spark, monkeypatch, bound):
    if bound is not None:
        import eddy.operators.joins as joins
        monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", bound)
    crates = spark.createDataFrame([(10, "quinces"), (30, "medlars"), (40, None)], "id int, fruit string")
    rooms = spark.createDataFrame([(20, "attic"), (30, "porch"), (40, "cellar")], "id int, room string")
    both, no_room, no_crate = [(30, "medlars", "porch"), (40, None, "cellar")], (10, "quinces", "null"), (20, "null", "attic")
    join = lambda how: {tuple(r) for r in padded_join(crates, rooms, "id", how, ["fruit"], ["room"]).collect()}
    assert join("full") == {*both, no_room, no_crate}
    assert join("right") == {*both, no_crate}
    assert join("left") == {*both, no_room}


@pytest.mark.parametrize("limit", [None, 0])
def test_asof_running_total(spark, monkeypatch, limit):
    """Control values of any number: with a limit of 0, no side table counts as small."""
    if limit is not None:
        import eddy.operators.joins as joins
        monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    data = spark.createDataFrame([(i, i * 10) for i in range(12)], "id int, t bigint").withColumn(
        "ts", F.timestamp_millis("t"))
    ctrl = spark.createDataFrame([(15, 1), (30, 2), (30, 3), (70, -4)], "c bigint, v bigint").withColumn(
        "cts", F.timestamp_millis("c"))
    got = {r.id: r.total for r in asof_running_total(data, "ts", ctrl, "cts", "v", "total").collect()}
    want = {i: sum(v for c, v in [(15, 1), (30, 2), (30, 3), (70, -4)] if c <= i * 10) for i in range(12)}
    assert got == want


def test_side_list_keeps_every_row_when_empty(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    empty = spark.createDataFrame([], "w string, pos int")
    got = sorted(tuple(r) for r in enrich_with_list(df, empty, "w", "words", order=[F.col("pos")]).collect())
    assert got == [(1, []), (2, [])]


def test_changelog_nets_to_left_join(spark):
    rnd = random.Random(11)
    left = [(i, rnd.choice("ABCD"), rnd.randint(0, 100)) for i in range(60)]
    right = [(rnd.choice("ABCE"), f"n{j}", rnd.randint(0, 100)) for j in range(10)]
    l = spark.createDataFrame(left, "id bigint, k string, lt bigint").withColumn("lts", F.timestamp_millis("lt"))
    r = spark.createDataFrame(right, "k string, name string, rt bigint").withColumn("rts", F.timestamp_millis("rt"))
    log = changelog_left_join(l, r, "k", "id", "lts", "rts", ["id", "k"], ["name"]).collect()
    net = Counter()
    for row in log:
        net[(row.id, row.k, row.name)] += 1 if row.is_add else -1
    want = Counter()
    for i, k, _ in left:
        names = [n for kk, n, _ in right if kk == k]
        for n in names or [None]:
            want[(i, k, n)] += 1
    assert +net == want and not -net
    # A padded row is withdrawn exactly when a department arrives after the member.
    for i, k, lt in left:
        times = [rt for kk, _, rt in right if kk == k]
        withdrawn = [row for row in log if row.id == i and not row.is_add]
        expect = bool(times) and min(times) > lt
        assert bool(withdrawn) == expect


@pytest.mark.parametrize("seed", [1, 2])
def test_top_items_pruning_is_exact(spark, seed):
    from eddy.operators.hot_items import top_items
    rnd = random.Random(seed)
    items = [f"t{i}" for i in range(40)]
    weights = [1 / (i + 1) ** 1.3 for i in range(40)]
    rows = []
    for _ in range(1500):
        ms = rnd.randint(0, 400_000) if rnd.random() < 0.9 else rnd.randint(900_000, 1_000_000)
        rows.append((rnd.choices(items, weights)[0], ms, rnd.randint(0, 12)))
    df = spark.createDataFrame(rows, "item string, ms bigint, n_open int")
    for windows in (None, F.col("n_open")):
        got = {(int(r.window_start.timestamp() * 1000), r.rnk): (r.item, r.cnt)
               for r in top_items(df, "ms", "item", 60_000, 5_000, 3, windows=windows, ms=True).collect()}
        counts = Counter()
        for item, ms, n_open in rows:
            pane = ms - ms % 5000
            for i in range(12 if windows is None else min(n_open, 12)):
                counts[(pane - i * 5000, item)] += 1
        per_window = defaultdict(list)
        for (ws, item), c in counts.items():
            per_window[ws].append((-c, item))
        want = {}
        for ws, lst in per_window.items():
            for k, (neg, item) in enumerate(sorted(lst)[:3]):
                want[(ws, k + 1)] = (item, -neg)
        assert got == want


def test_cogroup_summary_keeps_null_values(spark):
    from eddy.operators.joins import cogroup_summary
    left = spark.createDataFrame([("1",), ("1",), ("9",)], "k string")
    right = spark.createDataFrame([("1", "b"), ("1", None), ("1", "a"), ("3", None)], "k string, v string")
    got = sorted(tuple(r) for r in cogroup_summary(left, right, "k", "v", "n", "vs").collect())
    assert got == [("1", 2, ["a", "b", None]), ("3", 0, [None]), ("9", 1, [])]


def test_line_endings_do_not_count_as_part_of_numbers_or_fields(spark):
    from eddy.functions.numbers import INTEGER_TEXT
    df = spark.createDataFrame([("5",), ("5\r",), ("5\n",)], "s string")
    assert [r[0] for r in df.select(F.col("s").rlike(INTEGER_TEXT)).collect()] == [True, False, False]
    fields = spark.createDataFrame([("8,fig,\r",)], "s string").select(split_fields("s", ",")).first()[0]
    assert fields == ["8", "fig", "\r"]


def test_jdbc_value_predicates_quote_text():
    from eddy.sources.jdbc import value_predicates
    assert value_predicates("c", ["O'Hara", None, 4]) == ["c = 'O''Hara'", "c IS NULL", "c = 4"]


def test_only_whole_json_values_are_accepted(spark):
    good = ["7", " 7 ", '"a b"', '{"hotel": 1}', "[1, 2]", "null", "-1.5e3", "true"]
    bad = ["7 abc", '{"hotel":1} x', "1 ]", "1 }", "", " ", "1,2", '1,"v":2', "{", "abc", "1],[2"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.ok for r in df.select("t", strict_json(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == {t: t in good for t in good + bad}


def test_totals_count_prices_of_any_size(spark):
    rows = [("ann", 0.1), ("ann", 0.2), ("bob", 1e18), ("bob", 5.0), ("cy", 1e-9), ("cy", 2e-9)]
    spark.createDataFrame(rows, "buyer string, price double").createOrReplaceTempView("orders")
    got = {r.buyer: r.total for r in spark.sql(TOTALS_SQL).collect()}
    assert got == {"ann": 0.3, "bob": 1e18 + 5, "cy": pytest.approx(3e-9)}


@pytest.mark.parametrize("bound", [0, 1000])
def test_side_tables_of_any_size(spark, monkeypatch, bound):
    monkeypatch.setattr("eddy.operators.joins.BROADCAST_ROW_LIMIT", bound)
    lines = spark.createDataFrame([("the cat and the dog",), ("no",)], "line string")
    side = spark.createDataFrame([("the",), ("and",)], "word string")
    assert {(r.line, r.n_hits) for r in stop_word_hits(lines, side).collect()} == {("the cat and the dog", 3), ("no", 0)}
    assert {tuple(r.w) for r in enrich_with_list(lines, side, "word", "w", sort_values=True).collect()} == {("and", "the")}
    assert all_pairs(lines, side).count() == 4
