"""Data placement jobs keep every row and honour their placement rule."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from eddy.plans import purchases
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def orders(spark, data_dir):
    return [tuple(r) for r in purchases.purchase_parse_strict(spark, data_dir).collect()]


def placed(df):
    rows = df.collect()
    parts = defaultdict(list)
    for r in rows:
        parts[r.partition_id].append(r)
    return rows, parts


def test_even_spread_keeps_rows(spark, data_dir):
    rows, parts = placed(purchases.purchase_repartition_even(spark, data_dir))
    assert_same_rows([tuple(r)[:-1] for r in rows], orders(spark, data_dir))
    sizes = [len(v) for v in parts.values()]
    assert len(parts) == 8 and max(sizes) - min(sizes) <= 8


def test_hash_keeps_buyers_together(spark, data_dir):
    rows, parts = placed(purchases.purchase_repartition_hash(spark, data_dir))
    assert_same_rows([tuple(r)[:-1] for r in rows], orders(spark, data_dir))
    home = {}
    for pid, rs in parts.items():
        for r in rs:
            assert home.setdefault(r.buyer, pid) == pid


def test_range_partitions_are_ordered_and_disjoint(spark, data_dir):
    rows, parts = placed(purchases.purchase_repartition_range(spark, data_dir))
    assert_same_rows([tuple(r)[:-1] for r in rows], orders(spark, data_dir))
    bounds = sorted((min(r.price for r in rs), max(r.price for r in rs), pid) for pid, rs in parts.items())
    for (lo1, hi1, p1), (lo2, hi2, p2) in zip(bounds, bounds[1:]):
        assert hi1 <= lo2 and p1 < p2


def test_random_placement_is_seeded(spark, data_dir):
    a = sorted(tuple(r) for r in purchases.purchase_repartition_random(spark, data_dir).collect())
    b = sorted(tuple(r) for r in purchases.purchase_repartition_random(spark, data_dir).collect())
    assert a == b
    assert_same_rows([r[:-1] for r in a], orders(spark, data_dir))


def test_sorted_within_partitions(spark, data_dir):
    rows, parts = placed(purchases.purchase_sorted_partitions(spark, data_dir))
    assert_same_rows([tuple(r)[:-1] for r in rows], orders(spark, data_dir))
    for rs in parts.values():
        keys = [(r.buyer, -r.price) for r in rs]
        assert keys == sorted(keys)


def test_partition_by_id_places_by_remainder(spark, data_dir):
    got = {r.partition_id: r.n_rows for r in purchases.purchase_partition_by_id(spark, data_dir).collect()}
    want = defaultdict(int)
    for o in orders(spark, data_dir):
        want[o[2] % 8] += 1
    assert got == dict(want)
