"""Vector search, hard negatives and vector codes against brute force, on made-up vectors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import exact_search, hard_negatives, vector_codes, vectors
from eddy.llm.exact_search import nearest_vectors
from eddy.llm.hard_negatives import mine_hard_negatives
from eddy.llm.vector_codes import codebook_digest, encode_vectors, hilbert_order, label_errors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING, rank INT"


@pytest.fixture(scope="module")
def rows():
    """Odd vectors, copies, ties and a label on half of the rows; two extra columns with names of results."""
    rng = np.random.default_rng(3)
    made = rng.normal(0, 0.15, (400, 16)).astype(np.float32)
    made[100:160] = made[100]
    made[200:230] = made[7] * np.float32(0.8)
    found = [(i, v.tolist(), None if i % 31 == 0 else int(i % 2 or rng.integers(9)), "x", 0) for i, v in enumerate(made)]
    found[20] = (20, None, 1, None, None)
    found[40] = (40, [math.nan] + [0.0] * 15, 1, None, None)
    found[60] = (60, [math.inf] + [0.0] * 15, 1, None, None)
    found[80] = (80, [None] + [0.5] * 15, 1, None, None)
    found[300] = (300, [0.0] * 16, 2, None, None)
    found[301] = (301, [0.3] * 9, 2, None, None)
    found[302] = (302, [], 2, None, None)
    found[303] = (303, [900.5] + [0.0] * 15, 2, None, None)
    return found + [(None, [0.1] * 16, 1, None, None)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Several blocks, and several groups of queries."""
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 130)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 130)
    monkeypatch.setattr(vector_codes, "SLICE_ROWS", 150)
    monkeypatch.setattr(vectors, "GROUP_QUERIES", 9)


def whole(rows, scale):
    """Id, label and integer components of the rows that take part."""
    found = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            found[i] = label, [math.floor(scale * float(np.float32(x))) for x in v] + [0] * (16 - len(v))
    return found


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_nearest_vectors_are_exact(table, rows):
    known = whole(rows, 64)
    want = set()
    for q in (i for i in known if i % 20 == 0):
        ranked = sorted((-product(known[q][1], v), i) for i, (_, v) in known.items() if i != q)[:7]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    got = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=7).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_few_vectors_give_fewer_neighbours(spark):
    two = spark.createDataFrame([(1, [1.0], 1), (2, [2.0], 1)], "vec_id INT, embedding ARRAY<DOUBLE>, label INT")
    assert sorted(map(tuple, nearest_vectors(two, two, scale=1).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert nearest_vectors(two.limit(0), two).count() == nearest_vectors(two, two.limit(0)).count() == 0


def test_hard_negatives_are_exact(table, rows):
    known = {i: x for i, x in whole(rows, 256).items() if x[0] is not None}
    want = set()
    for a in (i for i in known if i % 10 == 0):
        scored = sorted((-product(known[a][1], v), i) for i, (_, v) in known.items() if i != a)
        for s, p in [x for x in scored if known[x[1]][0] == known[a][0]][:5]:
            near = [(t, n) for t, n in scored if known[n][0] != known[a][0] and 50 * -s <= 100 * -t <= 95 * -s][:3]
            want |= {(a, p, k + 1, n, -s, -t) for k, (t, n) in enumerate(near)}
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(want) > 300
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_negatives_without_other_labels(table):
    assert mine_hard_negatives(table.where("label = 1"), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_vector_codes_follow_k_means(table, rows):
    known = {i: (label, [v[p * 4:p * 4 + 4] for p in range(4)]) for i, (label, v) in whole(rows, 4096).items()}
    first = sorted(known)[:8]
    books = [[known[i][1][p] for i in first] for p in range(4)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, parts in known.values():
                groups[nearest(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    want, errors = {}, defaultdict(int)
    for i, (label, parts) in known.items():
        found = [nearest(part, book) for part, book in zip(parts, books)]
        want[i] = "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)
        errors[label] += want[i][1]

    codes, got = encode_vectors(table, parts=4, entries=8)
    assert [book.tolist() for book in got] == books
    assert len(codebook_digest(got)) == 64
    result = {r["vec_id"]: r for r in label_errors(codes, table).collect()}
    assert {i: (r["code"], r["error"]) for i, r in result.items()} == want
    assert all(r["label_error"] == errors[known[i][0]] for i, r in result.items())


def test_codes_of_small_tables(spark, table):
    assert encode_vectors(table.limit(0))[0].count() == 0
    one = spark.createDataFrame([(5, [0.5, 0.25, 1.0])], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    codes, books = encode_vectors(one, parts=2, scale=4)
    assert [tuple(r) for r in codes.collect()] == [(5, "0000", 0)]
    assert [b.tolist() for b in books] == [[[2, 1]], [[4, 0]]]


def test_hilbert_order_steps_to_neighbours():
    grid = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    path = grid[hilbert_order(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
