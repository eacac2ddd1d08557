"""Nearest neighbours against all pairs, on rows made here."""

import tracemalloc

import numpy as np
import pytest

from clinrisk.operators import neighbours

SCHEMA = "_id string, features array<double>, label int"


def rows(rng, n, prefix):
    centres = rng.normal(size=(6, 4)) * 5
    x = np.round(centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 4)), 1)
    x[: n // 3] = x[0]  # a third of all rows are equal
    return [(f"{prefix}{i:04d}", v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, rng.choice([0, 1, 2, -1], n)))]


def plain(train, queries, k):
    out = {}
    for id_, x, _ in queries:
        near = sorted((round(float(np.sqrt(((np.array(x) - np.array(y)) ** 2).sum())), 9), other, label == 1) for other, y, label in train)[:k]
        votes = sum(v for *_, v in near)
        out[id_] = (votes, int(2 * votes > len(near)), near[-1][0] if near else None)
    return out


@pytest.mark.parametrize("block", [50, 4000])
@pytest.mark.parametrize("n", [3, 400])
def test_neighbours_equal_all_pairs(spark, monkeypatch, block, n):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(n)
    train, queries = rows(rng, n, "t"), rows(rng, 120, "q")
    got = neighbours.classify_by_neighbours(spark.createDataFrame(train, SCHEMA).repartition(3), spark.createDataFrame(queries, SCHEMA))
    assert got.columns == ["_id", "votes", "prediction", "farthest"]
    assert {r[0]: (r[1], r[2], round(r[3], 9)) for r in got.collect()} == plain(train, queries, 5)


def test_neighbours_among_no_records(spark):
    queries = spark.createDataFrame([("q", [1.0], 1)], SCHEMA)
    assert [tuple(r) for r in neighbours.classify_by_neighbours(queries.limit(0), queries).collect()] == [("q", 0, 0, None)]
    assert neighbours.classify_by_neighbours(queries, queries.limit(0)).count() == 0


def test_large_blocks_are_compared_in_bounded_memory():
    rng = np.random.default_rng(5)
    a, b = np.round(rng.random((2000, 6)), 1), np.round(rng.random((4000, 6)), 1)  # many ties
    a[0, 0] = b[7, 1] = np.inf
    a[1] = b[5]
    for rows, others in ((a, b), (a[1:], b[:7]), (a[1:], b[8:])):
        tracemalloc.start()
        row, other, distance = neighbours._nearest(rows, others, np.full(len(rows), np.inf), 5)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 150e6 and (row == np.repeat(np.arange(len(rows)), 5)).all()
        for i in range(0, len(rows), 50):
            exact = np.sqrt(((rows[i] - others) ** 2).sum(axis=1))
            assert (other[row == i] == np.argsort(np.round(exact, 9), kind="stable")[:5]).all()
            assert (distance[row == i] == exact[other[row == i]]).all()
