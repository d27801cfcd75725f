"""The threshold search against sorting all products."""

import math
import random

import pytest

from salespark.llm import topk


def brute_force(rows, k):
    usable = [(i, [math.floor(64 * v) for v in x]) for i, x in rows
              if i is not None and x is not None and all(v is not None and math.isfinite(v) for v in x)]
    found = []
    for a, (qid, q) in enumerate(usable):
        if qid % 20 == 0:
            scored = sorted((-sum(s * t for s, t in zip(q, x)), i) for b, (i, x) in enumerate(usable) if b != a)
            found += [(qid, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 64, 4096])
def test_equals_brute_force_with_odd_rows(spark, block):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1 if d < 2 else 0.1) for d in range(6)]) for i in range(400)]
    rows += [rows[20], rows[20], (40, rows[7][1]), (500, [0.0] * 6), (None, [1.0] * 6), (501, None),
             (502, [None] + [1.0] * 5), (503, [float("nan")] * 6), (504, [float("inf")] * 6)]
    rows += [(600 + i, rows[3][1]) for i in range(50)]
    table = spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id long, embedding array<double>, rank int")
    got = topk.top_products(topk.scaled_components(table), "vec_id % 20 = 0", 5, block)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)


def test_fewer_rows_than_k_and_none(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    search = lambda t: topk.top_products(topk.scaled_components(t), "vec_id % 20 = 0")
    assert [tuple(r) for r in search(table).collect()] == [(0, 1, 1, 64 * 128)]
    assert search(table.where("false")).count() == 0
