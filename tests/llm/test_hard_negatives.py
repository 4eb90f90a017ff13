"""Hard negatives against all inner products."""

from __future__ import annotations

import random
from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from petalflow.llm import hard_negatives as H


def brute_force(rows):
    usable = [(i, [floor(x * 256) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and isfinite(x) for x in v)]
    out = []
    for anchor, v, label in usable:
        if anchor % 50:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in usable if i != anchor)
        for positive, i, _ in [hit for hit in scores if hit[2] == label][:5]:
            inside = [(s, j) for s, j, other in scores if other != label and -50 * positive <= -100 * s <= -95 * positive]
            out += [(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(inside[:3], 1)]
    return sorted(out)


def check(spark, rows):
    table = spark.createDataFrame([(i, v, label, 0) for i, v, label in rows],
                                  "vec_id long, embedding array<float>, label int, score int")
    got = sorted(tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 50 == 0).collect())
    assert got == brute_force(rows)
    return got


def vectors(n, seed=1, labels=4):
    rng = random.Random(seed)
    return [(i, [rng.randrange(-64, 64) / 64 for _ in range(8)], rng.randrange(labels)) for i in range(n)]


def test_ties_and_unusable_rows(spark):
    rows = vectors(700)
    rows += [(700 + i, rows[i % 7][1], i % 3) for i in range(60)]  # equal vectors, so equal scores
    rows += [(2000, None, 1), (2050, [float("nan")] * 8, 1), (2100, [None] + [0.5] * 7, 1), (2150, [1.0] * 8, None),
             (2200, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (2250, [0.0] * 8, 2), (2300, [0.5] * 3, 2)]
    assert check(spark, rows)


def test_tiles_and_merging_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(H, "CANDIDATE_ROWS", 40)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 3)
    monkeypatch.setattr(H, "MERGED", 4)
    assert check(spark, vectors(900, 2))


def test_few_rows_and_none(spark):
    assert check(spark, []) == []
    assert check(spark, vectors(1)) == []
    check(spark, vectors(3, labels=1))
    check(spark, vectors(3, labels=2))


def test_recursive_product_is_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 40, 35), (100, 64, 131), (0, 5, 7), (70, 33, 0)]:
        for top in (300, 1 << 28):
            a = rng.integers(-top, top, shape[:2])
            b = rng.integers(-top, top, shape[1:])
            assert (H.product(a, b) == a @ b).all()
