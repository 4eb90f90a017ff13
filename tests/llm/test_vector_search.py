"""Exact search against all inner products."""

from __future__ import annotations

import random
from math import floor

from pyspark.sql import functions as F

from petalflow.llm import vector_search as V


def brute_force(rows, k=10):
    usable = [(i, [floor(x * 1024) for x in v]) for i, v in rows
              if v is not None and all(x is not None and abs(x) < float("inf") for x in v)]
    out = {}
    for q, v in usable:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def check(spark, rows):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = {}
    for r in V.top_matches(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got == {q: hits for q, hits in brute_force(rows).items() if hits}


def vectors(n, seed=1):
    rng = random.Random(seed)
    return [(i, [rng.randrange(-64, 64) / 64 for _ in range(8)]) for i in range(n)]


def test_many_blocks_ties_and_unusable_rows(spark):
    rows = vectors(900)
    rows += [(900 + i, rows[i % 7][1]) for i in range(60)]  # equal vectors, so equal scores
    rows += [(2000, None), (2001, [float("nan")] * 8), (2100, [None] + [0.5] * 7), (2200, [float("inf")] * 8)]
    check(spark, rows)


def test_tiles_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(V, "SHARD_ROWS", 150)
    monkeypatch.setattr(V, "QUERY_ROWS", 3)
    check(spark, vectors(1000, 2))


def test_few_rows_and_none(spark):
    check(spark, vectors(4))
    check(spark, vectors(1))
    check(spark, [])
