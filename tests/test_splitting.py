"""Exact quotas and the stratified split on small made-up class tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petalflow.operators import splitting as P


def _table(spark, sizes, start=0):
    rows, i = [], start
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, "v", label))
            i += 1
    return spark.createDataFrame(rows, "id long, dataset_version string, species string")


@pytest.mark.parametrize("sizes,test_rows", [
    ({"a": 50, "b": 50, "c": 50}, {"a": 10, "b": 10, "c": 10}),
    ({"a": 7, "b": 5, "c": 4}, {"a": 2, "b": 1, "c": 1}),
    ({"a": 98, "b": 2}, {"a": 20, "b": 0}),
    ({"a": 8, "b": 7}, {"a": 2, "b": 1}),  # N = 15: 0.2 x 15 is exactly 3.0 as a double
])
def test_quotas(spark, sizes, test_rows):
    got = {r["species"]: r["test_rows"] for r in P.split_quotas(_table(spark, sizes)).collect()}
    assert got == test_rows


@pytest.mark.parametrize("sizes", [{"a": 1, "b": 10}, {"a": 10}, {"a": 2, "b": 2}])
def test_impossible_splits_are_left_out(spark, sizes):
    assert P.split_quotas(_table(spark, sizes)).count() == 0


def test_split_meets_quotas_and_ignores_partitioning(spark):
    clean = _table(spark, {"a": 500, "b": 300, "c": 17, "d": 2})
    quotas = P.split_quotas(clean)
    one = {r["id"]: r["split"] for r in P.stratified_split(clean, quotas, bucket_bits=4).collect()}
    shuffled = clean.repartition(7, "species").orderBy(F.rand(3))
    two = {r["id"]: r["split"] for r in P.stratified_split(shuffled, quotas, bucket_bits=4).collect()}
    assert one == two and len(one) == clean.count()
    per_class = {}
    for row in clean.collect():
        per_class.setdefault(row["species"], []).append(one[row["id"]])
    expected = {r["species"]: r["test_rows"] for r in quotas.collect()}
    assert {k: v.count("test") for k, v in per_class.items()} == expected
    other = {r["id"]: r["split"] for r in P.stratified_split(clean, quotas, seed=7).collect()}
    assert other != one


def test_brute_force_order(spark):
    """With one bucket the split equals a full sort by (hash, id)."""
    clean = _table(spark, {"a": 40, "b": 25})
    quotas = P.split_quotas(clean)
    got = {r["id"]: r["split"] for r in P.stratified_split(clean, quotas, bucket_bits=1).collect()}
    ranked = (clean.withColumn("h", F.xxhash64(F.lit(42).cast("long"), F.col("id")))
              .orderBy("species", "h", "id").collect())
    want, taken = {}, {}
    q = {r["species"]: r["test_rows"] for r in quotas.collect()}
    for r in ranked:
        taken[r["species"]] = taken.get(r["species"], 0) + 1
        want[r["id"]] = "test" if taken[r["species"]] <= q[r["species"]] else "train"
    assert got == want


@pytest.mark.parametrize("most", [P.MOST_SENT, 1])
def test_rows_stay_where_they_are(spark, monkeypatch, most):
    monkeypatch.setattr(P, "MOST_SENT", most)
    clean = _table(spark, {"a": 300, "b": 200, "c": 2})
    quotas = P.split_quotas(clean)
    split = P.stratified_split(clean, quotas)
    tests = {r["species"]: r["count"] for r in split.where("split = 'test'").groupBy("species").count().collect()}
    assert tests == {r["species"]: r["test_rows"] for r in quotas.collect() if r["test_rows"]}
    assert split.count() == 502
    if most > 1:
        assert "hashpartitioning" not in split._jdf.queryExecution().executedPlan().toString()
