"""Property tests on random small inputs, each checked against a plain-Python computation."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petalflow.operators import evaluation as E
from petalflow.operators import splitting as P

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def python_quotas(sizes: dict[str, int], fraction: float = 0.2):
    n_total, k = sum(sizes.values()), len(sizes)
    t = math.ceil(fraction * n_total)
    r = n_total - t
    if k < 2 or min(sizes.values()) < 2 or r < k or t < k:
        return {}
    base = {c: n * r // n_total for c, n in sizes.items()}
    rem = {c: n * r % n_total for c, n in sizes.items()}
    seats = r - sum(base.values())
    for c in sorted(sizes, key=lambda c: (-rem[c], c))[:seats]:
        base[c] += 1
    return {c: (base[c], sizes[c] - base[c]) for c in sizes}


class_sizes = st.dictionaries(st.sampled_from(["a", "B", "c", "10", "2", " d"]),
                              st.integers(min_value=1, max_value=60), min_size=1, max_size=5)


@SETTINGS
@given(class_sizes)
def test_quotas_match_largest_remainder(spark, sizes):
    rows = [(i, "v", c) for c, n in sizes.items() for i in range(n)]
    rows = [(k, v, c) for k, (_, v, c) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id long, dataset_version string, species string")
    got = {r["species"]: (r["train_rows"], r["test_rows"]) for r in P.split_quotas(df).collect()}
    assert got == python_quotas(sizes)
    if got:
        split = P.stratified_split(df, P.split_quotas(df), seed=3, bucket_bits=3).collect()
        assert len(split) == len(rows) and len({r["id"] for r in split}) == len(rows)
        tests = Counter(r["species"] for r in split if r["split"] == "test")
        assert {c: tests.get(c, 0) for c in sizes} == {c: q[1] for c, q in got.items()}


labels = st.sampled_from(["x", "y", "z", "w"])


@SETTINGS
@given(st.lists(st.tuples(labels, labels), min_size=1, max_size=40))
def test_metrics_match_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "actual string, predicted string").withColumn("run_id", F.lit("r"))
    counts = E.pair_counts(df)
    report = {r["label"]: (r["precision"], r["recall"], r["f1"], r["support"])
              for r in E.class_report(counts).collect()}
    seen = {a for a, _ in pairs} | {p for _, p in pairs}
    assert set(report) == seen
    for label in seen:
        tp = sum(1 for a, p in pairs if a == label == p)
        support = sum(1 for a, _ in pairs if a == label)
        pred = sum(1 for _, p in pairs if p == label)
        want = (tp / pred if pred else 0.0, tp / support if support else 0.0,
                2 * tp / (support + pred) if support + pred else 0.0, support)
        assert all(math.isclose(g, w, abs_tol=1e-12) for g, w in zip(report[label], want))
    weighted = E.weighted_metrics(E.class_report(counts)).first()
    accuracy = sum(1 for a, p in pairs if a == p) / len(pairs)
    assert math.isclose(weighted["recall_weighted"], accuracy, abs_tol=1e-12)
    cells = E.confusion_matrix(counts).collect()
    actual = {a for a, _ in pairs}
    assert len(cells) == len(actual) ** 2
    assert sum(r["n"] for r in cells) == sum(1 for a, p in pairs if p in actual)


doubles = st.one_of(st.floats(allow_nan=True, allow_infinity=True), st.sampled_from([0.1, 1e-12, 5e-324]))
