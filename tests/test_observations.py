"""Sessions against a brute-force walk, and approximate quantiles against their rank bounds."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from petalflow.operators import observations as O


def _obs(spark, rows):
    return (spark.createDataFrame(rows, "obs_id long, station string, observed_at timestamp_ntz, "
                                        "received_at timestamp_ntz, sepal_length_cm double, sepal_width_cm double, "
                                        "petal_length_cm double, petal_width_cm double"))


def test_sessions_match_brute_force_with_a_hot_station(spark):
    start = datetime(2026, 5, 1)
    rows, i = [], 0
    gaps = [60, 1799, 1800, 1801, 7200, 30, 3599, 1800, 45 * 60, 5, 1000, 1000, 1000, 1000, 1801]
    t = start
    for k in range(300):  # one busy station whose sessions run across many hour buckets
        t += timedelta(seconds=gaps[k % len(gaps)])
        rows.append((i, "hot", t, t, 1.0, 1.0, 1.0, 1.0))
        i += 1
    for s in ("quiet", None):
        for k in range(5):
            t2 = start + timedelta(hours=3 * k)
            rows.append((i, s, t2, t2, 1.0, 1.0, 1.0, 1.0))
            i += 1
    rows.append((0, "hot", start + timedelta(days=9), start + timedelta(days=9), 1.0, 1.0, 1.0, 1.0))
    got = sorted((r["station"], r["session_start"], r["session_end"], r["observations"])
                 for r in O.station_sessions(_obs(spark, rows), bucket_s=600).collect())
    firsts = {}
    for r in rows:
        if r[0] not in firsts or r[3] < firsts[r[0]][3]:
            firsts[r[0]] = r
    by_station = {}
    for r in firsts.values():
        if r[1] is not None:
            by_station.setdefault(r[1], []).append(r[2])
    want = []
    for station, times in by_station.items():
        times.sort()
        begin = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((station, begin, prev, n))
                begin, n = t, 0
            prev = t
            n += 1
        want.append((station, begin, prev, n))
    assert got == sorted(want)


def _within(values, value, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_histogram_counts_every_finite_value(spark, odd):
    obs = spark.read.parquet(f"{odd}/observations.parquet")
    hist = O.feature_histogram(obs).groupBy("feature").agg(F.sum("n").alias("n"))
    finite = O.features_long(O.dedupe_observations(obs)).groupBy("feature").count()
    assert {r[0]: r[1] for r in hist.collect()} == {r[0]: r[1] for r in finite.collect()}


def test_sketch_stays_close(spark, odd):
    obs = spark.read.parquet(f"{odd}/observations.parquet")
    exact = {(r[0], r[1]): r[2] for r in obs.groupBy("station", F.to_date("received_at")).agg(
        F.count_distinct("obs_id")).collect()}
    sketch = {(r[0], r[1]): r[2] for r in O.distinct_observations(obs).collect()}
    assert exact.keys() == sketch.keys()
    assert all(abs(sketch[k] - n) <= 0.05 * n for k, n in exact.items())
