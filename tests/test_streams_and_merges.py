"""Streams resume without losing or repeating rows; upserts do not depend on increment order."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from compare import compare, duck, normalise
from petalflow.operators import observations as O
from petalflow.plans import merges as M
from petalflow.plans.storage import ATTEMPT
from petalflow.streaming import jobs as S
from petalflow.streaming import stream_jobs


def _split_files(spark, folder, table, target, parts):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    for i in range(parts):
        df.where(f"pmod(hash(*), {parts}) = {i}").write.parquet(f"{target}/part={i:02d}")
    return df


def test_ingest_resumes_after_stop(spark, odd, scratch):
    source = f"{scratch}/source"
    df = spark.read.parquet(f"{odd}/observations.parquet")
    df.where("pmod(hash(obs_id, received_at), 3) = 0").write.parquet(f"{source}/a")
    first = S.ingest_observations(spark, f"{source}/*", f"{scratch}/table", f"{scratch}/ck", max_files=1)
    assert first.count() > 0
    df.where("pmod(hash(obs_id, received_at), 3) <> 0").write.parquet(f"{source}/b")
    S.ingest_observations(spark, f"{source}/*", f"{scratch}/table", f"{scratch}/ck", max_files=1)
    again = S.ingest_observations(spark, f"{source}/*", f"{scratch}/table", f"{scratch}/ck")
    expected = normalise([tuple(r) for r in O.dedupe_observations(df).collect()])
    assert normalise([tuple(r) for r in again.collect()]) == expected


def test_observation_streams_keep_no_state(spark, odd, scratch):
    spark.read.parquet(f"{odd}/observations.parquet").write.parquet(f"{scratch}/source")
    S.ingest_observations(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck")
    assert "offsets" in os.listdir(f"{scratch}/ck") and "state" not in os.listdir(f"{scratch}/ck")


def test_stream_counts_equal_reference(spark, odd):
    same, message = compare(stream_jobs.stream_prediction_counts(spark, odd), duck(odd),
                            stream_jobs.STREAM_PREDICTION_COUNTS_SQL)
    assert same, message


def test_counting_streams_keep_no_state_and_count_late_repeats_once(spark, odd, scratch):
    df = spark.read.parquet(f"{odd}/served_predictions.parquet")
    df.write.parquet(f"{scratch}/source/a")
    paths = f"{scratch}/source/*", f"{scratch}/table", f"{scratch}/ck"
    before = normalise([tuple(r) for r in S.prediction_counts(spark, *paths).collect()])
    df.limit(20).write.parquet(f"{scratch}/source/b")
    assert normalise([tuple(r) for r in S.prediction_counts(spark, *paths).collect()]) == before
    assert len(os.listdir(f"{scratch}/ck/commits")) > 1 and "state" not in os.listdir(f"{scratch}/ck")


def test_reply_counts_equal_reference(spark, odd):
    same, message = compare(stream_jobs.stream_reply_outcomes_hourly(spark, odd), duck(odd),
                            stream_jobs.STREAM_REPLY_OUTCOMES_HOURLY_SQL)
    assert same, message


def test_label_merge_is_order_free(spark, odd, scratch):
    gt = spark.read.parquet(f"{odd}/ground_truth.parquet")
    parts = [gt.where(f"pmod(hash(obs_id, labelled_at, species), 3) = {i}") for i in range(3)]
    for i, p in enumerate(parts):
        M.merge_labels(p, f"{scratch}/one", f"inc{i}")
    for i, p in reversed(list(enumerate(parts))):
        M.merge_labels(p, f"{scratch}/two", f"inc{i}")
    M.merge_labels(parts[0], f"{scratch}/two", "inc0")  # a replayed increment is written once
    one = normalise([tuple(r) for r in M.current_labels(spark, f"{scratch}/one").collect()])
    two = normalise([tuple(r) for r in M.current_labels(spark, f"{scratch}/two").collect()])
    assert one == two
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ground_truth AS SELECT * FROM read_parquet('{odd}/ground_truth.parquet')")
    assert one == normalise(con.execute(M.GROUND_TRUTH_MERGE_SQL).fetchall())


def test_compaction_keeps_the_table(spark, odd, scratch):
    gt = spark.read.parquet(f"{odd}/ground_truth.parquet")
    sp = spark.read.parquet(f"{odd}/served_predictions.parquet")
    for i in range(3):
        M.merge_labels(gt.where(f"pmod(hash(obs_id, labelled_at, species), 3) = {i}"), f"{scratch}/l", f"i{i}")
        M.merge_predictions(sp.where(f"pmod(hash(pred_id), 3) = {i}"), f"{scratch}/p", f"i{i}")
    before_l = normalise([tuple(r) for r in M.current_labels(spark, f"{scratch}/l").collect()])
    before_p = normalise([tuple(r) for r in M.current_predictions(spark, f"{scratch}/p").collect()])
    M.compact_labels(spark, f"{scratch}/l")
    M.compact_predictions(spark, f"{scratch}/p")
    # An increment after the snapshot, repeating log rows already covered by it.
    M.merge_labels(gt.where("pmod(hash(obs_id, labelled_at, species), 3) = 3"), f"{scratch}/l", "late")
    M.merge_predictions(sp.where("pmod(hash(pred_id), 3) = 0"), f"{scratch}/p", "late")
    assert normalise([tuple(r) for r in M.current_labels(spark, f"{scratch}/l").collect()]) == before_l
    assert normalise([tuple(r) for r in M.current_predictions(spark, f"{scratch}/p").collect()]) == before_p
    M.compact_labels(spark, f"{scratch}/l")
    assert normalise([tuple(r) for r in M.current_labels(spark, f"{scratch}/l").collect()]) == before_l


def test_a_stopped_batch_write_is_completed(spark, odd, scratch):
    df = spark.read.parquet(f"{odd}/observations.parquet")
    df.write.parquet(f"{scratch}/source")
    # What a stop during the first batch leaves: some rows, no success marker. Made up for the test.
    O.dedupe_observations(df).limit(3).write.parquet(f"{scratch}/table/batch=0/{ATTEMPT}=0")
    os.remove(f"{scratch}/table/batch=0/{ATTEMPT}=0/_SUCCESS")
    got = S.ingest_observations(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck")
    assert normalise([tuple(r) for r in got.collect()]) == normalise(
        [tuple(r) for r in O.dedupe_observations(df).collect()])


def test_hours_ignore_the_session_zone(spark, odd, scratch):
    reply = spark.read.parquet(f"{odd}/endpoint_replies.parquet").limit(1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on New York clocks on this day.
        reply.withColumn("sent_at", F.lit("2026-03-08 02:30:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/source")
        got = S.reply_outcomes_hourly(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert str(got["window_start"]) == "2026-03-08 02:00:00"
