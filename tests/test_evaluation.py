"""Metrics on a hand-worked table: ten (actual, predicted) pairs over labels a, b, c and d."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petalflow.operators import evaluation as E

PAIRS = ([("a", "a")] * 3 + [("a", "b")] + [("b", "b")] * 2 + [("b", "a"), ("b", "d")] +
         [("c", "b")] * 2)


@pytest.fixture()
def counts(spark):
    df = spark.createDataFrame(PAIRS, "actual string, predicted string").withColumn("run_id", F.lit("r"))
    return E.pair_counts(df)


def test_class_report(counts):
    got = {r["label"]: (round(r["precision"], 6), round(r["recall"], 6), round(r["f1"], 6), r["support"])
           for r in E.class_report(counts).collect()}
    assert got == {"a": (0.75, 0.75, 0.75, 4), "b": (0.4, 0.5, 0.444444, 4), "c": (0.0, 0.0, 0.0, 2),
                   "d": (0.0, 0.0, 0.0, 0)}


def test_summary_rows(counts):
    got = {r["row_name"]: (r["precision"], r["recall"], round(r["f1"], 6), r["support"])
           for r in E.report_summary(counts).collect()}
    assert got["accuracy"] == (None, None, 0.5, 10)
    macro = got["macro avg"]
    assert (round(macro[0], 6), round(macro[1], 6), macro[2]) == (0.2875, 0.3125, 0.298611)
    weighted = got["weighted avg"]
    assert (round(weighted[0], 6), round(weighted[1], 6), weighted[2]) == (0.46, 0.5, 0.477778)


def test_weighted_recall_equals_accuracy(counts):
    w = E.weighted_metrics(E.class_report(counts)).first()
    a = E.accuracy(counts).first()
    assert w["recall_weighted"] == pytest.approx(a["accuracy"])


def test_confusion_matrix_covers_actual_classes_only(counts):
    cells = {(r["actual"], r["predicted"]): r["n"] for r in E.confusion_matrix(counts).collect()}
    assert len(cells) == 9
    assert cells[("a", "a")] == 3 and cells[("c", "c")] == 0
    assert sum(cells.values()) == 9  # the (b, d) pair falls outside the class list


def test_top_confusions_ties_by_label(counts):
    rows = [(r["rank"], r["actual"], r["predicted"], r["n"]) for r in
            E.top_confusions(counts).orderBy("rank").collect()]
    assert rows == [(1, "c", "b", 2), (2, "a", "b", 1), (3, "b", "a", 1)]


def test_latest_prediction_and_label_pick_ties_by_text(spark):
    preds = spark.createDataFrame(
        [(1, 10, "r", "b", "2026-03-01 00:00:00"), (2, 10, "r", "a", "2026-03-01 00:00:00"),
         (3, 10, "r", None, "2026-03-02 00:00:00"), (4, 11, "r", "c", "2026-03-01 00:00:00")],
        "pred_id long, obs_id long, run_id string, predicted string, scored_at string"
    ).withColumn("scored_at", F.col("scored_at").cast("timestamp_ntz"))
    labels = spark.createDataFrame(
        [(10, "z", "2026-04-01 00:00:00", "x"), (10, "a", "2026-04-01 00:00:00", "y"),
         (10, None, "2026-05-01 00:00:00", "y")],
        "obs_id long, species string, labelled_at string, labeller string"
    ).withColumn("labelled_at", F.col("labelled_at").cast("timestamp_ntz"))
    latest = {r["obs_id"]: r["predicted"] for r in E.latest_predictions(preds).collect()}
    assert latest == {10: "a", 11: "c"}
    pairs = E.prediction_pairs(preds, labels).collect()
    assert [(r["obs_id"], r["actual"], r["predicted"]) for r in pairs] == [(10, "a", "a")]


def test_stored_reports_rerun_replaces_without_doubling(spark, odd, scratch):
    from petalflow.plans import evaluation_jobs
    first = sorted(tuple(r) for r in evaluation_jobs.evaluation_reports(spark, odd, scratch).collect())
    again = sorted(tuple(r) for r in evaluation_jobs.evaluation_reports(spark, odd, scratch).collect())
    assert first == again
    assert evaluation_jobs.latest_reports(spark, scratch, "confusion_matrix").count() == \
        sum(r[2] for r in first)
