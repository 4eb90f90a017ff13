"""Run records and the display grid of a confusion matrix."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from petalflow.operators import evaluation as E
from petalflow.operators import runs as R
from petalflow.operators import specimens
from petalflow.plans import evaluation_jobs, run_jobs

LOG = ("run_id string, experiment_name string, kind string, key string, value string, metric_value double, "
       "logged_at timestamp_ntz")


def _log(spark, *rows):
    return spark.createDataFrame([(run, "e", kind, key, value, metric, datetime(2026, 3, 1, hour))
                                  for run, kind, key, value, metric, hour in rows], LOG)


def test_a_run_that_ends_later_is_updated_once(spark, scratch):
    started = _log(spark, ("r1", "status", "start", "RUNNING", None, 1), ("r1", "param", "depth", "4", None, 1))
    ended = started.unionByName(_log(spark, ("r1", "status", "end", "FINISHED", None, 2),
                                     ("r1", "metric", "f1", None, 0.5, 2), ("r1", "metric", "f1", None, 0.7, 2),
                                     ("r2", "status", "start", "RUNNING", None, 3)))
    table = f"{scratch}/runs"
    assert run_jobs.append_new_runs(R.record_runs(started), table) == 1
    assert run_jobs.append_new_runs(R.record_runs(ended), table) == 2
    assert run_jobs.append_new_runs(R.record_runs(ended), table) == 0
    rows = {r["run_id"]: r for r in run_jobs.stored_runs(spark, table).collect()}
    assert len(rows) == 2 and rows["r1"]["status"] == "FINISHED"
    assert rows["r1"]["metrics"] == {"f1": 0.7} and rows["r1"]["params"] == {"depth": "4"}
    assert rows["r2"]["metrics"] == {} and rows["r2"]["ended_at"] is None


def test_run_records_need_one_scan(spark, odd, capsys):
    R.record_runs(spark.read.parquet(f"{odd}/tracking_log.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_experiments_are_created_once(spark, odd, scratch):
    first = run_jobs.upsert_experiments(spark, odd, f"{scratch}/experiments").count()
    assert run_jobs.upsert_experiments(spark, odd, f"{scratch}/experiments").count() == first


def test_grid_holds_the_matrix_even_for_labels_that_differ_in_case(spark, odd, scratch):
    grid = evaluation_jobs.confusion_grid(spark, odd)
    grid.write.parquet(f"{scratch}/grid")
    cells = {(r["run_id"], r["actual"], name[3:]): r[name] for r in grid.collect() for name in grid.columns[2:]
             if r[name] is not None}
    matrix = {(r["run_id"], r["actual"], r["predicted"]): r["n"]
              for r in evaluation_jobs.confusion_matrix(spark, odd).collect()}
    assert cells == matrix
    counts = spark.createDataFrame([("m", "a", "A", 2), ("m", "A", "A", 1)],
                                   "run_id string, actual string, predicted string, n long")
    assert E.confusion_grid(counts).columns == ["run_id", "actual", "01_A", "02_a"]


def test_signature_of_a_scoring_table(spark):
    # A made-up table: one feature missing, one as text, one with a NaN, and a column of its own.
    table = spark.createDataFrame([(1, "x", 1.0), (2, "y", float("nan"))],
                                  "obs_id long, sepal_length_cm string, petal_length_cm double")
    rows = {r["column_name"]: tuple(r)[1:] for r in specimens.check_signature(table).collect()}
    assert rows == {"sepal_length_cm": (True, True, False, 0), "petal_length_cm": (True, True, True, 1),
                    "sepal_width_cm": (True, False, None, None), "petal_width_cm": (True, False, None, None),
                    "obs_id": (False, True, None, 0)}


def test_live_metrics_beside_recorded_ones(spark, odd):
    rows = run_jobs.recorded_vs_live_metrics(spark, odd).collect()
    live = {(r["run_id"], r["metric"]): r["live"] for r in rows}
    assert len(rows) == 4 * len({r["run_id"] for r in rows})
    assert all(abs(live[run, "accuracy"] - live[run, "recall_weighted"]) < 1e-9 for run, _ in live)


def test_writers_that_do_not_see_each_other_create_one_experiment(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    from petalflow.operators.runs import experiment_id
    from petalflow.plans.run_jobs import merge_experiments, stored_experiments
    from petalflow.plans.storage import create_once

    table = f"{scratch}/experiments"
    rows = [spark.createDataFrame([("flowers", place)], "experiment_name string, artifact_location string")
            .withColumn("experiment_id", experiment_id(F.col("experiment_name")))
            .withColumn("created_at", F.lit("2026-03-01 12:00:00.5").cast("timestamp_ntz")) for place in "ab"]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda df: merge_experiments(df, table), rows))
    kept = stored_experiments(spark, table).collect()
    assert len(kept) == 1 and kept[0]["artifact_location"] in "ab"
    assert str(kept[0]["created_at"]) == "2026-03-01 12:00:00.500000"
    assert not create_once(spark, f"{table}/{kept[0]['experiment_id']}.json", "{}")
    assert merge_experiments(rows[0], table).collect() == kept
    assert merge_experiments(rows[0].limit(0), f"{scratch}/none").count() == 0
