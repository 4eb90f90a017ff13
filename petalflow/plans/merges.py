"""Upserts into keyed tables of current state.

A keyed table here is a folder of increments. Each increment holds, per key,
a partial state that combines associatively with any other (for labels: the
best row so far and a row count). Reading folds the increments per key, so
merging increments in any order or grouping gives the same table, an
increment only changes the keys it contains, and a replayed increment (same
id) is written only once.

Compaction keeps reads bounded without deleting anything: a snapshot under
`<table>/_snapshots/<id>` holds the folded state of the increments it lists
as covered, and readers fold the latest snapshot with the increments it does
not cover.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.functions.ordering import first_per_key, latest_first
from petalflow.plans.storage import finished, new_folder, read_attempts, read_written, write_once
from petalflow.sources.tables import Tables


def _increment_path(table: str, increment_id: str | None) -> str:
    return f"{table.rstrip('/')}/increment={increment_id or uuid.uuid4().hex}"


def _readable(spark: SparkSession, table: str) -> tuple[str | None, set[str], dict[str, str]]:
    """(latest snapshot, increments it covers, other finished increments), from one look at the table."""
    table = table.rstrip("/")
    increments = {path.rsplit("increment=", 1)[1]: attempt
                  for path, attempt in finished(spark, f"{table}/increment=*").items()}
    snapshots = sorted(path.rsplit("/", 1)[0] for path in finished(spark, f"{table}/_snapshots/*/covers"))
    if not snapshots:
        return None, set(), increments
    covered = {r["increment"] for r in read_written(spark, f"{snapshots[-1]}/covers").collect()}
    return snapshots[-1], covered, {name: path for name, path in increments.items() if name not in covered}


def _parts(spark: SparkSession, table: str, snapshot: str | None, increments: dict[str, str]) -> DataFrame:
    parts = []
    if increments:
        parts.append(read_attempts(spark, table.rstrip("/"), list(increments.values())).drop("increment"))
    if snapshot:
        parts.append(read_written(spark, f"{snapshot}/state"))
    if not parts:
        raise FileNotFoundError(f"{table} holds no increments")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def state_parts(spark: SparkSession, table: str) -> DataFrame:
    """The partial states to fold: the latest snapshot plus every increment it does not cover."""
    snapshot, _, increments = _readable(spark, table)
    return _parts(spark, table, snapshot, increments)


def compact(spark: SparkSession, table: str, fold: Callable[[DataFrame], DataFrame]) -> str:
    """Write a snapshot of the folded state of everything readable now; returns its folder.

    `fold` must map partial states to partial states of the same schema.
    The state and the covered list come from the same look at the table, so an
    increment that arrives meanwhile is in neither. The covered list is written
    last, so an interrupted compaction is ignored by readers. It holds one row
    per increment, not per key.
    """
    snapshot, covered, increments = _readable(spark, table)
    target = (f"{table.rstrip('/')}/_snapshots/"
              f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%fZ')}-{uuid.uuid4().hex[:6]}")
    write_once(fold(_parts(spark, table, snapshot, increments)), f"{target}/state")
    write_once(spark.createDataFrame([(c,) for c in sorted(covered | set(increments))], "increment string"),
               f"{target}/covers")
    return target


def label_state(ground_truth: DataFrame) -> DataFrame:
    """Per obs_id: the winning label row and the labelled row count."""
    rows = ground_truth.where(F.col("species").isNotNull())
    return first_per_key(rows, ["obs_id"],
                         [latest_first("labelled_at"), F.col("species"), F.col("labeller")],
                         ["species", "labelled_at", "labeller"],
                         [F.count(F.lit(1)).alias("label_rows")])


def merge_labels(increment: DataFrame, table: str, increment_id: str | None = None) -> None:
    """Upsert a batch of ground-truth rows into the current-label table."""
    write_once(label_state(increment), _increment_path(table, increment_id))


def fold_labels(parts: DataFrame) -> DataFrame:
    """Fold label partial states: best row per obs_id, labelled rows summed."""
    return first_per_key(parts, ["obs_id"],
                         [latest_first("labelled_at"), F.col("species"), F.col("labeller")],
                         ["species", "labelled_at", "labeller"],
                         [F.sum("label_rows").cast("long").alias("label_rows")])


def current_labels(spark: SparkSession, table: str) -> DataFrame:
    """The current-label table: one row per obs_id, latest label winning."""
    return fold_labels(state_parts(spark, table))


def compact_labels(spark: SparkSession, table: str) -> str:
    return compact(spark, table, fold_labels)


def prediction_state(served_predictions: DataFrame) -> DataFrame:
    """Per (run_id, obs_id, pred_id): the logged prediction, repeated log rows once."""
    rows = served_predictions.where(F.col("predicted").isNotNull())
    return first_per_key(rows, ["run_id", "obs_id", "pred_id"],
                         [latest_first("scored_at"), F.col("predicted")], ["predicted", "scored_at"])


def merge_predictions(increment: DataFrame, table: str, increment_id: str | None = None) -> None:
    """Upsert a batch of prediction-log rows into the latest-prediction table."""
    write_once(prediction_state(increment), _increment_path(table, increment_id))


def fold_prediction_log(parts: DataFrame) -> DataFrame:
    """Fold prediction partial states to one row per (run_id, obs_id, pred_id)."""
    return first_per_key(parts, ["run_id", "obs_id", "pred_id"],
                         [latest_first("scored_at"), F.col("predicted")], ["predicted", "scored_at"])


def current_predictions(spark: SparkSession, table: str) -> DataFrame:
    """One row per (run_id, obs_id): latest prediction and distinct times scored.

    Partial states keep pred_ids, so a log row repeated across increments is
    still counted once.
    """
    per_pred = fold_prediction_log(state_parts(spark, table))
    return first_per_key(per_pred, ["run_id", "obs_id"],
                         [latest_first("scored_at"), F.col("predicted"), F.col("pred_id")],
                         ["predicted", "scored_at", "pred_id"],
                         [F.count(F.lit(1)).alias("times_scored")])


def compact_predictions(spark: SparkSession, table: str) -> str:
    return compact(spark, table, fold_prediction_log)


def ground_truth_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the ground-truth table into a current-label table and return it."""
    target = table or f"{new_folder(spark, 'ground_truth_merge')}/current_labels"
    merge_labels(Tables(spark, folder).ground_truth, target)
    return current_labels(spark, target)


def current_predictions_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the prediction log into a latest-prediction table and return it."""
    target = table or f"{new_folder(spark, 'current_predictions_merge')}/current_predictions"
    merge_predictions(Tables(spark, folder).served_predictions, target)
    return current_predictions(spark, target)




# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; tests compare each job with its statement.
GROUND_TRUTH_MERGE_SQL = """
SELECT obs_id, species, labelled_at, labeller, label_rows::BIGINT AS label_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY labelled_at DESC, species, labeller) AS rn,
         count(*) OVER (PARTITION BY obs_id) AS label_rows
  FROM ground_truth WHERE species IS NOT NULL) WHERE rn = 1
"""

CURRENT_PREDICTIONS_MERGE_SQL = """
SELECT run_id, obs_id, predicted, scored_at, pred_id, times_scored::BIGINT AS times_scored FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, obs_id ORDER BY scored_at DESC, predicted, pred_id) AS rn,
         count(DISTINCT pred_id) OVER (PARTITION BY run_id, obs_id) AS times_scored
  FROM served_predictions WHERE predicted IS NOT NULL) WHERE rn = 1
"""
