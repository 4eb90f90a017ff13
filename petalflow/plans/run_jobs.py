"""Jobs over the run-tracking log: run records, experiments and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalflow.operators import evaluation as E
from petalflow.operators import runs as R
from petalflow.plans.storage import create_once, finished, make_folder, new_folder, new_part, read_written, write_once
from petalflow.sources.tables import Tables


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.record_runs(Tables(spark, folder).tracking_log)


def stored_runs(spark: SparkSession, table: str) -> DataFrame:
    """The runs table: of each run, the record written last."""
    records = read_written(spark, table, "written=*")
    newest = records.groupBy("run_id").agg(F.max("written").alias("written"))
    return records.join(newest, ["run_id", "written"]).drop("written")


def append_new_runs(runs: DataFrame, table: str) -> int:
    """Write runs that the runs table lacks, or holds as not ended yet; returns how many were written."""
    spark = runs.sparkSession
    new = runs
    if finished(spark, f"{table}/written=*"):
        known = stored_runs(spark, table).select("run_id", F.col("ended_at").alias("_ended"), F.lit(True).alias("_known"))
        new = (runs.join(known, "run_id", "left")
               .where(F.col("_known").isNull() | (F.col("_ended").isNull() & F.col("ended_at").isNotNull()))
               .drop("_ended", "_known"))
    new = new.cache()
    added = new.count()
    if added or not finished(spark, f"{table}/written=*"):
        write_once(new, f"{table}/{new_part('written')}")
    new.unpersist()
    return added


def record_runs(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Fold tracking events into run records and add new or newly ended ones to the runs table."""
    target = table or f"{new_folder(spark, 'record_runs')}/runs"
    append_new_runs(_runs(spark, folder), target)
    return stored_runs(spark, target)


_TIME = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
EXPERIMENT_SCHEMA = "experiment_name string, experiment_id string, artifact_location string, created_at timestamp_ntz"


def merge_experiments(experiments: DataFrame, table: str) -> DataFrame:
    """Add experiments with new names to the table; existing rows never change.

    Each experiment is one small file named by its id and created only if absent,
    so of several writers that don't see each other one creates it. People name
    experiments, so there are few, and the driver writes those that are new.
    """
    spark = experiments.sparkSession
    make_folder(spark, table)
    new = (experiments.select(*T.StructType.fromDDL(EXPERIMENT_SCHEMA).names)
           .join(stored_experiments(spark, table), "experiment_name", "left_anti"))
    for row in new.select("experiment_id", F.to_json(F.struct("*"), _TIME).alias("json")).toLocalIterator():
        create_once(spark, f"{table}/{row['experiment_id']}.json", row["json"])
    return stored_experiments(spark, table)


def stored_experiments(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.options(**_TIME).schema(EXPERIMENT_SCHEMA).json(table)


def upsert_experiments(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Get-or-create experiments by name; report each with its request count."""
    target = table or f"{new_folder(spark, 'upsert_experiments')}/experiments"
    requests = Tables(spark, folder).experiment_requests
    latest = R.upsert_experiments(requests)
    stored = merge_experiments(latest, target)
    counts = requests.groupBy("experiment_name").agg(F.count(F.lit(1)).alias("requests"))
    return stored.join(counts, "experiment_name", "left").select(
        "experiment_name", "experiment_id", "artifact_location", "created_at",
        F.coalesce("requests", F.lit(0)).alias("requests"))


def primary_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Each finished run's headline score under its tagged primary metric."""
    return R.primary_metric(_runs(spark, folder))


def compare_runs(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top runs per experiment, dataset version and metric."""
    return R.compare_runs(R.primary_metric(_runs(spark, folder)), k)


def run_param_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters that changed from the previous run of each experiment."""
    return R.run_param_changes(_runs(spark, folder))


def metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Test weighted F1 per experiment over time with the best so far."""
    return R.metric_trend(_runs(spark, folder))


def experiment_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per experiment and dataset version by outcome."""
    return R.experiment_run_counts(_runs(spark, folder))


def rerun_reproducibility(spark: SparkSession, folder: str) -> DataFrame:
    """Configurations that were run several times, and whether their metrics agree."""
    return R.rerun_reproducibility(_runs(spark, folder))


def recorded_vs_live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each deployed model's recorded test metrics beside those on live observations."""
    t = Tables(spark, folder)
    counts = E.pair_counts(E.prediction_pairs(t.served_predictions, t.ground_truth))
    live = E.accuracy(counts).join(E.weighted_metrics(E.class_report(counts)), "run_id")
    names = ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted"]
    recorded = _runs(spark, folder).select("run_id", "metrics")
    return (live.unpivot(["run_id", "pairs"], names, "metric", "live").join(recorded, "run_id", "left")
            .select("run_id", "metric", "pairs", F.try_element_at("metrics", F.concat(F.lit("test_"), "metric"))
                    .alias("recorded"), "live"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; tests compare each job with its statement.
RUNS_SQL = """
WITH log AS (SELECT DISTINCT * FROM tracking_log),
base AS (SELECT run_id, min(experiment_name) AS experiment_name, min(logged_at) AS started_at
         FROM log GROUP BY run_id),
st AS (SELECT run_id, value AS status FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, value) AS rn
  FROM log WHERE kind = 'status') WHERE rn = 1),
en AS (SELECT run_id, max(logged_at) AS ended_at FROM log
       WHERE kind = 'status' AND value IN ('FINISHED', 'FAILED') GROUP BY run_id),
pv AS (SELECT run_id, kind, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, kind, key ORDER BY logged_at DESC, value) AS rn
  FROM log WHERE kind IN ('param', 'tag')) WHERE rn = 1),
mv AS (SELECT run_id, key, metric_value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, metric_value DESC) AS rn
  FROM log WHERE kind = 'metric') WHERE rn = 1),
pm AS (SELECT run_id, map_from_entries(list((key, value))) AS params FROM pv WHERE kind = 'param'
       GROUP BY run_id),
tm AS (SELECT run_id, map_from_entries(list((key, value))) AS tags FROM pv WHERE kind = 'tag'
       GROUP BY run_id),
mm AS (SELECT run_id, map_from_entries(list((key, metric_value))) AS metrics FROM mv GROUP BY run_id),
mu AS (SELECT run_id, value AS model_uri FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, value) AS rn
  FROM log WHERE kind = 'artifact' AND key = 'model_uri') WHERE rn = 1),
runs AS (
  SELECT b.run_id, b.experiment_name, st.status,
         coalesce(pm.params, map_from_entries([]::STRUCT(k VARCHAR, v VARCHAR)[])) AS params,
         coalesce(tm.tags, map_from_entries([]::STRUCT(k VARCHAR, v VARCHAR)[])) AS tags,
         coalesce(mm.metrics, map_from_entries([]::STRUCT(k VARCHAR, v DOUBLE)[])) AS metrics,
         mu.model_uri, b.started_at, en.ended_at
  FROM base b LEFT JOIN st USING (run_id) LEFT JOIN en USING (run_id) LEFT JOIN pm USING (run_id)
  LEFT JOIN tm USING (run_id) LEFT JOIN mm USING (run_id) LEFT JOIN mu USING (run_id)),
pmx AS (
  SELECT run_id, experiment_name, params['dataset_version'] AS dataset_version,
         tags['primary_metric'] AS metric_name,
         coalesce(tags['primary_metric'] IN ('test_accuracy', 'test_f1_weighted'), false) AS valid,
         CASE WHEN coalesce(tags['primary_metric'] IN ('test_accuracy', 'test_f1_weighted'), false)
              THEN metrics[tags['primary_metric']] END AS value,
         model_uri
  FROM runs WHERE status = 'FINISHED')
"""

RECORD_RUNS_SQL = RUNS_SQL + "SELECT * FROM runs"

PRIMARY_METRIC_SQL = RUNS_SQL + "SELECT * FROM pmx"

COMPARE_RUNS_SQL = RUNS_SQL + """
SELECT experiment_name, dataset_version, metric_name, rank::INTEGER AS rank, run_id, value, model_uri FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name, dataset_version, metric_name
                               ORDER BY value DESC, run_id) AS rank
  FROM pmx WHERE valid AND value IS NOT NULL) WHERE rank <= 3
"""

METRIC_TREND_SQL = RUNS_SQL + """
SELECT experiment_name, row_number() OVER w::INTEGER AS seq, run_id, started_at, value,
       max(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       coalesce(value > max(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
         AS is_new_best
FROM (SELECT *, metrics['test_f1_weighted'] AS value FROM runs WHERE status = 'FINISHED')
WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY experiment_name ORDER BY started_at, run_id)
"""

EXPERIMENT_RUN_COUNTS_SQL = RUNS_SQL + """
SELECT experiment_name, params['dataset_version'] AS dataset_version, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'FINISHED')::BIGINT AS finished,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('FINISHED', 'FAILED'))::BIGINT AS open,
       max(started_at) AS last_started_at
FROM runs GROUP BY ALL
"""

RUN_PARAM_CHANGES_SQL = RUNS_SQL + """
, paired AS (
  SELECT run_id, params, lag(run_id) OVER w AS previous_run_id, lag(params) OVER w AS prev
  FROM runs WINDOW w AS (PARTITION BY experiment_name ORDER BY started_at, run_id)),
keys AS (
  SELECT run_id, previous_run_id, params, prev,
         unnest(list_distinct(map_keys(params) || map_keys(prev))) AS param
  FROM paired WHERE previous_run_id IS NOT NULL)
SELECT run_id, previous_run_id, param, prev[param] AS old_value, params[param] AS new_value
FROM keys WHERE prev[param] IS DISTINCT FROM params[param]
"""

UPSERT_EXPERIMENTS_SQL = """
SELECT experiment_name, NULLIF(artifact_location, '') AS artifact_location, requested_at AS created_at,
       requests::BIGINT AS requests FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY requested_at, request_seq) AS rn,
         count(*) OVER (PARTITION BY experiment_name) AS requests
  FROM experiment_requests) WHERE rn = 1
"""

RERUN_REPRODUCIBILITY_SQL = RUNS_SQL + """
SELECT params['dataset_version'] AS dataset_version, tags['project_version'] AS project_version,
       params['n_estimators'] AS n_estimators, params['max_depth'] AS max_depth,
       params['random_state'] AS random_state, params['test_size'] AS test_size, count(*)::BIGINT AS runs,
       CASE WHEN count(*) > 1 THEN count(DISTINCT list_sort(map_entries(metrics))::VARCHAR) = 1 END AS reproducible,
       min(metrics['test_f1_weighted']) FILTER (WHERE NOT isnan(metrics['test_f1_weighted'])) AS min_f1,
       max(metrics['test_f1_weighted']) FILTER (WHERE NOT isnan(metrics['test_f1_weighted'])) AS max_f1
FROM runs WHERE status = 'FINISHED' GROUP BY ALL
"""
