"""Jobs over the scoring client's call log, inbound requests and batch scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow import FEATURES
from petalflow.functions import json_values as J
from petalflow.operators import replies as Rp
from petalflow.operators import requests as Rq
from petalflow.operators.evaluation import (class_report, current_labels, latest_predictions, pair_counts,
                                            weighted_metrics)
from petalflow.operators.model import ForestSettings, fit_forest, model_labels
from petalflow.operators.observations import dedupe_observations
from petalflow.operators.runs import experiment_id, upsert_experiments
from petalflow.plans import training as Tr
from petalflow.plans.evaluation_jobs import AS_OF
from petalflow.plans.remote_scoring import process_replies
from petalflow.plans.run_jobs import merge_experiments
from petalflow.plans.storage import new_folder, read_written, write_once
from petalflow.sources.tables import Tables

DEFAULT_VERSION = "v2026.04"


def classify_failures(spark: SparkSession, folder: str) -> DataFrame:
    """An outcome code for every distinct reply."""
    return Rp.classify_failures(Tables(spark, folder).endpoint_replies)


def parse_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction lists of successful-status replies, or why extraction failed."""
    return Rp.parse_predictions(Tables(spark, folder).endpoint_replies)


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation with the prediction its batch received."""
    t = Tables(spark, folder)
    return Rp.attach_predictions(t.observations, t.endpoint_replies)


def unscored_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations without a prediction, with the reason."""
    t = Tables(spark, folder)
    return Rp.unscored_observations(Rp.attach_predictions(t.observations, t.endpoint_replies))


def reply_retry_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, final outcome and latency per batch."""
    return Rp.reply_retry_resolution(Tables(spark, folder).endpoint_replies)


def failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replies and rows per day and outcome code."""
    return Rp.failure_summary(Tables(spark, folder).endpoint_replies)


def redact_reply_secrets(spark: SparkSession, folder: str, token: str | None = None) -> DataFrame:
    """The reply log with the caller's secret token removed."""
    return Rp.redact_reply_secrets(Tables(spark, folder).endpoint_replies, token)


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily latency percentiles."""
    return Rp.latency_percentiles(Tables(spark, folder).endpoint_replies)


def process_endpoint_replies(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Classify, extract, attach and store the call log; batches and rows per final code."""
    t = Tables(spark, folder)
    return process_replies(t.observations, t.endpoint_replies,
                           store or new_folder(spark, "process_endpoint_replies"))


def encode_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded request payloads of the distinct observations."""
    return Rq.encode_batches(Tables(spark, folder).observations)


def decode_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of received request bodies, malformed requests rejected."""
    return Rq.decode_batches(Tables(spark, folder).inbound_requests)


def signature_drift_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per client and day that match, break or miss the signature."""
    return Rq.signature_drift_requests(Tables(spark, folder).inbound_requests)


def _trained(spark: SparkSession, folder: str, dataset_version: str, job: str,
             verify: bool = False) -> Tr.TrainingRun:
    store = new_folder(spark, job)
    return Tr.train_and_evaluate(Tables(spark, folder).specimens, dataset_version, store,
                                 verify=verify)


def train_and_evaluate(spark: SparkSession, folder: str,
                       dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """The whole training flow on one version; its eight split metrics."""
    return _trained(spark, folder, dataset_version, "train_and_evaluate", verify=True).metrics


def train_per_dataset_version(spark: SparkSession, folder: str) -> DataFrame:
    """The training flow for every version, with each version's outcome."""
    return Tr.train_per_dataset_version(Tables(spark, folder).specimens,
                                        new_folder(spark, "train_per_dataset_version"))


def seed_sensitivity(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """Held-out scores of one version under seeds 1 to 10."""
    return Tr.seed_sensitivity(Tables(spark, folder).specimens, dataset_version)


def train_forest(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """Fit the forest on one version's train rows; describe it by feature importance."""
    run = _trained(spark, folder, dataset_version, "train_forest")
    forest = run.model.stages[2]
    importances = forest.featureImportances.toArray().tolist()
    nodes = sum(t.numNodes for t in forest.trees)
    rows = [(run.run_id, f, float(importances[i]), forest.getNumTrees, forest.getMaxDepth(), nodes,
             ",".join(model_labels(run.model))) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "run_id string, feature string, importance double, trees int, "
                                       "max_depth int, total_nodes long, classes string")


def feature_importance_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Which measurements carry each dataset version: feature importances of one forest per version."""
    return Tr.feature_importance_by_version(Tables(spark, folder).specimens,
                                            new_folder(spark, "feature_importance_by_version"))


def tune_forest_runs(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION,
                     experiment: str = "/Shared/flora/forest-depth") -> DataFrame:
    """Four forest settings trained as runs of one experiment and ranked by test weighted F1."""
    store = new_folder(spark, "tune_forest_runs")
    known = merge_experiments(upsert_experiments(Tables(spark, folder).experiment_requests), f"{store}/experiments")
    if not known.where(F.col("experiment_name") == experiment).limit(1).count():
        new = spark.createDataFrame([(experiment, None, None)], "experiment_name string, artifact_location string, "
                                                                "created_at timestamp_ntz")
        known = merge_experiments(new.withColumn("experiment_id", experiment_id(F.col("experiment_name"))),
                                  f"{store}/experiments")
    home = known.where(F.col("experiment_name") == experiment).first()
    grid = [ForestSettings(n_estimators=trees, max_depth=depth) for trees in (50, 100) for depth in (4, 8)]
    tags = {"model_type": "RandomForestClassifier", "project_version": "1.0.0", "author": "unknown",
            "purpose": "baseline-classification"}
    runs = Tr.tune_forest(Tables(spark, folder).specimens, dataset_version, store, grid, experiment, tags)
    rows = [(int(run.params["n_estimators"]), int(run.params["max_depth"]), home["experiment_id"],
             home["artifact_location"], run.params, run.tags, run.metric_values, rank + 1)
            for rank, run in enumerate(runs)]
    return spark.createDataFrame(rows, "n_estimators int, max_depth int, experiment_id string, artifact_location string, "
                                       "params map<string,string>, tags map<string,string>, metrics map<string,double>, "
                                       "rank int")


def challenge_served_models(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Does a forest trained on field labels known at `as_of` beat each deployed model on later ones?"""
    t, store = Tables(spark, folder), new_folder(spark, "challenge_served_models")
    known = current_labels(t.ground_truth, as_of).select("obs_id", F.col("species").alias("known"))
    labels = current_labels(t.ground_truth).select("obs_id", F.col("species").alias("actual")).join(known, "obs_id", "left")
    rows = dedupe_observations(t.observations).where(Tr.scorable()).select("obs_id", *FEATURES).join(labels, "obs_id")
    write_once(rows, f"{store}/labelled")
    rows = read_written(spark, f"{store}/labelled")
    train = rows.where(F.col("known").isNotNull()).select(F.col("obs_id").alias("id"), *FEATURES,
                                                          F.col("known").alias("species"))
    model = fit_forest(train)
    model.write().save(f"{store}/model")
    later = Tr.predict(model, rows.where(F.col("known").isNull()).drop("known"), "challenger")
    served = latest_predictions(t.served_predictions).select("run_id", "obs_id", "predicted")
    pairs = served.join(later.select("obs_id", "actual", "challenger"), "obs_id")
    both = pairs.select("run_id", "actual", F.explode(F.create_map(
        F.lit("served"), "predicted", F.lit("new"), "challenger")).alias("model", "predicted"))
    counts = pair_counts(both, ["run_id", "model"])
    scores = weighted_metrics(class_report(counts, ["run_id", "model"]), ["run_id", "model"])
    sizes = counts.where(F.col("model") == "new").groupBy("run_id").agg(F.sum("n").alias("test_rows"))
    return (scores.groupBy("run_id").pivot("model", ["served", "new"]).agg(F.first("f1_weighted")).join(sizes, "run_id")
            .select("run_id", F.lit(train.count()).cast("long").alias("train_rows"), "test_rows",
                    F.col("served").alias("served_f1_weighted"), F.col("new").alias("new_f1_weighted"),
                    (F.col("new") > F.col("served")).alias("new_is_better")))


def predict_labels(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """One predicted label per held-out row."""
    return Tr.test_predictions(_trained(spark, folder, dataset_version, "predict_labels"))


def split_metrics(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """train_* and test_* accuracy and weighted metrics."""
    return Tr.named_split_metrics(_trained(spark, folder, dataset_version, "split_metrics"))


def reload_and_verify(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """Reload the saved model and count disagreements on every test row."""
    return Tr.reload_check(_trained(spark, folder, dataset_version, "reload_and_verify", verify=True))


def save_model_with_signature(spark: SparkSession, folder: str,
                              dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """The stored input and output signature of a saved model."""
    return Tr.signature_table(_trained(spark, folder, dataset_version, "save_model_with_signature"))


def _model(spark: SparkSession, folder: str, dataset_version: str, job: str, model_path: str | None):
    """The model saved at `model_path`, or a newly trained and saved one when no path is given."""
    return Tr.load_model(model_path or _trained(spark, folder, dataset_version, job).model_path)


def batch_score_observations(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION,
                             store: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score every distinct observation with a saved model; write and return the scores."""
    model = _model(spark, folder, dataset_version, "batch_score_observations", model_path)
    first = dedupe_observations(Tables(spark, folder).observations)
    scored = Tr.score_rows(model, first, ["obs_id", "station"])
    target = f"{store or new_folder(spark, 'batch_score_observations')}/scored_observations"
    write_once(scored, target)
    return read_written(spark, target)


def _numeric(e) -> F.Column:
    return F.schema_of_variant(e).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")


def score_requests(model, inbound_requests: DataFrame) -> DataFrame:
    """Serve received requests: one row per decoded row with its status and predicted label.

    An 'ok' request whose columns equal the signature has each row scored
    ('scored' when all four cells are JSON numbers, else 'unscorable'); other
    'ok' requests give 'signature_mismatch' per row; malformed requests keep
    their decode status. predicted is non-null exactly for 'scored' rows.
    """
    req = Rq.decoded_requests(inbound_requests)
    matches = (F.col("status") == "ok") & (F.col("columns") == F.array(*[F.lit(c) for c in FEATURES]))
    rows = req.select("request_id", "status", matches.alias("_match"),
                      F.posexplode_outer(F.when(F.col("status") == "ok", F.col("data")))
                      .alias("row_index", "_row"))
    cells = rows.withColumn("_cells", J.as_array(F.col("_row"))).withColumn(
        "_numeric", F.coalesce(F.forall("_cells", _numeric), F.lit(False)))
    values = [F.when(F.col("_numeric"), F.try_variant_get(F.col("_cells")[i], "$", "double")).alias(f)
              for i, f in enumerate(FEATURES)]
    staged = cells.select("request_id", F.col("row_index").cast("int").alias("row_index"), "status",
                          "_match", "_numeric", *values)
    scorable = F.col("_match") & F.col("row_index").isNotNull() & F.col("_numeric")
    scored = Tr.predict(model, staged.where(scorable).select("request_id", "row_index", *FEATURES)).select(
        "request_id", "row_index", F.lit("scored").alias("status"), F.col("prediction").alias("predicted"))
    others = staged.where(~scorable).select(
        "request_id", "row_index",
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.col("_match"), "signature_mismatch")
        .when(F.col("row_index").isNull(), F.col("status"))
        .otherwise("unscorable").alias("status"),
        F.lit(None).cast("string").alias("predicted"))
    return scored.unionByName(others)


def score_inbound_requests(spark: SparkSession, folder: str,
                           dataset_version: str = DEFAULT_VERSION, model_path: str | None = None) -> DataFrame:
    """Decode received requests, hold them to the signature and predict each valid row."""
    model = _model(spark, folder, dataset_version, "score_inbound_requests", model_path)
    return score_requests(model, Tables(spark, folder).inbound_requests)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; tests compare each job with its statement.
CODED_SQL = """
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM endpoint_replies ORDER BY reply_id),
coded AS (
  SELECT *, CASE
    WHEN transport_error IS NOT NULL THEN
      CASE WHEN split_part(transport_error, ':', 1) IN ('timeout', 'connection', 'network')
           THEN split_part(transport_error, ':', 1) ELSE 'network' END
    WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN
      CASE status WHEN 400 THEN 'bad_request' WHEN 401 THEN 'unauthenticated' WHEN 403 THEN 'forbidden'
                  WHEN 404 THEN 'not_found' WHEN 429 THEN 'rate_limited' WHEN 500 THEN 'server_error'
                  WHEN 503 THEN 'unavailable' ELSE 'http_other' END
    WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
    WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.predictions') THEN 'missing_predictions'
    WHEN json_type(body, '$.predictions') <> 'ARRAY' THEN 'not_a_list'
    WHEN json_array_length(body, '$.predictions') <> len(row_ids) THEN 'count_mismatch'
    ELSE 'ok' END AS code
  FROM r),
deciding AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, sent_at DESC, reply_id) AS rn
    FROM coded) WHERE rn = 1),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at, station NULLS FIRST,
      sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST, petal_length_cm NULLS FIRST,
      petal_width_cm NULLS FIRST) AS rn
    FROM observations) WHERE rn = 1),
sent AS (
  SELECT obs_id, prediction, code FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY sent_at DESC, batch_id) AS rn FROM (
      SELECT batch_id, sent_at, code, unnest(row_ids) AS obs_id,
             CASE WHEN code = 'ok' THEN unnest(json_extract_string(body, '$.predictions[*]')) END
               AS prediction
      FROM deciding WHERE code = 'ok'
      UNION ALL
      SELECT batch_id, sent_at, code, unnest(row_ids), NULL FROM deciding WHERE code <> 'ok'))
  WHERE rn = 1),
attached AS (SELECT f.*, s.prediction, s.code FROM firsts f LEFT JOIN sent s USING (obs_id))
"""

CLASSIFY_FAILURES_SQL = CODED_SQL + "SELECT reply_id, batch_id, attempt, code FROM coded"

PARSE_PREDICTIONS_SQL = CODED_SQL + """
SELECT reply_id, code,
       CASE WHEN code IN ('ok', 'count_mismatch') THEN json_array_length(body, '$.predictions')::INTEGER END
         AS n_predictions,
       CASE WHEN code IN ('ok', 'count_mismatch') THEN json_extract_string(body, '$.predictions[*]') END
         AS predictions
FROM coded WHERE status BETWEEN 200 AND 299
"""

FAILURE_SUMMARY_SQL = CODED_SQL + """
SELECT sent_at::DATE AS day, code, count(*)::BIGINT AS replies, sum(len(row_ids))::BIGINT AS rows
FROM coded GROUP BY ALL
"""

REPLY_RETRY_RESOLUTION_SQL = CODED_SQL + """
SELECT c.batch_id, count(*)::BIGINT AS attempts, max(c.attempt) AS final_attempt,
       any_value(d.code) AS final_code, min(c.attempt) FILTER (WHERE c.code = 'ok') AS first_ok_attempt,
       sum(c.latency_ms) AS total_latency_ms
FROM coded c JOIN deciding d USING (batch_id) GROUP BY c.batch_id
"""

ATTACH_PREDICTIONS_SQL = CODED_SQL + "SELECT * FROM attached"

UNSCORED_OBSERVATIONS_SQL = CODED_SQL + """
SELECT obs_id, station, received_at, coalesce(code, 'never_sent') AS reason
FROM attached WHERE code IS NULL OR code <> 'ok'
"""

PROCESS_ENDPOINT_REPLIES_SQL = CODED_SQL + """
SELECT code, count(*)::BIGINT AS batches, sum(len(row_ids))::BIGINT AS rows FROM deciding GROUP BY code
"""

REDACT_REPLY_SECRETS_SQL = CODED_SQL + """
SELECT reply_id, regexp_replace(body, 'tkn-[0-9a-f]{16}', '[REDACTED]', 'g') AS body,
       regexp_replace(transport_error, 'tkn-[0-9a-f]{16}', '[REDACTED]', 'g') AS transport_error,
       coalesce(regexp_matches(body, 'tkn-[0-9a-f]{16}'), false)
         OR coalesce(regexp_matches(transport_error, 'tkn-[0-9a-f]{16}'), false) AS redacted
FROM coded
"""

SIGNATURE_DRIFT_REQUESTS_SQL = """
WITH v AS (
  SELECT client, received_at::DATE AS day,
         CASE WHEN json_valid(body) THEN body END AS doc FROM inbound_requests),
d AS (
  SELECT client, day, doc,
    CASE
      WHEN doc IS NULL OR coalesce(json_type(doc, '$.dataframe_split.columns'), '') <> 'ARRAY'
           OR coalesce(json_type(doc, '$.dataframe_split.data'), '') <> 'ARRAY' THEN 'invalid_json'
      WHEN json_array_length(doc, '$.dataframe_split.columns') = 0 THEN 'no_columns'
      WHEN list_bool_or(list_transform(json_extract(doc, '$.dataframe_split.data[*]'),
             lambda r: json_type(r) <> 'ARRAY' OR json_array_length(r)
                  <> json_array_length(doc, '$.dataframe_split.columns'))) THEN 'ragged_row'
      ELSE 'ok' END AS status
  FROM v),
o AS (
  SELECT client, day, status,
         CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.dataframe_split.columns[*]') = [
           'sepal_length_cm', 'sepal_width_cm', 'petal_length_cm', 'petal_width_cm'] END AS matches,
         CASE WHEN status = 'ok' THEN json_array_length(doc, '$.dataframe_split.data') END AS n
  FROM d)
SELECT client, day, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE matches)::BIGINT AS matching,
  count(*) FILTER (WHERE NOT matches)::BIGINT AS mismatched,
  count(*) FILTER (WHERE status = 'invalid_json')::BIGINT AS invalid_json,
  count(*) FILTER (WHERE status = 'no_columns')::BIGINT AS no_columns,
  count(*) FILTER (WHERE status = 'ragged_row')::BIGINT AS ragged_row,
  coalesce(sum(n), 0)::BIGINT AS rows
FROM o GROUP BY ALL
"""

DECODE_BATCHES_SQL = """
WITH v AS (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS doc FROM inbound_requests),
d AS (
  SELECT request_id, doc,
    CASE
      WHEN doc IS NULL OR coalesce(json_type(doc, '$.dataframe_split.columns'), '') <> 'ARRAY'
           OR coalesce(json_type(doc, '$.dataframe_split.data'), '') <> 'ARRAY' THEN 'invalid_json'
      WHEN json_array_length(doc, '$.dataframe_split.columns') = 0 THEN 'no_columns'
      WHEN list_bool_or(list_transform(json_extract(doc, '$.dataframe_split.data[*]'),
             lambda r: json_type(r) <> 'ARRAY' OR json_array_length(r)
                  <> json_array_length(doc, '$.dataframe_split.columns'))) THEN 'ragged_row'
      ELSE 'ok' END AS status
  FROM v),
ok AS (
  SELECT request_id, status, json_extract_string(doc, '$.dataframe_split.columns[*]') AS cols,
         json_extract(doc, '$.dataframe_split.data[*]') AS rows
  FROM d WHERE status = 'ok')
SELECT request_id, status, (i - 1)::INTEGER AS row_index,
       map_from_entries(list_zip(cols, json_extract_string(rows[i], '$[*]'))) AS cells
FROM (SELECT *, unnest(generate_series(1, len(rows))) AS i FROM ok)
UNION ALL
SELECT request_id, status, NULL, NULL FROM d WHERE status <> 'ok'
UNION ALL
SELECT request_id, status, NULL, NULL FROM ok WHERE len(rows) = 0
"""
