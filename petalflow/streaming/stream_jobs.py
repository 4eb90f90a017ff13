"""Streaming jobs over a table folder, each run in fresh output and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalflow.plans import training as Tr
from petalflow.plans.storage import new_folder
from petalflow.sources.tables import Tables
from petalflow.streaming import jobs as S

DEFAULT_VERSION = "v2026.04"


def _source(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def ingest_observations_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the observations table into a deduplicated table keyed by obs_id."""
    out = new_folder(spark, "ingest_observations_stream")
    return S.ingest_observations(spark, _source(folder, "observations"), f"{out}/table",
                                 f"{out}/checkpoint")


def score_stream(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION,
                 model_path: str | None = None) -> DataFrame:
    """Score the observations stream with the model saved at `model_path`, or with a newly trained one."""
    out = new_folder(spark, "score_stream")
    if model_path is None:
        model_path = Tr.train_and_evaluate(Tables(spark, folder).specimens, dataset_version, f"{out}/training",
                                           verify=False).model_path
    return S.score_observations(spark, _source(folder, "observations"), model_path,
                                f"{out}/table", f"{out}/checkpoint")


def stream_reply_outcomes_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming outcome counts of endpoint replies per hour of sending."""
    out = new_folder(spark, "stream_reply_outcomes_hourly")
    return S.reply_outcomes_hourly(spark, _source(folder, "endpoint_replies"), f"{out}/table",
                                   f"{out}/checkpoint")


def stream_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming counts of predicted classes per model in ten-minute windows."""
    out = new_folder(spark, "stream_prediction_counts")
    return S.prediction_counts(spark, _source(folder, "served_predictions"), f"{out}/table",
                               f"{out}/checkpoint")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# the final result of each stream over the whole table.
INGEST_OBSERVATIONS_STREAM_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at, station NULLS FIRST,
    sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST, petal_length_cm NULLS FIRST,
    petal_width_cm NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY obs_id) AS deliveries
  FROM observations) WHERE rn = 1
"""

STREAM_PREDICTION_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, scored_at) AS window_start, run_id, predicted, count(*)::BIGINT AS n
FROM (SELECT DISTINCT ON (pred_id) * FROM served_predictions ORDER BY pred_id)
WHERE predicted IS NOT NULL GROUP BY ALL
"""

STREAM_REPLY_OUTCOMES_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM endpoint_replies ORDER BY reply_id)
SELECT date_trunc('hour', sent_at) AS window_start, CASE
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
    ELSE 'ok' END AS code, count(*)::BIGINT AS replies
FROM r GROUP BY ALL
"""
