"""Jobs over delivered observations and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalflow.operators import evaluation as E
from petalflow.operators import observations as O
from petalflow.operators.specimens import clean_specimens
from petalflow.plans.specimen_jobs import STAGED_SQL
from petalflow.sources.tables import Tables


def dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observation: first delivery and delivery count."""
    return O.dedupe_observations(Tables(spark, folder).observations)


def station_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per station, split at gaps over thirty minutes."""
    return O.station_sessions(Tables(spark, folder).observations)


def observation_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per station and day."""
    return O.observation_lateness(Tables(spark, folder).observations)


def feature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """0.5 cm histograms of the scoring input's features."""
    return O.feature_histogram(Tables(spark, folder).observations)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate feature percentiles of the scoring input."""
    return O.approx_feature_quantiles(Tables(spark, folder).observations)


def approx_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct observations received per station and day."""
    return O.distinct_observations(Tables(spark, folder).observations)


def feature_drift_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly feature means of the scoring input against training data."""
    t = Tables(spark, folder)
    return O.feature_drift_weekly(t.observations, clean_specimens(t.specimens))


def prediction_mix_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of each predicted class per model."""
    return O.prediction_mix_weekly(Tables(spark, folder).served_predictions)


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement between every pair of deployed models."""
    return O.model_agreement(E.latest_predictions(Tables(spark, folder).served_predictions))


def label_latency_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of observation: how many observations got labels, and how fast."""
    t = Tables(spark, folder)
    return O.label_latency_weekly(t.observations, t.ground_truth)


def prediction_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references in the prediction log, per model."""
    t = Tables(spark, folder)
    return O.prediction_reference_check(t.served_predictions, t.observations, t.tracking_log)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; tests compare each job with its statement.
FIRSTS_SQL = """
WITH firsts AS (
  SELECT * EXCLUDE (rn), count(*) OVER (PARTITION BY obs_id) AS deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at, station NULLS FIRST,
      sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST, petal_length_cm NULLS FIRST,
      petal_width_cm NULLS FIRST) AS rn
    FROM observations) QUALIFY rn = 1)
"""

DEDUPE_OBSERVATIONS_SQL = FIRSTS_SQL + "SELECT * FROM firsts"

OBSERVATION_LATENESS_SQL = FIRSTS_SQL + """
SELECT station, observed_at::DATE AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000)::BIGINT AS late_rows,
       max((epoch_us(received_at) - epoch_us(observed_at)) / 1e6)::DOUBLE AS max_lateness_s
FROM firsts GROUP BY ALL
"""

FEATURE_HISTOGRAM_SQL = FIRSTS_SQL + """
SELECT feature, floor(value / 0.5::DOUBLE) * 0.5::DOUBLE AS bin_start, count(*)::BIGINT AS n
FROM (UNPIVOT (SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm FROM firsts)
      ON sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm INTO NAME feature VALUE value)
WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
GROUP BY ALL
"""

APPROX_DISTINCT_OBSERVATIONS_SQL = """
SELECT station, received_at::DATE AS day, count(DISTINCT obs_id)::BIGINT AS approx_obs
FROM observations GROUP BY ALL
"""

STATION_SESSIONS_SQL = FIRSTS_SQL + """
, gaps AS (
  SELECT station, observed_at,
         CASE WHEN lag(observed_at) OVER w IS NULL
                   OR epoch_us(observed_at) - epoch_us(lag(observed_at) OVER w) > 1800000000
              THEN 1 ELSE 0 END AS new
  FROM firsts WHERE station IS NOT NULL WINDOW w AS (PARTITION BY station ORDER BY observed_at)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY station ORDER BY observed_at
                                       ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT station, min(observed_at) AS session_start, max(observed_at) AS session_end,
       count(*)::BIGINT AS observations
FROM numbered GROUP BY station, session
"""

PREDICTION_MIX_WEEKLY_SQL = """
WITH p AS (SELECT DISTINCT ON (pred_id) * FROM served_predictions ORDER BY pred_id),
c AS (SELECT run_id, date_trunc('week', scored_at)::DATE AS week, predicted, count(*)::BIGINT AS n
      FROM p WHERE predicted IS NOT NULL GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY run_id, week) AS share FROM c
"""

MODEL_AGREEMENT_SQL = """
WITH lp AS (
  SELECT run_id, obs_id, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, obs_id ORDER BY scored_at DESC, predicted,
                                 pred_id) AS rn
    FROM served_predictions WHERE predicted IS NOT NULL) WHERE rn = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*)::BIGINT AS common,
       count(*) FILTER (WHERE a.predicted = b.predicted)::BIGINT AS agree,
       count(*) FILTER (WHERE a.predicted = b.predicted) / count(*) AS agreement
FROM lp a JOIN lp b ON a.obs_id = b.obs_id AND a.run_id < b.run_id GROUP BY ALL
"""

PREDICTION_REFERENCE_CHECK_SQL = """
WITH p AS (SELECT DISTINCT ON (pred_id) * FROM served_predictions ORDER BY pred_id)
SELECT run_id, count(*)::BIGINT AS predictions,
       count(*) FILTER (WHERE obs_id NOT IN (SELECT obs_id FROM observations))::BIGINT AS missing_obs,
       count(*) FILTER (WHERE predicted IS NULL)::BIGINT AS null_predicted,
       run_id IN (SELECT run_id FROM tracking_log) AS known_run
FROM p GROUP BY run_id
"""


def _drift_sql() -> str:
    return STAGED_SQL + """
, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at, station NULLS FIRST,
      sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST, petal_length_cm NULLS FIRST,
      petal_width_cm NULLS FIRST) AS rn
    FROM observations) WHERE rn = 1),
weekly AS (
  SELECT date_trunc('week', observed_at)::DATE AS week, feature, value
  FROM (UNPIVOT (SELECT observed_at, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm
                 FROM firsts)
        ON sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm INTO NAME feature VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
profile AS (
  SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_stddev
  FROM (UNPIVOT (SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm FROM clean)
        ON sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm INTO NAME feature VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value) GROUP BY feature)
SELECT week, feature, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       any_value(train_mean) AS train_mean, any_value(train_stddev) AS train_stddev,
       (avg(value) - any_value(train_mean)) / nullif(any_value(train_stddev), 0) AS z
FROM weekly LEFT JOIN profile USING (feature) GROUP BY week, feature
"""


FEATURE_DRIFT_WEEKLY_SQL = _drift_sql()

LABEL_LATENCY_WEEKLY_SQL = FIRSTS_SQL + """
, labels AS (SELECT obs_id, min(labelled_at) AS first_label FROM ground_truth
             WHERE species IS NOT NULL GROUP BY obs_id),
d AS (
  SELECT date_trunc('week', observed_at)::DATE AS week, first_label,
         (epoch_us(first_label) - epoch_us(observed_at)) / 3600000000.0 AS delay_h
  FROM firsts LEFT JOIN labels USING (obs_id))
SELECT week, count(*)::BIGINT AS observations, count(first_label)::BIGINT AS labelled,
       count(*) FILTER (WHERE delay_h <= 24)::BIGINT AS within_1d,
       count(*) FILTER (WHERE delay_h <= 168)::BIGINT AS within_7d,
       avg(delay_h)::DOUBLE AS mean_delay_h
FROM d GROUP BY week
"""
