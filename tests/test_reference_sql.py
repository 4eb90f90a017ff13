"""Every job with a fully stated result equals its reference SQL, on sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import importlib

import pytest

from compare import compare, duck

CASES = [
    ("plans.evaluation_jobs", "confusion_matrix", "CONFUSION_MATRIX_SQL"),
    ("plans.evaluation_jobs", "accuracy", "ACCURACY_SQL"),
    ("plans.evaluation_jobs", "class_report", "CLASS_REPORT_SQL"),
    ("plans.evaluation_jobs", "weighted_metrics", "WEIGHTED_METRICS_SQL"),
    ("plans.evaluation_jobs", "report_summary", "REPORT_SUMMARY_SQL"),
    ("plans.evaluation_jobs", "confusion_pairs_top", "CONFUSION_PAIRS_TOP_SQL"),
    ("plans.evaluation_jobs", "daily_model_quality", "DAILY_MODEL_QUALITY_SQL"),
    ("plans.evaluation_jobs", "station_accuracy", "STATION_ACCURACY_SQL"),
    ("plans.evaluation_jobs", "late_label_join", "LATE_LABEL_JOIN_SQL"),
    ("plans.evaluation_jobs", "evaluation_reports", "EVALUATION_REPORTS_SQL"),
    ("plans.merges", "ground_truth_merge", "GROUND_TRUTH_MERGE_SQL"),
    ("plans.merges", "current_predictions_merge", "CURRENT_PREDICTIONS_MERGE_SQL"),
    ("plans.observation_jobs", "prediction_mix_weekly", "PREDICTION_MIX_WEEKLY_SQL"),
    ("plans.observation_jobs", "approx_distinct_observations", "APPROX_DISTINCT_OBSERVATIONS_SQL"),
    ("plans.observation_jobs", "model_agreement", "MODEL_AGREEMENT_SQL"),
    ("plans.observation_jobs", "prediction_reference_check", "PREDICTION_REFERENCE_CHECK_SQL"),
    ("plans.observation_jobs", "dedupe_observations", "DEDUPE_OBSERVATIONS_SQL"),
    ("plans.observation_jobs", "observation_lateness", "OBSERVATION_LATENESS_SQL"),
    ("plans.observation_jobs", "feature_histogram", "FEATURE_HISTOGRAM_SQL"),
    ("plans.observation_jobs", "station_sessions", "STATION_SESSIONS_SQL"),
    ("plans.observation_jobs", "feature_drift_weekly", "FEATURE_DRIFT_WEEKLY_SQL"),
    ("plans.observation_jobs", "label_latency_weekly", "LABEL_LATENCY_WEEKLY_SQL"),
    ("plans.specimen_jobs", "quarantine_specimens", "QUARANTINE_SPECIMENS_SQL"),
    ("plans.specimen_jobs", "quarantine_summary", "QUARANTINE_SUMMARY_SQL"),
    ("plans.specimen_jobs", "split_quotas", "SPLIT_QUOTAS_SQL"),
    ("plans.specimen_jobs", "majority_baseline", "MAJORITY_BASELINE_SQL"),
    ("plans.specimen_jobs", "label_index", "LABEL_INDEX_SQL"),
    ("plans.specimen_jobs", "select_features", "SELECT_FEATURES_SQL"),
    ("plans.specimen_jobs", "preview", "PREVIEW_SQL"),
    ("plans.specimen_jobs", "dataset_summary", "DATASET_SUMMARY_SQL"),
    ("plans.specimen_jobs", "duplicate_id_report", "DUPLICATE_ID_REPORT_SQL"),
    ("plans.specimen_jobs", "label_variant_audit", "LABEL_VARIANT_AUDIT_SQL"),
    ("plans.specimen_jobs", "validate_table", "VALIDATE_TABLE_SQL"),
    ("plans.specimen_jobs", "null_profile", "NULL_PROFILE_SQL"),
    ("plans.specimen_jobs", "class_distribution", "CLASS_DISTRIBUTION_SQL"),
    ("plans.specimen_jobs", "feature_stats_per_class", "FEATURE_STATS_PER_CLASS_SQL"),
    ("plans.run_jobs", "record_runs", "RECORD_RUNS_SQL"),
    ("plans.run_jobs", "primary_metric", "PRIMARY_METRIC_SQL"),
    ("plans.run_jobs", "compare_runs", "COMPARE_RUNS_SQL"),
    ("plans.run_jobs", "run_param_changes", "RUN_PARAM_CHANGES_SQL"),
    ("plans.run_jobs", "metric_trend", "METRIC_TREND_SQL"),
    ("plans.run_jobs", "experiment_run_counts", "EXPERIMENT_RUN_COUNTS_SQL"),
    ("plans.run_jobs", "rerun_reproducibility", "RERUN_REPRODUCIBILITY_SQL"),
    ("plans.scoring_jobs", "classify_failures", "CLASSIFY_FAILURES_SQL"),
    ("plans.scoring_jobs", "parse_predictions", "PARSE_PREDICTIONS_SQL"),
    ("plans.scoring_jobs", "attach_predictions", "ATTACH_PREDICTIONS_SQL"),
    ("plans.scoring_jobs", "unscored_observations", "UNSCORED_OBSERVATIONS_SQL"),
    ("plans.scoring_jobs", "reply_retry_resolution", "REPLY_RETRY_RESOLUTION_SQL"),
    ("plans.scoring_jobs", "failure_summary", "FAILURE_SUMMARY_SQL"),
    ("plans.scoring_jobs", "redact_reply_secrets", "REDACT_REPLY_SECRETS_SQL"),
    ("plans.scoring_jobs", "process_endpoint_replies", "PROCESS_ENDPOINT_REPLIES_SQL"),
    ("plans.scoring_jobs", "signature_drift_requests", "SIGNATURE_DRIFT_REQUESTS_SQL"),
    ("plans.scoring_jobs", "decode_batches", "DECODE_BATCHES_SQL"),
    ("streaming.stream_jobs", "ingest_observations_stream", "INGEST_OBSERVATIONS_STREAM_SQL"),
    ("streaming.stream_jobs", "stream_prediction_counts", "STREAM_PREDICTION_COUNTS_SQL"),
    ("streaming.stream_jobs", "stream_reply_outcomes_hourly", "STREAM_REPLY_OUTCOMES_HOURLY_SQL"),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, folder_name, module, job, sql):
    folder = f"{data_dir}/{folder_name}"
    mod = importlib.import_module(f"petalflow.{module}")
    same, message = compare(getattr(mod, job)(spark, folder), duck(folder), getattr(mod, sql))
    assert same, message


def test_upsert_experiments_matches_sql_apart_from_open_id(spark, odd):
    from petalflow.plans import run_jobs
    df = run_jobs.upsert_experiments(spark, odd).drop("experiment_id")
    same, message = compare(df, duck(odd), run_jobs.UPSERT_EXPERIMENTS_SQL)
    assert same, message


@pytest.mark.parametrize("module,job,sql", [
    ("plans.observation_jobs", "observation_lateness", "OBSERVATION_LATENESS_SQL"),
    ("plans.observation_jobs", "station_sessions", "STATION_SESSIONS_SQL"),
    ("plans.evaluation_jobs", "late_label_join", "LATE_LABEL_JOIN_SQL"),
    ("streaming.stream_jobs", "stream_reply_outcomes_hourly", "STREAM_REPLY_OUTCOMES_HOURLY_SQL"),
], ids=lambda v: v if isinstance(v, str) and not v.endswith("SQL") and "." not in v else "")
def test_zone_free_under_a_daylight_saving_session_zone(spark, odd, module, job, sql):
    """Timestamps carry no zone: a session zone with DST jumps must not change any result."""
    mod = importlib.import_module(f"petalflow.{module}")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        same, message = compare(getattr(mod, job)(spark, odd), duck(odd), getattr(mod, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert same, message
