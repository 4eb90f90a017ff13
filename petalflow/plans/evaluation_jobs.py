"""Model-quality jobs over the prediction log and ground truth of a table folder.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Pairs are each model's latest prediction per observation joined
to the observation's current label; labels are compared as exact text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.operators import evaluation as E
from petalflow.plans.storage import new_folder, new_part, read_written, write_once
from petalflow.sources.tables import Tables

AS_OF = datetime(2026, 7, 1)


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.prediction_pairs(t.served_predictions, t.ground_truth)


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return E.pair_counts(_pairs(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """K x K (actual, predicted) counts per model, zero cells included."""
    return E.confusion_matrix(_counts(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """pairs, correct and accuracy per model."""
    return E.accuracy(_counts(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model."""
    return E.class_report(_counts(spark, folder))


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per model."""
    return E.weighted_metrics(E.class_report(_counts(spark, folder)))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """accuracy, macro avg and weighted avg rows per model."""
    return E.report_summary(_counts(spark, folder))


def confusion_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The confusion matrix as a K x K display table per model."""
    return E.confusion_grid(_counts(spark, folder))


def confusion_pairs_top(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent confusions per model."""
    return E.top_confusions(_counts(spark, folder), 3)


def daily_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accuracy and weighted F1 per model (day of the chosen prediction)."""
    pairs = _pairs(spark, folder).withColumn("day", F.to_date("scored_at"))
    return E.quality_by(pairs, ["run_id", "day"])


def station_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per model and station of the observation's first delivery."""
    return E.station_accuracy(_pairs(spark, folder), Tables(spark, folder).observations)


def late_label_join(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each latest prediction with the label known at the cut-off time."""
    t = Tables(spark, folder)
    return E.late_label_join(t.served_predictions, t.ground_truth, as_of)


def store_evaluation_reports(counts: DataFrame, reports: str) -> str:
    """Store each run's class report and confusion matrix as a new version of that run's reports.

    Files go to `<reports>/<name>/version=<time>/.../run=<run_id>/`;
    readers take each run's latest version (`latest_reports`), so a rerun
    replaces what a run shows without deleting earlier files. Returns the
    version written.
    """
    version = new_part("version")
    for name, df in (("class_report", E.class_report(counts)),
                     ("confusion_matrix", E.confusion_matrix(counts))):
        write_once(df.withColumn("run", F.col("run_id")).repartition("run"), f"{reports}/{name}/{version}", ("run",))
    return version


def latest_reports(spark: SparkSession, reports: str, name: str) -> DataFrame:
    """Each run's rows from its most recently stored version of report `name`."""
    stored = read_written(spark, f"{reports}/{name}", "version=*").drop("run")
    newest = stored.groupBy("run_id").agg(F.max("version").alias("version"))
    return stored.join(newest, ["run_id", "version"])


def evaluation_reports(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store class report and confusion matrix per model run; summarise what was stored."""
    reports = store or new_folder(spark, "evaluation_reports")
    counts = _counts(spark, folder).persist()
    try:
        store_evaluation_reports(counts, reports)
        acc = spark.createDataFrame(E.accuracy(counts).select("run_id", "accuracy").collect(),
                                    "run_id string, accuracy double")
    finally:
        counts.unpersist()
    stored_report = (latest_reports(spark, reports, "class_report").groupBy("run_id")
                     .agg(F.count(F.lit(1)).alias("report_rows")))
    stored_matrix = (latest_reports(spark, reports, "confusion_matrix").groupBy("run_id")
                     .agg(F.count(F.lit(1)).alias("matrix_cells")))
    return (acc.join(stored_report, "run_id", "left").join(stored_matrix, "run_id", "left")
            .select("run_id", F.coalesce("report_rows", F.lit(0)).alias("report_rows"),
                    F.coalesce("matrix_cells", F.lit(0)).alias("matrix_cells"), "accuracy"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; tests compare each job with its statement.
PAIRS_SQL = """
WITH lp AS (
  SELECT run_id, obs_id, predicted, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, obs_id ORDER BY scored_at DESC, predicted) AS rn
    FROM served_predictions WHERE predicted IS NOT NULL) WHERE rn = 1),
cl AS (
  SELECT obs_id, species AS actual, labelled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY labelled_at DESC, species) AS rn
    FROM ground_truth WHERE species IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT lp.run_id, lp.obs_id, cl.actual, lp.predicted, lp.scored_at FROM lp JOIN cl USING (obs_id)),
counts AS (SELECT run_id, actual, predicted, count(*)::BIGINT AS n FROM pairs GROUP BY ALL),
report AS (
  SELECT run_id, label,
    coalesce(sum(tp) / nullif(sum(pred), 0), 0)::DOUBLE AS precision,
    coalesce(sum(tp) / nullif(sum(support), 0), 0)::DOUBLE AS recall,
    coalesce(2 * sum(tp) / nullif(sum(support) + sum(pred), 0), 0)::DOUBLE AS f1,
    sum(support)::BIGINT AS support
  FROM (
    SELECT run_id, actual AS label, n AS support, CASE WHEN actual = predicted THEN n ELSE 0 END AS tp,
           0 AS pred FROM counts
    UNION ALL
    SELECT run_id, predicted, 0, 0, n FROM counts) GROUP BY ALL),
weighted AS (
  SELECT run_id,
    coalesce(sum(precision * support) / nullif(sum(support), 0), 0) AS precision_weighted,
    coalesce(sum(recall * support) / nullif(sum(support), 0), 0) AS recall_weighted,
    coalesce(sum(f1 * support) / nullif(sum(support), 0), 0) AS f1_weighted
  FROM report GROUP BY run_id),
acc AS (
  SELECT run_id, sum(n)::BIGINT AS pairs,
    sum(CASE WHEN actual = predicted THEN n ELSE 0 END)::BIGINT AS correct,
    sum(CASE WHEN actual = predicted THEN n ELSE 0 END) / sum(n) AS accuracy
  FROM counts GROUP BY run_id)
"""

ACCURACY_SQL = PAIRS_SQL + "SELECT run_id, pairs, correct, accuracy FROM acc"

CLASS_REPORT_SQL = PAIRS_SQL + "SELECT run_id, label, precision, recall, f1, support FROM report"

WEIGHTED_METRICS_SQL = PAIRS_SQL + "SELECT * FROM weighted"

CONFUSION_MATRIX_SQL = PAIRS_SQL + """
, classes AS (SELECT DISTINCT run_id, actual AS cls FROM counts)
SELECT a.run_id, a.cls AS actual, p.cls AS predicted, coalesce(c.n, 0)::BIGINT AS n
FROM classes a JOIN classes p ON a.run_id = p.run_id
LEFT JOIN counts c ON c.run_id = a.run_id AND c.actual = a.cls AND c.predicted = p.cls
"""

REPORT_SUMMARY_SQL = PAIRS_SQL + """
SELECT run_id, 'accuracy' AS row_name, NULL::DOUBLE AS precision, NULL::DOUBLE AS recall,
       accuracy AS f1, pairs AS support FROM acc
UNION ALL
SELECT r.run_id, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(a.pairs)
FROM report r JOIN acc a USING (run_id) GROUP BY r.run_id
UNION ALL
SELECT w.run_id, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, a.pairs
FROM weighted w JOIN acc a USING (run_id)
"""

CONFUSION_PAIRS_TOP_SQL = PAIRS_SQL + """
SELECT run_id, rank::INTEGER AS rank, actual, predicted, n FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, actual, predicted) AS rank
  FROM counts WHERE actual <> predicted) WHERE rank <= 3
"""

DAILY_MODEL_QUALITY_SQL = PAIRS_SQL + """
, dc AS (SELECT run_id, scored_at::DATE AS day, actual, predicted, count(*) AS n FROM pairs GROUP BY ALL),
dr AS (
  SELECT run_id, day, label, sum(support) AS support,
    coalesce(2 * sum(tp) / nullif(sum(support) + sum(pred), 0), 0) AS f1
  FROM (
    SELECT run_id, day, actual AS label, n AS support, CASE WHEN actual = predicted THEN n ELSE 0 END AS tp,
           0 AS pred FROM dc
    UNION ALL SELECT run_id, day, predicted, 0, 0, n FROM dc) GROUP BY ALL)
SELECT a.run_id, a.day, a.pairs, a.accuracy, f.f1_weighted FROM (
  SELECT run_id, day, sum(n)::BIGINT AS pairs,
         sum(CASE WHEN actual = predicted THEN n ELSE 0 END) / sum(n) AS accuracy FROM dc GROUP BY ALL) a
JOIN (SELECT run_id, day, coalesce(sum(f1 * support) / nullif(sum(support), 0), 0) AS f1_weighted
      FROM dr GROUP BY ALL) f USING (run_id, day)
"""

STATION_ACCURACY_SQL = PAIRS_SQL + """
, st AS (SELECT obs_id, station FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at, station NULLS FIRST,
    sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST, petal_length_cm NULLS FIRST,
    petal_width_cm NULLS FIRST) AS rn FROM observations) WHERE rn = 1)
SELECT run_id, station, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE actual = predicted)::BIGINT AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM pairs JOIN st USING (obs_id) GROUP BY ALL
"""

LATE_LABEL_JOIN_SQL = """
WITH lp AS (
  SELECT run_id, obs_id, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, obs_id ORDER BY scored_at DESC, predicted) AS rn
    FROM served_predictions WHERE predicted IS NOT NULL) WHERE rn = 1),
kl AS (
  SELECT obs_id, species AS actual, labelled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY labelled_at DESC, species) AS rn
    FROM ground_truth WHERE species IS NOT NULL AND labelled_at <= TIMESTAMP '2026-07-01 00:00:00')
  WHERE rn = 1)
SELECT run_id, obs_id, predicted, actual, labelled_at FROM lp LEFT JOIN kl USING (obs_id)
"""

EVALUATION_REPORTS_SQL = PAIRS_SQL + """
, classes AS (SELECT run_id, count(DISTINCT actual) AS k FROM counts GROUP BY run_id)
SELECT a.run_id, r.report_rows, (c.k * c.k)::BIGINT AS matrix_cells, a.accuracy
FROM acc a JOIN (SELECT run_id, count(*)::BIGINT AS report_rows FROM report GROUP BY run_id) r USING (run_id)
JOIN classes c USING (run_id)
"""
