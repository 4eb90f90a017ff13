"""Jobs over the training table: cleaning, checks, profiles and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.operators import specimens as S
from petalflow.operators import splitting as P
from petalflow.plans.storage import new_folder, read_written, write_once
from petalflow.sources.tables import Tables

DEFAULT_VERSION = "v2026.04"


def _specimens(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).specimens


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_specimens(_specimens(spark, folder))


def quarantine_specimens(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with reason); return the quarantined rows."""
    out = store or new_folder(spark, "quarantine_specimens")
    staged = S.with_quarantine_reason(_specimens(spark, folder))
    write_once(staged, f"{out}/staged")
    staged = read_written(spark, f"{out}/staged")
    write_once(staged.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    write_once(staged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return read_written(spark, f"{out}/quarantine")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows per version by quarantine reason ('clean' for usable rows), with shares."""
    return S.quarantine_summary(_specimens(spark, folder))


def split_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows per class for each version's 20% stratified holdout."""
    return P.split_quotas(_clean(spark, folder))


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each clean row's split, exact per-class quotas, reproducible for the seed."""
    # The split reads the clean rows several times, so they are written once.
    out = f"{new_folder(spark, 'stratified_split')}/clean"
    write_once(_clean(spark, folder).select("id", "dataset_version", "species"), out)
    clean = read_written(spark, out)
    return P.stratified_split(clean, P.split_quotas(clean), seed).select(
        "id", "dataset_version", "species", "split")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of always predicting each version's most common test class."""
    return P.majority_baseline(P.split_quotas(_clean(spark, folder)))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Label to index in code-point order, per version."""
    return P.label_index(_clean(spark, folder))


def select_features(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION) -> DataFrame:
    """id, features and label text of one version, unfiltered."""
    return S.select_features(_specimens(spark, folder), dataset_version)


def preview(spark: SparkSession, folder: str, dataset_version: str = DEFAULT_VERSION,
            n: int = 5) -> DataFrame:
    """The five clean rows of a version with the lowest ids."""
    return S.preview(_clean(spark, folder), dataset_version, n)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, train and test rows, classes and feature list per splittable version."""
    return P.dataset_summary(P.split_quotas(_clean(spark, folder)))


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in more than one row: exact repeats or conflicts."""
    return S.duplicate_id_report(_specimens(spark, folder))


def label_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Label spellings that differ from canonical by outer white space or case."""
    t = Tables(spark, folder)
    return S.label_variant_audit(t.specimens, t.ground_truth)


def check_signature(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring table held to the model signature."""
    return S.check_signature(Tables(spark, folder).observations)


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered table checks per version over its raw rows."""
    table = _specimens(spark, folder).select("dataset_version", "id", *S.FEATURES, "species")
    return S.validate_table(table)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and NaNs per column of the training table."""
    return S.null_profile(_specimens(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per version and label, and classes per version."""
    return S.class_distribution(_specimens(spark, folder))


def feature_stats_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Feature statistics per version and class over clean rows."""
    return S.feature_stats_per_class(_clean(spark, folder))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; tests compare each job with its statement.
_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
           "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

STAGED_SQL = f"""
WITH d AS (
  SELECT DISTINCT id, dataset_version, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
         species, collected_at, notes FROM specimens),
r AS (SELECT d.*, count(*) OVER (PARTITION BY id) AS id_rows FROM d),
s1 AS (
  SELECT *, CASE
    WHEN id IS NULL THEN 'missing_id'
    WHEN id_rows > 1 THEN 'reused_id'
    WHEN species IS NULL OR species IN ({_TOKENS}) THEN 'missing_label'
    WHEN sepal_length_cm IS NULL OR sepal_width_cm IS NULL OR petal_length_cm IS NULL
      OR petal_width_cm IS NULL OR isnan(sepal_length_cm) OR isnan(sepal_width_cm)
      OR isnan(petal_length_cm) OR isnan(petal_width_cm) THEN 'missing_feature'
    WHEN isinf(sepal_length_cm) OR isinf(sepal_width_cm) OR isinf(petal_length_cm)
      OR isinf(petal_width_cm) THEN 'infinite_feature' END AS reason0
  FROM r),
s2 AS (
  SELECT *, count(*) FILTER (WHERE reason0 IS NULL) OVER (PARTITION BY dataset_version, species) AS cls
  FROM s1),
staged AS (
  SELECT id, dataset_version, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species,
         collected_at, notes,
         coalesce(reason0, CASE WHEN cls = 1 THEN 'singleton_class' END) AS reason FROM s2),
clean AS (SELECT * EXCLUDE (reason) FROM staged WHERE reason IS NULL),
sizes AS (SELECT dataset_version, species, count(*) AS n FROM clean GROUP BY ALL),
g AS (
  SELECT *, sum(n) OVER w AS big_n, count(*) OVER w AS k, min(n) OVER w AS min_n,
         ceil(0.2::DOUBLE * sum(n) OVER w)::BIGINT AS t
  FROM sizes WINDOW w AS (PARTITION BY dataset_version)),
q AS (
  SELECT *, big_n - t AS r, (n * (big_n - t)) // big_n AS base, (n * (big_n - t)) % big_n AS rem
  FROM g WHERE k >= 2 AND min_n >= 2 AND big_n - t >= k AND t >= k),
l AS (
  SELECT *, r - sum(base) OVER (PARTITION BY dataset_version) AS seats,
         row_number() OVER (PARTITION BY dataset_version ORDER BY rem DESC, species) AS rk FROM q),
quotas AS (
  SELECT dataset_version, species, n::BIGINT AS n,
         (base + CASE WHEN rk <= seats THEN 1 ELSE 0 END)::BIGINT AS train_rows,
         (n - base - CASE WHEN rk <= seats THEN 1 ELSE 0 END)::BIGINT AS test_rows FROM l)
"""

QUARANTINE_SPECIMENS_SQL = STAGED_SQL + "SELECT * FROM staged WHERE reason IS NOT NULL"

QUARANTINE_SUMMARY_SQL = STAGED_SQL + """
SELECT dataset_version, reason, rows, rows / sum(rows) OVER (PARTITION BY dataset_version) AS share
FROM (SELECT dataset_version, coalesce(reason, 'clean') AS reason, count(*)::BIGINT AS rows
      FROM staged GROUP BY 1, 2)
"""

SPLIT_QUOTAS_SQL = STAGED_SQL + "SELECT * FROM quotas"

MAJORITY_BASELINE_SQL = STAGED_SQL + """
SELECT dataset_version, majority_class, total::BIGINT AS test_rows, top / total AS baseline_accuracy FROM (
  SELECT dataset_version, species AS majority_class, test_rows AS top,
         sum(test_rows) OVER (PARTITION BY dataset_version) AS total,
         row_number() OVER (PARTITION BY dataset_version ORDER BY test_rows DESC, species) AS rk
  FROM quotas) WHERE rk = 1
"""

LABEL_INDEX_SQL = STAGED_SQL + """
SELECT dataset_version, species,
       (row_number() OVER (PARTITION BY dataset_version ORDER BY species) - 1)::INTEGER AS label_index
FROM (SELECT DISTINCT dataset_version, species FROM clean)
"""

SELECT_FEATURES_SQL = """
SELECT id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
FROM specimens WHERE dataset_version = 'v2026.04'
"""

PREVIEW_SQL = STAGED_SQL + """
SELECT id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
FROM clean WHERE dataset_version = 'v2026.04' ORDER BY id LIMIT 5
"""

DATASET_SUMMARY_SQL = STAGED_SQL + """
SELECT dataset_version, sum(n)::BIGINT AS total_rows, sum(train_rows)::BIGINT AS train_rows,
       sum(test_rows)::BIGINT AS test_rows, count(*)::BIGINT AS class_count,
       '["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]' AS feature_columns
FROM quotas GROUP BY dataset_version
"""

DUPLICATE_ID_REPORT_SQL = """
SELECT id, count(*)::BIGINT AS rows,
       count(DISTINCT (dataset_version, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
                       species, collected_at, notes))::BIGINT AS distinct_rows,
       count(DISTINCT dataset_version)::BIGINT AS versions,
       CASE WHEN count(DISTINCT (dataset_version, sepal_length_cm, sepal_width_cm, petal_length_cm,
                                 petal_width_cm, species, collected_at, notes)) = 1
            THEN 'repeat' ELSE 'conflict' END AS kind
FROM specimens WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CLASS_DISTRIBUTION_SQL = """
SELECT s.dataset_version, s.species, count(*)::BIGINT AS rows, any_value(c.k)::BIGINT AS class_count
FROM specimens s JOIN (SELECT dataset_version, count(DISTINCT species) AS k FROM specimens GROUP BY ALL) c
  USING (dataset_version)
GROUP BY s.dataset_version, s.species
"""

FEATURE_STATS_PER_CLASS_SQL = STAGED_SQL + """
SELECT dataset_version, species, feature, count(value)::BIGINT AS n, min(value) AS min, max(value) AS max,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM (UNPIVOT clean ON sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm
      INTO NAME feature VALUE value)
GROUP BY ALL
"""

NULL_PROFILE_SQL = """
SELECT position::INTEGER AS position, column_name, null_count::BIGINT AS null_count,
       nan_count::BIGINT AS nan_count, null_count + nan_count > 0 AS has_missing
FROM (
  SELECT 1 AS position, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count,
         0 AS nan_count FROM specimens
  UNION ALL SELECT 2, 'dataset_version', count(*) FILTER (WHERE dataset_version IS NULL), 0 FROM specimens
  UNION ALL SELECT 3, 'sepal_length_cm', count(*) FILTER (WHERE sepal_length_cm IS NULL),
         count(*) FILTER (WHERE isnan(sepal_length_cm)) FROM specimens
  UNION ALL SELECT 4, 'sepal_width_cm', count(*) FILTER (WHERE sepal_width_cm IS NULL),
         count(*) FILTER (WHERE isnan(sepal_width_cm)) FROM specimens
  UNION ALL SELECT 5, 'petal_length_cm', count(*) FILTER (WHERE petal_length_cm IS NULL),
         count(*) FILTER (WHERE isnan(petal_length_cm)) FROM specimens
  UNION ALL SELECT 6, 'petal_width_cm', count(*) FILTER (WHERE petal_width_cm IS NULL),
         count(*) FILTER (WHERE isnan(petal_width_cm)) FROM specimens
  UNION ALL SELECT 7, 'species', count(*) FILTER (WHERE species IS NULL), 0 FROM specimens
  UNION ALL SELECT 8, 'collected_at', count(*) FILTER (WHERE collected_at IS NULL), 0 FROM specimens
  UNION ALL SELECT 9, 'notes', count(*) FILTER (WHERE notes IS NULL), 0 FROM specimens)
"""

VALIDATE_TABLE_SQL = f"""
WITH m AS (
  SELECT dataset_version, count(*) AS rows,
    count(*) FILTER (WHERE id IS NULL) AS m_id,
    count(*) FILTER (WHERE sepal_length_cm IS NULL OR isnan(sepal_length_cm)) AS m_sl,
    count(*) FILTER (WHERE sepal_width_cm IS NULL OR isnan(sepal_width_cm)) AS m_sw,
    count(*) FILTER (WHERE petal_length_cm IS NULL OR isnan(petal_length_cm)) AS m_pl,
    count(*) FILTER (WHERE petal_width_cm IS NULL OR isnan(petal_width_cm)) AS m_pw,
    count(*) FILTER (WHERE species IS NULL OR species IN ({_TOKENS})) AS m_sp,
    count(DISTINCT species) FILTER (WHERE species NOT IN ({_TOKENS})) AS classes
  FROM specimens GROUP BY dataset_version),
d AS (
  SELECT *, concat_ws(',', CASE WHEN m_id > 0 THEN 'id' END, CASE WHEN m_sl > 0 THEN 'sepal_length_cm' END,
    CASE WHEN m_sw > 0 THEN 'sepal_width_cm' END, CASE WHEN m_pl > 0 THEN 'petal_length_cm' END,
    CASE WHEN m_pw > 0 THEN 'petal_width_cm' END, CASE WHEN m_sp > 0 THEN 'species' END) AS offenders
  FROM m)
SELECT dataset_version, 2 AS check_no, 'required_columns' AS rule, true AS passed, '' AS detail FROM d
UNION ALL SELECT dataset_version, 3, 'not_empty', rows > 0, '' FROM d
UNION ALL SELECT dataset_version, 4, 'no_missing', offenders = '', offenders FROM d
UNION ALL SELECT dataset_version, 5, 'two_classes', classes >= 2, '' FROM d
UNION ALL SELECT dataset_version, 6, 'has_features', true, '' FROM d
UNION ALL SELECT dataset_version, 7, 'numeric_features', true, '' FROM d
"""

LABEL_VARIANT_AUDIT_SQL = r"""
SELECT source, raw_label, canonical, rows FROM (
  SELECT source, raw_label, count(*)::BIGINT AS rows,
         lower(regexp_replace(regexp_replace(raw_label, '^[\s\p{Z}\x{85}]+', ''), '[\s\p{Z}\x{85}]+$', ''))
           AS canonical
  FROM (SELECT 'specimens' AS source, species AS raw_label FROM specimens
        UNION ALL SELECT 'ground_truth', species FROM ground_truth)
  WHERE raw_label IS NOT NULL GROUP BY ALL)
WHERE raw_label <> canonical
"""
