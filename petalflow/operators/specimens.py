"""Cleaning, checking and profiling of the labelled training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalflow import FEATURES
from petalflow.functions.labels import canonical_label, is_missing_label, is_missing_token

SPECIMEN_COLUMNS = ("id", "dataset_version", *FEATURES, "species", "collected_at", "notes")

# Reasons a training row is set aside, in the order they are tested.
QUARANTINE_REASONS = ("missing_id", "reused_id", "missing_label", "missing_feature",
                      "infinite_feature", "singleton_class")

# The ordered table checks of the training flow: (number, rule).
TABLE_CHECKS = ((2, "required_columns"), (3, "not_empty"), (4, "no_missing"),
                (5, "two_classes"), (6, "has_features"), (7, "numeric_features"))


def _is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def _is_infinite(c: Column) -> Column:
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def with_quarantine_reason(specimens: DataFrame) -> DataFrame:
    """Distinct specimen rows with `reason`: null for clean rows, else the first failing rule.

    Exact repeats collapse first (nulls and NaNs compare equal in grouping).
    Id reuse is counted by an aggregate joined back on id, so a heavily reused
    id is handled by the skew-aware join rather than a one-task window.
    """
    rows = specimens.select(*SPECIMEN_COLUMNS).distinct()
    reuse = (rows.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.count(F.lit(1)).alias("_id_rows")))
    feats = [F.col(f) for f in FEATURES]
    missing_feature = F.lit(False)
    infinite = F.lit(False)
    for f in feats:
        missing_feature = missing_feature | f.isNull() | _is_nan(f)
        infinite = infinite | _is_infinite(f)
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(F.col("_id_rows") > 1, "reused_id")
              .when(is_missing_label(F.col("species")), "missing_label")
              .when(missing_feature, "missing_feature")
              .when(infinite, "infinite_feature"))
    staged = rows.join(reuse, "id", "left").withColumn("reason", reason).drop("_id_rows")
    class_rows = (staged.where(F.col("reason").isNull())
                  .groupBy("dataset_version", "species").agg(F.count(F.lit(1)).alias("_class_rows")))
    return (staged.join(class_rows, ["dataset_version", "species"], "left")
            .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                        .when(F.col("_class_rows") == 1, "singleton_class"))
            .select(*SPECIMEN_COLUMNS, "reason"))


def quarantine_summary(specimens: DataFrame) -> DataFrame:
    """Per dataset version: distinct rows, clean rows, and quarantined rows by reason.

    One row per (dataset_version, reason), reason 'clean' for usable rows;
    share is the fraction of the version's distinct rows.
    """
    staged = with_quarantine_reason(specimens).withColumn(
        "reason", F.coalesce(F.col("reason"), F.lit("clean")))
    counts = staged.groupBy("dataset_version", "reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("dataset_version"))
    return counts.withColumn("share", F.col("rows") / total)


def clean_specimens(specimens: DataFrame) -> DataFrame:
    """The usable training rows: distinct, ids unique, labels, finite features, no singleton class."""
    return (with_quarantine_reason(specimens).where(F.col("reason").isNull())
            .drop("reason"))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _missing(c: Column, dtype: T.DataType, is_label: bool) -> Column:
    out = c.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        out = out | F.isnan(c)
    if is_label and isinstance(dtype, T.StringType):
        out = out | is_missing_token(c)
    return out


def _finding(check_no: int, rule: str, passed: Column, detail: Column | None = None) -> Column:
    return F.struct(F.lit(check_no).alias("check_no"), F.lit(rule).alias("rule"),
                    passed.alias("passed"),
                    (detail if detail is not None else F.lit("")).alias("detail"))


def validate_table(df: DataFrame, id_col: str = "id", label_col: str = "species",
                   feature_cols: Sequence[str] | None = None,
                   by: Sequence[str] = ("dataset_version",)) -> DataFrame:
    """The ordered table checks as findings: (by..., check_no, rule, passed, detail).

    Checks 2, 6 and 7 read the schema; checks 3, 4 and 5 come from one
    aggregate pass per group. `detail` names the offending columns of a
    failing no_missing check in column order.
    """
    by = list(by)
    types = {f.name: f.dataType for f in df.schema.fields}
    features = list(feature_cols) if feature_cols is not None else \
        [c for c in df.columns if c not in (id_col, label_col, *by)]
    required_ok = id_col in types and label_col in types
    checked = [c for c in (id_col, *features, label_col) if c in types]
    numeric_ok = all(_is_numeric(types[c]) for c in features if c in types)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(checked):
        aggs.append(F.count_if(_missing(F.col(c), types[c], c == label_col)).alias(f"_m{i}"))
    if label_col in types:
        label = F.col(label_col)
        aggs.append(F.count_distinct(F.when(~_missing(label, types[label_col], True), label))
                    .alias("_classes"))
    else:
        aggs.append(F.lit(0).alias("_classes"))
    stats = df.groupBy(*by).agg(*aggs)
    offenders = F.concat_ws(",", F.filter(
        F.array(*[F.when(F.col(f"_m{i}") > 0, F.lit(c)) for i, c in enumerate(checked)]),
        lambda x: x.isNotNull()))
    no_missing = F.size(F.filter(F.array(*[F.col(f"_m{i}") for i in range(len(checked))]),
                                 lambda x: x > 0)) == 0 if checked else F.lit(True)
    findings = F.array(
        _finding(2, "required_columns", F.lit(required_ok)),
        _finding(3, "not_empty", F.col("_rows") > 0),
        _finding(4, "no_missing", no_missing, F.when(no_missing, F.lit("")).otherwise(offenders)),
        _finding(5, "two_classes", F.col("_classes") >= 2),
        _finding(6, "has_features", F.lit(len(features) > 0)),
        _finding(7, "numeric_features", F.lit(numeric_ok)))
    return stats.select(*by, F.inline(findings)).select(
        *by, F.col("check_no").cast("int").alias("check_no"), "rule", "passed", "detail")


def first_failing_check(findings: DataFrame, by: Sequence[str] = ("dataset_version",)) -> DataFrame:
    """(by..., failed_check, rule, detail) of each group's first failing check; none when all pass."""
    by = list(by)
    failing = findings.where(~F.col("passed"))
    return (failing.groupBy(*by)
            .agg(F.min(F.struct("check_no", "rule", "detail")).alias("f"))
            .select(*by, F.col("f.check_no").alias("failed_check"), F.col("f.rule").alias("rule"),
                    F.col("f.detail").alias("detail")))


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls and NaNs per column, in table order, from one aggregate pass."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        nan = F.count_if(F.isnan(F.col(f.name))) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) \
            else F.lit(0).cast("long")
        aggs.append(nan.alias(f"_f{i}"))
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.col(f"_n{i}").alias("null_count"), F.col(f"_f{i}").alias("nan_count"))
                     for i, f in enumerate(fields)])
    return (stats.select(F.inline(rows))
            .withColumn("has_missing", (F.col("null_count") + F.col("nan_count")) > 0))


def class_distribution(specimens: DataFrame) -> DataFrame:
    """Rows per (dataset_version, species), null species included, and the version's class count."""
    counts = specimens.groupBy("dataset_version", "species").agg(F.count(F.lit(1)).alias("rows"))
    classes = F.count(F.col("species")).over(Window.partitionBy("dataset_version"))
    return counts.withColumn("class_count", classes)


def feature_stats_per_class(clean: DataFrame) -> DataFrame:
    """count, min, max, mean and sample stddev of each feature per version and class."""
    long = clean.select("dataset_version", "species", *FEATURES).unpivot(
        ["dataset_version", "species"], list(FEATURES), "feature", "value")
    return long.groupBy("dataset_version", "species", "feature").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))


def duplicate_id_report(specimens: DataFrame) -> DataFrame:
    """Ids found in more than one row: exact repeats ('repeat') or differing rows ('conflict')."""
    distinct_rows = (specimens.where(F.col("id").isNotNull()).select(*SPECIMEN_COLUMNS)
                     .groupBy(*SPECIMEN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("dataset_version").alias("versions"))
    return (per_id.where(F.col("rows") > 1)
            .select("id", F.col("rows").cast("long").alias("rows"), "distinct_rows", "versions",
                    F.when(F.col("distinct_rows") == 1, "repeat").otherwise("conflict").alias("kind")))


def label_variant_audit(specimens: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Label spellings that differ from their canonical form by outer white space or case."""
    labels = (specimens.select(F.lit("specimens").alias("source"), F.col("species").alias("raw_label"))
              .unionByName(ground_truth.select(F.lit("ground_truth").alias("source"),
                                               F.col("species").alias("raw_label"))))
    counts = (labels.where(F.col("raw_label").isNotNull())
              .groupBy("source", "raw_label").agg(F.count(F.lit(1)).alias("rows")))
    return (counts.withColumn("canonical", canonical_label(F.col("raw_label")))
            .where(F.col("raw_label") != F.col("canonical"))
            .select("source", "raw_label", "canonical", "rows"))


def select_features(specimens: DataFrame, dataset_version: str) -> DataFrame:
    """id, the four features in order and the label as text, for one version, unfiltered."""
    return (specimens.where(F.col("dataset_version") == dataset_version)
            .select("id", *FEATURES, F.col("species").cast("string").alias("species")))


def preview(clean: DataFrame, dataset_version: str, n: int = 5) -> DataFrame:
    """The n clean rows of a version with the smallest ids (a per-task top-n, then a merge)."""
    return (clean.where(F.col("dataset_version") == dataset_version)
            .select("id", *FEATURES, "species").orderBy("id").limit(n))


SIGNATURE = tuple((f, "double") for f in FEATURES)


def check_signature(df: DataFrame, signature: Sequence[tuple[str, str]] = SIGNATURE) -> DataFrame:
    """Hold a table to a model signature: presence, numeric type and missing values per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    sig_names = [name for name, _ in signature]
    names = sig_names + [c for c in df.columns if c not in sig_names]
    aggs = [F.count_if(_missing(F.col(c), types[c], False)).alias(f"_m{i}")
            for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    rows = []
    for name in names:
        in_sig, in_table = name in sig_names, name in types
        type_ok = (_is_numeric(types[name]) if in_sig and in_table else None)
        missing = F.col(f"_m{df.columns.index(name)}") if in_table else F.lit(None).cast("long")
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(in_sig).alias("in_signature"),
                             F.lit(in_table).alias("in_table"),
                             F.lit(type_ok).cast("boolean").alias("type_ok"),
                             missing.alias("missing_values")))
    return stats.select(F.inline(F.array(*rows)))
