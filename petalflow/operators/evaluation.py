"""Evaluation of deployed models against ground truth, as DataFrame aggregations.

Every metric here is computed from *pair counts*: the number of (actual,
predicted) pairs per model and grouping key. The counts are one small
aggregate over the big prediction and label tables (partial aggregation
runs map-side); everything after that works on a table whose size depends
on models x classes x groups, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalflow.functions.ordering import first_per_key, latest_first
from petalflow.operators.observations import dedupe_observations


def latest_predictions(served_predictions: DataFrame) -> DataFrame:
    """Each model's latest prediction per observation.

    Rows with a null prediction are ignored; the latest `scored_at` wins, ties
    going to the smallest label. Columns: run_id, obs_id, predicted, scored_at.
    """
    rows = served_predictions.where(F.col("predicted").isNotNull())
    return first_per_key(rows, ["run_id", "obs_id"],
                         [latest_first("scored_at"), F.col("predicted")],
                         ["predicted", "scored_at"])


def current_labels(ground_truth: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Each observation's current label: latest `labelled_at`, ties to the smallest label.

    With `as_of`, only labels known at that time count. Columns: obs_id,
    species, labelled_at.
    """
    rows = ground_truth.where(F.col("species").isNotNull())
    if as_of is not None:
        cutoff = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        rows = rows.where(F.col("labelled_at") <= cutoff)
    return first_per_key(rows, ["obs_id"], [latest_first("labelled_at"), F.col("species")],
                         ["species", "labelled_at"])


def prediction_pairs(served_predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """(run_id, obs_id, actual, predicted, scored_at) for predictions with a current label."""
    labels = current_labels(ground_truth).select("obs_id", F.col("species").alias("actual"))
    return latest_predictions(served_predictions).join(labels, "obs_id")


def pair_counts(pairs: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """n per (keys, actual, predicted): the only aggregate that touches every pair."""
    return pairs.groupBy(*keys, "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_report(counts: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Precision, recall, F1 and support per label seen as actual or predicted.

    Each count row contributes to its actual label's support and true positives
    and to its predicted label's prediction total; one aggregate folds both.
    """
    keys = list(keys)
    as_actual = counts.select(*keys, F.col("actual").alias("label"), F.col("n").alias("support"),
                              F.when(F.col("actual") == F.col("predicted"), F.col("n"))
                              .otherwise(F.lit(0)).alias("tp"), F.lit(0).cast("long").alias("pred"))
    as_predicted = counts.select(*keys, F.col("predicted").alias("label"),
                                 F.lit(0).cast("long").alias("support"),
                                 F.lit(0).cast("long").alias("tp"), F.col("n").alias("pred"))
    margins = (as_actual.unionByName(as_predicted)
               .groupBy(*keys, "label")
               .agg(F.sum("support").alias("support"), F.sum("tp").alias("tp"),
                    F.sum("pred").alias("pred")))
    return margins.select(
        *keys, "label",
        _ratio(F.col("tp"), F.col("pred")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("pred")).alias("f1"),
        F.col("support").cast("long").alias("support"))


def weighted_metrics(report: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Support-weighted precision, recall and F1 from a class report."""
    total = F.sum("support")
    return report.groupBy(*keys).agg(
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision_weighted"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall_weighted"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("f1_weighted"))


def accuracy(counts: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """pairs, correct and accuracy per key."""
    return (counts.groupBy(*keys)
            .agg(F.sum("n").alias("pairs"),
                 F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
                 .alias("correct"))
            .select(*keys, F.col("pairs").cast("long").alias("pairs"),
                    F.col("correct").cast("long").alias("correct"),
                    _ratio(F.col("correct"), F.col("pairs")).alias("accuracy")))


def report_summary(counts: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """The report's accuracy, macro-average and weighted-average rows per key."""
    keys = list(keys)
    report = class_report(counts, keys)
    acc = accuracy(counts, keys)
    macro = report.groupBy(*keys).agg(F.avg("precision").alias("precision"),
                                      F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))
    weighted = weighted_metrics(report, keys)
    by_key = acc.join(macro, keys).join(weighted, keys)
    rows = F.array(
        F.struct(F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1")),
        F.struct(F.lit("macro avg").alias("row_name"), F.col("precision").alias("precision"),
                 F.col("recall").alias("recall"), F.col("f1").alias("f1")),
        F.struct(F.lit("weighted avg").alias("row_name"),
                 F.col("precision_weighted").alias("precision"),
                 F.col("recall_weighted").alias("recall"), F.col("f1_weighted").alias("f1")))
    return (by_key.select(*keys, "pairs", F.inline(rows))
            .select(*keys, "row_name", "precision", "recall", "f1",
                    F.col("pairs").alias("support")))


def confusion_matrix(counts: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Dense K x K counts per key over the classes seen as actual, zero cells included.

    Pairs whose predicted label is not one of those classes are left out. The
    class lists are tiny (one row per key and class), so building the K x K
    grid is a join of two small tables on the key.
    """
    keys = list(keys)
    classes = counts.select(*keys, F.col("actual").alias("cls")).distinct()
    grid = (classes.withColumnRenamed("cls", "actual")
            .join(classes.withColumnRenamed("cls", "predicted"), keys))
    return (grid.join(counts, [*keys, "actual", "predicted"], "left")
            .select(*keys, "actual", "predicted",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def confusion_grid(counts: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """The confusion matrix laid out for display: one row per actual class, one column per predicted.

    Columns are the union of all keys' classes in code-point order, named by
    place and label (`01_aurora`), because labels may differ in case only and
    column names may not. A key's own K x K cells hold counts (zeros included);
    cells for classes outside its list stay null.
    """
    keys = list(keys)
    matrix = confusion_matrix(counts, keys)
    labels = matrix.select("predicted").distinct()
    place = F.row_number().over(Window.orderBy("predicted")).cast("string")
    named = labels.withColumn("column", F.concat(F.lpad(place, 2, "0"), F.lit("_"), F.col("predicted")))
    return (matrix.join(named, "predicted").groupBy(*keys, "actual").pivot("column").agg(F.first("n"))
            .orderBy(*keys, "actual"))


def top_confusions(counts: DataFrame, k: int = 3, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """The k most frequent (actual, predicted) mistakes per key, ties by label text."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), "actual", "predicted")
    return (counts.where(F.col("actual") != F.col("predicted"))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "actual", "predicted",
                    F.col("n").cast("long").alias("n")))


def quality_by(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """pairs, accuracy and weighted F1 per key (for example per model and day)."""
    keys = list(keys)
    counts = pair_counts(pairs, keys)
    acc = accuracy(counts, keys)
    f1 = weighted_metrics(class_report(counts, keys), keys).select(*keys, "f1_weighted")
    return acc.join(f1, keys).select(*keys, "pairs", "accuracy", "f1_weighted")


def earliest_delivery_station(observations: DataFrame) -> DataFrame:
    """obs_id and the station of its earliest-received delivery."""
    return dedupe_observations(observations).select("obs_id", "station")


def station_accuracy(pairs: DataFrame, observations: DataFrame) -> DataFrame:
    """Accuracy per model and reporting station (null station is its own group)."""
    with_station = pairs.join(earliest_delivery_station(observations), "obs_id")
    return accuracy(pair_counts(with_station, ["run_id", "station"]), ["run_id", "station"])


def late_label_join(served_predictions: DataFrame, ground_truth: DataFrame,
                    as_of: datetime) -> DataFrame:
    """Each latest prediction with the label that was known at `as_of` (null when none)."""
    labels = current_labels(ground_truth, as_of).select(
        "obs_id", F.col("species").alias("actual"), "labelled_at")
    return (latest_predictions(served_predictions).join(labels, "obs_id", "left")
            .select("run_id", "obs_id", "predicted", "actual", "labelled_at"))
