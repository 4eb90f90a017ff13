"""Exact stratified holdout splits, reproducible for a seed and any partitioning.

Per-class quotas follow the largest-remainder rule of a stratified splitter:
the test set has ceil(fraction x N) rows; each class first gets
floor(n x R / N) train rows (R = N - T), the leftover seats going to the
largest exact remainders, ties by label; the rest of the class is test.

Row choice orders each class by a seeded 64-bit hash of the id. To stay
exact without one task per class, rows are counted per (class, hash bucket);
running totals over that small table find the one bucket per class where the
quota ends, and only that bucket's rows are ranked. The last test row of each
class then tells all others apart without moving them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petalflow import FEATURES
from petalflow.functions.ordering import first_per_key


def class_sizes(clean: DataFrame, label_col: str = "species",
                by: Sequence[str] = ("dataset_version",)) -> DataFrame:
    """Rows per (group, label)."""
    return clean.groupBy(*by, label_col).agg(F.count(F.lit(1)).alias("n"))


def split_quotas(clean: DataFrame, test_fraction: float = 0.20, label_col: str = "species",
                 by: Sequence[str] = ("dataset_version",)) -> DataFrame:
    """(by..., label, n, train_rows, test_rows); groups whose split is impossible are left out.

    Works on the class-size table only. Products are taken as decimals so
    n x R cannot overflow at any row count.
    """
    if not 0.0 < test_fraction < 1.0:
        raise ValueError("test_fraction must lie strictly between 0 and 1")
    by = list(by)
    sizes = class_sizes(clean, label_col, by)
    g = Window.partitionBy(*by)
    # Helper names are prefixed: Spark column names are case-insensitive, so a
    # column called "N" would replace the class size "n".
    sizes = (sizes.withColumn("_total", F.sum("n").over(g))
             .withColumn("_classes", F.count(F.lit(1)).over(g))
             .withColumn("_smallest", F.min("n").over(g))
             .withColumn("_test", F.ceil(F.lit(float(test_fraction)) * F.col("_total").cast("double")))
             .withColumn("_train", F.col("_total") - F.col("_test")))
    ok = ((F.col("_classes") >= 2) & (F.col("_smallest") >= 2) &
          (F.col("_train") >= F.col("_classes")) & (F.col("_test") >= F.col("_classes")))
    prod = F.col("n").cast("decimal(38,0)") * F.col("_train").cast("decimal(38,0)")
    total = F.col("_total").cast("decimal(38,0)")
    sizes = (sizes.where(ok)
             .withColumn("_prod", prod).withColumn("_total_dec", total)
             .withColumn("_base", F.expr("_prod div _total_dec").cast("long"))
             .withColumn("_rem", F.col("_prod") - F.col("_base").cast("decimal(38,0)") * total))
    sizes = sizes.withColumn("_seats", F.col("_train") - F.sum("_base").over(g))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_rem").desc(), label_col))
    train = F.col("_base") + F.when(rank <= F.col("_seats"), 1).otherwise(0)
    return (sizes.withColumn("train_rows", train.cast("long"))
            .select(*by, label_col, F.col("n").cast("long").alias("n"), "train_rows",
                    (F.col("n") - F.col("train_rows")).cast("long").alias("test_rows")))


#: Most classes whose thresholds are sent to every task; beyond that, Spark picks the join.
MOST_SENT = 50_000


def _sent_if_few(per_class: DataFrame) -> DataFrame:
    """Compute a table of one row per class and have it broadcast, if it is no longer than MOST_SENT."""
    rows = per_class.limit(MOST_SENT + 1).collect()
    if len(rows) > MOST_SENT:
        return per_class
    return F.broadcast(per_class.sparkSession.createDataFrame(rows, per_class.schema))


def stratified_split(clean: DataFrame, quotas: DataFrame, seed: int = 42, id_col: str = "id",
                     label_col: str = "species", by: Sequence[str] = ("dataset_version",),
                     bucket_bits: int = 16, keep: Sequence[str] = ()) -> DataFrame:
    """Assign every clean row of a splittable group to 'train' or 'test' by the quotas.

    Within each class, rows are ordered by xxhash64(seed, id), then id; the
    first test_rows rows are test. Ids are unique within a class. Membership
    depends only on seed, ids and labels. Returns (id, by..., label, keep...,
    split) for groups present in `quotas`.

    Two passes over ids and labels find each class's last test row, and run at
    once. The returned pass compares every row with it and moves no rows.
    """
    keys = [*by, label_col]
    hashed = (clean.select(id_col, *keys, *keep)
              .withColumn("_h", F.xxhash64(F.lit(int(seed)).cast("long"), F.col(id_col)))
              .withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits)))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = (hashed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_before", F.coalesce(F.sum("_c").over(running), F.lit(0))))
    # One row per class: the bucket that holds its last test row, and that row's place there.
    edges = (counts.join(quotas.select(*keys, "test_rows"), keys)
             .where((F.col("_before") < F.col("test_rows")) & (F.col("_before") + F.col("_c") >= F.col("test_rows")))
             .select(*keys, "_b", (F.col("test_rows") - F.col("_before")).alias("_place")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_h", id_col))
    last = (hashed.select(id_col, *keys, "_h", "_b").join(_sent_if_few(edges), [*keys, "_b"])
            .withColumn("_rank", rank).where(F.col("_rank") == F.col("_place"))
            .select(*keys, F.struct("_h", id_col).alias("_last")))
    # Classes without test rows have no last one.
    limits = _sent_if_few(quotas.select(*keys).join(last, keys, "left"))
    test = F.coalesce(F.struct("_h", id_col) <= F.col("_last"), F.lit(False))
    return hashed.join(limits, keys).select(id_col, *keys, *keep, F.when(test, "test").otherwise("train").alias("split"))


def stratified_folds(clean: DataFrame, folds: int, seed: int = 42, id_col: str = "id", label_col: str = "species",
                     bucket_bits: int = 16, keep: Sequence[str] = ()) -> DataFrame:
    """Deal rows to folds 1 to `folds`, so that a label's row counts in any two folds differ by at most one.

    Rows of a label are numbered by seeded hash and id, and dealt in turn. Hash
    buckets are counted first, so no task orders a whole label.
    """
    rows = (clean.select(id_col, label_col, *keep).withColumn("_h", F.xxhash64(F.lit(int(seed)).cast("long"), F.col(id_col)))
            .withColumn("_b", F.shiftright("_h", 64 - bucket_bits)))
    running = Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_c"))
              .select(label_col, "_b", F.coalesce(F.sum("_c").over(running), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.row_number().over(Window.partitionBy(label_col, "_b").orderBy("_h", id_col)) - 1
    return rows.join(before, [label_col, "_b"]).select(id_col, label_col, *keep, (number % folds + 1).cast("int").alias("fold"))


def majority_baseline(quotas: DataFrame, label_col: str = "species",
                      by: Sequence[str] = ("dataset_version",)) -> DataFrame:
    """Accuracy of always predicting the class with the most test rows."""
    by = list(by)
    totals = quotas.groupBy(*by).agg(F.sum("test_rows").alias("test_rows"))
    top = first_per_key(quotas, by, [-F.col("test_rows"), F.col(label_col)],
                        [label_col, "test_rows"]).withColumnRenamed("test_rows", "_top")
    return (top.join(totals, by)
            .select(*by, F.col(label_col).alias("majority_class"),
                    F.col("test_rows").cast("long").alias("test_rows"),
                    (F.col("_top") / F.col("test_rows")).alias("baseline_accuracy")))


def label_index(clean: DataFrame, label_col: str = "species",
                by: Sequence[str] = ("dataset_version",)) -> DataFrame:
    """0-based index of each label in code-point order, per group."""
    by = list(by)
    labels = clean.select(*by, label_col).distinct()
    w = Window.partitionBy(*by).orderBy(label_col)
    return labels.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def feature_list_json(features: Sequence[str] = FEATURES) -> str:
    """The feature names as a JSON list, items separated by a comma and a space."""
    return json.dumps(list(features))


def dataset_summary(quotas: DataFrame, features: Sequence[str] = FEATURES,
                    by: Sequence[str] = ("dataset_version",)) -> DataFrame:
    """Total, train and test rows, class count and feature list per splittable group."""
    return (quotas.groupBy(*by)
            .agg(F.sum("n").cast("long").alias("total_rows"),
                 F.sum("train_rows").cast("long").alias("train_rows"),
                 F.sum("test_rows").cast("long").alias("test_rows"),
                 F.count(F.lit(1)).alias("class_count"))
            .withColumn("feature_columns", F.lit(feature_list_json(features))))
