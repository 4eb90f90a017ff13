"""Training-run history kept as ordinary tables.

`record_runs` folds the raw tracking events (status, param, tag, metric,
artifact) into one record per run; the other operators rank and compare
those records. Per-run folding is bounded by the number of keys a run logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalflow.functions.ordering import first_per_key, largest_value, latest_first, smallest_value

PRIMARY_METRICS = ("test_accuracy", "test_f1_weighted")


def record_runs(tracking_log: DataFrame) -> DataFrame:
    """One record per run: status, params, tags, latest metrics, model location, times.

    One scan and no joins: the log is folded per (run, kind, key) first, which
    Spark does before the shuffle, and then per run. Repeated rows change nothing.
    """
    text = F.struct(latest_first("logged_at").alias("late"), *[c.alias(f"o{i}") for i, c in enumerate(
        smallest_value("value"))], F.col("value").alias("value"))
    number = F.struct(latest_first("logged_at").alias("late"), *[c.alias(f"o{i}") for i, c in enumerate(
        largest_value("metric_value"))], F.col("metric_value").alias("value"))
    over = (F.col("kind") == "status") & F.col("value").isin("FINISHED", "FAILED")
    keyed = tracking_log.groupBy("run_id", "kind", "key").agg(
        F.min(text).alias("text"), F.min(F.when(F.col("kind") == "metric", number)).alias("number"),
        F.min("experiment_name").alias("experiment_name"), F.min("logged_at").alias("started_at"),
        F.max(F.when(over, F.col("logged_at"))).alias("ended_at"))

    def latest(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("text")))["value"]

    def as_map(kind: str, value: str, value_type: str) -> Column:
        entry = F.when((F.col("kind") == kind) & F.col("key").isNotNull(), F.struct("key", F.col(value)["value"]))
        return F.map_from_entries(F.collect_list(entry)).cast(f"map<string,{value_type}>")

    return keyed.groupBy("run_id").agg(
        F.min("experiment_name").alias("experiment_name"), latest(F.col("kind") == "status").alias("status"),
        as_map("param", "text", "string").alias("params"), as_map("tag", "text", "string").alias("tags"),
        as_map("metric", "number", "double").alias("metrics"),
        latest((F.col("kind") == "artifact") & (F.col("key") == "model_uri")).alias("model_uri"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))


def experiment_id(name: Column) -> Column:
    """A stable experiment id derived from the exact name text."""
    return F.substring(F.sha2(name, 256), 1, 32)


def upsert_experiments(requests: DataFrame) -> DataFrame:
    """Get-or-create by name: the first request (by time, then sequence) defines the experiment."""
    first = first_per_key(requests, ["experiment_name"], [F.col("requested_at"), F.col("request_seq")],
                          ["artifact_location", "requested_at"],
                          [F.count(F.lit(1)).alias("requests")])
    loc = F.col("artifact_location")
    return first.select("experiment_name", experiment_id(F.col("experiment_name")).alias("experiment_id"),
                        F.when(loc.isNull() | (loc == ""), F.lit(None).cast("string"))
                        .otherwise(loc).alias("artifact_location"),
                        F.col("requested_at").alias("created_at"), "requests")


def primary_metric(runs: DataFrame) -> DataFrame:
    """Each finished run's headline score under its tagged primary metric."""
    name = F.try_element_at("tags", F.lit("primary_metric"))
    valid = F.coalesce(name.isin(*PRIMARY_METRICS), F.lit(False))
    return (runs.where(F.col("status") == "FINISHED")
            .select("run_id", "experiment_name",
                    F.try_element_at("params", F.lit("dataset_version")).alias("dataset_version"),
                    name.alias("metric_name"), valid.alias("valid"),
                    F.when(valid, F.try_element_at("metrics", name)).alias("value"), "model_uri"))


def compare_runs(primary: DataFrame, k: int = 3) -> DataFrame:
    """Top k runs by primary metric per experiment, dataset version and metric."""
    keys = ["experiment_name", "dataset_version", "metric_name"]
    w = Window.partitionBy(*keys).orderBy(F.col("value").desc(), "run_id")
    return (primary.where(F.col("valid") & F.col("value").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "run_id", "value", "model_uri"))


def run_param_changes(runs: DataFrame) -> DataFrame:
    """Parameters whose text differs from the previous run of the same experiment."""
    w = Window.partitionBy("experiment_name").orderBy("started_at", "run_id")
    paired = (runs.select("experiment_name", "run_id", "params", "started_at")
              .withColumn("previous_run_id", F.lag("run_id").over(w))
              .withColumn("_prev", F.lag("params").over(w))
              .where(F.col("previous_run_id").isNotNull()))
    keys = F.array_union(F.map_keys("params"), F.map_keys("_prev"))
    exploded = paired.select("run_id", "previous_run_id", "params", "_prev",
                             F.explode(keys).alias("param"))
    old = F.try_element_at("_prev", F.col("param"))
    new = F.try_element_at("params", F.col("param"))
    return (exploded.where(~old.eqNullSafe(new))
            .select("run_id", "previous_run_id", "param", old.alias("old_value"),
                    new.alias("new_value")))


def metric_trend(runs: DataFrame, metric: str = "test_f1_weighted") -> DataFrame:
    """Each experiment's metric over time, with the best so far and new-best flags."""
    value = F.try_element_at("metrics", F.lit(metric))
    rows = (runs.where(F.col("status") == "FINISHED").withColumn("value", value)
            .where(F.col("value").isNotNull()))
    w = Window.partitionBy("experiment_name").orderBy("started_at", "run_id")
    before = F.max("value").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select(
        "experiment_name", F.row_number().over(w).cast("int").alias("seq"), "run_id", "started_at",
        "value", F.max("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("best_so_far"),
        F.coalesce(F.col("value") > before, F.lit(True)).alias("is_new_best"))


def experiment_run_counts(runs: DataFrame) -> DataFrame:
    """Runs per experiment and dataset version by outcome, with the latest start."""
    status = F.col("status")
    return (runs.withColumn("dataset_version", F.try_element_at("params", F.lit("dataset_version")))
            .groupBy("experiment_name", "dataset_version")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(status == "FINISHED").alias("finished"),
                 F.count_if(status == "FAILED").alias("failed"),
                 F.count_if(~F.coalesce(status.isin("FINISHED", "FAILED"), F.lit(False))).alias("open"),
                 F.max("started_at").alias("last_started_at")))


#: What makes two runs the same configuration: parameters, and the tag of the code version.
CONFIGURATION = ("dataset_version", "n_estimators", "max_depth", "random_state", "test_size")


def rerun_reproducibility(runs: DataFrame) -> DataFrame:
    """Per configuration of finished runs: did repeating it give exactly the same metrics?"""
    keys = [F.try_element_at("tags", F.lit("project_version")).alias("project_version"),
            *[F.try_element_at("params", F.lit(name)).alias(name) for name in CONFIGURATION]]
    f1 = F.try_element_at("metrics", F.lit("test_f1_weighted"))
    rows = runs.where(F.col("status") == "FINISHED").select(
        *keys, F.array_sort(F.map_entries("metrics")).alias("metrics"), F.when(~F.isnan(f1), f1).alias("f1"))
    return rows.groupBy("dataset_version", "project_version", *CONFIGURATION[1:]).agg(
        F.count(F.lit(1)).alias("runs"),
        F.when(F.count(F.lit(1)) > 1, F.min("metrics") == F.max("metrics")).alias("reproducible"),
        F.min("f1").alias("min_f1"), F.max("f1").alias("max_f1"))
