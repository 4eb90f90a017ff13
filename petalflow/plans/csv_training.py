"""Train on any labelled CSV table: its columns, their types and the features come from the file."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.operators import evaluation as E
from petalflow.operators.model import fit_forest, layout_partitions, predict
from petalflow.operators.splitting import feature_list_json, split_quotas, stratified_split
from petalflow.plans.storage import read_written, write_once
from petalflow.plans.training import (SplitImpossible, TableCheckFailed, TrainingRun, TrainingSettings,
                                      append_run_records, load_model, load_signature, save_model, split_metrics,
                                      store_reports)
from petalflow.sources import csv_tables as C


@dataclass(frozen=True)
class CsvTable:
    """A CSV table in its own types, with what its profile says about training on it."""
    table: DataFrame
    rows: int
    id_col: str
    label_col: str
    features: tuple[tuple[str, str], ...]
    failure: tuple[int, str] | None


def open_csv_table(spark: SparkSession, path: str, id_col: str, label_col: str) -> CsvTable:
    """Read and profile a CSV file; every column but id and label is a feature."""
    text = C.read_csv(spark, path)
    found = C.profile(text, label_col)
    features = tuple((column.name, column.data_type) for column in found.columns if column.name not in (id_col, label_col))
    return CsvTable(C.typed(text, found), found.rows, id_col, label_col, features,
                    C.first_failure(found, id_col, label_col))


def _named(columns: list[str]) -> list[F.Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in columns]


def train_csv_table(data: CsvTable, name: str, store: str, settings: TrainingSettings = TrainingSettings()) -> TrainingRun:
    """Split, fit, score and save one forest on a table that passes its checks; see `first_failure`.

    Inside the flow columns go by position, so a file may call its columns
    anything. The signature saved with the model holds their names and types.
    """
    if data.failure:
        raise TableCheckFailed(data.failure[0], "csv table", data.failure[1])
    spark = data.table.sparkSession
    inputs = [f"f{i}" for i in range(len(data.features))]
    rows = data.table.select(*_named([data.id_col, data.label_col, *(feature for feature, _ in data.features)])).toDF(
        "id", "species", *inputs).withColumn("species", F.col("species").cast("string"))
    quotas = split_quotas(rows, settings.test_fraction, by=()).persist()
    sizes = quotas.agg(F.sum("train_rows").alias("train"), F.sum("test_rows").alias("test"),
                       F.count(F.lit(1)).alias("classes")).first()
    if not sizes["classes"]:
        raise SplitImpossible(f"{name} cannot be split with every class on both sides")
    run_id = uuid.uuid4().hex
    folder, model_path = f"{store}/runs/{run_id}", f"{store}/models/{run_id}"
    write_once(stratified_split(rows, quotas, settings.forest.seed, by=(), keep=inputs), f"{folder}/split")
    quotas.unpersist()
    split = read_written(spark, f"{folder}/split")
    train, partitions = split.where("split = 'train'"), layout_partitions(sizes["train"])
    model = fit_forest(train, features=inputs, settings=settings.forest, partitions=partitions)
    save_model(model, train, "id", data.features, partitions, model_path)
    pairs = predict(model, split).select("split", F.col("species").alias("actual"), F.col("prediction").alias("predicted"))
    store_reports(E.pair_counts(pairs.where("split = 'test'").withColumn("run_id", F.lit(run_id))), f"{store}/reports", run_id)
    metrics = split_metrics(pairs).persist()
    values = {f"{r['split']}_{r['metric']}": r["value"] for r in metrics.collect()}
    forest = settings.forest
    params = {"n_estimators": forest.n_estimators, "max_depth": forest.max_depth, "random_state": forest.seed,
              "test_size": settings.test_fraction, "dataset_version": name,
              "feature_columns": feature_list_json([feature for feature, _ in data.features]),
              "train_rows": sizes["train"], "test_rows": sizes["test"], "class_count": sizes["classes"]}
    tags = {**settings.tags, "purpose": f"{data.label_col} classification", "dataset": name,
            "primary_metric": settings.primary_metric}
    run = TrainingRun(run_id, name, folder, model_path, model, split, metrics, values,
                      {key: str(value) for key, value in params.items()}, tags, experiment=name)
    append_run_records(spark, [run], f"{store}/run_records")
    return run


def predict_table(spark: SparkSession, model_path: str, table: DataFrame) -> DataFrame:
    """`table` with `prediction`, by a model saved with its signature; features are found by the signature's names."""
    model = load_model(model_path)
    inputs = [name for name, _ in load_signature(spark, model_path)]
    whole = table.select(F.struct(*_named(table.columns)).alias("_pf_row"),
                         *[column.alias(own) for column, own in zip(_named(inputs), model.stages[0].getInputCols())])
    return predict(model, whole, keep_invalid=True).select("_pf_row.*", "prediction")
