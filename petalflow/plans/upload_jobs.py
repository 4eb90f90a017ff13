"""Jobs over uploaded CSV files stored as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.operators import uploads as U
from petalflow.operators.model import predict
from petalflow.operators.signatures import held_lines
from petalflow.plans.storage import finished, new_folder, new_part, read_written, require_path, write_once
from petalflow.plans.training import METRICS, TrainingSettings, load_model, load_signature, train_and_evaluate
from petalflow.sources.tables import Tables
from petalflow.sources.text_lines import read_lines


def load_specimen_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every uploaded file, one per data line, with a line status."""
    return U.load_specimen_csv(Tables(spark, folder).specimen_lines)


def validate_specimen_files(spark: SparkSession, folder: str) -> DataFrame:
    """The first failing check of every uploaded file."""
    return U.validate_specimen_files(Tables(spark, folder).specimen_lines)


def ingest_uploads(lines: DataFrame, training_table: str, rejected_table: str) -> DataFrame:
    """Append accepted files' ok rows to the training table and record rejected files.

    Each run adds one part to each table, and only finished parts are read.
    Files that either table holds are skipped, so a rerun, or a run after a
    stop part way through, adds nothing twice and leaves nothing out.
    """
    spark = lines.sparkSession
    done = None
    for table in (training_table, rejected_table):
        if finished(spark, f"{table}/ingested=*"):
            seen = read_written(spark, table, "ingested=*").select("file_name").distinct()
            done = seen if done is None else done.unionByName(seen)
    pending = lines if done is None else lines.join(done, "file_name", "left_anti")
    pending = pending.cache()
    verdicts = U.validate_specimen_files(pending).cache()
    rejected = verdicts.where(~F.col("passed")).select("file_name", "failed_check", "detail", "data_rows")
    accepted = (U.load_specimen_csv(pending)
                .join(verdicts.where("passed").select("file_name"), "file_name", "left_semi")
                .where(F.col("status") == "ok")
                .select("file_name", "line_no", "id", *U.FEATURES, "species"))
    write_once(accepted, f"{training_table}/{new_part('ingested')}")
    write_once(rejected, f"{rejected_table}/{new_part('ingested')}")
    pending.unpersist()
    verdicts.unpersist()
    return read_written(spark, training_table, "ingested=*").drop("ingested")


def as_dataset_version(uploaded: DataFrame, dataset_version: str) -> DataFrame:
    """Ingested rows as training rows of one dataset version; uploads carry no time and no notes."""
    return uploaded.select("id", F.lit(dataset_version).alias("dataset_version"), *U.FEATURES, "species",
                           F.lit(None).cast("timestamp_ntz").alias("collected_at"),
                           F.lit(None).cast("string").alias("notes"))


def train_from_uploads(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """From uploaded files to a model: gate the files, then train on all accepted rows as version 'uploads'."""
    out = store or new_folder(spark, "train_from_uploads")
    uploaded = ingest_uploads(Tables(spark, folder).specimen_lines, f"{out}/training_rows", f"{out}/rejected_files")
    run = train_and_evaluate(as_dataset_version(uploaded, "uploads"), "uploads", out, verify=False)
    rows = F.when(F.col("split") == "train", int(run.params["train_rows"])).otherwise(int(run.params["test_rows"]))
    return (run.metrics.groupBy("split").pivot("metric", list(METRICS)).agg(F.first("value"))
            .select("split", rows.cast("long").alias("rows"), *METRICS))


def score_lines(lines: DataFrame, model_path: str, report: str) -> DataFrame:
    """(file_name, line_no, status, predicted) for the data lines of uploaded files, by a saved model.

    Files are held to the signature stored with the model (see `held_lines`).
    Those that break it are written to the folder `report`, with the columns at fault.
    """
    spark = lines.sparkSession
    model = load_model(model_path)
    held = held_lines(lines, load_signature(spark, model_path), model.stages[0].getInputCols())
    write_once(held.where("at_fault IS NOT NULL").groupBy("file_name", "status", "at_fault").agg(
        F.count(F.lit(1)).alias("data_rows")), report)
    return predict(model, held, keep_invalid=True).select(
        "file_name", "line_no", "status", F.when(F.col("status") == "scored", F.col("prediction")).alias("predicted"))


def score_uploaded_files(spark: SparkSession, folder: str, dataset_version: str = "v2026.04",
                         model_path: str | None = None) -> DataFrame:
    """Score uploaded files with the model at `model_path`, or with one newly trained on a dataset version."""
    out = new_folder(spark, "score_uploaded_files")
    tables = Tables(spark, folder)
    if model_path is None:
        headers = {name: header for header, name in U.CSV_COLUMNS}
        settings = TrainingSettings(input_names=tuple(headers[name] for name in U.FEATURES))
        model_path = train_and_evaluate(tables.specimens, dataset_version, out, settings, verify=False).model_path
    return score_lines(tables.specimen_lines, model_path, f"{out}/signature_breaches")


def ingest_specimen_uploads(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The upload job over all stored files; returns the training table's ingested rows."""
    out = store or new_folder(spark, "ingest_specimen_uploads")
    return ingest_uploads(Tables(spark, folder).specimen_lines, f"{out}/training_rows",
                          f"{out}/rejected_files")


def ingest_csv_files(spark: SparkSession, path: str, training_table: str, rejected_table: str) -> DataFrame:
    """The upload job over CSV files on storage (a folder or glob), read line by line.

    The first check comes before any job: a path that matches nothing raises
    FileNotFoundError.
    """
    require_path(spark, path)
    return ingest_uploads(read_lines(spark, path), training_table, rejected_table)


def load_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of CSV files on storage, one per data line, with a line status."""
    require_path(spark, path)
    return U.load_specimen_csv(read_lines(spark, path))


def validate_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The ordered checks of CSV files on storage; a path matching nothing raises FileNotFoundError."""
    require_path(spark, path)
    return U.validate_specimen_files(read_lines(spark, path))
