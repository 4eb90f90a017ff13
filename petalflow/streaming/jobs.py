"""Streaming jobs over tables read as file streams.

Each job reads a Parquet table as a stream, keeps progress in a checkpoint
folder and writes micro-batches once (see `sinks`). Run with
`available_now=True` to process what is there and stop; run again with the
same folders to resume without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.operators.observations import OBSERVATION_COLUMNS, dedupe_observations, delivery_order
from petalflow.operators.replies import with_reply_code
from petalflow.plans.storage import is_file
from petalflow.plans.training import score_rows
from petalflow.streaming.sinks import batch_writer, read_distinct_counts, read_first

OBSERVATION_SCHEMA = ("obs_id long, station string, observed_at timestamp_ntz, received_at timestamp_ntz, "
                      "sepal_length_cm double, sepal_width_cm double, petal_length_cm double, "
                      "petal_width_cm double")
REPLY_SCHEMA = ("reply_id long, batch_id long, attempt int, sent_at timestamp_ntz, status int, "
                "transport_error string, body string, latency_ms double, row_ids array<long>")
PREDICTION_SCHEMA = "pred_id long, obs_id long, run_id string, predicted string, scored_at timestamp_ntz"


def read_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A Parquet folder, or one Parquet file, read as a stream of new files.

    A file stream watches a folder; a single file is read by watching its
    folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True, once_timeout: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(once_timeout)
    return query


DEDUPED_SCHEMA = OBSERVATION_SCHEMA + ", deliveries long"


def ingest_observations(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Stream observations into a table keyed by obs_id: first delivery by received_at, deliveries counted.

    The stream keeps no state. Each micro-batch adds its own first deliveries and
    counts, and reading folds them per obs_id, however late a redelivery comes.
    """
    stream = read_stream(spark, source, OBSERVATION_SCHEMA, max_files)
    _run(stream.writeStream.foreachBatch(batch_writer(table, dedupe_observations)), checkpoint, available_now)
    return read_first(spark, table, ["obs_id"], delivery_order(), [c for c in OBSERVATION_COLUMNS if c != "obs_id"],
                      DEDUPED_SCHEMA, [F.sum("deliveries").alias("deliveries")])


def score_observations(spark: SparkSession, source: str, model_path: str, table: str,
                       checkpoint: str, available_now: bool = True,
                       max_files: int | None = None) -> DataFrame:
    """Score observations as they arrive; one row per obs_id from its first delivery.

    The model is loaded once per run, and every delivery is scored where it is
    read: no state and no shuffle. Reading keeps the first delivery of each
    obs_id, so a redelivery never adds a second row.
    """
    model = PipelineModel.load(f"{model_path.rstrip('/')}/model")
    stream = read_stream(spark, source, OBSERVATION_SCHEMA, max_files)

    def score(batch: DataFrame) -> DataFrame:
        return score_rows(model, batch.withColumn("delivered", F.struct(*delivery_order())), ["obs_id", "station", "delivered"])

    _run(stream.writeStream.foreachBatch(batch_writer(table, score)), checkpoint, available_now)
    return read_first(spark, table, ["obs_id"], [F.col("delivered")], ["station", "status", "predicted"],
                      "obs_id long, station string, delivered long, status string, predicted string")


def _counted_once(spark: SparkSession, rows: DataFrame, table: str, checkpoint: str, keys: list[str], row_id: str,
                  name: str, schema: str, available_now: bool) -> DataFrame:
    """Write (keys, row id) of each row as it comes; reading counts the distinct ids of each group.

    The stream keeps no state and shuffles nothing, however late a row comes again.
    """
    _run(rows.select(*keys, row_id).writeStream.foreachBatch(batch_writer(table)), checkpoint, available_now)
    return read_distinct_counts(spark, table, keys, row_id, name, schema)


def reply_outcomes_hourly(spark: SparkSession, source: str, table: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Distinct replies per hour of sending and outcome code, however late rows arrive."""
    coded = with_reply_code(read_stream(spark, source, REPLY_SCHEMA, max_files)).withColumn(
        "window_start", F.window("sent_at", "1 hour").start.cast("timestamp_ntz"))
    return _counted_once(spark, coded, table, checkpoint, ["window_start", "code"], "reply_id", "replies",
                         "window_start timestamp_ntz, code string, reply_id long", available_now)


def prediction_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      minutes: int = 10, available_now: bool = True,
                      max_files: int | None = None) -> DataFrame:
    """Predicted classes per model in tumbling windows of scoring time, log rows once."""
    rows = (read_stream(spark, source, PREDICTION_SCHEMA, max_files).where(F.col("predicted").isNotNull())
            .withColumn("window_start", F.window("scored_at", f"{minutes} minutes").start.cast("timestamp_ntz")))
    return _counted_once(spark, rows, table, checkpoint, ["window_start", "run_id", "predicted"], "pred_id", "n",
                         "window_start timestamp_ntz, run_id string, predicted string, pred_id long", available_now)
