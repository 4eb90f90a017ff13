"""Exactly-once outputs for micro-batch streams.

Each micro-batch is written to its own folder, `batch=<id>`, at most once:
a batch replayed after a restart finds its folder finished and is skipped, and
one that was cut off is written again beside what it left.
Two ways to read the result back:

* `read_first`: the first row of each key by a given order.
* `read_distinct_counts`: distinct row ids per group, for rows that may come again.

So the streams only write what they see, and keep no state of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.functions.ordering import first_per_key
from petalflow.plans.storage import finished, read_attempts, write_once


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each (transformed) micro-batch once."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        write_once(out, f"{path.rstrip('/')}/batch={batch_id}")
    return write


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    batches = finished(spark, f"{path.rstrip('/')}/batch=*")
    if not batches:
        return spark.createDataFrame([], f"{schema}, batch long")
    return read_attempts(spark, path.rstrip("/"), list(batches.values()))


def read_first(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str],
               schema: str, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key over all batches: the smallest by `order`, with `extra` aggregates over its rows."""
    return first_per_key(_batches(spark, path, schema), list(keys), order, list(columns), extra)


def read_distinct_counts(spark: SparkSession, path: str, keys: Sequence[str], row_id: str, name: str,
                         schema: str) -> DataFrame:
    """Distinct values of `row_id` per group over all batches; a null id counts as one row of its group.

    Repeats are dropped by group and id first, so a hot group is spread over all tasks.
    """
    rows = _batches(spark, path, schema).select(*keys, row_id).distinct()
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
