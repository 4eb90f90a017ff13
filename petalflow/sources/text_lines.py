"""Text files as (file_name, line_no, line) rows, numbered without sending a file to one task.

Spark reads a large text file in several byte-range splits. Each split's
rows are read consecutively by one task, so `monotonically_increasing_id`
numbers them consecutively; the split's start offset (`_metadata.
file_block_start`) orders the splits of a file. Line numbers then follow
from a small table of row counts per (file, split): a running total over the
splits of each file gives every split's first line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under `path`, with its file and 1-based line number.

    The counting scan and the numbering scan read the same file listing with
    the same splits, so they assign the same row ids; nothing is cached.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    splits = raw.groupBy("file_name", "_split").agg(F.min("_row").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(offsets.select("file_name", "_split", "_first", "_offset"), ["file_name", "_split"])
            .select("file_name",
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "line"))
