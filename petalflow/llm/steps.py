"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.plans.storage import new_folder
from petalflow.session import share_package_path
from petalflow.sources.tables import read_table


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for jobs that run Python on executors."""
    share_package_path(spark)
    return read_table(spark, folder, name)


def stored(df: DataFrame, name: str, compression: str = "snappy", folders: Sequence[str] = ()) -> DataFrame:
    """Write `df` to the shared work folder, with a folder per value of the columns `folders`, and read it back.

    Later steps start from the files, so a lost executor costs one step and not
    the whole lineage, and a result used twice is computed once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, partitionBy=list(folders) or None, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column, name: str,
                  rows: int, rows_per_bucket: int = 20_000) -> DataFrame:
    """Add `name`: the sum of `value` up to and including each row, within `groups`, by `order`.

    `order` names a column with few values and then a long column spread evenly
    over its range, such as a hash. The first and the top bits of the second
    cut every group into buckets that are summed first, so no task ever sorts a
    whole group; `rows` is the row count, from which the number of buckets follows.
    """
    bits = max(0, (max(rows, 1) // rows_per_bucket).bit_length())
    coarse, fine = order
    bucketed = df.withColumn("__bucket", F.shiftright(F.col(fine), 64 - bits) if bits else F.lit(0).cast("long"))
    keys = [*groups, coarse, "__bucket"]
    before = Window.partitionBy(*groups).orderBy(coarse, "__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(*keys).agg(F.sum(value).alias("__sum"))
               .withColumn("__before", F.coalesce(F.sum("__sum").over(before), F.lit(0))).drop("__sum"))
    within = Window.partitionBy(*keys).orderBy(fine).rowsBetween(Window.unboundedPreceding, 0)
    return (bucketed.withColumn("__within", F.sum(value).over(within)).join(offsets, keys)
            .withColumn(name, F.col("__before") + F.col("__within")).drop("__bucket", "__before", "__within"))


#: Bits of the filter in `split_by_members`: 2 MB, whatever the data.
FILTER_BITS = 24


def split_by_members(df: DataFrame, column: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of `df` whose long `column` may be in the one column of `members`, and rows that surely are not.

    A bitmap of hashed members, of fixed size, goes to every task, so nothing is
    shuffled. An exact join of the first part then moves less data.
    """
    marks = members.toDF("__member").select(F.xxhash64("__member", F.lit(17)).alias("__hash"))
    cell = F.shiftrightunsigned("__hash", 64 - FILTER_BITS + 6)
    bit = F.expr("shiftleft(1L, cast(__hash & 63 as int))")
    cells = marks.groupBy(cell.alias("__cell")).agg(F.bit_or(bit).alias("__bits"))
    hashed = df.withColumn("__hash", F.xxhash64(column, F.lit(17))).withColumn("__cell", cell)
    told = hashed.join(F.broadcast(cells), "__cell", "left").withColumn(
        "__may", F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False)))
    extra = ["__hash", "__cell", "__bits", "__may"]
    return told.filter("__may").drop(*extra), told.filter("NOT __may").drop(*extra)


def in_tiles(members: DataFrame, group: str, member: str, tile: int, least: int) -> DataFrame:
    """Name, as `group`, the comparisons that each member of a group of `least` or more takes part in.

    A group of up to `tile` members is one comparison. Members of a larger group
    are dealt into tiles by the long column `member`, and every pair of tiles is one.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= least)
    mine = F.pmod(F.xxhash64(member), F.col("__tiles")).cast("int")
    return (members.join(sizes, group).withColumn("__tiles", F.ceil(F.col("__n") / tile).cast("int"))
            .withColumn("__mine", mine)
            .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__tiles") - 1)))
            .withColumn("group", F.xxhash64(group, F.least("__mine", "__other"), F.greatest("__mine", "__other")))
            .drop("__n", "__tiles", "__mine", "__other"))


def without_members(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Rows of `df` whose long `column` is not in the one column of `members`; null stays."""
    may, others = split_by_members(df, column, members)
    return may.join(members.toDF(column), column, "left_anti").unionByName(others)


def row_key(doc_id: Column, text: Column) -> Column:
    """The id of a document, or a hash of its text where the id is missing."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text))
