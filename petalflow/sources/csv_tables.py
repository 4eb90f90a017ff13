"""CSV tables of any columns: read as text, profiled in one pass, then typed by what their values allow."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.functions.labels import is_missing_token
from petalflow.functions.numbers import parse_integer, parse_number
from petalflow.plans.storage import require_path

#: Holds a record whose number of fields differs from the header's.
UNEVEN = "_pf_uneven"


def has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """True if some line ends inside a quoted field, which shows in an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or a folder of files with equal headers, as text columns named by the header.

    Missing-value tokens and empty fields are null, a doubled quote is one
    quote, and white space is kept. Spark reads large files in splits; only files
    with line breaks inside fields are read by one task each. Records of another
    length than the header are told in the column UNEVEN.
    """
    require_path(spark, path)
    reader = (spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)
              .option("multiLine", has_line_breaks_in_fields(spark, path))
              .option("columnNameOfCorruptRecord", UNEVEN))
    names = reader.csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in [*names, UNEVEN])
    raw = reader.schema(schema).csv(path)
    cells = [raw[f"`{name.replace('`', '``')}`"] for name in names]
    return raw.select(*[F.when(~is_missing_token(cell), cell).alias(name) for cell, name in zip(cells, names)], UNEVEN)


@dataclass(frozen=True)
class ColumnProfile:
    """What the values of a text column allow."""
    name: str
    missing: int
    not_whole: int
    not_numbers: int
    infinite: int

    @property
    def data_type(self) -> str:
        """The narrowest type that holds every value."""
        return "string" if self.not_numbers else "double" if self.not_whole else "bigint"


@dataclass(frozen=True)
class TableProfile:
    rows: int
    too_long: int
    several_labels: bool
    columns: tuple[ColumnProfile, ...]


def profile(table: DataFrame, label_col: str) -> TableProfile:
    """Counts per column of `read_csv`'s table, from one aggregate that combines inside each task.

    Two labels exist if the smallest and the largest differ, so labels are never gathered.
    """
    names = [name for name in table.columns if name != UNEVEN]
    # Positions as names: any text may name a column of the file.
    cells = table.toDF(*[f"c{i}" for i in range(len(names))], UNEVEN)
    counts = [F.count(F.lit(1)).alias("rows"),
              F.count_if(F.col(UNEVEN).isNotNull() & F.col(f"c{len(names) - 1}").isNotNull()).alias("too_long")]
    for i in range(len(names)):
        cell = F.col(f"c{i}")
        number = parse_number(cell)
        counts.append(F.struct(
            F.count_if(cell.isNull()), F.count_if(cell.isNotNull() & parse_integer(cell).isNull()),
            F.count_if(cell.isNotNull() & number.isNull()), F.count_if(F.abs(number) == float("inf"))).alias(f"p{i}"))
    several = F.lit(False)
    if label_col in names:
        label = F.col(f"c{names.index(label_col)}")
        several = F.coalesce(F.min(label) < F.max(label), F.lit(False))
    found = cells.agg(*counts, several.alias("several")).first()
    return TableProfile(found["rows"], found["too_long"], found["several"],
                        tuple(ColumnProfile(name, *found[f"p{i}"]) for i, name in enumerate(names)))


def first_failure(found: TableProfile, id_col: str, label_col: str) -> tuple[int, str] | None:
    """(number, detail) of the first ordered check that the table fails, or None.

    0 a record is longer than the header; 2 the id or the label is missing from
    the header; 3 no rows; 4 a column has missing values; 5 fewer than two
    labels; 6 no feature; 7 a feature is not a number; 8 a feature is infinite.
    """
    names = [column.name for column in found.columns]
    features = [column for column in found.columns if column.name not in (id_col, label_col)]
    absent = sorted({id_col, label_col} - set(names))
    missing = [column.name for column in found.columns if column.missing]
    text = [column.name for column in features if column.not_numbers]
    checks = [(0, found.too_long, ""), (2, absent, ",".join(absent)), (3, not found.rows, ""),
              (4, missing, ",".join(missing)), (5, not found.several_labels, ""), (6, not features, ""),
              (7, text, ",".join(text)), (8, any(column.infinite for column in features), "")]
    return next(((number, detail) for number, failed, detail in checks if failed), None)


def typed(table: DataFrame, found: TableProfile) -> DataFrame:
    """The table with every column in its narrowest type."""
    parse = {"bigint": parse_integer, "double": parse_number, "string": lambda cell: cell}
    return table.select(*[parse[column.data_type](table[f"`{column.name.replace('`', '``')}`"]).alias(column.name)
                          for column in found.columns])
