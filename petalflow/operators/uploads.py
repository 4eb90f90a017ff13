"""Uploaded CSV files, stored one row per text line (file_name, line_no, line).

Reading follows the usual CSV conventions: line 1 is the header, a leading
byte-order mark and trailing carriage returns are dropped, empty lines are
skipped, commas inside double quotes do not split, a doubled quote is one
quote, and a field equal to a missing-value token is null. Files are then
gated by the ordered checks of the training flow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalflow import FEATURES
from petalflow.functions.labels import is_missing_token
from petalflow.functions.numbers import parse_integer, parse_number

# Header names of the uploaded files and the typed columns they load into.
CSV_COLUMNS = (("Id", "id"), ("SepalLengthCm", "sepal_length_cm"), ("SepalWidthCm", "sepal_width_cm"),
               ("PetalLengthCm", "petal_length_cm"), ("PetalWidthCm", "petal_width_cm"),
               ("Species", "species"), ("Notes", "notes"))
ID_HEADER, LABEL_HEADER = "Id", "Species"

# A comma and the field after it; commas between quotes belong to the field. Possessive
# repeats never step back, so the time grows with the line's length only.
_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'
_QUOTED = r'"((?:[^"]++|"")*+)"'


def _unquote(field: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(field, _QUOTED, "$1"), '""', '"')


def _fields(line: Column) -> Column:
    """Fields of a CSV line; the quote-aware pattern runs only on lines that hold a quote."""
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def _null_token(field: Column) -> Column:
    return F.when(~is_missing_token(field), field)


def split_lines(specimen_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data lines): headers (file_name, header) and lines (file_name, line_no, fields)."""
    lines = specimen_lines.dropDuplicates(["file_name", "line_no"])
    text = F.regexp_replace(F.col("line"), r"\r+$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)
    lines = lines.select("file_name", "line_no", text.alias("text"))
    headers = lines.where(F.col("line_no") == 1).select("file_name", _fields(F.col("text")).alias("header"))
    data = (lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
            .select("file_name", "line_no", _fields(F.col("text")).alias("fields")))
    return headers, data


def field_of(header: str) -> Column:
    """A line's value in the column with this header name, null if missing."""
    pos = F.array_position(F.col("header"), F.lit(header))
    return F.when(pos > 0, _null_token(F.try_element_at(F.col("fields"), pos.cast("int"))))


def load_specimen_csv(specimen_lines: DataFrame) -> DataFrame:
    """Typed rows, one per data line, with status 'ok', 'ragged' or 'bad_value'.

    Built in three projections (raw fields, typed values, status) so each
    expression stays small enough for code generation and no field is
    extracted twice.
    """
    headers, data = split_lines(specimen_lines)
    joined = data.join(headers, "file_name", "left").withColumn(
        "_ragged", F.size("fields") != F.coalesce(F.size("header"), F.lit(-1)))
    raw = joined.select("file_name", "line_no", "_ragged",
                        *[field_of(header).alias(f"_raw_{name}") for header, name in CSV_COLUMNS])
    typed = raw.select("*", parse_integer(F.col("_raw_id")).alias("id"),
                       *[parse_number(F.col(f"_raw_{f}")).alias(f) for f in FEATURES])
    bad = F.lit(False)
    for name in ("id", *FEATURES):
        bad = bad | (F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull())
    ragged = F.col("_ragged")
    status = F.when(ragged, "ragged").when(bad, "bad_value").otherwise("ok")
    return typed.select(
        "file_name", "line_no", status.alias("status"),
        *[F.when(~ragged, F.col(name)).alias(name) for name in ("id", *FEATURES)],
        *[F.when(~ragged, F.col(f"_raw_{name}")).alias(name) for name in ("species", "notes")])


def _faults(header: Column, fields: Column) -> Column:
    """(pos, is_null) of a line's fields that are missing, or that should be numbers and are not."""
    def fault(column: Column, pos: Column) -> Column:
        value = _null_token(F.get(fields, pos))
        wrong = value.isNull() | (~column.isin(ID_HEADER, LABEL_HEADER) & parse_number(value).isNull())
        return F.when(wrong, F.struct(pos.alias("pos"), value.isNull().alias("is_null")))

    return F.filter(F.transform(header, fault), lambda f: f.isNotNull())


def validate_specimen_files(specimen_lines: DataFrame) -> DataFrame:
    """The ordered file checks; one row per file with its first failure.

    0 a line has more fields than the header; 2 Id or Species missing from the
    header; 3 no data lines; 4 a null in some column (short lines count as
    nulls); 5 fewer than two distinct Species texts; 6 no column besides Id and
    Species; 7 a non-numeric value in another column.
    """
    headers, data = split_lines(specimen_lines)
    lines = data.join(headers, "file_name").select(
        "file_name", (F.size("fields") > F.size("header")).alias("too_long"), field_of(LABEL_HEADER).alias("label"),
        F.explode(F.concat(F.array(F.struct(F.lit(-1).alias("pos"), F.lit(False).alias("is_null"))),
                           _faults(F.col("header"), F.col("fields")))).alias("fault"))
    # One row per file and kind of fault, and one (pos -1) that counts the file's lines.
    counted = lines.groupBy("file_name", "fault").agg(
        F.count(F.lit(1)).alias("n"), F.max("too_long").alias("too_long"), F.min("label").alias("least_label"),
        F.max("label").alias("greatest_label"))
    by_file = counted.groupBy("file_name").agg(
        F.sum(F.when(F.col("fault.pos") < 0, F.col("n"))).alias("data_rows"), F.max("too_long").alias("too_long"),
        F.array_sort(F.collect_set(F.when(F.col("fault.pos") >= 0, F.col("fault")))).alias("faults"),
        (F.min("least_label") < F.max("greatest_label")).alias("several_classes"))
    files = (headers.join(by_file, "file_name", "left")
             .withColumn("data_rows", F.coalesce("data_rows", F.lit(0)).cast("long")))

    def names(cond) -> Column:
        return F.concat_ws(",", F.transform(F.filter("faults", cond), lambda f: F.get("header", f["pos"])))

    def header_has(name: str) -> Column:
        return F.array_contains(F.col("header"), F.lit(name))

    missing_required = F.concat_ws(",", F.array_sort(F.filter(
        F.array(F.when(~header_has(ID_HEADER), F.lit(ID_HEADER)),
                F.when(~header_has(LABEL_HEADER), F.lit(LABEL_HEADER))), lambda x: x.isNotNull())))
    null_cols = names(lambda f: f["is_null"])
    non_numeric = names(lambda f: ~f["is_null"])
    others = F.size(F.filter("header", lambda h: ~h.isin(ID_HEADER, LABEL_HEADER)))
    failed = (F.when(F.col("too_long"), F.struct(F.lit(0), F.lit("")))
              .when(missing_required != "", F.struct(F.lit(2), missing_required))
              .when(F.col("data_rows") == 0, F.struct(F.lit(3), F.lit("")))
              .when(null_cols != "", F.struct(F.lit(4), null_cols))
              .when(~F.coalesce("several_classes", F.lit(False)), F.struct(F.lit(5), F.lit("")))
              .when(others == 0, F.struct(F.lit(6), F.lit("")))
              .when(non_numeric != "", F.struct(F.lit(7), non_numeric)))
    return (files.withColumn("_f", failed)
            .select("file_name", "data_rows", F.col("_f").isNull().alias("passed"),
                    F.col("_f.col1").cast("int").alias("failed_check"),
                    F.coalesce(F.col("_f.col2"), F.lit("")).alias("detail")))


def accepted_rows(specimen_lines: DataFrame) -> DataFrame:
    """Rows of files that pass every check and load with status 'ok'."""
    passed = validate_specimen_files(specimen_lines).where("passed").select("file_name")
    return (load_specimen_csv(specimen_lines).join(passed, "file_name", "left_semi")
            .where(F.col("status") == "ok")
            .select("file_name", "line_no", "id", *FEATURES, "species"))
