"""Hold tables and uploaded files to the signature saved with a model: names, order and types of its inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalflow.functions.numbers import parse_integer, parse_number
from petalflow.operators.uploads import field_of, split_lines

Signature = Sequence[tuple[str, str]]


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def signature_findings(df: DataFrame, signature: Signature) -> DataFrame:
    """(position, column_name, data_type, found_position, found_type, in_order, uncastable, missing) per model input.

    `uncastable` counts values that are there but don't fit the type. A column
    that the table lacks has nulls; one is out of order if it doesn't follow the
    signature's columns before it.
    """
    types, counts, last = dict(df.dtypes), [], -1
    for i, (name, kind) in enumerate(signature):
        if name in types:
            cell = F.col("`" + name.replace("`", "``") + "`")
            missing = cell.isNull() | (F.isnan(cell) if types[name] in ("float", "double") else F.lit(False))
            counts += [F.count_if(~missing & cell.try_cast(kind).isNull()).alias(f"bad{i}"), F.count_if(missing).alias(f"none{i}")]
    found = df.agg(*counts or [F.lit(0)]).first().asDict()
    rows = []
    for i, (name, kind) in enumerate(signature):
        at = df.columns.index(name) if name in types else None
        in_order = None if at is None else at > last
        last = last if at is None else max(last, at)
        rows.append((i + 1, name, kind, None if at is None else at + 1, types.get(name), in_order,
                     found.get(f"bad{i}"), found.get(f"none{i}")))
    return df.sparkSession.createDataFrame(rows, T.StructType.fromDDL(
        "position int, column_name string, data_type string, found_position int, found_type string, in_order boolean, "
        "uncastable long, missing long"))


def held_lines(lines: DataFrame, signature: Signature, inputs: Sequence[str]) -> DataFrame:
    """(file_name, line_no, status, at_fault, inputs...) for the data lines of uploaded files.

    The first status that applies holds: `missing_column`, `wrong_order` and
    `wrong_type` for every line of a file whose header lacks a signature column, has
    them in another order, or whose complete lines hold a value of another type;
    then `unscorable` for a line with a missing or infinite value or of another
    length than the header; else `scored`. `at_fault` names a file's columns
    that break the signature. Other columns may stand anywhere.
    """
    headers, data = split_lines(lines)
    names = [name for name, _ in signature]
    places = [F.array_position("header", F.lit(name)) for name in names]
    absent = F.filter(F.array(*[F.when(place == 0, F.lit(name)) for place, name in zip(places, names)]), F.isnotnull)
    moved = F.filter(F.array(F.lit(None).cast("string"), *[
        F.when(after <= before, F.lit(name)) for before, after, name in zip(places, places[1:], names[1:])]), F.isnotnull)
    headers = headers.withColumn("absent", absent).withColumn("moved", moved)
    raw = data.join(headers, "file_name", "left").select(
        "file_name", "line_no", F.coalesce("absent", F.array(*map(F.lit, names))).alias("absent"), "moved",
        (F.size("fields") != F.coalesce(F.size("header"), F.lit(-1))).alias("ragged"),
        *[field_of(name).alias(f"raw_{own}") for name, own in zip(names, inputs)])
    parse = {"bigint": parse_integer, "double": parse_number}
    read = raw.select("*", *[parse[kind](F.col(f"raw_{own}")).alias(own) for (_, kind), own in zip(signature, inputs)])
    wrong = [~F.col("ragged") & F.col(f"raw_{own}").isNotNull() & F.col(own).isNull() for own in inputs]
    # One row per file; a hot file is combined inside each task first.
    typed = read.groupBy("file_name").agg(*[F.max(bad).alias(f"bad_{own}") for bad, own in zip(wrong, inputs)])
    mistyped = F.filter(F.array(*[F.when(F.col(f"bad_{own}"), F.lit(name)) for name, own in zip(names, inputs)]), F.isnotnull)
    told = read.join(typed.select("file_name", mistyped.alias("mistyped")), "file_name")
    unusable = F.col("ragged") | _any([F.col(own).isNull() | (F.abs(F.col(own)) == float("inf")) for own in inputs])
    status, fault = F, F
    for name, columns in (("missing_column", "absent"), ("wrong_order", "moved"), ("wrong_type", "mistyped")):
        status = status.when(F.size(columns) > 0, F.lit(name))
        fault = fault.when(F.size(columns) > 0, F.col(columns))
    return told.select("file_name", "line_no", status.when(unusable, "unscorable").otherwise("scored").alias("status"),
                       fault.alias("at_fault"), *inputs)
