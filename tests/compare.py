"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("specimens", "specimen_lines", "observations", "inbound_requests", "endpoint_replies",
          "served_predictions", "ground_truth", "tracking_log", "experiment_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """(same, message): same row count and the same rows after normalising."""
    spark_rows = normalise([tuple(r) for r in df.collect()])
    duck_rows = normalise(con.execute(sql).fetchall())
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        if a != b:
            return False, f"first difference: spark {a} duckdb {b}"
    return True, f"{len(spark_rows)} rows equal"
