"""Folders and write-once outputs on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from petalflow.session import work_root


#: Names the folder of one attempt to write; readers see it as a column and drop it.
ATTEMPT = "petalflow_write"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def require_path(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError unless `path` (a file, folder or glob) matches something."""
    fs, p = _fs_path(spark, path)
    matches = fs.globStatus(p)
    if matches is None or len(matches) == 0:
        raise FileNotFoundError(f"no file or folder matches {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def finished(spark: SparkSession, pattern: str) -> dict[str, str]:
    """For each folder that matches `pattern` (a path or glob), its first finished attempt.

    One listing finds them all, however many folders match.
    """
    fs, p = _fs_path(spark, f"{pattern.rstrip('/')}/{ATTEMPT}=*/_SUCCESS")
    attempts = sorted(str(marker.getPath().getParent()) for marker in fs.globStatus(p) or ())
    found: dict[str, str] = {}
    for attempt in attempts:
        found.setdefault(attempt.rsplit("/", 1)[0], attempt)
    return found


def committed(spark: SparkSession, path: str) -> bool:
    """True when a `write_once` to `path` finished."""
    return bool(finished(spark, path))


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write `df` as Parquet under `path` unless a finished write is already there.

    Returns True when it wrote. Every attempt has a folder of its own, and
    readers take a finished one (`read_written`). A write that was cut off is
    therefore simply done again, a replay adds nothing, and nothing is deleted.
    """
    if committed(df.sparkSession, path):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{ATTEMPT}={uuid.uuid4().hex}")
    return True


def read_written(spark: SparkSession, root: str, pattern: str = "", schema: StructType | None = None) -> DataFrame:
    """Read what `write_once` finished at `root`, or at all folders `pattern` below it.

    Folder names of the form `name=value` below `root` become columns.
    Raises FileNotFoundError when nothing is finished.
    """
    root = root.rstrip("/")
    attempts = finished(spark, f"{root}/{pattern}" if pattern else root)
    if not attempts:
        raise FileNotFoundError(f"{root}/{pattern} holds no finished write")
    return read_attempts(spark, root, list(attempts.values()), schema)


def read_attempts(spark: SparkSession, root: str, attempts: list[str], schema: StructType | None = None) -> DataFrame:
    """Read finished attempts below `root` in one scan."""
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema else reader).parquet(*attempts).drop(ATTEMPT)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with this text unless it exists; of several writers at once, one succeeds.

    The text is written beside it first and then renamed without overwriting, so
    readers never see part of it. Returns True for the writer that created it.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _fs_path(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    try:
        context.rename(draft, target, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError:
        if not fs.exists(target):
            raise
        fs.delete(draft, False)
        return False
    return True


def new_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    base = (root or work_root(spark)).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def new_part(name: str) -> str:
    """A folder name `name=<time>-<random>` for one more part of a table; later parts sort last."""
    return f"{name}=t{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
