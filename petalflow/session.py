"""Session settings and the shared storage folder jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution for runtime join and
# partition choices, skew-join splitting, and a zone-free clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "petalflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The folder jobs write to: the session's checkpoint folder.

    When none is set and Spark runs in local mode (one machine, so a local
    folder is shared by every task), a fresh folder is made and set as the
    checkpoint folder. On a cluster an unset checkpoint folder is an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    import tempfile
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="petalflow-"))


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set `fallback` only when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir()
    return root


def share_package_path(spark: SparkSession) -> None:
    """Let Python workers import this package from where it lies, on this machine or at the same path on others."""
    environment = spark.sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Jobs that run Python on executors (mapInPandas) need it; a deployment that
    already installs the package on every node, or passes it with --py-files,
    does not. The zip is written to the shared work folder and distributed by
    Spark itself.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import uuid

    from urllib.parse import urlparse

    root = urlparse(work_root(spark))
    if root.scheme not in ("", "file"):
        raise RuntimeError("the work folder is not on a local file system; pass the package to "
                           "executors with --py-files or install it on every node")
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(root.path, f"petalflow-{uuid.uuid4().hex[:8]}")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
