"""Spark session setup shared by jobs and tests.

Jobs run with the session time zone pinned to UTC; every conversion to the
business zone is explicit (see ``quayside.functions.time``), so results do not
depend on the machine's zone.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quayside") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers that run its UDFs.

    The package's modules are zipped once per application and handed to
    ``addPyFile``, which distributes the archive to every executor (the same
    thing ``--py-files`` does at submit time). The archive is staged on the
    driver's own disk only for the hand-over.
    """
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import quayside
    root = os.path.dirname(os.path.abspath(quayside.__file__))
    staging = tempfile.mkdtemp(prefix="quayside-pkg-")
    archive = os.path.join(staging, "quayside.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; only when
    that is unset (local runs and tests) a fresh local folder is taken and
    recorded in the session so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir is not set: on a cluster it must name a folder that all machines share")
    local = tempfile.mkdtemp(prefix="quayside-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        import uuid
        return f"{root}/{name}-{uuid.uuid4().hex}"
    base = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
