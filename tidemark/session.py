"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


# Runtime SQL settings the jobs are designed for: adaptive execution re-plans joins
# from actual sizes, splits skewed join partitions and coalesces small ones.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` (and optionally the shuffle partition count) to a running session.

    On a cluster, size ``shuffle_partitions`` so that one partition of the largest
    shuffle fits an executor task (for example input bytes / 256 MB); adaptive
    execution then coalesces the small ones.  Results do not depend on the
    session time zone; UTC only makes displayed timestamps read as stored.
    """
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def local_session(app: str = "tidemark", cores: int = 8, partitions: int | None = None) -> SparkSession:
    """A local-mode session configured like the cluster jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TIDEMARK_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.config("spark.sql.shuffle.partitions", str(partitions or cores)).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def input_key(*values) -> str:
    """Short stable digest of a job's inputs and parameters, to key its state folders."""
    return hashlib.sha1(repr(values).encode()).hexdigest()[:16]


_LOCAL_BASE: dict[str, str] = {}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location for job state and outputs.

    The location is read from ``spark.checkpoint.dir`` and is shared by every run,
    so callers key their folder by job and by :func:`input_key` of their inputs.
    Only a local-mode session without that setting gets a fresh private folder
    (development and tests); a cluster session without it is an error, because
    machine-local folders do not survive executor loss.  The same location backs
    ``DataFrame.checkpoint()``.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_BASE.get(sc.applicationId)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        base = _LOCAL_BASE[sc.applicationId] = tempfile.mkdtemp(prefix="tidemark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return os.path.join(base, "tidemark", *parts)


def materialize(df):
    """Reliable checkpoint of ``df`` that computes it once.

    ``DataFrame.checkpoint()`` runs one job to count and a second to write the
    checkpoint files, recomputing the plan; persisting first lets the second job
    read the cached blocks.  The cache is released once the files are written, and
    the returned frame reads only the checkpoint (its lineage is cut).
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()
