"""Spark session settings for the jobs.

On a cluster the session comes from the platform; :func:`tune` only adds the
settings the jobs rely on when they are not set already.  :func:`local_session`
builds a small local session for development and tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (coalescing small shuffle
# partitions, splitting skewed join partitions, runtime broadcast decisions on
# measured sizes), zone-free timestamps and dynamic partition overwrite.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


# Local development only: tables are small but parsing them is CPU-bound, so
# adaptive coalescing may keep shuffle partitions down to a few hundred KB and
# every core gets work.  On a cluster the partitions are far larger anyway.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` that the session does not set already."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    # Zone-free timestamps and dynamic overwrite are required, not defaults.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("storeledger")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    A local session without one gets a folder of its own; on a cluster the
    setting is required, since executors cannot see a folder of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a shared folder for their state")
    root = tempfile.mkdtemp(prefix="storeledger-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root
