"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "seastate") -> SparkSession:
    """Session with the settings the operators rely on.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones; the session time zone is UTC so that zoneless timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="seastate-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system on which Spark looks for it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if (full := qualified(spark, path)).startswith("file:"):
        os.makedirs(full.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with
    its lineage cut, so a lost executor recomputes nothing upstream."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
