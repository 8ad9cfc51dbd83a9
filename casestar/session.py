"""Spark session settings and the shared folder that jobs keep their tables in."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "casestar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on.

    Cluster deployments pass ``master=None`` and size shuffle partitions to the
    data; local runs pass ``local[N]``.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    """The SQL warehouse folder, where the session names no shared folder.

    On a cluster a local folder would be another one for each executor, so the
    job stops instead.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and (folder.startswith("file:") or ":" not in folder):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return folder


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job tables.

    ``spark.checkpoint.dir`` names the folder every executor can reach; when it
    is unset the session's SQL warehouse folder is used instead.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or _warehouse(spark)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/casestar/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the SQL warehouse folder only
    when the cluster names none, so ``checkpoint()`` always has a shared home."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{_warehouse(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()
