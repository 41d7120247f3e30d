"""Session helpers: a tuned local session and the shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tablelab.workspace"


def local_session(cores: int = 8, partitions: int | None = None,
                  app_name: str = "tablelab") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    parts = partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. In local
    mode a fresh temporary folder is used when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="tablelab-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables jobs write (cleaned data, models, logs).

    Taken from ``spark.tablelab.workspace`` when set, else a folder inside the
    checkpoint directory.
    """
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if not ws:
        ws = os.path.join(checkpoint_dir(spark).rstrip("/"), "tablelab-workspace")
        spark.conf.set(WORKSPACE_CONF, ws)
    return ws


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job."""
    return os.path.join(workspace(spark), job, uuid.uuid4().hex[:12])
