"""Spark session settings and the shared work folder for jobs that write.

Jobs that store tables (the warehouse load, incremental loads, stored
histories) write below a folder every executor can reach.  On a cluster that
is the folder named by ``spark.checkpoint.dir``; it is read from the session
and only set when absent in local runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def is_local(master: str) -> bool:
    """Whether all executors run in this machine's one process (``local``, ``local[8]``)."""
    return master == "local" or master.startswith("local[")


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, dynamic overwrite).

    The number of shuffle partitions is set when given, and for local runs,
    where it defaults to 8.  On a cluster the session's own setting holds.
    """
    settings = {**DEFAULT_CONF, **conf}
    if shuffle_partitions is None and is_local(master):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return SparkSession.builder.master(master).appName("branchwise").config(map=settings).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be named by ``spark.checkpoint.dir``; a fresh local
    folder is used only when every executor runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not is_local(sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and every executor can reach")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="branchwise-"))
    return sc.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame with its lineage cut by a checkpoint in the session's shared folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written once below the shared checkpoint folder and read back.

    Unlike a checkpoint it computes each row once, keeps columns prunable and
    survives lost executors.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
