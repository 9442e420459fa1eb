"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tabml",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and result tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which on a cluster names storage that
    every executor can reach.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work root for one job run."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
