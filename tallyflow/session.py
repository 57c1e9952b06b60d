"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tallyflow",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions coalesce and skewed joins split at run time.
    Streaming state lives in RocksDB (off the JVM heap, with changelog checkpoints), so large
    window and deduplication states neither exhaust executor memory nor rewrite themselves in
    full at every batch.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). Jobs never fall back to a machine-local folder: a job that
    needs one fails with a clear message when the setting is missing.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        # The context adds a per-application folder; jobs keep their folders beside it.
        configured = configured.rstrip("/").rsplit("/", 1)[0]
    else:
        configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tallyflow/{job}/{uuid.uuid4().hex}"
