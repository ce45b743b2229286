"""Session settings the jobs rely on, and where they keep what they write."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock, adaptive execution with skew
# splitting, and ANSI mode (bad input is tolerated explicitly via try_* functions).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# A sounding takes about 20 bytes in a file or shuffle, but ten times as much in a task's hash
# table. So each task reads a small part, and a larger archive gives more tasks, not larger ones.
TASK_SIZES: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
}


def small_tasks(spark: SparkSession) -> None:
    """Apply these task sizes to the session."""
    for k, v in TASK_SIZES.items():
        spark.conf.set(k, v)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    b = SparkSession.builder.master(f"local[{cores}]")
    if checkpoint_dir is not None:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    b = (
        b
        .appName("carbonlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output (spark.checkpoint.dir).

    Only a session on one machine gets a fresh temporary folder where the
    setting is missing. On a cluster that is an error, because output on one
    machine's disk is invisible to the others and would not survive its loss.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that driver and executors share")
        d = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")
