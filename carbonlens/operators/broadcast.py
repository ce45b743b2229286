"""Size-checked broadcasting and lineage cuts for small derived tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.session import shared_dir

# Default row bound under which a derived dimension is shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Folders written within `passing_rows` blocks, innermost last.
_passing: list[list[str]] = []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_rows(spark: SparkSession) -> Iterator[None]:
    """What `stored` writes inside the block is removed at its end.

    For jobs that keep their result in tables of their own.
    """
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            remove(spark, path)


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write rows that several jobs read to the shared folder, and read them back.

    They take no executor memory afterwards and survive the loss of executors.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    if _passing:
        _passing[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Keep a small index for the rest of the session (in memory, spilling to disk).

    Cached blocks lost with an executor are recomputed from lineage, so this is
    safe under executor loss. A cached table keeps all its shuffle partitions, mostly
    empty ones here, and every later broadcast runs a task for each, so they are put together.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a small derived table and drop its lineage.

    Iterative plans (one round per search radius) would otherwise grow their
    logical plan every round. A reliable checkpoint goes to the shared folder
    named by spark.checkpoint.dir and survives executor loss; without that
    setting the table is cached instead (lineage kept).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return materialize(df)


def bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast `df` only if its row count is within `max_rows`.

    Beyond the bound the frame is returned without a hint, so the join falls
    back to a shuffle join (with adaptive skew handling) instead of shipping an
    oversized table to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
