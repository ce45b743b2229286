"""Helpers the corpus operators share: written tables and fixed-size bitmaps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.operators.broadcast import remove
from carbonlens.session import shared_dir


ROW_GROUP_BYTES = 16 << 20
# Rows go to Python in batches, of which a worker holds several forms at once. Texts are long, so batches are kept small.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def small_batches(spark: SparkSession) -> None:
    """Apply these batch sizes to the session."""
    for name, value in SMALL_BATCHES.items():
        spark.conf.set(name, value)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    small_batches(spark)
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the folder that driver and executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


# Folders written within `passing` blocks, innermost last.
_passing: list[list[str]] = []
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """What `saved` writes inside the block is removed at its end; rows saved with `keep` last as long as the block around it."""
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            remove(spark, path)


def saved(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write `df` to the shared folder and read it back: computed once, safe when executors are lost."""
    spark = df.sparkSession
    small_batches(spark)
    path = shared_path(spark, name)
    blocks = _passing[:-1] if keep else _passing
    if blocks:
        blocks[-1].append(path)
    # The written rows stand for their shuffles, whose files would else stay on the executors' disks.
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # Each running task buffers a row group, which can hold whole texts.
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once per row, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def bitmap(hashes: DataFrame, bits: int) -> Column:
    """A bitmap of 2**bits bits as a scalar, with the bit of every value of the one column `hashes` set.

    Its size depends on `bits` alone, so it can go to every task whatever the
    number of rows. Null hashes are left out.
    """
    (name,) = hashes.columns
    slot = F.col(name).bitwiseAND(F.lit((1 << bits) - 1))
    words = (
        hashes.where(F.col(name).isNotNull())
        .select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    )
    every = hashes.sparkSession.range(1 << (bits - 6)).withColumnRenamed("id", "word")
    row = F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    # Put together in parts of 4,096 words, so that no task holds more than these as single rows.
    parts = every.join(words, "word", "left").groupBy(F.shiftright("word", 12).alias("part")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    packed = parts.agg(F.sort_array(F.collect_list(F.struct("part", F.col("rows.bits").alias("bits")))).alias("parts"))
    return packed.select(F.flatten("parts.bits").alias("bits")).scalar()


def in_bitmap(bits_set: Column, value: Column, bits: int) -> Column:
    """Whether the bit of the 64-bit `value` is set in a `bitmap` of the same size."""
    slot = value.bitwiseAND(F.lit((1 << bits) - 1))
    word = F.get(bits_set, F.shiftright(slot, 6).cast("int"))
    return F.getbit(word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1
