"""Exact deduplication: only rows whose hash may repeat are shuffled.

Texts are equal when they match after removing ASCII white space. A first pass
counts how often each bit of a Bloom filter is hit; a second pass tests every
row against the bits hit twice or more. A row that misses one of them is
certainly unique and passes straight through. Each filter has a bounded size; large
tables are tested in ranges of their hashes.

Defined cases: a null text counts as empty, and all empty texts are copies of
each other. Among equally long copies the smallest id stays, a null id last.
Rows equal in id and text are copies like any others: exactly one row of a group stays. Extra columns are allowed
under any name. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.common import documents, saved
from carbonlens.llm.repeats import MOST_BITS, among, mark_repeats

WHITESPACE = " \t\n\x0b\x0c\r"


def digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITESPACE, ""), 256))


def copies(docs: DataFrame, key: str = "doc_id", text: str = "text", most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, keep_id (the row that stays), group_size, kept, text_sha256."""
    n_chars = F.length(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).alias("doc_id"), n_chars.alias("n_chars"), digest(F.col(text)).alias("digest"))
    # The row number, fixed by writing it, tells apart rows with the same id.
    tested = mark_repeats(saved(rows.withColumn("place", F.monotonically_increasing_id()), "digests"), most_bits)
    unique = tested.where("not suspect").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    suspects = tested.where("suspect").select("doc_id", "n_chars", "digest", "place")
    best = F.max(F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("id"), (-F.col("place")).alias("place")))
    groups = suspects.groupBy("digest").agg((-best["id"]).alias("keep_id"), (-best["place"]).alias("keep_place"), F.count("*").alias("group_size"))
    # Written first, the groups leave the join free to split the rows of a very large group.
    repeated = suspects.join(saved(groups, "groups"), "digest").select("doc_id", "digest", "keep_id", "group_size", (F.col("place") == F.col("keep_place")).alias("kept"))
    return unique.unionByName(repeated).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", most_bits: int = MOST_BITS) -> DataFrame:
    """The documents that stay, with all their columns. Only documents that may be dropped are shuffled."""
    found = copies(docs, key, text, most_bits).where("not kept")
    # Rows that repeat the id and text of the one that stays are merged with it; all others go.
    repeats = F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("repeats")
    found = saved(found.select(F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("digest"), repeats).distinct(), "dropped")
    maybe = among(found.select("id"), F.col(key), most_bits)
    rows = docs.where(maybe).select(F.struct("*").alias("row"), digest(F.col(text)).alias("own"))
    same = F.col("row")[key].eqNullSafe(F.col("id")) & (F.col("own") == F.col("digest"))
    rows = rows.join(found, same, "left")
    merged = rows.where("repeats").groupBy("id", "digest").agg(F.any_value("row").alias("row"))
    stay = rows.where("repeats is null").select("row.*").unionByName(merged.select("row.*"))
    return docs.where(~maybe).unionByName(stay)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return copies(documents(spark, sf_dir))
