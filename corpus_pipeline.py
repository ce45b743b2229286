"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns where each piece lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm import exact_dedup, language, near_copies, packing, secret_scan
from carbonlens.llm.common import documents, saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without text or any letter. A missing `lang` is filled in if any document has one."""
    model = language.fit(docs)
    if not model.languages:  # nothing to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language.language(F.col("text"), model, spark).alias("found"))
    kept = found.where(F.col("found.lang_pred") != language.UNKNOWN)
    filled = F.coalesce(F.col("row.lang"), F.col("found.lang_pred")).alias("lang")
    return kept.select(*(filled if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_copies.drop_near_copies(docs, width=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay."""
    masked = docs.withColumn("text", secret_scan.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    # The earlier stages leave the executors little memory.
    return packing.pack_documents(docs, max_chars=1_000_000)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing what each returns."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
