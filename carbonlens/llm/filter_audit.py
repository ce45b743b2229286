"""How quality filters overlap: what each removes, in every order in which they can be applied.

Five filters look at each document. Four depend on its text alone; the fifth finds texts that
a document with a smaller id already has. A counting Bloom filter clears texts that
are certainly unique, and only possible repeats are shuffled to find the smallest id of each text.
A document's failures are a mask of five bits. All orders follow from
the number of documents with each mask, which are few rows whatever the size of the corpus.

Defined cases: a null text is an empty one, and empty texts are copies of each other. A null
language belongs to the part ''. A document without an id is no copy. Labels given twice count if
any of them does; a null label counts as 0. Other columns are ignored. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.llm.common import documents, saved
from carbonlens.llm.repeats import MOST_BITS, mark_repeats

# In this order, the filters are the bits of a mask, lowest first.
FILTERS = "ABCDE"
FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKS = b"#$%&*|"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first


def failures(text: bytes) -> int:
    """Which of the filters A to D a text fails, as a mask: short, repetitive, in capitals, with marks."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUED))
    return (
        (len(words) < FEWEST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * characters) << 2
        | (len(text.translate(None, MARKS)) < len(text)) << 3
    )


def masks(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, part (the language) and mask (which filters the document fails) for every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            found = pa.array([failures(t) for t in texts], pa.int32())
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], found, digests], names=["doc_id", "part", "mask", "digest"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    rows = saved(rows.mapInArrow(scan, "doc_id long, part string, mask int, digest binary"), "failures")
    tested = mark_repeats(rows, most_bits)
    suspects = tested.where("suspect")
    first = saved(suspects.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "first-ids")
    copied = F.when(F.col("doc_id") > F.col("first_id"), F.lit(1 << FILTERS.index("E"))).otherwise(0)
    repeated = suspects.join(first, "digest").select("doc_id", "part", F.col("mask").bitwiseOR(copied).alias("mask"))
    return tested.where("not suspect").select("doc_id", "part", "mask").unionByName(repeated)


def mask_counts(marked: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for each part and mask."""
    known = labels.where("quality = 1 or toxic = 1").groupBy("doc_id")
    known = known.agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    joined = marked.join(known, "doc_id", "left")
    return joined.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def every_order(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts by mask.

    For the step's filter: documents kept after it, removed by it, failing it but removed
    earlier, and failing it alone; good and toxic ones it removes; and what it removes over all orders.
    """
    orders = F.explode(F.array(*(F.lit("".join(o)) for o in permutations(FILTERS)))).alias("filter_order")
    steps = counts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    place = {letter: F.instr(F.col("filter_order"), letter) for letter in FILTERS}
    bits = lambda chosen: reduce(Column.__add__, (F.when(chosen(place[x]), 1 << i).otherwise(0) for i, x in enumerate(FILTERS)))
    own, before = bits(lambda at: at == F.col("step")), bits(lambda at: at < F.col("step"))
    steps = steps.withColumn("own", F.col("mask").bitwiseAND(own) != 0).withColumn("earlier", F.col("mask").bitwiseAND(before) != 0)
    fails = F.bit_count("mask")
    here = F.col("own") & ~F.col("earlier")
    # A filter comes first among the `fails` filters of a document in that share of all orders.
    in_all_orders = (F.col("n") * math.factorial(len(FILTERS)) / fails).cast("long")
    total = lambda which, what="n": F.coalesce(F.sum(F.when(which, F.col(what) if isinstance(what, str) else what)), F.lit(0).cast("long"))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("own") & ~F.col("earlier")).alias("kept"),
        total(here).alias("removed"),
        total(F.col("own") & F.col("earlier")).alias("redundant"),
        total(F.col("own") & (fails == 1)).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        total(F.col("own"), in_all_orders).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """What each filter removes from each part of the documents, at each step of every order."""
    return every_order(saved(mask_counts(masks(docs, most_bits), labels), "mask-counts"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the filters on all documents."""
    return audit(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
