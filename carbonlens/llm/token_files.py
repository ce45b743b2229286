"""Token-id files: each document compressed on its own with a shared dictionary.

A table of token ids is a folder with two Parquet tables. `dictionary` holds the
zstandard dictionary, trained on serialized id arrays, and its hash. `blocks`
has one row per run of documents in ascending id order: their compressed frames
one after the other, and an index with the offset of each. Reading one document
takes the one block whose id range holds it and decompresses that frame alone.

Defined cases: a null text is an empty one and is stored as its end token;
a null id sorts first; equal ids are stored each on their own; other columns
are ignored. An empty table gives files that read back as no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.llm.common import documents, saved, shared_path
from carbonlens.llm.tokens import encoder, tokenizer_file

BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
# The dictionary is fitted on the starts of so many documents, chosen by the hash of their ids.
SAMPLED_DOCUMENTS = 1000
SAMPLED_CHARS = 8000

_BLOCKS = (
    "part int, first_id long, last_id long, n_tokens long, dictionary string, width int, "
    "doc_ids array<long>, starts array<long>, lengths array<long>, offsets array<long>, frames binary"
)


def _train(docs: DataFrame, tokenizer: str, dtype: str) -> bytes:
    """A dictionary for serialized ids; empty when there is too little text to train one."""
    import zstandard

    ids = [r[0] for r in docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLED_DOCUMENTS).collect() if r[0] is not None]
    texts = docs.where(F.col("doc_id").isin(ids)).select(F.substring("text", 1, SAMPLED_CHARS)).limit(SAMPLED_DOCUMENTS).collect()
    encode = encoder(tokenizer).encode
    samples = [np.frombuffer(encode(t[0] or ""), "<u4").astype(dtype).tobytes() for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode all documents, end each with `end_id`, and write them to `path` in ascending id order.

    `id_bytes` is 2 for vocabularies of up to 65,536 ids, else 4.
    """
    dtype, spark = f"<u{id_bytes}", docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    trained = _train(docs, tokenizer, dtype)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "hash string, bytes binary").write.parquet(f"{path}/dictionary")
    end = np.uint32(end_id).tobytes()

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        encode_all = encoder(tokenizer).encode_all
        for batch in batches:
            lengths, frames = [], []
            for found in encode_all(batch["text"]):
                ids = np.frombuffer(found + end, "<u4")
                lengths.append(len(ids))
                frames.append(compress(ids.astype(dtype).tobytes()))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(frames, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "frame"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        index, frames, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids, starts, lengths, offsets = map(list, zip(*index))
            row = [part, ids[0], ids[-1], sum(lengths), name, id_bytes, ids, starts, lengths, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW.types)], schema=_ARROW)

        for batch in batches:
            for doc_id, length, frame in zip(*(batch[c].to_pylist() for c in ("doc_id", "length", "frame"))):
                index.append((doc_id, start, length, size))
                frames.append(frame)
                start, size = start + length, size + len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    index, frames, size = [], [], 0
        if index:
            yield block()

    # Texts stay where they are read: only their compressed ids are put in order.
    encoded = saved(docs.mapInArrow(compressed, "doc_id long, length long, frame binary"), "frames")
    in_order = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(blocks, _BLOCKS).write.parquet(f"{path}/blocks")


_LONGS = pa.list_(pa.int64())
_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("dictionary", pa.string()),
        ("width", pa.int32()),
        ("doc_ids", _LONGS),
        ("starts", _LONGS),
        ("lengths", _LONGS),
        ("offsets", _LONGS),
        ("frames", pa.binary()),
    ]
)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (packed unsigned 32-bit) per document.

    With `doc_ids`, only the blocks that can hold them are read and only their frames are decompressed.
    """
    (stored,) = spark.read.parquet(f"{path}/dictionary").collect()
    name, trained = stored["hash"], bytes(stored["bytes"])
    table = spark.read.parquet(f"{path}/blocks")
    sums = table.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per written partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    chosen = set(doc_ids) if doc_ids is not None else None
    if chosen is not None:
        near = F.lit(False)
        for d in chosen:
            near |= F.lit(d).between(F.col("first_id"), F.col("last_id"))
        table = table.where(near)

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError("a block was written with another dictionary")
                ends = [*row["offsets"][1:], len(row["frames"])]
                found = zip(row["doc_ids"], row["starts"], row["lengths"], row["offsets"], ends)
                out = [
                    (d, row["base"] + s, n, np.frombuffer(decompress(row["frames"][a:b]), f"<u{row['width']}").astype("<u4").tobytes())
                    for d, s, n, a, b in found
                    if chosen is None or d in chosen
                ]
                if out:
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), types)], names=["doc_id", "start", "n_tokens", "ids"]
                    )

    columns = ["base", "dictionary", "width", "doc_ids", "starts", "lengths", "offsets", "frames"]
    return table.join(F.broadcast(bases), "part").select(*columns).mapInArrow(documents_of, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe what reads back."""
    path = shared_path(spark, "tokens")
    write_tokens(documents(spark, sf_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
