"""Best-fit packing of items into bins of a fixed capacity, in rounds.

Each partition packs its items best-fit, largest first. Nearly full bins are
done. The others become items themselves and meet those of other partitions in
the next round, in fewer partitions, until one partition held them all or a
round hardly saved a bin. A task never holds more than a bounded number of bins.

Defined cases for documents: a null text is an empty one and packs as its end
token; equal rows are packed each on their own; other columns are ignored; an
empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.llm.common import documents, saved
from carbonlens.llm.tokens import MAX_CHARS, encoder, tokenizer_file

BINS_PER_TASK = 200_000
PARTITIONS_MERGED = 8


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin number of each item: largest first, each into the fullest bin that still holds it."""
    bins = np.empty(len(sizes), dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    spaces = made = 0  # `spaces` has bit s set when a bin with s free places is open
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
        else:
            space, number, made = capacity, made, made + 1
        bins[i] = number
        left = space - size
        open_bins[left].append(number)
        spaces |= 1 << left
    return bins


def _merge_bins(capacity: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        table = pa.Table.from_batches(batches).combine_chunks() if batches else None
        if table is None or not len(table):
            return
        used = table["used"].to_numpy()
        bins = best_fit(used, capacity)
        order = np.argsort(bins, kind="stable")
        members = table["members"].take(pa.array(order)).combine_chunks()
        members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
        sizes = np.bincount(bins, weights=pc.list_value_length(table["members"]).to_numpy()).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        merged = pa.ListArray.from_arrays(pa.array(offsets), members.flatten())
        total = np.bincount(bins, weights=used).astype(np.int32)
        yield from pa.table({"members": merged, "used": pa.array(total)}).to_batches(max_chunksize=2000)

    return merge


def pack(
    items: DataFrame, size: str, capacity: int, nearly_full: float = 0.995, bins_per_task: int = BINS_PER_TASK
) -> DataFrame:
    """The items with `sequence_id` (any numbers) and `offset` (place in the sequence, gapless from 0).

    `size` names an integer column with values from 1 to `capacity`.
    """
    bins = items.select(F.array(F.struct("*")).alias("members"), F.col(size).cast("int").alias("used"))
    schema = T.StructType([bins.schema["members"], bins.schema["used"]])
    full, tasks, entered = [], 0, 0
    spread = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        packed = saved(bins.mapInArrow(_merge_bins(capacity), schema), "bins")
        under = packed.where(F.col("used") < int(capacity * nearly_full))
        full.append(packed.where(F.col("used") >= int(capacity * nearly_full)))
        left, before = under.count(), tasks
        needed = max(1, -(-left // bins_per_task))
        tasks = max(needed, (tasks or spread) // PARTITIONS_MERGED)
        if before == 1 or left < 2 or (before == needed and left > 0.99 * entered):
            full.append(under)
            break
        entered, bins = left, under.repartition(tasks)
    done = full[0]
    for part in full[1:]:
        done = done.unionByName(part)
    return done.mapInArrow(_placed(size), _placed_schema(items))


def _placed_schema(items: DataFrame) -> T.StructType:
    return T.StructType([*items.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def _placed(size: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            members = batch["members"]
            items = members.flatten()
            counts = pc.list_value_length(members).to_numpy()
            lengths = pc.struct_field(items, size).to_numpy().astype(np.int64)
            before = np.cumsum(lengths) - lengths
            starts = before[np.cumsum(counts) - counts] if len(counts) else before
            numbers = first + np.arange(len(counts))
            columns = [*items.flatten(), pa.array(np.repeat(numbers, counts)), pa.array(before - np.repeat(starts, counts))]
            names = [f.name for f in items.type] + ["sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            first += len(counts)

    return rows


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, max_chars: int = MAX_CHARS) -> DataFrame:
    """Each document's ids with the end token, cut into pieces of `capacity` ids; the last may be shorter."""
    end = np.uint32(end_id).tobytes()
    # Each worker's encoder goes when other work begins there: it takes hundreds of megabytes.
    kept = docs.sparkSession.sparkContext.broadcast({})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer, kept.value, max_chars).encode_all
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encode_all(batch["text"])):
                ids = found + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1, max_chars: int = MAX_CHARS
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    With fewer `max_chars` that each worker remembers, encoding takes less memory and more time.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    return pack(saved(token_pieces(docs, path, capacity, end_id, max_chars), "pieces"), "length", capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(documents(spark, sf_dir))
