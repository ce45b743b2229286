"""Near copies among embedding vectors: cells by spherical k-means, cosine products within them.

Centres are fitted on a bounded sample. Each vector lives in the cell of the
nearest centre and is also shown to the cells whose border is close to it, so
that similar vectors on both sides of a border still meet. Within a cell, vectors
are compared as products of blocks. A block pair returns, for each vector, how many others it
is linked to and the smallest one that these links lead to, never the pairs
themselves. Cells of any size are split into blocks, and equal vectors take part once.

How close a border counts is `REACH`, a distance along the line between two
centres. 0.38 finds every pair at a cosine of 0.93, at the price of showing most
vectors to most cells; 0.1 finds over 98 % of pairs in random directions that lie
exactly at the limit, and practically all that are more similar.

Defined cases: only vectors with equal labels are compared. A vector that is null, empty
or zero, or that holds a null or non-finite component, and one without a label, links with
nothing. Vectors of different lengths do not link. A repeated row counts as another vector.
A null id is counted as a link, but names no group: its own group is that of its equal
vectors, else null. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from carbonlens.llm.common import saved
from carbonlens.llm.components import components

LEAST_COSINE = 0.93
REACH = 0.1
VECTORS_PER_CELL = 4000
MOST_CELLS = 1024  # bounds what is sent to every task
SAMPLED_PER_CELL = 32
BLOCK = 4096


def _unit_rows(vectors: pa.ListArray) -> list[bytes | None]:
    """Each vector scaled to length 1, packed as doubles; None for those without a direction."""
    out: list[bytes | None] = [None] * len(vectors)
    starts = np.asarray(vectors.offsets, np.int64)
    lengths = np.where(np.asarray(vectors.is_valid()), np.diff(starts), 0)
    values = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    for n in set(lengths.tolist()) - {0}:
        rows = np.flatnonzero(lengths == n)
        found = values[starts[rows][:, None] + np.arange(n)]
        largest = np.abs(found).max(1)  # a null component is NaN here, and so is the largest then
        good = np.isfinite(largest) & (largest > 0)
        found = found[good] / largest[good, None]
        found /= np.linalg.norm(found, axis=1)[:, None]
        for row, vector in zip(rows[good].tolist(), found):
            out[row] = vector.tobytes()
    return out


def _matrix(packed: pa.Array, width: int | None = None) -> np.ndarray:
    """Packed vectors as rows of a matrix; with `width`, padded with zeros or cut to it."""
    if width is None:
        return np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), -1)
    out = np.zeros((len(packed), width))
    for row, v in zip(out, packed.to_pylist()):
        v = np.frombuffer(v, np.float64)[:width]
        row[: len(v)] = v
    return out


def centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: unit vectors, none closer than a cosine of 0.9 to another."""
    sample = np.unique(sample, axis=0)
    found = sample[:: max(1, len(sample) // cells)][:cells].copy()
    for _ in range(rounds):
        sums = np.zeros_like(found)
        np.add.at(sums, (sample @ found.T).argmax(1), sample)
        size = np.linalg.norm(sums, axis=1)
        found[size > 0] = sums[size > 0] / size[size > 0, None]
    # A large group of near copies draws several centres; one is enough for it.
    apart: list[int] = []
    for i in range(len(found)):
        if not apart or (found[apart] @ found[i]).max() < 0.9:
            apart.append(i)
    return found[apart]


def _fit(classes: DataFrame) -> np.ndarray:
    """Centres for the distinct vectors, learned on at most SAMPLED_PER_CELL times as many vectors."""
    n = classes.count()
    cells = min(MOST_CELLS, 1 + n // VECTORS_PER_CELL)
    most = max(1000, cells * SAMPLED_PER_CELL)
    share = F.pmod(F.xxhash64("digest"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, 1.5 * most / max(1, n))) + 1
    packed = classes.where(share).select("vector").limit(most).toArrow()["vector"].combine_chunks()
    if not len(packed):
        return np.zeros((1, 1))
    return centres(_matrix(packed, max(len(v.as_py()) for v in packed) // 8), cells)


def _in_cells(classes: DataFrame, middles: np.ndarray, reach: float) -> DataFrame:
    """The classes with their cell, and once more for each later cell whose border is within reach."""
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * middles @ middles.T))
    shared = classes.sparkSession.sparkContext.broadcast((middles, apart))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middles, apart = shared.value
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                near = _matrix(batch["vector"], middles.shape[1]) @ middles.T
                home = near.argmax(1)
                shown = near.max(1)[:, None] - near <= reach * apart[home]
                shown &= np.arange(len(middles)) > home[:, None]
                shown[np.arange(len(home)), home] = True
                row, cell = np.nonzero(shown)
                out = batch.take(pa.array(row))
                columns = [*out.columns, pa.array(cell, pa.int32()), pa.array(cell == home[row])]
                yield pa.RecordBatch.from_arrays(columns, names=[*out.schema.names, "cell", "home"])

    return classes.mapInArrow(assign, "part string, id long, n long, vector binary, cell int, home boolean")


def _groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links lead to, for the ids of the rows and of the columns of a table of links."""
    least_left, least_right = left.copy(), right.copy()
    open_rows, open_columns = linked.any(1), linked.any(0)
    while open_rows.any():
        rows = np.zeros(len(left), bool)
        rows[open_rows.argmax()] = True
        in_rows, in_columns = rows.copy(), np.zeros(len(right), bool)
        while rows.any():
            open_rows &= ~rows
            columns = linked[rows].any(0) & open_columns
            open_columns &= ~columns
            in_columns |= columns
            rows = linked[:, columns].any(1) & open_rows
            in_rows |= rows
        least = min(left[in_rows].min(), right[in_columns].min())
        least_left[in_rows] = least_right[in_columns] = least
    return least_left, least_right


class _Side:
    """One block of a cell, as arrays."""

    def __init__(self, block: pa.Table) -> None:
        self.ids, self.weights = block["id"].to_numpy(), block["n"].to_numpy()
        self.home = np.asarray(block["home"])
        self.vectors = _matrix(block["vector"])


def _compare(least_cosine: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Links within one pair of blocks of a cell: for each vector their number and the smallest id they lead to."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        i, j = key[2].as_py(), key[3].as_py()
        own = table["own"].to_numpy()
        rows, columns = (_Side(table.filter(pa.array(own == block)).combine_chunks()) for block in (i, j))
        if not len(rows.ids) or not len(columns.ids):
            return _LINKS.empty_table()
        linked = np.empty((len(rows.ids), len(columns.ids)), bool)
        for start in range(0, len(linked), 512):
            part = slice(start, start + 512)
            # Two vectors that are both only shown here meet in the cell where one of them lives.
            linked[part] = (rows.vectors[part] @ columns.vectors.T >= least_cosine) & (rows.home[part, None] | columns.home)
        if i == j:
            np.fill_diagonal(linked, False)
        to_rows, to_columns = _groups(linked, rows.ids, columns.ids)
        found = [(rows.ids, linked @ columns.weights, to_rows)]
        if i != j:
            found.append((columns.ids, rows.weights @ linked, to_columns))
        return pa.concat_tables(pa.table([pa.array(x[n > 0]) for x in (ids, n, to)], schema=_LINKS) for ids, n, to in found)

    return compare


_LINKS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("least", pa.int64())])


def vector_copies(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least_cosine: float = LEAST_COSINE,
    reach: float = REACH,
    block: int = BLOCK,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the smallest id that links lead to) and kept (it is that id)."""

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = _unit_rows(batch["vector"])
            digests = [v and xxh3_128_digest(v) for v in packed]
            columns = [batch["vec_id"], batch["label"], pa.array(packed, pa.binary()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "vector", "digest"])

    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = saved(rows.mapInArrow(unit, "vec_id long, label string, vector binary, digest binary"), "vectors")
    rows = rows.withColumn("part", F.concat(F.octet_length("vector").cast("string"), F.lit(":"), F.col("label")))

    # Equal vectors are one class. Written first, classes leave the last join free to split a very large one.
    classes = rows.where("part is not null").groupBy("part", "digest", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = saved(classes, "classes")
    named = classes.where("id is not null")
    in_cells = saved(_in_cells(named.select("part", "id", "n", "vector"), _fit(named), reach), "cells")
    blocks = in_cells.groupBy("part", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = in_cells.join(blocks, ["part", "cell"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    with_other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = own.select("part", "cell", "id", "n", "vector", "home", "own", with_other)
    pairs = pairs.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other")
    links = saved(pairs.groupBy("part", "cell", "i", "j").applyInArrow(_compare(least_cosine), "id long, n long, least long"), "links")

    counts = links.groupBy("id").agg(F.sum("n").alias("linked"))
    parts = components(links.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    found = classes.drop("vector").join(counts, "id", "left").join(parts, "id", "left")
    found = saved(found.select("part", "digest", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "found")
    out = rows.drop("vector").join(found, ["part", "digest"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def drop_vector_copies(vectors: DataFrame, key: str = "vec_id", **options) -> DataFrame:
    """One vector of each group, that with the smallest id, with all its columns; vectors without an id stay."""
    dropped = vector_copies(vectors, key, **options).where("not kept").select(F.col("vec_id").alias(key)).distinct()
    return vectors.join(dropped, key, "left_anti").select(vectors.columns)


def embedding_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all embedding vectors."""
    return vector_copies(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
