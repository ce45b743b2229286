"""Granule files as tables: soundings with chosen variables, and the structure of each file.

The payloads of the files are rows of a DataFrame, from a table that keeps them or from a folder
(`folder`). Each task opens the files it was dealt and yields Arrow batches of a
bounded number of soundings, with the variables asked for and no others. What a
file lacks is null. An unreadable file gives one row that holds the reason in
`problem`, so one pass over the archive yields both the rows and the report.
"""

from __future__ import annotations

import logging
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.sources.hdf5_file import Dataset, UnreadableFile, datasets

log = logging.getLogger(__name__)

_ARROW = {"long": pa.int64(), "int": pa.int32(), "tinyint": pa.int8(), "double": pa.float64(), "string": pa.string()}
CHUNK_ROWS = 50_000
UNLISTED = "UNKNOWN"  # the name of a position outside a file's list of names


@dataclass(frozen=True)
class Variable:
    """A column to read: an array with one element per sounding, and its Spark type.

    With `names`, the array holds positions in that list of the same file, and the column their texts.
    """

    path: str
    type: str = "double"
    names: str | None = None


def folder(spark: SparkSession, path: str, glob: str = "*.nc4") -> DataFrame:
    """The files of a folder and those below it, but for empty ones: source_file and payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), F.col("content").alias("payload"))


def soundings_in(arrays: Mapping[str, Dataset]) -> int:
    """Number of soundings of a file: the length that most of its arrays share."""
    lengths = Counter(map(len, arrays.values()))
    return max(lengths, key=lambda n: (lengths[n], n), default=0)


def _texts(values: np.ndarray) -> list[str]:
    return [v.decode("utf-8", "replace") if isinstance(v, bytes) else str(v) for v in values.tolist()]


def _column(arrays: Mapping[str, Dataset], variable: Variable, n: int, start: int, stop: int) -> pa.Array:
    """Elements `start` to `stop` of a variable; all null if the file has no such array with one element per sounding."""
    kind, array = _ARROW[variable.type], arrays.get(variable.path)
    if array is None or len(array) != n or variable.names and variable.names not in arrays:
        return pa.nulls(stop - start, kind)
    values = array.read(start, stop)
    if variable.names:
        names = _texts(arrays[variable.names].read())
        return pa.array([names[i] if 0 <= i < len(names) else UNLISTED for i in values.tolist()], kind)
    if variable.type == "string":
        return pa.array(_texts(values), kind)
    if values.dtype.kind == "S":
        raise UnreadableFile(f"text in {variable.path}")
    values = values.astype(values.dtype.newbyteorder("="))
    return pa.array(values, from_pandas=True).cast(kind, safe=False)  # NaN becomes null


def _decoded(
    files: DataFrame, schema: str, names: list[str], types: list[pa.DataType], rows: Callable[[dict[str, Dataset]], Iterator[list[pa.Array]]]
) -> DataFrame:
    """Rows of all files, each with its source_file and a null `problem`; one row with the reason for unreadable files."""
    types = [pa.string(), pa.string(), *types]
    names = ["source_file", "problem", *names]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, payload in zip(batch["source_file"], batch["payload"]):
                try:
                    # All or nothing: a file that turns out to be damaged half-way gives no soundings.
                    found = [(len(columns[0]), columns) for columns in rows(datasets(payload.as_py()))]
                except (UnreadableFile, zlib.error, struct.error, ValueError, IndexError, MemoryError) as e:
                    row = [pa.array([name.as_py()]), pa.array([str(e)]), *(pa.nulls(1, t) for t in types[2:])]
                    yield pa.RecordBatch.from_arrays(row, names=names)
                    continue
                for n, columns in found:
                    whole = [pa.repeat(name, n), pa.nulls(n, pa.string()), *columns]
                    yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(whole, types)], names=names)

    return files.select("source_file", "payload").mapInArrow(scan, f"source_file string, problem string, {schema}")


def scan(files: DataFrame, variables: Mapping[str, Variable], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """source_file, problem, row_index and one column per variable; a row per sounding in the order of the file."""

    def rows(arrays: dict[str, Dataset]) -> Iterator[list[pa.Array]]:
        n = soundings_in(arrays)
        for start in range(0, n, chunk_rows):
            stop = min(n, start + chunk_rows)
            yield [pa.array(np.arange(start, stop)), *(_column(arrays, v, n, start, stop) for v in variables.values())]

    schema = ", ".join(["row_index long", *(f"`{c}` {v.type}" for c, v in variables.items())])
    return _decoded(files, schema, ["row_index", *variables], [pa.int64(), *(_ARROW[v.type] for v in variables.values())], rows)


_KINDS = {"S": "text", "i": "integer", "u": "integer", "f": "float"}


def structure(files: DataFrame) -> DataFrame:
    """source_file, problem, and for every array: path, kind (text, integer or float), its length and the file's soundings."""

    def rows(arrays: dict[str, Dataset]) -> Iterator[list[pa.Array]]:
        n = soundings_in(arrays)
        yield [
            pa.array(list(arrays), pa.string()),
            pa.array([_KINDS[a.dtype.kind] for a in arrays.values()], pa.string()),
            pa.array([len(a) for a in arrays.values()], pa.int64()),
            pa.array([n] * len(arrays), pa.int64()),
        ]

    return _decoded(files, "path string, kind string, length long, soundings long", ["path", "kind", "length", "soundings"], [pa.string(), pa.string(), pa.int64(), pa.int64()], rows)


def elements(files: DataFrame, paths: list[str]) -> DataFrame:
    """source_file, path, position and text of every element of arrays that belong to a file as a whole."""

    def rows(arrays: dict[str, Dataset]) -> Iterator[list[pa.Array]]:
        for path in paths:
            if path in arrays:
                texts = _texts(arrays[path].read())
                yield [pa.array([path] * len(texts), pa.string()), pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())]

    out = _decoded(files, "path string, position long, value string", ["path", "position", "value"], [pa.string(), pa.int64(), pa.string()], rows)
    return out.where("problem is null").drop("problem")


def report_unreadable(decoded: DataFrame) -> DataFrame:
    """Name and reason of each unreadable file in a decoded table; also logged."""
    bad = decoded.where("problem is not null").select("source_file", F.col("problem").alias("reason")).distinct()
    for r in bad.groupBy(F.split("reason", ":")[0].alias("reason")).agg(F.count("*").alias("n")).collect():
        log.warning("%s unreadable files: %s", r["n"], r["reason"])
    return bad
