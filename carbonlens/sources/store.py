"""Fact tables kept as Parquet folders with a commit log, for safe incremental loads.

Each write goes to its own run folder (`<table>/run=<id>/year=<y>/...`),
with the run's distinct granule names beside it (`<table>/_files/run=<id>`),
and only counts once a row naming the run is appended to the table's commit
log (`<table>/_log`). Readers see the committed runs only, so a job that dies
half-way leaves nothing visible and its files are simply loaded again by the
next run. A reload writes a complete new run, verifies it, and then commits
it as a replacement; the data being read is never overwritten.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.operators.broadcast import remove, stored
from carbonlens.session import shared_dir
from carbonlens.sources.tables import write_csv

log = logging.getLogger(__name__)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_ms", T.LongType()),
    ]
)

FILES_SCHEMA = "source_file string, rows long"

APPEND, REPLACE = "append", "replace"


def _missing(e: AnalysisException) -> bool:
    cond = getattr(e, "getCondition", None) or getattr(e, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(e)


class TableStore:
    """Committed Parquet tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _log(self, table: str) -> list:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path(table)}/_log").collect()
        except AnalysisException as e:
            if _missing(e):
                return []
            raise
        return sorted(rows, key=lambda r: (r["committed_ms"], r["run"]))

    def live_runs(self, table: str) -> list[str]:
        """Runs visible now: those since (and including) the last replacement."""
        live: list[str] = []
        for r in self._log(table):
            live = [r["run"]] if r["action"] == REPLACE else [*live, r["run"]]
        return live

    def committed(self, table: str, run: str) -> bool:
        """True when a run with this name, or an attempt of it (name + '.' + attempt), is committed."""
        return any(r["run"] == run or r["run"].startswith(run + ".") for r in self._log(table))

    def exists(self, table: str) -> bool:
        return bool(self._log(table))

    def _live_rows(self, table: str) -> DataFrame | None:
        live = self.live_runs(table)
        reader = self.spark.read.option("basePath", self.path(table))
        return reader.parquet(*(f"{self.path(table)}/run={r}" for r in live)) if live else None

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed rows of a table (None when the table was never written)."""
        df = self._live_rows(table)
        if df is None:
            return None
        df = df.drop("run", "year")
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df

    def rows_per_file(self, table: str) -> DataFrame:
        """Rows of a table per non-null source_file; empty when the table is missing.

        Read from the per-run file lists written next to each run (one row per
        granule), so the cost grows with the number of files, not fact rows.
        """
        live = self.live_runs(table)
        if not live:
            return self.spark.createDataFrame([], FILES_SCHEMA)
        files = self.spark.read.schema(FILES_SCHEMA).parquet(*(f"{self.path(table)}/_files/run={r}" for r in live))
        return files.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(F.sum("rows").alias("rows"))

    def stored_files(self, table: str) -> DataFrame:
        """Distinct non-null source_file values of a table; empty when the table is missing."""
        return self.rows_per_file(table).select("source_file")

    def _write_run(self, table: str, df: DataFrame, run: str, partition_by_year: bool, files: DataFrame | None = None) -> int:
        target = f"{self.path(table)}/run={run}"
        out = df.withColumn("year", F.year("datetime")) if partition_by_year else df
        # Run folders are new for every attempt, so nothing is ever overwritten.
        w = out.write.mode("errorifexists")
        if partition_by_year:
            w = w.partitionBy("year")
        w.parquet(target)
        self._written.add(run)
        written = self.spark.read.schema(out.schema).parquet(target)
        # Only the names are read back; rows without one are counted under null.
        name = "source_file" if "source_file" in out.columns else F.lit(None).cast("string").alias("source_file")
        listed = f"{self.path(table)}/_files/run={run}"
        if files is not None:
            files.select("source_file", F.lit(0).cast("long").alias("rows")).write.mode("errorifexists").parquet(listed)
            return written.count()
        written.groupBy(name).agg(F.count("*").alias("rows")).write.mode("errorifexists").parquet(listed)
        return self.spark.read.schema(FILES_SCHEMA).parquet(listed).agg(F.sum("rows")).first()[0] or 0

    def _commit(self, table: str, run: str, action: str, rows: int) -> None:
        entry = self.spark.createDataFrame([(run, action, rows, int(time.time() * 1000))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path(table)}/_log")

    def append(
        self, table: str, df: DataFrame, run: str | None = None, partition_by_year: bool = True, files: DataFrame | None = None
    ) -> int:
        """Write rows as a new run and commit it; returns the rows written.

        `files` (source_file) names the granules that the rows sum up, where these do not name them.

        A run already committed (a replayed batch) is skipped, and an empty run
        is not committed, so the table never lists runs without files.
        """
        if run is not None and self.committed(table, run):
            return 0
        # Each attempt writes its own folder: a replay after a crash never touches the earlier attempt.
        attempt = uuid.uuid4().hex if run is None else f"{run}.{uuid.uuid4().hex[:8]}"
        n = self._write_run(table, df, attempt, partition_by_year, files)
        if n > 0:
            self._commit(table, attempt, APPEND, n)
        return n

    def replace(
        self, table: str, df: DataFrame, expected_rows: int | None = None, partition_by_year: bool = True, keep_if_empty: bool = True
    ) -> int:
        """Write the full new contents to a new run, verify the row count, then commit it as the table.

        An empty result leaves the table untouched (returns 0), unless `keep_if_empty` is off.
        """
        run = uuid.uuid4().hex
        n = self._write_run(table, df, run, partition_by_year)
        if n == 0 and (keep_if_empty or not self.exists(table)):
            return 0
        if expected_rows is not None and n != expected_rows:
            raise RuntimeError(f"reload of {table} wrote {n} rows, expected {expected_rows}; table left unchanged")
        self._commit(table, run, REPLACE, n)
        return n

    def _data_files(self, table: str) -> dict[int | None, tuple[int, int]]:
        """Rows and data files of a table per year."""
        files = self._live_rows(table).groupBy("year", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
        years = files.groupBy(F.col("year").cast("int").alias("year")).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))
        return {r["year"]: (r["rows"], r["files"]) for r in years.collect()}

    def compact(self, table: str, rows_per_file: int) -> DataFrame:
        """Rewrite a table kept by year so that no year has more than 1 + rows / `rows_per_file` data files.

        The new run replaces the earlier ones only once it holds the same rows,
        each as often. Readers see the old table or the new one. Superseded
        folders are removed if this object wrote them; older ones may still
        have readers and stay. Returns rows, files_before and files_after per year.
        """
        schema = "year int, rows long, files_before long, files_after long"
        old = self.live_runs(table)
        if not old:
            return self.spark.createDataFrame([], schema)
        before = self._data_files(table)
        rows = self._live_rows(table).drop("run").withColumn("year", F.col("year").cast("int"))
        columns = [c for c in rows.columns if c != "year"]
        files = {y: 1 + n // rows_per_file for y, (n, _) in before.items()}
        count = F.lit(files.get(None, 1))
        for year, n in files.items():
            if year is not None:
                count = F.when(F.col("year") == year, n).otherwise(count)
        # Every part of a year is written by one task, as one file.
        parts = rows.repartition(sum(files.values()), "year", F.pmod(F.xxhash64(*columns), count))
        run = uuid.uuid4().hex
        target = f"{self.path(table)}/run={run}"
        parts.write.mode("errorifexists").partitionBy("year").parquet(target)
        self._written.add(run)
        digest = (F.count("*"), F.sum(F.xxhash64(*columns, F.year("datetime")).cast("decimal(38,0)")))
        total, check = rows.agg(*digest).first()
        if self.spark.read.schema(rows.schema).parquet(target).agg(*digest).first() != (total, check):
            raise RuntimeError(f"compacting {table} changed its rows; table left unchanged")
        self.rows_per_file(table).write.mode("errorifexists").parquet(f"{self.path(table)}/_files/run={run}")
        self._commit(table, run, REPLACE, total)
        after = self._data_files(table)
        for r in self._written.intersection(old):
            self._remove_run(table, r)
        return self.spark.createDataFrame([(y, n, k, after[y][1]) for y, (n, k) in before.items()], schema)

    def _remove_run(self, table: str, run: str) -> None:
        """Remove a run that this object wrote."""
        for folder in (f"{self.path(table)}/run={run}", f"{self.path(table)}/_files/run={run}"):
            remove(self.spark, folder)
        self._written.discard(run)

    def publish_csv(self, name: str, df: DataFrame) -> None:
        """Write rows as CSV with a header; `csv_path` names the folder from now on, instead of an earlier one."""
        run = uuid.uuid4().hex
        write_csv(df, f"{self.path(name)}/run={run}")
        self._commit(name, run, REPLACE, df.count())

    def csv_path(self, name: str) -> str | None:
        """Folder of the current CSV under this name (None when there is none)."""
        live = self.live_runs(name)
        return f"{self.path(name)}/run={live[-1]}" if live else None

    def register(self, table: str) -> bool:
        """Expose a committed table as a temporary view under its own name."""
        df = self.read(table)
        if df is None:
            return False
        df.createOrReplaceTempView(table)
        return True


def store_for(spark: SparkSession, data_dir: str, purpose: str = "store") -> TableStore:
    """The store of the jobs over one input folder, in the session's shared folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/carbonlens/{purpose}-{tag}")


def with_csv(df: DataFrame, data_dir: str, name: str, *order: Column) -> DataFrame:
    """Write a job's result once, and from there as its current CSV (`store_for(..., "csv").csv_path(name)`)."""
    rows = stored(df, name)
    store = store_for(df.sparkSession, data_dir, "csv")
    store.publish_csv(name, rows.orderBy(*order) if order else rows)
    log.info("%s written to %s", name, store.csv_path(name))
    return rows
