"""Loading the CO2 archive in successive runs, and keeping the grown table in few files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import stored
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.sources.store import TableStore, store_for
from carbonlens.sources.tables import Archive

# Instants (UTC) up to which each run sees the landing log.
RUN_INSTANTS = ("2021-01-01 00:00:00", "2023-01-01 00:00:00", "2025-01-01 00:00:00", "2027-01-01 00:00:00")
FACTS, RUN_LOG = "co2_sam", "run_log"


def ingest_run(archive: Archive, store: TableStore, instant: str, catalog: str = C.DEFAULT_CATALOG) -> None:
    """Take up every file landed before `instant` that no earlier run settled, and log what became of it.

    A valid delivery settles a file for good, whatever later happens to its
    rows. The log is written after the facts: a run that stopped in between
    is repeated, and finds the files whose rows it had already stored.
    """
    at = F.lit(f"{instant}+00:00").cast("timestamp")
    seen = archive.granules.where((F.col("product") == "co2") & (F.col("landed_at") < at))
    files = seen.groupBy("source_file").agg(F.bool_or(S.payload_kind(F.col("head")) == "hdf5").alias("valid"))
    log = store.read(RUN_LOG)
    if log is not None:
        files = files.join(log.where("status <> 'invalid'"), "source_file", "left_anti")
    files = stored(files, "taken-up")
    new = files.where("valid").select("source_file").join(store.stored_files(FACTS), "source_file", "left_anti")
    store.append(FACTS, FX.co2_facts(archive, catalog, files=new))

    held = archive.co2_soundings.select("source_file").distinct().withColumn("held", F.lit(True))
    status = F.when(~F.col("valid"), "invalid").when(F.col("held").isNull(), "empty").otherwise("loaded")
    report = files.join(held, "source_file", "left").join(store.rows_per_file(FACTS), "source_file", "left")
    report = report.select(at.alias("run_at"), "source_file", status.alias("status"), F.coalesce("rows", F.lit(0)).alias("rows_added"))
    store.append(RUN_LOG, report, partition_by_year=False)


def _loaded(spark: SparkSession, data_dir: str, instants: Sequence[str]) -> TableStore:
    """A new store holding the archive as these runs load it."""
    store = store_for(spark, data_dir, f"runs-{uuid.uuid4().hex}")
    for instant in instants:
        ingest_run(Archive(spark, data_dir), store, instant)
    return store


def ingest_runs(spark: SparkSession, data_dir: str, instants: Sequence[str] = RUN_INSTANTS) -> DataFrame:
    """What each of several successive ingest runs did with each file it took up."""
    log = _loaded(spark, data_dir, instants).read(RUN_LOG)
    return spark.createDataFrame([], "run_at timestamp, source_file string, status string, rows_added long") if log is None else log


def compact_facts(spark: SparkSession, data_dir: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite a fact table grown by many appends into few files; rows and data files per year."""
    return _loaded(spark, data_dir, RUN_INSTANTS).compact(FACTS, rows_per_file)
