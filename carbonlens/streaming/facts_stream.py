"""Keeping the fact tables current from a stream of arriving granule files.

Soundings are read with Structured Streaming from the folder where decoded
granules land. Each micro-batch holds whole files (a file's rows arrive
together), so the per-file snapshot gate is decided inside the batch. The
batch is de-duplicated, files already stored are skipped (a re-delivery adds
nothing), and the rest is built exactly like the batch ingest and committed
to the store as a run named after the batch id: a batch replayed after a
failure finds its run committed and writes nothing (an uncommitted earlier
attempt stays invisible), so a restart from the checkpoint neither loses nor
repeats rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from carbonlens import schemas
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.plans.jobs import FACT_SCHEMA, FACT_TABLES, store_for
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import Archive, table_path

SOURCE_SCHEMA = {"co2": schemas.CO2_SOUNDINGS, "sif": schemas.SIF_SOUNDINGS}
SOURCE_TABLE = {"co2": "co2_soundings", "sif": "sif_soundings"}


def process_batch(
    archive: Archive, store: TableStore, product: str, batch: DataFrame, batch_id: int, catalog: str = C.DEFAULT_CATALOG
) -> int:
    """Build and commit the fact rows of one micro-batch; returns rows written."""
    table = FACT_TABLES[product]
    run = f"batch-{batch_id:012d}"
    if store.committed(table, run):
        return 0  # a replayed batch whose rows are already committed
    fresh = batch.join(store.stored_files(table), "source_file", "left_anti")
    if product == "co2":
        rows = FX.co2_facts(archive, catalog, soundings=fresh)
    else:
        rows = FX.sif_facts(archive, catalog, soundings=fresh)
    return store.append(table, rows, run=run)


def run_stream(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    store: TableStore,
    checkpoint: str,
    product: str = "co2",
    max_files_per_trigger: int | None = None,
    catalog: str = C.DEFAULT_CATALOG,
) -> None:
    """Consume every sounding file available in `source_dir` (trigger availableNow) into the store.

    All files that have arrived form one batch, unless `max_files_per_trigger`
    bounds it. A bound needs files that each hold whole granules.
    """
    archive = Archive(spark, data_dir)
    reader = spark.readStream.schema(SOURCE_SCHEMA[product])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(source_dir)
    q = (
        src.writeStream.foreachBatch(lambda df, bid: process_batch(archive, store, product, df, bid, catalog))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def table_pattern(data_dir: str, table: str) -> str:
    """Path of an input table as a stream reads it: written as a pattern, it may be a file or a folder."""
    return re.sub(r"(.)$", r"[\1]", table_path(data_dir, table))


def _stream_query(spark: SparkSession, data_dir: str, product: str) -> DataFrame:
    store = store_for(spark, data_dir, "stream")
    run_stream(
        spark,
        table_pattern(data_dir, SOURCE_TABLE[product]),
        data_dir,
        store,
        f"{store.root}/_checkpoint/{product}",
        product,
    )
    df = store.read(FACT_TABLES[product], FACT_SCHEMA[product])
    return df if df is not None else spark.createDataFrame([], FACT_SCHEMA[product])


def stream_co2_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 fact table kept current by a stream of sounding files; returns the table after catching up."""
    return _stream_query(spark, data_dir, "co2")


def stream_sif_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fluorescence fact table kept current by a stream of sounding files."""
    return _stream_query(spark, data_dir, "sif")

