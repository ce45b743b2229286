"""Fluorescence over each site while granules are still arriving in pieces.

Rows of a granule can come in any number of pieces, in any order, mixed with others
and again later. Structured Streaming keeps a state per granule: whether any of its rows was taken
in snapshot mode, and its good soundings inside sites, each once. Whenever
rows arrive, the passes of their granules are worked out anew from the state and
appended to a table under the number of the batch. The latest entry of a pass counts. A
batch that is repeated after a stop finds its entries committed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carbonlens import schemas
from carbonlens.functions import times
from carbonlens.operators import soundings as S
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.sources.store import TableStore, store_for
from carbonlens.sources.tables import Archive
from carbonlens.streaming.facts_stream import table_pattern

PASSES = "live_passes"
_PASS = "source_file string, target_id string, target_name string, first_s double, last_s double, soundings long, sif_median double"
# A row per good sounding and site; `number` is its place in the file.
_STATE = "snapshot boolean, number array<long>, target_id array<string>, target_name array<string>, seconds array<double>, value array<double>"
_KEPT = ["number", "target_id", "target_name", "seconds", "value"]


def _update(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add newly arrived rows of one granule to its state, and return its passes if it holds snapshot rows."""
    snapshot, *columns = state.get if state.exists else (False, *([] for _ in _KEPT))
    parts = [pd.DataFrame(dict(zip(_KEPT, map(list, columns))))]
    for piece in pieces:
        snapshot = snapshot or bool(piece["snapshot"].any())
        parts.append(piece.loc[piece["target_id"].notna(), _KEPT])
    rows = pd.concat([p for p in parts if len(p)] or parts[:1]).drop_duplicates(["number", "target_id"])
    state.update((bool(snapshot), *(rows[c].tolist() for c in _KEPT)))
    if snapshot and len(rows):
        rows["value"] = rows["value"].astype(float)
        passes = rows.groupby(["target_id", "target_name"], as_index=False).agg(
            first_s=("seconds", "min"), last_s=("seconds", "max"), soundings=("number", "size"), sif_median=("value", "median")
        )
        passes.insert(0, "source_file", key[0])
        yield passes.replace({"sif_median": {np.nan: None}})


def run_passes(
    spark: SparkSession,
    source: str,
    data_dir: str,
    store: TableStore,
    checkpoint: str,
    catalog: str = C.DEFAULT_CATALOG,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in all fluorescence soundings available in `source`; a later call goes on from the checkpoint."""
    archive = Archive(spark, data_dir)
    reader = spark.readStream.schema(schemas.SIF_SOUNDINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = S.only_valid_files(reader.parquet(source), archive.granules, "sif")
    snapshot, good = F.col("mode_code") == S.SAM_CODE["sif"], F.col("quality_flag") == 0
    rows = FX.with_sites(archive, rows.where(snapshot | good), catalog)
    # Rows that only tell the mode of their file carry no site.
    site = F.explode_outer(F.when(good, F.col("_hits"))).alias("site")
    rows = rows.select("source_file", snapshot.alias("snapshot"), F.col("row_index").alias("number"), F.col("time_tai93").alias("seconds"), F.col("daily_sif_757nm").alias("value"), site)
    rows = rows.select("source_file", "snapshot", "number", "site.target_id", F.col("site.site_name").alias("target_name"), "seconds", "value")
    passes = rows.groupBy("source_file").applyInPandasWithState(_update, _PASS, _STATE, "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, number: int) -> None:
        store.append(PASSES, batch.withColumn("batch", F.lit(number).cast("long")), run=f"batch-{number:012d}", partition_by_year=False)

    query = passes.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()


def current_passes(spark: SparkSession, store: TableStore) -> DataFrame:
    """The latest state of every pass: a granule over a site."""
    entries = store.read(PASSES)
    if entries is None:
        entries = spark.createDataFrame([], f"{_PASS}, batch long")
    latest = F.max_by(F.struct("target_name", "first_s", "last_s", "soundings", "sif_median"), "batch").alias("now")
    time = lambda c: times.tai93_time(F.col(f"now.{c}_s")).alias(f"{c}_time")
    passes = entries.groupBy("source_file", "target_id").agg(latest)
    return passes.select("source_file", "target_id", "now.target_name", time("first"), time("last"), "now.soundings", "now.sif_median")


def live_site_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fluorescence passes over sites, kept current by a stream of soundings; returns them after catching up."""
    store = store_for(spark, data_dir, "stream")
    run_passes(spark, table_pattern(data_dir, "sif_soundings"), data_dir, store, f"{store.root}/_checkpoint/passes")
    return current_passes(spark, store)
