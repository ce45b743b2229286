"""Row-level operators on decoded soundings: payload triage, de-duplication, filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions import modes as M

# First 8 bytes of every HDF5 (and NetCDF-4) file: 0x89 'H' 'D' 'F' CR LF 0x1A LF.
HDF5_SIGNATURE = bytes([0x89, 0x48, 0x44, 0x46, 0x0D, 0x0A, 0x1A, 0x0A])
# Leading bytes of HTML error pages returned instead of a granule.
HTML_PREFIXES = (b"<!DOCTYP", b"<html")

SOUNDING_KEY = ["source_file", "row_index"]

# Snapshot-area-map mode code of each product.
SAM_CODE = {"co2": 4, "sif": 3}
# Survey modes: nadir and glint.
SURVEY_CODES = [0, 1]


def payload_kind(head: Column) -> Column:
    """'hdf5', 'html' or 'invalid' from the first bytes of a landed payload."""
    sig = F.lit(HDF5_SIGNATURE)
    html = None
    for prefix in HTML_PREFIXES:
        test = F.substring(head, 1, len(prefix)) == F.lit(prefix)
        html = test if html is None else (html | test)
    return (
        F.when(head == sig, F.lit("hdf5"))
        .when(F.coalesce(html, F.lit(False)), F.lit("html"))
        .otherwise(F.lit("invalid"))
    )


def valid_files(granules: DataFrame, product: str | None = None) -> DataFrame:
    """Distinct names of files with at least one HDF5 delivery."""
    g = granules.where(F.col("head") == F.lit(HDF5_SIGNATURE))
    if product is not None:
        g = g.where(F.col("product") == product)
    return g.select("source_file").distinct()


def only_valid_files(soundings: DataFrame, granules: DataFrame, product: str | None = None) -> DataFrame:
    """Keep soundings of files whose payload is HDF5.

    The file list grows with the archive. No hint is given: adaptive execution
    measures the distinct file list after its shuffle and broadcasts it only
    while it is under spark.sql.adaptive.autoBroadcastJoinThreshold; beyond
    that the semi join stays a shuffle join.
    """
    return soundings.join(valid_files(granules, product), "source_file", "left_semi")


def dedupe(soundings: DataFrame) -> DataFrame:
    """One row per (source_file, row_index): a re-delivered granule repeats its rows exactly.

    Hash-partitioned on the full sounding key, so one hot file or target
    spreads over all reducers; map-side de-duplication drops copies early.
    """
    return soundings.dropDuplicates(SOUNDING_KEY)


def good(df: DataFrame, codes: list[int]) -> DataFrame:
    """Quality flag 0 and a mode in `codes` (both pushed down to the Parquet scan)."""
    return df.where((F.col("quality_flag") == 0) & F.col("mode_code").isin(codes))


def sam_good(df: DataFrame, product: str) -> DataFrame:
    return good(df, [SAM_CODE[product]])


def survey_good(df: DataFrame) -> DataFrame:
    return good(df, SURVEY_CODES)


def granule_gate(sif: DataFrame, gate_code: int = SAM_CODE["sif"]) -> DataFrame:
    """Quality-0 rows of any mode, from files holding at least one row of `gate_code`.

    The per-file test is a semi join against the distinct gated files, a set
    bounded by the number of files and pre-aggregated before any shuffle.
    """
    gated = sif.where(F.col("mode_code") == gate_code).select("source_file").distinct()
    return sif.where(F.col("quality_flag") == 0).join(gated, "source_file", "left_semi")


def in_box(df: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """Inclusive longitude/latitude box, no wrap across 180 (null positions drop out)."""
    return df.where(
        F.col("longitude").between(F.lit(west), F.lit(east)) & F.col("latitude").between(F.lit(south), F.lit(north))
    )


def with_mode_label(df: DataFrame, product: str, out: str = "mode", modes: dict[int, str] | None = None) -> DataFrame:
    return df.withColumn(out, M.decode_mode(F.col("mode_code"), modes or M.PRODUCT_MODES[product]))
