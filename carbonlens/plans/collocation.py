"""CO2 and fluorescence soundings taken near each other at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import geo
from carbonlens.functions import times as TM
from carbonlens.operators import soundings as S
from carbonlens.plans.maps import measured
from carbonlens.sources.tables import Archive

EARTH_RADIUS_KM = 6371.0
# Edge of a search cell as a multiple of the search limit: larger cells hold more
# soundings to compare, smaller ones need more copies of each CO2 sounding.
CELL_LIMITS = 4
AXES = ("x", "y", "z", "t")


def _coordinates(max_km: float, max_s: float) -> list[Column]:
    """Position in space and time, in units of the search cells.

    A straight line through the globe is never longer than the way around it,
    so cells in space need no care at the poles or the 180th meridian.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    edge = CELL_LIMITS * max_km / EARTH_RADIUS_KM
    seconds = F.unix_micros(F.col("datetime").cast("timestamp")) / F.lit(1e6)
    return [F.cos(lat) * F.cos(lon) / edge, F.cos(lat) * F.sin(lon) / edge, F.sin(lat) / edge, seconds / (CELL_LIMITS * max_s)]


def collocated_soundings(spark: SparkSession, data_dir: str, max_km: float = 5.0, max_s: float = 60.0) -> DataFrame:
    """CO2 soundings with the fluorescence soundings within `max_km` and `max_s` of them: number, mean and smallest distance.

    Both limits must be above 0. Each fluorescence sounding lies in one cell of
    space and time, and each CO2 sounding is looked up in the few cells that its
    limits reach, so any two meet once.
    """
    a = Archive(spark, data_dir)

    def good(table: DataFrame, product: str, value: str, time: Column) -> DataFrame:
        rows = S.sam_good(table, product).where(measured(value, "latitude", "longitude"))
        rows = S.dedupe(S.only_valid_files(rows, a.granules, product)).withColumn("datetime", time)
        return rows.where("datetime is not null")

    at = _coordinates(max_km, max_s)
    co2 = good(a.co2_soundings, "co2", "xco2", TM.sounding_time(F.col("sounding_id")))
    row = ["source_file", "row_index", "datetime", "latitude", "longitude", "xco2"]
    co2 = co2.select(*row, *(c.alias(n) for n, c in zip(AXES, at)))
    reach = 1 / CELL_LIMITS + 1e-6
    for n in AXES:
        co2 = co2.withColumn(n, F.explode(F.sequence(F.floor(F.col(n) - reach), F.floor(F.col(n) + reach))))
    sif = good(a.sif_soundings, "sif", "daily_sif_757nm", TM.tai93_time(F.col("time_tai93")))
    sif = sif.select(
        *(F.floor(c).alias(n) for n, c in zip(AXES, at)),
        F.col("datetime").alias("sif_time"), F.col("latitude").alias("sif_lat"), F.col("longitude").alias("sif_lon"), "daily_sif_757nm",
    )
    km = EARTH_RADIUS_KM * geo.central_angle(F.col("latitude"), F.col("longitude"), F.col("sif_lat"), F.col("sif_lon"))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    pairs = co2.join(sif, list(AXES)).where(F.abs(micros("datetime") - micros("sif_time")) <= max_s * 1e6)
    return pairs.withColumn("km", km).where(F.col("km") <= max_km).groupBy(*row).agg(
        F.count("*").alias("partners"), F.avg("daily_sif_757nm").alias("sif_mean"), F.min("km").alias("nearest_km")
    )
