"""Where soundings are: containing sites, nearest cities, time zones and local clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import times as TM
from carbonlens.operators import soundings as S
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.sources.tables import Archive


def _positioned_soundings(a: Archive, *extra: str) -> DataFrame:
    s = a.co2_soundings.select("source_file", "row_index", "latitude", "longitude", *extra)
    return S.dedupe(s.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def within_site(spark: SparkSession, data_dir: str, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Every CO2 sounding paired with each catalog site strictly containing it."""
    a = Archive(spark, data_dir)
    m = FX.within_sites(a, _positioned_soundings(a), catalog)
    return m.select("source_file", "row_index", "target_id", "site_name")


def _nearest(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    a = Archive(spark, data_dir)
    pts = _positioned_soundings(a)
    raw = a.co2_soundings.select("latitude", "longitude")
    idx = C.city_index_for_points(a, raw, "longitude", "latitude", metric)
    n = FX.with_nearest_city(idx, pts, id_col="city_id")
    return n.select("source_file", "row_index", "city_id", "city", "country", "population")


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle-nearest gazetteer city of every positioned CO2 sounding (ties to the lowest id)."""
    return _nearest(spark, data_dir, "sphere")


def nearest_city_planar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest gazetteer city by straight-line distance in degrees (no wrap at 180)."""
    return _nearest(spark, data_dir, "planar")


def lookup_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time zone of each distinct sounding coordinate; 'UTC' outside every zone."""
    a = Archive(spark, data_dir)
    pts = a.co2_soundings.select("latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).distinct()
    return FX.with_zone(a, pts).select("latitude", "longitude", "tz")


def local_times_of(a: Archive) -> DataFrame:
    s = _positioned_soundings(a, "sounding_id").withColumn("datetime", TM.sounding_time(F.col("sounding_id")))
    return FX.with_local_time(a, s)


def local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC time, zone and local wall-clock time of every positioned CO2 sounding."""
    return local_times_of(Archive(spark, data_dir)).select("source_file", "row_index", "datetime", "tz", "local_time")


def zone_periods(zone_rules: DataFrame) -> DataFrame:
    """Offset periods grouped per zone name: a small broadcast table for range lookups."""
    return zone_rules.groupBy("tz").agg(
        F.array_sort(F.collect_list(F.struct("from_utc", "to_utc", "abbr"))).alias("_periods")
    )


def with_abbreviation(a: Archive, df: DataFrame) -> DataFrame:
    """Add abbr: the zone's abbreviation in force at datetime; 'UTC' outside every zone."""
    j = df.join(F.broadcast(zone_periods(a.zone_rules)), "tz", "left")
    dt = F.col("datetime")
    found = F.filter("_periods", lambda p: (p["from_utc"] <= dt) & (dt < p["to_utc"]))
    # A point outside every zone is on UTC; its abbreviation is 'UTC'.
    return j.withColumn("abbr", F.when(F.col("tz") == "UTC", F.lit("UTC")).otherwise(F.get(found, 0)["abbr"])).drop(
        "_periods"
    )


def local_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local time text (MM/dd/yy HH:mm) and zone abbreviation of every positioned CO2 sounding."""
    a = Archive(spark, data_dir)
    t = with_abbreviation(a, local_times_of(a))
    return t.select("source_file", "row_index", "tz", TM.local_time_text(F.col("local_time")).alias("local_text"), "abbr")


def coast_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge of every land ring: the coastline as segments."""
    return C.coast_segment_table(Archive(spark, data_dir))
