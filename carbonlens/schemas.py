"""Declared schemas of the archive's input tables and of the stored fact tables.

Inputs are always read with these schemas, never inferred, so a malformed or
evolving file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CO2_SOUNDINGS = T.StructType(
    [
        T.StructField("sounding_id", T.LongType()),
        T.StructField("xco2", T.DoubleType()),
        T.StructField("mode_code", T.IntegerType()),
        T.StructField("quality_flag", T.ByteType()),
        T.StructField("target_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_index", T.LongType()),
    ]
)

SIF_SOUNDINGS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("daily_sif_757nm", T.DoubleType()),
        T.StructField("mode_code", T.IntegerType()),
        T.StructField("quality_flag", T.ByteType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time_tai93", T.DoubleType()),
        T.StructField("sequence_index", T.IntegerType()),
    ]
)

GRANULES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("head", T.BinaryType()),
        T.StructField("sequence_names", T.ArrayType(T.StringType())),
    ]
)

LISTING_PAGES = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("html", T.StringType())]
)

SITES = T.StructType(
    [
        T.StructField("target_id", T.StringType()),
        T.StructField("target_name", T.StringType()),
        T.StructField("site_center_wkt", T.StringType()),
        T.StructField("site_shape_wkt", T.StringType()),
        T.StructField("catalog", T.StringType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("nameascii", T.StringType()),
        T.StructField("adm0name", T.StringType()),
        T.StructField("sov_a3", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("pop_max", T.LongType()),
    ]
)

EMISSIONS = T.StructType(
    [
        T.StructField("target_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("target_region", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("gdp_bil_usd", T.DoubleType()),
        T.StructField("annual_co2_em_mtco2", T.DoubleType()),
        T.StructField("number_of_sams", T.LongType()),
    ]
)

GDP = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("gdp_2022", T.DoubleType()),
        T.StructField("gdp_2023", T.DoubleType()),
        T.StructField("gdp_2024", T.DoubleType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("alpha_3", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

LAND = T.StructType([T.StructField("land_id", T.LongType()), T.StructField("wkt", T.StringType())])

ZONES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("tz", T.StringType()),
        T.StructField("wkt", T.StringType()),
    ]
)

ZONE_RULES = T.StructType(
    [
        T.StructField("tz", T.StringType()),
        T.StructField("from_utc", T.TimestampNTZType()),
        T.StructField("to_utc", T.TimestampNTZType()),
        T.StructField("abbr", T.StringType()),
        T.StructField("utc_offset_s", T.IntegerType()),
    ]
)

ARCHIVE_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

INPUTS: dict[str, T.StructType] = {
    "archive_files": ARCHIVE_FILES,
    "co2_soundings": CO2_SOUNDINGS,
    "sif_soundings": SIF_SOUNDINGS,
    "granules": GRANULES,
    "listing_pages": LISTING_PAGES,
    "sites": SITES,
    "cities": CITIES,
    "emissions": EMISSIONS,
    "gdp": GDP,
    "countries": COUNTRIES,
    "land": LAND,
    "zones": ZONES,
    "zone_rules": ZONE_RULES,
}

# Column order of the stored fact tables, as published.
FACT_TAIL = [
    "source_file",
    "target_name",
    "datetime",
    "local_time",
    "latitude",
    "longitude",
    "city",
    "country",
    "population",
]
CO2_FACT_COLUMNS = ["xco2", *FACT_TAIL]
SIF_FACT_COLUMNS = ["daily_sif_757nm", *FACT_TAIL]

CO2_FACTS = T.StructType(
    [
        T.StructField("xco2", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("target_name", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("local_time", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)
SIF_FACTS = T.StructType(
    [T.StructField("daily_sif_757nm", T.DoubleType()), *CO2_FACTS.fields[1:]]
)
