"""The CO2 and fluorescence fact tables: good soundings inside catalog sites.

A fact row is one sounding inside one site (overlapping sites give several
rows), with its UTC time, local wall-clock time and nearest gazetteer city.
The plan is scan -> pushed-down filters -> semi join on valid payloads ->
de-duplication of re-deliveries (the only shuffle) -> grid joins against
small broadcast indexes (sites, zones, cities), so fact rows never shuffle
for the spatial work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens import schemas
from carbonlens.functions import times
from carbonlens.operators import soundings as S
from carbonlens.plans import context as C
from carbonlens.sources.tables import Archive

PER_FILE_GATE = "file"
PER_ROW_GATE = "row"


def _restrict(df: DataFrame, files: DataFrame | None) -> DataFrame:
    return df if files is None else df.join(files, "source_file", "left_semi")


def co2_candidates(archive: Archive, files: DataFrame | None = None, soundings: DataFrame | None = None) -> DataFrame:
    """Good snapshot-mode CO2 soundings of valid payloads, one row per sounding.

    `files` restricts the input to some granules; `soundings` replaces the
    archive's table (a micro-batch of a stream, for instance).
    """
    s = (archive.co2_soundings if soundings is None else soundings).select(
        "sounding_id", "xco2", "mode_code", "quality_flag", "latitude", "longitude", "source_file", "row_index"
    )
    s = S.sam_good(s, "co2")
    s = S.only_valid_files(s, archive.granules, "co2")
    return S.dedupe(_restrict(s, files)).withColumn("datetime", times.sounding_time(F.col("sounding_id")))


def sif_candidates(
    archive: Archive, gate: str = PER_FILE_GATE, files: DataFrame | None = None, soundings: DataFrame | None = None
) -> DataFrame:
    """Good fluorescence soundings of valid payloads (per-file or per-row snapshot gate)."""
    s = (archive.sif_soundings if soundings is None else soundings).select(
        "source_file", "row_index", "daily_sif_757nm", "mode_code", "quality_flag", "latitude", "longitude", "time_tai93"
    )
    s = _restrict(S.only_valid_files(s, archive.granules, "sif"), files)
    if gate == PER_FILE_GATE:
        s = S.granule_gate(s, S.SAM_CODE["sif"])
    elif gate == PER_ROW_GATE:
        s = S.sam_good(s, "sif")
    else:
        raise ValueError(f"unknown gate {gate!r}")
    return S.dedupe(s).withColumn("datetime", times.tai93_time(F.col("time_tai93")))


def with_sites(archive: Archive, points: DataFrame, catalog: str) -> DataFrame:
    """The points with an array `_hits` of the catalog sites strictly containing each."""
    return C.site_index(archive, catalog).hits(points, "longitude", "latitude", boundary=False)


def per_site(hits: DataFrame) -> DataFrame:
    """One row per point and site in its `_hits`; adds target_id, site_name."""
    return hits.withColumn("_site", F.explode("_hits")).drop("_hits").select(
        "*", F.col("_site.target_id").alias("target_id"), F.col("_site.site_name").alias("site_name")
    ).drop("_site")


def within_sites(archive: Archive, points: DataFrame, catalog: str) -> DataFrame:
    """One row per point and catalog site strictly containing it; adds target_id, site_name."""
    return per_site(with_sites(archive, points, catalog))


def with_zone(archive: Archive, df: DataFrame) -> DataFrame:
    """Add tz: the lowest-id zone whose area contains the point, boundary included; 'UTC' outside all zones."""
    hits = C.zone_index(archive).hits(df, "longitude", "latitude", boundary=True, out_col="_zones")
    return hits.withColumn("tz", F.coalesce(F.array_min("_zones")["tz"], F.lit("UTC"))).drop("_zones")


def with_local_time(archive: Archive, df: DataFrame) -> DataFrame:
    """Add tz and local_time (UTC datetime on the zone's wall clock)."""
    z = with_zone(archive, df)
    return z.withColumn("local_time", times.local_wall_time(F.col("datetime"), F.col("tz")))


def with_nearest_city(index, df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Add city, country, population (and sov_a3) of the nearest gazetteer city."""
    n = index.nearest(df, "longitude", "latitude", out_col="_city")
    cols = [
        F.col("_city.p.nameascii").alias("city"),
        F.col("_city.p.adm0name").alias("country"),
        F.col("_city.p.pop_max").alias("population"),
        F.col("_city.p.sov_a3").alias("sov_a3"),
    ]
    if id_col:
        cols.append(F.col("_city.id").alias(id_col))
    return n.select("*", *cols).drop("_city")


def _finish(archive: Archive, inside: DataFrame, value: str, with_city: bool) -> DataFrame:
    d = inside.withColumn("target_name", F.col("site_name"))
    d = with_local_time(archive, d)
    if with_city:
        d = with_nearest_city(C.city_index_for_sites(archive), d)
    else:
        d = (
            d.withColumn("city", F.lit(None).cast("string"))
            .withColumn("country", F.lit(None).cast("string"))
            .withColumn("population", F.lit(None).cast("long"))
        )
    return d.select(value, *schemas.FACT_TAIL)


def co2_facts(
    archive: Archive,
    catalog: str = C.DEFAULT_CATALOG,
    files: DataFrame | None = None,
    with_city: bool = True,
    soundings: DataFrame | None = None,
) -> DataFrame:
    """Rows of the CO2 fact table (columns of schemas.CO2_FACTS)."""
    return _finish(archive, within_sites(archive, co2_candidates(archive, files, soundings), catalog), "xco2", with_city)


def sif_facts(
    archive: Archive,
    catalog: str = C.DEFAULT_CATALOG,
    gate: str = PER_FILE_GATE,
    files: DataFrame | None = None,
    with_city: bool = True,
    soundings: DataFrame | None = None,
) -> DataFrame:
    """Rows of the fluorescence fact table (columns of schemas.SIF_FACTS)."""
    return _finish(archive, within_sites(archive, sif_candidates(archive, gate, files, soundings), catalog), "daily_sif_757nm", with_city)


_VALUE_AND_TIME = {"co2": ("xco2", "sounding_id"), "sif": ("daily_sif_757nm", "time_tai93")}


def matched_soundings(archive: Archive, product: str, catalog: str, files: DataFrame) -> DataFrame:
    """Every sounding of some files once, good or not, with the sites that contain it (`_hits`).

    Both the facts and the per-file counts of an ingest run follow from these rows. Soundings
    outside all sites are only counted, so their values, times and positions are null.
    """
    columns = ["source_file", "row_index", *_VALUE_AND_TIME[product], "mode_code", "quality_flag", "latitude", "longitude"]
    rows = archive.table(f"{product}_soundings").select(*columns)
    found = with_sites(archive, S.dedupe(_restrict(rows, files)), catalog)
    inside = [F.when(F.size("_hits") > 0, F.col(c)).alias(c) for c in (*_VALUE_AND_TIME[product], "latitude", "longitude")]
    return found.select("source_file", "mode_code", "quality_flag", *inside, "_hits")


def facts_of_matched(archive: Archive, matched: DataFrame, product: str, gate: str = PER_FILE_GATE) -> DataFrame:
    """Rows of the product's fact table from matched soundings of valid files."""
    value, time = _VALUE_AND_TIME[product]
    by_file = product == "sif" and gate == PER_FILE_GATE
    good = S.granule_gate(matched, S.SAM_CODE[product]) if by_file else S.sam_good(matched, product)
    utc = times.sounding_time if product == "co2" else times.tai93_time
    return _finish(archive, per_site(good.where(F.size("_hits") > 0)).withColumn("datetime", utc(F.col(time))), value, True)


def build_co2_facts(spark: SparkSession, data_dir: str, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """CO2 fact table: good snapshot-mode soundings inside catalog sites, with times and nearest city."""
    return co2_facts(Archive(spark, data_dir), catalog)


def build_sif_facts(
    spark: SparkSession, data_dir: str, catalog: str = C.DEFAULT_CATALOG, gate: str = PER_FILE_GATE
) -> DataFrame:
    """Fluorescence fact table: good soundings of snapshot granules inside catalog sites."""
    return sif_facts(Archive(spark, data_dir), catalog, gate)


def funnel(archive: Archive, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Per CO2 granule: rows read, past the quality and mode filter, inside a site, and (sounding, site) pairs."""
    d = S.dedupe(archive.co2_soundings.select("source_file", "row_index", "mode_code", "quality_flag", "latitude", "longitude"))
    good = F.coalesce((F.col("quality_flag") == 0) & (F.col("mode_code") == S.SAM_CODE["co2"]), F.lit(False))
    # Other soundings lose their longitude, so they are counted but looked up in no site.
    d = d.select("source_file", good.alias("good"), "latitude", F.when(good, F.col("longitude")).alias("longitude"))
    sites = F.size("_hits")
    return C.site_index(archive, catalog).hits(d, "longitude", "latitude", boundary=False).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("good").alias("rows_good"),
        F.count_if(sites > 0).alias("rows_in_site"),
        F.sum(sites).cast("long").alias("pairs"),
    )


def filter_funnel(spark: SparkSession, data_dir: str, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Per CO2 granule, the rows kept by each ingest stage (read, good, inside a site)."""
    return funnel(Archive(spark, data_dir), catalog)
