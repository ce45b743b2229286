"""Per-target and per-sequence summaries and sounding extracts, straight from the decoded granules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import names as N
from carbonlens.functions import times as TM
from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import bounded, stored
from carbonlens.operators.quantiles import exact_medians
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.plans.places import with_abbreviation
from carbonlens.sources.store import with_csv
from carbonlens.sources.tables import Archive

GRAINS = ("all", "year", "day", "second")
# Label prefix of fossil-fuel emission targets (a literal: '_' is not a wildcard here).
FOSSIL_LABEL_PREFIX = "fossil_"
# Site-name prefix of fossil-fuel emission sites.
FOSSIL_SITE_PREFIX = "fossil"
# Sequence name given to an index outside the file's name list.
UNKNOWN_SEQUENCE = "UNKNOWN"


def first_non_null(c: str) -> Column:
    """First non-null value of c in order of (source_file, row_index)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("source_file", "row_index")))


def period(grain: str) -> Column | None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    dt = F.col("datetime")
    return {"all": None, "year": F.year(dt), "day": F.to_date(dt), "second": dt}[grain]


def clean_labels(a: Archive) -> DataFrame:
    """Distinct cleaned granule labels, read from the label column alone (map-side distinct).

    Parsing labels from this small table, rather than from the processed
    soundings, keeps the sounding pipeline from being computed twice.
    """
    return a.co2_soundings.select(N.clean_label(F.col("target_name")).alias("target_name")).distinct()


def parsed_labels(a: Archive) -> DataFrame:
    """City and country of each cleaned label: broadcast while there are few, so that soundings of one hot target stay put."""
    return bounded(stored(N.parse_target_names(clean_labels(a), a.countries), "labels"))


def co2_good(a: Archive, codes: list[int]) -> DataFrame:
    s = a.co2_soundings
    return S.dedupe(S.only_valid_files(S.good(s, codes), a.granules, "co2")).withColumn(
        "datetime", TM.sounding_time(F.col("sounding_id"))
    )


def target_summary(df: DataFrame, keys: list[str], value: str, mode_col: str, flag_out: str, mode_out: str) -> DataFrame:
    """Median value, mean position and first time, mode and flag per group of `keys`.

    The median is the distributed exact one (one target can hold a large
    share of the rows); everything else is a partial aggregate.
    """
    f = stored(df.select(*keys, value, "latitude", "longitude", "datetime", mode_col, "quality_flag", "source_file", "row_index"))
    base = f.groupBy(*keys).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        first_non_null("datetime").alias("datetime"),
        first_non_null(mode_col).alias(mode_out),
        first_non_null("quality_flag").alias(flag_out),
    )
    med = exact_medians(f, keys, [value]).withColumnRenamed(f"{value}_median", value)
    return base.join(med, keys, "left")


def co2_target_medians(spark: SparkSession, data_dir: str, grain: str = "all") -> DataFrame:
    """Median CO2 per cleaned target label (and period), with mean position and first time, mode and flag; also as CSV."""
    a = Archive(spark, data_dir)
    d = S.with_mode_label(co2_good(a, [S.SAM_CODE["co2"]]), "co2", "operation_mode")
    d = d.withColumn("target_name", N.clean_label(F.col("target_name")))
    p = period(grain)
    keys = ["target_name"] if p is None else ["target_name", "period"]
    if p is not None:
        d = d.withColumn("period", p)
    out = target_summary(d, keys, "xco2", "operation_mode", "xco2_quality_flag", "operation_mode")
    cols = ["target_name", *([] if p is None else ["period"]), "xco2", "latitude", "longitude", "datetime", "operation_mode", "xco2_quality_flag"]
    return with_csv(out.select(*cols), data_dir, f"co2_target_medians_{grain}")


def target_daily_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median CO2 per cleaned target label and UTC day over good snapshot-mode soundings."""
    a = Archive(spark, data_dir)
    d = co2_good(a, [S.SAM_CODE["co2"]]).withColumn("target_name", N.clean_label(F.col("target_name")))
    f = stored(d.select("target_name", F.to_date("datetime").alias("day"), "xco2", "latitude", "longitude", "datetime"))
    keys = ["target_name", "day"]
    base = f.groupBy(*keys).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("soundings"),
        F.min("datetime").alias("first_time"),
    )
    med = exact_medians(f, keys, ["xco2"]).withColumnRenamed("xco2_median", "xco2")
    return base.join(med, keys, "left").select(*keys, "xco2", "latitude", "longitude", "soundings", "first_time")


def sequence_names(a: Archive) -> DataFrame:
    """One row per fluorescence file: its sequence-name list.

    A per-file table that grows with the archive; adaptive execution
    broadcasts it only while its measured size is under the threshold.
    """
    g = a.granules.where((F.col("product") == "sif") & F.col("sequence_names").isNotNull())
    return g.groupBy("source_file").agg(F.first("sequence_names").alias("_names"))


def with_sequence_name(a: Archive, df: DataFrame, missing: str | None, strip: bool) -> DataFrame:
    """Add sequence_name: the 0-based element of the file's name list, `missing` when out of range."""
    j = df.join(sequence_names(a), "source_file", "left")
    name = F.get(F.col("_names"), F.col("sequence_index"))
    if strip:
        name = N.clean_label(name)
    if missing is not None:
        name = F.coalesce(name, F.lit(missing))
    return j.withColumn("sequence_name", name).drop("_names")


def sif_good(a: Archive, codes: list[int]) -> DataFrame:
    s = a.sif_soundings
    return S.dedupe(S.only_valid_files(S.good(s, codes), a.granules, "sif")).withColumn(
        "datetime", TM.tai93_time(F.col("time_tai93"))
    )


def _sif_medians(spark: SparkSession, data_dir: str, codes: list[int], grain: str, name: str) -> DataFrame:
    a = Archive(spark, data_dir)
    d = S.with_mode_label(sif_good(a, codes), "sif", "measurement_mode")
    d = with_sequence_name(a, d, "", strip=True).where(F.col("sequence_name") != "")
    p = period(grain)
    keys = ["sequence_name"] if p is None else ["sequence_name", "period"]
    if p is not None:
        d = d.withColumn("period", p)
    out = target_summary(d, keys, "daily_sif_757nm", "measurement_mode", "quality_flag", "measurement_mode")
    cols = ["sequence_name", *([] if p is None else ["period"]), "daily_sif_757nm", "latitude", "longitude", "datetime", "measurement_mode", "quality_flag"]
    return with_csv(out.select(*cols), data_dir, f"{name}_{grain}")


def sif_sequence_medians(spark: SparkSession, data_dir: str, grain: str = "all") -> DataFrame:
    """Median fluorescence per sequence name over good snapshot-mode soundings; also as CSV."""
    return _sif_medians(spark, data_dir, [S.SAM_CODE["sif"]], grain, "sif_sequence_medians")


def sif_survey_medians(spark: SparkSession, data_dir: str, grain: str = "all") -> DataFrame:
    """Median fluorescence per sequence name over good nadir and glint soundings; also as CSV."""
    return _sif_medians(spark, data_dir, S.SURVEY_CODES, grain, "sif_survey_medians")


def fossil_series(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Per-second median CO2 of fossil targets with city and country parsed from the label; also as CSV."""
    a = Archive(spark, data_dir)
    d = S.with_mode_label(co2_good(a, [S.SAM_CODE["co2"]]), "co2", "operation_mode")
    d = d.withColumn("target_name", N.clean_label(F.col("target_name"))).where(
        F.col("target_name").startswith(FOSSIL_LABEL_PREFIX)
    )
    if years is not None:
        d = d.where(F.year("datetime").isin(years))
    g = d.groupBy("target_name", "datetime").agg(
        F.median("xco2").alias("xco2"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        first_non_null("operation_mode").alias("operation_mode"),
        first_non_null("quality_flag").alias("xco2_quality_flag"),
    )
    out = g.join(parsed_labels(a), "target_name", "left").select(
        "target_name", "datetime", "xco2", "latitude", "longitude", "operation_mode", "xco2_quality_flag", "city", "country"
    )
    return with_csv(out, data_dir, "fossil_series")


def sif_named_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good snapshot-mode fluorescence soundings with time, mode, sequence name, city and country; also as CSV."""
    a = Archive(spark, data_dir)
    d = S.with_mode_label(sif_good(a, [S.SAM_CODE["sif"]]), "sif", "measurement_mode")
    d = with_sequence_name(a, d, UNKNOWN_SEQUENCE, strip=False)
    city, country = N.parse_sequence_name(F.col("sequence_name"))
    out = d.select(
        "daily_sif_757nm", "latitude", "longitude", "datetime", "measurement_mode", "sequence_name",
        city.alias("city"), country.alias("country"),
    )
    return with_csv(out, data_dir, "sif_named_soundings")


def site_soundings(a: Archive, codes: list[int], catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Good CO2 soundings of the given modes inside fossil sites, with local time text and zone abbreviation."""
    d = S.with_mode_label(co2_good(a, codes), "co2", "operation_mode")
    d = d.withColumn("target_name", N.clean_label(F.col("target_name")))
    d = FX.within_sites(a, d, catalog).where(F.col("site_name").startswith(FOSSIL_SITE_PREFIX))
    d = with_abbreviation(a, FX.with_local_time(a, d))
    d = d.join(parsed_labels(a), "target_name", "left")
    return d.select(
        "sounding_id",
        "xco2",
        "operation_mode",
        F.col("quality_flag").alias("xco2_quality_flag"),
        "target_name",
        "site_name",
        "latitude",
        "longitude",
        "datetime",
        TM.local_time_text(F.col("local_time")).alias("local_time"),
        F.coalesce(F.col("abbr"), F.when(F.col("tz") == "UTC", F.lit("UTC"))).alias("timezone"),
        "city",
        "country",
    )


def site_soundings_sam(spark: SparkSession, data_dir: str, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Good snapshot-mode CO2 soundings inside fossil sites, with local time text and zone abbreviation; also as CSV."""
    return with_csv(site_soundings(Archive(spark, data_dir), [S.SAM_CODE["co2"]], catalog), data_dir, "site_soundings_sam")


def site_soundings_survey(spark: SparkSession, data_dir: str, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Good nadir and glint CO2 soundings inside fossil sites, with local time text and zone abbreviation; also as CSV."""
    return with_csv(site_soundings(Archive(spark, data_dir), S.SURVEY_CODES, catalog), data_dir, "site_soundings_survey")
