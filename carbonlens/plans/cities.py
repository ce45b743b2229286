"""City analysis: observed CO2 and fluorescence per city against study emissions.

Which cities emit a lot but show low CO2 concentration? Per-city statistics
over the refreshed facts in the study period are joined with the emissions
study, and each city is put in a quadrant by comparing emissions and median
concentration with their 75th percentiles.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.names import needs_rename
from carbonlens.operators.broadcast import cut_lineage, stored
from carbonlens.operators.quantiles import exact_medians
from carbonlens.plans import context as C
from carbonlens.plans import refresh as RF
from carbonlens.plans.sites import COASTAL_KM, coast_distance, with_centre
from carbonlens.sources.store import with_csv
from carbonlens.sources.tables import Archive

log = logging.getLogger(__name__)

# Study period, both bounds inclusive instants (so nearly all of 30 November is out).
STUDY_START = "2019-09-01 00:00:00"
STUDY_END = "2023-11-30 00:00:00"
# Percentile of emissions and of concentration that splits HIGH from LOW.
QUADRANT_PERCENTILE = 75.0
# Fewer CO2 soundings than this marks a city's statistics as thin.
LOW_SAMPLE_SOUNDINGS = 100

PROFILE_COLUMNS = [
    "city",
    "xco2_ppm",
    "xco2_numsams",
    "xco2_std",
    "lat_mean",
    "lon_mean",
    "lat_median",
    "lon_median",
    "target_name",
    "sif_757nm",
    "sif_numsams",
    "sif_std",
    "wkt_center",
    "wkt_boundary",
    "country",
    "region",
    "population",
    "gdp_bil_usd",
    "annual_co2_em_mtco2",
    "numsams_study",
    "low_sample_count",
    "quadrant",
]


def in_study_period(df: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    dt = F.col("datetime")
    return df.where(dt.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def co2_city_stats(facts: DataFrame) -> DataFrame:
    """Per-city CO2 statistics: median, count and sample deviation; mean and median position; main target.

    Medians come from the distributed exact median (a city may hold a large
    share of all rows); the other statistics are partial aggregates, and the
    most frequent target is counted per (city, target) first.
    """
    f = stored(facts.where(F.col("city").isNotNull()).select("city", "xco2", "latitude", "longitude", "target_name"))
    base = f.groupBy("city").agg(
        F.count("xco2").alias("xco2_numsams"),
        F.stddev_samp("xco2").alias("xco2_std"),
        F.avg("latitude").alias("lat_mean"),
        F.avg("longitude").alias("lon_mean"),
    )
    per_target = f.groupBy("city", "target_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("target_name").isNotNull())
    top = per_target.groupBy("city").agg(F.min_by("target_name", F.struct(-F.col("_n"), F.col("target_name"))).alias("target_name"))
    med = exact_medians(f, ["city"], ["xco2", "latitude", "longitude"])
    out = base.join(med, "city", "left").join(top, "city", "left")
    return out.select(
        "city",
        F.col("xco2_median").alias("xco2_ppm"),
        "xco2_numsams",
        "xco2_std",
        "lat_mean",
        "lon_mean",
        F.col("latitude_median").alias("lat_median"),
        F.col("longitude_median").alias("lon_median"),
        "target_name",
    )


def sif_city_stats(facts: DataFrame) -> DataFrame:
    """Per-city fluorescence median, count and sample deviation (fill values count as values)."""
    f = stored(facts.where(F.col("city").isNotNull()).select("city", "daily_sif_757nm"))
    base = f.groupBy("city").agg(
        F.count("daily_sif_757nm").alias("sif_numsams"), F.stddev_samp("daily_sif_757nm").alias("sif_std")
    )
    med = exact_medians(f, ["city"], ["daily_sif_757nm"])
    return base.join(med, "city", "left").select(
        "city", F.col("daily_sif_757nm_median").alias("sif_757nm"), "sif_numsams", "sif_std"
    )


def city_co2_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city CO2 statistics over the refreshed facts in the study period."""
    return co2_city_stats(in_study_period(RF.refresh_facts(spark, data_dir)))


def city_sif_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city fluorescence statistics over the refreshed facts in the study period."""
    return sif_city_stats(in_study_period(RF.refresh_sif_facts(spark, data_dir)))


def city_profile(archive: Archive, co2_facts: DataFrame, sif_facts: DataFrame) -> DataFrame:
    """One row per city seen in either product, with site shape and study emissions (no quadrant yet)."""
    co2 = co2_city_stats(in_study_period(co2_facts))
    sif = sif_city_stats(in_study_period(sif_facts))
    prof = co2.join(sif, "city", "full")
    first_site = (
        C.sites_of(archive, C.REVISED_CATALOG)
        .groupBy("target_name")
        .agg(F.min_by(F.struct("site_center_wkt", "site_shape_wkt"), F.col("target_id")).alias("_s"))
        .select("target_name", F.col("_s.site_center_wkt").alias("wkt_center"), F.col("_s.site_shape_wkt").alias("wkt_boundary"))
    )
    prof = prof.join(F.broadcast(first_site), "target_name", "left")
    em = archive.emissions.select(
        F.col("target_name").alias("city"),
        "country",
        F.col("target_region").alias("region"),
        "population",
        "gdp_bil_usd",
        "annual_co2_em_mtco2",
        F.col("number_of_sams").alias("numsams_study"),
    )
    prof = prof.join(F.broadcast(em), "city", "left")
    low = F.coalesce(F.col("xco2_numsams") < LOW_SAMPLE_SOUNDINGS, F.lit(False)) | F.col("annual_co2_em_mtco2").isNull()
    return prof.withColumn("low_sample_count", low)


def thresholds(profile: DataFrame, p: float = QUADRANT_PERCENTILE) -> tuple[float | None, float | None]:
    """Interpolated p-th percentiles of non-null emissions and median concentration (two scalars)."""
    r = profile.agg(
        F.percentile("annual_co2_em_mtco2", F.lit(p / 100.0)).alias("em"),
        F.percentile("xco2_ppm", F.lit(p / 100.0)).alias("conc"),
    ).first()
    return r["em"], r["conc"]


def quadrant(em_threshold: float | None, conc_threshold: float | None):
    """Quadrant label by strict '>' against both thresholds; a missing value or threshold is LOW."""
    def above(c: str, t: float | None):
        return F.lit(False) if t is None else F.coalesce(F.col(c) > F.lit(float(t)), F.lit(False))

    em, conc = above("annual_co2_em_mtco2", em_threshold), above("xco2_ppm", conc_threshold)
    return (
        F.when(em & conc, "HIGH_both")
        .when(em & ~conc, "HIGH_emissions_LOW_conc")
        .when(~em & conc, "LOW_emissions_HIGH_conc")
        .otherwise("LOW_both")
    )


def quadrants_from(archive: Archive, co2_facts: DataFrame, sif_facts: DataFrame) -> DataFrame:
    # The profile has one row per city (bounded by the gazetteer); it is checkpointed so the
    # percentile scalars and the final rows come from one computation of the facts.
    prof = cut_lineage(city_profile(archive, co2_facts, sif_facts))
    em_t, conc_t = thresholds(prof)
    return prof.withColumn("quadrant", quadrant(em_t, conc_t)).select(*PROFILE_COLUMNS)


def quadrant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return quadrants_from(a, RF.refresh_facts(spark, data_dir), RF.refresh_sif_facts(spark, data_dir))


def city_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities classified by study emissions against observed median CO2, with CO2 and SIF statistics; also as sorted CSV."""
    return written_profile(quadrant_rows(spark, data_dir), data_dir, "city_quadrants")


def quadrant_thresholds(spark: SparkSession, data_dir: str, p: float = QUADRANT_PERCENTILE) -> DataFrame:
    """The two percentile thresholds over the city rows, as one row."""
    q = quadrant_rows(spark, data_dir)
    return q.agg(
        F.percentile("annual_co2_em_mtco2", F.lit(p / 100.0)).cast("double").alias("em_threshold"),
        F.percentile("xco2_ppm", F.lit(p / 100.0)).cast("double").alias("conc_threshold"),
    )


def quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities per quadrant, largest first."""
    q = quadrant_rows(spark, data_dir)
    return q.groupBy("quadrant").agg(F.count(F.lit(1)).alias("cities")).orderBy(F.desc("cities"), F.asc("quadrant"))


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cities without a site centre, and which products saw them."""
    q = quadrant_rows(spark, data_dir)
    return q.where(F.col("wkt_center").isNull()).select(
        "city", F.col("xco2_numsams").isNotNull().alias("in_co2"), F.col("sif_numsams").isNotNull().alias("in_sif")
    )


def check_column_names(df: DataFrame) -> list[str]:
    """Column names still holding a space or '['; logged as a warning."""
    bad = [c for c in df.columns if needs_rename(c)]
    if bad:
        log.warning("columns with awkward names: %s", bad)
    return bad


def written_profile(profile: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write the profile as CSV, by quadrant and then emissions; log awkward column names and cities without a site centre."""
    check_column_names(profile)
    rows = with_csv(profile, data_dir, name, F.asc_nulls_last("quadrant"), F.desc_nulls_last("annual_co2_em_mtco2"))
    missing = [r["city"] for r in rows.where("wkt_center is null").select("city").collect()]
    if missing:
        log.warning("cities without a site centre: %s", missing)
    return rows


def coastal_profile(archive: Archive, profile: DataFrame, threshold_km: float = COASTAL_KM) -> DataFrame:
    """Add coastal_km and is_coastal for each city's site centre, keeping the row count and column order."""
    p = with_centre(profile, "wkt_center", "_clon", "_clat")
    d = coast_distance(archive, p, "_clon", "_clat", threshold_km)
    return d.select(*profile.columns, "coastal_km", "is_coastal")


def coastal_city_profile(spark: SparkSession, data_dir: str, threshold_km: float = COASTAL_KM) -> DataFrame:
    """The city profile plus distance to the coast and a coastal flag; also as sorted CSV."""
    profile = coastal_profile(Archive(spark, data_dir), quadrant_rows(spark, data_dir), threshold_km)
    return written_profile(profile, data_dir, "coastal_city_profile")


def approx_city_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per-city approximate medians with a bounded rank error, for very large city groups.

    percentile_approx keeps a fixed-size mergeable sketch per group, so a city
    holding a large share of all rows costs the same memory as a small one.
    Its rank error is at most n / accuracy (0.01 % by default).
    """
    co2 = in_study_period(RF.refresh_facts(spark, data_dir)).where(F.col("city").isNotNull())
    sif = in_study_period(RF.refresh_sif_facts(spark, data_dir)).where(F.col("city").isNotNull())
    c = co2.groupBy("city").agg(
        F.percentile_approx("xco2", 0.5, accuracy).alias("xco2_ppm_approx"), F.count("xco2").alias("xco2_numsams")
    )
    s = sif.groupBy("city").agg(
        F.percentile_approx("daily_sif_757nm", 0.5, accuracy).alias("sif_757nm_approx"),
        F.count("daily_sif_757nm").alias("sif_numsams"),
    )
    return c.join(s, "city", "full").select("city", "xco2_ppm_approx", "xco2_numsams", "sif_757nm_approx", "sif_numsams")
