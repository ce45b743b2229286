"""Reports over the stored fact tables: summaries, profiles, previews and per-site series."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import stored
from carbonlens.operators.quantiles import exact_medians
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.plans.refresh import nulls_last
from carbonlens.sources.tables import Archive


def summary(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct files, targets and cities, and time range of one fact table."""
    # Distinct keys first, which are few, so that the rows are not multiplied for each distinct count.
    keys = df.groupBy("source_file", "target_name", "city").agg(
        F.count("*").alias("rows"), F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time")
    )
    return keys.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("target_name").alias("targets"),
        F.count_distinct("city").alias("cities"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per fact table (co2_sam and sif_sam)."""
    a = Archive(spark, data_dir)
    return summary(FX.co2_facts(a), "co2_sam").unionByName(summary(FX.sif_facts(a), "sif_sam"))


def per_year(df: DataFrame) -> DataFrame:
    return df.groupBy(F.year("datetime").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored CO2 fact rows per calendar year (null datetime forms the null year)."""
    return per_year(FX.co2_facts(Archive(spark, data_dir), with_city=False)).orderBy(F.asc_nulls_first("year"))


def column_bytes(df: DataFrame) -> DataFrame:
    """Bytes each column's values take as UTF-8 text, ranked largest first (ties by name)."""
    sums = df.agg(
        *[F.coalesce(F.sum(F.octet_length(F.col(c).cast("string"))), F.lit(0)).cast("long").alias(c) for c in df.columns]
    )
    long = sums.unpivot([], df.columns, "column_name", "bytes")
    # One row per column: ranking them in a single task is bounded by the column count.
    w = Window.orderBy(F.desc("bytes"), F.asc("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def column_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the stored CO2 fact table ranked by the bytes their values take as text."""
    return column_bytes(FX.co2_facts(Archive(spark, data_dir)))


def preview(df: DataFrame, n: int) -> DataFrame:
    """First n rows by datetime, then by the other columns in table order, nulls last.

    Spark runs this as a top-n (TakeOrderedAndProject), not a full sort.
    """
    order = ["datetime", *(c for c in df.columns if c != "datetime")]
    return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def preview_facts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first few stored CO2 fact rows in a fixed order."""
    return preview(FX.co2_facts(Archive(spark, data_dir)), n)


def first_per_coordinate_of(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per exact (latitude, longitude): the smallest by `order_cols`, nulls last.

    A min over an ordered struct is pre-aggregated map-side, so a coordinate
    holding many rows never gathers them in one task.
    """
    rest = [c for c in df.columns if c not in order_cols]
    key = F.struct(*nulls_last(*order_cols, *rest))
    row = F.struct(*[F.col(c) for c in df.columns])
    g = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy("latitude", "longitude")
    return g.agg(F.min(F.struct(key.alias("k"), row.alias("r"))).alias("_m")).select("_m.r.*")


def first_per_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored CO2 fact row per exact coordinate, the first by source_file, datetime, target_name."""
    return first_per_coordinate_of(FX.co2_facts(Archive(spark, data_dir)), ["source_file", "datetime", "target_name"])


def grouped_with_median(df: DataFrame, keys: list[str], value: str, out: str, *aggs) -> DataFrame:
    """Partial aggregates per group joined with the distributed exact median of `value`."""
    f = stored(df)
    base = f.groupBy(*keys).agg(*aggs)
    med = exact_medians(f, keys, [value]).withColumnRenamed(f"{value}_median", out)
    return base.join(med, keys, "left")


def _monthly(df: DataFrame, value: str, out: str) -> DataFrame:
    f = df.where(F.col("datetime").isNotNull()).select(
        "target_name", F.trunc(F.col("datetime").cast("date"), "month").alias("month"), value, "source_file"
    )
    g = grouped_with_median(
        f, ["target_name", "month"], value, out, F.count(F.lit(1)).alias("soundings"), F.count_distinct("source_file").alias("passes")
    )
    return g.select("target_name", "month", out, "soundings", "passes")


def site_monthly_xco2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median CO2, soundings and passes per site."""
    return _monthly(FX.co2_facts(Archive(spark, data_dir), with_city=False), "xco2", "xco2_median")


def site_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soundings, median CO2 and share per site and local hour of day."""
    f = FX.co2_facts(Archive(spark, data_dir), with_city=False).where(F.col("local_time").isNotNull())
    f = f.select("target_name", F.hour("local_time").alias("local_hour"), "xco2")
    g = grouped_with_median(f, ["target_name", "local_hour"], "xco2", "xco2_median", F.count(F.lit(1)).alias("soundings"))
    # At most 24 hour groups per site, so the per-site total is a small window.
    total = F.sum("soundings").over(Window.partitionBy("target_name"))
    return g.withColumn("share", F.col("soundings") / total).select(
        "target_name", F.col("local_hour").cast("int").alias("local_hour"), "soundings", "xco2_median", "share"
    )


def co2_sif_site_days(spark: SparkSession, data_dir: str, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Per site and UTC day seen by both products: CO2 and fluorescence medians and counts."""
    a = Archive(spark, data_dir)
    keys = ["target_name", "day"]
    c = FX.co2_facts(a, catalog, with_city=False).select("target_name", F.to_date("datetime").alias("day"), "xco2")
    s = FX.sif_facts(a, catalog, with_city=False).select("target_name", F.to_date("datetime").alias("day"), "daily_sif_757nm")
    co2 = grouped_with_median(c.where(F.col("day").isNotNull()), keys, "xco2", "xco2_median", F.count(F.lit(1)).alias("co2_soundings"))
    sif = grouped_with_median(s.where(F.col("day").isNotNull()), keys, "daily_sif_757nm", "sif_median", F.count(F.lit(1)).alias("sif_soundings"))
    return co2.join(sif, keys, "inner").select(*keys, "xco2_median", "co2_soundings", "sif_median", "sif_soundings")


def sams_per_site(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Snapshot passes (distinct files) and soundings per site and UTC year."""
    a = Archive(spark, data_dir)
    m = FX.within_sites(a, FX.co2_candidates(a), catalog).where(F.col("datetime").isNotNull())
    return m.groupBy("target_id", F.col("site_name").alias("target_name"), F.year("datetime").alias("year")).agg(
        F.count_distinct("source_file").alias("passes"), F.count(F.lit(1)).alias("soundings")
    )


SLIM_COLUMNS = ["xco2", "datetime", "local_time", "latitude", "longitude", "city", "country", "population"]


def slim_facts(archive: Archive, catalog: str = C.DEFAULT_CATALOG) -> DataFrame:
    """Stored CO2 facts with the planar-nearest city, slimmed to eight typed columns."""
    f = FX.co2_facts(archive, catalog, with_city=False).drop("city", "country", "population")
    f = FX.with_nearest_city(C.city_index_for_sites(archive, metric="planar"), f)
    return f.select(F.col("xco2").cast("float").alias("xco2"), *SLIM_COLUMNS[1:])


def pending_granules(
    spark: SparkSession, data_dir: str, product: str = "co2", cutoff: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """Landed granules not yet in the fact table built from granules landed before `cutoff` (UTC)."""
    a = Archive(spark, data_dir)
    cut_s = int(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp())
    # A file counts only if a valid delivery had landed by then.
    landed_before = S.valid_files(a.granules.where(F.unix_seconds("landed_at") < F.lit(cut_s)), product)
    cands = FX.co2_candidates(a, landed_before) if product == "co2" else FX.sif_candidates(a, files=landed_before)
    stored = FX.within_sites(a, cands.select("source_file", "latitude", "longitude"), C.DEFAULT_CATALOG)
    stored = stored.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    g = a.granules.where(F.col("product") == product).groupBy("source_file").agg(F.min("landed_at").alias("first_landed_at"))
    return g.join(stored, "source_file", "left_anti")



def site_monthly_sif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median fluorescence, soundings and passes per site: the vegetation signal beside the CO2 series."""
    return _monthly(FX.sif_facts(Archive(spark, data_dir), with_city=False), "daily_sif_757nm", "sif_median")


def site_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC year: median CO2, soundings, and the change against the site's previous observed year.

    Medians are the distributed exact ones; the change is a lag over at most
    one row per year and site, a tiny window.
    """
    f = FX.co2_facts(Archive(spark, data_dir), with_city=False).where(F.col("datetime").isNotNull())
    f = f.select("target_name", F.year("datetime").alias("year"), "xco2")
    counts = f.groupBy("target_name", "year").agg(F.count(F.lit(1)).alias("soundings"))
    med = exact_medians(f, ["target_name", "year"], ["xco2"])
    y = counts.join(med, ["target_name", "year"], "left")
    w = Window.partitionBy("target_name").orderBy("year")
    return y.select(
        "target_name",
        F.col("year").cast("int").alias("year"),
        F.col("xco2_median"),
        "soundings",
        (F.col("xco2_median") - F.lag("xco2_median").over(w)).alias("change_ppm"),
    )
