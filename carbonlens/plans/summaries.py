"""Small stored summaries that answer for any period without reading soundings again.

Each run sums up only the granules that no earlier run has; the names of those it took
are committed together with their summaries. A file that lands late adds
a further summary to its day or month, and reading merges them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import names as N
from carbonlens.functions import times as TM
from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import passing_rows, stored
from carbonlens.plans.maps import grid_cell, located_soundings
from carbonlens.sources.store import TableStore, store_for
from carbonlens.sources.tables import Archive

# A quantile sketch of this size ranks its values within about 0.2 % of their number, and small groups exactly.
QUANTILE_SIZE = 2000
# A set sketch of 2**14 places is exact up to that many members, and within about 0.8 % beyond.
SET_BITS = 14
PLACE_DEG = 1 / 32
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def update(archive: Archive, store: TableStore, table: str, product: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Add summaries of a product's valid files that the table does not cover yet, and return all of them."""
    with passing_rows(archive.spark):
        new = stored(S.valid_files(archive.granules, product).join(store.stored_files(table), "source_file", "left_anti"), "files")
        if not new.isEmpty():
            store.append(table, summarise(new), partition_by_year=False, files=new)
    return store.read(table)


def update_daily_values(archive: Archive, store: TableStore) -> DataFrame | None:
    """Per target label and day: soundings and a quantile sketch of CO2 over good snapshot-mode soundings."""

    def summarise(files: DataFrame) -> DataFrame:
        rows = S.dedupe(S.sam_good(archive.co2_soundings.join(files, "source_file", "left_semi"), "co2"))
        rows = rows.withColumn("day", F.to_date(TM.sounding_time(F.col("sounding_id")))).where("day is not null and xco2 is not null and not isnan(xco2)")
        groups = rows.groupBy(N.clean_label(F.col("target_name")).alias("target_name"), "day")
        return groups.agg(F.count("*").alias("soundings"), F.kll_sketch_agg_double("xco2", QUANTILE_SIZE).alias("sketch"))

    return update(archive, store, "daily_co2", "co2", summarise)


def quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 percentiles per target for every month, year and the whole archive, from stored daily summaries."""
    days = update_daily_values(Archive(spark, data_dir), store_for(spark, data_dir, "summaries"))
    if days is None:
        return spark.createDataFrame([], "target_name string, period string, soundings long, p10 double, p50 double, p90 double")
    periods = F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit("all"))
    groups = days.withColumn("period", F.explode(periods)).groupBy("target_name", "period")
    merged = groups.agg(F.sum("soundings").alias("soundings"), F.kll_merge_agg_double("sketch", QUANTILE_SIZE).alias("sketch"))
    values = (F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items())
    return merged.select("target_name", "period", "soundings", *values)


def update_monthly_places(archive: Archive, store: TableStore, product: str) -> DataFrame | None:
    """Per month: a sketch of the places that a product has observed."""

    def summarise(files: DataFrame) -> DataFrame:
        row, column = grid_cell(PLACE_DEG)
        place = (row * F.lit(1 << 20) + column).cast("long")
        rows = located_soundings(archive, product, files).select(F.trunc("datetime", "month").alias("month"), place.alias("place"))
        return rows.groupBy("month").agg(F.theta_sketch_agg("place", SET_BITS).alias("places"))

    return update(archive, store, f"monthly_places_{product}", product, summarise)


def _size(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0).cast("long"))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many places each product alone and both have observed, per year and in all, from stored monthly summaries."""
    archive, store = Archive(spark, data_dir), store_for(spark, data_dir, "summaries")
    months = spark.createDataFrame([], "month date, places binary, product string")
    for product in ("co2", "sif"):
        own = update_monthly_places(archive, store, product)
        months = months if own is None else months.unionByName(own.withColumn("product", F.lit(product)))
    periods = months.withColumn("period", F.explode(F.array(F.date_format("month", "yyyy"), F.lit("all"))))
    seen = lambda product: F.theta_union_agg(F.when(F.col("product") == product, F.col("places")), SET_BITS).alias(product)
    both = periods.groupBy("period").agg(seen("co2"), seen("sif"))
    only = lambda a, b: _size(F.theta_difference(a, b)).alias(f"{a}_only")
    return both.select("period", only("co2", "sif"), only("sif", "co2"), _size(F.theta_intersection("co2", "sif")).alias("both_products"))
