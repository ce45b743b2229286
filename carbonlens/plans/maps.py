"""Maps of the soundings, and how far sites stand out from their surroundings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.functions import times as TM
from carbonlens.functions import wkt
from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import stored
from carbonlens.operators.quantiles import exact_medians
from carbonlens.plans import cities
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.sources.tables import Archive

# What the archive's files hold where nothing was measured.
FILL_VALUE = -999999.0
MEASURES = ("concentration", "enhancement")


def measured(*names: str) -> Column:
    """Whether all columns hold a measured value."""
    kept = F.lit(True)
    for n in names:
        kept &= F.col(n).isNotNull() & ~F.isnan(n) & (F.col(n) != FILL_VALUE)
    return kept


def located_soundings(a: Archive, product: str, files: DataFrame | None = None) -> DataFrame:
    """Good soundings of a product with a position, value and time, each once; of some files only, if given."""
    value, time = ("xco2", TM.sounding_time(F.col("sounding_id"))) if product == "co2" else ("daily_sif_757nm", TM.tai93_time(F.col("time_tai93")))
    rows = a.table(f"{product}_soundings").where((F.col("quality_flag") == 0) & measured(value, "latitude", "longitude"))
    rows = S.only_valid_files(rows, a.granules, product) if files is None else rows.join(files, "source_file", "left_semi")
    rows = rows.withColumn("datetime", time)
    rows = S.dedupe(rows.select("source_file", "row_index", "latitude", "longitude", "datetime", F.col(value).cast("double").alias("value")))
    return rows.where("datetime is not null").withColumn("product", F.lit(product))


def grid_cell(cell_deg: float) -> tuple[Column, Column]:
    """Row and column of a position's cell, counted from the south and the west."""
    # A point on the far edge of the globe belongs to the topmost row, or to the first column.
    row = F.least(F.floor((F.col("latitude") + 90) / cell_deg), F.lit(math.ceil(180 / cell_deg) - 1))
    return row, F.when(F.col("longitude") == 180, 0).otherwise(F.floor((F.col("longitude") + 180) / cell_deg))


def monthly_grid(spark: SparkSession, data_dir: str, cell_deg: float = 1.0) -> DataFrame:
    """Monthly maps of both products: mean, median, soundings and passes per grid cell."""
    a = Archive(spark, data_dir)
    both = located_soundings(a, "co2").unionByName(located_soundings(a, "sif"))
    row, column = grid_cell(cell_deg)
    month = F.trunc("datetime", "month")
    cells = stored(both.select("product", month.alias("month"), row.alias("row"), column.alias("column"), "value", "source_file"), "cells")
    keys = ["product", "month", "row", "column"]
    # Counted per file first: one cell may hold a large share of all soundings.
    per_file = cells.groupBy(*keys, "source_file").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    out = per_file.groupBy(*keys).agg(
        (F.sum("total") / F.sum("n")).alias("value_mean"), F.sum("n").alias("soundings"), F.count("*").alias("passes")
    )
    edge = lambda c, first: (F.col(c) * F.lit(float(cell_deg)) + first).alias({"row": "south", "column": "west"}[c])
    return out.join(exact_medians(cells, keys, ["value"]), keys).select(
        "product", "month", edge("row", -90.0), edge("column", -180.0), "value_mean", "value_median", "soundings", "passes"
    )


def site_overlaps(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Pairs of sites that share soundings, each of which is stored once for every site."""
    a = Archive(spark, data_dir)
    hits = C.site_index(a, catalog).hits(FX.co2_candidates(a).select("longitude", "latitude"), "longitude", "latitude", boundary=False)
    # Soundings in the same sites count together, so only the distinct sets of sites are paired.
    sets = hits.where(F.size("_hits") > 0).groupBy(F.array_sort(F.array_distinct("_hits")).alias("sites")).agg(F.count("*").alias("n"))
    sets = stored(sets, "site-sets")
    inside = sets.select(F.explode("sites").alias("s"), "n").groupBy(F.col("s.target_id").alias("id")).agg(F.sum("n").alias("soundings"))
    pairs = sets.select("n", "sites", F.explode("sites").alias("a")).select("n", "a", F.explode("sites").alias("b"))
    shared = pairs.where("a.target_id < b.target_id").groupBy("a", "b").agg(F.sum("n").alias("shared"))
    shared = shared.select(
        F.col("a.target_id").alias("id_a"), F.col("b.target_id").alias("id_b"),
        F.col("a.site_name").alias("name_a"), F.col("b.site_name").alias("name_b"), "shared",
    )
    side = lambda x: inside.select(F.col("id").alias(f"id_{x}"), F.col("soundings").alias(f"soundings_{x}"))
    return shared.join(side("a"), "id_a").join(side("b"), "id_b").select(
        "id_a", "id_b", "name_a", "name_b", "soundings_a", "soundings_b", "shared",
        (F.col("shared") / F.least("soundings_a", "soundings_b")).alias("overlap"),
    )


def site_enhancements(
    spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG, margin_deg: float = 0.5
) -> DataFrame:
    """Per pass and site: median CO2 inside, around the site, and the difference.

    Both medians come from the same pass, so season, trend and latitude cancel out.
    """
    a = Archive(spark, data_dir)
    points = FX.co2_candidates(a).where(measured("xco2", "latitude", "longitude"))
    points = points.select("source_file", "datetime", "latitude", "longitude", F.col("xco2").cast("double").alias("xco2"))
    points = stored(C.site_index(a, catalog).hits(points, "longitude", "latitude", boundary=False), "points")
    keys = ["source_file", "target_id"]
    inside = points.select("source_file", "datetime", "xco2", F.explode("_hits").alias("s")).select("*", "s.target_id", "s.site_name")
    passes = inside.groupBy(*keys).agg(
        F.min("site_name").alias("target_name"), F.min("datetime").alias("first_time"), F.count("*").alias("site_soundings")
    )
    box = wkt.bbox(wkt.rings(F.col("site_shape_wkt")))
    boxes = C.sites_of(a, catalog).select("target_id", *(c.alias(k) for k, c in box.items())).dropDuplicates(["target_id"])
    passes = stored(passes.join(boxes, "target_id"), "passes")
    near = F.col("longitude").between(F.col("min_x") - margin_deg, F.col("max_x") + margin_deg) & F.col("latitude").between(
        F.col("min_y") - margin_deg, F.col("max_y") + margin_deg
    )
    around = points.where(F.size("_hits") == 0).join(passes.select(*keys, *box), "source_file").where(near)
    nothing = F.lit(None).cast("double")
    values = inside.select(*keys, F.col("xco2").alias("site"), nothing.alias("background")).unionByName(
        around.select(*keys, nothing.alias("site"), F.col("xco2").alias("background"))
    )
    values = stored(values, "values")
    counts = values.groupBy(*keys).agg(F.count("background").alias("background_soundings"))
    out = passes.join(counts, keys).join(exact_medians(values, keys, ["site", "background"]), keys)
    return out.select(
        *keys, "target_name", "first_time", "site_median", "background_median",
        (F.col("site_median") - F.col("background_median")).alias("enhancement"), "site_soundings", "background_soundings",
    )


def correlation(pairs: DataFrame) -> DataFrame:
    """Per `measure`: how `value` goes with `emissions` over the cities that have both.

    There is one row per city and measure, so ranking them in one window is cheap.
    """
    known = pairs.where("value is not null and emissions is not null")

    def rank(c: str) -> Column:
        ties = F.count("*").over(Window.partitionBy("measure", c))
        return F.rank().over(Window.partitionBy("measure").orderBy(c)) + (ties - 1) / 2

    span = lambda c: F.max(c).over(Window.partitionBy("measure")) - F.min(c).over(Window.partitionBy("measure"))
    varied = (span("value") > 0) & (span("emissions") > 0)
    ranked = known.select("*", rank("value").alias("value_rank"), rank("emissions").alias("emissions_rank"), varied.alias("varied"))
    # A side with one distinct value goes with nothing: its rows only count.
    used = lambda c: F.when(F.col("varied"), F.col(c))
    found = ranked.groupBy("measure").agg(
        F.count("*").alias("cities"),
        F.corr(used("emissions"), used("value")).alias("pearson"),
        F.corr(used("emissions_rank"), used("value_rank")).alias("spearman"),
        F.regr_slope(used("value"), used("emissions")).alias("slope"),
    )
    every = pairs.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure")).join(found, "measure", "left")
    return every.withColumn("cities", F.coalesce("cities", F.lit(0)))


def emissions_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cities that emit more show higher CO2, as measured and against their surroundings."""
    city = stored(cities.quadrant_rows(spark, data_dir).select("target_name", "xco2_ppm", F.col("annual_co2_em_mtco2").alias("emissions")), "cities")
    period = F.col("first_time").between(*(F.lit(t).cast("timestamp_ntz") for t in (cities.STUDY_START, cities.STUDY_END)))
    above = site_enhancements(spark, data_dir).where(period).groupBy("target_name").agg(F.median("enhancement").alias("enhancement"))
    measures = F.array(
        *(F.struct(F.lit(m).alias("measure"), F.col(c).alias("value")) for m, c in zip(MEASURES, ("xco2_ppm", "enhancement")))
    )
    return correlation(city.join(above, "target_name", "left").select("emissions", F.inline(measures)))
