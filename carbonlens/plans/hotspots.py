"""Places outside the site catalog where CO2 is high again and again."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import stored
from carbonlens.operators.groups import touching_cells
from carbonlens.operators.quantiles import exact_medians
from carbonlens.plans import context as C
from carbonlens.plans.maps import grid_cell, measured
from carbonlens.sources.tables import Archive


def co2_hotspots(
    spark: SparkSession,
    data_dir: str,
    catalog: str = C.REVISED_CATALOG,
    cell_deg: float = 0.125,
    least_anomaly: float = 1.0,
    least_passes: int = 2,
) -> DataFrame:
    """Groups of touching grid cells with high CO2 in several passes, as candidates for new sites.

    Every sounding is compared with the median of its own pass, so season, trend
    and latitude cancel out. Soundings inside known sites count towards that median only.
    """
    a = Archive(spark, data_dir)
    rows = a.co2_soundings.where((F.col("quality_flag") == 0) & measured("xco2", "latitude", "longitude"))
    rows = S.only_valid_files(rows.select("source_file", "row_index", "latitude", "longitude", "xco2"), a.granules, "co2")
    rows = C.site_index(a, catalog).hits(S.dedupe(rows), "longitude", "latitude", boundary=False)
    columns = math.ceil(360 / cell_deg)
    row, column = grid_cell(cell_deg)
    cell = F.when(F.size("_hits") == 0, row * columns + column).cast("long")
    rows = stored(rows.select("source_file", cell.alias("cell"), "xco2"), "soundings")

    outside = rows.where("cell is not null").join(exact_medians(rows, ["source_file"], ["xco2"]), "source_file")
    totals = (F.sum("total").alias("total"), F.sum("n").alias("n"))
    per_pass = outside.groupBy("cell", "source_file").agg(F.sum(F.col("xco2") - F.col("xco2_median")).alias("total"), F.count("*").alias("n"))
    per_pass = stored(per_pass, "cells")
    hot = per_pass.groupBy("cell").agg(*totals, F.count("*").alias("passes"))
    hot = stored(hot.where((F.col("total") / F.col("n") >= least_anomaly) & (F.col("passes") >= least_passes)).select("cell"), "hot")

    groups = stored(touching_cells(hot, columns), "groups")
    found = per_pass.join(groups, "cell").groupBy("first", "source_file").agg(*totals).groupBy("first").agg(*totals, F.count("*").alias("passes"))
    # Cells are numbered from the south-west, so the first one names the group.
    return found.join(groups.groupBy("first").agg(F.count("*").alias("cells")), "first").select(
        (F.floor(F.col("first") / columns) * F.lit(float(cell_deg)) - 90).alias("south"),
        (F.col("first") % columns * F.lit(float(cell_deg)) - 180).alias("west"),
        "cells", F.col("n").alias("soundings"), "passes", (F.col("total") / F.col("n")).alias("mean_anomaly"),
    )
