"""What a revision of the site catalog changes, before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import wkt
from carbonlens.operators.areas import shared_areas
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.sources.tables import Archive

# Mean radius of the Earth.
EARTH_KM = 6371.0


def _edges_km(sites: DataFrame) -> DataFrame:
    """The sites' edges on a cylindrical map in kilometres that keeps areas."""
    x = lambda c: (F.lit(EARTH_KM) * F.radians(f"e.{c}")).alias(c)
    y = lambda c: (F.lit(EARTH_KM) * F.sin(F.radians(f"e.{c}"))).alias(c)
    edges = sites.select("target_id", "old", F.explode(wkt.edges(wkt.rings(F.col("site_shape_wkt")))).alias("e"))
    return edges.select("target_id", "old", x("x1"), y("y1"), x("x2"), y("y2"))


def catalog_impact(spark: SparkSession, data_dir: str, old: str = C.DEFAULT_CATALOG, new: str = C.REVISED_CATALOG) -> DataFrame:
    """Area and good snapshot soundings of every site in the old edition, the new one, and both."""
    a = Archive(spark, data_dir)
    edition = lambda name, is_old: C.sites_of(a, name).dropDuplicates(["target_id"]).withColumn("old", F.lit(is_old))
    sites = edition(old, True).unionByName(edition(new, False))
    areas = shared_areas(_edges_km(sites), "target_id")

    points = FX.co2_candidates(a).select("longitude", "latitude")
    for name, catalog in (("old", old), ("new", new)):
        points = C.site_index(a, catalog).hits(points, "longitude", "latitude", boundary=False, out_col=name)
    ids = lambda hits: F.array_distinct(F.col(f"{hits}.target_id")).alias(hits)
    # Soundings in the same sites count together, so few rows are spread over sites.
    sets = points.where((F.size("old") > 0) | (F.size("new") > 0)).groupBy(ids("old"), ids("new")).agg(F.count("*").alias("n"))
    within = lambda hits: F.array_contains(hits, F.col("target_id"))
    count = lambda kept, name: F.sum(F.when(kept, F.col("n")).otherwise(0)).alias(name)
    counts = sets.select("*", F.explode(F.array_union("old", "new")).alias("target_id")).groupBy("target_id").agg(
        count(within("old"), "old_soundings"), count(within("new"), "new_soundings"), count(within("old") & within("new"), "shared_soundings")
    )
    found = sites.select("target_id").distinct().join(areas, "target_id", "left").join(counts, "target_id", "left")
    return found.select(
        "target_id",
        *(F.coalesce(f"{c}_area", F.lit(0.0)).alias(f"{c}_km2") for c in ("old", "new", "shared")),
        *(F.coalesce(f"{c}_soundings", F.lit(0)).cast("long").alias(f"{c}_soundings") for c in ("old", "new", "shared")),
    )
