"""Site catalog jobs: centres, polygons, labels, economics, catalog checks."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.functions import geo, wkt
from carbonlens.plans import context as C
from carbonlens.plans.facts import with_nearest_city
from carbonlens.operators.broadcast import bounded
from carbonlens.sources.store import with_csv
from carbonlens.sources.tables import Archive

log = logging.getLogger(__name__)

# Distance to the coast under which a site or city counts as coastal, in kilometres.
COASTAL_KM = 50.0


def with_centre(df: DataFrame, wkt_col: str = "site_center_wkt", lon: str = "center_lon", lat: str = "center_lat") -> DataFrame:
    x, y = wkt.point_xy(F.col(wkt_col))
    return df.withColumn(lon, x).withColumn(lat, y)


def site_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's centre point as longitude and latitude (null unless a finite POINT)."""
    s = with_centre(Archive(spark, data_dir).sites)
    return s.select("catalog", "target_id", "center_lon", "center_lat")


def site_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring count, edge count and bounding box per site shape (null when the text is no polygon)."""
    s = Archive(spark, data_dir).sites.withColumn("_r", wkt.rings(F.col("site_shape_wkt")))
    b = wkt.bbox(F.col("_r"))
    return s.select(
        "catalog",
        "target_id",
        F.size("_r").cast("int").alias("rings"),
        F.aggregate("_r", F.lit(0).cast("long"), lambda acc, r: acc + F.greatest(F.size(r) - 1, F.lit(0))).alias("edges"),
        b["min_x"].alias("min_lon"),
        b["min_y"].alias("min_lat"),
        b["max_x"].alias("max_lon"),
        b["max_y"].alias("max_lat"),
    ).withColumn("rings", F.when(F.col("edges").isNotNull(), F.col("rings")))


def labelled_sites(archive: Archive, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Sites of one edition with centre coordinates and the great-circle-nearest city."""
    s = with_centre(C.sites_of(archive, catalog))
    idx = C.city_index_for_sites(archive)
    n = with_nearest_city(idx, s.withColumnRenamed("center_lon", "longitude").withColumnRenamed("center_lat", "latitude"))
    return n.select(
        "target_id",
        "target_name",
        "site_center_wkt",
        "site_shape_wkt",
        F.col("longitude").alias("center_lon"),
        F.col("latitude").alias("center_lat"),
        "city",
        "country",
        "population",
        "sov_a3",
    )


def label_sites(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Each catalog site with its centre and the city, country and population of the nearest city; also as CSV."""
    return with_csv(labelled_sites(Archive(spark, data_dir), catalog), data_dir, f"labelled_sites_{catalog}")


def site_attributes_by_name(labelled: DataFrame) -> DataFrame:
    """One row per site name: the attributes of its lowest target_id."""
    first = F.min_by(F.struct("city", "country", "population", "site_center_wkt", "site_shape_wkt"), F.col("target_id"))
    return labelled.groupBy("target_name").agg(first.alias("_a")).select("target_name", "_a.*")


def coast_distance(archive: Archive, points: DataFrame, lon: str, lat: str, threshold_km: float = COASTAL_KM) -> DataFrame:
    """Add coastal_km (Web Mercator distance to the nearest land-boundary edge, / 1000) and is_coastal.

    Both are null without a position. Points are site centres: the index holds
    exact candidate lists for every cell a site centre lies in (see NearestIndex).
    """
    p = points.withColumn("_mx", F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(), geo.mercator_x(F.col(lon))))
    p = p.withColumn("_my", F.when(F.col("_mx").isNotNull(), geo.mercator_y(F.col(lat))))
    idx = C.coast_index(archive)
    n = idx.nearest(p, "_mx", "_my", out_col="_coast")
    km = (F.col("_coast.dist") / 1000.0).alias("coastal_km")
    return n.select("*", km).withColumn("is_coastal", F.col("coastal_km") < F.lit(threshold_km)).drop("_coast", "_mx", "_my")


def distance_to_coast(spark: SparkSession, data_dir: str, threshold_km: float = COASTAL_KM) -> DataFrame:
    """Each site centre's Web Mercator distance to the nearest coastline, and a coastal flag."""
    a = Archive(spark, data_dir)
    s = with_centre(a.sites).where(F.col("center_lon").isNotNull())
    d = coast_distance(a, s, "center_lon", "center_lat", threshold_km)
    return d.select("catalog", "target_id", "coastal_km", "is_coastal")


def web_mercator_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site centres projected from degrees to Web Mercator metres."""
    s = with_centre(Archive(spark, data_dir).sites).where(F.col("center_lon").isNotNull())
    return s.select(
        "catalog", "target_id", geo.mercator_x(F.col("center_lon")).alias("x"), geo.mercator_y(F.col("center_lat")).alias("y")
    )


def site_economics_rows(archive: Archive, catalog: str = C.REVISED_CATALOG, gdp_year: str = "gdp_2024") -> DataFrame:
    lab = labelled_sites(archive, catalog)
    gdp = archive.gdp.select(F.col("country_code").alias("countrycode"), F.col(gdp_year).alias("gdp_per_capita"))
    e = lab.withColumnRenamed("sov_a3", "countrycode").join(F.broadcast(gdp), "countrycode", "left")
    e = e.withColumn("gdp_bil_usd", F.col("population") * F.col("gdp_per_capita") / F.lit(1e9))
    e = coast_distance(archive, e, "center_lon", "center_lat")
    return e


def site_economics(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG, gdp_year: str = "gdp_2024") -> DataFrame:
    """Labelled sites with country code, pro-rated city GDP and distance to the coast; also as CSV.

    Ids used by several sites and sites without a GDP value are logged.
    """
    e = site_economics_rows(Archive(spark, data_dir), catalog, gdp_year)
    columns = ["city", "country", "population", "countrycode", "gdp_per_capita", "gdp_bil_usd", "coastal_km", "is_coastal"]
    out = with_csv(e.select("target_id", "target_name", *columns), data_dir, f"site_economics_{catalog}")
    # Lists of sites of one catalog, so they are short.
    repeated = [r["target_id"] for r in out.groupBy("target_id").count().where("count > 1").collect()]
    missing = [r["target_id"] for r in out.where("gdp_per_capita is null").select("target_id").collect()]
    if repeated:
        log.warning("site ids used more than once: %s", repeated)
    if missing:
        log.warning("sites without a GDP value: %s", missing)
    return out


@dataclass
class EmissionFit:
    """ln(emissions) = a + b ln(population) + c ln(GDP); null coefficients where the cities leave them open."""

    a: float | None
    b: float | None
    c: float | None
    cities: int
    residual_spread: float | None


def fit_emissions(emissions: DataFrame) -> EmissionFit:
    """Least squares over the cities with emissions, population and GDP above 0."""
    names = {"y": "annual_co2_em_mtco2", "p": "population", "g": "gdp_bil_usd"}
    known = emissions.where(" and ".join(f"{c} > 0" for c in names.values())).select(*(F.ln(c).alias(n) for n, c in names.items()))
    pairs = ("yy", "pp", "gg", "pg", "py", "gy")
    m = known.agg(F.count("*").alias("n"), *(F.avg(n).alias(n) for n in names), *(F.covar_pop(*p).alias(p) for p in pairs)).first()
    det = m["pp"] * m["gg"] - m["pg"] ** 2 if m["n"] else 0.0
    if m["n"] < 3 or det <= 1e-12 * m["pp"] * m["gg"]:
        return EmissionFit(None, None, None, m["n"], None)
    b = (m["py"] * m["gg"] - m["gy"] * m["pg"]) / det
    c = (m["gy"] * m["pp"] - m["py"] * m["pg"]) / det
    left = max(m["n"] * (m["yy"] - b * m["py"] - c * m["gy"]), 0.0)
    return EmissionFit(m["y"] - b * m["p"] - c * m["g"], b, c, m["n"], math.sqrt(left / (m["n"] - 3)) if m["n"] > 3 else None)


def estimate_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly CO2 emissions of every fossil site, estimated from city population and GDP, beside the study's own figure."""
    a = Archive(spark, data_dir)
    fit = fit_emissions(a.emissions)
    log.info("emission estimate: %s", fit)
    sites = site_economics_rows(a).where(F.col("target_name").startswith("fossil"))
    study = a.emissions.select(F.col("target_name").alias("city"), F.col("annual_co2_em_mtco2").alias("study_em"))
    fitted = F.lit(fit.a) + F.lit(fit.b) * F.ln("population") + F.lit(fit.c) * F.ln("gdp_bil_usd")
    estimate = F.when((F.col("population") > 0) & (F.col("gdp_bil_usd") > 0), F.exp(fitted)).cast("double")
    return sites.join(bounded(study), "city", "left").select(
        "target_id", "target_name", "city", "population", "gdp_bil_usd", "study_em", estimate.alias("estimated_em")
    )


def gdp_misses(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG, gdp_year: str = "gdp_2024") -> DataFrame:
    """Labelled sites whose country code found no GDP value, with the reason."""
    a = Archive(spark, data_dir)
    e = site_economics_rows(a, catalog, gdp_year).where(F.col("gdp_per_capita").isNull())
    codes = a.gdp.select(F.col("country_code").alias("countrycode")).distinct().withColumn("_has_row", F.lit(True))
    e = e.join(F.broadcast(codes), "countrycode", "left")
    reason = (
        F.when(F.col("center_lon").isNull(), F.lit("no centre"))
        .when(F.col("_has_row").isNull(), F.lit("no row"))
        .otherwise(F.lit("no value"))
    )
    return e.select("target_id", "countrycode", reason.alias("reason"))


def duplicate_keys(df: DataFrame, partition: list[str], key: str) -> DataFrame:
    """Rows whose (partition, key) value occurs more than once, with the number of copies."""
    w = Window.partitionBy(*partition, key)
    return df.where(F.col(key).isNotNull()).withColumn("copies", F.count(F.lit(1)).over(w)).where(F.col("copies") > 1)


def duplicate_site_keys(spark: SparkSession, data_dir: str, key: str = "target_name") -> DataFrame:
    """Site rows whose key value is shared by at least two rows of the same edition."""
    d = duplicate_keys(Archive(spark, data_dir).sites, ["catalog"], key)
    return d.select("catalog", F.col(key).alias("key_value"), "target_id", "copies")


def site_catalog_diff(spark: SparkSession, data_dir: str, old: str = C.DEFAULT_CATALOG, new: str = C.REVISED_CATALOG) -> DataFrame:
    """Site-by-site comparison of two catalog editions: dropped, added, renamed, reshaped or same."""
    a = Archive(spark, data_dir)
    o = C.sites_of(a, old).select("target_id", F.col("target_name").alias("old_name"), F.col("site_shape_wkt").alias("_os"))
    n = C.sites_of(a, new).select("target_id", F.col("target_name").alias("new_name"), F.col("site_shape_wkt").alias("_ns"))
    j = o.withColumn("_o", F.lit(True)).join(n.withColumn("_n", F.lit(True)), "target_id", "full")
    change = (
        F.when(F.col("_n").isNull(), F.lit("dropped"))
        .when(F.col("_o").isNull(), F.lit("added"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
        .when(~F.col("_os").eqNullSafe(F.col("_ns")), F.lit("reshaped"))
        .otherwise(F.lit("same"))
    )
    return j.select("target_id", change.alias("change"), "old_name", "new_name")


# SQL stating the expected result (DuckDB dialect) over the raw tables, used by the tests.

# Catalog editions compared site by site.
CATALOG_CHANGES_SQL = """
WITH o AS (SELECT target_id, target_name, site_shape_wkt FROM sites WHERE catalog = '2025-11'),
     n AS (SELECT target_id, target_name, site_shape_wkt FROM sites WHERE catalog = '2026-04')
SELECT coalesce(o.target_id, n.target_id) AS target_id,
       CASE WHEN n.target_id IS NULL THEN 'dropped'
            WHEN o.target_id IS NULL THEN 'added'
            WHEN o.target_name IS DISTINCT FROM n.target_name THEN 'renamed'
            WHEN o.site_shape_wkt IS DISTINCT FROM n.site_shape_wkt THEN 'reshaped'
            ELSE 'same' END AS change,
       o.target_name AS old_name, n.target_name AS new_name
FROM o FULL OUTER JOIN n ON o.target_id = n.target_id
"""

# Site rows whose name is shared by another row of the same edition.
REPEATED_NAMES_SQL = """
SELECT catalog, target_name AS key_value, target_id, count(*) OVER (PARTITION BY catalog, target_name) AS copies
FROM sites WHERE target_name IS NOT NULL
QUALIFY copies > 1
"""
