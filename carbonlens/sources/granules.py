"""The granule archive: listings, landing log, payload triage and ingest bookkeeping."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlens.functions import times as TM
from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import stored
from carbonlens.session import shared_dir
from carbonlens.sources.store import store_for
from carbonlens.sources.tables import Archive

QUARANTINE_TABLE = "quarantine"

# Value of the first href attribute on a listing line.
HREF_RE = r'href\s*=\s*"([^"]*)"'


def _base_name(url: Column) -> Column:
    return F.substring_index(url, "/", -1)


def resolve_url(page_url: Column, link: Column) -> Column:
    """A link resolved against a page address: absolute links stay, others join the page's directory."""
    page_dir = F.regexp_replace(page_url, r"[^/]*$", "")
    origin = F.regexp_extract(page_url, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]*)", 1)
    return (
        F.when(link.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page_url, r"^([a-zA-Z][a-zA-Z0-9+.-]*:)", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .otherwise(F.concat(page_dir, link))
    )


def manifest(listing_pages: DataFrame) -> DataFrame:
    """Distinct granule links from listing pages: first href per line, ending exactly in '.nc4'."""
    lines = listing_pages.select("url", F.explode(F.split("html", "\n")).alias("line"))
    links = lines.select("url", F.regexp_extract("line", HREF_RE, 1).alias("link")).where(F.col("link").endswith(".nc4"))
    full = links.select(resolve_url(F.col("url"), F.col("link")).alias("url"))
    full = full.select(_base_name(F.col("url")).alias("source_file"), "url").distinct()
    product = F.element_at(F.split("url", "/"), -3)
    return full.select("source_file", "url", TM.obs_year(F.col("source_file")).alias("year"), product.alias("product"))


def granule_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct granule file names and URLs found on the remote listing pages."""
    return manifest(Archive(spark, data_dir).listing_pages)


def granule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed granule files grouped by product and observation year."""
    g = Archive(spark, data_dir).granules.where(F.col("source_file").endswith(".nc4"))
    g = g.select("product", "source_file").distinct().withColumn("year", TM.obs_year(F.col("source_file")))
    return g.groupBy("product", "year").agg(
        F.count(F.lit(1)).alias("files"), F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file")
    )


def validate_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing-log row with its payload kind: hdf5, html or invalid. The others than hdf5 also go to a quarantine table."""
    g = Archive(spark, data_dir).granules
    store_for(spark, data_dir, "triage").replace(QUARANTINE_TABLE, quarantine(g), partition_by_year=False)
    return g.select("source_file", "landed_at", "size_bytes", S.payload_kind(F.col("head")).alias("kind"))


def quarantine(granules: DataFrame) -> DataFrame:
    """Non-HDF5 deliveries with their reason, kept in a side table so they never feed the scans."""
    k = granules.withColumn("kind", S.payload_kind(F.col("head")))
    return k.where(F.col("kind") != "hdf5").select("source_file", "product", "url", "landed_at", "size_bytes", F.col("kind").alias("reason"))


def archive_gaps(spark: SparkSession, data_dir: str, list_path: str | None = None) -> DataFrame:
    """Listed against landed files: complete, missing, broken or no longer listed.

    The addresses of missing and broken files are written as text, one per
    line, to `list_path` (by default a new folder in the shared one) for the
    next download.
    """
    a = Archive(spark, data_dir)
    listed = manifest(a.listing_pages).groupBy("source_file").agg(F.min("url").alias("url"))
    valid = S.payload_kind(F.col("head")) == "hdf5"
    landed = a.granules.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count_distinct("landed_at").alias("deliveries"), F.count_distinct(F.when(valid, F.col("landed_at"))).alias("valid_deliveries")
    )
    both = listed.join(landed.withColumn("landed", F.lit(True)), "source_file", "full")
    state = (
        F.when(F.col("landed").isNull(), "missing")
        .when(F.col("valid_deliveries") == 0, "broken")
        .when(F.col("url").isNull(), "unlisted")
        .otherwise("complete")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    gaps = stored(both.select("source_file", "url", count("deliveries"), count("valid_deliveries"), state.alias("state")), "gaps")
    wanted = gaps.where(F.col("state").isin("missing", "broken") & F.col("url").isNotNull()).select("url")
    wanted.write.text(list_path or f"{shared_dir(spark)}/to-download-{uuid.uuid4().hex}")
    return gaps


def granule_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base name, observation year and date, CSV export name and directory of every landed URL."""
    g = Archive(spark, data_dir).granules.select("url").where(F.col("url").isNotNull()).distinct()
    base = _base_name(F.col("url"))
    return g.select(
        "url",
        base.alias("base_name"),
        TM.obs_year(base).alias("year"),
        TM.obs_date(base).alias("obs_date"),
        F.replace(base, F.lit(".nc4"), F.lit(".csv")).alias("csv_name"),
        F.expr("left(url, length(url) - length(substring_index(url, '/', -1)))").alias("product_dir"),
    )


def first_n_granules(spark: SparkSession, data_dir: str, product: str = "co2", n: int | None = None) -> DataFrame:
    """The n smallest file names per observation year (all when n is None), before skipping stored files."""
    g = Archive(spark, data_dir).granules.where(F.col("product") == product).select("source_file").distinct()
    g = g.withColumn("year", TM.obs_year(F.col("source_file")))
    ranked = g.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy("source_file")).cast("int"))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select("year", "rank", "source_file")


def _distinct_rows(soundings: DataFrame) -> DataFrame:
    return soundings.select("source_file", "row_index").distinct()


STATUS_SCHEMA = "product string, source_file string, deliveries long, status string, rows_read long, rows_good long, rows_in_site long"


def file_status(landed: DataFrame, matched: DataFrame, product: str) -> DataFrame:
    """Per landed granule of a product: deliveries, status (loaded, invalid or empty), rows read, good and inside a site.

    `matched` holds the soundings of these files, each once, with the sites that contain it as `_hits`.
    """
    good = (F.col("quality_flag") == 0) & (F.col("mode_code") == S.SAM_CODE[product])
    counts = matched.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(good).alias("rows_good"), F.count_if(F.size("_hits") > 0).alias("rows_in_site")
    )
    g = landed.where(F.col("product") == product).groupBy("product", "source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max((F.col("head") == F.lit(S.HDF5_SIGNATURE)).cast("int")).alias("_valid"),
    )
    j = g.join(counts, "source_file", "left")
    status = (
        F.when(F.coalesce(F.col("_valid"), F.lit(0)) == 0, F.lit("invalid"))
        .when(F.col("rows_read").isNull(), F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return j.select(
        "product",
        "source_file",
        "deliveries",
        status.alias("status"),
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
        F.coalesce("rows_good", F.lit(0)).alias("rows_good"),
        F.coalesce("rows_in_site", F.lit(0)).alias("rows_in_site"),
    )


def late_granules(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    """Granules that landed more than `threshold_days` after their observation date, with their rows."""
    a = Archive(spark, data_dir)
    g = a.granules.groupBy("product", "source_file").agg(F.min("landed_at").alias("first_landed_at"))
    g = g.withColumn("obs_date", TM.obs_date(F.col("source_file")))
    # Seconds from the observation date's 00:00 UTC to the first landing instant.
    delay_s = F.unix_seconds(F.col("first_landed_at")) - F.unix_date(F.col("obs_date")).cast("long") * F.lit(86400)
    g = g.withColumn("delay_days", F.floor(delay_s / F.lit(86400)).cast("int")).where(F.col("delay_days") > threshold_days)
    rows = _distinct_rows(a.co2_soundings).withColumn("product", F.lit("co2")).unionByName(
        _distinct_rows(a.sif_soundings).withColumn("product", F.lit("sif"))
    ).groupBy("product", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    j = g.join(rows, ["product", "source_file"], "left")
    return j.select("product", "source_file", "obs_date", "first_landed_at", "delay_days", F.coalesce("rows", F.lit(0)).alias("rows"))


# SQL stating the expected result (DuckDB dialect) over the raw tables, used by the tests.

# Payload kind of every landing-log row.
PAYLOAD_KINDS_SQL = r"""
SELECT source_file, landed_at, size_bytes,
       CASE WHEN head = '\x89HDF\x0D\x0A\x1A\x0A'::BLOB THEN 'hdf5'
            WHEN substr(head::VARCHAR, 1, 8) = '<!DOCTYP' OR substr(head::VARCHAR, 1, 5) = '<html' THEN 'html'
            ELSE 'invalid' END AS kind
FROM granules
"""

# Landed .nc4 files per product and observation year.
FILES_PER_YEAR_SQL = """
WITH f AS (SELECT DISTINCT product, source_file FROM granules WHERE source_file LIKE '%.nc4'),
     y AS (SELECT product, source_file,
                  CASE WHEN regexp_full_match(substr(split_part(source_file, '_', 3), 1, 2), '[0-9]{2}')
                       THEN 2000 + CAST(substr(split_part(source_file, '_', 3), 1, 2) AS INTEGER) END AS year
           FROM f)
SELECT product, year, count(*) AS files, min(source_file) AS first_file, max(source_file) AS last_file
FROM y GROUP BY product, year
"""

# Granule URL parts: base name, year, observation date, CSV name and directory.
URL_PARTS_SQL = """
WITH u AS (SELECT DISTINCT url FROM granules WHERE url IS NOT NULL),
     b AS (SELECT url, regexp_extract(url, '[^/]*$') AS base_name FROM u)
SELECT url, base_name,
       CASE WHEN regexp_full_match(substr(split_part(base_name, '_', 3), 1, 2), '[0-9]{2}')
            THEN 2000 + CAST(substr(split_part(base_name, '_', 3), 1, 2) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(split_part(base_name, '_', 3), '[0-9]{6}')
            THEN try_strptime(split_part(base_name, '_', 3), '%y%m%d')::DATE END AS obs_date,
       replace(base_name, '.nc4', '.csv') AS csv_name,
       left(url, length(url) - length(base_name)) AS product_dir
FROM b
"""

# The n smallest names per observation year (all names here: n is unset).
NAMES_PER_YEAR_SQL = """
WITH f AS (SELECT DISTINCT source_file FROM granules WHERE product = 'co2'),
     y AS (SELECT source_file,
                  CASE WHEN regexp_full_match(substr(split_part(source_file, '_', 3), 1, 2), '[0-9]{2}')
                       THEN 2000 + CAST(substr(split_part(source_file, '_', 3), 1, 2) AS INTEGER) END AS year
           FROM f)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY source_file) AS INTEGER) AS rank, source_file FROM y
"""

# Files that landed more than 30 days after their observation date, with their distinct rows.
LATE_FILES_SQL = """
WITH g AS (SELECT product, source_file, min(landed_at) AS first_landed_at FROM granules GROUP BY product, source_file),
     d AS (SELECT *, CASE WHEN regexp_full_match(split_part(source_file, '_', 3), '[0-9]{6}')
                          THEN try_strptime(split_part(source_file, '_', 3), '%y%m%d')::DATE END AS obs_date FROM g),
     l AS (SELECT *, CAST(floor((epoch(first_landed_at) - epoch(obs_date::TIMESTAMP)) / 86400) AS INTEGER) AS delay_days
           FROM d WHERE obs_date IS NOT NULL),
     r AS (SELECT 'co2' AS product, source_file, count(DISTINCT row_index) AS rows FROM co2_soundings GROUP BY source_file
           UNION ALL
           SELECT 'sif', source_file, count(DISTINCT row_index) FROM sif_soundings GROUP BY source_file)
SELECT l.product, l.source_file, l.obs_date, l.first_landed_at, l.delay_days, coalesce(r.rows, 0) AS rows
FROM l LEFT JOIN r ON l.product = r.product AND l.source_file = r.source_file
WHERE l.delay_days > 30
"""
