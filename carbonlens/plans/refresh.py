"""Re-assigning stored facts to a revised site catalog.

A stored row is matched to every revised site strictly containing its point.
Matches whose new site name equals the stored name are kept as they are. At
a coordinate where no row kept a match, exactly one match survives: the first
by (source_file, datetime, target_id, remaining columns). Rows in no revised
site are dropped. Site name and city attributes then come from the labelled
revised catalog.

Kept matches flow through without any shuffle. Only matches at coordinates
without a kept one are aggregated, as a min over an ordered struct, which
Spark pre-aggregates map-side, so a coordinate holding a large share of the
rows does not land whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens import schemas
from carbonlens.operators.broadcast import stored as stored_rows
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.plans.sites import labelled_sites, site_attributes_by_name
from carbonlens.sources.tables import Archive


def nulls_last(*cols: str) -> list[Column]:
    """Ordering key columns for min(): each value preceded by its null flag, so nulls sort last."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    return out


@dataclass
class Refreshed:
    rows: DataFrame
    matched: DataFrame
    fallback: DataFrame


def reassign(archive: Archive, stored: DataFrame, value_col: str, catalog: str = C.REVISED_CATALOG) -> Refreshed:
    """Re-assign stored fact rows (columns in stored order) to the sites of `catalog`."""
    cols = [value_col, *schemas.FACT_TAIL]
    m = FX.within_sites(archive, stored.select(*cols), catalog)
    m = stored_rows(m.withColumn("_kept", F.coalesce(F.col("site_name") == F.col("target_name"), F.lit(False))), "matches")
    matched = m.where("_kept")

    at = ["latitude", "longitude"]
    rest = [c for c in cols if c not in ("source_file", "datetime")]
    order = F.struct(*nulls_last("source_file", "datetime", "target_id", *rest, "site_name"))
    payload = F.struct(*[F.col(c) for c in cols], "target_id", "site_name")
    renamed = m.where("not _kept").join(matched.select(*at).distinct(), at, "left_anti")
    first = renamed.groupBy(*at).agg(F.min(F.struct(order.alias("k"), payload.alias("p"))).alias("_first"))
    fallback = first.select("_first.p.*")

    both = matched.select(*cols, "target_id", "site_name").unionByName(fallback)
    attrs = site_attributes_by_name(labelled_sites(archive, catalog)).select(
        F.col("target_name").alias("site_name"),
        F.col("city").alias("_city"),
        F.col("country").alias("_country"),
        F.col("population").alias("_population"),
    )
    out = both.join(F.broadcast(attrs), "site_name", "left")
    out = (
        out.withColumn("target_name", F.col("site_name"))
        .withColumn("city", F.col("_city"))
        .withColumn("country", F.col("_country"))
        .withColumn("population", F.col("_population"))
    )
    return Refreshed(out.select(*cols), matched, fallback)


def refresh_facts(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Stored CO2 facts (catalog 2025-11) re-assigned to the revised catalog.

    `jobs.refresh_co2_table` reloads and exports the stored table with them.
    """
    a = Archive(spark, data_dir)
    # City columns of the stored rows are replaced, so the stored side skips the city lookup.
    stored = FX.co2_facts(a, C.DEFAULT_CATALOG, with_city=False)
    return reassign(a, stored, "xco2", catalog).rows


def refresh_sif_facts(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Stored fluorescence facts (catalog 2025-11, per-file gate) re-assigned to the revised catalog."""
    a = Archive(spark, data_dir)
    stored = FX.sif_facts(a, C.DEFAULT_CATALOG, with_city=False)
    return reassign(a, stored, "daily_sif_757nm", catalog).rows
