"""Spatial indexes over the fixed dimensions, built once per session and input folder.

Site catalogs, time-zone areas, the gazetteer and the coastline are fixed-size
inputs. Their grid indexes are small, checkpointed tables; building them is a
handful of tiny jobs, so they are kept per (session, folder, parameters) and
reused by every plan that joins facts against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.functions import geo, wkt
from carbonlens.operators.spatial import NearestIndex, PolygonIndex, box_cells, point_cells
from carbonlens.sources.tables import Archive

# Grid cell sizes in degrees. Sites are a fraction of a degree across and
# time-zone areas tens of degrees; cells are small enough that most points fall
# in cells no polygon edge touches. Nearest-city lists per 1-degree cell stay short;
# around sites, where every fact is looked up, each cell is cut into 8 x 8 smaller ones.
SITE_CELL_DEG = 0.05
ZONE_CELL_DEG = 1.0
CITY_CELL_DEG = 1.0
SITE_CITY_PARTS = 8
# Coastline grid in Web Mercator metres.
COAST_CELL_M = 200_000.0

DEFAULT_CATALOG = "2025-11"
REVISED_CATALOG = "2026-04"

_CACHE: dict[tuple, object] = {}


def _files(archive: Archive, table: str) -> tuple:
    """What tells whether a table's files have changed: their number, bytes and last change."""
    files = archive.table(table).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.sum("file_size"), F.max("file_modification_time")).first())


# The tables that each kind of index is built from.
_BUILT_FROM = {"sites": ("sites",), "zones": ("zones",), "cities-sites": ("cities", "sites"), "coast": ("land", "sites")}


def _cached(archive: Archive, key: tuple, build):
    """The index under `key`, built anew when its input files have changed."""
    files = tuple(_files(archive, t) for t in _BUILT_FROM[key[0]])
    k = (archive.spark.sparkContext.applicationId, archive.data_dir, *key, *files)
    if k not in _CACHE:
        _CACHE[k] = build()
    return _CACHE[k]


def sites_of(archive: Archive, catalog: str) -> DataFrame:
    return archive.sites.where(F.col("catalog") == catalog)


def site_boxes(archive: Archive, catalog: str) -> DataFrame:
    r = wkt.rings(F.col("site_shape_wkt"))
    return sites_of(archive, catalog).select(*[c.alias(k) for k, c in wkt.bbox(r).items()])


def site_index(archive: Archive, catalog: str) -> PolygonIndex:
    """Strict containment index of one catalog edition; keys target_id, site_name."""
    return _cached(
        archive,
        ("sites", catalog),
        lambda: PolygonIndex(
            sites_of(archive, catalog).select("target_id", F.col("target_name").alias("site_name"), "site_shape_wkt"),
            ["target_id", "site_name"],
            "site_shape_wkt",
            SITE_CELL_DEG,
        ),
    )


def zone_index(archive: Archive) -> PolygonIndex:
    """Time-zone areas; keys zone_id, tz (boundary-inclusive lookups)."""
    return _cached(
        archive,
        ("zones",),
        lambda: PolygonIndex(archive.zones, ["zone_id", "tz"], "wkt", ZONE_CELL_DEG),
    )


def _city_items(archive: Archive) -> DataFrame:
    return archive.cities.select(
        "city_id", "longitude", "latitude", "nameascii", "adm0name", "pop_max", "sov_a3"
    )


CITY_PAYLOAD = ["nameascii", "adm0name", "pop_max", "sov_a3"]


def site_cells(archive: Archive, cell_size: float, metric: str) -> DataFrame:
    """Grid cells where site-related lookups happen: every cell a site shape's box covers
    (facts lie inside sites) plus the cells of all site centres, over all catalog editions."""
    from carbonlens.functions.wkt import point_xy

    boxes = box_cells(
        archive.sites.select(*[c.alias(k) for k, c in wkt.bbox(wkt.rings(F.col("site_shape_wkt"))).items()]),
        cell_size,
        metric,
    )
    x, y = point_xy(F.col("site_center_wkt"))
    centres = point_cells(archive.sites.select(x.alias("x"), y.alias("y")), "x", "y", cell_size, metric)
    return boxes.unionByName(centres).distinct()


def city_index_for_sites(archive: Archive, catalog: str | None = None, metric: str = "sphere") -> NearestIndex:
    """Nearest-city lists for every cell where a site, its facts or its centre can lie.

    One index per session serves fact building, catalog labelling and refresh
    for all catalog editions.
    """
    return _cached(
        archive,
        ("cities-sites", metric),
        lambda: NearestIndex(
            _city_items(archive),
            metric=metric,
            cell_size=CITY_CELL_DEG,
            id_col="city_id",
            payload_cols=CITY_PAYLOAD,
            x_col="longitude",
            y_col="latitude",
            query_cells=site_cells(archive, CITY_CELL_DEG, metric),
            parts=SITE_CITY_PARTS,
        ),
    )


def city_index_for_points(archive: Archive, points: DataFrame, x: str, y: str, metric: str) -> NearestIndex:
    """Nearest-city lists for the cells that hold the given points now. Not kept: later points can lie elsewhere."""
    return NearestIndex(
        _city_items(archive),
        metric=metric,
        cell_size=CITY_CELL_DEG,
        id_col="city_id",
        payload_cols=CITY_PAYLOAD,
        x_col="longitude",
        y_col="latitude",
        query_cells=point_cells(points, x, y, CITY_CELL_DEG, metric),
    )


def coast_segment_table(archive: Archive) -> DataFrame:
    """One row per edge of every land ring: land_id, ring, edge, lon1, lat1, lon2, lat2."""
    r = archive.land.select("land_id", wkt.rings(F.col("wkt")).alias("_r")).where(F.col("_r").isNotNull())
    r = r.select("land_id", F.posexplode("_r").alias("ring", "_pts"))
    e = r.select("land_id", "ring", F.posexplode(wkt.ring_edges(F.col("_pts"))).alias("edge", "_e"))
    return e.select(
        "land_id",
        F.col("ring").cast("int").alias("ring"),
        F.col("edge").cast("int").alias("edge"),
        F.col("_e.x1").alias("lon1"),
        F.col("_e.y1").alias("lat1"),
        F.col("_e.x2").alias("lon2"),
        F.col("_e.y2").alias("lat2"),
    )


def coast_index(archive: Archive) -> NearestIndex:
    """Nearest coastline segment, in Web Mercator metres, for the cells of all site centres."""

    def build() -> NearestIndex:
        from carbonlens.functions.wkt import point_xy

        seg = coast_segment_table(archive).select(
            (F.col("land_id") * 1_000_000_000 + F.col("ring") * 1_000_000 + F.col("edge")).alias("seg_id"),
            "land_id",
            geo.mercator_x(F.col("lon1")).alias("ax"),
            geo.mercator_y(F.col("lat1")).alias("ay"),
            geo.mercator_x(F.col("lon2")).alias("bx"),
            geo.mercator_y(F.col("lat2")).alias("by"),
        )
        x, y = point_xy(F.col("site_center_wkt"))
        centres = archive.sites.select(geo.mercator_x(x).alias("mx"), geo.mercator_y(y).alias("my"))
        return NearestIndex(
            seg,
            metric="planar",
            cell_size=COAST_CELL_M,
            id_col="seg_id",
            payload_cols=["land_id"],
            segment_cols=("ax", "ay", "bx", "by"),
            query_cells=point_cells(centres, "mx", "my", COAST_CELL_M, "planar"),
        )

    return _cached(archive, ("coast",), build)
