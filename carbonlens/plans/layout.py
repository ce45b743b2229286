"""Facts laid out by place, so that a region is found in few files.

Rows are put in the order of a curve that fills the map and keeps neighbours
together, and cut into files of about equal size along it. A small index
holds the bounds of each file. A region reads only the files whose bounds meet it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import wkt
from carbonlens.operators.broadcast import stored
from carbonlens.plans import context as C
from carbonlens.plans.jobs import stored_table
from carbonlens.sources.store import store_for
from carbonlens.sources.tables import Archive

ROWS_PER_FILE = 1_000_000
CURVE_BITS = 16
INDEX_CELL_DEG = 5.0


def curve_place(longitude: Column, latitude: Column, bits: int = CURVE_BITS) -> Column:
    """Place of a position on a Z-order curve: the bits of both coordinates in turns. Null positions come first."""
    step = lambda value, least, span: F.least(F.floor((value - least) / span * (1 << bits)), F.lit((1 << bits) - 1)).cast("long")
    x, y = step(longitude, -180.0, 360.0), step(latitude, -90.0, 180.0)
    spread = lambda v: sum((F.shiftleft(F.shiftright(v, i).bitwiseAND(F.lit(1)), 2 * i) for i in range(bits)), F.lit(0).cast("long"))
    return spread(x) + 2 * spread(y)


def write_by_place(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write rows with a longitude and latitude to a new folder, each file a compact region; returns the files' bounds."""
    files = 1 + rows.count() // rows_per_file
    place = curve_place(F.col("longitude"), F.col("latitude"))
    # Rows at one place are told apart by a hash, so that it may fill several files.
    ordered = rows.withColumns({"place": place, "within": F.xxhash64(*rows.columns)}).repartitionByRange(files, "place", "within").sortWithinPartitions("place")
    ordered.drop("place", "within").write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    bounds = {"west": F.min("longitude"), "east": F.max("longitude"), "south": F.min("latitude"), "north": F.max("latitude")}
    return written.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"), *(b.alias(n) for n, b in bounds.items()))


def _cells(df: DataFrame) -> DataFrame:
    """Every box once for each coarse grid cell that it meets."""
    along = lambda a, b: F.explode(F.sequence(*(F.floor(F.col(c) / INDEX_CELL_DEG) for c in (a, b))))
    return df.withColumn("column", along("west", "east")).withColumn("row", along("south", "north"))


def files_of_regions(index: DataFrame, regions: DataFrame) -> DataFrame:
    """The files whose bounds meet each region (west, south, east, north, bounds included): region columns and file."""
    bounds = _cells(index.where("west is not null")).select("column", "row", "file", *(F.col(c).alias(f"file_{c}") for c in ("west", "east", "south", "north")))
    meet = "file_west <= east and file_east >= west and file_south <= north and file_north >= south"
    return _cells(regions).join(bounds, ["column", "row"]).where(meet).select(*regions.columns, "file").distinct()


def map_layout(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Store the CO2 facts by place, then look up each site's bounding box: rows found, and files read for them."""
    facts = stored_table(spark, data_dir, "co2")
    path = f"{store_for(spark, data_dir, 'by-place').root}/facts-{uuid.uuid4().hex}"
    index = write_by_place(facts, path, rows_per_file)
    digest = (F.count("*"), F.sum(F.xxhash64(*facts.columns).cast("decimal(38,0)")))
    table = spark.read.schema(facts.schema).parquet(path)
    if table.agg(*digest).first() != facts.agg(*digest).first():
        raise RuntimeError(f"the facts at {path} differ from the stored ones")
    total = index.count()
    corners = wkt.bbox(wkt.rings(F.col("site_shape_wkt")))
    names = dict(zip(("west", "south", "east", "north"), ("min_x", "min_y", "max_x", "max_y")))
    sites = C.sites_of(Archive(spark, data_dir), catalog)
    boxes = stored(sites.select("target_id", *(corners[c].alias(n) for n, c in names.items())), "boxes")
    wanted = files_of_regions(index, boxes)
    inside = F.col("longitude").between(F.col("west"), F.col("east")) & F.col("latitude").between(F.col("south"), F.col("north"))
    rows = table.select("longitude", "latitude", F.col("_metadata.file_path").alias("file")).join(wanted, "file").where(inside)
    found = rows.groupBy("target_id").agg(F.count("*").alias("rows"))
    read = wanted.groupBy("target_id").agg(F.count("*").alias("files_read"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    out = boxes.select("target_id").join(found, "target_id", "left").join(read, "target_id", "left")
    return out.select("target_id", count("rows"), count("files_read"), F.lit(total).cast("long").alias("files_total"))
