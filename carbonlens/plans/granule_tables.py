"""Jobs over the archive's HDF5 files: soundings, variables, conversion, and shifts between editions."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import modes, times
from carbonlens.operators import soundings as S
from carbonlens.operators.broadcast import stored
from carbonlens.operators.quantiles import exact_medians
from carbonlens.plans import context as C
from carbonlens.plans import facts as FX
from carbonlens.plans.maps import FILL_VALUE, measured
from carbonlens.sources import hdf5
from carbonlens.sources.hdf5 import Variable
from carbonlens.sources.store import store_for
from carbonlens.sources.tables import Archive

log = logging.getLogger(__name__)

# Where each product keeps what every job needs.
VARIABLES = {
    "co2": {
        "sounding_id": Variable("sounding_id", "long"),
        "value": Variable("xco2"),
        "mode_code": Variable("Sounding/operation_mode", "int"),
        "quality_flag": Variable("xco2_quality_flag", "tinyint"),
        "label": Variable("Sounding/target_name", "string"),
        "latitude": Variable("latitude"),
        "longitude": Variable("longitude"),
    },
    "sif": {
        "time_tai93": Variable("Geolocation/time_tai93"),
        "value": Variable("Daily_SIF_757nm"),
        "mode_code": Variable("Metadata/MeasurementMode", "int"),
        "quality_flag": Variable("SimplyGoodOrBadQualityFlag", "tinyint"),
        "label": Variable("Sequences/SequencesIndex", "string", names="Sequences/SequencesName"),
        "latitude": Variable("Geolocation/latitude"),
        "longitude": Variable("Geolocation/longitude"),
    },
}
UNREADABLE = "unreadable_files"
SOUNDING_COLUMNS = ["product", "source_file", "row_index", "sounding_id", "datetime", "value", "mode", "quality_flag", "label", "latitude", "longitude"]


def decode(files: DataFrame, product: str) -> DataFrame:
    """All soundings of a product's files in one form for both products, with the column `problem`."""
    rows = hdf5.scan(files, VARIABLES[product])
    if product == "co2":
        time, number = times.sounding_time(F.col("sounding_id")), F.col("sounding_id")
    else:
        time, number = times.tai93_time(F.col("time_tai93")), F.lit(None).cast("long")
    rows = rows.withColumns({"datetime": time, "sounding_id": number, "product": F.lit(product)})
    mode = F.when(F.col("problem").isNull(), modes.decode_mode(F.col("mode_code"), modes.PRODUCT_MODES[product]))
    return rows.withColumn("mode", mode).select(*SOUNDING_COLUMNS, "problem")


def read_granule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The soundings of both products as the archive's files hold them.

    The names of unreadable files, with the reasons, go to a table of their own.
    """
    files = Archive(spark, data_dir).archive_files
    both = (decode(files.where(F.col("product") == p), p) for p in VARIABLES)
    decoded = stored(reduce(DataFrame.unionByName, both), "granule-soundings")
    store_for(spark, data_dir).replace(UNREADABLE, hdf5.report_unreadable(decoded), partition_by_year=False)
    return decoded.where("problem is null").drop("problem")


def column_name(path: str) -> str:
    """Column of a variable: its groups and name joined by '_'."""
    return path.replace("/", "_")


def _structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrays of every archive file, with its product."""
    files = Archive(spark, data_dir).archive_files
    each = (hdf5.structure(files.where(F.col("product") == p)).withColumn("product", F.lit(p)) for p in VARIABLES)
    return stored(reduce(DataFrame.unionByName, each), "structures")


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every array path inside the archive's files, with the number of files that hold it."""
    held = _structures(spark, data_dir).where("path is not null")
    return held.groupBy("product", "path").agg(F.count_distinct("source_file").alias("files"))


def matching(name: str, paths: list[str]) -> list[str]:
    """The paths that a name asks for: itself if there is such a path, else all that end in its last part."""
    return [name] if name in paths else sorted(p for p in paths if p.endswith(name.split("/")[-1]))


# Read by default: an exact path, last parts of others, and one that no file holds.
DEFAULT_VARIABLES = ("xco2", "operation_mode", "target_name", "latitude", "longitude", "uncertainty", "Retrieval/albedo")
_TYPES = {"text": "string", "integer": "long", "float": "double"}


def _kind(kinds: Column) -> Column:
    """The kind that holds all values of an array over files that differ."""
    return F.when(F.array_contains(kinds, "text"), "text").when(F.array_contains(kinds, "float"), "float").otherwise("integer")


def _paths(structures: DataFrame) -> list:
    """One row per product and path. As many as the files have different arrays, whatever their number."""
    per_sounding = F.bool_and(F.col("length") == F.col("soundings")).alias("per_sounding")
    held = structures.where("path is not null").groupBy("product", "path")
    found = held.agg(F.collect_set("kind").alias("kinds"), F.count("*").alias("files"), F.sum("length").alias("values"), per_sounding)
    return found.withColumn("type", _kind(F.col("kinds"))).orderBy("product", "path").collect()


def extract_variables(spark: SparkSession, data_dir: str, variables: tuple[str, ...] = DEFAULT_VARIABLES, product: str = "co2") -> DataFrame:
    """One row per sounding of a product's files with the chosen variables, each as a column named after its path.

    A name that no file holds is reported. What only some files hold is null for the others.
    """
    held = {r["path"]: r["type"] for r in _paths(_structures(spark, data_dir)) if r["product"] == product and r["per_sounding"]}
    chosen: dict[str, Variable] = {}
    for name in variables:
        found = matching(name, list(held))
        if not found:
            log.warning("no %s file holds %s", product, name)
        chosen |= {column_name(p): Variable(p, _TYPES[held[p]]) for p in found}
    files = Archive(spark, data_dir).archive_files.where(F.col("product") == product)
    return hdf5.scan(files, chosen).where("problem is null").drop("problem")


def _summary(table: DataFrame, paths: list) -> DataFrame:
    """Per column: values other than NaN and the fill value, the smallest and the largest."""
    one = []
    for r in paths:
        c, number = F.col(f"`{column_name(r['path'])}`"), r["type"] != "text"
        there = c.isNotNull() & (c != FILL_VALUE) if number else c.isNotNull()
        extreme = lambda f: F.when(F.lit(number), f(F.when(there, c).cast("double"))) if number else F.lit(None).cast("double")
        one.append(F.struct(F.lit(r["path"]).alias("path"), F.count_if(there).alias("there"), extreme(F.min).alias("smallest"), extreme(F.max).alias("largest")))
    return table.agg(F.array(*one).alias("all")).select(F.inline("all"))


def convert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all files, with every variable, to one table per product; what each column holds.

    `<product>_archive` has a row per sounding and a column per variable, null where a file lacks it.
    `<product>_file_arrays` holds the arrays that belong to a file as a whole, such as lists of names.
    """
    store, archive = store_for(spark, data_dir, "converted"), Archive(spark, data_dir)
    structures = _structures(spark, data_dir)
    store.replace(UNREADABLE, hdf5.report_unreadable(structures), partition_by_year=False)
    paths, parts = _paths(structures), []
    for product in VARIABLES:
        files = archive.archive_files.where(F.col("product") == product)
        own = [r for r in paths if r["product"] == product]
        columns, whole = [r for r in own if r["per_sounding"]], [r for r in own if not r["per_sounding"]]
        table = f"{product}_archive"
        read = hdf5.scan(files, {column_name(r["path"]): Variable(r["path"], _TYPES[r["type"]]) for r in columns})
        if columns and store.replace(table, read.where("problem is null").drop("problem"), partition_by_year=False):
            parts.append(_summary(store.read(table), columns).withColumn("product", F.lit(product)))
        if whole:
            side = f"{product}_file_arrays"
            if store.replace(side, hdf5.elements(files, [r["path"] for r in whole]), partition_by_year=False):
                parts.append(_elements_summary(store.read(side), whole).withColumn("product", F.lit(product)))
    known = [(r["product"], r["path"], column_name(r["path"]), r["type"], r["files"], r["values"]) for r in paths]
    out = spark.createDataFrame(known, "product string, path string, column_name string, type string, files long, values long")
    empty = spark.createDataFrame([], "path string, there long, smallest double, largest double, product string")
    out = out.join(reduce(DataFrame.unionByName, parts, empty), ["product", "path"], "left")
    return out.select(*out.columns[:6], (F.col("values") - F.coalesce("there", F.lit(0))).alias("missing"), "smallest", "largest")


def _elements_summary(side: DataFrame, paths: list) -> DataFrame:
    """As `_summary`, for arrays whose elements are rows."""
    numbers = F.col("path").isin([r["path"] for r in paths if r["type"] != "text"])
    number = F.when(numbers, F.expr("try_cast(value as double)"))
    there = ~numbers | measured_number(number)
    return side.groupBy("path").agg(F.count_if(there).alias("there"), F.min(F.when(there, number)).alias("smallest"), F.max(F.when(there, number)).alias("largest"))


def measured_number(c: Column) -> Column:
    return F.coalesce(~F.isnan(c) & (c != FILL_VALUE), F.lit(False))


def edition_shift(spark: SparkSession, data_dir: str, catalog: str = C.REVISED_CATALOG) -> DataFrame:
    """Per site, how CO2 and its quality flags changed between the archived edition and the current soundings."""
    a = Archive(spark, data_dir)
    names = ["value", "quality_flag"]
    old = decode(a.archive_files.where(F.col("product") == "co2"), "co2").where("problem is null").select("sounding_id", *names)
    new = S.dedupe(S.only_valid_files(a.co2_soundings, a.granules, "co2"))
    new = new.select("sounding_id", F.col("xco2").alias("value"), "quality_flag", "latitude", "longitude")

    def once(rows: DataFrame, prefix: str) -> DataFrame:
        """Soundings whose id no other sounding of this side has."""
        others = [c for c in rows.columns if c != "sounding_id"]
        one = rows.where("sounding_id is not null").groupBy("sounding_id").agg(F.count("*").alias("n"), *(F.any_value(c).alias(prefix + c) for c in others))
        return one.where("n = 1").drop("n")

    pairs = once(old, "old_").join(once(new, "new_"), "sounding_id").where(measured("old_value", "new_value"))
    pairs = pairs.withColumnsRenamed({"new_latitude": "latitude", "new_longitude": "longitude"})
    good_old, good_new = (F.coalesce(F.col(f"{x}_quality_flag") == 0, F.lit(False)) for x in ("old", "new"))
    shift = F.when(good_old & good_new, F.col("new_value") - F.col("old_value"))
    pairs = pairs.withColumns({"shift": shift, "lost": good_old & ~good_new, "gained": good_new & ~good_old})
    inside = stored(FX.within_sites(a, pairs, catalog).select("target_id", F.col("site_name").alias("target_name"), "shift", "lost", "gained"), "pairs")
    keys = ["target_id", "target_name"]
    out = inside.groupBy(*keys).agg(
        F.count("*").alias("pairs"),
        F.count("shift").alias("good_both"),
        F.count_if("lost").alias("lost"),
        F.count_if("gained").alias("gained"),
        F.stddev("shift").alias("shift_std"),
    )
    medians = exact_medians(inside, keys, ["shift"])
    return out.join(medians, keys, "left").select(*keys, "pairs", "good_both", "lost", "gained", "shift_median", "shift_std")
