"""Reading the archive's tables with declared schemas."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from carbonlens import schemas
from carbonlens.operators.broadcast import remove
from carbonlens.session import small_tasks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def columns_of(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Column names as they stand in a table's own files."""
    return spark.read.parquet(table_path(data_dir, name)).columns


class Archive:
    """Lazy handles on every input table under one folder.

    Each property builds a fresh (lazy) DataFrame; nothing is read until an
    action runs, and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        small_tasks(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def co2_soundings(self) -> DataFrame:
        return self.table("co2_soundings")

    @property
    def sif_soundings(self) -> DataFrame:
        return self.table("sif_soundings")

    @property
    def granules(self) -> DataFrame:
        return self.table("granules")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def archive_files(self) -> DataFrame:
        return self.table("archive_files")

    @property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @property
    def cities(self) -> DataFrame:
        return self.table("cities")

    @property
    def emissions(self) -> DataFrame:
        return self.table("emissions")

    @property
    def gdp(self) -> DataFrame:
        return self.table("gdp")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def land(self) -> DataFrame:
        return self.table("land")

    @property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @property
    def zone_rules(self) -> DataFrame:
        return self.table("zone_rules")


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True) -> DataFrame:
    """Read CSV with a declared schema (or inferred types when none is given), double-quote escaped.

    Headerless files without a schema are read as strings (_c0, _c1, ...). A
    blank field is null and a quoted empty one is an empty text, as `write_csv`
    writes them.
    """
    r = spark.read.option("header", header).option("escape", '"').option("nullValue", "\0")
    if schema is not None:
        r = r.schema(schema)
    elif header:
        r = r.option("inferSchema", True)
    return r.csv(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write CSV with a header that `read_csv` reads back as the same rows.

    Times keep their microseconds, texts their spaces, and null differs from empty.
    """
    w = df.write.option("header", True).option("escape", '"')
    w = w.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    (w.partitionBy(partition_by) if partition_by else w).csv(path)


def write_named_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write rows as one plain CSV file for each value of the column `name`, in a new folder.

    The tasks write to a folder of their own. Only when all have succeeded do the
    files get their names, and the folder appears with all of them at once, so a
    failed task leaves none behind.
    """
    spark = df.sparkSession
    parts, ready = (f"{folder.rstrip('/')}.{step}-{uuid.uuid4().hex}" for step in ("parts", "ready"))
    jvm = spark.sparkContext._jvm
    path, paths_of = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        # All rows of a name go to one task, which writes them as one file.
        write_csv(df.repartition(name), parts, partition_by=name)
        files.mkdirs(path(ready))
        # There can be hundreds of thousands of files: they are listed in one call, and renamed several at a time.
        listed = paths_of(files.listStatus(paths_of(files.listStatus(path(parts)))))

        def give_name(file) -> None:
            *_, value, part = file.toString().split("/")
            if part.startswith("part-") and not files.rename(file, path(named := f"{ready}/{unquote(value.split('=', 1)[1])}")):
                raise FileExistsError(named)

        with ThreadPoolExecutor(8) as threads:
            list(threads.map(give_name, listed))
        if files.exists(path(folder)) or not files.rename(path(ready), path(folder)):
            raise FileExistsError(folder)
    finally:
        for made in (parts, ready):
            remove(spark, made)
