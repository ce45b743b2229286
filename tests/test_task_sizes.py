"""Large tables are cut into many small tasks, however few partitions the session asks for."""

import pytest
from pyspark.sql import functions as F

from carbonlens.plans import maps
from carbonlens.sources.tables import Archive

ROWS = 600_000


def mapped_soundings(spark, folder):
    """The fluorescence soundings that go into the monthly maps."""
    a = Archive(spark, folder)
    return maps.located_soundings(a, "sif", a.sif_soundings.select("source_file").distinct())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("large")
    rows = spark.range(ROWS).select(
        F.concat(F.lit("file"), F.col("id") % 50).alias("source_file"), F.xxhash64("id").alias("row_index"),
        F.lit(3).alias("mode_code"), F.lit(0).cast("byte").alias("quality_flag"), F.rand(1).alias("latitude"),
        F.rand(2).alias("longitude"), F.lit(1e9).alias("time_tai93"), F.lit(0).alias("sequence_index"), F.rand(3).alias("daily_sif_757nm"),
    )
    rows.write.parquet(f"{folder}/sif_soundings.parquet")
    co2 = rows.select("source_file", "row_index", "mode_code", "quality_flag", "latitude", "longitude")
    co2.write.parquet(f"{folder}/co2_soundings.parquet")
    return str(folder)


@pytest.mark.parametrize("query, rows", [ (mapped_soundings, ROWS)])
def test_rows_are_spread_over_tasks(spark, archive, query, rows):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        sizes = [r["count"] for r in query(spark, archive).groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(sizes) == rows
    assert max(sizes) < ROWS * 2 / 3
