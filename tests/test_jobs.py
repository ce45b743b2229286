"""Write paths: incremental ingest, reload, exports and the streaming ingest."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from carbonlens.plans import checks, facts, places, series
from carbonlens.sources import granules
from carbonlens.sources.store import TableStore, store_for
from carbonlens.sources.tables import Archive, read_csv, write_csv
from carbonlens.streaming import facts_stream


def _sorted(df):
    return Counter(tuple(r) for r in df.collect())


def test_unfinished_run_is_invisible(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/store")
    rows = facts.build_co2_facts(spark, sf001)
    # A run written but never committed (as after a crash) is not part of the table.
    store._write_run("co2_sam", rows, "crashed", True)
    assert store.read("co2_sam") is None
    assert store.append("co2_sam", rows, run="r1") == rows.count()
    assert store.append("co2_sam", rows, run="r1") == 0
    assert store.read("co2_sam").count() == rows.count()


def test_csv_keeps_times_spaces_and_nulls(spark, scratch):
    rows = spark.sql("""SELECT ' a\t' AS t, timestamp_ntz'2020-01-02 03:04:05.123456' AS at UNION ALL
        SELECT '', null UNION ALL SELECT null, timestamp_ntz'2020-01-02' UNION ALL SELECT 'say "x", y', null""")
    write_csv(rows, f"{scratch}/csv")
    assert _sorted(read_csv(spark, f"{scratch}/csv", rows.schema)) == _sorted(rows)


def _copied(root, scratch):
    """The tables under a folder of the test's own, as links, so that one can be replaced."""
    data = f"{scratch}/data"
    os.makedirs(data)
    for name in os.listdir(root):
        os.symlink(f"{root}/{name}", f"{data}/{name}")
    return data


def test_stream_reads_tables_of_many_part_files(spark, sf001, scratch):
    data = _copied(sf001, scratch)
    os.unlink(f"{data}/co2_soundings.parquet")
    spark.read.parquet(f"{sf001}/co2_soundings.parquet").repartition(5).write.parquet(f"{data}/co2_soundings.parquet")
    want = _sorted(facts.build_co2_facts(spark, sf001))
    assert _sorted(facts_stream.stream_co2_facts(spark, data)) == want
    assert _sorted(facts_stream.stream_co2_facts(spark, sf001)) == want


def test_nearest_city_of_soundings_that_land_later(spark, sf001, scratch):
    data = _copied(sf001, scratch)
    os.unlink(f"{data}/co2_soundings.parquet")
    every = pq.read_table(f"{sf001}/co2_soundings.parquet")
    pq.write_table(every.slice(0, 50), f"{data}/co2_soundings.parquet")
    places.nearest_city(spark, data).count()
    pq.write_table(every, f"{data}/co2_soundings.parquet")
    spark.catalog.refreshByPath(data)
    later = places.nearest_city(spark, data)
    assert later.count() > 50 and later.where("city_id is null").count() == 0


def test_column_names_are_read_from_the_files(spark, scratch):
    spark.sql("SELECT 1 AS `gdp 2022`, 2 AS ok").write.parquet(f"{scratch}/gdp.parquet")
    rows = checks.column_name_check(spark, scratch, ["gdp"]).orderBy("position").collect()
    assert [(r.column_name, r.new_name, r.flagged) for r in rows] == [("gdp 2022", "gdp_2022", True), ("ok", "ok", False)]


def test_summaries_are_also_written_as_csv(spark, sf001):
    rows = series.co2_target_medians(spark, sf001)
    path = store_for(spark, sf001, "csv").csv_path("co2_target_medians_all")
    assert _sorted(read_csv(spark, path, rows.schema)) == _sorted(rows) != Counter()


def test_invalid_payloads_are_kept_apart(spark, sf001):
    kinds = granules.validate_granules(spark, sf001)
    apart = store_for(spark, sf001, "triage").read(granules.QUARANTINE_TABLE)
    assert _sorted(apart.select("source_file", "reason")) == _sorted(kinds.where("kind <> 'hdf5'").select("source_file", "kind")) != Counter()


@pytest.fixture()
def small_archive(spark, scratch):
    """One site, with a snapshot sounding inside it and one outside, neither of good quality."""
    rows = "'a.nc4' AS source_file, {} AS row_index, 4 AS mode_code, cast(1 AS tinyint) AS quality_flag, {} AS latitude, 0.5D AS longitude, 400D AS xco2, 20200101000000L AS sounding_id"
    soundings = spark.sql(" UNION ALL ".join(f"SELECT {rows.format(*r)}" for r in (("1L", "0.5D"), ("2L", "5D"))))
    soundings.write.parquet(f"{scratch}/co2_soundings.parquet")
    site = "SELECT '2025-11' AS catalog, 'fossil1' AS target_id, 'x' AS target_name, 'POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))' AS site_shape_wkt"
    spark.sql(site).write.parquet(f"{scratch}/sites.parquet")
    return scratch


def test_soundings_outside_sites_are_kept_without_values(spark, small_archive):
    a = Archive(spark, small_archive)
    rows = facts.matched_soundings(a, "co2", "2025-11", a.co2_soundings.select("source_file").distinct()).collect()
    assert sorted((len(r["_hits"]), r["latitude"], r["xco2"], r["mode_code"]) for r in rows) == [(0, None, None, 4), (1, 0.5, 400.0, 4)]
