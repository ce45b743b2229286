"""Column functions on small hand-made rows, including malformed input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carbonlens.functions import modes, names, times, wkt


def test_sounding_time_and_minute(spark):
    rows = [(2019080600573501,), (2019133100000001,), (2019080600576101,), (1234,), (None,), (-2019080600573501,)]
    df = spark.createDataFrame(rows, "id long")
    got = df.select(times.sounding_time(F.col("id")).alias("t"), times.sounding_minute(F.col("id")).alias("m")).collect()
    assert got[0].t == dt.datetime(2019, 8, 6, 0, 57, 35)
    assert got[0].m == dt.datetime(2019, 8, 6, 0, 57)
    assert got[1].t is None and got[1].m is None  # month 13
    assert got[2].t is None and got[2].m == dt.datetime(2019, 8, 6, 0, 57)  # second 61
    assert all(r.t is None for r in got[3:])


def test_tai93_truncates_to_microseconds(spark):
    df = spark.createDataFrame([(839217617.6171875,), (None,)], "s double")
    got = df.select(times.tai93_time(F.col("s")).alias("t")).collect()
    assert got[0].t == dt.datetime(2019, 8, 6, 4, 0, 17, 617187)
    assert got[1].t is None


def test_local_wall_time_with_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 14, 7, 30), "America/New_York"), (dt.datetime(2021, 3, 14, 7, 30), "Asia/Kathmandu")],
        "t timestamp_ntz, tz string",
    )
    got = df.select(times.local_wall_time(F.col("t"), F.col("tz")).alias("l")).collect()
    assert got[0].l == dt.datetime(2021, 3, 14, 3, 30)
    assert got[1].l == dt.datetime(2021, 3, 14, 13, 15)


def test_granule_name_dates(spark):
    df = spark.createDataFrame([("sat3_LtCO2_190806_B11002000r_190808214703s.nc4",), ("a_b_xx0101_c.nc4",), ("a_b_191332_c",)], "f string")
    got = df.select(times.obs_year(F.col("f")).alias("y"), times.obs_date(F.col("f")).alias("d")).collect()
    assert (got[0].y, got[0].d) == (2019, dt.date(2019, 8, 6))
    assert (got[1].y, got[1].d) == (None, None)
    assert (got[2].y, got[2].d) == (2019, None)


def test_decode_mode(spark):
    df = spark.createDataFrame([(0,), (3,), (4,), (9,), (None,)], "c int")
    co2 = [r.m for r in df.select(modes.decode_mode(F.col("c"), modes.CO2_MODES).alias("m")).collect()]
    sif = [r.m for r in df.select(modes.decode_mode(F.col("c"), modes.SIF_MODES).alias("m")).collect()]
    assert co2 == ["ND", "XS", "AM", "UN", "UN"]
    assert sif == ["ND", "AM", "XS", "UN", "UN"]


def test_clean_label(spark):
    # Labels as granules carry them: trailing spaces, tabs, a leading space, blanks.
    df = spark.createDataFrame([("fossil_Reno ",), ("\tfossil_Ré\t",), ("   ",), (None,), (" a b ",)], "s string")
    got = [r.c for r in df.select(names.clean_label(F.col("s")).alias("c")).collect()]
    assert got == ["fossil_Reno", "fossil_Ré", "", None, "a b"]


def test_parse_sequence_name(spark):
    df = spark.createDataFrame([("fossil_Reno_United_States",), ("a_b",), ("UNKNOWN",), ("",)], "s string")
    city, country = names.parse_sequence_name(F.col("s"))
    got = [(r.c, r.k) for r in df.select(city.alias("c"), country.alias("k")).collect()]
    assert got == [("Reno United", "States"), ("", "b"), ("", ""), ("", "")]


def test_parse_target_names(spark):
    # Invented place names.
    labels = spark.createDataFrame(
        [("fossil_Port_Moresby_Papua_New_Guinea",), ("fossil_Foo_Atlantis",), ("fossil_Chile",), ("volcano_Big_West_Land",)],
        "target_name string",
    )
    countries = spark.createDataFrame([("Papua New Guinea",), ("chile",), ("west land",), ("Land",)], "name string")
    got = {r.target_name: (r.city, r.country) for r in names.parse_target_names(labels, countries).collect()}
    assert got["fossil_Port_Moresby_Papua_New_Guinea"] == ("Port Moresby", "Papua New Guinea")
    assert got["fossil_Foo_Atlantis"] == ("Foo", "Atlantis")
    assert got["fossil_Chile"] == ("", "Chile")
    assert got["volcano_Big_West_Land"] == ("volcano Big", "West Land")


def test_snake_case():
    assert names.snake_case("GDP [billion USD]") == "gdp_billion_usd"
    assert names.snake_case("2024") == "y2024"
    assert names.snake_case("Annual CO2 Emissions, OCO-3 [MtCO2 year-1]") == "annual_co2_emissions_oco_3_mtco2_year_1"
    assert names.needs_rename("Target Name") and names.needs_rename("a[b") and not names.needs_rename("target_name")


@pytest.mark.parametrize(
    "text,xy",
    [
        ("POINT (1.5 -2)", (1.5, -2.0)),
        ("point(1 2)", (1.0, 2.0)),
        ("  POINT  (  3e1   4  ) ", (30.0, 4.0)),
        ("POINT EMPTY", (None, None)),
        ("POINT (NaN NaN)", (None, None)),
        ("POINT (1)", (None, None)),
        ("POLYGON ((0 0, 1 0, 1 1, 0 0))", (None, None)),
        ("", (None, None)),
        (None, (None, None)),
    ],
)
def test_point_xy(spark, text, xy):
    df = spark.createDataFrame([(text,)], "w string")
    x, y = wkt.point_xy(F.col("w"))
    r = df.select(x.alias("x"), y.alias("y")).first()
    assert (r.x, r.y) == xy


def test_polygon_rings_and_edges(spark):
    shapes = [
        ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1))", 2, 7),
        ("multipolygon (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5), (5.2 5.1, 5.3 5.1, 5.3 5.2, 5.2 5.1)))", 3, 9),
        ("POLYGON EMPTY", None, None),
        ("POLYGON ((0 0, 1 x, 1 1, 0 0))", None, None),
        ("LINESTRING (0 0, 1 1)", None, None),
    ]
    df = spark.createDataFrame([(s,) for s, _, _ in shapes], "w string")
    r = wkt.rings(F.col("w"))
    got = df.select(F.size(r).alias("n"), F.size(wkt.edges(r)).alias("e")).collect()
    for (text, n, e), row in zip(shapes, got):
        if n is None:
            assert row.n in (None, -1), text
        else:
            assert (row.n, row.e) == (n, e), text


def test_rename_columns_and_csv_round_trip(spark, scratch):
    from carbonlens.plans.checks import rename_columns
    from carbonlens.sources.tables import read_csv

    # Made-up study rows with the source's awkward headers.
    df = spark.createDataFrame([("Reno", 1.5, 3)], ["TargetName", "GDP [billion USD]", "Number of SAMs"])
    out = rename_columns(df)
    assert out.columns == ["targetname", "gdp_billion_usd", "number_of_sams"]
    out.write.option("header", True).csv(f"{scratch}/x")
    back = read_csv(spark, f"{scratch}/x")
    assert back.collect()[0].asDict() == {"targetname": "Reno", "gdp_billion_usd": 1.5, "number_of_sams": 3}


def test_second_sixty_is_no_time(spark):
    from carbonlens.functions import times

    ids = spark.createDataFrame([(2019080600576011,), (2019080600575911,)], "id long")
    got = [r.t for r in ids.select(times.sounding_time(F.col("id")).alias("t")).collect()]
    assert got[0] is None and got[1].second == 59
