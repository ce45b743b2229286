"""Stored summaries, name matching and the layout by place against plain computations."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carbonlens.plans import city_names, layout, series, sites, summaries
from carbonlens.plans.maps import grid_cell, located_soundings
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import Archive


def test_quantiles_are_within_their_rank(spark, sf01):
    rows = series.co2_good(Archive(spark, sf01), [4]).where("xco2 is not null and datetime is not null")
    values = defaultdict(list)
    for r in rows.select(F.trim("target_name").alias("t"), F.date_format("datetime", "yyyy-MM").alias("m"), "xco2").collect():
        for period in (r["m"], r["m"][:4], "all"):
            values[r["t"].strip(), period].append(r["xco2"])
    got = summaries.quantile_rollup(spark, sf01).collect()
    assert {(r["target_name"], r["period"]) for r in got} == set(values)
    for r in got:
        own = sorted(values[r["target_name"], r["period"]])
        n = len(own)
        assert r["soundings"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for name, q in summaries.QUANTILES.items():
            first, last = bisect_left(own, r[name]) + 1, bisect_right(own, r[name])
            assert first <= last  # a value of the group
            assert max(first - q * n, q * n - last, 0) <= 0.01 * n + 1


def test_new_files_add_to_the_summaries(spark, sf001, scratch):
    os.makedirs(f"{scratch}/data")
    for name in os.listdir(sf001):
        if name != "granules.parquet":
            os.symlink(f"{sf001}/{name}", f"{scratch}/data/{name}")
    landed = pq.read_table(f"{sf001}/granules.parquet").to_pandas()
    names = sorted(landed.source_file.unique())
    store = TableStore(spark, f"{scratch}/store")
    for part in (names[::2], names, names):
        landed[landed.source_file.isin(part)].to_parquet(f"{scratch}/data/granules.parquet")
        spark.catalog.refreshByPath(f"{scratch}/data")
        days = summaries.update_daily_values(Archive(spark, f"{scratch}/data"), store)
    whole = summaries.update_daily_values(Archive(spark, sf001), TableStore(spark, f"{scratch}/other"))
    total = lambda t: {(r[0], r[1]): r[2] for r in t.groupBy("target_name", "day").agg(F.sum("soundings")).collect()}
    assert total(days) == total(whole)
    assert len(store.live_runs("daily_co2")) == 2  # the third time, nothing was read


def test_coverage_is_close_to_the_exact_count(spark, sf01):
    row, column = grid_cell(summaries.PLACE_DEG)
    places = defaultdict(set)
    for product in ("co2", "sif"):
        rows = located_soundings(Archive(spark, sf01), product).select(F.year("datetime").alias("y"), row.alias("r"), column.alias("c")).distinct()
        for r in rows.collect():
            places[str(r["y"]), product].add((r["r"], r["c"]))
            places["all", product].add((r["r"], r["c"]))
    got = {r["period"]: r for r in summaries.product_coverage(spark, sf01).collect()}
    assert set(got) == {p for p, _ in places}
    for period, r in got.items():
        co2, sif = places[period, "co2"], places[period, "sif"]
        most = max(2, 0.05 * len(co2 | sif))
        assert abs(r["co2_only"] - len(co2 - sif)) <= most
        assert abs(r["sif_only"] - len(sif - co2)) <= most
        assert abs(r["both_products"] - len(co2 & sif)) <= most


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_similar_names_equal_all_pairs(spark, most):
    left = ["", "a", "ab", "köln", "koln", "são paulo", "abcdef", "aaaa", None]
    right = ["", "b", "ba", "kölnn", "sao paolo", "abdcef", "badcfe", "aa", "aaaaaa", "😀b", None]
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r["left"]["name"], r["right"]["name"]): r["distance"] for r in city_names.similar_names(frame(left), frame(right), most).collect()}
    pairs = {(a, b): _edits(a, b) for a in left for b in right if a is not None and b is not None}
    assert got == {p: d for p, d in pairs.items() if d <= most}


def test_study_cities_are_found_in_the_gazetteer(spark, sf001):
    got = city_names.match_city_names(spark, sf001).collect()
    study, cities = (pq.read_table(f"{sf001}/{t}.parquet").to_pylist() for t in ("emissions", "cities"))
    want = Counter()
    for e in study:
        for c in cities:
            a, b = e["target_name"].strip().lower(), c["nameascii"].strip().lower()
            if abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2:
                want[e["target_name"], c["city_id"], c["nameascii"], _edits(a, b), e["country"] == c["adm0name"]] += 1
    assert Counter(map(tuple, got)) == want
