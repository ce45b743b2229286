"""Site labels, first-per-coordinate rows and column sizes against pandas versions."""

import numpy as np
import pandas as pd

from carbonlens.plans import facts, reports, sites
from carbonlens.sources.tables import Archive
from tests import brute


def test_label_sites_nearest_city(spark, odd):
    got = sites.label_sites(spark, odd).toPandas().set_index("target_id")
    cities = spark.read.parquet(f"{odd}/cities.parquet").toPandas()
    ids = cities.city_id.to_numpy()
    n_sites = spark.read.parquet(f"{odd}/sites.parquet").where("catalog = '2026-04'").count()
    assert len(got) == n_sites and got.index.is_unique
    for tid, r in got.iterrows():
        if pd.isna(r.center_lon):
            assert pd.isna(r.city) and pd.isna(r.population)
            continue
        i = brute.nearest(ids, cities.latitude.to_numpy(), cities.longitude.to_numpy(), r.center_lat, r.center_lon, "sphere")
        c = cities.iloc[i]
        assert (r.city, r.country, r.population, r.sov_a3) == (c.nameascii, c.adm0name, c.pop_max, c.sov_a3), tid


def _null_last_key(v):
    missing = v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))
    return (True, "") if missing else (False, v)


def test_first_per_coordinate(spark, sf001):
    f = facts.co2_facts(Archive(spark, sf001)).toPandas()
    got = reports.first_per_coordinate(spark, sf001).toPandas()
    order = ["source_file", "datetime", "target_name"] + [c for c in f.columns if c not in ("source_file", "datetime", "target_name")]
    want = []
    for _, g in f.dropna(subset=["latitude", "longitude"]).groupby(["latitude", "longitude"]):
        recs = g.to_dict("records")
        want.append(min(recs, key=lambda r: tuple(_null_last_key(r[c]) for c in order)))
    def canon(rows):
        return sorted(tuple(_null_last_key(r[c]) for c in f.columns) for r in rows)

    assert canon(got.to_dict("records")) == canon(want)


def test_column_size_profile(spark, sf001):
    got = reports.column_size_profile(spark, sf001).toPandas().set_index("column_name")
    f = facts.co2_facts(Archive(spark, sf001))
    as_text = f.selectExpr(*[f"cast({c} as string) as {c}" for c in f.columns]).toPandas()
    for c in f.columns:
        want = int(as_text[c].dropna().map(lambda s: len(s.encode("utf-8"))).sum())
        assert got.loc[c, "bytes"] == want, c
    ranked = sorted(got.index, key=lambda c: (-got.loc[c, "bytes"], c))
    assert list(got.sort_values("rank").index) == ranked


def test_site_yearly_trend(spark, sf001):
    got = reports.site_yearly_trend(spark, sf001).toPandas()
    f = facts.co2_facts(Archive(spark, sf001), with_city=False).toPandas().dropna(subset=["datetime"])
    f["year"] = f.datetime.dt.year
    want = f.groupby(["target_name", "year"]).xco2.agg(["median", "size"]).reset_index().sort_values(["target_name", "year"])
    want["change"] = want.groupby("target_name")["median"].diff()
    got = got.sort_values(["target_name", "year"]).reset_index(drop=True)
    want = want.reset_index(drop=True)
    assert list(got.soundings) == list(want["size"])
    np.testing.assert_allclose(got.xco2_median.astype(float), want["median"], rtol=1e-12, equal_nan=True)
    np.testing.assert_allclose(got.change_ppm.astype(float), want["change"], rtol=1e-9, atol=1e-9, equal_nan=True)


def test_local_time_labels_use_zone_rules(spark, sf001):
    from carbonlens.plans import places

    got = places.local_time_labels(spark, sf001).toPandas()
    times = places.local_times(spark, sf001).toPandas().set_index(["source_file", "row_index"])
    rules = spark.read.parquet(f"{sf001}/zone_rules.parquet").toPandas()
    for r in got.sample(n=min(400, len(got)), random_state=3).itertuples():
        t = times.loc[(r.source_file, r.row_index)]
        if r.tz == "UTC":
            assert r.abbr == "UTC"
            continue
        m = rules[(rules.tz == r.tz) & (rules.from_utc <= t.datetime) & (t.datetime < rules.to_utc)]
        assert r.abbr == (m.abbr.iloc[0] if len(m) else None)
        assert r.local_text == t.local_time.strftime("%m/%d/%y %H:%M")


def test_pending_granules_laws(spark, sf01):
    from pyspark.sql import functions as F

    pending = {r.source_file for r in reports.pending_granules(spark, sf01).collect()}
    g = spark.read.parquet(f"{sf01}/granules.parquet").where("product = 'co2'")
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").cast("timestamp")
    before = {r.source_file for r in g.where(F.col("landed_at") < cut).select("source_file").distinct().collect()}
    every = {r.source_file for r in g.select("source_file").distinct().collect()}
    assert every - before <= pending  # files landed only after the cut-off are pending
    stored = {r.source_file for r in facts.build_co2_facts(spark, sf01).select("source_file").distinct().collect()}
    assert not (stored & before & pending)  # a file loaded before the cut-off is never pending
    valid = {r.source_file for r in g.where(F.col("head") == F.lit(b"\x89HDF\r\n\x1a\n")).select("source_file").distinct().collect()}
    assert every - valid <= pending  # invalid payloads are never stored
