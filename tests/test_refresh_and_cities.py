"""Catalog refresh and city statistics against independent pandas versions."""

import numpy as np
import pandas as pd
import pytest

from carbonlens.plans import cities, facts, refresh, sites
from carbonlens.sources.tables import Archive
from tests import brute

FACT_COLS = ["xco2", "source_file", "target_name", "datetime", "local_time", "latitude", "longitude", "city", "country", "population"]


def _key(v):
    missing = v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))
    return (True, "") if missing else (False, v)


def _refresh_by_hand(stored: pd.DataFrame, polys, labelled: pd.DataFrame) -> pd.DataFrame:
    matches = []
    for row in stored.itertuples(index=False):
        for tid, name, e in polys:
            if brute.contains(e, row.longitude, row.latitude, boundary=False):
                matches.append((*row, tid, name))
    m = pd.DataFrame(matches, columns=[*stored.columns, "target_id", "site_name"])
    m["kept"] = m.site_name == m.target_name
    out = [m[m.kept]]
    for _, g in m.groupby(["latitude", "longitude"]):
        if not g.kept.any():
            order = ["source_file", "datetime", "target_id"] + [c for c in stored.columns if c not in ("source_file", "datetime")] + ["site_name"]
            rows = sorted(g.to_dict("records"), key=lambda r: tuple(_key(r[c]) for c in order))
            out.append(pd.DataFrame([rows[0]]))
    r = pd.concat(out, ignore_index=True)
    first = labelled.sort_values("target_id").drop_duplicates("target_name")
    r = r.drop(columns=["city", "country", "population"]).merge(
        first[["target_name", "city", "country", "population"]].rename(columns={"target_name": "site_name"}), on="site_name", how="left"
    )
    r["target_name"] = r["site_name"]
    return r[FACT_COLS]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_matches_hand_version(spark, request, which):
    path = request.getfixturevalue(which)
    a = Archive(spark, path)
    stored = facts.co2_facts(a, with_city=False).toPandas()
    polys = []
    for r in a.sites.where("catalog = '2026-04'").toPandas().itertuples():
        rings = brute.parse_rings(r.site_shape_wkt)
        if rings:
            polys.append((r.target_id, r.target_name, brute.edges_of(rings)))
    labelled = sites.label_sites(spark, path).toPandas()
    want = _refresh_by_hand(stored, polys, labelled)
    got = refresh.refresh_facts(spark, path).toPandas()
    assert len(got) == len(want)
    def canon(df):
        return sorted(tuple(_key(v) for v in r) for r in df[FACT_COLS].itertuples(index=False))
    assert canon(got) == canon(want)


def test_city_statistics_match_pandas(spark, sf01):
    f = refresh.refresh_facts(spark, sf01).toPandas()
    f = f[(f.datetime >= "2019-09-01 00:00:00") & (f.datetime <= "2023-11-30 00:00:00") & f.city.notna()]
    got = cities.city_co2_stats(spark, sf01).toPandas().set_index("city").sort_index()
    g = f.groupby("city")
    assert sorted(got.index) == sorted(g.groups)
    np.testing.assert_allclose(got.xco2_ppm, g.xco2.median().sort_index(), rtol=1e-12)
    np.testing.assert_array_equal(got.xco2_numsams, g.xco2.count().sort_index())
    np.testing.assert_allclose(got.xco2_std.fillna(-1), g.xco2.std().sort_index().fillna(-1), rtol=1e-9)
    np.testing.assert_allclose(got.lat_median, g.latitude.median().sort_index(), rtol=1e-12)
    modes = g.target_name.agg(lambda s: sorted(s.value_counts()[s.value_counts() == s.value_counts().max()].index)[0])
    assert list(got.target_name) == list(modes.sort_index())


def test_quadrants_follow_thresholds(spark, sf01):
    q = cities.city_quadrants(spark, sf01).toPandas()
    em = np.percentile(q.annual_co2_em_mtco2.dropna(), 75)
    conc = np.percentile(q.xco2_ppm.dropna(), 75)
    t = cities.quadrant_thresholds(spark, sf01).first()
    assert t.em_threshold == pytest.approx(em) and t.conc_threshold == pytest.approx(conc)
    for r in q.itertuples():
        e = bool(r.annual_co2_em_mtco2 > em) if pd.notna(r.annual_co2_em_mtco2) else False
        c = bool(r.xco2_ppm > conc) if pd.notna(r.xco2_ppm) else False
        want = {(True, True): "HIGH_both", (True, False): "HIGH_emissions_LOW_conc", (False, True): "LOW_emissions_HIGH_conc", (False, False): "LOW_both"}[(e, c)]
        assert r.quadrant == want
        low = (pd.notna(r.xco2_numsams) and r.xco2_numsams < 100) or pd.isna(r.annual_co2_em_mtco2)
        assert bool(r.low_sample_count) == bool(low)
    assert q.city.is_unique
