"""Paired soundings and estimated emissions against NumPy versions."""

import numpy as np
import pandas as pd
import pytest

from carbonlens.plans import collocation, sites


def _by_hand(root, max_km, max_s):
    g = pd.read_parquet(f"{root}/granules.parquet")
    valid = lambda p: set(g[(g["product"] == p) & (g["head"].map(bytes) == b"\x89HDF\r\n\x1a\n")].source_file)

    def good(product, mode, value):
        s = pd.read_parquet(f"{root}/{product}_soundings.parquet").drop_duplicates(["source_file", "row_index"])
        s = s[s.source_file.isin(valid(product)) & (s.quality_flag == 0) & (s.mode_code == mode)].dropna(subset=[value, "latitude", "longitude"])
        return s[s[value] != -999999]

    c, s = good("co2", 4, "xco2"), good("sif", 3, "daily_sif_757nm")
    text = c.sounding_id.astype(str).str[:14]
    c = c.assign(at=pd.to_datetime(text, format="%Y%m%d%H%M%S", errors="coerce")).dropna(subset=["at"])
    s_at = (pd.Timestamp("1993-01-01") - pd.Timestamp("1970-01-01")).total_seconds() + s.time_tai93.to_numpy()
    lat, lon = np.radians(s.latitude.to_numpy()), np.radians(s.longitude.to_numpy())
    out = {}
    for r in c.itertuples():
        at = (r.at - pd.Timestamp("1970-01-01")).total_seconds()
        p, q = np.radians(r.latitude), np.radians(r.longitude)
        h = np.sin((lat - p) / 2) ** 2 + np.cos(lat) * np.cos(p) * np.sin((lon - q) / 2) ** 2
        km = 2 * 6371.0 * np.arcsin(np.sqrt(np.clip(h, 0, 1)))
        near = (km <= max_km) & (np.abs(s_at - at) <= max_s)
        if near.any():
            out[(r.source_file, r.row_index)] = (near.sum(), s.daily_sif_757nm.to_numpy()[near].mean(), km[near].min())
    return out


@pytest.mark.parametrize("which, max_km, max_s", [("sf001", 5.0, 60.0), ("odd", 5.0, 60.0), ("sf001", 300.0, 86400.0)])
def test_pairs_equal_comparing_all(spark, request, which, max_km, max_s):
    root = request.getfixturevalue(which)
    want = _by_hand(root, max_km, max_s)
    got = {(r.source_file, r.row_index): (r.partners, r.sif_mean, r.nearest_km) for r in collocation.collocated_soundings(spark, root, max_km, max_s).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-6)
    assert max_km < 100 or want


def test_emission_fit_equals_least_squares(spark, sf001):
    e = pd.read_parquet(f"{sf001}/emissions.parquet").dropna(subset=["annual_co2_em_mtco2", "population", "gdp_bil_usd"])
    e = e[(e.annual_co2_em_mtco2 > 0) & (e.population > 0) & (e.gdp_bil_usd > 0)]
    x = np.column_stack([np.ones(len(e)), np.log(e.population), np.log(e.gdp_bil_usd)])
    want, *_ = np.linalg.lstsq(x, np.log(e.annual_co2_em_mtco2), rcond=None)
    fit = sites.fit_emissions(spark.read.parquet(f"{sf001}/emissions.parquet"))
    assert (fit.a, fit.b, fit.c) == pytest.approx(tuple(want), rel=1e-8) and fit.cities == len(e)
    rows = sites.estimate_emissions(spark, sf001).collect()
    assert rows and all(r.target_name.startswith("fossil") for r in rows)
    for r in rows:
        known = r.population and r.gdp_bil_usd
        assert (r.estimated_em is not None) == bool(known)
        if known:
            assert r.estimated_em == pytest.approx(np.exp(want @ [1, np.log(r.population), np.log(r.gdp_bil_usd)]), rel=1e-6)


def test_no_estimate_without_a_unique_fit(spark):
    same = spark.createDataFrame([(1.0, 10, 2.0), (2.0, 100, 4.0), (3.0, 1000, 8.0), (3.0, 1000, 8.0)], "annual_co2_em_mtco2 double, population long, gdp_bil_usd double")
    assert sites.fit_emissions(same).b is None
    assert sites.fit_emissions(same.limit(0)).b is None
