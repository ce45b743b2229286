"""Grids, site overlaps, enhancements, hotspots, catalog revisions, archive gaps and the filter funnel against pandas versions."""

import numpy as np
import pandas as pd
import pytest

from carbonlens.operators.areas import shared_areas
from carbonlens.operators.groups import touching_cells
from carbonlens.plans import facts, hotspots, maps, revision, series
from carbonlens.sources import granules
from tests import brute

SIGNATURE = b"\x89HDF\r\n\x1a\n"


def _soundings(spark, path, product):
    g = spark.read.parquet(f"{path}/granules.parquet").toPandas()
    ok = set(g[(g["product"] == product) & (g["head"].apply(bytes) == SIGNATURE)].source_file)
    s = spark.read.parquet(f"{path}/{product}_soundings.parquet").toPandas().drop_duplicates(["source_file", "row_index"])
    return s, s.source_file.isin(ok)


def _shapes(spark, path, catalog):
    s = spark.read.parquet(f"{path}/sites.parquet").where(f"catalog = '{catalog}'").toPandas()
    rings = {r.target_id: brute.parse_rings(r.site_shape_wkt) for r in s.itertuples()}
    return {t: (np.vstack(r), brute.edges_of(r)) for t, r in rings.items() if r}


def _inside(shapes, x, y):
    if pd.isna(x) or pd.isna(y):
        return []
    near = (t for t, (p, _) in shapes.items() if p[:, 0].min() <= x <= p[:, 0].max() and p[:, 1].min() <= y <= p[:, 1].max())
    return sorted(t for t in near if brute.contains(shapes[t][1], x, y, boundary=False))


@pytest.fixture(scope="module")
def passes(spark, odd):
    """Good snapshot-mode soundings of valid files with the sites that hold them."""
    s, valid = _soundings(spark, odd, "co2")
    s = s[valid & (s.mode_code == 4) & (s.quality_flag == 0)].copy()
    shapes = _shapes(spark, odd, "2026-04")
    s["sites"] = [_inside(shapes, x, y) for x, y in zip(s.longitude, s.latitude)]
    return s, shapes


def test_monthly_grid(spark, odd):
    got = maps.monthly_grid(spark, odd, cell_deg=2.0).where("product = 'sif'").toPandas()
    s, valid = _soundings(spark, odd, "sif")
    s = s[valid & (s.quality_flag == 0)].dropna(subset=["latitude", "longitude", "daily_sif_757nm", "time_tai93"])
    s = s[(s.daily_sif_757nm != -999999) & (s.latitude != -999999) & (s.longitude != -999999)].copy()
    s["month"] = (pd.Timestamp("1993-01-01") + pd.to_timedelta(s.time_tai93, unit="s")).dt.to_period("M").dt.start_time.dt.date
    s["south"] = np.minimum(np.floor((s.latitude + 90) / 2), 89) * 2 - 90
    s["west"] = np.where(s.longitude == 180, 0, np.floor((s.longitude + 180) / 2)) * 2 - 180
    keys = ["month", "south", "west"]
    want = s.groupby(keys).agg(m=("daily_sif_757nm", "mean"), d=("daily_sif_757nm", "median"), n=("row_index", "size"), p=("source_file", "nunique"))
    got = got.set_index(keys).sort_index()
    assert list(got.index) == list(want.index)
    assert (got.soundings == want.n).all() and (got.passes == want.p).all()
    np.testing.assert_allclose(got.value_mean, want.m, rtol=1e-6)
    np.testing.assert_allclose(got.value_median, want.d, rtol=1e-6)


def test_site_overlaps(spark, odd, passes):
    s, _ = passes
    count, shared = {}, {}
    for sites in s.sites:
        for i, a in enumerate(sites):
            count[a] = count.get(a, 0) + 1
            for b in sites[i + 1 :]:
                shared[a, b] = shared.get((a, b), 0) + 1
    got = maps.site_overlaps(spark, odd).collect()
    assert {(r.id_a, r.id_b): (r.soundings_a, r.soundings_b, r.shared) for r in got} == {
        (a, b): (count[a], count[b], n) for (a, b), n in shared.items()
    }
    assert all(r.overlap == r.shared / min(r.soundings_a, r.soundings_b) for r in got) and len(got) > 0


def test_site_enhancements(spark, odd, passes):
    s, shapes = passes
    s = s[s.xco2.notna() & (s.xco2 != -999999)]
    want = {}
    for file, f in s.groupby("source_file"):
        free = f[f.sites.str.len() == 0]
        for t in {t for sites in f.sites for t in sites}:
            low, high = shapes[t][0].min(0) - 0.5, shapes[t][0].max(0) + 0.5
            around = free[free.longitude.between(low[0], high[0]) & free.latitude.between(low[1], high[1])]
            inside = f[[t in sites for sites in f.sites]]
            want[file, t] = (len(inside), len(around), float(inside.xco2.median()), float(around.xco2.median()))
    got = {(r.source_file, r.target_id): r for r in maps.site_enhancements(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (n, m, inside, around) in want.items():
        r = got[k]
        assert (r.site_soundings, r.background_soundings) == (n, m)
        assert r.site_median == pytest.approx(inside, rel=1e-6)
        assert (r.enhancement is None and r.background_median is None) if m == 0 else r.enhancement == pytest.approx(inside - around, abs=1e-3)


def test_correlation_of_ties_and_constants(spark):
    rows = [("concentration", e, v) for e, v in [(1.0, 2.0), (2.0, 4.0), (2.0, 3.0), (5.0, 9.0), (None, 1.0), (3.0, None)]]
    rows += [("enhancement", 1.0, 7.0), ("enhancement", 2.0, 7.0)]
    got = {r.measure: r for r in maps.correlation(spark.createDataFrame(rows, "measure string, emissions double, value double")).collect()}
    known = pd.DataFrame(rows[:4], columns=["m", "e", "v"])
    r = got["concentration"]
    assert r.cities == 4 and r.pearson == pytest.approx(known.e.corr(known.v))
    assert r.spearman == pytest.approx(known.e.rank().corr(known.v.rank()))
    assert r.slope == pytest.approx(np.polyfit(known.e, known.v, 1)[0])
    assert tuple(got["enhancement"])[1:] == (2, None, None, None)


def test_archive_gaps(spark, odd, scratch):
    got = granules.archive_gaps(spark, odd, f"{scratch}/list").toPandas()
    listed = granules.granule_manifest(spark, odd).toPandas().groupby("source_file").url.min()
    g = spark.read.parquet(f"{odd}/granules.parquet").toPandas()
    valid = set(g[g["head"].apply(bytes) == SIGNATURE].source_file)
    landed = set(g.source_file.dropna())

    def state(f):
        if f not in landed:
            return "missing"
        return "broken" if f not in valid else "complete" if f in listed.index else "unlisted"

    assert dict(zip(got.source_file, got.state)) == {f: state(f) for f in landed | set(listed.index)}
    written = [r.value for r in spark.read.text(f"{scratch}/list").collect()]
    assert sorted(written) == sorted(u for f, u in listed.items() if state(f) in ("missing", "broken"))


def test_filter_funnel(spark, odd):
    s, _ = _soundings(spark, odd, "co2")
    shapes = _shapes(spark, odd, "2025-11")
    good = (s.mode_code == 4) & (s.quality_flag == 0)
    s["hits"] = [len(_inside(shapes, x, y)) if g else 0 for g, x, y in zip(good, s.longitude, s.latitude)]
    s["good"], s["within"] = good, s.hits > 0
    want = s.groupby("source_file").agg(n=("good", "size"), g=("good", "sum"), i=("within", "sum"), p=("hits", "sum"))
    got = {r.source_file: tuple(r)[1:] for r in facts.filter_funnel(spark, odd).collect()}
    assert got == {f: tuple(int(v) for v in r) for f, *r in want.itertuples()}


def test_medians_leave_nothing_cached(spark, odd):
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    series.co2_target_medians(spark, odd).collect()
    assert cached() == before


def _box(x, y, size):
    """The edges of a square from its lower left corner."""
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return [(*map(float, a), *map(float, b)) for a, b in zip(corners, corners[1:])]


def test_shared_areas_of_drawn_shapes(spark):
    shapes = {
        "shifted": (_box(0, 0, 4), _box(2, 2, 4), (16, 16, 4)),
        "same": (_box(0, 0, 4), _box(0, 0, 4), (16, 16, 16)),
        "hole": (_box(0, 0, 4) + _box(1, 1, 2), _box(0, 0, 2), (12, 4, 3)),
        "parts": (_box(0, 0, 1) + _box(5, 0, 1), _box(0, 0, 6), (2, 36, 2)),
        "dropped": (_box(0, 0, 3), [], (9, 0, 0)),
        "crossing": ([(0.0, 0.0, 2.0, 2.0), (2.0, 2.0, 2.0, 0.0), (2.0, 0.0, 0.0, 2.0), (0.0, 2.0, 0.0, 0.0)], _box(0, 0, 1), (2, 1, 0.5)),
    }
    rows = [(k, is_old, *e) for k, (old, new, _) in shapes.items() for is_old, part in ((True, old), (False, new)) for e in part]
    edges = spark.createDataFrame(rows, "id string, old boolean, x1 double, y1 double, x2 double, y2 double")
    got = {r.id: tuple(r)[1:] for r in shared_areas(edges, "id").collect()}
    assert got.keys() == shapes.keys()
    for k, (_, _, want) in shapes.items():
        assert got[k] == pytest.approx(want), k


def test_catalog_impact(spark, odd, passes):
    s, new = passes
    old = _shapes(spark, odd, "2025-11")
    got = {r.target_id: r for r in revision.catalog_impact(spark, odd).collect()}
    assert set(got) == set(old) | set(new)
    before = [set(_inside(old, x, y)) for x, y in zip(s.longitude, s.latitude)]
    for t, r in got.items():
        pairs = [(t in b, t in n) for b, n in zip(before, s.sites)]
        assert (r.old_soundings, r.new_soundings, r.shared_soundings) == (sum(b for b, _ in pairs), sum(n for _, n in pairs), sum(b and n for b, n in pairs))
        assert (r.old_km2 > 0, r.new_km2 > 0) == (t in old, t in new)
    # Shared areas against points spread evenly over the map.
    rng = np.random.default_rng(7)
    reshaped = [t for t in sorted(set(old) & set(new)) if abs(got[t].old_km2 - got[t].shared_km2) > 0.01 * got[t].old_km2][:6]
    assert reshaped
    for t in reshaped:
        flat = lambda p: np.column_stack([6371 * np.radians(p[..., 0]), 6371 * np.sin(np.radians(p[..., 1]))])
        shapes = [np.hstack([flat(e[:, :2]), flat(e[:, 2:])]) for e in (old[t][1], new[t][1])]
        low, high = np.vstack([e[:, :2] for e in shapes]).min(0), np.vstack([e[:, :2] for e in shapes]).max(0)
        points = rng.uniform(low, high, (4000, 2))
        inside = np.array([[brute.contains(e, x, y, boundary=True) for e in shapes] for x, y in points])
        shares = np.array([inside[:, 0].mean(), inside[:, 1].mean(), inside.all(1).mean()])
        found = np.array([got[t].old_km2, got[t].new_km2, got[t].shared_km2]) / np.prod(high - low)
        np.testing.assert_allclose(found, shares, atol=0.04)


def test_touching_cells(spark):
    # Ten columns: a winding chain, a pair across the last column, a lone cell, and two rows that don't touch.
    groups = [[0, 11, 2, 13, 4, 15, 26, 37, 48], [60, 79], [55 + 40], [130, 131, 132]]
    cells = spark.createDataFrame([(c,) for g in groups for c in g], "cell long")
    assert {r.cell: r.first for r in touching_cells(cells, 10).collect()} == {c: min(g) for g in groups for c in g}
    assert touching_cells(cells.limit(0), 10).count() == 0


def test_co2_hotspots(spark, odd):
    s, valid = _soundings(spark, odd, "co2")
    s = s[valid & (s.quality_flag == 0) & (s.xco2 != -999999)].dropna(subset=["xco2", "latitude", "longitude"]).copy()
    shapes = _shapes(spark, odd, "2026-04")
    s["anomaly"] = s.xco2 - s.groupby("source_file").xco2.transform("median")
    s = s[[not _inside(shapes, x, y) for x, y in zip(s.longitude, s.latitude)]].copy()
    s["cell"] = list(zip(np.floor((s.latitude + 90) * 2).astype(int), np.floor((s.longitude + 180) * 2).astype(int) % 720))
    by_cell = s.groupby("cell").agg(m=("anomaly", "mean"), p=("source_file", "nunique"))
    hot = set(by_cell[(by_cell.m >= 0.2) & (by_cell.p >= 1)].index)
    want = {}
    while hot:
        group, todo = set(), [min(hot)]
        while todo:
            row, column = cell = todo.pop()
            if cell in hot:
                hot.remove(cell)
                group.add(cell)
                todo += [(row + i, (column + j) % 720) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        rows = s[s.cell.isin(group)]
        row, column = min(group)
        want[row / 2 - 90, column / 2 - 180] = (len(group), len(rows), rows.source_file.nunique(), pytest.approx(rows.anomaly.mean(), abs=1e-9))
    got = hotspots.co2_hotspots(spark, odd, cell_deg=0.5, least_anomaly=0.2, least_passes=1).collect()
    assert {(r.south, r.west): tuple(r)[2:] for r in got} == want
    assert any(n > 1 for n, *_ in want.values())
