"""Grid-based spatial joins against brute force over the archive's own tables."""

import numpy as np
import pandas as pd
import pytest

from carbonlens.operators.spatial import NearestIndex, PolygonIndex, point_cells
from carbonlens.plans import places, sites
from tests import brute


def _sites(spark, path, catalog):
    s = spark.read.parquet(f"{path}/sites.parquet").where(f"catalog = '{catalog}'").toPandas()
    out = []
    for r in s.itertuples():
        rings = brute.parse_rings(r.site_shape_wkt)
        if rings:
            e = brute.edges_of(rings)
            out.append((r.target_id, r.target_name, e))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_within_site_matches_brute_force(spark, request, which):
    path = request.getfixturevalue(which)
    got = places.within_site(spark, path).toPandas()
    pts = (
        spark.read.parquet(f"{path}/co2_soundings.parquet")
        .dropDuplicates(["source_file", "row_index"])
        .where("latitude is not null and longitude is not null")
        .select("source_file", "row_index", "longitude", "latitude")
        .toPandas()
    )
    polys = _sites(spark, path, "2025-11")
    rows = []
    for tid, name, e in polys:
        x0, x1 = min(e[:, 0].min(), e[:, 2].min()), max(e[:, 0].max(), e[:, 2].max())
        y0, y1 = min(e[:, 1].min(), e[:, 3].min()), max(e[:, 1].max(), e[:, 3].max())
        near = pts[(pts.longitude >= x0) & (pts.longitude <= x1) & (pts.latitude >= y0) & (pts.latitude <= y1)]
        for p in near.itertuples():
            if brute.contains(e, p.longitude, p.latitude, boundary=False):
                rows.append((p.source_file, p.row_index, tid, name))
    want = pd.DataFrame(rows, columns=["source_file", "row_index", "target_id", "site_name"])
    key = ["source_file", "row_index", "target_id"]
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(
        got.sort_values(key).reset_index(drop=True), want.sort_values(key).reset_index(drop=True), check_dtype=False
    )


@pytest.mark.parametrize("metric", ["sphere", "planar"])
def test_nearest_city_matches_brute_force(spark, sf001, metric):
    fn = places.nearest_city if metric == "sphere" else places.nearest_city_planar
    got = fn(spark, sf001).toPandas().set_index(["source_file", "row_index"]).sort_index()
    cities = spark.read.parquet(f"{sf001}/cities.parquet").toPandas()
    ids = cities.city_id.to_numpy()
    lat, lon = cities.latitude.to_numpy(), cities.longitude.to_numpy()
    pts = (
        spark.read.parquet(f"{sf001}/co2_soundings.parquet")
        .dropDuplicates(["source_file", "row_index"])
        .where("latitude is not null and longitude is not null")
        .toPandas()
    )
    want = {}
    for p in pts.itertuples():
        want[(p.source_file, p.row_index)] = int(ids[brute.nearest(ids, lat, lon, p.latitude, p.longitude, metric)])
    assert len(got) == len(want)
    mism = [k for k, v in want.items() if int(got.loc[k, "city_id"]) != v]
    assert not mism, mism[:5]


def test_lookup_timezone_matches_brute_force(spark, sf001):
    got = places.lookup_timezone(spark, sf001).toPandas()
    zones = spark.read.parquet(f"{sf001}/zones.parquet").orderBy("zone_id").toPandas()
    zs = [(z.tz, brute.edges_of(brute.parse_rings(z.wkt))) for z in zones.itertuples() if brute.parse_rings(z.wkt)]
    for r in got.sample(n=min(len(got), 800), random_state=1).itertuples():
        want = next((tz for tz, e in zs if brute.contains(e, r.longitude, r.latitude, boundary=True)), "UTC")
        assert r.tz == want, (r.latitude, r.longitude, r.tz, want)


def test_distance_to_coast_matches_brute_force(spark, sf001):
    got = sites.distance_to_coast(spark, sf001).toPandas().set_index(["catalog", "target_id"])
    land = spark.read.parquet(f"{sf001}/land.parquet").toPandas()
    segs = []
    for r in land.itertuples():
        rings = brute.parse_rings(r.wkt)
        if rings:
            segs.append(brute.edges_of(rings))
    e = np.vstack(segs)
    ax, ay = brute.mercator(e[:, 0], e[:, 1])
    bx, by = brute.mercator(e[:, 2], e[:, 3])
    mseg = np.column_stack([ax, ay, bx, by])
    cent = sites.site_centers(spark, sf001).where("center_lon is not null").toPandas()
    assert len(got) == len(cent)
    for r in cent.itertuples():
        px, py = brute.mercator(np.array([r.center_lon]), np.array([r.center_lat]))
        want = brute.point_segment(px[0], py[0], mseg).min() / 1000.0
        g = got.loc[(r.catalog, r.target_id)]
        assert g.coastal_km == pytest.approx(want, rel=1e-9, abs=1e-6)
        assert bool(g.is_coastal) == (want < 50)


def test_untouched_cells_have_their_answer_ready(spark):
    square = spark.createDataFrame([("a", "POLYGON ((0.5 0.5, 9.5 0.5, 9.5 9.5, 0.5 9.5, 0.5 0.5))")], "name string, wkt string")
    index = PolygonIndex(square, ["name"], "wkt", 1.0)
    # The outline runs through the outermost of 10 x 10 cells; points in the others need no test.
    assert index.index.where("_whole is not null and _polys is null").count() == 64
    assert index.index.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    points = spark.createDataFrame([(5.2, 5.7), (0.2, 5.0), (0.7, 5.0), (0.5, 5.0), (20.0, 5.0), (None, 5.0)], "x double, y double")
    for boundary, on_edge in ((False, 0), (True, 1)):
        found = {r.x: len(r._hits) for r in index.hits(points, "x", "y", boundary).collect()}
        assert found == {5.2: 1, 0.2: 0, 0.7: 1, 0.5: on_edge, 20.0: 0, None: 0}


@pytest.mark.parametrize("metric", ["sphere", "planar"])
def test_smaller_cells_keep_the_nearest_item_in_shorter_lists(spark, metric):
    rng = np.random.default_rng(5)
    place = lambda n: pd.DataFrame({"id": range(n), "x": rng.uniform(-180, 180, n), "y": rng.uniform(-90, 90, n)})
    items, points = spark.createDataFrame(place(400)), spark.createDataFrame(place(1000))
    cells = point_cells(points, "x", "y", 10.0, metric)
    nearest, lengths = [], []
    for parts in (1, 4):
        index = NearestIndex(items, metric=metric, cell_size=10.0, id_col="id", payload_cols=["id"], query_cells=cells, parts=parts)
        nearest.append({r.id: r.item for r in index.nearest(points, "x", "y").selectExpr("id", "_nearest.id AS item").collect()})
        lengths.append(index.candidates.selectExpr("avg(size(cands))").first()[0])
    assert nearest[0] == nearest[1] and None not in nearest[0].values()
    assert lengths[1] < lengths[0] / 2
