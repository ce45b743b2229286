"""Exact spatial joins written as ordinary DataFrame plans.

Containment (points in polygons) and nearest-item search both use a regular
grid of square cells. The polygon or item side is a bounded dimension (site
catalog, time zones, gazetteer, coastline); it is turned into one row per grid
cell carrying everything a point in that cell needs, and that index is joined
to the fact side on the cell key. A point lies in exactly one cell, so the
fact side is neither shuffled nor multiplied, and the per-row work is a
higher-order function over a short array, evaluated in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.functions import geo, wkt
from carbonlens.operators.broadcast import DEFAULT_BROADCAST_ROWS, bounded, cut_lineage, materialize

_CX, _CY = "_cx", "_cy"


def cell_of(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


# --------------------------------------------------------------------------------------
# Containment
# --------------------------------------------------------------------------------------


def contains(edges: Column, px: Column, py: Column, boundary: bool) -> Column:
    """Even-odd containment over pooled ring edges; `boundary` says whether edges count as inside.

    One pass over the edges counts the crossings of the eastward ray (n) and sees whether the point lies on an edge or vertex (on).
    """

    def step(acc: Column, e: Column) -> Column:
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        straddles = (e["y1"] > py) != (e["y2"] > py)
        crosses = straddles & F.when(e["y2"] > e["y1"], cross > 0).otherwise(cross < 0)
        on = (
            (cross == 0)
            & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
        )
        return F.struct(
            (acc["n"] + F.when(crosses, 1).otherwise(0)).alias("n"),
            (acc["on"] | on).alias("on"),
        )

    def inside(r: Column) -> Column:
        odd = (r["n"] % 2) == 1
        return (odd | r["on"]) if boundary else (odd & ~r["on"])

    return F.aggregate(edges, F.struct(F.lit(0).alias("n"), F.lit(False).alias("on")), step, inside)


class PolygonIndex:
    """Grid index over a table of polygons for point-in-polygon joins.

    One index row per grid cell touched by a polygon's bounding box. For each
    polygon in the cell it stores a state: cells that no edge touches lie
    wholly inside or wholly outside (decided once, from the cell centre), so
    points there need no test at all and outside pieces are dropped; cells an
    edge touches keep the polygon's edges overlapping the cell's latitude band,
    the only ones an eastward ray from a point in the cell can cross. With
    small cells most points fall in untouched cells, where the answer is the
    same for all points and ready in the index.
    """

    INSIDE, EDGE = 1, 2

    def __init__(
        self,
        polygons: DataFrame,
        key_cols: list[str],
        wkt_col: str,
        cell_size: float,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ):
        self.key_cols = key_cols
        self.cell = cell_size
        s = float(cell_size)
        eps = s * 1e-9
        p = polygons.select(*key_cols, wkt.rings(F.col(wkt_col)).alias("_r")).where(F.col("_r").isNotNull())
        p = p.select(*key_cols, wkt.edges(F.col("_r")).alias("_e"), *[c.alias(k) for k, c in wkt.bbox(F.col("_r")).items()])
        p = p.where(F.size("_e") > 0)
        # Latitude bands first: each band keeps the edges overlapping it.
        p = p.withColumn(_CY, F.explode(F.sequence(cell_of(F.col("min_y"), s), cell_of(F.col("max_y"), s))))
        lo = F.col(_CY) * F.lit(s) - F.lit(eps)
        hi = (F.col(_CY) + 1) * F.lit(s) + F.lit(eps)
        p = p.withColumn(
            "_band", F.filter("_e", lambda e: (F.greatest(e["y1"], e["y2"]) >= lo) & (F.least(e["y1"], e["y2"]) <= hi))
        ).drop("_e")
        # Then cells along the band, each classified once.
        p = p.withColumn(_CX, F.explode(F.sequence(cell_of(F.col("min_x"), s), cell_of(F.col("max_x"), s))))
        x_lo = F.col(_CX) * F.lit(s) - F.lit(eps)
        x_hi = (F.col(_CX) + 1) * F.lit(s) + F.lit(eps)
        touching = F.exists(
            "_band", lambda e: (F.greatest(e["x1"], e["x2"]) >= x_lo) & (F.least(e["x1"], e["x2"]) <= x_hi)
        )
        cx_mid = (F.col(_CX) + 0.5) * F.lit(s)
        cy_mid = (F.col(_CY) + 0.5) * F.lit(s)
        state = F.when(touching, F.lit(self.EDGE)).when(
            contains(F.col("_band"), cx_mid, cy_mid, boundary=False), F.lit(self.INSIDE)
        )
        p = p.withColumn("_state", state).where(F.col("_state").isNotNull())
        piece = F.struct(
            F.struct(*key_cols).alias("key"),
            F.col("_state").alias("state"),
            F.when(F.col("_state") == self.EDGE, F.col("_band")).alias("edges"),
        )
        idx = p.groupBy(_CX, _CY).agg(F.collect_list(piece).alias("_polys"), F.max(F.col("_state") == self.EDGE).alias("_cut"))
        idx = idx.select(
            _CX,
            _CY,
            F.when(F.col("_cut"), F.col("_polys")).alias("_polys"),
            F.when(~F.col("_cut"), F.transform("_polys", lambda q: q["key"])).alias("_whole"),
        )
        self.index = bounded(materialize(idx), max_broadcast_rows)

    def hits(self, points: DataFrame, x_col: str, y_col: str, boundary: bool, out_col: str = "_hits") -> DataFrame:
        """Add `out_col`: array of the keys of all polygons containing (x, y); empty if none."""
        s = self.cell
        pts = points.withColumn(_CX, cell_of(F.col(x_col), s)).withColumn(_CY, cell_of(F.col(y_col), s))
        j = pts.join(self.index, [_CX, _CY], "left")
        px, py = F.col(x_col), F.col(y_col)

        def inside(q: Column) -> Column:
            return (q["state"] == self.INSIDE) | contains(q["edges"], px, py, boundary)

        found = F.transform(F.filter(F.col("_polys"), inside), lambda q: q["key"])
        hits = F.when(F.col("_polys").isNotNull(), found).otherwise(F.coalesce("_whole", F.array()))
        return j.withColumn(out_col, hits).drop(_CX, _CY, "_polys", "_whole")


# --------------------------------------------------------------------------------------
# Nearest item
# --------------------------------------------------------------------------------------


def _wrap_lon_cell(c: Column, size: float) -> Column:
    n = int(round(360.0 / size))
    lo = int(math.floor(-180.0 / size))
    return F.pmod(c - F.lit(lo), F.lit(n)) + F.lit(lo)


def point_cells(points: DataFrame, x_col: str, y_col: str, cell_size: float, metric: str) -> DataFrame:
    """Distinct grid cells of a set of points (map-side de-duplicated; bounded by the grid)."""
    cx = cell_of(F.col(x_col), cell_size)
    if metric == "sphere":
        cx = _wrap_lon_cell(cx, cell_size)
    return (
        points.where(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
        .select(cx.alias(_CX), cell_of(F.col(y_col), cell_size).alias(_CY))
        .distinct()
    )


def box_cells(boxes: DataFrame, cell_size: float, metric: str, cols=("min_x", "min_y", "max_x", "max_y")) -> DataFrame:
    """Distinct grid cells overlapping a set of boxes, e.g. every cell a site can hold points in."""
    x0, y0, x1, y1 = (F.col(c) for c in cols)
    df = boxes.where(x0.isNotNull() & y0.isNotNull() & x1.isNotNull() & y1.isNotNull())
    df = df.select(
        F.explode(F.sequence(cell_of(x0, cell_size), cell_of(x1, cell_size))).alias(_CX),
        F.sequence(cell_of(y0, cell_size), cell_of(y1, cell_size)).alias("_ys"),
    ).select(_CX, F.explode("_ys").alias(_CY))
    if metric == "sphere":
        df = df.withColumn(_CX, _wrap_lon_cell(F.col(_CX), cell_size))
    return df.distinct()


class NearestIndex:
    """Exact nearest-item lookup through per-cell candidate lists.

    For a cell with centre m and radius r (largest distance from m to a point
    of the cell), let d be the distance from m to its nearest item. Any point
    p of the cell has an item within d + r, so its nearest item lies within
    d + 2r of m (triangle inequality). The candidate list of a cell is every
    item within d + 2r of its centre: exact for every point of the cell, with
    no distance cap. Lists are found by searching boxes of growing radius
    around each cell until the bound is proven; the work depends only on the
    item table and the grid, not on the number of fact rows.

    metric 'sphere': items are points (lon, lat) in degrees, distance is the
    great-circle angle, and cells wrap across 180°. metric 'planar': items are
    points or segments in a plane (degrees or metres), Euclidean distance.

    `query_cells` (columns _cx, _cy, from `point_cells` or `box_cells`) lists
    the cells where lookups can happen; it is bounded by the grid, not by the
    number of rows looked up. With `parts`, each of them is cut into `parts` x
    `parts` smaller cells after the search. Their lists are shorter, so lookups
    compare fewer items, but there are more of them to ship.
    """

    def __init__(
        self,
        items: DataFrame,
        *,
        metric: str,
        cell_size: float,
        id_col: str,
        payload_cols: list[str],
        x_col: str = "x",
        y_col: str = "y",
        query_cells: DataFrame,
        segment_cols: tuple[str, str, str, str] | None = None,
        parts: int = 1,
        max_rounds: int = 40,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ):
        if metric not in ("sphere", "planar"):
            raise ValueError(f"unknown metric {metric!r}")
        if metric == "sphere" and segment_cols is not None:
            raise ValueError("segments are only supported with the planar metric")
        self.metric = metric
        self.s = float(cell_size)
        s = self.s
        if segment_cols is None:
            ax, ay = F.col(x_col).cast("double"), F.col(y_col).cast("double")
            bx, by = ax, ay
        else:
            ax, ay, bx, by = (F.col(c).cast("double") for c in segment_cols)
        it = items.select(
            F.col(id_col).alias("_id"),
            ax.alias("ax"),
            ay.alias("ay"),
            bx.alias("bx"),
            by.alias("by"),
            F.struct(*payload_cols).alias("p"),
        ).where(F.col("ax").isNotNull() & F.col("ay").isNotNull() & F.col("bx").isNotNull() & F.col("by").isNotNull())
        it = it.withColumn(_CX, F.explode(F.sequence(self._cx(F.least("ax", "bx")), self._cx(F.greatest("ax", "bx")))))
        it = it.withColumn(_CY, F.explode(F.sequence(cell_of(F.least("ay", "by"), s), cell_of(F.greatest("ay", "by"), s))))
        item_struct = F.struct("_id", "ax", "ay", "bx", "by", "p")
        by_cell = it.groupBy(_CX, _CY).agg(F.collect_list(item_struct).alias("_items"))
        by_cell = bounded(materialize(by_cell), max_broadcast_rows)

        # Extent of all items: four numbers, used to stop growing a search once it covers them.
        ext = it.agg(
            F.min(F.least("ax", "bx")).alias("x0"),
            F.min(F.least("ay", "by")).alias("y0"),
            F.max(F.greatest("ax", "bx")).alias("x1"),
            F.max(F.greatest("ay", "by")).alias("y1"),
        ).first()
        self._ext = tuple(ext) if ext is not None and ext[0] is not None else None

        q = self._with_centre(query_cells.select(F.col(_CX).cast("long"), F.col(_CY).cast("long")).distinct())
        cand = self._search(q, by_cell, max_rounds)
        if parts > 1:
            cand = self._cut(cand, parts)
        self.candidates = bounded(materialize(cand), max_broadcast_rows)

    # -- geometry of cells ------------------------------------------------------------

    def _cx(self, x: Column) -> Column:
        c = cell_of(x, self.s)
        return _wrap_lon_cell(c, self.s) if self.metric == "sphere" else c

    def _with_centre(self, q: DataFrame) -> DataFrame:
        s = self.s
        if self.metric == "planar":
            return q.select(
                "*",
                ((F.col(_CX) + 0.5) * s).alias("mx"),
                ((F.col(_CY) + 0.5) * s).alias("my"),
                F.lit(s * math.sqrt(2.0) / 2.0).alias("_rc"),
            )
        lat0 = F.greatest(F.col(_CY) * s, F.lit(-90.0))
        lat1 = F.least((F.col(_CY) + 1) * s, F.lit(90.0))
        mlat = (lat0 + lat1) / 2
        mlon = (F.col(_CX) + 0.5) * s
        lon0 = F.col(_CX) * s
        lon1 = (F.col(_CX) + 1) * s
        corners = [
            geo.central_angle(mlat, mlon, la, lo) for la in (lat0, lat1) for lo in (lon0, lon1)
        ]
        return q.select("*", mlon.alias("mx"), mlat.alias("my"), F.greatest(*corners).alias("_rc"))

    def _dist(self, mx: Column, my: Column, it: Column) -> Column:
        """Distance from a query point to an item, in the metric's unit."""
        if self.metric == "sphere":
            return geo.central_angle(my, mx, it["ay"], it["ax"])
        return geo.point_segment_distance(mx, my, it["ax"], it["ay"], it["bx"], it["by"])

    def _box_cells(self, df: DataFrame) -> DataFrame:
        """Explode each pending query cell into the item cells that may hold items within the search radius."""
        s = self.s
        rs = F.col("_rs")
        if self.metric == "planar":
            xs = F.sequence(cell_of(F.col("mx") - rs, s), cell_of(F.col("mx") + rs, s))
            ys = F.sequence(cell_of(F.col("my") - rs, s), cell_of(F.col("my") + rs, s))
            return df.withColumn("_bx", F.explode(xs)).withColumn("_by", F.explode(ys))
        rdeg = F.degrees(rs) * (1 + 1e-9) + F.lit(1e-9)
        lat_lo = F.greatest(F.col("my") - rdeg, F.lit(-90.0))
        lat_hi = F.least(F.col("my") + rdeg, F.lit(90.0))
        ys = F.sequence(cell_of(lat_lo, s), cell_of(lat_hi, s))
        n = int(round(360.0 / s))
        lo = int(math.floor(-180.0 / s))
        ratio = F.sin(F.least(rs, F.lit(math.pi / 2))) / F.cos(F.radians(F.col("my")))
        polar = (F.col("my") + rdeg >= 90.0) | (F.col("my") - rdeg <= -90.0) | (rs >= math.pi / 2) | (ratio >= 1.0)
        dlon = F.when(polar, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * (1 + 1e-9) + 1e-9)
        c0 = cell_of(F.col("mx") - dlon, s)
        c1 = cell_of(F.col("mx") + dlon, s)
        span = F.when(polar | (c1 - c0 + 1 >= n), F.sequence(F.lit(lo), F.lit(lo + n - 1))).otherwise(
            F.transform(F.sequence(c0, c1), lambda c: F.pmod(c - F.lit(lo), F.lit(n)) + F.lit(lo))
        )
        return df.withColumn("_bx", F.explode(F.array_distinct(span))).withColumn("_by", F.explode(ys))

    def _covers_all(self) -> Column:
        """True when radius R around the cell centre reaches every item."""
        if self.metric == "sphere":
            return F.col("_rs") >= F.lit(math.pi)
        if self._ext is None:
            return F.lit(True)
        x0, y0, x1, y1 = self._ext
        far = F.greatest(
            *[
                F.sqrt(F.pow(F.col("mx") - F.lit(x), 2) + F.pow(F.col("my") - F.lit(y), 2))
                for x in (x0, x1)
                for y in (y0, y1)
            ]
        )
        return F.col("_rs") >= far

    def _search(self, q: DataFrame, by_cell: DataFrame, max_rounds: int) -> DataFrame:
        start = (4.0 * self.s) if self.metric == "planar" else math.radians(4.0 * self.s)
        pending = cut_lineage(q.withColumn("_rs", F.lit(start)))
        done_parts: list[DataFrame] = []
        for _ in range(max_rounds):
            box = self._box_cells(pending)
            # Left join: a pending cell with no item in its box still yields one (empty) group,
            # so the round needs no join back to the pending cells and its plan stays linear.
            hit = box.join(
                by_cell.withColumnRenamed(_CX, "_bx").withColumnRenamed(_CY, "_by"), ["_bx", "_by"], "left"
            ).select(_CX, _CY, "mx", "my", "_rc", "_rs", F.explode_outer("_items").alias("it"))
            hit = hit.withColumn("dist", self._dist(F.col("mx"), F.col("my"), F.col("it")))
            # Items beyond the search radius are never needed: a resolved cell's bound is within it.
            near = F.col("it").isNotNull() & (F.col("dist") <= F.col("_rs") * (1 + 1e-9))
            j = hit.groupBy(_CX, _CY, "mx", "my", "_rc", "_rs").agg(
                F.min(F.when(near, F.col("dist"))).alias("d"),
                F.collect_list(F.when(near, F.struct("dist", "it"))).alias("found"),
            )
            bound = F.col("d") + 2 * F.col("_rc")
            covers = self._covers_all()
            ok = (F.col("d").isNotNull() & (bound <= F.col("_rs"))) | covers
            j = cut_lineage(j.withColumn("_ok", ok))
            tol = bound * (1 + 1e-12) + F.lit(1e-12)
            resolved = j.where("_ok").select(
                _CX,
                _CY,
                F.array_distinct(
                    F.transform(F.filter(F.coalesce("found", F.array()), lambda a: a["dist"] <= tol), lambda a: a["it"])
                ).alias("cands"),
            )
            done_parts.append(resolved)
            nxt = j.where(~F.col("_ok")).select(
                _CX,
                _CY,
                "mx",
                "my",
                "_rc",
                F.when(F.col("d").isNull(), F.col("_rs") * 2).otherwise(bound * (1 + 1e-9)).alias("_rs"),
            )
            if nxt.isEmpty():
                break
            pending = nxt
        else:
            raise RuntimeError("nearest-item search did not converge")
        out = done_parts[0]
        for part in done_parts[1:]:
            out = out.unionByName(part)
        return out

    def _cut(self, cells: DataFrame, parts: int) -> DataFrame:
        """Smaller cells, each with the items of its old cell that can be nearest to one of its points."""
        self.s /= parts
        along = lambda c: F.explode(F.sequence(F.col(c) * parts, F.col(c) * parts + (parts - 1))).alias(c)
        small = cells.select(along(_CX), _CY, "cands").select(_CX, along(_CY), "cands")
        # The old list holds the nearest item of every point in the old cell, so also that of the new centre.
        near = F.transform("cands", lambda it: F.struct(self._dist(F.col("mx"), F.col("my"), it).alias("dist"), it.alias("it")))
        small = self._with_centre(small).select(_CX, _CY, "_rc", near.alias("near"))
        bound = (F.array_min(F.transform("near", lambda a: a["dist"])) + 2 * F.col("_rc")) * (1 + 1e-12) + F.lit(1e-12)
        small = small.select(_CX, _CY, "near", bound.alias("bound"))
        kept = F.filter("near", lambda a: a["dist"] <= F.col("bound"))
        return small.select(_CX, _CY, F.transform(kept, lambda a: a["it"]).alias("cands"))

    # -- lookups ----------------------------------------------------------------------

    def nearest(self, points: DataFrame, x_col: str, y_col: str, out_col: str = "_nearest") -> DataFrame:
        """Add `out_col`: struct(dist, id, p) of the nearest item (ties to the lowest id); null without position."""
        pts = points.withColumn(_CX, self._cx(F.col(x_col))).withColumn(_CY, cell_of(F.col(y_col), self.s))
        j = pts.join(self.candidates, [_CX, _CY], "left")
        px, py = F.col(x_col), F.col(y_col)

        def rank(c: Column) -> Column:
            if self.metric == "sphere":
                return geo.haversine_term(py, px, c["ay"], c["ax"])
            return geo.point_segment_distance(px, py, c["ax"], c["ay"], c["bx"], c["by"])

        best = F.array_min(
            F.transform(F.col("cands"), lambda c: F.struct(rank(c).alias("dist"), c["_id"].alias("id"), c["p"].alias("p")))
        )
        return j.withColumn(out_col, F.when(px.isNotNull() & py.isNotNull(), best)).drop(_CX, _CY, "cands")
