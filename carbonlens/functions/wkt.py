"""Well-known-text points and polygons as native Spark column expressions.

A polygon becomes an array of rings, each an array of (x, y) vertices as
written, and from that a flat array of edges (x1, y1, x2, y2) pooled over all
rings and parts. Pooled edges are all that the even-odd containment test and
the point-to-boundary distance need, so holes and multipolygons need no
special handling. Parsing uses regular expressions and higher-order array
functions, all JVM-side; shape tables are small dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as WKT writes it (sign, digits, optional fraction and exponent).
NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POINT_RE = rf"(?i)^\s*POINT\s*\(\s*({NUM})\s+({NUM})\s*\)\s*$"
# One vertex of a ring: two numbers.
VERTEX_RE = rf"^\s*{NUM}\s+{NUM}\s*$"
# Innermost parentheses: the coordinate list of one ring.
RING_TEXT_RE = r"\(([^()]*)\)"
# Shape skeletons once every ring's coordinate list is replaced by 'R'. Validating the
# short skeleton and each vertex separately keeps regular expressions small on
# shapes with thousands of vertices.
_RINGS = r"\(\s*R(?:\s*,\s*R)*\s*\)"
POLYGON_SKELETON_RE = rf"(?i)^\s*POLYGON\s*{_RINGS}\s*$"
MULTIPOLYGON_SKELETON_RE = rf"(?i)^\s*MULTIPOLYGON\s*\(\s*{_RINGS}(?:\s*,\s*{_RINGS})*\s*\)\s*$"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def point_xy(wkt: Column) -> tuple[Column, Column]:
    """(x, y) of 'POINT (x y)' with two finite numbers; null for anything else."""
    ok = wkt.rlike(POINT_RE)
    x = F.when(ok, F.regexp_extract(wkt, POINT_RE, 1).try_cast("double"))
    y = F.when(ok, F.regexp_extract(wkt, POINT_RE, 2).try_cast("double"))
    good = _finite(x) & _finite(y)
    return F.when(good, x), F.when(good, y)


def _ring_texts(wkt: Column) -> Column:
    return F.regexp_extract_all(wkt, F.lit(RING_TEXT_RE), F.lit(1))


def is_polygonal(wkt: Column) -> Column:
    """True for a well-formed POLYGON or MULTIPOLYGON (keyword case and spacing free)."""
    skeleton = F.regexp_replace(wkt, RING_TEXT_RE, "R")
    shape_ok = skeleton.rlike(POLYGON_SKELETON_RE) | skeleton.rlike(MULTIPOLYGON_SKELETON_RE)
    vertices_ok = F.forall(
        _ring_texts(wkt), lambda r: F.forall(F.split(r, ","), lambda p: p.rlike(VERTEX_RE))
    )
    return F.coalesce(shape_ok & vertices_ok, F.lit(False))


def rings(wkt: Column) -> Column:
    """array<array<struct<x,y>>>: every ring of a polygonal shape in written order, else null."""
    parsed = F.transform(
        _ring_texts(wkt),
        lambda r: F.transform(
            F.split(F.trim(r), r"\s*,\s*"),
            lambda p: F.transform(F.array(F.split(F.trim(p), r"\s+")), lambda xy: F.struct(
                xy.getItem(0).try_cast("double").alias("x"), xy.getItem(1).try_cast("double").alias("y")
            )).getItem(0),
        ),
    )
    return F.when(is_polygonal(wkt), parsed)


def ring_edges(ring: Column) -> Column:
    """array<struct<x1,y1,x2,y2>> of consecutive vertex pairs of one ring."""
    return F.when(
        F.size(ring) >= 2,
        F.transform(
            F.sequence(F.lit(1), F.size(ring) - 1),
            lambda i: F.struct(
                ring[i - 1]["x"].alias("x1"),
                ring[i - 1]["y"].alias("y1"),
                ring[i]["x"].alias("x2"),
                ring[i]["y"].alias("y2"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def edges(ring_array: Column) -> Column:
    """All edges of all rings, pooled."""
    return F.flatten(F.transform(ring_array, ring_edges))


def bbox(ring_array: Column) -> dict[str, Column]:
    """Bounding box of all vertices: min_x, min_y, max_x, max_y."""
    pts = F.flatten(ring_array)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }
