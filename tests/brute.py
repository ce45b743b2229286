"""Plain NumPy versions of the spatial operations, used to check the Spark operators."""

from __future__ import annotations

import math
import re

import numpy as np

NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def parse_rings(text):
    """Rings of a POLYGON/MULTIPOLYGON text as arrays of (x, y); None when not such a shape."""
    if text is None or not re.match(r"(?i)^\s*(MULTI)?POLYGON\s*\(", text):
        return None
    rings = []
    for body in re.findall(r"\(([^()]*)\)", text):
        pts = []
        for p in body.split(","):
            parts = p.split()
            if len(parts) != 2:
                return None
            pts.append((float(parts[0]), float(parts[1])))
        rings.append(np.array(pts))
    return rings or None


def edges_of(rings):
    segs = [np.hstack([r[:-1], r[1:]]) for r in rings if len(r) >= 2]
    return np.vstack(segs) if segs else np.zeros((0, 4))


def contains(edges, x, y, boundary):
    x1, y1, x2, y2 = edges.T
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    straddle = (y1 > y) != (y2 > y)
    crosses = straddle & np.where(y2 > y1, cross > 0, cross < 0)
    on = (cross == 0) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))
    odd = crosses.sum() % 2 == 1
    return bool(odd or on.any()) if boundary else bool(odd and not on.any())


def haversine_term(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dl = np.radians(lon2) - np.radians(lon1)
    return np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2


def nearest(ids, lat, lon, qlat, qlon, metric):
    """Index into ids of the nearest item (ties to the lowest id)."""
    if metric == "sphere":
        d = haversine_term(qlat, qlon, lat, lon)
    else:
        d = (lon - qlon) ** 2 + (lat - qlat) ** 2
    best = d.min()
    cand = np.flatnonzero(d == best)
    return cand[np.argmin(ids[cand])]


def mercator(lon, lat):
    lat = np.clip(lat, -89.999, 89.999)
    return 6378137.0 * np.radians(lon), 6378137.0 * np.log(np.tan(math.pi / 4 + np.radians(lat) / 2))


def point_segment(px, py, segs):
    ax, ay, bx, by = segs.T
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(den > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(den > 0, den, 1), 0.0)
    t = np.clip(t, 0, 1)
    return np.sqrt((px - (ax + t * dx)) ** 2 + (py - (ay + t * dy)) ** 2)
