"""Distances and projections as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator (EPSG:3857) sphere radius in metres.
MERCATOR_RADIUS_M = 6378137.0
# Latitude clamp that keeps polar Web Mercator coordinates finite.
MERCATOR_MAX_LAT = 89.999


def mercator_x(lon: Column) -> Column:
    return F.lit(MERCATOR_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    clamped = F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT))
    return F.lit(MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(clamped) / 2))


def haversine_term(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2): monotone in great-circle distance, wraps at 180°."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    return F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)


def central_angle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in radians."""
    h = haversine_term(lat1, lon1, lat2, lon2)
    return F.lit(2.0) * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))


def planar_sq(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2)


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Planar distance from p to segment a-b (endpoints included; a point segment is its endpoint)."""
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    t = F.coalesce(F.try_divide((px - ax) * dx + (py - ay) * dy, den), F.lit(0.0))
    t = F.when(den > 0, F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    qx, qy = ax + t * dx, ay + t * dy
    return F.sqrt(F.pow(px - qx, 2) + F.pow(py - qy, 2))
