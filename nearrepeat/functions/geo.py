"""Geometry and time as Spark column expressions.

Everything here builds JVM-side expressions, so it runs inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equatorial Earth radius in km used for every great-circle distance.
EARTH_RADIUS_KM = 6378.137
# The same radius in metres, used when drawing circles in degrees.
EARTH_RADIUS_M = 6378137.0

MICROS_PER_SECOND = 1_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km on the 6378.137 km sphere.

    The argument of ``asin`` is clamped to 1 so rounding never yields NaN;
    callers drop rows with missing coordinates beforehand, because the
    clamp would otherwise turn null into a distance.
    """
    la1, lo1, la2, lo2 = (F.radians(col_of(c)) for c in (lat1, lng1, lat2, lng2))
    h = F.pow(F.sin((la1 - la2) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo1 - lo2) / 2), 2)
    return 2 * F.asin(F.least(F.lit(1.0), F.sqrt(h))) * F.lit(EARTH_RADIUS_KM)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock ``timestamp_ntz``.

    Built from the value's own fields (days since the epoch and time of
    day), so no session time zone is consulted: a gap across a daylight
    saving change is the plain wall-clock difference.
    """
    t = col_of(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
            + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(t).cast("bigint") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint"))


def as_event_time(ts) -> Column:
    """A ``timestamp_ntz`` re-expressed as an instant with the same UTC wall clock.

    Streaming watermarks need ``timestamp``; this keeps the wall-clock value
    without depending on the session zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def is_usable_position(lat="lat", lng="lng") -> Column:
    """Non-null latitude and longitude inside their ranges and not exactly (0, 0).

    NaN compares above every number in Spark, so it fails the range test.
    """
    la, lo = col_of(lat), col_of(lng)
    return (la.isNotNull() & lo.isNotNull()
            & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
            & ~((la == 0.0) & (lo == 0.0)))


def is_usable(ts="occurred_at", lat="lat", lng="lng") -> Column:
    """Rows that may take part in a space-time match: a time and a valid position."""
    return col_of(ts).isNotNull() & is_usable_position(lat, lng)


def unit_xyz_km(lat="lat", lng="lng") -> tuple[Column, Column, Column]:
    """Cartesian coordinates in km of a position on the sphere.

    Any axis difference between two points is at most their chord, which is
    at most their great-circle distance, so a grid over these three axes
    needs no special case at the poles or the antimeridian.
    """
    la, lo = F.radians(col_of(lat)), F.radians(col_of(lng))
    r = F.lit(EARTH_RADIUS_KM)
    return (r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la))


def circle_vertex(lat, lng, radius_m: float | Column, j: Column, n: int = 64) -> tuple[Column, Column]:
    """Vertex ``j`` of an ``n``-gon approximating a circle drawn on a map.

    ``dlat = degrees(radius / R)``, ``dlng = dlat / cos(lat)`` and
    ``theta = 2*pi*j/n``; vertex 0 is due east and vertex ``n`` closes the ring.
    """
    rad = radius_m if isinstance(radius_m, Column) else F.lit(float(radius_m))
    dlat = F.degrees(rad / F.lit(EARTH_RADIUS_M))
    dlng = dlat / F.cos(F.radians(col_of(lat)))
    theta = F.lit(2 * math.pi) * j / F.lit(n)
    return col_of(lat) + dlat * F.sin(theta), col_of(lng) + dlng * F.cos(theta)
