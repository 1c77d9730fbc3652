"""Points gathered by place, so that one task sees all that is near a point.

A join on space and time shuffles every pair's points, or the pairs themselves if
more is to be done with them. Where only counts come out, it is cheaper to bring
the points together once: each goes to its own cell of a coarse grid and to the
lower cells within reach, and a task then finds the pairs of its cell by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.functions.geo import EARTH_RADIUS_KM
from nearrepeat.operators.proximity import CHORD_SLACK_KM, _cell_range, _packed_cell, _with_xyz

#: Width of a cell in search radii: a point is copied about once.
RADII = 8.0
#: Candidate pairs that a task looks at together.
PAIRS_AT_ONCE = 1 << 20


def gathered(points: DataFrame, r_km: float, t_us: float | None = None, t_cell_us: float | None = None) -> DataFrame:
    """``points`` (``t, lat, lng`` and others) with the ``cell`` to meet in and whether it is the point's ``home``.

    Each two points within ``r_km`` meet in one cell that is home to one of them. So does every
    group of mutually near points: in the lowest home of its members, where those at home
    elsewhere visit. With ``t_us``, cells are also ``t_cell_us`` long, and only points within
    ``t_us`` of each other are sure to meet.
    """
    reach, size = float(r_km) * (1 + 1e-9) + CHORD_SLACK_KM, RADII * max(float(r_km), 1e-6)
    timed = t_us is not None
    home = F.struct(*[F.floor(F.col(v) / F.lit(size)).alias(f"c{v}") for v in "xyz"],
                    (F.floor(F.col("t") / F.lit(float(t_cell_us))) if timed else F.lit(0).cast("long")).alias("ct"))
    placed = _with_xyz(points)
    for v in "xyz":
        placed = placed.withColumn(f"c{v}", F.explode(_cell_range(F.col(v), -reach, reach, size)))
    placed = placed.withColumn("ct", F.explode(_cell_range(F.col("t"), -t_us - 1, t_us + 1, t_cell_us)) if timed else F.lit(0).cast("long"))
    at = F.struct("cx", "cy", "cz", "ct")
    return placed.where(at <= home).select(*points.columns, _packed_cell().alias("cell"), (at == home).alias("home"))


def apart(cells: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to as many tasks as shuffles have: small rows with much work would else be merged into few."""
    return cells.repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def positions(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Latitude and longitude in radians, and the point in the unit sphere's three axes: five rows."""
    la, lo = np.radians(lat), np.radians(lng)
    return np.stack([la, lo, np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)])


def close_pairs(t: np.ndarray, at: np.ndarray, t_us: float, r_km: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs under ``t_us`` and ``r_km`` apart, a part at a time: the numbers of both points, and the km between them."""
    order = np.argsort(t, kind="stable")
    t, at = t[order], at[:, order]
    chord = (2 * math.sin(min(r_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) + CHORD_SLACK_KM / EARTH_RADIUS_KM) ** 2
    after = np.searchsorted(t, t + min(math.ceil(t_us), 1 << 61)) - np.arange(len(t)) - 1
    ends = np.cumsum(after)
    first = 0
    while first < len(t):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - after[first] + PAIRS_AT_ONCE)))
        n = after[first:last]
        a = np.repeat(np.arange(first, first + len(n)), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        near = np.flatnonzero(sum((at[k, a] - at[k, b]) ** 2 for k in (2, 3, 4)) <= chord)
        a, b = a[near], b[near]
        h = np.sin((at[0, a] - at[0, b]) / 2) ** 2 + np.cos(at[0, a]) * np.cos(at[0, b]) * np.sin((at[1, a] - at[1, b]) / 2) ** 2
        km = 2 * np.arcsin(np.minimum(1.0, np.sqrt(h))) * EARTH_RADIUS_KM
        near = km < r_km
        yield order[a[near]], order[b[near]], km[near]
        first = last
