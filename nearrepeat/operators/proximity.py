"""Space-time range joins.

Spark has no range join: a plain ``abs(t1 - t2) < T AND dist < R`` predicate
plans as a nested-loop join over all pairs. Instead every point gets a cell
on a four-dimensional grid (three Cartesian axes in km and time), the probe
side is copied into the few cells its search box touches, and the two sides
are equi-joined on the cell. The exact predicate is applied to the
candidates afterwards. Each point on the build side lives in exactly one
cell, so no pair is produced twice and no pair is missed.

With cells six times the search radius, a probe row touches about 1.3
cells per axis, so it is copied about three times; the join shuffles the points
with one number for their cell. A cell with thousands of points would still be one
task with millions of candidates, though it has few bytes. So the points of each
cell are counted first; those of a hot cell are dealt into slices on both sides,
and every two slices meet in a task of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearrepeat.functions.geo import (
    EARTH_RADIUS_KM,
    MICROS_PER_SECOND,
    epoch_micros,
    haversine_km,
    is_usable,
    unit_xyz_km,
)

PAIR_SCHEMA = "id_a bigint, id_b bigint, gap_s double, dist_km double"

#: Points of one grid cell that a task joins with as many others. Cells with more are split.
HOT_CELL_ROWS = 5_000
#: So many hot cells may be sent to every task.
BROADCAST_CELLS = 10_000

# Widening of the search box so floating-point rounding never loses a pair.
_SLACK = 1e-9
#: Rounding is off by far less than so many km in the distance of two points on the sphere.
CHORD_SLACK_KM = 1e-6
#: Bits of a cell's number that each axis of the grid takes.
CELL_BITS = {"cx": 13, "cy": 13, "cz": 13, "ct": 24}


def check_limits(t_seconds: float, r_km: float) -> None:
    """Reject negative or non-finite limits; zero is allowed and matches nothing."""
    for name, v in (("T", t_seconds), ("R", r_km)):
        if v is None or not math.isfinite(float(v)) or float(v) < 0:
            raise ValueError(f"{name} must be a finite number >= 0, got {v!r}")


def usable_points(incidents: DataFrame, id_col: str = "incident_id", ts_col: str = "occurred_at",
                  lat_col: str = "lat", lng_col: str = "lng", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a time and a valid position, as ``id, t`` (epoch microseconds), ``lat, lng``.

    Rows with a null time, a null or out-of-range coordinate, or exactly
    (0, 0) take no part in matching.
    """
    return (incidents
            .where(is_usable(ts_col, lat_col, lng_col))
            .select(F.col(id_col).alias("id"), epoch_micros(ts_col).alias("t"),
                    F.col(lat_col).alias("lat"), F.col(lng_col).alias("lng"), *keep))


def _with_xyz(points: DataFrame) -> DataFrame:
    x, y, z = unit_xyz_km("lat", "lng")
    return points.withColumn("x", x).withColumn("y", y).withColumn("z", z)


def _cell_range(v: Column, lo, hi, size: float) -> Column:
    return F.sequence(F.floor((v + F.lit(lo)) / F.lit(size)), F.floor((v + F.lit(hi)) / F.lit(size)))


def _packed_cell() -> Column:
    """The four numbers of a cell in one.

    Cells thousands of cells apart may share a number. Their points then meet
    too, and the distance or the time between them rules them out.
    """
    packed = F.lit(0).cast("bigint")
    for axis, bits in CELL_BITS.items():
        packed = F.shiftleft(packed, bits).bitwiseOR(F.pmod(axis, F.lit(1 << bits)))
    return packed


def _hot_cells(build: DataFrame, cells: list[str], rows: int | None = None) -> DataFrame | None:
    """The cells with more than ``rows`` points (``HOT_CELL_ROWS`` if not given) and the ``slices`` to deal each into, or None if there are none."""
    hot = (build.groupBy(*cells).agg(F.ceil(F.count(F.lit(1)) / F.lit(rows or HOT_CELL_ROWS)).cast("int").alias("slices"))
                .where(F.col("slices") > 1))
    first = hot.limit(BROADCAST_CELLS + 1).collect()
    if not first:
        return None
    return hot if len(first) > BROADCAST_CELLS else F.broadcast(build.sparkSession.createDataFrame(first, hot.schema))


def _dealt(points: DataFrame, hot: DataFrame, cells: list[str], own: str, other: str) -> DataFrame:
    """Points with a slice of their own in column ``own``, copied to every slice of the other side in ``other``.

    The slice follows from the row's values, so a task that runs again deals alike.
    """
    slices = F.coalesce("slices", F.lit(1))
    return (points.withColumn("row_code", F.xxhash64(*points.columns)).join(hot, cells, "left")
                  .withColumn(own, F.pmod("row_code", slices).cast("int"))
                  .withColumn(other, F.explode(F.sequence(F.lit(0), slices - 1)))
                  .drop("row_code", "slices"))


def grid_candidates(probe: DataFrame, build: DataFrame, r_km: float, t_lo_us: float, t_hi_us: float,
                    keys: tuple[str, ...] = (), cell: float = 6.0, split: bool = True, once: bool = False) -> DataFrame:
    """Candidate pairs for a space-time window join.

    ``probe`` and ``build`` are point tables with ``t, lat, lng``. Returns
    every (probe, build) combination whose build time lies in
    ``[probe.t + t_lo_us, probe.t + t_hi_us]`` and whose distance is at most
    ``r_km``, plus some a little farther in space or time; columns of ``probe`` are suffixed
    ``_p`` and those of ``build`` ``_b``. The caller applies its exact
    predicate. ``keys`` are extra columns of both tables that must be equal;
    they join alongside the cell and keep their names. ``cell`` is a cell's width
    in search radii: smaller cells give fewer candidates but more copies of
    ``probe``, which pays where many points lie within reach. ``split`` counts the
    points of ``build`` per cell and splits hot cells; without it a small ``build``
    is spared that pass. ``once`` is for the same points, with an ``id``, on both sides
    and a window that reaches as far back as ahead: each two points with different ids
    meet once, in either order, and about half as many copies are made.
    """
    width = max(float(t_hi_us - t_lo_us), 1.0)
    cell_t = cell / 2 * width
    cell_s = cell * max(float(r_km), 1e-6)
    reach = float(r_km) * (1 + _SLACK) + _SLACK
    t_slack = 1.0
    sizes = {"x": cell_s, "y": cell_s, "z": cell_s, "t": cell_t}

    p = _with_xyz(probe)
    p = (p.withColumn("cx", F.explode(_cell_range(F.col("x"), -reach, reach, cell_s)))
          .withColumn("cy", F.explode(_cell_range(F.col("y"), -reach, reach, cell_s)))
          .withColumn("cz", F.explode(_cell_range(F.col("z"), -reach, reach, cell_s)))
          .withColumn("ct", F.explode(_cell_range(F.col("t"), t_lo_us - t_slack, t_hi_us + t_slack, cell_t))))
    home = [F.floor(F.col(v) / F.lit(size)).alias(f"c{v}") for v, size in sizes.items()]
    b = _with_xyz(build).select("*", *home)
    met = F.lit(True)
    if once:
        # Of two points in different cells, the one in the lower cell visits the other.
        at, own = F.struct("cx", "cy", "cz", "ct"), F.struct(*home)
        p = p.where(at >= own).withColumn("at_home", at == own)
        met = F.when(F.col("at_home"), F.col("id_p") < F.col("id_b")).otherwise(F.col("id_p") != F.col("id_b"))
    # Only the points and one number for the cell are shuffled.
    cells = [*keys, "cell"]
    p, b = (d.select(*keys, _packed_cell().alias("cell"), *(["at_home"] if "at_home" in d.columns else []),
                     *[F.col(c).alias(f"{c}_{side}") for c in points.columns if c not in keys])
            for d, points, side in ((p, probe, "p"), (b, build, "b")))
    hot = _hot_cells(b, cells) if split else None
    if hot is not None:
        p, b = _dealt(p, hot, cells, "slice_p", "slice_b"), _dealt(b, hot, cells, "slice_b", "slice_p")
        cells = [*cells, "slice_p", "slice_b"]
    # Straight-line (chord) distance never exceeds the arc, and an arc of
    # r km has a chord of 2 R sin(r / 2R): comparing squared chords is a
    # few multiplications, so the trigonometric distance is only computed
    # for candidates that can still be within r.
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(float(r_km) / (2 * EARTH_RADIUS_KM), math.pi / 2))
    limit = (chord * (1 + 1e-9) + CHORD_SLACK_KM) ** 2
    p, b = (d.repartition(*cells).withColumns(dict(zip((f"x_{side}", f"y_{side}", f"z_{side}"), unit_xyz_km(f"lat_{side}", f"lng_{side}"))))
            for d, side in ((p, "p"), (b, "b")))
    d2 = ((F.col("x_p") - F.col("x_b")) ** 2 + (F.col("y_p") - F.col("y_b")) ** 2
          + (F.col("z_p") - F.col("z_b")) ** 2)
    return p.join(b, cells).where(met & (d2 <= F.lit(limit))).drop(
        "cell", "slice_p", "slice_b", "at_home", *[f"{v}_{side}" for v in "xyz" for side in "pb"])


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def near_pairs(incidents: DataFrame, t_seconds: float = 86400, r_km: float = 1.0,
               id_col: str = "incident_id", ts_col: str = "occurred_at") -> DataFrame:
    """Every pair of usable incidents closer than ``t_seconds`` in time and ``r_km`` in space.

    One row per unordered pair with ``id_a < id_b``: ``gap_s`` is the
    absolute time difference in seconds (exact to the microsecond) and
    ``dist_km`` the haversine distance. Both bounds are strict, so a zero
    limit yields no rows.
    """
    check_limits(t_seconds, r_km)
    if t_seconds == 0 or r_km == 0:
        return _empty(incidents.sparkSession, PAIR_SCHEMA)
    pts = usable_points(incidents, id_col, ts_col)
    return near_pairs_of_points(pts, pts, t_seconds, r_km)


def near_pairs_of_points(probe: DataFrame, build: DataFrame, t_seconds: float, r_km: float,
                         with_time: bool = False, cell: float = 6.0) -> DataFrame:
    """Near pairs between two point tables (``id, t, lat, lng``), smaller id first.

    If both are the same table, each unordered pair comes once; otherwise
    those come whose smaller id is in ``probe``. ``with_time`` adds ``t_a``, the time of
    the ``id_a`` member; ``cell`` is that of ``grid_candidates``.
    """
    t_us = float(t_seconds) * MICROS_PER_SECOND
    c = grid_candidates(probe, build, r_km, -t_us, t_us, cell=cell, once=probe is build)
    if probe is not build:
        c = c.where(F.col("id_p") < F.col("id_b"))
    gap_us = F.abs(F.col("t_p") - F.col("t_b"))
    dist = haversine_km("lat_p", "lng_p", "lat_b", "lng_b")
    return (c.where(gap_us < F.lit(t_us))
             .withColumn("dist_km", dist)
             .where(F.col("dist_km") < F.lit(float(r_km)))
             .select(F.least("id_p", "id_b").alias("id_a"), F.greatest("id_p", "id_b").alias("id_b"),
                     (gap_us / F.lit(float(MICROS_PER_SECOND))).alias("gap_s"), "dist_km",
                     *([F.when(F.col("id_p") < F.col("id_b"), F.col("t_p")).otherwise(F.col("t_b")).alias("t_a")] if with_time else [])))


def near_pairs_between(new: DataFrame, old: DataFrame, t_seconds: float, r_km: float,
                       with_time: bool = False) -> DataFrame:
    """Near pairs with at least one member in ``new``; ``old`` must not share ids with ``new``.

    Pairs inside ``new`` come from its self-join and pairs across come from
    probing ``old`` with ``new`` in both id orders, so each pair appears once.
    """
    t_us = float(t_seconds) * MICROS_PER_SECOND
    inner = near_pairs_of_points(new, new, t_seconds, r_km, with_time)
    c = grid_candidates(new, old, r_km, -t_us, t_us)
    gap_us = F.abs(F.col("t_p") - F.col("t_b"))
    cross = (c.where(gap_us < F.lit(t_us))
              .withColumn("dist_km", haversine_km("lat_p", "lng_p", "lat_b", "lng_b"))
              .where(F.col("dist_km") < F.lit(float(r_km)))
              .select(F.least("id_p", "id_b").alias("id_a"), F.greatest("id_p", "id_b").alias("id_b"),
                      (gap_us / F.lit(float(MICROS_PER_SECOND))).alias("gap_s"), "dist_km",
                      *([F.when(F.col("id_p") < F.col("id_b"), F.col("t_p")).otherwise(F.col("t_b")).alias("t_a")]
                        if with_time else [])))
    return inner.unionByName(cross)


def window_matches(probe: DataFrame, build: DataFrame, r_km: float,
                   t_lo_seconds: float, t_hi_seconds: float) -> DataFrame:
    """Pairs where ``build.t - probe.t`` lies in ``[t_lo, t_hi]`` seconds and distance is under ``r_km``.

    Returns ``id_p, id_b, gap_s`` (signed build minus probe) and ``dist_km``.
    """
    lo, hi = float(t_lo_seconds) * MICROS_PER_SECOND, float(t_hi_seconds) * MICROS_PER_SECOND
    c = grid_candidates(probe, build, r_km, lo, hi)
    d_us = F.col("t_b") - F.col("t_p")
    return (c.where(d_us.between(F.lit(lo), F.lit(hi)))
             .withColumn("dist_km", haversine_km("lat_p", "lng_p", "lat_b", "lng_b"))
             .where(F.col("dist_km") < F.lit(float(r_km)))
             .select("id_p", "id_b", (d_us / F.lit(float(MICROS_PER_SECOND))).alias("gap_s"), "dist_km"))


# DuckDB statements of the near pairs, over a view ``incidents``: the usable
# rows and every pair within one day and one kilometre, by brute force.
USABLE_INCIDENTS_SQL = """usable AS (
  SELECT incident_id AS id, occurred_at AS ts, lat, lng FROM incidents
  WHERE occurred_at IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0))"""

HAVERSINE_SQL = """(2 * asin(least(1.0, sqrt(pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lng) - radians(b.lng)) / 2), 2)))) * 6378.137)"""

NEAR_PAIRS_CTE_SQL = USABLE_INCIDENTS_SQL + """,
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, abs(epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 AS gap_s,
         """ + HAVERSINE_SQL + """ AS dist_km
  FROM usable a JOIN usable b
    ON a.id < b.id AND b.ts > a.ts - INTERVAL 86400 SECOND AND b.ts < a.ts + INTERVAL 86400 SECOND
  WHERE """ + HAVERSINE_SQL + """ < 1.0)"""

NEAR_PAIRS_SQL = "WITH " + NEAR_PAIRS_CTE_SQL + "\nSELECT id_a, id_b, gap_s, dist_km FROM pairs"
