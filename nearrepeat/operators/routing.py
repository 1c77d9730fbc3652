"""The nearest station of each incident, however far away it is."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.functions.geo import EARTH_RADIUS_KM, haversine_km, is_usable_position
from nearrepeat.operators.proximity import grid_candidates

#: Incidents are served per square of this many degrees; none in it is farther than REACH_KM from its middle.
SQUARE = 0.02
REACH_KM = 1.6
FIRST_RING_KM = 10.0


def nearest_stations(spark: SparkSession, places: DataFrame, stations: DataFrame, run_dir: str) -> DataFrame:
    """The nearest station of each place (``id, lat, lng``), as ``id, to_station_id, dist_km``.

    ``stations`` has ``id, lat, lng``; positions must be usable. Of stations at
    the same distance the smallest id counts. Places lie in small squares. For
    each square, a ring around its middle grows until it surely holds the
    nearest station of every place in it; only stations that can be one of
    these are then compared with the places. So a far place costs no more than
    a near one, and many places at one address cost one search.
    """
    square = [F.floor(F.col(c) / SQUARE).alias(f"square_{c}") for c in ("lat", "lng")]
    open_squares = places.select(*square).distinct()
    middle = lambda c: ((F.col(f"square_{c}") + 0.5) * SQUARE).alias(c)
    build = stations.select("id", F.lit(0).cast("long").alias("t"), "lat", "lng")
    ring, farthest, n, found = FIRST_RING_KM, math.pi * EARTH_RADIUS_KM, 0, []
    while True:
        last = ring >= farthest
        probe = open_squares.select("square_lat", "square_lng", F.lit(0).cast("long").alias("t"), middle("lat"), middle("lng"))
        near = grid_candidates(probe, build, min(ring, farthest), 0, 0, split=False).select(
            F.col("square_lat_p").alias("square_lat"), F.col("square_lng_p").alias("square_lng"), F.col("id_b").alias("station"),
            F.col("lat_b").alias("station_lat"), F.col("lng_b").alias("station_lng"), haversine_km("lat_p", "lng_p", "lat_b", "lng_b").alias("away"))
        least = near.groupBy("square_lat", "square_lng").agg(F.min("away").alias("least"))
        if not last:
            least = least.where(F.col("least") + 2 * REACH_KM <= ring)
        path = f"{run_dir}/ring-{n}"
        near.join(least, ["square_lat", "square_lng"]).where(F.col("away") <= F.col("least") + 2 * REACH_KM).drop("away", "least").write.parquet(path)
        served = spark.read.schema(near.drop("away").schema).parquet(path)
        found.append(path)
        open_squares = open_squares.join(served.select("square_lat", "square_lng").distinct(), ["square_lat", "square_lng"], "left_anti")
        open_squares.write.parquet(f"{run_dir}/open-{n}")
        open_squares = spark.read.parquet(f"{run_dir}/open-{n}")
        if last or open_squares.isEmpty():
            break
        ring, n = ring * 6, n + 1
    served = spark.read.schema(served.schema).parquet(*found)
    met = places.select("id", "lat", "lng", *square).join(served, ["square_lat", "square_lng"])
    best = F.min(F.struct(haversine_km("lat", "lng", "station_lat", "station_lng").alias("dist_km"), F.col("station").alias("to_station_id")))
    return met.groupBy("id").agg(best.alias("best")).select("id", "best.to_station_id", "best.dist_km")


def route_desk_reports(spark: SparkSession, incidents: DataFrame, stations: DataFrame, run_dir: str, desk: str = "online desk") -> DataFrame:
    """Every report taken by a central desk, with the nearest other station and its distance.

    Returns ``incident_id, to_station_id, dist_km``, one row per report; the
    last two are null where the report or every such station lacks a position.
    """
    reports = incidents.join(stations.where(F.col("kind") == desk).select("station_id").distinct(), "station_id", "left_semi").select(
        F.col("incident_id").alias("id"), "lat", "lng")
    others = stations.where((F.col("kind") != desk) & is_usable_position()).select(F.col("station_id").alias("id"), "lat", "lng")
    routed = nearest_stations(spark, reports.where(is_usable_position()), others, run_dir)
    return reports.select("id").join(routed, "id", "left").withColumnRenamed("id", "incident_id")


DESK_REPORT_ROUTING_SQL = """WITH reports AS (
  SELECT incident_id, lat, lng FROM incidents WHERE station_id IN (SELECT station_id FROM stations WHERE kind = 'online desk')),
usable AS (SELECT * FROM reports WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)),
others AS (SELECT station_id, lat, lng FROM stations WHERE kind <> 'online desk'
           AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)),
best AS (SELECT incident_id, min({'d': 2 * asin(least(1.0, sqrt(pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lng) - radians(b.lng)) / 2), 2)))) * 6378.137, 's': station_id}) AS m
  FROM usable a, others b GROUP BY incident_id)
SELECT incident_id, m.s AS to_station_id, m.d AS dist_km FROM reports LEFT JOIN best USING (incident_id)"""
