"""Repair of the incident register before mining, with a log of every change.

Each repair is one pass of joins or aggregates on its own keys. The repaired
register and the log are tables of the run folder; the log holds one row per
changed value with the old value, the new one and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.functions.geo import is_usable_position

REPAIRED_COLUMNS = ("incident_id", "event_id", "category", "occurred_at", "lat", "lng", "district_id")


def address_key(c: str = "address") -> Column:
    """An address without case, commas and outer spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(F.col(c)), ",", "")), F.lit(""))


def category_label(c: str = "category") -> Column:
    """A category in lower case, without outer spaces, plain or no-break; null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(F.col(c), "\u00a0", " "))), F.lit(""))


def with_positions(incidents: DataFrame) -> DataFrame:
    """Replace unusable positions: adds ``new_lat``, ``new_lng`` and ``position_reason``.

    Latitude and longitude are exchanged where that makes them usable. A row
    still without a position takes the one that all others at its address in
    its district share.
    """
    good, swapped = is_usable_position(), is_usable_position("lng", "lat")
    rows = incidents.withColumns({
        "new_lat": F.when(good, F.col("lat")).when(swapped, F.col("lng")), "new_lng": F.when(good, F.col("lng")).when(swapped, F.col("lat")),
        "place": address_key(), "position_reason": F.when(~F.coalesce(good, F.lit(False)) & swapped, "latitude and longitude exchanged")})
    spot = F.struct(F.col("new_lat").alias("lat"), F.col("new_lng").alias("lng"))
    known = (rows.where("new_lat is not null and place is not null and district_id is not null")
             .groupBy("district_id", "place").agg(F.min(spot).alias("spot"), F.max(spot).alias("last")).where("spot = last").drop("last"))
    lost = rows.where("new_lat is null").join(known, ["district_id", "place"], "left").withColumns({
        "new_lat": F.col("spot.lat"), "new_lng": F.col("spot.lng"),
        "position_reason": F.when(F.col("spot").isNotNull(), "position of the address").when(F.col("lat").isNotNull() | F.col("lng").isNotNull(), "position unusable")})
    return rows.where("new_lat is not null").unionByName(lost.drop("spot")).drop("place")


def districts_of(points: DataFrame, districts: DataFrame) -> DataFrame:
    """The district whose box holds each point (``incident_id, lat, lng``), the smallest id of several.

    A box is filed under the squares it touches, of a size that fits it, so at
    most four; a point asks in one square of each size that occurs. South and
    west edges belong to a box, north and east ones don't.
    """
    boxes = districts.where("north > south and east > west").withColumn(
        "level", F.ceil(F.log2(F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west")))).cast("int"))
    levels = [r.level for r in boxes.select("level").distinct().collect()]  # a few dozen at most: powers of two of a degree
    square = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), F.col("level")))
    filed = boxes.withColumn("row", F.explode(F.sequence(square("south"), square("north")))).withColumn("col", F.explode(F.sequence(square("west"), square("east"))))
    asked = points.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumns({"row": square("lat"), "col": square("lng")})
    met = asked.join(filed.select("level", "row", "col", "district_id", "south", "west", "north", "east"), ["level", "row", "col"])
    inside = "south <= lat and lat < north and west <= lng and lng < east"
    return met.where(inside).groupBy("incident_id").agg(F.min("district_id").alias("found_district"))


def clean_register(spark: SparkSession, incidents: DataFrame, districts: DataFrame, run_dir: str) -> DataFrame:
    """Repair positions, districts and categories, and tell which reports are of one event.

    Writes ``run_dir/register`` (returned) and ``run_dir/log`` (``incident_id,
    field, old, new, reason``). Reports share an ``event_id``, the smallest id
    among them, when their repaired category, time and position are equal; one
    without a time or position is an event of its own.
    """
    placed = with_positions(incidents.select("incident_id", "category", "occurred_at", "lat", "lng", "address", "district_id"))
    placed.write.parquet(f"{run_dir}/placed")
    placed = spark.read.schema(placed.schema).parquet(f"{run_dir}/placed")
    lost = placed.where("district_id is null and new_lat is not null").select("incident_id", F.col("new_lat").alias("lat"), F.col("new_lng").alias("lng"))
    rows = placed.join(districts_of(lost.distinct(), districts), "incident_id", "left").withColumns({
        "new_district": F.coalesce("district_id", "found_district"), "new_category": category_label()})

    event = ["label", "occurred_at", "new_lat", "new_lng"]
    rows = rows.withColumn("label", F.coalesce("new_category", F.lit("")))  # no category is empty text
    whole = rows.where("occurred_at is not null and new_lat is not null")
    events = whole.groupBy(*event).agg(F.min("incident_id").alias("event_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(events, event, "left").withColumn("event_id", F.coalesce("event_id", "incident_id"))
    rows.select("incident_id", "event_id", "new_category", "occurred_at", "new_lat", "new_lng", "new_district",
                "category", "lat", "lng", "district_id", "position_reason").write.parquet(f"{run_dir}/repairs")
    repairs = spark.read.parquet(f"{run_dir}/repairs")

    change = lambda field, new, reason: F.struct(F.lit(field).alias("field"), F.col(field).cast("string").alias("old"),
                                                 F.col(new).cast("string").alias("new"), reason.alias("reason"))
    changes = F.array(change("lat", "new_lat", F.col("position_reason")), change("lng", "new_lng", F.col("position_reason")),
                      change("district_id", "new_district", F.lit("district of the position")), change("category", "new_category", F.lit("spelling")))
    log = repairs.select("incident_id", F.explode(F.filter(changes, lambda c: ~c["old"].eqNullSafe(c["new"]))).alias("change")).select("incident_id", "change.*")
    same_event = repairs.where("event_id <> incident_id").select("incident_id", F.lit("event_id").alias("field"), F.col("incident_id").cast("string").alias("old"),
                                                                 F.col("event_id").cast("string").alias("new"), F.lit("another report of the event").alias("reason"))
    log.unionByName(same_event).write.parquet(f"{run_dir}/log")
    repairs.select("incident_id", "event_id", F.col("new_category").alias("category"), "occurred_at", F.col("new_lat").alias("lat"),
                   F.col("new_lng").alias("lng"), F.col("new_district").alias("district_id")).write.parquet(f"{run_dir}/register")
    return spark.read.parquet(f"{run_dir}/register")


CLEAN_REGISTER_SQL = """WITH tested AS (
  SELECT *, coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0), false) AS good,
         coalesce(lng BETWEEN -90 AND 90 AND lat BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0), false) AS turned,
         nullif(trim(replace(lower(address), ',', '')), '') AS place FROM incidents),
turned AS (SELECT *, CASE WHEN good THEN lat WHEN turned THEN lng END AS a, CASE WHEN good THEN lng WHEN turned THEN lat END AS b FROM tested),
spots AS (SELECT district_id, place, min(a) AS sa, min(b) AS sb FROM turned WHERE a IS NOT NULL AND place IS NOT NULL AND district_id IS NOT NULL
          GROUP BY ALL HAVING count(DISTINCT (a, b)) = 1),
placed AS (SELECT t.* EXCLUDE (a, b), coalesce(a, sa) AS a, coalesce(b, sb) AS b FROM turned t LEFT JOIN spots USING (district_id, place)),
named AS (SELECT incident_id, occurred_at, a, b, nullif(lower(trim(replace(category, chr(160), ' '))), '') AS label,
          coalesce(district_id, (SELECT min(d.district_id) FROM districts d WHERE south <= a AND a < north AND west <= b AND b < east)) AS district FROM placed)
SELECT incident_id, CASE WHEN occurred_at IS NULL OR a IS NULL THEN incident_id
                         ELSE min(incident_id) OVER (PARTITION BY label, occurred_at, a, b) END AS event_id,
       label AS category, occurred_at, a AS lat, b AS lng, district AS district_id FROM named"""
