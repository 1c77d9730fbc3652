"""Counts on map cells: clusters per zoom level, and hot spots."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.functions.geo import is_usable_position

#: The web map's projection ends here, and a hot spot cell has this many hundred-thousandths of a degree.
LAST_LATITUDE = 85
HOTSPOT_CELL = 500


def write_map_clusters(spark: SparkSession, incidents: DataFrame, folder: str, zooms: range = range(8, 13)) -> DataFrame:
    """Incidents grouped into square map cells, 64 pixels wide, for each zoom level.

    A level is written to ``folder/zoom=<z>``, sorted by cell, so that a map
    reads the cells in view only. The register is read once, for the closest
    level; every other level is summed from the one below it, whose cells lie
    four to one in its own. Returns ``zoom, x, y, n, center_lat, center_lng``:
    cells are counted from the north-west corner, and the centre is the mean
    position. Incidents beyond 85 degrees of latitude aren't on the map.
    """
    lat = F.radians("lat")
    north = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2
    shown = incidents.where(is_usable_position()).where(F.col("lat").between(-LAST_LATITUDE, LAST_LATITUDE) & (F.col("lng") < 180))
    across = float(2 ** (zooms[-1] + 2))
    cells = shown.select(F.floor(across * (F.col("lng") + 180) / 360).alias("x"), F.floor(across * north).alias("y"),
                         F.lit(1).cast("long").alias("n"), F.col("lat").alias("lat_sum"), F.col("lng").alias("lng_sum"))
    for zoom in reversed(zooms):
        level = cells.groupBy("x", "y").agg(*(F.sum(c).alias(c) for c in ("n", "lat_sum", "lng_sum")))
        path = f"{folder}/zoom={zoom}"
        level.sortWithinPartitions("x", "y").write.mode("overwrite").parquet(path)
        below = spark.read.schema(level.schema).parquet(path)
        cells = below.withColumns({"x": F.shiftright("x", 1), "y": F.shiftright("y", 1)})
    return (spark.read.schema("x long, y long, n long, lat_sum double, lng_sum double, zoom int").parquet(folder)
            .select("zoom", "x", "y", "n", (F.col("lat_sum") / F.col("n")).alias("center_lat"), (F.col("lng_sum") / F.col("n")).alias("center_lng")))


def hotspot_cells(incidents: DataFrame) -> DataFrame:
    """How far incidents in and around each small map cell exceed what all cells would suggest.

    Cells are 0.005 degrees square. Returns ``cell_row, cell_col, n`` and
    ``gi_z``, the Getis-Ord Gi* score over the cell and its eight neighbours
    among the cells that have incidents; null where all cells count the same or
    are neighbours. A cell tells its count to its neighbours, so the work grows
    with the cells and no two incidents are compared.
    """
    cell = lambda c: F.floor(F.round(F.col(c) * 100000) / HOTSPOT_CELL)
    counts = incidents.where(is_usable_position()).groupBy(cell("lat").alias("cell_row"), cell("lng").alias("cell_col")).agg(F.count("*").alias("n"))
    cells, total, squares = counts.agg(F.count("*"), F.sum("n"), F.sum(F.col("n").cast("decimal(38, 0)") * F.col("n"))).first()
    if not cells:
        return counts.withColumn("gi_z", F.lit(None).cast("double"))
    spread = math.sqrt(cells * int(squares) - total * total) / cells
    around = F.explode(F.array(*(F.struct(F.lit(r).alias("r"), F.lit(c).alias("c"), F.lit(r == c == 0).alias("own")) for r in (-1, 0, 1) for c in (-1, 0, 1))))
    told = counts.withColumn("to", around).groupBy((F.col("cell_row") + F.col("to.r")).alias("cell_row"), (F.col("cell_col") + F.col("to.c")).alias("cell_col"))
    met = told.agg(F.sum(F.when(F.col("to.own"), F.col("n"))).alias("n"), F.count("*").alias("w"), F.sum("n").alias("s")).where("n is not null")
    away = spread * F.sqrt((cells * F.col("w") - F.col("w") * F.col("w")) / F.lit(float(max(cells - 1, 1))))
    score = F.round((F.col("s") - F.lit(total / cells) * F.col("w")) / away, 6)
    return met.select("cell_row", "cell_col", "n", F.when(away > 0, score).alias("gi_z"))


MAP_CLUSTERS_SQL = """WITH shown AS (
  SELECT lat, lng, (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 AS v FROM incidents
  WHERE lat BETWEEN -85 AND 85 AND lng >= -180 AND lng < 180 AND NOT (lat = 0 AND lng = 0))
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(pow(2, z + 2) * (lng + 180) / 360) AS BIGINT) AS x,
       CAST(floor(pow(2, z + 2) * v) AS BIGINT) AS y, count(*) AS n, avg(lat) AS center_lat, avg(lng) AS center_lng
FROM shown, range(8, 13) AS zooms(z) GROUP BY ALL"""

HOTSPOT_CELLS_SQL = """WITH cells AS (
  SELECT CAST(floor(round(lat * 100000) / 500) AS BIGINT) AS r, CAST(floor(round(lng * 100000) / 500) AS BIGINT) AS c, count(*) AS x
  FROM incidents WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0) GROUP BY ALL),
study AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM cells),
sums AS (SELECT a.r, a.c, a.x, count(*) AS w, sum(b.x) AS s FROM cells a JOIN cells b
         ON b.r BETWEEN a.r - 1 AND a.r + 1 AND b.c BETWEEN a.c - 1 AND a.c + 1 GROUP BY ALL)
SELECT r AS cell_row, c AS cell_col, x AS n,
       CASE WHEN study.s > 0 AND w < n THEN round((sums.s - m * w) / (study.s * sqrt((n * w - w * w) / (n - 1))), 6) END AS gi_z
FROM sums, study"""
