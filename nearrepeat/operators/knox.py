"""Near-repeat statistics and pair comparisons built on the space-time join.

The Knox table counts incident pairs by distance band and time band; the
permutation test asks whether close-in-space pairs are close in time more
often than chance, by shuffling event times among incidents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.functions.geo import MICROS_PER_SECOND, epoch_micros, haversine_km, is_usable
from nearrepeat.operators.gathering import apart, close_pairs, gathered, positions
from nearrepeat.operators.proximity import (
    _hot_cells,
    check_limits,
    near_pairs_of_points,
    usable_points,
    window_matches,
)
from nearrepeat.operators.shapes import coordinates_normalize
from nearrepeat.operators.register import distinct_tips

DAY_US = 86400 * MICROS_PER_SECOND
#: Incidents whose times are shuffled among each other; a task holds them with all their times.
SHUFFLED_TOGETHER = 200_000
#: Points, with all their times, that a task compares; cells with more are split.
CROWDED_CELL_ROWS = 50_000


def knox_table(incidents: DataFrame, max_km: float = 2.0, band_km: float = 0.2, max_days: int = 14) -> DataFrame:
    """``d_band_km, t_band_days, n``: pairs under ``max_km`` and ``max_days`` by band.

    Distance bands are ``band_km`` wide and named by their lower bound;
    time bands are whole days.
    """
    pts = usable_points(incidents)
    pairs = near_pairs_of_points(pts, pts, max_days * 86400, max_km, cell=2.0)
    per_km = 1.0 / band_km
    return (pairs.select((F.floor(F.col("dist_km") * F.lit(per_km)) / F.lit(per_km)).alias("d_band_km"),
                         F.floor(F.col("gap_s") / F.lit(86400.0)).cast("int").alias("t_band_days"))
                 .groupBy("d_band_km", "t_band_days").agg(F.count(F.lit(1)).alias("n")))


def anchor_pair_metrics(anchors: DataFrame, targets: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """Time gap and distance from every anchor to every target: ``anchor_id, target_id, gap_s, dist_km``.

    Both inputs have ``incident_id, occurred_at, lat, lng``. The anchors
    (a handful of incidents, such as one case) are broadcast after their
    count is checked; more than ``broadcast_rows`` anchors are processed in
    hash chunks of about that many, each broadcast on its own.
    """
    a = anchors.select(F.col("incident_id").alias("anchor_id"), F.col("occurred_at").alias("a_ts"),
                       F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng"))
    t = targets.select(F.col("incident_id").alias("target_id"), F.col("occurred_at").alias("t_ts"),
                       F.col("lat").alias("t_lat"), F.col("lng").alias("t_lng"))
    n = a.count()
    chunks = max(1, -(-n // broadcast_rows))
    out = None
    for i in range(chunks):
        part = a if chunks == 1 else a.where(F.pmod(F.xxhash64("anchor_id"), F.lit(chunks)) == i)
        j = t.crossJoin(F.broadcast(part))
        out = j if out is None else out.unionByName(j)
    gap = F.abs(epoch_micros("t_ts") - epoch_micros("a_ts")) / F.lit(float(MICROS_PER_SECOND))
    return out.select("anchor_id", "target_id", gap.alias("gap_s"),
                      haversine_km("a_lat", "a_lng", "t_lat", "t_lng").alias("dist_km"))


def smallest_case_anchors(incidents: DataFrame) -> DataFrame:
    """Incidents of the smallest non-null case id that have a time and a position."""
    located = incidents.where(F.col("occurred_at").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    first_case = incidents.where(F.col("case_id").isNotNull()).agg(F.min("case_id").alias("case_id"))
    return located.join(first_case, "case_id")


def case_pattern_agreement(incidents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``near, linked, both``: near pairs, pairs linked by a case, and pairs that are both.

    Linked pairs are counted per case as ``c * (c - 1) / 2`` without listing
    them, so a large case costs nothing extra.
    """
    usable = incidents.where(is_usable())
    linked = (usable.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(F.count(F.lit(1)).alias("c"))
                    .agg(F.coalesce(F.sum(F.col("c") * (F.col("c") - 1) / 2), F.lit(0)).cast("bigint").alias("linked"))
                    .first().linked)
    cases = usable.select("incident_id", "case_id")
    tagged = (pairs.join(cases.withColumnRenamed("incident_id", "id_a").withColumnRenamed("case_id", "case_a"), "id_a", "left")
                   .join(cases.withColumnRenamed("incident_id", "id_b").withColumnRenamed("case_id", "case_b"), "id_b", "left"))
    near = tagged.agg(F.count(F.lit(1)).alias("near"),
                      F.sum((F.col("case_a").isNotNull() & (F.col("case_a") == F.col("case_b"))).cast("long")).alias("both"))
    return near.select("near", F.lit(int(linked)).cast("bigint").alias("linked"),
                       F.coalesce("both", F.lit(0)).cast("bigint").alias("both"))


def tips_near_incidents(tips: DataFrame, incidents: DataFrame, t_seconds: float = 86400,
                        r_km: float = 1.0) -> DataFrame:
    """Each located tip matched to incidents up to ``t_seconds`` before it and under ``r_km`` away.

    ``tip_id, incident_id, dist_km``; repeated tip rows count once.
    """
    located = (distinct_tips(coordinates_normalize(tips).select("tip_id", "submitted_at", "lat", "lng"))
               .where(F.col("lat").isNotNull() & F.col("lng").isNotNull()))
    probe = located.select(F.col("tip_id").alias("id"),
                           epoch_micros("submitted_at").alias("t"), "lat", "lng")
    build = usable_points(incidents)
    m = window_matches(probe, build, r_km, -float(t_seconds), 0.0)
    return m.select(F.col("id_p").alias("tip_id"), F.col("id_b").alias("incident_id"), "dist_km")


def with_permuted_times(points: DataFrame, permutations: int, seed: int, rows: int = SHUFFLED_TOGETHER) -> DataFrame:
    """``id, lat, lng, t, times``: each point with its own time and the one it has in each permutation.

    Points are dealt at random into groups of about ``rows``, and each permutation shuffles
    the times of every group. If time is independent of place, no such shuffle can be told from
    the data, so the test is exact; and no time has to travel to a place of another group.
    """
    parts = max(1, -(-points.count() // rows))

    def shuffled(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("id", "t", "lat", "lng")])  # a task that runs again shuffles alike
        own, random = group.column("t").to_numpy(), np.random.default_rng([seed, key[0].as_py()])
        times = np.column_stack([own, *(random.permutation(own) for _ in range(permutations))])
        ends = np.arange(0, times.size + 1, permutations + 1, dtype=np.int32)
        return group.select(["id", "lat", "lng", "t"]).append_column("times", pa.ListArray.from_arrays(ends, times.ravel()))

    return (points.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(parts))).groupBy("part")
                  .applyInArrow(shuffled, "id long, lat double, lng double, t long, times array<long>"))


def knox_permutation_test(incidents: DataFrame, work_path: str, t_seconds: float = 86400, r_km: float = 1.0,
                          permutations: int = 19, seed: int = 7) -> DataFrame:
    """Monte Carlo Knox test: are pairs close in space also close in time beyond chance?

    The observed statistic is the number of near pairs. Under the null
    hypothesis that time is independent of place, event times are shuffled
    among the usable incidents. Places stay where they are, so all
    permutations share one shuffle: each point travels to the cells around it
    with its times, and a task counts the near pairs of every permutation there.
    The counts are written under ``work_path``.

    Returns one row: ``observed``, ``expected`` (mean over permutations),
    ``max_permuted``, ``p_value = (1 + #{permuted >= observed}) / (1 + permutations)``
    and ``permutations``.
    """
    check_limits(t_seconds, r_km)
    spark = incidents.sparkSession
    points = usable_points(incidents).where("id is not null")
    t_us, r_km = float(t_seconds) * MICROS_PER_SECOND, float(r_km)
    placed = gathered(with_permuted_times(points, permutations, seed), r_km).drop("t")
    # Points of a crowded cell are dealt into blocks, and every two blocks meet in a task.
    hot = _hot_cells(gathered(points, r_km), ["cell"], CROWDED_CELL_ROWS)
    blocks = F.lit(1)
    if hot is not None:
        placed, blocks = placed.join(hot, "cell", "left"), F.coalesce("slices", F.lit(1))
    placed = (placed.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                    .select("cell", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
                            "block", "home", "id", "lat", "lng", "times"))

    def count(group: pa.Table) -> pa.Table:
        ids, home, block = (group.column(c).to_numpy() for c in ("id", "home", "block"))
        at = positions(group.column("lat").to_numpy(), group.column("lng").to_numpy())
        times = group.column("times").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        within = group.column("lo")[0] == group.column("hi")[0]
        found = [sum(int(np.count_nonzero((home[a] | home[b]) & (ids[a] != ids[b]) & (within | (block[a] != block[b]))))
                     for a, b, _ in close_pairs(times[:, k], at, t_us, r_km)) for k in range(times.shape[1])]
        return pa.table({"perm": pa.array(range(len(found)), pa.int32()), "n": pa.array(found, pa.int64())})

    counts = apart(placed, "cell", "lo", "hi").groupBy("cell", "lo", "hi").applyInArrow(count, "perm int, n long").groupBy("perm").agg(F.sum("n").alias("n"))
    counts_path = f"{work_path}/counts"
    counts.write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    observed = counts.where(F.col("perm") == 0).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n")).first().n
    sim = spark.range(1, permutations + 1).select(F.col("id").cast("int").alias("perm")) \
        .join(counts, "perm", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    obs = F.lit(int(observed))
    return sim.agg(obs.alias("observed"), F.avg("n").alias("expected"), F.max("n").alias("max_permuted"),
                   ((F.sum((F.col("n") >= obs).cast("long")) + 1) / F.lit(float(permutations + 1))).alias("p_value"),
                   F.lit(int(permutations)).alias("permutations"))


# DuckDB statements of the pair statistics, over views named after the tables.
def _knox_table_sql() -> str:
    from nearrepeat.operators.proximity import HAVERSINE_SQL, USABLE_INCIDENTS_SQL
    return "WITH " + USABLE_INCIDENTS_SQL + """,
p AS (SELECT """ + HAVERSINE_SQL + """ AS d, abs(epoch_us(a.ts) - epoch_us(b.ts)) AS g
      FROM usable a JOIN usable b ON a.id < b.id
        AND b.ts > a.ts - INTERVAL 14 DAY AND b.ts < a.ts + INTERVAL 14 DAY)
SELECT floor(d * 5) / 5 AS d_band_km, CAST(floor(g / 86400e6) AS INTEGER) AS t_band_days, count(*) AS n
FROM p WHERE d < 2.0 GROUP BY 1, 2"""


def _case_agreement_sql() -> str:
    from nearrepeat.operators.proximity import NEAR_PAIRS_CTE_SQL
    return "WITH " + NEAR_PAIRS_CTE_SQL + """,
cases AS (SELECT incident_id AS id, case_id FROM incidents WHERE incident_id IN (SELECT id FROM usable))
SELECT (SELECT count(*) FROM pairs) AS near,
  (SELECT coalesce(CAST(sum(c * (c - 1) / 2) AS BIGINT), 0) FROM
     (SELECT count(*) AS c FROM cases WHERE case_id IS NOT NULL GROUP BY case_id)) AS linked,
  (SELECT count(*) FROM pairs p JOIN cases ca ON ca.id = p.id_a JOIN cases cb ON cb.id = p.id_b
   WHERE ca.case_id IS NOT NULL AND ca.case_id = cb.case_id) AS "both\""""


def _tips_near_sql() -> str:
    from nearrepeat.operators.proximity import HAVERSINE_SQL, USABLE_INCIDENTS_SQL
    from nearrepeat.operators.shapes import COORDINATES_NORMALIZE_SQL
    return ("WITH " + USABLE_INCIDENTS_SQL + ",\nnorm AS (" + COORDINATES_NORMALIZE_SQL + """),
a AS (SELECT DISTINCT tip_id, submitted_at AS ts, lat, lng FROM norm WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT a.tip_id, b.id AS incident_id, """ + HAVERSINE_SQL + """ AS dist_km
FROM a JOIN usable b ON b.ts >= a.ts - INTERVAL 86400 SECOND AND b.ts <= a.ts
WHERE """ + HAVERSINE_SQL + " < 1.0")


KNOX_TABLE_SQL = _knox_table_sql()
CASE_PATTERN_AGREEMENT_SQL = _case_agreement_sql()
TIPS_NEAR_INCIDENTS_SQL = _tips_near_sql()
ANCHOR_PAIR_METRICS_SQL = """WITH located AS (SELECT * FROM incidents
  WHERE occurred_at IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL),
a AS (SELECT * FROM located WHERE case_id = (SELECT min(case_id) FROM incidents))
SELECT a.incident_id AS anchor_id, b.incident_id AS target_id,
  abs(epoch_us(a.occurred_at) - epoch_us(b.occurred_at)) / 1e6 AS gap_s,
  2 * asin(least(1.0, sqrt(pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lng) - radians(b.lng)) / 2), 2)))) * 6378.137 AS dist_km
FROM a, located b"""
