"""Approximate answers with stated error: distinct counts, quantiles, pair counts, top positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.operators.proximity import check_limits, near_pairs_of_points, usable_points


def approx_distinct_locations(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``district_id, n_locations``: HyperLogLog++ estimate of distinct positions per district.

    A relative standard deviation of 1% keeps the error under 5% with far
    more than 95% probability.
    """
    rows = incidents.where(F.col("district_id").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return (rows.groupBy("district_id")
                .agg(F.approx_count_distinct(F.struct("lat", "lng"), rsd).alias("n_locations")))


def approx_span_quantiles(spans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``size, p25, p50, p75`` of ``span_s`` per pattern size; rank error about 1/accuracy."""
    q = F.percentile_approx("span_s", [0.25, 0.5, 0.75], accuracy)
    return (spans.groupBy("size").agg(q.alias("q"))
                 .select("size", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def approx_pair_count(incidents: DataFrame, t_seconds: float = 86400, r_km: float = 1.0,
                      fraction: float = 1.0, seed: int = 17) -> DataFrame:
    """``n_pairs``: the number of near pairs, counted without listing them.

    By default the count is exact, whatever the register's size. With a
    smaller ``fraction``, so many of the incidents are drawn at random, each
    is compared with the whole register, and the matches are scaled up.
    """
    check_limits(t_seconds, r_km)
    if t_seconds == 0 or r_km == 0:
        return incidents.sparkSession.createDataFrame([(0,)], "n_pairs bigint")
    points = usable_points(incidents)
    probe = points if fraction >= 1 else points.sample(fraction=fraction, seed=seed)
    found = near_pairs_of_points(probe, points, t_seconds, r_km).agg(F.count(F.lit(1)).alias("n"))
    return found.select(F.round(F.col("n") / F.lit(min(1.0, fraction))).cast("bigint").alias("n_pairs"))


def heavy_hitter_positions(incidents: DataFrame, k: int = 20) -> DataFrame:
    """``lat, lng, n``: the ``k`` most reported positions.

    Counting is a map-side-combined aggregate, so it is exact at the cost of
    an approximate sketch; only the top ``k`` leave the executors.
    """
    rows = incidents.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()
                           & ~((F.col("lat") == 0.0) & (F.col("lng") == 0.0)))
    return (rows.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), "lat", "lng").limit(int(k)))
