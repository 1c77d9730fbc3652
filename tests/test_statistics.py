"""Approximate and statistical queries checked against exact answers on the test tables."""

import datetime as dt
import glob
import random
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from nearrepeat import jobs
from nearrepeat.operators import knox, sketches, summaries
from nearrepeat.operators.neighbourhoods import clique_counts
from nearrepeat.operators.proximity import near_pairs, near_pairs_of_points, usable_points
from nearrepeat.plans.sweeps import saved_run_diff
from nearrepeat.session import read_table


@pytest.fixture(scope="module")
def incidents(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "incidents")


def test_approx_distinct_locations_within_five_percent(incidents):
    approx = {r.district_id: r.n_locations for r in sketches.approx_distinct_locations(incidents).collect()}
    exact = {r.district_id: r.n for r in incidents.where("district_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL")
             .groupBy("district_id").agg(F.countDistinct("lat", "lng").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_pair_count_exact_and_sampled(incidents):
    exact = near_pairs(incidents, 86400, 1.0).count()
    assert sketches.approx_pair_count(incidents).first().n_pairs == exact
    sampled = sketches.approx_pair_count(incidents, fraction=0.8).first().n_pairs
    assert abs(sampled - exact) <= 0.05 * exact


def test_heavy_hitters_are_the_true_top(incidents):
    top = sketches.heavy_hitter_positions(incidents, 20).collect()
    counts = (incidents.where("lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0)")
              .groupBy("lat", "lng").count().orderBy(F.desc("count")).collect())
    kth = counts[19]["count"]
    assert len(top) == 20 and all(r.n >= kth for r in top)
    exact = {(r.lat, r.lng): r["count"] for r in counts}
    assert all(exact[(r.lat, r.lng)] == r.n for r in top)


def test_span_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stats = summaries.pattern_stats(summaries.pattern_members(jobs.mined_patterns(spark, folder),
                                                              jobs._incidents(spark, folder)), 1.0)
    q = {r["size"]: r for r in sketches.approx_span_quantiles(stats).collect()}
    spans = {}
    for r in stats.select("size", "span_s").collect():
        spans.setdefault(r["size"], []).append(r.span_s)
    for size, vals in spans.items():
        vals.sort()
        n = len(vals)
        for p, got in ((0.25, q[size].p25), (0.5, q[size].p50), (0.75, q[size].p75)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_knox_permutation_test(spark, incidents):
    out = knox.knox_permutation_test(incidents, tempfile.mkdtemp(prefix="knox-", dir="/tmp"), permutations=9).first()
    assert out.observed == near_pairs(incidents, 86400, 1.0).count()
    assert 0 < out.p_value <= 1 and out.permutations == 9
    assert out.expected < out.observed


@pytest.fixture(scope="module")
def bursts(spark):
    """Incidents made up for the test: 600 bursts of five over a year and some 30 km."""
    rng, rows = random.Random(5), []
    for i in range(600):
        day, lat, lng = rng.uniform(0, 365), rng.uniform(25.0, 25.3), rng.uniform(121.0, 121.3)
        rows += [(5 * i + k, dt.datetime(2015, 1, 1) + dt.timedelta(days=day + rng.uniform(0, 2)), lat + rng.uniform(0, 0.01), lng) for k in range(5)]
    return spark.createDataFrame(rows, "incident_id long, occurred_at timestamp_ntz, lat double, lng double")


def test_knox_permutations_share_one_copy_of_the_points(spark, bursts):
    path = tempfile.mkdtemp(prefix="knox-", dir="/tmp")
    knox.knox_permutation_test(bursts, path, permutations=5).first()
    assert spark.read.option("recursiveFileLookup", "true").parquet(path).count() <= 6


def test_knox_counts_are_those_of_the_permuted_times(spark, bursts, monkeypatch):
    points = usable_points(bursts)
    shuffled = knox.with_permuted_times(points, 2, 7, rows=1000).cache()
    for k in range(3):
        assert not shuffled.select(F.col("times")[k]).exceptAll(points.select("t")).count()
    moved = [shuffled.select("id", F.col("times")[k].alias("t"), "lat", "lng") for k in range(3)]
    exact = [near_pairs_of_points(m, m, 86400, 1.0).count() for m in moved]
    monkeypatch.setattr(knox, "with_permuted_times", lambda *_: shuffled)
    for rows in (knox.CROWDED_CELL_ROWS, 60):  # with crowded cells, too
        monkeypatch.setattr(knox, "CROWDED_CELL_ROWS", rows)
        out = knox.knox_permutation_test(bursts, tempfile.mkdtemp(prefix="knox-", dir="/tmp"), permutations=2).first()
        assert (out.observed, out.expected, out.max_permuted) == (exact[0], sum(exact[1:]) / 2, max(exact[1:]))


def test_saved_run_diff_on_built_runs(spark):
    import datetime as dt
    inc = spark.createDataFrame(
        [(1, "a", dt.datetime(2015, 1, 1, 0), 25.0, 121.0, dt.datetime(2015, 1, 2)),
         (2, "a", dt.datetime(2015, 1, 1, 5), 25.001, 121.0, dt.datetime(2015, 1, 2)),
         (3, "a", dt.datetime(2015, 1, 1, 9), 25.002, 121.0, dt.datetime(2015, 1, 2)),
         (4, "a", dt.datetime(2015, 1, 3, 0), 25.0, 121.0, dt.datetime(2015, 1, 4))],
        "incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double, reported_at timestamp_ntz")
    runs = spark.createDataFrame(
        [(1, dt.datetime(2016, 1, 1), 1.0, 1.0, 1, ",,"), (1, dt.datetime(2016, 1, 1), 1.0, 1.0, 2, "2,1,"),
         (1, dt.datetime(2016, 1, 1), 1.0, 1.0, 3, "1,2,"), (1, dt.datetime(2016, 1, 1), 1.0, 1.0, 4, "1,4,"),
         (2, dt.datetime(2016, 1, 1), None, 1.0, 1, "1,2"),
         (3, dt.datetime(2016, 1, 1), 3.0, 1.0, 1, "1,2,3,4")],
        "run_id bigint, saved_at timestamp_ntz, t_days double, r_km double, line_no int, line string")
    got = {r.run_id: (r.archived, r.current, r.common)
           for r in saved_run_diff(spark, runs, inc, tempfile.mkdtemp(prefix="saved-", dir="/tmp")).collect()}
    assert got == {1: (2, 4, 1), 3: (1, 11, 1)}


def test_saved_run_diff_lists_no_pairs_but_those_of_archived_groups(spark, bursts):
    at = dt.datetime(2016, 1, 1)
    runs = spark.createDataFrame([(1, at, 3.0, 2.0, 1, "0,1,2"), (1, at, 3.0, 2.0, 2, "5,6")],
                                 "run_id bigint, saved_at timestamp_ntz, t_days double, r_km double, line_no int, line string")
    path = tempfile.mkdtemp(prefix="saved-", dir="/tmp")
    found = saved_run_diff(spark, runs, bursts, path).first()
    patterns = clique_counts(near_pairs(bursts, 3 * 86400, 2.0)).agg(F.sum("n")).first()[0]
    assert (found.archived, found.current, found.common) == (2, patterns, 2)
    assert spark.read.parquet(f"{path}/pass-0/pairs").count() == 4
