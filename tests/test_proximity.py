"""The grid join on the same points on both sides."""

import random
from itertools import combinations

from nearrepeat.operators import proximity


def test_points_that_meet_in_the_grid_meet_once(spark, monkeypatch):
    monkeypatch.setattr(proximity, "HOT_CELL_ROWS", 20)
    rnd = random.Random(3)
    # Made-up points around a corner of the grid, on both sides of the equator and of 0 degrees east.
    rows = [(i, rnd.randrange(-4 * 10**9, 4 * 10**9), rnd.uniform(-0.02, 0.02), rnd.uniform(-0.02, 0.02)) for i in range(300)]
    points = spark.createDataFrame(rows, "id long, t long, lat double, lng double")
    window = 10**9
    met = proximity.grid_candidates(points, points, 0.5, -window, window, once=True).select("id_p", "id_b").collect()
    pairs = [frozenset(r) for r in met]
    assert len(pairs) == len(set(pairs)) and all(len(p) == 2 for p in pairs)

    near = proximity.near_pairs_of_points(points, points, window / 1e6, 0.5).collect()
    km = 6378.137 * 3.141592653589793 / 180
    far = lambda a, b: ((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2) ** 0.5 * km
    expected = {(a[0], b[0]) for a, b in combinations(rows, 2) if abs(a[1] - b[1]) < window and far(a, b) < 0.5}
    assert len(expected) > 100 and len(near) == len(expected) and {(r.id_a, r.id_b) for r in near} == expected


def test_cells_that_share_a_number_add_no_pairs(spark):
    # Made-up points at the equator; with cells of two metres, those of a pair lie 8,192 cells apart or a metre.
    step = 8192 * 0.002 / (6378.137 * 3.141592653589793 / 180)
    rows = [(i, 0, i * step, 90.0) for i in range(4)] + [(4, 0, 0.3e-5, 90.0)]
    points = spark.createDataFrame(rows, "id long, t long, lat double, lng double")
    met = proximity.grid_candidates(points, points, 0.0005, -1e6, 1e6, once=True)
    assert sorted(met.columns) == sorted(f"{c}_{side}" for c in points.columns for side in "pb")
    assert [(r.id_a, r.id_b) for r in proximity.near_pairs_of_points(points, points, 1, 0.0005).collect()] == [(0, 4)]
