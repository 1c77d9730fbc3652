"""Pattern mining on small tables built here: bounds, ties, poles, the antimeridian and clique laws."""

import datetime as dt
import itertools
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from nearrepeat.operators import proximity, summaries
from nearrepeat.operators.cliques import maximal_only
from nearrepeat.operators.proximity import near_pairs
from nearrepeat.plans.incremental import refresh_patterns, stored_patterns
from nearrepeat.plans.mining import grow_cliques, mine_patterns, read_manifest

SCHEMA = "incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double"
# Sixteen invented incidents exercising the strict bounds, ties, a chain,
# the year being ignored, the Earth radius, the antimeridian and a pole.
EDGE_ROWS = [
    (1, "house", "2015-01-01 00:00:00", 25.05, 121.565),
    (2, "car", "2015-01-01 06:00:00", 25.05, 121.565),
    (3, "bike", "2015-01-01 06:00:00", 25.054, 121.565),
    (4, "house", "2015-01-02 00:00:00", 25.05, 121.569),
    (5, "house", "2015-02-10 12:00:00", 25.1, 121.5),
    (6, "car", "2015-02-10 13:00:00", 25.108, 121.5),
    (7, "house", "2015-02-10 14:00:00", 25.116, 121.5),
    (8, "bike", "2016-01-01 09:00:00", 25.05, 121.565),
    (9, "car", "2015-03-31 23:30:00", 25.0, 121.6),
    (10, "car", "2015-03-31 23:30:00", 25.001, 121.6),
    (11, "house", "2015-05-05 10:00:00", 25.0, 121.45),
    (12, "house", "2015-05-05 11:00:00", 25.00899, 121.45),
    (13, "bike", "2015-06-30 23:30:00", 0.0, 179.998),
    (14, "car", "2015-07-01 00:30:00", 0.0, -179.998),
    (15, "house", "2015-08-01 00:00:00", 89.998, 0.0),
    (16, "bike", "2015-08-01 01:00:00", 89.998, 180.0),
]
EXPECTED = {(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (5, 6), (6, 7), (9, 10), (13, 14), (15, 16),
            (1, 2, 3), (2, 3, 4)}


def _incidents(spark, rows):
    parsed = [(i, c, dt.datetime.fromisoformat(t) if t else None, la, lo) for i, c, t, la, lo in rows]
    return spark.createDataFrame(parsed, SCHEMA)


def _run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def edge(spark):
    return _incidents(spark, EDGE_ROWS)


@pytest.fixture(scope="module")
def edge_patterns(spark, edge):
    return mine_patterns(spark, edge, _run_dir(), 86400, 1.0)


def test_edge_patterns(edge_patterns):
    got = {tuple(r.ids) for r in edge_patterns.collect()}
    assert got == EXPECTED


def test_edge_pair_distances(spark, edge):
    d = {(r.id_a, r.id_b): r.dist_km for r in near_pairs(edge, 86400, 1.0).collect()}
    assert (1, 4) not in d and (11, 12) not in d and (5, 7) not in d
    assert d[(1, 2)] == 0.0
    assert d[(5, 6)] == pytest.approx(0.890556, abs=1e-6)
    assert d[(13, 14)] == pytest.approx(0.445278, abs=1e-6)
    assert d[(15, 16)] == pytest.approx(0.445278, abs=1e-6)


def test_edge_summaries(spark, edge, edge_patterns):
    members = summaries.pattern_members(edge_patterns, edge)
    stats = {tuple(r.ids): r for r in summaries.pattern_stats(members, 1.0).collect()}
    s = stats[(1, 2, 3)]
    assert s.span_s == 21600.0 and s.radius_m == 500.0
    assert s.center_lat == pytest.approx(25.051333, abs=1e-6) and s.center_lng == pytest.approx(121.565)
    assert stats[(13, 14)].center_lat == 0.0 and stats[(13, 14)].center_lng == pytest.approx(0.0, abs=1e-9)
    markers = summaries.pattern_markers(members).where("ids = array(1L, 2L, 3L)").collect()
    assert sorted(r.n for r in markers) == [1, 2]
    seqs = sorted(tuple(r.sequence) for r in summaries.type_sequences(members).collect()
                  if tuple(r.ids) in {(1, 2, 3), (9, 10)})
    assert seqs == sorted([("house", "car", "bike"), ("house", "bike", "car"), ("car", "car"), ("car", "car")])


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "id_a bigint, id_b bigint")


def test_complete_graph_counts(spark):
    k6 = list(itertools.combinations(range(1, 7), 2))
    pats = grow_cliques(spark, _edges(spark, k6), _run_dir())
    counts = {r["size"]: r["n"] for r in summaries.pattern_size_counts(pats).collect()}
    assert counts == {2: 15, 3: 20, 4: 15, 5: 6, 6: 1}
    assert sum(counts.values()) == 2 ** 6 - 6 - 1


def test_star_and_cycle_give_only_pairs(spark):
    star = [(1, 2), (1, 3), (1, 4), (1, 5)]
    cycle = [(11, 12), (12, 13), (13, 14), (14, 11)]
    pats = grow_cliques(spark, _edges(spark, star + cycle + [(2, 1), (3, 3)]), _run_dir())
    assert sorted(tuple(r.ids) for r in pats.collect()) == sorted(
        [(1, 2), (1, 3), (1, 4), (1, 5), (11, 12), (12, 13), (13, 14), (11, 14)])


def test_empty_and_zero_limits(spark, edge):
    empty = _incidents(spark, [])
    assert mine_patterns(spark, empty, _run_dir(), 86400, 1.0).count() == 0
    assert mine_patterns(spark, edge, _run_dir(), 0, 1.0).count() == 0
    assert mine_patterns(spark, edge.limit(1), _run_dir(), 86400, 1.0).schema.simpleString() == \
        "struct<ids:array<bigint>,size:int>"
    with pytest.raises(ValueError):
        near_pairs(edge, -1, 1.0)


def _random_incidents(spark, n, seed, odd=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lat = 25.0 + rnd.random() * 0.03
        lng = 121.5 + rnd.random() * 0.03
        t = dt.datetime(2015, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400))
        rows.append((i * 7 + 3, rnd.choice(["a", "b", None]), t, lat, lng))
    if odd:
        base = dt.datetime(2015, 1, 2)
        # Invented rows that must be ignored or handled: missing values, the
        # (0, 0) placeholder, swapped coordinates, NaN, and repeated positions.
        rows += [(100001, "a", None, 25.01, 121.51), (100002, "a", base, None, None), (100003, "a", base, 0.0, 0.0),
                 (100004, "a", base, 121.51, 25.01), (100005, "a", base, float("nan"), 121.51),
                 (100006, "b", base, 25.02, 121.52), (100007, "b", base, 25.02, 121.52),
                 (100008, "b", base, 25.02, 121.52)]
    return _incidents(spark, [(i, c, t.isoformat(sep=" ") if t else None, la, lo) for i, c, t, la, lo in rows]), rows


def _brute_pairs(rows, t_s, r_km):
    ok = [r for r in rows if r[2] is not None and r[3] is not None and r[4] is not None
          and not math.isnan(r[3]) and -90 <= r[3] <= 90 and -180 <= r[4] <= 180 and not (r[3] == 0 and r[4] == 0)]
    out = set()
    for a, b in itertools.combinations(ok, 2):
        la1, lo1, la2, lo2 = map(math.radians, (a[3], a[4], b[3], b[4]))
        h = math.sin((la1 - la2) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo1 - lo2) / 2) ** 2
        d = 2 * math.asin(min(1.0, math.sqrt(h))) * 6378.137
        if abs((a[2] - b[2]).total_seconds()) < t_s and d < r_km:
            out.add((min(a[0], b[0]), max(a[0], b[0])))
    return out


def test_grid_join_equals_brute_force(spark):
    df, rows = _random_incidents(spark, 300, 5)
    for t_s, r_km in [(86400, 1.0), (3600, 0.3), (86400 * 3, 2.5)]:
        got = {(r.id_a, r.id_b) for r in near_pairs(df, t_s, r_km).collect()}
        assert got == _brute_pairs(rows, t_s, r_km)


def _cliques_brute(pairs, ids):
    adj = {i: set() for i in ids}
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    out = set()

    def grow(cur, cand):
        for v in sorted(cand):
            nxt = cur + (v,)
            if len(nxt) >= 2:
                out.add(nxt)
            grow(nxt, {w for w in cand if w > v and w in adj[v]})
    grow((), set(ids))
    return out


def test_patterns_equal_brute_force_and_laws(spark):
    df, rows = _random_incidents(spark, 150, 11)
    pairs = _brute_pairs(rows, 86400, 1.0)
    expected = _cliques_brute(pairs, {r[0] for r in rows})
    pats = mine_patterns(spark, df, _run_dir(), 86400, 1.0)
    got = {tuple(r.ids) for r in pats.collect()}
    assert got == expected
    for p in got:
        for k in range(2, len(p)):
            assert all(sub in got for sub in itertools.combinations(p, k))
    bigger = {tuple(r.ids) for r in mine_patterns(spark, df, _run_dir(), 2 * 86400, 1.5).collect()}
    assert got <= bigger
    maximal = {tuple(r.ids) for r in maximal_only(pats).collect()}
    assert maximal == {p for p in got if not any(set(p) < set(q) for q in got)}


def test_resume_after_stop(spark):
    df, _ = _random_incidents(spark, 150, 11, odd=False)
    run = _run_dir()
    first = {tuple(r.ids) for r in mine_patterns(spark, df, run, 86400, 1.0, max_size=2).collect()}
    assert {len(p) for p in first} == {2}
    sizes_before = sorted(m.size for m in read_manifest(spark, run) if m.stage == "level")
    full = {tuple(r.ids) for r in mine_patterns(spark, df, run, 86400, 1.0).collect()}
    levels = [m.size for m in read_manifest(spark, run) if m.stage == "level"]
    assert sizes_before == [2] and levels.count(2) == 1
    assert full == {tuple(r.ids) for r in mine_patterns(spark, df, _run_dir(), 86400, 1.0).collect()}
    with pytest.raises(ValueError):
        mine_patterns(spark, df, run, 3600, 1.0)


def test_incremental_refresh_adds_exactly_the_new_patterns(spark):
    df, rows = _random_incidents(spark, 200, 3)
    old, new = df.where("incident_id % 3 <> 0"), df.where("incident_id % 3 = 0")
    store = _run_dir()
    before = {tuple(r.ids) for r in mine_patterns(spark, old, store, 86400, 1.0).collect()}
    added = {tuple(r.ids) for r in refresh_patterns(spark, store, old, new, "b1", 86400, 1.0).collect()}
    refresh_patterns(spark, store, old, new, "b1", 86400, 1.0)
    full = {tuple(r.ids) for r in mine_patterns(spark, df, _run_dir(), 86400, 1.0).collect()}
    assert before | added == full and not (before & added)
    assert sorted(tuple(r.ids) for r in stored_patterns(spark, store).collect()) == sorted(full)


def test_hot_address_matches_brute_force(spark):
    rnd = random.Random(9)
    # An invented address reported every few hours for a month, among scattered incidents.
    hot = [(500000 + i, "a", dt.datetime(2015, 1, 1) + dt.timedelta(hours=7 * i), 25.01, 121.51) for i in range(100)]
    rest = [(i, "b", dt.datetime(2015, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 30 * 86400)),
             25.0 + rnd.random() * 0.03, 121.5 + rnd.random() * 0.03) for i in range(200)]
    rows = hot + rest
    df = _incidents(spark, [(i, c, t.isoformat(sep=" "), la, lo) for i, c, t, la, lo in rows])
    got = {(r.id_a, r.id_b) for r in near_pairs(df, 86400, 1.0).collect()}
    assert got == _brute_pairs(rows, 86400, 1.0)
    pats = {tuple(r.ids) for r in mine_patterns(spark, df, _run_dir(), 86400, 1.0).collect()}
    assert pats == _cliques_brute(got, {r[0] for r in rows})


def test_hot_cells_are_dealt_to_many_tasks_without_changing_pairs(spark, monkeypatch):
    rng = random.Random(3)
    start = dt.datetime(2015, 1, 1)
    rows = [(i, "car", (start + dt.timedelta(minutes=rng.randrange(2 * 1440))).isoformat(), 25.05, 121.5 + rng.choice([0, 0, 0, .004, .02]))
            for i in range(400)] + EDGE_ROWS[4:8]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)]
    incidents = _incidents(spark, rows)
    whole = {tuple(r) for r in near_pairs(incidents).collect()}
    for most_broadcast in (10_000, 0):
        monkeypatch.setattr(proximity, "HOT_CELL_ROWS", 40)
        monkeypatch.setattr(proximity, "BROADCAST_CELLS", most_broadcast)
        found = near_pairs(incidents).collect()
        assert len(found) == len(whole) and {tuple(r) for r in found} == whole
    points = proximity.usable_points(incidents)
    cells = points.select("id", F.lit(1).alias("cell"))
    dealt = proximity._dealt(cells, proximity._hot_cells(cells, ["cell"]), ["cell"], "own", "other")
    sizes = [r["count"] for r in dealt.groupBy("cell", "own", "other").count().collect()]
    assert len(sizes) == 11 ** 2 and max(sizes) < 80
