"""Clique counts and maximal cliques against a plain search on random graphs made up here."""

import random
from itertools import combinations
from math import comb

import pytest

from nearrepeat.operators.neighbourhoods import clique_counts, maximal_cliques, near_clique_counts
from nearrepeat.operators.proximity import near_pairs_of_points


def all_cliques(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found, level = set(), [((v,), near[v]) for v in near]
    while level:
        level = [((*c, v), rest & near[v]) for c, rest in level for v in rest if v > c[-1]]
        found |= {c for c, _ in level}
    return found


@pytest.mark.parametrize("vertices, links", [(12, 45), (40, 200), (60, 90), (5, 0)])
def test_counts_and_maximal_cliques_equal_a_listing(spark, vertices, links):
    rng = random.Random(vertices)
    pairs = [(rng.randrange(vertices), rng.randrange(vertices)) for _ in range(links)]
    pairs += [(0, 99 + k) for k in range(20)] if links else []  # a hub
    cliques = all_cliques(pairs)
    edges = spark.createDataFrame(pairs, "id_a long, id_b long").repartition(3)
    sizes = [len(c) for c in cliques]
    assert {r["size"]: int(r.n) for r in clique_counts(edges).collect()} == {s: sizes.count(s) for s in sizes}
    larger = {part for c in cliques for part in combinations(c, len(c) - 1)}
    got = maximal_cliques(edges).collect()
    assert sorted(tuple(r.ids) for r in got) == sorted(cliques - larger) and all(r["size"] == len(r.ids) for r in got)


def test_a_large_group_is_counted_and_found_at_once(spark):
    edges = spark.createDataFrame([(a, b) for a, b in combinations(range(130), 2) if b < 30 or a >= 30], "id_a long, id_b long")
    counts = {r["size"]: int(r.n) for r in clique_counts(edges).collect()}
    assert counts == {k: comb(30, k) + comb(100, k) for k in range(2, 101)}
    assert sum(comb(30, k) for k in range(2, 31)) == 2 ** 30 - 31
    assert sorted(r["size"] for r in maximal_cliques(edges).collect()) == [30, 100]


def test_counts_of_near_points_are_those_of_their_pairs(spark):
    rng = random.Random(3)  # made up: crowded spots some km apart, over 300 days, and rows that come twice
    rows = [(i, int((rng.randrange(300) + rng.random()) * 86_400_000_000), 25 + rng.randrange(12) / 40 + rng.random() / 90, 121 + rng.random() / 90)
            for i in range(1500)]
    points = spark.createDataFrame(rows + rows[:200], "id long, t long, lat double, lng double")
    limits = [(1, 86400.0 * 3, 0.9), (2, 86400.0, 0.3), (3, 86400.5 * 9, 1.2)]
    got = {(r.p, r["size"]): int(r.n) for r in near_clique_counts(points, limits).collect()}
    want = {(p, r["size"]): int(r.n) for p, t, r_km in limits for r in clique_counts(near_pairs_of_points(points, points, t, r_km)).collect()}
    assert got == want and max(size for _, size in got) > 4
