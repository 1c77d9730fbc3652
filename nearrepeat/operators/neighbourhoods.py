"""Counts of all cliques, and the maximal ones, without listing every clique.

A group of forty mutually close incidents has a million million sub-groups, but
its forty members fit on a page. So each vertex gets the small graph around it,
by joins, and a task searches that graph alone. Where the graph is that of near points,
the points themselves are brought together instead, which moves far less. Vertices are ordered by their
number of neighbours: every clique belongs to its first vertex, whose later
neighbours are then few even beside a hub.

Both searches branch around a pivot, the vertex joined to most of the rest. For
counting, what the pivot is joined to needs no branches of its own: a branch that
ends with h fixed and p free vertices stands for every choice among the free
ones, so sizes are counted by binomial coefficients.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.functions.geo import MICROS_PER_SECOND
from nearrepeat.operators.cliques import PATTERN_SCHEMA, normalize_edges
from nearrepeat.operators.gathering import apart, close_pairs, gathered, positions

#: Length of the cells in which near points are brought together, in times of the largest limit.
TIME_REACHES = 64


def surroundings(edges: DataFrame, keys: tuple[str, ...] = (), earlier: bool = False) -> DataFrame:
    """``keys, id, around``: each vertex with its later neighbours and who is joined to whom.

    ``around`` holds structs of a neighbour ``other``, whether it is ``later``, and those later
    neighbours of the vertex that it is joined to and that come after it. With ``earlier``, the
    earlier neighbours that are joined to a later one are there too.
    """
    edges = normalize_edges(edges, keys=keys)
    ends = edges.select(*keys, F.explode(F.array("id_a", "id_b")).alias("id")).groupBy(*keys, "id").agg(F.count("*").alias("degree"))
    place = lambda c: ends.select(*keys, F.col("id").alias(c), F.struct("degree", "id").alias(f"{c}_place"))
    ordered = edges.join(place("id_a"), [*keys, "id_a"]).join(place("id_b"), [*keys, "id_b"])
    first = F.col("id_a_place") < F.col("id_b_place")
    ordered = ordered.select(*keys, F.when(first, F.col("id_a")).otherwise(F.col("id_b")).alias("a"), F.when(first, F.col("id_b")).otherwise(F.col("id_a")).alias("b"))
    later = ordered.groupBy(*keys, "a").agg(F.collect_list("b").alias("later"))
    none = F.array().cast("array<bigint>")
    both = (ordered.join(later, [*keys, "a"]).join(later.select(*keys, F.col("a").alias("b"), F.col("later").alias("b_later")), [*keys, "b"], "left")
            .select(*keys, "a", "b", F.coalesce(F.array_intersect("later", "b_later"), none).alias("joined")))
    told = both.select(*keys, F.col("a").alias("id"), F.struct(F.col("b").alias("other"), F.lit(True).alias("later"), "joined").alias("near"))
    if earlier:
        told = told.union(both.where(F.size("joined") > 0).select(
            *keys, F.col("b").alias("id"), F.struct(F.col("a").alias("other"), F.lit(False).alias("later"), "joined").alias("near")))
    return told.groupBy(*keys, "id").agg(F.collect_list("near").alias("around"))


def masks(around: list[dict]) -> tuple[list[int], list[int], int]:
    """The neighbours' ids, for each a set of bits of those it is joined to, and the set of later ones."""
    ids = [n["other"] for n in around]
    place = {i: k for k, i in enumerate(ids)}
    joined, later = [0] * len(ids), 0
    for k, n in enumerate(around):
        later |= n["later"] << k
        for i in n["joined"]:
            joined[k] |= 1 << place[i]
            joined[place[i]] |= 1 << k
    return ids, joined, later


def members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def count_by_size(joined: list[int], vertices: int) -> dict[int, int]:
    """How many cliques of each size the vertices hold, the empty one included."""
    leaves: dict[tuple[int, int], int] = defaultdict(int)
    waiting = [(vertices, 0, 0)]
    while waiting:
        left, fixed, free = waiting.pop()
        if not left:
            leaves[fixed, free] += 1
            continue
        pivot = max(members(left), key=lambda v: (joined[v] & left).bit_count())
        waiting.append((left & joined[pivot], fixed, free + 1))
        rest = left & ~(1 << pivot)
        for v in members(rest & ~joined[pivot]):
            rest &= ~(1 << v)
            waiting.append((rest & joined[v], fixed + 1, free))
    counts: dict[int, int] = defaultdict(int)
    for (fixed, free), n in leaves.items():
        for k in range(free + 1):
            counts[fixed + k] += n * comb(free, k)
    return counts


def clique_counts(edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys, size, n``: how many cliques of two or more vertices an edge table has, by size.

    ``n`` is a decimal of 38 digits. ``keys`` are integer columns that keep separate graphs apart.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, ...], int] = defaultdict(int)
        for batch in batches:
            for *key, around in zip(*(batch.column(k).to_pylist() for k in keys), batch.column("around").to_pylist()):
                _, joined, later = masks(around)
                for size, n in count_by_size(joined, later).items():
                    if size:  # the vertex itself comes on top
                        found[*key, size + 1] += n
        yield pa.record_batch(count_columns(found, keys))

    return added_up(surroundings(edges, keys).mapInArrow(count, count_schema(keys)), keys)


def count_columns(found: dict[tuple[int, ...], int], keys: tuple[str, ...]) -> dict[str, pa.Array]:
    """Columns ``keys, size, n`` of counts by keys and size."""
    columns = {k: [f[i] for f in found] for i, k in enumerate([*keys, "size"])}
    types = [pa.int64()] * len(keys) + [pa.int32()]
    return {k: pa.array(v, t) for (k, v), t in zip(columns.items(), types)} | {"n": pa.array(map(Decimal, found.values()), pa.decimal128(38, 0))}


def count_schema(keys: tuple[str, ...]) -> str:
    return ", ".join([*(f"{k} long" for k in keys), "size int", "n decimal(38, 0)"])


def added_up(counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return counts.groupBy(*keys, "size").agg(F.sum("n").cast("decimal(38, 0)").alias("n"))


def rooted_counts(a: np.ndarray, b: np.ndarray, roots: int) -> dict[int, int]:
    """Cliques by size whose smallest vertex is below ``roots``, from the edges ``a < b`` of a small graph."""
    order = np.lexsort((b, a))
    starts = np.flatnonzero(np.diff(a[order], prepend=-1))
    later = dict(zip(a[order][starts].tolist(), (x.tolist() for x in np.split(b[order], starts[1:]))))
    after = {v: set(others) for v, others in later.items()}
    found: dict[int, int] = defaultdict(int)
    for v, others in later.items():
        if v >= roots:
            break
        place = {other: k for k, other in enumerate(others)}
        joined = [0] * len(others)
        for k, other in enumerate(others):
            for i in after.get(other, set()) & place.keys():
                joined[k] |= 1 << place[i]
                joined[place[i]] |= 1 << k
        if any(joined):
            for size, n in count_by_size(joined, (1 << len(others)) - 1).items():
                found[size + 1] += n
        else:
            found[2] += len(others)
    found.pop(1, None)
    return found


def near_clique_counts(points: DataFrame, limits: list[tuple[int, float, float]]) -> DataFrame:
    """``p, size, n``: how many groups of two or more points are mutually near, by size.

    ``points`` are ``id, t, lat, lng``, one row per id; rows that come twice count once. ``limits``
    are a number ``p`` with a time in seconds and a distance in km, under which two points are near.
    The result is that of ``clique_counts`` for the near pairs of all limits. A group is counted
    where its first members are at home, in the cell to which all the others come.
    """
    t_us, r_km = max(t for _, t, _ in limits) * MICROS_PER_SECOND, max(r for *_, r in limits)

    def count(group: pa.Table) -> pa.Table:
        columns = [group.column(c).to_numpy() for c in ("id", "t", "lat", "lng", "home")]
        order = np.lexsort(columns[:4])
        ids, t, lat, lng, home = (c[order] for c in columns)
        new = np.ones(len(ids), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in (ids, t, lat, lng)], axis=0)
        ids, t, lat, lng, home = (c[new] for c in (ids, t, lat, lng, home))
        a, b, km = (np.concatenate(c) for c in zip(*close_pairs(t, positions(lat, lng), t_us, r_km)))
        gap, other = np.abs(t[a] - t[b]), ids[a] != ids[b]
        found: dict[tuple[int, ...], int] = {}
        for p, seconds, reach in limits:
            near = other & (gap < seconds * MICROS_PER_SECOND) & (km < reach)
            ends = np.stack([a[near], b[near]])
            # Points at home come first, those with few neighbours before others.
            place = np.empty(len(t), np.int64)
            place[np.lexsort((np.bincount(ends.ravel(), minlength=len(t)), ~home))] = np.arange(len(t))
            ends = np.sort(place[ends], axis=0)
            found |= {(p, size): n for size, n in rooted_counts(*ends, int(home.sum())).items()}
        return pa.table(count_columns(found, ("p",)))

    cells = gathered(points.select("id", "t", "lat", "lng").where("id is not null"), r_km, t_us, TIME_REACHES * t_us)
    return added_up(apart(cells, "cell").groupBy("cell").applyInArrow(count, count_schema(("p",))), ("p",))


def maximal_sets(joined: list[int], later: int, earlier: int) -> Iterator[int]:
    """The maximal cliques among the later vertices that no earlier vertex could join."""
    waiting = [(0, later, earlier)]
    while waiting:
        chosen, left, out = waiting.pop()
        if not left:
            if not out:
                yield chosen
            continue
        pivot = max(members(left | out), key=lambda v: (joined[v] & left).bit_count())
        for v in members(left & ~joined[pivot]):
            waiting.append((chosen | 1 << v, left & joined[v], out & joined[v]))
            left &= ~(1 << v)
            out |= 1 << v


def maximal_cliques(edges: DataFrame) -> DataFrame:
    """``ids, size``: the cliques of an edge table that lie in no larger one, ids ascending."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, around in zip(batch.column("id").to_pylist(), batch.column("around").to_pylist()):
                ids, joined, later = masks(around)
                if later:
                    found = [sorted([own, *(ids[k] for k in members(m))]) for m in maximal_sets(joined, later, (1 << len(ids)) - 1 & ~later)]
                    yield pa.record_batch({"ids": pa.array(found, pa.list_(pa.int64())), "size": pa.array(map(len, found), pa.int32())})

    return surroundings(edges, earlier=True).mapInArrow(search, PATTERN_SCHEMA)
