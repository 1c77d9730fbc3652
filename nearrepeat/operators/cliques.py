"""Level-wise enumeration of all cliques of a graph.

A pattern is any set of two or more vertices that are pairwise joined, so
every sub-clique is listed too. Cliques are grown in ascending id order, so
each arises exactly once, from its sorted prefix.

Each row of a level carries ``cand``: the vertices greater than its last id
that are joined to every member. Growing a level explodes ``cand`` (each
element gives exactly one clique of the next size, so work follows the
output) and narrows the candidates by intersecting with the forward
neighbours of the added vertex, looked up with an equi-join on that vertex.
No step pairs rows within a group, and no vertex's neighbour list is ever
larger than its degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_SCHEMA = "ids array<bigint>, cand array<bigint>"
PATTERN_SCHEMA = "ids array<bigint>, size int"


def normalize_edges(edges: DataFrame, a: str = "id_a", b: str = "id_b", keys: tuple[str, ...] = ()) -> DataFrame:
    """Undirected edges as ``id_a < id_b``, self-loops and repeats removed.

    ``keys`` are extra columns (such as a parameter set) that keep separate
    graphs apart in one table.
    """
    return (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                 .select(*keys, F.least(a, b).alias("id_a"), F.greatest(a, b).alias("id_b"))
                 .dropDuplicates([*keys, "id_a", "id_b"]))


def forward_adjacency(edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``id, nbrs``: each vertex with its sorted neighbours of greater id.

    Edges must already be normalised (``id_a < id_b``, no repeats).
    """
    return (edges.groupBy(*keys, F.col("id_a").alias("id"))
                 .agg(F.array_sort(F.collect_list("id_b")).alias("nbrs")))


def seed_level(adjacency: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Single vertices with their forward neighbours: the level cliques grow from."""
    return adjacency.select(*keys, F.array("id").alias("ids"), F.col("nbrs").alias("cand"))


def grow_level(level: DataFrame, adjacency: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The cliques one vertex larger than those of ``level``.

    For a clique with candidates ``c1 < c2 < ...``, adding ``ci`` leaves
    ``{cj : j > i}`` intersected with the forward neighbours of ``ci`` as
    the new candidates. When nothing follows ``ci`` the new candidates are
    empty and no lookup is needed, so those rows skip the join.
    """
    ext = (level.where(F.size("cand") > 0)
                .select(*keys, "ids", "cand", F.posexplode("cand").alias("i", "v"))
                .select(*keys, F.concat("ids", F.array("v")).alias("ids"), "v",
                        F.slice("cand", F.col("i") + 2, F.size("cand") - F.col("i") - 1).alias("rest")))
    last = ext.where(F.size("rest") == 0).select(*keys, "ids", F.col("rest").alias("cand"))
    nbrs = adjacency.select(*keys, F.col("id").alias("v"), "nbrs")
    inner = (ext.where(F.size("rest") > 0)
                .join(nbrs, [*keys, "v"], "left")
                .select(*keys, "ids", F.coalesce(F.array_intersect("rest", "nbrs"),
                                                 F.array().cast("array<bigint>")).alias("cand")))
    return inner.unionByName(last)


def maximal_only(patterns: DataFrame) -> DataFrame:
    """Patterns that are not a proper subset of another pattern.

    A clique is maximal exactly when no clique one vertex larger contains
    it, and every clique one larger that contains it drops one member to
    give it. So each pattern of size ``k + 1`` emits its ``k + 1`` subsets
    of size ``k`` and an anti-join removes those; the work is linear in the
    patterns times their size.
    """
    subsets = (patterns.where(F.col("size") > 2)
                       .select("size", "ids", F.posexplode("ids").alias("drop_pos", "drop_id"))
                       .select((F.col("size") - 1).alias("size"),
                               F.filter("ids", lambda x: x != F.col("drop_id")).alias("ids")))
    return patterns.join(subsets, ["size", "ids"], "left_anti")
