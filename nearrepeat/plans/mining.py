"""The pattern-mining job: near pairs, then cliques grown one size at a time.

A run owns a folder (``run_dir``) on shared storage:

- ``pairs/``: the near pairs (``id_a, id_b, gap_s, dist_km``);
- ``adjacency/``: each vertex with its forward neighbours;
- ``patterns/size=k/``: the patterns of each size, with the candidates
  (``cand``) they can still grow by, which is all a restart needs;
- ``_manifest/``: one JSON row per completed stage with its row count and
  the parameters T and R, so the result records how it was made.

Every stage is written before the next reads it, which cuts the lineage:
a lost executor costs at most the stage in flight. Rerunning with the same
``run_dir`` skips completed stages and resumes from the last completed size
without repeating it. The driver only ever reads the manifest, whose length
is bounded by the number of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.operators.cliques import (
    LEVEL_SCHEMA,
    PATTERN_SCHEMA,
    forward_adjacency,
    grow_level,
    normalize_edges,
    seed_level,
)
from nearrepeat.operators.proximity import PAIR_SCHEMA, check_limits, near_pairs

MANIFEST_SCHEMA = "stage string, size int, n bigint, growable bigint, t_seconds double, r_km double, written_at timestamp"


def read_manifest(spark: SparkSession, run_dir: str) -> list:
    """Completed stages of a run (a handful of rows), or an empty list for a new run."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{run_dir}/_manifest").collect()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return []
        raise


def _record(spark: SparkSession, run_dir: str, stage: str, size: int | None, n: int, growable: int | None,
            t_seconds: float | None, r_km: float | None) -> None:
    """Appends one manifest row; built from literals in the JVM, written as one small JSON file."""
    row = spark.range(0, 1, 1, 1).select(
        F.lit(stage).alias("stage"), F.lit(size).cast("int").alias("size"), F.lit(n).cast("bigint").alias("n"),
        F.lit(growable).cast("bigint").alias("growable"), F.lit(t_seconds).cast("double").alias("t_seconds"),
        F.lit(r_km).cast("double").alias("r_km"), F.current_timestamp().alias("written_at"))
    row.write.mode("append").json(f"{run_dir}/_manifest")


def _check_params(manifest: list, t_seconds, r_km) -> None:
    for m in manifest:
        if (m.t_seconds, m.r_km) != (t_seconds, r_km):
            raise ValueError(f"run folder was made with T={m.t_seconds}, R={m.r_km}; "
                             f"asked for T={t_seconds}, R={r_km}")


def _key_names(key_schema: str) -> tuple[str, ...]:
    return tuple(part.split()[0] for part in key_schema.split(",") if part.strip())


def read_patterns(spark: SparkSession, run_dir: str, manifest: list | None = None, key_schema: str = "") -> DataFrame:
    """The written patterns of a run as ``[keys,] ids, size``; empty with the schema when there are none."""
    manifest = read_manifest(spark, run_dir) if manifest is None else manifest
    keys = _key_names(key_schema)
    prefix = key_schema + ", " if key_schema else ""
    if not any(m.stage == "level" and m.n > 0 for m in manifest):
        return spark.createDataFrame([], prefix + PATTERN_SCHEMA)
    return (spark.read.schema(prefix + LEVEL_SCHEMA + ", size int").parquet(f"{run_dir}/patterns")
                 .select(*keys, "ids", "size"))


def grow_cliques(spark: SparkSession, edges: DataFrame | None, run_dir: str, max_size: int | None = None,
                 t_seconds: float | None = None, r_km: float | None = None, key_schema: str = "",
                 seed_filter: Column | None = None) -> DataFrame:
    """All cliques of two or more vertices of an undirected edge table, written level by level.

    ``edges`` has ``id_a, id_b`` (and the ``key_schema`` columns, which keep
    separate graphs apart); it may be None when resuming a run whose
    adjacency is already written. Returns the patterns as ``[keys,] ids,
    size``. ``max_size`` stops growth after that size; the default grows
    until a size has no patterns. ``seed_filter``, a condition on ``id``,
    limits the vertices cliques may start from: as cliques grow in ascending
    id order, only cliques whose smallest member passes are produced.
    """
    manifest = read_manifest(spark, run_dir)
    _check_params(manifest, t_seconds, r_km)
    keys = _key_names(key_schema)
    prefix = key_schema + ", " if key_schema else ""
    adj_path = f"{run_dir}/adjacency"
    if not any(m.stage == "adjacency" for m in manifest):
        forward_adjacency(normalize_edges(edges, keys=keys), keys).write.mode("overwrite").parquet(adj_path)
        st = (spark.read.parquet(adj_path)
                   .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.size("nbrs")), F.lit(0)).alias("e")).first())
        n_adj, n_edges = st.n, st.e
        # For the adjacency stage, ``growable`` records the number of edges.
        _record(spark, run_dir, "adjacency", 1, n_adj, n_edges, t_seconds, r_km)
        manifest = read_manifest(spark, run_dir)
    adjacency = spark.read.schema(prefix + "id bigint, nbrs array<bigint>").parquet(adj_path)

    levels = {m.size: m for m in manifest if m.stage == "level"}
    k = max(levels) if levels else 1
    growable = levels[k].growable if levels else next(m.n for m in manifest if m.stage == "adjacency")
    while growable > 0 and (max_size is None or k < max_size):
        if k == 1:
            seeds = adjacency if seed_filter is None else adjacency.where(seed_filter)
            prev = seed_level(seeds, keys)
        else:
            prev = spark.read.schema(prefix + LEVEL_SCHEMA).parquet(f"{run_dir}/patterns/size={k}")
        k += 1
        path = f"{run_dir}/patterns/size={k}"
        grow_level(prev, adjacency, keys).write.mode("overwrite").parquet(path)
        stats = (spark.read.schema(prefix + LEVEL_SCHEMA).parquet(path)
                      .agg(F.count(F.lit(1)).alias("n"),
                           F.coalesce(F.sum((F.size("cand") > 0).cast("long")), F.lit(0)).alias("g"))
                      .first())
        growable = stats.g
        _record(spark, run_dir, "level", k, stats.n, growable, t_seconds, r_km)
    return read_patterns(spark, run_dir, key_schema=key_schema)


def mine_patterns(spark: SparkSession, incidents: DataFrame, run_dir: str, t_seconds: float = 86400,
                  r_km: float = 1.0, max_size: int | None = None, id_col: str = "incident_id",
                  ts_col: str = "occurred_at") -> DataFrame:
    """Every set of two or more incidents pairwise within ``t_seconds`` and ``r_km``.

    Writes the run folder described in the module docstring and returns the
    patterns (``ids`` ascending, ``size``) read back from it. Calling it
    again on the same ``run_dir`` resumes where a stopped run left off.
    """
    check_limits(t_seconds, r_km)
    t_seconds, r_km = float(t_seconds), float(r_km)
    manifest = read_manifest(spark, run_dir)
    _check_params(manifest, t_seconds, r_km)
    pairs_path = f"{run_dir}/pairs"
    if not any(m.stage == "pairs" for m in manifest):
        near_pairs(incidents, t_seconds, r_km, id_col, ts_col).write.mode("overwrite").parquet(pairs_path)
        n = spark.read.parquet(pairs_path).count()
        _record(spark, run_dir, "pairs", None, n, None, t_seconds, r_km)
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(pairs_path)
    return grow_cliques(spark, pairs.select("id_a", "id_b"), run_dir, max_size, t_seconds, r_km)


def read_pairs(spark: SparkSession, run_dir: str) -> DataFrame:
    """The near pairs written by :func:`mine_patterns`."""
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{run_dir}/pairs")


# DuckDB statement of all patterns at one day and one kilometre: cliques
# listed recursively from each vertex's forward neighbours.
def _patterns_cte() -> str:
    from nearrepeat.operators.proximity import NEAR_PAIRS_CTE_SQL
    return "WITH RECURSIVE " + NEAR_PAIRS_CTE_SQL + """,
adj AS (SELECT id_a AS id, list(id_b ORDER BY id_b) AS nbrs FROM pairs GROUP BY id_a),
grown(ids, cand) AS (
  SELECT [id], nbrs FROM adj
  UNION ALL
  SELECT list_append(x.ids, x.v), list_intersect(x.cand, coalesce(adj.nbrs, []))
  FROM (SELECT ids, cand, unnest(cand) AS v FROM grown) x LEFT JOIN adj ON adj.id = x.v),
patterns AS (SELECT list_sort(ids) AS ids, CAST(len(ids) AS INTEGER) AS size FROM grown WHERE len(ids) > 1)"""


PATTERNS_CTE_SQL = _patterns_cte()
MINED_PATTERNS_SQL = PATTERNS_CTE_SQL + "\nSELECT ids, size FROM patterns"
