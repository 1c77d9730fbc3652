"""Updating stored patterns when new incidents arrive, without mining everything again.

New incidents can only add patterns that contain at least one of them; old
patterns never change. To list exactly those, vertex ids are re-keyed so
that every new incident sorts before every old one (old ids get 2^62
added). Cliques grow in ascending key order from their smallest member, so
seeding the growth with new incidents only yields precisely the cliques
that hold a new incident, each once, and nothing else is enumerated.

The graph needed is small: the pairs that touch a new incident, plus the
stored pairs between old incidents that are neighbours of a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.operators.proximity import PAIR_SCHEMA, near_pairs_between, usable_points
from nearrepeat.plans.mining import grow_cliques, read_manifest, _record

OLD_KEY_OFFSET = 1 << 62


def cliques_with_new_members(spark: SparkSession, new_pts: DataFrame, old_pts: DataFrame, old_pairs: DataFrame,
                             work_dir: str, t_seconds: float, r_km: float,
                             cell_us: float | None = None) -> tuple[DataFrame, DataFrame]:
    """New near pairs and the patterns holding at least one new point.

    ``new_pts`` and ``old_pts`` are point tables (``id, t, lat, lng``) with
    no id in common; ``old_pairs`` are the near pairs among the old points.
    Returns ``(pairs, patterns)``, both written under ``work_dir``; cliques
    grow in a fresh folder there, as a stopped attempt may have had other rows. With
    ``cell_us`` the pairs are stored with ``tcell``, the time cell of their
    first member, sorted by it, so later readers can skip them by time.
    """
    pairs_path = f"{work_dir}/pairs"
    pairs = near_pairs_between(new_pts, old_pts, t_seconds, r_km, with_time=cell_us is not None)
    if cell_us is None:
        pairs.write.mode("overwrite").parquet(pairs_path)
    else:
        (pairs.withColumn("tcell", F.floor(F.col("t_a") / F.lit(float(cell_us)))).drop("t_a")
              .sortWithinPartitions("tcell").write.mode("overwrite").parquet(pairs_path))
    new_pairs = spark.read.schema(PAIR_SCHEMA).parquet(pairs_path).select("id_a", "id_b", "gap_s", "dist_km")
    new_ids = new_pts.select("id").distinct()
    ends = new_pairs.select(F.col("id_a").alias("id")).unionByName(new_pairs.select(F.col("id_b").alias("id")))
    touched_old = ends.distinct().join(new_ids, "id", "left_anti")
    old_edges = (old_pairs.select("id_a", "id_b")
                          .join(touched_old.withColumnRenamed("id", "id_a"), "id_a", "left_semi")
                          .join(touched_old.withColumnRenamed("id", "id_b"), "id_b", "left_semi"))
    edges = new_pairs.select("id_a", "id_b").unionByName(old_edges.select("id_a", "id_b"))
    flag = new_ids.withColumn("_new", F.lit(True))

    def key(c: str) -> F.Column:
        return F.when(F.col("_new_" + c), F.col(c)).otherwise(F.col(c) + F.lit(OLD_KEY_OFFSET))

    keyed = (edges.join(flag.withColumnRenamed("id", "id_a").withColumnRenamed("_new", "_new_id_a"), "id_a", "left")
                  .join(flag.withColumnRenamed("id", "id_b").withColumnRenamed("_new", "_new_id_b"), "id_b", "left")
                  .fillna(False, ["_new_id_a", "_new_id_b"])
                  .select(key("id_a").alias("id_a"), key("id_b").alias("id_b")))
    grown = grow_cliques(spark, keyed, f"{work_dir}/cliques-{uuid.uuid4().hex}",
                         seed_filter=F.col("id") < F.lit(OLD_KEY_OFFSET))
    plain = grown.select(F.array_sort(F.transform("ids", lambda x: x.bitwiseAND(F.lit(OLD_KEY_OFFSET - 1))))
                         .alias("ids"), "size")
    return new_pairs, plain


def refresh_patterns(spark: SparkSession, store_dir: str, old_incidents: DataFrame, new_incidents: DataFrame,
                     batch_id: str, t_seconds: float, r_km: float) -> DataFrame:
    """Adds to the pattern store at ``store_dir`` the patterns made possible by ``new_incidents``.

    The store was made by :func:`nearrepeat.plans.mining.mine_patterns`
    over ``old_incidents`` (same T and R). The batch's pairs and patterns go
    to ``store_dir/refresh/batch=<batch_id>``, and the batch is recorded in
    the store's manifest only once complete, so rerunning an interrupted
    batch overwrites its partial output and a recorded batch is skipped.
    Returns the batch's patterns (``ids, size``).
    """
    batch_dir = f"{store_dir}/refresh/batch={batch_id}"
    stage = f"refresh {batch_id}"
    if not any(m.stage == stage for m in read_manifest(spark, store_dir)):
        old_pts = usable_points(old_incidents)
        new_pts = usable_points(new_incidents)
        old_pairs = stored_pairs(spark, store_dir)
        _, patterns = cliques_with_new_members(spark, new_pts, old_pts, old_pairs, batch_dir, t_seconds, r_km)
        patterns.write.mode("overwrite").parquet(f"{batch_dir}/patterns")
        n = spark.read.parquet(f"{batch_dir}/patterns").count()
        _record(spark, store_dir, stage, None, n, None, float(t_seconds), float(r_km))
    return spark.read.schema("ids array<bigint>, size int").parquet(f"{batch_dir}/patterns")


def stored_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    """All near pairs of a store: the initial run's and those of every recorded batch."""
    batches = [m.stage.split(" ", 1)[1] for m in read_manifest(spark, store_dir) if m.stage.startswith("refresh ")]
    paths = [f"{store_dir}/pairs"] + [f"{store_dir}/refresh/batch={b}/pairs" for b in batches]
    return spark.read.schema(PAIR_SCHEMA).parquet(*paths)


def stored_patterns(spark: SparkSession, store_dir: str) -> DataFrame:
    """All patterns of a store: the initial run's and those of every recorded batch."""
    from nearrepeat.plans.mining import read_patterns
    manifest = read_manifest(spark, store_dir)
    out = read_patterns(spark, store_dir, manifest)
    batches = [m.stage.split(" ", 1)[1] for m in manifest if m.stage.startswith("refresh ")]
    if batches:
        paths = [f"{store_dir}/refresh/batch={b}/patterns" for b in batches]
        out = out.unionByName(spark.read.schema("ids array<bigint>, size int").parquet(*paths))
    return out
