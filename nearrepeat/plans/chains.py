"""Chains of near repeats: everything that a succession of near pairs connects.

A pattern asks that all its incidents are near each other. A chain follows a
series as it moves on: from each incident to those near it, from these to the
next, over any number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.operators.components import components, stored
from nearrepeat.operators.proximity import near_pairs


def near_repeat_chains(spark: SparkSession, incidents: DataFrame, run_dir: str, t_seconds: float = 86400,
                       r_km: float = 1.0) -> DataFrame:
    """The chain of each incident that is near at least one other.

    Returns ``incident_id``, ``chain_id`` (the smallest incident of the chain)
    and ``chain_size``. The pairs and every step of the search are written to
    ``run_dir``, a fresh folder.
    """
    pairs = near_pairs(incidents, t_seconds, r_km).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    found = stored(spark, components(spark, pairs, f"{run_dir}/search"), f"{run_dir}/members")
    sizes = found.groupBy("component").agg(F.count("*").alias("chain_size"))
    return found.join(sizes, "component").select(F.col("node").alias("incident_id"), F.col("component").alias("chain_id"), "chain_size")
