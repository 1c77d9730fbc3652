"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to the shared folder and read them back: lost executors cost no earlier step."""
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for the nodes of links (a, b): the smallest node that each can reach.

    Distributed union-find by alternating star steps: every node hangs its
    larger neighbours, then its smaller ones, on the smallest node it knows,
    until the stars no longer change. Each round is written to ``folder``, and
    the number of rounds grows with the logarithm of the longest path.
    """
    def star(near: DataFrame, larger: bool) -> DataFrame:
        least = near.groupBy("a").agg(F.min("b").alias("m"))
        met = near.join(least.withColumn("m", F.least("m", "a")), "a")
        met = met.where("b > a") if larger else met
        hung = met.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return hung if larger else hung.union(least.select("a", F.col("m").alias("b")))

    state = lambda d: tuple(d.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first())
    stars = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links")
    before, step = state(stars), 0
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        hung = star(both, True).where("a <> b").distinct()
        hung = star(hung, False).where("a <> b").distinct()
        stars = stored(spark, hung, f"{folder}/stars-{step}")
        now = state(stars)
        if now == before:
            break
        before, step = now, step + 1
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
