"""The nightly job: uploads go into the register, and the stored patterns follow.

Two tables live in a store folder, each in numbered versions of which the last
published one is live: ``register`` and ``patterns``. A version of the patterns
has the name of the register version that it was found in. So after a stop
between the two, the next run sees that the patterns are behind, and brings
them up to the live register from whichever version they are at.

Only incidents whose time or position changed can make or break a pattern. The
pairs and patterns without such an incident are taken over as they are; the
others are found anew around the changed incidents alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.operators.cliques import PATTERN_SCHEMA
from nearrepeat.operators.components import stored
from nearrepeat.operators.proximity import usable_points
from nearrepeat.plans import intake
from nearrepeat.plans.incremental import cliques_with_new_members
from nearrepeat.plans.mining import mine_patterns, read_pairs
from nearrepeat.session import new_run_dir

CHANGE_SCHEMA = PATTERN_SCHEMA + ", change string"


def start_store(spark: SparkSession, incidents: DataFrame, store: str, t_seconds: float = 86400, r_km: float = 1.0) -> None:
    """Create a store from an incident table, with the patterns in it."""
    intake.start_register(spark, incidents, f"{store}/register")
    run = new_run_dir(spark, "first-patterns")
    patterns = mine_patterns(spark, intake.read_current_register(spark, f"{store}/register"), run, t_seconds, r_km)
    _publish_patterns(spark, store, patterns, read_pairs(spark, run).select("id_a", "id_b"))


def live_patterns(spark: SparkSession, store: str) -> DataFrame:
    """The stored patterns: ``ids, size``."""
    return spark.read.schema(PATTERN_SCHEMA).parquet(f"{_live_folder(spark, store)}/patterns")


def _live_folder(spark: SparkSession, store: str) -> str:
    return f"{store}/patterns/v={intake.live_version(spark, f'{store}/patterns').version}"


def _publish_patterns(spark: SparkSession, store: str, patterns: DataFrame, pairs: DataFrame) -> None:
    """Write a version of the patterns for the live register, then make it the live one."""
    version = intake.live_version(spark, f"{store}/register").version
    patterns.write.mode("overwrite").parquet(f"{store}/patterns/v={version}/patterns")
    pairs.write.mode("overwrite").parquet(f"{store}/patterns/v={version}/pairs")
    intake.publish(spark, f"{store}/patterns", version)


def update_patterns(spark: SparkSession, store: str, t_seconds: float = 86400, r_km: float = 1.0) -> DataFrame:
    """Bring the stored patterns up to the live register; returns ``ids, size, change``.

    ``change`` is ``added`` for a pattern that now holds and didn't before, and
    ``removed`` for one that no longer does. Patterns compare by their ids.
    Limits must be those that the store was started with.
    """
    folder, work = _live_folder(spark, store), new_run_dir(spark, "nightly")
    then = usable_points(intake.read_register(spark, f"{store}/register", folder.rsplit("v=", 1)[1]))
    now = usable_points(intake.read_current_register(spark, f"{store}/register"))
    place = lambda side: F.struct(f"{side}.t", f"{side}.lat", f"{side}.lng")
    changed = stored(spark, then.alias("a").join(now.alias("b"), F.col("a.id") == F.col("b.id"), "full").where(
        F.col("a.id").isNull() | F.col("b.id").isNull() | (place("a") != place("b"))).select(F.coalesce("a.id", "b.id").alias("id")), f"{work}/changed")
    if changed.isEmpty():
        return spark.createDataFrame([], CHANGE_SCHEMA)

    pairs = spark.read.schema("id_a bigint, id_b bigint").parquet(f"{folder}/pairs")
    for end in ("id_a", "id_b"):
        pairs = pairs.join(changed.withColumnRenamed("id", end), end, "left_anti")
    kept_pairs = stored(spark, pairs.select("id_a", "id_b"), f"{work}/kept-pairs")
    new_pairs, found = cliques_with_new_members(spark, now.join(changed, "id", "left_semi"), now.join(changed, "id", "left_anti"),
                                                kept_pairs, work, t_seconds, r_km)
    old = live_patterns(spark, store)
    broken = old.select("ids", "size", F.explode("ids").alias("id")).join(changed, "id", "left_semi").select("ids", "size").distinct()
    both = found.withColumn("side", F.lit(1)).union(broken.withColumn("side", F.lit(-1)))
    told = both.groupBy("ids", "size").agg(F.sum("side").alias("side")).where("side <> 0")
    changes = stored(spark, told.select("ids", "size", F.when(F.col("side") > 0, "added").otherwise("removed").alias("change")), f"{work}/changes")

    after = old.join(changes.where("change = 'removed'").select("ids"), "ids", "left_anti").unionByName(changes.where("change = 'added'").drop("change"))
    _publish_patterns(spark, store, after, kept_pairs.unionByName(new_pairs.select("id_a", "id_b")))
    return changes


def nightly_update(spark: SparkSession, store: str, files: DataFrame, t_seconds: float = 86400, r_km: float = 1.0) -> DataFrame:
    """Take in report files, merge them into the register, and update the patterns.

    Invalid records are quarantined in ``store/intake``. Taking in the same
    files again changes neither table. Returns the changed patterns.
    """
    intake.upsert_register_table(spark, f"{store}/register", files, f"{store}/intake")
    return update_patterns(spark, store, t_seconds, r_km)
