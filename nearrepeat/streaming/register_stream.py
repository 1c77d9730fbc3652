"""Structured Streaming jobs over the incident register and the citizen tip feed.

Sources are folders of parquet files that grow as reports arrive; each
micro-batch takes the next file, or the next few. Sinks are ``foreachBatch`` functions that
write a micro-batch's output to its own folder (``batch=<id>``) and record
the batch in a manifest only when it is complete. A batch replayed after a
restart overwrites its own folder, and readers only read recorded batches,
so nothing is lost or written twice. Stream progress itself is kept in the
query's checkpoint folder.

Near pairs and patterns keep the points and pairs already seen with their
time cell (four times T wide), sorted by it, so the pushed-down cell filter
lets the parquet reader skip row groups a batch cannot reach: a point more
than one cell away cannot pair with the batch.
"""

from __future__ import annotations

from collections.abc import Callable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearrepeat.functions.geo import MICROS_PER_SECOND
from nearrepeat.operators.proximity import PAIR_SCHEMA, near_pairs_between, usable_points
from nearrepeat.operators.shapes import coordinates_normalize
from nearrepeat.plans.incremental import cliques_with_new_members
from nearrepeat.plans.mining import _record, read_manifest

REGISTER_SCHEMA = ("incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double, "
                   "address string, district_id bigint, station_id bigint, reported_at timestamp_ntz, case_id bigint")
TIPS_SCHEMA = ("tip_id bigint, submitted_at timestamp_ntz, channel string, location_text string, gps array<double>, "
               "pin struct<lat:double,lng:double>, xy struct<x:double,y:double>, category_hint string, "
               "incident_ref bigint, description string")
POINT_SCHEMA = "id bigint, t bigint, lat double, lng double, tcell bigint"


def read_feed(spark: SparkSession, feed_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over a folder of parquet files, taking ``files_per_batch`` new files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)


def _recorded_batches(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(m.stage.split(" ")[1]) for m in read_manifest(spark, store) if m.stage.startswith("batch "))


def _history(spark: SparkSession, store: str, part: str, schema: str, batches: list[int]) -> DataFrame:
    """One kind of output (``points``, ``pairs``, ``patterns``) of the recorded batches, read in one scan.

    The folder glob is resolved once and ``batch`` becomes a partition
    column, so the plan does not grow with the number of batches and
    folders of unrecorded (interrupted) batches are pruned away.
    """
    if not batches:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema + ", batch bigint").option("basePath", f"{store}/batches")
                 .parquet(f"{store}/batches/batch=*/{part}")
                 .where(F.col("batch").isin(batches)).drop("batch"))


class NearRepeatSink:
    """``foreachBatch`` sink that keeps near pairs, and optionally patterns, current.

    For each micro-batch: its usable points are stored, pairs with earlier
    points (any time apart in arrival, so late reports still pair) and
    within the batch are found with the grid join, and with ``patterns``
    the cliques holding a new point are grown.
    """

    def __init__(self, store: str, t_seconds: float, r_km: float, patterns: bool = False):
        self.store, self.t, self.r, self.patterns = store, float(t_seconds), float(r_km), patterns
        self.cell_us = 4.0 * self.t * MICROS_PER_SECOND

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _recorded_batches(spark, self.store)
        if batch_id in done:
            return
        bdir = f"{self.store}/batches/batch={batch_id}"
        cell = F.floor(F.col("t") / F.lit(self.cell_us))
        (usable_points(batch).withColumn("tcell", cell).sortWithinPartitions("tcell")
            .write.mode("overwrite").parquet(f"{bdir}/points"))
        new = spark.read.schema(POINT_SCHEMA).parquet(f"{bdir}/points")
        cells = [r.tcell for r in new.select("tcell").distinct().collect()]
        reach = sorted({c + d for c in cells for d in (-1, 0, 1)})
        old = _history(spark, self.store, "points", POINT_SCHEMA, done).where(F.col("tcell").isin(reach))
        new_p, old_p = new.drop("tcell"), old.drop("tcell")
        if self.patterns:
            old_pairs = (_history(spark, self.store, "pairs", PAIR_SCHEMA + ", tcell bigint", done)
                         .where(F.col("tcell").isin(reach)).drop("tcell"))
            _, pats = cliques_with_new_members(spark, new_p, old_p, old_pairs, bdir, self.t, self.r, self.cell_us)
            pats.write.mode("overwrite").parquet(f"{bdir}/patterns")
        else:
            (near_pairs_between(new_p, old_p, self.t, self.r, with_time=True)
                .withColumn("tcell", F.floor(F.col("t_a") / F.lit(self.cell_us))).drop("t_a")
                .sortWithinPartitions("tcell").write.mode("overwrite").parquet(f"{bdir}/pairs"))
        _record(spark, self.store, f"batch {batch_id}", None, 0, None, self.t, self.r)


def start_near_repeat_stream(spark: SparkSession, feed_dir: str, store: str, checkpoint: str,
                             t_seconds: float, r_km: float, patterns: bool = False, files_per_batch: int = 1) -> StreamingQuery:
    """Starts the near-pair (or pattern) stream over a register feed; runs until the feed is drained."""
    stream = read_feed(spark, feed_dir, REGISTER_SCHEMA, files_per_batch)
    return (stream.writeStream.foreachBatch(NearRepeatSink(store, t_seconds, r_km, patterns))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_pairs(spark: SparkSession, store: str) -> DataFrame:
    """All near pairs written by recorded batches."""
    pairs = _history(spark, store, "pairs", PAIR_SCHEMA + ", tcell bigint", _recorded_batches(spark, store))
    return pairs.select("id_a", "id_b", "gap_s", "dist_km")


def stream_patterns(spark: SparkSession, store: str) -> DataFrame:
    """All patterns written by recorded batches."""
    return _history(spark, store, "patterns", "ids array<bigint>, size int", _recorded_batches(spark, store))


TAKEN_TIPS_SCHEMA = "tip_id bigint, submitted_at timestamp_ntz, channel string, lat double, lng double, batch_id bigint"


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per district and event day: ``district_id, day, n``."""
    rows = incidents.where(F.col("district_id").isNotNull() & F.col("occurred_at").isNotNull())
    return rows.groupBy("district_id", F.to_date("occurred_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))


class BatchFolderSink:
    """``foreachBatch`` sink writing each micro-batch to ``<out>/batch_id=<id>``, replacing a replayed batch."""

    def __init__(self, out: str, prepare: Callable[[DataFrame], DataFrame]):
        self.out, self.prepare = out, prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.prepare(batch).write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")


def start_daily_counts(spark: SparkSession, feed_dir: str, out: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Starts the daily count stream; each micro-batch writes the counts of its own rows.

    No state is kept between batches, so a report counts however late it is.
    """
    return (read_feed(spark, feed_dir, REGISTER_SCHEMA, files_per_batch).writeStream.foreachBatch(BatchFolderSink(out, daily_counts))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The count of every district and day so far: the sum over all batches."""
    parts = spark.read.schema("district_id bigint, day date, n bigint, batch_id bigint").parquet(out)
    return parts.groupBy("district_id", "day").agg(F.sum("n").alias("n"))


class TipSink:
    """``foreachBatch`` sink that takes each tip once, however late its copies come.

    Copies are identical, so a batch is compared only with stored tips of the
    same submission period, which file statistics find without a full read.
    """

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tips = (coordinates_normalize(batch).select("tip_id", "submitted_at", "channel", "lat", "lng")
                                            .dropDuplicates(["tip_id"]))
        period = batch.agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last")).first()
        if batch_id > 0 and period["first"] is not None:
            known = (batch.sparkSession.read.schema(TAKEN_TIPS_SCHEMA).parquet(self.out)
                     .where((F.col("batch_id") < batch_id) & F.col("submitted_at").between(F.lit(period["first"]), F.lit(period["last"]))))
            tips = tips.join(known.select("tip_id"), "tip_id", "left_anti")
        tips.write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")


def start_tip_intake(spark: SparkSession, feed_dir: str, out: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Starts the tip intake stream into ``out``."""
    return (read_feed(spark, feed_dir, TIPS_SCHEMA, files_per_batch).writeStream.foreachBatch(TipSink(out))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def taken_tips(spark: SparkSession, out: str) -> DataFrame:
    """The tip table: one row per tip id, whichever batch took it in."""
    return spark.read.schema(TAKEN_TIPS_SCHEMA).parquet(out).dropDuplicates(["tip_id"]).drop("batch_id")
