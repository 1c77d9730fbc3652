"""Upload intake: parse report files, quarantine bad records, merge into the register, mine.

Intake table layout (one folder, partitioned by ``kind``):

- ``kind=valid``: typed records;
- ``kind=quarantine``: invalid records with their raw text and reason;
- ``kind=file``: one row per file taken in, with its station and time of
  receipt, the ledger that makes intake idempotent.

All three kinds of one batch are written by one Spark job, so a batch is
either wholly in the table or not at all, and files already in the ledger
are skipped: taking in the same files again adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.operators.components import stored
from nearrepeat.session import new_run_dir
from nearrepeat.sources.report_csv import INTAKE_COLUMNS, checked_records
from nearrepeat.sources.pattern_files import write_sectioned
from nearrepeat.plans.mining import mine_patterns

INTAKE_SCHEMA = ("file_id bigint, record_no int, incident_id bigint, category string, occurred_at timestamp_ntz, "
                 "lat double, lng double, raw string, reason string, station_id bigint, "
                 "received_at timestamp_ntz, kind string")
REGISTER_COLUMNS = ("incident_id", "category", "occurred_at", "lat", "lng", "address", "district_id",
                    "station_id", "reported_at", "case_id", "source")
# What orders the records of one report number: the largest is the one in force.
UPLOAD_KEY = "struct<received_at: timestamp_ntz, file_id: bigint, record_no: int>"
REGISTER_SCHEMA = ("incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double, address string, "
                   "district_id bigint, station_id bigint, reported_at timestamp_ntz, case_id bigint, source string, "
                   "upload_key " + UPLOAD_KEY)
#: Rows in a bucket of the register, about; a bucket holds a range of report numbers.
BUCKET_ROWS = 2_000_000
BUCKET_SCHEMA = "bucket bigint, width bigint, written string"


def _read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return read()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise


def intake_files(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Takes new report files into the intake table at ``table``; returns the valid records in it.

    Files whose ``file_id`` is already in the ledger are skipped.
    """
    existing = _read_if_there(lambda: spark.read.schema(INTAKE_SCHEMA).parquet(table))
    new = files
    if existing is not None:
        done = existing.where(F.col("kind") == "file").select("file_id")
        new = files.join(done, "file_id", "left_anti")
    records = checked_records(new).withColumn("kind", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    ledger = new.select("file_id", "station_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"),
                        F.lit("file").alias("kind"))
    batch = records.unionByName(ledger, allowMissingColumns=True)
    batch.write.mode("append").partitionBy("kind").parquet(table)
    return valid_records(spark, table)


def valid_records(spark: SparkSession, table: str) -> DataFrame:
    """The valid records of the intake table."""
    return spark.read.schema(INTAKE_SCHEMA).parquet(table).where(F.col("kind") == "valid").select(*INTAKE_COLUMNS)


def quarantined_records(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined records of the intake table: ``file_id, record_no, raw, reason``."""
    return (spark.read.schema(INTAKE_SCHEMA).parquet(table).where(F.col("kind") == "quarantine")
                 .select("file_id", "record_no", "raw", "reason"))


def taken_files(spark: SparkSession, table: str) -> DataFrame:
    """The files in the intake table's ledger: ``file_id, station_id, received_at``."""
    return (spark.read.schema(INTAKE_SCHEMA).parquet(table).where(F.col("kind") == "file")
                 .select("file_id", "station_id", "received_at"))


def latest_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """The winning record per report number: latest file received, then larger file id, then record.

    The winner is the ``max`` of a struct led by the ordering keys, a plain
    aggregate, so a report number re-sent many times is combined map-side.
    Returns ``incident_id, category, occurred_at, lat, lng, station_id,
    received_at, file_id, record_no``.
    """
    meta = files.select("file_id", "station_id", "received_at")
    best = F.max(F.struct("received_at", "file_id", "record_no", "category", "occurred_at", "lat", "lng",
                          "station_id"))
    return (records.join(meta, "file_id")
                   .groupBy("incident_id").agg(best.alias("w"))
                   .select("incident_id", "w.category", "w.occurred_at", "w.lat", "w.lng", "w.station_id",
                           "w.received_at", "w.file_id", "w.record_no"))


def register_rows(incidents: DataFrame) -> DataFrame:
    """An incident table with the register's columns; rows that no upload changed are marked ``register``."""
    def held(c: str, kind: str) -> F.Column:
        return (F.col(c) if c in incidents.columns else F.lit(None)).cast(kind).alias(c)

    source = F.coalesce(held("source", "string"), F.lit("register")).alias("source")
    return incidents.select(*REGISTER_COLUMNS[:-1], source, held("upload_key", UPLOAD_KEY))


def merge_uploads(incidents: DataFrame, winners: DataFrame) -> DataFrame:
    """The register after merging winning upload records.

    Corrections replace a registered row's category, time, position,
    station and report time (the file's receipt time) and are marked
    ``upload``; new report numbers are added with no address, district or
    case; untouched rows stay as they are, marked ``register`` unless an
    earlier merge uploaded them. ``upload_key`` keeps which record is in
    force, and only a later one replaces it, so files may be merged in any
    order and more than once.
    """
    reg = register_rows(incidents)
    w = winners.select("incident_id", *[F.col(c).alias("u_" + c) for c in
                                        ("category", "occurred_at", "lat", "lng", "station_id", "received_at")],
                       F.struct("received_at", "file_id", "record_no").cast(UPLOAD_KEY).alias("u_key"))
    j = reg.join(w, "incident_id", "full_outer")
    old, new = F.col("upload_key"), F.col("u_key")
    later = new.isNotNull() & (old.isNull() | F.coalesce(new > old, F.lit(False)))

    def pick(c: str, u: str) -> F.Column:
        return F.when(later, F.col(u)).otherwise(F.col(c)).alias(c)

    return j.select("incident_id", pick("category", "u_category"), pick("occurred_at", "u_occurred_at"),
                    pick("lat", "u_lat"), pick("lng", "u_lng"), "address", "district_id",
                    pick("station_id", "u_station_id"), pick("reported_at", "u_received_at"), "case_id",
                    F.when(later | old.isNotNull(), "upload").otherwise(F.coalesce("source", F.lit("register")))
                     .alias("source"),
                    pick("upload_key", "u_key"))


def upsert_register_table(spark: SparkSession, register_dir: str, files: DataFrame, intake_table: str) -> DataFrame:
    """Merges uploaded files into the register at ``register_dir`` and returns the new version.

    The register lies in buckets of report numbers. Numbers rise with time, so
    new reports and recent corrections meet few of them; a merge reads and writes
    these alone, and the new version names the files of the others as they are.
    ``v=<version>`` lists a version's buckets, ``rows/<version>`` has those that
    it wrote, and ``_current`` one numbered row per published version, the highest
    being live. A stop at any point leaves the previous version live, and
    rerunning the merge with the same files yields the same rows.
    """
    held = _buckets(spark, register_dir, live_version(spark, register_dir).version)
    records = intake_files(spark, files, intake_table)
    winners = stored(spark, latest_records(records, files), new_run_dir(spark, "winners"))
    width = held[0].width if held else _bucket_width(winners)
    touched = _bucket_numbers(winners, width)
    if touched:
        merged = merge_uploads(_read_buckets(spark, register_dir, (b for b in held if b.bucket in touched)), winners)
        _write_version(spark, register_dir, merged, width, touched, [b for b in held if b.bucket not in touched])
    return read_current_register(spark, register_dir).select(*REGISTER_COLUMNS)


def _bucket(width: int) -> F.Column:
    return F.expr(f"incident_id div {width}")


def _bucket_width(rows: DataFrame) -> int:
    """How many report numbers a bucket spans, by how densely the middle half of the rows has them."""
    n, quartiles = rows.agg(F.count("incident_id"), F.percentile_approx("incident_id", [0.25, 0.75])).first()
    return max(1, (quartiles[1] - quartiles[0]) * 2 * BUCKET_ROWS // n) if n else 1


def _bucket_numbers(rows: DataFrame, width: int) -> set[int]:
    """The buckets that rows belong to: one number for some million rows of the register."""
    return {r.bucket for r in rows.select(_bucket(width).alias("bucket")).distinct().collect()}


def _buckets(spark: SparkSession, register_dir: str, version: str) -> list:
    return spark.read.schema(BUCKET_SCHEMA).parquet(f"{register_dir}/v={version}").collect()


def _read_buckets(spark: SparkSession, register_dir: str, buckets: Iterable) -> DataFrame:
    folders = [f"{register_dir}/rows/{b.written}/bucket={b.bucket}" for b in buckets]
    return spark.read.schema(REGISTER_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], REGISTER_SCHEMA)


def _write_version(spark: SparkSession, register_dir: str, rows: DataFrame, width: int, buckets: set[int], others: list) -> None:
    """Writes the rows of some buckets and publishes them with the other buckets as they are."""
    version = uuid.uuid4().hex
    # Up to eight tasks share a bucket, so one with many rows doesn't hold up the rest.
    dealt = rows.withColumn("bucket", _bucket(width)).repartition("bucket", F.pmod(F.xxhash64("incident_id"), F.lit(8)))
    dealt.write.partitionBy("bucket").parquet(f"{register_dir}/rows/{version}")
    named = [tuple(b) for b in others] + [(b, width, version) for b in sorted(buckets)]
    spark.createDataFrame(named, BUCKET_SCHEMA).coalesce(1).write.parquet(f"{register_dir}/v={version}")
    publish(spark, register_dir, version)


def live_version(spark: SparkSession, register_dir: str):
    published = _read_if_there(lambda: spark.read.schema("n bigint, version string").json(f"{register_dir}/_current"))
    return published.orderBy(F.desc("n")).first() if published else None


def publish(spark: SparkSession, register_dir: str, version: str) -> None:
    live = live_version(spark, register_dir)
    row = spark.range(0, 1, 1, 1).select(F.lit(live.n + 1 if live else 1).alias("n"), F.lit(version).alias("version"))
    row.write.mode("append").json(f"{register_dir}/_current")


def read_register(spark: SparkSession, register_dir: str, version: str) -> DataFrame:
    """A version of the register."""
    return _read_buckets(spark, register_dir, _buckets(spark, register_dir, version))


def read_current_register(spark: SparkSession, register_dir: str) -> DataFrame:
    """The live version of the register."""
    return read_register(spark, register_dir, live_version(spark, register_dir).version)


def start_register(spark: SparkSession, incidents: DataFrame, register_dir: str) -> None:
    """Creates a register from an incident table."""
    width = _bucket_width(incidents)
    _write_version(spark, register_dir, register_rows(incidents), width, _bucket_numbers(incidents, width), [])


def mine_from_uploads(spark: SparkSession, files: DataFrame, run_dir: str, export_path: str,
                      t_seconds: float = 86400, r_km: float = 1.0) -> DataFrame:
    """The whole upload job: intake, latest record per report number, mining and the sectioned export.

    Quarantined records stay in ``run_dir/intake``, and the records of all
    files taken in there so far are mined. Each set of files has its own
    mining folder in ``run_dir``, so a stopped run resumes and a run with
    more files mines anew. The sectioned text export at ``export_path`` is
    replaced. Returns the patterns.
    """
    records = intake_files(spark, files, f"{run_dir}/intake")
    taken = taken_files(spark, f"{run_dir}/intake")
    known = (taken.select("file_id").distinct()
                  .agg(F.count("file_id").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("file_id")), F.lit(0)).alias("h")).first())
    mining_dir = f"{run_dir}/mining-{known.n}-{known.h % 2**64:016x}"
    patterns = mine_patterns(spark, latest_records(records, taken), mining_dir, t_seconds, r_km)
    write_sectioned(patterns, export_path)
    return patterns
