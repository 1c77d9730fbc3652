"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for large clusters. Shuffles start with many partitions and
# Adaptive Query Execution merges them to about the advisory size at run
# time, splits skewed join partitions (a hot address or a hub incident), and
# turns joins into broadcasts only when a side's measured size is small.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(input_bytes: int, expansion: float = 1.0,
                           target_bytes: int = 256 * 1024 * 1024) -> int:
    """Initial shuffle partition count for a job reading ``input_bytes`` of scanned columns.

    The jobs read a few narrow columns (id, time, position) and the grid
    join copies each probe row about three times, so a shuffle carries
    roughly the scanned bytes of those columns times a small factor
    (``expansion``). AQE merges partitions that come out small.
    """
    return max(200, int(input_bytes * expansion // target_bytes) + 1)


def cluster_session(input_bytes: int, app_name: str = "nearrepeat", expansion: float = 5.0) -> SparkSession:
    """A session with :data:`CLUSTER_CONF` and a shuffle width sized for ``input_bytes``.

    ``spark.checkpoint.dir`` must name a shared folder (set it with
    spark-submit or in the cluster defaults).
    """
    b = SparkSession.builder.appName(app_name)
    for k, v in CLUSTER_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes, expansion)))
    return b.getOrCreate()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g",
                  app_name: str = "nearrepeat") -> SparkSession:
    """A local session for command-line use and tests."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", memory))
    for k, v in LOCAL_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    folder. Only a local session without one gets a fresh private folder; a
    cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    d = tempfile.mkdtemp(prefix="nearrepeat-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables, stored as ``<folder>/<name>.parquet``.

    Python workers on this machine are told where this package lies.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
