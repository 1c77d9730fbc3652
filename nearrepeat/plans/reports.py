"""Pattern report: mined patterns with their span, centre and display circle, stored with the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearrepeat.operators.summaries import members_together, pattern_stats
from nearrepeat.plans.mining import mine_patterns

REPORT_SCHEMA = ("ids array<bigint>, size int, first_ts timestamp_ntz, last_ts timestamp_ntz, span_s double, "
                 "center_lat double, center_lng double, radius_m double")


def pattern_report(spark: SparkSession, incidents: DataFrame, run_dir: str, t_seconds: float = 86400,
                   r_km: float = 1.0) -> DataFrame:
    """Mines (or resumes) the run in ``run_dir`` and writes ``run_dir/report`` beside its patterns.

    One row per pattern: ``ids, size, first_ts, last_ts, span_s,
    center_lat, center_lng, radius_m``, partitioned by size like the
    patterns themselves.
    """
    patterns = mine_patterns(spark, incidents, run_dir, t_seconds, r_km)
    report = pattern_stats(members_together(patterns, incidents), r_km)
    report.write.mode("overwrite").partitionBy("size").parquet(f"{run_dir}/report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{run_dir}/report").select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")])
