"""Mining at many (T, R) settings at once, and comparison with archived runs.

Near pairs are found once at the largest T and R; each setting keeps the
pairs within its own limits, tagged with its number ``p``, and the patterns of
all settings are grown together with ``p`` as part of every key.
Settings are inlined into the plan as a literal array, so many at a time.
Where only the number of patterns is asked for, neither they nor their pairs are
listed: at wide limits there are more than any table holds. Incidents are brought
together by place, and the patterns of all settings are counted there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearrepeat.operators.neighbourhoods import near_clique_counts
from nearrepeat.operators.proximity import PAIR_SCHEMA, near_pairs, usable_points
from nearrepeat.plans.mining import grow_cliques
from nearrepeat.sources.pattern_files import import_saved_runs

# Settings mined in one pass; more take several passes.
SETTINGS_PER_PASS = 1_000


def setting_pairs(spark: SparkSession, incidents: DataFrame, settings: DataFrame, run_dir: str) -> DataFrame:
    """The near pairs of every row of ``settings`` (``p int, t_seconds double, r_km double``): ``p, id_a, id_b``.

    Each pass turns ``SETTINGS_PER_PASS`` settings into a literal array; each
    pair keeps the settings whose limits it meets with ``filter`` and is
    exploded once per setting, so no join between pairs and settings is
    needed. Settings with a zero limit have no pairs.
    """
    parts = [_pairs_of_pass(spark, incidents, part, f"{run_dir}/pass-{i}") for i, part in enumerate(_passes(settings))]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], "p int, id_a bigint, id_b bigint")


def _passes(settings: DataFrame) -> list[list]:
    rows = settings.select("p", "t_seconds", "r_km").where("t_seconds > 0 and r_km > 0").orderBy("t_seconds", "r_km").collect()
    return [rows[i:i + SETTINGS_PER_PASS] for i in range(0, len(rows), SETTINGS_PER_PASS)]


def setting_counts(spark: SparkSession, incidents: DataFrame, settings: DataFrame) -> DataFrame:
    """How many patterns of each size every row of ``settings`` has: ``p, size, n``."""
    points = usable_points(incidents)
    parts = [near_clique_counts(points, [(int(r.p), float(r.t_seconds), float(r.r_km)) for r in part]) for part in _passes(settings)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], "p long, size int, n decimal(38, 0)")


def _pairs_of_pass(spark: SparkSession, incidents: DataFrame, rows: list, run_dir: str) -> DataFrame:
    pairs_path = f"{run_dir}/pairs"
    near_pairs(incidents, max(r.t_seconds for r in rows), max(r.r_km for r in rows)).write.mode("overwrite").parquet(pairs_path)
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(pairs_path)
    table = F.array(*[F.struct(F.lit(int(r.p)).alias("p"), F.lit(float(r.t_seconds)).alias("t"),
                               F.lit(float(r.r_km)).alias("r")) for r in rows])
    kept = F.filter(table, lambda st: (F.col("gap_s") < st["t"]) & (F.col("dist_km") < st["r"]))
    return pairs.select(F.explode(kept).alias("s"), "id_a", "id_b").select(F.col("s.p").alias("p"), "id_a", "id_b")


def mine_settings(spark: SparkSession, incidents: DataFrame, settings: DataFrame, run_dir: str) -> DataFrame:
    """Patterns for every row of ``settings``, which are those of :func:`setting_pairs`: ``p, ids, size``."""
    return grow_cliques(spark, setting_pairs(spark, incidents, settings, run_dir), f"{run_dir}/cliques", key_schema="p int")


def settings_grid(spark: SparkSession, t_days: list[int], r_km: list[float]) -> DataFrame:
    """A settings table for every combination of days and km: ``p, t_days, r_km, t_seconds``."""
    rows = [(i, int(t), float(r), float(t) * 86400.0)
            for i, (t, r) in enumerate((t, r) for t in t_days for r in r_km)]
    return spark.createDataFrame(rows, "p int, t_days int, r_km double, t_seconds double")


def parameter_sweep_counts(spark: SparkSession, incidents: DataFrame, t_days: tuple[int, ...] = (1, 2, 3),
                           r_km: tuple[float, ...] = (0.3, 0.5, 1.0)) -> DataFrame:
    """``t_days, r_km, size, n``: pattern counts by size for every combination of limits."""
    grid = settings_grid(spark, list(t_days), list(r_km))
    counts = setting_counts(spark, incidents, grid)
    return counts.join(grid, "p").select("t_days", "r_km", "size", F.col("n").cast("long").alias("n"))


def saved_run_diff(spark: SparkSession, saved_runs: DataFrame, incidents: DataFrame, run_dir: str) -> DataFrame:
    """Per archived run with recorded limits: ``run_id, archived, current, common``.

    ``archived`` counts the run's distinct groups, ``current`` the patterns
    that hold now at the run's own T and R, and ``common`` the groups in both.
    """
    runs = (saved_runs.groupBy("run_id").agg(F.max("t_days").alias("t_days"), F.max("r_km").alias("r_km"))
                      .where(F.col("t_days").isNotNull() & F.col("r_km").isNotNull()))
    distinct = runs.select("t_days", "r_km").distinct()
    settings = distinct.withColumn("p", F.dense_rank().over(Window.orderBy("t_days", "r_km")).cast("int"))
    settings_path = f"{run_dir}/settings"
    settings.write.mode("overwrite").parquet(settings_path)
    settings = spark.read.parquet(settings_path)
    limits = settings.withColumn("t_seconds", F.col("t_days") * 86400.0)
    run_p = runs.join(settings, ["t_days", "r_km"]).select("run_id", "p")
    archived = (import_saved_runs(saved_runs).where(F.col("ids").isNotNull())
                .select("run_id", "ids").distinct())
    current = setting_counts(spark, incidents, limits).groupBy("p").agg(F.sum("n").cast("long").alias("current"))
    # An archived group is a pattern now if all its members are pairwise near, so only their pairs are listed.
    grouped = archived.join(run_p, "run_id", "left_semi").select(F.explode("ids").alias("incident_id")).distinct()
    pairs = setting_pairs(spark, incidents.join(grouped, "incident_id", "left_semi"), limits, run_dir)
    size = F.size("ids")
    two = (archived.where((size > 1) & (size == F.size(F.array_distinct("ids")))).join(run_p, "run_id")
           .select("run_id", "p", "ids", F.posexplode("ids").alias("at", "id_a"))
           .select("run_id", "p", "ids", "id_a", F.explode(F.slice("ids", F.col("at") + 2, size)).alias("id_b")))
    common = (two.join(pairs, ["p", "id_a", "id_b"], "left_semi").groupBy("run_id", "ids").agg(F.count("*").alias("near"))
              .where(2 * F.col("near") == size * (size - 1)).groupBy("run_id").agg(F.count("*").alias("common")))
    n_arch = archived.groupBy("run_id").agg(F.count(F.lit(1)).alias("archived"))
    return (run_p.join(n_arch, "run_id", "left").join(current, "p", "left").join(common, "run_id", "left")
                 .select("run_id", F.coalesce("archived", F.lit(0)).alias("archived"),
                         F.coalesce("current", F.lit(0)).alias("current"),
                         F.coalesce("common", F.lit(0)).alias("common")))


# DuckDB statements of mining at several settings at once: the usable rows,
# brute-force pairs at the largest limits, and a recursive clique listing
# per setting ``p``.
def _settings_patterns_sql(settings_sql: str) -> str:
    from nearrepeat.operators.proximity import HAVERSINE_SQL, USABLE_INCIDENTS_SQL
    return "WITH RECURSIVE " + USABLE_INCIDENTS_SQL + ",\nsettings AS (" + settings_sql + """),
top AS (SELECT max(t_seconds) * 1e6 AS t_us, max(r_km) AS r FROM settings),
allpairs AS (
  SELECT a.id AS id_a, b.id AS id_b, abs(epoch_us(a.ts) - epoch_us(b.ts)) AS g_us, """ + HAVERSINE_SQL + """ AS d
  FROM usable a JOIN usable b ON a.id < b.id
    AND epoch_us(b.ts) > epoch_us(a.ts) - (SELECT t_us FROM top) AND epoch_us(b.ts) < epoch_us(a.ts) + (SELECT t_us FROM top)
  WHERE """ + HAVERSINE_SQL + """ < (SELECT r FROM top)),
pairs AS (SELECT s.p, id_a, id_b FROM allpairs JOIN settings s ON g_us < s.t_seconds * 1e6 AND d < s.r_km),
adj AS (SELECT p, id_a AS id, list(id_b ORDER BY id_b) AS nbrs FROM pairs GROUP BY p, id_a),
grown(p, ids, cand) AS (
  SELECT p, [id], nbrs FROM adj
  UNION ALL
  SELECT x.p, list_append(x.ids, x.v), list_intersect(x.cand, coalesce(adj.nbrs, []))
  FROM (SELECT p, ids, cand, unnest(cand) AS v FROM grown) x LEFT JOIN adj ON adj.p = x.p AND adj.id = x.v),
patterns AS (SELECT p, list_sort(ids) AS ids, CAST(len(ids) AS INTEGER) AS size FROM grown WHERE len(ids) > 1)"""


PARAMETER_SWEEP_COUNTS_SQL = _settings_patterns_sql(
    """SELECT row_number() OVER () AS p, CAST(t AS INTEGER) AS t_days, r AS r_km, t * 86400.0 AS t_seconds
  FROM (VALUES (1), (2), (3)) td(t), (VALUES (0.3), (0.5), (1.0)) rk(r)""") + """
SELECT s.t_days, CAST(s.r_km AS DOUBLE) AS r_km, p.size, count(*) AS n
FROM patterns p JOIN settings s USING (p) GROUP BY 1, 2, 3"""

SAVED_RUN_DIFF_SQL = _settings_patterns_sql(
    """SELECT row_number() OVER (ORDER BY t_days, r_km) AS p, t_days, r_km, t_days * 86400.0 AS t_seconds
  FROM (SELECT DISTINCT t_days, r_km FROM (SELECT run_id, max(t_days) AS t_days, max(r_km) AS r_km
        FROM saved_runs GROUP BY run_id) WHERE t_days IS NOT NULL AND r_km IS NOT NULL)""") + """,
runs AS (SELECT r.run_id, s.p FROM (SELECT run_id, max(t_days) AS t_days, max(r_km) AS r_km FROM saved_runs
         GROUP BY run_id) r JOIN settings s ON s.t_days = r.t_days AND s.r_km = r.r_km),
parsed AS (SELECT run_id, list_filter(list_transform(string_split(line, ','), lambda x: trim(x)), lambda x: x <> '') AS f
           FROM saved_runs),
archived AS (SELECT DISTINCT run_id, list_sort(list_transform(f, lambda x: CAST(x AS BIGINT))) AS ids FROM parsed
             WHERE len(f) > 0 AND list_bool_and(list_transform(f, lambda x: regexp_matches(x, '^[+-]?[0-9]+$')
                                                               AND TRY_CAST(x AS BIGINT) IS NOT NULL)))
SELECT r.run_id,
  (SELECT count(*) FROM archived a WHERE a.run_id = r.run_id) AS archived,
  (SELECT count(*) FROM patterns q WHERE q.p = r.p) AS current,
  (SELECT count(*) FROM archived a JOIN patterns q ON q.ids = a.ids AND q.p = r.p WHERE a.run_id = r.run_id) AS common
FROM runs r"""
