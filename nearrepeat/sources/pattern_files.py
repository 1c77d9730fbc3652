"""Pattern result files: the sectioned text layout, written and read back.

A file lists patterns by ascending size, each size introduced by a separator
line, one pattern per line as comma-joined ids. Archived files come in two
layouts: ragged, with an empty separator line, and padded, where every
line carries trailing commas up to the widest pattern and the separator is
a line of commas. Both read back to the same typed patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def export_lines(patterns: DataFrame) -> DataFrame:
    """``size, line, sep, ids``: the lines of the sectioned file, an empty line before each size.

    ``sep`` (0 for the separator, 1 for a pattern) and ``ids`` give the
    order in which the lines are written.
    """
    line = F.array_join(F.transform("ids", lambda x: x.cast("string")), ",")
    body = patterns.select("size", line.alias("line"), F.lit(1).alias("sep"), "ids")
    heads = (patterns.select("size").distinct()
                     .select("size", F.lit("").alias("line"), F.lit(0).alias("sep"),
                             F.lit(None).cast("array<bigint>").alias("ids")))
    return heads.unionByName(body)


def write_sectioned(patterns: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes the sectioned text file to ``path``, replacing what was there.

    The lines are globally sorted by size (separator first, then ids) and
    written in order, so the part files read in name order form the file.
    ``single_file`` funnels the sorted lines into one part file, for small
    results meant to be opened by hand.
    """
    ordered = export_lines(patterns).orderBy("size", "sep", "ids")
    out = ordered.coalesce(1) if single_file else ordered
    out.select("line").write.mode("overwrite").text(path)


def parse_pattern_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``ids`` and ``size`` parsed from comma-separated id lines.

    Fields are trimmed and empty ones dropped; the rest must all be base-10
    integers, sorted ascending with repeats kept. A line with no ids is a
    section separator and is removed; a line with a field that is not an
    integer keeps its row with ``ids`` and ``size`` null.
    """
    fields = F.filter(F.transform(F.split(F.col(line_col), ",", -1), lambda x: F.trim(x)), lambda x: x != "")
    all_int = F.forall(fields, lambda x: x.rlike(INTEGER_TEXT) & x.try_cast("bigint").isNotNull())
    ids = F.when(all_int, F.array_sort(F.transform(fields, lambda x: x.try_cast("bigint"))))
    return (lines.withColumn("_f", fields).where(F.size("_f") > 0)
                 .withColumn("ids", ids).withColumn("size", F.size("ids").cast("int"))
                 .withColumn("size", F.when(F.col("ids").isNotNull(), F.col("size")))
                 .drop("_f"))


def read_sectioned(spark, path: str) -> DataFrame:
    """Patterns (``ids, size``) of a sectioned text file or folder of part files."""
    return parse_pattern_lines(spark.read.text(path).withColumnRenamed("value", "line")).select("ids", "size")


def import_saved_runs(saved_runs: DataFrame) -> DataFrame:
    """``run_id, line_no, ids, size`` for every line of every archived run that holds ids."""
    return parse_pattern_lines(saved_runs.select("run_id", "line_no", "line")).select("run_id", "line_no", "ids", "size")


# DuckDB statement of reading archived pattern files, over a view ``saved_runs``.
PATTERNS_IMPORT_SQL = r"""WITH f AS (
  SELECT run_id, line_no, list_filter(list_transform(string_split(line, ','), lambda x: trim(x)), lambda x: x <> '') AS f
  FROM saved_runs)
SELECT run_id, line_no,
  CASE WHEN list_bool_and(list_transform(f, lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
       THEN list_sort(list_transform(f, lambda x: CAST(x AS BIGINT))) END AS ids,
  CASE WHEN list_bool_and(list_transform(f, lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
       THEN CAST(len(f) AS INTEGER) END AS size
FROM f WHERE len(f) > 0"""


def _patterns_export_sql() -> str:
    from nearrepeat.plans.mining import PATTERNS_CTE_SQL
    return PATTERNS_CTE_SQL + """
SELECT size, array_to_string(ids, ',') AS line FROM patterns
UNION ALL
SELECT DISTINCT size, '' AS line FROM patterns"""


# DuckDB statement of the lines of the sectioned export.
PATTERNS_EXPORT_SQL = _patterns_export_sql()
