"""Summaries of mined patterns: members, spans, centres, markers and numbering.

Patterns are ``ids array<bigint>, size int``. Member details come from one
equi-join of the exploded ids with the incident register; every summary
then groups by the pattern, whose size is small, so no group is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearrepeat.functions.geo import MICROS_PER_SECOND, epoch_micros
from nearrepeat.functions.labels import MERGED_MARKER_SEPARATOR, PATTERN_SEPARATOR, marker_label
from nearrepeat.operators.shapes import circle_rings

MEMBER_COLUMNS = ("incident_id", "category", "occurred_at", "lat", "lng")


def patterns_of_size(patterns: DataFrame, k: int) -> DataFrame:
    """Patterns with exactly ``k`` members, as ``ids``."""
    return patterns.where(F.col("size") == F.lit(int(k))).select("ids")


def pattern_size_counts(patterns: DataFrame) -> DataFrame:
    """``size, n``: how many patterns there are of each size that occurs."""
    return patterns.groupBy("size").agg(F.count(F.lit(1)).alias("n"))


def pattern_members(patterns: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per pattern and member: ``ids, pos`` (1-based) and the member's incident columns."""
    exploded = patterns.select("ids", F.posexplode("ids").alias("p0", "incident_id"))
    inc = incidents.select(*MEMBER_COLUMNS)
    return (exploded.join(inc, "incident_id")
                    .select("ids", (F.col("p0") + 1).cast("int").alias("pos"), *MEMBER_COLUMNS))


def members_together(patterns: DataFrame, incidents: DataFrame) -> DataFrame:
    """The rows of :func:`pattern_members` with ``first``, the smallest id, by which they are dealt to tasks.

    An incident's details are sent once for all patterns that begin with the same member, and
    summaries that group by ``first`` and ``ids`` need not move the rows again.
    """
    begun = patterns.select(F.col("ids")[0].alias("first"), "ids")
    taking_part = begun.select("first", F.explode("ids").alias("incident_id")).distinct()
    known = (taking_part.join(incidents.select(*MEMBER_COLUMNS), "incident_id")
                        .groupBy("first").agg(F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("known")))
    return (begun.join(known, "first")
                 .select("first", "ids", F.explode("known").alias("m"))
                 .withColumn("pos", F.array_position("ids", F.col("m.incident_id")).cast("int")).where("pos > 0")
                 .select("first", "ids", "pos", "m.*"))


def _pattern(members: DataFrame) -> list[str]:
    """The columns that tell patterns apart, with the one that their members are dealt by."""
    return [c for c in ("first", "ids") if c in members.columns]


def pattern_stats(members: DataFrame, r_km: float) -> DataFrame:
    """Time span, centre and display circle per pattern, from its members.

    ``span_s`` is the latest minus the earliest member time in seconds
    (fractional when milliseconds occur); the centre is the plain mean of
    member coordinates, repeats counted, with no wrap at the antimeridian;
    the display radius is ``R * 500`` metres.
    """
    return (members.groupBy(*_pattern(members))
                   .agg(F.count(F.lit(1)).cast("int").alias("size"),
                        F.min("occurred_at").alias("first_ts"), F.max("occurred_at").alias("last_ts"),
                        F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng"))
                   .withColumn("span_s", (epoch_micros("last_ts") - epoch_micros("first_ts"))
                               / F.lit(float(MICROS_PER_SECOND)))
                   .withColumn("radius_m", F.lit(float(r_km) * 500.0))
                   .select("ids", "size", "first_ts", "last_ts", "span_s", "center_lat", "center_lng", "radius_m"))


def maximal_pattern_report(maximal: DataFrame, incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Span, centre and district (that of the smallest id) of each maximal pattern."""
    first = incidents.select(F.col("incident_id").alias("first_id"), "district_id")
    names = districts.select("district_id", F.col("name").alias("district"))
    stats = pattern_stats(pattern_members(maximal, incidents), 0.0).withColumn("first_id", F.col("ids")[0])
    return (stats.join(first, "first_id", "left").join(names, "district_id", "left")
                 .select("ids", "size", "first_ts", "last_ts", "span_s", "center_lat", "center_lng", "district_id", "district"))


def pattern_recurrence(patterns: DataFrame, incidents: DataFrame, repeats: DataFrame) -> DataFrame:
    """``lat, lng, n_patterns, rank`` of repeat positions by how many patterns have a member there.

    Ranks come from the few distinct counts, so positions are never sorted in one task.
    """
    taking_part = (pattern_members(patterns, incidents).select("ids", "lat", "lng").distinct()
                   .groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n_patterns")))
    counted = repeats.select("lat", "lng").join(taking_part, ["lat", "lng"], "left").fillna(0, ["n_patterns"])
    sizes = counted.groupBy("n_patterns").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("n_patterns")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = sizes.select("n_patterns", (F.coalesce(before, F.lit(0)) + 1).alias("rank"))
    return counted.join(ranks, "n_patterns").select("lat", "lng", "n_patterns", "rank")


def pattern_time_span(members: DataFrame) -> DataFrame:
    """``ids, first_ts, last_ts, span_s`` per pattern."""
    return pattern_stats(members, 0.0).select("ids", "first_ts", "last_ts", "span_s")


def pattern_centroids(members: DataFrame, r_km: float) -> DataFrame:
    """``ids, center_lat, center_lng, radius_m`` per pattern."""
    return pattern_stats(members, r_km).select("ids", "center_lat", "center_lng", "radius_m")


def pattern_markers(members: DataFrame) -> DataFrame:
    """Members at identical coordinates merged into one marker per pattern and position.

    ``label`` joins the members' captions in ascending incident id with
    ``<br>``; ``n`` is how many members are there.
    """
    label = marker_label("category", "occurred_at", PATTERN_SEPARATOR)
    return (members.groupBy(*_pattern(members), "lat", "lng")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.array_sort(F.collect_list(F.struct("incident_id", label.alias("label")))).alias("m"))
                   .select("ids", "lat", "lng", "n",
                           F.array_join(F.transform("m", lambda x: x["label"]), MERGED_MARKER_SEPARATOR)
                           .alias("label")))


def pattern_circles(centroids: DataFrame, radius_m: float = 500.0, n: int = 64, whole: bool = False) -> DataFrame:
    """A closed ring of ``n + 1`` vertices around each pattern centre; with ``whole``, one row per ring."""
    return circle_rings(centroids, ["ids"], "center_lat", "center_lng", radius_m, n, whole)


def number_within(df: DataFrame, group_col: str, order_col: str, out_col: str, work_path: str) -> DataFrame:
    """Number rows 1..n within each ``group_col`` value in ``order_col`` order, without a one-task sort.

    A window over the whole group would put each group in one task. Here
    the rows are range-partitioned and sorted across the cluster, each row
    takes its position inside its partition, and that is written to
    ``work_path`` so the split is fixed. Per partition and group only the
    first position and the count are kept: a table with at most
    partitions-times-groups rows, which is all that is ranked with a
    window and joined back.
    """
    spark = df.sparkSession
    local = F.monotonically_increasing_id()
    (df.repartitionByRange(group_col, order_col)
       .sortWithinPartitions(group_col, order_col)
       .withColumn("_mid", local)
       .write.mode("overwrite").parquet(work_path))
    tagged = (spark.read.parquet(work_path)
                   .withColumn("_part", F.shiftright("_mid", 33))
                   .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    blocks = (tagged.groupBy("_part", group_col)
                    .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (tagged.join(F.broadcast(blocks.select("_part", group_col, "_first", "_before")), ["_part", group_col])
                  .withColumn(out_col, F.col("_before") + F.col("_pos") - F.col("_first") + 1)
                  .drop("_mid", "_part", "_pos", "_first", "_before"))


def pattern_numbering(patterns: DataFrame, work_path: str) -> DataFrame:
    """``size, pattern_no, ids``: patterns numbered from 1 within each size in ascending ids order."""
    return number_within(patterns.select("size", "ids"), "size", "ids", "pattern_no", work_path) \
        .select("size", "pattern_no", "ids")


def pattern_lookup(patterns: DataFrame, incidents: DataFrame, k: int, n: int) -> DataFrame:
    """Members of the ``n``-th pattern (from 1, in ids order) of size ``k``: ``pos`` and incident columns."""
    if n < 1:
        return pattern_members(patterns.limit(0), incidents).drop("ids")
    one = patterns.where(F.col("size") == F.lit(int(k))).orderBy("ids").offset(int(n) - 1).limit(1)
    return pattern_members(one, incidents).drop("ids")


def pattern_district_mix(patterns: DataFrame, incidents: DataFrame) -> DataFrame:
    """``district_id, n_patterns, max_size``, each pattern counted in its smallest member's district."""
    first = patterns.select(F.col("ids")[0].alias("incident_id"), "size")
    return (first.join(incidents.select("incident_id", "district_id"), "incident_id")
                 .groupBy("district_id")
                 .agg(F.count(F.lit(1)).alias("n_patterns"), F.max("size").alias("max_size")))


def _div(a, b):
    return F.call_function("div", a, b)


def _repeated(df: DataFrame, times: str, number: str) -> DataFrame:
    """Each row ``times`` times, numbered from 0, in two steps so that no array holds all numbers."""
    block = F.lit(1 << 16).cast("bigint")
    start = F.col("_block") * block
    return (df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), _div(F.col(times) - 1, block))))
              .withColumn(number, F.explode(F.sequence(start, F.least(F.col(times), start + block) - 1)))
              .drop("_block"))


def _tie_forms(members: DataFrame) -> DataFrame:
    """``ids, form``: each pattern's categories by time, then name, with how many members came earlier.

    Members with equal times have the same number, so patterns with equal
    forms have equal sequences.
    """
    timed = members.groupBy(*_pattern(members)).agg(F.array_sort(F.collect_list(F.struct("occurred_at", "category"))).alias("m"))
    earlier = lambda x: F.size(F.filter("m", lambda y: y["occurred_at"] < x["occurred_at"]))
    return timed.select("ids", F.transform(
        "m", lambda x: F.struct(earlier(x).alias("earlier"), x["category"].alias("category"))).alias("form"))


def _with_sequences(forms: DataFrame) -> DataFrame:
    """A row per distinct ``sequence`` of each ``form``, with how many orderings of its members give it (``copies``).

    The q-th member of its category among p tied ones turns w distinct
    sequences into w * p / q and each one's copies into q times as many.
    Sequence number ``k`` is then decoded on its own row: its share of all
    sequences points at the next member among the tied ones.
    """
    one = F.lit(1).cast("bigint")
    same = lambda among, x: F.size(F.filter(among, lambda y: y.eqNullSafe(x)))

    def count(st, i):
        x = F.col("form")[i - 1]
        q = same(F.slice("form", 1, i), x)
        return F.struct(_div(st["ways"] * (i - x["earlier"]), q).alias("ways"), (st["copies"] * q).alias("copies"))

    places = F.sequence(F.lit(1), F.size("form"))
    counted = forms.withColumn("c", F.aggregate(places, F.struct(one.alias("ways"), one.alias("copies")), count))
    rows = _repeated(counted.withColumn("ways", F.col("c.ways")).withColumn("copies", F.col("c.copies")).drop("c"), "ways", "k")

    def take(st, _):
        left, ways = st["left"], st["ways"]
        tied = F.size(F.filter(left, lambda y: y["earlier"] == left[0]["earlier"]))
        at = _div(st["k"] * tied, ways).cast("int")
        x = left[at]
        return F.struct(
            F.filter(left, lambda y, i: i != at).alias("left"),
            (st["k"] - _div(ways * (F.array_position(left, x) - 1), tied)).alias("k"),
            _div(ways * same(left, x), tied).alias("ways"),
            F.concat(st["out"], F.array(x["category"])).alias("out"))

    start = F.struct(F.col("form").alias("left"), F.col("k"), F.col("ways"), F.array().cast("array<string>").alias("out"))
    return rows.withColumn("sequence", F.aggregate(places, start, take, lambda st: st["out"])).drop("form", "ways", "k")


def type_sequences(members: DataFrame) -> DataFrame:
    """Each pattern's member categories in time order, one row per ordering of tied times.

    A pattern with tied groups of sizes g1, g2, ... has g1!·g2!·...
    orderings, all listed, equal sequences kept.
    """
    return _repeated(_with_sequences(_tie_forms(members)), "copies", "copy").select("ids", "sequence")


def type_sequence_counts(members: DataFrame) -> DataFrame:
    """``sequence, n``: how often each time-ordered category sequence occurs over all orderings of tied times.

    Patterns are counted by form first, so each distinct sequence of a form
    is made once, however many patterns or orderings share it.
    """
    forms = _tie_forms(members).groupBy("form").agg(F.count(F.lit(1)).alias("patterns"))
    return _with_sequences(forms).groupBy("sequence").agg(F.sum(F.col("patterns") * F.col("copies")).alias("n"))


# DuckDB statements of the pattern summaries, each built on the patterns.
def _with_patterns(select: str) -> str:
    from nearrepeat.plans.mining import PATTERNS_CTE_SQL
    return PATTERNS_CTE_SQL + ",\n" + """members AS (
  SELECT m.ids, m.pos, i.incident_id, i.category, i.occurred_at, i.lat, i.lng
  FROM (SELECT ids, CAST(generate_subscripts(ids, 1) AS INTEGER) AS pos, unnest(ids) AS incident_id FROM patterns) m
  JOIN incidents i USING (incident_id))
""" + select


PATTERN_SIZE_COUNTS_SQL = _with_patterns("SELECT size, count(*) AS n FROM patterns GROUP BY size")
PATTERNS_OF_SIZE_3_SQL = _with_patterns("SELECT ids FROM patterns WHERE size = 3")
MAXIMAL_PATTERNS_SQL = _with_patterns("""SELECT p.ids, p.size FROM patterns p
WHERE NOT EXISTS (SELECT 1 FROM patterns q WHERE q.size = p.size + 1 AND list_has_all(q.ids, p.ids))""")
PATTERN_MEMBERS_SQL = _with_patterns("SELECT ids, pos, incident_id, category, occurred_at, lat, lng FROM members")
PATTERN_TIME_SPAN_SQL = _with_patterns("""SELECT ids, min(occurred_at) AS first_ts, max(occurred_at) AS last_ts,
  (epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 1e6 AS span_s FROM members GROUP BY ids""")
PATTERN_CENTROIDS_SQL = _with_patterns("""SELECT ids, avg(lat) AS center_lat, avg(lng) AS center_lng, CAST(500.0 AS DOUBLE) AS radius_m
FROM members GROUP BY ids""")
PATTERN_REPORT_SQL = _with_patterns("""SELECT ids, CAST(count(*) AS INTEGER) AS size, min(occurred_at) AS first_ts,
  max(occurred_at) AS last_ts, (epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 1e6 AS span_s,
  avg(lat) AS center_lat, avg(lng) AS center_lng, CAST(500.0 AS DOUBLE) AS radius_m FROM members GROUP BY ids""")
PATTERN_MARKERS_SQL = _with_patterns("""SELECT ids, lat, lng, count(*) AS n,
  string_agg('犯罪類型: ' || coalesce(category, '') || '   時間: ' || strftime(occurred_at, '%Y-%m-%d %H:%M:%S'),
             '<br>' ORDER BY incident_id) AS label
FROM members GROUP BY ids, lat, lng""")
PATTERN_NUMBERING_SQL = _with_patterns("""SELECT size, row_number() OVER (PARTITION BY size ORDER BY ids) AS pattern_no, ids
FROM patterns""")
PATTERN_LOOKUP_SQL = _with_patterns("""SELECT pos, incident_id, category, occurred_at, lat, lng FROM members
WHERE ids = (SELECT ids FROM patterns WHERE size = 2 ORDER BY ids LIMIT 1 OFFSET 0)""")
PATTERN_DISTRICT_MIX_SQL = _with_patterns("""SELECT i.district_id, count(*) AS n_patterns, max(p.size) AS max_size
FROM patterns p JOIN incidents i ON i.incident_id = p.ids[1] GROUP BY i.district_id""")
PATTERN_CIRCLES_SQL = _with_patterns("""SELECT c.ids, CAST(v AS INTEGER) AS vertex,
  c.center_lat + degrees(500.0 / 6378137.0) * sin(2 * pi() * v / 64) AS vertex_lat,
  c.center_lng + degrees(500.0 / 6378137.0) / cos(radians(c.center_lat)) * cos(2 * pi() * v / 64) AS vertex_lng
FROM (SELECT ids, avg(lat) AS center_lat, avg(lng) AS center_lng FROM members GROUP BY ids) c, range(0, 65) t(v)""")
INCREMENTAL_REFRESH_SQL = _with_patterns("""SELECT ids, size FROM patterns p
WHERE EXISTS (SELECT 1 FROM incidents i WHERE list_contains(p.ids, i.incident_id)
              AND i.reported_at >= TIMESTAMP '2017-01-01 00:00:00')""")
