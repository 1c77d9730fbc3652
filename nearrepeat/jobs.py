"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the tables
(``incidents.parquet``, ``districts.parquet``, ...), runs one job with its
standard parameters and returns the result as a DataFrame. Jobs that write
tables put them in a fresh folder under the session's checkpoint folder.
These are what the command line (``python -m nearrepeat``) runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.operators import calendar, knox, mapcells, proximity, register, routing, shapes, sketches, summaries
from nearrepeat.operators.components import stored
from nearrepeat.operators.neighbourhoods import clique_counts, maximal_cliques
from nearrepeat.plans import mining
from nearrepeat.session import new_run_dir, read_table

# Standard limits of the pattern jobs: one day and one kilometre.
T_SECONDS = 86400
R_KM = 1.0


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incidents")


def mined_patterns(spark: SparkSession, folder: str, t_seconds: float = T_SECONDS, r_km: float = R_KM) -> DataFrame:
    """Patterns of the register at the standard limits, mined into a fresh run folder."""
    return mining.mine_patterns(spark, _incidents(spark, folder), new_run_dir(spark, "patterns"), t_seconds, r_km)


def _near(spark: SparkSession, folder: str) -> DataFrame:
    """The register's near pairs at the standard limits, stored for use in several joins."""
    pairs = proximity.near_pairs(_incidents(spark, folder), T_SECONDS, R_KM).select("id_a", "id_b")
    return stored(spark, pairs, new_run_dir(spark, "pairs"))


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.members_together(mined_patterns(spark, folder), _incidents(spark, folder))


# -- mining -------------------------------------------------------------------------------

def mine_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every group of incidents pairwise within a day and a kilometre, as ``ids, size``."""
    return mined_patterns(spark, folder)


def near_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of incidents within a day and a kilometre of each other."""
    return proximity.near_pairs(_incidents(spark, folder), T_SECONDS, R_KM)


def clique_growth_on_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """All cliques of the near-pair graph, grown from the bare edge table."""
    edges = proximity.near_pairs(_incidents(spark, folder), T_SECONDS, R_KM).select("id_a", "id_b")
    return mining.grow_cliques(spark, edges, new_run_dir(spark, "cliques"))


def maximal_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns not contained in a larger pattern."""
    return maximal_cliques(_near(spark, folder))


def maximal_pattern_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Span, centre and district of each maximal pattern, the list to read first."""
    return summaries.maximal_pattern_report(maximal_patterns_job(spark, folder), _incidents(spark, folder),
                                            read_table(spark, folder, "districts"))


def pattern_recurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat positions ranked by the number of patterns they take part in."""
    incidents = _incidents(spark, folder)
    return summaries.pattern_recurrence(mined_patterns(spark, folder), incidents, register.repeat_locations(incidents))


def calendar_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every marker filed under its month and day, written so that each day can be read alone."""
    return calendar.write_calendar(_incidents(spark, folder), new_run_dir(spark, "calendar"))


def patterns_of_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns of exactly three incidents."""
    return summaries.patterns_of_size(mined_patterns(spark, folder), 3)


def pattern_size_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many patterns there are of each size."""
    return clique_counts(_near(spark, folder)).select("size", F.col("n").cast("long").alias("n"))


# -- pattern summaries ----------------------------------------------------------------------

def pattern_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pattern's members with their incident details."""
    return summaries.pattern_members(mined_patterns(spark, folder), _incidents(spark, folder))


def pattern_time_span_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest member time of each pattern."""
    return summaries.pattern_time_span(_members(spark, folder))


def pattern_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and display circle of each pattern."""
    return summaries.pattern_centroids(_members(spark, folder), R_KM)


def pattern_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Span, centre and circle of every pattern, written next to the patterns."""
    from nearrepeat.plans.reports import pattern_report
    return pattern_report(spark, _incidents(spark, folder), new_run_dir(spark, "report"), T_SECONDS, R_KM)


def pattern_markers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map markers of each pattern, members at one position merged."""
    return summaries.pattern_markers(_members(spark, folder))


def pattern_circles_job(spark: SparkSession, folder: str) -> DataFrame:
    """A 65-vertex ring around each pattern centre."""
    return summaries.pattern_circles(summaries.pattern_centroids(_members(spark, folder), R_KM), 500.0)


def pattern_numbering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns numbered from 1 within each size."""
    return summaries.pattern_numbering(mined_patterns(spark, folder), new_run_dir(spark, "numbering"))


def pattern_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the first pattern of two incidents."""
    return summaries.pattern_lookup(mined_patterns(spark, folder), _incidents(spark, folder), 2, 1)


def pattern_district_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns per district of their smallest member."""
    return summaries.pattern_district_mix(mined_patterns(spark, folder), _incidents(spark, folder))


def type_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Member categories of each pattern in time order, every order of tied times."""
    return summaries.type_sequences(_members(spark, folder))


def type_sequence_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each time-ordered category sequence occurs."""
    return summaries.type_sequence_counts(_members(spark, folder))


def approx_span_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of pattern time spans per size."""
    stats = summaries.pattern_stats(_members(spark, folder), R_KM)
    return sketches.approx_span_quantiles(stats)


# -- calendar ---------------------------------------------------------------------------------

def incidents_on_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents on 29 February of any year."""
    return calendar.incidents_on_day(_incidents(spark, folder), 2, 29)


def incidents_in_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents in July of any year."""
    return calendar.incidents_in_month(_incidents(spark, folder), 7)


def incident_markers_job(spark: SparkSession, folder: str) -> DataFrame:
    """A labelled marker for every incident with a position."""
    return calendar.incident_markers(_incidents(spark, folder))


def last_marker_per_location_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest report at each exact position."""
    return calendar.last_marker_per_location(_incidents(spark, folder))


def day_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Markers for 1 January of any year, one per position."""
    return calendar.day_view(_incidents(spark, folder), 1, 1)


def month_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Markers for December of any year, one per position."""
    return calendar.month_view(_incidents(spark, folder), 12)


def year_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Markers for the whole register, one per position."""
    return calendar.year_view(_incidents(spark, folder))


def incidents_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar index by month and day of month."""
    return calendar.incidents_by_day(_incidents(spark, folder))


def incidents_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar index by month, all twelve months."""
    return calendar.incidents_by_month(_incidents(spark, folder))


# -- shapes and positions -----------------------------------------------------------------------

def marker_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of incident positions per district."""
    return shapes.marker_bounds(_incidents(spark, folder), ["district_id"])


def path_displacement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from the first to the last incident of each linked case."""
    inc = _incidents(spark, folder).where(F.col("occurred_at").isNotNull())
    return shapes.path_displacement(inc, "case_id", ["occurred_at", "incident_id"])


def circle_rings_job(spark: SparkSession, folder: str) -> DataFrame:
    """A 500 m ring around each station."""
    return shapes.circle_rings(read_table(spark, folder, "stations"), ["station_id"], "lat", "lng", 500.0)


def coordinates_normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude of every tip row, from whichever location form it has."""
    tips = read_table(spark, folder, "tips")
    return shapes.coordinates_normalize(tips).select("tip_id", "submitted_at", "lat", "lng")


# -- pairs and near-repeat statistics --------------------------------------------------------

def anchor_pair_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gap and distance from the first case's incidents to every located incident."""
    inc = _incidents(spark, folder)
    targets = inc.where(F.col("occurred_at").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return knox.anchor_pair_metrics(knox.smallest_case_anchors(inc), targets)


def knox_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs within 2 km and 14 days by distance and time band."""
    return knox.knox_table(_incidents(spark, folder))


def knox_significance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permutation test of space-time clustering at a day and a kilometre."""
    return knox.knox_permutation_test(_incidents(spark, folder), new_run_dir(spark, "knox"), T_SECONDS, R_KM)


def case_pattern_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of near pairs with investigators' case links."""
    inc = _incidents(spark, folder)
    return knox.case_pattern_agreement(inc, proximity.near_pairs(inc, T_SECONDS, R_KM))


def tips_near_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tips matched to incidents up to a day before and under a kilometre away."""
    return knox.tips_near_incidents(read_table(spark, folder, "tips"), _incidents(spark, folder))


def approx_pair_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near pairs, counted without listing them."""
    return sketches.approx_pair_count(_incidents(spark, folder), T_SECONDS, R_KM)


def approx_distinct_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct positions per district."""
    return sketches.approx_distinct_locations(_incidents(spark, folder))


def heavy_hitter_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most reported positions."""
    return sketches.heavy_hitter_positions(_incidents(spark, folder), 20)


# -- register checks ---------------------------------------------------------------------------

def duplicate_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events reported more than once under different ids."""
    return register.duplicate_reports(_incidents(spark, folder))


def repeat_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positions hit more than once."""
    return register.repeat_locations(_incidents(spark, folder))


def late_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports registered over a week after the event, per station."""
    return register.late_reports(_incidents(spark, folder))


def station_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per station and year."""
    return register.station_load(_incidents(spark, folder), read_table(spark, folder, "stations"))


def district_monthly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and month."""
    return register.district_monthly_counts(_incidents(spark, folder), read_table(spark, folder, "districts"))


def tip_reference_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tips quoting a report number, and whether it is registered."""
    return register.tip_reference_check(read_table(spark, folder, "tips"), _incidents(spark, folder))


# -- chains, maps and routing -------------------------------------------------------------------

def near_repeat_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chain of near repeats that each incident belongs to."""
    from nearrepeat.plans.chains import near_repeat_chains
    return near_repeat_chains(spark, _incidents(spark, folder), new_run_dir(spark, "chains"), T_SECONDS, R_KM)


def map_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Marker clusters for zoom levels 8 to 12, each level in its own folder."""
    return mapcells.write_map_clusters(spark, _incidents(spark, folder), new_run_dir(spark, "map-clusters"))


def hotspot_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hot spot score of every map cell with incidents."""
    return mapcells.hotspot_cells(_incidents(spark, folder))


def desk_report_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest station for each report of the central online desk."""
    return routing.route_desk_reports(spark, _incidents(spark, folder), read_table(spark, folder, "stations"), new_run_dir(spark, "routing"))


def register_cleanup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The register with repaired positions, districts and categories, beside a log of the repairs."""
    from nearrepeat.plans.cleanup import clean_register
    return clean_register(spark, _incidents(spark, folder), read_table(spark, folder, "districts"), new_run_dir(spark, "cleanup"))


# -- uploads, files and archived runs -------------------------------------------------------------

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def csv_dialect_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every uploaded file as its list of unquoted fields."""
    from nearrepeat.sources.report_csv import csv_records
    return csv_records(_files(spark, folder)).select("file_id", "record_no", "fields")


def incidents_csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files read the plain way; fails on the first line that does not convert."""
    from nearrepeat.sources.report_csv import simple_scan
    return simple_scan(_files(spark, folder))


def intake_report_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed records of all uploaded files, taken into a fresh intake table."""
    from nearrepeat.plans.intake import intake_files
    return intake_files(spark, _files(spark, folder), new_run_dir(spark, "intake"))


def register_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The register after merging the uploaded files into it."""
    from nearrepeat.plans.intake import start_register, upsert_register_table
    run = new_run_dir(spark, "register")
    start_register(spark, _incidents(spark, folder), f"{run}/register")
    return upsert_register_table(spark, f"{run}/register", _files(spark, folder), f"{run}/intake")


def nightly_pattern_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns that appear or no longer hold once the uploaded files are in the register."""
    from nearrepeat.plans.nightly import nightly_update, start_store
    store = new_run_dir(spark, "nightly-store")
    start_store(spark, _incidents(spark, folder), store, T_SECONDS, R_KM)
    return nightly_update(spark, store, _files(spark, folder), T_SECONDS, R_KM)


def mine_patterns_from_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns of the latest uploaded record per report number, with the sectioned export written."""
    from nearrepeat.plans.intake import mine_from_uploads
    run = new_run_dir(spark, "uploads")
    return mine_from_uploads(spark, _files(spark, folder), run, f"{run}/export", T_SECONDS, R_KM)


def patterns_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the sectioned pattern file, written as text as well."""
    from nearrepeat.sources.pattern_files import export_lines, write_sectioned
    patterns = mined_patterns(spark, folder)
    write_sectioned(patterns, new_run_dir(spark, "export"))
    return export_lines(patterns).select("size", "line")


def patterns_import_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archived pattern files read back into typed patterns."""
    from nearrepeat.sources.pattern_files import import_saved_runs
    return import_saved_runs(read_table(spark, folder, "saved_runs"))


def kml_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incident markers, pattern circles and case paths as KML placemarks, written as documents too."""
    from nearrepeat.sources.kml import path_placemarks, point_placemarks, ring_placemarks, write_kml
    marks = point_placemarks(calendar.incident_markers(_incidents(spark, folder)))
    rings = summaries.pattern_circles(summaries.pattern_centroids(_members(spark, folder), R_KM), 500.0, whole=True)
    placemarks = marks.unionByName(ring_placemarks(rings)).unionByName(path_placemarks(_incidents(spark, folder)))
    write_kml(placemarks, new_run_dir(spark, "kml"))
    return placemarks


def parameter_sweep_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern counts by size for T of 1-3 days and R of 0.3-1 km."""
    from nearrepeat.plans.sweeps import parameter_sweep_counts
    return parameter_sweep_counts(spark, _incidents(spark, folder))


def saved_run_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archived runs compared with mining now at their own limits."""
    from nearrepeat.plans.sweeps import saved_run_diff
    return saved_run_diff(spark, read_table(spark, folder, "saved_runs"), _incidents(spark, folder),
                          new_run_dir(spark, "saved"))


# Reports registered before this time form the stored patterns; later ones are the update.
REFRESH_SPLIT = "2017-01-01 00:00:00"


def incremental_pattern_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns gained when reports from 2017 on are added to patterns stored from earlier reports."""
    from nearrepeat.plans.incremental import refresh_patterns
    inc = _incidents(spark, folder)
    split = F.lit(REFRESH_SPLIT).cast("timestamp_ntz")
    old, new = inc.where(F.col("reported_at") < split), inc.where(~(F.col("reported_at") < split))
    store = new_run_dir(spark, "store")
    mining.mine_patterns(spark, old, store, T_SECONDS, R_KM)
    return refresh_patterns(spark, store, old, new, "from-2017", T_SECONDS, R_KM)


# -- learned and forecast views ------------------------------------------------------------------

def series_link_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs reported from 2017 on, scored by a model of case links trained on earlier pairs."""
    from nearrepeat.operators.models import series_link_model
    _, scored = series_link_model(_incidents(spark, folder), REFRESH_SPLIT)
    return scored


def hotspot_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's incident count per district."""
    from nearrepeat.operators.models import hotspot_forecast
    return hotspot_forecast(_incidents(spark, folder), read_table(spark, folder, "districts"))
