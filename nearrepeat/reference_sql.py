"""DuckDB statements of what queries return, used to test the Spark jobs.

Each statement reads the input tables as views named after them
(``incidents``, ``tips``, ...) and states the expected rows directly: a
brute-force range join for pairs and a recursive listing for cliques, with
none of the grid or level machinery of the Spark jobs. The statements live
beside the code of their queries; this module only collects them.
"""

from __future__ import annotations


def all_reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    from nearrepeat.operators import calendar, knox, mapcells, proximity, register, routing, shapes, summaries
    from nearrepeat.plans import cleanup, mining, sweeps
    from nearrepeat.sources import pattern_files

    return {
        "near_pairs": proximity.NEAR_PAIRS_SQL,
        "map_clusters": mapcells.MAP_CLUSTERS_SQL,
        "hotspot_cells": mapcells.HOTSPOT_CELLS_SQL,
        "desk_report_routing": routing.DESK_REPORT_ROUTING_SQL,
        "register_cleanup": cleanup.CLEAN_REGISTER_SQL,
        "stream_near_pairs": proximity.NEAR_PAIRS_SQL,
        "mine_patterns": mining.MINED_PATTERNS_SQL,
        "clique_growth_on_edges": mining.MINED_PATTERNS_SQL,
        "stream_patterns": mining.MINED_PATTERNS_SQL,
        "pattern_size_counts": summaries.PATTERN_SIZE_COUNTS_SQL,
        "patterns_of_size": summaries.PATTERNS_OF_SIZE_3_SQL,
        "maximal_patterns": summaries.MAXIMAL_PATTERNS_SQL,
        "pattern_members": summaries.PATTERN_MEMBERS_SQL,
        "pattern_time_span": summaries.PATTERN_TIME_SPAN_SQL,
        "pattern_centroids": summaries.PATTERN_CENTROIDS_SQL,
        "pattern_report": summaries.PATTERN_REPORT_SQL,
        "pattern_markers": summaries.PATTERN_MARKERS_SQL,
        "pattern_numbering": summaries.PATTERN_NUMBERING_SQL,
        "pattern_lookup": summaries.PATTERN_LOOKUP_SQL,
        "pattern_district_mix": summaries.PATTERN_DISTRICT_MIX_SQL,
        "pattern_circles": summaries.PATTERN_CIRCLES_SQL,
        "incremental_pattern_refresh": summaries.INCREMENTAL_REFRESH_SQL,
        "incidents_on_day": calendar.INCIDENTS_ON_DAY_2_29_SQL,
        "incidents_in_month": calendar.INCIDENTS_IN_MONTH_7_SQL,
        "incident_markers": calendar.INCIDENT_MARKERS_SQL,
        "last_marker_per_location": calendar.LAST_MARKER_PER_LOCATION_SQL,
        "day_view": calendar.DAY_VIEW_1_1_SQL,
        "month_view": calendar.MONTH_VIEW_12_SQL,
        "year_view": calendar.YEAR_VIEW_SQL,
        "incidents_by_day": calendar.INCIDENTS_BY_DAY_SQL,
        "incidents_by_month": calendar.INCIDENTS_BY_MONTH_SQL,
        "duplicate_reports": register.DUPLICATE_REPORTS_SQL,
        "repeat_locations": register.REPEAT_LOCATIONS_SQL,
        "late_reports": register.LATE_REPORTS_SQL,
        "station_load": register.STATION_LOAD_SQL,
        "district_monthly_counts": register.DISTRICT_MONTHLY_COUNTS_SQL,
        "tip_reference_check": register.TIP_REFERENCE_CHECK_SQL,
        "marker_bounds": shapes.MARKER_BOUNDS_SQL,
        "path_displacement": shapes.PATH_DISPLACEMENT_SQL,
        "circle_rings": shapes.STATION_CIRCLE_RINGS_SQL,
        "coordinates_normalize": shapes.COORDINATES_NORMALIZE_SQL,
        "knox_table": knox.KNOX_TABLE_SQL,
        "case_pattern_agreement": knox.CASE_PATTERN_AGREEMENT_SQL,
        "tips_near_incidents": knox.TIPS_NEAR_INCIDENTS_SQL,
        "anchor_pair_metrics": knox.ANCHOR_PAIR_METRICS_SQL,
        "patterns_import": pattern_files.PATTERNS_IMPORT_SQL,
        "patterns_export": pattern_files.PATTERNS_EXPORT_SQL,
        "parameter_sweep_counts": sweeps.PARAMETER_SWEEP_COUNTS_SQL,
        "saved_run_diff": sweeps.SAVED_RUN_DIFF_SQL,
        "stream_daily_counts": register.DAILY_DISTRICT_COUNTS_SQL,
        "stream_tip_intake": shapes.DISTINCT_TIP_POSITIONS_SQL,
    }
