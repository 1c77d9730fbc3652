"""Every job with a DuckDB statement returns the same rows as the statement."""

import pytest

from nearrepeat import jobs
from nearrepeat.reference_sql import all_reference_sql

from compare import assert_same

SQL = all_reference_sql()
STREAMING = {"stream_near_pairs", "stream_patterns", "stream_daily_counts", "stream_tip_intake"}


@pytest.mark.parametrize("name", sorted(set(SQL) - STREAMING))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    df = getattr(jobs, name + "_job")(spark, folder)
    assert_same(df, folder, SQL[name])


# Register-only queries are cheap, so they are also compared on the larger
# tables, where rarer rows (such as a latest report without a category) occur.
CHEAP = ["incidents_on_day", "incidents_in_month", "incident_markers", "last_marker_per_location", "day_view",
         "month_view", "year_view", "incidents_by_day", "incidents_by_month", "duplicate_reports",
         "repeat_locations", "late_reports", "station_load", "district_monthly_counts", "tip_reference_check",
         "marker_bounds", "path_displacement", "circle_rings", "coordinates_normalize", "patterns_import"]


@pytest.mark.parametrize("name", CHEAP)
def test_register_queries_on_larger_tables(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    assert_same(getattr(jobs, name + "_job")(spark, folder), folder, SQL[name])
