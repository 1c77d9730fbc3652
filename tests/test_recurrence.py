"""Hand-worked results of the recurrence, maximal-pattern and calendar jobs, and of mining in several passes."""

import datetime as dt

import pytest
from nearrepeat.plans import sweeps
from nearrepeat.plans.mining import mine_patterns
from nearrepeat.session import new_run_dir

DAY = dt.datetime(2016, 2, 29, 12)


@pytest.fixture(scope="module")
def incidents(spark):
    # 1, 2 and 3 happen within two hours, 1 and 2 at one address; 4 and 5 share an address but not a day.
    at = [(1, 0, 25.0), (2, 1, 25.0), (3, 2, 25.001), (4, 100, 26.0), (5, 900, 26.0)]
    return spark.createDataFrame([(i, "burglary", DAY + dt.timedelta(hours=h), lat, 121.5, 7) for i, h, lat in at],
                                 "incident_id long, category string, occurred_at timestamp_ntz, lat double, lng double, district_id long")


def test_settings_beyond_one_pass_are_all_mined(spark, incidents, monkeypatch):
    monkeypatch.setattr(sweeps, "SETTINGS_PER_PASS", 2)
    settings = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate([3601.0, 7201.0, 86400.0, 0.0, 3601.0])], "p int, t_seconds double, r_km double")
    got = sweeps.mine_settings(spark, incidents, settings, new_run_dir(spark, "settings")).groupBy("p").count().collect()
    assert {r.p: r["count"] for r in got} == {0: 2, 1: 4, 2: 4, 4: 2}


def test_a_sweep_counts_patterns_without_listing_pairs(spark, monkeypatch):
    rows = [(i, dt.datetime(2015, 1, 1, 6 * i), 25.0 + i / 1000, 121.0) for i in range(4)]
    incidents = spark.createDataFrame(rows, "incident_id long, occurred_at timestamp_ntz, lat double, lng double")
    monkeypatch.setattr(sweeps, "near_pairs", None)
    got = {(r.t_days, r.r_km, r["size"]): r.n for r in sweeps.parameter_sweep_counts(spark, incidents, t_days=(1, 2), r_km=(0.15, 1.0)).collect()}
    assert got == {(t, r_km, size): n for t in (1, 2) for r_km, size, n in ((0.15, 2, 3), (1.0, 2, 6), (1.0, 3, 4), (1.0, 4, 1))}
