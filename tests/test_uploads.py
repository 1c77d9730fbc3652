"""Uploads that arrive in several runs, late, or across a stop. All reports here are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from nearrepeat.plans import incremental, intake
from nearrepeat.plans.mining import mine_patterns

REGISTER = ("incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double, address string, "
            "district_id bigint, station_id bigint, reported_at timestamp_ntz, case_id bigint")


def _run_dir():
    return tempfile.mkdtemp(prefix="uploads-", dir="/tmp")


def _file(spark, file_id, day, content):
    return spark.createDataFrame([(file_id, 9, dt.datetime(2020, 1, day), content)],
                                 "file_id bigint, station_id bigint, received_at timestamp_ntz, content string")


def _register(spark, folder):
    day = dt.datetime(2014, 1, 1)
    rows = [(i, "old", day, 1.0, 2.0, "addr", 5, 3, day, None) for i in (1, 2, 3)]
    intake.start_register(spark, spark.createDataFrame(rows, REGISTER), folder)


def _told(register):
    return {r.incident_id: (r.category, r.source) for r in register.collect()}


def test_older_file_does_not_undo_a_newer_correction(spark):
    run = _run_dir()
    _register(spark, f"{run}/register")
    newer = _file(spark, 1, 9, "1,new,2015-01-01 00:00:00,25.0,121.0\n")
    older = _file(spark, 2, 5, "1,stale,2015-01-01 00:00:00,25.0,121.0\n2,fixed,2015-01-01 00:00:00,25.0,121.0\n")
    first = _told(intake.upsert_register_table(spark, f"{run}/register", newer, f"{run}/intake"))
    assert first == {1: ("new", "upload"), 2: ("old", "register"), 3: ("old", "register")}
    second = _told(intake.upsert_register_table(spark, f"{run}/register", older, f"{run}/intake"))
    assert second == {1: ("new", "upload"), 2: ("fixed", "upload"), 3: ("old", "register")}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, monkeypatch):
    monkeypatch.setattr(intake, "BUCKET_ROWS", 10)
    folder, day = f"{_run_dir()}/register", dt.datetime(2014, 1, 1)
    rows = [(i, "old", day, 1.0, 2.0, "addr", 5, 3, day, None) for i in range(1000, 1100)]
    intake.start_register(spark, spark.createDataFrame(rows, REGISTER), folder)
    before = set(intake.read_current_register(spark, folder).inputFiles())
    upload = _file(spark, 1, 9, "1003,new,2015-01-01 00:00:00,25.0,121.0\n1500,new,2015-01-01 00:00:00,25.0,121.0\n")
    merged = _told(intake.upsert_register_table(spark, folder, upload, f"{folder}-intake"))
    assert merged == {**{i: ("old", "register") for i in range(1000, 1100)}, 1003: ("new", "upload"), 1500: ("new", "upload")}
    after = set(intake.read_current_register(spark, folder).inputFiles())
    bucket = lambda files: {f.split("bucket=")[1].split("/")[0] for f in files}
    assert len(bucket(before)) > 8 and len(bucket(before - after)) == 1 and len(bucket(after - before)) == 2


def test_an_empty_register_takes_uploads(spark):
    folder = f"{_run_dir()}/register"
    intake.start_register(spark, spark.createDataFrame([], REGISTER), folder)
    assert intake.read_current_register(spark, folder).collect() == []
    upload = _file(spark, 1, 9, "7,new,2015-01-01 00:00:00,25.0,121.0\n")
    assert _told(intake.upsert_register_table(spark, folder, upload, f"{folder}-intake")) == {7: ("new", "upload")}


def test_stop_before_publishing_leaves_the_last_register(spark, monkeypatch):
    run = _run_dir()
    _register(spark, f"{run}/register")
    upload = _file(spark, 1, 9, "1,new,2015-01-01 00:00:00,25.0,121.0\n")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(intake, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            intake.upsert_register_table(spark, f"{run}/register", upload, f"{run}/intake")
    assert {r.category for r in intake.read_current_register(spark, f"{run}/register").collect()} == {"old"}
    again = _told(intake.upsert_register_table(spark, f"{run}/register", upload, f"{run}/intake"))
    assert again[1] == ("new", "upload")


def test_mining_again_takes_in_a_new_file(spark):
    run = _run_dir()
    line = "{},car,2015-01-01 0{}:00:00,25.0,121.0\n"
    first = _file(spark, 1, 1, line.format(1, 1) + line.format(2, 2))
    second = _file(spark, 2, 2, line.format(3, 3))
    patterns = lambda files: {tuple(r.ids) for r in intake.mine_from_uploads(spark, files, run, f"{run}/export").collect()}
    assert patterns(first) == {(1, 2)}
    assert patterns(second) == {(1, 2), (1, 3), (2, 3), (1, 2, 3)}
    assert patterns(first) == {(1, 2), (1, 3), (2, 3), (1, 2, 3)}


def test_stopped_refresh_runs_again_with_other_rows(spark, monkeypatch):
    rows = [(i, "car", dt.datetime(2015, 1, 1, i), 25.0, 121.0) for i in range(1, 6)]
    incidents = spark.createDataFrame(rows, "incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double")
    store = _run_dir()
    old = incidents.where("incident_id < 3")
    before = {tuple(r.ids) for r in mine_patterns(spark, old, store).collect()}

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental, "_record", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh_patterns(spark, store, old, incidents.where("incident_id = 3"), "b", 86400, 1.0)
    added = incremental.refresh_patterns(spark, store, old, incidents.where("incident_id >= 3"), "b", 86400, 1.0)
    assert len(before) + added.count() == 2 ** 5 - 5 - 1


def test_line_feed_within_a_quoted_field_is_quarantined(spark):
    upload = _file(spark, 1, 1, '1,car,"2015-01-01 00:00:00\n",25.0,121.0\n2,car,2015-01-01 00:00:00,"25.0\n",121.0\n3,car,2015-01-01 00:00:00,25.0,121.0\n')
    table = _run_dir()
    assert [r.incident_id for r in intake.intake_files(spark, upload, table).collect()] == [3]
    assert {r.record_no for r in intake.quarantined_records(spark, table).collect()} == {1, 2}
