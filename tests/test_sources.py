"""Uploaded CSV text, intake, pattern files and tip positions, on rows built here."""

import datetime as dt
import glob
import tempfile

import pytest
from nearrepeat.plans.intake import intake_files, latest_records, merge_uploads, quarantined_records
from nearrepeat.sources.pattern_files import export_lines, import_saved_runs, read_sectioned, write_sectioned

# An invented upload with a byte-order mark, CRLF, a quoted comma, a doubled
# quote, an embedded newline, a repeated header, a sixth column, bad values
# and an unclosed quote at the end.
UPLOAD = ('﻿ID,category,time,lat,lng\r\n'
          '1,"house, back door",2015-01-01 00:00:00,25.05,121.565\r\n'
          '\r\n'
          '2,"say ""hi""",2015-01-01 06:00:00,25.05,121.565,extra\n'
          'id,category,time,lat,lng\n'
          '3,"two\nlines",2015-02-29 00:00:00,25.0,121.0\n'
          '4,car,2016-02-29 00:00:00, 25.1 ,121.2\n'
          '5,car,2016-03-01 00:00,25.1,121.2\n'
          'x6,car,2016-03-01 00:00:00,25.1,121.2\n'
          '7,,2016-03-01 00:00:00,95.0,121.2\n'
          '8,"open,2016-03-01 00:00:00,25.1,121.2\n')


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, station_id bigint, received_at timestamp_ntz, content string")


def test_intake_validates_and_is_idempotent(spark):
    files = _files(spark, [(1, 9, dt.datetime(2020, 1, 1), UPLOAD)])
    table = tempfile.mkdtemp(prefix="intake-", dir="/tmp")
    valid = {r.incident_id: r for r in intake_files(spark, files, table).collect()}
    assert sorted(valid) == [1, 2, 4]
    assert valid[4].lat == 25.1 and valid[2].category == 'say "hi"'
    reasons = {r.record_no: r.reason for r in quarantined_records(spark, table).collect()}
    assert reasons == {5: "bad time", 7: "bad time", 8: "bad id", 9: "bad latitude", 10: "unclosed quote"}
    assert intake_files(spark, files, table).count() == 3


def test_latest_record_wins_and_merge(spark):
    a = "1,car,2015-01-01 00:00:00,25.0,121.0\n2,car,2015-01-01 00:00:00,25.0,121.0\n"
    b = "1,bike,2015-01-02 00:00:00,25.5,121.5\n"
    files = _files(spark, [(10, 1, dt.datetime(2020, 1, 2), a), (11, 2, dt.datetime(2020, 1, 1), b)])
    recs = intake_files(spark, files, tempfile.mkdtemp(prefix="intake-", dir="/tmp"))
    win = {r.incident_id: r for r in latest_records(recs, files).collect()}
    assert win[1].category == "car" and win[1].station_id == 1
    reg = spark.createDataFrame(
        [(1, "old", dt.datetime(2014, 1, 1), 1.0, 2.0, "addr", 5, 3, dt.datetime(2014, 1, 2), 77),
         (3, "keep", dt.datetime(2014, 1, 1), 1.0, 2.0, None, 5, 3, dt.datetime(2014, 1, 2), None)],
        "incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double, address string, "
        "district_id bigint, station_id bigint, reported_at timestamp_ntz, case_id bigint")
    merged = {r.incident_id: r for r in merge_uploads(reg, latest_records(recs, files)).collect()}
    assert merged[1].category == "car" and merged[1].address == "addr" and merged[1].source == "upload"
    assert merged[2].address is None and merged[2].source == "upload"
    assert merged[3].source == "register" and merged[3].category == "keep"
    again = merge_uploads(merge_uploads(reg, latest_records(recs, files)).drop("source"), latest_records(recs, files))
    assert sorted(again.collect()) == sorted(merge_uploads(reg, latest_records(recs, files)).collect())


def test_export_import_round_trip(spark):
    pats = spark.createDataFrame([([5, 6], 2), ([10, 9], 2), ([5, 6, 10], 3)], "ids array<bigint>, size int")
    pats = pats.selectExpr("array_sort(ids) AS ids", "size")
    lines = export_lines(pats).orderBy("size", "sep", "ids").select("size", "line").collect()
    assert [r.line for r in lines] == ["", "5,6", "9,10", "", "5,6,10"]
    path = tempfile.mkdtemp(prefix="export-", dir="/tmp") + "/file"
    write_sectioned(pats, path, single_file=True)
    text = "".join(open(f).read() for f in sorted(glob.glob(path + "/part-*")))
    assert text == "\n5,6\n9,10\n\n5,6,10\n"
    assert sorted(read_sectioned(spark, path).collect()) == sorted(pats.collect())


def test_import_both_layouts(spark):
    runs = spark.createDataFrame(
        [(1, 1, ",,,"), (1, 2, "6,5,,"), (1, 3, "9, 10,,"), (1, 4, ",,,"), (1, 5, "10,5,6,"),
         (2, 1, ""), (2, 2, "5,6"), (2, 3, "5,6"), (2, 4, "5,x"), (2, 5, "")],
        "run_id bigint, line_no int, line string")
    got = {(r.run_id, r.line_no): (r.ids, r.size) for r in import_saved_runs(runs).collect()}
    assert got == {(1, 2): ([5, 6], 2), (1, 3): ([9, 10], 2), (1, 5): ([5, 6, 10], 3),
                   (2, 2): ([5, 6], 2), (2, 3): ([5, 6], 2), (2, 4): (None, None)}


def test_register_upsert_twice_gives_the_same_register(spark):
    from nearrepeat.plans.intake import start_register, upsert_register_table
    files = _files(spark, [(1, 9, dt.datetime(2020, 1, 1), UPLOAD)])
    reg = spark.createDataFrame(
        [(1, "old", dt.datetime(2014, 1, 1), 1.0, 2.0, "addr", 5, 3, dt.datetime(2014, 1, 2), 77),
         (3, "keep", dt.datetime(2014, 1, 1), 1.0, 2.0, None, 5, 3, dt.datetime(2014, 1, 2), None)],
        "incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double, address string, "
        "district_id bigint, station_id bigint, reported_at timestamp_ntz, case_id bigint")
    run = tempfile.mkdtemp(prefix="register-", dir="/tmp")
    start_register(spark, reg, f"{run}/register")
    once = sorted(upsert_register_table(spark, f"{run}/register", files, f"{run}/intake").collect())
    twice = sorted(upsert_register_table(spark, f"{run}/register", files, f"{run}/intake").collect())
    assert [r.incident_id for r in once] == [1, 2, 3, 4]
    assert once == twice
