"""The nightly update on made-up reports: corrections, new reports, repeats and stops."""

import datetime as dt
import random
import tempfile

import pytest

from nearrepeat.operators.proximity import usable_points
from nearrepeat.plans import intake, nightly
from nearrepeat.plans.mining import mine_patterns

REGISTER = ("incident_id bigint, category string, occurred_at timestamp_ntz, lat double, lng double, address string, "
            "district_id bigint, station_id bigint, reported_at timestamp_ntz, case_id bigint")
RNG = random.Random(9)


def place():
    return dt.datetime(2015, 1, RNG.randint(1, 4), RNG.randint(0, 23)), round(25 + RNG.random() * 0.03, 5), round(121 + RNG.random() * 0.03, 5)


def upload(spark, file_id, ids):
    lines = ["ID,category,time,lat,lng", *("{},car,{},{},{}".format(i, *place()) for i in ids), "x,not,a,report,"]
    return spark.createDataFrame([(file_id, 9, dt.datetime(2020, 1, file_id), "\n".join(lines))],
                                 "file_id bigint, station_id bigint, received_at timestamp_ntz, content string")


def told(rows):
    return sorted(tuple(r.ids) for r in rows.collect())


@pytest.fixture(scope="module")
def store(spark):
    folder = tempfile.mkdtemp(prefix="nightly-", dir="/tmp") + "/store"
    rows = [(i, "old", *place(), None, 5, 3, dt.datetime(2015, 2, 1), None) for i in range(1, 61)]
    nightly.start_store(spark, spark.createDataFrame(rows, REGISTER), folder)
    return folder


def mined_anew(spark, store):
    run = tempfile.mkdtemp(prefix="anew-", dir="/tmp") + "/run"
    return told(mine_patterns(spark, intake.read_current_register(spark, f"{store}/register"), run))


def test_changes_lead_from_the_old_patterns_to_the_new(spark, store):
    before = told(nightly.live_patterns(spark, store))
    files = upload(spark, 1, [*range(50, 60), *range(100, 112)])
    changes = nightly.nightly_update(spark, store, files)
    added, removed = told(changes.where("change = 'added'")), told(changes.where("change = 'removed'"))
    after = told(nightly.live_patterns(spark, store))
    assert before and added and removed and not set(added) & set(before) and set(removed) <= set(before)
    assert after == mined_anew(spark, store) == sorted({*before} - {*removed} | {*added})
    assert intake.quarantined_records(spark, f"{store}/intake").count() == 1
    # The same files again.
    register = sorted(map(tuple, usable_points(intake.read_current_register(spark, f"{store}/register")).collect()))
    assert nightly.nightly_update(spark, store, files).collect() == []
    assert told(nightly.live_patterns(spark, store)) == after
    assert sorted(map(tuple, usable_points(intake.read_current_register(spark, f"{store}/register")).collect())) == register


def test_a_stop_between_the_tables_is_made_up_for(spark, store, monkeypatch):
    before = told(nightly.live_patterns(spark, store))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(nightly, "update_patterns", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.nightly_update(spark, store, upload(spark, 2, range(1, 9)))
    with monkeypatch.context() as m:
        m.setattr(nightly, "_publish_patterns", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.nightly_update(spark, store, upload(spark, 3, range(30, 35)))
    assert told(nightly.live_patterns(spark, store)) == before != mined_anew(spark, store)
    nightly.update_patterns(spark, store)
    assert told(nightly.live_patterns(spark, store)) == mined_anew(spark, store)
