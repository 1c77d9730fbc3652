"""Streams over feeds built here: restart without loss or repeats, replayed batches, late rows."""

import datetime as dt
import random
import tempfile

from nearrepeat.operators.proximity import near_pairs
from nearrepeat.plans.mining import mine_patterns
from nearrepeat.streaming import register_stream as rs

SCHEMA = rs.REGISTER_SCHEMA


def _rows(n, seed, start_id=1):
    rnd = random.Random(seed)
    base = dt.datetime(2015, 1, 1)
    out = []
    for i in range(n):
        t = base + dt.timedelta(seconds=rnd.randrange(0, 20 * 86400))
        rep = t + dt.timedelta(hours=rnd.randrange(1, 24 * 400))
        out.append((start_id + i, "a", t, 25.0 + rnd.random() * 0.02, 121.5 + rnd.random() * 0.02,
                    None, 1, 7, rep, None))
    return out


def _write_piece(spark, rows, feed, k):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{feed}/piece={k:03d}")


def test_restart_without_loss_or_repeats(spark):
    rows = sorted(_rows(240, 1), key=lambda r: r[8])
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for k in range(3):
        _write_piece(spark, rows[k * 40:(k + 1) * 40], feed, k)
    rs.start_near_repeat_stream(spark, feed, f"{run}/store", f"{run}/ck", 86400, 1.0, patterns=True).awaitTermination()
    for k in range(3, 6):
        _write_piece(spark, rows[k * 40:(k + 1) * 40], feed, k)
    rs.start_near_repeat_stream(spark, feed, f"{run}/store", f"{run}/ck", 86400, 1.0, patterns=True).awaitTermination()
    full = spark.createDataFrame(rows, SCHEMA)
    pats = sorted(tuple(r.ids) for r in rs.stream_patterns(spark, f"{run}/store").collect())
    expected = sorted(tuple(r.ids) for r in mine_patterns(spark, full, tempfile.mkdtemp(dir="/tmp"), 86400, 1.0).collect())
    assert pats == expected and len(pats) == len(set(pats))
    pairs = sorted((r.id_a, r.id_b) for r in rs.stream_pairs(spark, f"{run}/store").collect())
    assert pairs == sorted((r.id_a, r.id_b) for r in near_pairs(full, 86400, 1.0).collect())


def test_replayed_batch_is_not_written_twice(spark):
    rows = _rows(60, 2)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    sink = rs.NearRepeatSink(store, 86400, 1.0)
    first, second = spark.createDataFrame(rows[:30], SCHEMA), spark.createDataFrame(rows[30:], SCHEMA)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    got = sorted((r.id_a, r.id_b) for r in rs.stream_pairs(spark, store).collect())
    full = spark.createDataFrame(rows, SCHEMA)
    assert got == sorted((r.id_a, r.id_b) for r in near_pairs(full, 86400, 1.0).collect())


def test_daily_counts_take_late_rows(spark):
    rows = _rows(80, 3)
    late = [(1000, "a", dt.datetime(2015, 1, 2, 10), 25.0, 121.5, None, 1, 7, dt.datetime(2016, 1, 20), None)]
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    _write_piece(spark, rows, feed, 0)
    _write_piece(spark, late, feed, 1)
    rs.start_daily_counts(spark, feed, f"{run}/out", f"{run}/ck").awaitTermination()
    got = {(r.district_id, r.day): r.n for r in rs.current_daily_counts(spark, f"{run}/out").collect()}
    expected = {}
    for r in rows + late:
        expected[(r[6], r[2].date())] = expected.get((r[6], r[2].date()), 0) + 1
    assert got == expected


def test_tip_intake_keeps_each_tip_once_across_restarts(spark):
    base = dt.datetime(2016, 5, 1, 12)
    # Invented tips; the second piece re-delivers tip 2 exactly, as an at-least-once feed may.
    tips = [(1, base, "web", "25.05,121.565", None, None, None, None, None, "seen a car"),
            (2, base + dt.timedelta(hours=1), "app", None, [25.0, 121.0], None, None, None, 7, "noise"),
            (3, base + dt.timedelta(hours=2), "map", None, None, (25.1, None), None, None, None, "pin")]
    feed = tempfile.mkdtemp(prefix="tips-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="tipstream-", dir="/tmp")
    spark.createDataFrame(tips[:2], rs.TIPS_SCHEMA).coalesce(1).write.parquet(f"{feed}/piece=000")
    rs.start_tip_intake(spark, feed, f"{run}/out", f"{run}/ck").awaitTermination()
    spark.createDataFrame([tips[1], tips[2]], rs.TIPS_SCHEMA).coalesce(1).write.parquet(f"{feed}/piece=001")
    rs.start_tip_intake(spark, feed, f"{run}/out", f"{run}/ck").awaitTermination()
    raw = spark.read.parquet(f"{run}/out").groupBy("tip_id").count().collect()
    assert sorted((r.tip_id, r["count"]) for r in raw) == [(1, 1), (2, 1), (3, 1)]
    got = {r.tip_id: (r.lat, r.lng) for r in rs.taken_tips(spark, f"{run}/out").collect()}
    assert got == {1: (25.05, 121.565), 2: (25.0, 121.0), 3: (None, None)}


def test_very_late_rows_are_taken_after_a_future_one(spark):
    base = dt.datetime(2016, 5, 1, 12)
    # Invented rows: one dated far ahead comes first, and the last piece is far behind it.
    days = [base, dt.datetime(2025, 1, 1), base - dt.timedelta(days=60), base - dt.timedelta(days=500)]
    tips, feed, run = (tempfile.mkdtemp(prefix=f"{n}-", dir="/tmp") for n in ("tips", "feed", "late"))
    for i, day in enumerate(days):
        spark.createDataFrame([(i, day, "web", "25.0,121.5", None, None, None, None, None, "x")], rs.TIPS_SCHEMA).write.parquet(f"{tips}/piece=00{i}")
        rs.start_tip_intake(spark, tips, f"{run}/tips", f"{run}/tips-ck").awaitTermination()
        _write_piece(spark, [(i, "a", day, 25.0, 121.5, None, 1, 7, day, None)], feed, i)
        rs.start_daily_counts(spark, feed, f"{run}/days", f"{run}/days-ck").awaitTermination()
    assert {r.tip_id for r in rs.taken_tips(spark, f"{run}/tips").collect()} == {0, 1, 2, 3}
    assert {(r.day, r.n) for r in rs.current_daily_counts(spark, f"{run}/days").collect()} == {(d.date(), 1) for d in days}
