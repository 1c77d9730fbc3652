"""Type sequences against a brute-force listing of every ordering of tied times."""

import datetime as dt
import itertools
from collections import Counter

import pytest

from nearrepeat import jobs
from nearrepeat.operators import summaries


def _brute(members):
    by_pattern = {}
    for r in members:
        by_pattern.setdefault(tuple(r.ids), []).append(r)
    out = Counter()
    for ids, rows in by_pattern.items():
        groups = [list(g) for _, g in itertools.groupby(sorted(rows, key=lambda r: r.occurred_at),
                                                        key=lambda r: r.occurred_at)]
        for combo in itertools.product(*[list(itertools.permutations(g)) for g in groups]):
            out[(ids, tuple(r.category for part in combo for r in part))] += 1
    return out


def test_type_sequences_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    members = summaries.pattern_members(jobs.mined_patterns(spark, folder), jobs._incidents(spark, folder))
    rows = members.collect()
    expected = _brute(rows)
    got = Counter((tuple(r.ids), tuple(r.sequence)) for r in summaries.type_sequences(members).collect())
    assert got == expected
    counts = {tuple(r.sequence): r.n for r in summaries.type_sequence_counts(members).collect()}
    per_seq = Counter()
    for (_, seq), n in expected.items():
        per_seq[seq] += n
    assert counts == dict(per_seq)


def test_tied_members_give_factorial_orderings(spark):
    import datetime as dt
    t = dt.datetime(2015, 1, 1, 12)
    rows = [([1, 2, 3, 4], 1, "a", t, 25.0, 121.0), ([1, 2, 3, 4], 2, "b", t, 25.0, 121.0),
            ([1, 2, 3, 4], 3, None, t, 25.0, 121.0), ([1, 2, 3, 4], 4, "a", t + dt.timedelta(hours=1), 25.0, 121.0)]
    members = spark.createDataFrame(rows, "ids array<bigint>, incident_id bigint, category string, "
                                          "occurred_at timestamp_ntz, lat double, lng double")
    seqs = [tuple(r.sequence) for r in summaries.type_sequences(members).collect()]
    assert len(seqs) == 6 and all(s[3] == "a" for s in seqs) and len(set(seqs)) == 6


def test_many_tied_members_are_counted_without_listing_their_orderings(spark):
    import datetime as dt
    import math
    t = dt.datetime(2015, 1, 1, 12)
    ids, mixed = list(range(13)), list(range(20, 34))
    rows = [(ids, i, "a", t) for i in ids] + [(mixed, i, "b" if i == 20 else None, t) for i in mixed]
    members = spark.createDataFrame(rows, "ids array<bigint>, incident_id bigint, category string, occurred_at timestamp_ntz")
    got = {tuple(r.sequence): r.n for r in summaries.type_sequence_counts(members).collect()}
    places = {tuple("b" if i == k else None for i in range(14)): math.factorial(13) for k in range(14)}
    assert got == {("a",) * 13: math.factorial(13)} | places


@pytest.mark.parametrize("summary", [summaries.pattern_markers, summaries.type_sequence_counts, lambda m: summaries.pattern_stats(m, 1.0)])
def test_summaries_of_members_dealt_by_their_first_are_the_same_without_moving_them_again(spark, summary):
    patterns = spark.createDataFrame([([1, 2],), ([1, 3],), ([1, 2, 3],), ([2, 3],), ([2, 9],)], "ids array<long>")
    at = lambda hour: dt.datetime(2015, 1, 1, hour)
    incidents = spark.createDataFrame(  # 3 comes twice, 9 is not registered
        [(1, "a", at(1), 25.0, 121.0), (2, None, at(1), 25.0, 121.0), (3, "b", at(3), 25.1, 121.0), (3, "b", at(3), 25.1, 121.0)],
        "incident_id long, category string, occurred_at timestamp_ntz, lat double, lng double")
    members = summaries.members_together(patterns, incidents)
    plain = summaries.pattern_members(patterns, incidents)
    assert sorted(map(str, members.drop("first").collect())) == sorted(map(str, plain.collect()))
    assert sorted(map(str, summary(members).collect())) == sorted(map(str, summary(plain).collect()))
    moved = lambda rows: "hashpartitioning(ids" in rows._jdf.queryExecution().executedPlan().toString()
    assert moved(summary(plain)) and not moved(summary(members))
