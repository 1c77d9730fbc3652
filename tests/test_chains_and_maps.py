"""Chains, map cells, station routing and register repairs, on rows made up here."""

import datetime as dt
import random
import tempfile

import pytest

from nearrepeat.operators.components import components
from nearrepeat.operators.mapcells import hotspot_cells, write_map_clusters
from nearrepeat.operators.routing import route_desk_reports
from nearrepeat.plans.chains import near_repeat_chains
from nearrepeat.plans.cleanup import clean_register

INCIDENTS = "incident_id long, occurred_at timestamp_ntz, lat double, lng double"
DAY = dt.datetime(2015, 3, 1)


def _folder():
    return tempfile.mkdtemp(prefix="maps-", dir="/tmp") + "/run"


def test_chain_of_a_thousand_links(spark):
    # 1001 incidents 0.56 km apart along a line, in random order of id; two more alone, one without a time.
    ids = random.Random(1).sample(range(10, 5000), 1001)
    rows = [(i, DAY, 25.0 + 0.005 * k, 121.0) for k, i in enumerate(ids)] + [(5, DAY, 10.0, 10.0), (6, DAY, 40.0, 10.0), (7, None, 25.0, 121.0)]
    got = near_repeat_chains(spark, spark.createDataFrame(rows, INCIDENTS), _folder()).collect()
    assert {(r.incident_id, r.chain_id, r.chain_size) for r in got} == {(i, min(ids), 1001) for i in ids} and len(got) == 1001


def test_components_equal_a_plain_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000, 1000 + k) for k in range(200)]
    group = {x: x for link in links for x in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {x: low if g == high else g for x, g in group.items()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = components(spark, spark.createDataFrame(links, "a long, b long"), _folder()).collect()
    assert sorted(map(tuple, got)) == sorted((x, group[x]) for x in linked)


def test_chains_of_nothing(spark):
    assert near_repeat_chains(spark, spark.createDataFrame([], INCIDENTS), _folder()).count() == 0


def test_clusters_add_up_over_the_zooms(spark):
    rng = random.Random(2)
    rows = [(i, None, rng.uniform(-85, 85), rng.uniform(-180, 180)) for i in range(400)]
    rows += [(900, DAY, 86.0, 1.0), (901, DAY, 0.0, 0.0), (902, DAY, None, 1.0), (903, DAY, 1.0, 180.0), (904, DAY, 60.0, -180.0)]
    cells = write_map_clusters(spark, spark.createDataFrame(rows, INCIDENTS), _folder()).collect()
    n = {(c.zoom, c.x, c.y): c.n for c in cells}
    assert {z: sum(v for k, v in n.items() if k[0] == z) for z in range(8, 13)} == dict.fromkeys(range(8, 13), 401)
    for (z, x, y), v in n.items():
        assert z == 12 or v == sum(n.get((z + 1, 2 * x + i, 2 * y + j), 0) for i in (0, 1) for j in (0, 1))
    # 60 degrees north: ln(tan + 1 / cos) = 1.316958, so y is floor(1024 (1 - 0.419199) / 2) at zoom 8.
    assert (8, 0, 297) in n


def test_hot_spot_scores_by_hand(spark):
    # Three cells in a row with 1, 1 and 4 incidents, and one far away with 2: N = 4, M = 2, S = sqrt(1.5).
    spots = [(25.001, 121.001)] + [(25.001, 121.006)] + [(25.001, 121.011)] * 4 + [(30.0, 100.0)] * 2
    frame = spark.createDataFrame([(i, None, *s) for i, s in enumerate(spots)], INCIDENTS)
    got = {(r.cell_row, r.cell_col): (r.n, r.gi_z) for r in hotspot_cells(frame).collect()}
    # Neighbourhoods: {1, 1}, {1, 1, 4}, {1, 4} and {2}; (2 - 4) / (sqrt(1.5) sqrt(4 / 3)) = -sqrt(2).
    assert got == {(5000, 24200): (1, -1.414214), (5000, 24201): (1, 0.0), (5000, 24202): (4, 0.707107), (6000, 20000): (2, 0.0)}


@pytest.mark.parametrize("spots", [[], [(25.0, 121.0)], [(25.0, 121.0), (25.0, 121.006)], [(25.0, 121.0), (50.0, 10.0)]])
def test_hot_spots_without_a_spread(spark, spots):
    frame = spark.createDataFrame([(i, None, *s) for i, s in enumerate(spots)], INCIDENTS)
    assert [r.gi_z for r in hotspot_cells(frame).collect()] == [None] * len(spots)


def test_routing_finds_far_stations_and_breaks_ties(spark):
    stations = spark.createDataFrame([(7, "online desk", None, None), (3, "precinct", 10.0, 20.0), (2, "precinct", 10.0, 20.0), (4, "precinct", -60.0, 179.9),
                                      (5, "substation", None, 1.0)], "station_id long, kind string, lat double, lng double")
    rows = [(1, 7, 10.01, 20.0), (2, 7, -60.0, -179.9), (3, 7, 89.0, -100.0), (4, 7, None, 20.0), (5, 3, 10.0, 20.0), (6, 7, -10.0, -160.5)]
    reports = spark.createDataFrame(rows, "incident_id long, station_id long, lat double, lng double")
    got = {r.incident_id: (r.to_station_id, r.dist_km and round(r.dist_km)) for r in route_desk_reports(spark, reports, stations, _folder()).collect()}
    assert got == {1: (2, 1), 2: (4, 11), 3: (2, 8961), 4: (None, None), 6: (4, 5800)}  # arcs of 80.50 and 52.10 degrees
    nowhere = route_desk_reports(spark, reports, stations.where("kind <> 'precinct'"), _folder()).collect()
    assert {(r.to_station_id, r.dist_km) for r in nowhere} == {(None, None)} and len(nowhere) == 5


def test_each_repair_is_made_and_logged(spark):
    districts = spark.createDataFrame([(1, 25.0, 121.0, 25.1, 121.1), (2, 25.1, 121.0, 25.2, 121.1), (3, 0.0, 100.0, 60.0, 130.0)],
                                      "district_id long, south double, west double, north double, east double")
    rows = [(10, "Car theft ", DAY, 25.05, 121.05, "1, Main St", 1), (11, "car theft", DAY, 121.05, 25.05, "x", 1),  # exchanged: the same event
            (12, "bike", DAY, None, None, "1 MAIN st ", 1), (13, "bike", DAY, 0.0, 0.0, "unknown", 1), (14, " ", DAY, 25.1, 121.0, None, None),
            (15, None, DAY, 25.1, 121.0, "", 2), (16, "house", None, 50.0, 110.0, None, None), (17, "house", None, 70.0, 10.0, None, None),
            (18, "fire", DAY, 25.3, 121.0, "two", 1), (19, "fire", DAY, 25.4, 121.0, "two", 1), (20, "fire", DAY, None, 5.0, "two", 1)]
    frame = spark.createDataFrame(rows, "incident_id long, category string, occurred_at timestamp_ntz, lat double, lng double, address string, district_id long")
    run = _folder()
    got = {r.incident_id: (r.event_id, r.category, r.lat, r.lng, r.district_id) for r in clean_register(spark, frame, districts, run).collect()}
    assert got == {
        10: (10, "car theft", 25.05, 121.05, 1), 11: (10, "car theft", 25.05, 121.05, 1), 12: (12, "bike", 25.05, 121.05, 1), 13: (13, "bike", None, None, 1),
        14: (14, None, 25.1, 121.0, 2), 15: (14, None, 25.1, 121.0, 2), 16: (16, "house", 50.0, 110.0, 3), 17: (17, "house", 70.0, 10.0, None),
        18: (18, "fire", 25.3, 121.0, 1), 19: (19, "fire", 25.4, 121.0, 1), 20: (20, "fire", None, None, 1)}
    log = {(r.incident_id, r.field): (r.old, r.new, r.reason) for r in spark.read.parquet(f"{run}/log").collect()}
    exchanged, borrowed, unusable = "latitude and longitude exchanged", "position of the address", "position unusable"
    assert log == {
        (10, "category"): ("Car theft ", "car theft", "spelling"), (11, "lat"): ("121.05", "25.05", exchanged), (11, "lng"): ("25.05", "121.05", exchanged),
        (11, "event_id"): ("11", "10", "another report of the event"), (12, "lat"): (None, "25.05", borrowed), (12, "lng"): (None, "121.05", borrowed),
        (13, "lat"): ("0.0", None, unusable), (13, "lng"): ("0.0", None, unusable), (14, "category"): (" ", None, "spelling"),
        (14, "district_id"): (None, "2", "district of the position"), (15, "event_id"): ("15", "14", "another report of the event"),
        (16, "district_id"): (None, "3", "district of the position"), (20, "lng"): ("5.0", None, unusable)}
