"""Counts and rankings over two small hand-written feeds, batch and merged."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stopwise.operators import counts
from stopwise.operators.pings import parse_pings, union_feeds

# Made-up feeds for the test: empty and 'u' destinations, slot edges, a late
# and a negative tick, '10.0' beside '10', and a name starting with 'u'.
FEED_A = [
    "1;10;20;0;Escuela",
    "1;10;21;499;",
    "2;10;20;500;Escuela",
    "2;11;20;999;Otro",
    "3;12;22;1000;Plaza",
    "3;12;22;1001;u",
]
FEED_B = [
    "1;12;22;1499;Plaza",
    "1;10;20;1500;Escuela",
    "2;11;20;20;Otro",
    "3;11;20;1600;Otro",
    "4;10.0;20;-1;Farmacia",
    "4;13;23;1700;universidad",
]


def _lines(spark, values, first_id):
    ts = dt.datetime(2026, 3, 2)
    rows = [(first_id + i, ts, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, value string")


@pytest.fixture(scope="module")
def a(spark):
    return parse_pings(_lines(spark, FEED_A, 0))


@pytest.fixture(scope="module")
def ab(spark):
    return union_feeds(parse_pings(_lines(spark, FEED_A, 0)), parse_pings(_lines(spark, FEED_B, 100)))


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, list) else r[key]: r[value] for r in df.collect()}


def test_stops_per_vehicle(a, ab):
    assert _as_dict(counts.stops_per_vehicle(a), "vehicle_id", "stops") == {"1": 1, "2": 2, "3": 1}
    assert _as_dict(counts.stops_per_vehicle(ab), "vehicle_id", "stops") == {"1": 3, "2": 3, "3": 2, "4": 2}


def test_stops_per_destination(ab):
    assert _as_dict(counts.stops_per_destination(ab), "destination", "stops") == {
        "Escuela": 3, "Farmacia": 1, "Otro": 3, "Plaza": 2, "universidad": 1,
    }


def test_top_destinations(a, ab):
    def top(df, **kw):
        return [(r.rank, r.destination, r.stops) for r in counts.top_destinations(df, **kw).collect()]

    assert top(a) == [(1, "Escuela", 2), (2, "Plaza", 1)]
    assert top(ab) == [(1, "Escuela", 3), (2, "Plaza", 2), (3, "Farmacia", 1)]
    assert top(a, exclude=()) == [(1, "Escuela", 2), (2, "Otro", 1), (3, "Plaza", 1)]
    assert top(ab, exclude=()) == [(1, "Escuela", 3), (2, "Otro", 3), (3, "Plaza", 2)]


def test_top_locations(a, ab):
    got = [(r.coord_a, r.coord_b, r.stops) for r in counts.top_locations(ab).collect()]
    assert got == [("10", "20", 3), ("11", "20", 3), ("12", "22", 2), ("10.0", "20", 1), ("13", "23", 1)]
    got_a = [(r.coord_a, r.coord_b, r.stops) for r in counts.top_locations(a).collect()]
    assert got_a == [("10", "20", 2), ("11", "20", 1), ("12", "22", 1)]


def test_pings_per_slot(a, ab):
    assert _as_dict(counts.pings_per_slot(a), "slot", "pings") == {0: 2, 1: 2, 2: 2}
    assert _as_dict(counts.pings_per_slot(ab), "slot", "pings") == {-1: 1, 0: 3, 1: 2, 2: 3, 3: 3}


def test_visit_matrix(a, ab):
    got = _as_dict(counts.visit_matrix(ab), ["vehicle_id", "destination"], "visits")
    assert got == {
        ("1", "Escuela"): 2, ("1", "Plaza"): 1, ("2", "Escuela"): 1, ("2", "Otro"): 2,
        ("3", "Otro"): 1, ("3", "Plaza"): 1, ("4", "Farmacia"): 1, ("4", "universidad"): 1,
    }
    assert counts.visit_matrix(a).agg(F.sum("visits")).first()[0] == 4


def test_ties_break_by_name(spark):
    # Destination totals with a tie at the cut and a tie below it.
    totals = spark.createDataFrame(
        [("escuela", 10), ("farmacia", 32), ("plaza", 32), ("kiosko", 7), ("planetario", 10)],
        "destination string, stops bigint",
    )
    got = [(r.destination, r.stops) for r in counts.rank_destinations(totals, 3).collect()]
    assert got == [("farmacia", 32), ("plaza", 32), ("escuela", 10)]
