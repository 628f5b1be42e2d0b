"""Parsing, the stop test and slots on hand-written lines, including odd ones."""

import datetime as dt

import pytest

from stopwise.operators.pings import filter_stops, parse_pings, with_slot
from stopwise.operators.counts import pings_per_slot, stops_per_vehicle

# Made-up lines for the test; each row is (value, malformed, is stop, has tick).
CASES = [
    ("5;1;1;10", True, False, True),
    ("5;1;1;abc;Plaza", True, True, False),
    ("", True, False, False),
    (None, True, False, False),
    ("5;1;1;10;Plaza;extra", False, True, True),
    ("5;1;1;10; ", False, True, True),
    ("5;1;1;10;uuu", False, False, True),
    ("5;1;1;10;U", False, True, True),
    ("5;1;1;10;Uu", False, True, True),
    ("5;1;1; 12 ;Plaza", False, True, True),
    ("5;1;1;+12;Plaza", False, True, True),
    ("5;1;1;12.5;Plaza", True, True, False),
    ("5;1;1;\t12;Plaza", True, True, False),
    ("5;1;1;99999999999999999999;Plaza", True, True, False),
    ("5;1;1;-9223372036854775808;Plaza", False, True, True),
    ("5;1;1;;Plaza", True, True, False),
    ("PING", True, False, False),
]


@pytest.fixture(scope="module")
def lines(spark):
    ts = dt.datetime(2026, 3, 2)
    rows = [(i, ts, v) for i, (v, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, value string")


def test_malformed_flag_and_stops(lines):
    pings = {r.line_id: r for r in parse_pings(lines).collect()}
    stops = {r.line_id for r in filter_stops(parse_pings(lines)).collect()}
    for i, (value, malformed, stop, has_tick) in enumerate(CASES):
        assert pings[i].is_malformed == malformed, value
        assert (i in stops) == stop, value
        assert (pings[i].tick is not None) == has_tick, value


def test_fields_are_verbatim(lines):
    pings = {r.line_id: r for r in parse_pings(lines).collect()}
    assert pings[5].destination == " "
    assert pings[9].tick == 12
    assert pings[10].tick == 12
    assert pings[14].tick == -9223372036854775808
    assert pings[2].vehicle_id == "" and pings[2].coord_a is None
    assert pings[3].vehicle_id is None
    assert pings[16].vehicle_id == "PING" and pings[16].coord_a is None


def test_slots_round_down(spark):
    ticks = [0, 499, 500, -1, -500, -501, 9223372036854775807, -9223372036854775808]
    df = spark.createDataFrame([(t,) for t in ticks], "tick bigint")
    got = [r.slot for r in with_slot(df).collect()]
    assert got == [0, 0, 1, -1, -1, -2, 9223372036854775807 // 500, -9223372036854775808 // 500]


def test_counts_keep_repeats_and_bad_ticks(lines, spark):
    doubled = lines.unionByName(lines)
    per_vehicle = {r.vehicle_id: r.stops for r in stops_per_vehicle(parse_pings(doubled)).collect()}
    single = {r.vehicle_id: r.stops for r in stops_per_vehicle(parse_pings(lines)).collect()}
    assert per_vehicle["5"] == 2 * single["5"]
    slots = {r.slot: r.pings for r in pings_per_slot(parse_pings(lines)).collect()}
    # Six lines with tick 10 (one without a destination field) and two with tick 12.
    assert slots == {0: 8, -9223372036854775808 // 500: 1}
