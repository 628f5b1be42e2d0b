"""Counts stay exact when one vehicle, destination or repeated line holds a third of the rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from stopwise.operators import counts, quality
from stopwise.operators.pings import parse_pings


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up feed for the test: a hot bus, a hot destination and a line resent many times.
    rnd = random.Random(11)
    values = []
    for i in range(30_000):
        vehicle = "ID_T001" if i % 3 == 0 else f"V{rnd.randint(1, 500)}"
        dest = "Terminal" if i % 3 == 1 else rnd.choice(["", "u", "Museo", "Otro", "Plaza", f"D{rnd.randint(1, 40)}"])
        values.append(f"{vehicle};{rnd.randint(1, 9)};{rnd.randint(1, 9)};{rnd.randint(-100, 5000)};{dest}")
    values += ["ID_T001;1;1;7;Terminal"] * 10_000
    ts = dt.datetime(2026, 3, 2)
    rows = [(i, ts, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, value string").repartition(8)
    return values, lines


def _stops(values):
    for v in values:
        p = v.split(";")
        dest = p[4] if len(p) > 4 else None
        if dest is not None and dest.strip("u"):
            yield p[0], dest


def test_hot_vehicle_and_destination(skewed):
    values, lines = skewed
    pings = parse_pings(lines)
    per_vehicle = Counter(v for v, _ in _stops(values))
    assert {r.vehicle_id: r.stops for r in counts.stops_per_vehicle(pings).collect()} == per_vehicle
    reach = defaultdict(set)
    per_dest = Counter()
    for v, d in _stops(values):
        reach[d].add(v)
        per_dest[d] += 1
    got = {r.destination: (r.vehicles, r.stops) for r in counts.destination_reach(pings).collect()}
    assert got == {d: (len(reach[d]), per_dest[d]) for d in per_dest}
    summary = {r.vehicle_id: r for r in counts.vehicle_activity_summary(pings).collect()}
    hot = summary["ID_T001"]
    assert hot.pings == sum(1 for v in values if v.startswith("ID_T001;"))
    assert hot.destinations == len({d for v, d in _stops(values) if v == "ID_T001"})


def test_hot_repeated_line(skewed):
    values, lines = skewed
    got = {r.value: (r.copies, r.ids) for r in quality.repeated_lines(lines).collect()}
    expected = {v: (n, n) for v, n in Counter(values).items() if n >= 2}
    assert got == expected
    assert got["ID_T001;1;1;7;Terminal"][0] >= 10_000
