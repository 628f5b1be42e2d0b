"""Clean pings, stays, distances, daily reports and shared visits on small rows made up for the tests."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stopwise.operators import alike, clean, journeys
from stopwise.operators.pings import parse_pings
from stopwise.plans import fleet_reports

CLEAN = "vehicle_id string, tick bigint, latitude decimal(9,6), longitude decimal(9,6), destination string"


@pytest.fixture
def known(spark):
    return spark.createDataFrame([("Mercado Norte", 1.0), ("Museo", 1.0)], "destination string, factor double")


def _pings(spark, values):
    noon = datetime(2024, 1, 1, 12)
    rows = [(i, noon + timedelta(hours=i), v) for i, v in enumerate(values)]
    return parse_pings(spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, value string"))


def test_repeats_and_spellings_of_one_ping_are_merged(spark, known):
    values = ["a;-27.410; -58.7;5;Museo", "a;-27.41;-58.70;+5;MUSEO ", "a;-27.41;-58.7;5;Museos", "a;-27.4100005;-58.7;5;u"]
    got = {tuple(r)[1:6] for r in clean.clean_pings(_pings(spark, values), known).collect()}
    west = Decimal("-58.700000")
    assert got == {
        (5, Decimal("-27.410000"), west, "Museo", 2),
        (5, Decimal("-27.410000"), west, "Museos", 1),
        (5, Decimal("-27.410001"), west, None, 1),
    }


def test_every_line_is_clean_or_set_aside(spark, known):
    good = ["a;90;180;1;", "a;-90.000;+0179.9999999999999999999999999999999999999999;1;", "a;0;00;1;"]
    bad = [
        "a;90.0000000000000000000000000000000000000001;0;1;", "a;91;0;1;", "a;0;180.1;1;", "a;.5;0;1;", "a;5.;0;1;", "a;1e1;0;1;",
        "a;\t5;0;1;", "a;5\n;0;1;", "a;NaN;0;1;", "a;;0;1;", ";0;0;1;", "a;0;0;x;Museo", "a;0;0;1", "", None, "a;٥;0;1;",
    ]
    pings = _pings(spark, good + bad)
    assert {r.line_id for r in clean.unusable_lines(pings).collect()} == set(range(len(good), len(good) + len(bad)))
    assert sum(r.lines for r in clean.clean_pings(pings, known).collect()) == len(good)
    assert clean.clean_pings(pings.limit(0), known).count() == 0


def test_stays_go_on_across_slots_and_end_on_the_move(spark):
    places = [("A", 1), ("A", 499), ("A", 600), ("B", 700), ("A", 800), ("A", 90_000), (None, 90_000), ("A", 90_001), ("A", -1)]
    rows = [("v", t, Decimal(0), Decimal(0), d) for d, t in places] + [("w", 3, Decimal(0), Decimal(x), "A") for x in (1, 2)]
    got = {tuple(r) for r in journeys.vehicle_stays(spark.createDataFrame(rows, CLEAN)).collect()}
    assert got == {
        ("v", "A", -1, 600, 4), ("v", "B", 700, 700, 1), ("v", "A", 800, 800, 1), ("v", "A", 90_000, 90_001, 2), ("w", "A", 3, 3, 2),
    }


def test_legs_count_for_the_day_they_end_on(spark):
    rows = [("v", -5, 0, 0, None), ("v", -1, 0, 90, "A"), ("v", -1, 0, 90, None), ("v", 86_400, 0, -90, None), ("v", 86_401, 0, -90, None), ("w", 1, 0, 0, None)]
    rows = [(v, t, Decimal(a), Decimal(b), d) for v, t, a, b, d in rows]
    got = {(r.vehicle_id, r.day): (round(r.km, 3), r.legs) for r in journeys.distance_per_day(spark.createDataFrame(rows, CLEAN)).collect()}
    assert got == {("v", -1): (10007.543, 1), ("v", 1): (20015.087, 2)}


def test_distances_of_many_positions_a_day(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["busy", "busy", "a", None]), rnd.randrange(-200_000, 200_000, 900), rnd.randrange(-80, 80), rnd.randrange(-170, 170), rnd.choice(["A", None])) for _ in range(1_500)]
    rows += [(v, t, a, b, "B") for v, t, a, b, _ in rows[:300]]
    places = defaultdict(set)
    for vehicle, *place, _ in rows:
        places[vehicle].add(tuple(place))
    expected = defaultdict(lambda: [0.0, 0])
    for vehicle, own in places.items():
        ordered = sorted(own)
        for (_, a, b), (tick, c, d) in zip(ordered, ordered[1:]):
            a, b, c, d = map(math.radians, (a, b, c, d))
            h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
            expected[vehicle, tick // 86_400][0] += 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))
            expected[vehicle, tick // 86_400][1] += 1
    rows = [(v, t, Decimal(a), Decimal(b), d) for v, t, a, b, d in rows]
    got = {(r.vehicle_id, r.day): [r.km, r.legs] for r in journeys.distance_per_day(spark.createDataFrame(rows, CLEAN)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == [pytest.approx(km), legs] for k, (km, legs) in expected.items())


def test_distances_leave_destinations_behind(spark, known):
    pings = clean.clean_pings(_pings(spark, ["a;0;0;1;Museo", "a;0;1;2;"]), known)
    plan = journeys.distance_per_day(pings)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("destination" in line for line in dealt)


def test_published_reports_are_not_changed_by_later_lines(spark, tmp_path):
    tables, reports = tmp_path / "tables", str(tmp_path / "reports")

    def receive(name, lines):
        schema = "line_id bigint, arrival_ts timestamp, value string"
        spark.createDataFrame(lines, schema).write.mode("append").parquet(str(tables / f"{name}.parquet"))

    def published():
        return {tuple(r) for r in fleet_reports.restated_daily_stops(spark, str(tables), reports).collect()}

    receive("feed2_lines", [])
    receive("feed_lines", [(1, datetime(2024, 1, 1, 9), "a;0;0;10;Sur"), (2, datetime(2024, 1, 1, 10), "b;0;0;-1;Sur")])
    first = {(date(2024, 1, 1), 0, "Sur", 1, 1), (date(2024, 1, 1), -1, "Sur", 1, 1)}
    assert published() == first
    assert published() == first
    receive("feed_lines", [(3, datetime(2024, 1, 3, 9), "a;0;0;20;Sur"), (4, datetime(2024, 1, 3, 9), "a;0;0;x;Sur")])
    assert published() == first | {(date(2024, 1, 3), 0, "Sur", 1, 2)}


def test_unvisited_destinations_that_others_share(spark):
    cells = [("a", "X"), ("a", "Y"), ("b", "X"), ("b", "Y"), ("b", "Z"), ("c", "X"), ("d", "alone")]
    visits = spark.createDataFrame([(v, d, 9) for v, d in cells], "vehicle_id string, destination string, visits bigint")
    got = {r.vehicle_id: (r.destination, round(r.score, 6)) for r in alike.recommend_alike(visits).collect()}
    assert got == {"a": ("Z", round(3 ** -0.5 + 2 ** -0.5, 6)), "c": ("Y", round(2 / 6 ** 0.5, 6))}
    assert alike.recommend_alike(visits.limit(0)).count() == 0


def _plainly_alike(cells):
    """Each vehicle's recommendation, with every destination scored."""
    visited, visitors = defaultdict(set), defaultdict(set)
    for vehicle, destination in cells:
        if destination is not None:
            visited[vehicle].add(destination)
            visitors[destination].add(vehicle)
    best = {}
    for vehicle, own in visited.items():
        scores = {o: sum(len(visitors[d] & visitors[o]) / (len(visitors[d]) * len(visitors[o])) ** 0.5 for d in own) for o in visitors.keys() - own}
        ranked = sorted((-round(score, 9), o) for o, score in scores.items() if score)
        if ranked:
            best[vehicle] = (ranked[0][1], -ranked[0][0])
    return best


def test_rare_destinations_are_dropped_before_scores_are_added_up(spark):
    common = ["A", "B", "C", "D", "E"]
    cells = [(f"v{i}", d) for i in range(60) for n, d in enumerate(common) if (i + n) % 5 or i % 7 == n]
    cells += [(f"v{i}", f"rare {i}") for i in range(60)] + [("all", d) for d in {d for _, d in cells}]
    cells += [("one", "rare 3"), ("one", None), (None, "A"), (None, "B"), ("nowhere", None), ("alone", "far")]
    visits = spark.createDataFrame([(v, d, n) for v, d in cells for n in (1, 2)], "vehicle_id string, destination string, visits bigint")
    got = {r.vehicle_id: (r.destination, round(r.score, 9)) for r in alike.recommend_alike(visits).collect()}
    expected = _plainly_alike(cells)
    assert {v: d for v, (d, _) in got.items()} == {v: d for v, (d, _) in expected.items()}
    assert all(abs(got[v][1] - score) < 1e-8 for v, (_, score) in expected.items())

    distinct = visits.select("vehicle_id", "destination").distinct()
    likeness = alike.destination_likeness(distinct).checkpoint()
    assert alike.promising_pairs(distinct, likeness).count() < distinct.join(likeness, "destination").count() / 2


def test_stays_sort_each_slot_once(spark):
    plan = journeys.vehicle_stays(spark.createDataFrame([], CLEAN))._jdf.queryExecution().executedPlan().toString()
    # Both the inner runs and those at the edges of slots; the edges are sorted by vehicle as well.
    assert plan.count("- Sort [") == 3
