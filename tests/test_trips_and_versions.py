"""Trips, name repairs and published versions on small rows with answers worked out by hand."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from stopwise.operators.names import name_repairs
from stopwise.operators.ranking import number_rows
from stopwise.operators.trips import destination_flows
from stopwise.plans import model_reports as mr
from stopwise.plans.model_reports_sql import fleet_recommendations_as_of
from tests.compare import duck
from tests.conftest import data_root

PINGS = "vehicle_id string, tick bigint, destination string"


def test_trips_join_stops_across_slots(spark):
    least, most = -(2**63), 2**63 - 1
    rows = [
        ("a", 10, "Sur"), ("a", 10, "Sur"), ("a", 20, "Sur"), ("a", 30, "Norte"), ("a", 1030, "Sur"),
        ("b", 5, "Norte"), ("b", 5, "Este"), ("b", None, "Sur"), ("b", 7, "uu"), ("b", 8, None),
        ("c", least, "Oeste"), ("c", most, "Este"),
    ]
    got = {tuple(r) for r in destination_flows(spark.createDataFrame(rows, PINGS)).collect()}
    assert got == {
        ("Sur", "Norte", 1, 1, 10.0),
        ("Norte", "Sur", 1, 1, 1000.0),
        ("Este", "Norte", 1, 1, 0.0),
        ("Oeste", "Este", 1, 1, float(most - least)),
    }
    assert destination_flows(spark.createDataFrame([], PINGS)).count() == 0


def test_trips_go_on_across_days_for_a_busy_vehicle(spark):
    rnd = random.Random(5)
    places = ["A", "B", "C", "u", "", None]
    rows = [(rnd.choice(["busy", "busy", "a", "b", "", None]), rnd.choice([None, *range(-300_000, 300_000, 7_000)]), rnd.choice(places)) for _ in range(2_000)]
    rows += rows[:500]
    stops = defaultdict(set)
    for vehicle, tick, destination in rows:
        if tick is not None and destination in ("A", "B", "C"):
            stops[vehicle].add((tick, destination))
    found = defaultdict(list)
    for vehicle, own in stops.items():
        ordered = sorted(own)
        for (start, origin), (end, destination) in zip(ordered, ordered[1:]):
            if origin != destination:
                found[origin, destination].append((vehicle, end - start))
    expected = {(*pair, len(made), len({v for v, _ in made}), sum(t for _, t in made) / len(made)) for pair, made in found.items()}
    assert {tuple(r) for r in destination_flows(spark.createDataFrame(rows, PINGS)).collect()} == expected


def test_stops_are_dealt_to_vehicles_once(spark):
    plan = destination_flows(spark.createDataFrame([], PINGS))._jdf.queryExecution().executedPlan().toString()
    # The stops, which both the inner trips and those between slots read, and the ends of slots.
    assert plan.count("Exchange hashpartitioning(vehicle_id") == 3


def test_names_match_but_for_case_spaces_and_encoding(spark):
    names = ["Jard\u00edn Sur", "Mercado Norte", "mercado norte"]
    known = spark.createDataFrame([(n, 1.0) for n in names], "destination string, factor double")
    texts = ["Jardi\u0301n Sur", "Jard\u00edn Sur", "Jardin Sur", " MERCADO NORTE", " MERCADO NORTE", "Mercado  Norte", "u", None]
    got = name_repairs(spark.createDataFrame([("a", 1, t) for t in texts], PINGS), known)
    assert {tuple(r) for r in got.collect()} == {
        ("Jardi\u0301n Sur", "Jard\u00edn Sur", 1),
        ("Jardin Sur", None, 1),
        (" MERCADO NORTE", "Mercado Norte", 2),
        ("Mercado  Norte", None, 1),
    }


def test_each_version_is_trained_on_its_own_batches(spark):
    tables = f"{data_root()}/sf0.001"
    history = mr.vehicle_recommendation_history(spark, tables, period=60_000).toPandas()
    assert list(history.columns) == ["version", "trained_batch", "vehicle_id", "destination", "score"]
    batches = duck(tables).execute("SELECT max(batch_id) FROM visit_snapshots GROUP BY batch_id // 60000 ORDER BY 1").fetchall()
    assert len(batches) == 3
    for version, (batch,) in enumerate(batches, start=1):
        own = history[history["version"] == version]
        assert set(own["trained_batch"]) == {batch}
        expected = duck(tables).execute(fleet_recommendations_as_of(batch)).fetchall()
        assert dict(zip(own["vehicle_id"], own["destination"])) == {v: d for v, d, _ in expected}
        scores = dict(zip(own["vehicle_id"], own["score"]))
        assert all(abs(scores[v] - s) < 1e-9 * max(1, abs(s)) for v, _, s in expected)


def test_more_versions_take_no_more_jobs(spark):
    def jobs(period):
        group = f"versions-{period}"
        spark.sparkContext.setJobGroup(group, "recommendation history")
        try:
            mr.vehicle_recommendation_history(spark, f"{data_root()}/sf0.001", period=period)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few, many = jobs(60_000), jobs(20_000)
    assert 0 < many < 1.5 * few


def test_positions_begin_anew_in_each_group(spark):
    rows = spark.createDataFrame([(g, n) for g in (1, 2, 3) for n in range(g * 4)], "g int, n int").repartition(5)
    for small in (True, False):
        got = number_rows(rows, [F.col("n").desc()], small=small, within=["g"]).collect()
        assert {(r.g, r.n, r.pos) for r in got} == {(g, n, g * 4 - n) for g in (1, 2, 3) for n in range(g * 4)}
