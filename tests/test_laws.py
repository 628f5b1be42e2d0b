"""Laws the jobs obey, and parsing checked against a plain-Python reading of the rules."""

import datetime as dt

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stopwise.operators import counts, recommend as rec
from stopwise.operators.pings import filter_stops, parse_pings
from stopwise.plans import feed_reports as fr
from stopwise.plans import inputs
from stopwise.plans import model_reports as mr
from tests.conftest import data_root


def _tick(text):
    core = text.strip(" ")
    body = core[1:] if core[:1] in ("+", "-") else core
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(core)
    return value if -(2**63) <= value < 2**63 else None


def _parse(value):
    if value is None:
        return (None, None, None, None, None, True)
    parts = value.split(";")

    def get(i):
        return parts[i] if i < len(parts) else None

    tick = _tick(parts[3]) if len(parts) > 3 else None
    dest = get(4)
    return (get(0), get(1), get(2), tick, dest, tick is None or dest is None)


FIELD = st.one_of(
    st.sampled_from(["", " ", "u", "uu", "U", "Otro", "otro", "Museo Sur ", "Estación", "10", "-27.410"]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6),
)
TICK = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.sampled_from(["", " 12 ", "+7", "-0", "1.5", "NaN", "\t3", "+-1", "+", "x123", "١٢"]),
)
LINE = st.one_of(
    st.none(),
    st.lists(FIELD, min_size=0, max_size=3).map(";".join),
    st.tuples(FIELD, FIELD, FIELD, TICK, FIELD).map(";".join),
    st.tuples(FIELD, FIELD, FIELD, TICK, FIELD, FIELD).map(";".join),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=60))
def test_parse_matches_plain_reading(spark, values):
    ts = dt.datetime(2026, 3, 2)
    lines = spark.createDataFrame([(i, ts, v) for i, v in enumerate(values)], "line_id bigint, arrival_ts timestamp, value string")
    got = {
        r.line_id: (r.vehicle_id, r.coord_a, r.coord_b, r.tick, r.destination, r.is_malformed)
        for r in parse_pings(lines).collect()
    }
    for i, v in enumerate(values):
        assert got[i] == _parse(v), v


def test_counts_add_up(spark):
    d = f"{data_root()}/odd"
    stops = fr.stop_pings(spark, d).count()
    assert fr.stops_per_vehicle(spark, d).agg(F.sum("stops")).first()[0] == stops
    assert fr.stops_per_destination(spark, d).agg(F.sum("stops")).first()[0] == stops
    assert fr.visit_matrix(spark, d).agg(F.sum("visits")).first()[0] == stops
    timed = fr.pings_with_slot(spark, d).count()
    assert fr.pings_per_slot(spark, d).agg(F.sum("pings")).first()[0] == timed
    lines = inputs.lines(spark, d).count()
    assert fr.union_feed_pings(spark, d).count() == lines + inputs.lines(spark, d, inputs.SECOND_FEED).count()
    assert fr.malformed_lines(spark, d).count() == fr.parse_feed_lines(spark, d).where("is_malformed").count()


def test_results_do_not_depend_on_partitioning(spark):
    pings = inputs.pings(spark, f"{data_root()}/odd")
    a = sorted(tuple(r) for r in counts.visit_matrix(pings).collect())
    b = sorted(tuple(r) for r in counts.visit_matrix(pings.repartition(13).sortWithinPartitions("tick")).collect())
    assert a == b


def test_fleet_recommendations_are_unvisited_and_agree_with_one_vehicle(spark):
    d = f"{data_root()}/odd"
    fleet = mr.recommend_fleet_from_saved_model(spark, d)
    visited = inputs.snapshots(spark, d).select("vehicle_id", "destination").distinct()
    assert fleet.join(visited, ["vehicle_id", "destination"]).count() == 0
    for r in fleet.orderBy("vehicle_id").limit(4).collect():
        one = mr.recommend_from_saved_model(spark, d, r.vehicle_id).collect()
        assert [(x.destination, x.score) for x in one] == [(r.destination, r.score)]


def test_recommend_top_k_is_prefix_consistent(spark):
    d = f"{data_root()}/odd"
    u, t, v = inputs.vehicle_factors(spark, d), inputs.destination_factors(spark, d), inputs.snapshots(spark, d)
    top1 = {(r.vehicle_id, r.destination) for r in rec.recommend_top_k(u, t, v, 1).collect()}
    top3 = {(r.vehicle_id, r.destination) for r in rec.recommend_top_k(u, t, v, 3).where("rank = 1").collect()}
    assert top1 == top3


def test_stop_filter_keeps_columns(spark):
    pings = inputs.pings(spark, f"{data_root()}/sf0.001")
    assert filter_stops(pings).columns == pings.columns
