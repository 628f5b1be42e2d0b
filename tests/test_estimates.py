"""The sketch-based estimates stay within their stated error of the exact counts."""

import pytest

from stopwise.plans import feed_reports as fr
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_destination_reach_within_five_percent(spark, folder):
    tables = f"{data_root()}/{folder}"
    exact = {r.destination: r.vehicles for r in fr.destination_reach(spark, tables).collect()}
    est = {r.destination: r.vehicles_est for r in fr.approx_destination_reach(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n, d


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_vehicles_per_slot_within_five_percent(spark, folder):
    tables = f"{data_root()}/{folder}"
    exact = {r.slot: r.vehicles for r in fr.vehicles_per_slot(spark, tables).collect()}
    est = {r.slot: r.vehicles_est for r in fr.approx_vehicles_per_slot(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n, s


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_approx_top_destinations_bounds(spark, folder):
    tables = f"{data_root()}/{folder}"
    stops = fr.stops_without_catch_all(spark, tables)
    n = stops.count()
    exact = {r.destination: r.n for r in stops.groupBy("destination").count().withColumnRenamed("count", "n").collect()}
    third = sorted(exact.values(), reverse=True)[2]
    got = fr.approx_top_destinations(spark, tables).orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2, 3]
    assert len({r.destination for r in got}) == 3
    for r in got:
        assert abs(r.stops_est - exact[r.destination]) <= 0.001 * n
        assert exact[r.destination] >= third - 0.002 * n
