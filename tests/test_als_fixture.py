"""ALS and recommendation on a five-cell visit matrix with known answers."""

import pytest
from pyspark.sql import functions as F

from stopwise.operators import als, recommend as rec

CELLS = [("ID_V1", "ID_D1", 10), ("ID_V1", "ID_D2", 3), ("ID_V1", "ID_D3", 23), ("ID_V2", "ID_D1", 12), ("25", "ID_D2", 2)]


@pytest.fixture(scope="module")
def r(spark):
    return spark.createDataFrame(CELLS, "vehicle_id string, destination string, visits bigint")


@pytest.fixture(scope="module")
def ones(spark):
    return spark.createDataFrame([("ID_V1", 1.0), ("ID_V2", 1.0), ("25", 1.0)], "vehicle_id string, factor double")


def _factors(fit):
    u = {x.vehicle_id: x.factor for x in fit.model.vehicles.collect()}
    t = {x.destination: x.factor for x in fit.model.destinations.collect()}
    return u, t


def test_one_iteration(r, ones):
    u, t = _factors(als.als_fit(r, iterations=1, init=ones))
    assert t["ID_D1"] == pytest.approx((10 + 12) / (2 + 3.14), abs=1e-9)
    assert t == pytest.approx({"ID_D1": 4.280156, "ID_D2": 0.972763, "ID_D3": 5.555556}, abs=1e-6)
    assert u == pytest.approx({"ID_V1": 3.256936, "ID_V2": 2.393407, "25": 0.476113}, abs=1e-6)


def test_nine_iterations_and_objective(r, ones):
    fit = als.als_fit(r, init=ones, trace=True)
    u, t = _factors(fit)
    assert t == pytest.approx({"ID_D1": 2.584167, "ID_D2": 0.632772, "ID_D3": 4.620337}, abs=1e-6)
    assert u == pytest.approx({"ID_V1": 4.245341, "ID_V2": 3.158511, "25": 0.357458}, abs=1e-6)
    trace = [x.objective for x in fit.objective_trace().orderBy("iteration").collect()]
    assert len(trace) == 9
    assert trace[0] == pytest.approx(254.4820, abs=1e-4)
    assert trace[-1] == pytest.approx(207.9507, abs=1e-4)
    assert all(b <= a + 1e-9 for a, b in zip(trace, trace[1:]))
    recs = {x.vehicle_id: (x.destination, x.score) for x in rec.recommend_all(
        fit.model.vehicles, fit.model.destinations, fit.model.visits).collect()}
    assert set(recs) == {"25", "ID_V2"}
    assert recs["25"][0] == "ID_D3" and recs["25"][1] == pytest.approx(1.651577, abs=1e-6)
    assert recs["ID_V2"][0] == "ID_D3" and recs["ID_V2"][1] == pytest.approx(14.593385, abs=1e-6)


def test_duplicated_start_weights_first_step(spark, r):
    start = spark.createDataFrame(
        [("ID_V1", 1.0, 3.0), ("ID_V2", 1.0, 1.0), ("25", 1.0, 1.0)], "vehicle_id string, factor double, weight double"
    )
    t = {x.destination: x.factor for x in als.destination_step(r, start).collect()}
    assert t == pytest.approx({"ID_D1": 5.882353, "ID_D2": 1.540616, "ID_D3": 11.237785}, abs=1e-6)
    # The same start given as three copies of the vehicle's row.
    copies = spark.createDataFrame(
        [("ID_V1", 1.0), ("ID_V1", 1.0), ("ID_V1", 1.0), ("ID_V2", 1.0), ("25", 1.0)], "vehicle_id string, factor double"
    )
    t2 = {x.destination: x.factor for x in als.destination_step(r, copies).collect()}
    assert t2 == pytest.approx(t, abs=1e-12)


def test_starting_factors_are_seeded_whole_numbers(r):
    start = {x.vehicle_id: x.factor for x in als.starting_vehicle_factors(r).collect()}
    assert set(start) == {"ID_V1", "ID_V2", "25"}
    assert all(v in (1.0, 2.0, 3.0, 4.0, 5.0) for v in start.values())
    again = {x.vehicle_id: x.factor for x in als.starting_vehicle_factors(r.repartition(3)).collect()}
    assert again == start


@pytest.fixture(scope="module")
def given(spark):
    t = spark.createDataFrame([("ID_D1", 5.0), ("ID_D2", 6.0), ("ID_D3", 7.0)], "destination string, factor double")
    u = spark.createDataFrame([("ID_V1", 3.0), ("ID_V2", 2.0), ("25", 1.0)], "vehicle_id string, factor double")
    return u, t


@pytest.mark.parametrize(
    "vehicle, expected",
    [("25", [("ID_D3", 7.0)]), ("ID_V2", [("ID_D3", 14.0)]), ("ID_V1", []), ("nobody", [])],
)
def test_recommend_from_given_factors(r, given, vehicle, expected):
    u, t = given
    got = [(x.destination, x.score) for x in rec.recommend(u, t, r, vehicle).collect()]
    assert got == expected


def test_candidate_scores(r, given):
    u, t = given
    got = sorted((x.destination, x.score) for x in rec.candidate_scores(u, t, r, "25").collect())
    assert got == [("ID_D1", 5.0), ("ID_D3", 7.0)]


def test_signs_of_u_and_duplicate_rows(spark, given):
    _, t = given
    visits = spark.createDataFrame([("a", "ID_D3", 1)], "vehicle_id string, destination string, visits bigint")
    # Negative and zero factors, and a vehicle with two rows.
    u = spark.createDataFrame(
        [("neg", -2.0), ("zero", 0.0), ("a", 1.0), ("a", -1.0)], "vehicle_id string, factor double"
    )
    top = rec.recommend_top_k(u, t, visits, 3)
    got = {}
    for x in top.orderBy("vehicle_id", "rank").collect():
        got.setdefault(x.vehicle_id, []).append((x.destination, x.score))
    assert got["neg"] == [("ID_D1", -10.0), ("ID_D2", -12.0), ("ID_D3", -14.0)]
    assert got["zero"] == [("ID_D1", 0.0), ("ID_D2", 0.0), ("ID_D3", 0.0)]
    assert got["a"] == [("ID_D2", 6.0), ("ID_D1", 5.0), ("ID_D1", -5.0)]


def test_fleet_plan_matches_brute_force(spark):
    # Made-up fleet: positive, zero and negative factors, ties in t, many visits.
    import random

    rnd = random.Random(7)
    dests = [(f"D{i:02d}", round(rnd.choice([0.5, 1.0, 1.5, rnd.random() * 3]), 3)) for i in range(30)]
    vehicles = [(f"V{i}", rnd.choice([-1.5, 0.0, 0.7, 2.0, rnd.random()])) for i in range(40)]
    vehicles += [("V1", 3.0)]
    visits = [(v, d, rnd.randint(1, 5)) for v, _ in vehicles for d, _ in dests if rnd.random() < 0.4]
    t = spark.createDataFrame(dests, "destination string, factor double")
    u = spark.createDataFrame(vehicles, "vehicle_id string, factor double")
    r = spark.createDataFrame(visits, "vehicle_id string, destination string, visits bigint")
    got = {(x.vehicle_id, x.rank): (x.destination, x.score) for x in rec.recommend_top_k(u, t, r, 3).collect()}
    seen = {(v, d) for v, d, _ in visits}
    expected = {}
    for v in sorted({v for v, _ in vehicles}):
        cands = [
            (-(f * round(tf, 9)), d, -(f * tf), f * tf)
            for vv, f in vehicles if vv == v
            for d, tf in dests if (v, d) not in seen
        ]
        for i, c in enumerate(sorted(cands)[:3]):
            expected[(v, i + 1)] = (c[1], c[3])
    assert got.keys() == expected.keys()
    for key, (d, s) in expected.items():
        assert got[key][0] == d and got[key][1] == pytest.approx(s, abs=1e-12)


def test_large_table_numbering_matches_window(spark, monkeypatch):
    from stopwise.operators import ranking

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    monkeypatch.setattr(ranking, "SINGLE_TASK_NUMBERING_ROWS", 10)
    got = {x.k: x.pos for x in ranking.number_rows(df, [F.col("k").desc()], "pos").collect()}
    assert got == {k: 5000 - k for k in range(5000)}


def test_large_side_paths_give_the_same_answers(spark, r, ones, given, monkeypatch):
    """With the size limits set to zero every join shuffles and T is numbered across tasks."""
    from stopwise.operators import joins, ranking

    small_fit = als.als_fit(r, init=ones)
    small_u, small_t = _factors(small_fit)
    u, t = given
    small_recs = sorted(tuple(x) for x in rec.recommend_top_k(u, t, r, 2).collect())

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(ranking, "SINGLE_TASK_NUMBERING_ROWS", 0)
    monkeypatch.setattr(rec, "SINGLE_TASK_NUMBERING_ROWS", 0)
    monkeypatch.setattr(als, "fits_broadcast", lambda df, *a, **k: False)
    monkeypatch.setattr(rec, "fits_broadcast", lambda df, *a, **k: False)
    big_u, big_t = _factors(als.als_fit(r, init=ones))
    assert big_u == pytest.approx(small_u, abs=1e-12) and big_t == pytest.approx(small_t, abs=1e-12)
    big_recs = sorted(tuple(x) for x in rec.recommend_top_k(u, t, r, 2).collect())
    assert big_recs == small_recs
    scores = sorted((x.destination, x.score) for x in rec.candidate_scores(u, t, r, "25").collect())
    assert scores == [("ID_D1", 5.0), ("ID_D3", 7.0)]


def test_bucket_count_does_not_change_the_fit(r, ones):
    one_u, one_t = _factors(als.als_fit(r, init=ones))
    many_u, many_t = _factors(als.als_fit(r, init=ones, buckets=3))
    assert many_u == pytest.approx(one_u, abs=1e-12) and many_t == pytest.approx(one_t, abs=1e-12)
    assert als.bucket_count(0, 8) == 1 and als.bucket_count(als.CELLS_PER_BUCKET * 3 + 1, 8) == 4
    assert als.bucket_count(als.CELLS_PER_BUCKET * 100, 8) == 8


def test_fit_leaves_no_table_and_keeps_its_visits(spark, r, ones):
    before = {t.name for t in spark.catalog.listTables()}
    fit = als.als_fit(r, init=ones, iterations=1)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert sorted(map(tuple, fit.model.visits.collect())) == sorted(CELLS)


def test_candidates_are_spread_over_tasks(spark):
    """Few bytes of vehicles make many candidates, which must not all meet in one task."""
    u = spark.range(400).select(F.col("id").cast("string").alias("vehicle_id"), F.lit(1.5).alias("factor"))
    t = spark.range(30).select(F.col("id").cast("string").alias("destination"), F.col("id").cast("double").alias("factor"))
    visits = u.select("vehicle_id", F.lit("29").alias("destination"), F.lit(1).cast("bigint").alias("visits"))
    got = rec.recommend_all(u, t, visits).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((int(x.vehicle_id), x.destination, x.score) for x in got) == [(i, "28", 42.0) for i in range(400)]
    assert len({x.task for x in got}) > 1
