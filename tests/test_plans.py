"""The physical plans have the shape the jobs rely on at scale."""

from stopwise.operators import als, recommend as rec, snapshots
from stopwise.plans import feed_reports as fr
from stopwise.plans import inputs
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_line(spark):
    plan = _plan(fr.stops_per_vehicle(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<value:string>" in plan


def test_as_of_bound_reaches_the_scan(spark):
    df = snapshots.latest_visits(inputs.snapshots(spark, f"{data_root()}/sf0.001"), as_of=10)
    assert "LessThanOrEqual(batch_id,10)" in _plan(df)


def test_top_k_does_not_sort_everything(spark):
    plan = _plan(fr.top_destinations(spark, f"{data_root()}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    plan = _plan(fr.top_destinations_per_slot(spark, f"{data_root()}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fleet_recommendation_has_no_product(spark):
    d = f"{data_root()}/sf0.001"
    top = rec.recommend_top_k(inputs.vehicle_factors(spark, d), inputs.destination_factors(spark, d), inputs.snapshots(spark, d), 3)
    plan = _plan(top)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_als_steps_do_not_shuffle_r(spark, tmp_path):
    d = f"{data_root()}/sf0.001"
    visits = snapshots.latest_visits(inputs.snapshots(spark, d))
    t = inputs.destination_factors(spark, d)
    u = inputs.vehicle_factors(spark, d)
    with als.visits_by_vehicle(visits, str(tmp_path), buckets=4) as (r, n):
        plan = _plan(als.vehicle_step(r, t, broadcast_t=True))
        assert "Exchange" not in plan.replace("BroadcastExchange", "")
        plan = _plan(als.destination_step(r, u.repartition(n, "vehicle_id").hint("merge")))
        # One exchange moves U to R's buckets, the other the partial sums per destination.
        assert plan.count("Exchange hashpartitioning(vehicle_id") == 1
        assert plan.count("Exchange hashpartitioning(") == 2


def test_vehicle_factors_do_not_pass_the_driver(spark, tmp_path):
    d = f"{data_root()}/sf0.001"
    visits = snapshots.latest_visits(inputs.snapshots(spark, d))
    t, u = inputs.destination_factors(spark, d), inputs.vehicle_factors(spark, d)
    with als.visits_by_vehicle(visits, str(tmp_path), buckets=4) as (r, n):
        plan = _plan(als.objective(r, u, t, broadcast_t=True))
        assert plan.count("BroadcastHashJoin") == 1 and plan.count("ShuffledHashJoin") == 1


def test_candidate_scores_copy_only_the_vehicles_rows(spark):
    from stopwise.plans import model_reports as mr

    plan = _plan(mr.candidate_scores(spark, f"{data_root()}/sf0.001"))
    # With one vehicle's factor rows on the copied side, a nested loop is linear in the destinations.
    assert "CartesianProduct" not in plan
    assert plan.count("NestedLoopJoin") <= 1 and "Window" not in plan


def test_visit_changes_shuffle_rows_once(spark):
    d = f"{data_root()}/sf0.001"
    plan = _plan(snapshots.visit_changes_per_batch(inputs.snapshots(spark, d)))
    assert plan.count("Exchange hashpartitioning") == 2
