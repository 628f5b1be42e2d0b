"""Recommending destinations a vehicle has not visited.

A candidate pairs one vehicle-factor row u with one destination factor t
that the vehicle has no visit for; its score is ``u * t``.  Candidates
rank by ``u * round(t, 9)`` descending and then by destination ascending
(code-point order), so float noise in t never decides a tie.

Fleet-wide plan.  Scoring every vehicle against every destination grows as
|U| x |T|.  With one factor per side the order of destinations is the
same for every vehicle with a positive factor (t descending), reversed for
a negative factor and by name alone for a zero factor.  So a vehicle that
has visited n destinations finds its best k unvisited ones among the first
n + k of that order.  T is ranked once in each of the three orders, every
vehicle row is joined to the first n + k positions of its order, visited
pairs are removed with an anti-join and the best k are kept per vehicle.
That is at most |R| + k |U| candidate rows, with no product of the tables.

``within`` names columns that set several models apart, as in
:mod:`stopwise.operators.als`; each vehicle then gets recommendations from each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.operators.joins import fits_broadcast, join_checked
from stopwise.operators.ranking import SINGLE_TASK_NUMBERING_ROWS, number_rows, top_k_per_group

# Decimal places of t used for ranking.
RANK_DIGITS = 9


def visited_pairs(visits: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Distinct ``vehicle_id, destination`` with any visit row."""
    return visits.select(*within, "vehicle_id", "destination").distinct()


def filter_vehicle(df: DataFrame, vehicle_id: str) -> DataFrame:
    """The rows of one vehicle, matched exactly."""
    return df.where(F.col("vehicle_id") == F.lit(vehicle_id))


def known_destinations(visits: DataFrame, vehicle_id: str) -> DataFrame:
    """``destination, visits`` of one vehicle."""
    return filter_vehicle(visits, vehicle_id).select("destination", "visits")


def unvisited_destinations(t: DataFrame, visits: DataFrame, vehicle_id: str) -> DataFrame:
    """``destination, factor``: the rows of T the vehicle has no visit for."""
    return t.join(known_destinations(visits, vehicle_id), "destination", "left_anti")


def score_candidates(pairs: DataFrame) -> DataFrame:
    """Add ``score = u * t``, the predicted visits of each candidate."""
    return pairs.withColumn("score", F.col("u") * F.col("t"))


def candidate_scores(u: DataFrame, t: DataFrame, visits: DataFrame, vehicle_id: str) -> DataFrame:
    """``vehicle_id, destination, u, t, score`` for every unvisited destination of one vehicle.

    Each of the vehicle's (few) factor rows gives one candidate per
    destination.  The unvisited destinations stay where they are, and the
    factor rows are copied to them once their size is checked.
    """
    rows = filter_vehicle(u, vehicle_id).select("vehicle_id", F.col("factor").alias("u"))
    unvisited = unvisited_destinations(t, visits, vehicle_id).select(
        F.lit(vehicle_id).alias("vehicle_id"), "destination", F.col("factor").alias("t")
    )
    return score_candidates(join_checked(unvisited, rows, "vehicle_id")).select(
        "vehicle_id", "destination", "u", "t", "score"
    )


def _kind(u: Column) -> Column:
    return F.when(u > 0, F.lit("pos")).when(u < 0, F.lit("neg")).otherwise(F.lit("zero"))


def ranked_destinations(t: DataFrame, small: bool | None = None, within: Sequence[str] = ()) -> DataFrame:
    """``kind, pos, destination, t``: T numbered in the order each sign of u ranks it.

    ``small`` says whether T was measured small enough to number in one
    task and broadcast; when unknown it is measured here.
    """
    if small is None:
        small = fits_broadcast(t, max_rows=SINGLE_TASK_NUMBERING_ROWS)
    rt = F.round(F.col("t"), RANK_DIGITS)
    base = t.select(*within, "destination", F.col("factor").alias("t"))
    orders = {
        "pos": [rt.desc(), F.col("destination").asc()],
        "neg": [rt.asc(), F.col("destination").asc()],
        "zero": [F.col("destination").asc()],
    }
    parts = [
        number_rows(base, order, "pos", small, within).select(*within, F.lit(kind).alias("kind"), "pos", "destination", "t")
        for kind, order in orders.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recommend_top_k(
    u: DataFrame, t: DataFrame, visits: DataFrame, k: int = 1, within: Sequence[str] = ()
) -> DataFrame:
    """``vehicle_id, rank, destination, score``: up to k recommendations per vehicle row set.

    ``u`` may hold several rows for one vehicle; each gives candidates.
    Vehicles with no unvisited destination are absent.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vehicle = [*within, "vehicle_id"]
    seen = visited_pairs(visits, within)
    depth = seen.groupBy(*vehicle).agg(F.count(F.lit(1)).alias("n"))
    small_t = fits_broadcast(t, max_rows=SINGLE_TASK_NUMBERING_ROWS)
    ranked = ranked_destinations(t, small_t, within)
    rows = (
        u.select(*vehicle, F.col("factor").alias("u"))
        .join(depth, vehicle, "left")
        # One short row per vehicle fits few tasks, but the candidates made of it need all cores.
        .repartition(u.sparkSession.sparkContext.defaultParallelism, *vehicle)
        .select(
            *vehicle,
            "u",
            _kind(F.col("u")).alias("kind"),
            F.explode(
                F.sequence(F.lit(1).cast("bigint"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint") + F.lit(k))
            ).alias("pos"),
        )
    )
    if small_t:
        # Three numbered copies of a T measured small above.
        ranked = F.broadcast(ranked)
    candidates = (
        rows.join(ranked, [*within, "kind", "pos"])
        .join(seen, [*vehicle, "destination"], "left_anti")
        .select(
            *vehicle,
            "destination",
            (F.col("u") * F.round(F.col("t"), RANK_DIGITS)).alias("key"),
            (F.col("u") * F.col("t")).alias("score"),
        )
    )
    best = top_k_per_group(
        candidates,
        vehicle,
        k,
        [F.col("key").desc(), F.col("destination").asc(), F.col("score").desc()],
    )
    return best.select(*vehicle, "rank", "destination", "score")


def recommend_all(u: DataFrame, t: DataFrame, visits: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``vehicle_id, destination, score``: each vehicle's best unvisited destination."""
    return recommend_top_k(u, t, visits, 1, within).select(*within, "vehicle_id", "destination", "score")


def recommend(u: DataFrame, t: DataFrame, visits: DataFrame, vehicle_id: str) -> DataFrame:
    """The best unvisited destination of one vehicle: zero or one row.

    The fleet-wide rule restricted to one vehicle, so the two always agree.
    """
    return recommend_all(filter_vehicle(u, vehicle_id), t, filter_vehicle(visits, vehicle_id))
