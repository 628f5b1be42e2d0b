"""Recommendations from what other vehicles with the same destinations visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.joins import join_checked
from stopwise.operators.ranking import number_rows
from stopwise.sources.storage import ensure_spark_checkpoint_dir

# Cells of the visit matrix per task; each meets every destination that is like its own.
CELLS_PER_TASK = 10_000

# Scores that agree to so many decimals are tied.
SCORE_DIGITS = 9


def destination_likeness(visits: DataFrame) -> DataFrame:
    """``destination, other, likeness, other_vehicles`` of all destinations that share a vehicle, each with itself included.

    The likeness is the number of vehicles that visit both, divided by the root
    of the product of the numbers that visit either.  Vehicles with the same set of
    destinations are counted together, and pairs are added up before they are
    shuffled, so what moves grows with the number of destinations, not of vehicles.
    """
    sets = visits.groupBy("vehicle_id").agg(F.sort_array(F.collect_set("destination")).alias("visited"))
    weighed = sets.groupBy("visited").agg(F.count(F.lit(1)).alias("vehicles"))
    pairs = (
        weighed.select("visited", "vehicles", F.explode("visited").alias("destination"))
        .select("vehicles", "destination", F.explode("visited").alias("other"))
        .groupBy("destination", "other").agg(F.sum("vehicles").alias("shared"))
    )
    ensure_spark_checkpoint_dir(visits.sparkSession)
    pairs = pairs.checkpoint()
    alone = pairs.where("destination = other")
    own = alone.select("destination", F.col("shared").alias("vehicles"))
    others = alone.select("other", F.col("shared").alias("other_vehicles"))
    root = F.sqrt(F.col("vehicles").cast("double") * F.col("other_vehicles"))
    likeness = (F.col("shared") / root).alias("likeness")
    return pairs.join(own, "destination").join(others, "other").select("destination", "other", likeness, "other_vehicles")


def promising_pairs(cells: DataFrame, likeness: DataFrame) -> DataFrame:
    """``vehicle_id, destination, other, likeness``: each cell with the destinations that may suit its vehicle best.

    No destination scores more for a vehicle than its greatest likeness to any other,
    times the vehicle's cells.  So it can only win if that likeness reaches the mean
    likeness, over these cells, of the most visited destination that the vehicle lacks.
    Rare destinations mostly drop out here, before any scores are added up.
    """
    others = likeness.where("destination <> other").groupBy("other").agg(
        F.max("likeness").alias("greatest"), F.max("other_vehicles").alias("vehicles")
    )
    ranked = number_rows(others, [F.col("vehicles").desc(), F.col("other")], "place").select("other", "place", "greatest").checkpoint()
    pairs = join_checked(likeness, ranked, "other").select("destination", "other", "likeness", "place", "greatest")

    vehicle = Window.partitionBy("vehicle_id")
    nth = F.row_number().over(vehicle.orderBy(F.col("place").asc_nulls_last()))
    placed = join_checked(cells, ranked.select(F.col("other").alias("destination"), "place"), "destination", "left")
    # The nth place is the vehicle's nth only while it has visited all places up to there.
    unbroken = placed.withColumn("unbroken", F.col("place") == nth)
    lacking = unbroken.select("vehicle_id", "destination", (F.count_if("unbroken").over(vehicle) + 1).alias("place"))
    scored = join_checked(lacking, pairs.select("destination", "place", "likeness"), ["destination", "place"], "left")
    mean = F.avg(F.coalesce("likeness", F.lit(0.0))).over(vehicle)
    bounded = scored.select("vehicle_id", "destination", (mean - 10.0**-SCORE_DIGITS).alias("least"))
    return join_checked(bounded, pairs, "destination").where("greatest >= least").select("vehicle_id", "destination", "other", "likeness")


def recommend_alike(visits: DataFrame) -> DataFrame:
    """``vehicle_id, destination, score``: the unvisited destination most like those each vehicle visits.

    A destination's score is the sum of its likeness to all that the vehicle
    visits.  Scores that agree to 9 decimals are tied, and the smaller name wins.
    A vehicle whose destinations resemble no other has no row.
    """
    ensure_spark_checkpoint_dir(visits.sparkSession)
    cells = visits.select("vehicle_id", "destination").distinct().checkpoint()
    likeness = destination_likeness(cells).checkpoint()
    # Dealt by vehicle once; scores and the choice are then made where the rows lie.
    dealt = cells.repartition(1 + cells.count() // CELLS_PER_TASK, "vehicle_id")
    scores = (
        promising_pairs(dealt, likeness)
        .groupBy("vehicle_id", "other")
        .agg(F.sum("likeness").alias("score"), F.max(F.col("destination") == F.col("other")).alias("visited"))
        .where("not visited")
    )
    best = F.min(F.struct((-F.round("score", SCORE_DIGITS)).alias("order"), F.col("other").alias("destination"), "score")).alias("best")
    return scores.groupBy("vehicle_id").agg(best).select("vehicle_id", "best.destination", "best.score")
