"""Recommendations from an earlier visit matrix, held against the visits that came later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.operators.recommend import recommend_top_k, visited_pairs
from stopwise.sources.sinks import Model


def backtest(model: Model, later: DataFrame, k: int) -> DataFrame:
    """``method, rank, recommended, hits`` of the model and of plain popularity.

    Both recommend each vehicle of the model's visit matrix its ``k`` best
    unvisited destinations.  ``popular`` ranks them by all visits in that matrix.
    A hit is a recommended destination that the vehicle has visited in ``later``.
    """
    visits = model.visits
    # Popularity is a destination factor that counts the same for every vehicle.
    everyone = visits.select("vehicle_id").distinct().withColumn("factor", F.lit(1).cast("bigint"))
    popularity = visits.groupBy("destination").agg(F.sum("visits").alias("factor"))
    columns = ["vehicle_id", "destination", "rank"]
    by_model = recommend_top_k(model.vehicles, model.destinations, visits, k).select(F.lit("model").alias("method"), *columns)
    by_visits = recommend_top_k(everyone, popularity, visits, k).select(F.lit("popular").alias("method"), *columns)
    visited = visited_pairs(later).withColumn("hit", F.lit(1))
    return (
        by_model.unionByName(by_visits)
        .join(visited, ["vehicle_id", "destination"], "left")
        .groupBy("method", "rank")
        .agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"))
    )
