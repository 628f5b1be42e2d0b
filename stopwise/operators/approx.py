"""Bounded-memory estimates for very large feeds.

These use Spark's mergeable sketches: each map task builds a small sketch
of its rows, and only sketches cross the shuffle, so memory per task is
fixed however many rows or distinct values a group has.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.operators.counts import per_slot
from stopwise.operators.pings import CATCH_ALL, SLOT_WIDTH, exclude_destinations, filter_stops

# Logarithm of the registers of a distinct-count sketch: an error of 0.8%.  Small groups
# keep their values instead, so they are counted almost exactly and take little room.
DISTINCT_LG_K = 14

# First-level sketches that the final task of a top-k merges.
TOP_K_MERGES = 64

# Items tracked by the frequent-items sketch behind the approximate top-k.
TOP_K_ITEMS_TRACKED = 10_000


def approx_destination_reach(pings: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """``destination, vehicles_est``: estimated distinct vehicles per destination."""
    return (
        filter_stops(pings)
        .groupBy("destination")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", F.lit(lg_k))).cast("double").alias("vehicles_est"))
    )


def approx_vehicles_per_slot(pings: DataFrame, lg_k: int = DISTINCT_LG_K, width: int = SLOT_WIDTH) -> DataFrame:
    """``slot, vehicles_est``: estimated distinct active vehicles per slot."""
    return per_slot(
        pings.where(F.col("vehicle_id").isNotNull()),
        [],
        [F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", F.lit(lg_k))).cast("double").alias("vehicles_est")],
        width,
    )


def approx_top_destinations(
    pings: DataFrame,
    k: int = 3,
    exclude: Iterable[str] = (CATCH_ALL,),
    items_tracked: int = TOP_K_ITEMS_TRACKED,
) -> DataFrame:
    """``rank, destination, stops_est``: the k busiest destinations from one sketch pass.

    Built on Spark's ``approx_top_k`` (a frequent-items sketch): the count
    of each reported item is off by a small fraction of all stops, set by
    ``items_tracked``.  Map tasks' sketches are merged in two levels, so no
    task receives one from every map task.
    """
    stops = exclude_destinations(filter_stops(pings), exclude)
    merged = stops.groupBy(F.pmod(F.spark_partition_id(), F.lit(TOP_K_MERGES)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(destination, {int(items_tracked)})").alias("sketch")
    )
    top = merged.agg(F.expr(f"approx_top_k_combine(sketch, {int(items_tracked)})").alias("sketch")).select(
        F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top")
    )
    return top.select(F.posexplode("top").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("destination"),
        F.col("item.count").cast("double").alias("stops_est"),
    )
