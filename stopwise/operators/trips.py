"""Trips between destinations: each vehicle's neighbouring stops at different places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.pings import filter_stops, timed_pings

# Ticks in an hour.  With a stop a second at most, a slot stays below the 4,096 rows that a window
# holds without asking for more memory, which the sums above it may have used up.
HOUR = 3_600


def neighbours(rows: DataFrame, *order: str) -> DataFrame:
    """``vehicle_id, before, after``: every row but a vehicle's first, with the one before it.

    Rows have a tick and a ``slot``, and ``before`` and ``after`` are structs of the
    ``order`` columns, which sort a vehicle's rows and begin with the tick.  Rows are
    ordered within a vehicle's time slots, and the slots are then joined end to end, so
    a vehicle with very many rows is never sorted in one task.  Only the first and the
    last row of a slot are sent on, so slots should hold many rows.
    """
    row = F.struct(*order)
    within = Window.partitionBy("vehicle_id", "slot").orderBy(*order)
    # Single columns rather than structs go through the sort, which keeps its rows short.
    before = F.struct(*[F.lag(c).over(within).alias(c) for c in order])
    inside = rows.select("vehicle_id", before.alias("before"), row.alias("after"))
    slots = rows.groupBy("vehicle_id", "slot").agg(F.min(row).alias("after"), F.max(row).alias("last"))
    by_slot = Window.partitionBy("vehicle_id").orderBy("slot")
    between = slots.select("vehicle_id", F.lag("last").over(by_slot).alias("before"), "after")
    return inside.unionByName(between).where(F.col(f"before.{order[0]}").isNotNull())


def destination_flows(pings: DataFrame) -> DataFrame:
    """``origin, destination, trips, vehicles, mean_ticks`` of all trips.

    A vehicle's stops are ordered by tick, then by destination, and equal ones
    count once, so lines that were sent again change nothing.  Two neighbours
    with different destinations are a trip.  Stops without a tick are left out.
    """
    stops = timed_pings(filter_stops(pings), HOUR).select("vehicle_id", "slot", "tick", "destination")
    # Dealt by slot once and ordered there.  Equal stops then follow each other and make no trip.
    dealt = stops.repartition("vehicle_id", "slot")
    # The difference of two 64-bit ticks may need more than 64 bits.
    ticks = F.col("after.tick").cast("decimal(20,0)") - F.col("before.tick").cast("decimal(20,0)")
    per_vehicle = (
        neighbours(dealt, "tick", "destination")
        .where("before.destination <> after.destination")
        .groupBy(F.col("before.destination").alias("origin"), F.col("after.destination").alias("destination"), "vehicle_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(ticks).alias("ticks"))
    )
    return (
        per_vehicle.groupBy("origin", "destination")
        .agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("vehicles"), F.sum("ticks").alias("ticks"))
        .select("origin", "destination", "trips", "vehicles", (F.col("ticks").cast("double") / F.col("trips")).alias("mean_ticks"))
    )
