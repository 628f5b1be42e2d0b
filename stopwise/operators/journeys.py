"""What clean pings tell about each vehicle's journey: its stays and the distance it covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions import floor_div
from stopwise.operators.pings import with_slot
from stopwise.operators.trips import neighbours

DAY = 86_400
EARTH_RADIUS_KM = 6371.0


def _runs(rows: DataFrame, keys: list[str], order: list[str], starts: Column) -> DataFrame:
    """``rows`` numbered by run in a column ``run``; a run begins wherever ``starts`` holds."""
    window = Window.partitionBy(*keys).orderBy(*order)
    marked = rows.withColumn("starts", F.when(starts, 1).otherwise(0))
    return marked.withColumn("run", F.sum("starts").over(window.rowsBetween(Window.unboundedPreceding, 0))).drop("starts")


def vehicle_stays(pings: DataFrame) -> DataFrame:
    """``vehicle_id, destination, first_tick, last_tick, pings`` of each unbroken run of pings at one destination.

    ``pings`` are those of :func:`stopwise.operators.clean.clean_pings`.  A vehicle's
    pings are ordered by tick, then by destination with those on the move first.  A
    silence does not end a stay.

    Runs are found within time slots first.  Only the first and the last run of a slot
    can go on in a neighbouring slot, so only those meet in one task for each vehicle.
    """
    slot = ["vehicle_id", "slot"]
    # Dealt by slot once; everything up to the edges is then done where the rows lie.
    dealt = with_slot(pings.select("vehicle_id", "tick", "destination")).repartition(*slot)
    within = Window.partitionBy(*slot).orderBy("tick", "destination")
    changes = (F.row_number().over(within) == 1) | ~F.lag("destination").over(within).eqNullSafe(F.col("destination"))
    stay = [F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick"), F.sum("pings").alias("pings")]
    # One sort serves all windows of a slot, so a task holds its rows once.
    ends = F.lead(F.lit(True)).over(within).isNull()
    ticks = dealt.withColumns({"first_tick": F.col("tick"), "last_tick": F.col("tick"), "pings": F.lit(1), "ends": ends})
    runs = _runs(ticks, slot, ["tick", "destination"], changes).groupBy(*slot, "run", "destination").agg(*stay, F.max("ends").alias("ends"))
    placed = runs.withColumn("edge", (F.col("run") == 1) | F.col("ends"))

    edges = placed.where("edge").withColumn("within", F.col("run")).drop("run")
    by_slot = Window.partitionBy("vehicle_id").orderBy("slot", "within")
    goes_on = (F.lag("slot").over(by_slot) != F.col("slot")) & F.lag("destination").over(by_slot).eqNullSafe(F.col("destination"))
    joined = (
        _runs(edges, ["vehicle_id"], ["slot", "within"], ~F.coalesce(goes_on, F.lit(False)))
        .groupBy("vehicle_id", "run", "destination").agg(*stay)
    )
    columns = ["vehicle_id", "destination", "first_tick", "last_tick", "pings"]
    return placed.where("not edge").select(*columns).unionByName(joined.select(*columns)).where("destination is not null")


def great_circle_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Distance of two places, given in degrees, on a sphere of the Earth's mean radius."""
    a, b = F.radians(latitude_a), F.radians(latitude_b)
    across = F.sin((b - a) / 2)
    along = F.sin(F.radians(longitude_b - longitude_a) / 2)
    h = across * across + F.cos(a) * F.cos(b) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def distance_per_day(pings: DataFrame) -> DataFrame:
    """``vehicle_id, day, km, legs``: the distance between each vehicle's neighbouring positions, by day.

    ``pings`` are those of :func:`stopwise.operators.clean.clean_pings`.  Positions are
    ordered by tick, latitude and longitude, and equal ones count once.  A leg belongs to
    the day on which it ends.
    """
    place = ["tick", "latitude", "longitude"]
    # Merged before they are dealt: Spark then does so straight from the lines, and destinations stay behind.
    merged = pings.select("vehicle_id", *place).distinct()
    positions = with_slot(merged, DAY).repartition("vehicle_id", "slot")
    ends = [F.col(f"{end}.{c}").cast("double") for end in ("before", "after") for c in place[1:]]
    return (
        neighbours(positions, *place)
        .groupBy("vehicle_id", floor_div(F.col("after.tick"), DAY).alias("day"))
        .agg(F.sum(great_circle_km(*ends)).alias("km"), F.count(F.lit(1)).alias("legs"))
    )
