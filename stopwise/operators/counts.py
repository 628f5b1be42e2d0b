"""Counts of pings and stops by vehicle, destination, location and slot.

Counts are of rows: a repeated line counts again, and consecutive stops
are not merged.  A key with no rows is absent rather than zero.  Every
count is a ``groupBy`` whose partial aggregate runs before the shuffle, so
a hot key (one vehicle or destination with a large share of the rows)
reaches the final task as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions import is_stop
from stopwise.operators.pings import (
    CATCH_ALL,
    SLOT_WIDTH,
    exclude_destinations,
    filter_stops,
    with_slot,
)
from stopwise.operators.ranking import top_k, top_k_per_group


def count_stops_by(pings: DataFrame, keys: list[str], name: str = "stops", exclude: Iterable[str] = ()) -> DataFrame:
    """Stops per ``keys``, counted inside the aggregate instead of filtered first.

    Spark pushes a filter on the destination below the projection that
    parses the line, which splits every line twice; a conditional count
    splits it once.  Groups without a stop are dropped after the
    aggregate.  Use this for keys with few non-stop values (vehicles,
    destinations); keys that moving pings spread widely, such as
    coordinates, are cheaper filtered first.  ``exclude`` names
    destinations that do not count.
    """
    dest = F.col("destination")
    counted = is_stop(dest)
    exclude = list(exclude)
    if exclude:
        counted = counted & ~dest.isin(exclude)
    return pings.groupBy(*keys).agg(F.count(F.when(counted, F.lit(1))).alias(name)).where(F.col(name) > 0)


def stops_per_vehicle(pings: DataFrame) -> DataFrame:
    """``vehicle_id, stops``."""
    return count_stops_by(pings, ["vehicle_id"])


def stops_per_destination(pings: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """``destination, stops``, the catch-all included unless excluded."""
    return count_stops_by(pings, ["destination"], exclude=exclude)


def stops_per_location(pings: DataFrame) -> DataFrame:
    """``coord_a, coord_b, stops``; coordinates compare as text."""
    return filter_stops(pings).groupBy("coord_a", "coord_b").agg(F.count(F.lit(1)).alias("stops"))


def per_slot(pings: DataFrame, keys: list[str], aggs: list, width: int = SLOT_WIDTH) -> DataFrame:
    """Aggregate pings that have a tick by ``slot`` and ``keys``.

    Pings without a tick fall into a NULL slot, which is dropped after the
    aggregate by its count of ticks being zero.  Filtering on the tick
    first would make Spark inline the tick parsing into the filter and
    parse every tick twice.
    """
    grouped = with_slot(pings, width).groupBy("slot", *keys).agg(*aggs, F.count("tick").alias("_timed"))
    return grouped.where(F.col("_timed") > 0).drop("_timed")


def pings_per_slot(pings: DataFrame, width: int = SLOT_WIDTH) -> DataFrame:
    """``slot, pings`` over all pings with a tick, stops or not."""
    return per_slot(pings, [], [F.count(F.lit(1)).alias("pings")], width)


def visit_matrix(pings: DataFrame) -> DataFrame:
    """The sparse visit matrix R: ``vehicle_id, destination, visits``."""
    return (
        filter_stops(pings)
        .groupBy("vehicle_id", "destination")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def stops_per_destination_per_slot(
    pings: DataFrame, width: int = SLOT_WIDTH, exclude: Iterable[str] = ()
) -> DataFrame:
    """``slot, destination, stops`` for stops with a tick (see :func:`count_stops_by`)."""
    dest = F.col("destination")
    counted = is_stop(dest)
    exclude = list(exclude)
    if exclude:
        counted = counted & ~dest.isin(exclude)
    stops = F.count(F.when(counted, F.lit(1))).alias("stops")
    return per_slot(pings, ["destination"], [stops], width).where(F.col("stops") > 0)


def location_destination_mix(pings: DataFrame) -> DataFrame:
    """``coord_a, coord_b, destination, stops``."""
    return (
        filter_stops(pings)
        .groupBy("coord_a", "coord_b", "destination")
        .agg(F.count(F.lit(1)).alias("stops"))
    )


def destination_reach(pings: DataFrame) -> DataFrame:
    """``destination, vehicles, stops``: distinct vehicles and stops per destination.

    The distinct count is planned in two shuffles, first on
    (destination, vehicle) and then on destination, so a destination
    visited by many vehicles never has its vehicles gathered in one task.
    Stops are counted inside the aggregate (see :func:`count_stops_by`).
    """
    stop = is_stop(F.col("destination"))
    return (
        pings.groupBy("destination")
        .agg(
            F.countDistinct(F.when(stop, F.col("vehicle_id"))).alias("vehicles"),
            F.count(F.when(stop, F.lit(1))).alias("stops"),
        )
        .where(F.col("stops") > 0)
    )


def vehicles_per_slot(pings: DataFrame, width: int = SLOT_WIDTH) -> DataFrame:
    """``slot, vehicles, pings``: distinct active vehicles and pings per slot."""
    return per_slot(
        pings.where(F.col("vehicle_id").isNotNull()),
        [],
        [F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("pings")],
        width,
    )


def vehicle_activity_summary(pings: DataFrame) -> DataFrame:
    """Per vehicle: pings, stops, malformed lines, distinct destinations, tick range."""
    stop = is_stop(F.col("destination"))
    return (
        pings.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count(F.when(stop, F.lit(1))).alias("stops"),
            F.count(F.when(F.col("is_malformed"), F.lit(1))).alias("malformed"),
            F.countDistinct(F.when(stop, F.col("destination"))).alias("destinations"),
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
        )
    )


def top_destinations(pings: DataFrame, k: int = 3, exclude: Iterable[str] = (CATCH_ALL,)) -> DataFrame:
    """``rank, destination, stops``: the k destinations with the most stops."""
    counts = stops_per_destination(pings, exclude)
    return top_k(counts, k, [F.col("stops").desc(), F.col("destination").asc()])


def rank_destinations(counts: DataFrame, k: int = 3) -> DataFrame:
    """Rank already counted ``destination, stops`` rows."""
    return top_k(counts, k, [F.col("stops").desc(), F.col("destination").asc()])


def rank_locations(counts: DataFrame, k: int = 10) -> DataFrame:
    """Rank already counted ``coord_a, coord_b, stops`` rows."""
    return top_k(counts, k, [F.col("stops").desc(), F.col("coord_a").asc(), F.col("coord_b").asc()])


def top_locations(pings: DataFrame, k: int = 10, exclude: Iterable[str] = ()) -> DataFrame:
    """``rank, coord_a, coord_b, stops``: the k locations with the most stops."""
    return rank_locations(stops_per_location(exclude_destinations(pings, exclude)), k)


def top_destinations_per_slot(
    pings: DataFrame, k: int = 3, exclude: Iterable[str] = (CATCH_ALL,), width: int = SLOT_WIDTH
) -> DataFrame:
    """``slot, rank, destination, stops``: the k busiest destinations of every slot."""
    counts = stops_per_destination_per_slot(pings, width, exclude)
    return top_k_per_group(counts, ["slot"], k, [F.col("stops").desc(), F.col("destination").asc()])


def busiest_slot_per_destination(pings: DataFrame, width: int = SLOT_WIDTH) -> DataFrame:
    """``destination, slot, stops``: each destination's busiest slot, ties to the smaller slot.

    The arg-max is a ``max`` over ``(stops, -slot)``, an ordinary aggregate
    with a partial step, so a destination with many slots is reduced
    before the shuffle.
    """
    best = F.max(F.struct(F.col("stops"), (-F.col("slot")).alias("neg_slot")))
    return (
        stops_per_destination_per_slot(pings, width)
        .groupBy("destination")
        .agg(best.alias("best"))
        .select("destination", (-F.col("best.neg_slot")).alias("slot"), F.col("best.stops").alias("stops"))
    )


def top_location_per_destination(pings: DataFrame) -> DataFrame:
    """``destination, coord_a, coord_b, stops``: where each destination is stopped at most.

    Ties go to the smaller ``coord_a``, then ``coord_b``.
    """
    ranked = top_k_per_group(
        location_destination_mix(pings),
        ["destination"],
        1,
        [F.col("stops").desc(), F.col("coord_a").asc(), F.col("coord_b").asc()],
    )
    return ranked.select("destination", "coord_a", "coord_b", "stops")


def feed_share_per_destination(main_pings: DataFrame, second_pings: DataFrame) -> DataFrame:
    """``destination, main_stops, second_stops``: stops per destination in two feeds.

    Both feeds are labelled and counted in one aggregate, so this is one
    shuffle rather than two aggregates and an outer join.
    """
    main = filter_stops(main_pings).select("destination", F.lit(1).alias("m"), F.lit(0).alias("s"))
    second = filter_stops(second_pings).select("destination", F.lit(0).alias("m"), F.lit(1).alias("s"))
    return (
        main.unionByName(second)
        .groupBy("destination")
        .agg(F.sum("m").cast("bigint").alias("main_stops"), F.sum("s").cast("bigint").alias("second_stops"))
    )


def feed_health(pings: DataFrame) -> DataFrame:
    """``feed, lines, malformed`` for labelled pings."""
    return pings.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_malformed"), F.lit(1))).alias("malformed"),
    )
