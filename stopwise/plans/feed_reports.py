"""Jobs over the raw feeds: parsing, stop counts, rankings, quality and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators import approx, arrival, counts, names, quality, trips
from stopwise.operators.pings import (
    exclude_destinations,
    filter_stops,
    label_feed,
    malformed_lines as malformed_of,
    parse_pings,
    timed_pings,
    union_feeds,
)
from stopwise.plans import inputs
from stopwise.plans.inputs import MAIN_FEED, SECOND_FEED

PING_COLUMNS = ["line_id", "vehicle_id", "coord_a", "coord_b", "tick", "destination", "is_malformed"]


def _main(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.pings(spark, tables_dir, MAIN_FEED)


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pings of the main feed, one per stored line, malformed ones flagged."""
    return _main(spark, tables_dir).select(*PING_COLUMNS)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-feed lines that do not parse fully, with which part failed."""
    return malformed_of(inputs.lines(spark, tables_dir, MAIN_FEED))


def stop_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pings of the main feed that name a destination."""
    return filter_stops(_main(spark, tables_dir)).select(*PING_COLUMNS)


def stops_without_catch_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops of the main feed other than at the catch-all ``Otro``."""
    return exclude_destinations(filter_stops(_main(spark, tables_dir))).select(*PING_COLUMNS)


def pings_with_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping with a tick, tagged with its 500-tick slot."""
    return timed_pings(_main(spark, tables_dir)).select("line_id", "vehicle_id", "tick", "destination", "slot")


def _both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    main = label_feed(_main(spark, tables_dir).select(*PING_COLUMNS), "main")
    second = label_feed(inputs.pings(spark, tables_dir, SECOND_FEED).select(*PING_COLUMNS), "second")
    return union_feeds(main, second)


def union_feed_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings of both feeds, every row kept, labelled ``main`` or ``second``."""
    return _both_feeds(spark, tables_dir)


def stops_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time stops per vehicle in the main feed."""
    return counts.stops_per_vehicle(_main(spark, tables_dir))


def stops_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time stops per destination in the main feed, ``Otro`` included."""
    return counts.stops_per_destination(_main(spark, tables_dir))


def stops_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time stops per coordinate pair in the main feed."""
    return counts.stops_per_location(_main(spark, tables_dir))


def pings_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings per 500-tick slot in the main feed, stops or not."""
    return counts.pings_per_slot(_main(spark, tables_dir))


def visit_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per vehicle and destination in the main feed."""
    return counts.visit_matrix(_main(spark, tables_dir))


def top_destinations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k destinations with the most stops, ``Otro`` left out."""
    return counts.top_destinations(_main(spark, tables_dir), k)


def top_destinations_unfiltered(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k destinations with the most stops, nothing left out."""
    return counts.top_destinations(_main(spark, tables_dir), k, exclude=())


def top_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k coordinate pairs with the most stops."""
    return counts.top_locations(_main(spark, tables_dir), k)


def top_locations_without_catch_all(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k coordinate pairs with the most stops, stops at ``Otro`` not counted."""
    return counts.top_locations(_main(spark, tables_dir), k, exclude=("Otro",))


def two_feed_stops_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per destination over both feeds merged."""
    return counts.stops_per_destination(_both_feeds(spark, tables_dir))


def stops_per_destination_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per destination within each 500-tick slot."""
    return counts.stops_per_destination_per_slot(_main(spark, tables_dir))


def busiest_slot_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's slot with the most stops."""
    return counts.busiest_slot_per_destination(_main(spark, tables_dir))


def top_destinations_per_slot(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k busiest destinations, ``Otro`` left out, in every slot."""
    return counts.top_destinations_per_slot(_main(spark, tables_dir), k)


def vehicle_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: pings, stops, malformed lines, distinct destinations and tick range."""
    return counts.vehicle_activity_summary(_main(spark, tables_dir))


def destination_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles and stops per destination."""
    return counts.destination_reach(_main(spark, tables_dir))


def location_destination_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per coordinate pair and destination."""
    return counts.location_destination_mix(_main(spark, tables_dir))


def top_location_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's coordinate pair with the most stops."""
    return counts.top_location_per_destination(_main(spark, tables_dir))


def vehicles_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active vehicles and pings per 500-tick slot."""
    return counts.vehicles_per_slot(_main(spark, tables_dir))


def feed_share_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's stops in the main and the second feed, side by side."""
    return counts.feed_share_per_destination(
        _main(spark, tables_dir), inputs.pings(spark, tables_dir, SECOND_FEED)
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the main feed received more than once."""
    return quality.repeated_lines(inputs.lines(spark, tables_dir, MAIN_FEED))


def lines_per_arrival_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, stops and malformed lines per 15-second arrival window."""
    return arrival.lines_per_arrival_batch(_main(spark, tables_dir))


def late_pings_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings per arrival window lagging more than an hour behind earlier ticks."""
    return arrival.late_pings_per_batch(_main(spark, tables_dir))


def approx_destination_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per destination."""
    return approx.approx_destination_reach(_main(spark, tables_dir))


def approx_vehicles_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active vehicles per 500-tick slot."""
    return approx.approx_vehicles_per_slot(_main(spark, tables_dir))


def approx_top_destinations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Estimated k busiest destinations, ``Otro`` left out, from one sketch pass."""
    return approx.approx_top_destinations(_main(spark, tables_dir), k)



def malformed_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of both feeds counted by why they failed."""
    labelled = [
        label_feed(parse_pings(inputs.lines(spark, tables_dir, table), keep=["value"]), name)
        for name, table in (("main", MAIN_FEED), ("second", SECOND_FEED))
    ]
    return quality.malformed_reasons(union_feeds(*labelled))


def destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from each destination to the next over both feeds, and how long they take."""
    return trips.destination_flows(_both_feeds(spark, tables_dir))


def destination_name_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination texts of both feeds that the saved model lacks, with the known name each stands for."""
    return names.name_repairs(_both_feeds(spark, tables_dir), inputs.destination_factors(spark, tables_dir))
