"""From raw lines to typed pings and stops."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions import field, floor_div, is_stop, line_fields, tick_from_text

# The catch-all destination of the feed.
CATCH_ALL = "Otro"

# Width of a time slot in ticks.
SLOT_WIDTH = 500


def parse_pings(lines: DataFrame, value_col: str = "value", keep: Iterable[str] | None = None) -> DataFrame:
    """Turn lines into the five ping fields by position, plus ``is_malformed``.

    Fields are split at every ``;`` with empty fields kept; a missing field
    is NULL and fields after the fifth are ignored.  Text fields are kept
    verbatim.  ``tick`` is NULL unless field 3 is a whole number.  A line is
    malformed when ``tick`` or ``destination`` is NULL, and is flagged
    rather than dropped.  ``keep`` names input columns to carry along
    (default: every input column but the line itself).
    """
    if keep is None:
        keep = [c for c in lines.columns if c != value_col]
    keep = list(keep)
    # The line is split once, in its own projection: later filters on a
    # field then read the array instead of splitting the line again.
    split = lines.select(*keep, line_fields(F.col(value_col)).alias("_fields"))
    parts = F.col("_fields")
    fields = split.select(
        *keep,
        field(parts, 0).alias("vehicle_id"),
        field(parts, 1).alias("coord_a"),
        field(parts, 2).alias("coord_b"),
        tick_from_text(field(parts, 3)).alias("tick"),
        field(parts, 4).alias("destination"),
    )
    return fields.withColumn("is_malformed", F.col("tick").isNull() | F.col("destination").isNull())


def filter_stops(pings: DataFrame) -> DataFrame:
    """Keep the pings that name a destination (see :func:`stopwise.functions.is_stop`)."""
    return pings.where(is_stop(F.col("destination")))


def exclude_destinations(stops: DataFrame, exclude: Iterable[str] = (CATCH_ALL,)) -> DataFrame:
    """Drop stops whose destination equals one of ``exclude`` exactly."""
    exclude = list(exclude)
    if not exclude:
        return stops
    return stops.where(~F.col("destination").isin(exclude))


def with_slot(pings: DataFrame, width: int = SLOT_WIDTH) -> DataFrame:
    """Add ``slot = floor(tick / width)``; slot n covers ticks n*width to (n+1)*width-1."""
    return pings.withColumn("slot", floor_div(F.col("tick"), width))


def timed_pings(pings: DataFrame, width: int = SLOT_WIDTH) -> DataFrame:
    """The pings that have a tick, each tagged with its slot."""
    return with_slot(pings.where(F.col("tick").isNotNull()), width)


def current_positions(pings: DataFrame) -> DataFrame:
    """``vehicle_id, coord_a, coord_b, tick, destination`` of each vehicle's ping with the largest tick.

    Among equal ticks the later arrival wins, then the larger ``line_id``.
    Pings without a vehicle or a tick are left out.  One aggregate with a
    partial step, so a vehicle with very many pings costs no more than others.
    """
    order = ["tick", "arrival_ts", "line_id"]
    known = pings.where(F.col("vehicle_id").isNotNull() & F.col("tick").isNotNull())
    last = F.max(F.struct(*order, "coord_a", "coord_b", "destination")).alias("last")
    return known.groupBy("vehicle_id").agg(last).select(
        "vehicle_id", "last.coord_a", "last.coord_b", "last.tick", "last.destination"
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Merge feeds by column name, keeping every row (``UNION ALL``)."""
    if not feeds:
        raise ValueError("at least one feed is needed")
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def label_feed(df: DataFrame, name: str) -> DataFrame:
    """Add a leading ``feed`` column naming where the rows came from."""
    return df.select(F.lit(name).alias("feed"), *df.columns)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The lines that do not parse fully, with which part failed.

    Returns ``line_id, arrival_ts, value, tick_ok, destination_ok``; the raw
    line is kept as received, NULL included.
    """
    pings = parse_pings(lines, keep=["line_id", "arrival_ts", "value"])
    return pings.where("is_malformed").select(
        "line_id",
        "arrival_ts",
        "value",
        F.col("tick").isNotNull().alias("tick_ok"),
        F.col("destination").isNotNull().alias("destination_ok"),
    )
