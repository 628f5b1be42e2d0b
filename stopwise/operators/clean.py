"""One clean ping per position report: usable lines only, repeats merged, names repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.functions import is_stop
from stopwise.operators.joins import join_checked
from stopwise.operators.names import name_repairs
from stopwise.sources.storage import ensure_spark_checkpoint_dir

PING = ["vehicle_id", "tick", "latitude", "longitude", "destination"]

# Plain decimals from -90 to 90 and from -180 to 180, with any number of digits.
LATITUDE = r"^[+-]?0*(90(\.0+)?|[0-8]?[0-9](\.[0-9]+)?)\z"
LONGITUDE = r"^[+-]?0*(180(\.0+)?|(1[0-7][0-9]|[0-9]?[0-9])(\.[0-9]+)?)\z"


def _trimmed(coordinate: str) -> Column:
    return F.btrim(F.col(coordinate), F.lit(" "))


def is_usable() -> Column:
    """True for a ping that parsed fully and has a vehicle and a place on the globe; never NULL."""
    test = (
        ~F.col("is_malformed")
        & (F.col("vehicle_id") != "")
        & _trimmed("coord_a").rlike(LATITUDE)
        & _trimmed("coord_b").rlike(LONGITUDE)
    )
    return F.coalesce(test, F.lit(False))


def clean_pings(pings: DataFrame, known: DataFrame) -> DataFrame:
    """``vehicle_id, tick, latitude, longitude, destination, lines, first_arrival`` of the usable pings.

    Pings that agree in the first five columns are one row: ``lines`` counts
    them, and ``first_arrival`` is when the first came in.  Coordinates have
    six decimals.  A stop text that differs from a destination of ``known`` only in
    how it is written becomes that name, others stay as they are, and pings
    on the move have no destination.
    """
    ensure_spark_checkpoint_dir(pings.sparkSession)
    # One row per misspelling of a known name; checkpointed, as the join measures it first.
    repairs = name_repairs(pings, known).where("known_name is not null").select("received", "known_name").checkpoint()
    usable = pings.where(is_usable()).select(
        "vehicle_id",
        "tick",
        _trimmed("coord_a").cast("decimal(9,6)").alias("latitude"),
        _trimmed("coord_b").cast("decimal(9,6)").alias("longitude"),
        F.when(is_stop(F.col("destination")), F.col("destination")).alias("received"),
        "arrival_ts",
    )
    named = join_checked(usable, repairs, "received", "left").withColumn("destination", F.coalesce("known_name", "received"))
    return named.groupBy(*PING).agg(F.count(F.lit(1)).alias("lines"), F.min("arrival_ts").alias("first_arrival"))


def unusable_lines(pings: DataFrame) -> DataFrame:
    """The pings that :func:`clean_pings` leaves out, all columns unchanged."""
    return pings.where(~is_usable())
