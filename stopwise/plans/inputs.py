"""The input tables of the jobs, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise import schemas
from stopwise.operators.pings import parse_pings
from stopwise.sources.feeds import read_lines
from stopwise.sources.tables import read_named, table_path

MAIN_FEED = "feed_lines"
SECOND_FEED = "feed2_lines"
SNAPSHOTS = "visit_snapshots"
VEHICLE_FACTORS = "vehicle_factors"
DESTINATION_FACTORS = "destination_factors"

def lines(spark: SparkSession, tables_dir: str, feed: str = MAIN_FEED) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, feed))


def pings(spark: SparkSession, tables_dir: str, feed: str = MAIN_FEED) -> DataFrame:
    """Typed pings of a feed, with ``line_id`` and ``arrival_ts`` carried along."""
    return parse_pings(lines(spark, tables_dir, feed))


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, SNAPSHOTS, schemas.VISIT_SNAPSHOTS)


def vehicle_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, VEHICLE_FACTORS, schemas.VEHICLE_FACTORS)


def destination_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, DESTINATION_FACTORS, schemas.DESTINATION_FACTORS)
