"""Jobs that build lasting tables from both feeds: clean pings, journeys, daily reports, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise import schemas
from stopwise.operators import alike, clean, daily, journeys
from stopwise.operators.pings import label_feed, parse_pings, union_feeds
from stopwise.operators.snapshots import latest_visits
from stopwise.plans import inputs
from stopwise.plans.inputs import MAIN_FEED, SECOND_FEED
from stopwise.sources import storage
from stopwise.sources.sinks import latest_complete_id, read_all_complete, write_batch
from stopwise.sources.tables import read_table


def _both_feeds(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    feeds = {"main": MAIN_FEED, "second": SECOND_FEED}
    return union_feeds(*[label_feed(parse_pings(inputs.lines(spark, tables_dir, f), keep=keep), name) for name, f in feeds.items()])


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_pings(_both_feeds(spark, tables_dir, ["arrival_ts"]), inputs.destination_factors(spark, tables_dir))


def clean_pings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean pings of both feeds as a table, with every unusable line in a quarantine table beside it.

    The tables are ``pings`` and ``quarantine`` below ``work_dir`` (a new folder by
    default).  The quarantine has the raw line, its ``line_id``, its feed and its
    arrival.
    """
    work = work_dir or storage.new_run_dir(spark, "clean_pings")
    lines = _both_feeds(spark, tables_dir, ["line_id", "arrival_ts", "value"])
    rejected = clean.unusable_lines(lines).select("feed", "line_id", "arrival_ts", "value")
    rejected.write.mode("errorifexists").parquet(f"{work}/quarantine")
    _clean(spark, tables_dir).write.mode("errorifexists").parquet(f"{work}/pings")
    return read_table(spark, f"{work}/pings", schemas.CLEAN_PINGS)


def vehicle_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's stays: unbroken runs of pings at one destination, from both feeds."""
    return journeys.vehicle_stays(_clean(spark, tables_dir))


def distance_per_vehicle_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres that each vehicle covers per day, from the positions of both feeds."""
    return journeys.distance_per_day(_clean(spark, tables_dir))


def restated_daily_stops(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Daily stops per destination as published on each date, restated where late lines changed them.

    Reports go to ``reports_dir`` (a new folder by default).  A later run adds the
    dates after the last published one and leaves published reports as they are, so
    run it once a date's lines are complete.
    """
    root = reports_dir or storage.new_run_dir(spark, "restated_daily_stops")
    reports = daily.daily_stops(_both_feeds(spark, tables_dir, ["arrival_ts"]))
    number = F.unix_date("published_on")
    last = latest_complete_id(spark, root, "through")
    if last is not None:
        reports = reports.where(number > last)
    through = reports.agg(F.max(number)).first()[0]
    if through is not None:
        write_batch(reports, root, through, "through")
    return read_all_complete(spark, root, schemas.DAILY_STOPS, "through").drop("through")


def recommend_by_shared_visits(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """For every vehicle the unvisited destination most like those it visits, written as a table."""
    path = f"{work_dir or storage.new_run_dir(spark, 'recommend_by_shared_visits')}/recommendations"
    alike.recommend_alike(latest_visits(inputs.snapshots(spark, tables_dir))).write.mode("errorifexists").parquet(path)
    return read_table(spark, path, schemas.RECOMMENDATIONS)
