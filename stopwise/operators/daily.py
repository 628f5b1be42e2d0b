"""Daily stops per destination, with the days that late lines change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions import floor_div
from stopwise.operators.pings import filter_stops

DAY = 86_400


def arrival_date(ts: Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    days = floor_div(F.unix_micros(ts), DAY * 1_000_000)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def daily_stops(pings: DataFrame) -> DataFrame:
    """``published_on, service_day, destination, added, stops``: each date's new stops and the totals they lead to.

    A stop belongs to the day of its tick (``service_day``, counted from tick 0) and is
    reported on the UTC date it arrived, however late.  ``added`` counts the stops
    that arrived on that date, ``stops`` those up to it.  Stops without a tick are left out.
    """
    figure = ["service_day", "destination"]
    added = (
        filter_stops(pings).where("tick is not null")
        .groupBy(arrival_date(F.col("arrival_ts")).alias("published_on"), floor_div(F.col("tick"), DAY).alias("service_day"), "destination")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    so_far = Window.partitionBy(*figure).orderBy("published_on").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("published_on", *figure, "added", F.sum("added").over(so_far).alias("stops"))
