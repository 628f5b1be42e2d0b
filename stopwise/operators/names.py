"""Destination texts that differ from a known name only in how they are written."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopwise.operators.joins import join_checked
from stopwise.operators.pings import filter_stops


@F.pandas_udf(T.StringType())
def comparable(names: pd.Series) -> pd.Series:
    """Names with composed accents, without spaces at the ends, in lower case.

    Spark has no Unicode composition of its own; the function only sees
    distinct texts.
    """
    return names.str.normalize("NFC").str.strip(" ").str.lower()


def name_repairs(pings: DataFrame, known: DataFrame) -> DataFrame:
    """``received, known_name, stops`` of every stop text that is not a destination of ``known``.

    ``known_name`` is the destination that equals the text but for case, outer
    spaces and the encoding of accents; the smallest of several, NULL if none does.
    """
    received = filter_stops(pings).groupBy(F.col("destination").alias("received")).agg(F.count(F.lit(1)).alias("stops"))
    unknown = received.join(known.select(F.col("destination").alias("received")), "received", "left_anti")
    names = known.withColumn("name", comparable("destination")).groupBy("name").agg(F.min("destination").alias("known_name"))
    matched = join_checked(unknown.withColumn("name", comparable("received")), names, "name", "left")
    return matched.select("received", "known_name", "stops")
