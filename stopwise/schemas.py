"""Declared schemas of the tables this package reads and writes."""

from pyspark.sql import types as T

# Raw feed as stored by the collector: one row per received line.
FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Typed pings: the five line fields by position plus a malformed flag.
PING_FIELDS = ["vehicle_id", "coord_a", "coord_b", "tick", "destination"]

PINGS = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("coord_a", T.StringType(), True),
        T.StructField("coord_b", T.StringType(), True),
        T.StructField("tick", T.LongType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("is_malformed", T.BooleanType(), True),
    ]
)

# Saved running visit matrix: the cells changed in each micro-batch.
VISIT_SNAPSHOTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("visits", T.LongType(), True),
    ]
)

# Visit matrix R: one row per (vehicle, destination) cell.
VISITS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("visits", T.LongType(), True),
    ]
)

# Vehicle factors U.
VEHICLE_FACTORS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("factor", T.DoubleType(), True),
    ]
)

# Destination factors T.
DESTINATION_FACTORS = T.StructType(
    [
        T.StructField("destination", T.StringType(), True),
        T.StructField("factor", T.DoubleType(), True),
    ]
)

# A model's factors as one long table.
FACTORS_LONG = T.StructType(
    [
        T.StructField("side", T.StringType(), False),
        T.StructField("id", T.StringType(), True),
        T.StructField("factor", T.DoubleType(), True),
    ]
)

# Recommendations: one or more ranked destinations per vehicle.
RECOMMENDATIONS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

# Clean pings: one row per distinct position report of both feeds.
CLEAN_PINGS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("tick", T.LongType(), True),
        T.StructField("latitude", T.DecimalType(9, 6), True),
        T.StructField("longitude", T.DecimalType(9, 6), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("lines", T.LongType(), True),
        T.StructField("first_arrival", T.TimestampType(), True),
    ]
)

# Published daily stops: the figures that changed on each date.
DAILY_STOPS = T.StructType(
    [
        T.StructField("published_on", T.DateType(), True),
        T.StructField("service_day", T.LongType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("added", T.LongType(), True),
        T.StructField("stops", T.LongType(), True),
    ]
)
