"""What each micro-batch of a stream sees: load and lateness per arrival window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions import arrival_window_start, floor_div, is_stop
from stopwise.operators.joins import join_checked
from stopwise.sources.storage import ensure_spark_checkpoint_dir

# Micro-batch interval of the streaming jobs, in seconds.
BATCH_SECONDS = 15

# Lag behind the newest tick after which a ping counts as late, in ticks.
LATE_AFTER = 3600

# Arrival windows per block in the two-level running maximum.
_BLOCK = 4096


def with_arrival_batch(pings: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``, the start of the arrival window holding ``arrival_ts``."""
    return pings.withColumn("batch_start", arrival_window_start(F.col("arrival_ts"), seconds))


def lines_per_arrival_batch(pings: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``batch_start, lines, stops, malformed`` per arrival window."""
    return (
        with_arrival_batch(pings, seconds)
        .groupBy("batch_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(is_stop(F.col("destination")), F.lit(1))).alias("stops"),
            F.count(F.when(F.col("is_malformed"), F.lit(1))).alias("malformed"),
        )
    )


def _prior_max(per_batch: DataFrame, seconds: int) -> DataFrame:
    """For each window, the largest tick of all earlier windows (``prior_max``).

    A running maximum over every window in one ordered pass would put all
    windows in one task.  Instead windows are grouped into blocks of
    consecutive windows: a running maximum runs within each block, and a
    running maximum over the (few) block maxima carries the earlier blocks in.
    """
    win = floor_div(F.unix_seconds("batch_start"), seconds)
    per_batch = per_batch.withColumn("block", floor_div(win, _BLOCK))
    in_block = Window.partitionBy("block").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("block_prior", F.max("batch_max").over(in_block))
    blocks = per_batch.groupBy("block").agg(F.max("batch_max").alias("block_max"))
    # One row per block of 4096 windows: a single ordered pass over blocks is small.
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("carry", F.max("block_max").over(earlier_blocks)).select("block", "carry")
    return per_batch.join(blocks, "block").select(
        "batch_start",
        F.greatest("block_prior", "carry").alias("prior_max"),
    )


def late_pings_per_batch(
    pings: DataFrame, seconds: int = BATCH_SECONDS, late_after: int = LATE_AFTER
) -> DataFrame:
    """``batch_start, late_pings, oldest_tick`` for windows holding late pings.

    A ping is late when its tick is below the largest tick of all earlier
    arrival windows minus ``late_after``: the rows an event-time watermark
    of that delay would drop.
    """
    # Pings without a tick are not filtered out here: a filter on the tick
    # would make Spark parse every tick twice.  ``max`` skips them, and the
    # lateness test below is never true for them.
    timed = with_arrival_batch(pings, seconds).select("batch_start", "tick")
    per_batch = timed.groupBy("batch_start").agg(F.max("tick").alias("batch_max"))
    # One row per arrival window: saved once, measured, and broadcast when
    # small, so the pings are read twice but never shuffled.
    ensure_spark_checkpoint_dir(pings.sparkSession)
    prior = _prior_max(per_batch, seconds).where(F.col("prior_max").isNotNull()).checkpoint(eager=True)
    return (
        join_checked(timed, prior, "batch_start")
        # Compared as decimals so that ticks near the 64-bit limits cannot overflow.
        .where(F.col("tick").cast("decimal(21,0)") < F.col("prior_max").cast("decimal(21,0)") - F.lit(late_after))
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("late_pings"), F.min("tick").alias("oldest_tick"))
    )
