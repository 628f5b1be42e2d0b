"""Data-quality views of a raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``value, copies, ids``: raw lines received more than once.

    Rows are first reduced per (value, line_id), which spreads a hot value
    (such as the empty line) over many tasks; the second aggregate then
    only sums partial counts.  Values are compared and returned whole.
    """
    per_id = (
        lines.where(F.col("value").isNotNull())
        .groupBy("value", "line_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_id.groupBy("value")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("ids"))
        .where(F.col("copies") >= 2)
    )


def malformed_reasons(pings: DataFrame) -> DataFrame:
    """``feed, reason, lines``: malformed lines counted by why they failed.

    Reasons: ``no line`` (the stored line is NULL), ``short line`` (fewer
    than five fields, so no destination), ``bad tick`` (a destination but a
    tick that is not a whole number) and ``bad tick, short line`` (both).
    Expects labelled pings that still carry the raw ``value``.
    """
    short = F.col("destination").isNull()
    bad_tick = F.col("tick").isNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("no line"))
        .when(short & bad_tick, F.lit("bad tick, short line"))
        .when(short, F.lit("short line"))
        .otherwise(F.lit("bad tick"))
    )
    return (
        pings.where(F.col("is_malformed"))
        .groupBy("feed", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
