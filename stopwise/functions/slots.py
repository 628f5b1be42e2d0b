"""Integer time buckets: tick slots and arrival windows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, width: int) -> Column:
    """``floor(value / width)`` in exact 64-bit integer arithmetic.

    Division truncates towards zero, so one is subtracted when the
    remainder is negative.  Unlike ``floor(value / width)`` on doubles this
    is exact for every 64-bit value and cannot overflow.
    """
    if width <= 0:
        raise ValueError("width must be positive")
    w = F.lit(width).cast("bigint")
    truncated = F.call_function("div", value, w)
    return truncated - F.when(value % w < 0, F.lit(1)).otherwise(F.lit(0))


def arrival_window_start(ts: Column, seconds: int = 15) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts``.

    Windows are counted from 1970-01-01 00:00:00 UTC, like Structured
    Streaming's ``window()``, and computed in exact microseconds.
    """
    if seconds <= 0:
        raise ValueError("seconds must be positive")
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros - F.pmod(micros, step))
