"""Joins whose strategy depends on a measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side broadcast to every executor, in rows and in bytes of text.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_TEXT_BYTES = 64 * 1024 * 1024


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and total UTF-8 bytes of the string columns of ``df``."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    if text_cols:
        aggs.append(
            F.coalesce(
                F.sum(sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in text_cols), F.lit(0))),
                F.lit(0),
            ).alias("text_bytes")
        )
    row = df.agg(*aggs).first()
    return int(row["rows"]), int(row["text_bytes"]) if text_cols else 0


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_text_bytes: int = BROADCAST_MAX_TEXT_BYTES
) -> bool:
    """Whether ``df`` is small enough, as measured now, to copy to every executor."""
    rows, text = measure(df)
    return rows <= max_rows and text <= max_text_bytes


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_text_bytes: int = BROADCAST_MAX_TEXT_BYTES,
) -> DataFrame:
    """Join, broadcasting ``small`` only when its measured size is within the limits.

    The measurement runs ``small`` once, so ``small`` should be cheap to
    recompute or already materialised (checkpointed).  Beyond the limits
    the join is left to the planner, which shuffles both sides on the keys
    (with adaptive execution splitting skewed partitions).
    """
    if fits_broadcast(small, max_rows, max_text_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
