"""Top-k with a total order: overall and per group.

Every ranking breaks ties by its key columns ascending, so a tie at the
cut always resolves the same way.  Strings order by Unicode code point,
which is Spark's binary string order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in ``rank_col``.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own
    best ``k`` and only those reach the final task, so no full sort runs.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial per-group limit
    before the shuffle, so at most ``k`` rows per group and map task cross
    the network however large a group is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    rest = [c for c in df.columns if c not in group]
    return ranked.where(F.col(rank_col) <= k).select(*group, rank_col, *rest)


# Largest table numbered in a single ordered window.
SINGLE_TASK_NUMBERING_ROWS = 1_000_000


def number_rows(
    df: DataFrame, order: Sequence[Column], col: str = "pos", small: bool | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``col`` = 1, 2, ... in ``order`` (which must be a total order), for each group of ``within`` anew.

    Small inputs, as measured, are numbered in one ordered window.  Larger
    ones are range-sorted across partitions, each row takes its index
    within its partition, and a running sum of the (few) partition sizes
    gives each partition its offset, so no task sees more than its share.
    ``small`` passes in an earlier measurement of ``df``.
    """
    from stopwise.operators.joins import fits_broadcast

    if small is None:
        small = fits_broadcast(df, max_rows=SINGLE_TASK_NUMBERING_ROWS)
    if small:
        return df.withColumn(col, F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint"))
    spark = df.sparkSession
    from stopwise.sources.storage import ensure_spark_checkpoint_dir

    ensure_spark_checkpoint_dir(spark)
    sorted_df = (
        df.orderBy(*within, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    in_part = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(col, (F.col("_offset") + in_part + F.lit(1)).cast("bigint"))
        .drop("_part", "_mid", "_offset")
    )
    if not within:
        return numbered
    before = numbered.groupBy(*within).agg((F.min(col) - 1).alias("_before"))
    return numbered.join(before, [*within]).withColumn(col, F.col(col) - F.col("_before")).select(*df.columns, col)
