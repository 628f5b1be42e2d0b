"""Running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, keys: list[str], block: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the sum of each column in ``sums`` over its group's rows up to and with each row.

    Rows are ordered by ``block``, then by ``order``.  No task takes more than one
    block of a group, so blocks should have a bounded number of rows.
    """
    dealt = rows.withColumn("block", block)
    inner = Window.partitionBy(*keys, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy(*keys, "block").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    before = blocks.select(*keys, "block", *[F.coalesce(F.sum(name).over(ahead), F.lit(0)).alias(f"{name}_before") for name in sums])
    within = dealt.withColumns({name: F.sum(value).over(inner) for name, value in sums.items()})
    return (
        within.join(before, [*keys, "block"])
        .withColumns({name: F.col(name) + F.col(f"{name}_before") for name in sums})
        .drop("block", *[f"{name}_before" for name in sums])
    )
