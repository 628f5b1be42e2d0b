"""Places in a linked list that is spread over many tasks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.stored import stored

# A list of up to this many entries is walked in one task.
WALKED = 20_000


def offsets(entries: DataFrame, weights: list[str]) -> DataFrame:
    """``item`` and, for each of ``weights``, its sum over all entries of the list before the item.

    ``entries`` has ``item`` and ``next`` (strings, null after the last) of one
    list, and whole-number weights.  Each round takes entries out of the list that have no neighbour
    taken out beside them, about a third of all, and adds their weights to the
    entry before.  The short list that remains is walked; then the entries come back in
    reverse order.  All rounds together handle a few times the number of entries.
    """
    current, taken = stored(entries.select("item", "next", *weights), "list"), []
    while current.count() > WALKED:
        drawn = len(taken)
        following = current.select(F.col("item").alias("next"), F.col("next").alias("then"), *[F.col(w).alias(f"next_{w}") for w in weights])
        draw = lambda name: F.xxhash64(name, F.lit(drawn))
        highest = (draw("next") > draw("item")) & (F.col("then").isNull() | (draw("next") > draw("then")))
        pairs = stored(current.join(following, "next", "left").withColumn("is_taken", F.col("next").isNotNull() & highest), "list-pairs")
        gone = pairs.where("is_taken")
        taken.append(gone.select(F.col("next").alias("item"), F.col("item").alias("before"), *[F.col(w).alias(f"own_{w}") for w in weights]))
        current = stored(
            pairs.join(gone.select(F.col("next").alias("item")), "item", "left_anti").select(
                "item",
                F.when(F.col("is_taken"), F.col("then")).otherwise(F.col("next")).alias("next"),
                *[(F.col(w) + F.when(F.col("is_taken"), F.col(f"next_{w}")).otherwise(0)).alias(w) for w in weights],
            ),
            "list",
        )

    def walk(rest: pd.DataFrame) -> pd.DataFrame:
        place = dict(zip(rest["item"], range(len(rest))))
        after = [place.get(n, -1) for n in rest["next"]]
        at, order = (set(range(len(rest))) - set(after)).pop(), []
        while at >= 0:
            order.append(at)
            at = after[at]
        walked = rest.iloc[order]
        return pd.concat([walked["item"], walked[weights].cumsum() - walked[weights]], axis=1)

    kinds = ", ".join(["item string", *(f"{w} bigint" for w in weights)])
    known = stored(current.groupBy().applyInPandas(walk, kinds), "list-offsets")
    for gone in reversed(taken):
        back = gone.join(known.withColumnRenamed("item", "before"), "before")
        known = stored(known.unionByName(back.select("item", *[(F.col(w) + F.col(f"own_{w}")).alias(w) for w in weights])), "list-offsets")
    return known
