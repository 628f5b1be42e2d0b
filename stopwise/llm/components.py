"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.stored import stored


def _edges(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """An edge ``a`` - ``b`` for each pair of columns of each row, in one pass over the rows."""
    made = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])
    return rows.select(F.inline(made))


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least of the node and its neighbours."""
    both = _edges(edges, ("a", "b"), ("b", "a"))
    least = _least(both).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them."""
    hung = edges.join(_least(edges), "a")
    return _edges(hung, ("b", "least"), ("a", "least")).where("a <> b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node of each component, for the nodes of ``a`` - ``b`` edges.

    Every round hangs nodes on smaller ones until all hang on the least, which
    takes a number of rounds logarithmic in the longest path.  Edges stay in
    tables, and each round's are stored, so a lost executor costs no earlier round.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stored(ordered, "edges"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "edges")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
