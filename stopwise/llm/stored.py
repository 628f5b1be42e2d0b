"""Row identity and intermediate tables shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.sources.storage import new_run_dir

# Stands for a missing document id, before every other id.
NO_ID = -(1 << 63)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the session's shared work folder, and read back.

    Later steps then start from files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """Columns ``id``, ``version``, ``text`` and ``row`` (all input columns) of each document.

    ``id`` is the document id with a null as the least number, ``version`` a
    hash of the text: rows that agree in both are copies of one document row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )


def with_results(df: DataFrame, results: dict[str, Column], row: str = "row") -> DataFrame:
    """The columns inside ``row``, where a result takes the place of an input column of its name."""
    names = df.schema[row].dataType.names
    by_name = {name.lower(): value for name, value in results.items()}
    placed = [by_name.pop(n.lower(), F.col(row)[n]).alias(n) for n in names]
    return df.select(*placed, *(v.alias(k) for k, v in results.items() if k.lower() in by_name))
