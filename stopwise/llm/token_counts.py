"""Token totals kept up to date by signed changes instead of recounts.

A change inserts a document (+1) or withdraws it (-1); a revised one is both.  A
batch of changes is reduced to one signed row for each source, language and
tokenizer version, and written to a folder of its own.  Now and then these deltas are added up
to a new *base*, so totals are one base and a few deltas after any number of batches.

One small file, replaced as a whole, names the base, the deltas and every batch in them.  A
batch counts from then on, and once: it is passed over when it comes again, also after it went
into the base.  One job at a time commits to a folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.encoding import encoder, vocabulary
from stopwise.llm.flat import slices
from stopwise.sources.storage import new_run_dir, read_text, replace_text
from stopwise.sources.tables import table_path

KEYS = ["source", "lang", "tokenizer"]
_DELTA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
SLICE_BYTES = 8 << 20
COMMITTED = "_committed"
# Deltas that are added to the base together.
MOST_DELTAS = 16


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                _, at = encode(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["source"], part["lang"], part["sign"], pa.array(np.diff(at))],
                    names=["source", "lang", "sign", "tokens"],
                )

    return run


def delta(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Signed documents and tokens by source, language and tokenizer version.

    ``changes`` has ``text``, ``source``, ``lang`` and ``sign`` (1 or -1); other
    columns are ignored.  Null texts have no tokens, null sources and languages
    are groups of their own, and a null sign changes nothing.
    """
    texts = changes.where("sign is not null").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("sign").cast("bigint")
    )
    counted = texts.mapInArrow(_count(tokenizer), "source string, lang string, sign bigint, tokens bigint")
    return (
        counted.groupBy("source", "lang")
        .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        .select("source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens")
    )


def _committed(spark: SparkSession, totals: str) -> dict:
    """Folders of the base and the deltas, and the ranges of batch numbers in them."""
    return json.loads(read_text(spark, f"{totals}/{COMMITTED}") or '{"base": null, "deltas": [], "batches": []}')


def with_number(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Ranges of whole numbers, first and last, with one more number in them."""
    joined: list[list[int]] = []
    for first, last in sorted([*ranges, [number, number]]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = [joined[-1][0], max(last, joined[-1][1])]
        else:
            joined.append([first, last])
    return joined


def _sums(spark: SparkSession, totals: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _DELTA)
    parts = spark.read.schema(_DELTA).parquet(*[f"{totals}/{f}" for f in folders])
    sums = parts.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")


def commit(changes: DataFrame, totals: str, batch: int, tokenizer: str, version: str) -> None:
    """Add a batch of changes to the totals in folder ``totals``, unless it was added before.

    An attempt that was cut short left no trace in the totals and is replaced.
    """
    spark, totals = changes.sparkSession, totals.rstrip("/")
    state = _committed(spark, totals)
    if any(first <= batch <= last for first, last in state["batches"]):
        return
    delta(changes, tokenizer, version).write.mode("overwrite").parquet(f"{totals}/batch={int(batch)}")
    base, deltas = state["base"], [*state["deltas"], f"batch={int(batch)}"]
    if len(deltas) >= MOST_DELTAS:
        merged = f"base={int(batch)}"
        _sums(spark, totals, [f for f in (base, *deltas) if f]).write.mode("overwrite").parquet(f"{totals}/{merged}")
        base, deltas = merged, []
    state = {"base": base, "deltas": deltas, "batches": with_number(state["batches"], int(batch))}
    replace_text(spark, f"{totals}/{COMMITTED}", json.dumps(state))


def totals_of(spark: SparkSession, totals: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches.

    Groups from which everything was withdrawn are left out; a folder without
    batches has no rows.
    """
    state = _committed(spark, totals.rstrip("/"))
    return _sums(spark, totals.rstrip("/"), [f for f in (state["base"], *state["deltas"]) if f])


def token_totals(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals of the corpus, with every document inserted in one committed batch."""
    docs = spark.read.parquet(table_path(tables, "documents")).withColumn("sign", F.lit(1))
    totals = new_run_dir(spark, "token-totals")
    commit(docs, totals, 0, tokenizer or vocabulary("byte_bpe_50k.json"), "byte_bpe_50k")
    return totals_of(spark, totals)
