"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table of documents:

1. ``toxicity`` drops documents that their nearest labelled examples call toxic.
2. ``near_duplicates`` keeps one document of each class of near duplicates.
3. ``repeated_passages`` keeps the first copy of byte strings of 400 and more and removes the others.
4. ``mixing`` puts the documents in an order that mixes sources at target weights.
5. ``packing`` packs them into sequences for training, which follow that order.

Whole texts pass between Spark and Python in every stage.  By default up to 10,000 go at
once, which both sides hold in full for each running task, so the stages make Spark send fewer.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.encoding import vocabulary
from stopwise.llm.jaccard_join import without_near_duplicates
from stopwise.llm.mixing import in_mixed_order
from stopwise.llm.packing import pack_documents
from stopwise.llm.stored import stored, with_results
from stopwise.llm.suffix_array_dedup import remove_repeated_bytes
from stopwise.llm.toxicity import fit_examples, score_toxicity
from stopwise.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Most documents that pass between Spark and Python at once.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with at most ``BATCH_ROWS`` rows in a batch; the setting stays, as results are computed later."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
            spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
        return stage(spark, docs, tables)

    return run


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    labels = spark.read.parquet(table_path(tables, "labels"))
    return with_results(score_toxicity(docs, fit_examples(docs, labels)).where("predicted = 0"), {})


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return without_near_duplicates(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    cleaned = remove_repeated_bytes(docs, keep_first=True)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(*docs.columns)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return in_mixed_order(docs, position="position")


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), order="position")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; what a stage returns is stored for the next."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)
