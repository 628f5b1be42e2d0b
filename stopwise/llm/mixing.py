"""Documents of many sources interleaved at target weights, by proportionate-fair scheduling.

A source's documents form blocks, and each block has a window: it may not come before
the source's share of the run reaches the blocks ahead of it, and is due when it reaches
one more.  Shares follow from the exact weights over the whole run.  Filling each slot
with the released block that is due first keeps every source within one block of its
target at any time.  When a source runs out, the others share its slots in proportion.
Built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm.stored import keyed, stored, with_results
from stopwise.sources.tables import table_path

BLOCK_DOCUMENTS = 16
# Slots that are listed together, once the blocks placed before them are known.
STRETCH_SLOTS = 500
# Share of a source without a weight: it comes when the others have run out.
NO_WEIGHT = 1e-9
# Without given weights, a source weighs its number of documents to this power.
TEMPERATURE = 0.5
# Documents numbered in one task.
BUCKET_DOCUMENTS = 10_000

# Time runs so that a source is due ``weight * time`` blocks until it runs out.  A phase begins
# at ``time``, when ``filled`` slots are due, and lasts until the next source runs out.
_PHASES = """
transform(array_sort(array_distinct(concat(array(0D), transform(all, s -> s.blocks / s.weight)))), time -> named_struct(
  'time', time,
  'filled', aggregate(all, 0D, (n, s) -> n + if(s.blocks / s.weight <= time, cast(s.blocks as double), s.weight * time)),
  'weight', aggregate(all, 0D, (w, s) -> w + if(s.blocks / s.weight > time, s.weight, 0D))))
"""
# Place of the source whose block fills ``slot``, after ``done`` blocks of each.  The margin keeps
# rounding from releasing a block a slot too early.
_NEXT = """
transform(
  transform(array(element_at(filter(phases, p -> p.filled <= slot + 1), -1)),
            p -> p.time + coalesce(try_divide(slot + 1 - p.filled, p.weight), 0D)),
  time -> array_min(transform({done}, (n, i) ->
    if(n < all[i].blocks and n + 1e-6D < all[i].weight * time, named_struct('due', (n + 1) / all[i].weight, 'place', i), null))).place)
"""
_STRETCHES = f"""
aggregate(
  sequence(0L, (total - 1) div {STRETCH_SLOTS}),
  named_struct('done', transform(all, s -> 0L), 'starts', cast(array() as array<struct<first:bigint,done:array<bigint>>>)),
  (state, k) -> named_struct(
    'done', aggregate(sequence(k * {STRETCH_SLOTS}, least((k + 1) * {STRETCH_SLOTS}, total) - 1), state.done,
      (done, slot) -> transform({_NEXT.format(done="done")}, next -> transform(done, (n, i) -> if(i = next, n + 1, n)))[0]),
    'starts', concat(state.starts, array(named_struct('first', k * {STRETCH_SLOTS}, 'done', state.done)))),
  state -> state.starts)
"""
_SLOTS = f"""
aggregate(
  sequence(start.first, least(start.first + {STRETCH_SLOTS}, total) - 1),
  named_struct('done', start.done, 'slots', cast(array() as array<struct<place:int,block:bigint,slot:bigint>>)),
  (state, slot) -> transform({_NEXT.format(done="state.done")}, next -> named_struct(
    'done', transform(state.done, (n, i) -> if(i = next, n + 1, n)),
    'slots', concat(state.slots, array(named_struct('place', next, 'block', state.done[next], 'slot', slot)))))[0],
  state -> state.slots)
"""


def numbered(rows: DataFrame, documents: int) -> DataFrame:
    """``rows`` with ``n``, each document's number from 0 within its ``origin``, in an order shuffled by hash.

    A source of any size is numbered in buckets, which a hash fills evenly.
    """
    buckets = 1 + documents // BUCKET_DOCUMENTS
    hashed = rows.withColumn("order", F.xxhash64("id", "version"))
    hashed = hashed.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    before = Window.partitionBy("origin").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy("origin", "bucket").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select("origin", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("origin", "bucket").orderBy("order", "id", "version"))
    return (
        hashed.withColumn("within", within)
        .join(offsets, ["origin", "bucket"])
        .withColumn("n", F.col("offset") + F.col("within") - 1)
        .drop("order", "bucket", "within", "offset")
    )


def schedule(sources: DataFrame) -> DataFrame:
    """``origin``, ``block`` and ``slot`` of every block, from ``origin``, ``blocks`` and ``weight`` of each source.

    One task counts the blocks placed before each stretch of slots; the stretches
    are then listed in parallel.
    """
    table = sources.agg(F.array_sort(F.collect_list(F.struct("origin", "blocks", "weight"))).alias("all")).where("size(all) > 0")
    table = table.withColumn("total", F.expr("aggregate(all, 0L, (n, s) -> n + s.blocks)")).withColumn("phases", F.expr(_PHASES))
    starts = table.select("all", "total", "phases", F.explode(F.expr(_STRETCHES)).alias("start")).repartition(32, "start.first")
    return starts.select("all", F.explode(F.expr(_SLOTS)).alias("s")).select(F.expr("all[s.place].origin").alias("origin"), "s.block", "s.slot")


def _weights(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """Number of blocks and share of the mix of each source."""
    if weights is None:
        weight: Column = F.pow(F.col("documents"), F.lit(TEMPERATURE))
    else:
        given = [F.lit(x) for source, w in weights.items() for x in (source, float(w))]
        weight = F.greatest(F.coalesce(F.create_map(*given)[F.col("origin")], F.lit(0.0)), F.lit(0.0)) if given else F.lit(0.0)
    total = F.sum("weight").over(Window.partitionBy())
    share = F.greatest(F.coalesce(F.try_divide(F.col("weight"), total), F.lit(0.0)), F.lit(NO_WEIGHT))
    return sizes.withColumn("weight", weight).select(
        "origin", F.ceil(F.col("documents") / BLOCK_DOCUMENTS).cast("bigint").alias("blocks"), share.alias("weight")
    )


def mix(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source") -> DataFrame:
    """``row`` (all input columns), ``origin``, ``block``, ``slot`` and ``position`` of each document in the mix.

    Every row comes once; ``position`` puts them in order and may skip numbers
    where a source's last block is short.  ``weights`` gives target weights by
    source; a source without one comes when the others have run out.  By default a source weighs the square root of its size.  Rows
    without a source are a source of their own, named by an empty string.  The
    schedule is made for up to some hundreds of sources.
    """
    rows = keyed(docs).select("id", "version", "row").withColumn("origin", F.coalesce(F.col("row")[source].cast("string"), F.lit("")))
    sizes = rows.groupBy("origin").agg(F.count(F.lit(1)).alias("documents"))
    slots = stored(schedule(_weights(sizes, weights)), "slots")
    blocks = numbered(rows, docs.count()).withColumn("block", F.floor(F.col("n") / BLOCK_DOCUMENTS))
    return blocks.join(slots, ["origin", "block"]).select(
        "row", "origin", "block", "slot", (F.col("slot") * BLOCK_DOCUMENTS + F.col("n") % BLOCK_DOCUMENTS).alias("position")
    )


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, position: str | None = None) -> DataFrame:
    """The documents, unchanged and each once, in the order of the mix.

    With ``position``, a column of that name has each document's place, for steps
    that read the documents in another order.
    """
    return with_results(mix(docs, weights).orderBy("position"), {position: F.col("position")} if position else {})


def mixed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document of the corpus comes when its sources are mixed."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "source", F.lit("").alias("text"))
    return mix(docs).select("row.doc_id", "row.source", "block", "slot", "position")
