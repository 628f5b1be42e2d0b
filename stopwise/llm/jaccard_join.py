"""All documents whose five-word shingles overlap by 0.8 or more, with Bayesian pruning.

Documents that agree in a band of MinHash values are compared: MinHash values a few at a
time, and a pair is dropped as soon as the matches so far make a similarity of 0.8 too
unlikely.  The pairs left are verified on their exact shingle sets.

Copies of a text are compared once.  Texts are kept in blocks of those that share their most
common band, and only blocks with a band in common meet.  So a text travels as often as its block
has neighbours, also where chance agreements chain any number of texts together, and no
task or table holds all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.components import components
from stopwise.llm.flat import RangeHash, Words, mix, slices
from stopwise.llm.stored import keyed, stored, with_results
from stopwise.operators.joins import join_checked
from stopwise.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 32 bands of 5 values: two texts with a similarity of 0.8 share none with a chance of 3 in a million.
BANDS, BAND_VALUES = 32, 5
VALUES = BANDS * BAND_VALUES
# MinHash values compared before pairs are judged again.
STEP = 16
# A pair is dropped when the chance that it reaches the similarity falls below this.
TOLERANCE = 1e-7
# Most texts of a block, and about as many bytes of text.
BLOCK_TEXTS = 1000
BLOCK_BYTES = 2 << 20
# Bytes of text in one task.
TASK_BYTES = 8 << 20
# Compared texts up to this number are looked up without moving the others.
LOOKED_UP = 500_000

_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = "id bigint, version bigint, content bigint, bytes bigint, bands array<bigint>"
_LINKS = "node bigint, links bigint, linked_to bigint"


def minhashes(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The ``VALUES`` least values of each group of shingles, under as many orders."""
    out = np.empty((len(begin), VALUES), np.uint64)
    for i, seed in enumerate(_SEEDS):
        out[:, i] = np.minimum.reduceat(hashes * seed, begin)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One number for each band of each sketch; a band's place is part of it, so only equal bands agree."""
    bands = np.zeros((len(values), BANDS), np.uint64) + mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(7))
    for i in range(BAND_VALUES):
        bands = mix(bands + values[:, i::BAND_VALUES])
    return bands


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part["text"])
            content = RangeHash(words.hashes()).of(words.first[:-1], words.first[1:]).view(np.int64)
            text, hashes = words.runs(SHINGLE_WORDS)
            begin = np.flatnonzero(np.diff(text, prepend=-1))
            values = minhashes(hashes, begin) if len(begin) else np.zeros((0, VALUES), np.uint64)
            bands = band_keys(values)
            size = np.zeros(len(part), np.int32)
            size[text[begin]] = BANDS
            keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["version"], pa.array(content), pa.array(np.diff(words.at)), keys],
                names=["id", "version", "content", "bytes", "bands"],
            )


@cache
def least_matches() -> list[int]:
    """Matches needed among the first ``STEP``, ``2 * STEP`` ... values for a pair to stay.

    With every similarity equally likely at first, the chance that a pair with
    ``m`` matches in ``n`` reaches the threshold is that of at most ``m`` hits in
    ``n + 1`` trials with the threshold as their chance.
    """
    need = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * SIMILARITY**m * (1 - SIMILARITY) ** (n + 1 - m)
        need.append(m)
    return need


def likely_partners(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Places in ``others`` of the sketches that may reach the similarity with ``one``."""
    left = np.arange(len(others))
    matches = np.zeros(len(others), np.int64)
    for step, need in enumerate(least_matches()):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (others[left, part] == one[part]).sum(axis=1)
        stay = matches >= need
        left, matches = left[stay], matches[stay]
        if not len(left):
            break
    return left


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; only a slice of the texts is hashed at a time, to save memory."""
    found, first = [], 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        text, hashes = Words(part["text"]).runs(SHINGLE_WORDS)
        found.append((text + first, hashes))
        first += len(part)
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of one block, or between those of two."""
    text, hashes = shingles(pa.array(group["text"], pa.string()))
    values = minhashes(hashes, np.flatnonzero(np.diff(text, prepend=-1)))
    bands = band_keys(values)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))
    text, shingle = text[new], np.unique(hashes[new], return_inverse=True)[1]
    sets = np.split(shingle, np.flatnonzero(np.diff(text)) + 1)
    sizes = np.array([len(s) for s in sets])
    block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
    within = group["i"].iloc[0] == group["j"].iloc[0]
    links = np.zeros(len(group), np.int64)
    label = np.arange(len(group))
    own = np.zeros(shingle.max() + 1, bool)
    second = np.flatnonzero(block == group["j"].iloc[0])
    for a in np.flatnonzero(block == group["i"].iloc[0]).tolist():
        others = second[second > a] if within else second
        others = others[(bands[others] == bands[a]).any(axis=1)]
        near = others[likely_partners(values[a], values[others])] if len(others) else others
        if not len(near):
            continue
        own[sets[a]] = True
        shared = np.add.reduceat(own[np.concatenate([sets[b] for b in near])], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        own[sets[a]] = False
        # Whole numbers, so that a similarity of exactly 0.8 counts.
        near = near[10 * shared >= round(10 * SIMILARITY) * (sizes[a] + sizes[near] - shared)]
        if len(near):
            links[a] += copies[near].sum()
            links[near] += copies[a]
            joined = np.unique(label[np.append(near, a)])
            label[np.isin(label, joined)] = joined[0]
    node = group["node"].to_numpy()
    return pd.DataFrame({"node": node, "links": links, "linked_to": node[label]})[links > 0]


def _compare_all(task: pd.DataFrame) -> pd.DataFrame:
    task = task.sort_values(["i", "j", "node"], ignore_index=True)
    found = [_compare(g.reset_index(drop=True)) for _, g in task.groupby(["i", "j"], sort=False)]
    return pd.concat(found, ignore_index=True)


def meetings(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, block`` of each text that shares a band, and the pairs ``i, j`` of blocks (i <= j) that share one.

    ``bands`` has ``node``, ``band`` and the ``bytes`` of the text.  A text is at home in its most common band.  A home
    joins the largest among those that it shares a band with, and is then cut into blocks.
    """
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(bands.join(sizes, "band"), "shared-bands")
    home = shared.groupBy("node").agg(F.max_by("band", F.struct("n", "band")).alias("home"), F.max("bytes").alias("bytes"))
    home = stored(home, "homes")
    residents = home.groupBy("home").agg(F.count(F.lit(1)).alias("residents"))
    seen = shared.join(home.select("node", "home"), "node").select("band", "home").distinct().join(residents, "home")
    largest = seen.groupBy("band").agg(F.max(F.struct("residents", "home")).alias("largest"))
    joined = seen.join(largest, "band").groupBy("home").agg(F.max("largest").alias("largest")).select("home", F.col("largest.home").alias("group"))
    grouped = stored(home.join(joined, "home"), "grouped-homes")
    parts = grouped.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("parts")
    )
    blocks = grouped.join(parts, "group").select("node", F.xxhash64("group", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("block"))
    blocks = stored(blocks, "blocks")
    held = shared.join(blocks, "node").select("band", "block").distinct()
    pairs = held.select("band", F.col("block").alias("i")).join(held.select("band", F.col("block").alias("j")), "band").where("i <= j")
    return blocks, stored(pairs.select("i", "j").distinct(), "block-pairs")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``id``, ``version``, ``row``, ``class_id``, ``class_key``, ``class_version`` and ``n_links`` of every document.

    ``n_links`` is the number of other documents with a similarity of 0.8 or more,
    copies included.  Documents connected by links have one class, named by the
    least id in it.  Unrelated documents may share an id, so ``class_key``, a hash
    of content, tells classes apart, and ``class_version`` is the version of the
    document with the least id.  A text of fewer than five words is one shingle; texts without
    words, nulls among them, are copies of each other.  A missing id is the least
    64-bit number.
    """
    rows = keyed(docs)
    sketches = stored(rows.select("id", "version", "text").mapInArrow(_sketch, _SKETCH), "sketches")
    texts = sketches.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("bytes").alias("bytes"), F.min(F.struct("id", "version")).alias("at")
    )
    texts = stored(texts.select(F.col("content").alias("node"), "copies", "bytes", "at.id", "at.version"), "texts")
    bands = (
        sketches.select("id", "version", "bands").join(texts, ["id", "version"]).dropDuplicates(["node"])
        .select("node", "bytes", F.explode("bands").alias("band"))
    )
    blocks, pairs = meetings(bands)

    compared = stored(texts.join(blocks, "node"), "compared")
    moved = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    sizes = compared.groupBy("block").agg(F.sum("bytes").alias("bytes"))
    tasks = 1 + int(moved.join(sizes, "block").agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES
    whole = join_checked(rows.select("id", "version", "text"), compared.drop("bytes"), ["id", "version"], max_rows=LOOKED_UP)
    compared = (
        whole.dropDuplicates(["node"])
        .join(moved, "block")
        .select(F.pmod(F.xxhash64("i", "j"), F.lit(tasks)).alias("task"), "i", "j", "block", "node", "copies", "text")
        .groupBy("task")
        .applyInPandas(_compare_all, _LINKS)
    )
    links = stored(compared, "links")
    classes = components(links.select(F.col("node").alias("a"), F.col("linked_to").alias("b")))
    named = texts.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min(F.struct("id", "version")).alias("least"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    verdict = named.join(least, "component").join(counted, "node", "left").select(
        F.col("node").alias("content"), F.col("least.id").alias("class_id"), F.col("component").alias("class_key"),
        F.col("least.version").alias("class_version"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    documents = sketches.select("id", "version", "content").dropDuplicates(["id", "version"]).join(verdict, "content").drop("content")
    return rows.drop("text").join(documents, ["id", "version"])


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near duplicates: that with the least id, once."""
    kept = near_duplicates(docs).where("id = class_id and version = class_version").dropDuplicates(["class_key"])
    return with_results(kept, {})


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near duplicates and number of near duplicates of every document."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return near_duplicates(docs).select("row.doc_id", "class_id", "n_links")
