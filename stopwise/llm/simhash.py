"""SimHash fingerprints of documents, and the search for all within a Hamming distance.

Every term of a text has a hash, each bit of which votes for or against the same
bit of the fingerprint, with the term's weight.  The share of equal bits of two
fingerprints then tells how much two texts have in common.

A fingerprint has two parts.  The first 64 bits come from single words; a changed
word moves few of them, so near copies are searched there.  The other 256 come from
runs of three words, which unrelated texts rarely share, and give the likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.flat import Words, mix, slices

SEARCH_BITS = 64
LIKENESS_BITS = 256
TERM_WORDS = 3
# Near copies with four fifths of their five-word runs in common differ in at most 8 search bits.
RADIUS = 8
BLOCKS = 3
_TERMS_AT_ONCE = 50_000


def _voted_bits(words: Words, term_words: int, bits: int) -> np.ndarray:
    """Packed bits that the terms of ``term_words`` words of each text vote for."""
    texts = len(words.first) - 1
    text, hashes = words.runs(term_words)
    # Text and term in one number, so that one sort brings equal terms of a text together.
    key = np.sort((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(key)))
    key = key[new]
    text = (key >> np.uint64(44)).astype(np.int64)
    weight = (1 + np.log2(times)).astype(np.uint8)
    votes = np.zeros((texts, bits), np.int64)
    seeds = np.arange(1, bits // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for a in range(0, len(key), _TERMS_AT_ONCE):
        part = slice(a, a + _TERMS_AT_ONCE)
        term = key[part] & np.uint64((1 << 44) - 1)
        drawn = np.unpackbits(mix(term[:, None] + seeds).view(np.uint8), axis=1)
        own = text[part]
        begin = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        votes[own[begin]] += np.add.reduceat(drawn * weight[part][:, None], begin, axis=0, dtype=np.int32)
    total = np.bincount(text, weight, texts).astype(np.int64)
    return np.packbits(2 * votes > total[:, None], axis=1)


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of every text as hexadecimal digits; a text without words has only zeros.

    Terms are single words and runs of three words, or all words of a shorter text.
    A term that occurs twice weighs two, one that occurs four times three, and so on.
    """
    words = Words(texts)
    packed = np.hstack([_voted_bits(words, 1, SEARCH_BITS), _voted_bits(words, TERM_WORDS, LIKENESS_BITS)])
    digits = 2 * packed.shape[1]
    joined = packed.tobytes().hex()
    return [joined[i : i + digits] for i in range(0, len(joined), digits)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column; ``columns`` maps a text column to its result.

    The text columns are dropped.  A null text is an empty one, equal texts have
    equal fingerprints, and an input column with the name of a result is replaced.
    """
    rest = [c for c in docs.columns if c not in columns and c not in columns.values()]
    rows = docs.select(
        F.struct(F.lit(1).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("row"),
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(f"text{i}") for i, c in enumerate(columns)],
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text0"):
                found = [pa.array(fingerprints(part[f"text{i}"]), pa.string()) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([part["row"], *found], names=["row", *(f"f{i}" for i in range(len(found)))])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"f{i} string" for i in range(len(columns)))
    found = rows.mapInArrow(run, schema)
    return found.select(
        *[F.col("row")[c].alias(c) for c in rest], *[F.col(f"f{i}").alias(c) for i, c in enumerate(columns.values())]
    )


def search_word(fingerprint: Column) -> Column:
    """The part of a fingerprint that is searched, as a signed 64-bit number."""
    return F.conv(F.substring(fingerprint, 1, SEARCH_BITS // 4), 16, -10).cast("bigint")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits in the second part of two fingerprints, from 0 to 1."""
    parts = range(SEARCH_BITS // 4 + 1, (SEARCH_BITS + LIKENESS_BITS) // 4, 16)
    number = lambda f, at: F.conv(F.substring(f, at, 16), 16, -10).cast("bigint")
    different = sum((F.bit_count(number(a, at).bitwiseXOR(number(b, at))) for at in parts), F.lit(0))
    return F.lit(1.0) - different / LIKENESS_BITS


def within_radius(queries: DataFrame, others: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs ``query, other`` of words that differ in at most ``radius`` bits, each once.

    Both tables have a column ``word`` (see :func:`search_word`); nulls are left out and
    equal words searched once.  The others stand in one table for each of ``blocks``
    blocks of bits, permuted so that the block comes first and is the key.  One block
    of a pair within the radius has at most ``radius // blocks`` different bits, so a query
    looks up its own block and every change of so few bits.  Fewer blocks make longer keys,
    which tell more words apart, but need more lookups.
    """
    if radius < 0 or not 0 < blocks <= SEARCH_BITS:
        raise ValueError("the radius must not be negative, and blocks need at least one bit")
    flips = radius // blocks
    cuts = [round(i * SEARCH_BITS / blocks) for i in range(blocks + 1)]
    sizes = [b - a for a, b in zip(cuts, cuts[1:])]
    value = lambda word, i: F.shiftrightunsigned(word, cuts[i]).bitwiseAND(F.lit((1 << sizes[i]) - 1 if sizes[i] < 64 else -1))

    def lookups(i: int) -> Column:
        masks = [sum(1 << p for p in chosen) for k in range(flips + 1) for chosen in combinations(range(sizes[i]), k)]
        changes = F.lit([m - (1 << 64) if m >> 63 else m for m in masks]).cast("array<bigint>")
        return F.transform(changes, lambda change: value(F.col("query"), i).bitwiseXOR(change))

    def table(df: DataFrame, name: str, keys: list[Column]) -> DataFrame:
        words = df.where("word is not null").select(F.col("word").cast("bigint").alias(name)).distinct()
        return words.select(name, F.posexplode(F.array(*keys)).alias("block", "key"))

    stored = table(others, "other", [value(F.col("other"), i) for i in range(blocks)])
    looked_up = table(queries, "query", [lookups(i) for i in range(blocks)])
    # Shuffled keys pack so well that the planner would take millions of them for a small side to broadcast.
    pairs = looked_up.select("query", "block", F.explode("key").alias("key")).join(stored.hint("merge"), ["block", "key"])
    different = F.col("query").bitwiseXOR(F.col("other"))
    # A pair can meet in several tables; the first of them has it.
    earlier = [(F.col("block") <= i) | (F.bit_count(value(different, i)) > flips) for i in range(blocks - 1)]
    found = F.bit_count(different) <= radius
    for later in earlier:
        found = found & later
    return pairs.where(found).select("query", "other")
