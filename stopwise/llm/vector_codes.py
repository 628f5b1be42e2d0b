"""Vectors as short codes: each part of a vector is named by its nearest codebook entry.

The codebooks come from Lloyd's rounds: assign every part to its nearest entry, then
move each entry to the mean of its parts.  After the first round most entries have
stopped moving.  A part whose own entry stayed where it was keeps its exact distance, and
only an entry that moved can now be nearer, so it is compared with those alone.
The other parts are compared with the whole codebook.  Components are whole
numbers, so distances are exact and ties always go to the entry with the lower index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.flat import byte_strings, values_of
from stopwise.llm.stored import stored, with_results
from stopwise.operators.joins import fits_broadcast
from stopwise.sources.tables import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Steps in a component of 1.
SCALE = 256
# Largest size of a scaled component; larger ones count as this, so that distances fit 64 bits.
LARGEST = 1 << 26


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of ``1 / SCALE``, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int32)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    found = np.zeros((len(parts), len(entries)), np.int64)
    for i in range(parts.shape[1]):
        found += (parts[:, i, None].astype(np.int64) - entries[:, i]) ** 2
    return found


def nearest(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its distance, from those before the entries in ``moved`` moved.

    With every entry in ``moved``, nothing of ``code`` and ``distance`` is used.
    """
    code, distance = code.copy(), distance.copy()
    stale = moved[code]
    fixed, rest, active = np.flatnonzero(~stale), np.flatnonzero(stale), np.flatnonzero(moved)
    if len(fixed) and len(active):
        other = _distances(parts[fixed], entries[active])
        best = other.argmin(1)
        size, index = other[np.arange(len(fixed)), best], active[best]
        nearer = (size < distance[fixed]) | ((size == distance[fixed]) & (index < code[fixed]))
        code[fixed[nearer]], distance[fixed[nearer]] = index[nearer], size[nearer]
    if len(rest):
        every = _distances(parts[rest], entries)
        code[rest] = every.argmin(1)
        distance[rest] = every[np.arange(len(rest)), code[rest]]
    return code, distance


_STATE = "vector binary, codes binary, distances binary, error bigint"


def _assigned(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with codes and distances brought up to date with ``books``."""
    count, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            parts = values_of(batch["vector"], np.int32)[0].reshape(n, count, width)
            codes = values_of(batch["codes"], np.uint8)[0].reshape(n, count).copy()
            distances = values_of(batch["distances"], np.int64)[0].reshape(n, count).copy()
            for p in range(count):
                codes[:, p], distances[:, p] = nearest(parts[:, p], books[p], moved[p], codes[:, p], distances[:, p])
            at = np.arange(n + 1) * count
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vector"], byte_strings(codes, at), byte_strings(distances, at), pa.array(distances.sum(1))],
                ["row", "vector", "codes", "distances", "error"],
            )

    return stored(vectors.mapInArrow(assign, vectors.schema), "vector-codes")


def _means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of the parts assigned to it; one without parts stays."""
    count, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count * entries, width + 1), np.int64)
        for batch in batches:
            parts = values_of(batch["vector"], np.int32)[0].reshape(-1, width)
            codes = values_of(batch["codes"], np.uint8)[0].astype(np.int64)
            place = codes + np.tile(np.arange(count) * entries, batch.num_rows)
            np.add.at(sums, place, np.column_stack((np.ones(len(parts), np.int64), parts)))
        used = np.flatnonzero(sums[:, 0])
        if len(used):
            columns = [pa.array(used), *(pa.array(sums[used, i]) for i in range(width + 1))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "n", *(f"c{i}" for i in range(width))])

    names = ["n", *(f"c{i}" for i in range(width))]
    found = vectors.select("vector", "codes").mapInArrow(add, ", ".join(f"{c} bigint" for c in ["place", *names]))
    moved = books.reshape(-1, width).copy()
    # At most one row for each entry of each part.
    for place, n, *sums in found.groupBy("place").agg(*[F.sum(c) for c in names]).collect():
        moved[place] = [s // n for s in sums]
    return moved.reshape(books.shape)


def compress(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """The rows with ``code`` and ``error`` in place of their vectors, and the codebooks (part, entry, component).

    Rows are left out whose vector is missing, empty, of another length than that
    of the least ``key``, or has a component that is missing or no finite number.
    ``code`` has two hex digits for each of the ``parts``, ``error`` is the squared
    distance between a vector and its code in steps of ``1 / SCALE``.  A codebook
    starts from the vectors with the least keys (missing keys last, rows with one
    key by their vectors), so it is smaller than ``entries`` (at most 256) when
    there are fewer vectors.  Repeated rows are all kept.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kept = vectors.where(F.forall(vector, lambda x: F.abs(x) < float("inf")) & (F.size(vector) > 0))
    order = [F.col(key).asc_nulls_last(), F.col(vector)]
    first = kept.orderBy(*order).select(F.size(vector)).first()
    size = first[0] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size(vector) == size)
    start = [r[0] for r in kept.orderBy(*order).select(vector).limit(entries).collect()]
    width = size // parts
    books = whole_numbers(np.array(start, np.float64).reshape(len(start), size)).reshape(len(start), parts, width).swapaxes(0, 1).astype(np.int64)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            values = whole_numbers(batch["vector"].flatten().to_numpy(zero_copy_only=False))
            at = np.arange(n + 1)
            none = [byte_strings(np.zeros(n * parts, kind), at * parts) for kind in (np.uint8, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], byte_strings(values, at * size), *none, pa.array(np.zeros(n, np.int64))],
                ["row", "vector", "codes", "distances", "error"],
            )

    others = [c for c in vectors.columns if c != vector]
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(vector).alias("vector"))
    kinds = rows.select("row").schema.simpleString().removeprefix("struct<").removesuffix(">").replace("row:", "row ", 1)
    state = rows.mapInArrow(scaled, f"{kinds}, {_STATE}")
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds if start else 0):
        state = _assigned(state, books, moved)
        means = _means(state, books)
        moved = (means != books).any(2)
        books = means
    if start:
        state = _assigned(state, books, moved)
    return with_results(state, {"code": F.lower(F.hex("codes")), "error": F.col("error")}), books


def vector_code_report(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings that share its label."""
    coded, books = compress(spark.read.parquet(table_path(tables, "embeddings")))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if fits_broadcast(by_label):
        by_label = F.broadcast(by_label)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
