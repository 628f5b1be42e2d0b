"""Removal of long byte strings that occur more than once, by bucket-pointer refinement.

Suffixes of the compared text are first put in buckets by their first eight bytes.
A bucket is then refined by sorting its suffixes on the bucket pointers of later
offsets, which stand for as many bytes as the refinement has reached; the new
pointers serve the next step in the same way.  After six steps two suffixes share
a bucket exactly if their first 400 bytes are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.flat import slices, text_bytes, with_text
from stopwise.llm.repeats import Unit, covered, repeated_spans, runs_by_copy, runs_of
from stopwise.llm.stored import with_results
from stopwise.sources.tables import table_path

MIN_BYTES = 400
_GRAM = 8


def _pointers(bucket: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort within buckets by ``later``: the order, each one's new pointer, and which share it."""
    key = bucket.astype(np.uint64)
    key <<= np.uint64(32)
    key |= later.astype(np.uint64)
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    del key
    bucket = bucket[order]
    outer = np.ones(len(bucket), bool)
    outer[1:] = bucket[1:] != bucket[:-1]
    place = np.arange(len(bucket), dtype=np.int32)
    bucket += np.maximum.accumulate(np.where(new, place, np.int32(0)))
    bucket -= np.maximum.accumulate(np.where(outer, place, np.int32(0)))
    single = new & np.append(new[1:], True)
    return order, bucket, ~single


def window_buckets(text: np.ndarray, left: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``width`` bytes occur at another place too, and the bucket of each.

    ``left`` is the number of bytes from each place to the end of its piece of text.
    Places and pointers have 32 bits, which keeps a shard of many stretches small.
    """
    reach = min(_GRAM, width)
    padded = np.concatenate((text, np.zeros(_GRAM, np.uint8)))
    grams = np.ndarray((len(text),), "<u8", padded.data, strides=(1,)).copy()
    if reach < _GRAM:
        grams &= np.uint64((1 << (8 * reach)) - 1)
    active = np.flatnonzero(left >= reach).astype(np.int32)
    grams = grams[active]
    order = np.argsort(grams).astype(np.int32)
    grams = grams[order]
    order = active[order]
    new = np.ones(len(order), bool)
    new[1:] = grams[1:] != grams[:-1]
    del grams
    pointer = np.zeros(len(text), np.int32)
    pointer[order] = np.maximum.accumulate(np.where(new, np.arange(len(order), dtype=np.int32), np.int32(0)))
    active = order[~(new & np.append(new[1:], True))]
    while reach < width:
        step = min(reach, width - reach)
        active = active[left[active] >= reach + step]
        order, refined, shared = _pointers(pointer[active], pointer[active + step])
        # Pointers of the last step stay readable until all of this step are known.
        pointer = pointer.copy()
        pointer[active[order]] = refined
        active = active[order][shared]
        reach += step
    active = active[left[active] >= width]
    return active, pointer[active]


def _solve(shard: pd.DataFrame) -> list[list[dict]]:
    pieces = shard["piece"].tolist()
    sizes = np.array([len(p) for p in pieces])
    first = np.concatenate(([0], np.cumsum(sizes)))
    text = np.frombuffer(b"".join(pieces), np.uint8)
    left = np.repeat(first[1:].astype(np.int32), sizes) - np.arange(len(text), dtype=np.int32)
    place, bucket = window_buckets(text, left, MIN_BYTES)
    repeated = np.zeros(len(text), bool)
    repeated[place] = True
    earliest = np.full(len(text), len(text), np.int32)
    np.minimum.at(earliest, bucket, place)
    later = repeated.copy()
    later[earliest[bucket]] = False
    # A stretch that stands for several occurrences repeats all its windows.
    repeated |= np.repeat(shard["times"].to_numpy() > 1, sizes) & (left >= MIN_BYTES)
    return [runs_by_copy(repeated[a:b], later[a:b]) for a, b in zip(first[:-1], first[1:])]


BYTES = Unit("byte", MIN_BYTES, 100, 500_000, _solve, order=("id", "version", "start"))

_CLEANED = (
    "text string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, n_later bigint"
)


def _remove(keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for part in slices(with_text(batch), "text"):
                raw, at = text_bytes(part["text"])
                out = {c: [] for c in ("text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_later")}
                for i, spans in enumerate(part["spans"].to_pylist()):
                    own = raw[at[i] : at[i + 1]]
                    later = covered(len(own), [s for s in spans or [] if s["later"]])
                    gone = later if keep_first else covered(len(own), spans or [])
                    kept = own[~gone].tobytes()
                    out["text"].append(kept.decode("utf-8", "ignore"))
                    out["n_bytes"].append(len(own))
                    out["n_removed"].append(int(gone.sum()))
                    out["n_spans"].append(len(runs_of(gone)))
                    out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                    out["n_later"].append(int(later.sum()))
                done = pa.RecordBatch.from_pydict(out)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.StructArray.from_arrays(done.columns, names=done.schema.names)], names=["row", "cleaned"]
                )

    return run


def remove_repeated_bytes(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """Documents without the bytes that lie in a 400-byte string occurring anywhere else.

    Strings are compared as UTF-8 and never cross documents; overlapping ones all
    count, and so do repeats within one document.  All copies go, the first too,
    unless ``keep_first`` is set: then only bytes go that lie in a string which also
    starts earlier, in a document with a smaller ``doc_id`` or further up in the same
    one, so that the corpus keeps every passage once.  Different texts of one id are in
    a fixed order; equal ones stay or go alike.  ``text`` is what is left (halves of characters dropped), ``n_bytes``,
    ``n_removed`` and ``n_spans`` tell how much there was and went,
    ``kept_sha256`` is the digest of the bytes left, and ``n_later`` counts the bytes
    that go with ``keep_first``.  A null text is an empty
    one, and a row that is there twice counts as two documents.  Input columns
    with the name of a result are replaced, others are kept.
    """
    spans = repeated_spans(docs, BYTES)
    schema = f"row {docs.schema.simpleString()}, cleaned struct<{', '.join(':'.join(c.split()) for c in _CLEANED.split(', '))}>"
    cleaned = spans.mapInArrow(_remove(keep_first), schema)
    names = [c.split()[0] for c in _CLEANED.split(", ")]
    return with_results(cleaned, {c: F.col("cleaned")[c] for c in names})


def repeated_bytes_report(spark: SparkSession, tables: str) -> DataFrame:
    """What removing repeated byte strings leaves of every document."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_later")
