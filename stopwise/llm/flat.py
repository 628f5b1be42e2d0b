"""Texts of an Arrow batch as flat arrays of symbols, with hashes of any range of them.

Python tasks that compare texts work on whole slices of a batch at once: the
bytes of all texts lie in one array, words are ranges of it, and a range is
hashed from two prefix sums.  A slice holds about a megabyte, so a task's memory
does not depend on the size of its partition (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Space, and the control characters from tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _powers[base]
    if len(have) < n:
        size = max(n, SLICE_BYTES)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class RangeHash:
    """64-bit hashes of any ranges of a symbol array: equal ranges have equal hashes."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        # In place, as each copy would take eight bytes for a symbol.
        terms = self.sums[1:]
        np.copyto(terms, symbols, casting="unsafe")
        terms += np.uint64(1)
        terms *= _power(_BASE, len(symbols))
        np.cumsum(terms, out=terms)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype(np.uint64))

    def grams(self, k: int) -> np.ndarray:
        """Hash of the ``k`` symbols from each position that has as many after it."""
        n = max(0, len(self.sums) - k)
        return mix((self.sums[k:] - self.sums[:n]) * _power(_INVERSE, n))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``limit`` bytes in column ``text`` each."""
    if not batch.num_rows:
        return
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.diff(offsets(column))
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with the text inside its ``row`` as a column, so that texts travel once."""
    return batch.append_column("text", pc.fill_null(pc.struct_field(batch["row"], "text"), ""))


def offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins, and the end; a null is an empty text."""
    at = offsets(column)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    if column.null_count:
        # A null has no bytes in Spark's batches; other writers may leave some.
        sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(at), 0)
        if sizes.sum() != len(raw):
            return text_bytes(column.fill_null(""))
    return raw, at - at[0]


def values_of(column: pa.Array, kind: np.dtype | type) -> tuple[np.ndarray, np.ndarray]:
    """Numbers held in a column of byte strings, and where each string's begin, and the end."""
    raw, at = text_bytes(column)
    size = np.dtype(kind).itemsize
    return raw.view(kind), at // size


def byte_strings(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """A column of the bytes of ``values[at[i]:at[i + 1]]``, which :func:`values_of` reads back."""
    places = (at * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(values))])


# Everything but letters, digits and the bytes of characters beyond ASCII.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# ASCII capitals as small letters.
SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words:
    """The words of a column of texts: runs of bytes outside ``between``, by default white space.

    ``start`` and ``end`` are byte ranges in ``raw``; the words of text ``i``
    are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, between: np.ndarray = SPACES):
        self.raw, self.at = text_bytes(column)
        inside = ~between[self.raw]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        before[self.at[:-1]] = False
        after[self.at[1:]] = False
        self.start = np.flatnonzero(inside & ~before[:-1])
        self.end = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.start, self.at)

    def hashes(self, letters: np.ndarray | None = None) -> np.ndarray:
        """Hash of every word, after mapping its bytes by the table ``letters`` if given."""
        return RangeHash(self.raw if letters is None else letters[self.raw]).of(self.start, self.end)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each run of ``k`` words; a shorter text has one run, of all its words."""
        count = np.diff(self.first)
        runs = np.where(count > 0, np.maximum(count - k + 1, 1), 0)
        text = np.repeat(np.arange(len(count)), runs)
        start = self.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        return text, RangeHash(self.hashes()).of(start, np.minimum(start + k, self.first[1:][text]))
