"""Token ids of a corpus in binary files that give any token at once.

A file stores ids as directly addressable codes.  Level 0 holds the lowest byte of
every id, and a bitmap that marks the ids with more; level 1 holds the next byte of
those alone, and so on.  A rank directory counts the marks before every 512 bits, so
the place of an id's next byte follows from a few bytes read: no block is decoded.

Layout, all numbers little-endian: the magic ``TOKCODE1``; six 64-bit integers
(documents, tokens, levels, and three zeros); for each level its length, its bytes,
its bitmap padded to 64 bytes, and its directory of 64-bit counts; then for each
document its id and its first token in the file, and the number of tokens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm.encoding import encoder, vocabulary
from stopwise.llm.flat import slices
from stopwise.llm.stored import keyed, stored
from stopwise.sources.storage import new_run_dir
from stopwise.sources.tables import table_path

MAGIC = b"TOKCODE1"
_BLOCK = 512
# A file is closed after the document that takes it past this many tokens.
FILE_TOKENS = 8_000_000
# Tokens decoded at a time when files are read from end to end.
READ_TOKENS = 2_000_000
SLICE_BYTES = 8 << 20

_FILES = "part bigint, number bigint, path string, documents bigint, tokens bigint"
_READ = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def pack(ids: np.ndarray, doc_ids: np.ndarray, first: np.ndarray) -> bytes:
    """The content of one file: ``first`` has each document's first token, and the number of tokens."""
    levels = []
    rest = ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        marks = np.concatenate((marks, np.zeros(-len(marks) % (_BLOCK // 8), np.uint8)))
        ones = np.bitwise_count(marks.reshape(-1, _BLOCK // 8)).sum(axis=1, dtype=np.uint64)
        ranks = np.cumsum(ones, dtype="<u8") - ones
        levels += [np.array([len(rest)], "<u8").tobytes(), rest.astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes()]
        rest = rest[more] >> np.uint32(8)
    head = np.array([len(doc_ids), len(ids), len(levels) // 4, 0, 0, 0], "<u8")
    return b"".join([MAGIC, head.tobytes(), *levels, doc_ids.astype("<i8").tobytes(), first.astype("<i8").tobytes()])


class TokenFile:
    """Random access to the tokens of one file, opened for reading."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        if self._read(0, len(MAGIC)) != MAGIC:
            raise ValueError("not a token file")
        at = len(MAGIC)
        documents, self.tokens, levels = np.frombuffer(self._read(at, 24), "<u8").tolist()
        at += 48
        self.levels = []
        for _ in range(levels):
            size = int(np.frombuffer(self._read(at, 8), "<u8")[0])
            blocks = -(-size // _BLOCK)
            marks = at + 8 + size
            ranks = marks + blocks * (_BLOCK // 8)
            self.levels.append((at + 8, marks, ranks))
            at = ranks + 8 * blocks
        self.doc_ids = np.frombuffer(self._read(at, 8 * documents), "<i8")
        self.first = np.frombuffer(self._read(at + 8 * documents, 8 * (documents + 1)), "<i8")

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _marks(self, level: int, start: int, end: int) -> tuple[np.ndarray, int]:
        """The marks of a range, and how many come before it."""
        _, marks, ranks = self.levels[level]
        block = start // _BLOCK
        bits = np.unpackbits(
            np.frombuffer(self._read(marks + block * (_BLOCK // 8), -(-end // 8) - block * (_BLOCK // 8)), np.uint8),
            bitorder="little",
        )
        skip = start - block * _BLOCK
        before = int(np.frombuffer(self._read(ranks + 8 * block, 8), "<u8")[0]) + int(bits[:skip].sum())
        return bits[skip : skip + end - start].astype(bool), before

    def ids(self, start: int, end: int) -> np.ndarray:
        """The tokens from ``start`` to before ``end``, of which only the bytes are read."""
        if not 0 <= start <= end <= self.tokens:
            raise IndexError(f"tokens {start} to {end} of {self.tokens}")
        out = np.zeros(end - start, np.uint32)
        places = np.arange(end - start)
        for level, (data, _, _) in enumerate(self.levels):
            if start == end:
                break
            out[places] |= np.frombuffer(self._read(data + start, end - start), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            more, before = self._marks(level, start, end)
            places = places[more]
            start, end = before, before + len(places)
        return out

    def token(self, place: int) -> int:
        return int(self.ids(place, place + 1)[0])


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; ``file:/x`` is short for ``file:///x``."""
    return fs.FileSystem.from_uri(folder if "://" in folder else folder.removeprefix("file:"))


def _write(folder: str, path: str, end_id: int):
    """Encode documents and write them, one file after another, as each task gets them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root)
        part = TaskContext.get().partitionId()
        encode = encoder(path).encode
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        number = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([h[0] for h in held])
            doc_ids = np.concatenate([h[1] for h in held])
            first = np.concatenate(([0], np.cumsum(np.concatenate([h[2] for h in held]))))
            name = f"tokens-{part:06d}-{number:04d}-{uuid.uuid4().hex}"
            # A file gets its name when it is whole; one that a lost task left is in no list.
            with store.open_output_stream(f"{root}/_{name}") as out:
                out.write(pack(ids, doc_ids, first))
            store.move(f"{root}/_{name}", f"{root}/{name}")
            held.clear()
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "path": [name], "documents": [len(doc_ids)], "tokens": [len(ids)]}
            )

        for batch in batches:
            for texts in slices(batch, "text", SLICE_BYTES):
                ids, at = encode(texts["text"])
                held.append((np.insert(ids, at[1:], end_id), texts["id"].to_numpy(), np.diff(at) + 1))
                if sum(len(h[0]) for h in held) >= FILE_TOKENS:
                    yield close()
                    number += 1
        if held:
            yield close()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the tokens of all documents to ``folder`` in ascending order of ``doc_id``.

    ``end_id`` ends each document.  A null text has no other token, a missing id
    comes first (as the least 64-bit number), and rows with one id follow each
    other in any order.  Returns the list of files: ``path`` below ``folder``,
    their number of ``documents`` and ``tokens``, and ``start``, the number of
    tokens in all files before.  The list is stored, so files are written once.
    """
    rows = keyed(docs).select("id", "text").repartitionByRange("id").sortWithinPartitions("id")
    files = stored(rows.mapInArrow(_write(folder, tokenizer, end_id), _FILES), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, of millions of tokens.
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _documents(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{root}/{path}") as file:
                    tokens = TokenFile(file)
                    first = tokens.first
                    doc = 0
                    while doc < len(first) - 1:
                        end = max(doc + 1, int(np.searchsorted(first, first[doc] + READ_TOKENS, "right")) - 1)
                        data = tokens.ids(int(first[doc]), int(first[end])).astype("<u4").tobytes()
                        cuts = (4 * (first[doc : end + 1] - first[doc])).tolist()
                        yield pa.RecordBatch.from_pydict(
                            {
                                "doc_id": tokens.doc_ids[doc:end],
                                "start": first[doc:end] + start,
                                "n_tokens": np.diff(first[doc : end + 1]),
                                "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                            }
                        )
                        doc = end

    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """What the listed files hold: each document's first token, number of tokens and checksum."""
    spread = files.repartition(max(1, files.count()))
    return spread.select("path", "start").mapInArrow(_documents(folder), _READ)


def token_file_report(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    folder = new_run_dir(spark, "tokens")
    files = write_token_files(docs, folder, tokenizer or vocabulary("byte_bpe_50k.json"))
    return read_token_files(files, folder)
