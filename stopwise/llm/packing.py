"""Documents packed whole into training sequences, by best fit and swaps.

Documents are encoded, and only those longer than a sequence are cut.  The pieces are
dealt evenly to groups, or in consecutive ranges if the documents have an order that the
sequences are to follow.  Each group is packed on its own: best fit in descending order first,
then a local search on the underfull sequences.  It moves a piece, or exchanges it for
one or two smaller ones, whenever that makes the sum of squared fill grow, so that some
sequences fill up and others run empty.  It ends when no packing can have fewer sequences,
or when no exchange between any two of them is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.encoding import encoder, vocabulary
from stopwise.llm.flat import slices
from stopwise.llm.stored import keyed
from stopwise.sources.tables import table_path

SEQUENCE_TOKENS = 2048
# Documents for each group that is packed alone; a group wastes at most about one sequence.
GROUP_DOCUMENTS = 25_000
# The same for documents in an order, which a group's sequences keep only roughly.
ORDERED_GROUP_DOCUMENTS = 2_000
SLICE_BYTES = 8 << 20

_PIECES = "slot bigint, place bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PACKED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Pieces by sequence: each, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    room: dict[int, list[int]] = defaultdict(list)
    open_rooms: list[int] = []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(open_rooms, lengths[item])
        if at == len(open_rooms):
            left, to = size, len(bins)
            bins.append([])
        else:
            left = open_rooms[at]
            to = room[left].pop()
            if not room[left]:
                open_rooms.pop(at)
        bins[to].append(item)
        left -= lengths[item]
        if left:
            if not room[left]:
                insort(open_rooms, left)
            room[left].append(to)
    return bins


def _better(out: int, room: int, sizes: list[int]) -> tuple[int, ...] | None:
    """Places in ``sizes`` of up to two pieces that ``out`` can replace to fill ``room`` most."""
    if out <= room:
        return ()
    best, chosen = 0, None
    order = sorted(range(len(sizes)), key=sizes.__getitem__)
    # One for one: the least piece whose place and the room hold ``out``.
    for i in order:
        if out - room <= sizes[i] < out:
            best, chosen = out - sizes[i], (i,)
            break
    # Two for one: from both ends, pairs that just make enough room.
    low, high = 0, len(order) - 1
    while low < high:
        pair = sizes[order[low]] + sizes[order[high]]
        if pair < out - room:
            low += 1
        else:
            if pair < out and out - pair > best:
                best, chosen = out - pair, (order[low], order[high])
            high -= 1
    return chosen


def fewest(lengths: list[int], size: int) -> int:
    """A number of sequences that no packing can go below."""
    count = np.bincount(lengths, minlength=size + 1)
    pieces, tokens = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    half = size // 2
    # Pieces over half a sequence never meet.  Those from ``least`` on fit only beside the ones that leave such room.
    least = np.arange(1, half + 1)
    beside = size * (pieces[size - least] - pieces[half]) - (tokens[size - least] - tokens[half])
    more = -(-(tokens[half] - tokens[least - 1] - beside) // size)
    return int(max(-(-tokens[-1] // size), pieces[-1] - pieces[half] + max(0, more.max(initial=0))))


def _takes(sizes: list[int], room: int) -> int:
    """Bit n is set if a sequence can take a piece of n tokens for up to two smaller ones and its room."""
    one = two = 0
    for n in sizes:
        two |= one << n
        one |= 1 << n
    given, reach, width = 1 | one | two, 0, 1
    given <<= 1
    while room:
        if room & 1:
            reach = reach << width | given
        given |= given << width
        width *= 2
        room >>= 1
    return reach


def swap(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Improve a packing of pieces by moves and exchanges until none is left or no packing has fewer sequences."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    spare = sum(f > 0 for f in fill) - fewest(lengths, size)
    changed = True
    while changed and spare > 0:
        under = sorted((b for b in range(len(bins)) if 0 < fill[b] < size), key=fill.__getitem__)
        takes = {b: _takes([lengths[i] for i in bins[b]], size - fill[b]) for b in under}
        changed = False
        # The emptiest give to the fullest: every exchange then raises the sum of squares.
        for place, giver in enumerate(under):
            held = sum(1 << n for n in {lengths[i] for i in bins[giver]})
            for taker in under[:place:-1]:
                if not takes[taker] & held or fill[taker] < fill[giver]:
                    continue
                for item in sorted(bins[giver], key=lambda i: -lengths[i]):
                    back = _better(lengths[item], size - fill[taker], [lengths[i] for i in bins[taker]])
                    if back is None:
                        continue
                    returned = [bins[taker][i] for i in back]
                    gain = lengths[item] - sum(lengths[i] for i in returned)
                    bins[taker] = [i for i in bins[taker] if i not in returned] + [item]
                    bins[giver] = [i for i in bins[giver] if i != item] + returned
                    fill[taker] += gain
                    fill[giver] -= gain
                    takes[taker] = _takes([lengths[i] for i in bins[taker]], size - fill[taker])
                    takes[giver] = _takes([lengths[i] for i in bins[giver]], size - fill[giver])
                    held = sum(1 << n for n in {lengths[i] for i in bins[giver]})
                    changed = True
                    break
                if not fill[giver]:
                    spare -= 1
                    break
            if not spare:
                break
    return [b for b in bins if b]


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Pieces by sequence, none over ``size`` tokens, in as few sequences as the search finds."""
    return swap(best_fit(lengths, size), lengths, size)


def _encode(path: str, size: int, groups: int, end_id: int, ordered: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        # Each task deals its pieces in turn, so groups are even whatever the ids are.
        slot = TaskContext.get().partitionId() * 7919
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, at = encode(part["text"])
                data = np.insert(ids, at[1:], end_id).astype("<u4").tobytes()
                total = np.diff(at) + 1
                first = np.cumsum(total) - total
                cuts = -(-total // size)
                doc = np.repeat(np.arange(len(total)), cuts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * size
                length = np.minimum(total[doc] - start, size)
                begin = (4 * (first[doc] + start)).tolist()
                end = (4 * (first[doc] + start + length)).tolist()
                place = part["place"].to_numpy()[doc]
                yield pa.RecordBatch.from_pydict(
                    {
                        "slot": place // ORDERED_GROUP_DOCUMENTS if ordered else (slot + np.arange(len(doc))) % groups,
                        "place": place,
                        "doc_id": part["id"].to_numpy()[doc],
                        "piece": piece.astype(np.int32),
                        "start": start,
                        "length": length,
                        "ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(begin, end)], pa.int64()),
                    }
                )
                slot += len(doc)

    return run


def _pack_group(size: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = group["length"].tolist()
        sequence = np.zeros(len(group), np.int64)
        offset = np.zeros(len(group), np.int64)
        # A sequence stands where its longest piece does, which favours neither short nor long documents.
        for number, items in enumerate(sorted(pack(lengths, size), key=lambda b: max(b, key=lambda i: (lengths[i], -i)))):
            at = 0
            for i in sorted(items):
                sequence[i], offset[i] = number, at
                at += lengths[i]
        group["sequence_id"] = group["slot"] * (1 << 32) + sequence
        group["offset"] = offset
        return group.drop(columns=["slot", "place"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = 0, order: str | None = None) -> DataFrame:
    """Where each document's tokens go: one row for each piece, in sequences of at most ``size``.

    A document is its token ids and then ``end_id``; a null text is that alone.
    Only documents over ``size`` tokens are cut, into pieces of ``size``; ``start``
    is a piece's place in its document and ``offset`` its place in the sequence.
    Rows with one id are packed as documents of their own, and a missing id is
    the least 64-bit number.  ``order`` names a column of places from 0 with few
    gaps: ranges of it are packed together, and ``sequence_id`` grows along it.
    Other input columns are ignored.
    """
    place = F.coalesce(F.col("row")[order].cast("bigint"), F.lit(0)) if order else F.lit(0).cast("bigint")
    rows = keyed(docs).select("id", "text", place.alias("place"))
    groups = 1 + docs.count() // GROUP_DOCUMENTS
    pieces = rows.mapInArrow(_encode(tokenizer, size, groups, end_id, order is not None), _PIECES)
    return pieces.groupBy("slot").applyInPandas(_pack_group(size), _PACKED)


def packed_corpus(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """The corpus packed into training sequences of at most 2048 tokens."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return pack_documents(docs, tokenizer or vocabulary("word_bpe_49k.json"))
