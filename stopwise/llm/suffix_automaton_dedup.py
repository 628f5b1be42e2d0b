"""Removal of long word sequences that an earlier document has, by suffix automata.

The compared passages are dealt to reference shards.  A shard's suffix automaton
holds the passages of earlier documents; each document's passages stream through it,
which gives for every word the longest match that ends there (its matching
statistics) and the earliest document with the last 50 of those words.  Then the
passage joins the automaton itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.flat import Words, slices, with_text
from stopwise.llm.repeats import Unit, covered, repeated_spans, runs_by_copy
from stopwise.llm.stored import with_results
from stopwise.sources.tables import table_path

MIN_WORDS = 50


class SuffixAutomaton:
    """All sub-sequences of the sequences added so far, each with the first owner that has it.

    Owners must be added in ascending order.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owner = [-1]

    def add(self, symbols: Sequence[int], owner: int) -> None:
        follow, link, length, owners = self.next, self.link, self.length, self.owner
        last = 0
        for symbol in symbols:
            state = last
            known = follow[state].get(symbol)
            if known is None:
                last = len(follow)
                follow.append({})
                length.append(length[state] + 1)
                link.append(0)
                owners.append(owner)
                while state >= 0:
                    known = follow[state].get(symbol)
                    if known is not None:
                        break
                    follow[state][symbol] = last
                    state = link[state]
                if state >= 0:
                    link[last] = self._split(state, symbol, known)
            else:
                last = self._split(state, symbol, known)

    def _split(self, state: int, symbol: int, known: int) -> int:
        """The state for exactly the longest sequence of ``state`` and then ``symbol``."""
        follow, link, length = self.next, self.link, self.length
        if length[known] == length[state] + 1:
            return known
        copy = len(follow)
        follow.append(follow[known].copy())
        length.append(length[state] + 1)
        link.append(link[known])
        self.owner.append(self.owner[known])
        link[known] = copy
        while state >= 0 and follow[state].get(symbol) == known:
            follow[state][symbol] = copy
            state = link[state]
        return copy

    def first_owners(self, symbols: Sequence[int], width: int) -> list[int]:
        """For each window of ``width`` symbols, the first owner that has it, or -1."""
        follow, link, length, owner = self.next, self.link, self.length, self.owner
        state = matched = 0
        found = []
        for symbol in symbols:
            to = follow[state].get(symbol)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = follow[state].get(symbol)
            if to is not None:
                state = to
                matched += 1
            if matched >= width:
                while length[link[state]] >= width:
                    state = link[state]
                matched = width
                found.append(owner[state])
            else:
                found.append(-1)
        return found[width - 1 :]


def _solve(shard: pd.DataFrame) -> list[list[dict]]:
    words = Words(pa.array(shard["piece"], pa.binary()))
    symbols = words.hashes().tolist()
    reference = SuffixAutomaton()
    out = []
    # Documents are numbered in ascending order of id.
    owners = np.unique(shard["id"].to_numpy(), return_inverse=True)[1].tolist()
    for owner, a, b in zip(owners, words.first[:-1].tolist(), words.first[1:].tolist()):
        own = symbols[a:b]
        first = np.array(reference.first_owners(own, MIN_WORDS))
        known = (first >= 0) & (first < owner)
        out.append(runs_by_copy(known, known))
        reference.add(own, owner)
    return out


WORDS = Unit("word", MIN_WORDS, 8, 150_000, _solve, order=("id",))

_CLEANED = "text string, n_words bigint, n_removed bigint, kept_sha256 string"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(with_text(batch), "text"):
            words = Words(part["text"])
            data = words.raw.tobytes()
            out = {c: [] for c in ("text", "n_words", "n_removed", "kept_sha256")}
            for i, spans in enumerate(part["spans"].to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                gone = covered(int(b - a), spans or [])
                start, end = words.start[a:b][~gone].tolist(), words.end[a:b][~gone].tolist()
                kept = b" ".join([data[x:y] for x, y in zip(start, end)])
                whole = data[words.at[i] : words.at[i + 1]]
                out["text"].append((kept if gone.any() else whole).decode("utf-8", "replace"))
                out["n_words"].append(int(b - a))
                out["n_removed"].append(int(gone.sum()))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            done = pa.RecordBatch.from_pydict(out)
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.StructArray.from_arrays(done.columns, names=done.schema.names)], names=["row", "cleaned"]
            )


def remove_known_passages(docs: DataFrame) -> DataFrame:
    """Documents without the words that lie in a 50-word passage of an earlier document.

    Words are runs of characters other than white space, compared unchanged;
    earlier means a smaller ``doc_id`` (a missing id comes first).  Passages are
    judged on the input, so what is removed elsewhere still counts.  ``text`` is
    unchanged where nothing went, else the words left, joined by spaces;
    ``n_words`` and ``n_removed`` tell how many there were and went, and
    ``kept_sha256`` is the digest of the words left, joined by spaces.  A null
    text has no words.  Rows with one id do not remove each other's passages.
    Input columns with the name of a result are replaced, others are kept.
    """
    spans = repeated_spans(docs, WORDS)
    schema = f"row {docs.schema.simpleString()}, cleaned struct<{', '.join(':'.join(c.split()) for c in _CLEANED.split(', '))}>"
    cleaned = spans.mapInArrow(_remove, schema)
    names = [c.split()[0] for c in _CLEANED.split(", ")]
    return with_results(cleaned, {c: F.col("cleaned")[c] for c in names})


def known_passages_report(spark: SparkSession, tables: str) -> DataFrame:
    """What removing passages of earlier documents leaves of every document."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return remove_known_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
