"""Windows of text that occur more than once in a corpus, found and cut out.

Both removers of repeated passages work alike.  Each window of ``width`` units
(words or bytes) goes to a shard that its content alone decides, so equal windows
meet in one shard whichever documents they stand in.  Only stretches whose label
occurs twice travel, each different stretch once, with the number of its
occurrences.  A shard compares them by the remover's own method, and the verdicts
are joined back to every occurrence.  All documents are compared with each other:
nothing is sampled or left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.flat import Words, slices, text_bytes
from stopwise.llm.stored import keyed, stored
from stopwise.llm.windows import segments

_SEGMENTS = "id bigint, version int, start int, run int, label bigint, content bigint"
_PIECES = "shard bigint, label bigint, content bigint, times bigint, id bigint, version int, start int, piece binary"
_VERDICTS = (
    "label bigint, content bigint, n bigint, first struct<id:bigint,version:int,start:int>, "
    "spans array<struct<a:bigint,b:bigint,later:boolean>>"
)

# Tasks that share the rows of a key that very many stretches have.
_SHARES = 200


@dataclass(frozen=True)
class Unit:
    """What windows are made of, how many make one, and how shards compare them.

    ``gram`` is the length of the sub-sequences whose hashes label a window, and
    ``shard_units`` the units of input for each shard.  ``solve`` takes the
    different stretches of a shard (``_PIECES``, first occurrences in order) and
    returns, for each, the runs of windows in it that count as repeated where the
    stretch occurs first (``runs_by_copy``).  By the columns of ``order`` an
    occurrence comes after the first, and is then repeated as a whole.
    """

    name: str
    width: int
    gram: int
    shard_units: int
    solve: Callable[[pd.DataFrame], list[list[dict]]]
    order: tuple[str, ...]

    def split(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols, where each text's begin, and the byte range of every symbol."""
        if self.name == "word":
            words = Words(column)
            return words.hashes(), words.first, words.start, words.end
        raw, at = text_bytes(column)
        place = np.arange(len(raw))
        return raw, at, place, place + 1


def _find(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                symbols, first, _, _ = unit.split(part["text"])
                found = segments(symbols, first, unit.width, unit.gram)
                text = found.pop("text")
                keys = {c: part[c].to_numpy(zero_copy_only=False)[text] for c in ("id", "version")}
                places = {c: found[c].astype(np.int32) for c in ("start", "run")}
                yield pa.RecordBatch.from_pydict(keys | places | {c: found[c] for c in ("label", "content")})

    return run


def _cut(unit: Unit, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the stretches that each document stands for out of its text."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                raw, at = text_bytes(part["text"])
                _, first, begin, end = unit.split(part["text"])
                wanted = part["wanted"]
                rows = wanted.flatten()
                doc = np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy(zero_copy_only=False))
                get = {f.name: rows.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(rows.type)}
                one = first[doc] + get["start"]
                a, b = begin[one], end[one + get["run"] + unit.width - 2]
                data = raw.tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": (get["label"] % shards).astype(np.int64),
                        "label": get["label"],
                        "content": get["content"],
                        "times": get["times"],
                        "id": part["id"].to_numpy(zero_copy_only=False)[doc],
                        "version": part["version"].to_numpy(zero_copy_only=False)[doc],
                        "start": get["start"],
                        "piece": pa.array([data[i:j] for i, j in zip(a.tolist(), b.tolist())], pa.binary()),
                    }
                )

    return run


def _judge(unit: Unit) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(shard):
        # A row that is there twice was cut twice; ``times`` counts both.
        shard = shard.drop_duplicates(["label", "content"])
        # In this order a stretch meets only earlier ones, and every attempt gives the same result.
        shard = shard.sort_values(["id", "version", "start"], ignore_index=True)
        return pd.DataFrame(
            {
                "label": shard["label"], "content": shard["content"], "n": shard["times"],
                "first": shard[["id", "version", "start"]].to_dict("records"), "spans": unit.solve(shard),
            }
        )

    return run


def runs_of(flags: np.ndarray) -> np.ndarray:
    """Maximal runs of true values as pairs of first place and place after the last."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges.reshape(-1, 2)


def runs_by_copy(repeated: np.ndarray, later: np.ndarray) -> list[dict]:
    """Runs of repeated windows; ``later`` are those of which an earlier copy exists."""
    return [
        {"a": a, "b": b, "later": after}
        for after, flags in ((False, repeated & ~later), (True, later))
        for a, b in runs_of(flags).tolist()
    ]


def covered(units: int, spans: list[dict]) -> np.ndarray:
    """Which of a document's ``units`` lie in any of the spans."""
    depth = np.zeros(units + 1, np.int64)
    if len(spans):
        ends = np.array([(s["a"], s["b"]) for s in spans], np.int64)
        np.add.at(depth, ends[:, 0], 1)
        np.add.at(depth, ends[:, 1], -1)
    return np.cumsum(depth[:-1]) > 0


def _join_spread(stretches: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``stretches`` joined with the one row of ``keys`` for each; its ``n`` counts the stretches it meets.

    The stretches of a key that has over a thousandth of all are dealt over many
    tasks.  There are fewer than a thousand such keys, few enough to copy.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    crowded = F.col("n") * 1000 > total
    shares = F.broadcast(keys.where(crowded).select(*on, F.lit(_SHARES).alias("shares")))
    dealt = stretches.join(shares, on, "left").withColumn(
        "share", F.pmod(F.hash("id", "start"), F.coalesce("shares", F.lit(1)))
    )
    copies = keys.withColumn("share", F.explode(F.sequence(F.lit(0), F.when(crowded, _SHARES - 1).otherwise(0))))
    return dealt.join(copies.drop("n"), [*on, "share"]).drop("share", "shares")


def repeated_spans(docs: DataFrame, unit: Unit) -> DataFrame:
    """``row`` (all input columns) and ``spans`` of units covered by repeated windows (or null).

    A span is ``later`` if its windows have an earlier copy, by the unit's order;
    the others are first copies.
    """
    # Beside the id, a short hash of the text is enough to tell rows apart.
    rows = keyed(docs).withColumn("version", F.hash("text"))
    texts = rows.select("id", "version", "text")
    found = texts.mapInArrow(_find(unit), _SEGMENTS)
    twice = stored(found.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{unit.name}-labels")
    # Most labels occur once; finding them again costs less than keeping them all.
    found = stored(_join_spread(found, twice, ["label"]), f"{unit.name}-stretches")
    windows = found.agg(F.sum("run")).first()[0] or 0
    shards = 1 + windows // unit.shard_units

    different = found.groupBy("label", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "version", "start", "run")).alias("at")
    )
    wanted = different.groupBy("at.id", "at.version").agg(
        F.collect_list(F.struct("label", "content", "times", "at.start", "at.run")).alias("wanted")
    )
    # Rows of one document with one text need cutting once.
    pieces = (
        texts.join(wanted, ["id", "version"])
        .select("id", "version", "text", "wanted")
        .mapInArrow(_cut(unit, shards), _PIECES)
    )
    verdicts = stored(pieces.groupBy("shard").applyInPandas(_judge(unit), _VERDICTS), f"{unit.name}-verdicts")

    whole: Column = F.array(
        F.struct(F.lit(0).cast("bigint").alias("a"), F.col("run").cast("bigint").alias("b"), F.lit(True).alias("later"))
    )
    after_first = F.struct(*unit.order) > F.struct(*[F.col("first")[c].alias(c) for c in unit.order])
    spans = F.when(after_first, whole).otherwise(F.col("spans"))
    placed = F.transform(
        spans,
        lambda s: F.struct(
            (F.col("start") + s["a"]).alias("a"),
            (F.col("start") + s["b"] + F.lit(unit.width - 1)).alias("b"),
            s["later"].alias("later"),
        ),
    )
    by_document = (
        _join_spread(found, verdicts, ["label", "content"])
        .select("id", "version", placed.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("id", "version")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    # The text travels once, inside its row.
    return (
        rows.drop("text")
        .join(by_document, ["id", "version"], "left")
        .select("row", "spans")
    )
