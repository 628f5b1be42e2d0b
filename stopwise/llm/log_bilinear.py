"""Probabilities of texts from a log-bilinear neural language model.

The model knows a fixed number of *symbols*: the end of a text, the most frequent words, and
one symbol for all other words with the same ending.  The two symbols before a token
give a predicted vector, and a symbol's score is its product with the symbol's own
vector, plus a bias.  A word's probability is that of its symbol, times its share of the words
behind that symbol as counted over the corpus; the words never seen count as one
more word behind each ending.

Training tells the tokens of the corpus from noise drawn by frequency (noise-contrastive
estimation), which needs no sums over all symbols.  Every partition trains on its own
texts, and the models are averaged.  For scoring, matrix products over all symbols
give the normaliser of every pair of symbols once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm.flat import SMALL, Words, byte_strings, mix, slices, values_of
from stopwise.llm.stored import stored, with_results
from stopwise.sources.tables import table_path

# Symbols of single words, the end of a text among them, and of endings.
OWN = 256
ENDINGS = 256
SYMBOLS = OWN + ENDINGS
END = 0
# Stands before the first token of a text.
START = SYMBOLS
# Words whose counts are sent to every task; those of rarer words are joined.
FREQUENT = 1 << 18

WIDTH = 24
BATCH = 1024
NOISE = 32
RATE = 0.1
# Each training text is used in one of these rounds; all partitions start a round from one model.
ROUNDS = 2
HELD_OUT = 7


@dataclass(frozen=True)
class Lexicon:
    """What was counted: per frequent word its hash (ascending), log10(count + 1) and symbol; per symbol its tokens and words."""

    hashes: np.ndarray
    logs: np.ndarray
    symbols: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    def shares(self) -> np.ndarray:
        """log10 of what a word's count plus one is divided by, given its symbol."""
        return np.where(np.arange(SYMBOLS) < OWN, 0.0, np.log10(self.tokens + self.words + 1))

    def noise(self) -> np.ndarray:
        return (self.tokens + 1) / (self.tokens + 1).sum()


def _word_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in small letters (ASCII), and number of its ending, the last two bytes."""
    last = SMALL[words.raw[words.end - 1]].astype(np.uint64)
    before = np.where(words.end - words.start > 1, SMALL[words.raw[words.end - 2]], 0).astype(np.uint64)
    return words.hashes(SMALL).view(np.int64), (mix(before * np.uint64(256) + last) % np.uint64(ENDINGS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, endings = _word_hashes(Words(part["text"]))
            word, at, times = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(endings[at]), pa.array(times)], ["word", "ending", "times"])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``times`` of every different word of column ``text``."""
    found = texts.select("text").mapInArrow(_count, "word bigint, ending bigint, times bigint")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"))


def lexicon(counts: DataFrame, documents: int) -> tuple[Lexicon, int]:
    """The counts that every task needs, and the least count among its frequent words."""
    by_count = counts.groupBy("times").agg(F.count(F.lit(1)).alias("words"))
    upto = by_count.withColumn("upto", F.sum("words").over(Window.orderBy(F.desc("times"))))
    least = upto.where(F.col("upto") <= FREQUENT).agg(F.min("times")).first()[0] or (1 << 62)
    frequent = counts.where(F.col("times") >= least).toArrow()
    word, ending, times = (frequent[c].to_numpy() for c in ("word", "ending", "times"))
    own = np.lexsort((word, -times))[: OWN - 1]
    symbols = OWN + ending
    symbols[own] = 1 + np.arange(len(own))
    tokens, words = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    for e, t, w in counts.groupBy("ending").agg(F.sum("times"), F.count(F.lit(1))).collect():
        tokens[OWN + e], words[OWN + e] = t, w
    np.subtract.at(tokens, OWN + ending[own], times[own])
    np.subtract.at(words, OWN + ending[own], 1)
    tokens[symbols[own]], words[symbols[own]] = times[own], 1
    tokens[END], words[END] = documents, int(documents > 0)
    order = np.argsort(word)
    return Lexicon(word[order], np.log10(times[order] + 1.0), symbols[order].astype(np.uint16), tokens, words), least


_CODED = "symbols binary, n_tokens bigint, known bigint, logs double, shared double, rare array<bigint>"


def _encode(docs: DataFrame, known: Lexicon) -> DataFrame:
    """Symbols of each text, and what its frequent words add to its scores; hashes of the others in ``rare``."""
    end_log = float(np.log10(known.tokens[END] + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part["text"])
                hashes, endings = _word_hashes(words)
                place = np.minimum(np.searchsorted(known.hashes, hashes), max(len(known.hashes) - 1, 0))
                hit = known.hashes[place] == hashes if len(known.hashes) else np.zeros(len(hashes), bool)
                symbol = OWN + endings
                symbol[hit] = known.symbols[place[hit]]
                logs = np.zeros(len(hashes))
                logs[hit] = known.logs[place[hit]]

                def summed(values: np.ndarray) -> np.ndarray:
                    total = np.append(0, np.cumsum(values))
                    return total[words.first[1:]] - total[words.first[:-1]]

                n = np.diff(words.first)
                tokens = np.full(len(hashes) + len(n), END, np.uint16)
                tokens[np.arange(len(hashes)) + np.repeat(np.arange(len(n)), n)] = symbol
                rare = np.append(0, np.cumsum(summed(~hit))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part[c] for c in ("row", "id", "trains")),
                        byte_strings(tokens, np.append(0, np.cumsum(n + 1))),
                        pa.array(n + 1),
                        pa.array(summed(hit) + int(known.tokens[END] > 0)),
                        pa.array(summed(logs) + end_log),
                        pa.array(summed(np.where(symbol < OWN, 0, logs))),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~hit])),
                    ],
                    ["row", "id", "trains", "symbols", "n_tokens", "known", "logs", "shared", "rare"],
                )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select("row", "id", "trains").schema)
    return docs.mapInArrow(encode, f"{kinds}, {_CODED}")


def contexts(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each token and the one before that; texts begin at ``at[:-1]``."""
    one = np.append(START, symbols[:-1]).astype(np.int64)
    one[at[:-1]] = START
    two = np.append(START, one[:-1])
    two[at[:-1]] = START
    return one, two


class Model:
    """Parameters as rows of one table: context vectors, predicted vectors with their bias, weights of both places."""

    ROWS = SYMBOLS + 1 + SYMBOLS + 2

    def __init__(self, table: np.ndarray):
        self.table = table
        self.context = table[: SYMBOLS + 1, :WIDTH]
        self.target = table[SYMBOLS + 1 : -2, :WIDTH]
        self.bias = table[SYMBOLS + 1 : -2, WIDTH]
        self.place = table[-2:, :WIDTH]

    @classmethod
    def new(cls, noise: np.ndarray) -> Model:
        table = (np.random.default_rng(0).standard_normal((cls.ROWS, WIDTH + 1)) * 0.3).astype(np.float32)
        model = cls(table)
        model.bias[:] = np.log(noise)
        model.place[:] = 0.5
        return model

    def predicted(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return self.context[one] * self.place[0] + self.context[two] * self.place[1]

    def normalisers(self) -> np.ndarray:
        """Log of the summed scores of all symbols after each pair of symbols."""
        found = np.empty((SYMBOLS + 1, SYMBOLS + 1), np.float32)
        for one in range(SYMBOLS + 1):
            scores = self.predicted(np.full(SYMBOLS + 1, one), np.arange(SYMBOLS + 1)) @ self.target.T + self.bias
            most = scores.max(1)
            found[one] = most + np.log(np.exp(scores - most[:, None]).sum(1))
        return found

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]], noise: np.ndarray, rate: float) -> int:
        """Learn from texts given as symbols and the place of each text; returns the number of tokens."""
        drawn, upto = np.random.default_rng(1), np.cumsum(noise)
        chance = np.log(NOISE * noise).astype(np.float32)
        squares = np.full_like(self.table, 1e-6)
        seen = 0
        for symbols, at in batches:
            one, two = contexts(symbols, at)
            for a in range(0, len(symbols), BATCH):
                target, before = symbols[a : a + BATCH].astype(np.int64), (one[a : a + BATCH], two[a : a + BATCH])
                other = np.minimum(np.searchsorted(upto, drawn.random(NOISE)), SYMBOLS - 1)
                vectors, own, others = self.predicted(*before), self.target[target], self.target[other]
                # How far each token is from being told as real, and each draw from being told as noise.
                real = 1 / (1 + np.exp(np.einsum("ij,ij->i", vectors, own) + self.bias[target] - chance[target]))
                false = 1 / (1 + np.exp(chance[other] - self.bias[other] - vectors @ others.T))
                back = real[:, None] * own - false @ others
                change = Model(np.zeros_like(self.table))
                change.target[:] = _added(target, real[:, None] * vectors, SYMBOLS)
                change.bias[:] = np.bincount(target, real, SYMBOLS)
                np.subtract.at(change.target, other, false.T @ vectors)
                np.subtract.at(change.bias, other, false.sum(0))
                for i, symbol in enumerate(before):
                    added = _added(symbol, back, SYMBOLS + 1)
                    change.place[i] = (added * self.context).sum(0)
                    change.context[:] += added * self.place[i]
                step = change.table / len(target)
                squares += step * step
                self.table += rate * step / np.sqrt(squares)
            seen += len(symbols)
        return seen


def _added(place: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that share a place."""
    flat = (place[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(flat, rows.ravel(), size * WIDTH).reshape(size, WIDTH)


def fit(coded: DataFrame, noise: np.ndarray) -> Model:
    """A model of the texts in ``symbols``: the average of those trained on each partition, by its tokens."""
    model = Model.new(noise)
    for step in range(ROUNDS):
        start, rate = model.table, RATE / (1 + step)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Model(start.copy())
            if n := own.train((values_of(b["symbols"], np.uint16) for b in batches), noise, rate):
                values = pa.ListArray.from_arrays(pa.array(np.arange(Model.ROWS + 1) * (WIDTH + 1), pa.int32()), pa.array(own.table.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(range(Model.ROWS)), pa.array([n] * Model.ROWS), values], ["place", "n", "row"])

        part = coded.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == step).select("symbols")
        found = part.mapInArrow(train, "place bigint, n bigint, row array<float>").groupBy("place").agg(
            *[(F.sum(F.col("row")[i].cast("double") * F.col("n")) / F.sum("n")).alias(f"v{i}") for i in range(WIDTH + 1)]
        )
        # One row for each row of the model.
        if rows := found.orderBy("place").collect():
            model = Model(np.array([r[1:] for r in rows], np.float32))
    return model


def _scored(coded: DataFrame, model: Model, shares: np.ndarray) -> DataFrame:
    """``coded`` with ``neural``: log10 probability of each text, but for the counts of its words behind endings."""
    normalisers = model.normalisers()
    kept = [c for c in coded.columns if c != "symbols"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, at = values_of(batch["symbols"], np.uint16)
            one, two = contexts(symbols, at)
            found = np.zeros(len(symbols) + 1)
            for a in range(0, len(symbols), 1 << 16):
                b = min(a + (1 << 16), len(symbols))
                s, i, j = symbols[a:b], one[a:b], two[a:b]
                log = np.einsum("ij,ij->i", model.predicted(i, j), model.target[s]) + model.bias[s] - normalisers[i, j]
                found[a + 1 : b + 1] = log / math.log(10) - shares[s]
            total = np.cumsum(found)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(total[at[1:]] - total[at[:-1]])], [*kept, "neural"]
            )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.select(kept).schema)
    return coded.mapInArrow(score, f"{kinds}, neural double")


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """The columns of ``docs`` but ``text``, with scores of each whole text, learnt from the rows where ``trains`` is true.

    ``n_tokens`` counts words and one end; ``n_known`` those that occur in the
    ``train_tokens`` tokens learnt from; ``base_score`` is the text's log10 probability by
    plain counts, ``score`` by the model.  A missing text is an empty one, whose only token
    is its end.  Every row is scored, repeated ones and those without an id too; result columns
    take the place of input columns of their names.  Words are told apart by 64-bit hashes.
    """
    others = [c for c in docs.columns if c.lower() != "text"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        F.monotonically_increasing_id().alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    counts = stored(count_words(rows.where("trains")), "word-counts")
    documents = rows.where("trains").count()
    known, least = lexicon(counts, documents)
    coded = stored(_encode(rows, known), "word-symbols")
    model = fit(coded.where("trains"), known.noise())

    rare = coded.select("id", F.explode("rare").alias("word")).join(counts.where(F.col("times") < least), "word")
    rare = rare.groupBy("id").agg(F.sum(F.log10(F.col("times") + 1)).alias("rare_logs"), F.count(F.lit(1)).alias("rare_known"))
    found = _scored(coded.drop("rare", "trains"), model, known.shares()).join(rare, "id", "left")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    tokens, words = int(known.tokens.sum()), int(known.words.sum())
    return with_results(found, {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("known") + F.coalesce("rare_known", F.lit(0)),
        "train_tokens": F.lit(tokens).cast("bigint"),
        "base_score": F.col("logs") + rare_logs - F.col("n_tokens") * F.lit(math.log10(tokens + words + 1)),
        "score": F.col("neural") + F.col("shared") + rare_logs,
    })


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document by a model that has not seen a seventh of them."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
