"""Toxicity scores from the nearest labelled documents.

Documents are compared by the exact cosine of their TF-IDF vectors, in which each term
also weighs as much as it surely marks toxic examples.  A term that is no more frequent
in them weighs nothing, and how rare a term or its language is makes no other difference.  The labelled examples lie in an inverted index cut into blocks of
neighbours.  The largest weight of a term in a block bounds what any example there can
score.  The blocks with the highest bounds are opened first, then those that may still hold one of
the nearest.  Documents for which these are many share one pass over all examples in single
precision, which leaves few to compare exactly.  The examples found vote with their exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.flat import SIGNS, SMALL, Words, slices, with_text
from stopwise.llm.stored import NO_ID, keyed, stored
from stopwise.sources.tables import table_path

# Labelled rows of either label that the index is made of; more are sampled down by a hash of their id.
EXAMPLES_PER_LABEL = 10_000
# Standard errors taken off the log-odds of a term between toxic and other examples.
DOUBT = 2.5
NEIGHBOURS = 15
BLOCK = 64
# Blocks opened to begin with.
FIRST_BLOCKS = 4
# Share of blocks from which all examples are summed up, which is faster for each entry.
MANY = 0.2
# Share of examples from which a term counts as common.
COMMON = 0.1
# Documents that share a pass over all examples.
TOGETHER = 64
# Weight of the overall share of toxic rows beside the neighbours' votes.
PRIOR_WEIGHT = 0.5

_COUNTS = "example bigint, toxic int, term bigint, times bigint"


def term_counts(part: pa.RecordBatch, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of times for each different term of the texts, or of the sorted terms in ``known``."""
    words = Words(part["text"], SIGNS)
    terms = words.hashes(SMALL).view(np.int64)
    text = np.repeat(np.arange(len(part)), np.diff(words.first))
    if known is not None:
        place = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
        own = known[place] == terms if len(known) else np.zeros(len(terms), bool)
        text, terms = text[own], terms[own]
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(new)
    return text[at], terms[at], np.diff(np.append(at, len(text)))


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, terms, times = term_counts(part)
            yield pa.RecordBatch.from_pydict(
                {
                    "example": part["id"].to_numpy()[text],
                    "toxic": part["toxic"].to_numpy()[text].astype(np.int32),
                    "term": terms,
                    "times": times,
                }
            )


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Number of documents with each of the sorted ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(np.searchsorted(terms, term_counts(part, terms)[1]), minlength=len(terms))
        had = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": had, "n": total[had]})

    frequency = np.zeros(len(terms), np.int64)
    if len(terms):
        counted = keyed(docs).select("text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        frequency[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return frequency


@dataclass
class ExampleIndex:
    """Labelled vectors by term and block, with the largest weight of each."""

    terms: np.ndarray  # sorted
    worth: np.ndarray  # inverse document frequency times how surely a term marks toxic examples
    examples: np.ndarray  # ids, in blocks of neighbours
    votes: np.ndarray  # rows of the labelled table that an example stands for
    toxic: np.ndarray
    largest: np.ndarray  # term by block
    begin: np.ndarray  # where a term's weights in a block begin, and the end
    places: np.ndarray  # among all examples
    weights: np.ndarray
    prior: float
    blank: float  # share of toxic rows among examples without any of the terms

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine to a vector of length 1, and those cosines."""
        return self.nearest_to_each([(terms, weights)], k)[0]

    def nearest_to_each(
        self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """What :meth:`nearest` finds for each vector; those that few blocks can't settle share a pass over all."""
        found: list = [None] * len(vectors)
        wide = []
        for i, (terms, weights) in enumerate(vectors):
            bound = weights @ self.largest[terms]
            first = np.argpartition(-bound, FIRST_BLOCKS)[:FIRST_BLOCKS] if len(bound) > FIRST_BLOCKS else np.arange(len(bound))
            places, scores = self._open(terms, weights, first)
            # A bound may fall short of a sum by its rounding.
            least = np.partition(scores, len(scores) - k)[len(scores) - k] * (1 - 1e-9) if len(scores) >= k else 0.0
            bound[first] = 0
            rest = np.flatnonzero(bound > least)
            if len(rest) > MANY * len(bound):
                wide.append((i, least))
                continue
            if len(rest):
                more, other = self._open(terms, weights, rest)
                places, scores = np.append(places, more), np.append(scores, other)
            found[i] = _highest(places, scores, k)
        for at in range(0, len(wide), TOGETHER):
            part = wide[at : at + TOGETHER]
            hopeful = self._hopeful([vectors[i] for i, _ in part], [least for _, least in part], k)
            for (i, _), places in zip(part, hopeful):
                found[i] = _highest(places, self._exact(*vectors[i], places), k)
        return found

    def _hopeful(self, vectors: list[tuple[np.ndarray, np.ndarray]], least: list[float], k: int) -> list[np.ndarray]:
        """For each vector the few examples that may be its ``k`` nearest, by sums in single precision."""
        rank, whole = self.common
        count = self.largest.shape[1]
        query = np.zeros((len(vectors), len(whole)), np.float32)
        for row, (terms, weights) in zip(query, vectors):
            often = rank[terms] >= 0
            row[rank[terms[often]]] = weights[often]
        sums = query @ whole
        # No weight is negative, so rounding changes a sum by a small share of it only.
        slack = 1 - (len(whole) + 8) * 2.0**-22
        found = []
        for row, (terms, weights), enough in zip(sums, vectors, least):
            rare = rank[terms] < 0
            begin, end = self.begin[terms[rare] * count], self.begin[(terms[rare] + 1) * count]
            at = _ranges(begin, end - begin)
            row += np.bincount(self.places[at], np.repeat(weights[rare], end - begin) * self.weights[at], len(row))
            best = row.reshape(count, BLOCK).max(axis=1)
            if count >= k:
                # As many blocks have an example that is as near as this.
                enough = max(enough, np.partition(best, count - k)[count - k])
            found.append(np.flatnonzero((row >= enough * slack) & (row > 0)))
        return found

    def _exact(self, terms: np.ndarray, weights: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The products of a vector with the examples at some places."""
        begin, order, term = self.by_example
        query = np.zeros(len(self.terms))
        query[terms] = weights
        length = begin[places + 1] - begin[places]
        at = _ranges(begin[places], length)
        return np.bincount(np.repeat(np.arange(len(places)), length), query[term[at]] * self.weights[order[at]], len(places))

    @cached_property
    def by_example(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each example's weights begin in an order by example, that order, and the terms in it."""
        count = self.largest.shape[1]
        order = np.argsort(self.places, kind="stable").astype(np.int32)
        term = np.repeat(np.arange(len(self.terms), dtype=np.int32), np.diff(self.begin[::count]))[order]
        begin = np.append(0, np.cumsum(np.bincount(self.places, minlength=count * BLOCK)))
        return begin, order, term

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Row of each term that many examples have (others: -1), and such rows: its weights in all examples."""
        count = self.largest.shape[1]
        begin = self.begin[::count]
        often = np.flatnonzero(np.diff(begin) > COMMON * len(self.examples))
        rank = np.full(len(self.terms), -1)
        rank[often] = np.arange(len(often))
        whole = np.zeros((len(often), count * BLOCK), np.float32)
        for row, term in zip(whole, often.tolist()):
            part = slice(begin[term], begin[term + 1])
            row[self.places[part]] = self.weights[part]
        return rank, whole

    def _open(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples in some blocks that share a term with a vector, and their products with it."""
        cells = (terms[:, None] * self.largest.shape[1] + blocks).ravel()
        length = self.begin[cells + 1] - self.begin[cells]
        at = _ranges(self.begin[cells], length)
        shift = np.tile((np.arange(len(blocks)) - blocks) * BLOCK, len(terms))
        sums = np.bincount(self.places[at] + np.repeat(shift, length), np.repeat(np.repeat(weights, len(blocks)), length) * self.weights[at])
        hit = np.flatnonzero(sums > 0)
        return blocks[hit // BLOCK] * BLOCK + hit % BLOCK, sums[hit]

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """Toxicity of documents by their terms (places in ``terms``) and times, and their nearest examples' ids."""
        found: list[tuple[float, list[int]]] = [(self.blank, [])] * len(texts)
        known, vectors = [], []
        for i, (terms, times) in enumerate(texts):
            weights = (1 + np.log(times)) * self.worth[terms]
            if size := np.sqrt((weights**2).sum()):
                known.append(i)
                vectors.append((terms, weights / size))
        for i, (near, cosine) in zip(known, self.nearest_to_each(vectors)):
            if len(near):
                vote = cosine * self.votes[near]
                toxic = (vote * self.toxic[near]).sum() + PRIOR_WEIGHT * self.prior
                found[i] = float(toxic / (vote.sum() + PRIOR_WEIGHT)), self.examples[near].tolist()
        return found


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``length`` of them, in one array."""
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


def _highest(places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        places, scores = places[near], scores[near]
    order = np.lexsort((places, -scores))[:k]
    return places[order], scores[order]


def _index(rows: pd.DataFrame, terms: pd.DataFrame, sampled: dict[int, float], blank: float, prior: float) -> ExampleIndex:
    terms = terms.sort_values("term", ignore_index=True)
    term = np.searchsorted(terms["term"].to_numpy(), rows["term"].to_numpy())
    worth = terms["worth"].to_numpy()
    rows = rows.assign(term=term, weight=(1 + np.log(rows["times"].to_numpy())) * worth[term])
    rows["weight"] /= np.sqrt((rows["weight"] ** 2).groupby(rows["example"]).transform("sum"))
    # Examples with the same leading term stand together, so that few blocks hold it.
    lead = rows.sort_values(["weight", "term"], ascending=False).drop_duplicates("example")
    lead = lead.sort_values(["term", "weight", "example"], ignore_index=True)
    place = pd.Series(np.arange(len(lead)), index=lead["example"])
    at = place[rows["example"]].to_numpy()
    blocks = max(1, -(-len(lead) // BLOCK))
    cell = rows["term"].to_numpy() * blocks + at // BLOCK
    order = np.lexsort((at, cell))
    cell, weight = cell[order], rows["weight"].to_numpy()[order]
    largest = np.zeros(len(terms) * blocks)
    np.maximum.at(largest, cell, weight)
    # Every worker holds the index, so it is kept small; weights rounded up still bound a sum.
    bound = largest.astype(np.float32)
    bound = np.where(bound < largest, np.nextafter(bound, np.float32(np.inf)), bound)
    begin = np.searchsorted(cell, np.arange(len(terms) * blocks + 1)).astype(np.int32)
    toxic = lead["toxic"].to_numpy()
    return ExampleIndex(
        terms["term"].to_numpy(), worth, lead["example"].to_numpy(), np.array([1 / sampled[t] for t in toxic.tolist()]), toxic,
        bound.reshape(len(terms), blocks), begin, at[order].astype(np.int32), weight, prior, blank,
    )


def fit_examples(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> ExampleIndex:
    """Index of labelled documents: at most about ``per_label`` rows of either label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("bigint").alias("id"), F.col("toxic").cast("int").alias("toxic")
    )
    rows = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sampled = {t: min(1.0, per_label / n) for t, n in rows.items()}
    prior = rows.get(1, 0) / max(1, sum(rows.values()))
    share = F.when(F.col("toxic") == 1, sampled.get(1, 1.0)).otherwise(sampled.get(0, 1.0))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's bound keeps it small enough to copy to every executor.
    examples = keyed(docs).select("id", "text").join(F.broadcast(chosen), "id")
    counts = stored(examples.mapInArrow(_example_terms, _COUNTS), "example-terms")

    weight = {t: 1 / s for t, s in sampled.items()}
    total = {t: rows.get(t, 0) for t in (0, 1)}
    # Shares are compared within each label's sample, with half a row added so that none is zero.
    size = {t: rows.get(t, 0) * sampled.get(t, 1.0) for t in (0, 1)}
    toxic, other = F.sum("toxic") + 0.5, F.sum(1 - F.col("toxic")) + 0.5
    log_odds = F.log(toxic / (size[1] + 1)) - F.log(other / (size[0] + 1))
    marks = (
        counts.groupBy("term")
        .agg((log_odds - DOUBT * F.sqrt(1 / toxic + 1 / other)).alias("surely"))
        .where("surely > 0")
    ).toArrow().to_pandas().sort_values("term", ignore_index=True)
    frequency = document_frequencies(docs, marks["term"].to_numpy())
    marks["worth"] = marks.pop("surely") * np.log((1 + docs.count()) / np.maximum(frequency, 1))
    telling = docs.sparkSession.createDataFrame(marks, "term bigint, worth double").select("term")
    vectors = counts.join(F.broadcast(telling), "term").toArrow().to_pandas()
    seen = vectors.drop_duplicates("example")["toxic"].value_counts()
    without = {t: max(0.0, total[t] - seen.get(t, 0) * weight.get(t, 1.0)) for t in (0, 1)}
    blank = (without[1] + prior) / (without[0] + without[1] + 1)
    return _index(vectors, marks, sampled, blank, prior)


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Every document with ``score`` (0 to 1), ``predicted`` (1 from 0.5 up) and ``evidence``.

    ``evidence`` has the ids of the nearest labelled examples.  A document without
    any telling term, an empty or a null text among them, gets the share of toxic
    rows among such examples.  The result has ``row`` (all input columns) beside.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in slices(with_text(batch), "text"):
                text, terms, times = term_counts(part, index.terms)
                place = np.searchsorted(index.terms, terms)
                first = np.searchsorted(text, np.arange(len(part) + 1)).tolist()
                # Documents with the same telling terms are scored once.
                keys = [place[a:b].tobytes() + times[a:b].tobytes() for a, b in zip(first, first[1:])]
                texts = {key: (place[a:b], times[a:b]) for key, a, b in zip(keys, first, first[1:])}
                scored = dict(zip(texts, index.scores(list(texts.values()))))
                out = [scored[key] for key in keys]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array([s for s, _ in out], pa.float64()), pa.array([e for _, e in out], pa.list_(pa.int64()))],
                    names=["row", "score", "evidence"],
                )

    schema = f"row {docs.schema.simpleString()}, score double, evidence array<bigint>"
    return (
        keyed(docs)
        .select("row")
        .mapInArrow(run, schema)
        .select("row", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id), F.lit(NO_ID)).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels")).where(~held_out())
    scored = score_toxicity(docs, fit_examples(docs, labels))
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", "predicted", "evidence")
