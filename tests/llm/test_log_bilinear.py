"""The language model: plain counts by brute force, proper probabilities, and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopwise.llm import log_bilinear as lm

SCHEMA = "doc_id bigint, text string, score string"


def _texts():
    """Made-up texts in two invented languages, whose words don't mix."""
    rnd = random.Random(7)
    words = [[f"{rnd.choice('bdfgk')}{rnd.choice('aeiou')}{n}{end}" for n in range(150)] for end in ("um", "ij")]
    return [" ".join(rnd.choices(words[i % 2], [1 / (k + 1) for k in range(150)], k=80)) + f" only{i}" for i in range(1500)]


@pytest.mark.parametrize("frequent", [lm.FREQUENT, 100])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    rows = [(i, t, "clash") for i, t in enumerate(_texts())]
    rows += [(9000, None, None), (9001, "", None), (None, "BA1um Unseené \t word", None), (None, "BA1um", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    found = lm.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    learnt = Counter(t for i, text, _ in rows if i is not None and i % 5 for t in tokens(text))
    total, size = sum(learnt.values()), len(learnt)
    expected = sorted(
        (len(tokens(text)), sum(t in learnt for t in tokens(text)), total, sum(math.log10((learnt[t] + 1) / (total + size + 1)) for t in tokens(text)))
        for _, text, _ in rows
    )
    assert np.allclose(sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found), expected, rtol=0, atol=1e-6)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id < 9000 and r.doc_id % 5 == 0]
    # Knowing the language halves the words to choose from, which is worth at most 0.3 for each token.
    assert sum(r.score - r.base_score for r in held_out) > 0.1 * sum(r.n_tokens for r in held_out)
    empty = {r.score for r in found if r.n_tokens == 1}
    assert len(empty) == 1 and empty.pop() < 0


def test_probabilities_of_all_tokens_sum_to_one(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(_texts()[:60])], SCHEMA)
    counts = lm.count_words(docs)
    known, _ = lm.lexicon(counts, 60)
    model = lm.Model.new(known.noise())
    one, two = 5, 300
    scores = model.predicted(np.array([one]), np.array([two])) @ model.target.T + model.bias - model.normalisers()[one, two]
    share = np.where(np.arange(lm.SYMBOLS) < lm.OWN, 1.0, 1 / 10 ** known.shares())
    # Of the words behind an ending, each has its count plus one, and unseen ones together have one.
    behind = np.where(np.arange(lm.SYMBOLS) < lm.OWN, 1.0, known.tokens + known.words + 1)
    assert abs((np.exp(scores[0]) * share * behind).sum() - 1) < 1e-4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, None)], SCHEMA)
    found = lm.score_texts(docs, F.lit(False)).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found} == {(3, 0, 0, 0.0), (1, 0, 0, 0.0)}
    assert lm.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
