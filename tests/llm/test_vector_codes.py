"""Codes of vectors against a plain version that compares every part with every entry."""

import random

import numpy as np

from stopwise.llm.vector_codes import compress, nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds):
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, *_ in rows]
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return {i: [min((distance(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i, f in found.items() if f[p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = assign()
    return {(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_a_plain_version(spark):
    rnd = random.Random(4)
    # Few different values, so that many parts tie.
    rows = [(i, [rnd.choice([-0.5, 0.0, 0.26, 1.0]) + rnd.choice([0, 0, 0.01]) for _ in range(8)], i % 3, "clash") for i in rnd.sample(range(-40, 400), 150)]
    odd = [(1000, None, 1, ""), (1001, [0.1] * 7 + [None], 1, ""), (1002, [float("nan")] * 8, 1, ""), (1003, [float("inf")] * 8, None, ""), (1004, [], 1, ""), (1005, [0.5] * 4, 1, "")]
    found, books = compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), parts=4, entries=10, rounds=3)
    expected, plain_books = _plain(rows, 4, 10, 3)
    assert {(r.vec_id, r.code, r.error) for r in found.collect()} == expected
    assert books.tolist() == plain_books and found.columns == ["vec_id", "label", "code", "error"]


def test_moved_entries_are_enough_for_settled_parts():
    rnd = np.random.default_rng(2)
    parts, before = rnd.integers(-9, 9, (400, 3)), rnd.integers(-9, 9, (12, 3))
    everything = np.ones(12, bool)
    code, distance = nearest(parts, before, everything, np.zeros(400, np.uint8), np.zeros(400, np.int64))
    after = before.copy()
    after[[2, 7]] += 1
    got = nearest(parts, after, (after != before).any(1), code, distance)
    whole = nearest(parts, after, everything, code, distance)
    assert (got[0] == whole[0]).all() and (got[1] == whole[1]).all()


def test_few_and_repeated_and_no_vectors(spark):
    rows = [(None, [1.0] * 16, None, None), (3, [0.0] * 16, 1, None), (3, [0.0] * 16, 1, None)]
    found, books = compress(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (16, 3, 1)
    assert sorted((r.vec_id or -1, r.code, r.error) for r in found.collect()) == [(-1, "02" * 16, 0), (3, "00" * 16, 0), (3, "00" * 16, 0)]
    assert compress(spark.createDataFrame([], SCHEMA))[0].count() == 0
