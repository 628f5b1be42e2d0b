"""The corpus operators against plain versions, over small rows made up for these tests."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stopwise.llm import jaccard_join, mixing, packing, quality, simhash, token_counts, token_files, toxicity
from stopwise.llm.components import components
from stopwise.llm.encoding import Encoder, vocabulary
from stopwise.llm.flat import Words
from stopwise.llm.stored import NO_ID
from stopwise.llm.suffix_array_dedup import remove_repeated_bytes
from stopwise.llm.suffix_automaton_dedup import remove_known_passages
from stopwise.sources.storage import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, score int, row string"


def _words(seed, n):
    rnd = random.Random(seed)
    return [rnd.choice("alpha beta gamma delta épsilon zeta eta theta iota kappa".split()) + str(rnd.randrange(300)) for _ in range(n)]


def _texts():
    """Made-up texts: copies, near copies, shared passages, periodic, empty, odd and very long ones."""
    a, b, shared = _words(1, 300), _words(2, 300), _words(3, 90)
    near = a[:100] + ["changed"] + a[101:]
    return [
        " ".join(a), " ".join(a), " ".join(near), " ".join(b[:150] + shared + b[150:]),
        " ".join(_words(4, 40) + shared), "\n".join(_words(5, 30)) + "\n\n  ", None, "", " \t\n", "one", "four words are here",
        "again and again " * 200, "x" * 1000, " ".join(_words(6, 20_000)), "ä" * 500 + " " + " ".join(b), "<|endoftext|> a  b c",
    ]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "en", f"s{i % 3}", "clash", 7, "clash") for i, t in enumerate(_texts())]
    return made + [made[0], (None, "a null id", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _id(row):
    return NO_ID if row[0] is None else row[0]


def test_encoder_equals_the_tokenizer():
    odd = [t or "" for t in _texts()] + [" a", "a ", "a  b", "a \n b", "\n\n", "x\n\ny", "l'été, I'll.", "A.B,C .d ,, ..e.\n", "日本 語", "é ́b", "İ ß ﬁ"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = Encoder(vocabulary(name))
        ids, at = own.encode(pa.array(odd))
        plain = [e.ids for e in own.tokenizer.encode_batch(odd, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == plain


def test_known_passages(docs, rows, empty):
    ordered = sorted(((_id(r), WORD.findall(r[1] or "")) for r in rows), key=lambda r: r[0])
    first = {}
    for i, words in ordered:
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    expected = []
    for i, words in ordered:
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected.append((i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = remove_known_passages(docs)
    assert set(found.columns) == {*docs.columns, "n_removed", "kept_sha256"}
    got = found.select(F.coalesce("doc_id", F.lit(NO_ID)), "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert remove_known_passages(empty).count() == 0


def test_repeated_bytes(docs, rows, empty):
    data = [(_id(r), (r[1] or "").encode()) for r in rows]
    times = Counter(b[k : k + 400] for _, b in data for k in range(len(b) - 399))
    expected = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if times[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        expected.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = remove_repeated_bytes(docs)
    got = found.select(F.coalesce("doc_id", F.lit(NO_ID)), "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert remove_repeated_bytes(empty).count() == 0


def test_first_copies_of_repeated_bytes_can_stay(spark):
    shared, other, rest = " ".join(_words(21, 90)), " ".join(_words(22, 90)), [" ".join(_words(s, 60)) for s in range(23, 29)]
    # Made up: passages shared by several documents and within one, a copy of a whole text, a periodic text.
    texts = [
        rest[0] + shared + rest[1], shared + rest[2] + other, other + rest[3] + shared + rest[4] + other, "again and again " * 200,
        rest[0] + shared + rest[1], rest[5],
    ]
    made = [(9 - i, t) for i, t in enumerate(texts)]
    seen, expected = set(), []
    for i, t in sorted(made):
        b = t.encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if b[k : k + 400] in seen:
                gone[k : k + 400] = True
            seen.add(b[k : k + 400])
        expected.append((i, np.frombuffer(b, np.uint8)[~gone].tobytes().decode("utf-8", "ignore"), int(gone.sum()), int(gone.sum())))
    frame = spark.createDataFrame(made, "doc_id bigint, text string").repartition(3)
    got = remove_repeated_bytes(frame, keep_first=True).select("doc_id", "text", "n_removed", "n_later").collect()
    assert sorted(map(tuple, got)) == expected
    left = "\n".join(r.text for r in got)
    assert left.count(shared[50:-50]) == left.count(other[50:-50]) == 1
    # An equal row of the same id is no earlier copy.
    twice = remove_repeated_bytes(spark.createDataFrame([made[0], made[0]], frame.schema), keep_first=True).collect()
    assert [r.text for r in twice] == [texts[0]] * 2


def test_the_pipeline_keeps_one_copy_of_a_repeated_passage(spark):
    shared = " ".join(_words(31, 90))
    made = [(i, " ".join(_words(32 + i, 200)) + "\n" + shared) for i in range(3)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {0: made[0][1]} | {i: t[: -len(shared) - 1] for i, t in made[1:]}


def test_near_duplicates(docs, rows, empty):
    def shingles(text):
        w = WORD.findall(text or "")
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    sets = [(_id(r), shingles(r[1])) for r in rows]
    near = [[j for j, (_, b) in enumerate(sets) if j != i and 10 * len(a & b) >= 8 * len(a | b)] for i, (_, a) in enumerate(sets)]
    label = [i for i, _ in sets]
    for _ in sets:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(sets))]
    got = jaccard_join.near_duplicates(docs).select("id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got)) == sorted((i, label[k], len(near[k])) for k, (i, _) in enumerate(sets))
    # Unrelated texts may share an id, so classes are counted by their rows.
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(sets))]
    assert jaccard_join.without_near_duplicates(docs).count() == len(set(group)) > len(set(label))
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_unrelated_texts_with_one_id_are_all_kept(spark):
    texts = [" ".join(_words(seed, 50)) for seed in range(6)]
    made = [(None if i < 3 else 7, t) for i, t in enumerate(texts)] + [(7, texts[3]), (8, texts[0])]
    kept = jaccard_join.without_near_duplicates(spark.createDataFrame(made, "doc_id bigint, text string"))
    assert kept.count() == 6


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    # One base text with a different word changed in each copy: every pair is near.
    base = _words(9, 400)
    made = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(60)]
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 25)
    found = jaccard_join.near_duplicates(spark.createDataFrame(made, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 59)}


def test_a_long_chain_is_compared_by_shared_bands(spark, monkeypatch):
    # Each text shares most of its words with the next, so that all are connected but few are alike.
    words = _words(12, 3000)
    made = [(i, " ".join(words[8 * i : 8 * i + 100])) for i in range(300)]
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 5)
    frame = spark.createDataFrame(made, "doc_id bigint, text string")
    found = {r.id: r.n_links for r in jaccard_join.near_duplicates(frame).collect()}
    sets = [frozenset(zip(*(t.split()[k:] for k in range(5)))) for _, t in made]
    near = {i: sum(j != i and 10 * len(a & b) >= 8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    assert found == near and sum(near.values()) > 500
    # Blocks meet along the chain only.
    bands = spark.createDataFrame([(i, 10, k) for i in range(300) for k in (i, i + 1)], "node bigint, bytes bigint, band bigint")
    blocks, pairs = jaccard_join.meetings(bands)
    assert blocks.count() == 300 and pairs.count() <= 3 * blocks.select("block").distinct().count()


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = components(spark.createDataFrame(path, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_token_files(spark, docs, rows, empty):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Encoder(path).tokenizer
    folder = new_run_dir(spark, "test-tokens")
    files = token_files.write_token_files(docs, folder, path)
    got = sorted(map(tuple, token_files.read_token_files(files, folder).collect()), key=lambda r: r[1])
    ids = {i: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for i, r in enumerate(rows)}
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    assert sorted((r[0], r[2], r[3]) for r in got) == sorted((_id(rows[i]), len(x), crc(x)) for i, x in ids.items())
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got)])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(empty, folder + "-none", path), folder).count() == 0


def test_any_token_of_a_file():
    rnd = np.random.default_rng(1)
    ids = np.concatenate((rnd.integers(0, 60_000, 3000), [0, 255, 256, 65_536, 2**32 - 1], np.zeros(600, int))).astype(np.uint32)
    data = token_files.pack(ids, np.array([5, 9]), np.array([0, 1000, len(ids)]))
    file = token_files.TokenFile(pa.PythonFile(pa.BufferReader(data), mode="r"))
    assert [file.token(i) for i in range(0, len(ids), 7)] == ids[::7].tolist()
    assert file.ids(511, 3300).tolist() == ids[511:3300].tolist()
    with pytest.raises(IndexError):
        file.ids(0, len(ids) + 1)


def test_packing(docs, rows, empty):
    got = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), size=64).toPandas()
    tokenizer = Encoder(vocabulary("word_bpe_49k.json")).tokenizer
    total = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows]
    assert got["length"].sum() == sum(total) and len(got) == sum(-(-n // 64) for n in total)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == (s["length"].cumsum() - s["length"]).tolist() and s["length"].sum() <= 64
    assert packing.pack_documents(empty, vocabulary("word_bpe_49k.json")).count() == 0


def test_sequences_follow_the_order_of_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "ORDERED_GROUP_DOCUMENTS", 50)
    made = [(i, "word " * (1 + i % 7), (i * 37) % 200) for i in range(200)]
    frame = spark.createDataFrame(made, "doc_id bigint, text string, place int")
    got = packing.pack_documents(frame, vocabulary("word_bpe_49k.json"), size=32, order="place").toPandas()
    ranges = [(i * 37) % 200 // 50 for i in got.sort_values("sequence_id")["doc_id"]]
    assert ranges == sorted(ranges) and len(ranges) == 200


def test_swaps_fill_sequences_that_best_fit_leaves_open():
    rnd = random.Random(3)
    for _ in range(30):
        lengths = [rnd.randint(1, 60) for _ in range(80)]
        greedy, better = packing.best_fit(lengths, 100), packing.pack(lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(80))
        assert all(sum(lengths[i] for i in b) <= 100 for b in better) and len(better) <= len(greedy)
    assert len(packing.swap([[0, 1], [2, 3]], [6, 3, 4, 7], 10)) == 2


def test_swaps_reach_every_sequence():
    lengths = [99] * 250 + [60, 40]
    assert len(packing.swap([[i] for i in range(252)], lengths, 100)) == 251
    assert packing.fewest(lengths, 100) == 251 and packing.fewest([55] * 9 + [46] * 4, 100) == 11
    assert packing.fewest([], 100) == 0


def test_token_totals_count_each_batch_once(spark):
    path, folder = vocabulary("byte_bpe_50k.json"), new_run_dir(spark, "test-totals")
    change = lambda *r: spark.createDataFrame(r, "text string, source string, lang string, sign int")
    count = lambda t: len(Encoder(path).tokenizer.encode(t, add_special_tokens=False).ids)
    first = change(("a first text", "s", "en", 1), ("second", "s", "en", 1), (None, None, None, 1), ("x", "s", "en", None))
    revised = change(("second", "s", "en", -1), ("a longer second text", "s", "en", 1), (None, None, None, -1))
    for number, batch in ((0, first), (1, revised), (1, revised), (0, first)):
        token_counts.commit(batch, folder, number, path, "v1")
    got = [tuple(r) for r in token_counts.totals_of(spark, folder).collect()]
    assert got == [("s", "en", "v1", 2, count("a first text") + count("a longer second text"))]


def test_token_totals_after_merges_and_crashes(spark, docs, empty, monkeypatch):
    path, folder = vocabulary("byte_bpe_50k.json"), new_run_dir(spark, "test-totals")
    monkeypatch.setattr(token_counts, "MOST_DELTAS", 2)
    assert token_counts.totals_of(spark, folder).count() == 0
    one = spark.createDataFrame([("x y", "s", "en", 1, "clash")], "text string, source string, lang string, sign int, tokens string")

    def lost(*_):
        raise RuntimeError("lost")

    for number in (3, 0, 1, 3, 7, 1):
        with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="lost"):
            # The batch is lost after its rows were written; or it was counted before and writes nothing.
            broken.setattr(token_counts, "replace_text", lost)
            token_counts.commit(one, folder, number, path, "v1")
            lost()
        token_counts.commit(one, folder, number, path, "v1")
    assert [r.documents for r in token_counts.totals_of(spark, folder).collect()] == [4]
    assert token_counts._committed(spark, folder)["batches"] == [[0, 1], [3, 3], [7, 7]]
    token_counts.commit(empty.withColumn("sign", F.lit(1)), folder, 8, path, "v1")
    token_counts.commit(docs.withColumn("sign", F.lit(-1)), folder, 9, path, "v2")
    assert {r.tokenizer: r.documents for r in token_counts.totals_of(spark, folder).where("source = 's' or source = 's0'").collect()} == {"v1": 4, "v2": -7}


def test_fingerprints(spark, docs, empty):
    found = {r.doc_id: r.f for r in simhash.with_fingerprints(docs, {"text": "f"}).collect()}
    assert found[0] == found[1] and found[6] == found[7] == "0" * 80
    frame = spark.createDataFrame([(found[0], found[2], found[5])], "a string, near string, far string")
    near, far = frame.select(simhash.likeness(F.col("a"), F.col("near")), simhash.likeness(F.col("a"), F.col("far"))).first()
    assert near > 0.9 and far < 0.7
    assert simhash.with_fingerprints(empty, {"text": "f"}).count() == 0


@pytest.mark.parametrize(("radius", "blocks"), [(8, 3), (3, 5), (0, 1), (5, 4)])
def test_search_finds_every_word_within_the_radius(spark, radius, blocks):
    rnd = random.Random(5)
    base = [rnd.getrandbits(64) for _ in range(20)] + [0, (1 << 64) - 1]
    made = {b ^ sum(1 << p for p in rnd.sample(range(64), k)) for b in base for k in range(radius + 3)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(x),) for x in made] + [(signed(base[0]),), (None,)], "word bigint")
    got = [(r.query, r.other) for r in simhash.within_radius(table, table, radius, blocks).collect()]
    assert sorted(got) == sorted((signed(a), signed(b)) for a in made for b in made if (a ^ b).bit_count() <= radius)


def test_search_finds_near_copies(spark):
    rnd = random.Random(9)
    texts, near = [], set()
    for t in range(60):
        words = _words(100 + t, rnd.randrange(60, 400))
        texts.append(words)
        for _ in range(3):
            changed = list(words)
            # Every changed word costs up to five runs on either side.
            for place in rnd.sample(range(len(words)), max(1, len(words) // 60)):
                changed[place] = f"changed{rnd.randrange(10**6)}"
            texts.append(changed)
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    near = {(a, b) for a in range(len(texts)) for b in range(len(texts)) if a != b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    found = simhash.with_fingerprints(docs, {"text": "f"}).select("doc_id", simhash.search_word(F.col("f")).alias("word")).collect()
    words = spark.createDataFrame(found)
    pairs = {(r.query, r.other) for r in simhash.within_radius(words, words).collect()}
    word = dict(found)
    assert len(near) > 200
    assert sum((word[a], word[b]) in pairs for a, b in near) >= 0.9 * len(near)


def test_mixing_stays_within_a_block_of_the_target(spark, docs, empty):
    sizes = {"big": 3200, "mid": 1600, "low": 800}
    made = [(i, s) for s, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(made, "doc_id bigint, source string").withColumn("text", F.lit(""))
    got = mixing.mix(frame, {"big": 5, "mid": 3, "low": 2}).select("origin", "slot", "position").collect()
    assert len(got) == len({r.position for r in got}) == len(made)
    order = [s for _, s in sorted({(r.slot, r.origin) for r in got})]
    assert len(order) == 350
    # The smallest source runs out in the third cycle of 100 slots.
    for end in range(1, 201):
        part = Counter(order[:end])
        assert all(abs(part[s] - end * w) < 1 for s, w in (("big", 0.5), ("mid", 0.3), ("low", 0.2)))
    assert sorted(map(str, mixing.in_mixed_order(docs).collect())) == sorted(map(str, docs.collect()))
    assert mixing.mix(empty).count() == 0


def test_mixing_keeps_weights_that_are_no_whole_hundredths(spark):
    sizes = {"big": 12_800, "rare": 160, "mid": 12_800}
    frame = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id bigint, source string").withColumn("text", F.lit(""))
    got = mixing.mix(frame, {"big": 0.5555, "rare": 0.004, "mid": 0.4405}).select("slot", "origin").distinct().orderBy("slot").collect()
    assert [r.slot for r in got] == list(range(1610))
    part = Counter()
    for end, row in enumerate(got[:1400], 1):
        part[row.origin] += 1
        assert all(abs(part[s] - end * w) < 1 for s, w in (("big", 0.5555), ("rare", 0.004), ("mid", 0.4405)))


def test_pipeline_stages_get_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def rows(batches):
        yield from (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)

    texts = spark.range(2500, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    try:
        corpus_pipeline.keep_one_of_each(spark, texts.where("doc_id < 10"), "")
        assert int(spark.conf.get(setting)) == corpus_pipeline.BATCH_ROWS
        stage = corpus_pipeline.in_small_batches(lambda spark, docs, tables: docs.mapInArrow(rows, "n bigint"))
        assert sorted(r.n for r in stage(spark, texts, "").collect()) == [500, 1000, 1000]
        spark.conf.set(setting, 300)
        assert max(r.n for r in stage(spark, texts, "").collect()) == 300
    finally:
        spark.conf.set(setting, before)


def test_toxicity_from_examples(spark, docs, empty, monkeypatch):
    # "vile" and "awful" stand for abuse in these made-up examples.
    made = [(i, " ".join(_words(i, 30) + (["Vile,", "awful"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(200)]
    frame = spark.createDataFrame(made, "doc_id bigint, text string, toxic int")
    index = toxicity.fit_examples(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    new = spark.createDataFrame([(900, "such a vile remark"), (901, "a kind remark"), (902, None)], "doc_id bigint, text string")
    got = {r.row.doc_id: r for r in toxicity.score_toxicity(new, index).collect()}
    assert (got[900].predicted, got[901].predicted, got[902].predicted) == (1, 0, 0) and len(got[900].evidence) == toxicity.NEIGHBOURS
    vectors = np.zeros((len(index.examples), len(index.terms)))
    for term in range(len(index.terms)):
        for block in range(index.largest.shape[1]):
            a, b = index.begin[term * index.largest.shape[1] + block : term * index.largest.shape[1] + block + 2]
            vectors[index.places[a:b], term] = index.weights[a:b]
    query = np.ones(len(index.terms)) / np.sqrt(len(index.terms))
    for many in (0.0, 1.0):
        monkeypatch.setattr(toxicity, "MANY", many)
        for k in (1, 20, len(index.examples)):
            _, cosines = index.nearest(np.arange(len(index.terms)), query, k)
            expected = np.sort(vectors @ query)[::-1][:k]
            assert np.allclose(cosines, expected[expected > 0])
    nothing = toxicity.fit_examples(empty, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {r.predicted for r in toxicity.score_toxicity(docs, nothing).collect()} == {0}


def test_nearest_examples_of_many_texts_open_few_blocks(monkeypatch):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"example": np.repeat(np.arange(6400), 30), "term": rng.zipf(1.3, 192_000) % 300}).drop_duplicates(ignore_index=True)
    rows = rows.assign(toxic=rows["example"] % 2, times=rng.integers(1, 4, len(rows)))
    terms = pd.DataFrame({"term": np.arange(300), "worth": rng.uniform(0.1, 3, 300)})
    index = toxicity._index(rows, terms, {0: 1.0, 1: 1.0}, 0.5, 0.5)
    count = index.largest.shape[1]
    vectors = np.zeros((count * toxicity.BLOCK, 300))
    vectors[index.places, np.repeat(np.arange(300 * count) // count, np.diff(index.begin))] = index.weights
    queries = []
    for _ in range(100):
        own = np.sort(rng.choice(300, 60, replace=False))
        weights = rng.uniform(0.1, 1, 60)
        queries.append((own, weights / np.sqrt((weights**2).sum())))
    opened = []
    inner = toxicity.ExampleIndex._open
    monkeypatch.setattr(toxicity.ExampleIndex, "_open", lambda self, t, w, blocks: opened.append(len(blocks)) or inner(self, t, w, blocks))
    for (own, weights), (places, cosines) in zip(queries, index.nearest_to_each(queries)):
        expected = vectors[:, own] @ weights
        assert np.allclose(cosines, np.sort(expected)[::-1][: toxicity.NEIGHBOURS]) and np.allclose(expected[places], cosines)
    assert sum(opened) < 0.3 * count * len(queries)


def test_toxicity_in_a_rare_language(spark):
    # "vile" and "ruin" stand for abuse in two languages; few of these made-up examples are in the second.
    made = [(i, " ".join(_words(i, 30) + (["vile"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(1600)]
    made += [(2000 + i, " ".join(f"o{w}" for w in _words(i, 30)) + (" ruin" if i < 9 else ""), int(i < 9)) for i in range(60)]
    frame = spark.createDataFrame(made, "doc_id bigint, text string, toxic int")
    index = toxicity.fit_examples(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "such a ruin"), (2, "such a vile"), (3, "such a day")], "doc_id bigint, text string")
    assert {r.row.doc_id: r.predicted for r in toxicity.score_toxicity(new, index).collect()} == {1: 1, 2: 1, 3: 0}


def test_quality(docs, rows, empty):
    def measures(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times, covered = Counter(grams), set()
        for i, g in enumerate(grams):
            if times[g] > 1:
                covered.update(range(i, i + 5))
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    got = quality.judge_quality(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(tuple(r[n] for n in names) for r in got) == sorted(measures(r[1] or "") for r in rows)
    assert all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) for r in got)
    assert quality.judge_quality(empty).count() == 0


def test_documents_of_boilerplate_are_rejected(spark):
    line = "All rights reserved by the owner of this page, and more words."
    own = [" ".join(_words(i, 40)) for i in range(100)]
    made = [(i, "h", f"{line}\n{t}" if i < 60 else t) for i, t in enumerate(own)] + [(200, "h", line), (201, "other", line)]
    got = quality.judge_quality(spark.createDataFrame(made, "doc_id bigint, source string, text string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {200}


def test_lines_of_a_large_host_are_taken_out(spark):
    line = "All rights reserved by the owner of this page, 20{:02}."
    own = [" ".join(_words(i, 20)) for i in range(600)]
    made = [(i, "h", f"{t}\n{line.format(i)}\nend {t}" if i < 60 else t) for i, t in enumerate(own)]
    got = quality.judge_quality(spark.createDataFrame(made, "doc_id bigint, source string, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"{t}\nend {t}" if i < 60 else t for i, t in enumerate(own)}


def test_boilerplate_of_a_large_host_is_found(spark):
    line = "All rights reserved by the owner of this page, and more words."
    made = [(i, "h", " ".join(_words(i, 40)) + (f"\n{line}" if i < 60 else "")) for i in range(600)] + [(600, "h", line)]
    got = quality.judge_quality(spark.createDataFrame(made, "doc_id bigint, source string, text string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {600}


def test_shingles_of_many_texts_take_little_memory():
    """Texts of some megabytes, made up for the test, are hashed a slice at a time with the same result."""
    texts = [" ".join(f"w{i * j % 9973}" for j in range(1, 400)) for i in range(1, 2001)]
    column = pa.array(texts, pa.string())
    jaccard_join.shingles(column.slice(0, 1))
    tracemalloc.start()
    text, hashes = jaccard_join.shingles(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    whole_text, whole_hashes = Words(column).runs(jaccard_join.SHINGLE_WORDS)
    assert (text == whole_text).all() and (hashes == whole_hashes).all()
    assert peak < 80 << 20
