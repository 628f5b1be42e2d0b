"""The tree of conversations against one built turn by turn, over small chats made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from stopwise.llm import conversation_tree as tree
from stopwise.llm import list_ranking

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def _plain(chats):
    """Every node from the conversations' turns in order, by conversation and depth."""
    members = defaultdict(list)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [node]
        for at in found:
            found += children[at]
        return found

    rows = set()
    for node, convs in members.items():
        inside = below(node)
        ends = sorted(c for c in convs if len(chats[c]) == len(node))
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in inside), sum((len(members[n]) - 1) * words(n) for n in inside),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def _check(spark, chats, turns=None):
    rows = turns or [(c, i, r, t, "clash") for c, said in chats.items() for i, (r, t) in enumerate(said)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    found = tree.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    assert {tuple(r)[:8] for r in found} == _plain(chats) and len(found) == len(_plain(chats))
    places = sorted(p for r in found for p in (r.entered, r.left))
    assert places == list(range(2 * len(found)))
    at = {(r.conv_id, r.depth): r for r in found}
    for r in found:
        if r.depth:
            above = at[r.parent_conv_id, r.depth - 1]
            assert above.entered < r.entered < r.left < above.left


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED", 5)
    monkeypatch.setattr(tree, "BLOCK_BITS", 1)
    monkeypatch.setattr(tree, "BRANCH_GROUPS", 3)
    monkeypatch.setattr(tree, "ID_BITS", 2)


def test_random_conversations(spark, small_blocks):
    rnd = random.Random(1)
    say = lambda: (rnd.choice(["user", "bot"]), rnd.choice(["yes", "no or  yes", ""]))
    _check(spark, {c: [say() for _ in range(rnd.randrange(7))] for c in rnd.sample(range(-50, 500), 60)})


def test_conversations_that_extend_each_other(spark, small_blocks):
    said = [("user", f"turn number {i}") for i in range(12)]
    _check(spark, {1: said[:3], 2: said, 3: said[:3], 4: said[:7] + [("user", "else")], 5: [], 6: said[:3], 7: said[:1]})


def test_missing_values_and_repeated_turns(spark):
    turns = [(1, None, "user", None, None), (1, 0, None, "b", None), (2, 5, "user", "", None), (2, 5, "user", "", None), (None, 1, "user", "x", None)]
    _check(spark, {1: [("user", ""), ("", "b")], 2: [("user", ""), ("user", "")]}, turns)


def test_no_conversations(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_in_a_list(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED", 10)
    order = random.Random(2).sample(range(300), 300)
    rows = [(str(a), None if b is None else str(b), a) for a, b in zip(order, [*order[1:], None])]
    found = {int(r.item): r.w for r in list_ranking.offsets(spark.createDataFrame(rows, "item string, next string, w bigint"), ["w"]).collect()}
    assert found == {a: sum(order[:i]) for i, a in enumerate(order)}
