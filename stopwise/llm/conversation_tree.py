"""The tree of common beginnings of conversations, by an Euler tour.

Conversations that begin with the same turns share the nodes of those turns, so a
model can process a shared beginning once.  A tour of the tree enters and leaves
every node; what lies between both arcs is the node's subtree.  With weights on the
arcs and each arc's place in the tour, sums over a subtree are differences of two
prefix sums.

A node is named by its least conversation and its depth.  The nodes of one
conversation follow each other down the tree, and the tour visits a node's own
conversation first, so its arcs form few *stretches*, broken only where other
conversations branch off.  Only the stretches are ranked as a linked list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.list_ranking import offsets
from stopwise.llm.running import running_sums
from stopwise.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
# Turns of a conversation are handled in blocks of 2 to this power.
BLOCK_BITS = 10
# Branches at one node are linked in so many groups.
BRANCH_GROUPS = 1024
# Ids of equal conversations are listed in ranges of 2 to this power.
ID_BITS = 16


def turn_block(turn: str) -> Column:
    """Block of neighbouring turn numbers, for running sums; turns without a number come first."""
    return F.coalesce(F.shiftright(turn, BLOCK_BITS), F.lit(-(1 << 62)))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``words`` and the keys of the first ``depth`` turns and of one turn fewer.

    A key is a pair of sums of hashes that depend on a turn and its place.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    placed = running_sums(hashed, ["conv_id"], turn_block("turn"), order, {"depth": F.lit(1)})
    own = {"a": F.xxhash64("depth", "x", "y").cast("decimal(20,0)"), "b": F.xxhash64("y", "depth", "x").cast("decimal(20,0)")}
    summed = running_sums(placed, ["conv_id"], turn_block("depth"), [F.col("depth")], own)
    key = lambda *c: F.struct(*[x.cast("decimal(38,0)").alias(n) for n, x in zip("ab", c)])
    return summed.select(
        "conv_id", "depth", "words", key(F.col("a"), F.col("b")).alias("key"), key(F.col("a") - own["a"], F.col("b") - own["b"]).alias("up")
    )


def _listed(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``member`` ids of each node, read as a stream of ranges of ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv, depth) != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv, depth), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _rows(done)
        if state:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        kinds = (("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], kind) for i, (_, kind) in enumerate(kinds)], [n for n, _ in kinds])

    ranges = ends.groupBy("conv_id", "depth", F.shiftright("member", ID_BITS).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda i: i.cast("string")), ",").alias("ids")
    )
    ordered = ranges.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")


def _next_branches(heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``following`` branch of each branch at its node, and the ``first`` of each node.

    Branches are ordered by a hash group, then by conversation, so that a node with
    any number of branches is linked in many tasks.
    """
    node = ["up_conv", "up_depth"]
    dealt = heads.withColumn("group", F.pmod(F.xxhash64("conv_id"), F.lit(BRANCH_GROUPS)))
    inner = Window.partitionBy(*node, "group").orderBy("conv_id")
    outer = Window.partitionBy(*node).orderBy("group")
    groups = dealt.groupBy(*node, "group").agg(F.min_by("start", "conv_id").alias("first"))
    groups = groups.withColumns({"next_group": F.lead("first").over(outer), "leading": F.lag("first").over(outer).isNull()})
    following = (
        dealt.withColumn("sibling", F.lead("start").over(inner))
        .join(groups.select(*node, "group", "next_group"), [*node, "group"])
        .withColumn("following", F.coalesce("sibling", "next_group"))
    )
    return following, groups.where("leading").select(*node, "first")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation, down to whole conversations, as a node of a tree.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  A
    conversation's turns are ordered by ``turn`` (missing first; those with one number by
    a hash of their content); a missing role or text is an empty one, and rows
    without a ``conv_id`` belong to no conversation.  ``conversations`` may add
    the ids of conversations without turns, which are members of the root alone.

    A node of ``depth`` d stands for the first d turns of ``conv_id``, its least member.
    ``n_convs`` are the conversations that begin so, ``n_children`` the ways in which they
    go on, ``n_leaves`` the nodes in its subtree where none goes on, and
    ``saved_tokens`` the words in the subtree that need not be processed again, as
    all members of a node share its last turn.  ``ends_sha256`` is a digest of the members that
    end here.  ``entered`` and ``left`` are the places of the node's arcs in the tour: a
    node below it has both between them.
    """
    steps = _prefixes(turns)
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    nothing = F.lit(0).cast("bigint")
    zero = F.struct(*[F.lit(0).cast("decimal(38,0)").alias(n) for n in "ab"])
    roots = ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    roots = roots.select("conv_id", nothing.alias("depth"), nothing.alias("words"), zero.alias("key"), F.lit(None).cast(steps.schema["up"].dataType).alias("up"))
    steps = stored(steps.unionByName(roots), "turn-keys")

    nodes = stored(
        steps.groupBy("depth", "key").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), F.first("up").alias("up")
        ),
        "tree-nodes",
    )
    named = nodes.select("depth", "key", F.col("conv_id").alias("node"))
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct("depth", "key"), "depth").alias("end"))
    ends = last.select(F.col("conv_id").alias("member"), "end.*").join(named, ["depth", "key"])
    digests = _listed(ends.select(F.col("node").alias("conv_id"), "depth", "member"))

    # Each conversation's nodes, from its head, where it leaves an earlier conversation, to its last turn.
    paths = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("head"), F.max("depth").alias("deepest"), F.min_by("up", "depth").alias("key")
    )
    above = named.select((F.col("depth") + 1).alias("head"), "key", F.col("node").alias("up_conv"))
    paths = stored(paths.join(above, ["head", "key"], "left").select("conv_id", "head", "deepest", "up_conv", (F.col("head") - 1).alias("up_depth")), "tree-paths")
    branching = paths.where("up_conv is not null").groupBy(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth")).agg(F.count(F.lit(1)).alias("branches"))
    forks = branching.groupBy("conv_id").agg(F.count(F.lit(1)).alias("forks"))
    paths = paths.join(forks, "conv_id", "left").withColumn("forks", F.coalesce("forks", F.lit(0)))

    # Stretch ``forks`` of a conversation enters all its nodes; stretch ``fork`` leaves those up to the next fork.
    inside = nodes.select("conv_id", "depth", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).join(paths, "conv_id")
    inside = inside.join(branching, ["conv_id", "depth"], "left").withColumn("branches", F.coalesce("branches", F.lit(0)))
    inside = inside.withColumn("n_children", F.col("branches") + (F.col("depth") < F.col("deepest")).cast("bigint"))
    is_fork = (F.col("branches") > 0).cast("bigint")
    inside = running_sums(inside, ["conv_id"], turn_block("depth"), [F.col("depth")], {"saved_to": F.col("saved"), "fork": is_fork})
    inside = stored(inside.withColumns({"saved_to": F.col("saved_to") - F.col("saved"), "fork": F.col("fork") - is_fork}), "tree-inside")

    name = lambda conv, stretch: F.concat_ws(".", F.col(conv).cast("string"), stretch.cast("string"))
    entering_all, leaving = name("conv_id", F.col("forks")), name("conv_id", F.col("fork"))
    enters = inside.select(
        entering_all.alias("item"), (F.col("n_children") == 0).cast("bigint").alias("leaves"), "saved", nothing.alias("leaving"), F.lit(None).cast("bigint").alias("from")
    )
    leaves = inside.select(
        leaving.alias("item"), nothing.alias("leaves"), nothing.alias("saved"), F.lit(1).cast("bigint").alias("leaving"), F.col("depth").alias("from")
    )
    stretches = stored(
        enters.unionByName(leaves).groupBy("item").agg(
            F.count(F.lit(1)).alias("arcs"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
            F.sum("leaving").alias("leaving"), F.max("from").alias("from"),
        ),
        "tour-stretches",
    )
    heads = paths.where("up_conv is not null").select("conv_id", "up_conv", "up_depth", entering_all.alias("start"))
    following, first = _next_branches(heads)
    at = inside.where("branches > 0").select(F.col("conv_id").alias("up_conv"), F.col("depth").alias("up_depth"), "fork")
    links = following.join(at, ["up_conv", "up_depth"]).select(
        name("conv_id", F.lit(0)).alias("item"), F.coalesce("following", name("up_conv", F.col("fork"))).alias("next")
    )
    links = links.unionByName(first.join(at, ["up_conv", "up_depth"]).select(name("up_conv", F.col("fork") + 1).alias("item"), F.col("first").alias("next")))
    weights = ["arcs", "leaves", "saved"]
    before = offsets(stretches.join(links, "item", "left"), weights)
    ranked = stored(
        stretches.select("item", "leaving", "from", *[F.col(w).alias(f"own_{w}") for w in weights]).join(before, "item"), "tour"
    )

    entering = ranked.select(F.col("item").alias("in_item"), F.col("arcs").alias("in_arcs"), F.col("leaves").alias("in_leaves"), F.col("saved").alias("in_saved"))
    found = inside.withColumns({"in_item": entering_all, "item": leaving}).drop("saved").join(entering, "in_item").join(ranked, "item")
    return found.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("head"), F.col("conv_id")).otherwise(F.col("up_conv")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.col("leaves") + F.col("own_leaves") - F.col("in_leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("own_saved") - F.col("in_saved") - F.col("saved_to")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        (F.col("in_arcs") + F.col("depth") - F.col("head")).alias("entered"),
        (F.col("arcs") + F.col("own_arcs") - F.col("leaving") + F.col("from") - F.col("depth")).alias("left"),
    )
