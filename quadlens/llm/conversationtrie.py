"""Conversations merged into a prefix tree, with totals over each subtree.

A node stands for a run of first turns that one or more conversations share. It is named by its
depth and the smallest id among these conversations. Since a conversation names its nodes from
some depth to its end, the nodes of one id have gapless depths.

Subtree totals come from an Euler tour. Every node has an arc that enters it and one that leaves
it; each arc knows the one before it. Ranking this list gives each arc its position in the tour,
and a subtree's total is the difference of two prefix sums, at its top's two arcs.

The list is ranked in two steps. Nodes are dealt out by name, which keeps most neighbours of the
tour together; each task follows the arcs inside its blocks. What remains is one link for every
place where the tour enters a block. Pointer doubling ranks these links, in a number of joins that
is the logarithm of their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.llm.running import Ordered, stored
from quadlens.operators.components import splittable

# Nodes in a block: what a task holds at once.
BLOCK_NODES = 1 << 20
# Ids joined into one text at once for a digest.
DIGEST_IDS = 10_000
_NODE = ["depth", "prefix1", "prefix2"]
_FIRST_TURN = -(1 << 63)

_ARCS = (
    "conv_id long, depth long, leaving boolean, leaves long, saved long, head long, steps long, "
    "from_conv long, from_depth long, from_leaving boolean"
)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row a turn with its depth and two 64-bit checksums of all turns up to it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST_TURN)).alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("turn1"),
        F.xxhash64(F.lit(2), role, text).alias("turn2"),
        F.length(text).cast("long").alias("chars"),
    )
    ordered = Ordered(rows, ["conv_id"], ["turn", "turn1", "turn2"])
    ordered.add(before=("sum", F.lit(1)))
    depth = F.col("before") + 1
    own = [F.xxhash64(depth, "turn1", "turn2"), F.xxhash64(depth, "turn2", "turn1")]
    ordered.add(parent1=("xor", own[0]), parent2=("xor", own[1]))
    return ordered.rows.select(
        "conv_id",
        depth.alias("depth"),
        F.col("parent1").bitwiseXOR(own[0]).alias("prefix1"),
        F.col("parent2").bitwiseXOR(own[1]).alias("prefix2"),
        "parent1",
        "parent2",
        "chars",
    )


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree's nodes: name, checksums, parent's name, ``n_convs`` and ``chars``."""
    root = (
        conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .where("n_convs > 0")
        .selectExpr("0L as depth", "0L as prefix1", "0L as prefix2", "conv_id", "n_convs",
                    "0L as chars", "0L as parent1", "0L as parent2")
    )
    nodes = stored(
        prefixes.groupBy(*_NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            *(F.max(c).alias(c) for c in ("chars", "parent1", "parent2")),
        )
        .unionByName(root)
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("prefix1").alias("parent1"),
        F.col("prefix2").alias("parent2"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    named = nodes.join(parents, ["depth", "parent1", "parent2"], "left")
    return stored(named.drop("parent1", "parent2"))


def _with_neighbours(nodes: DataFrame) -> DataFrame:
    """Add ``n_children``, ``last_child`` and ``previous``, the sibling before, by id."""
    children = nodes.where("depth > 0")
    siblings = Ordered(children, ["depth", "parent_conv_id"], ["conv_id"])
    siblings.add(previous=("max", F.col("conv_id")))
    totals = children.groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")
    ).agg(F.count("*").alias("n_children"), F.max("conv_id").alias("last_child"))
    root = nodes.where("depth = 0").withColumn("previous", F.lit(None).cast("long"))
    return stored(
        siblings.rows.unionByName(root)
        .join(totals, ["conv_id", "depth"], "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    )


def _linked(block: pa.RecordBatch, first: int) -> pa.RecordBatch:
    """Both arcs of every node in a block, each with the block's arc that leads to it.

    ``head`` is the first arc of the run inside the block that an arc lies on, ``steps`` the arc's
    distance from it. ``from_*`` names the arc before a head, which lies in another block.
    """
    have = {c: block[c].is_valid().to_numpy(False) for c in ("parent_conv_id", "previous", "last_child")}
    conv, depth, parent, previous, last, leaves, saved = (
        block[c].fill_null(0).to_numpy(False)
        for c in ("conv_id", "depth", "parent_conv_id", "previous", "last_child", "leaves", "saved")
    )
    n = len(conv)

    def pairs(entering: np.ndarray, leaving: np.ndarray) -> np.ndarray:
        return np.stack([entering, leaving], axis=1).reshape(-1)

    from_conv = pairs(
        np.where(have["previous"], previous, parent), np.where(have["last_child"], last, conv)
    )
    from_depth = pairs(depth - ~have["previous"], depth + have["last_child"])
    from_leaving = pairs(have["previous"], have["last_child"])
    known = pairs(have["previous"] | have["parent_conv_id"], np.ones(n, bool))

    # A conversation's nodes lie in a row, so the first one tells where each depth would be.
    at = np.minimum(np.searchsorted(conv, from_conv), n - 1)
    at = at + from_depth - depth[at]
    inside = known & (at >= 0) & (at < n)
    at = np.where(inside, at, 0)
    inside &= (conv[at] == from_conv) & (depth[at] == from_depth)

    head = np.where(inside, 2 * at + from_leaving, np.arange(2 * n))
    steps = inside.astype(np.int64)
    while (further := head[head] != head).any():
        steps += np.where(further, steps[head], 0)
        head = head[head]

    outside = known & ~inside
    zero = np.zeros(n, np.int64)
    columns = {
        "conv_id": np.repeat(conv, 2),
        "depth": np.repeat(depth, 2),
        "leaving": np.tile([False, True], n),
        "leaves": pairs(leaves, zero),
        "saved": pairs(saved, zero),
        "head": head + first,
        "steps": steps,
        "from_conv": pa.array(from_conv, mask=~outside),
        "from_depth": pa.array(from_depth, mask=~outside),
        "from_leaving": pa.array(from_leaving, mask=~outside),
    }
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=[*columns])


def _arcs(nodes: DataFrame, block_nodes: int) -> DataFrame:
    leaf = (F.col("n_children") == 0).cast("long")
    rows = nodes.select(
        "conv_id", "depth", "parent_conv_id", "previous", "last_child", leaf.alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            return _linked(pa.Table.from_batches(held).combine_chunks().to_batches()[0], first)

        held, size = [], 0
        for batch in stream:
            for at in range(0, batch.num_rows, block_nodes):
                part = batch.slice(at, block_nodes)
                if held and size + part.num_rows > block_nodes:
                    yield block(held)
                    held, first, size = [], first + 2 * size, 0
                held.append(part)
                size += part.num_rows
        if size:
            yield block(held)

    dealt = rows.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    return stored(dealt.mapInArrow(run, _ARCS))


def _positions(arcs: DataFrame) -> DataFrame:
    """``arcs`` with ``position``, how many arcs of the tour come before each."""
    entries = arcs.where("from_conv is not null").selectExpr(
        "head as link", "from_conv as conv_id", "from_depth as depth", "from_leaving as leaving"
    )
    before = arcs.select("conv_id", "depth", "leaving", F.col("head").alias("to"), "steps")
    links = entries.join(before, ["conv_id", "depth", "leaving"]).select(
        "link", "to", (F.col("steps") + 1).alias("distance")
    )
    # The head of the whole tour has no link; links that lead to it are done.
    links = stored(links)
    while True:
        onward = links.selectExpr("link as to", "to as past", "distance as more")
        joined = links.join(onward, "to", "left")
        if joined.where("past is not null").isEmpty():
            break
        links = stored(
            joined.select(
                "link",
                F.coalesce("past", "to").alias("to"),
                (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance"),
            )
        )
    ranked = links.select(F.col("link").alias("head"), "distance")
    return arcs.join(splittable(ranked), "head", "left").withColumn(
        "position", F.col("steps") + F.coalesce("distance", F.lit(0))
    )


def _subtree_totals(nodes: DataFrame, block_nodes: int) -> DataFrame:
    arcs = _positions(_arcs(nodes, block_nodes))
    tour = Ordered(
        arcs.select("conv_id", "depth", "leaving", "leaves", "saved", "position"), [], ["position"]
    )
    tour.add(leaves_before=("sum", F.col("leaves")), saved_before=("sum", F.col("saved")))
    sign = F.when(F.col("leaving"), 1).otherwise(-1)
    return tour.rows.groupBy("conv_id", "depth").agg(
        F.sum(sign * F.col("leaves_before")).alias("n_leaves"),
        F.sum(sign * F.col("saved_before")).alias("saved_tokens"),
    )


def _digests(ends: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    Texts of a bounded number of ids are joined everywhere at once. Only these texts, some
    thousand times fewer than ids, go through one task in a row.
    """
    ordered = Ordered(ends, group, ["conv_id"])
    ordered.add(place=("sum", F.lit(1)))
    texts = (
        ordered.rows.groupBy(*group, F.floor(F.col("place") / DIGEST_IDS).alias("piece"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition(*group)
        .sortWithinPartitions(*group, "piece")
        .select(*group, "ids")
    )

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            names = [*group, "ends_sha256"]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

        for part in stream:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in part.columns)):
                if key == now:
                    digest.update(b",")
                else:
                    if now is not None:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield batch(done)
        if now is not None:
            yield batch([(*now, digest.hexdigest())])

    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in group) + ", ends_sha256 string")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """The prefix tree of all conversations, one row a node.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, null first, and
    equal ones by checksums of their content; a null role or text counts as empty. Rows without a
    ``conv_id`` belong to no conversation. ``conversations`` names all conversations in ``conv_id``,
    those without turns included (default: those that have turns); repeats count once. No
    conversations give no rows, not even a root.

    Returns ``conv_id`` and ``depth``, the node's name; ``parent_conv_id``; ``n_convs``, the
    conversations that go through the node; ``n_children``; ``n_leaves``, the childless nodes of
    its subtree; ``saved_tokens``, the characters that its subtree saves by holding shared turns
    once; and ``ends_sha256``, a digest of the ids that end at the node. Turns are told apart by two
    64-bit checksums.
    """
    prefixes = _prefixes(turns)
    named = prefixes if conversations is None else conversations
    named = named.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("last"))
    ends = named.join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in _NODE)
    )
    nodes = _with_neighbours(_nodes(prefixes, named))
    return (
        nodes.join(_subtree_totals(nodes, block_nodes), ["conv_id", "depth"])
        .join(_digests(ends, _NODE), _NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
