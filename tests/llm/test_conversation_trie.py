"""Running totals and the conversation tree against plain Python."""

from __future__ import annotations

import hashlib
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quadlens.llm.conversationtrie import conversation_trie
from quadlens.llm.running import Ordered


def test_running_totals_over_long_and_short_segments(spark):
    pick = random.Random(2)
    rows = [(s, i, pick.randrange(-50, 50)) for s, n in ((0, 3), (1, 900), (2, 1), (3, 40)) for i in range(n)]
    pick.shuffle(rows)
    ordered = Ordered(spark.createDataFrame(rows, "s int, i int, v long"), ["s"], ["i"])
    ordered.add(sum=("sum", F.col("v")), max=("max", F.col("v")))
    ordered.add(xor=("xor", F.col("v")))
    found = {(r["s"], r["i"]): (r["sum"], r["max"], r["xor"]) for r in ordered.rows.collect()}
    assert len(found) == len(rows)
    for s in range(4):
        values = [v for t, _, v in sorted(rows) if t == s]
        sums = [0, *accumulate(values)]
        most = [None, *accumulate(values, max)]
        xors = [0, *accumulate(values, lambda a, b: a ^ b)]
        for i in range(len(values)):
            assert found[s, i] == (sums[i], most[i], xors[i])


def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        convs, below = members[node], children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(convs) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        found[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None,
            len(convs), len(below), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


@pytest.mark.parametrize("block_nodes", [1 << 20, 7])
def test_trie_equals_a_plain_one(spark, block_nodes):
    """Made-up chats over few different turns, so that many begin alike."""
    pick = random.Random(11)
    turns = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "héllo 漢")]
    chats = {c: pick.choices(turns, k=pick.randrange(7)) for c in pick.sample(range(-50, 900), 300)}
    chats |= {5000: [turns[0]] * 400, 5001: [turns[0]] * 390 + [turns[1]], 5002: [turns[3]] * 3}
    rows = [
        (c, None if t == 0 else t, role or None, text or None, "extra")
        for c, chat in chats.items()
        for t, (role, text) in enumerate(chat)
    ] + [(None, 0, "user", "of no conversation", "")]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    named = spark.createDataFrame([(c,) for c in [*chats, 5000, None]], "conv_id long")
    found = conversation_trie(table, named, block_nodes).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected_trie(chats)
    assert len(found) == len(expected_trie(chats))


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns).count() == 0
