"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from quadlens.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups
from quadlens.operators.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[tuple[int, int]], bits: int) -> dict[int, int]:
    """The smallest reachable id of every ``(id, fingerprint)``."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= bits and group[i] < group[j]:
                    group[j], changed = group[i], True
    return group


def test_fingerprints_follow_their_definition(documents):
    texts = [r["text"] for r in documents.select("text").limit(200).collect()]
    for text in [*texts, None, "", "  ", "One", "one two three", "A b c D", "a\xa0b c d e\x1cf"]:
        assert fingerprint(text or "") % 2**64 == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark, documents):
    rows = near_duplicate_groups(documents).collect()
    assert len(rows) == documents.count()
    prints = sorted({(r["doc_id"], r["fingerprint"] % 2**64) for r in rows})
    some = [p for p in prints if p[0] % 3 == 0 or len(prints) < 400] if len(prints) > 1500 else prints
    expected = plain_groups(some, 4)
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_small_tiles_lose_no_link(spark):
    pick = random.Random(3)
    prints = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        changed = prints[pick.randrange(len(prints))]
        for _ in range(pick.randrange(6)):
            changed ^= 1 << pick.randrange(64)
        prints.append(changed)
    signed = np.array(sorted(set(prints)), np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    edges = fingerprint_links(rows, 4, tile_rows=7)
    found = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    expected = plain_groups([(i, p % 2**64) for i, p in enumerate(signed)], 4)
    assert {i: found.get(i, i) for i in expected} == expected


def test_odd_rows(spark, texts):
    docs = texts(None, "", " \n", "a b c d e", "A b c d E", "x")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5}
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    keyless = spark.createDataFrame([(None, "x"), (7, "x"), (7, "x")], "doc_id long, text string")
    found = [(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(keyless).collect()]
    assert sorted(found, key=str) == [(7, 7), (7, 7), (None, None)]
