"""Documents that differ only in blank-node labels, against trying every renaming."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from itertools import permutations

import pytest

from quadlens.functions.terms import TERM_DDL
from quadlens.operators.ingest import ingest_quads
from quadlens.operators.isomorphism import component_digest, isomorphic_documents
from quadlens.plans import queries
from quadlens.sources.lines import crawl_fetches, dump_lines
from tests.conftest import data_dir, normalize

QUADS = f"dump_file string, subject {TERM_DDL}, predicate {TERM_DDL}, object {TERM_DDL}, graph {TERM_DDL}"
FETCHES = "fetch_id long, graph_iri string, fetched_at int, http_status int, dump_file string"


def links(*pairs, text="p"):
    return [[text, str(a), None, str(b)] for a, b in pairs]


def both_ways(*pairs):
    return links(*pairs, *((b, a) for a, b in pairs))


def renamed(triples, rng):
    names = sorted({x for t in triples for x in t[1:] if x is not None})
    new = dict(zip(names, rng.sample(range(10 * len(names)), len(names)), strict=True))
    out = [[t[0], *(None if x is None else f"n{new[x]}" for x in t[1:])] for t in triples]
    rng.shuffle(out)
    return out


def smallest_form(triples, n):
    """The smallest outcome of all ways to number the nodes 0 to n - 1."""
    return min(
        sorted((text, *(-1 if x is None else way[int(x)] for x in ends)) for text, *ends in triples)
        for way in permutations(range(n))
    )


def test_random_components_equal_trying_every_renaming():
    rng = random.Random(5)
    forms = defaultdict(set)
    for _ in range(1500):
        n = rng.randint(2, 5)
        found = {(rng.choice("pppq"), str(i), None, str(rng.randrange(n))) for i in range(n)}
        found |= {("p", str(rng.randrange(n)), None, str(rng.randrange(n))) for _ in range(rng.randint(0, n))}
        found |= {("r", str(rng.randrange(n)), str(rng.randrange(n)), None) for _ in range(rng.randint(0, 1))}
        triples = [list(t) for t in found]
        forms[component_digest(renamed(triples, rng))].add(str((n, smallest_form(triples, n))))
    assert all(len(f) == 1 for f in forms.values())
    assert len(forms) == len(set.union(*forms.values())) > 300


SQUARES = [(0, 1), (1, 2), (2, 3), (3, 0), (4, 5), (5, 6), (6, 7), (7, 4)]
LOOKALIKES = {
    "cube": both_ways(*SQUARES, *((i, i + 4) for i in range(4))),
    "twisted cube": both_ways(*((i, (i + 1) % 8) for i in range(8)), *((i, i + 4) for i in range(4))),
    "prism": both_ways((0, 1), (1, 2), (2, 0), (3, 4), (4, 5), (5, 3), (0, 3), (1, 4), (2, 5)),
    "two sides": both_ways(*((a, b) for a in range(3) for b in range(3, 6))),
    "ring": links(*((i, (i + 1) % 500) for i in range(500))),
    "ring both ways": both_ways(*((i, (i + 1) % 300) for i in range(300))),
    "chain": links(*((i, i + 1) for i in range(20_000))),
    "star": links(*((0, i) for i in range(1, 5000))),
    "all linked": links(*((a, b) for a in range(12) for b in range(12) if a != b)),
}


def test_lookalikes_are_told_apart_in_short_time():
    rng = random.Random(7)
    started = time.monotonic()
    digests = {name: {component_digest(renamed(t, rng)) for _ in range(3)} for name, t in LOOKALIKES.items()}
    assert all(len(d) == 1 for d in digests.values()), {n: len(d) for n, d in digests.items()}
    assert len(set.union(*digests.values())) == len(LOOKALIKES)
    assert time.monotonic() - started < 60


def iri(value):
    return ("iri", value, None, None)


def bnode(value):
    return ("bnode", value, None, None)


def test_relabelled_documents_are_equal(spark):
    """Made-up documents: two triangles and a hexagon differ, though every node has two links."""
    p = iri("p")

    def doc(file, rings, extra=()):
        rows = [(bnode(r[i]), p, bnode(r[(i + 1) % len(r)])) for r in rings for i in range(len(r))]
        return [(file, *t, iri("g")) for t in [*rows, *extra]]

    title = (iri("g"), p, ("literal", "t", "en", None))
    other = (iri("g"), p, ("literal", "t", None, None))
    quads = (
        doc("f1", ["abc", "def"], [title]) + doc("f2", ["xaz", "bcd"], [title]) * 2
        + doc("f3", ["abcdef"], [title]) + doc("f4", ["abc", "def"], [other])
        + doc("f5", [], [title]) + doc("f7", [], [title])
    )
    fetches = [(i, "g", i, 200, f"f{i}") for i in range(1, 8)] + [(8, "g", 8, 404, None)]
    rows = isomorphic_documents(
        spark.createDataFrame(quads, QUADS), spark.createDataFrame(fetches, FETCHES)
    ).collect()
    assert sorted((r[0], *r[2:]) for r in rows) == [
        (1, 7, 6, 1, 2), (2, 7, 6, 1, 2), (3, 7, 6, 3, 1), (4, 7, 6, 4, 1), (5, 1, 0, 5, 2), (7, 1, 0, 5, 2),
    ]
    none = isomorphic_documents(spark.createDataFrame([], QUADS), spark.createDataFrame(fetches, FETCHES))
    assert none.collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crawled_documents(spark, folder):
    found = {r["fetch_id"]: r for r in queries.isomorphic_documents(spark, data_dir(folder)).collect()}
    held = defaultdict(set)
    quads = ingest_quads(dump_lines(spark, data_dir(folder)))
    for row in quads.select("dump_file", "subject", "predicate", "object", "graph").collect():
        file, *triple, graph = normalize(row)
        if graph is not None and graph[0] == "iri":
            held[file, graph[1]].add(tuple(triple))
    stored = {
        f["fetch_id"]: held[f["dump_file"], f["graph_iri"]]
        for f in crawl_fetches(spark, data_dir(folder)).collect()
        if f["http_status"] == 200 and (f["dump_file"], f["graph_iri"]) in held
    }
    assert set(found) == set(stored)
    same = defaultdict(list)
    for i, triples in stored.items():
        blank = {t for triple in triples for t in triple if t[0] == "bnode"}
        assert (found[i]["n_triples"], found[i]["n_blank_nodes"]) == (len(triples), len(blank))
        same[frozenset(triples)].append(i)
    for ids in same.values():  # equal labels are one way to be equal
        assert len({found[i]["same_as"] for i in ids}) == 1 and found[ids[0]]["n_equal"] >= len(ids)
