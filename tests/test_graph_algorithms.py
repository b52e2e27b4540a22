"""Graph algorithms against brute-force Python versions, on hand-built edge cases and on the
test tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadlens.operators import components, links
from quadlens.operators.ingest import ingest_quads
from quadlens.plans import queries
from quadlens.sources.lines import crawl_fetches, dump_lines, quad_store
from tests.conftest import data_dir

TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def term_key(t):
    return (t["kind"], t["value"], t["lang"], t["datatype"])


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        rep = min(members, key=lambda t: (t[1], t[0], t[2] or "", t[3] or ""))
        for m in members:
            out[m] = (rep, len(members))
    return out


def test_connected_components_small(spark):
    edges = spark.createDataFrame(
        [(1, 2), (2, 3), (5, 4), (7, 7), (9, 8), (8, 6), (3, 1)], "src long, dst long"
    )
    got = {r.node: r.label for r in components.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 7: 7, 6: 6, 8: 6, 9: 6}


def test_link_components_match_union_find(spark):
    quads = quad_store(spark, data_dir("sf0.001"))
    got = links.link_components(quads).collect()
    rows = quads.where(
        F.col("subject.kind").isin("iri", "bnode") & F.col("object.kind").isin("iri", "bnode")
        & (F.lower("predicate.value") != TYPE)
    ).collect()
    want = union_find_components([(term_key(r.subject), term_key(r.object)) for r in rows])
    assert len(got) == len(want)
    for r in got:
        rep, size = want[term_key(r.node)]
        assert term_key(r.component) == rep
        assert r.size == size


def test_sameas_clusters_match_union_find(spark):
    quads = ingest_quads(dump_lines(spark, data_dir("sf0.001")))
    got = links.sameas_clusters(quads).collect()
    rows = quads.where(
        (F.col("predicate.kind") == "iri")
        & (F.col("predicate.value") == "http://www.w3.org/2002/07/owl#sameAs")
        & F.col("subject.kind").isin("iri", "bnode") & F.col("object.kind").isin("iri", "bnode")
    ).collect()
    want = union_find_components([(term_key(r.subject), term_key(r.object)) for r in rows])
    assert {term_key(r.node): (term_key(r.cluster), r.size) for r in got} == want


def exact_pagerank(edges, damping=0.85):
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in set(edges):
        out[a].append(b)
    m = np.zeros((n, n))
    for a, targets in out.items():
        for b in targets:
            m[idx[b], idx[a]] += 1.0 / len(targets)
    dangling = np.array([0.0 if out.get(x) else 1.0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = (1 - damping) / n + damping * (m @ r + dangling @ r / n)
        if np.max(np.abs(new - r)) < 1e-15:
            break
        r = new
    return {x: r[idx[x]] for x in nodes}


def test_pagerank_small_with_dangling_and_self_loop(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (5, 1), (1, 2)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: r.rank for r in components.pagerank(edges).collect()}
    want = exact_pagerank(pairs)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_resource_pagerank_on_store(spark):
    quads = quad_store(spark, data_dir("sf0.001"))
    got = {term_key(r.node): r.rank for r in links.resource_pagerank(quads).collect()}
    rows = quads.where(
        F.col("subject.kind").isin("iri", "bnode") & F.col("object.kind").isin("iri", "bnode")
        & (F.lower("predicate.value") != TYPE)
    ).collect()
    want = exact_pagerank([(term_key(r.subject), term_key(r.object)) for r in rows])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-4)


def walk_redirects(fetch_rows):
    latest = {}
    for r in fetch_rows:
        key = (r.fetched_at, r.fetch_id)
        if r.graph_iri not in latest or key > latest[r.graph_iri][0]:
            latest[r.graph_iri] = (key, r)
    fetched = {r.graph_iri for r in fetch_rows}
    nxt = {
        iri: row.redirect_to
        for iri, (_, row) in latest.items()
        if row.http_status in (301, 302) and row.redirect_to is not None
    }
    out = {}
    for src in nxt:
        seen, cur, hops = {src}, src, 0
        while True:
            cur, hops = nxt[cur], hops + 1
            if cur in seen:
                out[src] = (cur, hops, "loop")
                break
            if cur not in nxt:
                out[src] = (cur, hops, "resolved" if cur in fetched else "unfetched")
                break
            seen.add(cur)
    return out


def test_pagerank_rounds_broadcast_no_ranks(spark, monkeypatch):
    plans, keep = [], components.cut_lineage

    def watched(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df)

    monkeypatch.setattr(components, "cut_lineage", watched)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3), (4, 1)], "src long, dst long")
    components.pagerank(edges)
    joins = [line for p in plans if "inflow" in p for line in p.splitlines() if "Join LeftOuter" in line]
    assert joins and all("strategy=merge" in line for line in joins)


def test_redirects_small_chains_and_loops(spark):
    # Made-up fetch log: a chain, a loop with a tail, a self-redirect and an unfetched target.
    ts = "2026-03-01 00:00:00"
    rows = [
        (1, "u:a", ts, 301, "u:b"), (2, "u:b", ts, 302, "u:c"), (3, "u:c", ts, 200, None),
        (4, "u:t", ts, 301, "u:x"), (5, "u:x", ts, 301, "u:y"), (6, "u:y", ts, 301, "u:x"),
        (7, "u:s", ts, 301, "u:s"), (8, "u:d", ts, 302, "u:nowhere"),
        (9, "u:c", "2026-04-01 00:00:00", 301, "u:a"), (10, "u:old", ts, 301, "u:a"),
        (11, "u:old", "2026-05-01 00:00:00", 200, None),
    ]
    df = spark.createDataFrame(
        rows, "fetch_id long, graph_iri string, fetched_at string, http_status int, redirect_to string"
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.source: (r.final, r.hops, r.outcome)
           for r in components.resolve_redirects(df).collect()}
    assert got == walk_redirects(df.collect())
    assert got["u:a"] == ("u:a", 3, "loop")
    assert got["u:t"] == ("u:x", 3, "loop")
    assert got["u:s"] == ("u:s", 1, "loop")
    assert got["u:d"] == ("u:nowhere", 1, "unfetched")


def test_redirects_take_rounds_by_chain_length(spark, monkeypatch):
    # A made-up fetch log of 300 single redirects, then a chain of 40 and a loop of 12 with a tail.
    hops = [(f"s{i}", "end") for i in range(300)]
    assert _resolved(spark, monkeypatch, hops) <= 8
    hops = [(f"c{i}", f"c{i + 1}") for i in range(40)] + [(f"l{i}", f"l{(i + 1) % 12}") for i in range(12)]
    _resolved(spark, monkeypatch, [*hops, ("t0", "t1"), ("t1", "l5")])


def _resolved(spark, monkeypatch, hops):
    """Checks the outcome and returns how many intermediate results were written."""
    written = []
    keep = components.cut_lineage
    with monkeypatch.context() as m:
        m.setattr(components, "cut_lineage", lambda df: written.append(1) or keep(df))
        df = spark.createDataFrame(
            [(i, a, 0, 301, b) for i, (a, b) in enumerate(hops)],
            "fetch_id long, graph_iri string, fetched_at long, http_status int, redirect_to string",
        )
        got = {r.source: (r.final, r.hops, r.outcome)
               for r in components.resolve_redirects(df).collect()}
    assert got == walk_redirects(df.collect())
    return len(written)


def test_redirects_on_crawl_log(spark):
    fetches = crawl_fetches(spark, data_dir("odd"))
    got = {r.source: (r.final, r.hops, r.outcome)
           for r in queries.redirect_resolution(spark, data_dir("odd")).collect()}
    assert got == walk_redirects(fetches.collect())


def test_subclass_inference_brute_force(spark):
    quads = ingest_quads(dump_lines(spark, data_dir("sf0.001")))
    got = {(term_key(r.subject), term_key(r["class"])): r.asserted
           for r in links.subclass_inferred_types(quads).collect()}
    rows = quads.where(F.col("predicate.kind") == "iri").collect()
    sub = defaultdict(set)
    stated = set()
    for r in rows:
        if r.predicate.value == "http://www.w3.org/2000/01/rdf-schema#subClassOf":
            sub[term_key(r.subject)].add(term_key(r.object))
        elif r.predicate.value == TYPE:
            stated.add((term_key(r.subject), term_key(r.object)))
    want = {}
    for s, c in stated:
        todo, seen = [c], {c}
        while todo:
            x = todo.pop()
            for y in sub.get(x, ()):
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        for x in seen:
            want[(s, x)] = want.get((s, x), False) or (s, x) in stated
    assert got == want
