"""Predicate object kinds and shared blank-node labels on small built rows, against plain-Python
versions of their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict

from quadlens.operators import profile
from tests.conftest import bag, normalize

TERM = "struct<kind:string,value:string,lang:string,datatype:string>"
QUAD_SCHEMA = f"subject {TERM}, predicate {TERM}, object {TERM}, graph {TERM}"
XSD_INT = "http://www.w3.org/2001/XMLSchema#integer"


def iri(v):
    return ("iri", v, None, None)


def bnode(v):
    return ("bnode", v, None, None)


def lit(text, lang=None, datatype=None):
    return ("literal", text, lang, datatype)


# Terms and quads made up for the test.
P, Q = iri("http://x/p"), iri("http://x/q")
G1, G2, G3 = iri("http://x/g1"), iri("http://x/g2"), iri("http://x/g3")
ROWS = [
    (bnode("b1"), P, lit("1", datatype=XSD_INT), G1),
    (bnode("b1"), P, lit("1", datatype=XSD_INT), G1),  # repeated row
    (iri("http://x/s"), P, bnode("b1"), G2),
    (bnode("b2"), P, lit("a", lang="en"), G1),
    (bnode("b2"), P, bnode("b2"), G1),  # the label in both positions of one quad
    (bnode("b3"), Q, iri("http://x/o"), G1),
    (bnode("b3"), Q, iri("http://x/o"), None),  # default graph: not a distinct graph
    (iri("http://x/s"), Q, bnode("b4"), G2),
    (bnode("b4"), Q, lit("x"), G3),
    (bnode("b5"), Q, lit("y"), bnode("g")),  # blank graph name counts as a graph
    (bnode("b5"), Q, lit("y"), G3),
]


def test_predicate_object_kinds_brute_force(spark):
    quads = spark.createDataFrame(ROWS, QUAD_SCHEMA)
    groups = defaultdict(list)
    for _, p, o, _ in ROWS:
        groups[(p, o[0], o[3] if o[0] == "literal" else None)].append(o)
    totals = Counter()
    for (p, _, _), objs in groups.items():
        totals[p] += len(objs)
    want = Counter(
        normalize((p, kind, dt, len(objs), len(set(objs)), len(objs) / totals[p]))
        for (p, kind, dt), objs in groups.items()
    )
    assert bag(profile.predicate_object_kinds(quads).collect()) == want


def test_shared_blank_nodes_brute_force(spark):
    quads = spark.createDataFrame(ROWS, QUAD_SCHEMA)
    graphs, occurrences = defaultdict(set), Counter()
    for s, _, o, g in ROWS:
        for term in (s, o):
            if term[0] == "bnode":
                occurrences[term[1]] += 1
                if g is not None:
                    graphs[term[1]].add(g)
    want = Counter(
        (label, len(graphs[label]), n) for label, n in occurrences.items() if len(graphs[label]) >= 2
    )
    got = bag(profile.shared_blank_nodes(quads).collect())
    assert got == want
    assert {label for label, _, _ in got} == {"b1", "b4", "b5"}


def brute_force_identical(rows):
    sets = defaultdict(set)
    for s, p, o, g in rows:
        if g is not None:
            sets[g].add((s, p, o))
    by_set = defaultdict(list)
    for g, ts in sets.items():
        by_set[frozenset(ts)].append(g)
    out = Counter()
    for ts, graphs in by_set.items():
        if len(graphs) < 2:
            continue
        smallest = min(graphs, key=lambda t: tuple("" if x is None else x for x in (t[1], t[0])))
        for g in graphs:
            out[normalize((g, smallest, len(ts), len(graphs)))] += 1
    return out


def test_identical_graphs_brute_force(spark):
    from quadlens.operators import store

    s, o = iri("http://x/s"), lit("v", lang="en")
    m1, m2, m3, other = iri("http://x/m1"), iri("http://x/m2"), bnode("m3"), iri("http://x/o")
    rows = [
        (s, P, o, m1),
        (s, Q, iri("http://x/t"), m1),
        (s, Q, iri("http://x/t"), m1),  # repeats do not matter
        (s, Q, iri("http://x/t"), m2),
        (s, P, o, m2),
        (s, P, o, m3),
        (s, Q, iri("http://x/t"), m3),
        (s, P, o, other),
        (s, Q, iri("http://x/t"), other),
        (s, Q, lit("extra"), other),  # one extra triple: not a mirror
        (s, P, o, None),
        (s, Q, iri("http://x/t"), None),
        (s, P, lit("alone"), G1),
    ]
    quads = spark.createDataFrame(rows, QUAD_SCHEMA)
    got = bag(store.identical_graphs(quads).collect())
    assert got == brute_force_identical(rows)
    assert sum(got.values()) == 3
