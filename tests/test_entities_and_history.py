"""Change history, entity search, consolidation, blank-node scopes and class links against plain
Python over the test tables and small rows."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quadlens.functions.terms import BNODE_RE, TERM_DDL
from quadlens.operators import crawl, entities, links, profile, search
from quadlens.operators.features import tokenize_texts
from quadlens.operators.ingest import ingest_quads
from quadlens.operators.literals import distinct_texts
from quadlens.plans import queries
from quadlens.sources.lines import crawl_fetches, dump_lines, quad_store
from tests.conftest import data_dir, normalize

FOLDERS = ["sf0.001", "odd"]
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
QUADS = f"subject {TERM_DDL}, predicate {TERM_DDL}, object {TERM_DDL}, graph {TERM_DDL}"


def iri(value):
    return ("iri", value, None, None)


def bnode(value):
    return ("bnode", value, None, None)


def dump_quads(spark, folder):
    return ingest_quads(dump_lines(spark, data_dir(folder)))


def plain(rows):
    return [normalize(r) for r in rows]


def expected_history(quads, fetches):
    triples = defaultdict(set)
    for file, s, p, o, g in quads:
        if g is not None and g[0] == "iri":
            triples[file, g[1]].add((s, p, o))
    rows, before = set(), {}
    for f in sorted(fetches, key=lambda f: (f["fetched_at"], f["fetch_id"])):
        if f["http_status"] == 200 and f["dump_file"] is not None:
            now, graph = triples[f["dump_file"], f["graph_iri"]], f["graph_iri"]
            last = before.get(graph)
            change = (None, None) if last is None else (len(now - last), len(last - now))
            rows.add((f["fetch_id"], graph, f["fetched_at"], len(now), *change))
            before[graph] = now
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_history_equals_comparing_versions(spark, folder):
    rows = queries.document_change_history(spark, data_dir(folder)).collect()
    quads = dump_quads(spark, folder).select("dump_file", "subject", "predicate", "object", "graph")
    want = expected_history(plain(quads.collect()), crawl_fetches(spark, data_dir(folder)).collect())
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    last = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        if r["n_added"] is not None:
            assert r["n_triples"] == last[r["graph_iri"]] + r["n_added"] - r["n_removed"]
        last[r["graph_iri"]] = r["n_triples"]


def test_change_history_of_a_triple_that_comes_and_goes(spark):
    g, p = iri("g"), iri("p")
    held = {"f1": "ab", "f2": "b", "f3": "", "f4": "aab"}
    quads = [(f, iri(x), p, iri("o"), g) for f, names in held.items() for x in names]
    fetches = [(i, "g", i, 200, f"f{i}") for i in (1, 2, 3, 4)] + [(5, "g", 5, 404, None)]
    rows = crawl.document_change_history(
        spark.createDataFrame(quads, f"dump_file string, {QUADS}"),
        spark.createDataFrame(
            fetches, "fetch_id long, graph_iri string, fetched_at int, http_status int, dump_file string"
        ),
    ).collect()
    assert sorted((r[0], *r[3:]) for r in rows) == [
        (1, 2, None, None), (2, 1, 0, 1), (3, 0, 0, 1), (4, 2, 2, 0),
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_equals_plain_cosine(spark, folder, tmp_path):
    quads = quad_store(spark, data_dir(folder))
    texts = {r["text_id"]: r["tokens"] for r in tokenize_texts(distinct_texts(quads)).collect()}
    search.write_index(quads, tokenize_texts(distinct_texts(quads)), str(tmp_path))
    df = Counter(w for tokens in texts.values() for w in set(tokens))
    idf = {w: math.log((len(texts) + 1) / (n + 1)) for w, n in df.items()}
    described = quads.where("object.lang = 'en'").select(
        "subject", F.sha2(F.col("object.value"), 256).alias("id")
    )
    described = set(plain(described.collect()))
    common = [w for w, _ in df.most_common(40)]
    for query in ("museum by the river", " ".join(common[10:14]).upper(), common[30], "the", "qqzz"):
        words = {w for w in search.query_words(spark, query) if w in idf}
        length = math.sqrt(sum(idf[w] ** 2 for w in words))
        best = {}
        for subject, text in described:
            tf = Counter(texts[text])
            norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in tf.items()))
            dot = sum(tf[w] * idf[w] ** 2 for w in words)
            score = round(dot / norm / length, 6) if dot else 0
            if score > 0:
                best[subject] = min(best.get(subject, (0, "")), (-score, text))
        order = sorted(best.items(), key=lambda b: (b[1][0], b[0][1], b[0][0], b[0][2] or "", b[0][3] or ""))
        want = [(i + 1, s, t, -score) for i, (s, (score, t)) in enumerate(order[:20])]
        # Reading the stored index again for every query is what it is for.
        assert plain(search.search(spark, str(tmp_path), query).collect()) == want


def expected_entities(quads, cluster):
    graphs, sources = defaultdict(set), defaultdict(set)
    for s, p, o, g in quads:
        if p == iri(SAME_AS) and s[0] != "literal" and o[0] != "literal":
            continue
        key = (cluster.get(s, s), p, cluster.get(o, o))
        graphs[key] |= {g} - {None}
        sources[key].add(s)
    return {(*key, len(graphs[key]), len(sources[key])) for key in graphs}


@pytest.mark.parametrize("folder", FOLDERS)
def test_consolidated_entities(spark, folder):
    quads = dump_quads(spark, folder).select("subject", "predicate", "object", "graph")
    cluster = {n: c for n, c, _ in plain(links.sameas_clusters(quads).collect())}
    found = plain(queries.consolidate_entities(spark, data_dir(folder)).collect())
    want = expected_entities(plain(quads.collect()), cluster)
    assert len(found) == len(want) and set(found) == want


def test_consolidation_laws(spark):
    same, p, g = iri(SAME_AS), iri("p"), iri("g")
    stated = [
        (iri("b"), p, iri("c"), g),
        (iri("a"), p, iri("d"), iri("h")),
        (iri("d"), p, ("literal", "a", None, None), None),
        (iri("x"), same, ("literal", "a", None, None), g),
    ]
    linked = [(iri("b"), same, iri("a"), g), (iri("c"), same, iri("d"), g)]

    def run(rows):
        return sorted(plain(entities.consolidate_entities(spark.createDataFrame(rows, QUADS)).collect()), key=repr)

    merged = run(stated + linked)
    assert (iri("a"), p, iri("c"), 2, 2) in merged and len(merged) == 3
    assert run(stated * 2 + linked) == merged
    assert run(stated + [(o, q, s, x) for s, q, o, x in linked]) == merged
    assert run(stated) == sorted(
        ((s, q, o, int(x is not None), 1) for s, q, o, x in stated), key=repr
    )


def test_blank_nodes_are_scoped_to_their_graph(spark):
    """Made-up labels and graphs, among them ones whose parts could be confused when joined."""
    graphs = [iri("g"), iri("G"), iri("http://e.example/é?+/="), bnode("g"), None,
              ("literal", "g", "en", None), ("literal", "g", None, "en"), ("literal", "", None, None)]
    labels = ["a", "A", "b.c", "漢-1", "0"]
    rows = [(bnode(x), iri("p"), bnode(x), g) for x in labels for g in graphs] * 2
    rows.append((iri("a"), bnode("a"), ("literal", "a", None, None), graphs[0]))
    found = plain(entities.scope_blank_nodes(spark.createDataFrame(rows, QUADS)).collect())
    names = {}
    for (s, p, o, g), (s2, p2, o2, g2) in zip(rows, found, strict=True):
        assert g == g2
        for old, new in ((s, s2), (p, p2), (o, o2)):
            if old[0] != "bnode":
                assert old == new
                continue
            assert names.setdefault((old[1], g), new) == new and new[::2] == ("bnode", None)
            assert re.fullmatch(BNODE_RE.replace("\\x{10000}-\\x{EFFFF}", "𐀀-󯿿"), f"_:{new[1]}")
            first = new[1][1:].split(".")[0][:-1]
            assert base64.urlsafe_b64decode(first + "=" * (-len(first) % 4)).decode() == old[1]
    assert len(set(names.values())) == len(names) == len(labels) * len(graphs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scoped_dump_keeps_everything_else(spark, folder):
    before = dump_quads(spark, folder)
    after = queries.scope_blank_nodes(spark, data_dir(folder))
    assert after.columns == before.columns
    hidden = [
        F.when(F.col(c)["kind"] == "bnode", None).otherwise(F.col(c)).alias(c)
        for c in ("subject", "predicate", "object")
    ]
    rest = ["dump_file", "line_no", "graph"]
    assert Counter(plain(after.select(*hidden, *rest).collect())) == Counter(
        plain(before.select(*hidden, *rest).collect())
    )


def expected_class_links(quads):
    classes, linked = defaultdict(set), set()
    for s, p, o, _ in quads:
        if p[1].lower() == TYPE:
            classes[s].add(o)
        elif o[0] != "literal":
            linked.add((s, p, o))
    return Counter(
        (a, p, b)
        for s, p, o in linked
        for a in classes.get(s, [None])
        for b in classes.get(o, [None])
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_links(spark, folder):
    quads = plain(dump_quads(spark, folder).select("subject", "predicate", "object", "graph").collect())
    rows = plain(queries.class_link_graph(spark, data_dir(folder)).collect())
    assert len(rows) == len(set(r[:3] for r in rows))
    assert {r[:3]: r[3] for r in rows} == expected_class_links(quads)


def test_class_links_with_several_classes_at_both_ends(spark):
    t, p, g = iri(TYPE.upper()), iri("p"), iri("g")
    rows = [(iri(x), t, iri(c), g) for x, cs in (("a", "123"), ("b", "12"), ("c", "3")) for c in cs]
    rows += [(iri(x), p, iri(y), g) for x in "abc" for y in "abcu"] * 2 + [(iri("u"), p, bnode("v"), g)]
    found = plain(profile.class_link_graph(spark.createDataFrame(rows, QUADS)).collect())
    assert {r[:3]: r[3] for r in found} == expected_class_links(rows)
