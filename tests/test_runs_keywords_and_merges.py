"""Statement runs, class keywords and merged sameAs clusters against plain Python and full runs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quadlens.functions.terms import TERM_DDL
from quadlens.operators import crawl, features, incremental, links
from quadlens.operators.ingest import ingest_quads
from quadlens.operators.literals import distinct_texts
from quadlens.plans import queries
from quadlens.sources.lines import quad_store
from quadlens.sources.storage import complete_versions
from tests.conftest import data_dir, normalize

FOLDERS = ["sf0.001", "odd"]
QUADS = f"subject {TERM_DDL}, predicate {TERM_DDL}, object {TERM_DDL}, graph {TERM_DDL}"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SAME_AS = "<http://www.w3.org/2002/07/owl#sameAs>"


def iri(value):
    return ("iri", value, None, None)


def plain(df):
    return [normalize(r) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_runs_agree_with_the_other_crawl_reports(spark, folder):
    tables = data_dir(folder)
    runs = plain(queries.statement_history(spark, tables))
    assert len({r[:5] for r in runs}) == len(runs)
    held = Counter()
    for r in runs:
        held[r[0]] += r[7]
    changes = Counter()
    for r in queries.document_change_history(spark, tables).collect():
        changes[r["graph_iri"]] += r["n_triples"]
    assert +changes == held
    latest = plain(queries.latest_graph_snapshot(spark, tables))
    assert {r[:4] for r in runs if r[6] is None} == {(g[1], s, p, o) for _, s, p, o, g in latest}


def test_a_statement_that_comes_and_goes_has_several_runs(spark):
    held = {"f1": "ab", "f2": "b", "f3": "", "f4": "aab", "f5": "a"}
    quads = [(f, iri(x), iri("p"), iri("o"), iri("g")) for f, names in held.items() for x in names]
    fetches = [(10 * i, "g", i, 200, f"f{i}") for i in range(1, 6)] + [(60, "g", 6, 404, None)]
    rows = crawl.statement_history(
        spark.createDataFrame(quads, f"dump_file string, {QUADS}"),
        spark.createDataFrame(
            fetches, "fetch_id long, graph_iri string, fetched_at int, http_status int, dump_file string"
        ),
    ).collect()
    assert sorted((r["subject"]["value"], *r[4:]) for r in rows if r["valid_to"]) == [
        ("a", 10, 1, 2, 1), ("b", 10, 1, 3, 2), ("b", 40, 4, 5, 1),
    ]
    assert [(r["subject"]["value"], *r[4:]) for r in rows if not r["valid_to"]] == [("a", 40, 4, None, 2)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_keywords_equal_counting_by_hand(spark, folder):
    quads = quad_store(spark, data_dir(folder))
    tokens = features.tokenize_texts(distinct_texts(quads))
    words = {r["text_id"]: set(r["tokens"]) for r in tokens.collect()}
    df = Counter(w for held in words.values() for w in held)
    classes, described = defaultdict(set), defaultdict(set)
    for s, p, o, _, text in plain(quads.withColumn("id", F.sha2("object.value", 256))):
        if p[1].lower() == TYPE:
            classes[o].add(s)
        if o[0] == "literal" and o[2] == "en":
            described[s].add(text)
    want = set()
    for c, instances in classes.items():
        texts = set().union(*(described[s] for s in instances))
        n = Counter(w for t in texts for w in words[t])
        idf = {w: math.log((len(words) + 1) / (df[w] + 1)) for w in n}
        weight = {w: round(idf[w] * n[w] / len(texts), 6) for w in n}
        best = sorted(n, key=lambda w: (-weight[w], w))[:20]
        want |= {(c, i, w, n[w], weight[w]) for i, w in enumerate(best, 1)}
    found = plain(queries.class_keywords(spark, data_dir(folder)))
    assert len(found) == len(want) and set(found) == want
    assert Counter(plain(features.class_keywords(quads.unionByName(quads), tokens))) == Counter(found)


def test_merged_clusters_equal_a_full_run_after_every_batch(spark, tmp_path):
    """Made-up links: the last batches join clusters that earlier ones kept apart."""

    def batch(*pairs):
        values = [f"{a} {SAME_AS} {b} <http://g> ." for a, b in pairs] + ["<http://x> <http://p> <http://y> <http://g> ."]
        return spark.createDataFrame(
            [("f", i, v) for i, v in enumerate(values)], "dump_file string, line_no long, value string"
        )

    a, b, c, d, e, f = (f"<http://{x}>" for x in "abcdef")
    batches = [batch((c, d), (e, f), (f, f)), batch(), batch((b, "_:z"), (a, a)), batch((d, e), (f, b))]
    roots = [str(tmp_path / "forward"), str(tmp_path / "backward")]
    so_far = None
    for lines in batches:
        so_far = lines if so_far is None else so_far.unionByName(lines)
        incremental.merge_same_as(lines, roots[0])
        want = Counter(plain(links.sameas_clusters(ingest_quads(so_far))))
        assert Counter(plain(incremental.read_clusters(spark, roots[0]))) == want
    assert len(complete_versions(spark, roots[0])) == 3  # the batch without links wrote nothing
    incremental.merge_same_as(batches[0], roots[0])
    assert len(complete_versions(spark, roots[0])) == 3
    for lines in batches[::-1]:
        incremental.merge_same_as(lines, roots[1])
    assert Counter(plain(incremental.read_clusters(spark, roots[1]))) == want


def test_dump_merged_in_batches_equals_a_full_run(spark):
    tables = data_dir("odd")
    found = Counter(plain(queries.sameas_clusters_merge(spark, tables)))
    assert found == Counter(plain(queries.sameas_clusters(spark, tables)))
