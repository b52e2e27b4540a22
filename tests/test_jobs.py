"""Jobs that write: sinks read back equal, dictionary and N-Quads round trips, idempotent
merges, incremental counts and samples."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from quadlens.operators import crawl, features, incremental, literals, sampling, store
from quadlens.operators.ingest import ingest_quads
from quadlens.plans import jobs, queries
from quadlens.sources import sinks
from quadlens.sources.lines import crawl_fetches, dump_lines, quad_store, spread_lines
from quadlens.sources.storage import (
    complete_versions,
    job_dir,
    new_version_id,
    read_latest,
    subfolders,
)
from tests.conftest import data_dir, normalize


def bag(df):
    return Counter(normalize(r) for r in df.collect())


def fresh(spark, name):
    return job_dir(spark, "tests", name, new_version_id())


def test_write_counts_round_trip_and_replace(spark):
    hist = literals.language_histogram(quad_store(spark, data_dir("odd")))
    root = fresh(spark, "counts")
    sinks.write_counts(hist, root, key="lang")
    back = sinks.write_counts(hist, root, key="lang")
    want = Counter((r.lang if r.lang is not None else "null", r.n) for r in hist.collect())
    assert Counter(tuple(r) for r in back.collect()) == want
    assert read_latest(spark, root, "text").count() == hist.count()


def test_write_counts_keys_with_spaces(spark):
    df = spark.createDataFrame([("a b", 3), (None, 2), ("", 1)], "key string, n long")
    back = sinks.write_counts(df, fresh(spark, "spaces"))
    assert Counter(tuple(r) for r in back.collect()) == Counter([("a b", 3), ("null", 2), ("", 1)])


def test_tokens_and_vectors_round_trip(spark):
    tables = data_dir("odd")
    tokens = queries.tokenize_texts(spark, tables)
    back = sinks.write_tokens(tokens, fresh(spark, "tokens"))
    assert bag(back) == bag(tokens)
    vectors = queries.write_tf_vectors(spark, tables)
    exploded = vectors.select(
        "text_id", F.inline(F.arrays_zip(F.col("indices").alias("bucket"), F.col("values").alias("tf")))
    )
    tf = queries.hashed_tf(spark, tables)
    assert bag(exploded.select("text_id", "bucket", F.col("tf").cast("bigint"))) == bag(tf)
    assert vectors.count() == queries.distinct_texts(spark, tables).count()
    assert all(r.indices == sorted(r.indices) for r in vectors.collect())


def test_term_dictionary_round_trip(spark):
    quads = quad_store(spark, data_dir("odd"))
    dictionary = store.term_dictionary(quads).cache()
    assert dictionary.select("term_id").distinct().count() == dictionary.count()
    encoded = store.encode_quads(quads, dictionary)
    assert encoded.count() == quads.count()
    assert bag(store.decode_quads(encoded, dictionary)) == bag(quads)
    total = dictionary.agg(F.sum("n_occurrences")).first()[0]
    assert total == quads.count() * 3 + quads.where(F.col("graph").isNotNull()).count()


def test_export_then_ingest_gives_the_terms_back(spark):
    quads = quad_store(spark, data_dir("odd"))
    lines = sinks.export_nquads(quads, fresh(spark, "export"))
    assert lines.count() == quads.count()
    back = ingest_quads(lines.select(F.col("line").alias("value")))
    assert bag(back) == bag(quads.where(F.col("graph").isNotNull()))


def expected_merge(spark, tables):
    """The store without the snapshot's graphs, and the snapshot, by plain Python."""
    quads = ingest_quads(dump_lines(spark, tables)).drop("line_no")
    snapshot = bag(
        crawl.latest_graph_snapshot(quads, crawl_fetches(spark, tables)).drop("fetch_id")
    )
    new = {graph[1] for *_, graph in snapshot}
    stored = bag(quad_store(spark, tables))
    kept = {
        q: n for q, n in stored.items() if not (q[3] and q[3][0] == "iri" and q[3][1] in new)
    }
    return Counter(kept) + snapshot


def test_graph_replace_merge_starts_from_the_given_store(spark):
    for name in ("sf0.001", "odd", "sf0.001"):
        tables = data_dir(name)
        assert bag(queries.graph_replace_merge(spark, tables)) == expected_merge(spark, tables)


def test_applying_a_snapshot_again_changes_nothing_and_touches_its_partitions_only(spark):
    tables = data_dir("sf0.001")
    root = fresh(spark, "merge")
    store_df = quad_store(spark, tables)
    graph = store_df.where("graph.kind = 'iri'").select("graph").first()
    snapshot = store_df.where(F.col("graph.value") == graph[0]["value"]).limit(1)
    first = bag(jobs.apply_snapshot(snapshot, root, store_df))
    assert bag(jobs.apply_snapshot(snapshot, root)) == first
    versions = complete_versions(spark, root)
    assert [len(subfolders(spark, v)) for v in versions[1:]] == [1, 1]


def test_latest_snapshot_picks_latest_fetch(spark):
    tables = data_dir("odd")
    fetches = crawl_fetches(spark, tables)
    quads = ingest_quads(dump_lines(spark, tables)).drop("line_no")
    snap = crawl.latest_graph_snapshot(quads, fetches).collect()
    stored = [r for r in fetches.collect() if r.http_status == 200 and r.dump_file is not None]
    latest = {}
    for r in stored:
        k = (r.fetched_at, r.fetch_id)
        if r.graph_iri not in latest or k > latest[r.graph_iri][0]:
            latest[r.graph_iri] = (k, r)
    want = Counter()
    by_doc = {(r.dump_file, r.graph_iri): r.fetch_id for _, r in latest.values()}
    for q in quads.collect():
        if q.graph.kind == "iri" and (q.dump_file, q.graph.value) in by_doc:
            want[by_doc[(q.dump_file, q.graph.value)]] += 1
    assert Counter(r.fetch_id for r in snap) == want


def test_word_counts_merge_equals_batch(spark):
    tables = data_dir("odd")
    got = Counter({r.word: r.n for r in queries.word_counts_merge(spark, tables).collect()})
    quads = ingest_quads(dump_lines(spark, tables))
    docs = literals.distinct_texts(quads)
    want = Counter({r.word: r.n for r in features.word_counts(features.tokenize_texts(docs))
                    .collect()})
    assert got == want


def test_merging_a_batch_reads_its_lines_once(spark):
    # Lines made up for the test: repeats, no words, an empty text, no quad, no text at all.
    texts = ["red fox", "red fox", "the", "", "old red barn"]
    values = [f'<http://x/s> <http://x/p> "{t}"@en <http://x/g> .' for t in texts] + ["junk", None]
    reads = spark.sparkContext.accumulator(0)

    def batch(some):
        def read(value):
            reads.add(1)
            return (value,)

        return spark.createDataFrame(spark.sparkContext.parallelize(some, 2).map(read), "value string")

    root = fresh(spark, "batches")
    for some in (values[:4], values, values):
        before = reads.value
        incremental.merge_batch(batch(some), root)
        assert reads.value - before == len(some)
    counts = {r.word: r.n for r in incremental.current_counts(spark, root).collect()}
    assert counts == {"red": 2, "fox": 1, "old": 1, "barn": 1}
    # Texts without words are known too, and each text is kept once.
    assert incremental.read_state(spark, root).where("kind = 'text'").count() == 4


def test_uniform_sample(spark):
    lines = dump_lines(spark, data_dir("sf0.01"))
    a = sampling.uniform_sample(lines, 500, seed=3).collect()
    b = sampling.uniform_sample(lines, 500, seed=3).collect()
    assert len(a) == 500
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    population = Counter(map(tuple, lines.collect()))
    assert not Counter(map(tuple, a)) - population
    spread = sampling.uniform_sample(lines.repartition(13), 500, seed=3).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, spread))
    small = sampling.uniform_sample(lines.limit(10), 500)
    assert small.count() == 10


TERM = "struct<kind:string,value:string,lang:string,datatype:string>"
QUAD_SCHEMA = f"subject {TERM}, predicate {TERM}, object {TERM}, graph {TERM}"


def _iri(v):
    return ("iri", v, None, None)


def _lit(text, lang=None, datatype=None):
    return ("literal", text, lang, datatype)


def brute_force_diff(old_rows, new_rows):
    """The diff by definition, in plain Python over the rows."""

    def triples(rows):
        out = {}
        for s, p, o, g in rows:
            if g is not None and g[0] == "iri":
                out.setdefault(g[1], set()).add((s, p, o))
        return out

    old, new = triples(old_rows), triples(new_rows)
    result = Counter()
    for graph in old.keys() & new.keys():
        for t in new[graph] - old[graph]:
            result[normalize((graph, *t, "added"))] += 1
        for t in old[graph] - new[graph]:
            result[normalize((graph, *t, "removed"))] += 1
    return result


def test_store_diff_matches_brute_force(spark):
    # Quads made up for the test.
    s, p = _iri("http://x/s"), _iri("http://x/p")
    g1, g2, g3, g4 = (_iri(f"http://x/g{i}") for i in range(1, 5))
    old_rows = [
        (s, p, _lit("a"), g1),
        (s, p, _lit("a"), g1),  # repeated row
        (s, p, _lit("b", lang="en"), g1),
        (s, p, _lit("c", datatype="http://x/t"), g2),
        (s, p, _lit("only old graph"), g3),
        (s, p, _lit("null graph"), None),
        (s, p, _lit("blank graph"), ("bnode", "b0", None, None)),
        (s, p, _lit("x"), g2),
    ]
    new_rows = [
        (s, p, _lit("a"), g1),
        (s, p, _lit("b"), g1),  # same text, tag dropped: a different term
        (s, p, _lit("c", datatype="http://x/t"), g2),
        (s, p, _lit("c", datatype="http://x/t"), g2),
        (s, p, _lit("y"), g2),
        (s, p, _lit("only new graph"), g4),
        (s, p, _lit("null graph"), None),
    ]
    old = spark.createDataFrame(old_rows, QUAD_SCHEMA)
    new = spark.createDataFrame(new_rows, QUAD_SCHEMA)
    got = bag(crawl.store_diff(old, new))
    assert got == brute_force_diff(old_rows, new_rows)
    assert sum(got.values()) == 4


def test_store_diff_shuffles_the_triples_of_a_snapshot_once(spark):
    # Quads and fetches made up for the test.
    s, p = _iri("http://x/s"), _iri("http://x/p")
    g1, g2, g3 = (_iri(f"http://x/g{i}") for i in range(1, 4))
    stored = [(s, p, _lit("old"), g1), (s, p, _lit("same"), g1), (s, p, _lit("a"), g2), (s, p, _lit("b"), None)]
    crawled = [
        (s, p, _lit("older"), g1, "f1"),
        (s, p, _lit("same"), g1, "f2"),
        (s, p, _lit("new"), g1, "f2"),
        (s, p, _lit("new"), g1, "f2"),
        (s, p, _lit("no file"), g2, None),
        (s, p, _lit("not stored"), g3, "f2"),
        (s, p, _lit("no graph"), None, "f2"),
    ]
    log = [
        (1, "http://x/g1", 10, 200, "f1"),
        (2, "http://x/g1", 20, 200, "f2"),
        (2, "http://x/g1", 20, 200, "f2"),  # logged twice
        (3, "http://x/g1", 30, 404, "f1"),
        (4, "http://x/g2", 30, 200, None),
        (5, "http://x/g3", 30, 200, "f2"),
        (6, None, 30, 200, "f2"),
    ]
    fetches = spark.createDataFrame(
        log, "fetch_id long, graph_iri string, fetched_at int, http_status int, dump_file string"
    ).dropDuplicates(["fetch_id"])
    quads = spark.createDataFrame(crawled, f"{QUAD_SCHEMA}, dump_file string")
    new = crawl.latest_graph_snapshot(quads, fetches)
    diff = crawl.store_diff(spark.createDataFrame(stored, QUAD_SCHEMA), new)
    changes = sorted((r.graph, r.object.value, r.change) for r in diff.collect())
    assert changes == [("http://x/g1", "new", "added"), ("http://x/g1", "old", "removed")]
    plan = diff._jdf.queryExecution().executedPlan().executedPlan().toString().splitlines()
    by_triple = [line for line in plan if re.search(r"Exchange hashpartitioning\(graph_iri#\d+, subject", line)]
    assert sum("ReusedExchange" not in line for line in by_triple) == 1


def test_parsed_lines_are_written_without_a_sort(spark, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, save = spark.conf.get(name, None), DataFrameWriter.save

    def watched(self, *args, **options):
        seen.append(spark.conf.get(name))
        return save(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", watched)
    lines = spark.createDataFrame([("<a> <b> <c> <d> .",), ("# note",)], "value string")
    run = jobs.ingest_dump(lines, fresh(spark, "unsorted"))
    assert seen == ["2"] and spark.conf.get(name, None) == before
    assert (run.quads.count(), run.errors.count()) == (1, 1)


def test_spread_lines_deals_out_without_a_sort(spark):
    # Equal lines, so that only their number can tell them apart.
    lines = spark.range(0, 1000, 1, 1).select(F.lit("same").alias("value"))
    spread = spread_lines(lines, 4)
    assert "RoundRobin" not in spread._jdf.queryExecution().executedPlan().toString()
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert spread.columns == ["value"] and sum(sizes) == 1000 and len(sizes) == 4 and max(sizes) < 400


def test_tasks_grow_with_the_dump_and_keep_keys_together(spark, monkeypatch, tmp_path):
    """Four times the lines are grouped in four times the tasks, each subject in one of them."""
    monkeypatch.setattr(jobs, "LINES_PER_TASK", 5)
    cores = spark.sparkContext.defaultParallelism
    tasks = []
    for n in (10 * cores, 40 * cores):
        lines = spark.range(n).selectExpr("concat('<http://a/', id % 7, '> <http://p> \"x\" <http://g> .') value")
        ingested = jobs.ingest_dump(lines, str(tmp_path / str(n)))
        gathered = ingested.gathered(ingested.quads, "subject")
        tasks.append(gathered.rdd.getNumPartitions())
        placed = gathered.select("subject", F.spark_partition_id().alias("task")).distinct()
        assert placed.count() == 7
    assert tasks == [2 * cores, 8 * cores]
