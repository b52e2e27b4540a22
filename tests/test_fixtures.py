"""The hand-sized graph, tokenizer cases and hash buckets, with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadlens.functions.text import hash_bucket, remove_stopwords, split_words, strip_urls, tokenize
from quadlens.operators import features, graph, literals
from quadlens.operators.ingest import ingest_errors, ingest_quads
from quadlens.plans import jobs

# A hand-sized graph made up for the test.
GRAPH = """<urn:x:ada> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <urn:x:Person> <urn:g:1> .
<urn:x:ada> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <urn:x:Person> <urn:g:2> .
<urn:x:ada> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <urn:x:Author> <urn:g:1> .
<urn:x:ada> <urn:p:bio> "Spark data, data"@en <urn:g:1> .
<urn:x:ada> <urn:p:bio> "Spark data, data"@en <urn:g:2> .
<urn:x:ada> <urn:p:age> "36"^^<http://www.w3.org/2001/XMLSchema#integer> <urn:g:1> .
_:b1 <http://www.w3.org/1999/02/22-rdf-syntax-ns#TYPE> <urn:x:Robot> <urn:g:1> .
_:b1 <urn:p:bio> "The Spark graph http://example.org/a"@en <urn:g:2> .
<urn:x:rome> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <urn:x:City> <urn:g:1> .
<urn:x:memo> <urn:p:note> "It is a"@en <urn:g:1> .
<urn:x:memo> <urn:p:note> "color"@en-US <urn:g:1> .
<urn:x:memo> <urn:p:note> "Daten"@de <urn:g:1> .
<urn:x:memo> <urn:p:note> "plain" <urn:g:1> .
<urn:x:memo> <urn:p:note> "no graph" ."""


@pytest.fixture(scope="module")
def small(spark):
    lines = spark.createDataFrame([(v,) for v in GRAPH.split("\n")], "value string")
    return lines, ingest_quads(lines).cache()


def iri(v):
    return ("iri", v, None, None)


def test_counts(spark, small):
    lines, quads = small
    row = jobs.corpus_counts(lines).first()
    assert tuple(row) == (14, 13, 1, 8, 4)
    assert ingest_errors(lines).first().reason == "arity"


def test_types_and_profile(small):
    _, quads = small
    assert graph.type_objects(quads).count() == 4
    assert graph.distinct_type_count(quads).first().n_types == 3
    assert graph.subject_types(quads).count() == 5
    assert graph.subject_predicates(quads).count() == 8
    assert graph.type_predicate_join(quads).count() == 10
    got = {(tuple(r["class"])[1], tuple(r.predicate)[1]): r.n
           for r in graph.predicates_by_type(quads).collect()}
    assert got == {("urn:x:Person", "urn:p:bio"): 4, ("urn:x:Person", "urn:p:age"): 2,
                   ("urn:x:Author", "urn:p:bio"): 2, ("urn:x:Author", "urn:p:age"): 1,
                   ("urn:x:Robot", "urn:p:bio"): 1}
    assert graph.distinct_predicate_count(quads).first().n_predicates == 5
    bags = {tuple(r["class"])[1]: [p.value for p in r.predicates]
            for r in graph.predicate_bags_by_type(quads).collect()}
    assert bags["urn:x:Person"] == ["urn:p:age"] * 2 + ["urn:p:bio"] * 4


def test_literal_statistics(small):
    _, quads = small
    assert {r.lang: r.n for r in literals.language_histogram(quads).collect()} == {
        "en": 4, "en-US": 1, "de": 1, None: 2}
    assert {r.datatype: r.n for r in literals.datatype_histogram(quads).collect()} == {
        "http://www.w3.org/2001/XMLSchema#integer": 1, None: 7}
    top = [(r.rank, r.text, r.n) for r in literals.top_duplicate_texts(quads).collect()]
    assert top == [(1, "Spark data, data", 2), (2, "It is a", 1),
                   (3, "The Spark graph http://example.org/a", 1)]


def test_tokens_and_weights(small):
    _, quads = small
    docs = literals.distinct_texts(quads)
    tokens = features.tokenize_texts(docs)
    by_text = dict(docs.join(tokens, "text_id").select("text", "tokens").collect())
    assert by_text == {"Spark data, data": ["spark", "data", "data"], "It is a": [],
                       "The Spark graph http://example.org/a": ["spark", "graph"]}
    assert {r.word: r.n for r in features.word_counts(tokens).collect()} == {
        "data": 2, "spark": 2, "graph": 1}
    tf = features.hashed_tf(tokens)
    idf = {r.bucket: (r.df, r.idf) for r in features.idf_fit(tf, docs).collect()}
    assert idf[586461] == (2, pytest.approx(0.287682, abs=1e-6))
    assert idf[978858][1] == pytest.approx(0.693147, abs=1e-6)
    w = {(r.text_id, r.bucket): r.tfidf for r in features.tfidf(tf, features.idf_fit(tf, docs))
         .collect()}
    first = [k for k in w if k[1] == 978858][0][0]
    assert w[(first, 978858)] == pytest.approx(1.386294, abs=1e-6)
    vectors = {r.text_id: r for r in features.pack_vectors(docs, tf).collect()}
    empty = [t for t, r in vectors.items() if not r.indices]
    assert len(empty) == 1 and vectors[empty[0]].values == []


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("Don't stop_words 42 x", ["don", "stop_words", "42"]),
        ("The and of", []),
        ("data said data", ["data", "data"]),
        ("café naïve", ["caf", "na", "ve"]),
        ("see http://example.org/a?x=1,next item", ["see", "item"]),
        ("http://example.org/a<em>bold", ["bold"]),
        ("HTTP://EXAMPLE.ORG/X done", ["done"]),
        ("profile://x rest", ["pro", "rest"]),
        ("www.example.org", ["www", "example", "org"]),
        ("", []),
    ],
)
def test_tokenizer(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokenize(F.col("t"))).first()[0] == tokens


def test_pieces_of_the_tokenizer(spark):
    df = spark.createDataFrame([("Go HTTP://A.B/c and https://x.y/z, then",)], "t string")
    row = df.select(
        strip_urls(F.col("t")).alias("u"),
        split_words(F.col("t")).alias("w"),
        remove_stopwords(split_words(F.col("t"))).alias("r"),
    ).first()
    assert row.u == "Go HTTP://A.B/c and  then"
    assert row.w == ["go", "http", "and", "https", "then"]
    assert row.r == ["go", "http", "https"]


@pytest.mark.parametrize(
    "word, b20, b1000",
    [("spark", 586461, 365), ("data", 978858, 10), ("graph", 49486, 630),
     ("knowledge", 92286, 614), ("semantic", 486854, 14), ("predicate", 436663, 927),
     ("subject", 677164, 732), ("an", 3117, 117), ("c0", 3117, 117)],
)
def test_hash_buckets(spark, word, b20, b1000):
    df = spark.createDataFrame([(word,)], "w string")
    row = df.select(hash_bucket(F.col("w")), hash_bucket(F.col("w"), 1000)).first()
    assert tuple(row) == (b20, b1000)
