"""Ingest of N-Quads lines: edge cases of the term syntax,
and a row-by-row comparison with an independent line reader over whole dumps."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quadlens.functions.terms import term_from_token
from quadlens.operators.ingest import classify_lines, ingest_errors, ingest_quads
from quadlens.sources.lines import read_table
from tests.conftest import data_dir
from tests.nquads_scan import read_line


def lines_df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")


def outcome(spark, line):
    row = classify_lines(lines_df(spark, [line])).first()
    terms = None
    if row.reason is None:
        terms = [tuple(row[c]) for c in ("subject", "predicate", "object", "graph")]
    return row.reason, row.n_terms, terms


# Lines made up for the test; the malformed ones are broken on purpose.
@pytest.mark.parametrize(
    "line, reason, n_terms, obj",
    [
        ('<a> <b> "x . <y> # z" <g> .', None, 0, ("literal", "x . <y> # z", None, None)),
        ('<a> <b> "say \\"hi\\"" <g> .', None, 0, ("literal", 'say "hi"', None, None)),
        ('<a> <b> "a\\\\nb" <g> .', None, 0, ("literal", "a\\nb", None, None)),
        ('<a> <b> "\\U0001F600" <g> .', None, 0, ("literal", "\U0001F600", None, None)),
        ('<a> <b> "\\u00E9t\\u00e9" <g> .', None, 0, ("literal", "été", None, None)),
        ('<a> <b> "\\uD83D\\uDE00" <g> .', None, 0, ("literal", "\U0001F600", None, None)),
        ('<a> <b> "bad\\q" <g> .', None, 0, ("literal", "bad\\q", None, None)),
        ("<a> <b> \"t\\tb\\nn\\rr\\'q\" <g> .", None, 0, ("literal", "t\tb\nn\rr'q", None, None)),
        ('<a> <b> ""@en <g> .', None, 0, ("literal", "", "en", None)),
        ('<a> <b> "1"^^<http://www.w3.org/2001/XMLSchema#integer> <g> .', None, 0,
         ("literal", "1", None, "http://www.w3.org/2001/XMLSchema#integer")),
        ('"s" _:p <o> _:g.', None, 0, ("iri", "o", None, None)),
        ("<a> <b> <c> <g> . # see <d>", None, 0, ("iri", "c", None, None)),
        ("<a>\t<b>\t<c>\t<g> .\r", None, 0, ("iri", "c", None, None)),
        ("   <a> <b> <c> <g>.", None, 0, ("iri", "c", None, None)),
        ("<a> <b> <c> .", "arity", 3, None),
        ("<a> <b> <c> <g>", "syntax", 0, None),
        ('<a> <b> "open <g> .', "syntax", 0, None),
        ("<a> junk <b> <c> <g> .", "syntax", 0, None),
        ("<a> <b> <c> <g> . junk", "syntax", 0, None),
        ("<a b> <b> <c> <g> .", "syntax", 0, None),
        ("_:a:b <p> _:0.x\u0301 <g> .", None, 0, ("bnode", "0.x\u0301", None, None)),
        ("_:a. <p> <o> <g> .", "syntax", 0, None),
        ("<a> <b> <c> <g> .\u0085", "syntax", 0, None),
        ("<a> <b> <c> <g> .\u2028", "syntax", 0, None),
        ("# comment", "empty", 0, None),
        ("", "empty", 0, None),
        (" \t ", "empty", 0, None),
    ],
)
def test_edge_cases(spark, line, reason, n_terms, obj):
    got_reason, got_n, terms = outcome(spark, line)
    assert (got_reason, got_n) == (reason, n_terms)
    if obj is not None:
        assert terms[2] == obj


def test_graph_label_and_kinds(spark):
    _, _, terms = outcome(spark, '"s" _:p <o> _:g.')
    assert terms == [("literal", "s", None, None), ("bnode", "p", None, None),
                     ("iri", "o", None, None), ("bnode", "g", None, None)]


def test_long_literal(spark):
    text = "word " * 220_000
    _, _, terms = outcome(spark, f'<a> <b> "{text}"@en <g> .')
    assert terms[2] == ("literal", text, "en", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_independent_reader(spark, folder):
    lines = read_table(spark, data_dir(folder), "nq_lines").select("dump_file", "line_no", "value")
    got = classify_lines(lines).collect()
    assert len(got) == lines.count()
    raw = {(r.dump_file, r.line_no): r.value for r in lines.collect()}
    for r in got:
        line = raw[r.dump_file, r.line_no]
        reason, n_terms, terms = read_line(line)
        assert r.line == (line if reason else None)
        assert (r.reason, r.n_terms) == (reason, n_terms), line
        if terms is not None:
            assert [tuple(r[c]) for c in ("subject", "predicate", "object", "graph")] == terms


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_are_quads_plus_errors(spark, folder):
    lines = read_table(spark, data_dir(folder), "nq_lines").select("dump_file", "line_no", "value")
    assert ingest_quads(lines).count() + ingest_errors(lines).count() == lines.count()


def test_gzip_text_round_trip(spark, tmp_path):
    from quadlens.sources.lines import read_dump_text

    lines = ['<a> <b> "x" <g> .', "<a> <b> <c> .", "# note"]
    path = str(tmp_path / "dump")
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(
        path, compression="gzip"
    )
    df = read_dump_text(spark, path)
    assert sorted(r.value for r in df.collect()) == sorted(lines)
    assert all(r.dump_file.endswith(".gz") for r in df.collect())
    assert ingest_quads(df).count() == 1
    assert {r.reason for r in ingest_errors(df).collect()} == {"arity", "empty"}


def test_terms_are_cut_without_counting_characters(spark):
    """Counting the characters of every term took longer than reading the lines."""
    tokens = ["<é/漢/\U0001F600>", "_:é", '"漢 \U0001F600"@en', '"é"^^<漢>', '""']
    df = spark.createDataFrame([(t,) for t in tokens], "tok string").select(
        term_from_token(F.col("tok")).alias("term")
    )
    assert [tuple(r.term) for r in df.collect()] == [
        ("iri", "é/漢/\U0001F600", None, None),
        ("bnode", "é", None, None),
        ("literal", "漢 \U0001F600", "en", None),
        ("literal", "é", None, "漢"),
        ("literal", "", None, None),
    ]
    plan = df._jdf.queryExecution().analyzed().toString()
    assert "octet_length(tok" in plan
    assert not re.search(r"(?<!octet_)length\(tok|substring\(tok", plan)


def test_long_iris(spark):
    plain, escaped = "http://x/" + "é" * 200_000, "\\u00E9/" * 100_000
    reason, _, terms = outcome(spark, f"<{plain}> <b> <{escaped}> <g> .")
    assert reason is None
    assert (terms[0][1], terms[2][1]) == (plain, escaped)
    assert outcome(spark, f"<a> <b> <{plain}{escaped} <g> .")[0] == "syntax"
    assert outcome(spark, "<a> <b> <c\\u00E> <g> .")[0] == "syntax"
