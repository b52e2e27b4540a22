"""Ingest: split N-Quads dump lines into typed quads and rejected lines.

A line is a quad when, ignoring surrounding spaces, tabs and CR, it is exactly four terms
separated by spaces or tabs, then '.', then an optional '#' comment. Every other line is
rejected with a reason:

* ``empty``  - only white space and an optional comment;
* ``arity``  - well-formed terms and a final '.', but not four of them (``n_terms`` says how many);
* ``syntax`` - anything else: no final '.', an unterminated literal, junk between terms.

Each line is scanned by one JVM regular expression (``regexp_extract_all``), which yields the
term tokens and whether the line closed properly. The scan sits behind a generator so that
Catalyst cannot copy the regular expression into filters pushed down from later steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlens.functions.terms import EMPTY_LINE_RE, LINE_SCAN_RE, term_from_token

QUAD_COLUMNS = ("subject", "predicate", "object", "graph")


def scan_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Attach the raw line as ``line`` and its scan as ``tokens``; other columns pass through.

    ``tokens`` holds the leading run of well-formed terms, plus a final '' when the run is
    followed by the closing '.' and an optional comment.
    """
    keep = [F.col(c) for c in lines.columns if c != value]
    scan = F.regexp_extract_all(F.col(value), F.lit(LINE_SCAN_RE), 1)
    packed = F.struct(*keep, F.col(value).alias("line"), scan.alias("tokens"))
    return lines.select(F.inline(F.array(packed)))


def _n_tokens() -> Column:
    return F.size("tokens")


def _closed() -> Column:
    return (_n_tokens() >= 1) & (F.get(F.col("tokens"), _n_tokens() - 1) == F.lit(""))


def reason_column() -> Column:
    """Null for a quad line, else 'empty', 'arity' or 'syntax'."""
    n_terms = _n_tokens() - 1
    return (
        F.when(_closed() & (n_terms == 4), F.lit(None).cast("string"))
        .when(F.col("line").rlike(EMPTY_LINE_RE), F.lit("empty"))
        .when(_closed() & (n_terms >= 1), F.lit("arity"))
        .otherwise(F.lit("syntax"))
    )


def n_terms_column(reason: Column) -> Column:
    return F.when(reason == "arity", _n_tokens() - 1).otherwise(F.lit(0)).cast("int")


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every input row once, with ``reason`` (null for quads), ``n_terms`` and, for quads, the
    four terms. ``line`` keeps the text of rejected lines only. Input columns other than ``value`` pass through unchanged."""
    scanned = scan_lines(lines, value)
    passthrough = [c for c in scanned.columns if c not in ("line", "tokens")]
    reason = reason_column()
    is_quad = reason.isNull()
    terms = [
        F.when(is_quad, term_from_token(F.get(F.col("tokens"), i))).alias(name)
        for i, name in enumerate(QUAD_COLUMNS)
    ]
    return scanned.select(
        *passthrough,
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        reason.alias("reason"),
        n_terms_column(reason).alias("n_terms"),
        *terms,
    )


def ingest_quads(lines: DataFrame, value: str = "value") -> DataFrame:
    """The quads among the lines, repeats kept: pass-through columns then the four terms."""
    scanned = scan_lines(lines, value)
    passthrough = [c for c in scanned.columns if c not in ("line", "tokens")]
    quads = scanned.where(reason_column().isNull())
    return quads.select(
        *passthrough,
        *[
            term_from_token(F.get(F.col("tokens"), i)).alias(name)
            for i, name in enumerate(QUAD_COLUMNS)
        ],
    )


def ingest_errors(lines: DataFrame, value: str = "value") -> DataFrame:
    """The rejected lines, repeats kept: pass-through columns, ``line``, ``reason``, ``n_terms``."""
    scanned = scan_lines(lines, value)
    passthrough = [c for c in scanned.columns if c not in ("line", "tokens")]
    reason = reason_column()
    return scanned.where(reason.isNotNull()).select(
        *passthrough,
        "line",
        reason.alias("reason"),
        n_terms_column(reason).alias("n_terms"),
    )
