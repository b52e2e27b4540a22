"""Column expressions for RDF terms.

A term is the struct ``TERM``: ``kind`` (``iri``, ``bnode`` or ``literal``), ``value`` (the IRI
without ``<>``, the blank-node label without ``_:``, or the unescaped literal text), ``lang`` and
``datatype`` (only for literals; null when absent). Terms are compared as whole structs, so
``<a>``, ``_:a`` and ``"a"`` are three different terms and a null field equals a null field.

Everything here is a ``Column -> Column`` function built from Spark SQL built-ins, so parsing runs
inside the JVM under whole-stage code generation wherever Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("datatype", T.StringType()),
    ]
)
TERM_DDL = "struct<kind:string,value:string,lang:string,datatype:string>"

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
RDFS_SUBCLASS_OF = "http://www.w3.org/2000/01/rdf-schema#subClassOf"
OWL_SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
XSD = "http://www.w3.org/2001/XMLSchema#"

# --- N-Quads term syntax (Java regular expressions) ------------------------------------------
# IRIREF: no spaces, controls or <>"{}|^`\ except \u and \U escapes. Plain characters are read a
# run at a time, because trying every alternative on each one doubles the time of a line's scan.
_IRI_RUN = r'[^\x00-\x20<>"{}|^`\\]*'
IRI_RE = rf"<{_IRI_RUN}(?:\\(?:u[0-9A-Fa-f]{{4}}|U[0-9A-Fa-f]{{8}}){_IRI_RUN}+)*+>"
# BLANK_NODE_LABEL of N-Quads 1.1: may hold '.' inside and '-' after the first character.
_LABEL_START = (
    r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D"
    r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}_:0-9"
)
_LABEL_INNER = _LABEL_START + r"\-\u00B7\u0300-\u036F\u203F\u2040"
BNODE_RE = rf"_:[{_LABEL_START}](?:[{_LABEL_INNER}.]*[{_LABEL_INNER}])?"
# Quoted literal with possessive quantifiers: the plain pattern overflows the JVM stack on
# texts of tens of thousands of characters.
LITERAL_RE = (
    r'"(?:[^"\\\n\r]++|\\.)*+"'
    r"(?:@[A-Za-z]++(?:-[A-Za-z0-9]++)*+|\^\^" + IRI_RE + r")?"
)
TERM_RE = "(?:" + IRI_RE + "|" + BNODE_RE + "|" + LITERAL_RE + ")"

# One regexp_extract_all pass over a line. \G chains each match to the end of the previous one,
# so the matches are the leading run of terms (group 1), each separated by spaces or tabs,
# followed by one final match of the closing '.' and optional comment, which yields an empty
# group 1. A line is well-formed exactly when the last extracted element is ''.
LINE_SCAN_RE = (
    r"(?s)\G(?:(?:^[ \t\r]*+|[ \t]++)(" + TERM_RE + r")|[ \t]*+\.[ \t\r]*+(?:#.*)?\z)"
)
# A line holding only white space and an optional comment.
EMPTY_LINE_RE = r"(?s)^[ \t\r]*+(?:#.*)?\z"

# Pieces of an escaped literal: surrogate pairs, \u, \U, other escapes, plain runs.
_ESCAPE_PIECE_RE = (
    r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|(?s:\\.)|[^\\]++"
)

# Single-character escapes of N-Quads and the characters they stand for.
_ECHAR = {
    "\\t": "\t",
    "\\b": "\b",
    "\\n": "\n",
    "\\r": "\r",
    "\\f": "\f",
    '\\"': '"',
    "\\'": "'",
    "\\\\": "\\",
}


def _decode_piece(p: Column) -> Column:
    """Decode one escape piece; anything that is not a known escape stays as written."""
    expr = F.when(F.lit(False), p)
    for esc, ch in _ECHAR.items():
        expr = expr.when(p == F.lit(esc), F.lit(ch))
    hex4 = F.substring(p, 3, 4)
    hex8 = F.substring(p, 3, 8)
    code8 = F.conv(hex8, 16, 10).cast("bigint")
    code4 = F.conv(hex4, 16, 10).cast("bigint")
    is_surrogate4 = (code4 >= 0xD800) & (code4 <= 0xDFFF)
    expr = (
        expr.when(
            (F.length(p) == 12) & p.startswith("\\u"),
            F.decode(F.unhex(F.concat(hex4, F.substring(p, 9, 4))), "UTF-16BE"),
        )
        .when(
            (F.length(p) == 6) & p.startswith("\\u") & ~is_surrogate4,
            F.decode(F.unhex(hex4), "UTF-16BE"),
        )
        .when(
            (F.length(p) == 10)
            & p.startswith("\\U")
            & (code8 <= 0x10FFFF)
            & ~((code8 >= 0xD800) & (code8 <= 0xDFFF)),
            F.decode(F.unhex(hex8), "UTF-32"),
        )
    )
    return expr.otherwise(p)


def unescape_literal(lexical: Column) -> Column:
    """Unescape the text between a literal's quotes.

    ``\\t \\b \\n \\r \\f \\" \\' \\\\``, ``\\uXXXX`` and ``\\UXXXXXXXX`` are decoded; any other
    escape is kept as written. Texts without a backslash skip the work.
    """
    pieces = F.regexp_extract_all(lexical, F.lit(_ESCAPE_PIECE_RE), 0)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.contains(lexical, F.lit("\\")), decoded).otherwise(lexical)


def _trim_bytes(text: Column, left: int, right: Column | int) -> Column:
    """``text`` without its first ``left`` and last ``right`` bytes, found without counting characters."""
    kept = F.octet_length(text) - left - right
    return F.substring(text.cast("binary"), F.lit(left + 1), kept).cast("string")


def term_from_token(tok: Column) -> Column:
    """Turn one well-formed N-Quads term, as written, into a ``TERM`` struct."""
    is_iri, is_bnode, is_lit = (tok.startswith(mark) for mark in ("<", "_", '"'))
    # After a literal's closing quote comes '', '@tag' or '^^<iri>'; none holds a quote.
    suffix = F.substring_index(tok, '"', -1)
    lexical = _trim_bytes(tok, 1, F.octet_length(suffix) + 1)
    kind = (
        F.when(is_iri, F.lit("iri")).when(is_bnode, F.lit("bnode")).otherwise(F.lit("literal"))
    )
    value = (
        F.when(is_iri, _trim_bytes(tok, 1, 1))
        .when(is_bnode, _trim_bytes(tok, 2, 0))
        .otherwise(unescape_literal(lexical))
    )
    lang = F.when(is_lit & suffix.startswith("@"), _trim_bytes(suffix, 1, 0))
    datatype = F.when(is_lit & suffix.startswith("^^"), _trim_bytes(suffix, 3, 1))
    return F.struct(
        kind.alias("kind"), value.alias("value"), lang.alias("lang"), datatype.alias("datatype")
    )


# --- Term predicates ---------------------------------------------------------------------


def is_exact_iri(term: Column, iri: str) -> Column:
    """The term is exactly the IRI ``iri`` (kind 'iri', value compared case-sensitively)."""
    return (term["kind"] == F.lit("iri")) & (term["value"] == F.lit(iri))


def is_rdf_type_exact(predicate: Column) -> Column:
    """Node-equality type test: the predicate is the rdf:type IRI term."""
    return is_exact_iri(predicate, RDF_TYPE)


def is_rdf_type_loose(predicate: Column) -> Column:
    """Label type test: the predicate's value equals rdf:type ignoring ASCII case, any kind.

    This is the test the class profile uses; it also accepts spellings like '#TYPE'.
    """
    return F.lower(predicate["value"]) == F.lit(RDF_TYPE)


def is_node(term: Column) -> Column:
    """IRIs and blank nodes: the terms that can be linked."""
    return term["kind"].isin("iri", "bnode")


def term_sort_key(term: Column) -> list[Column]:
    """Total order on terms: value, kind, lang, datatype ascending, nulls first."""
    return [
        term["value"].asc_nulls_first(),
        term["kind"].asc_nulls_first(),
        term["lang"].asc_nulls_first(),
        term["datatype"].asc_nulls_first(),
    ]


def iri_host(iri: Column) -> Column:
    """Host of an IRI: between the first '://' and the next '/', '?', '#' or end, lower-cased,
    without user info or port."""
    authority = F.regexp_extract(iri, r"(?s)^.*?://([^/?#]*)", 1)
    no_user = F.substring_index(authority, "@", -1)
    host = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.when(F.contains(iri, F.lit("://")), F.lower(host))


def is_web_iri(iri: Column) -> Column:
    return iri.startswith("http://") | iri.startswith("https://")


# --- Serialisation -----------------------------------------------------------------------


def escape_literal(text: Column) -> Column:
    """Escape backslash, quote, line feed, carriage return and tab, in that order."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    return F.replace(out, F.lit("\t"), F.lit("\\t"))


def term_to_nquads(term: Column) -> Column:
    """Write a term in N-Quads syntax: <iri>, _:label or "text"@lang / "text"^^<dt>."""
    lit = F.concat(
        F.lit('"'),
        escape_literal(term["value"]),
        F.lit('"'),
        F.when(term["lang"].isNotNull(), F.concat(F.lit("@"), term["lang"]))
        .when(term["datatype"].isNotNull(), F.concat(F.lit("^^<"), term["datatype"], F.lit(">")))
        .otherwise(F.lit("")),
    )
    return (
        F.when(term["kind"] == "iri", F.concat(F.lit("<"), term["value"], F.lit(">")))
        .when(term["kind"] == "bnode", F.concat(F.lit("_:"), term["value"]))
        .otherwise(lit)
    )


def text_id(text: Column) -> Column:
    """Stable document id: lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def scoped_blank_node(term: Column, graph: Column) -> Column:
    """``term`` with a label of its own for each graph, if it is a blank node; else unchanged.

    The new label is ``b`` and, joined by dots, the old label and the fields of ``graph`` in URL-safe
    base64, where a missing field is ``-``. So it can be decoded, is a valid label in N-Quads, and is
    equal for equal labels of equal graphs only, whichever load they come from.
    """

    def written(text: Column) -> Column:
        coded = F.translate(F.base64(F.encode(text, "UTF-8")), "+/=\r\n", "-_")
        # An empty text ends in no digits, and a label must not end in a dot.
        return F.coalesce(F.concat(coded, F.lit("_")), F.lit("-"))

    fields = [written(text) for text in (term["value"], *(graph[f] for f in TERM.names))]
    label = F.concat(F.lit("b"), F.concat_ws(".", *fields))
    return F.when(term["kind"] == "bnode", term.withField("value", label)).otherwise(term)
