"""Sinks: keyed counts as text, token lists, TF vectors, N-Quads text and dump samples.

Each sink writes a new version under its output root and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.functions.terms import term_to_nquads
from quadlens.sources.storage import write_version

TOKENS_SCHEMA = "text_id string, tokens array<string>"
VECTORS_SCHEMA = "text_id string, size int, indices array<int>, values array<double>"


def write_counts(counts: DataFrame, root: str, key: str = "key", n: str = "n") -> DataFrame:
    """Write ``key count`` text lines (null key as 'null') and read them back as ``key, n``.

    Keys may hold spaces, so a line splits at its last space. Keys holding line breaks do not
    survive a text round trip.
    """
    lines = counts.select(
        F.concat(F.coalesce(F.col(key).cast("string"), F.lit("null")), F.lit(" "),
                 F.col(n).cast("string")).alias("value")
    )
    path = write_version(lines, root, "text")
    back = counts.sparkSession.read.schema("value string").text(path)
    cut = F.length("value") - F.length(F.substring_index("value", " ", -1))
    return back.select(
        F.substring(F.col("value"), F.lit(1), cut - 1).alias("key"),
        F.substring_index("value", " ", -1).cast("bigint").alias("n"),
    )


def write_tokens(tokens: DataFrame, root: str) -> DataFrame:
    """Save ``text_id, tokens`` as parquet; return them read back."""
    path = write_version(tokens.select("text_id", "tokens"), root)
    return tokens.sparkSession.read.schema(TOKENS_SCHEMA).parquet(path)


def write_tf_vectors(vectors: DataFrame, root: str) -> DataFrame:
    """Save ``text_id, size, indices, values`` as parquet; return them read back."""
    path = write_version(vectors.select("text_id", "size", "indices", "values"), root)
    return vectors.sparkSession.read.schema(VECTORS_SCHEMA).parquet(path)


def nquads_lines(quads: DataFrame) -> DataFrame:
    """One N-Quads line per quad; a null graph gives a line without graph label."""
    parts = F.concat_ws(
        " ",
        term_to_nquads(F.col("subject")),
        term_to_nquads(F.col("predicate")),
        term_to_nquads(F.col("object")),
        F.when(F.col("graph").isNotNull(), term_to_nquads(F.col("graph"))),
    )
    return quads.select(F.concat(parts, F.lit(" .")).alias("line"))


def export_nquads(quads: DataFrame, root: str) -> DataFrame:
    """Write gzip-compressed N-Quads text files; return the lines read back."""
    path = write_version(
        nquads_lines(quads).select(F.col("line").alias("value")), root, "text", compression="gzip"
    )
    return quads.sparkSession.read.schema("value string").text(path).select(
        F.col("value").alias("line")
    )
