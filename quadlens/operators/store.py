"""Operations on the quad store as a whole: duplicates, set semantics, triple views, mirrored
graphs and a dictionary encoding of terms.

Two quads are the same when all four terms are equal as whole structs (null graph equal to
null graph).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlens.operators.ingest import QUAD_COLUMNS

# Terms are spread over this many id blocks; each block numbers its terms densely.
DICTIONARY_BLOCKS = 4096
_BLOCK_SHIFT = 40


def duplicate_statements(quads: DataFrame) -> DataFrame:
    """Quads stored more than once, with their number of rows."""
    return (
        quads.groupBy(*QUAD_COLUMNS)
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= 2)
    )


def distinct_quads(quads: DataFrame) -> DataFrame:
    """The quad bag as a set."""
    return quads.select(*QUAD_COLUMNS).distinct()


def subject_object_pairs(quads: DataFrame) -> DataFrame:
    """Distinct (subject, object) pairs across predicates and graphs, with their quad count."""
    return quads.groupBy("subject", "object").agg(F.count("*").alias("n_quads"))


def cross_graph_statements(quads: DataFrame) -> DataFrame:
    """Triples asserted by two or more distinct non-null graphs."""
    return (
        quads.where(F.col("graph").isNotNull())
        .groupBy("subject", "predicate", "object")
        .agg(F.count_distinct("graph").alias("n_graphs"))
        .where(F.col("n_graphs") >= 2)
    )


def _positions(quads: DataFrame) -> DataFrame:
    return quads.select(
        F.explode(F.array(*[F.col(c) for c in QUAD_COLUMNS])).alias("term")
    ).where(F.col("term").isNotNull())


def term_dictionary(quads: DataFrame, blocks: int = DICTIONARY_BLOCKS) -> DataFrame:
    """Every distinct term with a unique 64-bit id and its number of occurrences.

    A term's id is its block (a hash of the term) shifted left by 40 bits plus its rank within
    the block in term order, so ids are unique, stable across re-execution and assigned in
    parallel over ``blocks`` tasks.
    """
    counted = _positions(quads).groupBy("term").agg(F.count("*").alias("n_occurrences"))
    t = F.col("term")
    block = F.pmod(F.xxhash64(t["kind"], t["value"], t["lang"], t["datatype"]), F.lit(blocks))
    w = Window.partitionBy("block").orderBy(
        t["value"].asc_nulls_first(),
        t["kind"].asc_nulls_first(),
        t["lang"].asc_nulls_first(),
        t["datatype"].asc_nulls_first(),
    )
    ranked = counted.withColumn("block", block).withColumn("r", F.row_number().over(w))
    return ranked.select(
        "term",
        (F.shiftleft(F.col("block").cast("bigint"), _BLOCK_SHIFT) + F.col("r") - 1).alias(
            "term_id"
        ),
        "n_occurrences",
    )


def encode_quads(quads: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The quads with each term replaced by its id; a null graph gives a null id."""
    ids = dictionary.select("term", "term_id")
    out = quads.select(*QUAD_COLUMNS)
    for c in QUAD_COLUMNS:
        how = "left" if c == "graph" else "inner"
        out = out.join(
            ids.withColumnRenamed("term", c).withColumnRenamed("term_id", f"{c}_id"),
            c,
            how,
        ).drop(c)
    return out.select(*[f"{c}_id" for c in QUAD_COLUMNS])


def decode_quads(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Inverse of ``encode_quads``."""
    ids = dictionary.select("term", "term_id")
    out = encoded
    for c in QUAD_COLUMNS:
        how = "left" if c == "graph" else "inner"
        out = out.join(
            ids.withColumnRenamed("term", c).withColumnRenamed("term_id", f"{c}_id"),
            f"{c}_id",
            how,
        ).drop(f"{c}_id")
    return out.select(*QUAD_COLUMNS)


def _term_order_key(term: str) -> Column:
    """A struct whose ordering is value, kind, lang, datatype (nulls first), carrying the term."""
    t = F.col(term)
    return F.struct(
        t["value"].alias("v"), t["kind"].alias("k"), t["lang"].alias("l"),
        t["datatype"].alias("d"), t.alias("t"),
    )


def identical_graphs(quads: DataFrame) -> DataFrame:
    """Named graphs whose sets of distinct triples are identical: mirrored documents.

    One row per graph that has at least one identical twin: ``graph``, ``mirror_of`` (the
    group's smallest graph by value, then kind), ``n_triples`` and ``n_graphs`` (group size).

    Each graph's triple set gets an order-independent fingerprint: its size and two sums of
    64-bit triple hashes. Graphs sharing a fingerprint are candidates; each candidate is then
    checked exactly against the group's smallest graph alone, triple by triple, so no pairs
    are formed inside a group and a hash collision cannot produce a wrong row.
    """
    triples = (
        quads.where(F.col("graph").isNotNull())
        .select("graph", "subject", "predicate", "object")
        .distinct()
    )
    wide = "decimal(38,0)"
    h1 = F.xxhash64("subject", "predicate", "object").cast(wide)
    h2 = F.xxhash64(F.lit("second"), "subject", "predicate", "object").cast(wide)
    prints = triples.groupBy("graph").agg(
        F.count("*").alias("n_triples"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")
    )
    fingerprint = ["n_triples", "s1", "s2"]
    groups = (
        prints.groupBy(*fingerprint)
        .agg(F.min(_term_order_key("graph"))["t"].alias("mirror_of"), F.count("*").alias("n"))
        .where(F.col("n") >= 2)
    )
    members = prints.join(groups, fingerprint).select("graph", "mirror_of", "n_triples")
    # Every triple of a member must occur in the group's smallest graph; sizes are equal, so
    # containment means the sets are equal.
    member_triples = triples.join(members.select("graph", "mirror_of"), "graph")
    base = triples.select(
        F.col("graph").alias("mirror_of"), "subject", "predicate", "object"
    )
    matched = (
        member_triples.join(base, ["mirror_of", "subject", "predicate", "object"], "left_semi")
        .groupBy("graph")
        .agg(F.count("*").alias("n_matched"))
    )
    verified = members.join(matched, "graph").where(F.col("n_matched") == F.col("n_triples"))
    sizes = verified.groupBy("mirror_of").agg(F.count("*").alias("n_graphs"))
    return (
        verified.join(sizes, "mirror_of")
        .where(F.col("n_graphs") >= 2)
        .select("graph", "mirror_of", "n_triples", "n_graphs")
    )
