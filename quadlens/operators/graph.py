"""Graph profile: type statements, the class-to-predicate profile and distinct counts.

Two type tests exist on purpose. The distinct class count uses node equality with the rdf:type
IRI (``exact``); the class profile compares the predicate's value with rdf:type ignoring ASCII
case, whatever its kind (``loose``), so spellings like '#TYPE' count there but not in the other.

Terms are joined and grouped as whole structs, so two terms are equal only when kind, value,
lang and datatype all agree (null equal to null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.functions.terms import is_rdf_type_exact, is_rdf_type_loose

# Rows produced per task when a counted pair is expanded back into a bag of rows.
EXPANSION_CHUNK = 1 << 16


def type_objects(quads: DataFrame) -> DataFrame:
    """Objects of quads whose predicate is exactly the rdf:type IRI term, repeats kept."""
    return quads.where(is_rdf_type_exact(F.col("predicate"))).select(F.col("object").alias("class"))


def subject_types(quads: DataFrame) -> DataFrame:
    """Subject and class of every type quad under the case-insensitive test, repeats kept."""
    return quads.where(is_rdf_type_loose(F.col("predicate"))).select(
        "subject", F.col("object").alias("class")
    )


def subject_predicates(quads: DataFrame) -> DataFrame:
    """Subject and predicate of every quad that is not a type quad, repeats kept."""
    return quads.where(~is_rdf_type_loose(F.col("predicate"))).select("subject", "predicate")


def _class_predicate_pairs(quads: DataFrame) -> DataFrame:
    """Per (subject, class, predicate): the number of type-quad x property-quad pairs.

    Both sides are counted per subject before the join, so a subject with t type quads and p
    property quads sends (distinct classes + distinct predicates) rows through the shuffle
    instead of t x p; the product of the two counts restores the pair count exactly.
    """
    types = subject_types(quads).groupBy("subject", "class").agg(F.count("*").alias("t"))
    props = (
        subject_predicates(quads).groupBy("subject", "predicate").agg(F.count("*").alias("p"))
    )
    return types.join(props, "subject").select(
        "subject", "class", "predicate", (F.col("t") * F.col("p")).alias("n")
    )


def predicates_by_type(quads: DataFrame) -> DataFrame:
    """Class profile: per (class, predicate) the number of type x property pairs of the same
    subject, across graphs. Classes whose instances have no property quad are absent."""
    return (
        _class_predicate_pairs(quads)
        .groupBy("class", "predicate")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def expand_counts(counted: DataFrame, count_col: str = "n") -> DataFrame:
    """Turn rows carrying a count into that many copies, without the count column.

    Counts are cut into chunks of ``EXPANSION_CHUNK`` rows and the chunks are dealt round-robin
    over tasks before expansion, so one huge count never lands on a single task.
    """
    keys = [c for c in counted.columns if c != count_col]
    n = F.col(count_col)
    chunked = counted.select(
        *keys,
        n,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / EXPANSION_CHUNK)))
        .alias("_chunk"),
    )
    spread = chunked.repartition(
        int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    size = F.least(F.lit(EXPANSION_CHUNK).cast("bigint"), n - F.col("_chunk") * EXPANSION_CHUNK)
    return spread.select(
        *keys, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_copy")
    ).drop("_copy")


def type_predicate_join(quads: DataFrame) -> DataFrame:
    """Every (class, predicate) pairing of a subject's type quads with its property quads,
    as a bag: a subject with t type quads and p property quads gives t x p rows."""
    return expand_counts(_class_predicate_pairs(quads).drop("subject"))


def predicate_runs_by_type(quads: DataFrame) -> DataFrame:
    """Per class, its distinct predicates in order, each with how often instances use it.

    States the same bag as ``predicate_bags_by_type`` in a size that only the vocabulary bounds.
    ``runs`` is sorted by the predicate's value, kind, lang and datatype, nulls first.
    """
    entry = F.struct(
        F.col("predicate.value").alias("value"),
        F.col("predicate.kind").alias("kind"),
        F.col("predicate.lang").alias("lang"),
        F.col("predicate.datatype").alias("datatype"),
        F.col("n"),
    )
    return predicates_by_type(quads).groupBy("class").agg(
        F.sort_array(F.collect_list(entry)).alias("runs")
    )


def predicate_bags_by_type(quads: DataFrame) -> DataFrame:
    """Grouped class profile: per class, the bag of predicates its instances use.

    Repeats each entry of ``predicate_runs_by_type`` n times, so a class's array grows with its
    instances.
    """

    def repeat(e):
        term = F.struct(
            e["kind"].alias("kind"),
            e["value"].alias("value"),
            e["lang"].alias("lang"),
            e["datatype"].alias("datatype"),
        )
        return F.array_repeat(term, e["n"].cast("int"))

    return predicate_runs_by_type(quads).select(
        "class", F.flatten(F.transform("runs", repeat)).alias("predicates")
    )


def distinct_predicate_count(quads: DataFrame) -> DataFrame:
    """Number of distinct predicate terms, rdf:type included."""
    return quads.agg(F.count_distinct("predicate").cast("bigint").alias("n_predicates"))


def distinct_type_count(quads: DataFrame) -> DataFrame:
    """Number of distinct classes under the exact rdf:type test."""
    return type_objects(quads).agg(F.count_distinct("class").cast("bigint").alias("n_types"))
