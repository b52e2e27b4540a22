"""One identifier per thing: merging resources declared identical, and keeping apart blank nodes
that only share a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.functions.terms import OWL_SAME_AS, is_exact_iri, is_node, scoped_blank_node
from quadlens.operators.components import splittable
from quadlens.operators.links import sameas_clusters


def scope_blank_nodes(quads: DataFrame) -> DataFrame:
    """The same quads with blank nodes renamed so that no two graphs share one.

    N-Quads scopes labels to one document; a joined dump would merge equal labels of different
    documents. Repeats, other terms, graphs and other columns stay as they are.
    """
    terms = ("subject", "predicate", "object")
    return quads.withColumns({c: scoped_blank_node(F.col(c), F.col("graph")) for c in terms})


def _renamed(statements: DataFrame, position: str, names: DataFrame) -> DataFrame:
    """``statements`` with the term at ``position`` replaced by its name in ``names``, if any.

    ``names`` has one row per term, so a hot term's statements can be split over tasks.
    """
    known = splittable(names.withColumnRenamed("node", position))
    return statements.join(known, position, "left").withColumn(
        position, F.coalesce("cluster", position)
    ).drop("cluster")


def consolidated_quads(quads: DataFrame) -> DataFrame:
    """Distinct quads with each owl:sameAs cluster under one identifier.

    Returns ``subject, predicate, object, graph`` and ``source``, the subject as it was stated. sameAs
    links between nodes only define clusters (see ``links.sameas_clusters``) and are left out.
    """
    same = (
        is_exact_iri(F.col("predicate"), OWL_SAME_AS)
        & is_node(F.col("subject"))
        & is_node(F.col("object"))
    )
    clusters = sameas_clusters(quads)
    names = clusters.where(F.col("node") != F.col("cluster")).select("node", "cluster")
    # Repeats go before the joins; literals can't be in a cluster and stay out of the second one.
    stated = (
        quads.where(~same)
        .select("subject", "predicate", "object", "graph")
        .distinct()
        .withColumn("source", F.col("subject"))
    )
    stated = _renamed(stated, "subject", names)
    to_nodes = _renamed(stated.where(is_node(F.col("object"))), "object", names)
    return to_nodes.unionByName(stated.where(~is_node(F.col("object"))))


def consolidate_entities(quads: DataFrame) -> DataFrame:
    """Distinct triples with each owl:sameAs cluster under one identifier.

    Returns ``subject, predicate, object, n_graphs, n_sources``: in how many distinct graphs a triple
    is stated (the default graph is none), and of how many distinct original subjects.
    """
    return (
        consolidated_quads(quads)
        .groupBy("subject", "predicate", "object")
        .agg(F.count_distinct("graph").alias("n_graphs"), F.count_distinct("source").alias("n_sources"))
    )
