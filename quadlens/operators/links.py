"""The resource link graph and the vocabulary-driven graph jobs: owl:sameAs clusters, weakly
connected components, PageRank and rdfs:subClassOf type inference.

Nodes are IRIs and blank nodes, compared as whole terms. Links are property quads (not type
quads under the case-insensitive test) between two nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.functions.terms import (
    OWL_SAME_AS,
    RDF_TYPE,
    RDFS_SUBCLASS_OF,
    is_exact_iri,
    is_node,
    is_rdf_type_loose,
)
from quadlens.operators import components
from quadlens.sources.storage import cut_lineage


def same_as_pairs(quads: DataFrame) -> DataFrame:
    """The distinct pairs of nodes that owl:sameAs statements declare identical: ``a, b``."""
    return (
        quads.where(
            is_exact_iri(F.col("predicate"), OWL_SAME_AS)
            & is_node(F.col("subject"))
            & is_node(F.col("object"))
        )
        .select(F.col("subject").alias("a"), F.col("object").alias("b"))
        .distinct()
    )


def sameas_clusters(quads: DataFrame) -> DataFrame:
    """Nodes joined into clusters by owl:sameAs, transitively, ignoring direction and graphs:
    ``node, cluster`` (member with the smallest value, then kind), ``size``."""
    result = components.term_components(cut_lineage(same_as_pairs(quads)))
    return result.select("node", F.col("component").alias("cluster"), "size")


def _links(quads: DataFrame) -> DataFrame:
    return quads.where(
        is_node(F.col("subject"))
        & is_node(F.col("object"))
        & ~is_rdf_type_loose(F.col("predicate"))
    ).select(F.col("subject").alias("a"), F.col("object").alias("b"))


def link_components(quads: DataFrame) -> DataFrame:
    """Weakly connected components of the link graph: ``node, component, size``."""
    return components.term_components(cut_lineage(_links(quads).distinct()))


def resource_pagerank(quads: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of nodes over distinct directed links (self-links kept): ``node, rank``."""
    pairs = cut_lineage(_links(quads).distinct())
    terms = pairs.select(F.col("a").alias("term")).unionByName(
        pairs.select(F.col("b").alias("term"))
    )
    ids = cut_lineage(components.number_terms(terms))
    edges = pairs.join(ids.select(F.col("term").alias("a"), F.col("id").alias("src")), "a").join(
        ids.select(F.col("term").alias("b"), F.col("id").alias("dst")), "b"
    )
    ranks = components.pagerank(edges.select("src", "dst"), damping=damping)
    return ranks.join(ids, ranks["node"] == ids["id"]).select(
        F.col("term").alias("node"), "rank"
    )


def subclass_inferred_types(quads: DataFrame) -> DataFrame:
    """Every (subject, class) where the class is a stated class of the subject or reachable
    from one by rdfs:subClassOf edges; ``asserted`` marks stated pairs. Cycles are allowed.

    The class hierarchy is closed on its own first (it grows with the vocabulary, not with the
    instance data), then joined once with the stated types.
    """
    p = F.col("predicate")
    relevant = cut_lineage(
        quads.where(is_exact_iri(p, RDFS_SUBCLASS_OF) | is_exact_iri(p, RDF_TYPE)).select(
            "subject", "object", is_exact_iri(p, RDF_TYPE).alias("is_type")
        ).distinct()
    )
    stated = relevant.where(F.col("is_type")).select(
        "subject", F.col("object").alias("class")
    )
    hierarchy = relevant.where(~F.col("is_type")).select(
        F.col("subject").alias("src"), F.col("object").alias("dst")
    )
    closure = components.transitive_closure(hierarchy)
    inferred = stated.join(closure, stated["class"] == closure["src"]).select(
        "subject", F.col("dst").alias("class")
    )
    return (
        stated.withColumn("a", F.lit(1))
        .unionByName(inferred.withColumn("a", F.lit(0)))
        .groupBy("subject", "class")
        .agg((F.max("a") == 1).alias("asserted"))
    )
