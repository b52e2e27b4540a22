"""Which of several conflicting values to trust, by how reliable their sources prove.

Sources and values are weighed in turns: a value is as credible as the sources that state it, and a
source is as trustworthy as the values it states. What a turn computes for a value depends only on
two sets of sources: those that state the value, and those that state any value of the same property.
Most values share these sets with many others, so the turns run over distinct pairs of sets with
their counts, whose number hardly grows with the crawl, and the values themselves are read only before
the first turn and after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadlens.functions.terms import is_web_iri, iri_host
from quadlens.operators.components import splittable
from quadlens.sources.storage import cut_lineage

ROUNDS = 10
PROPERTY = ["subject", "predicate"]
VALUE = [*PROPERTY, "object"]


def host_claims(quads: DataFrame) -> DataFrame:
    """Distinct ``subject, predicate, object, source``, the source being the host of the graph.

    Quads whose graph is no web address have no source and are left out.
    """
    graph = F.col("graph")
    on_web = quads.where((graph["kind"] == "iri") & is_web_iri(graph["value"]))
    claims = on_web.select(*VALUE, iri_host(graph["value"]).alias("source"))
    # All claims on a property lie together from here on, so that weighing them moves no row again.
    return claims.repartition(*PROPERTY).distinct()


def _set_id(group: WindowSpec, counted: Column) -> Column:
    """An id for the set of sources in the ``counted`` rows of a group: 128 bits of checksum.

    Each source must be counted once. Their order doesn't matter, and no row holds the set itself.
    """
    first, second = F.xxhash64("source"), F.xxhash64(F.lit("second"), "source")
    return F.struct(
        F.bit_xor(F.when(counted, first)).over(group).alias("a"),
        F.bit_xor(F.when(counted, second)).over(group).alias("b"),
    )


def _with_sets(claims: DataFrame) -> DataFrame:
    """Claims with the ids of two sets: the sources ``stating`` the value and those ``speaking`` of its
    property. ``nth`` numbers the claims on a value, of which there are ``n_sources``.

    The first window is over the property, and the others group by at least its columns, so the claims
    are shuffled once at most.
    """
    property_, value = Window.partitionBy(*PROPERTY), Window.partitionBy(*VALUE)
    return (
        claims.withColumn("rank", F.rank().over(property_.orderBy("source")))
        .withColumn("row", F.row_number().over(property_.orderBy("source")))
        .withColumn("speaking", _set_id(property_, F.col("rank") == F.col("row")))
        .withColumn("stating", _set_id(value, F.lit(True)))
        .withColumn("n_sources", F.count(F.lit(1)).over(value))
        .withColumn("nth", F.row_number().over(value.orderBy("source")))
        .drop("rank", "row")
    )


def weigh_claims(claims: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """The credibility of each value, and the trust in each source.

    ``claims`` holds distinct ``subject, predicate, object, source`` rows. Every source starts with
    trust 1. In each round the confidence of a value becomes the summed trust of the sources that
    state it, divided by that of all sources with any value for its subject and predicate; then the
    trust of a source becomes the mean confidence of its claims.

    Returns ``subject, predicate, object, n_sources, confidence`` and ``source, n_claims, trust``.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    claims = cut_lineage(_with_sets(claims.select(*VALUE, "source")))
    values = claims.where(F.col("nth") == 1).drop("source", "nth")
    members = cut_lineage(
        claims.select(F.col("stating").alias("set"), "source")
        .union(claims.select("speaking", "source"))
        .distinct()
    )
    pairs = cut_lineage(values.groupBy("stating", "speaking").agg(F.count("*").alias("n")))
    stated = pairs.groupBy(F.col("stating").alias("set")).agg(F.sum("n").alias("n"))
    sources = cut_lineage(
        members.join(splittable(stated), "set").groupBy("source").agg(F.sum("n").alias("n_claims"))
    )

    trust = sources.withColumn("trust", F.lit(1.0))
    for _ in range(rounds):
        trusted = members.join(splittable(trust), "source")
        weights = cut_lineage(trusted.groupBy("set").agg(F.sum("trust").alias("weight")))
        confidence = F.col("stating_weight") / F.col("speaking_weight")
        weighed = cut_lineage(
            pairs.join(_named(weights, "stating"), "stating")
            .join(_named(weights, "speaking"), "speaking")
            .select("stating", "speaking", "n", confidence.alias("confidence"))
        )
        earned = weighed.groupBy(F.col("stating").alias("set")).agg(
            F.sum(F.col("n") * F.col("confidence")).alias("earned")
        )
        earned = members.join(splittable(earned), "set")
        earned = earned.groupBy("source").agg(F.sum("earned").alias("earned"))
        trust = cut_lineage(
            sources.join(earned, "source").select(
                "source", "n_claims", (F.col("earned") / F.col("n_claims")).alias("trust")
            )
        )
    credible = values.join(splittable(weighed.drop("n")), ["stating", "speaking"])
    return credible.select(*VALUE, "n_sources", "confidence"), trust


def _named(weights: DataFrame, role: str) -> DataFrame:
    return splittable(weights.select(F.col("set").alias(role), F.col("weight").alias(f"{role}_weight")))
