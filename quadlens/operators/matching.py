"""Resources that describe the same thing, found by what is stated about them.

A fact is a predicate with its object, literals in one letter case. Two resources that share a fact by chance
are the likelier the more resources have it, so a shared fact is evidence of log2(resources / resources with
the fact) bits. With b bits of shared evidence, a resource has resources * 2^-b partners by chance.

Pairs are looked for in groups that share facts, never among all resources. A small group is compared
in full. A larger one shares a common fact, such as a class, and is divided by a second fact that its members
share, then by a third, until its parts are small or the shared facts are evidence enough. A pair that shares
nothing further when its group is divided lacks evidence, so none is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlens.functions.terms import TERM, is_node
from quadlens.operators.components import splittable
from quadlens.operators.links import same_as_pairs
from quadlens.sources.storage import cut_lineage

# Bits of evidence beyond those that leave one partner by chance: 7 leave 1/128.
SPARE_BITS = 7.0
# Least share of the evidence about the lesser-known resource that both must have.
MIN_AGREEMENT = 0.5
# Groups of up to this size are compared in full.
SMALL_GROUP = 32


def _fact_id() -> Column:
    """Equal for equal predicates and objects; literals match in any letter case."""
    value = F.col("object.value")
    # Upper case, not lower: a German sharp s then equals the double S that capitals make of it.
    folded = F.when(is_node(F.col("object")), value).otherwise(F.upper(value))
    fields = [folded.alias("value"), *(F.col(f"object.{f}").alias(f) for f in TERM.names if f != "value")]
    return F.md5(F.to_json(F.struct("predicate", F.struct(*fields).alias("object"))))


def _pairs_within(groups: DataFrame) -> DataFrame:
    """Entries of the same group, paired once each as ``a < b``."""
    other = groups.select("group", F.col("resource").alias("b"))
    one = groups.select("group", F.col("resource").alias("a"))
    return one.join(other, "group").where("a < b").select("a", "b")


def _candidates(facts: DataFrame, enough: float, small_group: int) -> DataFrame:
    """Distinct pairs ``a, b`` among which are all that share ``enough`` bits.

    ``facts`` holds ``resource, fact, n, bits`` for shared facts. A group is divided by facts more common
    than those it shares already, so each set of facts makes one group.
    """
    place = F.struct("n", "fact")
    facts = facts.select("resource", "fact", place.alias("place"), "bits")
    groups = cut_lineage(facts.select(F.col("fact").alias("group"), "resource", "place", "bits"))
    found = []
    while True:
        sizes = groups.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
        sized = cut_lineage(groups.join(splittable(sizes), "group"))
        done = (F.col("size") <= small_group) | (F.col("bits") >= enough)
        found.append(_pairs_within(sized.where(done)))
        large = sized.where(~done)
        if large.isEmpty():
            break
        more = facts.withColumnsRenamed({"place": "next", "bits": "more"})
        groups = cut_lineage(
            large.join(more, "resource")
            .where(F.col("next") > F.col("place"))
            .select(
                F.md5(F.concat("group", "fact")).alias("group"), "resource",
                F.col("next").alias("place"), (F.col("bits") + F.col("more")).alias("bits"),
            )
        )
    pairs = found[0]
    for some in found[1:]:
        pairs = pairs.unionByName(some)
    return pairs.distinct()


def same_resources(
    quads: DataFrame,
    spare_bits: float = SPARE_BITS,
    min_agreement: float = MIN_AGREEMENT,
    small_group: int = SMALL_GROUP,
) -> DataFrame:
    """Pairs of IRI subjects that are the same by what is stated: ``resource_a, resource_b, score``.

    A pair needs shared evidence that leaves fewer than 2^-``spare_bits`` partners by chance, and
    ``min_agreement`` of all evidence about the lesser-known of the two. The score is that share, less what
    chance explains. Pairs that an owl:sameAs statement links already are left out.

    Resources about which exactly the same is stated are linked to the first of them, which alone is
    compared with others: owl:sameAs is transitive. Repeated quads and graphs change nothing. Blank nodes are
    told apart by label; see ``entities.scope_blank_nodes`` for dumps that reuse labels.
    """
    about = quads.where((F.col("subject.kind") == "iri") & F.col("subject.value").isNotNull())
    facts = about.select(F.col("subject.value").alias("resource"), _fact_id().alias("fact"))
    facts = cut_lineage(facts.distinct())
    total = facts.select("resource").distinct().count()
    enough = math.log2(max(total, 1)) + spare_bits
    common = facts.groupBy("fact").agg(F.count("*").alias("n"))
    bits = F.log2(F.lit(float(total)) / F.col("n"))
    weighed = cut_lineage(facts.join(splittable(common), "fact").withColumn("bits", bits))
    # The set of facts of a resource is summed up in constant memory, however many it has.
    resources = weighed.groupBy("resource").agg(
        F.struct(
            F.bit_xor(F.xxhash64("fact")), F.bit_xor(F.xxhash64(F.lit("second"), "fact")), F.count("*")
        ).alias("facts"),
        F.count("*").alias("n_facts"),
        F.sum("bits").alias("known"),
    )
    resources = cut_lineage(resources)
    first = resources.groupBy("facts").agg(F.min("resource").alias("first"))
    named = cut_lineage(resources.join(splittable(first), "facts"))
    alike = named.where("resource != first").select(
        F.col("first").alias("a"), F.col("resource").alias("b"), F.col("known").alias("shared"), "known"
    )

    firsts = named.where("resource = first").select("resource", "n_facts", "known")
    shared_facts = cut_lineage(
        weighed.where("n > 1").join(firsts.select("resource"), "resource", "left_semi")
    )
    pairs = _candidates(shared_facts, enough, small_group)
    for end in ("a", "b"):
        size = firsts.select(
            F.col("resource").alias(end),
            F.struct("n_facts", "resource").alias(f"{end}_size"),
            F.col("known").alias(f"{end}_known"),
        )
        pairs = pairs.join(splittable(size), end)
    # The facts of the resource with fewer of them are looked up among those of the other.
    sized = pairs.select(
        "a", "b", F.least("a_known", "b_known").alias("known"),
        F.least("a_size", "b_size")["resource"].alias("resource"),
        F.greatest("a_size", "b_size")["resource"].alias("other"),
    )
    held = shared_facts.select("resource", "fact", "bits")
    other = shared_facts.select(F.col("resource").alias("other"), "fact")
    compared = (
        sized.join(held, "resource")
        .join(other, ["other", "fact"])
        .groupBy("a", "b", "known")
        .agg(F.sum("bits").alias("shared"))
    )
    agreement = F.least(F.lit(1.0), F.col("shared") / F.col("known"))
    judged = compared.unionByName(alike).where((F.col("shared") >= enough) & (agreement >= min_agreement))
    linked = same_as_pairs(quads).where("a.kind = 'iri' and b.kind = 'iri'")
    ends = ("a.value", "b.value")
    linked = linked.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    by_chance = F.lit(float(total)) * F.pow(F.lit(2.0), -F.col("shared"))
    return judged.join(linked.distinct(), ["a", "b"], "left_anti").select(
        F.col("a").alias("resource_a"),
        F.col("b").alias("resource_b"),
        (agreement * (1 - by_chance)).alias("score"),
    )
