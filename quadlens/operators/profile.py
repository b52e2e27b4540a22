"""Store-wide statistics: subjects, classes, predicates, graphs, namespaces and hubs.

All counts are exact and over the bag of quads (repeats count) unless a statistic says
distinct. Hot keys (a hub subject, rdf:type, an aggregator graph) are handled by partial
aggregation before every shuffle; no step gathers a key's raw rows into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlens.functions.terms import (
    RDFS_LABEL,
    is_exact_iri,
    is_node,
    is_rdf_type_exact,
    is_rdf_type_loose,
    iri_host,
    is_web_iri,
    term_sort_key,
)
from quadlens.operators.components import splittable
from quadlens.operators.graph import subject_predicates, subject_types
from quadlens.operators.literals import top_k

# Upper bound on rows of a lookup table that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def untyped_subjects(quads: DataFrame) -> DataFrame:
    """Subjects with quads but no type quad (case-insensitive test), with their quad count."""
    per = quads.groupBy("subject").agg(
        F.count("*").alias("n_quads"),
        F.count_if(is_rdf_type_loose(F.col("predicate"))).alias("n_type"),
    )
    return per.where(F.col("n_type") == 0).select("subject", "n_quads")


def _subject_classes(quads: DataFrame) -> DataFrame:
    return subject_types(quads).distinct()


def multi_typed_subjects(quads: DataFrame) -> DataFrame:
    """Subjects typed with at least two distinct class terms, with the sorted class values."""
    return (
        _subject_classes(quads)
        .groupBy("subject")
        .agg(
            F.count("*").alias("n_classes"),
            F.sort_array(F.collect_set(F.col("class.value"))).alias("classes"),
        )
        .where(F.col("n_classes") >= 2)
    )


def class_link_graph(quads: DataFrame) -> DataFrame:
    """Which classes link to which, through which predicate: ``source_class, predicate,
    target_class, n_links``.

    Links are distinct triples between nodes that are no type statements. A link counts for each
    class of its subject with each class of its object; a node without types has the class null.

    Links are counted per set of classes at either end first. Classes are only expanded at the end,
    over distinct pairs of sets, so that a link with several classes is never multiplied.
    """
    sets = (
        _subject_classes(quads)
        .groupBy("subject")
        .agg(F.sort_array(F.collect_list("class")).alias("classes"))
    )
    links = (
        quads.where(~is_rdf_type_loose(F.col("predicate")) & is_node(F.col("object")))
        .select("subject", "predicate", "object")
        .distinct()
    )
    from_sets = (
        links.join(splittable(sets), "subject", "left")
        .groupBy(F.col("classes").alias("sources"), "predicate", "object")
        .agg(F.count("*").alias("n"))
    )
    between_sets = (
        from_sets.join(splittable(sets.withColumnRenamed("subject", "object")), "object", "left")
        .groupBy("sources", "predicate", F.col("classes").alias("targets"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        between_sets.select(F.explode_outer("sources").alias("source_class"), "predicate", "targets", "n")
        .select("source_class", "predicate", F.explode_outer("targets").alias("target_class"), "n")
        .groupBy("source_class", "predicate", "target_class")
        .agg(F.sum("n").alias("n_links"))
    )


def class_cooccurrence(quads: DataFrame) -> DataFrame:
    """Pairs of IRI classes sharing instances, with the number of shared subjects.

    Subjects are first grouped by their exact set of classes; pairs are then emitted once per
    distinct class set and weighted by its subject count, so the pair expansion grows with the
    number of distinct class combinations, not with the number of subjects.
    """
    typed = (
        subject_types(quads)
        .where(F.col("class.kind") == "iri")
        .select("subject", F.col("class.value").alias("c"))
        .distinct()
    )
    return _cooccurring_pairs(typed, "class_a", "class_b")


def _cooccurring_pairs(used: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """Unordered pairs of distinct ``c`` values held by the same ``subject``, with subject counts.

    ``used`` holds distinct ``subject, c`` rows. Subjects are grouped by their exact set first,
    and pairs are emitted once per distinct set, weighted by the number of subjects holding it.
    """
    sets = (
        used.groupBy("subject")
        .agg(F.sort_array(F.collect_list("c")).alias("cs"))
        .where(F.size("cs") >= 2)
        .groupBy("cs")
        .agg(F.count("*").alias("w"))
    )
    pairs = sets.select(
        F.posexplode("cs").alias("i", "a"), "cs", "w"
    ).select(
        "a", "w", F.explode(F.slice("cs", F.col("i") + 2, F.size("cs"))).alias("b")
    )
    return pairs.groupBy(F.col("a").alias(name_a), F.col("b").alias(name_b)).agg(
        F.sum("w").cast("bigint").alias("n_subjects")
    )


def predicate_cooccurrence(quads: DataFrame) -> DataFrame:
    """Pairs of IRI predicates of property quads used by the same subject, with how many
    subjects use both: which properties travel together, beyond single-class profiles."""
    used = (
        subject_predicates(quads)
        .where(F.col("predicate.kind") == "iri")
        .select("subject", F.col("predicate.value").alias("c"))
        .distinct()
    )
    return _cooccurring_pairs(used, "predicate_a", "predicate_b")


def type_predicate_variants(quads: DataFrame) -> DataFrame:
    """Predicates passing the case-insensitive type test that are not the rdf:type IRI term."""
    p = F.col("predicate")
    return (
        quads.where(is_rdf_type_loose(p) & ~is_rdf_type_exact(p))
        .groupBy("predicate")
        .agg(F.count("*").alias("n"))
    )


def predicate_usage(quads: DataFrame) -> DataFrame:
    """Per predicate: quads, distinct subjects, distinct non-null graphs, literal objects."""
    return quads.groupBy("predicate").agg(
        F.count("*").alias("n_quads"),
        F.count_distinct("subject").alias("n_subjects"),
        F.count_distinct("graph").alias("n_graphs"),
        F.count_if(F.col("object.kind") == "literal").alias("n_literals"),
    )


def predicate_object_kinds(quads: DataFrame) -> DataFrame:
    """Per predicate, object kind and literal datatype: quads, distinct objects, and the share
    of the predicate's quads, to find predicates whose sources disagree on what they point at.

    The share is taken over the aggregated rows (a handful per predicate), never over quads.
    """
    o = F.col("object")
    counted = quads.groupBy(
        "predicate",
        o["kind"].alias("object_kind"),
        F.when(o["kind"] == "literal", o["datatype"]).alias("datatype"),
    ).agg(F.count("*").alias("n_quads"), F.count_distinct("object").alias("n_objects"))
    per_predicate = Window.partitionBy("predicate")
    return counted.withColumn(
        "share", F.col("n_quads") / F.sum("n_quads").over(per_predicate)
    )


def shared_blank_nodes(quads: DataFrame) -> DataFrame:
    """Blank-node labels in subject or object position of two or more distinct graphs.

    N-Quads scopes a blank-node label to its document, so a label seen in several graphs points
    at a dump that merged documents without renaming them. ``n_occurrences`` counts subject and
    object positions (a quad using the label in both counts twice).
    """
    occurrences = quads.where(F.col("subject.kind") == "bnode").select(
        F.col("subject.value").alias("label"), "graph"
    ).unionByName(
        quads.where(F.col("object.kind") == "bnode").select(
            F.col("object.value").alias("label"), "graph"
        )
    )
    return (
        occurrences.groupBy("label")
        .agg(
            F.count_distinct("graph").alias("n_graphs"),
            F.count("*").alias("n_occurrences"),
        )
        .where(F.col("n_graphs") >= 2)
    )


def class_sizes(quads: DataFrame) -> DataFrame:
    """Per class: distinct instances and type quads (case-insensitive test)."""
    return subject_types(quads).groupBy("class").agg(
        F.count_distinct("subject").alias("n_instances"),
        F.count("*").alias("n_type_quads"),
    )


def class_predicate_coverage(quads: DataFrame) -> DataFrame:
    """Per (class, predicate): the share of the class's instances using the predicate."""
    instances = _subject_classes(quads)
    used = subject_predicates(quads).distinct()
    n_inst = instances.groupBy("class").agg(F.count("*").alias("n_instances"))
    using = (
        instances.join(used, "subject")
        .groupBy("class", "predicate")
        .agg(F.count("*").alias("n_using"))
    )
    return using.join(n_inst, "class").select(
        "class",
        "predicate",
        "n_instances",
        "n_using",
        (F.col("n_using") / F.col("n_instances")).alias("coverage"),
    )


def characteristic_sets(quads: DataFrame) -> DataFrame:
    """Subjects grouped by their exact set of predicate values (type predicates included)."""
    per_subject = quads.groupBy("subject").agg(
        F.sort_array(F.collect_set(F.col("predicate.value"))).alias("predicates"),
        F.count("*").alias("n"),
    )
    return per_subject.groupBy("predicates").agg(
        F.count("*").alias("n_subjects"), F.sum("n").cast("bigint").alias("n_quads")
    )


def graph_statistics(quads: DataFrame) -> DataFrame:
    """Per graph (null graph as one row): size, distinct subjects and predicates, literals and
    type quads."""
    return quads.groupBy("graph").agg(
        F.count("*").alias("n_quads"),
        F.count_distinct("subject").alias("n_subjects"),
        F.count_distinct("predicate").alias("n_predicates"),
        F.count_if(F.col("object.kind") == "literal").alias("n_literals"),
        F.count_if(is_rdf_type_loose(F.col("predicate"))).alias("n_type_quads"),
    )


def _fallback_namespace(iri):
    cut = F.regexp_extract(iri, r"^(.*[#/])", 1)
    return F.when(cut == "", iri).otherwise(cut)


def namespace_usage(quads: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Predicate and class IRIs counted per namespace, with the known prefix of the namespace.

    IRIs are reduced to distinct values first. A known namespace is matched by an equi-join on
    the IRI's leading characters, one candidate per distinct namespace length, and the longest
    match wins; unknown IRIs fall back to the text up to their last '#' or '/'.
    """
    pred = quads.where(F.col("predicate.kind") == "iri").select(
        F.lit("predicate").alias("role"), F.col("predicate.value").alias("iri")
    )
    cls = quads.where(
        is_rdf_type_exact(F.col("predicate")) & (F.col("object.kind") == "iri")
    ).select(F.lit("class").alias("role"), F.col("object.value").alias("iri"))
    iris = pred.unionByName(cls).groupBy("role", "iri").agg(F.count("*").alias("n"))

    known = prefixes.groupBy("namespace").agg(F.min("prefix").alias("prefix"))
    n_known = known.count()
    lengths = sorted({r[0] for r in known.select(F.length("namespace")).distinct().collect()})
    lookup = F.broadcast(known) if n_known <= BROADCAST_ROW_LIMIT else known
    candidates = iris.select(
        "role", "iri", F.explode(F.array(*[F.lit(n) for n in lengths] or [F.lit(0)])).alias("len")
    ).where(F.length("iri") >= F.col("len"))
    matched = (
        candidates.select("role", "iri", F.substring("iri", 1, F.col("len")).alias("namespace"),
                          "len")
        .join(lookup, "namespace")
        .groupBy("role", "iri")
        .agg(F.max_by(F.struct("namespace", "prefix"), "len").alias("m"))
    )
    resolved = iris.join(matched, ["role", "iri"], "left").select(
        "role",
        "iri",
        "n",
        F.coalesce(F.col("m.namespace"), _fallback_namespace(F.col("iri"))).alias("namespace"),
        F.col("m.prefix").alias("prefix"),
    )
    return resolved.groupBy("role", "namespace").agg(
        F.max("prefix").alias("prefix"),
        F.sum("n").cast("bigint").alias("n_quads"),
        F.count("*").alias("n_terms"),
    )


def top_subjects_by_degree(quads: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` subjects with the most quads, ties by value, kind, lang, datatype."""
    deg = quads.groupBy("subject").agg(F.count("*").alias("n"))
    return top_k(deg, k, [F.desc("n"), *term_sort_key(F.col("subject"))], ["subject", "n"])


def top_linked_objects(quads: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` object IRIs most linked to by property quads, with distinct linking subjects."""
    links = quads.where(
        ~is_rdf_type_loose(F.col("predicate")) & (F.col("object.kind") == "iri")
    )
    per = links.groupBy(F.col("object.value").alias("iri")).agg(
        F.count("*").alias("n_links"), F.count_distinct("subject").alias("n_subjects")
    )
    return top_k(per, k, [F.desc("n_links"), F.asc("iri")], ["iri", "n_links", "n_subjects"])


def label_coverage(quads: DataFrame) -> DataFrame:
    """Per class: instances, instances with an rdfs:label literal, and their share."""
    instances = _subject_classes(quads)
    labelled = (
        quads.where(
            is_exact_iri(F.col("predicate"), RDFS_LABEL) & (F.col("object.kind") == "literal")
        )
        .select("subject")
        .distinct()
        .withColumn("labelled", F.lit(1))
    )
    return (
        instances.join(labelled, "subject", "left")
        .groupBy("class")
        .agg(
            F.count("*").alias("n_instances"),
            F.count("labelled").alias("n_labelled"),
        )
        .withColumn("share", F.col("n_labelled") / F.col("n_instances"))
    )


def host_link_graph(quads: DataFrame) -> DataFrame:
    """Links between web hosts: graph host to object host, different hosts only."""
    web = quads.where(
        (F.col("graph.kind") == "iri")
        & (F.col("object.kind") == "iri")
        & is_web_iri(F.col("graph.value"))
        & is_web_iri(F.col("object.value"))
    ).select(
        iri_host(F.col("graph.value")).alias("source_host"),
        iri_host(F.col("object.value")).alias("target_host"),
    )
    return (
        web.where(F.col("source_host") != F.col("target_host"))
        .groupBy("source_host", "target_host")
        .agg(F.count("*").alias("n"))
    )

