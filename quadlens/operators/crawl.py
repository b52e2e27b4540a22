"""Crawl bookkeeping: joining the crawler's fetch log with the dump, the latest version of
each graph, the crawl frontier, per-host fetch statistics, and applying a new crawl to the store.

A stored fetch is a fetch with HTTP status 200 and a dump file. A quad belongs to the stored
fetch with the same dump file whose ``graph_iri`` equals the quad's graph IRI. The fetch log
must already be free of rows logged twice (``quadlens.sources.lines.crawl_fetches``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlens.functions.terms import iri_host, is_web_iri
from quadlens.operators.components import splittable
from quadlens.operators.ingest import QUAD_COLUMNS
from quadlens.sources.storage import cut_lineage

TRIPLE = ("subject", "predicate", "object")


def stored_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where((F.col("http_status") == 200) & F.col("dump_file").isNotNull())


def latest_stored_fetches(fetches: DataFrame) -> DataFrame:
    """Per graph IRI, its stored fetch with the greatest ``fetched_at``, then ``fetch_id``.

    A max over a struct is a plain aggregate with map-side partial results, so a graph with many
    fetches never gathers them in one place.
    """
    latest = (
        stored_fetches(fetches)
        .groupBy("graph_iri")
        .agg(F.max(F.struct("fetched_at", "fetch_id", "dump_file")).alias("m"))
    )
    return latest.select(
        "graph_iri", F.col("m.fetch_id").alias("fetch_id"), F.col("m.dump_file").alias("dump_file")
    )


def graph_key(quads: DataFrame) -> DataFrame:
    """Quads of named graphs, with the graph's IRI as ``graph_iri``."""
    return quads.where(F.col("graph.kind") == "iri").withColumn(
        "graph_iri", F.col("graph.value")
    )


def crawl_fetch_yield(quads: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per fetch (any status): quads and distinct subjects its stored document produced.

    ``quads`` must carry ``dump_file``. Quads are counted per (dump file, graph) before the
    join, so the join sees one row per stored document.
    """
    per_doc = (
        graph_key(quads)
        .groupBy("dump_file", "graph_iri")
        .agg(F.count("*").alias("n_quads"), F.count_distinct("subject").alias("n_subjects"))
    )
    stored = stored_fetches(fetches).select("fetch_id", "dump_file", "graph_iri")
    produced = stored.join(per_doc, ["dump_file", "graph_iri"]).select(
        "fetch_id", "n_quads", "n_subjects"
    )
    return (
        fetches.select("fetch_id", "graph_iri", "http_status")
        .join(produced, "fetch_id", "left")
        .select(
            "fetch_id",
            "graph_iri",
            "http_status",
            F.coalesce("n_quads", F.lit(0)).cast("bigint").alias("n_quads"),
            F.coalesce("n_subjects", F.lit(0)).cast("bigint").alias("n_subjects"),
        )
    )


def latest_graph_snapshot(quads: DataFrame, fetches: DataFrame) -> DataFrame:
    """Quads of each graph's latest stored fetch, repeats kept, with that ``fetch_id``.

    The latest fetches, a row per graph, are kept in the checkpoint folder. Spark doesn't see that two
    plans of a log without its repeated rows are equal, so a job that uses the snapshot twice would
    shuffle all its quads twice.
    """
    latest = cut_lineage(latest_stored_fetches(fetches))
    return graph_key(quads).join(latest, ["dump_file", "graph_iri"]).select(
        "fetch_id", *QUAD_COLUMNS
    )


def _versions(fetches: DataFrame) -> DataFrame:
    """Each document's stored fetches, numbered from 1 in order of time."""
    in_order = Window.partitionBy("graph_iri").orderBy("fetched_at", "fetch_id")
    return stored_fetches(fetches).select(
        "fetch_id", "graph_iri", "fetched_at", "dump_file",
        F.row_number().over(in_order).alias("version"),
    )


def _held_versions(quads: DataFrame, versions: DataFrame) -> DataFrame:
    """Each document's distinct triples with the numbers of the fetches that hold them."""
    return (
        graph_key(quads)
        .select("dump_file", "graph_iri", *TRIPLE)
        .join(versions.select("dump_file", "graph_iri", "version"), ["dump_file", "graph_iri"])
        .groupBy("graph_iri", *TRIPLE)
        .agg(F.collect_set("version").alias("held"))
    )


def document_change_history(quads: DataFrame, fetches: DataFrame) -> DataFrame:
    """How each document's distinct triples changed from one stored fetch to the next.

    One row per stored fetch: ``fetch_id, graph_iri, fetched_at, n_triples, n_added, n_removed``;
    the last two are null for a document's first fetch. ``quads`` must carry ``dump_file``.

    A document's fetches are numbered in order, and each of its triples gathers the numbers of the
    fetches that hold it. Where a run of numbers starts, the triple was added; where one ends, it
    was removed from the next fetch. So versions are never joined with each other, and a triple's
    row is bounded by how often its document was fetched.
    """
    versions = _versions(fetches)
    held = _held_versions(quads, versions)
    one, none = F.lit(1), F.lit(0)

    def change(version: Column, n: Column, added: Column, removed: Column) -> Column:
        return F.struct(
            version.alias("version"), n.alias("n"), added.alias("added"), removed.alias("removed")
        )

    starts = F.transform(
        "held",
        lambda v: change(v, one, F.when(F.array_contains("held", v - 1), 0).otherwise(1), none),
    )
    ends = F.transform(
        F.filter("held", lambda v: ~F.array_contains("held", v + 1)),
        lambda v: change(v + 1, none, none, one),
    )
    counted = (
        held.select("graph_iri", F.inline(F.concat(starts, ends)))
        .groupBy("graph_iri", "version")
        .agg(*(F.sum(c).alias(c) for c in ("n", "added", "removed")))
    )
    later = F.col("version") > 1
    # Fetches without triples have no row on the right, and ends after the last fetch none here.
    return versions.join(counted, ["graph_iri", "version"], "left").select(
        "fetch_id",
        "graph_iri",
        "fetched_at",
        F.coalesce("n", F.lit(0)).alias("n_triples"),
        F.when(later, F.coalesce("added", F.lit(0))).alias("n_added"),
        F.when(later, F.coalesce("removed", F.lit(0))).alias("n_removed"),
    )


def statement_history(quads: DataFrame, fetches: DataFrame) -> DataFrame:
    """From when until when each document made each statement.

    One row per run, an unbroken sequence of a document's stored fetches that all hold a triple:
    ``graph_iri``, the triple, ``first_fetch_id`` and ``valid_from`` of the run's first fetch,
    ``valid_to`` (when the next fetch no longer held it; null if it still stands) and ``n_fetches``.
    A triple that vanishes and returns has several runs. ``quads`` must carry ``dump_file``.
    """
    versions = _versions(fetches)
    held = _held_versions(quads, versions).withColumn("held", F.sort_array("held"))

    def edges(step: int) -> Column:
        """Versions whose neighbour on one side lacks the triple, in order."""
        return F.filter(
            "held", lambda v, i: F.coalesce(F.get("held", i + step) != v + step, F.lit(True))
        )

    runs = (
        held.withColumns({"first": edges(-1), "last": edges(1)})
        .select("graph_iri", *TRIPLE, F.explode(F.arrays_zip("first", "last")).alias("run"))
        .select("graph_iri", *TRIPLE, F.col("run.first").alias("first"), F.col("run.last").alias("last"))
    )
    # A run meets one version, so the runs of a hot document can be split over tasks.
    started = versions.select(
        "graph_iri", F.col("version").alias("first"),
        F.col("fetch_id").alias("first_fetch_id"), F.col("fetched_at").alias("valid_from"),
    )
    ended = versions.select(
        "graph_iri", (F.col("version") - 1).alias("last"), F.col("fetched_at").alias("valid_to")
    )
    return (
        runs.join(splittable(started), ["graph_iri", "first"])
        .join(splittable(ended), ["graph_iri", "last"], "left")
        .select(
            "graph_iri", *TRIPLE, "first_fetch_id", "valid_from", "valid_to",
            (F.col("last") - F.col("first") + 1).cast("bigint").alias("n_fetches"),
        )
    )


def crawl_frontier(quads: DataFrame, fetches: DataFrame) -> DataFrame:
    """Web documents linked as objects but never fetched with status 200."""
    links = quads.where(
        (F.col("object.kind") == "iri") & is_web_iri(F.col("object.value"))
    ).select(
        F.substring_index(F.col("object.value"), "#", 1).alias("document"), "graph"
    )
    refs = links.groupBy("document").agg(
        F.count("*").alias("n_refs"), F.count_distinct("graph").alias("n_graphs")
    )
    fetched = (
        fetches.where(F.col("http_status") == 200)
        .select(F.col("graph_iri").alias("document"))
        .distinct()
    )
    return refs.join(fetched, "document", "left_anti").select(
        "document", iri_host(F.col("document")).alias("host"), "n_refs", "n_graphs"
    )


def host_fetch_statistics(fetches: DataFrame) -> DataFrame:
    """Per host: fetches by outcome and bytes received with status 200."""
    s = F.col("http_status")
    return fetches.groupBy("host").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(s == 200).alias("n_ok"),
        F.count_if(s.isin(301, 302)).alias("n_redirects"),
        F.count_if(s.isNotNull() & ~s.isin(200, 301, 302)).alias("n_failed"),
        F.count_if(s.isNull()).alias("n_no_response"),
        F.coalesce(F.sum(F.when(s == 200, F.col("content_length"))), F.lit(0))
        .cast("bigint")
        .alias("bytes_ok"),
    )


def graph_replace_merge(store: DataFrame, new: DataFrame) -> DataFrame:
    """The store with every graph present in ``new`` replaced by ``new``'s quads for it.

    Rows of other graphs, null graphs included, stay unchanged; repeats are kept on both sides.
    Applying the same ``new`` twice gives the same store.
    """
    new_quads = new.select(*QUAD_COLUMNS)
    replaced = new_quads.select(F.col("graph.value").alias("_g")).distinct()
    named = F.coalesce(F.col("graph.kind") == "iri", F.lit(False))
    # Rows of no named graph can't be replaced and stay out of the join.
    kept = store.where(named).join(
        splittable(replaced), F.col("graph.value") == F.col("_g"), "left_anti"
    )
    others = store.where(~named).select(*QUAD_COLUMNS)
    return kept.select(*QUAD_COLUMNS).unionByName(others).unionByName(new_quads)


def store_diff(store: DataFrame, new: DataFrame) -> DataFrame:
    """Per graph present in both, triples added in ``new`` and removed from the store.

    Both sides are tagged (1 = store, 2 = new) and unioned, then one aggregation per
    (graph, triple) ORs the tags: 1 is removed, 2 is added, 3 is unchanged. Graph presence is
    read off the same aggregate, so the triples are shuffled once, and only changed triples
    meet the list of graphs present on both sides.
    """
    key = ["graph_iri", "subject", "predicate", "object"]
    tagged = graph_key(store).select(*key, F.lit(1).alias("side")).unionByName(
        graph_key(new).select(*key, F.lit(2).alias("side"))
    )
    triples = tagged.groupBy(*key).agg(F.bit_or("side").alias("sides"))
    in_both = (
        triples.groupBy("graph_iri")
        .agg(F.bit_or("sides").alias("sides"))
        .where(F.col("sides") == 3)
        .select("graph_iri")
    )
    changed = triples.where(F.col("sides") != 3).join(
        splittable(in_both), "graph_iri", "left_semi"
    )
    return changed.select(
        F.col("graph_iri").alias("graph"),
        "subject",
        "predicate",
        "object",
        F.when(F.col("sides") == 2, "added").otherwise("removed").alias("change"),
    )
