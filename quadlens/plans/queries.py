"""Named queries over a folder of crawl tables.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds ``nq_lines``, ``quad_store``,
``crawl_fetches`` and ``ns_prefixes`` as parquet. Each returns a DataFrame with flat, stable
columns. Queries that must save something write it under the session's shared folder (see
``quadlens.sources.storage.job_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlens.operators import (
    components,
    crawl,
    credibility,
    entities,
    features,
    graph,
    incremental,
    isomorphism,
    learn,
    links,
    literals,
    profile,
    quality,
    sampling,
    search,
    sketches,
    store,
)
from quadlens.operators.ingest import ingest_quads
from quadlens.plans import jobs
from quadlens.sources import sinks
from quadlens.sources.lines import crawl_fetches, dump_lines, ns_prefixes, quad_store
from quadlens.sources.storage import (
    cut_lineage,
    job_dir,
    new_version_id,
    replace_output,
    write_version,
)

# --- ingest and the dump-level jobs -----------------------------------------------------------


def ingest_nquads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines parsed into quads, repeats kept (written with the rejected lines)."""
    return jobs.ingest_dump(dump_lines(spark, tables_dir), job_dir(spark, "ingest")).quads


def ingest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines that are not quads, with the reason (written with the quads)."""
    return jobs.ingest_dump(dump_lines(spark, tables_dir), job_dir(spark, "ingest")).errors


def class_predicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (class, predicate) of the dump: how often instances of the class use the predicate."""
    return jobs.class_predicate_profile(
        dump_lines(spark, tables_dir), job_dir(spark, "class_predicate_profile")
    )


def dump_profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.dump_profile_counts(dump_lines(spark, tables_dir))


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.corpus_counts(dump_lines(spark, tables_dir))


def literal_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = jobs.literal_text_report(
        dump_lines(spark, tables_dir), job_dir(spark, "literal_text_report")
    )
    return run.report


# --- graph profile over the quad store ------------------------------------------------------


def type_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.type_objects(quad_store(spark, tables_dir))


def subject_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.subject_types(quad_store(spark, tables_dir))


def subject_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.subject_predicates(quad_store(spark, tables_dir))


def type_predicate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.type_predicate_join(quad_store(spark, tables_dir))


def predicates_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.predicates_by_type(quad_store(spark, tables_dir))


def predicate_bags_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.predicate_bags_by_type(quad_store(spark, tables_dir))


def predicate_runs_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.predicate_runs_by_type(quad_store(spark, tables_dir))


def distinct_predicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.distinct_predicate_count(quad_store(spark, tables_dir))


def distinct_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.distinct_type_count(quad_store(spark, tables_dir))


# --- literals -----------------------------------------------------------------------------


def object_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.object_literals(quad_store(spark, tables_dir))


def texts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.texts_by_language(quad_store(spark, tables_dir))


def language_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.language_histogram(quad_store(spark, tables_dir))


def datatype_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.datatype_histogram(quad_store(spark, tables_dir))


def text_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.text_frequencies(quad_store(spark, tables_dir))


def distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.distinct_texts(quad_store(spark, tables_dir))


def top_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.top_duplicate_texts(quad_store(spark, tables_dir))


def literal_length_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.literal_length_by_language(quad_store(spark, tables_dir))


def language_tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.language_tag_variants(quad_store(spark, tables_dir))


# --- text features --------------------------------------------------------------------------


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return literals.distinct_texts(quad_store(spark, tables_dir))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.tokenize_texts(_docs(spark, tables_dir))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.strip_url_texts(_docs(spark, tables_dir))


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.split_word_texts(_docs(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.remove_stopword_tokens(features.split_word_texts(_docs(spark, tables_dir)))


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.word_counts(_tokens(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.vocabulary_size(_tokens(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.top_words(_tokens(spark, tables_dir))


def hashed_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.hashed_tf(_tokens(spark, tables_dir))


def idf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    return features.idf_fit(features.hashed_tf(features.tokenize_texts(docs)), docs)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    tf = features.hashed_tf(features.tokenize_texts(docs))
    return features.tfidf(tf, features.idf_fit(tf, docs))


def vector_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    tf = features.hashed_tf(features.tokenize_texts(docs))
    weights = features.tfidf(tf, features.idf_fit(tf, docs))
    return features.vector_preview(docs, tf, weights)


def class_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words typical of the English texts about each class's instances."""
    return features.class_keywords(quad_store(spark, tables_dir), _tokens(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.word_document_frequency(_tokens(spark, tables_dir))


def tfidf_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.tfidf_keywords(_tokens(spark, tables_dir))


# --- sinks ------------------------------------------------------------------------------------


def write_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = literals.language_histogram(quad_store(spark, tables_dir))
    return sinks.write_counts(hist, job_dir(spark, "write_counts"), key="lang")


def write_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.write_tokens(_tokens(spark, tables_dir), job_dir(spark, "write_tokens"))


def write_tf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    tf = features.hashed_tf(features.tokenize_texts(docs))
    return sinks.write_tf_vectors(
        features.pack_vectors(docs, tf), job_dir(spark, "write_tf_vectors")
    )


def export_nquads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.export_nquads(quad_store(spark, tables_dir), job_dir(spark, "export_nquads"))




# --- store statistics -----------------------------------------------------------------------


def untyped_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.untyped_subjects(quad_store(spark, tables_dir))


def multi_typed_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.multi_typed_subjects(quad_store(spark, tables_dir))


def class_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_cooccurrence(quad_store(spark, tables_dir))


def class_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema that the dump really follows: classes, the predicates between them, and counts."""
    return profile.class_link_graph(ingest_quads(dump_lines(spark, tables_dir)))


def type_predicate_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.type_predicate_variants(quad_store(spark, tables_dir))


def predicate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.predicate_usage(quad_store(spark, tables_dir))


def predicate_object_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.predicate_object_kinds(quad_store(spark, tables_dir))


def predicate_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.predicate_cooccurrence(quad_store(spark, tables_dir))


def shared_blank_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shared_blank_nodes(quad_store(spark, tables_dir))


def class_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_sizes(quad_store(spark, tables_dir))


def class_predicate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_predicate_coverage(quad_store(spark, tables_dir))


def characteristic_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.characteristic_sets(quad_store(spark, tables_dir))


def graph_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.graph_statistics(quad_store(spark, tables_dir))


def namespace_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.namespace_usage(quad_store(spark, tables_dir), ns_prefixes(spark, tables_dir))


def top_subjects_by_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_subjects_by_degree(quad_store(spark, tables_dir))


def top_linked_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_linked_objects(quad_store(spark, tables_dir))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.label_coverage(quad_store(spark, tables_dir))


def host_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.host_link_graph(quad_store(spark, tables_dir))


def invalid_typed_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = quality.invalid_typed_literals(quad_store(spark, tables_dir))
    return replace_output(rejected, job_dir(spark, "invalid_typed_literals"))


def numeric_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.numeric_value_ranges(quad_store(spark, tables_dir))


def duplicate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.duplicate_statements(quad_store(spark, tables_dir))


def identical_graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.identical_graphs(quad_store(spark, tables_dir))


def distinct_quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = store.distinct_quads(quad_store(spark, tables_dir))
    return replace_output(deduped, job_dir(spark, "distinct_quads"))


def subject_object_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.subject_object_pairs(quad_store(spark, tables_dir))


def cross_graph_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.cross_graph_statements(quad_store(spark, tables_dir))


def term_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.encode_store(quad_store(spark, tables_dir), job_dir(spark, "term_dictionary"))


# --- crawl ----------------------------------------------------------------------------------


def _dump_quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_quads(dump_lines(spark, tables_dir)).drop("line_no")


def host_fetch_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.host_fetch_statistics(crawl_fetches(spark, tables_dir))


def crawl_fetch_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.crawl_fetch_yield(
        _dump_quads(spark, tables_dir), crawl_fetches(spark, tables_dir)
    )


def document_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples added and removed between a document's fetches, to decide how often to fetch it."""
    return crawl.document_change_history(
        _dump_quads(spark, tables_dir), crawl_fetches(spark, tables_dir)
    )


def statement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each document began and ceased to make each statement, written as a table."""
    history = crawl.statement_history(
        _dump_quads(spark, tables_dir), crawl_fetches(spark, tables_dir)
    )
    return replace_output(history, job_dir(spark, "statement_history"))


def isomorphic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirrored documents and unchanged fetches, also where blank nodes were labelled anew."""
    return isomorphism.isomorphic_documents(
        _dump_quads(spark, tables_dir), crawl_fetches(spark, tables_dir)
    )


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.crawl_frontier(quad_store(spark, tables_dir), crawl_fetches(spark, tables_dir))


def latest_graph_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.write_latest_snapshot(
        _dump_quads(spark, tables_dir),
        crawl_fetches(spark, tables_dir),
        job_dir(spark, "latest_graph_snapshot"),
    )


def graph_replace_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a store from the given one, apply the crawl's latest snapshot and return it."""
    root = job_dir(spark, "graph_replace_merge", new_version_id())
    snapshot = jobs.write_latest_snapshot(
        _dump_quads(spark, tables_dir), crawl_fetches(spark, tables_dir), f"{root}/snapshot"
    )
    return jobs.apply_snapshot(snapshot, f"{root}/store", quad_store(spark, tables_dir))


def store_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = crawl.latest_graph_snapshot(
        _dump_quads(spark, tables_dir), crawl_fetches(spark, tables_dir)
    )
    return crawl.store_diff(quad_store(spark, tables_dir), new)


# --- graph algorithms -------------------------------------------------------------------------


def sameas_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.sameas_clusters(ingest_quads(dump_lines(spark, tables_dir)))


def consolidate_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl with one identifier per real-world thing, written as a table."""
    quads = cut_lineage(_dump_quads(spark, tables_dir).drop("dump_file"))
    return replace_output(
        entities.consolidate_entities(quads), job_dir(spark, "consolidate_entities")
    )


def value_credibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How credible each value of a consolidated entity is, by the hosts that state it.

    The trust in each host is written as a table beside the values.
    """
    root = job_dir(spark, "value_credibility")
    quads = cut_lineage(_dump_quads(spark, tables_dir).drop("dump_file"))
    claims = credibility.host_claims(entities.consolidated_quads(quads))
    values, trust = credibility.weigh_claims(claims)
    write_version(trust, f"{root}/hosts")
    return replace_output(values, f"{root}/values")


def scope_blank_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's quads with blank nodes kept apart by document, written as a table."""
    quads = ingest_quads(dump_lines(spark, tables_dir))
    return replace_output(entities.scope_blank_nodes(quads), job_dir(spark, "scope_blank_nodes"))


def subclass_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.subclass_inferred_types(ingest_quads(dump_lines(spark, tables_dir)))


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.link_components(quad_store(spark, tables_dir))


def resource_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.resource_pagerank(quad_store(spark, tables_dir))


def redirect_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.resolve_redirects(crawl_fetches(spark, tables_dir))


# --- approximate statistics -----------------------------------------------------------------


def approx_distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_subjects(quad_store(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_length_quantiles(quad_store(spark, tables_dir))


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_words(_tokens(spark, tables_dir))


# --- similarity -------------------------------------------------------------------------------


def entity_search(
    spark: SparkSession, tables_dir: str, query: str = "museum by the river"
) -> DataFrame:
    """Index the English texts and find the resources that match ``query`` best.

    ``search.search`` on the same folder answers further queries from the index written here.
    """
    root = job_dir(spark, "entity_search")
    search.write_index(quad_store(spark, tables_dir), _tokens(spark, tables_dir), root)
    return search.search(spark, root, query)


# --- learning ---------------------------------------------------------------------------------


def language_tag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on tagged literals, save the model, tag the untagged literals, and return the
    held-out evaluation rows."""
    root = job_dir(spark, "language_tag_classifier")
    quads = quad_store(spark, tables_dir)
    examples = replace_output(learn.language_examples(quads), f"{root}/examples")
    model = learn.fit_language_classifier(examples)
    model.save(f"{root}/model/version={new_version_id()}")
    write_version(learn.tag_untagged_literals(model, quads), f"{root}/predicted_tags")
    return learn.evaluate_language_classifier(model, examples)


def literal_language_mismatch(
    spark: SparkSession, tables_dir: str, min_confidence: float = 0.9
) -> DataFrame:
    """Tagged literals whose text is surely in another language, for cleaning language tags."""
    examples = replace_output(
        learn.language_examples(quad_store(spark, tables_dir)),
        job_dir(spark, "literal_language_mismatch"),
    )
    model = learn.fit_language_classifier(examples)
    calibration = learn.calibrate_language_classifier(model, examples)
    return learn.language_mismatches(model, calibration, examples, min_confidence)


def class_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on singly-typed subjects, save the model, suggest classes for untyped subjects, and
    return the held-out evaluation rows."""
    root = job_dir(spark, "class_predictor")
    labelled, untyped = learn.class_examples(quad_store(spark, tables_dir))
    labelled = replace_output(labelled, f"{root}/examples")
    model = learn.fit_class_predictor(labelled)
    model.save(f"{root}/model/version={new_version_id()}")
    write_version(learn.suggest_classes(model, untyped), f"{root}/suggested_classes")
    return learn.evaluate_class_predictor(model, labelled)


def text_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.text_clusters(_tokens(spark, tables_dir))


def topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.topic_model(_tokens(spark, tables_dir))


# --- incremental and sampling ---------------------------------------------------------------


def word_counts_merge(spark: SparkSession, tables_dir: str, n_batches: int = 3) -> DataFrame:
    """Fold the dump into running word counts in batches of whole dump files (then run the
    first batch again, which must change nothing) and return the counts."""
    lines = dump_lines(spark, tables_dir)
    batch_of = F.pmod(F.xxhash64("dump_file"), F.lit(n_batches))
    root = f"{job_dir(spark, 'word_counts_merge')}/run={new_version_id()}"
    for batch in [*range(n_batches), 0]:
        incremental.merge_batch(lines.where(batch_of == batch), root)
    return incremental.current_counts(spark, root)


def sameas_clusters_merge(spark: SparkSession, tables_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge the dump's owl:sameAs links into stored clusters in batches of whole dump files (then
    run the first batch again, which must change nothing) and return the clusters."""
    lines = dump_lines(spark, tables_dir)
    batch_of = F.pmod(F.xxhash64("dump_file"), F.lit(n_batches))
    root = f"{job_dir(spark, 'sameas_clusters_merge')}/run={new_version_id()}"
    for batch in [*range(n_batches), 0]:
        incremental.merge_same_as(lines.where(batch_of == batch), root)
    return incremental.read_clusters(spark, root)


def dump_sample(spark: SparkSession, tables_dir: str, size: int = 10_000, seed: int = 42) -> DataFrame:
    """A uniform sample of dump lines, also written as one gzip-compressed N-Quads file."""
    sample = cut_lineage(sampling.uniform_sample(dump_lines(spark, tables_dir), size, seed))
    write_version(sample.select("value").coalesce(1), job_dir(spark, "dump_sample"), "text",
                  compression="gzip")
    return sample
