"""Whole jobs: ingest a dump into tables, profile its classes, and run the literal text analysis.

Each job parses the dump lines once. The parse is written as one table partitioned by outcome
(``quad`` or ``error``), and every later step reads the column-pruned quads back from it instead
of parsing again. Outputs are written as new versions under the job's output root (see
``quadlens.sources.storage``), so a run replaces what earlier runs left for readers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadlens.functions.terms import OWL_SAME_AS, TERM, TERM_DDL, is_rdf_type_exact
from quadlens.operators import crawl, features, graph, literals, matching, store
from quadlens.operators.ingest import QUAD_COLUMNS, classify_lines
from quadlens.sources import sinks
from quadlens.sources.lines import read_dump_text
from quadlens.sources.storage import (
    complete_versions,
    cut_lineage,
    replace_output,
    subfolders,
    write_version,
)

QUAD_SCHEMA = ", ".join(f"{name} {TERM_DDL}" for name in QUAD_COLUMNS)
# Lines whose quads, or texts, one task groups: it holds their keys in memory.
LINES_PER_TASK = 100_000


@dataclass
class Ingested:
    """Read-back handles on one ingest run."""

    path: str
    table: DataFrame
    quads: DataFrame
    errors: DataFrame
    n_lines: int

    def check(self, written: int) -> None:
        """Fail unless each line that was read is in the table, as a quad or a rejected line."""
        if written != self.n_lines:
            raise RuntimeError(f"{self.n_lines} lines gave {written} quads and rejected lines")

    def gathered(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` made from these lines, those with equal ``key`` in one task.

        The number of tasks grows with the dump, so the memory of one doesn't. Groupings that
        include ``key`` then need no further shuffle.
        """
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(max(cores, -(-self.n_lines // LINES_PER_TASK)), key)


def ingest_dump(
    lines: DataFrame, out_root: str, value: str = "value", checked: bool = True
) -> Ingested:
    """Parse dump lines once and write quads and rejected lines as one table.

    Quads come back as pass-through columns plus ``subject, predicate, object, graph``; rejected
    lines as pass-through columns plus ``line, reason, n_terms``. Every line becomes one or the
    other; the run fails if the numbers differ. A job that counts the table's rows anyway can leave
    this out (``checked``) and call ``check`` itself.
    """
    passthrough = [c for c in lines.columns if c != value]
    read = Observation()
    classified = classify_lines(
        lines.observe(read, F.count(F.lit(1)).alias("lines")), value
    ).withColumn("outcome", F.when(F.col("reason").isNull(), "quad").otherwise("error"))
    path = write_version(
        classified, f"{out_root.rstrip('/')}/parsed", partition_by=["outcome"], open_files=2
    )
    spark = lines.sparkSession
    table = spark.read.schema(classified.schema).option("basePath", path).parquet(path)
    quads = table.where(F.col("outcome") == "quad").select(*passthrough, *QUAD_COLUMNS)
    errors = table.where(F.col("outcome") == "error").select(
        *passthrough, "line", "reason", "n_terms"
    )
    ingested = Ingested(path, table, quads, errors, read.get["lines"])
    if checked:
        ingested.check(table.count())
    return ingested


def load_dump_folder(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Load the dump files under ``path``, plain or gzip, and report on each.

    Quads and rejected lines are written under ``out_root``. One row per file: ``dump_file`` (its
    full path), ``n_lines``, ``n_quads``, ``n_errors``, ``n_predicates`` and ``n_types``.
    """
    ingested = ingest_dump(read_dump_text(spark, path), out_root, checked=False)
    typed = is_rdf_type_exact(F.col("predicate"))
    report = cut_lineage(
        ingested.table.groupBy("dump_file").agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("outcome") == "quad").alias("n_quads"),
            F.count_if(F.col("outcome") == "error").alias("n_errors"),
            F.count_distinct("predicate").alias("n_predicates"),
            F.count_distinct(F.when(typed, F.col("object"))).alias("n_types"),
        )
    )
    ingested.check(report.agg(F.coalesce(F.sum("n_lines"), F.lit(0))).first()[0])
    return report


def class_predicate_profile(lines: DataFrame, out_root: str) -> DataFrame:
    """From raw dump lines: per (class, predicate), how often instances of the class use it."""
    ingested = ingest_dump(lines, out_root)
    return graph.predicates_by_type(
        ingested.gathered(ingested.quads.select(*QUAD_COLUMNS), "subject")
    )


def corpus_counts(lines: DataFrame, tag: str = "en") -> DataFrame:
    """Lines, quads, rejected lines, literals and literals tagged ``tag``, in one pass."""
    c = classify_lines(lines)
    quad = F.col("reason").isNull()
    literal = quad & (F.col("object.kind") == "literal")
    return c.agg(
        F.count("*").alias("n_lines"),
        F.count_if(quad).alias("n_quads"),
        F.count_if(~quad).alias("n_errors"),
        F.count_if(literal).alias("n_literals"),
        F.count_if(literal & (F.col("object.lang") == F.lit(tag))).alias("n_texts"),
    )


def dump_profile_counts(lines: DataFrame) -> DataFrame:
    """Lines read, distinct predicates and distinct classes (exact rdf:type test), one pass."""
    c = classify_lines(lines)
    quad = F.col("reason").isNull()
    typed = quad & is_rdf_type_exact(F.col("predicate"))
    return c.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct(F.when(quad, F.col("predicate"))).cast("bigint").alias("n_predicates"),
        F.count_distinct(F.when(typed, F.col("object"))).cast("bigint").alias("n_types"),
    )


@dataclass
class TextRun:
    report: DataFrame
    tokens: DataFrame
    vectors: DataFrame


def literal_text_report(lines: DataFrame, out_root: str, tag: str = "en") -> TextRun:
    """The literal text analysis of a dump.

    Parses once, writes the token list and the raw TF vector of every distinct English text,
    and returns a ``section, key, n`` summary: language and datatype histograms, literal,
    English and document counts, the top duplicate texts, the vocabulary size and top words.
    """
    root = out_root.rstrip("/")
    ingested = ingest_dump(lines, root)
    quads = ingested.quads.select(*QUAD_COLUMNS)
    freq = literals.text_frequencies(quads, tag)
    docs = literals.documents_from_frequencies(freq)
    tokens = sinks.write_tokens(features.tokenize_texts(docs), f"{root}/tokens")
    tf = features.hashed_tf(ingested.gathered(tokens, "text_id"))
    vectors = sinks.write_tf_vectors(features.pack_vectors(docs, tf), f"{root}/tf")

    def section(name: str, df: DataFrame, key: str, n: str = "n") -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            F.col(key).cast("string").alias("key"),
            F.col(n).cast("bigint").alias("n"),
        )

    lits = literals.object_literals(quads)
    counts = lits.agg(
        F.count("*").alias("literals"),
        F.count_if(F.col("lang") == F.lit(tag)).alias("english"),
    )
    count_rows = counts.select(
        F.lit("count").alias("section"),
        F.inline(
            F.array(
                F.struct(F.lit("literals").alias("key"), F.col("literals").alias("n")),
                F.struct(F.lit("english").alias("key"), F.col("english").alias("n")),
            )
        ),
    )
    n_docs = vectors.agg(F.count("*").alias("n")).select(
        F.lit("count").alias("section"), F.lit("documents").alias("key"), "n"
    )
    word_n = features.word_counts(tokens)
    vocab = word_n.agg(F.count("*").alias("n")).select(
        F.lit("words").alias("section"), F.lit("vocabulary").alias("key"), "n"
    )
    top_texts = literals.top_k(freq, 5, [F.desc("n"), F.asc("text")], ["text", "n"])
    top_w = literals.top_k(word_n, 20, [F.desc("n"), F.asc("word")], ["word", "n"])
    report = (
        section("language", lits.groupBy("lang").agg(F.count("*").alias("n")), "lang")
        .unionByName(
            section("datatype", lits.groupBy("datatype").agg(F.count("*").alias("n")), "datatype")
        )
        .unionByName(count_rows)
        .unionByName(n_docs)
        .unionByName(section("top_text", top_texts, "text"))
        .unionByName(vocab)
        .unionByName(section("top_word", top_w, "word"))
    )
    return TextRun(report, tokens, vectors)


def encode_store(quads: DataFrame, out_root: str) -> DataFrame:
    """Dictionary-encode a store: write the term dictionary and the quads as four id columns
    (a null graph as a null id); return the dictionary read back."""
    root = out_root.rstrip("/")
    dictionary = replace_output(store.term_dictionary(quads), f"{root}/dictionary")
    write_version(store.encode_quads(quads, dictionary), f"{root}/encoded")
    return dictionary


def write_latest_snapshot(quads: DataFrame, fetches: DataFrame, out_root: str) -> DataFrame:
    """Write the quads of each graph's latest stored fetch as a new snapshot; return it."""
    return replace_output(crawl.latest_graph_snapshot(quads, fetches), out_root)


STORE_BUCKETS = 64


def _in_buckets(quads: DataFrame) -> DataFrame:
    """Quads with the store partition of their graph; graphs that aren't IRIs share one."""
    named = F.pmod(F.xxhash64("graph.value"), F.lit(STORE_BUCKETS)).cast("int")
    bucket = F.when(F.col("graph.kind") == "iri", named).otherwise(F.lit(-1))
    return quads.select(*QUAD_COLUMNS, bucket.alias("bucket"))


def read_store(spark: SparkSession, store_root: str, buckets: list[int] | None = None) -> DataFrame:
    """The store as of now: the newest version of each partition, or of those in ``buckets``."""
    newest: dict[int, str] = {}
    for version in complete_versions(spark, store_root):
        for name in subfolders(spark, version):
            newest[int(name.removeprefix("bucket="))] = f"{version}/{name}"
    paths = [p for b, p in newest.items() if buckets is None or b in buckets]
    if not paths:
        return spark.createDataFrame([], QUAD_SCHEMA)
    return spark.read.schema(QUAD_SCHEMA).parquet(*paths)


def apply_snapshot(
    snapshot: DataFrame, store_root: str, initial_store: DataFrame | None = None
) -> DataFrame:
    """Replace, graph by graph, the graphs of ``snapshot`` in the store under ``store_root``.

    ``initial_store`` starts the store anew. Only the partitions that hold a graph of the snapshot
    are written again, as a new version; all others stay as they are. Re-applying the same
    snapshot leaves the content unchanged.
    """
    spark = snapshot.sparkSession
    if initial_store is not None:
        write_version(_in_buckets(initial_store), store_root, partition_by=["bucket"])
    new = _in_buckets(snapshot)
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    if touched:
        old = read_store(spark, store_root, touched)
        merged = crawl.graph_replace_merge(old, new)
        write_version(_in_buckets(merged), store_root, partition_by=["bucket"])
    return read_store(spark, store_root)


def link_same_resources(quads: DataFrame, out_root: str) -> DataFrame:
    """Find resources that are the same though no statement says so, and write the missing links.

    The pairs with their scores go to ``pairs`` and come back; the same links go to ``links`` as
    owl:sameAs statements in N-Quads.
    """
    pairs = replace_output(matching.same_resources(quads), f"{out_root}/pairs")

    def iri(value: Column) -> Column:
        return F.struct(F.lit("iri").alias("kind"), value.alias("value"), *absent)

    absent = [F.lit(None).cast("string").alias(f) for f in ("lang", "datatype")]
    sinks.export_nquads(
        pairs.select(
            iri(F.col("resource_a")).alias("subject"), iri(F.lit(OWL_SAME_AS)).alias("predicate"),
            iri(F.col("resource_b")).alias("object"), F.lit(None).cast(TERM).alias("graph"),
        ),
        f"{out_root}/links",
    )
    return pairs
