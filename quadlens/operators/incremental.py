"""Results kept up to date as dump files arrive, in any order and possibly more than once.

Word counts never count a text twice. Their state is an append-only series of deltas under one root. Each batch writes, as one
version, the ids of the distinct English texts it saw for the first time (``kind = 'text'``)
and the word counts of exactly those texts (``kind = 'word'``). Both parts commit together, so
a failed batch leaves no trace and a re-run batch finds no new texts and adds an empty delta.
Current counts are the sum of all deltas; a batch only writes data proportional to itself.

owl:sameAs clusters are a table of nodes. A batch's links are drawn between the clusters that the table
already has, so that only those which the batch touches are clustered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlens.operators.features import tokenize_texts, word_counts
from quadlens.operators.ingest import ingest_quads
from quadlens.operators.literals import texts_by_language
from quadlens.operators.components import splittable, term_components
from quadlens.operators.links import same_as_pairs
from quadlens.functions.terms import TERM_DDL, text_id
from quadlens.sources.storage import complete_versions, cut_lineage, latest_version, write_version

CLUSTER_SCHEMA = f"node {TERM_DDL}, cluster {TERM_DDL}, size bigint"
STATE_SCHEMA = "kind string, text_id string, word string, n bigint"


def read_state(spark: SparkSession, root: str) -> DataFrame:
    paths = complete_versions(spark, root)
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


def merge_batch(lines: DataFrame, root: str, tag: str = "en") -> str:
    """Count the English texts of one batch of dump lines that no earlier batch counted."""
    spark = lines.sparkSession
    texts = (
        texts_by_language(ingest_quads(lines), tag)
        .distinct()
        .select(text_id(F.col("text")).alias("text_id"), "text")
    )
    seen = read_state(spark, root).where(F.col("kind") == "text").select("text_id")
    fresh = texts.join(seen, "text_id", "left_anti")
    # Both parts of the delta are made from these lists; unless kept, the lines are parsed for each.
    tokens = cut_lineage(tokenize_texts(fresh))
    counts = word_counts(tokens)
    delta = tokens.select(
        F.lit("text").alias("kind"), "text_id",
        F.lit(None).cast("string").alias("word"), F.lit(None).cast("bigint").alias("n"),
    ).unionByName(
        counts.select(F.lit("word").alias("kind"), F.lit(None).cast("string").alias("text_id"),
                      "word", "n")
    )
    return write_version(delta, root)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every text counted so far: ``word, n``."""
    return (
        read_state(spark, root)
        .where(F.col("kind") == "word")
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def read_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clusters of all batches merged so far: ``node, cluster, size``."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], CLUSTER_SCHEMA)
    return spark.read.schema(CLUSTER_SCHEMA).parquet(path)


def merge_same_as(lines: DataFrame, root: str) -> None:
    """Merge the owl:sameAs links of one batch of dump lines into the stored clusters.

    The table then equals ``links.sameas_clusters`` over the lines of all batches. A batch that joins
    nothing new, such as one that ran before, writes nothing.
    """
    stored = read_clusters(lines.sparkSession, root)
    pairs = cut_lineage(same_as_pairs(ingest_quads(lines)))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = nodes.join(stored, "node", "left")
    # A node that no batch has met is a cluster of its own until this batch links it.
    known = cut_lineage(
        known.select(
            "node", F.coalesce("cluster", "node").alias("cluster"),
            F.coalesce("size", F.lit(1)).alias("size"), F.col("cluster").isNull().alias("new"),
        )
    )
    between = pairs
    for end in ("a", "b"):
        cluster = known.select(F.col("node").alias(end), F.col("cluster").alias("_cluster"))
        between = between.join(splittable(cluster), end).drop(end).withColumnRenamed("_cluster", end)
    between = cut_lineage(between.select("a", "b").distinct())
    if between.where(F.col("a") != F.col("b")).isEmpty() and known.where("new").isEmpty():
        return
    joined = term_components(between).select(F.col("node").alias("cluster"), F.col("component").alias("into"))
    sizes = known.select("cluster", "size").distinct()
    joined = cut_lineage(joined.join(sizes, "cluster"))
    total = joined.groupBy("into").agg(F.sum("size").alias("total"))
    names = joined.select("cluster", "into").join(splittable(total), "into")
    fresh = known.where("new").select("node", "cluster", "size")
    merged = stored.unionByName(fresh).join(splittable(names), "cluster", "left")
    write_version(
        merged.select(
            "node", F.coalesce("into", "cluster").alias("cluster"), F.coalesce("total", "size").alias("size")
        ),
        root,
    )
