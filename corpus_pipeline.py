"""Prepare a table of documents for training: filter, de-duplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents`` and only drop rows. ``run`` writes each stage's result as a table and reads
it back for the next, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlens.llm import bytebpe, decontaminate, quality, simhash, toxicity
from quadlens.llm.queries import BYTE_RANKS, TOXIC_FROM
from quadlens.sources.storage import job_dir, write_version


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and the whole row in one column: operators add columns that ``docs`` may have too."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(_packed(docs), model, keep=["row"])
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    field = quality.fit_line_field(docs, _table(spark, tables_dir, "labels"))
    return quality.score_quality(_packed(docs), field, keep=["row"]).where("kept").select("row.*")


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows as a written table with a key of their own, and the key's name.

    Ids can be missing or repeated, so rows are told apart by the key. It is written because Spark
    could number the rows differently each time it computes them.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.monotonically_increasing_id())
    root = job_dir(spark, "corpus_pipeline", "keyed_rows")
    return spark.read.parquet(write_version(keyed, root)), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group, one row with the smallest id stays; rows without an id come last."""
    keyed, key = _with_row_keys(spark, docs)
    groups = simhash.near_duplicate_groups(keyed, id_col=key).select(key, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first")
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(first)
    return keyed.join(kept.select(f"first.{key}"), key, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    keyed, key = _with_row_keys(spark, docs)
    leaks = decontaminate.find_items(keyed, _table(spark, tables_dir, "benchmark"), id_col=key)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    return bytebpe.encode_texts(docs, ranks, keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        root = job_dir(spark, "corpus_pipeline", name.replace(" ", "_"))
        docs = spark.read.parquet(write_version(stage(spark, docs, tables_dir), root))
    return docs
