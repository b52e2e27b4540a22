"""The corpus operators over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet. Queries that tokenize
take ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlens.llm import (
    bytebpe,
    decontaminate,
    htmltext,
    quality,
    simhash,
    tokencount,
    toxicity,
    urlfilter,
)
from quadlens.llm.tokenfiles import crc32_of_ids, read_token_files, write_token_files
from quadlens.sources.storage import job_dir, new_version_id

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
DOCUMENT_END = 2
# Labels of one in so many documents are never learned from, so that scores can be checked.
HELD_OUT = 5
TOXIC_FROM = 0.5
# Texts with more tokens don't fit into one training sequence.
SEQUENCE_TOKENS = 2048
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_files(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as coded token files and list, from the files, where each one lies."""
    path = job_dir(spark, "token_files", new_version_id())
    write_token_files(
        _table(spark, tables_dir, "documents"),
        path,
        _tokenizer(tokenizer_dir, WORD_TOKENIZER),
        DOCUMENT_END,
    )
    return read_token_files(spark, path, "ids_crc32 long", crc32_of_ids)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return htmltext.extract_text(pages, keep=["page_id", "url"])


def byte_tokens(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Digests of every document's byte-level tokens and of what they decode to."""
    ranks = _tokenizer(tokenizer_dir, BYTE_RANKS)
    coded = bytebpe.encode_texts(_table(spark, tables_dir, "documents"), ranks, keep=["doc_id"])
    coded = coded.withColumn("ids_sha256", F.sha2("token_ids", 256))
    decoded = bytebpe.decode_texts(coded, ranks, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth of the labels."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    model = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL passes, by the rules or by its host's reputation."""
    return urlfilter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontaminate.find_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = _table(spark, tables_dir, "documents")
    field = quality.fit_line_field(documents, _table(spark, tables_dir, "labels"))
    return quality.score_quality(documents, field, keep=["doc_id"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every document's bytes and tokens, and whether it is too long for one sequence."""
    counted = tokencount.count_tokens(
        _table(spark, tables_dir, "documents"),
        _tokenizer(tokenizer_dir, WORD_TOKENIZER),
        keep=["doc_id"],
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
