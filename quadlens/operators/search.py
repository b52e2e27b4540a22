"""Keyword search over texts with a stored inverted index.

The index is a table of postings, one per text and distinct word, in folders by a hash of the
word. A search reads only the folders of its query's words, however large the index is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlens.functions.terms import term_sort_key, text_id
from quadlens.functions.text import tokenize
from quadlens.operators.components import splittable
from quadlens.operators.features import word_document_frequency
from quadlens.operators.literals import DEFAULT_LANG, top_k
from quadlens.sources.storage import read_latest, write_version

WORD_FOLDERS = 64


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def postings(tokens: DataFrame) -> DataFrame:
    """``word, text_id, idf, weight``: each text's words by TF-IDF, scaled to a length of one.

    Texts whose words all have an idf of zero have no direction and are left out.
    """
    idf = word_document_frequency(tokens).select("word", "idf")
    counts = (
        tokens.select("text_id", F.explode("tokens").alias("word"))
        .groupBy("text_id", "word")
        .agg(F.count("*").alias("tf"))
    )
    weighted = counts.join(splittable(idf), "word").withColumn("weight", F.col("tf") * F.col("idf"))
    lengths = (
        weighted.groupBy("text_id")
        .agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
        .where("length > 0")
    )
    return weighted.join(lengths, "text_id").select(
        "word", "text_id", "idf", (F.col("weight") / F.col("length")).alias("weight")
    )


def write_index(quads: DataFrame, tokens: DataFrame, root: str) -> None:
    """Index ``tokens`` (``text_id, tokens`` of the English texts of ``quads``) under ``root``.

    A new index replaces the previous one for later searches.
    """
    by_word = postings(tokens).withColumn("folder", _folder(F.col("word")))
    by_word = by_word.repartition("folder", F.pmod(F.xxhash64("text_id"), F.lit(WORD_FOLDERS)))
    write_version(
        by_word.sortWithinPartitions("folder", "word"), f"{root}/postings", partition_by=["folder"]
    )
    described = quads.where(
        (F.col("object.kind") == "literal") & (F.col("object.lang") == DEFAULT_LANG)
    ).select(text_id(F.col("object.value")).alias("text_id"), "subject")
    write_version(described.distinct(), f"{root}/subjects")


def query_words(spark: SparkSession, query: str) -> list[str]:
    """The distinct words of ``query``, cut and filtered as texts are."""
    words = F.array_distinct(tokenize(F.lit(query)))
    return spark.range(1).select(words.alias("words")).first()["words"]


def search(spark: SparkSession, root: str, query: str, k: int = 20) -> DataFrame:
    """The ``k`` subjects whose texts best match ``query``: ``rank, subject, text_id, score``.

    A subject scores as its best text, by the cosine of text and query, rounded to six decimals. Of
    its texts with equal scores the smallest id is named. Subjects without any match don't appear.
    """
    words = query_words(spark, query)
    folders = [
        r["folder"]
        for r in spark.createDataFrame([(w,) for w in words], "word string")
        .select(_folder(F.col("word")).alias("folder"))
        .collect()
    ]
    found = read_latest(spark, f"{root}/postings").where(
        F.col("folder").isin(folders) & F.col("word").isin(words)
    )
    # Squares of the idf of the query's words, of which there are few.
    per_word = found.groupBy("word").agg(F.max("idf").alias("idf"))
    length = per_word.agg(F.sqrt(F.sum(F.col("idf") * F.col("idf")))).first()[0]
    scored = (
        found.groupBy("text_id")
        .agg(F.round(F.sum(F.col("idf") * F.col("weight")) / (length or 1.0), 6).alias("score"))
        .where("score > 0")
    )
    best = (
        read_latest(spark, f"{root}/subjects")
        .join(scored, "text_id")
        .groupBy("subject")
        .agg(F.min(F.struct((-F.col("score")).alias("less"), "text_id")).alias("best"))
        .select("subject", F.col("best.text_id").alias("text_id"), (-F.col("best.less")).alias("score"))
    )
    order = [F.desc("score"), *term_sort_key(F.col("subject"))]
    return top_k(best, k, order, ["subject", "text_id", "score"])
