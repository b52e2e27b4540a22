"""Literal statistics: object literals, language and datatype histograms, duplicate texts and
the distinct English texts that become the documents of the text analysis.

Tags and texts are compared exactly: 'en', 'EN' and 'en-US' are three tags, and texts that
differ in case or white space are different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlens.functions.terms import text_id

DEFAULT_LANG = "en"


def object_literals(quads: DataFrame) -> DataFrame:
    """Literals in object position, repeats kept: ``text, lang, datatype``."""
    return quads.where(F.col("object.kind") == "literal").select(
        F.col("object.value").alias("text"),
        F.col("object.lang").alias("lang"),
        F.col("object.datatype").alias("datatype"),
    )


def texts_by_language(quads: DataFrame, tag: str = DEFAULT_LANG) -> DataFrame:
    """Texts of object literals whose tag equals ``tag`` exactly, repeats kept."""
    return object_literals(quads).where(F.col("lang") == F.lit(tag)).select("text")


def language_histogram(quads: DataFrame) -> DataFrame:
    """Object literal occurrences per language tag; untagged literals form the null group."""
    return object_literals(quads).groupBy("lang").agg(F.count("*").alias("n"))


def datatype_histogram(quads: DataFrame) -> DataFrame:
    """Object literal occurrences per datatype; untyped literals form the null group."""
    return object_literals(quads).groupBy("datatype").agg(F.count("*").alias("n"))


def text_frequencies(quads: DataFrame, tag: str = DEFAULT_LANG) -> DataFrame:
    """Occurrences of each text of the given tag, texts occurring once included."""
    return texts_by_language(quads, tag).groupBy("text").agg(F.count("*").alias("n"))


def documents_from_frequencies(frequencies: DataFrame) -> DataFrame:
    """Distinct texts with their ids, from a ``text, n`` table."""
    return frequencies.select(text_id(F.col("text")).alias("text_id"), "text")


def distinct_texts(quads: DataFrame, tag: str = DEFAULT_LANG) -> DataFrame:
    """The distinct texts of the given tag with a stable id (SHA-256 of the text): the documents
    of all later text steps. The empty text counts."""
    return documents_from_frequencies(text_frequencies(quads, tag))


def top_k(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """First ``k`` rows in a total order, with their 1-based ``rank``.

    Plans as a bounded top-k (TakeOrderedAndProject); only the k survivors are ranked.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *cols)


def top_duplicate_texts(quads: DataFrame, k: int = 5, tag: str = DEFAULT_LANG) -> DataFrame:
    """The ``k`` most frequent texts, by count descending then text by code point."""
    freq = text_frequencies(quads, tag)
    return top_k(freq, k, [F.desc("n"), F.asc("text")], ["text", "n"])


def literal_length_by_language(quads: DataFrame) -> DataFrame:
    """Length profile (in code points) of object literal texts per tag."""
    lits = object_literals(quads).select("lang", F.char_length("text").cast("bigint").alias("len"))
    return lits.groupBy("lang").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("len") == 0).cast("bigint").alias("n_empty"),
        F.min("len").alias("min_chars"),
        F.max("len").alias("max_chars"),
        F.avg("len").alias("avg_chars"),
    )


def language_tag_variants(quads: DataFrame) -> DataFrame:
    """Tags that differ only in ASCII letter case, with their spellings and occurrences."""
    per_spelling = (
        object_literals(quads)
        .where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(F.count("*").alias("n"))
    )
    lowered = per_spelling.withColumn("tag_lower", F.translate(
        "lang", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ))
    return (
        lowered.groupBy("tag_lower")
        .agg(
            F.sort_array(F.collect_list("lang")).alias("spellings"),
            F.sum("n").cast("bigint").alias("n"),
        )
        .where(F.size("spellings") >= 2)
    )
