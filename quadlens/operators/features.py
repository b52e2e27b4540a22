"""Text features over the distinct English texts: tokens, word counts, hashed term
frequencies, inverse document frequencies and TF-IDF weights.

Documents are ``text_id, text`` rows (one per distinct text). Vectors are kept as rows of
``text_id, bucket, value`` so they are shuffled, joined and aggregated like any table; packing
into ``size, indices, values`` arrays happens only for saving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlens.operators.components import splittable
from quadlens.functions import text as T
from quadlens.functions.terms import is_rdf_type_loose, text_id
from quadlens.operators.literals import DEFAULT_LANG, top_k


def strip_url_texts(docs: DataFrame) -> DataFrame:
    return docs.select("text_id", T.strip_urls(F.col("text")).alias("text"))


def split_word_texts(docs: DataFrame) -> DataFrame:
    return docs.select("text_id", T.split_words(F.col("text")).alias("tokens"))


def remove_stopword_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.select("text_id", T.remove_stopwords(F.col("tokens")).alias("tokens"))


def tokenize_texts(docs: DataFrame) -> DataFrame:
    """One token list per document; documents without tokens keep an empty list."""
    return docs.select("text_id", T.tokenize(F.col("text")).alias("tokens"))


def _occurrences(tokens: DataFrame) -> DataFrame:
    return tokens.select("text_id", F.explode("tokens").alias("word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word over all token lists, repeats within a list counted."""
    return _occurrences(tokens).groupBy("word").agg(F.count("*").alias("n"))


def vocabulary_size(tokens: DataFrame) -> DataFrame:
    return word_counts(tokens).agg(F.count("*").alias("n_words"))


def top_words(tokens: DataFrame, k: int = 20) -> DataFrame:
    return top_k(word_counts(tokens), k, [F.desc("n"), F.asc("word")], ["word", "n"])


def hashed_tf(tokens: DataFrame, num_buckets: int = T.NUM_BUCKETS) -> DataFrame:
    """Raw term frequencies per document in ``num_buckets`` Java-hash buckets.

    Occurrences are first counted per (document, word), so each distinct word of a document is
    hashed once; colliding words then add up per bucket.
    """
    per_word = _occurrences(tokens).groupBy("text_id", "word").agg(F.count("*").alias("c"))
    return (
        per_word.select("text_id", T.hash_bucket(F.col("word"), num_buckets).alias("bucket"), "c")
        .groupBy("text_id", "bucket")
        .agg(F.sum("c").cast("bigint").alias("tf"))
    )


def idf_fit(tf: DataFrame, docs: DataFrame) -> DataFrame:
    """Per occupied bucket: document frequency and idf = ln((m + 1) / (df + 1)), where m counts
    every document, those without tokens included."""
    m = docs.select(F.count("*")).scalar()
    df = tf.groupBy("bucket").agg(F.count("*").alias("df"))
    return df.select("bucket", "df", F.ln((m + 1) / (F.col("df") + 1)).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """tf x idf per (document, bucket), not normalised; zero weights stay as rows.

    The idf table has at most one row per bucket, 2^20 in all, so it is always broadcast: the
    bucket of a common word then needs no shuffle, however many documents hold it.
    """
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "text_id", "bucket", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def pack_vectors(docs: DataFrame, tf: DataFrame, num_buckets: int = T.NUM_BUCKETS) -> DataFrame:
    """One sparse vector per document: ``text_id, size, indices, values`` (ascending buckets).

    Documents without tokens get empty arrays. One document's entries are bounded by its
    distinct words.
    """
    entries = tf.groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct("bucket", F.col("tf").cast("double").alias("v"))))
        .alias("e")
    )
    joined = docs.select("text_id").join(entries, "text_id", "left")
    e = F.coalesce(F.col("e"), F.array().cast("array<struct<bucket:int,v:double>>"))
    return joined.select(
        "text_id",
        F.lit(num_buckets).alias("size"),
        F.transform(e, lambda x: x["bucket"]).alias("indices"),
        F.transform(e, lambda x: x["v"]).alias("values"),
    )


def vector_preview(docs: DataFrame, tf: DataFrame, weights: DataFrame, k: int = 5) -> DataFrame:
    """The TF and TF-IDF entries of the ``k`` smallest text ids; a chosen document without
    tokens shows one row of nulls."""
    chosen = docs.select("text_id").orderBy("text_id").limit(k)
    shown = tf.join(F.broadcast(chosen), "text_id")
    picked = shown.join(weights.join(F.broadcast(chosen), "text_id"), ["text_id", "bucket"])
    return chosen.join(picked, "text_id", "left").select("text_id", "bucket", "tf", "tfidf")


def word_document_frequency(tokens: DataFrame) -> DataFrame:
    """Exact document frequency and idf per word (no hashing)."""
    m = tokens.select(F.count("*")).scalar()
    df = (
        tokens.select("text_id", F.explode(F.array_distinct("tokens")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("df"))
    )
    return df.select("word", "df", F.ln((m + 1) / (F.col("df") + 1)).alias("idf"))


def tfidf_keywords(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Each document's ``k`` words with the highest tf x idf, then word ascending."""
    idf = word_document_frequency(tokens).select("word", "idf")
    counts = _occurrences(tokens).groupBy("text_id", "word").agg(F.count("*").alias("c"))
    weighted = counts.join(splittable(idf), "word").select(
        "text_id", "word", (F.col("c") * F.col("idf")).alias("weight")
    )
    w = Window.partitionBy("text_id").orderBy(F.desc("weight"), F.asc("word"))
    ranked = weighted.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("text_id", "rank", "word", "weight")


def class_keywords(quads: DataFrame, tokens: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words most typical of each class: ``class, rank, word, n_texts, weight``.

    A class's texts are the distinct English texts about its instances, in any graph. ``n_texts`` of
    them hold the word, and ``weight`` is their share times the word's idf over all ``tokens`` (one
    list per distinct text), rounded to six decimals. Ties go to the smaller word.
    """
    typed = is_rdf_type_loose(F.col("predicate"))
    classes = quads.where(typed).select("subject", F.col("object").alias("class")).distinct()
    described = (
        quads.where((F.col("object.kind") == "literal") & (F.col("object.lang") == DEFAULT_LANG))
        .select("subject", text_id(F.col("object.value")).alias("text_id"))
        .distinct()
    )
    texts = described.join(splittable(classes), "subject").select("class", "text_id").distinct()
    size = texts.groupBy("class").agg(F.count("*").alias("size"))
    words = tokens.select("text_id", F.array_distinct("tokens").alias("words"))
    counted = (
        texts.join(splittable(words), "text_id")
        .select("class", F.explode("words").alias("word"))
        .groupBy("class", "word")
        .agg(F.count("*").alias("n_texts"))
    )
    idf = word_document_frequency(tokens).select("word", "idf")
    weighted = (
        counted.join(splittable(idf), "word")
        .join(splittable(size), "class")
        .withColumn("weight", F.round(F.col("idf") * F.col("n_texts") / F.col("size"), 6))
    )
    # Spark keeps only the first k rows of a class in each task before it ranks them.
    w = Window.partitionBy("class").orderBy(F.desc("weight"), F.asc("word"))
    ranked = weighted.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("class", "rank", "word", "n_texts", "weight")
