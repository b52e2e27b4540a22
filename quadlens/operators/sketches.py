"""Approximate statistics that stay cheap on whole crawls: distinct subjects per graph,
literal length quantiles per tag and heavy-hitter words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.operators.features import word_counts
from quadlens.operators.literals import object_literals
from quadlens.sources.storage import cut_lineage

HEAVY_SHARE = 0.001


def approx_distinct_subjects(quads: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per graph (null graph included), an estimate of its distinct subjects.

    The sketch of a small graph holds just its subjects' hashes. It grows with the graph up to
    2 ** ``log_registers`` bytes, for a standard error below 1 %.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("subject"), log_registers)
    return quads.groupBy("graph").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("n_subjects")
    )


def approx_length_quantiles(quads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tag: exact literal count and approximate 50th, 90th and 99th percentile lengths
    (Greenwald-Khanna summaries, rank error about 1/accuracy of the group size)."""
    lits = object_literals(quads).select("lang", F.char_length("text").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lits.groupBy("lang").agg(F.count("*").alias("n"), q.alias("q")).select(
        "lang",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_words(tokens: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Texts are tokenized and counted once. The counts are kept, so that their total and the words
    above the threshold both come from them.
    """
    counts = cut_lineage(word_counts(tokens))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return counts.where(F.col("n") >= share * total).select("word", F.col("n").cast("double"))
