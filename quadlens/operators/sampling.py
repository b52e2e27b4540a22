"""Uniform random samples of dump lines, without replacement and reproducible by seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uniform_sample(
    lines: DataFrame,
    size: int = 10_000,
    seed: int = 42,
    key: Sequence[str] = ("dump_file", "line_no"),
) -> DataFrame:
    """``min(size, rows)`` rows drawn uniformly without replacement.

    Rows that are equal in ``key`` are copies of one line and are drawn separately. Each copy gets a
    pseudo-random number from the seed, its key and its number among the copies, and the ``size``
    smallest are taken. The sample depends on nothing else, such as how many tasks read the input.
    Only keys are counted and ordered; the other columns are looked up for the lines drawn.
    """
    counted = lines.groupBy(*key).agg(F.count("*").alias("_n"))
    copies = counted.select(*key, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    drawn = (
        copies.orderBy(F.xxhash64(F.lit(seed), *key, "_copy"), *key, "_copy")
        .limit(size)
        .groupBy(*key)
        .agg(F.count("*").alias("_n"))
    )
    others = [c for c in lines.columns if c not in key]
    found = (
        lines.join(F.broadcast(drawn), list(key))
        .groupBy(*key, "_n")
        .agg(*(F.first(c).alias(c) for c in others))
    )
    return found.select(*lines.columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i")).drop(
        "_i"
    )
