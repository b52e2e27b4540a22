"""Approximate and similarity queries against exact brute-force answers within their stated
error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quadlens.operators import sketches
from quadlens.plans import queries
from quadlens.sources.lines import quad_store
from tests.conftest import data_dir, normalize


def test_approx_distinct_subjects_within_five_percent(spark):
    tables = data_dir("sf0.01")
    got = {normalize(r.graph): r.n_subjects
           for r in queries.approx_distinct_subjects(spark, tables).collect()}
    exact = (
        quad_store(spark, tables).groupBy("graph").agg(F.count_distinct("subject").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[normalize(r.graph)] - r.n) <= 0.05 * r.n


def test_length_quantiles_rank_within_one_percent(spark):
    tables = data_dir("odd")
    got = {r.lang: r for r in queries.approx_length_quantiles(spark, tables).collect()}
    lengths = defaultdict(list)
    for r in quad_store(spark, tables).where(F.col("object.kind") == "literal").select(
        "object.lang", "object.value"
    ).collect():
        lengths[r.lang].append(len(r.value))
    assert got.keys() == lengths.keys()
    for lang, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[lang].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[lang][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_words_exact_bounds(spark):
    tables = data_dir("sf0.01")
    tokens = queries.tokenize_texts(spark, tables)
    counts = Counter(w for r in tokens.collect() for w in r.tokens)
    total = sum(counts.values())
    got = {r.word: r.n for r in sketches.heavy_words(tokens).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got and abs(got[w] - c) <= 0.01 * c
        if c < 0.0005 * total:
            assert w not in got
