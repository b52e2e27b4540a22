"""Toxicity scores: gradient-boosted trees over dense text features, then isotonic calibration.

The features are densities of lexicon words, how close they stand to second-person words, and
rates of capitals, punctuation and obfuscated spellings. The lexicon is learned from the labelled
texts: words, and beginnings of longer words, that toxic texts use far more often than others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from quadlens.llm.batches import annotate, quoted

# At most this many labelled texts are used for learning, chosen by a hash of their id.
TRAIN_DOCUMENTS = 8000
# One in so many of them calibrates the scores and is kept from the trees.
CALIBRATION_PART = 4
LEXICON_SIZE = 4000
_STRONG = 3.0
_STEMS = range(4, 8)
_NEAR = 5
_CACHED_WORDS = 300_000

SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta tes vous votre "
    "vos tú ti usted ustedes tus vosotros".split()
)
FEATURES = (
    "f_strong_density", "f_strong_words", "f_lexicon_density", "f_weight_density", "f_top_weight",
    "f_next_weight", "f_near_second_person", "f_second_person", "f_capitals", "f_exclaims",
    "f_punctuation", "f_obfuscated", "f_log_words",
)
_WORD = re.compile(r"[^\W\d_]+")
# Signs inside a word (sh1t, f**k), and letters set apart (i.d.i.o.t, i d i o t).
_SIGNS_INSIDE = re.compile(r"[0-9@$*!](?<=[^\W\d_].)[0-9@$*!]*(?=[^\W\d_])")
_SPLIT_LETTERS = re.compile(r"(?<!\w)[^\W\d_](?:[.\-_* ][^\W\d_]){3,}(?!\w)")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUNCTUATION = b".,;:?-'\"*#$%&|"


def stems(word: str) -> list[str]:
    """The lexicon entries that fit a word: itself, and beginnings shorter than the word."""
    return [word] + [word[:n] + "*" for n in _STEMS if n < len(word)]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights (log odds) with the fitted trees and calibration.

    Without trees (no labelled text of one of the two labels), every score is ``base_rate``.
    """

    lexicon: dict[str, float]
    base_rate: float
    trees: object | None = None
    calibration: object | None = None


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Log odds of standing in a toxic text, for the entries that toxic texts clearly prefer.

    ``sample`` has columns ``text`` and ``label``; a text counts once for each of its entries. The
    evidence for an entry is the log likelihood ratio of its own rate of toxic texts against the
    sample's. It must exceed the logarithm of the sample's size, so that few of the many entries
    of a large sample get in by chance.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in stream:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = set(_WORD.findall((text or "").lower()))
                found[label].update({s for w in words for s in stems(w)})
        for label, counts in found.items():
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(list(counts)),
                        pa.array([n * label for n in counts.values()], pa.int64()),
                        pa.array([n * (1 - label) for n in counts.values()], pa.int64()),
                    ],
                    names=["entry", "toxic", "clean"],
                )

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = F.sum("toxic"), F.sum("clean")
    odds = F.log((toxic + 0.5) / (totals.get(1, 0) + 1.0)) - F.log(
        (clean + 0.5) / (totals.get(0, 0) + 1.0)
    )
    texts = sum(totals.values())
    rate = totals.get(1, 0) / max(1, texts)
    evidence = toxic * F.log(toxic / ((toxic + clean) * rate)) + F.when(
        clean > 0, clean * F.log(clean / ((toxic + clean) * (1 - rate)))
    ).otherwise(0.0)
    rows = (
        sample.select("text", "label")
        .mapInArrow(run, "entry string, toxic long, clean long")
        .groupBy("entry")
        .agg(odds.alias("odds"), F.when(toxic > 0, evidence).alias("evidence"))
        .where((F.col("odds") > 0) & (F.col("evidence") > math.log(max(2, texts))))
        .orderBy(F.desc("evidence"), "entry")
        .limit(size)
        .collect()
    )
    return {r["entry"]: r["odds"] for r in rows}


def text_features(text: str, lexicon: dict[str, float], known: dict[str, float]) -> tuple:
    """The values of FEATURES; ``known`` caches the weights of words met so far."""
    lower = text.lower()
    # Letters set apart by dots, stars or spaces are also read as the word they spell.
    joined = [re.sub(r"[\W_]", "", m) for m in _SPLIT_LETTERS.findall(lower)]
    words = _WORD.findall(lower) + joined
    if len(known) > _CACHED_WORDS:
        known.clear()
    for word in [w for w in set(words) if w not in known]:
        known[word] = max(lexicon.get(s, 0.0) for s in stems(word))
    hits = [(i, w) for i, w in enumerate(map(known.__getitem__, words)) if w]
    strong = {words[i]: weight for i, weight in hits if weight >= _STRONG}
    top = sorted(strong.values(), reverse=True)[:2] + [0.0, 0.0]
    persons = [i for i, w in enumerate(words) if w in SECOND_PERSON] if hits else []
    near = at = 0
    for i, _ in hits:
        while at < len(persons) and persons[at] < i - _NEAR:
            at += 1
        near += at < len(persons) and persons[at] <= i + _NEAR
    n, chars = max(1, len(words)), max(1, len(text))
    coded = text.encode()
    capitals = len(coded) - len(coded.translate(None, _CAPITALS))
    signs = len(coded) - len(coded.translate(None, _PUNCTUATION))
    return (
        sum(w >= _STRONG for _, w in hits) / n,
        float(len(strong)),
        len(hits) / n,
        sum(w for _, w in hits) / n,
        top[0],
        top[1],
        near / n,
        len(persons) / n,
        capitals / chars,
        text.count("!") / chars,
        signs / chars,
        (len(_SIGNS_INSIDE.findall(lower)) + len(joined)) / n,
        math.log1p(len(words)),
    )


def add_features(
    docs: DataFrame, lexicon: dict[str, float], text_col: str = "text", keep=None
) -> DataFrame:
    """Add one column for each of FEATURES; a null text counts as empty."""

    def start():
        known: dict[str, float] = {}

        def compute(texts: list[str | None]):
            rows = [text_features(t or "", lexicon, known) for t in texts]
            return list(zip(*rows, strict=True)) or [[]] * len(FEATURES)

        return compute

    return annotate(docs, [text_col], [StructField(f, DoubleType()) for f in FEATURES], start, keep)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = TRAIN_DOCUMENTS,
) -> ToxicityModel:
    """Learn from documents labelled 1 (toxic) or 0; other labels and null ids are ignored."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_documents)
    )
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .persist()
    )
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        sample.unpersist()
        return ToxicityModel({}, counts.get(1, 0) / total if total else 0.0)
    lexicon = learn_lexicon(sample)
    part = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(CALIBRATION_PART))
    ready = (
        VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        .transform(add_features(sample, lexicon, "text", ["id", "label"]))
        .select("features", F.col("label").cast("double").alias("label"), part.alias("part"))
        .coalesce(4)  # a bounded sample, read once per tree level
        .persist()
    )
    held = ready.where("part = 0")
    grown = ready.where("part > 0")
    if grown.select("label").distinct().count() < 2:
        grown = ready
    if held.select("label").distinct().count() < 2:
        held = ready
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(grown)
    calibration = IsotonicRegression(featuresCol="raw").fit(
        trees.transform(held).select(
            vector_to_array("probability")[1].alias("raw"), "label"
        )
    )
    ready.unpersist()
    sample.unpersist()
    return ToxicityModel(lexicon, counts[1] / total, trees, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score``, from 0 to 1, to each text's row; null and empty texts get one too.

    Of the other columns, ``keep`` stay (default all); a column named ``score`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    if model.trees is None:
        return docs.select(
            *(quoted(c) for c in kept), F.lit(float(model.base_rate)).alias("score")
        )
    # Other columns travel in one struct, so that no name can clash with a step's own columns.
    packed = docs.select(
        F.struct(*(quoted(c) for c in kept)).alias("row"), F.col(quoted(text_col)).alias("text")
    )
    features = add_features(packed, model.lexicon, "text", ["row"])
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    raw = model.trees.transform(assembled).select(
        "row", vector_to_array("probability")[1].alias("raw")
    )
    scored = model.calibration.transform(raw)
    fields = (F.col("row")[c].alias(c) for c in kept)
    score = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return scored.select(*fields, score.alias("score"))
