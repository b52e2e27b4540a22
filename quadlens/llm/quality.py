"""Quality rules: keep documents that are mostly content.

Two checks decide. The base check rejects texts that are very short or mostly repeat themselves.
The line check labels every line as content or boilerplate with a linear-chain conditional random
field, so that a line is judged together with its neighbours, and asks that content makes up at
least half of the text's words.

The field's weights are learned from documents labelled good or bad, whose lines inherit the
label. It learns from sequences joined from pieces of both kinds, so that it meets lines where
content ends and boilerplate begins, as on a page with a menu above its article.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, LongType, StructField

from quadlens.llm.batches import annotate

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Training: at most this many labelled documents, in sequences of this many lines that are joined
# from pieces of up to so many lines.
TRAIN_DOCUMENTS = 4000
TRAIN_LINES = 64
PIECE_LINES = 16
_STEPS = 150
_RATE = 0.5
_RIDGE = 1e-3

# What a line shows about itself, each from 0 to 1; the first is constant.
LINE_FEATURES = (
    "one", "symbols", "capitals", "repeated_words", "seen_before", "short", "ends_sentence",
    "digits", "exclaims",
)
_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineField:
    """Weights of the field for the label content; boilerplate has weight zero throughout.

    ``line`` weighs LINE_FEATURES, ``stay`` rewards neighbours with the same label.
    """

    line: tuple[float, ...]
    stay: float


#: Used when no labelled documents are given: plain lines are content, noisy ones boilerplate.
DEFAULT_FIELD = LineField((2.0, -12.0, -6.0, -5.0, -3.0, -0.5, 1.0, -4.0, -6.0), 1.0)


def line_features(lines: list[str]) -> np.ndarray:
    """One row of LINE_FEATURES for every line that has a word, and its number of words last."""
    rows = []
    seen: set[str] = set()
    for line in lines:
        words = line.encode().split()
        if not words:
            continue
        n = len(line)
        rows.append((
            1.0,
            min(1.0, 3 * sum(map(line.count, SYMBOLS)) / n),
            float(n > 3 and line.isupper()),
            1 - len(set(words)) / len(words),
            float(line in seen),
            float(len(words) < 4),
            float(line.rstrip()[-1:] in ".?!…"),
            min(1.0, 3 * sum(map(line.count, "0123456789")) / n),
            min(1.0, 3 * line.count("!") / n),
            float(len(words)),
        ))
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, len(LINE_FEATURES) + 1)


def viterbi(gain: list[float], stay: float) -> list[bool]:
    """The likeliest labels of a chain: ``gain[i]`` is what content at i scores over boilerplate."""
    content = boiler = 0.0
    came: list[tuple[bool, bool]] = []
    for g in gain:
        from_content = content + stay >= boiler, content > boiler + stay
        came.append(from_content)
        content, boiler = (
            max(content + stay, boiler) + g,
            max(content, boiler + stay),
        )
    label, labels = content >= boiler, []
    for to_content, to_boiler in reversed(came):
        labels.append(label)
        label = to_content if label else to_boiler
    return labels[::-1]


def content_share(features: np.ndarray, field: LineField) -> float:
    """The share of words on lines labelled content; 0 for a text without words."""
    if not len(features):
        return 0.0
    words = features[:, -1]
    labels = viterbi((features[:, :-1] @ np.array(field.line)).tolist(), field.stay)
    return float(words @ np.array(labels) / words.sum())


def train_field(sequences: np.ndarray, real: np.ndarray, content: np.ndarray) -> LineField:
    """Maximise the conditional likelihood of the labels by gradient ascent.

    ``sequences`` has shape (n, lines, features), ``real`` marks lines that exist, and ``content``
    holds each line's label. Expected label counts come from a forward and a backward pass over all
    sequences at once.
    """
    n, length, width = sequences.shape
    weights, stay = np.zeros(width), 0.0
    weight = real / real.sum()
    pair = weight[:, 1:]
    alike = content[:, 1:] == content[:, :-1]
    speed, stay_speed = np.full(width, 1e-6), 1e-6
    for _ in range(_STEPS):
        gain = sequences @ weights * real
        ahead = np.zeros((n, length, 2))
        back = np.zeros((n, length, 2))
        ahead[:, 0, 1] = gain[:, 0]
        for i in range(1, length):
            a = ahead[:, i - 1]
            ahead[:, i, 0] = np.logaddexp(a[:, 0] + stay, a[:, 1])
            ahead[:, i, 1] = np.logaddexp(a[:, 0], a[:, 1] + stay) + gain[:, i]
        for i in range(length - 2, -1, -1):
            b = back[:, i + 1] + np.stack([np.zeros(n), gain[:, i + 1]], 1)
            step = np.stack(
                [np.logaddexp(b[:, 0] + stay, b[:, 1]), np.logaddexp(b[:, 0], b[:, 1] + stay)], 1
            )
            back[:, i] = np.where(real[:, i + 1, None] > 0, step, 0.0)
        both = ahead + back
        likely = 1 / (1 + np.exp(np.clip(both[..., 0] - both[..., 1], -50, 50)))
        whole = np.logaddexp(both[:, :-1, 0], both[:, :-1, 1])
        nxt = back[:, 1:] + np.stack([np.zeros_like(gain[:, 1:]), gain[:, 1:]], 2)
        same = np.logaddexp(ahead[:, :-1, 0] + nxt[..., 0], ahead[:, :-1, 1] + nxt[..., 1]) + stay
        slope = ((content - likely) * weight).reshape(-1) @ sequences.reshape(-1, width)
        slope -= _RIDGE * weights
        stay_slope = float(((alike - np.exp(np.minimum(same - whole, 0))) * pair).sum())
        stay_slope -= 10 * _RIDGE * stay
        speed += slope**2
        stay_speed += stay_slope**2
        weights = weights + _RATE * slope / np.sqrt(speed)
        stay += _RATE * stay_slope / np.sqrt(stay_speed)
    return LineField(tuple(weights.tolist()), float(stay))


def mixed_sequences(
    documents: list[tuple[bool, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training input for ``train_field``: pieces of good and bad documents in mixed order.

    Every line is used, and lines of the rarer label so often that both weigh about the same.
    """
    shuffle = random.Random(0)
    pieces: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for label, lines in documents:
        at = 0
        while at < len(lines):
            length = shuffle.randint(1, PIECE_LINES)
            pieces[label].append(lines[at : at + length])
            at += length
    size = {label: sum(map(len, held)) for label, held in pieces.items()}
    order = [
        (label, piece)
        for label, held in pieces.items()
        for piece in held * max(1, round(size[not label] / max(1, size[label])))
    ]
    shuffle.shuffle(order)
    lines = np.concatenate([piece for _, piece in order])
    content = np.repeat([float(label) for label, _ in order], [len(piece) for _, piece in order])
    n = -(-len(lines) // TRAIN_LINES)
    spare = n * TRAIN_LINES - len(lines)
    real = np.pad(np.ones(len(lines)), (0, spare)).reshape(n, -1)
    sequences = np.pad(lines, ((0, spare), (0, 0))).reshape(n, TRAIN_LINES, -1)
    return sequences, real, np.pad(content, (0, spare)).reshape(n, -1)


def fit_line_field(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = TRAIN_DOCUMENTS,
) -> LineField:
    """Learn the field from documents labelled 1 (good) or 0 (bad).

    Uses at most ``max_documents`` labels, chosen by a hash of the id, and every line of their
    documents. Falls back to ``DEFAULT_FIELD`` when one of the two labels has no document.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_documents)
    )
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id"
    )

    def start():
        return lambda texts: [
            [line_features((t or "").split("\n"))[:, :-1].reshape(-1).tolist() for t in texts]
        ]

    rows = (
        annotate(sample, ["text"], [StructField("lines", ArrayType(FloatType()))], start, ["label"])
        .limit(max_documents)
        .toPandas()
    )
    documents = [
        (bool(label), np.asarray(flat, np.float64).reshape(-1, len(LINE_FEATURES)))
        for label, flat in zip(rows["label"], rows["lines"], strict=True)
    ]
    if len({label for label, lines in documents if len(lines)}) < 2:
        return DEFAULT_FIELD
    return train_field(*mixed_sequences(documents))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def measure(text: str, field: LineField) -> tuple:
    """The values of the columns that ``score_quality`` adds, in their order."""
    words = text.encode().split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(_SPACE)]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    share = content_share(line_features(filled), field)
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeats,
        failed,
        not failed and share >= MIN_CONTENT_SHARE,
        share,
    )


def score_quality(
    docs: DataFrame, field: LineField, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add each text's counts, the base verdict, ``content_share`` and the decision ``kept``.

    Words are runs of characters other than ASCII white space. A null or empty text has no words
    and fails. Rows are judged one by one: repeated rows get the same verdict. Of the other
    columns, ``keep`` stay (default all), and ones named like the added ones are replaced.
    """
    added = [
        StructField("n_words", LongType()),
        StructField("word_chars", LongType()),
        StructField("n_symbols", LongType()),
        StructField("n_dup_lines", LongType()),
        StructField("n_repeat_words", LongType()),
        StructField("base_failed", BooleanType()),
        StructField("kept", BooleanType()),
        StructField("content_share", DoubleType()),
    ]

    def start():
        def compute(texts: list[str | None]):
            rows = [measure(t or "", field) for t in texts]
            return list(zip(*rows, strict=True)) or [[]] * len(added)

        return compute

    return annotate(docs, [text_col], added, start, keep)
