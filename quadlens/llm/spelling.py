"""Groups of spelling variants: words that one changed letter turns into a more frequent word.

Let V be a minimised acceptor of the vocabulary and E a transducer that replaces, inserts or
deletes one letter. V composed with E and V again accepts the pairs of words one edit apart.

The composed machine runs in partitions. A word is cut into a few windows, and an edit lies in
one of them, so two near words agree on all that is outside it. Words that agree there make one
partition: its runs start in one state, behind the common head, and end in one, before the
common tail. Each partition composes small acceptors of what its words have in the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.sources.storage import cut_lineage

# A window has about this many letters, but no word has more than _MOST_WINDOWS.
WINDOW = 4
_MOST_WINDOWS = 4
# A word is a variant of a near word that occurs at least so many times as often.
DOMINANCE = 5
MIN_LETTERS = 6
MIN_COUNT = 5
_BATCH_PAIRS = 10_000

State = list  # [whether a word may end here, next state by letter]


def minimal_acceptor(words: list[str]) -> State:
    """The smallest automaton that accepts just ``words``, which must be sorted; its start state."""
    known: dict[tuple, State] = {}
    path: list[State] = [[False, {}]]
    last = ""

    def close(length: int) -> None:
        """Replace the states behind the first ``length`` letters by equal ones known before."""
        while len(path) > length + 1:
            state = path.pop()
            key = (state[0], *((letter, id(then)) for letter, then in state[1].items()))
            path[-1][1][last[len(path) - 1]] = known.setdefault(key, state)

    for word in words:
        shared = len(commonprefix([last, word]))
        close(shared)
        for letter in word[shared:]:
            path[-1][1][letter] = [False, {}]
            path.append(path[-1][1][letter])
        path[-1][0] = True
        last = word
    close(0)
    return path[0]


def replaced_letter(words: State) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words that differ in one letter, each pair once."""
    runs = [(words, words, "", "", False)]
    while runs:
        one, two, a, b, edited = runs.pop()
        if edited and one[0] and two[0]:
            yield a, b
        for letter, then in one[1].items():
            if letter in two[1]:
                runs.append((then, two[1][letter], a + letter, b + letter, edited))
            if not edited:
                for other, past in two[1].items():
                    if letter < other:
                        runs.append((then, past, a + letter, b + other, True))


def added_letter(short: State, long: State, at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs of a word of ``short`` and one of ``long`` that has one more letter, each pair once.

    The letter counts as added at the first place where the words differ. ``at_end`` tells
    whether it may be the last one.
    """
    runs = [(short, long, "", "", False)]
    while runs:
        one, two, a, b, edited = runs.pop()
        if edited and one[0] and two[0]:
            yield a, b
        for letter, then in one[1].items():
            if letter in two[1]:
                runs.append((then, two[1][letter], a + letter, b + letter, edited))
        if not edited:
            for added, past in two[1].items():
                if at_end and one[0] and past[0]:
                    yield a, b + added
                for letter, then in one[1].items():
                    if letter != added and letter in past[1]:
                        runs.append(
                            (then, past[1][letter], a + letter, b + added + letter, True)
                        )


def count_words(
    found: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """The distinct values of ``word`` with their number of rows ``n``, without short and rare ones."""
    counted = found.where(F.length("word") >= min_letters).groupBy("word")
    return counted.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _partitions(words: DataFrame) -> DataFrame:
    """Each word once for every window, by the length of the shorter word of a pair."""
    length = F.length("word")
    n = F.col("short_length")
    windows = F.greatest(F.lit(2), F.least(F.lit(_MOST_WINDOWS), F.ceil(n / WINDOW))).cast("int")
    return (
        words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short_length"))
        .where(n > 0)
        .withColumn("windows", windows)
        .withColumn("window", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .withColumn("start", F.expr("int(window * short_length div windows)"))
        .withColumn("end", F.expr("int((window + 1) * short_length div windows)"))
        .withColumn("past", F.col("end") + length - n)
        .select(
            F.xxhash64(n, "start", F.expr("left(word, start)"), F.expr("substr(word, past + 1)"))
            .alias("partition"),
            "short_length", "start", "end", "word", "n",
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once: ``a, n_a, b, n_b``.

    ``words`` has distinct words and their counts, ``word`` and ``n``.
    """
    dealt = _partitions(words).repartition("partition").sortWithinPartitions("partition")

    def pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, same_hash in groupby(rows, key=lambda row: row[0]):
            held = list(same_hash)
            if len(held) == 1:
                continue
            found: dict[tuple, tuple[dict, dict]] = {}
            for _, short_length, start, end, word, n in held:
                more = len(word) - short_length
                outside = (short_length, start, end, word[:start], word[end + more :])
                inside = found.setdefault(outside, ({}, {}))[more]
                inside[word[start : end + more]] = n
            for (_, _, _, head, tail), (short, long) in found.items():
                if not short or len(short) + len(long) == 1:
                    continue
                one = minimal_acceptor(sorted(short))
                for a, b in replaced_letter(one):
                    yield head + a + tail, short[a], head + b + tail, short[b]
                if long:
                    for a, b in added_letter(one, minimal_acceptor(sorted(long)), not tail):
                        yield head + a + tail, short[a], head + b + tail, long[b]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in stream for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        made = pairs(rows)
        types = {"a": pa.string(), "n_a": pa.int64(), "b": pa.string(), "n_b": pa.int64()}
        while some := list(islice(made, _BATCH_PAIRS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*some), types.values())], names=[*types]
            )

    return dealt.mapInArrow(run, "a string, n_a long, b string, n_b long")


def variant_groups(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Every word with its more frequent form and the root that forms lead to.

    ``words`` has distinct words and their counts, ``word`` and ``n``; rows with a null in either
    are left out, and an empty table gives none. Returns ``word, form, root, n, n_near, form_n``.
    ``form`` is the near word of largest count, the smallest by code points among equals, if that
    count is at least ``dominance`` times the word's own, else null. ``root`` follows forms to the
    last one; a word without a form is its own root.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).dropna()
    words = cut_lineage(words)
    pairs = near_words(words)
    both = F.array(
        F.struct(F.col("a").alias("word"), (-F.col("n_b")).alias("less"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), (-F.col("n_a")).alias("less"), F.col("a").alias("near")),
    )
    near = (
        pairs.select(F.inline(both))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    )
    most = -F.col("best.less")
    has_form = most >= dominance * F.col("n")
    formed = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, most).alias("form_n"),
        )
    )
    # Counts grow with every form, so that chains of forms are short and end.
    steps = formed.where("form is not null").selectExpr("word as at", "form as to")
    moving = steps.select(F.col("at").alias("word"), F.col("to").alias("root"))
    roots = moving.limit(0)
    while True:
        moved = cut_lineage(moving.join(steps, F.col("root") == F.col("at"), "left"))
        roots = roots.unionByName(moved.where("to is null").select("word", "root"))
        moving = moved.where("to is not null").select("word", F.col("to").alias("root"))
        if moving.isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
