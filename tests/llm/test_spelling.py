"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from quadlens.llm.spelling import count_words, near_words, variant_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words() -> dict[str, int]:
    """Random words of few letters, so that many are near; the long ones span several windows."""
    pick = random.Random(7)
    words = {"".join(pick.choices("abé", k=pick.randrange(1, 9))) for _ in range(400)}
    for _ in range(40):
        long = "".join(pick.choices("ab", k=pick.randrange(15, 40)))
        at = pick.randrange(len(long))
        words |= {long, long[:at] + long[at + 1 :], long[:at] + "b" + long[at + 1 :], long + "a"}
    return {w: pick.choice([5, 6, 25, 30, 125, 150, 900]) for w in sorted(words)}


def test_near_words_are_all_pairs_one_edit_apart(spark):
    words = made_up_words()
    found = near_words(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    pairs = Counter(frozenset([(r["a"], r["n_a"]), (r["b"], r["n_b"])]) for r in found)
    ordered = sorted(words)
    assert pairs == Counter(
        frozenset([(a, words[a]), (b, words[b])])
        for i, a in enumerate(ordered)
        for b in ordered[i + 1 :]
        if one_edit(a, b)
    )


def test_forms_and_roots(spark):
    words = made_up_words() | {"x" * 20_000: 5, "x" * 19_999: 50}
    form, want = {}, {}
    for word, n in words.items():
        near = [w for w in words if abs(len(w) - len(word)) < 2 and one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best is not None and words[best] >= 5 * n else None
        want[word] = (form[word], n, len(near), words.get(form[word]))
    rows = variant_groups(
        spark.createDataFrame(
            [(w, n, -1) for w, n in words.items()] + [(None, 5, 0), ("null", None, 0)],
            "word string, n int, n_near int",
        )
    ).collect()
    assert len(rows) == len(words)
    for r in rows:
        root = r["word"]
        while form[root] is not None:
            root = form[root]
        assert r["root"] == root
        assert (r["form"], r["n"], r["n_near"], r["form_n"]) == want[r["word"]]


def test_counts_and_empty_tables(spark):
    found = spark.createDataFrame([("letter",)] * 5 + [("words",)] * 9 + [(None,)] * 9, "word string")
    assert [tuple(r) for r in count_words(found).collect()] == [("letter", 5)]
    assert variant_groups(count_words(found.limit(0))).count() == 0
