"""Toxicity, quality rules, decontamination and URL filtering against definitions and labels."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadlens.llm import queries
from quadlens.llm.decontaminate import find_items
from quadlens.llm.quality import (
    DEFAULT_FIELD,
    content_share,
    fit_line_field,
    line_features,
    repeated_words,
    score_quality,
    viterbi,
)
from quadlens.llm.toxicity import fit_toxicity, score_toxicity, text_features
from quadlens.llm.urlfilter import host_reputation, judge_urls
from tests.conftest import data_dir


def test_toxicity_of_held_out_documents(spark):
    rows = queries.toxicity_scores(spark, data_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    judged = Counter(
        (r["toxic"], r["predicted"]) for r in rows.join(labels, "doc_id").collect()
    )
    assert judged[1, 1] > 0.85 * (judged[1, 1] + judged[1, 0])
    assert judged[0, 1] < 0.01 * (judged[0, 1] + judged[0, 0])


def test_toxicity_of_odd_rows(spark, texts):
    # Made up for the test: short insults and neutral lines, one of each per number.
    docs = texts(*(f"you are an idiot, number {i}" if i % 2 else f"a fine day {i}" for i in range(60)))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = fit_toxicity(docs, labels)
    odd = texts(None, "", "x " * 100_000, "IDIOT you", "IDIOT you")
    rows = score_toxicity(odd, model).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "label", "score"}
    assert all(0 <= r["score"] <= 1 for r in rows) and rows[3]["score"] == rows[4]["score"]
    assert score_toxicity(odd.limit(0), model).count() == 0
    assert {r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.0}


def test_letters_set_apart_are_read_as_words():
    assert text_features("i.d.i.o.t", {"idiot": 5.0}, {})[1] == 1
    assert text_features("", {}, {})[0] == 0


def test_viterbi_finds_the_best_labels():
    pick = random.Random(1)
    for _ in range(200):
        gain, stay = [pick.uniform(-2, 2) for _ in range(pick.randrange(1, 8))], pick.uniform(-1, 2)

        def worth(labels, gain=gain, stay=stay):
            kept = sum(a == b for a, b in itertools.pairwise(labels))
            return sum(g for g, label in zip(gain, labels, strict=True) if label) + stay * kept

        best = max(itertools.product([False, True], repeat=len(gain)), key=worth)
        assert worth(viterbi(gain, stay)) == pytest.approx(worth(best))


def plain_measures(text):
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)), len(covered),
        len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


def test_quality_measures_follow_their_definition(texts, documents):
    odd = texts(None, "", " \n\t", "a b c a b c", "a\xa0b\x1cc é\né\né", "word " * 60_000, "a b c d\n" * 40)
    for docs in (odd, documents):
        for r in score_quality(docs, DEFAULT_FIELD).collect():
            assert tuple(r)[len(docs.columns) :][:6] == plain_measures(r["text"] or "")
            assert not (r["base_failed"] and r["kept"])
    assert score_quality(odd.limit(0), DEFAULT_FIELD).count() == 0
    assert repeated_words([b"a"] * 4) == 4


def test_quality_rules_tell_good_documents_from_bad(spark):
    docs, labels = (
        spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = fit_line_field(docs, labels.where(~held_out))
    judged = score_quality(docs, field, keep=["doc_id"]).where("not base_failed")
    rows = judged.join(labels.where(held_out), "doc_id").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in rows]) > 0.98
    assert fit_line_field(docs, labels.limit(0)) == DEFAULT_FIELD


def test_an_article_between_boilerplate_is_told_from_it(spark):
    docs, labels = (
        spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels")
    )
    field = fit_line_field(docs, labels)
    # Made up for the test: a menu and a footer around plain sentences.
    menu = "\n".join(f"Home | About | Item {i} | $$$ | ###" for i in range(6))
    article = "\n".join(
        f"The {w} bridge was built by the people of the town and still carries the road."
        for w in ("old", "long", "new", "small", "stone", "last")
    )

    def share(text):
        return content_share(line_features(text.split("\n")), field)

    assert share(menu) == 0 and share(article) == 1
    mixed = len(article.split()) / len((article + " " + menu + " " + menu).split())
    assert share(f"{menu}\n{article}\n{menu}") == pytest.approx(mixed)


def plain_leaks(docs, items):
    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    wanted = [(i, shingles(t)) for i, t in items]
    out = []
    for doc, text in docs:
        own = shingles(text)
        out += [(doc, i, len(s & own) / len(s)) for i, s in wanted if s and len(s & own) >= 0.8 * len(s)]
    return sorted(out)


def test_leaks_equal_plain_containment(spark, documents):
    items = spark.read.parquet(f"{data_dir('odd')}/benchmark.parquet")
    expected = plain_leaks(documents.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert expected
    for block_chars in (20_000_000, 2_000):
        found = find_items(documents, items, block_chars=block_chars).collect()
        assert sorted(map(tuple, found)) == expected


def test_leaks_of_edited_and_odd_items(spark, texts):
    words = [f"w{i}" for i in range(60)]
    edited = [*words[:30], "changed", *words[31:]]
    long = ["x"] * 50_000
    docs = texts(None, "", " ".join(long + edited + long), " ".join(words[:40]), "one two three")
    items = spark.createDataFrame(
        [(1, " ".join(words)), (1, " ".join(words)), (2, None), (3, "one two three"), (4, "x x x x x x")],
        "item_id long, text string",
    )
    found = sorted(map(tuple, find_items(docs, items).collect()))
    share = 51 / 56
    assert found == [(2, 1, share), (2, 1, share), (2, 4, 1.0), (4, 3, 1.0)]
    assert find_items(docs, items.limit(0)).count() == find_items(docs.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark, texts):
    docs = texts("so France is, Paris!", "is france Paris", "前文。这座老桥的北端有一座小石塔。后文", "这座桥", "塔 老桥的", "yes")
    items = [(1, "France is Paris"), (2, "这座老桥的北端有一座小石塔"), (3, "这座桥"), (4, "Yes"), (5, "老桥")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, find_items(docs, items).collect()))
    assert found == [(0, 1, 1.0), (2, 2, 1.0), (2, 5, 1.0), (3, 3, 1.0), (4, 5, 1.0)]


RULES = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "com", "/de/")]


def test_url_parts_and_rules(spark):
    cases = {
        "http://B.A.ORG/x/1?y#z": ("b.a.org", "/x/1", "a.org/x/", "block"),
        "http://a.org/y": ("a.org", "/y", "org/", "allow"),
        "http://aa.org?x=/x/": ("aa.org", "", None, "allow"),
        "x://É.com/de/a://b": ("É.com", "/de/a://b", "com/de/", "block"),
        "x://É.com/de/a": ("É.com", "/de/a", "com/de/", "block"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(rows, RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert judge_urls(rows.limit(0), RULES).count() == 0


def test_reputation_leans_on_the_domain_until_a_host_has_evidence(spark):
    rows = [("bad.x.com", 1)] * 200 + [("good.x.com", 0)] * 200 + [("new.x.com", None)]
    rows += [("a.y.net", 1)] * 300 + [("b.y.net", None), ("c.z.net", 0), ("", None)]
    found = {
        r["host"]: r
        for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()
    }
    assert found["bad.x.com"]["lower"] > 0.9 and found["good.x.com"]["mean"] < 0.1
    assert 0.3 < found["new.x.com"]["mean"] < 0.7
    assert found["b.y.net"]["mean"] > found["new.x.com"]["mean"]
    assert all(r["lower"] <= r["mean"] for r in found.values())


def test_posterior_equals_a_plain_calculation(spark):
    """One domain under one suffix: every level above the hosts has the same outcomes."""
    hosts = {"a.x.com": (9, 10), "b.x.com": (1, 20), "c.x.com": (0, 0)}
    rows = [(h, int(i < bad)) for h, (bad, n) in hosts.items() for i in range(n)] + [("c.x.com", None)]
    found = host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()

    def posterior(groups, center):
        spread = center * (1 - center)
        held = [(bad, n) for bad, n in groups if n]
        off = sum((bad - n * center) ** 2 / n for bad, n in held)
        rest = sum((n - 1) * spread for _, n in held)
        strength = 1 / min(0.9, max(0.01, (off - len(held) * spread) / rest)) - 1
        return [((bad + strength * center) / (n + strength), n + strength) for bad, n in groups]

    center = 11 / 32
    for _ in ("suffix", "domain"):
        center = posterior([(10, 30)], center)[0][0]
    for host, (mean, weight) in zip(hosts, posterior([*hosts.values()], center), strict=True):
        row = next(r for r in found if r["host"] == host)
        assert row["mean"] == pytest.approx(mean)
        assert row["lower"] == pytest.approx(mean - 1.64 * (mean * (1 - mean) / (weight + 1)) ** 0.5)


def test_a_host_is_blocked_by_its_record(spark):
    pages = ["http://bad.com.cn/new", "http://good.com.cn/new", "http://bad.com.cn/fine/"]
    pages = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    known = [(f"http://{h}.com.cn/{i}", int(h == "bad")) for h in ("bad", "good") for i in range(200)]
    known = spark.createDataFrame(known, "url string, bad int")
    rules = [("allow", "com.cn", "/fine/")]
    found = judge_urls(pages, rules, outcomes=known, long_suffixes=["com.cn"]).orderBy("page_id")
    assert [r["verdict"] for r in found.collect()] == ["block", "allow", "allow"]
