"""Whole-dump profiles against plain Python, classifiers' held-out rows, and hot join keys."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quadlens.operators import crawl, features, learn
from quadlens.operators.components import connected_components
from quadlens.plans import jobs, queries
from quadlens.sources.lines import crawl_fetches, quad_store, read_table
from quadlens.sources.storage import job_dir, new_version_id
from tests.conftest import data_dir
from tests.nquads_scan import read_line

TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def parsed(spark, folder):
    """``(dump_file, terms or None)`` of every line, by the plain reader."""
    lines = read_table(spark, data_dir(folder), "nq_lines").collect()
    return [(r.dump_file, read_line(r.value)[2]) for r in lines]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_class_predicate_profile(spark, folder):
    classes, uses = defaultdict(list), defaultdict(list)
    for _, terms in parsed(spark, folder):
        if terms:
            subject, predicate, obj, _ = terms
            typed = predicate[1].lower() == TYPE.lower()
            (classes if typed else uses)[subject].append(obj if typed else predicate)
    expected = Counter()
    for subject, own in classes.items():
        for cls, n in Counter(own).items():
            for predicate, m in Counter(uses[subject]).items():
                expected[cls, predicate] += n * m
    rows = queries.class_predicate_profile(spark, data_dir(folder)).collect()
    assert {(tuple(r["class"]), tuple(r["predicate"])): r["n"] for r in rows} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dump_profile_counts(spark, folder):
    lines = parsed(spark, folder)
    quads = [t for _, t in lines if t]
    types = {t[2] for t in quads if t[1] == ("iri", TYPE, None, None)}
    row = queries.dump_profile_counts(spark, data_dir(folder)).first()
    assert tuple(row) == (len(lines), len({t[1] for t in quads}), len(types))


def test_text_report_counts(spark):
    quads = [t for _, t in parsed(spark, "sf0.001") if t]
    literals = [t[2] for t in quads if t[2][0] == "literal"]
    report = queries.literal_text_report(spark, data_dir("sf0.001")).collect()
    found = {(r["section"], r["key"]): r["n"] for r in report}
    assert found["count", "literals"] == len(literals)
    assert found["count", "english"] == sum(t[2] == "en" for t in literals)
    assert found["count", "documents"] == len({t[1] for t in literals if t[2] == "en"})
    languages = Counter(t[2] for t in literals)
    assert {k: n for (s, k), n in found.items() if s == "language"} == languages


def test_crawl_fetch_yield(spark):
    documents = defaultdict(list)
    for dump_file, terms in parsed(spark, "odd"):
        if terms and terms[3][0] == "iri":
            documents[dump_file, terms[3][1]].append(terms[0])
    expected = {}
    for r in crawl_fetches(spark, data_dir("odd")).collect():
        subjects = documents[r.dump_file, r.graph_iri] if r.http_status == 200 else []
        expected[r.fetch_id] = (len(subjects), len(set(subjects)))
    rows = queries.crawl_fetch_yield(spark, data_dir("odd")).collect()
    assert {r.fetch_id: (r.n_quads, r.n_subjects) for r in rows} == expected


def split_examples(examples, key, digits):
    """Held-out ``(id, label)`` pairs, and how often each label is left to learn from."""
    rows = [(r[key], r["label"]) for r in examples.collect()]
    held = sorted(r for r in rows if r[0][0] in digits)
    return held, Counter(label for i, label in rows if i[0] not in digits)


def test_class_predictor_judges_every_held_out_subject(spark):
    examples = learn.class_examples(quad_store(spark, data_dir("sf0.001")))[0]
    held, fitted = split_examples(examples, "subject_id", "0123")
    rows = queries.class_predictor(spark, data_dir("sf0.001")).collect()
    assert sorted((r["subject_id"], r["label"]) for r in rows) == held
    usual = fitted.most_common(1)[0][0]
    right = sum(r["label"] == r["predicted"] for r in rows)
    assert right >= 2 * sum(label == usual for _, label in held)


def test_language_classifier_judges_every_held_out_text(spark):
    examples = learn.language_examples(quad_store(spark, data_dir("sf0.01")))
    held, _ = split_examples(examples, "text_id", "012")
    rows = queries.language_tag_classifier(spark, data_dir("sf0.01")).collect()
    assert sorted((r["text_id"], r["label"]) for r in rows) == held
    assert sum(r["label"] == r["predicted"] for r in rows) >= 0.85 * len(held)


def test_topics_and_clusters_cover_every_text_with_words(spark):
    tables = data_dir("sf0.001")
    texts = {r.text_id for r in queries.tokenize_texts(spark, tables).collect() if r.tokens}
    for query in (queries.text_clusters, queries.topic_model):
        assert {r.text_id for r in query(spark, tables).collect()} == texts


def test_topics_spread_over_the_texts(spark):
    rows = queries.topic_model(spark, data_dir("sf0.01")).groupBy("top_topic").count().collect()
    assert max(r["count"] for r in rows) < 0.5 * sum(r["count"] for r in rows)


def test_dump_folder_may_mix_plain_and_gzip_files(spark):
    root = job_dir(spark, "test_dump_folder", new_version_id())
    # Made up for the test: the last line of each file is not a quad.
    for codec, lines in (("gzip", [f'<s> <{TYPE}> <c> <g> .', "oops"]), ("none", ["<a> <b> <c> <g> .\r", "#"])):
        rows = spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1)
        rows.write.mode("append").text(f"{root}/dumps", compression=codec)
    report = jobs.load_dump_folder(spark, f"{root}/dumps", f"{root}/out").collect()
    found = {r.dump_file.endswith(".gz"): tuple(r)[1:] for r in report}
    assert found == {True: (2, 1, 1, 1, 1), False: (2, 1, 1, 1, 0)}


def test_dump_folder_is_reported_on_and_checked_in_one_read_of_its_table(spark, monkeypatch, tmp_path):
    # Files made up for the test: quads only, rejected lines only, and none at all.
    files = {"quads": f"<s> <{TYPE}> <c> .\n" * 2 + f"<s> <{TYPE}> <c> <g> .\n" * 3, "bad": "oops\n\n", "empty": ""}
    (tmp_path / "dumps").mkdir()
    for name, text in files.items():
        (tmp_path / "dumps" / name).write_text(text)
    report = jobs.load_dump_folder(spark, str(tmp_path / "dumps"), str(tmp_path / "out"))
    found = {r.dump_file.rsplit("/", 1)[1]: tuple(r)[1:] for r in report.collect()}
    assert found == {"quads": (5, 3, 2, 1, 1), "bad": (2, 0, 2, 0, 0)}
    # The report is made while the written rows are checked, so nothing is left to read.
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()

    write = jobs.write_version
    monkeypatch.setattr(jobs, "write_version", lambda df, *a, **k: write(df.where("outcome = 'quad'"), *a, **k))
    with pytest.raises(RuntimeError, match="7 lines gave 3 quads"):
        jobs.load_dump_folder(spark, str(tmp_path / "dumps"), str(tmp_path / "lossy"))


def test_empty_dump_can_be_ingested(spark):
    none = spark.createDataFrame([], "dump_file string, line_no long, value string")
    done = jobs.ingest_dump(none, job_dir(spark, "test_empty_dump", new_version_id()))
    assert done.quads.count() == done.errors.count() == 0


@pytest.fixture
def small_skew(spark):
    """Settings under which Spark splits even small hot partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_word_and_hot_graph_are_split(spark, small_skew):
    ids = spark.range(20_000).repartition(8)
    words = F.array(F.lit("common"), F.concat(F.lit("w"), F.col("id") % 997))
    tokens = ids.select(F.sha2(F.col("id").cast("string"), 256).alias("text_id"), words.alias("tokens"))
    assert "skew=true" in executed(features.tfidf_keywords(tokens))

    term = "named_struct('kind', 'iri', 'value', {}, 'lang', string(null), 'datatype', string(null))"
    graph = term.format("if(id % 4 > 0, 'hot', string(id % 500))")
    quads = ids.selectExpr(
        *(f"{term.format('sha2(string(id), 256)')} {c}" for c in ("subject", "predicate", "object")),
        f"{graph} graph",
    )
    new = quads.where("graph.value = '8'")
    merged = crawl.graph_replace_merge(quads, new)
    assert "skew=true" in executed(merged)
    assert merged.count() == quads.count()


def test_star_components(spark):
    edges = spark.range(1, 3000).selectExpr("id as src", "id % 3 as dst").where("src != dst")
    found = Counter(r.label for r in connected_components(edges).collect())
    assert found == Counter(r % 3 if r > 2 else r for r in range(3000))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_language_mismatches_by_the_words_of_each_language(spark, folder):
    examples = learn.language_examples(quad_store(spark, data_dir(folder))).collect()
    rows = queries.literal_language_mismatch(spark, data_dir(folder)).collect()
    by_word = defaultdict(Counter)
    words = {(r["text_id"], r["label"]): set(r["text"].lower().split()) for r in examples}
    for (_, label), found in words.items():
        for word in found:
            by_word[word][label] += 1
    assert len(rows) >= 20
    assert all(r["predicted"] != r["label"] and 0.9 <= r["confidence"] <= 1 for r in rows)
    fitting = [
        sum(by_word[w][r["predicted"]] > by_word[w][r["label"]] for w in found) * 2 > len(found)
        for r in rows
        for found in [words[r["text_id"], r["label"]]]
    ]
    assert sum(fitting) >= 0.8 * len(fitting)
    labels = {label for _, label in words}
    clear = {
        key
        for key, found in words.items()
        if len(found) >= 3
        and any(
            all(by_word[w][other] >= 5 * by_word[w][key[1]] for w in found)
            for other in labels - {key[1]}
        )
    }
    reported = clear & {(r["text_id"], r["label"]) for r in rows}
    assert len(clear) >= 20 and len(reported) >= 0.8 * len(clear)
