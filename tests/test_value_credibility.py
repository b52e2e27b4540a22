"""Credibility of conflicting values against plain Python over the test tables and small rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from quadlens.functions.terms import TERM_DDL
from quadlens.operators import credibility, entities
from quadlens.operators.ingest import ingest_quads
from quadlens.plans import queries
from quadlens.sources.lines import dump_lines
from quadlens.sources.storage import job_dir, read_latest
from tests.conftest import data_dir, normalize

QUADS = f"subject {TERM_DDL}, predicate {TERM_DDL}, object {TERM_DDL}, graph {TERM_DDL}"


def iri(value):
    return ("iri", value, None, None)


def text(value):
    return ("literal", value, None, None)


def plain_weights(claims, rounds=10):
    """Confidence by value and trust by source, claim by claim."""
    of_value, of_property, of_source = defaultdict(set), defaultdict(set), defaultdict(set)
    for s, p, o, source in claims:
        of_value[s, p, o].add(source)
        of_property[s, p].add(source)
        of_source[source].add((s, p, o))
    trust = dict.fromkeys(of_source, 1.0)
    for _ in range(rounds):
        confidence = {
            v: sum(trust[x] for x in stating) / sum(trust[x] for x in of_property[v[:2]])
            for v, stating in of_value.items()
        }
        trust = {x: sum(confidence[v] for v in said) / len(said) for x, said in of_source.items()}
    return {v: (len(of_value[v]), c) for v, c in confidence.items()}, trust


def check(values, trust, claims, rounds=10):
    want, want_trust = plain_weights(claims, rounds)
    rows = [(normalize(r)[:3], r["n_sources"], r["confidence"]) for r in values.collect()]
    assert len(rows) == len(want)
    for value, n_sources, confidence in rows:
        assert (n_sources, pytest.approx(confidence, rel=1e-9)) == want[value]
    found = {r["source"]: r["trust"] for r in trust.collect()}
    assert found == pytest.approx(want_trust, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_weighing_claim_by_claim(spark, folder):
    values = queries.value_credibility(spark, data_dir(folder))
    trust = read_latest(spark, job_dir(spark, "value_credibility") + "/hosts")
    quads = entities.consolidated_quads(ingest_quads(dump_lines(spark, data_dir(folder))))
    claims = {normalize(r) for r in credibility.host_claims(quads).collect()}
    assert claims
    check(values, trust, claims)


def test_reliable_hosts_outweigh_a_lone_one(spark):
    """Made-up hosts: a and b agree everywhere, c contradicts them, and all speak of the town's size."""
    said = [("a", f"town{i}", "100") for i in range(5)] + [("b", f"town{i}", "100") for i in range(5)]
    said += [("c", f"town{i}", "7") for i in range(5)] + [("a", "hill", "3"), ("c", "hill", "4")]
    quads = [
        (iri(s), iri("size"), text(o), iri(f"https://{host}.example.org/{page}"))
        for host, s, o in said
        for page in "xy"
    ]
    quads += [(iri("hill"), iri("size"), text("5"), g) for g in (None, iri("urn:d"), text("http://d/"))]
    claims = credibility.host_claims(spark.createDataFrame(quads + quads, QUADS))
    values, trust = credibility.weigh_claims(claims)
    check(values, trust, {normalize(r) for r in claims.collect()})
    found = {(r["subject"]["value"], r["object"]["value"]): r["confidence"] for r in values.collect()}
    assert ("hill", "5") not in found
    assert found["hill", "3"] > 0.9 > 0.1 > found["hill", "4"]


def test_missing_terms_and_empty_tables(spark):
    schema = f"subject {TERM_DDL}, predicate {TERM_DDL}, object {TERM_DDL}, source string"
    claims = [(None, iri("p"), None, "a"), (None, iri("p"), text("x"), "b"), (iri("s"), None, None, "b")]
    values, trust = credibility.weigh_claims(spark.createDataFrame(claims, schema), rounds=3)
    check(values, trust, set(claims), rounds=3)
    values, trust = credibility.weigh_claims(spark.createDataFrame([], schema), rounds=2)
    assert values.count() == trust.count() == 0


def test_claims_are_shuffled_once(spark):
    """A property's claims meet in one shuffle, which serves every grouping of the weighing."""
    said = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2")]
    quads = [(iri("s"), iri("p"), text(o), iri(f"https://{host}.example.org/")) for host, o in said]
    claims = credibility._with_sets(credibility.host_claims(spark.createDataFrame(quads * 2, QUADS)))
    plan = claims._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    rows = claims.collect()
    assert len(rows) == 4
    assert len({r["speaking"] for r in rows}) == 1
    assert len({r["stating"] for r in rows}) == 2
