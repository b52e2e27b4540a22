"""Links between resources that are the same, against judging all pairs one by one."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quadlens.functions.terms import TERM_DDL
from quadlens.operators.matching import same_resources
from quadlens.plans.jobs import link_same_resources
from quadlens.sources.storage import read_latest
from tests.conftest import normalize

TRIPLES = f"subject {TERM_DDL}, predicate {TERM_DDL}, object {TERM_DDL}"
SAME_AS = ("iri", "http://www.w3.org/2002/07/owl#sameAs", None, None)


def iri(value):
    return ("iri", value, None, None)


def text(value):
    return ("literal", value, None, None)


def plain_links(triples, spare_bits, min_agreement):
    """Every pair of resources judged by its shared facts; equal ones are linked to the first."""
    facts = defaultdict(set)
    for s, p, o in triples:
        facts[s[1]].add((p, (o[0], o[1].upper() if o[0] == "literal" else o[1], *o[2:])))
    n = Counter(f for held in facts.values() for f in held)
    bits = {f: math.log2(len(facts) / n[f]) for f in n}
    first = {}
    for r in sorted(facts):
        first.setdefault(frozenset(facts[r]), r)
    links = {}
    for a, b in combinations(sorted(facts), 2):
        same = facts[a] == facts[b] and first[frozenset(facts[a])] == a
        if not same and (first[frozenset(facts[a])], first[frozenset(facts[b])]) != (a, b):
            continue
        shared = sum(bits[f] for f in facts[a] & facts[b])
        known = min(sum(bits[f] for f in facts[r]) for r in (a, b))
        if shared >= math.log2(len(facts)) + spare_bits and shared / known >= min_agreement:
            links[a, b] = shared / known * (1 - len(facts) * 2**-shared)
    return links


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_judging_every_pair(spark, seed):
    """Groups of up to two only, so that common facts are combined again and again."""
    pick = random.Random(seed)
    triples = []
    for i in range(90):
        held = {(pick.randrange(5), int(pick.paretovariate(0.6)) % 40) for _ in range(pick.randrange(1, 9))}
        for name in [f"r{i}"] + [f"copy{i}-{c}" for c in range(pick.choice([0, 0, 1, 3]))]:
            kept = [f for f in held if name[0] == "r" or pick.random() < 0.9]
            triples += [(iri(name), iri(f"p{p}"), text(pick.choice("aA") + str(o))) for p, o in kept]
    want = plain_links(triples, 1.0, 0.6)
    rows = same_resources(spark.createDataFrame(triples * 2, TRIPLES), 1.0, 0.6, small_group=2).collect()
    assert len(want) > 20 and len(rows) == len(want)
    assert {(a, b): score for a, b, score in rows} == pytest.approx(want, abs=1e-9)


def town(name, *facts):
    return [(iri(name), iri(p), o) for p, o in facts]


def test_links_are_written_as_statements_and_stated_ones_left_out(spark, tmp_path):
    """Made-up towns: each has a name and a founder of its own, and all have the same class."""
    kind = ("type", iri("Town"))
    triples = []
    for i in range(900):
        triples += town(f"t{i}", kind, ("name", text(f"Straße {i}")), ("founder", iri(f"f{i}")))
    triples += town("u1", kind, ("name", text("STRASSE 1")), ("founder", iri("f1")), ("size", text("9")))
    triples += town("u2", kind, ("name", text("Straße 2")), ("founder", iri("f2")))
    triples += town("u3", kind, ("name", text("Straße 3")), ("founder", iri("f4")))
    triples += [(iri("u2"), SAME_AS, iri("t2"))]
    triples += [(("bnode", "b", None, None), p, o) for _, p, o in triples[:3]]
    pairs = link_same_resources(spark.createDataFrame(triples, TRIPLES), str(tmp_path)).collect()
    assert [normalize(r)[:2] for r in pairs] == [("t1", "u1")]
    assert 0.5 < pairs[0]["score"] <= 1
    lines = read_latest(spark, f"{tmp_path}/links", "text").collect()
    assert [r["value"] for r in lines] == [f"<t1> <{SAME_AS[1]}> <u1> ."]


def test_missing_terms_and_empty_tables(spark):
    odd = [(None, iri("p"), text("x")), (iri("a"), None, None), (iri("b"), None, None), (iri(None), None, None)]
    assert same_resources(spark.createDataFrame(odd, TRIPLES)).count() == 0
    assert same_resources(spark.createDataFrame([], TRIPLES)).count() == 0
