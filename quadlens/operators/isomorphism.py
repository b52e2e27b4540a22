"""Documents with equal content, whatever their blank nodes are called.

A label means nothing outside its document, so documents are compared by a canonical form. Blank
nodes that are linked to each other form a component, and a document's content is the set of its
triples without blank nodes and the bag of its components. Spark finds the components and adds up
the digests of both; only the numbering of one component's nodes happens in Python.

Nodes get colours, which split until all nodes of a colour have the same surroundings. Where nodes
still look alike, as in a ring, each is tried as the first one in turn, and the smallest outcome
counts. Nodes that a symmetry maps to each other need only one trial.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quadlens.operators.components import splittable, term_components
from quadlens.operators.crawl import TRIPLE, graph_key, stored_fetches
from quadlens.sources.storage import cut_lineage

# Tasks carry this module's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DOCUMENT = ["dump_file", "graph_iri"]
_SLICES = (1, 16, 31, 46)

# Nodes are numbers: first the blank nodes, then the triples. A colouring maps them to colours, and
# links[v] lists the neighbours of v with the position in the triple that links them.
Colouring = dict[int, int]
Links = list[list[tuple[int, int]]]


def _refine(colour: Colouring, links: Links, changed: list[int]) -> None:
    """Split colours until all nodes of one have equally coloured neighbours.

    Only neighbours of ``changed`` nodes are looked at, and one part of a split colour keeps it, so that
    long chains take hardly more than linear time.
    """
    size = Counter(colour.values())
    fresh = max(size) + 1
    while changed:
        around = defaultdict(list)
        for v in changed:
            for position, u in links[v]:
                if u in colour:
                    around[u].append((position, colour[v]))
        split = defaultdict(lambda: defaultdict(list))
        for u, seen in around.items():
            split[colour[u]][tuple(sorted(seen))].append(u)
        changed = []
        for old in sorted(split):
            parts = [part for _, part in sorted(split[old].items())]
            if size[old] == sum(map(len, parts)):
                parts.remove(max(parts, key=len))
            for part in parts:
                for u in part:
                    colour[u] = fresh
                size[old] -= len(part)
                size[fresh] = len(part)
                changed += part
                fresh += 1


def _pieces(colour: Colouring, links: Links) -> list[Colouring]:
    """The colouring cut into its connected parts."""
    left, pieces = set(colour), []
    while left:
        start = left.pop()
        piece, queue = {start: colour[start]}, [start]
        while queue:
            for _, u in links[queue.pop()]:
                if u in left:
                    left.remove(u)
                    piece[u] = colour[u]
                    queue.append(u)
        pieces.append(piece)
    return pieces


def _shape(order: list[int], colour: Colouring, links: Links, n_blank: int) -> tuple:
    """What the coloured piece looks like with its blank nodes numbered in ``order``."""
    place = {v: i for i, v in enumerate(order)}
    triples = sorted(
        (colour[t], tuple(sorted((position, place[b]) for position, b in links[t] if b in place)))
        for t in colour
        if t >= n_blank
    )
    return tuple(colour[v] for v in order), tuple(triples)


def _order(colour: Colouring, links: Links, n_blank: int, search: bool = True) -> list[int]:
    """The blank nodes of a refined colouring in an order that doesn't depend on their labels.

    Without ``search`` the first of several similar nodes is taken, so labels may matter.
    """
    size = Counter(colour.values())
    single = sorted((c, v) for v, c in colour.items() if size[c] == 1)
    pieces = _pieces({v: c for v, c in colour.items() if size[c] > 1}, links)
    if not single and len(pieces) == 1:
        return _order_by_trial(colour, links, n_blank, search)
    orders = [(p, _order(p, links, n_blank, search)) for p in pieces]
    orders = sorted((_shape(order, p, links, n_blank), order) for p, order in orders)
    return [v for _, v in single if v < n_blank] + [v for _, order in orders for v in order]


def _order_by_trial(colour: Colouring, links: Links, n_blank: int, search: bool) -> list[int]:
    """``_order`` of a connected piece in which every node has a double."""
    size = Counter(c for v, c in colour.items() if v < n_blank)
    rarest = min(size, key=lambda c: (size[c], c))
    twin = {v: v for v in colour if v < n_blank}

    def group(v: int) -> int:
        while twin[v] != v:
            twin[v] = v = twin[twin[v]]
        return v

    quick: dict[tuple, list[int]] = {}
    trials: list[tuple[int, Colouring]] = []
    for v in [v for v in twin if colour[v] == rarest]:
        if any(group(v) == group(u) for u, _ in trials):
            continue
        first = dict(colour)
        first[v] = max(colour.values()) + 1
        _refine(first, links, [v])
        order = _order(first, links, n_blank, search=False)
        if not search:
            return order
        known = quick.setdefault(_shape(order, colour, links, n_blank), order)
        if known is order:
            trials.append((v, first))
        for a, b in zip(order, known, strict=True):
            twin[group(a)] = group(b)
    orders = [_order(first, links, n_blank) for _, first in trials]
    return min(orders, key=lambda order: _shape(order, colour, links, n_blank))


def component_digest(triples: list[list[str | None]]) -> str:
    """SHA-256 of a component's canonical form; equal exactly for isomorphic components.

    A triple is its text with blank nodes left out, then the labels of subject, predicate and object
    where they are blank nodes, else null.
    """
    number: dict[str, int] = {}
    for _, *labels in triples:
        for label in labels:
            if label is not None:
                number.setdefault(label, len(number))
    n_blank = len(number)
    links: Links = [[] for _ in range(n_blank + len(triples))]
    for t, (_, *labels) in enumerate(triples, n_blank):
        for position, label in enumerate(labels):
            if label is not None:
                links[t].append((position, number[label]))
                links[number[label]].append((position, t))
    rank = {text: i for i, text in enumerate(sorted({t[0] for t in triples}), 1)}
    colour = dict.fromkeys(range(n_blank), 0)
    colour |= {t: rank[text] for t, (text, *_) in enumerate(triples, n_blank)}
    _refine(colour, links, list(colour))
    place = {v: i for i, v in enumerate(_order(colour, links, n_blank))}
    form = sorted(
        [text, *(-1 if label is None else place[number[label]] for label in labels)]
        for text, *labels in triples
    )
    return hashlib.sha256(json.dumps(form).encode()).hexdigest()


@F.arrow_udf(StringType())
def _digests(components: pa.Array) -> pa.Array:
    return pa.array([component_digest(c.as_py()) for c in components], pa.string())


def _label(term: str) -> Column:
    return F.when(F.col(term)["kind"] == "bnode", F.col(term)["value"])


def _components(triples: DataFrame) -> DataFrame:
    """Each document's components of linked blank nodes: digest, triples and blank nodes."""
    labels = F.array(*map(_label, TRIPLE))
    text = F.to_json(F.array(*(F.when(_label(c).isNull(), F.col(c)) for c in TRIPLE)))
    stated = triples.select(
        *_DOCUMENT, F.concat(F.array(text), labels).alias("triple"), F.array_compact(labels).alias("blank")
    ).where(F.size("blank") > 0)

    def node(label: Column) -> Column:
        # A term that names the document too, so that components stay inside it.
        return F.struct(
            F.col("graph_iri").alias("kind"), label.alias("value"), F.col("dump_file").alias("lang"),
            F.lit(None).cast("string").alias("datatype"),
        )

    first = F.col("blank")[0]
    pairs = (
        stated.select(*_DOCUMENT, first.alias("first"), F.explode("blank").alias("other"))
        .where(F.col("first") != F.col("other"))
        .select(node(F.col("first")).alias("a"), node(F.col("other")).alias("b"))
        .distinct()
    )
    linked = term_components(cut_lineage(pairs)).select(
        F.col("node.kind").alias("graph_iri"),
        F.col("node.lang").alias("dump_file"),
        F.col("node.value").alias("first"),
        F.col("component.value").alias("component"),
    )
    return (
        stated.withColumn("first", first)
        .join(splittable(linked), [*_DOCUMENT, "first"], "left")
        .groupBy(*_DOCUMENT, F.coalesce("component", "first").alias("component"))
        .agg(F.collect_list("triple").alias("triples"))
        .select(
            *_DOCUMENT,
            _digests("triples").alias("digest"),
            F.size("triples").cast("bigint").alias("n_triples"),
            F.size(
                F.array_distinct(
                    F.flatten(F.transform("triples", lambda t: F.array_compact(F.slice(t, 2, 3))))
                )
            ).cast("bigint").alias("n_blank_nodes"),
        )
    )


def isomorphic_documents(quads: DataFrame, fetches: DataFrame) -> DataFrame:
    """Stored fetches with equal content, up to a one-to-one renaming of blank nodes.

    One row per stored fetch with a triple: ``fetch_id, graph_iri, n_triples, n_blank_nodes``,
    ``same_as`` (the smallest fetch with that content) and ``n_equal`` (how many have it). Repeated
    quads and fetches change nothing.

    A component of blank nodes is numbered in one task, so it must fit there; documents as a whole
    need not. Contents are compared by sums of 240 bits of their parts' SHA-256 digests.
    """
    triples = cut_lineage(graph_key(quads).select(*_DOCUMENT, *TRIPLE).distinct())
    blank = F.array_contains(F.array(*(F.col(c)["kind"] for c in TRIPLE)), "bnode")
    ground = triples.where(~blank).select(
        *_DOCUMENT,
        F.sha2(F.to_json(F.array(*TRIPLE)), 256).alias("digest"),
        F.lit(1).cast("bigint").alias("n_triples"),
        F.lit(0).cast("bigint").alias("n_blank_nodes"),
    )
    sums = [
        F.sum(F.conv(F.substring("digest", at, 15), 16, 10).cast("decimal(28,0)")).alias(f"sum_{at}")
        for at in _SLICES
    ]
    contents = (
        ground.unionByName(_components(triples))
        .groupBy(*_DOCUMENT)
        .agg(*(F.sum(c).alias(c) for c in ("n_triples", "n_blank_nodes")), *sums)
    )
    content = ["n_triples", "n_blank_nodes", *(f"sum_{at}" for at in _SLICES)]
    stored = cut_lineage(
        stored_fetches(fetches)
        .join(contents, _DOCUMENT)
        .select("fetch_id", "graph_iri", *content)
    )
    groups = stored.groupBy(*content).agg(
        F.min("fetch_id").alias("same_as"), F.count("*").alias("n_equal")
    )
    return stored.join(splittable(groups), content).select(
        "fetch_id", "graph_iri", "n_triples", "n_blank_nodes", "same_as", "n_equal"
    )
