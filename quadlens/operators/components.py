"""Iterative graph algorithms as repeated DataFrame joins and aggregations.

* ``connected_components`` - alternating large-star / small-star rounds (Kiveris et al.,
  "Connected Components in MapReduce and Beyond", 2014) until the edge set is a forest of
  stars around each component's smallest id; O(log^2 n) rounds, each one shuffle.
* ``transitive_closure`` - semi-naive evaluation: each round joins only the pairs found in the
  previous round, until no new pair appears (cycles terminate by set semantics).
* ``pagerank`` - power iteration with dangling mass spread uniformly.
* ``resolve_redirects`` - pointer doubling on the redirect function, so chains of any length
  resolve in O(log n) rounds, loops included.

Every round's result is checkpointed to the session's shared checkpoint folder, which cuts the
lineage and lets a lost executor's work be recomputed from the last round only. No step
collects a group or a graph into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlens.sources.storage import cut_lineage

ID_BLOCKS = 4096
# Iterations between checkpoints; rounds in between are persisted, so a lost executor costs at
# most this many rounds of recomputation.
CHECKPOINT_EVERY = 4
_BLOCK_SHIFT = 40


def number_terms(terms: DataFrame, col: str = "term", blocks: int = ID_BLOCKS) -> DataFrame:
    """Distinct values of the struct column ``col`` with a unique bigint ``id``.

    Ids are block (hash of the term) << 40 plus the rank inside the block, so they are unique
    and stable under re-execution, and numbering runs in parallel over the blocks.
    """
    t = F.col(col)
    distinct = terms.select(col).where(t.isNotNull()).distinct()
    block = F.pmod(F.xxhash64(t["kind"], t["value"], t["lang"], t["datatype"]), F.lit(blocks))
    w = Window.partitionBy("_block").orderBy(
        t["value"].asc_nulls_first(),
        t["kind"].asc_nulls_first(),
        t["lang"].asc_nulls_first(),
        t["datatype"].asc_nulls_first(),
    )
    return (
        distinct.withColumn("_block", block)
        .withColumn("_r", F.row_number().over(w))
        .select(
            col,
            (F.shiftleft(F.col("_block").cast("bigint"), _BLOCK_SHIFT) + F.col("_r") - 1).alias(
                "id"
            ),
        )
    )


def splittable(df: DataFrame) -> DataFrame:
    """The same rows behind a shuffle of their own.

    An aggregate already lies partitioned by its keys, so a join on them reads it without another
    shuffle, and Spark splits a skewed join only when both sides come straight from one. Dealing
    the aggregate out evenly first lets Spark split the hot keys of the other side.
    """
    return df.hint("rebalance")


def _both_ways(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        d.where(F.col("b") > F.col("a"))
        .join(splittable(m), "a")
        .select(F.col("b").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("b") <= F.col("a"))
    m = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = d.join(splittable(m), "a").select(F.col("b").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("a").alias("src"), F.col("m").alias("dst"))
    return linked.unionByName(own).distinct()


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets differ: one tagged aggregation, stopping at the first
    edge found on one side only."""
    tagged = a.select("src", "dst", F.lit(1).alias("side")).unionByName(
        b.select("src", "dst", F.lit(2).alias("side"))
    )
    one_sided = tagged.groupBy("src", "dst").agg(F.bit_or("side").alias("sides")).where(
        F.col("sides") != 3
    )
    return one_sided.limit(1).count() > 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components of ``src, dst`` bigint edges: ``node, label`` where ``label`` is
    the smallest id of the node's component. Every node of an edge gets a row."""
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    current = cut_lineage(edges.select("src", "dst").distinct())
    while True:
        nxt = cut_lineage(_small_star(_large_star(current)))
        changed = _differ(current, nxt)
        current = nxt
        if not changed:
            break
    # At convergence every edge points a node at its component's smallest id.
    labels = _both_ways(current).groupBy("a").agg(F.min("b").alias("m"))
    return nodes.join(labels, nodes["node"] == labels["a"], "left").select(
        "node", F.least(F.coalesce("m", "node"), "node").alias("label")
    )


def term_components(pairs: DataFrame) -> DataFrame:
    """Components of an undirected graph whose ``a, b`` columns are node terms.

    One row per node: ``node``, ``component`` (its member with the smallest value, then kind)
    and ``size`` (nodes in the component).
    """
    terms = pairs.select(F.col("a").alias("term")).unionByName(
        pairs.select(F.col("b").alias("term"))
    )
    ids = cut_lineage(number_terms(terms))
    edges = (
        pairs.join(ids.select(F.col("term").alias("a"), F.col("id").alias("src")), "a")
        .join(ids.select(F.col("term").alias("b"), F.col("id").alias("dst")), "b")
        .select("src", "dst")
        .distinct()
    )
    labels = connected_components(edges)
    members = labels.join(ids, labels["node"] == ids["id"]).select(
        F.col("term").alias("node_term"), "label"
    )
    key = F.struct(
        F.col("node_term.value").alias("v"),
        F.col("node_term.kind").alias("k"),
        F.col("node_term.lang").alias("l"),
        F.col("node_term.datatype").alias("d"),
        F.col("node_term").alias("t"),
    )
    comp = members.groupBy("label").agg(
        F.min(key)["t"].alias("component"), F.count("*").alias("size")
    )
    return members.join(comp, "label").select(
        F.col("node_term").alias("node"), "component", "size"
    )


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges."""
    base = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct()
    closure = cut_lineage(base)
    delta = closure
    while True:
        step = delta.join(base.select(F.col("s").alias("d"), F.col("d").alias("d2")), "d")
        found = step.select("s", F.col("d2").alias("d")).distinct()
        new = cut_lineage(found.join(closure, ["s", "d"], "left_anti"))
        if new.limit(1).count() == 0:
            break
        closure = cut_lineage(closure.unionByName(new))
        delta = new
    return closure.select(F.col("s").alias(src), F.col("d").alias(dst))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 1000
) -> DataFrame:
    """Stationary PageRank of ``src -> dst`` bigint edges (distinct pairs): ``node, rank``.

    rank(v) = (1 - damping)/N + damping * (sum over u -> v of rank(u)/outdeg(u) + D/N), where D
    is the rank held by nodes without out-edges. Iterates until the largest change relative to
    the rank falls below ``tol``.
    """
    e = cut_lineage(edges.select("src", "dst").distinct())
    nodes = e.select(F.col("src").alias("node")).unionByName(
        e.select(F.col("dst").alias("node"))
    ).distinct()
    outdeg = e.groupBy("src").agg(F.count("*").alias("deg"))
    state = cut_lineage(
        nodes.join(outdeg.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.coalesce("deg", F.lit(0)).alias("deg")
        )
    )
    n = state.count()
    ranks = cut_lineage(state.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.where(F.col("deg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    held = None
    # Merge joins, as a broadcast would send all ranks through the driver in every round.
    for round_no in range(1, max_rounds + 1):
        contrib = (
            e.join(ranks.select(F.col("node").alias("src"), F.when(F.col("deg") > 0, F.col("rank") / F.col("deg"))
                                .alias("share")).hint("merge"), "src")
            .groupBy("dst")
            .agg(F.sum("share").alias("inflow"))
        )
        inflow = contrib.withColumnRenamed("dst", "node").hint("merge")
        new = ranks.join(inflow, "node", "left").select(
            "node",
            "deg",
            F.col("rank").alias("old"),
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / n)
            ).alias("rank"),
        )
        if round_no % CHECKPOINT_EVERY == 0:
            new = cut_lineage(new)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        # One pass gives both the convergence test and the dangling rank of the next round.
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
            F.sum(F.when(F.col("deg") == 0, F.col("rank"))).alias("dangling"),
        ).first()
        if held is not None:
            held.unpersist()
        held = new if new.storageLevel.useMemory or new.storageLevel.useDisk else None
        ranks = new.select("node", "deg", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    result = cut_lineage(ranks.select("node", "rank"))
    if held is not None:
        held.unpersist()
    return result


def _double(state: DataFrame, stop_col: str) -> DataFrame:
    """Pointer doubling over ``x, ptr, d``: follow ``ptr`` while the target is in ``state`` and
    its ``stop_col`` is false, adding up ``d``.

    Each round halves what is left of every chain. The targets of one round are among those of the
    round before, so once their number stays the same, all of them are ends or lie on a cycle.
    """
    cur = cut_lineage(state)
    targets, before = cur.select("ptr").distinct().count(), None
    while targets != before:
        nxt = cur.select(
            F.col("x").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("d").alias("d2"),
            F.col(stop_col).alias("stop2"),
        )
        joined = cur.join(nxt, "ptr", "left")
        follow = F.col("ptr2").isNotNull() & ~F.col("stop2")
        cur = cut_lineage(
            joined.select(
                "x",
                F.when(follow, F.col("ptr2")).otherwise(F.col("ptr")).alias("ptr"),
                F.when(follow, F.col("d") + F.col("d2")).otherwise(F.col("d")).alias("d"),
                stop_col,
            )
        )
        targets, before = cur.select("ptr").distinct().count(), targets
    return cur


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Where each redirecting document's chain of redirects finally leads.

    A document redirects when its latest fetch (greatest ``fetched_at``, then ``fetch_id``) has
    status 301 or 302. Chains are followed until a document that does not redirect
    ('resolved' when it was ever fetched, else 'unfetched') or a document seen before in the
    chain ('loop'; ``final`` is that first repeated document and ``hops`` counts redirects
    followed, the repeat included).
    """
    latest = fetches.groupBy("graph_iri").agg(
        F.max(F.struct("fetched_at", "fetch_id", "http_status", "redirect_to")).alias("m")
    )
    redirects = cut_lineage(
        latest.where(
            F.col("m.http_status").isin(301, 302) & F.col("m.redirect_to").isNotNull()
        ).select(F.col("graph_iri").alias("x"), F.col("m.redirect_to").alias("ptr"))
    )
    fetched = fetches.select(F.col("graph_iri").alias("final")).distinct()

    is_redirect = redirects.select(F.col("x").alias("ptr"), F.lit(True).alias("ptr_redirects"))

    # Phase 1: follow redirects until a document that does not redirect.
    state = redirects.select("x", "ptr", F.lit(1).cast("bigint").alias("d"),
                             F.lit(False).alias("stop"))
    walked = _double(state, "stop")
    walked = cut_lineage(walked.join(is_redirect, "ptr", "left"))
    ended = walked.where(F.col("ptr_redirects").isNull())
    bound = walked.where(F.col("ptr_redirects").isNotNull())

    resolved = ended.join(fetched.withColumn("seen", F.lit(True)),
                          ended["ptr"] == fetched["final"], "left").select(
        F.col("x").alias("source"),
        F.col("ptr").alias("final"),
        F.col("d").cast("int").alias("hops"),
        F.when(F.col("seen"), F.lit("resolved")).otherwise(F.lit("unfetched")).alias("outcome"),
    )

    # Phase 2: chains that never end run into a cycle; after enough doubling every such
    # chain points at a cycle member, and together they are all the cycle members.
    cycle = cut_lineage(bound.select(F.col("ptr").alias("x")).distinct())
    if cycle.isEmpty():
        return resolved
    on_cycle = redirects.join(cycle, "x")
    lab = on_cycle.select("x", "ptr", F.col("x").alias("lab"))
    changed = True
    # A round without a smaller label has seen the smallest of the whole cycle everywhere.
    while changed:
        nxt = lab.select(F.col("x").alias("ptr"), F.col("ptr").alias("ptr2"),
                         F.col("lab").alias("lab2"))
        lab = cut_lineage(
            lab.join(nxt, "ptr").select(
                "x",
                F.col("ptr2").alias("ptr"),
                F.least("lab", "lab2").alias("lab"),
                (F.col("lab2") < F.col("lab")).alias("smaller"),
            )
        )
        changed = not lab.where("smaller").isEmpty()
    lengths = lab.groupBy("lab").agg(F.count("*").alias("cycle_len"))
    cycle_info = lab.join(lengths, "lab").select(F.col("x").alias("entry"), "cycle_len")

    # Phase 3: distance from each chain to the first cycle member it reaches.
    tails = bound.select("x").join(redirects, "x")
    # A row stops the walk of rows pointing at it when it is a cycle member; members are
    # their own entry, at distance 0.
    tail_state = tails.join(cycle, "x", "left_anti").select(
        "x", "ptr", F.lit(1).cast("bigint").alias("d"), F.lit(False).alias("stop")
    )
    members = cycle.select("x", F.col("x").alias("ptr"), F.lit(0).cast("bigint").alias("d"),
                           F.lit(True).alias("stop"))
    entered = _double(tail_state.unionByName(members), "stop")
    looped = entered.join(cycle_info, entered["ptr"] == cycle_info["entry"]).select(
        F.col("x").alias("source"),
        F.col("entry").alias("final"),
        (F.col("d") + F.col("cycle_len")).cast("int").alias("hops"),
        F.lit("loop").alias("outcome"),
    )
    return resolved.unionByName(looped)
