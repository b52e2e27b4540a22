"""URL filtering by rules and, where none fits, by the reputation of the host.

Pages that a rule decides are labelled outcomes. A host's share of blocked pages is estimated from
its own outcomes and a beta prior centred on the estimate for its registered domain, which in turn
leans on its suffix, and that on all pages. How strongly each level leans on the one above is
estimated from the spread of the outcomes (beta-binomial, by moments). A host is blocked only if
even the lower bound of its estimate is over one half, so hosts with little evidence pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlens.sources.storage import cut_lineage

# (verdict, host, start of the path)
Rule = tuple[str, str, str]

MAX_BLOCKED_SHARE = 0.5
# Standard deviations between the estimate and its lower bound: about 95 % certainty.
CERTAINTY = 1.64
# Public suffixes of two labels, under which a registered domain has three.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "co.jp", "co.nz", "com.br")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_column(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _leaning(groups: DataFrame) -> Column:
    """The posterior mean of each group's blocked share, given the share ``center`` above it.

    ``groups`` has outcomes ``n``, of which ``bad`` were blocked. With a prior worth k outcomes,
    shares spread around their centers as center * (1 - center) * (1 / n + (1 - 1 / n) / (k + 1)),
    which gives one k for all groups of a level.
    """
    spread = F.col("center") * (1 - F.col("center"))
    off = F.pow(F.col("bad") - F.col("n") * F.col("center"), 2) / F.col("n")
    tie = (
        groups.where("n > 0")
        .agg((F.sum(off) - F.sum(spread)) / F.nullif(F.sum((F.col("n") - 1) * spread), F.lit(0.0)))
        .first()[0]
    )
    strength = 1 / min(0.9, max(0.01, 0.5 if tie is None else tie)) - 1
    return F.struct(
        ((F.col("bad") + strength * F.col("center")) / (F.col("n") + strength)).alias("mean"),
        (F.col("n") + strength).alias("weight"),
    )


def host_reputation(
    outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES
) -> DataFrame:
    """Posterior ``mean`` and ``lower`` bound of the blocked share for every ``host``.

    ``outcomes`` has ``host`` and ``bad``: 1 for a blocked page, 0 for an allowed one, null for
    a page without a known outcome, whose host is still returned. ``long_suffixes`` are the public
    suffixes of two labels; sites below any other one would count as one domain.
    """
    suffix = F.when(
        F.substring_index("host", ".", -2).isin(*long_suffixes), F.substring_index("host", ".", -2)
    ).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(
        F.substring_index("host", ".", -2).isin(*long_suffixes), F.substring_index("host", ".", -3)
    ).otherwise(F.substring_index("host", ".", -2))
    counts = [F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")]
    again = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    hosts = cut_lineage(
        outcomes.groupBy("host")
        .agg(*counts)
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad")
    )
    domains = hosts.groupBy("domain", "suffix").agg(*again)
    suffixes = domains.groupBy("suffix").agg(*again)
    overall = suffixes.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).first()[0]
    above = suffixes.withColumn("center", F.lit(overall or 0.5))
    above = above.select("suffix", _leaning(above)["mean"].alias("center"))
    above = domains.join(above, "suffix")
    above = above.select("domain", _leaning(above)["mean"].alias("center"))
    above = hosts.join(above, "domain")
    posterior = above.select("host", _leaning(above).alias("p")).select("host", "p.*")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return posterior.select("host", "mean", (F.col("mean") - CERTAINTY * deviation).alias("lower"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    outcomes: DataFrame | None = None,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict``, ``blocked_share``.

    ``verdict`` is allow or block: the longest fitting rule's, else the host's. Hosts are judged by
    ``outcomes``, pages labelled before: ``url`` and ``bad``, 1 or 0. Without it, the pages that a rule
    decides are the outcomes. Pages whose URL is
    null or has no ``://`` share the empty host. Repeated rows are all returned.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    host, path = split_url(F.col("url"))
    parts = urls.select("id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", rule_column(rules, F.col("host"), F.col("path")))
    if outcomes is None:
        known = ruled.select("host", (F.col("found.verdict") == "block").cast("int").alias("bad"))
    else:
        known = outcomes.select(split_url(F.col("url"))[0].alias("host"), "bad")
        known = known.unionByName(ruled.select("host", F.lit(None).cast("int").alias("bad")))
    reputation = cut_lineage(host_reputation(known, long_suffixes))
    own = F.when(F.col("lower") > MAX_BLOCKED_SHARE, "block").otherwise("allow")
    return ruled.join(reputation, "host").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", own).alias("verdict"),
        F.col("mean").alias("blocked_share"),
    )
