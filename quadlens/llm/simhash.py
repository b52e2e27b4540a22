"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

A fingerprint has a bit set if more than half of the text's shingle hashes have it. Texts whose
fingerprints differ in few bits are linked, and links are followed to whole groups.

Distinct fingerprints are dealt into tiles of bounded size by their population count. Two
fingerprints that differ in r bits have population counts at most r apart, so most tile pairs are
never compared. Within a pair, rows are ordered by the population count of their upper half,
which narrows each comparison again. What is left is compared by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from quadlens.llm.batches import annotate
from quadlens.operators.components import connected_components
from quadlens.sources.storage import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints in a tile, on average; a task holds two tiles at a time.
TILE_ROWS = 1 << 14
_CELLS = 1 << 18
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 12):
        part = hashes[at : at + (1 << 12)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * bits > len(hashes), bitorder="little")
    return int(set_bits.view("<i8")[0])


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS, keep=None
) -> DataFrame:
    """Add ``fingerprint`` (long); a null text counts as empty."""

    def start():
        return lambda texts: [[fingerprint(t or "", shingle_words) for t in texts]]

    return annotate(docs, [text_col], [StructField("fingerprint", LongType())], start, keep)


def linked_stars(
    a: np.ndarray, a_nodes: np.ndarray, b: np.ndarray, b_nodes: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all of ``a`` with all of ``b`` (uint64) and group what is linked.

    Returns edges from each node of a group of two or more to the group's smallest node: they
    connect what the links connect, however many links there are.
    """
    order = np.argsort(np.bitwise_count(b >> np.uint64(32)), kind="stable")
    b, b_nodes = b[order], b_nodes[order]
    upper = np.bitwise_count(b >> np.uint64(32)).astype(np.int64)
    nodes, place = np.unique(np.concatenate([a_nodes, b_nodes]), return_inverse=True)
    a_place, b_place = place[: len(a)], place[len(a) :]
    group = np.arange(len(nodes))  # nodes are sorted, so a group's least number is its least node
    a_upper = np.bitwise_count(a >> np.uint64(32)).astype(np.int64)
    for count in np.unique(a_upper):
        rows = np.flatnonzero(a_upper == count)
        low, high = np.searchsorted(upper, [count - max_bits, count + max_bits + 1])
        near, near_place = b[low:high], b_place[low:high]
        height = max(1, _CELLS // max(1, len(near)))
        for at in range(0, len(rows), height):
            some = rows[at : at + height]
            close = np.bitwise_count(a[some, None] ^ near[None, :]) <= max_bits
            for i in np.flatnonzero(close.any(axis=1)):
                found = np.append(group[near_place[close[i]]], group[a_place[some[i]]])
                least = found.min()
                if (found != least).any():
                    group[np.isin(group, found)] = least
    moved = np.flatnonzero(group != np.arange(len(nodes)))
    return nodes[moved], nodes[group[moved]]


def fingerprint_links(
    distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Edges ``src, dst`` that connect the ``node`` ids of close rows of ``fingerprint, node``."""
    weighed = distinct.select("fingerprint", "node", F.bit_count("fingerprint").alias("weight"))
    # One count for each of the 65 possible weights.
    counts = {r["weight"]: r["count"] for r in weighed.groupBy("weight").count().collect()}
    tiles_of = F.create_map(
        *(F.lit(x) for w, n in (counts or {0: 0}).items() for x in (w, -(-n // tile_rows) or 1))
    )
    tile = F.pmod(F.xxhash64("fingerprint"), tiles_of[F.col("weight")]).cast("int")
    tiles = cut_lineage(
        weighed.groupBy("weight", tile.alias("tile")).agg(
            F.collect_list(F.struct("fingerprint", "node")).alias("rows")
        )
    ).select("weight", "tile", F.col("rows.fingerprint").alias("f"), F.col("rows.node").alias("n"))
    left = tiles.select(
        F.col("tile").alias("left_tile"),
        F.col("weight").alias("left_weight"),
        F.col("f").alias("a"),
        F.col("n").alias("a_nodes"),
        F.explode(F.sequence(F.col("weight"), F.col("weight") + max_bits)).alias("weight"),
    )
    pairs = (
        left.join(tiles, "weight")
        .where((F.col("left_weight") < F.col("weight")) | (F.col("left_tile") <= F.col("tile")))
        .select("a", "a_nodes", F.col("f").alias("b"), F.col("n").alias("b_nodes"))
    )

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for i in range(batch.num_rows):
                a, a_nodes, b, b_nodes = (
                    c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns
                )
                src, dst = linked_stars(
                    a.view(np.uint64), a_nodes, b.view(np.uint64), b_nodes, max_bits
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"]
                )

    # Each pair is minutes of work at most and costs little to move: deal them out evenly.
    spread = pairs.repartition(max(8, min(4096, 2 * sum(-(-n // tile_rows) for n in counts.values()))))
    return spread.mapInArrow(run, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included. A null
    text counts as empty, and empty texts are linked with each other. A document without an id
    links nothing and has no component. Repeated rows are all returned.
    """
    marked = cut_lineage(
        add_fingerprints(
            docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
            "text",
            shingle_words,
            ["id"],
        )
    )
    distinct = cut_lineage(
        marked.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    )
    # The component search reads its edges more than once; the comparison must run only once.
    groups = connected_components(cut_lineage(fingerprint_links(distinct, max_bits)))
    component = cut_lineage(
        distinct.join(groups, "node", "left").select(
            "fingerprint", F.coalesce("label", "node").alias("component_id")
        )
    )
    return marked.join(component, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
