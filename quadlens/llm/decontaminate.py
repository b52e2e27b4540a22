"""Find short test items inside long documents by MinHash containment search.

An item is the set of its five-word shingles. At least a share t of them must stand in a document,
so at most n - ceil(t * n) of an item's n shingles may be missing. Its signature is one more than
that of its shingles, those with the smallest hashes: one of them stands in every document that
holds the item. Items are partitioned by size, since both the signature's length and the smallest
document that can hold an item depend on it. Documents are read once and their shingle hashes
looked up among all signatures; each hit is then verified by exact containment of the words.
Items of fewer than five words are looked up as one sequence of all their words. Scripts without
spaces between words are cut into characters, on both sides.

Items are a query set. They are taken in blocks of bounded size, so any number of them works.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Characters of items that are sent to the executors at once, on average.
BLOCK_CHARS = 20_000_000
# An item of one word would be found in every text that happens to use it.
MIN_ITEM_WORDS = 2
# Thai, Lao, Myanmar, Khmer, kana and Han, in which spaces don't separate words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")
_CACHED_WORDS = 400_000
_FILTER_BITS = 22
_SLICE_ROWS = 1000


def words_of(text: str | None) -> list[str]:
    """A text's words for matching: runs of letters, digits and underscores, in lower case, and
    single characters of scripts without spaces."""
    return _WORD.findall((text or "").lower())


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(size)), strict=False))


class ShingleHasher:
    """64-bit hashes of every shingle of a word list, from cached hashes of the words."""

    def __init__(self, size: int):
        self.size = size
        self.known: dict[str, int] = {}
        self.factors = [pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(size)]

    def __call__(self, words: list[str]) -> np.ndarray:
        from xxhash import xxh64_intdigest

        if len(words) < self.size:
            return np.zeros(0, np.uint64)
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        for word in [w for w in set(words) if w not in self.known]:
            self.known[word] = xxh64_intdigest(word)
        single = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        n = len(words) - self.size + 1
        mixed = reduce(
            np.add, (single[i : i + n] * np.uint64(f) for i, f in enumerate(self.factors))
        )
        return mixed ^ mixed >> np.uint64(29)


class ItemIndex:
    """The signatures of a block of items."""

    def __init__(self, items: list[tuple], size: int, share: float):
        self.size, self.share = size, share
        hasher = ShingleHasher(size)
        self.items: list[tuple] = []
        self.holders: dict[int, list[int]] = defaultdict(list)
        for item, text in items:
            words = words_of(text)
            whole = shingles(words, size)
            if not whole:
                continue
            n = len(whole)
            # Items of one partition, up to the next power of two, have equally long signatures.
            largest = 1 << (n - 1).bit_length()
            length = largest - math.ceil(share * largest) + 1
            for value in np.unique(hasher(words))[:length].tolist():
                self.holders[value].append(len(self.items))
            self.items.append((item, whole))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        keys = np.array(list(self.holders), np.uint64)
        self.filter[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, words: list[str], hashes: np.ndarray) -> list[tuple]:
        """``(item, containment)`` for each item that the document holds, in index order."""
        maybe = hashes[self.filter[hashes >> np.uint64(64 - _FILTER_BITS)]]
        found = {i for h in np.unique(maybe).tolist() for i in self.holders.get(h, ())}
        fitting = [i for i in sorted(found) if len(hashes) >= self.share * len(self.items[i][1])]
        if not fitting:
            return []
        own = shingles(words, self.size)
        shares = ((self.items[i][0], len(self.items[i][1] & own) / len(self.items[i][1])) for i in fitting)
        return [(item, share) for item, share in shares if share >= self.share]


def _by_length(items: list[tuple], size: int) -> dict[int, list[tuple]]:
    """Items by the length of their shingles: ``size``, or all their words if they have fewer."""
    parts: dict[int, list[tuple]] = defaultdict(list)
    for item, text in items:
        words = len(words_of(text))
        if words >= MIN_ITEM_WORDS:
            parts[min(words, size)].append((item, text))
    return parts


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Every document and item where the document holds the item: ids and ``containment``.

    Items of fewer than ``MIN_ITEM_WORDS`` words, null ones included, are held nowhere; a null text holds
    nothing.
    Repeated rows of either table give repeated rows.
    """
    wanted = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    total = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = source.schema["id"].dataType, wanted.schema["item"].dataType
    schema = f"`{id_col}` {id_type.simpleString()}, `{item_id_col}` {item_type.simpleString()}, containment double"
    types = [to_arrow_type(id_type), to_arrow_type(item_type), pa.float64()]
    sc = docs.sparkSession.sparkContext

    def search(block: int) -> DataFrame:
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        sent = sc.broadcast([(r["item"], r["text"]) for r in part.collect()])

        def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = [
                (ItemIndex(part, size, min_containment), ShingleHasher(size))
                for size, part in _by_length(sent.value, shingle_words).items()
            ]
            for batch in stream:
                for at in range(0, batch.num_rows, _SLICE_ROWS):
                    rows = []
                    ids, texts = (c.to_pylist() for c in batch.slice(at, _SLICE_ROWS).columns)
                    for doc, text in zip(ids, texts, strict=True):
                        words = words_of(text)
                        for index, hasher in searches:
                            rows += [(doc, *hit) for hit in index.find(words, hasher(words))]
                    columns = list(zip(*rows, strict=True)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)],
                        names=[id_col, item_id_col, "containment"],
                    )

        return source.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, range(blocks)))
