"""Byte-level BPE of whole texts by tree reduction.

Encoded texts form a monoid: the ids of two neighbouring pieces give the ids of the joined text.
``encode`` halves a text down to small leaves and joins the results pairwise. A join keeps all ids
but those next to the seam, which it gets anew from a window of text around it.

Where the window may end is what makes this exact. No match of the split pattern holds a
character that isn't white space followed by one that is, and no match's end depends on what
follows such a place. So the ids before and after it don't depend on each other, and a window that
reaches from one such place left of the seam to one right of it leaves all ids outside as they
are. The window grows until it finds both, to the whole text if there is none.

``decode`` concatenates the bytes of halves up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField

from quadlens.llm.batches import annotate

# Splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_CHARS = 1 << 14
LEAF_IDS = 1 << 14
_FIRST_WINDOW = 64
# White space by Unicode, as the split pattern's \s has it; re also counts \x1c to \x1f.
_SPACE = r"[\t-\r \x85\xa0  -     　]"
_SAFE = re.compile(f"(?<!{_SPACE})(?={_SPACE})(?<=.)", re.DOTALL)


class ByteBpe:
    """Encoder and decoder for one file of merge ranks; ``leaf`` encodes short texts."""

    def __init__(self, ranks_path: str, leaf_chars: int = LEAF_CHARS, leaf_ids: int = LEAF_IDS):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
            }
        coder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.leaf: Callable[[str], list[int]] = coder.encode_ordinary
        self.leaf_bytes: Callable[[list[int]], bytes] = coder.decode_bytes
        self.leaf_chars, self.leaf_ids = leaf_chars, leaf_ids

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right`` from the ids of both."""
        start, end = _last_safe(left), _first_safe(right)
        tail, head = self.leaf(left[start:]), self.leaf(right[:end])
        return (
            left_ids[: len(left_ids) - len(tail)]
            + self.leaf(left[start:] + right[:end])
            + right_ids[len(head) :]
        )

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_ids:
            return self.leaf_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _last_safe(text: str) -> int:
    window = _FIRST_WINDOW
    while True:
        start = max(0, len(text) - window)
        found = [m.start() for m in _SAFE.finditer(text, start + 1)] if start < len(text) else []
        if found or start == 0:
            return found[-1] if found else 0
        window *= 2


def _first_safe(text: str) -> int:
    found = _SAFE.search(text, 1)
    return found.start() if found else len(text)


def encode_texts(
    df: DataFrame, ranks_path: str, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    A null or empty text has no tokens. Rows stay as they are, repeated ones too; of the other
    columns, ``keep`` stay (default all), and ones named like the added ones are replaced.
    ``ranks_path`` must be readable on every executor.
    """

    def start():
        bpe = ByteBpe(ranks_path)

        def compute(texts: list[str | None]):
            ids = [np.array(bpe.encode(t or ""), "<u4") for t in texts]
            return [i.tobytes() for i in ids], [len(i) for i in ids]

        return compute

    added = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
    return annotate(df, [text_col], added, start, keep)


def decode_texts(
    df: DataFrame, ranks_path: str, ids_col: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of the ids in ``ids_col``; null ids give no bytes."""

    def start():
        bpe = ByteBpe(ranks_path)
        return lambda column: [
            [bpe.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in column]
        ]

    return annotate(df, [ids_col], [StructField("decoded", BinaryType())], start, keep)
