"""How many byte-pair tokens each text has, without making the tokens.

A word starts as one symbol a byte. As long as a neighbouring pair is in the merge table, the pair
of lowest rank becomes one symbol, the leftmost first among equals. So the number of tokens is the
number of bytes less the number of merges. Pairs wait in a heap and symbols form a linked list,
which keeps the cost near linear even for a word of a million letters.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from quadlens.llm.batches import annotate, kept_in_worker

# Counts of words are kept in each Python worker, up to this many; longer words are not kept.
_CACHED_WORDS = 1_000_000
_LONG_WORD = 64


class MergeCounter:
    """Counts the tokens that a ``tokenizers`` file of the BPE model gives for a text.

    The file's own normalizer and pre-tokenizer cut texts into words; they must drop white space and
    turn words into one character a byte. Strings of special tokens count as one token each.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as file:
            layout = json.load(file)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self._normalized: Callable[[str], str] = tokenizer.normalizer.normalize_str
        self._words: Callable[[str], list] = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end: str = layout["model"]["end_of_word_suffix"] or ""
        special = sorted((t["content"] for t in layout["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # The rank of each pair of symbols that merges.
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(layout["model"]["merges"])}
        # Tokens of words as texts have them, and of the pieces that words are cut into: many words
        # differ only in capitals and in the signs around them.
        self._known: dict[bytes, int] = {}
        self._pieces: dict[str, int] = {}

    def count(self, text: str) -> int:
        """White space separates words, so a text has as many tokens as its words together."""
        known = self._known
        words = text.encode().split()
        new = {w for w in words if w not in known}
        if len(known) + len(new) > _CACHED_WORDS:
            known.clear()
            self._pieces.clear()
            new = set(words)
        for word in new:
            known[word] = self._count_word(word.decode())
        total = sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > _LONG_WORD:
                del known[word]
        return total

    def _count_word(self, word: str) -> int:
        parts = self._special.split(word)
        found = len(parts) - 1
        for part in filter(None, parts):
            for piece, _ in self._words(self._normalized(part)):
                count = self._pieces.get(piece)
                if count is None:
                    count = self._merged([*piece[:-1], piece[-1] + self._word_end])
                    if len(piece) <= _LONG_WORD:
                        self._pieces[piece] = count
                found += count
        return found

    def _merged(self, symbols: list[str | None]) -> int:
        """The number of symbols left after all merges."""
        rank_of, n = self._ranks.get, len(symbols)
        # A heap entry is a pair's rank times n, plus the place of its first symbol.
        heap = [
            rank * n + at
            for at, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := rank_of(pair)) is not None
        ]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        count = n
        while heap:
            rank, at = divmod(heappop(heap), n)
            then = after[at]
            # An entry is stale if either symbol has merged with another one since.
            if then == n or rank_of((symbols[at], symbols[then])) != rank:
                continue
            symbols[at] += symbols[then]
            symbols[then] = None
            count -= 1
            then = after[at] = after[then]
            before[then] = at
            for left, right in ((before[at], at), (at, then)):
                if left >= 0 and right < n:
                    rank = rank_of((symbols[left], symbols[right]))
                    if rank is not None:
                        heappush(heap, rank * n + left)
        return count


def count_tokens(
    df: DataFrame, tokenizer_path: str, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, without begin and end tokens.

    A null text counts as empty and has none of either. Rows stay as they are, repeated ones too;
    of the other columns, ``keep`` stay (default all), and ones named like the added ones are
    replaced. ``tokenizer_path`` must be readable on every executor.
    """

    def start():
        counter = kept_in_worker(("merges", tokenizer_path), lambda: MergeCounter(tokenizer_path))
        return lambda texts: [
            [len((t or "").encode()) for t in texts],
            [counter.count(t or "") for t in texts],
        ]

    added = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return annotate(df, [text_col], added, start, keep)
