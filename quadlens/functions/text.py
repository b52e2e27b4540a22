"""Text column functions of the literal analysis: URL removal, word splitting, stop words,
the composed tokenizer and Java-compatible feature hashing.

All are ``Column -> Column`` expressions over Spark built-ins, usable in any projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL rule of the tokenizer: one of six lower-case schemes, '://', then the longest run of
# characters from A-Z a-z 0-9 _ # $ % & ( ) + , - . / : ; < = ? @ ~. The scheme is not anchored
# to a word start, so 'profile://x' loses 'file://x'.
URL_RE = r"(?:https?|file|ftp|gopher|telnet)://[A-Za-z0-9_#$%&()+,\-./:;<=?@~]*"

# Word pieces: runs of ASCII letters, digits and '_' of two or more characters.
WORD_RE = r"[A-Za-z0-9_]{2,}"

# The default English stop list of the tokenizer: 119 words, alphabetical.
STOP_WORDS = (
    "a", "able", "about", "across", "after", "all", "almost", "also", "am", "among", "an",
    "and", "any", "are", "as", "at", "be", "because", "been", "but", "by", "can", "cannot",
    "could", "dear", "did", "do", "does", "either", "else", "ever", "every", "for", "from",
    "get", "got", "had", "has", "have", "he", "her", "hers", "him", "his", "how", "however",
    "i", "if", "in", "into", "is", "it", "its", "just", "least", "let", "like", "likely",
    "may", "me", "might", "most", "must", "my", "neither", "no", "nor", "not", "of", "off",
    "often", "on", "only", "or", "other", "our", "own", "rather", "said", "say", "says",
    "she", "should", "since", "so", "some", "than", "that", "the", "their", "them", "then",
    "there", "these", "they", "this", "tis", "to", "too", "twas", "us", "wants", "was", "we",
    "were", "what", "when", "where", "which", "while", "who", "whom", "why", "will", "with",
    "would", "yet", "you", "your",
)

# Feature-hashing defaults: 2^20 buckets.
NUM_BUCKETS = 1 << 20
_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def strip_urls(text: Column) -> Column:
    """Delete every URL (see ``URL_RE``), left to right without overlap; nothing else changes."""
    return F.regexp_replace(text, F.lit(URL_RE), F.lit(""))


def split_words(text: Column, pattern: str = WORD_RE) -> Column:
    """Lower-case, then the maximal runs of ASCII word characters of length >= 2, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def remove_stopwords(tokens: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stops = list(stop_words)
    return F.filter(tokens, lambda w: ~w.isin(stops))


def tokenize(
    text: Column, pattern: str = WORD_RE, stop_words: tuple[str, ...] = STOP_WORDS
) -> Column:
    """The literal tokenizer: lower-case, remove URLs, split into words, drop stop words.

    Lower-casing comes first, so 'HTTP://X' is removed as a URL too.
    """
    lowered = F.lower(text)
    words = F.regexp_extract_all(strip_urls(lowered), F.lit(pattern), 0)
    return remove_stopwords(words, stop_words)


def java_string_hash(s: Column) -> Column:
    """Java's ``String.hashCode``: h = 31*h + c over UTF-16 code units, as a signed 32-bit int.

    Folded over the string's code points in a bigint accumulator modulo 2^32, so it never
    overflows under ANSI mode; a code point above U+FFFF adds its two surrogate units. The fold
    only reads its own lambda variables, so each character is visited once.
    """
    points = F.transform(F.split(s, ""), lambda c: F.ascii(c).cast("bigint"))

    def step(h: Column, cp: Column) -> Column:
        bmp = F.pmod(h * 31 + cp, F.lit(_TWO_32))
        off = cp - 0x10000
        high = F.floor(off / 1024) + 0xD800
        low = F.pmod(off, F.lit(1024)) + 0xDC00
        pair = F.pmod(F.pmod(h * 31 + high, F.lit(_TWO_32)) * 31 + low, F.lit(_TWO_32))
        return F.when(cp > 0xFFFF, pair).otherwise(bmp)

    folded = F.aggregate(points, F.lit(0).cast("bigint"), step)
    return F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded)


def hash_bucket(word: Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """Bucket of a token for hashed term frequencies: Java hash, non-negative modulo buckets."""
    return F.pmod(java_string_hash(word), F.lit(num_buckets)).cast("int")
