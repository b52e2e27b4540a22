"""Token files and byte-level BPE against the tokenizers' own results, and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quadlens.llm.bytebpe import ByteBpe, decode_texts, encode_texts
from quadlens.llm import queries, tokenfiles
from quadlens.llm.rangecoder import CorruptBlock, decode_block, encode_block
from quadlens.llm.tokencount import MergeCounter, count_tokens
from quadlens.llm.tokenfiles import (
    WordEncoder,
    crc32_of_ids,
    read_token_files,
    write_token_files,
)
from tests.conftest import data_dir

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "don't 1234\r\n\x0b it's",
    "漢字かな交じり文 é x  y\x1cz\x85",
    "</w> <|endoftext|> <|startoftext|>",
    "x" * 5000,
    "Words, WORDS. wörd; É, e\u0301. E\u0301, I\u0307! end., \"so,\" it's, x",
    "word " * 40000,
    "word " * 40000,
]


@pytest.mark.parametrize("n", [0, 1, 2, 255, 256, 257, 5000, 70_001])
def test_blocks_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n) - 1, 49_000)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_blocks_use_the_order_of_ids():
    steady = np.tile(np.random.default_rng(1).permutation(2000), 40)
    shuffled = np.random.default_rng(2).permutation(steady)
    assert len(encode_block(steady)) < 0.5 * len(encode_block(shuffled))


def test_damaged_blocks_are_refused():
    block = bytearray(encode_block(np.arange(1000)))
    for at in (0, 5, 20, len(block) - 1):
        damaged = bytes(block[:at]) + bytes([block[at] ^ 1]) + bytes(block[at + 1 :])
        with pytest.raises(CorruptBlock):
            decode_block(damaged)
    with pytest.raises(CorruptBlock):
        decode_block(bytes(block[:10]))
    with pytest.raises(ValueError):
        encode_block(np.array([-1]))


def expected_files(rows, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    start, out = 0, []
    for doc, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_words_are_encoded_as_whole_texts_are(tokenizer_dir):
    pick = random.Random(9)
    pieces = ["a", "B", "İ", "I", "\u0307", "\u0301", ",", ".", "!", "'s", '"', " ", "\n", "7", "K", "<|endoftext|>"]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(20))) for _ in range(3000)]
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path)
    tokenizer.encode_special_tokens = True
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


class CountingTokenizer:
    """Passes texts on to a tokenizer and counts them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_are_encoded_many_to_a_text(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokenfiles, "_CACHED_WORDS", 1500)
    encoder = WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    tokenizer = encoder._tokenizer
    encoder._tokenizer = counting = CountingTokenizer(tokenizer)
    first = [f"Word{i}, {i}x" for i in range(500)]
    # The last text holds the sign that marks the end of a word.
    for texts, most in ((first, 15), (first, 15), (first[::-1] + ["new"] * 9, 16), (["a\x01 \x01", "b"], 20)):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert counting.texts <= most
    encoder.encode([f"other{i}" for i in range(1000)])
    assert [i.tolist() for i in encoder.encode(first[:2])] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in first[:2]
    ]


def test_token_files_hold_every_document_in_order(spark, texts, documents, tokenizer_dir, tmp_path):
    for name, docs in (("odd", texts(*ODD_TEXTS)), ("table", documents)):
        path = str(tmp_path / name)
        write_token_files(
            docs.repartition(3), path, f"{tokenizer_dir}/word_bpe_49k.json", 2, block_ids=3000
        )
        read = read_token_files(spark, path, "crc long", crc32_of_ids)
        rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
        found = [tuple(r) for r in read.orderBy("start").collect()]
        assert found == expected_files(rows, tokenizer_dir)


def test_empty_table_gives_no_token_files(spark, texts, tokenizer_dir, tmp_path):
    write_token_files(
        texts("x").limit(0), str(tmp_path / "t"), f"{tokenizer_dir}/word_bpe_49k.json", 2
    )
    assert read_token_files(spark, str(tmp_path / "t"), "crc long", crc32_of_ids).count() == 0


def test_tree_reduction_equals_encoding_at_once(tokenizer_dir):
    bpe = ByteBpe(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", leaf_chars=3, leaf_ids=2)
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices("ab'resdlt  \n\té1٣!#漢\x1c\x85 ", k=pick.randrange(40)))
        assert bpe.encode(text) == bpe.leaf(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_byte_tokens_of_documents(texts, documents, tokenizer_dir):
    ranks = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    whole = ByteBpe(ranks).leaf
    for docs in (texts(*ODD_TEXTS), documents, documents.limit(0)):
        coded = encode_texts(docs, ranks)
        assert coded.columns == [*docs.columns, "token_ids", "n_tokens"]
        for row in decode_texts(coded, ranks).collect():
            ids = np.frombuffer(row["token_ids"], "<u4").tolist()
            assert ids == whole(row["text"] or "") and row["n_tokens"] == len(ids)
            assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_merge_counts_equal_the_tokenizers(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer, counter = Tokenizer.from_file(path), MergeCounter(path)
    pick = random.Random(3)
    pieces = ["a", "b", "'re", "'s", "st", "the", "ing", "é", "É", "İ", "Σ", "1", "٣", " ", "\n"]
    pieces += ["\x85", "\u3000", "<|endoftext|>", "<|startoftext|>", "<|end", "漢", "e\u0301", "</w>"]
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=pick.randrange(25)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert counter.count("ab" * 100_000) == 100_000


def test_token_counts_of_documents(spark, texts, documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    for docs in (texts(*ODD_TEXTS), documents, documents.limit(0)):
        counted = count_tokens(docs, path)
        assert counted.columns == [*docs.columns, "n_bytes", "n_tokens"]
        for row in counted.collect():
            text = row["text"] or ""
            tokens = tokenizer.encode(text, add_special_tokens=False).ids
            assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(tokens))


def test_token_counts_query(spark, tokenizer_dir):
    rows = queries.token_counts(spark, data_dir("sf0.001"), tokenizer_dir)
    assert dict(rows.dtypes) == {
        "doc_id": "bigint", "n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean",
    }
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in rows.collect())
