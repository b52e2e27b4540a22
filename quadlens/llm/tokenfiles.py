"""Token files: a corpus as one long run of token ids, in document order, in coded blocks.

A token file set is a Parquet table of blocks. A block holds whole documents, so that it can be
read alone: their ids in the format of ``rangecoder``, the document ids and each document's
number of tokens. ``part`` and ``start`` (ids before the block within its part) give its place:
parts follow each other in document order, and so do the blocks within one.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadlens.llm.batches import kept_in_worker
from quadlens.llm.rangecoder import decode_block, encode_block

# A block is closed once it holds this many ids; one longer document makes a longer block.
BLOCK_IDS = 1 << 20
# Words whose ids a Python worker keeps, from one task to the next; longer ones are not kept.
_CACHED_WORDS = 1_500_000
_LONG_WORD = 64
# Bytes of text that are split into words at once, unless one document holds more.
_SLICE_BYTES = 16 << 20
# New words go to the tokenizer in texts of so many, each word followed by a mark.
_WORDS_PER_TEXT = 100
_WORDS_PER_BATCH = 10_000
_MARK = "\x01"

BLOCKS = (
    "part int, start long, n_ids long, doc_ids array<long>, n_tokens array<long>, code binary"
)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, one word at a time.

    Such a tokenizer never looks across ASCII white space, so a text's ids are those of its
    words in a row. Words repeat; each is encoded once as long as it stays in the cache. Words and
    their ids (as bytes) are Arrow arrays, which take little memory and no Python object a word.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = True
        self._mark = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; words that none had before go to the tokenizer together."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        place = pc.index_in(coded.dictionary, self._words)
        new = coded.dictionary.filter(place.is_null())
        words = pa.concat_arrays([self._words, new])
        ids = pa.concat_arrays([self._ids, self._encode_words(new)])
        added = pa.array(np.arange(len(self._words), len(words), dtype=np.int32))
        place = pc.replace_with_mask(place, place.is_null(), added)

        found = ids.take(place).take(coded.indices)
        _, starts, data = found.buffers()
        starts = np.frombuffer(starts, np.int64, len(found) + 1) // 4
        flat = np.frombuffer(data or b"", np.uint32, starts[-1])
        ends = starts[split.offsets.to_numpy()]

        if len(words) > _CACHED_WORDS:
            words, ids = words.take(place), ids.take(place)
        short = pc.less_equal(pc.binary_length(words), _LONG_WORD)
        self._words, self._ids = words.filter(short), ids.filter(short)
        pa.default_memory_pool().release_unused()  # else a worker holds its largest need for good
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word. One text of many words costs less than many texts of one."""
        names = words.to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        for batch in range(0, len(names), _WORDS_PER_BATCH):  # encodings take much memory
            some = names[batch : batch + _WORDS_PER_BATCH]
            texts = [
                f" {_MARK} ".join([*some[at : at + _WORDS_PER_TEXT], ""])
                for at in range(0, len(some), _WORDS_PER_TEXT)
            ]
            for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                ids.extend(encoding.ids)
        ids = np.frombuffer(ids, np.uint32)
        marks = np.isin(ids, self._mark)
        ends = np.flatnonzero(marks)
        if len(ends) != len(names):  # some word holds the mark itself
            coded = self._tokenizer.encode_batch_fast(names, add_special_tokens=False)
            return pa.array([array("I", e.ids).tobytes() for e in coded], pa.large_binary())
        starts = np.concatenate([[0], ends - np.arange(len(ends))]) * 4
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(ids[~marks])]
        return pa.Array.from_buffers(pa.large_binary(), len(names), buffers)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in order of ``id_col``.

    A null text counts as empty; a null id comes first; rows with equal ids are all written, in
    no set order among themselves. An empty table gives files without blocks. ``tokenizer_path``
    must be readable on every executor.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(("ids", tokenizer_path), lambda: WordEncoder(tokenizer_path))
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        docs: list[int | None] = []
        sizes: list[int] = []
        ids: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal start
            row = [part, start, sum(sizes), docs, sizes, encode_block(np.concatenate(ids))]
            start += sum(sizes)
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=t) for v, t in zip(row, types, strict=True)],
                names=["part", "start", "n_ids", "doc_ids", "n_tokens", "code"],
            )

        held = 0
        for batch in stream:
            step = max(1, batch.num_rows * _SLICE_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                names, texts = (c.to_pylist() for c in rows.columns)
                for doc, coded in zip(names, encoder.encode([t or "" for t in texts]), strict=True):
                    ids += [coded, end]
                    docs.append(doc)
                    sizes.append(len(ids[-2]) + 1)
                    held += sizes[-1]
                    if held >= block_ids:
                        yield block()
                        docs, sizes, ids, held = [], [], [], 0
        if docs:
            yield block()

    ordered.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(
    spark: SparkSession, path: str, columns: str, describe: Callable[[np.ndarray], tuple]
) -> DataFrame:
    """Decode every block and return one row per document.

    The row holds ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and what
    ``describe`` returns for its ids, a uint32 array, under the names and types of ``columns``.
    A damaged block raises ``CorruptBlock``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per written part, which is few and bounded by the number of write tasks.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("base") + F.col("start")).alias("start"), "doc_ids", "n_tokens", "code"
    )
    schema = f"doc_id long, start long, n_tokens long, {columns}"
    made = to_arrow_schema(StructType.fromDDL(schema))

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for at in range(batch.num_rows):
                start, docs, sizes, code = (c[at].as_py() for c in batch.columns)
                ends = np.cumsum(sizes)
                pieces = np.split(decode_block(code), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(v, type=f.type)
                        for v, f in zip(
                            [docs, start + ends - sizes, sizes, *zip(*map(describe, pieces))],
                            made,
                            strict=True,
                        )
                    ],
                    schema=made,
                )

    return placed.mapInArrow(run, schema)


def crc32_of_ids(ids: np.ndarray) -> tuple[int]:
    """Unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)
