"""Format conversations for training as packed prefix trees.

Conversations that begin with the same turns share them: a pack is a run of tokens in which every
shared turn stands once, followed depth-first by what comes after it. Position ids count from the
conversation's start, and each turn lists the intervals of the pack that it may attend to besides
itself, so that training on a pack equals training on its conversations one by one.

Conversations are sorted by their turns over the whole cluster. Neighbours then share the longest
beginnings, and a tree is built from each conversation and the one before it. A pack is closed when
it is full, so the conversations under one very common first turn fill many packs, each with that
turn once.

Turns are marked as ``<|role|>``, line feed, text, ``<|end|>``, line feed. Control strings inside a
role or text, those of other common templates included, get a backslash after their first
character, as does every backslash; ``unescape`` takes them out again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadlens.llm.bytebpe import ByteBpe

PACK_TOKENS = 1 << 15
TRAINED_ROLE = "assistant"
_END = "<|end|>\n"
_CONTROL = re.compile(r"\\|<\||\|>|</?s>|\[/?INST\]|<</?SYS>>")

# Intervals are [start, end) in the pack. ``spans`` are those of the turns before, in order.
_TURN = (
    "struct<start:int,end:int,loss_start:int,loss_end:int,spans:array<struct<start:int,end:int>>>"
)
PACKS = (
    f"token_ids array<int>, position_ids array<int>, turns array<{_TURN}>, "
    "conversations array<struct<conv_id:long,last_turn:int>>"
)
READ_BACK = (
    "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, "
    "formatted_chars long"
)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same intervals, in order, with adjoining ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and out[-1][1] == start:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


class Pack:
    """One pack under construction; ``path`` holds the turns of the latest conversation."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while (
            shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]
        ):
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            # The text's tokens stand apart from its marks, so that the loss covers it exactly.
            head = self.bpe.encode(f"<|{escape(role)}|>\n")
            body, tail = self.bpe.encode(escape(text)), self.bpe.encode(_END)
            start, trained = len(self.tokens), role == TRAINED_ROLE
            before = self.turns[self.path[-1][1]] if self.path else None
            spans = merged([*before["spans"], (before["start"], before["end"])]) if before else []
            place = sum(b - a for a, b in spans)
            self.tokens += head + body + tail
            self.positions += range(place, place + len(self.tokens) - start)
            loss = start + len(head)
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({
                "start": start,
                "end": len(self.tokens),
                "loss_start": loss,
                "loss_end": loss + len(body) if trained else loss,
                "spans": spans,
            })
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        turns = [
            t | {"spans": [{"start": a, "end": b} for a, b in t["spans"]]} for t in self.turns
        ]
        values = (self.tokens, self.positions, turns, self.conversations)
        return pa.RecordBatch.from_arrays(
            [pa.array([v], type=f.type) for v, f in zip(values, schema, strict=True)],
            schema=schema,
        )


def pack_conversations(
    rows: DataFrame, ranks_path: str, pack_tokens: int = PACK_TOKENS
) -> DataFrame:
    """Pack the conversations given as rows of ``conv_id, turn, role, text``.

    A conversation's rows are put in order of ``turn``, then role and text; repeated rows are
    repeated turns. A null role or text counts as empty, and rows with a null ``conv_id`` make one
    conversation. One conversation is handled as a whole. A pack has ``pack_tokens`` tokens or
    up to one conversation more. An empty table gives no packs.
    """
    empty = F.lit("")
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "turn",
                    F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"),
                )
            )
        ).alias("turns")
    )
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = (
        whole.select("conv_id", "turns.role", "turns.text", path.alias("path"))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", "role", "text")
    )
    schema = to_arrow_schema(StructType.fromDDL(PACKS))

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks_path)
        pack = Pack(bpe)
        for batch in stream:
            for i in range(batch.num_rows):
                conv, roles, texts = (c[i].as_py() for c in batch.columns)
                pack.add(conv, list(zip(roles, texts, strict=True)))
                if len(pack.tokens) >= pack_tokens:
                    yield pack.row(schema)
                    pack = Pack(bpe)
        if pack.conversations:
            yield pack.row(schema)

    return ordered.mapInArrow(run, PACKS)


def read_packs(packs: DataFrame, ranks_path: str) -> DataFrame:
    """Every packed conversation again, from the tokens that its last turn sees.

    ``loss_text`` is the text under the loss mask and ``formatted_chars`` the length of the
    formatted conversation; both, like the turns, come from decoded tokens.
    """
    schema = to_arrow_schema(StructType.fromDDL(READ_BACK))

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks_path)
        turn = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
        for batch in stream:
            for i in range(batch.num_rows):
                tokens, _, turns, conversations = (c[i].as_py() for c in batch.columns)
                starts = [t["start"] for t in turns]
                rows = []
                for conv in conversations:
                    last = turns[conv["last_turn"]]
                    seen = [*last["spans"], last]
                    formatted = "".join(
                        bpe.decode(tokens[s["start"] : s["end"]]).decode() for s in seen
                    )
                    under_loss = [
                        bpe.decode(tokens[t["loss_start"] : t["loss_end"]]).decode()
                        for s in seen
                        for t in turns[bisect_left(starts, s["start"]) : bisect_left(starts, s["end"])]
                    ]
                    rows.append((
                        conv["conv_id"],
                        [
                            {"role": unescape(r), "text": unescape(t)}
                            for r, t in turn.findall(formatted)
                        ],
                        "".join(map(unescape, under_loss)),
                        len(formatted),
                    ))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(c, type=f.type)
                        for c, f in zip(zip(*rows, strict=True), schema, strict=True)
                    ],
                    schema=schema,
                )

    return packs.mapInArrow(run, READ_BACK)
