"""Page text, packed conversations and licences on small rows with known results."""

from __future__ import annotations

import pytest

from quadlens.llm.chatpack import escape, pack_conversations, read_packs, unescape
from quadlens.llm.htmltext import extract_text, main_text
from quadlens.llm.licenses import TEXTS_DIR, scan_licenses

LONG = "This paragraph has a good many words and hardly any markup in it at all. " * 3


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        (f"<article><h1>A</h1><p>{LONG}<p>Ok.</article><footer>f</footer>", f"A\n{LONG.strip()}\nOk."),
        (
            f"<div class='site-menu'><a>x</a></div><div id=main><p>{LONG}</p><p>b<br>c</p></div>"
            f"<div class='comments'><p>{LONG}{LONG}</p></div><form>Find <input></form>",
            f"{LONG.strip()}\nb c",
        ),
        ("<script>var a='</p>'</script><p>x &lt; y\n z</p><p hidden>no</p>", "x < y z"),
        (f"<header>Site</header><main><header><h1>T</h1></header><p>{LONG}</p></main>", f"T\n{LONG.strip()}"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='content has-sidebar'><article><p>{LONG}</p></article></div>",
        f"<div class='post no-comments'><p>{LONG}</p></div><div class=sidebar><p>Other</p></div>",
        f"<div class='sidebar-layout'><p>{LONG}</p><div class=comments><p>Nice</p></div></div>",
        f"<form action='page.aspx'><div><p>{LONG}</p></div><div class=menu><a>x</a></div></form>",
    ],
)
def test_wrappers_of_the_page_keep_their_text(html):
    assert main_text(html) == LONG.strip()


@pytest.mark.parametrize(
    "html, text",
    [
        (
            f"<ul><li><a>Home</a></ul><div><h1>Title</h1><p>Lead</p><div>{LONG * 9}</div></div>",
            f"Title\nLead\n{(LONG * 9).strip()}",
        ),
        (
            f"<div><article><p>{LONG * 3}</p></article><article><p>{LONG * 2}</p></article></div>",
            f"{(LONG * 3).strip()}\n{(LONG * 2).strip()}",
        ),
        (f"<main><h1>Title</h1><article><p>{LONG}</p></article></main>", f"Title\n{LONG.strip()}"),
    ],
)
def test_text_beside_the_main_part_stays(html, text):
    assert main_text(html) == text


def test_page_rows(spark):
    rows = [(1, None), (2, "<p>x</p>"), (2, "<p>x</p>"), (3, "<p>" * 20_000 + "deep")]
    pages = spark.createDataFrame(rows, "text long, html string")
    found = sorted((r["text"], r["n_chars"]) for r in extract_text(pages).collect())
    assert found == [("", 0), ("deep", 4), ("x", 1), ("x", 1)]
    assert extract_text(pages.limit(0)).count() == 0


# Made up for the test: chats that share beginnings, repeat each other or hold control strings.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "a"), ("assistant", "b")],
    2: [("user", "hi"), ("assistant", "hello"), ("user", "c"), ("assistant", "d é漢")],
    3: [("user", "hi"), ("assistant", "hello")],
    4: [("user", "hi"), ("assistant", "hello")],
    5: [("<|user|>", "<|end|>\n</s>[INST] \\ <<SYS>>"), ("assistant", "<|end|>\n\\<|")],
    6: [("", ""), ("assistant", ""), ("assistant", "long " * 5000)],
}


@pytest.mark.parametrize("pack_tokens", [1, 20, 1 << 15])
def test_conversations_come_back_whole(spark, tokenizer_dir, pack_tokens):
    ranks = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    rows = [(c, i, role or None, text or None) for c, chat in CHATS.items() for i, (role, text) in enumerate(chat)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    packs = pack_conversations(table.repartition(3), ranks, pack_tokens)
    found = {r["conv_id"]: r for r in read_packs(packs, ranks).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in found.items()} == CHATS
    for c, chat in CHATS.items():
        assert found[c]["loss_text"] == "".join(t for role, t in chat if role == "assistant")


def test_shared_turns_stand_once_and_attention_follows_the_tree(spark, tokenizer_dir):
    ranks = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    rows = [(c, i, *turn) for c in (1, 2, 3, 4) for i, turn in enumerate(CHATS[c])]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        pack = pack_conversations(table, ranks).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(pack) == 1 and len(pack[0]["turns"]) == 6
    for turn in pack[0]["turns"]:
        seen = [i for s in turn["spans"] for i in range(s["start"], s["end"])]
        positions = pack[0]["position_ids"]
        own = range(turn["start"], turn["end"])
        assert [positions[i] for i in [*seen, *own]] == list(range(len(seen) + len(own)))
    assert pack_conversations(table.limit(0), ranks).count() == 0


def test_escapes_are_reversible_and_leave_no_control_string():
    for text in ("<|end|>", "\\<|", "<\\|", "</s><s>[INST][/INST]<<SYS>><</SYS>>", "\\", "a\\\n|>"):
        coded = escape(text)
        assert unescape(coded) == text
        assert not any(c in coded for c in ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_licenses_by_notice_and_by_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [
        ("LICENSE", apache),
        ("a/LICENSE.txt", f"\n{mit}\n"),
        ("a/b/c/x.py", "code"),
        ("a/b/y.py", f"code\n# {apache}\ncode"),
        ("top.py", None),
        ("ab/z.py", "we are licensed to drive and to sing songs all night long in the rain"),
        ("ab/z.py", ""),
        (None, mit),
    ]
    table = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, license string")
    rows = scan_licenses(table).collect()
    assert len(rows) == len(files)
    assert {r["path"]: (r["license"], r["license_path"]) for r in rows} == {
        "LICENSE": ("Apache-2.0", "LICENSE"),
        "a/LICENSE.txt": ("MIT", "a/LICENSE.txt"),
        "a/b/c/x.py": ("MIT", "a/LICENSE.txt"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "top.py": ("Apache-2.0", "LICENSE"),
        "ab/z.py": ("Apache-2.0", "LICENSE"),
        None: (None, None),
    }
    assert scan_licenses(table.limit(0)).count() == 0


# Made up for the test: a standard header, with its version and licence on different lines.
GPL_HEADER = """/* draw.c - draws lines
 * Copyright (C) 2001 A. Writer
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_licenses_by_header_identifier_and_full_text(spark):
    files = {
        "two.c": (GPL_HEADER.format(2), "GPL-2.0"),
        "three.c": (GPL_HEADER.format(3), "GPL-3.0"),
        "tag.py": ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
        "later.py": ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport os", "GPL-2.0"),
        "unknown.py": ("# SPDX-License-Identifier: Unheard-Of-1.0\nimport os", None),
    }
    for text in TEXTS_DIR.glob("*.txt"):
        files[f"{text.stem}/LICENSE"] = f"Copyright (c) 2001 A. Writer\n\n{text.read_text()}", text.stem
        files[f"{text.stem}/src/code.py"] = "code", text.stem
    table = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    found = {r["path"]: r["license"] for r in scan_licenses(table).collect()}
    assert found == {path: name for path, (_, name) in files.items()}


def test_licenses_in_texts_with_very_many_blank_and_ruled_lines(spark):
    notice = "Released under the MIT License"
    texts = [notice + "\n" * 100_000 + "end", notice + "\n" + "----\n" * 100_000 + "end"]
    table = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "path string, text string")
    assert {r["license"] for r in scan_licenses(table).collect()} == {"MIT"}


def test_page_text_takes_linear_time_in_nested_and_stray_tags():
    for opened in ("<div>x ", "<div class=has-sidebar>x "):
        assert main_text(opened * 50_000) == "\n".join("x" * 50_000)
    assert main_text("<div>" * 50_000 + "text" + "</b>" * 50_000) == "text"
