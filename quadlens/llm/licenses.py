"""Which licence applies to each file of a source tree.

Notices are compared with templates by the cosine of their TF-IDF vectors. A notice is a line, a
paragraph or a block of comments that speaks of a licence; of a licence file, every line and paragraph
and the whole text. Templates are short notices, standard headers and full licence texts. An SPDX
identifier counts as a notice of one word, which stands for the licence of that name. Files without a notice of their own inherit
the licence of the nearest directory above them that has a licence file.

Everything is a join or an aggregation: equal notices are compared once, vectors are rows of
(notice, word, weight), and directories are resolved once each before their files look them up.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlens.sources.storage import cut_lineage

#: What short notices of common licences say; pass others to ``scan_licenses`` as needed.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This program is free software under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution license CC BY 4.0",
    "CC-BY-SA-4.0": "Creative Commons Attribution ShareAlike license CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
}
_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the "
    "GNU {} as published by the Free Software Foundation; either version {} of the License, or "
    "(at your option) any later version."
)
#: The paragraphs of standard file headers that name the licence.
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "GPL-2.0": _GNU.format("General Public License", "2"),
    "GPL-3.0": _GNU.format("General Public License", "3"),
    "LGPL-2.1": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GNU.format("Affero General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/."
    ),
}
#: Full licence texts, one file for each licence.
TEXTS_DIR = Path(__file__).resolve().parent / "license_texts"
MIN_COSINE = 0.6
# Legal texts share many words, so a header or full text must fit more closely than a short notice.
MIN_TEXT_COSINE = 0.8
_CUE = r"(?i)licen[sc]|copyright|public domain"
_LICENSE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice)([._-].*)?$"
_COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--)"
_SPDX = r"(?i)SPDX-License-Identifier:([^\r\n]*)"


def _directory(path: Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _word_counts(lines: DataFrame, *keys: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower("line"), F.lit(r"([a-z0-9]+(?:[.\-][a-z0-9]+)*)"), F.lit(1))
    return lines.select(*keys, F.explode(words).alias("word")).groupBy(*keys, "word").count()


def long_templates() -> list[tuple[str, str]]:
    """``(license, text)`` of the standard headers and full texts."""
    texts = [(path.stem, path.read_text()) for path in sorted(TEXTS_DIR.glob("*.txt"))]
    return [*HEADERS.items(), *texts]


def _notices(text: Column, is_license: Column) -> Column:
    """The distinct notices of a file; those of several lines are compared as a whole."""
    lines = F.split(text, "\n")
    # Code next to a comment is no part of it.
    comments = F.array_join(
        F.transform(lines, lambda x: F.when(x.rlike(_COMMENT), x).otherwise("")), "\n"
    )
    # Possessive, because Java recurses once for each repetition that it may have to give back.
    blank, wordless = r"\n(?:[ \t\r]*+\n)++", r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
    parts = F.concat(
        lines, F.split(text, wordless), F.split(comments, blank), F.split(comments, wordless)
    )
    parts = F.filter(parts, lambda x: (F.trim(x) != "") & (is_license | x.rlike(_CUE)))
    expressions = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " ")
    names = F.regexp_extract_all(expressions, F.lit(r"([A-Za-z0-9]+(?:[.\-][A-Za-z0-9]+)*)"), F.lit(1))
    names = F.transform(
        names, lambda x: F.concat(F.lit("spdx-"), F.regexp_replace(x, "(?i)-(only|or-later)$", ""))
    )
    whole = F.when(is_license, F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(parts, names, whole))


def match_notices(
    notices: DataFrame, templates: Mapping[str, str], min_cosine: float = MIN_COSINE
) -> DataFrame:
    """The best template that fits each distinct notice: ``key, license, cosine``.

    ``notices`` has ``key``, ``line`` (the notice) and ``n``, how often it occurs: rare words are rare
    by all occurrences.
    """
    spark = notices.sparkSession
    long = long_templates()
    names = sorted({*templates, *(name for name, _ in long)})
    known = [(name, text, min_cosine) for name, text in templates.items()]
    known += [(name, f"spdx-{name}", min_cosine) for name in names]
    known += [(name, text, max(min_cosine, MIN_TEXT_COSINE)) for name, text in long]
    known = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(known)],
        "template int, license string, line string, least double",
    )
    counts = cut_lineage(_word_counts(notices, "key", "n"))
    total = notices.agg(F.sum("n")).first()[0] or 0
    held = counts.groupBy("word").agg(F.sum("n").alias("held"))
    rarity = F.log((F.lit(total) + 1.0) / (F.coalesce("held", F.lit(0)) + 1.0)) + 1.0
    weight = ((1 + F.log("count")) * rarity).alias("weight")
    vectors = counts.join(held, "word").select("key", "word", weight)
    norms = vectors.groupBy("key").agg(F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("norm"))
    template = ["template", "license", "least"]
    wanted = _word_counts(known, *template).join(held, "word", "left").select(
        *template, "word", weight
    )
    size = F.sqrt(F.sum(F.pow("weight", F.lit(2))).over(Window.partitionBy("template")))
    wanted = wanted.select(*template, "word", (F.col("weight") / size).alias("share"))
    # The templates' words are as many as the templates given hold.
    products = vectors.join(F.broadcast(wanted), "word").groupBy("key", *template)
    scored = products.agg(F.sum(F.col("weight") * F.col("share")).alias("product")).join(
        norms, "key"
    )
    cosine = F.round(F.col("product") / F.col("norm"), 6)
    best = F.max(F.struct(cosine.alias("cosine"), F.col("license"))).alias("best")
    fitting = scored.where(cosine >= F.col("least"))
    return fitting.groupBy("key").agg(best).select("key", "best.license", "best.cosine")


def scan_licenses(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """One row per file: ``path``, ``license``, ``cosine`` and ``license_path``.

    ``license_path`` is the file that states the licence: the file itself, or the licence file
    of its nearest ancestor directory that has one. Without either, all three are null. Of several
    notices the one with the highest cosine counts. A null text has no notices and a null path no
    licence. Rows with the same path share the best licence among them and are all returned.
    """
    source = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    is_license = F.coalesce(name.rlike(_LICENSE_FILE), F.lit(False))
    notices = source.where(is_license | F.col("text").rlike(_CUE)).select(
        "path",
        is_license.alias("is_license"),
        F.explode(_notices(F.col("text"), is_license)).alias("line"),
    )
    # Whole texts are long: only their digests are joined.
    notices = cut_lineage(notices.withColumn("key", F.md5("line")))
    distinct = notices.groupBy("key").agg(F.first("line").alias("line"), F.count(F.lit(1)).alias("n"))
    matched = cut_lineage(match_notices(cut_lineage(distinct), templates, min_cosine))
    best = F.max(F.struct("cosine", "license")).alias("own")
    own = cut_lineage(notices.join(matched, "key").groupBy("path", "is_license").agg(best))

    # The licence of a directory: that of its best licence file.
    stated = (
        own.where("is_license")
        .groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.max(F.struct("own.cosine", "own.license", "path")).alias("stated"))
    )
    placed = source.select("path", _directory(F.col("path")).alias("directory"))
    parts = F.split("directory", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")
    )
    nearest = cut_lineage(
        placed.select("directory")
        .distinct()
        .where("directory is not null")
        .select("directory", F.posexplode(F.array_distinct(above)).alias("depth", "above"))
        .join(stated, "above")
        .groupBy("directory")
        .agg(F.max_by("stated", "depth").alias("stated"))
    )
    found = (
        placed.join(own.select("path", "own"), "path", "left")
        .join(nearest, "directory", "left")
        .select(
            "path",
            F.coalesce("own.license", "stated.license").alias("license"),
            F.coalesce("own.cosine", "stated.cosine").alias("cosine"),
            F.when(F.col("own").isNotNull(), F.col("path"))
            .otherwise(F.col("stated.path"))
            .alias("license_path"),
        )
    )
    return found.withColumnRenamed("path", path_col)
