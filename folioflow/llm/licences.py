"""Licences of files, by the TF-IDF cosine to known licences and notices, inherited along directories.

Whole files and comment blocks are compared with whole licence texts, paragraphs
with licence headers of several lines, and single lines with short notices. The
larger match counts, as a line of a licence need not tell its version.

A file has the licence its own text names. A file without one has that of the
licence file in its own or else the nearest directory above it. All of it is
joins, aggregates and built-in functions over the files table.
"""

from __future__ import annotations

import functools
import json
import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

THRESHOLD = 0.6  # of single lines
BLOCK_THRESHOLD = 0.8  # of headers and whole texts
LINE, HEADER, WHOLE = 0, 1, 2
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice)([.-][a-z0-9.-]*)?$"

# Short notices in wide use, by SPDX identifier. A GNU licence named without a version may be used in any version.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "SPDX-License-Identifier: AGPL-3.0-only"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
    "GPL-1.0-or-later": ["GNU General Public License"],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1-only"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0-only"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
# Paragraphs of several lines that name a licence.
HEADERS = {
    "AGPL-3.0": [_GNU.format("Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'],
    "GPL-2.0": [_GNU.format("General Public License", "2"), "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": [_GNU.format("General Public License", "3"), "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", "3"), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
_TERM = r"[^a-z0-9]+"
_LEGAL = r"(?i)licen[sc]e|warrant|permission"  # every known text has one of these
_PARAGRAPH = r"\n[^\p{L}\p{N}]*\n"
_COMMENT = r"/\*(?s:.*?)\*/|(?:(?:^|\n)[ \t]*+(?:#|//|--|;|%|\*)[^\n]*+)++"


def _terms(text: str) -> list[str]:
    return [t for t in re.split(_TERM, text.lower()) if t]


@functools.cache
def _block_templates() -> tuple[list[tuple[int, str, dict[str, int]]], dict[str, float]]:
    """Kind, licence and term counts of every header and whole text, and the inverse document frequency of their terms among them."""
    texts = [(HEADER, licence, text) for licence, headers in HEADERS.items() for text in headers]
    texts += [(WHOLE, path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))]
    # Apart from one section the Affero licence is the GPL under another name.
    gpl = next(text for kind, licence, text in texts if (kind, licence) == (WHOLE, "GPL-3.0"))
    texts.append((WHOLE, "AGPL-3.0", re.sub(r"(?i)GNU\s+General", "GNU Affero General", gpl)))
    counts = [(kind, licence, {t: terms.count(t) for t in set(terms)}) for kind, licence, text in texts for terms in [_terms(text)]]
    known = {t for _, _, c in counts for t in c}
    return counts, {t: math.log((len(counts) + 1) / (sum(t in c for _, _, c in counts) + 1)) + 1 for t in known}


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small frame from one literal, however many rows there are."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def term_weights(files: DataFrame, text: str) -> dict[str, float]:
    """The inverse document frequency of every term of the notices over all files."""
    terms = sorted({t for notices in NOTICES.values() for n in notices for t in _terms(n)})
    lower = F.lower(F.col(text))
    counts = files.agg(F.count("*"), *[F.count_if(F.contains(lower, F.lit(t))) for t in terms]).first()
    return {t: math.log((counts[0] + 1) / (n + 1)) + 1 for t, n in zip(terms, counts[1:])}


def _telling(weights: dict[str, float]) -> list[str]:
    """Terms of which a line needs at least one: without them no notice's cosine can reach the threshold."""
    needed = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        terms = sorted(set(_terms(notice)), key=lambda t: (-weights[t], t))
        squares = [(weights[t] * _terms(notice).count(t)) ** 2 for t in terms]
        while squares and math.sqrt(sum(squares) / sum((weights[t] * _terms(notice).count(t)) ** 2 for t in set(_terms(notice)))) >= THRESHOLD:
            needed.add(terms.pop(0))
            squares.pop(0)
    return sorted(needed)


def own_notices(units: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The best match of each ``row`` among its ``units`` (kind, text): columns row, licence and score.

    Terms that no notice has weigh as much as a notice's average term, and in
    headers and whole texts as much as the rarest one.
    """
    spark = units.sparkSession
    blocks, block_weights = _block_templates()
    templates = [(LINE, licence, {t: _terms(text).count(t) for t in set(_terms(text))}) for licence, texts in NOTICES.items() for text in texts] + blocks
    shares = []
    for i, (kind, licence, counts) in enumerate(templates):
        weighed = {t: n * (weights if kind == LINE else block_weights)[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weighed.values()))
        shares += [(kind, licence, i, t, w / norm) for t, w in weighed.items()]
    shares = _rows(spark, shares, "kind int, licence string, notice int, term string, share double")
    known = _rows(spark, [(t, weights.get(t), block_weights.get(t)) for t in sorted({*weights, *block_weights})], "term string, in_line double, in_block double")
    in_line, in_block = sum(weights.values()) / len(weights), max(block_weights.values())
    split = units.select("row", F.posexplode("units").alias("unit", "part")).select("row", "unit", "part.kind", "part.text")
    terms = split.select("row", "unit", "kind", F.explode(F.split(F.lower("text"), _TERM)).alias("term")).where("term != ''").groupBy("row", "unit", "kind", "term").count()
    weight = F.when(F.col("kind") == LINE, F.coalesce("in_line", F.lit(in_line))).otherwise(F.coalesce("in_block", F.lit(in_block)))
    weighted = terms.join(F.broadcast(known), "term", "left").withColumn("weight", F.col("count") * weight)
    norms = weighted.groupBy("row", "unit").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    dots = weighted.join(F.broadcast(shares), ["kind", "term"]).groupBy("row", "unit", "kind", "licence", "notice").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    least = F.when(F.col("kind") == LINE, THRESHOLD).otherwise(BLOCK_THRESHOLD)
    scored = dots.join(norms, ["row", "unit"]).withColumn("score", F.col("dot") / F.col("norm")).where(F.col("score") >= least)
    best = scored.groupBy("row").agg(F.max(F.struct("kind", "score", "licence")).alias("best"))
    return best.select("row", F.col("best.licence").alias("licence"), F.col("best.score").alias("score"))


def _units(text: Column, telling: str) -> Column:
    """The parts of ``text`` that may match: lines with a ``telling`` term, and in texts with legal words paragraphs, comment blocks and the whole."""

    def parts(kind: int, texts: Column) -> Column:
        return F.transform(texts, lambda part: F.struct(F.lit(kind).alias("kind"), part.alias("text")))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"(?i)(?<![a-z0-9])({telling})(?![a-z0-9])"))
    headers = F.filter(F.split(text, _PARAGRAPH), lambda part: part.rlike("(?i)licen[sc]e"))
    comments = F.filter(F.regexp_extract_all(text, F.lit(_COMMENT), F.lit(0)), lambda part: part.rlike(_LEGAL))
    blocks = F.concat(parts(HEADER, headers), parts(WHOLE, comments), parts(WHOLE, F.array(text)))
    return F.when(text.rlike(_LEGAL), F.concat(parts(LINE, lines), blocks)).otherwise(parts(LINE, lines))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, keep: list[str], path: str = "path", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every file with ``licence``, ``score`` and ``origin`` (notice, inherited or null).

    Every part of a text counts. A null path inherits nothing; a null text has
    no notice. Of several licence files in one folder the best match counts.
    """
    weights = term_weights(files, text)
    telling = "|".join(map(re.escape, _telling(weights)))
    units = _units(F.coalesce(F.col(text), F.lit("")), telling)
    rows = written(
        files.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), F.col(path).alias("path"), _folder(F.col(path)).alias("folder"), units.alias("units")),
        "file-parts",
    )
    own = written(own_notices(rows.where(F.size("units") > 0).select("row", "units"), weights), "own-notices")
    named = rows.select("row", "kept", "path", "folder").join(own, "row", "left")
    granted = named.where(F.col("licence").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    granted = granted.groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("score", "licence")).alias("grant"))

    # Each folder once, with every folder above it, down to the root.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("above")))
    folders = rows.where("folder is not null").select("folder").distinct().select("folder", F.inline(above))
    nearest = folders.join(granted, "above").groupBy("folder").agg(F.max_by("grant", "depth").alias("grant"))
    result = named.join(nearest, "folder", "left")
    return result.select(
        "kept.*",
        F.coalesce("licence", "grant.licence").alias("licence"),
        F.coalesce("score", "grant.score").alias("score"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("grant").isNotNull(), "inherited").alias("origin"),
    )
