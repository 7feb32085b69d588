"""Name the licence of every file from its header or the nearest licence file.

Sentences and paragraphs that speak of rights are compared with the known
notices as sparse TF-IDF vectors, and headers and whole files also with the full
licence texts. Wrapped lines are joined before. The texts of one family are
nearly equal, so the licence's title and version in a passage, or a clause that
a file lacks, decide between them. A file without a notice of its own takes the
licence of the closest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.texts import packed
from stridelake.session import Scratch


def _gnu_notice(work: str, title: str, version: str) -> str:
    """The notice that the GNU licences ask for at the begin of every file."""
    return (
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {title} as published "
        f"by the Free Software Foundation; either version {version} of the License, or (at your option) any later version"
    )


# Standard notices by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        _gnu_notice("program", "Affero General Public License", "3"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        _gnu_notice("program", "General Public License", "2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        _gnu_notice("program", "General Public License", "3"),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "LGPL-2.1": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1",
        _gnu_notice("library", "Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3",
        _gnu_notice("library", "Lesser General Public License", "3"),
    ],
    "MIT": [
        "Released under the MIT License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
# Full texts, one file each, by the same identifiers.
FULL_TEXTS = Path(__file__).parent / "licences"
CUES = "licen[cs]e|copyright|permission|redistribut|mozilla"
TERM = "[a-z0-9]+(?:[.][0-9]+)*"
SENTENCE_END = "\\\\n|[.;] "
# Comment marks at the begin of a line, and the ends of block comments.
COMMENT_MARKS = "(?m)^[ \\\\t]*(?:/[*]+|[*]+/|[*]+|//+|#+|--+|;+|<!--)[ \\\\t]*|[ \\\\t]*(?:[*]+/|-->)?[ \\\\t\\\\r]*$"
PARAGRAPH_END = "\\\\n\\\\n+"
# Lines that can belong to a header: comments and blank lines.
HEADER_LINE = "^[ \\\\t]*(/?[*]|//|#|--|;|<!--|[ \\\\t\\\\r]*$)"
# The title of a licence and the number of its version, in lower case with single spaces.
TITLE = (
    "(apache licen[cs]e|mozilla public licen[cs]e|(?:affero |lesser |library )?general public licen[cs]e|cc by[a-z-]*|creative commons attribution[a-z-]*)"
    "[^0-9]*([0-9]+(?:[.][1-9])?)"
)
# A file with the conditions of a BSD licence has two clauses if it lacks the third.
RULED_OUT = "if(plain RLIKE 'binary\\\\s+form\\\\s+must\\\\s+reproduce' AND NOT plain RLIKE 'endorse\\\\s+or\\\\s+promote', 'BSD-3-Clause', 'BSD-2-Clause')"
LICENCE_FILE = "(?i)^(licen[cs]e|copying)([._-].*)?$"


def known_texts(notices: dict[str, list[str]]) -> dict[str, list[str]]:
    """The notices, with the full text of each licence that has one."""
    full = {name: FULL_TEXTS / f"{name}.txt" for name in notices}
    return {name: [*group, *([full[name].read_text(encoding="utf-8")] if full[name].exists() else [])] for name, group in notices.items()}


def title(text: str) -> str:
    """Title and version that a notice names first; a blank if it names none."""
    found = re.search(TITLE, re.sub(r"\s+", " ", text.lower()))
    return " ".join(found.groups() if found else ("", ""))


def notice_vectors(notices: dict[str, list[str]]) -> tuple[list[tuple[int, str, str, str, float]], dict[str, float]]:
    """Unit TF-IDF vectors of the notices as rows, and every term's IDF."""
    texts = [(name, title(text), Counter(re.findall(TERM, text.lower()))) for name, group in notices.items() for text in group]
    spread = Counter(term for *_, terms in texts for term in terms)
    idf = {term: 1 + math.log((1 + len(texts)) / (1 + n)) for term, n in spread.items()}
    rows = []
    for number, (name, titled, terms) in enumerate(texts):
        norm = math.sqrt(sum((n * idf[term]) ** 2 for term, n in terms.items()))
        rows += [(number, name, titled, term, n * idf[term] * idf[term] / norm) for term, n in terms.items()]
    return rows, idf


def _passages(files: DataFrame) -> DataFrame:
    """The different passages of every file that speak of rights, with the title they name."""
    files = files.where(F.expr(f"lower(text) RLIKE '{CUES}'")).selectExpr(
        "path", "text_key", "lower(text) AS text", f"regexp_replace(lower(text), '{COMMENT_MARKS}', '') AS plain"
    )
    # Comment marks are removed within lines, so the header has the same lines in both forms.
    code_line = f"array_position(transform(split(text, '\\n'), line -> line RLIKE '{HEADER_LINE}'), false)"
    files = files.selectExpr("*", f"{RULED_OUT} AS ruled_out", f"{code_line} AS code_line")
    header = "array_join(slice(split(plain, '\\n'), 1, cast(greatest(code_line - 1, 0) AS int)), '\\n')"
    joined = f"transform(split(plain, '{PARAGRAPH_END}'), p -> replace(p, '\\n', ' '))"
    passages = files.select("path", "text_key", "ruled_out", F.explode(F.expr(
        f"concat(split(text, '{SENTENCE_END}'), {joined}, flatten(transform({joined}, p -> split(p, '[.;] '))), array({header}, plain))"
    )).alias("passage"))
    passages = passages.where(f"passage RLIKE '{CUES}'").withColumn("passage", F.expr("regexp_replace(passage, '\\\\s+', ' ')"))
    # All that follows is grouped by passage, so this shuffle is the only one.
    passages = passages.withColumn("passage_id", F.xxhash64("path", "text_key", "passage")).repartition("passage_id").distinct()
    return passages.withColumn("title", F.expr(f"concat_ws(' ', regexp_extract(passage, '{TITLE}', 1), regexp_extract(passage, '{TITLE}', 2))"))


def _own_licences(files: DataFrame, notices: dict[str, list[str]], min_similarity: float) -> DataFrame:
    """``path``, ``text_key``, ``license`` and ``similarity`` of the files with a known notice."""
    spark = files.sparkSession
    notices = known_texts(notices)
    rows, idf = notice_vectors(notices)
    weights = F.broadcast(spark.createDataFrame(rows, "notice int, license string, title string, term string, weight double"))
    known = F.broadcast(spark.createDataFrame([*idf.items()], "term string, idf double"))
    unseen = 1 + math.log(1 + sum(map(len, notices.values())))
    passage = ["passage_id", "path", "text_key"]
    terms = _passages(files).select(
        *passage, "ruled_out", "title", F.explode(F.expr(f"regexp_extract_all(passage, '{TERM}', 0)")).alias("term")
    )
    terms = terms.groupBy(*passage, "ruled_out", "title", "term").agg(F.count("*").alias("n"))
    norms = terms.join(known, "term", "left").groupBy("passage_id").agg(F.expr(f"sqrt(sum(pow(n * coalesce(idf, {unseen}), 2)))").alias("norm"))
    dots = terms.join(weights, ["term", "title"]).where("license != ruled_out")
    dots = dots.groupBy(*passage, "notice", "license").agg(F.sum(F.col("n") * F.col("weight")).alias("dot"))
    scored = dots.join(norms, "passage_id").selectExpr("path", "text_key", "license", "round(dot / norm, 6) AS similarity")
    best = scored.where(F.col("similarity") >= min_similarity).groupBy("path", "text_key")
    return best.agg(F.max(F.struct("similarity", "license")).alias("m")).select("path", "text_key", "m.license", "m.similarity")


def scan_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, min_similarity: float = 0.7) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_path`` to every file.

    ``files`` has ``path``, with ``/`` between directories, and ``text``,
    which is dropped; other columns are kept, but for those of the results'
    names. A file's licence is the notice with the highest cosine similarity
    to one of its passages, from ``min_similarity`` on, among the notices that
    name the same title and version. A notice without the version it needs
    counts as none. Otherwise the licence is that of the licence file (LICENSE
    or COPYING, also with an ending such as LICENSE-MIT) in the nearest
    directory on its path, and ``license_path`` names that file; of several in
    one directory the last by name counts. All three are null where neither
    exists, and for files without a path. Of equally good notices the last by
    name counts. Rows with the same path are judged by their own texts.
    """
    scratch = Scratch(files.sparkSession, "license_scan")
    results = ["license", "similarity", "license_path"]
    own = scratch.save(_own_licences(files.selectExpr("path", "md5(text) AS text_key", "text"), notices, min_similarity), "own")
    rest = files.select(
        packed(c for c in files.columns if c.lower() not in ("text", *results)).alias("file"),
        "path", F.expr("md5(text)").alias("text_key"), F.expr("regexp_replace(path, '[^/]*$', '')").alias("folder"),
    )

    granted = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)).selectExpr(
        "regexp_replace(path, '[^/]*$', '') AS directory", "struct(path, license, similarity) AS granted"
    )
    granted = granted.groupBy("directory").agg(F.max("granted").alias("granted"))
    above = rest.select("folder").where("folder IS NOT NULL").distinct().selectExpr(
        "folder", "explode(transform(sequence(0, size(split(folder, '/')) - 1), i -> if(i = 0, '', concat(substring_index(folder, '/', i), '/')))) AS directory"
    )
    nearest = above.join(granted, "directory").groupBy("folder").agg(F.max(F.struct(F.length("directory"), "granted")).alias("g"))
    nearest = scratch.save(nearest.select("folder", "g.granted"), "nearest")

    named = rest.join(own, ["path", "text_key"], "left").join(nearest, "folder", "left")
    return named.select(
        "file.*",
        F.expr("coalesce(license, granted.license)").alias("license"),
        F.expr("if(license IS NULL, granted.similarity, similarity)").alias("similarity"),
        F.expr("if(license IS NULL, granted.path, path)").alias("license_path"),
    )
