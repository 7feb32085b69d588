"""Licences by name: nearly equal notices, licence files and a plain cosine."""

import math
import re
from collections import Counter

from stridelake.llm.license_scan import FULL_TEXTS, known_texts, scan_licences, title

GNU = (
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as\n"
    "# published by the Free Software Foundation; either version {}\n# of the License, or (at your option) any later version.\n\nimport os\n"
)


def licences(spark, rows):
    found = scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(found) == len(rows)
    return {r.path: r.license for r in found}


def test_titles_versions_and_clauses_decide(spark):
    bsd = (FULL_TEXTS / "BSD-3-Clause.txt").read_text(encoding="utf-8")
    third = bsd[bsd.index("3. Neither") : bsd.index("THIS SOFTWARE")]
    commented = "".join(f" * {line}\n" for line in bsd.replace(third, "\n").split("\n"))
    isc = "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    rows = [
        ("GPL-2.0", GNU.format("General Public License", 2)), ("GPL-3.0", GNU.format("General Public License", 3)),
        ("AGPL-3.0", GNU.format("Affero General Public License", 3)), ("LGPL-2.1", GNU.format("Lesser General\n# Public License", 2.1)),
        ("LGPL-3.0", GNU.format("Lesser General Public License", 3)), ("BSD-3-Clause", bsd), ("BSD-2-Clause", f"/*\n{commented} */\nint x;\n"),
        ("ISC", f"Copyright (c) 2020 A. Writer\n\n{isc}\n"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ]
    unknown = [("apache 1", "Licensed under the Apache License, Version 1.1."), ("no version", "This work is licensed under the GNU General Public License.")]
    assert licences(spark, rows + unknown) == {name: name for name, _ in rows} | {name: None for name, _ in unknown}


def test_licence_files_with_endings(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("a/LICENSE-MIT", mit), ("a/b/x.py", "code"), ("c/licence_apache.txt", apache), ("c/y.py", ""), ("d/LICENSES.py", mit), ("d/z.py", None)]
    assert licences(spark, rows) == {
        "a/LICENSE-MIT": "MIT", "a/b/x.py": "MIT", "c/licence_apache.txt": "Apache-2.0", "c/y.py": "Apache-2.0", "d/LICENSES.py": "MIT", "d/z.py": None,
    }


def test_long_header_is_compared_whole(spark):
    text = (FULL_TEXTS / "Apache-2.0.txt").read_text(encoding="utf-8")
    body = text[: text.index("END OF TERMS")]
    code = "".join(f"value_{i} = call(other_{i})\n" for i in range(3000))
    header = "".join(f"# {line}\n" for line in body.split("\n"))
    found = scan_licences(spark.createDataFrame([("x.py", header + code)], "path string, text string")).first()
    assert found.license == "Apache-2.0" and found.similarity > 0.98


def test_rows_with_one_path_are_judged_by_their_texts(spark):
    rows = [("a/x", "Released under the MIT License.", 1), ("a/x", "code", 2), ("a/x", None, 3), ("a/x", "code", 2)]
    found = scan_licences(spark.createDataFrame(rows, "path string, text string, n int")).collect()
    assert sorted((r.n, r.license) for r in found) == [(1, "MIT"), (2, None), (2, None), (3, None)]


def test_similarity_is_the_cosine_of_weighted_terms(spark):
    notices = {"A-1": ["This work is given under licence alpha to all people"], "B-1": ["Licence beta allows use of this work by people who ask"]}
    texts = ["This work is given under licence alpha to some people", "licence beta allows use by people", "licence beta licence beta allows all use of work"]
    known = [Counter(re.findall("[a-z0-9]+", text.lower())) for group in known_texts(notices).values() for text in group]
    weight = lambda term: 1 + math.log((1 + len(known)) / (1 + sum(term in terms for terms in known)))
    vector = lambda terms: {term: n * weight(term) for term, n in terms.items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    expected = {}
    for i, text in enumerate(texts):
        own = vector(Counter(re.findall("[a-z0-9]+", text.lower())))
        cosines = [sum(own.get(t, 0) * x for t, x in v.items()) / norm(own) / norm(v) for v in map(vector, known)]
        expected[str(i)] = (["A-1", "B-1"][cosines.index(max(cosines))], round(max(cosines), 5))
    found = scan_licences(spark.createDataFrame([*((str(i), t) for i, t in enumerate(texts))], "path string, text string"), notices, 0.1).collect()
    assert {r.path: (r.license, round(r.similarity, 5)) for r in found} == expected


def test_titles():
    assert title("GNU LESSER  GENERAL\nPUBLIC LICENSE\n  Version 2.1, February 1999") == "lesser general public license 2.1"
    assert title("the Apache License, Version 2.0") == "apache license 2"
    assert title("Released under the MIT License") == " "


def test_no_files(spark):
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0
