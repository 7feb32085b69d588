"""Phrase fingerprints against exact shares of phrases; the texts are made up for the test."""

import random

from stridelake.llm.phrase_fingerprint import add_fingerprints, likeness, phrases, signature


def test_parse_into_phrases():
    assert phrases(b"") == set()
    assert phrases(b"abababa") == {b"a", b"b", b"ab", b"aba"}
    assert phrases(b"aaaa") == {b"a", b"aa"}


def test_likeness_estimates_common_phrases(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    pairs = []
    for i in range(200):
        one = text(3000)
        cut = rng.randrange(3000)
        pairs.append((i, one, one[:cut] + text(3000 - cut)))
    table = add_fingerprints(add_fingerprints(spark.createDataFrame(pairs, "id long, a string, b string"), "a", "fa"), "b", "fb")
    errors = []
    for row in table.select("a", "b", "fa", "fb", likeness("fa", "fb").alias("near")).collect():
        one, other = phrases(row.a.encode()), phrases(row.b.encode())
        errors.append(row.near - len(one & other) / len(one | other))
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.3


def test_equal_texts_and_odd_rows(spark):
    rows = [(1, "same text", 1), (2, "same text", 2), (3, None, 3), (4, "", 4), (5, "é🎉", 5)]
    found = add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[2] == signature(phrases(b"same text"), 64)
    assert prints[3] == prints[4] == "ffff" * 64 != prints[5]
    near = spark.createDataFrame([(prints[3], prints[4], prints[1])], "a string, b string, c string")
    assert near.select(likeness("a", "b"), likeness("a", "c"), likeness("c", "c")).first() == (1.0, 0.0, 1.0)
    assert near.select(likeness("a", "cast(NULL AS string)")).first() == (None,)
