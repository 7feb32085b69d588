"""Collocations, compared with plain counts of all phrases; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stridelake.llm import phrase_graph
from stridelake.session import Scratch

DOCS = "lang string, text string"


def counted(rows, longest):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, totals


def plain_collocations(rows, longest, least, top):
    counts, totals = counted(rows, longest)
    candidates = {key: n for key, n in counts.items() if len(key) > 2 and n >= least}
    inside = {
        (lang, *words[i:j]): n
        for (lang, *words), n in sorted(candidates.items(), key=lambda x: x[1])
        for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)
    }
    ranked = defaultdict(list)
    for (lang, *words), a in candidates.items():
        if inside.get((lang, *words), 0) < a:
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in ranked.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def made_up_texts(seed, size):
    rng = random.Random(seed)
    words = ["the", "The", "cat", "é", "É", "\x01x", "b c", "of", "sat", "on", "mat", "ON"]
    stock = [" ".join(rng.choices(words, k=8)) for _ in range(6)]
    parts = lambda: [rng.choice(stock) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 30))]
    texts = [(rng.choice(["en", "de", None, "und", "a b"]), "".join(p + rng.choice([" ", "  ", "\t", ". ", "\n", ", "]) for p in parts())) for _ in range(size)]
    return [*texts, ("en", None), ("en", ""), ("fr", "..."), *texts[:20]]


def test_collocations_equal_plain_counts(spark):
    rows = made_up_texts(1, 300)
    documents = spark.createDataFrame(rows, DOCS).withColumn("phrase", F.lit(1)).repartition(5)
    for longest, least, top in ((5, 12, 2000), (3, 5, 20)):
        found = phrase_graph.collocations(documents, longest, least, top)
        expected = plain_collocations(rows, longest, least, top)
        assert expected and {tuple(r) for r in found.collect()} == expected


def test_phrases_over_many_batches_are_summed(spark, monkeypatch):
    rows = made_up_texts(2, 200)
    monkeypatch.setattr(phrase_graph, "HELD_EDGES", 10)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = phrase_graph.phrase_counts(spark.createDataFrame(rows, DOCS), Scratch(spark, "phrases"), 4, 9).where("words > 0").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    counts, _ = counted(rows, 4)
    assert {(r.lang, *r.phrase.split(" ")): r.f for r in found} == {key: n for key, n in counts.items() if n >= 9}


def test_large_products_are_exact(spark, monkeypatch):
    big = 3_000_000_000_000
    counts = [("en", "", 0, 3 * big), ("en", "a", 1, big), ("en", "b", 1, big + 1), ("en", "a b", 2, big - 1)]
    known = spark.createDataFrame(counts, "lang string, phrase string, words int, f long")
    monkeypatch.setattr(phrase_graph, "phrase_counts", lambda _, scratch, *__: [scratch.save(known, "edges"), known][1])
    row = phrase_graph.collocations(spark.createDataFrame([], DOCS)).first()
    assert row.score == 1000 * (big - 1) * 3 * big // (big * (big + 1))


def test_no_documents(spark):
    assert phrase_graph.collocations(spark.createDataFrame([], DOCS)).count() == 0
