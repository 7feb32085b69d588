"""Each operator against a plain comparison, on rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from stridelake.llm import jobs, web_archive
from stridelake.llm.decontamination import benchmark_matches, drop_contaminated
from stridelake.llm.language_id import FEW, RIDGE, SLACK, identify, kernel, magnitude, presences, score_limits, train
from stridelake.llm.license_scan import FULL_TEXTS, NOTICES, scan_licences
from stridelake.llm.perplexity import NgramModel, quality, smooth, text_rules
from stridelake.llm.personal_data import find_personal_data
from stridelake.llm.token_counts import TokenTransducer, count_tokens
from stridelake.llm.word_order import word_entropies

BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id long, text string"


def test_token_counts_equal_the_library(spark):
    rng = random.Random(1)
    alphabets = ["aehtinsor '\n1.!é", " \t\n'stdmrevl", "日本語🎉 x", "ab"]
    texts = ["", " ", "a" * 500, "<|endoftext|> x <|endoftext|>", "we'll 's ''s !'s it's's I'veve\n're", "x \n"]
    texts += ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(200))) for _ in range(1500)]
    library = Tokenizer.from_file(BYTE_BPE)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(BYTE_BPE, encoding="utf-8") as file:
        assert TokenTransducer(file.read()).count(texts).tolist() == expected
    rows = [(i, text, 7) for i, text in enumerate(texts[:20])] + [(None, None, 7)]
    found = count_tokens(spark.createDataFrame(rows, f"{DOCS}, n_tokens int"), BYTE_BPE, limit=100).collect()
    assert {(r.doc_id, r.n_tokens, r.over_limit) for r in found} == {(i, n, n > 100) for i, n in enumerate(expected[:20])} | {(None, 0, False)}


def edits_inside(pattern, text):
    """Fewest edits between the pattern and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_benchmark_matches_equal_full_comparison(spark):
    rng = random.Random(4)
    sentence = lambda n: " ".join("".join(rng.choices("abcde", k=4)) for _ in range(n))
    items = [(i, sentence(rng.randrange(6, 12))) for i in range(12)] + [(90, None), (91, ""), (92, "two words")]
    docs = [(200, None), (201, ""), (202, "Two  words"), (203, "only two words")]
    for i in range(80):
        text = list(rng.choice(items[:12])[1])
        for _ in range(rng.randrange(9)):
            text[rng.randrange(len(text))] = rng.choice("abcde")
        docs.append((i, f"{sentence(5)} {''.join(text).upper()} {sentence(5)}"))
    expected = {(202, 92, 0)}
    for doc_id, text in docs:
        for item_id, item in items[:12]:
            edits = edits_inside(item, " ".join((text or "").lower().split()))
            if edits <= len(item) // 10:
                expected.add((doc_id, item_id, edits))
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (200, 10_000):
        assert {tuple(row) for row in benchmark_matches(frame, benchmark, block_chars=block_chars).collect()} == expected
    kept = {row.doc_id for row in drop_contaminated(frame, benchmark).collect()}
    assert kept == {i for i, _ in docs} - {row[0] for row in expected}


def test_held_out_languages(spark):
    rng = random.Random(6)
    words = {"xa": ["lor", "ipsa", "dolem"], "yb": ["krat", "wisz", "czo"], "zc": ["ueno", "aoi", "mizu"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(150) for lang in words]
    rows += [(900, None, "xa"), (901, "12 !", "yb"), (902, "lor", None)]
    frame = spark.createDataFrame(rows, f"{DOCS}, lang string")
    found = identify(frame.where("doc_id >= 100"), train(frame.where("doc_id < 100"))).collect()
    assert all(row.lang_pred == row.lang for row in found if row.doc_id < 900)
    assert {(r.doc_id, r.lang_pred) for r in found if r.doc_id >= 900} == {(900, "und"), (901, "und"), (902, "xa")}
    assert all(0 <= row.score <= 1 for row in found)
    assert {r.lang_pred for r in identify(frame, train(frame.limit(0))).collect()} == {"und"}


def test_copies_do_not_fill_the_language_sample(spark):
    texts = spark.createDataFrame([(f"text {'abcdefghij'[i % 10] * 3} {'klmnopqrst'[i // 10] * 3}", "xa") for i in range(40)], "text string, lang string")
    first = texts.orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(500)).drop("id")
    model = train(texts.unionByName(first), rows_per_language=20)
    assert np.unique(model.landmarks, axis=1).shape[1] == 20


def test_ngrams_do_not_depend_on_the_next_text():
    texts = ["lor ipsa", "", "krat", "x"]
    assert (presences(texts)[0] == np.concatenate([presences([text])[0] for text in texts])).all()


def test_language_model_learns_from_every_text(spark):
    rng = random.Random(9)
    words = {"xa": ["lor", "ipsa", "dolem", "sit"], "yb": ["krat", "wisz", "czo", "nie"]}
    rows = [(" ".join(rng.choices(words[lang], k=rng.randrange(1, 9))), lang) for _ in range(300) for lang in words]
    rows += [("12 !", "xa"), (None, "yb"), ("lor", None)]
    model = train(spark.createDataFrame(rows, "text string, lang string").repartition(5), rows_per_language=10)
    known = [(text, lang) for text, lang in rows if lang and text and text != "12 !"]
    near = kernel(presences([text for text, _ in known])[0], model.landmarks, model.sizes).astype(float)
    target = np.array([[lang == name for name in model.languages] for _, lang in known], float)
    inner = kernel(model.landmarks.T, model.landmarks, model.sizes)
    left = near.T @ near + RIDGE * len(known) * inner + 1e-8 * np.eye(len(inner))
    assert model.landmarks.shape[1] == 20
    assert np.allclose(near @ model.weights, near @ np.linalg.solve(left, near.T @ target), atol=0.01)


def test_language_limits_come_from_every_held_out_text(spark):
    rng = random.Random(10)
    rows = [("".join(rng.choices("abcdefgh ", k=rng.randrange(3, 60))) + "a", lang) for _ in range(400) for lang in ("xa", "yb")]
    frame = spark.createDataFrame(rows, "text string, lang string")
    trial = train(frame.limit(100))
    presence = presences([text for text, lang in rows if lang in trial.languages])[0]
    best, size = trial.scores(presence).max(axis=1), magnitude(presence)
    lowest = lambda chosen: np.quantile(best[chosen], FEW, method="lower") if chosen.any() else np.inf
    expected = SLACK * np.maximum.accumulate([min(lowest(size >= k), lowest(size == k)) for k in range(size.max() + 1)])
    assert np.allclose(score_limits(frame, trial), expected, atol=0.001)


def test_only_known_languages_stay(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    others = [
        (-1, "Minä olen tänään menossa kauppaan ostamaan leipää ja maitoa, koska huomenna tulee vieraita kylään."),
        (-2, "Сегодня я иду в магазин за хлебом и молоком, потому что завтра придут гости."),
        # Senseless letters, made up for the test.
        (-3, "qxz jvkq wwxz pqjj zzkx vvqj xkcd qqpz jjwx zkvq wqxj kzzv pxqj vwkk"),
        (-4, "12 !"),
    ]
    mixed = documents.unionByName(spark.createDataFrame(others, DOCS), allowMissingColumns=True)
    kept = keep_known_languages(spark, mixed, sf001)
    assert kept.columns == documents.columns
    found = {row.doc_id for row in kept.select("doc_id").collect()}
    assert not found & {-1, -2, -3, -4}
    assert len(found) >= 0.995 * documents.count()


def test_text_rules_and_model():
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choices(["a", "b", " ", "\n", "é ", "a b a b a b a b a b "], k=rng.randrange(40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        assert text_rules(text) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    keys, counts = np.unique(np.random.default_rng(3).integers(0, 1 << 12, 5000).astype(np.uint32), return_counts=True)
    model = smooth(keys, counts)
    assert isinstance(model, NgramModel)
    every = (np.uint32(keys[50] >> 6) << np.uint32(6)) + np.arange(64, dtype=np.uint32)
    assert abs(np.exp(model.log_probability(every)).sum() - 1) < 1e-6


def test_quality_keeps_prose_and_rejects_noise(spark):
    rng = random.Random(8)
    words = ["river", "walks", "under", "seven", "green", "trees", "while", "small", "birds", "sing"]
    rows = [(i, " ".join("".join(rng.sample(words, 2)) for _ in range(60)), "en") for i in range(60)]
    rows += [(100, "q%x&" * 3 + " " + " ".join("".join(rng.choices("qxzj%&", k=6)) for _ in range(60)), "en"), (101, None, None), (102, "few words", "en")]
    found = {row.doc_id: row for row in quality(spark.createDataFrame(rows, f"{DOCS}, lang string")).collect()}
    assert all(found[i].kept for i in range(60))
    assert not any(found[i].kept for i in (100, 101, 102)) and not found[100].base_failed


def test_quality_rejects_words_in_senseless_order(spark):
    rng = random.Random(9)
    chains = [[f"{a}{b}" for b in ("lo", "mira", "tensu")] for a in map("".join, itertools.permutations(("ba", "ke", "ди", "по", "na", "é", "tu"), 2))]
    prose = [" ".join(" ".join(rng.choice(chains)) for _ in range(40)) for _ in range(80)]
    senseless = [" ".join(rng.sample(text.split(), 120)) for text in prose[:3]]
    rows = [(i, text, "xx") for i, text in enumerate(prose + senseless)]
    found = {row.doc_id: row for row in quality(spark.createDataFrame(rows, f"{DOCS}, lang string")).collect()}
    assert all(found[i].kept for i in range(80)) and not any(found[i].kept for i in (80, 81, 82))
    assert min(found[i].word_perplexity for i in (80, 81, 82)) > 10 * max(found[i].word_perplexity for i in range(80))


def test_word_pairs_are_counted_in_all_other_texts(spark):
    texts = ["a b a b c", "A b, c", "b c 日本", None, "x"]
    split = [re.findall(r"[a-z日本]", (text or "").lower()) for text in texts]
    found = {r.key: r.word_entropy for r in word_entropies(spark.createDataFrame([*enumerate(texts)], DOCS), "doc_id").collect()}
    assert set(found) == {0, 1, 2}
    for i, entropy in found.items():
        others = [pair for k, t in enumerate(split) if k != i for pair in zip(t, t[1:])]
        terms = [np.log((others.count((a, b)) + 2**-20) / (sum(x == a for x, _ in others) + 1)) for a, b in zip(split[i], split[i][1:])]
        assert abs(entropy + np.mean(terms)) < 0.1


def test_context_reveals_more_identifiers(spark):
    # Invented numbers; the last two documents lack the form of a phone number.
    rows = [(i, f"Please call office +1 (555) 010-{1000 + i} soon") for i in range(12)]
    rows += [(50, "Please call office 5550107777 soon"), (51, "Room number 5550108888 here"), (52, None), (53, "a@b.cd_e@f.gh 1.2.3.400 " + "1" * 5000)]
    found = {row.doc_id: row for row in find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [tuple(s) for s in found[50].likely] == [(19, 29, "phone")]
    assert not found[51].likely and not found[52].base and len(found[0].base) == 1
    assert [tuple(s) for s in found[53].base] == [(0, 6, "email"), (6, 13, "email")]


def test_unseen_identifiers_do_not_count_against_their_pattern(spark):
    # Invented numbers; the unseen ones lack the form of a phone number.
    unseen = ["0171 234 5678", "(555) 010-7777", "5550108888", "555-010-9999", "555.010.6666"]
    rows = [(i, f"Please call office +1 (555) 010-{1000 + i} soon") for i in range(12)]
    rows += [(50 + i, f"Please call office {value} soon") for i, value in enumerate(unseen)] + [(60, "Please call office ab12cd34ef56ab78 soon")]
    found = {row.doc_id: [tuple(s) for s in row.likely] for row in find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[50 + i] for i in range(len(unseen))] == [[(19, 19 + len(value), "phone")] for value in unseen]
    assert not found[60]


def test_licences_come_from_headers_or_the_nearest_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/y.py", None), ("a/z.py", "text\nLicensed under CC BY-NC 4.0.\nmore"), ("d/w.py", "a driving license is needed to go by car"), (None, "x"),
    ]
    found = {r.path: (r.license, r.license_path, r.note) for r in scan_licences(spark.createDataFrame([(*r, 5) for r in rows], "path string, text string, note int")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE", 5), "a/x.py": ("MIT", "a/LICENSE", 5), "a/b/COPYING.txt": ("Apache-2.0", "a/b/COPYING.txt", 5),
        "a/b/c/y.py": ("Apache-2.0", "a/b/COPYING.txt", 5), "a/z.py": ("CC-BY-NC-4.0", "a/z.py", 5), "d/w.py": (None, None, 5), None: (None, None, 5),
    }


def test_wrapped_licence_texts(spark):
    full = {path.stem: path.read_text(encoding="utf-8") for path in FULL_TEXTS.iterdir()}
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Writer\n\n{text}") for name, text in full.items()] + [(f"{name}/src/a.py", "code") for name in full]
    notice = NOTICES["Apache-2.0"][1].split()
    header = "/*\n" + "\n".join(" * " + " ".join(notice[i : i + 7]) for i in range(0, len(notice), 7)) + "\n */\nint main() {}\n"
    rows += [("x/main.c", header), ("x/long.c", header + "call(value);\n" * 3000)]
    found = {r.path: r.license for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{name}/{file}": name for name in full for file in ("LICENSE", "src/a.py")} | {"x/main.c": "Apache-2.0", "x/long.c": "Apache-2.0"}


def test_archive_gives_back_every_record(spark, scratch):
    long = "é" * 600
    rows = [(1, "http://a", long), (2, "http://b", long), (3, None, long), (4, "http://c", "x"), (5, "http://d", "x"), (6, "u", None), (None, "v", "y"), (-8, "w", "z" * 1000), (-7, "w", "z" * 1000)]
    path = os.path.join(scratch, "archive")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    archive = web_archive.read_archive(spark, path)
    found = {r.page_id: r for r in archive.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None), None: ("response", None),
        -8: ("revisit", -7), -7: ("response", None),
    }
    for i, _, html in rows:
        assert (found[i].payload_sha1, found[i].payload_bytes) == (hashlib.sha1((html or "").encode()).hexdigest(), len((html or "").encode()))
    assert all(bytes(found[i].payload).decode() == (html or "") for i, _, html in rows)
    assert spark.read.parquet(f"{path}/payloads").count() == 5
    for row in web_archive.warc_records(archive).collect():
        head, _, body = bytes(row.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]) == len(body) - 4


def test_jobs_accept_odd_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").count()
    for job in (jobs.document_quality, jobs.personal_data_spans, jobs.near_duplicate_documents, jobs.document_tokens):
        assert job(spark, odd).count() == documents
