"""Runs, compared with a search over all periods; the texts are made up for the test."""

import random

import pytest

from stridelake.llm.repetitions import RunFinder, collapse, find_runs


def all_runs(words, repeats=4, least=6):
    found = []
    for period in range(1, len(words) // repeats + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start = at - period
            smaller = any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period) if period % p == 0)
            if end - start >= max(least, repeats * period) and not smaller:
                found.append((start, end - start, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng, letters, size):
    words = []
    while len(words) < size:
        if rng.random() < 0.5:
            words.append(rng.choice(letters))
        else:
            root = rng.choices(letters, k=rng.randint(1, 12))
            words += (root * 7)[: rng.randint(1, 7 * len(root))]
    return words


def test_runs_equal_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(3000):
        words = made_up_words(rng, [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)], rng.choice((8, 40, 120)))
        finder = RunFinder()
        half = rng.randint(0, len(words))
        finder.extend(words[:half])
        finder.extend(words[half:])
        assert finder.finish() == all_runs(words), words


@pytest.mark.parametrize("period", [1, 5, 8, 9, 17, 33, 65, 200])
def test_long_periods_and_shortest_runs(period):
    rng = random.Random(period)
    root = [str(rng.random()).encode() for _ in range(period)]
    for length in {max(6, 4 * period) - 1, max(6, 4 * period), 5 * period + 3}:
        for before in range(0, 12, 3):
            finder = RunFinder()
            finder.extend([b"x%d" % i for i in range(before)] + (root * 8)[:length] + [b"end"])
            assert finder.finish() == ([(before, length, period)] if length >= max(6, 4 * period) else [])


def test_fewer_repeats_are_refused():
    with pytest.raises(ValueError):
        RunFinder(min_repeats=3)


def test_collapse_keeps_first_period_of_overlapping_runs():
    words = "a b a b a b a b b b b b b c".split()
    finder = RunFinder()
    finder.extend(words)
    runs = finder.finish()
    assert runs == [(0, 8, 2), (7, 6, 1)]
    assert collapse(words, runs) == ["a", "b", "c"]


def test_documents_keep_columns_and_odd_rows(spark):
    rows = [(1, "go " * 7 + "home", 5), (1, "go " * 7 + "home", 5), (2, None, 6), (3, "", None), (None, "\x0b no\x1cbreak \n", 8)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, `a.b` int"))
    assert found.columns == ["doc_id", "text", "a.b", "runs", "collapsed"]
    seen = sorted(((r[0] or 0, r[2] or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert seen == [(0, 8, [], "no\x1cbreak"), (1, 5, [(0, 7, 1)], "go home"), (1, 5, [(0, 7, 1)], "go home"), (2, 6, [], ""), (3, 0, [], "")]
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
