"""Filter documents by repetition rules and n-gram perplexity.

Two language models judge a text: one of characters its spelling, and one of
word pairs (``word_order``) whether its words follow each other as elsewhere.
The first counts character 4-grams of the whole corpus with Spark and
smooths them by the modified Kneser-Ney method. Characters fall into 64
classes, so a 4-gram is a 24-bit number and the model, a sorted array of these
numbers with their probabilities, has at most 2**24 entries at any corpus size.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.texts import LETTER, NUMBER, SPACE, add_columns, char_classes, code_points
from stridelake.llm.word_order import word_entropies
from stridelake.session import Scratch

ORDER = 4
CLASS_BITS = 6
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
TEXT_KEY = "xxhash64(text)"


@functools.cache
def symbol_classes() -> np.ndarray:
    """The class of every code point.

    White space, digits and the 26 letters have classes of their own; other
    letters and other characters share the rest. Class 0 only pads texts.
    """
    codes, kind = np.arange(0x110000), char_classes()
    table = np.where(kind == LETTER, 29 + codes % 19, 48 + codes % 16)
    table[kind == SPACE], table[kind == NUMBER], table[97:123], table[0] = 1, 2, np.arange(3, 29), 0
    return table.astype(np.uint32)


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of all texts, each after a run of padding, and the lengths with it."""
    lowered = ["\0" * (ORDER - 1) + text.lower() for text in texts]
    return symbol_classes()[code_points("".join(lowered))], np.fromiter(map(len, lowered), np.int64, len(texts))


def grams(classes: np.ndarray) -> np.ndarray:
    """The 4-gram that ends at each character, as a number; the first three are missing."""
    result = classes[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        result |= classes[ORDER - 1 - back : len(classes) - back] << np.uint32(CLASS_BITS * back)
    return result


class Level(NamedTuple):
    """Sorted n-grams with log probabilities, sorted contexts with log back-off weights."""

    keys: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class NgramModel(NamedTuple):
    levels: list[Level]

    def log_probability(self, wanted: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character after the others."""
        if order == 0:
            return np.full(len(wanted), -CLASS_BITS * np.log(2))
        level = self.levels[order - 1]
        at, known = find(level.keys, wanted)
        result = level.log_probability[at]
        if not known.all():
            rest = wanted[~known]
            at, seen = find(level.contexts, rest >> np.uint32(CLASS_BITS))
            shorter = rest & np.uint32((1 << CLASS_BITS * (order - 1)) - 1)
            result[~known] = np.where(seen, level.log_backoff[at], 0) + self.log_probability(shorter, order - 1)
        return result


def smooth(keys: np.ndarray, counts: np.ndarray) -> NgramModel:
    """Modified Kneser-Ney model from sorted 4-grams and their counts."""
    tables = [(keys.astype(np.uint32), counts)]
    for order in range(ORDER - 1, 0, -1):
        suffixes = tables[0][0] & np.uint32((1 << CLASS_BITS * order) - 1)
        tables.insert(0, np.unique(suffixes, return_counts=True))
    levels: list[Level] = []
    for order, (keys, counts) in enumerate(tables, 1):
        n1, n2, n3, n4 = (max(1, int((counts == c).sum())) for c in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.95, 2.95])
        discount = discounts[np.minimum(counts, 3)]
        contexts, of = np.unique(keys >> np.uint32(CLASS_BITS), return_inverse=True)
        total = np.bincount(of, counts)
        backoff = np.maximum(np.bincount(of, discount), 1e-9) / total
        shorter = keys & np.uint32((1 << CLASS_BITS * (order - 1)) - 1)
        lower = np.exp(NgramModel(levels).log_probability(shorter, order - 1))
        probability = (counts - discount) / total[of] + backoff[of] * lower
        levels.append(Level(keys, np.log(probability), contexts, np.log(backoff)))
    return NgramModel(levels)


def count_ngrams(documents: DataFrame) -> DataFrame:
    """``gram`` and ``n``, its occurrences in all texts."""

    def count(texts: list[str]) -> dict[str, list]:
        classes, _ = symbols(texts)
        found, n = np.unique(grams(classes), return_counts=True) if len(classes) >= ORDER else ([], [])
        first = [[{"gram": g, "n": c} for g, c in zip(found.tolist(), n.tolist(), strict=True)]] if len(found) else [[]]
        return {"grams": first + [[]] * (len(texts) - 1)}

    counted = add_columns(documents.select("text"), "text", count, "grams array<struct<gram: int, n: long>>", keep_text=False)
    counted = counted.select(F.explode("grams").alias("g")).groupBy("g.gram").agg(F.sum("g.n").alias("n"))
    return counted.where(f"(gram & {(1 << CLASS_BITS) - 1}) != 0")


def train(documents: DataFrame) -> NgramModel | None:
    """Model of all texts; None when there is no text."""
    table = count_ngrams(documents).toArrow()
    order = np.argsort(keys := table["gram"].to_numpy())
    return smooth(keys[order], table["n"].to_numpy()[order]) if len(keys) else None


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of eight that occur more than once in the text."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - REPEAT_WINDOW + 1
    windows = np.zeros(count, np.uint64)
    for k in range(REPEAT_WINDOW):
        windows = (windows ^ windows >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    order = np.argsort(windows)
    equal = np.diff(windows[order]) == 0
    repeated = np.zeros(count, bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    covered = np.zeros(len(words) + 1, np.int32)
    covered[:count] += repeated
    covered[REPEAT_WINDOW : REPEAT_WINDOW + count] -= repeated
    return int((np.cumsum(covered) > 0).sum())


def text_rules(text: str) -> tuple[int, int, int, int]:
    """Words, code points in words, repeated lines and repeated words of a text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    blanks = len(data) - sum(map(len, words))
    return len(words), len(text) - blanks, len(lines) - len(set(lines)), repeated_words(words)


def quality(documents: DataFrame, fence: float = 3.0) -> DataFrame:
    """Judge every document by repetition rules, then by its perplexity.

    Words are the parts between ASCII white space. ``base_failed`` holds for
    under 20 words, or when over 30 % of the words lie in windows of eight
    words that occur more than once in the text. ``kept`` also asks that the
    mean log perplexity lies within its language's band: ``fence``
    interquartile ranges around the quartiles of that language's documents
    that pass the rules. The perplexity of its word pairs may be lower, as
    that of copies is, but not higher than ``fence`` times twice the distance
    from the median to the upper quartile above the latter. A missing language
    is a language of its own.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``perplexity`` of
    the characters (null for an empty text), ``word_perplexity`` (null under
    two words) and ``kept``. A null text counts as empty.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    model = train(documents)

    def measure(texts: list[str]) -> dict[str, list]:
        classes, sizes = symbols(texts)
        entropy: list[float | None] = [None] * len(texts)
        if model is not None:
            each = np.append(np.zeros(ORDER - 1), -model.log_probability(grams(classes)))
            each[classes == 0] = 0
            sums = np.add.reduceat(each, np.cumsum(sizes) - sizes)
            entropy = [s / (n - ORDER + 1) if n >= ORDER else None for s, n in zip(sums.tolist(), sizes.tolist(), strict=True)]
        rules = zip(*map(text_rules, texts), strict=True)
        return dict(zip(("n_words", "word_chars", "n_dup_lines", "n_repeat_words"), rules, strict=True)) | {"entropy": entropy}

    measured = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), F.expr(TEXT_KEY).alias("key"), "text")
    measured = add_columns(measured, "text", measure, "n_words long, word_chars long, n_dup_lines long, n_repeat_words long, entropy double", keep_text=False)
    measured = measured.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
    measured = measured.fillna(0, "n_symbols").join(word_entropies(documents, TEXT_KEY), "key", "left").drop("key")
    measured = scratch.save(measured, "measured")
    quartiles = measured.where("NOT base_failed").groupBy("lang").agg(
        F.percentile(F.round("entropy", 3), F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.percentile(F.round("word_entropy", 2), F.array(F.lit(0.5), F.lit(0.75))).alias("w"),
    )
    reach = f"{float(fence)} * greatest(q[1] - q[0], 0.02)"
    word_high = f"w[1] + {float(fence)} * greatest(2 * (w[1] - w[0]), 0.5) AS word_high"
    bands = quartiles.selectExpr("lang", f"q[0] - {reach} AS low", f"q[1] + {reach} AS high", word_high)
    # One row per language.
    judged = measured.join(F.broadcast(bands), "lang", "left")
    return judged.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "exp(entropy) AS perplexity", "exp(word_entropy) AS word_perplexity",
        "NOT base_failed AND coalesce(entropy BETWEEN low AND high, false) AND coalesce(word_entropy <= word_high, true) AS kept",
    )
