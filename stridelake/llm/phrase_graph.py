"""Collocations from a weighted graph of word sequences.

Every word position adds one edge: the longest phrase that starts there, from
its first words to its last ones. Where a piece of text ends, the edge is
shorter and ends with the piece. The weight of an edge is the number of its
occurrences, so a shorter phrase occurs as often as the edges that begin with
it: what flows on to longer phrases plus what ends there.

No frequent phrase contains a rare pair of neighbouring words, so pieces also
end between such words. Pairs are counted in a table of fixed size first; where
several pairs share a counter, rare ones may pass as frequent, which costs time
but changes no count.

The edges are the only thing that is shuffled. Sorted by phrase, all edges with
a common beginning are neighbours, and the counts of every length are sums over
neighbours.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.session import Scratch

PIECE_END = re.compile(rb"[.,;:!?\n-\r]+")
# Edges that a task adds up before it passes them on.
HELD_EDGES = 600_000
# Counters for pairs of words, and how many of them travel in a row.
COUNTER_BITS, ROW_BITS = 24, 16


def read_path(lang: str, text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of a text, the last word of each piece, and the counter of each word and the next."""
    words: list[bytes] = []
    sizes = []
    for piece in PIECE_END.split(text.encode().lower()):
        words += piece.split()
        sizes.append(len(words))
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] + np.uint64(crc32(lang.encode()))
    counters = mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - COUNTER_BITS)
    return words, np.unique(sizes)[int(sizes[0] == 0) :] - 1, counters.astype(np.int64)


def texts_of(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in rows:
        yield from zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True)


def count_pairs(rows: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The pair counters of one task, each up to ``limit``, in rows of equal length."""
    counts = np.zeros(1 << COUNTER_BITS, np.int32)
    for lang, text in texts_of(rows):
        _, last, counters = read_path(lang, text)
        np.add.at(counts, np.delete(counters, last[:-1]), 1)
    parts = np.minimum(counts, limit, out=counts).astype(np.uint8).reshape(-1, 1 << ROW_BITS)
    for part in np.flatnonzero(parts.any(axis=1)):
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([parts[part].tobytes()])], ["part", "counts"])


def add_counters(rows: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """One bit for every counter that reaches ``limit`` over all tasks."""
    sums: dict[int, np.ndarray] = {}
    for batch in rows:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total = sums.setdefault(part, np.zeros(1 << ROW_BITS, np.uint16))
            np.minimum(total + np.frombuffer(counts, np.uint8), limit, out=total)
    bits = [np.packbits(total >= limit).tobytes() for total in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["part", "bits"])


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for every counter, set if its pairs may occur ``min_count`` times; its size is fixed."""
    limit = min(min_count, 255)
    counted = texts.mapInArrow(lambda rows: count_pairs(rows, limit), "part int, counts binary")
    summed = counted.repartition("part").mapInArrow(lambda rows: add_counters(rows, limit), "part int, bits binary")
    frequent = np.zeros((1 << COUNTER_BITS - ROW_BITS, 1 << ROW_BITS - 3), np.uint8)
    for part, bits in summed.collect():
        frequent[part] = np.frombuffer(bits, np.uint8)
    return frequent.ravel()


def edges(rows: Iterator[pa.RecordBatch], max_words: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The longest phrase at every word of ``lang`` and ``text``, with its occurrences.

    Words end with a blank in a phrase, so that phrases with the same first
    words are neighbours when sorted.
    """
    held: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, weights in held.items():
            columns = [pa.array([lang] * len(weights), pa.string()), pa.array(list(weights), pa.binary()), pa.array(list(weights.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "weight"])
        held.clear()

    for lang, text in texts_of(rows):
        words, last, counters = read_path(lang, text)
        if not words:
            continue
        ends = np.append(frequent[counters >> 3] >> (7 - (counters & 7)) & 1 == 0, True)
        ends[last] = True
        stops = np.flatnonzero(ends) + 1
        at = np.arange(len(words))
        stop = np.minimum(at + max_words, np.repeat(stops, np.diff(stops, prepend=0)))
        begins = np.append(0, np.cumsum([len(word) + 1 for word in words]))
        path = b" ".join(words) + b" "
        held[lang].update(path[begin:end] for begin, end in zip(begins.tolist(), begins[stop].tolist(), strict=False))
        if sum(map(len, held.values())) >= HELD_EDGES:
            yield from flush()
    yield from flush()


def first_words(phrases: pa.Array, count: int) -> tuple[np.ndarray, pa.Array]:
    """Rows with at least ``count`` words, and these first words."""
    offsets = np.frombuffer(phrases.buffers()[1], np.int32)[phrases.offset : phrases.offset + len(phrases) + 1].astype(np.int64)
    data = np.frombuffer(phrases.buffers()[2], np.uint8)
    blanks = np.flatnonzero(data[offsets[0] : offsets[-1]] == 32) + offsets[0] + 1
    before = np.searchsorted(blanks, offsets, "right")
    long = np.flatnonzero(np.diff(before) >= count)
    begin = offsets[long]
    end = blanks[before[long] + count - 1] if count else begin
    marks = np.zeros(len(data) + 1, np.int8)
    marks[begin] += 1
    marks[end] -= 1
    used = data[np.cumsum(marks[:-1], dtype=np.int8).astype(bool)]
    sizes = np.append(0, np.cumsum(end - begin)).astype(np.int32)
    return long, pa.Array.from_buffers(pa.binary(), len(long), [None, pa.py_buffer(sizes), pa.py_buffer(used)])


def flows(rows: Iterator[pa.RecordBatch], max_words: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of all phrases that sorted edges begin with, from none to ``max_words`` words.

    Phrases below ``min_count`` are left out where all their edges lie in one
    batch; those at its borders are passed on as parts of a sum.
    """
    for batch in rows:
        langs = batch.column("lang").dictionary_encode()
        borders = np.flatnonzero(np.diff(langs.indices.to_numpy())) + 1
        for begin, end in zip([0, *borders], [*borders, len(batch)], strict=True):
            part = batch.slice(begin, end - begin)
            weights = part.column("weight").to_numpy()
            for count in range(max_words + 1 if len(part) else 0):
                long, phrases = first_words(part.column("phrase"), count)
                if not len(long):
                    break
                coded = phrases.dictionary_encode()
                sums = np.add.reduceat(weights[long], np.flatnonzero(np.diff(coded.indices.to_numpy(), prepend=-1)))
                kept = sums >= min_count
                kept[[0, -1]] = True
                found = coded.dictionary.filter(pa.array(kept))
                columns = [pa.array([part.column("lang")[0].as_py()] * len(found)), found, pa.array([count] * len(found), pa.int32()), pa.array(sums[kept])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "f"])


def phrase_counts(documents: DataFrame, scratch: Scratch, max_words: int = 5, min_count: int = 100) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Upper-case A-Z counts as lower case; phrases do not cross punctuation or
    line ends. Everything is counted per ``lang``, null as ``und``. Returns
    ``lang``, ``phrase``, its number of ``words`` and its occurrences ``f``. The
    phrase of no words has the number of all words of the language.
    """
    texts = documents.selectExpr("coalesce(lang, 'und') AS lang", "text").where("text IS NOT NULL")
    frequent = frequent_pairs(texts, min_count)
    counted = texts.mapInArrow(lambda rows: edges(rows, max_words, frequent), "lang string, phrase binary, weight long")
    ordered = scratch.save(counted, "edges").repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    parts = ordered.mapInArrow(lambda rows: flows(rows, max_words, min_count), "lang string, phrase binary, words int, f long")
    sums = parts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(f"f >= {int(min_count)} OR words = 0")
    return sums.selectExpr("lang", "rtrim(cast(phrase AS string)) AS phrase", "words", "f")


def on_longer_paths(counts: DataFrame) -> DataFrame:
    """Phrases whose whole flow stays on one path that is a word longer.

    Such a phrase has a single neighbour before or behind it, so the two are
    compacted into the longer one. A phrase inside a much longer one with the
    same count is found as well, because the phrases between have that count too.
    """
    longer = counts.where("words > 1").selectExpr(
        "lang", "f", "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) AS phrase"
    )
    return longer.distinct()


def collocations(documents: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A phrase of at least two words that occurs ``a >= min_count`` times is cut
    in two after every word; with ``l`` and ``r`` occurrences of the parts and
    ``n`` words in all, a cut scores ``floor(1000 * a * n / (l * r))``. The cut
    with the lowest score counts, the first one on ties. Phrases that only occur
    inside one longer phrase are left out.

    Returns the first ``top`` phrases per language by score, occurrences and
    phrase with their ``rank``. Null texts have no words; repeated rows count
    as often as they occur.
    """
    scratch = Scratch(documents.sparkSession, "collocations")
    counts = scratch.save(phrase_counts(documents, scratch, max_words, min_count), "counts")
    scratch.drop("edges")
    known = counts.where("words > 0")
    cuts = known.where("words > 1").selectExpr("lang", "phrase", "words", "f AS a", "explode(sequence(1, words - 1)) AS k")
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) AS left_part", "substring_index(phrase, ' ', k - words) AS right_part")
    for side, count in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(known.selectExpr("lang", f"phrase AS {side}", f"f AS {count}"), ["lang", side])
    # One row per language.
    totals = counts.where("words = 0").selectExpr("lang", "f AS n")
    cuts = cuts.join(F.broadcast(totals), "lang")
    wide = "cast({} AS decimal(19, 0))"
    score = f"(1000 * {wide.format('a')} * {wide.format('n')}) div ({wide.format('l')} * {wide.format('r')})"
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.expr(f"struct({score} AS score, k, l, r)")).alias("cut"))
    kept = scored.join(on_longer_paths(known).withColumnRenamed("f", "a"), ["lang", "phrase", "a"], "left_anti")
    order = "row_number() OVER (PARTITION BY lang ORDER BY cut.score DESC, a DESC, phrase)"
    ranked = kept.selectExpr("*", f"{order} AS rank").where(f"rank <= {int(top)}")
    result = ranked.selectExpr("lang", "cast(rank AS long) AS rank", "phrase", "a", "cut.l AS l", "cut.r AS r", "n", "cut.score AS score")
    result = scratch.save(result, "result")
    scratch.drop("counts")
    return result
