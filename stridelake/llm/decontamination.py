"""Find benchmark items inside documents, up to a share of edited characters.

An item with an error budget of k characters is cut into k + 1 pieces, one of
which must occur unchanged. One automaton finds all pieces of all items in a
single pass over a text. Around a hit the neighbouring pieces are joined step
by step: m pieces may hold m - 1 errors, so chance hits fail on a few
characters and only real matches are compared in full.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.texts import add_columns, keep_rows
from stridelake.session import Scratch

BLOCK_CHARS = 4_000_000
MIN_WORDS = 5


def plain(text: str) -> str:
    """Lower case with single spaces, the form in which texts are compared."""
    return " ".join(text.lower().split())


def symbol_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << i
    return masks


def lowest_distance(masks: dict[str, int], size: int, text: str) -> int:
    """Fewest edits between a pattern and any part of ``text``, by Myers' bit vectors."""
    full = (1 << size) - 1
    last = 1 << size - 1
    up, down, score, best = full, 0, size, size
    for symbol in text:
        equal = masks.get(symbol, 0)
        vertical = equal | down
        horizontal = ((equal & up) + up ^ up) | equal
        grow = down | full & ~(horizontal | up)
        shrink = up & horizontal
        if grow & last:
            score += 1
        elif shrink & last:
            score -= 1
            best = min(best, score)
        grow = grow << 1 & full
        up = shrink << 1 & full | full & ~(vertical | grow)
        down = grow & vertical
    return best


class ItemFinder:
    """Automaton over the pieces of a block of benchmark items."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        self.items, self.short = [], {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = plain(text)
            if text.count(" ") + 1 < MIN_WORDS:
                if text:
                    self.short.setdefault(text, []).append(item_id)
                continue
            count = math.floor(len(text) * error_rate) + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for i in range(count):
                pieces.setdefault(text[cuts[i] : cuts[i + 1]], []).append((len(self.items), i))
            self.items.append((item_id, text, cuts))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()
        self.masks = functools.lru_cache(maxsize=200_000)(lambda item, begin, end: symbol_masks(self.items[item][1][begin:end]))

    def distance(self, item: int, piece: int, begin: int, text: str) -> int | None:
        """Edits of the item around an unchanged piece at ``begin``, if within its budget."""
        cuts = self.items[item][2]
        low, high, levels = 0, len(cuts) - 1, []
        while high - low > 1:
            levels.append((low, high))
            middle = (low + high) // 2
            low, high = (low, middle) if piece < middle else (middle, high)
        found = 0
        for low, high in reversed(levels):
            errors = high - low - 1
            at = begin - cuts[piece] + cuts[low]
            size = cuts[high] - cuts[low]
            window = text[max(0, at - errors) : at + size + errors]
            found = lowest_distance(self.masks(item, cuts[low], cuts[high]), size, window)
            if found > errors:
                return None
        return found

    def search(self, text: str) -> dict[int, int]:
        """Fewest edits for each item that occurs in the text."""
        text = plain(text)
        found = dict.fromkeys(self.short.get(text, ()), 0)
        if not self.items:
            return found
        seen = set()
        for end, (size, places) in self.automaton.iter(text):
            for item, piece in places:
                item_id, _, cuts = self.items[item]
                begin = end - size + 1
                place = (item, begin - cuts[piece])
                if found.get(item_id) == 0 or place in seen:
                    continue
                distance = self.distance(item, piece, begin, text)
                if distance is not None:
                    seen.add(place)
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


@functools.lru_cache(maxsize=2)
def finder(items: tuple[tuple[int, str], ...], error_rate: float) -> ItemFinder:
    """The automaton of a block, kept by each Python worker between tasks."""
    return ItemFinder(items, error_rate)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items in blocks of about ``block_chars`` characters."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // block_chars + 1
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        yield tuple((r.item_id, r.text) for r in rows)


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Texts are compared in lower case with white space reduced to single
    spaces. An item of n characters is found where at most
    ``error_rate * n`` characters are inserted, deleted or changed. Items of
    fewer than five words only match a text that consists of them. Null and
    empty texts and items match nothing.

    Returns ``doc_id``, ``item_id`` and ``edits``, the fewest edits found in
    the document. Items are searched in blocks of bounded size, each in one
    pass over the documents.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "decontamination")
    result = None
    for number, items in enumerate(_blocks(benchmark, block_chars)):

        def search(texts: list[str], items: tuple = items) -> dict[str, list]:
            found = (finder(items, error_rate).search(text) for text in texts)
            return {"found": [[{"item_id": i, "edits": e} for i, e in sorted(f.items(), key=str)] for f in found]}

        found = add_columns(documents.select("doc_id", "text"), "text", search, "found array<struct<item_id: long, edits: int>>", keep_text=False)
        found = scratch.save(found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*"), f"block{number}")
        result = found if result is None else result.unionByName(found)
    return result.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Remove the documents that contain a benchmark item; all columns are kept.

    What one block of the benchmark leaves is written before the next is
    searched, so a plan holds the items of a single block.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    for number, items in enumerate(_blocks(benchmark, block_chars)):
        if number:
            documents = scratch.save(documents, f"without{number}")
        if number > 1:
            scratch.drop(f"without{number - 1}")

        def clean(texts: list[str], items: tuple = items) -> list[bool]:
            return [not finder(items, error_rate).search(text) for text in texts]

        documents = keep_rows(documents, "text", clean)
    return documents
