"""Periodic runs: stretches in which the same words follow each other again and again.

Words are read one by one. Every completed block whose length is a power of
two sets up a catcher that remembers its content. Each appended word compares
the end of the text with the catchers of growing size; when a block returns at
a distance of at most its own length, the text between is a square, that is a
passage followed by itself. A caught square grows word by word into a run,
until a word differs from the one a period earlier.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stridelake.llm.texts import add_columns

PRIME = (1 << 61) - 1
BASE = 0x1B873593CC9E2D51 % PRIME
# Shorter runs may end before a catcher of their period's size has seen them.
LEAST_REPEATS = 4
# Catchers start at this size; periods of up to half of it are compared word by word.
SMALLEST = 8


class RunFinder:
    """Finds the runs of a text while it is read.

    A run is a longest stretch with a smallest period of ``q`` words, of at
    least ``min_repeats * q`` and ``min_words`` words. ``runs`` lists those that
    have ended as ``(start, length, period)``.

    Blocks of ``size`` words start at every multiple of half their size and
    watch for periods above half their size. Hashes only propose squares; words
    decide. A period is followed at most once at a time, and not at all inside a
    run whose period divides it.
    """

    def __init__(self, min_repeats: int = LEAST_REPEATS, min_words: int = 6):
        if min_repeats < LEAST_REPEATS:
            raise ValueError(f"runs of under {LEAST_REPEATS} periods are not found reliably")
        self.min_repeats, self.min_words = min_repeats, min_words
        self.words: list[bytes] = []
        self.runs: list[tuple[int, int, int]] = []
        self._last: dict[bytes, int] = {}
        self._fresh = 0
        self._sums = [0]
        self._powers = [pow(BASE, SMALLEST, PRIME)]
        self._catchers: list[dict[int, int]] = [{}]
        self._growing: dict[int, int] = {}

    def extend(self, words: Iterable[bytes]) -> None:
        """Append words and report the runs that they end."""
        text, last, sums, growing = self.words, self._last, self._sums, self._growing
        n, total, fresh = len(text), sums[-1], self._fresh
        for word in words:
            if growing:
                for period in [q for q in growing if text[n - q] != word]:
                    self._end(period)
            text.append(word)
            before = last.get(word)
            last[word] = n
            n += 1
            total = (total * BASE + hash(word)) % PRIME
            sums.append(total)
            if before is None:
                fresh = n
            elif n - before <= SMALLEST // 2 + 1:
                for period in range(1, min(n, SMALLEST // 2 + 1)):
                    if text[-1 - period] == word:
                        self._catch(n - 1 - period, period, 1)
            # A block can only return if all of its words have been seen before.
            if n - fresh >= SMALLEST:
                self._look_back(n, total)
            if not n % (SMALLEST // 2):
                self._set_up(n, total)
        self._fresh = fresh

    def finish(self) -> list[tuple[int, int, int]]:
        """End the text; all runs by start, then period."""
        for period in list(self._growing):
            self._end(period)
        self.runs.sort(key=lambda run: (run[0], run[2]))
        return self.runs

    def _look_back(self, n: int, total: int) -> None:
        """Compare the last words with the catchers, as long as larger blocks match."""
        size = SMALLEST
        for power, blocks in zip(self._powers, self._catchers, strict=True):
            start = blocks.get((total - self._sums[n - size] * power) % PRIME) if size <= n else None
            if start is None:
                return
            if size < 2 * (n - size - start) <= 2 * size:
                self._catch(start, n - size - start, size)
            size *= 2

    def _set_up(self, n: int, total: int) -> None:
        """Add a catcher for every block that the last word completes."""
        size, level = SMALLEST, 0
        while size <= n and not n % (size // 2):
            if level == len(self._catchers):
                self._catchers.append({})
                self._powers.append(self._powers[-1] ** 2 % PRIME)
            self._catchers[level][(total - self._sums[n - size] * self._powers[level]) % PRIME] = n - size
            size, level = size * 2, level + 1

    def _catch(self, start: int, period: int, size: int) -> None:
        """Follow a period from now on, unless it is followed already."""
        text = self.words
        if any(period % q == 0 and (q == period or begin <= start) for q, begin in self._growing.items()):
            return
        if text[start : start + size] != text[-size:]:
            return
        while start and text[start - 1] == text[start - 1 + period]:
            start -= 1
        self._growing[period] = start

    def _end(self, period: int) -> None:
        start = self._growing.pop(period)
        length = len(self.words) - start
        if length >= max(self.min_words, self.min_repeats * period):
            self.runs.append((start, length, period))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repetitions of each run: its first period stays."""
    kept, at = [], 0
    for begin, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:begin]
        at = max(at, end)
    return kept + words[at:]


def find_runs(documents: DataFrame, min_repeats: int = LEAST_REPEATS, min_words: int = 6) -> DataFrame:
    """Add the periodic runs of every ``text`` and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0. ``runs``
    holds a ``start``, ``length`` and ``period`` in words for each run, sorted by
    start and period; ``collapsed`` joins the remaining words by single
    blanks. Null and empty texts have no runs and an empty ``collapsed``. Other
    columns are kept, repeated rows too; columns of these two names are replaced.
    """

    def search(texts: list[str]) -> dict[str, list]:
        found, collapsed = [], []
        for text in texts:
            finder = RunFinder(min_repeats, min_words)
            finder.extend(text.encode().split())
            found.append(finder.finish())
            collapsed.append(b" ".join(collapse(finder.words, found[-1])).decode())
        return {"runs": found, "collapsed": collapsed}

    return add_columns(documents, "text", search, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
