"""Count byte-level BPE tokens with a finite-state transducer.

A byte-level BPE encoding can be read off from left to right: the last token
of every prefix is the one vocabulary entry that ends there and may follow the
last token before it. Which tokens can still grow, and what stood before them,
is a finite state. ``TokenTransducer`` compiles these states as texts reach
them; each transition carries the change in the number of emitted tokens, so
counting is one table look-up per byte and no token is ever built.

A batch of texts is cut into pre-tokens, which all start in the first state
and run side by side. Longer pieces are cut into chunks. A chunk maps the
state it starts in to an end state and a count; all chunks are scanned
together and those whose start state turned out different are evaluated
again, until the maps compose from the first chunk to the last.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stridelake.llm.texts import SPACE, add_columns, char_classes, code_points

CHUNK_BYTES = 64
MAX_STATES = 150_000
START, ROOT = -1, 0


def pretoken_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mark the characters at which the split pattern begins a new pre-token.

    ``codes`` holds the code points of many texts, ``first`` marks the first
    character of each. The pattern keeps runs of letters, of numbers and of
    other characters together with one space before them, splits off the
    English contractions, and leaves a run's last white space to what follows.
    """
    kind = char_classes()[codes]
    before = np.empty_like(kind)
    before[0], before[1:] = SPACE, kind[:-1]
    space = kind == SPACE
    blank_before = np.empty_like(first)
    blank_before[0], blank_before[1:] = False, codes[:-1] == 32
    last = np.empty_like(first)
    last[-1], last[:-1] = True, first[1:]
    text_follows = ~last
    text_follows[:-1] &= ~space[1:]
    starts = first | np.where(space, (before != SPACE) | text_follows, (kind != before) & ~blank_before)
    quotes = np.flatnonzero(starts & (codes == 39) & ~last)
    if len(quotes):
        ends = np.append(np.flatnonzero(first)[1:], len(codes))
        room = ends[np.searchsorted(ends, quotes, side="right")] - quotes
        a = codes[quotes + 1]
        b = codes[np.minimum(quotes + 2, len(codes) - 1)]
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = (room > 2) & (((a == 114) | (a == 118)) & (b == 101) | (a == 108) & (b == 108))
        starts[quotes[one | two] + 1] = False
        for length, found in ((2, one), (3, two)):
            starts[(quotes[found] + length)[room[found] > length]] = True
    return starts


class TokenTransducer:
    """Deterministic transducer from bytes to numbers of BPE tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        splitter = spec["pre_tokenizer"]
        if spec["normalizer"] or splitter["type"] != "ByteLevel" or not splitter["use_regex"] or splitter["add_prefix_space"]:
            raise ValueError("a byte-level BPE tokenizer without normalizer or prefix space is needed")
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        to_byte = byte_of_symbol()
        self.names: dict[int, str] = {}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: dict[int, int] = {}
        for name, token in spec["model"]["vocab"].items():
            if name in special:
                continue
            self.names[token] = name
            node = ROOT
            for symbol in name:
                byte = to_byte[symbol]
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = self.children[node][byte]
            self.token_at[node] = token
        self.follows: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states but the first."""
        first = (packed(ROOT, START, 0),)
        self.states = {first: 0}
        self.open = [first]
        self.table = np.zeros((1024, 256), np.int32)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they meet."""
        key = (left, right)
        if key not in self.follows:
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            found = self.tokenizer.model.tokenize(self.names[left] + self.names[right])
            self.follows[key] = [t.id for t in found] == [left, right]
        return self.follows[key]

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` on ``byte``.

        A state lists the places from which a token may still grow: the trie
        node reached since, the token that ends there, and how many tokens
        have been emitted since.
        """
        grown, token, change = [], None, 0
        for place in self.open[state]:
            node, left, emitted = place >> 40, (place >> 16 & 0xFFFFFF) - 1, (place & 0xFFFF) - 4096
            child = self.children[node].get(byte)
            if child is None:
                continue
            here = self.token_at.get(child)
            if token is None and here is not None and (left == START or self.may_follow(left, here)):
                token, change = here, 1 - emitted
            if self.children[child]:
                grown.append((child, left, emitted))
        if token is None:
            raise ValueError("the vocabulary's merges do not form a left-to-right readable encoding")
        key = (*(packed(node, left, emitted + change) for node, left, emitted in grown), packed(ROOT, token, 0))
        target = self.states.setdefault(key, len(self.states))
        if target == len(self.open):
            self.open.append(key)
            if target == len(self.table):
                grown_table = np.zeros((2 * target, 256), np.int32)
                grown_table[:target] = self.table
                self.table = grown_table
        self.table[state, byte] = target << 8 | change + 128

    def run(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End state and emitted tokens of each chunk from its start state."""
        order = np.argsort(-length, kind="stable")
        at, now = begin[order], state[order]
        emitted = np.zeros(len(order), np.int32)
        alive = len(order) - np.cumsum(np.bincount(length, minlength=1))
        for k in range(int(length.max(initial=0))):
            n = alive[k]
            bytes_now = data[at[:n] + k]
            step = self.table[now[:n], bytes_now]
            missing = np.flatnonzero(step == 0)
            if len(missing):
                for pair in np.unique(now[missing].astype(np.int64) << 8 | bytes_now[missing]).tolist():
                    self.compile(pair >> 8, pair & 255)
                step = self.table[now[:n], bytes_now]
            now[:n] = step >> 8
            emitted[:n] += (step & 255) - 128
        end, total = np.empty_like(now), np.empty_like(emitted)
        end[order], total[order] = now, emitted
        return end, total

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text, special tokens' strings included."""
        totals = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            pieces = self.special.split(text) if self.special else [text]
            totals[i] = len(pieces) - 1
            for piece in filter(None, pieces):
                parts.append(piece)
                owner.append(i)
        if not parts:
            return totals
        if len(self.open) > MAX_STATES:
            self.reset()
        joined = "".join(parts)
        codes = code_points(joined)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        first = np.zeros(len(codes), bool)
        first[np.cumsum(sizes) - sizes] = True
        starts = np.flatnonzero(pretoken_starts(codes, first))
        text_of = np.array(owner)[np.searchsorted(np.cumsum(sizes), starts, side="right")]
        offsets = np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), dtype=np.int64)
        data = np.frombuffer(joined.encode(), np.uint8)
        begin = np.where(starts > 0, offsets[starts - 1], 0)
        length = np.diff(np.append(begin, len(data)))
        chunks = (length + CHUNK_BYTES - 1) // CHUNK_BYTES
        text_of = np.repeat(text_of, chunks)
        inside = np.arange(len(text_of)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        begin = np.repeat(begin, chunks) + inside * CHUNK_BYTES
        length = np.minimum(np.repeat(length, chunks) - inside * CHUNK_BYTES, CHUNK_BYTES)
        start = np.zeros(len(begin), np.int32)
        end, emitted = self.run(data, begin, length, start)
        later = np.flatnonzero(inside)
        while len(again := later[end[later - 1] != start[later]]):
            start[again] = end[again - 1]
            end[again], emitted[again] = self.run(data, begin[again], length[again], start[again])
        return totals + np.bincount(text_of, emitted, len(texts)).astype(np.int64)


def packed(node: int, left: int, emitted: int) -> int:
    """One place of a state as a single integer, which keeps states small."""
    return node << 40 | left + 1 << 16 | emitted + 4096


def byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others take the code points
    from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def transducer(tokenizer_json: str) -> TokenTransducer:
    """The compiled transducer, kept by each Python worker between tasks."""
    return TokenTransducer(tokenizer_json)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Add ``n_tokens``, ``n_bytes`` and ``over_limit`` to every document.

    ``n_tokens`` is the length of the encoding that the tokenizer file gives
    for the whole text, without added special tokens; ``n_bytes`` is the
    text's length in UTF-8. A null text counts as empty. Columns that already
    have these names are replaced, all others are kept. The file is read here
    and sent to the tasks, so executors need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def count(texts: list[str]) -> dict[str, list]:
        return {"n_tokens": transducer(tokenizer_json).count(texts)}

    counted = add_columns(documents, "text", count, "n_tokens long")
    return counted.selectExpr(
        *[f"`{c}`" for c in counted.columns if c.lower() not in ("n_bytes", "over_limit")],
        "cast(coalesce(octet_length(text), 0) as long) AS n_bytes",
        f"n_tokens > {int(limit)} AS over_limit",
    )
