"""Encode whole texts with a word-level BPE tokenizer and decode them again.

White space separates what the tokenizer can join, so words are encoded one
by one and remembered. Long texts are cut into segments that executors encode
in parallel. Where a segment ends inside a long unsplit word, the encodings of
both sides are joined as a tree: a window around each join is encoded again,
and grows until its first and last tokens agree with both sides.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm.texts import add_columns
from stridelake.session import Scratch

SEGMENT_CHARS = 50_000
LEAF_SYMBOLS = 2_000
REMEMBERED = 400_000
BLANK = re.compile(r"[ \t\n\r\x0b\x0c]")
TEXT, PIECES, CONTINUED, SPECIAL = range(4)


class Encoder:
    """A tokenizer file's encoding, as 32-bit little-endian ids."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.suffix = self.model.end_of_word_suffix or ""
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: i for i, token in added.items()}
        ids = self.tokenizer.encode("a b", add_special_tokens=False).ids
        apart = [i for word in "ab" for i in self.tokenizer.encode(word, add_special_tokens=False).ids]
        if ids != apart or any(BLANK.search(name) for name in self.added):
            raise ValueError("the tokenizer must treat words between white space one by one")
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.words: dict[bytes, bytes] = {}
        self.names = {i: name for name, i in self.tokenizer.get_vocab().items()}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, white space between words ignored."""
        words = text.encode().split()
        new = [word for word in dict.fromkeys(words) if word not in self.words]
        if new:
            if len(self.words) > REMEMBERED:
                self.words.clear()
                new = list(dict.fromkeys(words))
            short = [word.decode() for word in new if len(word) <= LEAF_SYMBOLS]
            encoded = iter(self.tokenizer.encode_batch_fast(short, add_special_tokens=False))
            for word in new:
                self.words[word] = packed(next(encoded).ids) if len(word) <= LEAF_SYMBOLS else self.encode_long(word.decode())
        return b"".join([self.words[word] for word in words])

    def decode(self, ids: bytes) -> str:
        """The tokenizer's text for the ids; without a decoder, tokens with spaces between them."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join([self.names[i] for i in numbers])

    def encode_long(self, word: str) -> bytes:
        """Ids of a long word, put together from its parts."""
        return self.combine([(kind, self.encode_part(kind, part)) for kind, part in self.cut_word(word, LEAF_SYMBOLS)])

    def encode_part(self, kind: int, part: str) -> bytes:
        if kind == TEXT:
            return self.encode(part)
        if kind == SPECIAL:
            return packed([self.added[part]])
        return packed([token.id for piece in part.split("\n") for token in self.model.tokenize(piece)])

    def cut_word(self, word: str, size: int) -> Iterator[tuple[int, str]]:
        """Cut a word into parts of about ``size`` symbols.

        The tokenizer's own rules split it into pieces first. Short pieces
        share a part, one per line; a longer piece is cut, and all its parts
        but the first are marked as continued.
        """
        at = 0
        sections = [*self.special.finditer(word), None] if self.special else [None]
        for found in sections:
            section = self.tokenizer.normalizer.normalize_str(word[at : found.start() if found else None])
            held, held_size = [], 0
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(section):
                if held and held_size + len(piece) > size:
                    yield PIECES, "\n".join(held)
                    held, held_size = [], 0
                if len(piece) > size:
                    for begin in range(0, len(piece), size):
                        yield CONTINUED if begin else PIECES, piece[begin : begin + size]
                else:
                    held.append(piece)
                    held_size += len(piece)
            if held:
                yield PIECES, "\n".join(held)
            if found:
                yield SPECIAL, found[0]
                at = found.end()

    def cut_text(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        """Cut a text at white space, and inside words that are longer than ``size``."""
        begin = 0
        while begin < len(text):
            end = begin + size
            if end < len(text) and not BLANK.match(text, end):
                blanks = [m.start() for m in BLANK.finditer(text, begin, end)]
                if not blanks:
                    found = BLANK.search(text, end)
                    end = found.start() if found else len(text)
                    yield from self.cut_word(text[begin:end], size)
                    begin = end
                    continue
                end = blanks[-1] + 1
            yield TEXT, text[begin:end]
            begin = end

    def combine(self, parts: list[tuple[int, bytes]]) -> bytes:
        """Concatenate encoded parts in order, joining the cut words as a tree."""
        result, word = [], []
        for kind, ids in [*parts, (TEXT, b"")]:
            if kind != CONTINUED and word:
                result.append(packed(self.tree(word)) if len(word) > 1 else word[0])
                word = []
            word.append(ids)
        return b"".join(result + word)

    def tree(self, parts: list) -> list[int]:
        if len(parts) == 1:
            return np.frombuffer(parts[0], "<u4").tolist()
        middle = len(parts) // 2
        return self.join(self.tree(parts[:middle]), self.tree(parts[middle:]))

    def symbols(self, ids: list[int]) -> list[str]:
        return [self.names[i].removesuffix(self.suffix) for i in ids]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of one word from the encodings of its two sides.

        A token sequence is the word's encoding when every neighbouring pair
        is. That holds on both sides already, except for the last token
        on the left, which was encoded as a word's end, so it is enough that
        the window around the join starts and ends with tokens both know.
        """
        reach = 4
        while True:
            begin, end = max(0, len(left) - reach), min(len(right), reach)
            sides = self.symbols(left[begin:]), self.symbols(right[:end])
            window = self.model.tokenize("".join(sides[0] + sides[1]))
            reach *= 2
            if begin and window[0].id != left[begin]:
                continue
            ids = [token.id for token in window]
            if end == len(right):
                return left[:begin] + ids
            starts = np.cumsum([0, *map(len, sides[1])]) + sum(map(len, sides[0]))
            known = {(int(at), right[k]): k for k, at in enumerate(starts[:-1])}
            at = 0
            for k, name in enumerate(self.symbols(ids[:-1])):
                if (at, ids[k]) in known:
                    return left[:begin] + ids[:k] + right[known[at, ids[k]] :]
                at += len(name)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder with its remembered words, kept by each Python worker between tasks.

    Tasks already use all cores, so the library's own threads are turned off.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_path: str, segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """Token ids of every whole text, as the tokenizer file defines them.

    Returns ``doc_id``, ``n_tokens`` and ``ids``, a binary of 32-bit
    little-endian integers, for every row. Special tokens' strings in a text
    become their ids, none are added. A null text counts as empty. Texts
    longer than ``segment_chars`` are encoded in segments of that size.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    scratch = Scratch(documents.sparkSession, "bpe")
    documents = documents.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > segment_chars

    def whole(texts: list[str]) -> dict[str, list]:
        return {"ids": [encoder(tokenizer_json).encode(text) for text in texts]}

    def cut(texts: list[str]) -> dict[str, list]:
        parts = [[{"kind": k, "part": p} for k, p in encoder(tokenizer_json).cut_text(text, segment_chars)] for text in texts]
        return {"row": [uuid.uuid4().hex for _ in texts], "parts": parts}

    def encode_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [encoder(tokenizer_json).encode_part(k, p) for k, p in zip(frame.kind, frame.part, strict=True)]
            yield frame.drop(columns="part").assign(ids=ids)

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        ids = encoder(tokenizer_json).combine([*zip(group.kind, group.ids, strict=True)])
        return group.head(1)[["row"]].assign(ids=[ids])

    short = add_columns(documents.where(~is_long), "text", whole, "ids binary", keep_text=False)
    long = add_columns(documents.where(is_long), "text", cut, "row string, parts array<struct<kind: int, part: string>>", keep_text=False)
    long = scratch.save(long, "segments")
    parts = long.select("row", F.posexplode("parts").alias("place", "p")).select("row", "place", "p.*")
    parts = parts.repartition("row", "place").mapInPandas(encode_parts, "row string, place int, kind int, ids binary")
    joined = parts.groupBy("row").applyInPandas(combine, "row string, ids binary")
    joined = joined.join(long.select("row", "doc_id"), "row").select("doc_id", "ids")
    return short.unionByName(joined).selectExpr("doc_id", "cast(octet_length(ids) div 4 AS long) AS n_tokens", "ids")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer makes of ``ids``."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def read(ids: list[bytes]) -> dict[str, list]:
        return {"decoded": [encoder(tokenizer_json).decode(x) for x in ids]}

    return add_columns(encoded, "ids", read, "decoded string")
