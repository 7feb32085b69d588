"""Fingerprints of the phrases into which a text parses.

A Lempel-Ziv parse cuts a text into phrases: each is the shortest string that
did not occur as a phrase before, so it is an earlier phrase and one more byte.
Texts that would compress well together share many phrases. The set of phrases
is kept as a signature of minimum hashes: hashes are dealt to slots, and each
slot keeps part of its smallest one.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.texts import add_columns

# Hexadecimal digits of a slot; an unused one has the value that no hash gets.
DIGITS = 4
UNUSED = (1 << 4 * DIGITS) - 1
MIX = np.uint64(0x9E3779B97F4A7C15)


def phrases(text: bytes) -> set[bytes]:
    """The phrases of a text; the last one is left out if it is an earlier one."""
    seen: set[bytes] = set()
    begin, add = 0, seen.add
    for end in range(1, len(text) + 1):
        phrase = text[begin:end]
        if phrase not in seen:
            add(phrase)
            begin = end
    return seen


def signature(strings: set[bytes], slots: int) -> str:
    """Minimum-hash signature of a set, ``DIGITS`` hexadecimal digits for each slot."""
    hashes = np.fromiter(map(crc32, strings), np.uint64, len(strings))
    # A checksum is linear in its input; products spread it over all bits.
    hashes = (hashes ^ hashes >> np.uint64(15)) * MIX
    hashes = np.sort((hashes ^ hashes >> np.uint64(32)) * MIX)
    slot = (hashes >> np.uint64(40)) * np.uint64(slots) >> np.uint64(24)
    first = np.flatnonzero(np.diff(slot.astype(np.int64), prepend=-1))
    values = np.full(slots, UNUSED, ">u2")
    values[slot[first].astype(np.int64)] = hashes[first] % np.uint64(UNUSED)
    return values.tobytes().hex()


def add_fingerprints(documents: DataFrame, column: str = "text", into: str = "fingerprint", slots: int = 64) -> DataFrame:
    """Add the fingerprint of a text column.

    Equal texts have equal fingerprints. Null and empty texts have no phrases
    and get the fingerprint of unused slots. Other columns and repeated rows are
    kept; an existing column ``into`` is replaced.
    """

    def compute(texts: list[str]) -> dict[str, list[str]]:
        return {into: [signature(phrases(text.encode()), slots) for text in texts]}

    return add_columns(documents, column, compute, f"`{into}` string")


def likeness(a: str, b: str) -> Column:
    """Estimated share of phrases that two texts have in common, from 0 to 1.

    ``a`` and ``b`` name columns of fingerprints with equally many slots. Slots
    that both texts leave unused say nothing; two texts without phrases are alike.
    """

    @F.arrow_udf("double")
    def share(one: pa.Array, other: pa.Array) -> pa.Array:
        known = pc.and_(one.is_valid(), other.is_valid()).to_numpy(zero_copy_only=False)
        result = np.full(len(known), np.nan)
        if known.any():
            x, y = (np.array(side.filter(pa.array(known)).to_pylist(), bytes).view(f"S{DIGITS}").reshape(known.sum(), -1) for side in (one, other))
            unused = f"{UNUSED:0{DIGITS}x}".encode()
            used = (x != unused) | (y != unused)
            every = used.sum(axis=1)
            result[known] = np.where(every == 0, 1, ((x == y) & used).sum(axis=1) / np.maximum(every, 1))
        return pa.array(result, mask=~known)

    return share(F.expr(a), F.expr(b))
