"""Apply Python functions to whole text columns, in batches of bounded size."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

BATCH_BYTES = 2_000_000
LETTER, NUMBER, SPACE, OTHER = range(4)
# The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def char_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def batches(lengths: list[int | None], size: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about ``size`` bytes, one text at least."""
    begin = total = 0
    for i, length in enumerate(lengths):
        total += length or 0
        if total >= size:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(lengths):
        yield begin, len(lengths)


def packed(columns: Iterable[str]) -> Column:
    """The caller's columns as one struct, so that their names meet none used beside it."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in columns))


def keep_rows(df: DataFrame, column: str, judge: Callable[[list[str]], list]) -> DataFrame:
    """The rows for whose text in ``column`` the function gives true.

    ``judge`` gets a list of texts (a null text as an empty one) and returns
    one boolean for each.
    """
    # Columns go by number on the way, as Spark does not pass on names with a dot.
    numbered = StructType([StructField(str(i), f.dataType, f.nullable) for i, f in enumerate(df.schema.fields)])
    source = str([name.lower() for name in df.columns].index(column.lower()))

    def apply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(source)
            for begin, end in batches(pc.binary_length(texts).to_pylist()):
                kept = judge([text or "" for text in texts.slice(begin, end - begin).to_pylist()])
                yield part.slice(begin, end - begin).filter(pa.array(kept, pa.bool_()))

    return df.toDF(*numbered.names).mapInArrow(apply, numbered).toDF(*df.columns)


def add_columns(
    df: DataFrame, column: str, function: Callable[[list], dict[str, list]], schema: str, keep_text: bool = True
) -> DataFrame:
    """Add the columns that ``function`` computes from a column's texts.

    ``function`` gets a list of texts (a null text as an empty one) and
    returns one list per column of ``schema``. Existing columns of these names
    are replaced; the text itself is dropped unless ``keep_text`` is set.
    """
    added = StructType.fromDDL(schema)
    gone = {name.lower() for name in added.names} | (set() if keep_text else {column.lower()})
    # Columns go by number on the way, as Spark does not pass on names with a dot.
    numbered = StructType([StructField(str(i), f.dataType, f.nullable) for i, f in enumerate(df.schema.fields)])
    kept = [number for number, f in zip(numbered, df.schema.fields, strict=True) if f.name.lower() not in gone]
    names = [df.columns[int(f.name)] for f in kept] + added.names
    types = [to_arrow_type(f.dataType) for f in added]
    source = str([name.lower() for name in df.columns].index(column.lower()))
    empty = b"" if isinstance(df.schema[int(source)].dataType, BinaryType) else ""

    def apply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(source)
            rest = part.select([f.name for f in kept])
            for begin, end in batches(pc.binary_length(texts).to_pylist()):
                values = function([text or empty for text in texts.slice(begin, end - begin).to_pylist()])
                new = [pa.array(values[name], kind) for name, kind in zip(added.names, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*rest.slice(begin, end - begin).columns, *new], [f.name for f in kept] + added.names)

    return df.toDF(*numbered.names).mapInArrow(apply, StructType([*kept, *added])).toDF(*names)
