"""Near-duplicate documents by SimHash fingerprints and deletion variants.

A 64-bit fingerprint is cut into so few segments that two fingerprints within
the allowed distance differ by at most one bit in one of them. Each
fingerprint is indexed under that segment with one bit left out, for every
bit; fingerprints that meet under an equal variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stridelake.llm.components import connected_components
from stridelake.llm.texts import add_columns, packed
from stridelake.session import Scratch

BITS = 64
SMALL_BUCKET = 8
DIRECT_BUCKET = 2048
# Tells rows with the same id apart.
DOC_KEY = "xxhash64(doc_id, text)"


def fingerprints(texts: list[str], words_per_shingle: int, seed: int) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included."""
    hashes, sizes = [], []
    for text in texts:
        words = text.encode().lower().split()
        shingles = zip(*(words[i:] for i in range(words_per_shingle)), strict=False) if len(words) >= words_per_shingle else [words] * bool(words)
        before = len(hashes)
        hashes.extend(xxh64_intdigest(b" ".join(s), seed) for s in shingles)
        sizes.append(len(hashes) - before)
    size = np.array(sizes)
    result = np.zeros(len(texts), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1)
        some = np.flatnonzero(size)
        ones = np.add.reduceat(bits, (np.cumsum(size) - size)[some], axis=0, dtype=np.int32)
        result[some] = np.packbits(ones * 2 > size[some, None], axis=1).view("<u8")[:, 0]
    return result


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def bucket_links(prints: np.ndarray, distance: int, open_bits: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket which are within ``distance``.

    Links found along a breadth-first search are enough, so their number
    stays below the bucket's. ``open_bits`` are the positions in which members
    may differ. A large bucket is first split by deletion variants of these,
    which halves them each time, so the search only meets small buckets.
    """
    if len(prints) > DIRECT_BUCKET:
        count = distance // 2 + 1
        for segment in (open_bits[i::count] for i in range(count)):
            for left_out in segment:
                mask = np.uint64(sum(1 << bit for bit in segment if bit != left_out))
                keys = prints & mask
                order = np.argsort(keys, kind="stable")
                edges = np.flatnonzero(np.diff(keys[order])) + 1
                rest = [bit for bit in open_bits if bit not in segment or bit == left_out]
                for part in np.split(prints[order], edges):
                    if len(part) > 1:
                        yield from bucket_links(part, distance, rest)
        return
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            found = near(rest, at, distance)
            for other in rest[found]:
                yield int(at), int(other)
                queue.append(other)
            rest = rest[~found]


def variant_links(rows: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints with an equal variant, from rows sorted by variant."""
    held = [np.empty(0, np.int64)] * 3

    def found(left_out: np.ndarray, variant: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((np.diff(variant) != 0) | (np.diff(left_out) != 0)) + 1
        begin = np.append(0, edges)
        size = np.diff(np.append(begin, len(prints)))
        prints = prints.view(np.uint64)
        run, sizes = np.repeat(np.arange(len(size)), size), np.repeat(size, size)
        a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for step in range(1, SMALL_BUCKET):
            same = (run[step:] == run[:-step]) & (sizes[step:] <= SMALL_BUCKET) & near(prints[step:], prints[:-step], distance)
            a.append(prints[:-step][same])
            b.append(prints[step:][same])
        for k in np.flatnonzero(size > SMALL_BUCKET):
            segments = distance // 2 + 1
            skipped = int(left_out[begin[k]])
            free = [bit for bit in range(BITS) if bit % segments != skipped % segments or bit == skipped]
            links = np.array([*bucket_links(prints[begin[k] : begin[k] + size[k]], distance, free)], np.uint64).reshape(-1, 2)
            a.append(links[:, 0])
            b.append(links[:, 1])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    for batch in rows:
        new = [np.concatenate([old, column.to_numpy(zero_copy_only=False).astype(np.int64)]) for old, column in zip(held, batch.columns, strict=True)]
        if not len(new[0]):
            continue
        open_run = (new[0] == new[0][-1]) & (new[1] == new[1][-1])
        cut = len(open_run) - int(open_run.sum())
        if cut:
            yield found(*(x[:cut] for x in new))
        held = [x[cut:] for x in new]
    if len(held[0]):
        yield found(*held)


def near_duplicate_components(
    documents: DataFrame, words_per_shingle: int = 3, distance: int = 3, seed: int = 42
) -> DataFrame:
    """Fingerprint every document and group those that links connect.

    Texts are lower-cased in A-Z and cut into words at ASCII white space. The
    fingerprint has a bit where more than half of the shingles' 64-bit hashes
    have it; a text of fewer words than a shingle counts as one shingle, and
    an empty or null text gets fingerprint zero. Documents whose fingerprints
    differ in at most ``distance`` bits are linked.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links,
    for every row. Rows with a null id take part; they get the smallest other
    id of their group, or null.
    """
    groups = _grouped(documents, words_per_shingle, distance, seed)
    return groups.selectExpr("doc_id", "lower(lpad(hex(print), 16, '0')) AS fingerprint", "first.doc_id AS component_id")


def _grouped(documents: DataFrame, words_per_shingle: int, distance: int, seed: int = 42) -> DataFrame:
    """``doc_id``, ``doc_key``, ``print`` and the ``first`` row of its group, for every row."""
    scratch = Scratch(documents.sparkSession, "simhash")

    def prints(texts: list[str]) -> dict[str, np.ndarray]:
        return {"print": fingerprints(texts, words_per_shingle, seed).view(np.int64)}

    marked = scratch.save(add_columns(documents.selectExpr("doc_id", f"{DOC_KEY} AS doc_key", "text"), "text", prints, "print long", keep_text=False), "marked")
    distinct = scratch.save(marked.groupBy("print").agg(F.min(F.expr("struct(doc_id IS NULL AS unnamed, doc_id, doc_key)")).alias("own_first")), "distinct")
    segments = distance // 2 + 1
    masks = [sum(1 << bit for bit in range(BITS) if bit % segments == i % segments and bit != i) for i in range(BITS)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    variants = distinct.select(
        F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(mask).cast("long")) for mask in signed))).alias("left_out", "variant"), "print"
    )
    variants = variants.repartition("left_out", "variant").sortWithinPartitions("left_out", "variant")
    links = variants.mapInArrow(lambda rows: variant_links(rows, distance), "a long, b long")
    groups = connected_components(links, scratch).withColumnRenamed("node", "print")
    groups = groups.join(distinct, "print")
    lowest = groups.groupBy("component").agg(F.min("own_first").alias("first"))
    groups = scratch.save(groups.join(lowest, "component").select("print", "first"), "groups")
    named = distinct.join(groups, "print", "left").selectExpr("print", "coalesce(first, own_first) AS first")
    named = scratch.save(named, "named")
    return marked.join(named, "print")


def drop_near_duplicates(documents: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest id.

    All columns are kept. Rows with the same id but different texts are
    different documents; of equal rows one stays. Documents without an id come
    after all others of their group.
    """
    groups = _grouped(documents, words_per_shingle, distance)
    gone = groups.where("doc_key != first.doc_key").select("doc_key").distinct()
    rows = documents.select(packed(documents.columns).alias("row"), F.expr(DOC_KEY).alias("doc_key"))
    return rows.join(gone, "doc_key", "left_anti").dropDuplicates(["doc_key"]).select("row.*")
