"""Score texts by a model of word pairs that is as large as the corpus.

A word's probability after another is ``(pairs + MASS / VOCABULARY) / (firsts
+ MASS)``, from the number of times that both, and the first of them, occur in
all other texts. Its logarithm is a sum of one term for the pair and one for
the word, so each can be looked up where it is counted and no task needs the
whole model: every batch of texts sends the hashes of its words and pairs,
sorted and split by range, to the parts of the model, and gets a sum per text
back.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stridelake.llm.texts import batches

VOCABULARY = 1 << 20
MASS = 1.0
HASH_BITS = 40
# There are far fewer words than pairs, so fewer bits tell them apart.
WORD_BITS = 32
PAIR = np.uint64(1 << HASH_BITS)
TEXT_BITS = 64 - HASH_BITS - 1
BATCH_BYTES = 8_000_000
# Sums are sent in steps of this part of a natural logarithm's unit.
STEPS = 16
PUNCTUATION = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
# Scripts that put no blanks between words; each of their characters counts as a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff])")


def words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return UNSPACED.sub(r" \1 ", text.lower()).encode().translate(PUNCTUATION).split()


def text_entries(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted entries of the words and pairs in each text, how often they occur, and the texts' sizes in words.

    An entry is a bit that tells pairs from words, a hash, and the text's number.
    """
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = words(text)
        sizes[i] = len(found)
        hashes.append(np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found)))
    word = np.concatenate([np.empty(0, np.uint64), *hashes])
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    second = np.flatnonzero(text_of[1:] == text_of[:-1]) + 1
    pair = (word[second - 1] ^ word[second - 1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word[second]
    pair = (pair ^ pair >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    # The last word of a text precedes none.
    first = np.delete(np.arange(len(word)), np.cumsum(sizes)[sizes > 0] - 1)
    place = np.uint64(TEXT_BITS)
    word_hash = word[first] >> np.uint64(64 - WORD_BITS) << np.uint64(HASH_BITS - WORD_BITS)
    pair_hash = pair >> np.uint64(64 - HASH_BITS) | PAIR
    whole = np.concatenate([word_hash << place | text_of[first], pair_hash << place | text_of[second]])
    return *np.unique(whole, return_counts=True), sizes


def pack(values: np.ndarray) -> bytes:
    """Compressed byte planes of whole numbers."""
    if not len(values):
        return b""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(planes).to_bytes(1) + len(values).to_bytes(8) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    if not data:
        return np.empty(0, kind)
    width, count = data[0], int.from_bytes(data[1:9])
    planes = np.frombuffer(pa.decompress(data[9:], width * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind)[:, 0]


def starts(grams: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array begins."""
    return np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])


def pack_entries(entries: np.ndarray) -> tuple[bytes, bytes]:
    """The steps between sorted hashes, and those between the texts of each hash."""
    grams, texts = entries >> np.uint64(TEXT_BITS), (entries & np.uint64((1 << TEXT_BITS) - 1)).astype(np.uint32)
    steps = np.diff(texts, prepend=np.uint32(0))
    first = starts(grams)
    steps[first] = texts[first]
    return pack(np.diff(grams, prepend=np.uint64(0))), pack(steps)


def unpack_entries(grams: bytes, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    grams = np.cumsum(unpack(grams, np.uint64), dtype=np.uint64)
    steps = unpack(texts, np.uint32).astype(np.int64)
    total, first = np.cumsum(steps), starts(grams)
    return grams, total - np.repeat((total - steps)[first], np.diff(np.append(first, len(grams))))


def send(rows: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each batch of texts and part of the model, the entries in that part's range."""
    bounds = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    for row in rows:
        for begin, end in batches(pc.binary_length(row.column("text")).to_pylist(), BATCH_BYTES):
            part = row.slice(begin, end - begin)
            entries, counts, sizes = text_entries([text or "" for text in part.column("text").to_pylist()])
            cuts = np.searchsorted(entries, bounds)
            batch = uuid.uuid4().bytes
            grams, numbers = zip(*map(pack_entries, np.split(entries, cuts)), strict=True)
            often = [pack(np.minimum(x, 0xFFFFFFFF).astype(np.uint32)) for x in np.split(counts, cuts)]
            keys = [pack(part.column("key").to_numpy()), *[None] * (parts - 1)]
            lengths = [pack(sizes), *[None] * (parts - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([batch] * parts), *(pa.array(x, pa.binary()) for x in (grams, numbers, often, keys, lengths))],
                ["part", "batch", "grams", "texts", "counts", "keys", "sizes"],
            )


ANSWER = pa.schema([("batch", pa.binary()), ("sums", pa.binary()), ("keys", pa.binary()), ("sizes", pa.binary())])


def answer(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a part of the model, and sum up its terms for every text of every batch."""
    held = [row for batch in rows for row in batch.to_pylist()]
    if not held:
        return
    entries = [unpack_entries(row.pop("grams"), row.pop("texts")) for row in held]
    counts = [unpack(row["counts"], np.uint32) for row in held]
    grams = np.concatenate([gram for gram, _ in entries])
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    begin = starts(grams)
    total = np.add.reduceat(np.concatenate(counts)[order], begin, dtype=np.int64) if len(begin) else np.empty(0, np.int64)
    grams = grams[begin]
    for row, (gram, texts), count in zip(held, entries, counts, strict=True):
        others = total[np.searchsorted(grams, gram)] - count
        term = np.where(gram & PAIR, -np.log(others + MASS / VOCABULARY), np.log(others + MASS)) * count
        sums = np.bincount(texts, term)
        sums = pack(np.rint(sums * STEPS).astype(np.int32))
        yield pa.RecordBatch.from_pylist([{"batch": row["batch"], "sums": sums, "keys": row["keys"], "sizes": row["sizes"]}], ANSWER)


def gather(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each text's terms, from the sums of all parts of the model."""
    for batch in rows:
        for row in batch.to_pylist():
            keys, sizes = unpack(row["keys"], np.int64), unpack(row["sizes"], np.int64)
            total = np.zeros(len(keys), np.int64)
            for packed in row["sums"]:
                sums = unpack(packed, np.int32)
                total[: len(sums)] += sums
            some = sizes > 1
            yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(total[some] / STEPS / (sizes[some] - 1))], ["key", "word_entropy"])


def word_entropies(documents: DataFrame, key: str) -> DataFrame:
    """``key`` and ``word_entropy``, the mean negative log probability of a text's words after the first.

    ``key`` is an SQL expression that is a whole number and differs between
    texts. Texts under two words have no row, equal texts one.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = documents.selectExpr("text", f"{key} AS key").mapInArrow(
        lambda rows: send(rows, parts), "part int, batch binary, grams binary, texts binary, counts binary, keys binary, sizes binary"
    )
    answers = sent.repartitionById(parts, "part").mapInArrow(answer, "batch binary, sums binary, keys binary, sizes binary")
    together = answers.groupBy("batch").agg(F.collect_list("sums").alias("sums"), F.max("keys").alias("keys"), F.max("sizes").alias("sizes"))
    return together.mapInArrow(gather, "key long, word_entropy double").groupBy("key").agg(F.min("word_entropy").alias("word_entropy"))
