import random

import numpy as np
from xxhash import xxh64_intdigest

from stridelake.llm.simhash import bucket_links, drop_near_duplicates, near_duplicate_components

SCHEMA = "doc_id long, text string"


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    lowest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_match_all_pairs(spark):
    rng = random.Random(2)
    words = [f"W{i}" for i in range(50)]
    base = [rng.choices(words, k=300) for _ in range(6)]
    docs = [(100, None), (101, ""), (102, "one two"), (103, "One  two")]
    for i in range(80):
        text = rng.choice(base).copy()
        for _ in range(rng.choice([0, 1, 2])):
            text[rng.randrange(300)] = rng.choice(words)
        docs.append((i, " ".join(text)))
    prints = {i: fingerprint(text) for i, text in docs}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = {(i, f"{prints[i]:016x}", low) for i, low in groups(links, prints).items()}
    frame = spark.createDataFrame(docs + docs[:5] + [(None, None)], SCHEMA)
    found = near_duplicate_components(frame).collect()
    assert {tuple(row) for row in found if row.doc_id is not None} == expected
    assert len(found) == len(docs) + 6
    kept = drop_near_duplicates(spark.createDataFrame(docs + docs[:5], SCHEMA)).collect()
    assert sorted(row.doc_id for row in kept) == sorted({low for _, _, low in expected})


def test_large_buckets_lose_no_connection():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 1 << 14, 4000).astype(np.uint64) * np.uint64(37))
    links = list(bucket_links(prints, 3, [*range(64)]))
    direct = [(int(a), int(b)) for a in prints for b in prints[np.bitwise_count(prints ^ a) <= 3]]
    assert groups(links, map(int, prints)) == groups(direct, map(int, prints))
    assert all((a ^ b).bit_count() <= 3 for a, b in links)


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_with_one_id_or_none_are_told_apart(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long), (2, long), (2, "quite another text about rivers and their fish"), (None, f"{long} "), (None, "a text of its own without any id")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([rows[0], rows[2], rows[4]], "doc_id long, text string").collect()))
