import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stridelake.llm.bpe import Encoder, decode, encode, read_tokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ALPHABETS = ["aab", "the and in on er", "éñçaeiou", "İJ̌k1 '!?s", "日本語", "é \n\t"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        text = "".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.choice([0, 5, 40, 300])))
        yield text + "<|endoftext|>x" * (i % 7 == 0)


@pytest.mark.parametrize("size", [3, 17])
def test_joined_parts_equal_the_whole_encoding(library, size):
    encoder = Encoder(read_tokenizer(PATH))
    for text in texts(1000, size):
        parts = [(kind, encoder.encode_part(kind, part)) for kind, part in encoder.cut_text(text, size)]
        assert np.frombuffer(encoder.combine(parts), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_tables_match_the_library_for_short_and_long_texts(spark, library):
    rows = [*enumerate(texts(60, 1)), (None, None), (7, "a" * 5000), (7, "a" * 5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "'x' AS decoded")
    found = decode(encode(frame, PATH, segment_chars=50), PATH).collect()
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), ids, library.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
