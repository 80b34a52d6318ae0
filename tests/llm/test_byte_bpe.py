"""Byte-level BPE against the tiktoken library and as a round trip, on made-up texts of all kinds."""

import os
import random

import numpy as np
import pytest
import tiktoken

from meteostar.llm.byte_bpe import SPLIT_PATTERN, codec, decoded, default_ranks, encoded, encoding_report

ODD = [
    "", " ", "\n\n  \t x", "don't we'LL I'm", "a" * 5000, "abc" * 3000, "é" * 700, "한국어 문장입니다.", "ไม่มีช่องว่างในประโยคนี้", "🙂🙃" * 50,
    "x = [1, 22, 333];\r\n\treturn !!!???", "<|endoftext|>", "\x00\x01�​", "١٢٣ ½ Ⅷ", " " * 3000 + "end"]


@pytest.fixture(scope="module")
def library():
    ours = codec(default_ranks())
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ours.ranks, special_tokens={})


def test_same_ids_as_the_library(library):
    rng, ours = random.Random(3), codec(default_ranks())
    letters = ["aaab", "etaoinshrdlu", "абвгдежз", "àéîöü", "的一是不了", " \n\t", "0123456789", "_-+=.,", "ক়ো", "عربيه"]
    texts = ODD + ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.choice([3, 20, 400]))) for _ in range(1500)]
    texts += ["".join(rng.choices(rng.choice(letters), k=rng.choice([5, 50, 2000]))) for _ in range(500)]
    for text in texts:
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert ours.decode(ids).decode() == text


def test_merges_follow_ranks_that_lead_back_to_lower_ones(tmp_path):
    # A made-up vocabulary in which a merge opens the way to pairs of lower rank, and equal pairs overlap.
    import base64
    tokens = [bytes([b]) for b in range(256)] + [b"aba", b"abab", b"ba", b"ab", b"aa", b"aaa", b"baa"]
    path = tmp_path / "own.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    ours = codec(str(path))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ours.ranks, special_tokens={})
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("ab", k=rng.randrange(1, 200)))
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode_ordinary(text), text


def test_tables_with_odd_rows(spark, library):
    import hashlib
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (1000, None, "x"), (3, ODD[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted(map(tuple, encoding_report(docs).collect()), key=str)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    ids = lambda t: np.array(library.encode_ordinary(t or ""), "<u4").tobytes()
    assert found == sorted(((i, len(ids(t)) // 4, digest(ids(t)), digest((t or "").encode())) for i, t, _ in rows), key=str)
    assert decoded(encoded(docs.limit(0))).count() == 0
    assert os.path.exists(default_ranks())
