import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meteostar.llm.packing import packed, plan
from meteostar.llm.token_files import encoded_round_trip, id_at, ids_at, pack, unpack, write_token_files
from meteostar.llm.token_lengths import context_limits, length_histogram
from meteostar.llm.words import default_tokenizer, encoder

TEXTS = [
    None, "", " \n", "Hello, world.", "HELLO it's we'll 3.14 a.b.,, ...", "É É ß İstanbul ΟΔΟΣ",
    "x<|endoftext|>y <|ENDOFTEXT|>, end", "a\x1cb\x1fc \x85 d e", "日本語 text，と", "word " * 5000, "q" * 9000, "end. of, it.,",
]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_word_encoder_equals_the_tokenizer(whole):
    encode = encoder(default_tokenizer()).encode
    for text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole(text)


def test_letters_that_normalise_to_letter_and_mark_keep_their_punctuation(whole):
    encode = encoder(default_tokenizer()).encode
    letters = [*map(chr, [0x130, *range(0x958, 0x960), 0x9DC, 0x9DD, 0x9DF, 0xA33, 0xB5C, 0xF43]), *map(chr, range(0xFB1D, 0xFB4F))]
    for letter in letters:
        for text in (f"{letter}.", f"a{letter}, b", f"{letter}a."):
            assert np.frombuffer(encode(text), "<u4").tolist() == whole(text)


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(range(0, 90_000, 7))])
def test_packed_ids_come_back_whole_and_one_by_one(ids):
    chunks, more, ranks = pack(np.array(ids, dtype=np.uint32))
    assert unpack(chunks, more).tolist() == ids
    for position in range(0, len(ids), max(1, len(ids) // 500)):
        assert id_at(chunks, more, ranks, position) == ids[position]


def test_token_files_hold_all_documents_in_order(spark, docs, whole):
    rows = [(i * 7 % 12, t, "s") for i, t in enumerate(TEXTS)]
    found = sorted(tuple(r) for r in encoded_round_trip(spark, docs(rows)).collect())
    want, start = [], 0
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = whole(text) + [2]
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert found == want
    assert encoded_round_trip(spark, docs([])).count() == 0
    assert encoded_round_trip(spark, docs([(None, "a", "s"), (1, "a", "s"), (1, "a", "s")])).count() == 3


def test_ids_are_read_by_their_place_in_the_corpus(spark, docs, whole, tmp_path, monkeypatch):
    monkeypatch.setattr("meteostar.llm.token_files.SEGMENT_IDS", 1000)  # several segments and stretches
    write_token_files(docs([(i, t, "s") for i, t in enumerate(TEXTS)]), f"{tmp_path}/ids")
    corpus = [i for t in TEXTS for i in (*whole(t), 2)]
    asked = [*range(0, len(corpus), 97), len(corpus) - 1, len(corpus), -1, None, 0]
    found = ids_at(spark.createDataFrame([(p,) for p in asked], "position long"), f"{tmp_path}/ids").collect()
    assert {r["position"]: r["id"] for r in found} == {
        p: corpus[p] if p is not None and 0 <= p < len(corpus) else None for p in asked}
    assert len(found) == len(set(asked))


def test_packing_places_every_token_once(spark, docs, whole):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS * 3)] + [(None, "x", None)]
    found = packed(spark, docs(rows)).collect()
    sequences, lengths = {}, {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
        ids = (whole(dict((i, t) for i, t, _ in rows)[r["doc_id"]]) + [0])[r["start"]:r["start"] + r["length"]]
        assert crc(ids) == r["ids_crc32"] and r["start"] == 2048 * r["piece"]
    assert lengths == {i: len(whole(t)) + 1 for i, t, _ in rows}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert packed(spark, docs([])).count() == 0


def test_plan_wastes_little():
    draw = np.random.default_rng(3)
    histogram = np.bincount(np.clip(draw.lognormal(6, 1, 60_000).astype(int), 1, 2048), minlength=2049)
    runs, sequences = plan(histogram)
    filled, placed = np.zeros(sequences, dtype=int), np.zeros(2049, dtype=int)
    for length, rank, count, first, offset in runs:
        assert rank == placed[length] and (filled[first:first + count] == offset).all()
        filled[first:first + count] += length
        placed[length] += count
    assert (placed == histogram).all() and filled.max() <= 2048
    assert sequences <= 1.001 * (histogram * np.arange(2049)).sum() / 2048 + 1


def test_context_limits_match_brute_force(spark, docs, whole):
    lengths = [len(whole(t)) for t in TEXTS]
    found = context_limits(spark, length_histogram(docs([(1, t, "s") for t in TEXTS]))).collect()
    assert {r["length"] for r in found} == set(lengths)
    for r in found:
        limit = r["length"]
        assert r["n_docs"] == lengths.count(limit)
        assert r["docs_longer"] == sum(n > limit for n in lengths)
        assert r["tokens_longer"] == sum(n for n in lengths if n > limit)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["lost_tokens"] == sum(max(0, n - limit) for n in lengths)
        assert r["docs_share"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert context_limits(spark, length_histogram(docs([]))).count() == 0


def test_limits_below_the_shortest_document_have_a_row(spark, docs, whole):
    texts = ["Hello, world.", "word " * 1500]
    total = sum(len(whole(t)) for t in texts)
    first, *others = sorted(context_limits(spark, length_histogram(docs([(1, t, "s") for t in texts]))).collect())
    assert tuple(first) == (0, 0, 0, 2, total, 0, total, 0.0) and [r["length"] for r in others] == [len(whole(t)) for t in texts]
