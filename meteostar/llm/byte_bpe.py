"""Byte-level BPE: texts to token ids and back, by the merge ranks of a vocabulary file.

A pre-token (one match of the split pattern) starts as single bytes in a linked list. The pair of neighbours whose
joined bytes have the lowest rank merges first, the leftmost one among equals. Waiting pairs lie in one bucket per
rank; a bitmap of two levels marks the buckets in use, so that finding the lowest rank takes one find-first-set a
level, and a merge costs the same in a word and in a pre-token of millions of bytes. Pairs that an earlier merge has
broken up stay in their bucket and are skipped when they come up.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before merging: contractions, words, numbers and signs with the blank before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_KEPT = 64  # characters of a pre-token whose ids are remembered
MOST_WORDS = 400_000  # words remembered by one worker, and other pre-tokens
MOST_PIECES = 100_000
MARKS = frozenset(".,;:!?")

_codecs: dict[tuple[str, str], ByteBPE] = {}


def default_ranks() -> str:
    """The rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def codec(path: str, pattern: str = SPLIT_PATTERN) -> ByteBPE:
    """This process's codec for a rank file."""
    if (path, pattern) not in _codecs:
        _codecs[path, pattern] = ByteBPE(path, pattern)
    return _codecs[path, pattern]


class Words(dict):
    """Maps a word to the ids of a blank and the word, which may be several pre-tokens.

    No match of the split pattern goes on over a blank that stands between two other characters, so a text can be cut
    there. Words that are empty or have white space at an end mean that the text was cut elsewhere: a KeyError.
    Once it holds half of MOST_WORDS, it starts anew and takes over what is still used from the `older` half.
    """

    def __init__(self, matches: Callable[[str], bytes], match: Callable[[str], bytes], mark: Callable[[str], bytes]):
        super().__init__()
        self.matches, self.match, self.mark = matches, match, mark
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._made(word)
        if len(word) <= LONGEST_KEPT and (word[-1] not in MARKS or not word[-2:-1].isalnum()):
            if len(self) >= MOST_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _made(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)
        if word.isalpha():
            return self.match(" " + word)
        if word[-1] in MARKS and word[-2:-1].isalnum():  # a mark after a letter or digit is a match of its own
            return self[word[:-1]] + self.mark(word[-1])
        return self.matches(" " + word)


class ByteBPE(dict):
    """Maps pre-tokens to their ids as little-endian unsigned 32-bit integers; `encode` and `decode` take whole texts."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        super().__init__()
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.singles = [self.ranks[bytes([byte])] for byte in range(256)]
        tokens = dict(zip(self.ranks.values(), self.ranks))
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.split = regex.compile(pattern).findall
        self.shift = (len(self.tokens).bit_length() + 1) // 2  # a word of the bitmap has 2^shift bits, and so has the word over them
        self.words = Words(self._matches, self._ids, self.__getitem__)
        self.bits = [0] * (1 << self.shift)

    def merged(self, data: bytes) -> list[int]:
        """The ids of one pre-token."""
        ranks, n = self.ranks, len(data)
        if data in ranks:
            return [ranks[data]]
        rank_of, shift, mask, words, used = ranks.get, self.shift, (1 << self.shift) - 1, self.bits, 0
        buckets: dict[int, int | list[int]] = {}  # a position, or a heap of several
        # own: the token that starts at a byte; after: where it ends; before: where the one on its left starts; pairs: the
        # rank of the token joined with the next one, None if there is none.
        own, after, before = [*map(self.singles.__getitem__, data)], [*range(1, n + 1)], [*range(-1, n - 1)]
        pairs = [rank_of(data[at:at + 2]) for at in range(n - 1)]
        pairs.append(None)
        changed, get_held = range(n - 1), buckets.get
        while True:
            for at in changed:
                rank = pairs[at]
                if rank is None:
                    continue
                held = get_held(rank)
                if held is None:
                    buckets[rank] = at
                    word = rank >> shift
                    used |= 1 << word
                    words[word] |= 1 << (rank & mask)
                elif held.__class__ is int:
                    buckets[rank] = [held, at] if held < at else [at, held]
                else:
                    heappush(held, at)
            if not used:
                break
            word = (used & -used).bit_length() - 1
            bits = words[word]
            rank = (word << shift) + (bits & -bits).bit_length() - 1
            at = buckets[rank]
            if at.__class__ is not int:
                held = at
                at = heappop(held)
                if len(held) == 1:
                    buckets[rank] = held[0]
            else:
                del buckets[rank]
                words[word] = bits = bits & bits - 1
                if not bits:
                    used &= used - 1
            if pairs[at] != rank:  # broken up since
                changed = ()
                continue
            middle = after[at]
            end = after[at] = after[middle]
            own[at], pairs[middle] = rank, None
            if end < n:
                before[end] = at
                pairs[at] = rank_of(data[at:after[end]])
            else:
                pairs[at] = None
            left = before[at]
            if left >= 0:
                pairs[left] = rank_of(data[left:end])
                changed = (at, left)
            else:
                changed = (at,)
        ids, at = [], 0
        while at < n:
            ids.append(own[at])
            at = after[at]
        return ids

    def _ids(self, piece: str) -> bytes:
        found = self.merged(piece.encode("utf-8", "replace"))
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, piece: str) -> bytes:
        ids = self._ids(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def _matches(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def encode(self, text: str | None) -> bytes:
        first, *others = (text or "").split(" ")
        if first[-1:].isspace():
            return self._matches(text)
        try:
            return self._matches(first) + b"".join(map(self.words.__getitem__, others))
        except KeyError:
            return self._matches(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(docs: DataFrame, text: str = "text", id_col: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """One row per row of docs: doc_id and ids, the text's token ids as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. Repeated rows are encoded alike; other columns are ignored.
    """
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(path).encode
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([encode(t.as_py()) for t in batch.column(1)], pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decoded(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """tokens (doc_id, ids) with the bytes that the ids stand for, as `text_bytes`."""
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(path).decode
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([decode(ids.as_py() or b"") for ids in batch.column(1)], pa.binary())], ["doc_id", "ids", "text_bytes"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text_bytes binary")


def encoding_report(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of its ids and of the bytes they decode to."""
    return decoded(encoded(docs, ranks=ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"))
