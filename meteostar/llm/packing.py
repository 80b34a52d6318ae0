"""Packing documents into training sequences of a fixed number of tokens.

Packing is planned on the histogram of piece lengths, which has at most one entry per length however
large the corpus is. Patterns of a few lengths that fill a sequence exactly are enumerated, how often
to use each is fitted to the histogram by non-negative least squares and rounded down, and what is left
is packed best fit, longest first. The plan hands out ranges of sequences to ranges of equally long
pieces; each piece then finds its own sequence from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteostar.llm.stored import stored
from meteostar.llm.words import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
PARTNERS = 12  # lengths tried beside each length when patterns are enumerated
FIT_STEPS = 400

#: (length, first rank, count, first sequence, offset): pieces of that length with these ranks go to
#: consecutive sequences, each at the offset.
Run = tuple[int, int, int, int, int]


def patterns(histogram: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to four lengths that add up to size, all of which occur; 0 is no piece."""
    there = np.flatnonzero(histogram[1:]) + 1
    if not len(there):
        return np.zeros((0, 4), dtype=np.int64)
    share = np.cumsum(histogram[there]) / histogram[there].sum()
    partners = np.unique(there[np.searchsorted(share, (np.arange(PARTNERS) + 0.5) / PARTNERS)])
    first = there[:, None, None]
    second, third = np.concatenate(([0], partners))[None, :, None], np.concatenate(([0], partners))[None, None, :]
    rest = size - first - second - third
    usable = (rest >= 0) & (histogram[np.clip(rest, 0, size)] > 0) | (rest == 0)
    rows = np.stack([np.broadcast_to(x, rest.shape)[usable] for x in (first, second, third, rest)], axis=1)
    return np.unique(np.sort(rows, axis=1), axis=0)


def fit(histogram: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradients.

    The result is scaled so that no length is used more often than it occurs, then rounded down.
    """
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0
    used = lambda x: np.bincount(rows.ravel(), np.repeat(x, rows.shape[1]), size) * (np.arange(size) > 0)
    back = lambda r: (r[rows] * (rows > 0)).sum(axis=1)
    norm = np.ones(len(rows))
    for _ in range(20):  # largest squared singular value, for the step
        norm = back(used(norm / np.linalg.norm(norm)))
    step = 1 / (1.05 * np.linalg.norm(norm))
    x = ahead = np.zeros(len(rows))
    pace = 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(0, ahead + step * back(target - used(ahead)))
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / new_pace * (new - x)
        x, pace = new, new_pace
    spare = np.where(used(x) > 0, target / np.maximum(used(x), 1e-12), 1.0)
    spare[0] = 1.0
    return np.floor(x * np.minimum(1.0, spare[rows].min(axis=1)) + 1e-9).astype(np.int64)


def plan(histogram: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[list[Run], int]:
    """Runs that place every piece of the histogram (counts by length, 0 to size), and the sequences used."""
    left = histogram.astype(np.int64).copy()
    next_rank: Counter[int] = Counter()
    runs: list[Run] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, next_rank[length], count, sequence, offset))
        next_rank[length] += count
        left[length] -= count

    rows = patterns(histogram, size)
    if len(rows):
        for row, count in zip(rows, fit(histogram, rows)):
            if count:
                offset = 0
                for length in row[row > 0].tolist():
                    place(length, int(count), sequences, offset)
                    offset += length
                sequences += int(count)

    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, count)
    for length in range(size, 0, -1):
        while left[length]:
            room = next((r for r in range(length, size) if open_runs.get(r)), None)
            if room is None:
                fits = size // length
                count = max(1, int(left[length]) // fits)
                each = min(fits, int(left[length]))
                for k in range(each):
                    place(length, count, sequences, k * length)
                open_runs[size - each * length].append((sequences, count))
                sequences += count
            else:
                first, count = open_runs[room].pop()
                taken = min(count, int(left[length]))
                place(length, taken, first, size - room)
                open_runs[room - length].append((first, taken))
                if taken < count:
                    open_runs[room].append((first + taken, count - taken))
    return runs, sequences


def packed(
    spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
    tokenizer: str | None = None, end_id: int = END_ID, size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and end_id; only documents longer than size are cut, into pieces of
    size tokens and a last one that may be shorter. Pieces fill each sequence from 0 without gaps.
    NULL and empty texts are one end_id. Repeated rows and NULL ids are packed like all others; an
    empty table gives an empty result; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(path).encode, TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(value.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at:at + 4 * size]
                    length = len(own) // 4
                    out.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i in (1, 5) else pa.int64()) for i, c in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    pieces = stored(spark, docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"), "pieces")
    counts = stored(spark, pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most size rows
        histogram[length] = n
    runs, _ = plan(histogram, size)

    grouped: dict[int, list[tuple]] = defaultdict(list)
    for length, *run in runs:
        grouped[length].append(tuple(run))
    by_length = {length: np.array(own) for length, own in grouped.items()}
    order = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "length", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    ranked = pieces.join(earlier, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(i).to_numpy() for i in (3, 5))
            sequence, offset = np.zeros(len(ranks), dtype=np.int64), np.zeros(len(ranks), dtype=np.int64)
            for length in np.unique(lengths):
                own, of = lengths == length, by_length[int(length)]
                run = of[np.searchsorted(of[:, 0], ranks[own], side="right") - 1]
                sequence[own] = run[:, 2] + ranks[own] - run[:, 0]
                offset[own] = run[:, 3]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(
        seated, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
