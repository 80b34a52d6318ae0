"""Token ids in files with random access: directly addressable codes.

An id is split into 8-bit chunks, lowest first. Chunk level 0 holds the lowest chunk of every id; a
bitmap beside each level marks the ids that go on in the next one, and a rank directory counts the
marks before every RANK_STEP ids. The n-th id is then read by one look per level, without decoding its
neighbours. A file table has one row per segment of whole documents, in ascending order of ids, and is
written and read by Spark, so it can lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteostar.llm.words import default_tokenizer, encoder
from meteostar.workspace import run_folder

END_ID = 2
SEGMENT_IDS = 1 << 20  # a segment is closed once it holds so many ids
RANK_STEP = 512

SEGMENT = ("part int, segment int, n long, doc_ids array<long>, lengths array<long>, "
           "chunks array<binary>, more array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of unsigned 32-bit ids."""
    chunks, more, ranks = [], [], []
    left = ids.astype(np.uint32)
    while True:
        chunks.append((left & 0xFF).astype(np.uint8).tobytes())
        goes_on = left > 0xFF
        more.append(np.packbits(goes_on, bitorder="little").tobytes())
        counts = np.add.reduceat(goes_on, np.arange(0, len(left), RANK_STEP), dtype=np.uint32) if len(left) else np.zeros(0, np.uint32)
        ranks.append(np.concatenate(([0], np.cumsum(counts)[:-1])).astype("<u4").tobytes() if len(left) else b"")
        left = left[goes_on] >> 8
        if not len(left):
            return chunks, more, ranks


def unpack(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(chunks[0], np.uint8).astype("<u4")
    at = np.arange(len(ids))
    for level in range(1, len(chunks)):
        at = at[np.unpackbits(np.frombuffer(more[level - 1], np.uint8), count=len(at), bitorder="little").astype(bool)]
        ids[at] |= np.frombuffer(chunks[level], np.uint8).astype("<u4") << (8 * level)
    return ids


def id_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], position: int) -> int:
    """One id of a segment, read without decoding the others."""
    value = 0
    for level, chunk in enumerate(chunks):
        value |= chunk[position] << (8 * level)
        byte, bit = divmod(position, 8)
        if not more[level][byte] >> bit & 1:
            break
        block = position // RANK_STEP
        between = int.from_bytes(more[level][block * RANK_STEP // 8:byte], "little").bit_count()
        within = (more[level][byte] & ((1 << bit) - 1)).bit_count()
        position = int(np.frombuffer(ranks[level], "<u4")[block]) + between + within
    return value


def write_token_files(
    docs: DataFrame, folder: str, text: str = "text", id_col: str = "doc_id",
    tokenizer: str | None = None, end_id: int = END_ID,
) -> None:
    """Encode every text whole, add end_id to each, and write the ids in ascending order of document id.

    NULL and empty texts give just end_id. NULL ids come first; rows with equal ids stay separate, in
    order of their texts. Other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(path).encode, TaskContext.get().partitionId()
        number, ids, lengths, held = 0, [], [], []

        def closed() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(held), "<u4"))
            row = {"part": part, "segment": number, "n": sum(lengths), "doc_ids": ids, "lengths": lengths,
                   "chunks": packed[0], "more": packed[1], "ranks": packed[2]}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), *((k, pa.list_(pa.binary())) for k in ("chunks", "more", "ranks"))]))

        size = 0
        for batch in batches:
            for doc_id, value in zip(batch.column(0), batch.column(1)):
                held.append(encode(value.as_py()) + end)
                ids.append(doc_id.as_py())
                lengths.append(len(held[-1]) // 4)
                size += lengths[-1]
                if size >= SEGMENT_IDS:
                    yield closed()
                    number, ids, lengths, held, size = number + 1, [], [], [], 0
        if ids:
            yield closed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    (rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
     .mapInArrow(segments, SEGMENT).write.parquet(folder))


def _segment_starts(files: DataFrame) -> DataFrame:
    """Per segment: part, segment, and first, the number of ids before it in the corpus."""
    spark = files.sparkSession
    sizes = {r["part"]: r["n"] for r in files.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    parts = sorted(sizes)  # as many as there were write tasks
    firsts = dict(zip(parts, accumulate((sizes[p] for p in parts), initial=0)))
    before = spark.createDataFrame([(p, firsts[p]) for p in parts], "part int, part_start long")
    order = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = files.select("part", "segment", "n", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return segments.join(F.broadcast(before), "part").select(
        "part", "segment", "n", (F.col("part_start") + F.col("before")).alias("first"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the files alone: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it, ids_crc32 is the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SEGMENT).parquet(folder)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, doc_ids, lengths, chunks, more = (c[row].as_py() for c in batch.columns)
                ids = unpack(chunks, more)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(sums), pa.int32()), pa.array([segment] * len(sums), pa.int32()),
                     pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])

    docs = files.select("part", "segment", "doc_ids", "lengths", "chunks", "more").mapInArrow(
        decoded, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(_segment_starts(files), ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def ids_at(positions: DataFrame, folder: str) -> DataFrame:
    """The ids at the given places of the corpus: one row (position, id) per distinct positions.position.

    Positions count from 0 over all documents in file order; NULL and those outside the corpus have a NULL id. Only
    segments that are asked for are read, and in them only the ids asked for.
    """
    files = positions.sparkSession.read.schema(SEGMENT).parquet(folder)
    asked = positions.select(F.col("position").cast("long").alias("position")).distinct()
    # Segments and positions meet in stretches of SEGMENT_IDS positions, since a join on a range alone compares all pairs.
    stretch = lambda c: F.floor(c / SEGMENT_IDS)
    spans = _segment_starts(files).withColumn(
        "stretch", F.explode(F.sequence(stretch(F.col("first")), stretch(F.col("first") + F.col("n") - 1))))
    wanted = (asked.withColumn("stretch", stretch(F.col("position"))).join(spans, "stretch")
              .filter("position >= first and position < first + n")
              .groupBy("part", "segment", "first").agg(F.collect_list(F.col("position") - F.col("first")).alias("places")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, places, chunks, more, ranks = (c[row].as_py() for c in batch.columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first + p for p in places], pa.int64()),
                     pa.array([id_at(chunks, more, ranks, p) for p in places], pa.int64())], ["position", "id"])

    found = files.join(wanted, ["part", "segment"]).select("first", "places", "chunks", "more", "ranks").mapInArrow(
        looked_up, "position long, id long")
    return asked.join(found, "position", "left")


def encoded_round_trip(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of docs to a new shared folder and read them back."""
    folder = run_folder(spark, "token_files")
    write_token_files(docs, folder, tokenizer=tokenizer)
    return read_token_files(spark, folder)
