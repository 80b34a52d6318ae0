"""Near duplicates by SimHash: fingerprints within a few bits, found with BK-trees.

A fingerprint is the bitwise majority of the hashes of a text's word shingles. Two fingerprints that
differ in at most `max_bits` bits agree in all but `max_bits` of `max_bits` + 2 equal parts, so every
such pair meets in a shard of fingerprints that share two parts. Each shard holds its fingerprints in
one BK-tree, whose children are keyed by their integer distance to the parent; a search follows only
the edges that can lead to a fingerprint within the radius. A shard with very many fingerprints, such as
those of texts made from one template, is cut into blocks, and each pair of blocks is searched in a task of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.llm.components import components
from meteostar.llm.stored import free_name, stored, with_place

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SLICE = 1 << 16  # shingles turned into bits at a time
BLOCK = 1 << 12  # fingerprints of a shard that share a tree


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 when it has no words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), SLICE):
        part = np.array(hashes[i:i + SLICE], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


class BKTree:
    """Integers under Hamming distance; each node is [value, {distance: child}]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        waiting = [self.root] if self.root else []
        while waiting:
            known, children = waiting.pop()
            distance = (known ^ value).bit_count()
            if distance <= radius:
                yield known
            for d in range(distance - radius, distance + radius + 1):
                if d in children:
                    waiting.append(children[d])


def _forest(values: list[int], others: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs within the radius that connect all values which any chain of such pairs connects.

    With others, only pairs of one of the values and one of the others count.
    """
    if len(values) == 2 and not others:
        if (values[0] ^ values[1]).bit_count() <= radius:
            yield values[0], values[1]
        return
    tree, parent = BKTree(), {value: value for value in chain(values, others)}
    if others:
        for value in values:
            tree.add(value)

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in others or values:
        for near in tree.within(value, radius):
            a, b = top(value), top(near)
            if a != b:
                parent[a] = b
                yield value, near
        if not others:
            tree.add(value)


def near_links(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the distinct values of prints.fp that connect all within max_bits bits.

    No task holds more than about two blocks of fingerprints, however many a shard has.
    """
    parts = max_bits + 2
    edges = np.linspace(0, 64, parts + 1).astype(int)
    masks = []
    for chosen in combinations(range(parts), parts - max_bits):
        mask = sum(((1 << int(edges[i + 1] - edges[i])) - 1) << int(edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = prints.select("fp").distinct().select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("kind"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)
    ])).alias("shard")).select("shard.kind", "shard.part", "fp")

    crowded = stored(spark, shards.groupBy("kind", "part").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
                     .filter("blocks > 1"), "crowded_shards")
    # A fingerprint goes to every pair of blocks that its own block is part of; `later` says that it is the pair's second.
    own, each = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (shards.join(crowded, ["kind", "part"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("kind", "part", "fp", own.alias("own"), each.alias("other"))
             .select("kind", "part", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                     (F.col("own") > F.col("other")).alias("later"), "fp"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list | None = None
        values: list[int] = []
        others: list[int] = []

        def made(found: list[tuple[int, int]]) -> pa.RecordBatch:
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            *cell, later, fp = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            cell = np.stack([c.astype(np.int64) for c in cell])
            cuts = np.flatnonzero((np.diff(cell) != 0).any(axis=0)) + 1
            begins = [0, *cuts.tolist(), batch.num_rows]
            names, seconds = cell[:, begins[:-1]].T.tolist(), np.concatenate(([0], np.cumsum(later)))[begins].tolist()
            fp, found = fp.view(np.uint64).tolist(), []
            for i, name in enumerate(names):
                if name != kept:
                    if len(values) + len(others) > 1:
                        found.extend(_forest(values, others, max_bits))
                    kept, values, others = name, [], []
                middle = begins[i + 1] - (seconds[i + 1] - seconds[i])
                values.extend(fp[begins[i]:middle])
                others.extend(fp[middle:begins[i + 1]])
            yield made(found)
        if len(values) + len(others) > 1:
            yield made(list(_forest(values, others, max_bits)))

    cell = ["kind", "part", "first", "second"]
    return cells.repartition(*cell).sortWithinPartitions(*cell, "later").mapInArrow(search, "a long, b long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of docs: doc_id, fingerprint (16 hex digits), component_id, kept, place.

    component_id is the smallest id reachable over fingerprints at most max_bits apart; one row of
    each component is kept, that with the smallest id (NULL last), then the first stored. Texts without
    words, NULL ones too, have fingerprint zero and are linked like any other. Repeated rows fall into
    one component; an empty table gives an empty result; other columns are ignored.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(0)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), *batch.columns[1:]], ["fp", "id", "place"])

    rows = with_place(spark, docs).select(F.col(text).alias("text"), F.col(id_col).alias("id"), F.col("_place").alias("place"))
    id_type = rows.schema["id"].dataType.simpleString()
    prints = stored(spark, rows.mapInArrow(hashed, f"fp long, id {id_type}, place struct<file: string, row: bigint>"), "simhash")
    roots = stored(spark, components(spark, near_links(spark, prints, max_bits)), "simhash_groups")

    classes = prints.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "place")).alias("best"))
    classes = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    best = classes.groupBy("root").agg(F.min("best").alias("best"))
    return prints.join(classes.select("fp", "root"), "fp").join(best, "root").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("best.id").alias("component_id"), (F.col("place") == F.col("best.place")).alias("kept"), "place")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """docs with one row of each group of near duplicates; its columns are unchanged.

    NULL texts count as empty, and all texts without words are alike; repeated rows are copies; no rows give none.
    """
    place = free_name(docs, "_near_place")
    placed = with_place(spark, docs, place)
    stays = near_duplicates(spark, placed, text, id_col).filter("kept").select(F.col("place").alias(place))
    return placed.join(stays, place, "left_semi").select(*[placed[f"`{c}`"] for c in docs.columns])
