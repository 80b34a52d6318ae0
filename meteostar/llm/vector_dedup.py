"""Near duplicates among embeddings by an epsilon grid order join.

Unit vectors whose cosine is at least c are at most eps = sqrt(2 - 2c) apart. Vectors are ordered by
their cell in a grid of that width over the leading principal dimensions, and the sequence is cut into
intervals. Intervals are joined recursively: a pair of intervals whose bounding boxes are more than eps
apart can hold no link and is dropped with all that is below it; the others are split further. Long
intervals are split by Spark, as joins of box tables, and blocks of BLOCK vectors within tasks.

The order and the boxes only decide what is skipped, so links are exact whatever the data. Vectors that
are spread evenly in many dimensions leave little to skip, and the work then grows with the square of
their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.llm.components import components
from meteostar.llm.stored import stored

LEAST_COSINE = 0.9
LEADING = 8  # principal dimensions in the grid and the boxes
AXES_SAMPLE = 10_000  # vectors at most that the principal dimensions are fitted to
BLOCK = 4096
TILE = 1024
FANOUT = 16


def units(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision."""
    rows = rows.astype(float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Columns: the directions in which the sample spreads most."""
    _, vectors = np.linalg.eigh(np.cov(units(sample), rowvar=False, bias=True).reshape(sample.shape[1], -1))
    return vectors[:, ::-1][:, :LEADING]


class _Forest:
    """Nodes joined so far, and the links that did it."""

    def __init__(self, n: int):
        self.top = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            while (self.top != self.top[self.top]).any():
                self.top = self.top[self.top]
            apart = self.top[a] != self.top[b]
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            _, first = np.unique(self.top[a], return_index=True)
            for x, y in zip(a[first].tolist(), b[first].tolist()):
                p, q = x, y
                while self.top[p] != p:
                    p = self.top[p]
                while self.top[q] != q:
                    q = self.top[q]
                if p != q:
                    self.top[max(p, q)] = min(p, q)
                    self.links.append((x, y))


def block_links(
    a: np.ndarray, b: np.ndarray | None, axes: np.ndarray, copies: np.ndarray, least: float,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links between the rows of a and b, or within a if b is None, numbered through a and then b.

    Returns the copies linked to each row, itself excepted, and links that connect all linked rows.
    """
    rows = units(a if b is None else np.vstack([a, b]))
    near, shade = rows @ axes, rows.astype(np.float32)
    reach, slack = 2 - 2 * least + 1e-6, max(1e-5, 2e-7 * rows.shape[1])
    counts, forest = np.zeros(len(rows), dtype=np.int64), _Forest(len(rows))

    def join(i: int, j: int, k: int, m: int) -> None:
        left, right = near[i:j], near[k:m]
        gap = np.maximum(0, np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)))
        if gap @ gap > reach:
            return
        if j - i > TILE or m - k > TILE:
            middle, other = (i + j) // 2, (k + m) // 2
            if j - i <= TILE:
                join(i, j, k, other), join(i, j, other, m)
            elif m - k <= TILE:
                join(i, middle, k, m), join(middle, j, k, m)
            else:
                join(i, middle, k, other), join(i, middle, other, m), join(middle, j, other, m)
                if i != k:
                    join(middle, j, k, other)
            return
        cosine = shade[i:j] @ shade[k:m].T
        x, y = np.nonzero(cosine >= least - slack)
        if i == k:
            x, y = x[x < y], y[x < y]
        close = np.flatnonzero(cosine[x, y] < least + slack)
        keep = np.ones(len(x), dtype=bool)
        for s in range(0, len(close), 1 << 16):  # near the border, in double precision
            at = close[s:s + (1 << 16)]
            keep[at] = np.einsum("ij,ij->i", rows[i + x[at]], rows[k + y[at]]) >= least
        x, y = i + x[keep], k + y[keep]
        if len(x):
            np.add.at(counts, x, copies[y])
            np.add.at(counts, y, copies[x])
            forest.join(x, y)

    n = len(a)
    if b is None:
        join(0, n, 0, n)
    else:
        join(0, n, n, len(rows))
    return counts, forest.links


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _apart(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Squared distance of two bounding boxes."""
    gaps = F.transform(F.arrays_zip(F.col(low).alias("a"), F.col(high).alias("b"), F.col(other_low).alias("c"), F.col(other_high).alias("d")),
                       lambda z: F.greatest(F.lit(0.0), z["a"] - z["d"], z["c"] - z["b"]))
    return F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g)


def _surviving_pairs(spark: SparkSession, blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks whose boxes are near, found by splitting intervals of blocks."""
    boxes = stored(spark, blocks.select("dim", "block", "low", "high"), "boxes")
    last = boxes.agg(F.max("block")).first()[0] or 0
    depth = max(1, math.ceil(math.log(last + 1, FANOUT) - 1e-9))
    pairs = boxes.select("dim").distinct().select("dim", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(depth - 1, -1, -1):
        corner = [F.array(*[f(F.col(side)[i]) for i in range(LEADING)]).alias(side) for f, side in ((F.min, "low"), (F.max, "high"))]
        level_boxes = boxes.groupBy("dim", F.floor(F.col("block") / FANOUT**level).alias("at")).agg(*corner)
        left = level_boxes.select("dim", F.col("at").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
        right = level_boxes.select("dim", F.col("at").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
        children = lambda c: F.explode(F.sequence(F.col(c) * FANOUT, F.col(c) * FANOUT + FANOUT - 1))
        pairs = (pairs.withColumn("a", children("a")).join(left, ["dim", "a"])
                 .withColumn("b", children("b")).filter("a <= b").join(right, ["dim", "b"])
                 .filter(_apart("low_a", "high_a", "low_b", "high_b") <= reach).select("dim", "a", "b"))
    return pairs


def near_vectors(
    spark: SparkSession, vectors: DataFrame, vector: str = "embedding", id_col: str = "vec_id", least: float = LEAST_COSINE,
) -> DataFrame:
    """One row per row of vectors: vec_id, n_links, component_id, kept.

    n_links counts the other rows at a cosine of `least` or more, component_id is the smallest id that
    links lead to, kept says that it is the row's own. Vectors that are NULL, zero, or hold NULL, NaN or
    infinite components link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur. An empty table gives an empty result; other
    columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(_usable(F.col(vector)), F.col(vector)).alias("v"))
    nodes = stored(spark, rows.filter("v is not null").groupBy("v").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")).select(
        F.monotonically_increasing_id().alias("node"), F.size("v").alias("dim"), "*"), "vectors")

    axes: dict[int, np.ndarray] = {}
    sample = pd.DataFrame([(len(r[0]), r[0]) for r in nodes.orderBy(F.xxhash64("node")).limit(AXES_SAMPLE).select("v").collect()],
                          columns=["dim", "v"])
    for dim, own in sample.groupby("dim")["v"]:
        axes[int(dim)] = principal_axes(np.array(own.tolist()))

    def leading(dim: int) -> np.ndarray:
        return axes[dim] if dim in axes else np.eye(dim, min(dim, LEADING))

    width = math.sqrt(2 - 2 * least) or 1e-6

    @F.pandas_udf("array<int>")
    def cell(values: pd.Series) -> pd.Series:
        return values.map(lambda v: np.floor(units(np.asarray(v)[None, :]) @ leading(len(v)) / width)[0].astype(int).tolist())

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            nth = []
            for dim in batch.column(0).to_pylist():
                nth.append(seen.get(dim, 0))
                seen[dim] = nth[-1] + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(nth), pa.int32()), pa.array(nth, pa.int64())], [*batch.schema.names, "part", "nth"])

    kind = nodes.schema["v"].dataType.simpleString()
    placed = stored(spark, nodes.withColumn("cell", cell("v")).repartitionByRange("dim", "cell", "node")
                    .sortWithinPartitions("dim", "cell", "node").select("dim", "node", "copies", "v")
                    .mapInArrow(numbered, f"dim int, node long, copies long, v {kind}, part int, nth long"), "grid_order")
    starts = []
    sizes = sorted(tuple(r) for r in placed.groupBy("dim", "part").count().collect())  # one row per task and length
    for dim in {s[0] for s in sizes}:
        own = [s for s in sizes if s[0] == dim]
        starts += [(dim, part, first) for (_, part, _), first in zip(own, accumulate((n for *_, n in own), initial=0))]
    starts = spark.createDataFrame(starts, "dim int, part int, first long")

    def pack(block: pa.Table) -> pa.Table:
        dim, number = block["dim"][0].as_py(), block["block"][0].as_py()
        matrix = np.array(block["v"].to_pylist(), dtype=np.float32 if "float" in kind else float)
        near = np.zeros((len(matrix), LEADING))
        near[:, :min(dim, LEADING)] = units(matrix) @ leading(dim)
        return pa.Table.from_pylist([{
            "dim": dim, "block": number, "low": near.min(axis=0).tolist(), "high": near.max(axis=0).tolist(),
            "nodes": block["node"].to_numpy().tobytes(), "copies": block["copies"].to_numpy().tobytes(), "matrix": matrix.tobytes()}],
            pa.schema([("dim", pa.int32()), ("block", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                       ("nodes", pa.binary()), ("copies", pa.binary()), ("matrix", pa.binary())]))

    blocks = stored(spark, placed.join(F.broadcast(starts), ["dim", "part"]).select(
        "dim", F.floor((F.col("first") + F.col("nth")) / BLOCK).alias("block"), "node", "copies", "v").groupBy("dim", "block").applyInArrow(
        pack, "dim int, block long, low array<double>, high array<double>, nodes binary, copies binary, matrix binary"), "blocks")

    def compare(pair: pa.Table) -> pa.Table:
        row = {name: pair[name][0].as_py() for name in pair.column_names}
        within = row["a"] == row["b"]
        number = lambda name: np.frombuffer(row[f"{name}_a"] + (b"" if within else row[f"{name}_b"]), np.int64)
        matrix = lambda data: np.frombuffer(data, np.float32 if "float" in kind else float).reshape(-1, row["dim"])
        names = number("nodes")
        counts, links = block_links(
            matrix(row["matrix_a"]), None if within else matrix(row["matrix_b"]), leading(row["dim"]), number("copies"), least)
        linked, ends = np.flatnonzero(counts), np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({
            "a": pa.array(np.concatenate([names[linked], names[ends[:, 0]]])),
            "b": pa.array([None] * len(linked) + names[ends[:, 1]].tolist(), pa.int64()),
            "links": pa.array(np.concatenate([counts[linked], np.zeros(len(ends), dtype=np.int64)]))})

    side = lambda s: blocks.select("dim", F.col("block").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("nodes", "copies", "matrix")])
    found = stored(spark, _surviving_pairs(spark, blocks, 2 - 2 * least + 1e-6).join(side("a"), ["dim", "a"]).join(side("b"), ["dim", "b"])
                   .groupBy("dim", "a", "b").applyInArrow(compare, "a long, b long, links long"), "vector_links")

    roots = components(spark, found.filter("b is not null").select("a", "b")).withColumnRenamed("root", "group")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = (nodes.select("node", "v", "copies", "least_id").join(counts, "node", "left").join(roots, "node", "left")
               .withColumn("group", F.coalesce("group", "node")))
    least_ids = classes.groupBy("group").agg(F.min("least_id").alias("component_id"))
    classes = classes.join(least_ids, "group").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    usable, rest = rows.filter("v is not null"), rows.filter("v is null")
    return usable.join(classes, "v").select("vec_id", "n_links", "component_id").unionByName(
        rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
