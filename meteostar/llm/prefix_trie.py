"""The trie of all conversation prefixes: who shares which turns, and what keeping shared turns once saves.

Every distinct sequence of first turns is a node. The trie is never walked level by level. All sequences are cut at
half depth, the prefix above each cut is named, and the same is done in the upper trie and in the lower forests at
once, until every prefix has a name. Totals then go the other way: when all trees of one height are complete, those
below a cut are grafted onto the tree above it, adding their totals to all nodes over the graft. For sequences of n
turns that takes log2(n) rounds.

Rows are keyed by sequence and run of turns, names or both, so that neither a conversation of any length nor a turn
that any share of the conversations begin with gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteostar.llm.stored import stored

POPULAR = 1000  # a node with more than this part of all nodes as its children has a broadcast row; there are fewer such nodes
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _name(*parts: str) -> Column:
    return F.sha2(F.concat_ws("|", *parts), 256)


def numbered_turns(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The turns as (conv_id, place from 1, way, size): way stands for role and text, size is the text's code points.

    Turns are in order of `turn`, NULL first; the order of equal ones depends on their role and text alone. A NULL role
    or text is empty. Rows are numbered across range partitions, so that a conversation may span many of them.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    slim = conversations.select(
        "conv_id", "turn", F.sha2(F.concat(F.length(role).cast("string"), F.lit("|"), role, text), 256).alias("way"),
        F.length(text).cast("long").alias("size"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("way")]
    rows = stored(spark, slim.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "way", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "turns")
    runs = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(runs, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") - F.col("first") + F.col("before") + 1).alias("place"), "way", "size")


def _height(steps: DataFrame) -> int:
    """A power of two that is larger than the number of steps of any sequence."""
    return 1 << (int(steps.agg(F.max("at")).first()[0] or 0) + 1).bit_length()


def named_prefixes(spark: SparkSession, steps: DataFrame, height: int) -> DataFrame:
    """steps (seq, at, way, ...) with `name`, equal for equal prefixes up to and with the step, and `above`, that of the
    prefix before it ('' at the root)."""
    runs = [steps.select("seq", "at", "way")]  # runs[j]: whole runs of 2^j steps, numbered by at
    while 2 ** len(runs) < height:
        pair = runs[-1].groupBy("seq", F.shiftright("at", 1).alias("at")).agg(
            F.min_by("way", "at").alias("left"), F.max_by("way", "at").alias("right"), F.count(F.lit(1)).alias("n"))
        runs.append(stored(spark, pair.filter("n = 2").select("seq", "at", _name("left", "right").alias("way")), "runs"))

    # One row per sequence and tree that it reaches; `above` names the prefix from which the tree hangs.
    trees = steps.filter("at = 0").select("seq", "at", F.lit("").alias("above"))
    for run in reversed(runs):  # trees of twice the run's height are cut in half
        cut = trees.withColumn("at", F.col("at") * 2).join(run, ["seq", "at"], "left")
        upper = F.struct("at", "above")
        lower = F.when(F.col("way").isNotNull(), F.struct((F.col("at") + 1).alias("at"), _name("above", "way").alias("above")))
        trees = stored(spark, cut.select("seq", F.explode(F.array_compact(F.array(upper, lower))).alias("t")).select("seq", "t.*"), "trees")
    names = trees.select("seq", (F.col("at") - 1).alias("at"), F.col("above").alias("name"))
    return steps.join(trees, ["seq", "at"]).join(names, ["seq", "at"])


def with_grafts(spark: SparkSession, nodes: DataFrame, paths: DataFrame, height: int, totals: list[str]) -> DataFrame:
    """nodes (name, seq, at, *totals) with each total summed over the node's subtree.

    paths (seq, at, name) leads from any sequence to the nodes over it.
    """
    for level in range(height.bit_length() - 1):
        tree = F.shiftright("at", level)  # trees of 2^level levels are complete; every other one is grafted
        roots = nodes.filter((tree % 2 == 1) & (F.col("at") == F.shiftleft(tree, level))).select(
            "seq", (tree - 1).alias("tree"), *totals)
        over = paths.select("seq", tree.alias("tree"), "name").join(roots, ["seq", "tree"])
        grafted = over.groupBy("name").agg(*[F.sum(c).alias(f"more_{c}") for c in totals])
        nodes = stored(spark, nodes.join(grafted, "name", "left").select(
            "name", "seq", "at", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in totals]), "grafts")
    return nodes


def _list_digests(ends: DataFrame) -> DataFrame:
    """Per name, the SHA-256 of its seq values in ascending order, joined by commas.

    The values of one name stream through one task, which holds none of them.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = lambda names, sums: pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sums, pa.string())], ["name", "ends_sha256"])
        current, digest = None, hashlib.sha256()
        for batch in batches:
            names, sums = [], []
            for name, seq in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != current:
                    if current is not None:
                        names.append(current)
                        sums.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256(str(seq).encode())
                else:
                    digest.update(b",%d" % seq)
            yield made(names, sums)
        if current is not None:
            yield made([current], [digest.hexdigest()])

    return ends.select("name", "seq").repartition("name").sortWithinPartitions("name", "seq").mapInArrow(
        digested, "name string, ends_sha256 string")


def _with_parents(nodes: DataFrame, parents: DataFrame, n: int) -> DataFrame:
    """nodes with parent_conv_id; the few parents with very many children are broadcast."""
    known = parents.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") * POPULAR > n).alias("popular"))
    popular = known.filter("popular").drop("popular")
    among = nodes.join(F.broadcast(popular), "above", "left")
    found = among.filter("parent_conv_id is not null or above = ''")
    rest = among.filter("parent_conv_id is null and above <> ''").drop("parent_conv_id").join(known.filter("not popular").drop("popular"), "above")
    return found.unionByName(rest)


def prefix_trie(spark: SparkSession, turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over turns (conv_id, place, way, size), as numbered_turns gives them.

    conv_ids lists further conversations, which may have no turns; they are members of the root alone. Columns:
    conv_id (the smallest member), depth, parent_conv_id (NULL at the root), n_convs, n_children, n_leaves, saved_tokens
    (code points of last turns in the subtree that other members repeat) and ends_sha256 (digest of the members that
    end here). NULL conversation ids are left out. No conversations give no rows.
    """
    everyone = turns.select("conv_id") if conv_ids is None else turns.select("conv_id").union(conv_ids.select("conv_id"))
    root = everyone.filter("conv_id is not null").distinct().select(
        F.col("conv_id").alias("seq"), F.lit(0).cast("long").alias("at"), F.lit("").alias("way"), F.lit(0).cast("long").alias("size"))
    steps = stored(spark, root.union(turns.filter("conv_id is not null").select("conv_id", F.col("place").cast("long"), "way", "size")), "steps")
    height = _height(steps)
    paths = stored(spark, named_prefixes(spark, steps, height), "paths")

    nodes = paths.groupBy("name").agg(
        F.min("seq").alias("conv_id"), F.first("at").alias("depth"), F.first("above").alias("above"),
        F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size"))
    nodes = stored(spark, nodes, "nodes")
    children = nodes.groupBy(F.col("above").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(spark, nodes.join(children, "name", "left").fillna(0, ["n_children"]), "nodes")
    totals = with_grafts(spark, nodes.select(
        "name", F.col("conv_id").alias("seq"), F.col("depth").alias("at"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), paths, height, ["n_leaves", "saved_tokens"])

    last = steps.groupBy("seq").agg(F.max("at").alias("at"))
    ends = _list_digests(paths.join(last, ["seq", "at"]))
    whole = nodes.join(totals.select("name", "n_leaves", "saved_tokens"), "name").join(ends, "name", "left").fillna(NO_ENDS, ["ends_sha256"])
    return _with_parents(whole, nodes.filter("n_children > 0"), nodes.count()).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The prefix trie of a table of turns (conv_id, turn, role, text); other columns are ignored."""
    return prefix_trie(spark, numbered_turns(spark, conversations))
