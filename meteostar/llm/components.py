"""Connected components of a large graph, as a few rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.llm.stored import stored


def _towards_least(pairs: DataFrame) -> DataFrame:
    """pairs (u, v) with the least node that u is linked to, or u itself, as m."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return pairs.join(least, "u")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is the least node connected with it.

    Each round hangs the larger neighbours of every node, then the smaller ones, onto the least node
    around it, until all that is left are stars. The links never grow in number, a node with many
    neighbours is aggregated before it is shuffled, and each round is stored, so that a lost executor
    costs one round at most. Links from a node to itself are ignored; no links give no rows.
    """
    edges = stored(spark, links.filter("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _towards_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _towards_least(large)
        small = near.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = stored(spark, small.filter("u <> v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
