"""Surrogate keys and star-key lookups.

New members are ranked without a global single-partition window: the keys are range-partitioned and
sorted within partitions, each partition's row count becomes an offset, and a key's rank is its
partition's offset plus its position inside the partition. The counts table has one row per
partition, so it is broadcast. Ranks do not depend on where the range boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteostar.workspace import shared_root


def rank_keys(keys: DataFrame, key: str, base: DataFrame | None = None, out: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Rank distinct `key` values 1, 2, ... in binary (UTF-8 byte) order, plus an optional offset.

    `base` is a one-row, one-column frame whose value (NULL counted as 0) is added to every rank,
    such as the current maximum surrogate key.
    """
    spark = keys.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.select(key).repartitionByRange(n, key).sortWithinPartitions(key)
    pid = F.spark_partition_id().cast("bigint")
    positioned = ordered.withColumns({
        "_pid": pid,
        "_pos": F.monotonically_increasing_id() - F.shiftleft(pid, 33) + 1,
    }).checkpoint()  # counts and ranks must see the same partitions
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    if base is not None:
        start = base.select(F.lit(-1).cast("bigint").alias("_pid"),
                            F.coalesce(F.col(base.columns[0]).cast("bigint"), F.lit(0)).alias("_n"))
        counts = counts.unionByName(start)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return positioned.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid").select(
        key, (F.col("_offset") + F.col("_pos")).alias(out)
    )


def assign_surrogate_keys(existing: DataFrame, names: DataFrame, key: str, sk: str) -> DataFrame:
    """Existing keys keep their surrogate; new names get max(existing) + rank by name.

    Returns one row per distinct name of either side: (key, sk, is_new).
    """
    current = existing.select(key, sk)
    new = names.select(key).where(F.col(key).isNotNull()).distinct().join(current.select(key), key, "left_anti")
    top = existing.agg(F.max(sk).alias("_max"))
    ranked = rank_keys(new, key, base=top, out=sk)
    return current.withColumn("is_new", F.lit(False)).unionByName(
        ranked.withColumn("is_new", F.lit(True))
    )


def rank_dimension(names: DataFrame, key: str, sk: str) -> DataFrame:
    """A key for every distinct non-NULL name: its rank (from 1) in UTF-8 byte order."""
    return rank_keys(names.select(key).where(F.col(key).isNotNull()).distinct(), key, out=sk)
