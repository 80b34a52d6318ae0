"""As-of join: each row with the latest earlier row of another table that has the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(left: DataFrame, right: DataFrame, key: str, time: str, out: str) -> DataFrame:
    """Every left row plus `out`: the right row of its key with the latest time not after its own, as a struct.

    Without such a row `out` is NULL. Rows are ordered within one key and day, so that a key with a large
    share of all rows is spread over its days; what a day inherits from earlier ones comes from a
    table with one row per key and day.
    """
    day = F.to_date(time)
    found = F.struct(*right.columns)
    rows = left.select("*", day.alias("_day"), F.lit(None).cast(right.select(found).schema[0].dataType).alias("_right"))
    events = rows.unionByName(
        right.where(F.col(time).isNotNull()).select(key, time, day.alias("_day"), found.alias("_right")), allowMissingColumns=True)
    # Right rows come first among equal times.
    in_day = Window.partitionBy(key, "_day").orderBy(F.col(time), F.col("_right").isNull())
    same_day = events.withColumn("_same_day", F.last("_right", ignorenulls=True).over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(F.col("_right").isNull())

    days = events.groupBy(key, "_day").agg(F.max_by("_right", F.when(F.col("_right").isNotNull(), F.col(time))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    inherited = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    return same_day.join(inherited, [key, "_day"], "left").select(
        *left.columns, F.coalesce("_same_day", "_earlier").alias(out))
