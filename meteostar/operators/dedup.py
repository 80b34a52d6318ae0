"""One row per key: the first under an ordering.

Implemented as row_number() = 1 over a window, which Spark plans as a WindowGroupLimit: each map task
keeps only its own best row per key before the shuffle, so a key holding a large share of the rows
sends one row per map task, not all of its rows, to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteostar.functions.text import col_of


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keep, for each key, the row that sorts first under `order` (a list of sort Columns)."""
    w = Window.partitionBy(*[col_of(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def text_asc(columns: list[str | Column]) -> list[Column]:
    """Ascending sort on the text form of each column, NULLs last."""
    return [col_of(c).cast("string").asc_nulls_last() for c in columns]


def batch_desc(batch: str | Column = "batch_id") -> Column:
    """Greatest batch first, comparing as text, with a NULL batch counted as the greatest."""
    return col_of(batch).cast("string").desc_nulls_first()
