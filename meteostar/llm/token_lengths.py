"""How many tokens a corpus has under every context limit, from its exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteostar.llm.stored import stored
from meteostar.llm.words import default_tokenizer, encoder

BLOCK = 1024  # lengths summed together before the sums within a block


def length_histogram(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """(length, n_docs): how many texts encode to so many tokens; NULL and empty texts have none."""
    path = tokenizer or default_tokenizer()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(encode(t.as_py())) // 4 for t in batch.column(0)], pa.int64())], ["length"])

    return docs.select(F.col(text).alias("text")).mapInArrow(measured, "length long").groupBy("length").agg(
        F.count(F.lit(1)).alias("n_docs"))


def context_limits(spark: SparkSession, histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, and one for length 0, read as a context limit.

    docs_longer and tokens_longer sum over the longer documents; truncated_tokens is the total when
    every document is cut at the limit, lost_tokens what is cut off, and docs_share the share of
    documents that fit whole (the smallest length with a share of q or more is the q-quantile). For a
    limit between two lengths, take the row of the next smaller one and add docs_longer for every token
    beyond it. No documents give no rows.
    """
    rows = stored(spark, histogram.select(
        "length", "n_docs", (F.col("length") * F.col("n_docs")).alias("tokens"),
        F.floor(F.col("length") / BLOCK).alias("block")), "length_histogram")
    all_docs, all_tokens, shortest = rows.agg(F.sum("n_docs"), F.sum("tokens"), F.min("length")).first()
    if shortest:  # limits below it need a row too
        rows = rows.union(spark.range(1).select(*[F.col("id").alias(c) for c in rows.columns]))
    longer_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *[F.coalesce(F.sum(c).over(longer_blocks), F.lit(0)).alias(f"{c}_after") for c in "dt"])
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "length", "n_docs", "tokens",
        (F.col("d_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("t_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("tokens_longer"))
    lost = F.col("tokens_longer") - F.col("length") * F.col("docs_longer")
    return summed.select(
        "length", "n_docs", "tokens", "docs_longer", "tokens_longer",
        (F.lit(all_tokens) - lost).alias("truncated_tokens"), lost.alias("lost_tokens"),
        (1 - F.col("docs_longer") / F.lit(all_docs)).alias("docs_share"))
