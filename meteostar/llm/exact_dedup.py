"""Exact duplicates by a streaming query that keeps one state entry per text digest for good.

Each document becomes a small row: digest of its text without white space, length, id and place
(file and row number). A Structured Streaming aggregation folds these rows into a RocksDB state that
never expires: per digest the row to keep, with its place, and how many rows had the digest. Further
documents are folded in by later calls without looking at the earlier ones again. Where a digest was
hit more than once, the full texts are compared, so that two texts are only ever called equal when
all their characters are.

Everything runs as DataFrame operations; texts move only for the comparison of hits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.llm.stored import free_name, stored, with_place
from meteostar.workspace import run_folder

#: State on disk, without space reserved ahead: there are as many stores as shuffle partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def squeezed(text: Column) -> Column:
    """The text without blanks, tabs and line ends; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _best_row() -> Column:
    """Longest text first, then smallest id with NULL last, then place."""
    return F.min(F.struct(
        (-F.col("n_chars")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id", "place"))


class DedupState:
    """Digest state kept in `folder`, on storage that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, rows: DataFrame) -> None:
        """Fold rows (digest, n_chars, id, place) into the state, each landed row exactly once."""
        landed = f"{self.folder}/landed"
        rows.write.mode("append").parquet(landed)
        before = {k: self.spark.conf.get(k, None) for k in STATE_SETTINGS}
        for k, v in STATE_SETTINGS.items():
            self.spark.conf.set(k, v)
        try:
            query = (
                self.spark.readStream.schema(rows.schema).parquet(landed)
                .groupBy("digest").agg(_best_row().alias("best"), F.count(F.lit(1)).alias("n"))
                .writeStream.format("noop").outputMode("update").trigger(availableNow=True)
                .option("checkpointLocation", f"{self.folder}/state").start()
            )
            query.awaitTermination()
        finally:
            for k, v in before.items():
                self.spark.conf.unset(k) if v is None else self.spark.conf.set(k, v)

    def rows(self) -> DataFrame:
        """All rows added so far."""
        return self.spark.read.parquet(f"{self.folder}/landed")

    def classes(self) -> DataFrame:
        """The state: digest, best (the row that stays) and n (rows with that digest)."""
        state = self.spark.read.format("statestore").load(f"{self.folder}/state")
        return state.select("key.digest", F.col("value.min").alias("best"), F.col("value.count").alias("n"))


def exact_duplicates(
    spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256, place.

    Of equal texts (white space aside) the longest stays, then the smallest id (NULL ids last), then
    the first stored. Exactly one row of each group is kept, repeated rows included. NULL and empty
    texts are equal. An empty table gives an empty result; other columns are ignored.
    `digest` narrows the comparison; any function of the text gives the same groups.
    """
    squeezed_text = squeezed(F.col("_text"))
    base = with_place(spark, docs).select(
        F.col(id_col).alias("id"), F.col(text).alias("_text"), F.col("_place").alias("place"))
    state = DedupState(spark, run_folder(spark, "exact_dedup"))
    state.add(base.select(
        digest(squeezed_text).alias("digest"), sha256(squeezed_text).alias("text_sha256"),
        F.coalesce(F.length("_text"), F.lit(0)).alias("n_chars"), "id", "place"))
    classes = stored(spark, state.classes(), "dedup_classes")

    hits = classes.filter("n > 1").select("digest")
    texts = base.select(digest(squeezed_text).alias("digest"), squeezed_text.alias("full")).join(hits, "digest", "left_semi")
    differing = stored(
        spark, texts.distinct().groupBy("digest").count().filter("count > 1").select("digest"), "dedup_collisions")

    found = state.rows().join(classes, "digest")
    if not differing.isEmpty():  # one digest, several texts: group these few by the text itself
        found = found.join(differing, "digest", "left_anti").unionByName(_by_full_text(base, differing, digest))
    return found.select(
        F.col("id").alias("doc_id"), F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("place") == F.col("best.place")).alias("kept"), "text_sha256", "place")


def _by_full_text(base: DataFrame, digests: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Groups of the rows with the given digests, by their whole texts."""
    full = squeezed(F.col("_text"))
    rows = base.select(
        digest(full).alias("digest"), sha256(full).alias("text_sha256"),
        F.coalesce(F.length("_text"), F.lit(0)).alias("n_chars"), "id", "place", full.alias("full"),
    ).join(digests, "digest", "left_semi")
    groups = rows.groupBy("full").agg(_best_row().alias("best"), F.count(F.lit(1)).alias("n"))
    return rows.join(groups, "full").drop("full")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """docs without all but one row of each group of equal texts; its columns are unchanged.

    NULL and empty texts are equal; repeated rows are copies; no rows give none.
    """
    place = free_name(docs, "_dedup_place")
    placed = with_place(spark, docs, place)
    stays = exact_duplicates(spark, placed, text, id_col).filter("kept").select(F.col("place").alias(place))
    return placed.join(stays, place, "left_semi").select(*[placed[f"`{c}`"] for c in docs.columns])
