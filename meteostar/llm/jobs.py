"""The corpus jobs: each reads its whole table under a root folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteostar.llm.byte_bpe import encoding_report
from meteostar.llm.exact_dedup import exact_duplicates
from meteostar.llm.filter_audit import filter_interactions
from meteostar.llm.line_quality import quality_scores as scored
from meteostar.llm.mixing import mixture
from meteostar.llm.packing import packed
from meteostar.llm.page_text import page_texts
from meteostar.llm.secret_scan import secret_report
from meteostar.llm.simhash_dedup import near_duplicates
from meteostar.llm.token_files import encoded_round_trip
from meteostar.llm.token_lengths import context_limits, length_histogram
from meteostar.llm.vector_dedup import near_vectors
from meteostar.tables import read_table


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens start in the token files, with their checksum as read back."""
    return encoded_round_trip(spark, read_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Spans of credentials in each document."""
    return secret_report(spark, read_table(spark, root, "documents"))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 2048 tokens."""
    return packed(spark, read_table(spark, root, "documents"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, as link counts and components."""
    return near_vectors(spark, read_table(spark, root, "embeddings"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, by a model fitted to the labelled ones."""
    return scored(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return page_texts(read_table(spark, root, "pages"))


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the row of each that stays."""
    return exact_duplicates(spark, read_table(spark, root, "documents")).drop("place")


def simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by two or fewer differing bits."""
    return near_duplicates(spark, read_table(spark, root, "documents")).drop("place")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Corpus totals in tokens under every context limit."""
    return context_limits(spark, length_histogram(read_table(spark, root, "documents")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents in mixed order, sources weighted by temperature."""
    return mixture(spark, read_table(spark, root, "documents")).drop("place")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and each filter's fair share."""
    return filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def byte_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document under byte-level BPE, encoded and decoded again."""
    return encoding_report(read_table(spark, root, "documents"))
