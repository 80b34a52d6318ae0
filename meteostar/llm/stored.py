"""Intermediate tables in the cluster's shared folder, and stable positions of rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.workspace import run_folder


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write df to a new folder under spark.checkpoint.dir and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    folder = run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """name, with as many underscores before it as no column of df needs."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_place(spark: SparkSession, df: DataFrame, name: str = "_place") -> DataFrame:
    """Add a struct (file, row) that says where each row is stored, unique and the same on every read.

    A DataFrame read straight from Parquet has such places already; any other one is stored first.
    Columns of df keep their names, also one called _metadata.
    """
    def placed(source: DataFrame) -> DataFrame:
        meta = source.metadataColumn("_metadata")
        return source.withColumn(name, F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row")))

    try:
        return placed(df)
    except AnalysisException:
        return placed(stored(spark, df, "rows"))
