"""Daily snapshot CSV files: written one per day with a fixed header, read back by header.

A day is one file, `<out>/weatherapi_yyyyMMdd.csv`: its rows are shuffled to one writer, and the written
part is then moved to that name, replacing the day's earlier file only. NULL is an empty field, an empty
text a quoted one, and reading keeps them apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar import schemas as S

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "lineSep": "\n",
}
# No text holds a NUL character, so that only fields left empty are read as NULL.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0", "multiLine": "true", "enforceSchema": "false", "mode": "PERMISSIVE"}


def daily_file_name(day_col: str = "file_date") -> F.Column:
    return F.concat(F.lit("weatherapi_"), F.date_format(day_col, "yyyyMMdd"), F.lit(".csv"))


def write_daily_csv(rows: DataFrame, out: str, file_col: str = "file_name") -> None:
    """Write the 43 snapshot columns of each day's rows to its own CSV, replacing earlier files of those days."""
    spark = rows.sparkSession
    staging = f"{out}/_writing-{uuid.uuid4().hex}"
    (rows.select(*S.SNAPSHOT_COLUMNS, F.col(file_col).alias("file_name")).repartition("file_name")
     .write.partitionBy("file_name").options(**CSV_OPTIONS).csv(staging))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(hadoop.Path(out).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    for part in hadoop.Path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(
            hadoop.Path(f"{staging}/file_name=*/part-*")):  # one per day
        name = part.getPath().getParent().getName().removeprefix("file_name=")
        files.rename(part.getPath(), hadoop.Path(f"{out}/{name}"), replace)


def read_daily_csv(spark: SparkSession, out: str) -> DataFrame:
    """The written snapshot files read back by header, all values as text, with their file name."""
    schema = ", ".join(f"`{c}` string" for c in S.SNAPSHOT_COLUMNS)
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(f"{out}/*.csv").withColumn("file_name", F.col("_metadata.file_name"))
