"""Jobs over landed snapshot files: binding CSV lines by header, day selection, layout profiles,
the daily CSV sink, whole-table replacement and copying between stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.jobs.star import copy_by_name
from meteostar.sources import csv_lines, snapshot_csv
from meteostar.store import Store
from meteostar.tables import read_table
from meteostar.workspace import run_folder

SCAN_DAY = dt.date(2025, 11, 25)


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def csv_scan_by_header(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines as snapshot rows.

    Every line is parsed once, into the table `parsed_lines`, which also holds the lines that cannot be split, with the reason.
    """
    store = Store(spark, run_folder(spark, "csv_scan"))
    store.write("parsed_lines", csv_lines.parsed_lines(lines(spark, root)))
    return csv_lines.usable(store.read("parsed_lines"))


def csv_scan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all senders that cannot be split, with the first fault of each."""
    landed = lines(spark, root).unionByName(read_table(spark, root, "partner_lines"))
    _, rejects = csv_lines.bind_by_header(landed)
    folder = run_folder(spark, "csv_quarantine")
    rejects.write.parquet(folder)
    return spark.read.parquet(folder)


def salvage_broken_lines(spark: SparkSession, root: str) -> DataFrame:
    """The readings of lines that cannot be split but are whole outside the condition text.

    The stored table `salvaged_lines` also lists the lines that cannot be saved (`saved` is false).
    """
    landed = lines(spark, root).unionByName(read_table(spark, root, "partner_lines"))
    _, broken = csv_lines.bind_by_header(landed)
    store = Store(spark, run_folder(spark, "salvage"))
    store.write("salvaged_lines", csv_lines.salvaged(broken, landed))
    return store.read("salvaged_lines").where("saved").select("file_name", "line_no", *csv_lines.SALVAGED)


def select_day(all_lines: DataFrame, run_date: dt.date) -> DataFrame:
    """The lines of files named exactly weatherapi_<run_date as yyyyMMdd>.csv, in any folder.

    Raises when no such file exists: a missing day is an error, not an empty load.
    """
    wanted = f"weatherapi_{run_date:%Y%m%d}.csv"
    day_lines = all_lines.where(csv_lines.file_name_of("file_name") == F.lit(wanted))
    if day_lines.limit(1).count() == 0:
        raise FileNotFoundError(f"no landed file {wanted}")
    return day_lines


def dated_file_scan(spark: SparkSession, root: str, run_date: dt.date = SCAN_DAY) -> DataFrame:
    rows, _ = csv_lines.bind_by_header(select_day(lines(spark, root), run_date))
    return rows.select("file_name", "line_no", csv_lines.snapshot_day("file_name").alias("file_date"),
                       *S.SNAPSHOT_COLUMNS)


def layout_drift_profile(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.layout_profile(lines(spark, root))


def snapshot_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write each day of the feed as a CSV file, then count each file's rows read back."""
    rows = read_table(spark, root, "feed_rows")
    out = run_folder(spark, "snapshot_csv")
    snapshot_csv.write_daily_csv(rows, out)
    back = snapshot_csv.read_daily_csv(spark, out)
    return back.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))


def truncate_load(spark: SparkSession, root: str, run_date: dt.date = SCAN_DAY) -> DataFrame:
    """Replace a stored table with the raw observation rows of one day and report the rows it holds."""
    from meteostar.plans import raw

    feed = read_table(spark, root, "feed_rows")
    day = feed.where(F.col("file_name") == F.lit(f"weatherapi_{run_date:%Y%m%d}.csv"))
    store = Store(spark, run_folder(spark, "truncate_load"))
    store.write("raw_weather_observation", raw.raw_observation(raw.clean_snapshot(day)))
    written = store.read("raw_weather_observation")
    return written.agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit("raw_weather_observation").alias("table_name"), "rows_written"
    )


def table_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy dim_location to a second store by column name and return the copied rows."""
    target_schema = spark.createDataFrame([], S.DIM_LOCATION_DDL).schema
    store = Store(spark, run_folder(spark, "table_copy"))
    store.write("dim_location", copy_by_name(read_table(spark, root, "dim_location"), target_schema))
    return store.read("dim_location")
