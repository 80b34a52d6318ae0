"""The raw layer: the snapshot cleaned once, then projected into four raw tables.

All four projections are narrow (no shuffle) over one scan of the snapshot rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions.temporal import wall_time
from meteostar.functions import clean, decimal_number, lenient_integer, optional_column

SNAPSHOT_EXTRA = ["file_name", "line_no", "file_date"]


def clean_snapshot(feed: DataFrame) -> DataFrame:
    """All 43 snapshot columns in their clean form (absent columns NULL), keeping the file columns.

    A column named `icon`, when the layout has one, is kept as `icon` for the condition fallback.
    """
    cols = [clean(optional_column(feed, c)).alias(c) for c in S.SNAPSHOT_COLUMNS]
    cols.append(clean(optional_column(feed, "icon")).alias("icon"))
    cols += [F.col(c) for c in SNAPSHOT_EXTRA if c in feed.columns]
    return feed.select(*cols)


def lineage() -> list[Column]:
    return [F.lit(S.SOURCE_SYSTEM).alias("source_system"), F.col("execution_id").alias("batch_id")]


def raw_location(snap: DataFrame, with_text: bool = False, keep: list[str] = ()) -> DataFrame:
    """Raw location rows: clean text, lenient coordinates, epoch defaulting to 0 when missing."""
    cols = [
        F.col("location_name").alias("name"), "region", "country",
        decimal_number("lat").alias("lat"), decimal_number("lon").alias("lon"), "tz_id", "localtime",
        lenient_integer("localtime_epoch", "bigint", 0).alias("localtime_epoch"), *lineage(),
    ]
    if with_text:
        cols += [F.col("lat").alias("lat_text"), F.col("lon").alias("lon_text")]
    return snap.select(*cols, *keep)


def raw_condition(snap: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Raw condition rows: code, text and icon, falling back to an `icon` column when present."""
    return snap.select(
        F.col("condition_code").alias("code"), F.col("condition_text").alias("text"),
        F.coalesce(F.col("condition_icon"), F.col("icon")).alias("icon"), *lineage(), *keep,
    )


def raw_air_quality(snap: DataFrame, with_epoch: bool = False, keep: list[str] = ()) -> DataFrame:
    """Raw air-quality rows as text, each keeping its station name."""
    cols = [
        "location_name", *S.POLLUTANTS, F.col("aqi_us").alias("us_epa_index"),
        F.col("aqi_gb").alias("gb_defra_index"), *lineage(),
    ]
    if with_epoch:
        cols.append(lenient_integer("localtime_epoch", "bigint", 0).alias("localtime_epoch"))
    return snap.select(*cols, *keep)


def _observation_text() -> list[Column]:
    renamed = {"feelslike_c": "feels_like_c", "feelslike_f": "feels_like_f"}
    return [F.col(renamed.get(c, c)).alias(c) for c in S.RAW_OBSERVATION_TEXT]


def raw_observation(snap: DataFrame, with_condition: bool = False, keep: list[str] = ()) -> DataFrame:
    """Raw observation rows: 20 text fields, the station name and a lenient integer day flag."""
    cols = [
        *_observation_text(), "location_name",
        lenient_integer("is_day", "int", 0).alias("is_day"), *lineage(),
    ]
    if with_condition:
        cols.append(F.col("condition_code"))
    return snap.select(*cols, *keep)


def payload(load_execution_id: str | Column, from_stored: bool = False) -> Column:
    """JSON object of the row's non-NULL clean snapshot values plus the load run id.

    By default the snapshot columns are already clean; with from_stored they are cleaned here.
    NULL members are left out of the object.
    """
    run = load_execution_id if isinstance(load_execution_id, Column) else F.lit(load_execution_id)
    value = (lambda c: clean(c)) if from_stored else F.col
    fields = [value(c).alias(c) for c in S.SNAPSHOT_COLUMNS] + [run.alias("load_execution_id")]
    return F.to_json(F.struct(*fields))


def lineage_stamp(feed: DataFrame, run_ts) -> DataFrame:
    """Stamp rows with source system, batch id, pending status and the run time."""
    return feed.select(
        "execution_id", "location_name", "last_updated",
        F.lit(S.SOURCE_SYSTEM).alias("source_system"), clean("execution_id").alias("batch_id"),
        F.lit(S.PENDING).alias("record_status"), wall_time(run_ts).alias("loaded_at"),
    )


def raw_tables(snap: DataFrame, load_execution_id: str) -> dict[str, DataFrame]:
    """The four raw tables of a snapshot, each row carrying its JSON payload."""
    with_payload = snap.withColumn("raw_payload", payload(load_execution_id))
    return {name: project(with_payload, keep=["raw_payload"]) for name, project in RAW_TABLES.items()}


#: The stored raw tables. Beside their own fields they keep what staging needs: coordinate texts, epoch, condition code.
RAW_TABLES = {
    "raw_weather_location": partial(raw_location, with_text=True),
    "raw_weather_condition": raw_condition,
    "raw_air_quality": partial(raw_air_quality, with_epoch=True),
    "raw_weather_observation": partial(raw_observation, with_condition=True),
}
