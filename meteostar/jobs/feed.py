"""Jobs over the snapshot rows as read (the `feed_rows` table): projections, typing and staging.

Each job takes a SparkSession and the root holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions import (
    absolute_url,
    clean,
    concat_md5,
    decimal_number,
    digits_long,
    epoch_or_sentinel,
    epoch_to_wallclock,
    flag_to_boolean,
    guarded_double,
    guarded_int,
    lenient_integer,
    sentinel_time,
    strict_small_int,
)
from meteostar.operators.dedup import batch_desc, latest_per_key, text_asc
from meteostar.operators.keys import rank_dimension
from meteostar.plans import raw, staging, star
from meteostar.store import Store
from meteostar.tables import read_table
from meteostar.workspace import run_folder

ZONE = "Asia/Ho_Chi_Minh"
RUN_TS = dt.datetime(2025, 12, 1, 0, 0, 0)


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_rows")


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return raw.clean_snapshot(feed(spark, root))


# Projections and scalar rules -------------------------------------------------------------------

def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).select(
        F.col("humidity").alias("humidity_raw"), clean("humidity").alias("humidity"),
        F.col("country").alias("country_raw"), clean("country").alias("country"),
    )


def absolute_url_job(spark: SparkSession, root: str) -> DataFrame:
    icon = clean("condition_icon")
    return feed(spark, root).select(icon.alias("condition_icon"), absolute_url(icon).alias("icon_url"))


def business_key_hash(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    name, updated, batch = clean("location_name"), clean("last_updated"), clean("execution_id")
    return f.select(
        F.col("location_name"), concat_md5(name, updated).alias("observation_id"),
        concat_md5(name, batch).alias("aq_id"),
    )


def change_hash(spark: SparkSession, root: str) -> DataFrame:
    snap = snapshot(spark, root)
    obs = ["temp_c", "humidity", "precip_mm", "uv", "wind_kph", "pressure_mb", "vis_km", "is_day"]
    return snap.select(
        "condition_code", concat_md5("condition_code", "condition_text", "condition_icon").alias("condition_hash"),
        concat_md5(*obs).alias("observation_hash"),
    )


def epoch_to_timestamp(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    f = feed(spark, root)
    e = digits_long(clean("localtime_epoch"))
    return f.select(
        F.col("localtime_epoch").alias("epoch_raw"), epoch_to_wallclock(e, zone).alias("location_time"),
        epoch_or_sentinel(e, zone).alias("air_time"),
    )


def flag_to_boolean_job(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).select(F.col("is_day").alias("is_day_raw"), flag_to_boolean(clean("is_day")).alias("is_day"))


def guarded_double_job(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).select(
        F.col("temp_c").alias("temp_c_raw"), guarded_double(clean("temp_c")).alias("temp_c"),
        F.col("pm2_5").alias("pm2_5_raw"), guarded_double(clean("pm2_5")).alias("pm2_5"),
    )


def guarded_integer(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).select(
        F.col("wind_degree").alias("wind_degree_raw"), guarded_int(clean("wind_degree")).alias("wind_deg"),
        F.col("localtime_epoch").alias("epoch_raw"), digits_long(clean("localtime_epoch")).alias("epoch"),
    )


def lenient_parse(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).select(
        F.col("lat").alias("lat_raw"), decimal_number(clean("lat")).alias("lat"),
        F.col("localtime_epoch").alias("epoch_raw"),
        lenient_integer(clean("localtime_epoch"), "bigint", 0).alias("localtime_epoch"),
        F.col("is_day").alias("is_day_raw"), lenient_integer(clean("is_day"), "int", 0).alias("is_day"),
    )


def strict_cast(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    humidity, humidity_ok = strict_small_int(clean("humidity"))
    cloud, cloud_ok = strict_small_int(clean("cloud"))
    ok = humidity_ok & cloud_ok
    reason = F.when(~humidity_ok, F.lit("humidity")).when(~cloud_ok, F.lit("cloud"))
    return f.select(
        F.col("humidity").alias("humidity_raw"), F.when(ok, humidity).alias("humidity_pct"),
        F.col("cloud").alias("cloud_raw"), F.when(ok, cloud).alias("cloud_pct"), ok.alias("ok"),
        reason.alias("reason"),
    )


def sentinel_datetime(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    t = sentinel_time("last_updated")
    return f.select(F.col("last_updated").alias("last_updated_raw"), F.to_date(t).alias("observation_date"),
                    t.alias("observation_time"))


def row_to_json(spark: SparkSession, root: str, load_execution_id: str = "LOD_STG_20251125_001") -> DataFrame:
    return feed(spark, root).select(
        "execution_id", "location_name", raw.payload(load_execution_id, from_stored=True).alias("payload")
    )


def json_field(spark: SparkSession, root: str, load_execution_id: str = "LOD_STG_20251125_001") -> DataFrame:
    packed = row_to_json(spark, root, load_execution_id)
    return packed.select(
        "execution_id", "location_name",
        F.get_json_object("payload", "$.condition_code").alias("condition_id"),
        F.get_json_object("payload", "$.condition_icon").alias("icon"),
    )


def lineage_stamp(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return raw.lineage_stamp(feed(spark, root), run_ts)


def raw_location(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_location(snapshot(spark, root))


def raw_condition(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_condition(snapshot(spark, root))


def raw_air_quality(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_air_quality(snapshot(spark, root))


def raw_observation(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_observation(snapshot(spark, root))


# Dedup and staging ------------------------------------------------------------------------------

def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    snap = snapshot(spark, root)
    ties = [c for c in S.SNAPSHOT_COLUMNS if c not in ("execution_id", "location_name", "last_updated")]
    win = latest_per_key(snap, ["location_name", "last_updated"], [batch_desc("execution_id"), *text_asc(ties)])
    return win.select("location_name", "last_updated", "execution_id", "temp_c")


def stg_location(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    return staging.stg_location(snapshot(spark, root), zone)


def stg_condition(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_condition(snapshot(spark, root))


def stg_observation(spark: SparkSession, root: str) -> DataFrame:
    """Staged observations; the stored table `staged_observation` also has the keys rejected by typing, with the reason."""
    store = Store(spark, run_folder(spark, "stg_observation"))
    store.write("staged_observation", staging.stg_observation_all(snapshot(spark, root)))
    return staging.accepted(store.read("staged_observation")).drop("last_updated")


def stg_air_quality(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    """Staged air quality; the stored table `staged_air_quality` also has the keys rejected by typing, with the reason."""
    store = Store(spark, run_folder(spark, "stg_air_quality"))
    store.write("staged_air_quality", staging.stg_air_quality_all(snapshot(spark, root), zone))
    return staging.accepted(store.read("staged_air_quality"))


def aq_location_join(spark: SparkSession, root: str) -> DataFrame:
    return staging.aq_location_join(snapshot(spark, root))


def dim_date_calendar(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_date_from_files(feed(spark, root))


# Star views built from the feed alone -----------------------------------------------------------

def _ranked(snap: DataFrame, column: str, key: str, sk: str) -> DataFrame:
    """The members that staging the feed gives a dimension, numbered: the distinct values of its key column."""
    return rank_dimension(snap.select(F.col(column).alias(key)), key, sk)


def weather_fact_view(spark: SparkSession, root: str) -> DataFrame:
    """Each station's latest typed observations with keys from dimensions ranked over the feed."""
    f = feed(spark, root)
    snap = raw.clean_snapshot(f)
    locations = _ranked(snap, "location_name", "location_id", "location_sk")
    conditions = _ranked(snap, "condition_code", "condition_id", "condition_sk")
    keyed = star.weather_star_lookup(staging.stg_observation(snap), locations, conditions, star.dim_date_from_files(f))
    return keyed.select(
        "observation_id", "location_id", "location_sk", "condition_sk", "date_sk", "observation_date",
        "observation_time", *S.WEATHER_COLUMNS, "batch_id", "source_system",
    )


def air_fact_view(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    """Each station's reading per batch with keys from dimensions ranked over the feed."""
    f = feed(spark, root)
    snap = raw.clean_snapshot(f)
    locations = _ranked(snap, "location_name", "location_id", "location_sk")
    keyed = star.aq_star_lookup(staging.stg_air_quality(snap, zone), locations, star.dim_date_from_files(f))
    return keyed.select(
        "aq_id", "location_id", "location_sk", "date_sk", "observation_time", *S.POLLUTANTS,
        *S.AQ_INDEXES, "batch_id",
    )
