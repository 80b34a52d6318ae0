"""The staging layer: typed, deduplicated tables built from the clean snapshot.

Each builder takes the clean snapshot (raw.clean_snapshot). Builders whose typing can reject a key
return the staged rows with a `reject_reason` column; `accepted` and `rejected` split them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions import (
    concat_md5,
    epoch_or_sentinel,
    epoch_to_wallclock,
    guarded_double,
    guarded_int,
    int_flag_to_boolean,
    plain_decimal,
    sentinel_time,
    strict_float,
    strict_int,
    strict_small_int,
)
from meteostar.operators.dedup import batch_desc, latest_per_key, text_asc
from meteostar.plans import raw

def _pending() -> Column:
    return F.lit(S.PENDING).alias("record_status")


def accepted(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reject_reason").isNotNull())


def location_order() -> list[Column]:
    """How rows of one station and batch are ranked: by their texts, numbers in plain decimal notation."""
    texts = ["region", "country", plain_decimal("lat"), plain_decimal("lon"), "tz_id", "localtime", "localtime_epoch", "lat_text", "lon_text"]
    return text_asc(texts)


def stg_location(snap: DataFrame, zone: str, per: list[str] = ()) -> DataFrame:
    """Latest raw location per name; epoch kept when non-negative; hash of the descriptive texts.

    Here and below, `per` adds grouping columns (such as the file) so that each group is staged on its own.
    """
    return locations_of(raw.raw_location(snap, with_text=True, keep=list(per)), zone, per)


def locations_of(loc: DataFrame, zone: str, per: list[str] = ()) -> DataFrame:
    """stg_location from raw location rows with their coordinate texts."""
    win = latest_per_key(loc, [*per, "name"], [batch_desc(), *location_order()])
    epoch = F.when(F.col("localtime_epoch") >= 0, F.col("localtime_epoch"))
    return win.select(
        F.col("name").alias("location_id"), F.col("name").alias("city"), "region", "country", "lat",
        "lon", "tz_id", epoch_to_wallclock(epoch, zone).alias("localtime"),
        epoch.alias("localtime_epoch"), _pending(),
        concat_md5("name", "region", "country", "lat_text", "lon_text", "localtime").alias("hash_key"),
        "source_system", "batch_id", *per,
    )


def stg_condition(snap: DataFrame, per: list[str] = ()) -> DataFrame:
    """Latest raw condition per code; within a batch the smallest text, then icon, wins."""
    return conditions_of(raw.raw_condition(snap, keep=list(per)), per)


def conditions_of(cond: DataFrame, per: list[str] = ()) -> DataFrame:
    """stg_condition from raw condition rows."""
    win = latest_per_key(cond, [*per, "code"], [batch_desc(), *text_asc(["text", "icon"])])
    return win.select(
        F.col("code").alias("condition_id"), F.col("code").try_cast("int").alias("code"), "text",
        "icon", _pending(), concat_md5("code", "text", "icon").alias("hash_key"), "source_system",
        "batch_id", *per,
    )


OBSERVATION_TIES = [c for c in S.RAW_OBSERVATION_TEXT if c != "last_updated"] + ["is_day", "condition_code"]
OBSERVATION_HASH = ["temp_c", "humidity", "precip_mm", "uv", "wind_kph", "pressure_mb", "vis_km", "is_day"]


def latest_observations(snap: DataFrame, per: list[str] = ()) -> DataFrame:
    """The winning raw observation per (station, update time): latest batch, then smallest texts."""
    return latest_of(raw.raw_observation(snap, with_condition=True, keep=list(per)), per)


def latest_of(obs: DataFrame, per: list[str] = ()) -> DataFrame:
    """latest_observations from raw observation rows with their condition code."""
    keys = [*per, "location_name", "last_updated"]
    return latest_per_key(obs, keys, [batch_desc(), *text_asc(OBSERVATION_TIES)])


def type_observations(win: DataFrame, per: list[str] = ()) -> DataFrame:
    """Type winning raw observations; a humidity or cloud that is not a smallint rejects the key."""
    humidity, humidity_ok = strict_small_int("humidity")
    cloud, cloud_ok = strict_small_int("cloud")
    renamed = dict(S.GUARDED_MEASURES)
    raw_name = {"feels_like_c": "feelslike_c", "feels_like_f": "feelslike_f"}
    measures = [guarded_double(raw_name.get(src, src)).alias(dst) for src, dst in renamed.items()]
    observed = sentinel_time("last_updated")
    reason = F.when(~humidity_ok, F.lit("humidity")).when(~cloud_ok, F.lit("cloud"))
    typed = win.select(
        concat_md5("location_name", "last_updated").alias("observation_id"),
        F.col("location_name").alias("location_id"), F.col("condition_code").alias("condition_id"),
        F.to_date(observed).alias("observation_date"), observed.alias("observation_time"),
        int_flag_to_boolean("is_day").alias("is_day"), humidity.alias("humidity_pct"),
        cloud.alias("cloud_pct"), guarded_int("wind_degree").alias("wind_deg"), "wind_dir", *measures,
        _pending(), concat_md5(*OBSERVATION_HASH).alias("hash_key"), "source_system", "batch_id",
        reason.alias("reject_reason"), "last_updated", *per,
    )
    return typed.select(*S.STG_OBSERVATION_COLUMNS, "reject_reason", "last_updated", *per)


def stg_observation_all(snap: DataFrame, per: list[str] = ()) -> DataFrame:
    """Staged observations with reject_reason (NULL for accepted keys) and the raw update text."""
    return type_observations(latest_observations(snap, per), per)


def stg_observation(snap: DataFrame) -> DataFrame:
    """Accepted staged observations."""
    return accepted(stg_observation_all(snap)).drop("last_updated")


def _first_smallest(columns: list[str]) -> Column:
    """Struct ordered so that min() picks the smallest texts in order, NULLs last."""
    fields = []
    for c in columns:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.struct(*fields)


AIR_PICK = S.POLLUTANTS + S.AQ_INDEXES


def air_quality_by_batch(snap: DataFrame, per: list[str] = ()) -> DataFrame:
    """One row per (station, batch): its smallest pollutant texts and its smallest non-NULL epoch.

    A single aggregation with map-side partial aggregation, so a station with many rows in one batch
    is combined in each map task before the shuffle; the station's own epoch comes from the same
    group, so readings never take another station's time.
    """
    return readings_of(raw.raw_air_quality(snap, with_epoch=True, keep=list(per)), per)


def readings_of(aq: DataFrame, per: list[str] = ()) -> DataFrame:
    """air_quality_by_batch from raw air-quality rows with their epoch."""
    aq = aq.where(F.col("batch_id").isNotNull() & F.col("location_name").isNotNull())
    grouped = aq.groupBy(*per, "location_name", "batch_id").agg(
        F.min("localtime_epoch").alias("localtime_epoch"),
        F.min(_first_smallest(AIR_PICK)).alias("_pick"),
        F.any_value("source_system").alias("source_system"),
    )
    return grouped.select(
        *per, "location_name", "batch_id", "localtime_epoch", "source_system",
        *[F.col(f"_pick.{c}").alias(c) for c in AIR_PICK],
    )


def stg_air_quality_all(snap: DataFrame, zone: str, per: list[str] = ()) -> DataFrame:
    """Staged air quality with reject_reason: a pollutant or index that cannot be typed rejects the key."""
    return type_readings(air_quality_by_batch(snap, per), zone, per)


def type_readings(by_batch: DataFrame, zone: str, per: list[str] = ()) -> DataFrame:
    """Type one reading per station and batch; a value that cannot be typed rejects the key."""
    typed, oks = {}, []
    for c in S.POLLUTANTS:
        typed[c], ok = strict_float(c)
        oks.append((c, ok))
    for c in S.AQ_INDEXES:
        typed[c], ok = strict_int(c)
        oks.append((c, ok))
    reason = F.lit(None).cast("string")
    for c, ok in reversed(oks):
        reason = F.when(~ok, F.lit(c)).otherwise(reason)
    return by_batch.select(
        concat_md5("location_name", "batch_id").alias("aq_id"), F.col("location_name").alias("location_id"),
        epoch_or_sentinel("localtime_epoch", zone).alias("observation_time"),
        *[typed[c].alias(c) for c in AIR_PICK], _pending(),
        concat_md5("co", "no2", "pm2_5", "pm10", "us_epa_index").alias("hash_key"), "source_system",
        "batch_id", reason.alias("reject_reason"), *per,
    )


def stg_air_quality(snap: DataFrame, zone: str) -> DataFrame:
    """Accepted staged air quality, one row per station and batch."""
    return accepted(stg_air_quality_all(snap, zone))


def aq_location_join(snap: DataFrame) -> DataFrame:
    """Every raw air-quality row with the smallest epoch of its own station in its own batch.

    The epochs are aggregated per (batch, station) first, so the join's build side has one row per
    key; adaptive execution splits a hot key's partition on the row side.
    """
    aq = raw.raw_air_quality(snap).where(F.col("batch_id").isNotNull() & F.col("location_name").isNotNull())
    loc = raw.raw_location(snap).where(F.col("batch_id").isNotNull() & F.col("name").isNotNull())
    epochs = loc.groupBy("batch_id", F.col("name").alias("location_name")).agg(
        F.min("localtime_epoch").alias("localtime_epoch")
    )
    return aq.join(epochs, ["batch_id", "location_name"], "inner").select(
        "batch_id", "location_name", "localtime_epoch", "pm2_5", "co"
    )


def from_snapshot(snap: DataFrame, zone: str) -> dict[str, DataFrame]:
    """The four staging tables of a clean snapshot; those of observations and air quality with their reject_reason."""
    return from_raw({name: project(snap) for name, project in raw.RAW_TABLES.items()}, zone)


def from_raw(tables: dict[str, DataFrame], zone: str) -> dict[str, DataFrame]:
    """The same from the four raw tables."""
    return {
        "stg_location": locations_of(tables["raw_weather_location"], zone),
        "stg_weather_condition": conditions_of(tables["raw_weather_condition"]),
        "stg_weather_observation": type_observations(latest_of(tables["raw_weather_observation"])).drop("last_updated"),
        "stg_air_quality": type_readings(readings_of(tables["raw_air_quality"]), zone),
    }
