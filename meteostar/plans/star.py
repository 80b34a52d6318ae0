"""The star schema: surrogate keys, key lookups and the dimension and fact upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions.temporal import wall_time
from meteostar.functions import date_key
from meteostar.operators.dedup import batch_desc, latest_per_key, text_asc
from meteostar.operators.keys import assign_surrogate_keys, rank_keys
from meteostar.operators.merge import replay, upsert


def dim_date_from_files(feed: DataFrame) -> DataFrame:
    """Calendar from the earliest to the latest day named by the snapshot files, one row per date."""
    day = F.to_date(F.regexp_extract("file_name", r"weatherapi_([0-9]{8})\.csv", 1), "yyyyMMdd")
    bounds = feed.select(day.alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return days.select(date_key("full_date").alias("date_sk"), "full_date")


def weather_star_lookup(obs: DataFrame, dim_location: DataFrame, dim_condition: DataFrame,
                        dim_date: DataFrame) -> DataFrame:
    """Staged observations with location, condition and date keys.

    Unknown location or date drops the row; an unknown condition leaves condition_sk NULL.
    """
    loc = dim_location.select("location_id", "location_sk")
    cond = dim_condition.select("condition_id", "condition_sk")
    cal = dim_date.withColumnRenamed("full_date", "observation_date").select("observation_date", "date_sk")
    return obs.join(loc, "location_id", "inner").join(cond, "condition_id", "left").join(
        cal, "observation_date", "inner"
    )


def aq_star_lookup(aq: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Staged air quality with location and date keys, the date taken from the observation time."""
    loc = dim_location.select("location_id", "location_sk")
    cal = dim_date.withColumnRenamed("full_date", "_obs_date").select("_obs_date", "date_sk")
    return (
        aq.withColumn("_obs_date", F.to_date("observation_time"))
        .join(loc, "location_id", "inner")
        .join(cal, "_obs_date", "inner")
        .drop("_obs_date")
    )


def dropped_star_rows(obs: DataFrame, aq: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Staged rows the inner key lookups drop, with the reason (location first, then date)."""
    loc = dim_location.select("location_id", F.lit(True).alias("_has_loc")).distinct()
    cal = dim_date.select(F.col("full_date").alias("_d"), F.lit(True).alias("_has_date")).distinct()

    def reasons(frame: DataFrame, kind: str, row_id: str, day) -> DataFrame:
        marked = frame.select(
            F.lit(kind).alias("kind"), F.col(row_id).alias("row_id"), "location_id", "observation_time",
            day.alias("_d"),
        ).join(loc, "location_id", "left").join(cal, "_d", "left")
        reason = F.when(F.col("_has_loc").isNull(), F.lit("unknown_location")).when(
            F.col("_has_date").isNull(), F.lit("unknown_date")
        )
        return marked.select("kind", "row_id", "location_id", "observation_time", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )

    return reasons(obs, "weather", "observation_id", F.col("observation_date")).unionByName(
        reasons(aq, "air", "aq_id", F.to_date("observation_time"))
    )


def weather_fact_rows(looked_up: DataFrame, run_ts) -> DataFrame:
    """Fact rows from key-resolved staged observations, stamped with the load time."""
    return looked_up.withColumn("loaded_at", wall_time(run_ts)).select(*S.FACT_WEATHER_COLUMNS)


def air_fact_rows(looked_up: DataFrame, run_ts) -> DataFrame:
    return looked_up.withColumn("loaded_at", wall_time(run_ts)).select(*S.FACT_AIR_COLUMNS)


LOCATION_MERGE = dict(keys=["location_id"], watch=["hash_key", "localtime_epoch"],
                      update=["city", "region", "lat", "lon", "localtime", "localtime_epoch", "hash_key", "updated_at"])
CONDITION_MERGE = dict(keys=["condition_id"], watch=["hash_key"], update=["text", "icon", "hash_key", "updated_at"])


def dim_location_upsert(target: DataFrame, staged: DataFrame, run_ts, source_flag: str | None = None) -> DataFrame:
    """Upsert staged locations: update on hash or epoch change, never touching country or tz_id."""
    keys = assign_surrogate_keys(target, staged, "location_id", "location_sk").where("is_new").drop("is_new")
    source = staged.join(keys, "location_id", "left")
    ts = wall_time(run_ts)
    return upsert(
        target.select(*S.DIM_LOCATION_COLUMNS), source.select(*S.DIM_LOCATION_COLUMNS[:-1]).withColumn("updated_at", ts),
        source_flag=source_flag, null_keys=True, **LOCATION_MERGE,
    )


def dim_condition_upsert(target: DataFrame, staged: DataFrame, run_ts, source_flag: str | None = None) -> DataFrame:
    """Upsert staged conditions: update text, icon and hash when the hash changed."""
    keys = assign_surrogate_keys(target, staged, "condition_id", "condition_sk").where("is_new").drop("is_new")
    source = staged.join(keys, "condition_id", "left")
    ts = wall_time(run_ts)
    return upsert(
        target.select(*S.DIM_CONDITION_COLUMNS), source.select(*S.DIM_CONDITION_COLUMNS[:-1]).withColumn("updated_at", ts),
        source_flag=source_flag, null_keys=True, **CONDITION_MERGE,
    )


def replayed_dimension(target: DataFrame, staged: DataFrame, run_ts, day: str, columns: list[str], sk: str,
                       keys: list[str], watch: list[str], update: list[str]) -> DataFrame:
    """The states of a dimension under the members staged on each day, in order, for state_on; new surrogate
    keys follow the day a member first appears, then its key."""
    key = keys[0]
    new = staged.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(day).alias("_day")).join(target.select(key), key, "left_anti")
    new = new.withColumn("_order", F.concat(F.date_format("_day", "yyyyMMdd"), F.col(key)))
    ranks = new.join(rank_keys(new, "_order", base=target.agg(F.max(sk)), out=sk), "_order").select(key, sk)
    source = staged.join(ranks, key, "left").withColumn("updated_at", wall_time(run_ts)).select(*columns, day)
    return replay(target.select(*columns), source, keys, day, watch, update)


WEATHER_UPDATE = ["condition_sk", *S.WEATHER_COLUMNS, "batch_id", "loaded_at"]
AIR_UPDATE = [*S.POLLUTANTS, *S.AQ_INDEXES, "batch_id", "loaded_at"]


def merge_touched_days(target: DataFrame, source: DataFrame, day_of, keys, watch, update,
                       source_flag: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(merged rows of the touched days, untouched target rows, touched days).

    A key contains its observation time, so rows of different days never match; splitting the target
    by the source's (calendar-bounded, broadcast) set of days keeps the full outer join to those days
    and lets a day-partitioned store rewrite only them.
    """
    days = F.broadcast(source.select(day_of(source).alias("_day")).distinct())
    marked = target.withColumn("_day", day_of(target))
    touched = marked.join(days, "_day", "left_semi").drop("_day")
    untouched = marked.join(days, "_day", "left_anti").drop("_day")
    merged = upsert(touched, source, keys=keys, watch=watch, update=update, source_flag=source_flag)
    return merged, untouched, days


def _touched_upsert(target: DataFrame, source: DataFrame, day_of, keys, watch, update,
                    source_flag: str | None = None) -> DataFrame:
    """Upsert only the target days the source touches; other days pass through unshuffled."""
    merged, untouched, _ = merge_touched_days(target, source, day_of, keys, watch, update, source_flag)
    untouched = untouched.withColumn("action", F.lit("unchanged"))
    if source_flag:
        untouched = untouched.withColumn(source_flag, F.lit(False))
    return untouched.unionByName(merged)


WEATHER_MERGE = dict(day_of=lambda df: F.to_date(df["observation_time"]), keys=["location_sk", "observation_time"],
                     watch=["temp_c", "condition_sk", "pressure_mb", "wind_kph"], update=WEATHER_UPDATE)
AIR_MERGE = dict(day_of=lambda df: F.to_date(df["observation_time"]), keys=["location_sk", "observation_time"],
                 watch=["pm2_5", "co"], update=AIR_UPDATE)


def latest_batch_per_key(source: DataFrame, keys: list[str], ties: list[str] | None = None) -> DataFrame:
    """Resolve repeated fact keys from several batches: the greatest batch_id wins, then the smallest ties
    (by default all other columns)."""
    others = ties or [c for c in source.columns if c not in keys and c != "batch_id"]
    return latest_per_key(source, keys, [batch_desc(), *text_asc(others)])


def fact_weather_upsert(target: DataFrame, source: DataFrame, source_flag: str | None = None) -> DataFrame:
    """Upsert weather facts on (location_sk, observation_time), updating when a watched measure differs."""
    return _touched_upsert(
        target.select(*S.FACT_WEATHER_COLUMNS), source.select(*S.FACT_WEATHER_COLUMNS),
        lambda df: F.to_date(df["observation_time"]), ["location_sk", "observation_time"],
        ["temp_c", "condition_sk", "pressure_mb", "wind_kph"], WEATHER_UPDATE, source_flag,
    )


def fact_aq_upsert(target: DataFrame, source: DataFrame, source_flag: str | None = None) -> DataFrame:
    """Upsert air facts on (location_sk, observation_time), updating all pollutants when pm2_5 or co differ."""
    return _touched_upsert(
        target.select(*S.FACT_AIR_COLUMNS), source.select(*S.FACT_AIR_COLUMNS),
        lambda df: F.to_date(df["observation_time"]), ["location_sk", "observation_time"],
        ["pm2_5", "co"], AIR_UPDATE, source_flag,
    )
