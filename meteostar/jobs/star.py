"""Jobs that resolve staged feed rows against the stored dimensions and facts, and merge them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteostar import schemas as S
from meteostar.functions import day_range, fixed_decimals
from meteostar.jobs.feed import RUN_TS, ZONE, snapshot
from meteostar.operators.keys import assign_surrogate_keys
from meteostar.operators.merge import changed, insert_missing
from meteostar.plans import staging, star
from meteostar.store import Store
from meteostar.tables import read_table
from meteostar.workspace import run_folder, shared_root

PUBLISH_DAY = dt.date(2025, 11, 25)


def _dims(spark: SparkSession, root: str):
    return (read_table(spark, root, "dim_location"), read_table(spark, root, "dim_weather_condition"),
            read_table(spark, root, "dim_date"))


def _staged_locations(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """The staged locations, computed once for both the new keys and the merge."""
    shared_root(spark)
    return staging.stg_location(snapshot(spark, root), zone).checkpoint()


def weather_star_lookup(spark: SparkSession, root: str) -> DataFrame:
    loc, cond, cal = _dims(spark, root)
    obs = staging.stg_observation(snapshot(spark, root))
    return star.weather_star_lookup(obs, loc, cond, cal).select(
        "observation_id", "location_sk", "condition_sk", "date_sk", "observation_time"
    )


def aq_star_lookup(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    loc, _, cal = _dims(spark, root)
    aq = staging.stg_air_quality(snapshot(spark, root), zone)
    return star.aq_star_lookup(aq, loc, cal).select("aq_id", "location_sk", "date_sk", "observation_time")


def dropped_star_rows(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    loc, _, cal = _dims(spark, root)
    snap = snapshot(spark, root)
    return star.dropped_star_rows(staging.stg_observation(snap), staging.stg_air_quality(snap, zone), loc, cal)


def changed_rows(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    staged = staging.stg_location(snapshot(spark, root), zone).select(
        "location_id", F.col("hash_key").alias("_hash"), F.col("localtime_epoch").alias("_epoch")
    )
    dim = read_table(spark, root, "dim_location").select("location_id", "hash_key", "localtime_epoch")
    both = staged.join(dim, "location_id", "inner")
    flag = changed([(F.col("hash_key"), F.col("_hash")), (F.col("localtime_epoch"), F.col("_epoch"))])
    return both.select("location_id", flag.alias("changed"))


def surrogate_keys(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    staged = staging.stg_location(snapshot(spark, root), zone)
    return assign_surrogate_keys(read_table(spark, root, "dim_location"), staged, "location_id", "location_sk")


def dim_location_upsert(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, zone: str = ZONE) -> DataFrame:
    staged = _staged_locations(spark, root, zone)
    return star.dim_location_upsert(read_table(spark, root, "dim_location"), staged, run_ts)


def dim_condition_upsert(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    shared_root(spark)
    staged = staging.stg_condition(snapshot(spark, root)).checkpoint()
    return star.dim_condition_upsert(read_table(spark, root, "dim_weather_condition"), staged, run_ts)


ACTIONS = ["insert", "update", "unchanged"]


def action_counts(merged: DataFrame, table: str, flag: str = "_from_source") -> DataFrame:
    """Rows per action among the merged rows whose key came from the source, zeros included, plus a total."""
    spark = merged.sparkSession
    counts = merged.where(F.col(flag)).groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    labels = spark.createDataFrame([(a, i) for i, a in enumerate(ACTIONS)], "action string, _order int")
    per_action = labels.join(F.broadcast(counts), "action", "left").select(
        "action", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "_order"
    )
    total = per_action.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("total").alias("action"), "rows", F.lit(len(ACTIONS)).alias("_order")
    )
    return per_action.unionByName(total).select(F.lit(table).alias("table_name"), "action", "rows")


def load_audit(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, zone: str = ZONE) -> DataFrame:
    staged = _staged_locations(spark, root, zone)
    merged = star.dim_location_upsert(read_table(spark, root, "dim_location"), staged, run_ts, source_flag="_from_source")
    return action_counts(merged, "dim_location")


def dim_insert_missing(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, zone: str = ZONE) -> DataFrame:
    warehouse = read_table(spark, root, "dim_location").select(*S.DIM_LOCATION_COLUMNS)
    staged_dim = dim_location_upsert(spark, root, run_ts, zone).drop("action")
    return insert_missing(warehouse, staged_dim, ["location_id"])


def weather_fact_source(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    loc, cond, cal = _dims(spark, root)
    obs = staging.stg_observation(snapshot(spark, root))
    return star.weather_fact_rows(star.weather_star_lookup(obs, loc, cond, cal), run_ts)


def fact_weather_upsert(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, source_flag: str | None = None) -> DataFrame:
    shared_root(spark)
    source = weather_fact_source(spark, root, run_ts).checkpoint()  # gives the touched days and then their rows
    return star.fact_weather_upsert(read_table(spark, root, "fact_weather_daily"), source, source_flag)


def fact_aq_upsert(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, zone: str = ZONE) -> DataFrame:
    loc, _, cal = _dims(spark, root)
    aq = staging.stg_air_quality(snapshot(spark, root), zone)
    # Two batches can report a station with the same epoch.
    shared_root(spark)
    source = star.latest_batch_per_key(
        star.air_fact_rows(star.aq_star_lookup(aq, loc, cal), run_ts), ["location_sk", "observation_time"]).checkpoint()
    return star.fact_aq_upsert(read_table(spark, root, "fact_air_quality_daily"), source)


def fact_replace_day(spark: SparkSession, root: str, run_date: dt.date = PUBLISH_DAY, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Replace one day of the weather facts with that day's upserted rows.

    Only that day is written; the other days of the returned table are read in place.
    """
    target = read_table(spark, root, "fact_weather_daily").select(*S.FACT_WEATHER_COLUMNS)
    merged = fact_weather_upsert(spark, root, run_ts).drop("action")
    day_rows = merged.where(F.col("observation_date") == F.lit(run_date))
    store = Store(spark, run_folder(spark, "fact_replace_day"))
    store.attach("fact_weather_daily", target, "observation_date")
    store.replace_days("fact_weather_daily", day_rows.checkpoint(), [run_date], "observation_date")
    return store.read("fact_weather_daily").select(*S.FACT_WEATHER_COLUMNS)


def publish_late_days(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Replace every day of the weather facts that the staged facts touch; other days are read in place."""
    target = read_table(spark, root, "fact_weather_daily").select(*S.FACT_WEATHER_COLUMNS)
    staged = fact_weather_upsert(spark, root, run_ts, source_flag="_from_source").where("_from_source")
    store = Store(spark, run_folder(spark, "publish_late_days"))
    store.attach("fact_weather_daily", target, "observation_date")
    store.replace_days("fact_weather_daily", staged.drop("action", "_from_source"), None, "observation_date")
    return store.read("fact_weather_daily").select(*S.FACT_WEATHER_COLUMNS).drop("loaded_at")


def day_slice(spark: SparkSession, root: str, run_date: dt.date = PUBLISH_DAY) -> DataFrame:
    start, end = day_range(run_date)
    facts = read_table(spark, root, "fact_air_quality_daily")
    return facts.where((F.col("observation_time") >= start) & (F.col("observation_time") < end))


def fixed_decimals_job(spark: SparkSession, root: str) -> DataFrame:
    facts = read_table(spark, root, "fact_weather_daily").select("location_sk", "observation_time", "temp_c", "pressure_in")
    loc = read_table(spark, root, "dim_location").select("location_sk", "lat", "lon")
    return facts.join(loc, "location_sk", "inner").select(
        "location_sk", "observation_time", fixed_decimals("temp_c", 1).alias("temp_text"),
        fixed_decimals("pressure_in", 2).alias("pressure_in_text"), fixed_decimals("lat", 4).alias("lat_text"),
        fixed_decimals("lon", 4).alias("lon_text"),
    )


def copy_by_name(source: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Rows of source in the target's column order: same-named columns (exact case) cast to the
    target type, target columns missing from the source NULL, extra source columns dropped."""
    present = set(source.columns)
    return source.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target_schema.fields
    ])
