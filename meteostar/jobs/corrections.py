"""Jobs that correct what earlier loads stored: wrong attributes, lost air readings and bad batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions import parse_minute_time
from meteostar.functions.temporal import sentinel_time, wall_time
from meteostar.jobs.feed import RUN_TS, ZONE, snapshot
from meteostar.jobs.runs import deployment, rebuilt
from meteostar.plans import runs, staging, star
from meteostar.store import Store
from meteostar.tables import read_table
from meteostar.workspace import run_folder

BAD_BATCH = "EXT_20251129_001"


def repair_location_dimension(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Time zones and countries of the location dimension as the latest snapshot rows have them.

    The upsert never touches either, so values that an old loader got wrong stay for good. The mended dimension is
    written as `dim_location`.
    """
    store = Store(spark, run_folder(spark, "repair_location_dimension"))
    mended = repaired_locations(read_table(spark, root, "dim_location"), snapshot(spark, root), run_ts).checkpoint()
    store.write("dim_location", mended.select(*S.DIM_LOCATION_COLUMNS))
    return mended.select("location_sk", "location_id", "country", "tz_id", "updated_at", "corrected")


def repaired_locations(dim: DataFrame, snap: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """dim with its time zones and countries mended, and whether a row was `corrected`.

    Each is the value of the station's latest batch that has one; without any, a country stays, and so does a time
    zone unless it is a local time.
    """
    per_batch = snap.groupBy("location_name", "execution_id").agg(F.min("tz_id").alias("tz_id"), F.min("country").alias("country"))
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("execution_id").isNull(), "execution_id", c)))[c]
    known = per_batch.groupBy(F.col("location_name").alias("location_id")).agg(
        latest("tz_id").alias("_tz_id"), latest("country").alias("_country"))
    zone = F.when(~F.col("tz_id").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"), F.col("tz_id"))
    found = dim.join(known, "location_id", "left").withColumns(
        {"_tz_id": F.coalesce("_tz_id", zone), "_country": F.coalesce("_country", "country")})
    corrected = ~(F.col("_tz_id").eqNullSafe(F.col("tz_id")) & F.col("_country").eqNullSafe(F.col("country")))
    return found.withColumn("corrected", corrected).withColumns({
        "tz_id": F.col("_tz_id"), "country": F.col("_country"),
        "updated_at": F.when(F.col("corrected"), wall_time(run_ts)).otherwise(F.col("updated_at")),
    }).drop("_tz_id", "_country")


def recover_air_history(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, zone: str = ZONE,
                        folder: str | None = None) -> DataFrame:
    """The air-quality facts added from readings whose file layout has no epoch, which no load can date.

    Only the touched days of the facts are rewritten. Readings that stay lost are written to `lost_air_readings`.
    """
    dep = deployment(spark, root, "recover_air_history", folder=folder)
    name, st = "fact_air_quality_daily", dep.staging
    facts = dep.table(st, name)
    dated = dated_readings(snapshot(spark, root), dep.table(st, "dim_location"), st.read("dim_date"), zone).checkpoint()
    st.write("lost_air_readings", dated.where("reason is not null").select("aq_id", "location_id", "batch_id", "observation_time", "reason"))
    keys = star.AIR_MERGE["keys"]
    new = dated.where("reason is null").join(facts.select(*keys), keys, "left_anti")
    new = star.air_fact_rows(star.latest_batch_per_key(new, keys, ["aq_id"]), run_ts).checkpoint()
    days = [r["date_sk"] for r in new.select("date_sk").distinct().collect()]  # no more than the calendar has
    if days:
        st.replace_days(name, facts.where(F.col("date_sk").isin(days)).unionByName(new).checkpoint(), days, runs.FACT_DAY[name])
    return new


def dated_readings(snap: DataFrame, dim_location: DataFrame, dim_date: DataFrame, zone: str) -> DataFrame:
    """Staged air readings of no known date, timed by their station's local time in that batch, else by the extract's.

    `reason` says why one still cannot become a fact: no_time, unknown_date or unknown_location.
    """
    cal = dim_date.select(F.col("full_date").alias("_date"), "date_sk")
    minute = F.when(F.length("localtime") == 16, parse_minute_time("localtime"))
    second = F.when(F.col("extract_time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                    F.col("extract_time").try_cast("timestamp_ntz"))
    times = snap.groupBy(F.col("location_name").alias("location_id"), F.col("execution_id").alias("batch_id")).agg(
        F.coalesce(F.min(minute), F.min(second)).alias("observation_time"))
    lost = staging.stg_air_quality(snap, zone).withColumn("_date", F.to_date("observation_time")).join(cal, "_date", "left_anti")
    dated = lost.drop("_date", "observation_time").join(times, ["location_id", "batch_id"], "left")
    keyed = (dated.withColumn("_date", F.to_date("observation_time")).join(cal, "_date", "left").drop("_date")
             .join(dim_location.select("location_id", "location_sk"), "location_id", "left"))
    return keyed.withColumn("reason", F.when(F.col("observation_time").isNull(), "no_time").when(
        F.col("date_sk").isNull(), "unknown_date").when(F.col("location_sk").isNull(), "unknown_location"))


def withdraw_batch(spark: SparkSession, root: str, batch: str = BAD_BATCH, run_ts: dt.datetime = RUN_TS,
                   zone: str = ZONE) -> DataFrame:
    """Rebuild the star schema from all landed rows, then take one extract batch back out; the facts that this changes."""
    return withdraw(rebuilt(spark, root, "withdraw_batch", run_ts, zone), snapshot(spark, root), batch, run_ts, zone)


def observed_on(snap: DataFrame, days: list[dt.date]) -> DataFrame:
    """The snapshot rows whose observation lies on one of the days."""
    return snap.where(F.to_date(sentinel_time("last_updated")).isin(days))


def withdraw(dep: runs.Deployment, snap: DataFrame, batch: str, run_ts: dt.datetime, zone: str) -> DataFrame:
    """Replace each fact of the batch by what the other batches say for its station and time, or remove it.

    Only the days that hold such facts are rewritten, and the withdrawal is logged as a run of the process WDR_yyyyMMdd.
    Withdrawing a batch again changes nothing.
    """
    st, rest = dep.staging, snap.where(~F.col("execution_id").eqNullSafe(F.lit(batch)))
    loc, cond, cal = dep.table(st, "dim_location"), dep.table(st, "dim_weather_condition"), st.read("dim_date")
    of_batch = F.col("batch_id").eqNullSafe(F.lit(batch))
    # Of the other batches' observations only those of the days that the batch has facts on can replace any.
    weather = dep.table(st, "fact_weather_daily").where(of_batch).select(F.to_date("observation_time").alias("day"))
    weather_days = [r["day"] for r in weather.distinct().collect()]  # no more than the calendar has
    told = {
        "fact_weather_daily": (star.weather_star_lookup(staging.stg_observation(observed_on(rest, weather_days)), loc, cond, cal), "observation_id", star.weather_fact_rows),
        "fact_air_quality_daily": (star.aq_star_lookup(staging.stg_air_quality(rest, zone), loc, cal), "aq_id", star.air_fact_rows),
    }

    def replaced(name: str) -> DataFrame:
        source, tie, as_facts = told[name]
        keys, facts, day = star.WEATHER_MERGE["keys"], dep.table(st, name), runs.FACT_DAY[name]
        affected = facts.where(of_batch).select(*keys, F.col(day).alias("_day"))
        own = as_facts(star.latest_batch_per_key(source.join(affected, keys, "left_semi"), keys, [tie]), run_ts)
        found = affected.join(own.select(*keys, F.struct(*own.columns).alias("now")), keys, "left").checkpoint()
        days = [r["_day"] for r in found.select("_day").distinct().collect()]  # no more than the calendar has
        if days:
            kept = facts.where(F.col(day).isin(days) & ~of_batch)
            st.replace_days(name, kept.unionByName(found.where("now is not null").select("now.*")).checkpoint(), days, day)
        return found

    changed = runs.concurrently({name: (lambda n=name: replaced(n)) for name in told})
    none = F.lit(None).cast("double")

    def report(kind: str, found: DataFrame, temperature, particles) -> DataFrame:
        return found.select(
            F.lit(kind).alias("kind"), "location_sk", "observation_time",
            F.when(F.col("now").isNull(), "removed").otherwise("replaced").alias("action"),
            F.col("now.batch_id").alias("new_batch_id"), temperature.alias("temp_c"), particles.alias("pm2_5"))

    out = report("weather", changed["fact_weather_daily"], F.col("now.temp_c"), none).unionByName(
        report("air", changed["fact_air_quality_daily"], none, F.col("now.pm2_5")))
    dep.record([("WDR", run_ts.date(), out.count())], run_ts)
    return out
