"""Monitoring reports over the feed: completeness, conflicts, duplicates, invalid values, late data
and attribute changes. Each is an aggregation that combines map-side before shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions import clean, concat_md5, digits_long, guarded_double, guarded_int, strict_small_int
from meteostar.jobs.feed import feed
from meteostar.operators.dedup import latest_per_key
from meteostar.plans import raw, staging
from meteostar.sources.csv_lines import snapshot_day
from meteostar.tables import read_table


def approx_station_count_per_day(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Distinct reporting stations per landed file, estimated with HyperLogLog++ (relative error rsd)."""
    return feed(spark, root).groupBy("file_name").agg(
        F.approx_count_distinct(clean("location_name"), rsd).cast("double").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def condition_text_conflicts(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root).select(
        clean("execution_id").alias("execution_id"), clean("condition_code").alias("condition_code"),
        clean("condition_text").alias("text"),
    ).where(F.col("condition_code").isNotNull())
    grouped = f.groupBy("execution_id", "condition_code").agg(
        F.sort_array(F.collect_set("text")).alias("texts"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.where(F.size("texts") >= 2)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    f = feed(spark, root)
    all_cols = [*S.SNAPSHOT_COLUMNS, "file_name"]
    rows = f.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = f.groupBy(*all_cols).agg(F.lit(1).alias("_x")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    keyed = f.select("file_name", clean("location_name").alias("_n"), clean("last_updated").alias("_u"),
                     clean("execution_id").alias("_b"))
    keys = keyed.groupBy("file_name", "_n", "_u").agg(F.count_distinct("_b").alias("_batches")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_batches") >= 2).cast("bigint").alias("multi_batch_keys")
    )
    return rows.join(distinct_rows, "file_name").join(keys, "file_name").select(
        "file_name", "rows", "distinct_rows", "keys", "multi_batch_keys"
    )


def _rules():
    """(column, invalid expression on the clean value) for every guarded column."""
    rules = [(src, guarded_double(clean(src)).isNull()) for src, _ in S.GUARDED_MEASURES]
    rules.append(("wind_degree", guarded_int(clean("wind_degree")).isNull()))
    rules.append(("localtime_epoch", digits_long(clean("localtime_epoch")).isNull()))
    for c in ("humidity", "cloud"):
        rules.append((c, ~strict_small_int(clean(c))[1]))
    rules.append(("is_day", ~clean("is_day").isin("0", "1")))
    rules.append(("last_updated", F.length(clean("last_updated")) < 10))
    return rules


def invalid_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file and guarded column in the file's layout: values present and values the typing rejects.

    One aggregation per file computes every column's counts; the small result is then unpivoted.
    A column belongs to a file's layout when any of its stored values is non-NULL.
    """
    f = feed(spark, root)
    aggs = []
    for i, (c, bad) in enumerate(_rules()):
        present = clean(c).isNotNull()
        aggs += [
            F.count_if(F.col(c).isNotNull()).alias(f"s{i}"), F.count_if(present).alias(f"p{i}"),
            F.count_if(present & bad).alias(f"x{i}"),
        ]
    per_file = f.groupBy("file_name").agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("stored"), F.col(f"p{i}").alias("present"),
                 F.col(f"x{i}").alias("invalid"))
        for i, (c, _) in enumerate(_rules())
    ])).alias("cell")
    return per_file.select("file_name", cells).where(F.col("cell.stored") > 0).select(
        "file_name", "cell.column_name", F.col("cell.present").cast("bigint").alias("present"),
        F.col("cell.invalid").cast("bigint").alias("invalid"),
    )


def late_observations_unpublished(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day, staged observations (each day staged alone) that belong to other days."""
    f = feed(spark, root)
    snap = raw.clean_snapshot(f).withColumn("file_date", snapshot_day("file_name"))
    staged = staging.accepted(staging.stg_observation_all(snap, per=["file_date"]))
    late = staged.where(~F.col("observation_date").eqNullSafe(F.col("file_date")))
    return late.groupBy("file_date", "observation_date").agg(F.count(F.lit(1)).alias("rows"))


def location_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per station, its first batch and every batch whose descriptive attributes changed."""
    loc = raw.raw_location(raw.clean_snapshot(feed(spark, root)), with_text=True)
    per_batch = latest_per_key(loc, ["name", "batch_id"], staging.location_order()).select(
        F.col("name").alias("location_name"), "batch_id",
        concat_md5("region", "country", "lat_text", "lon_text").alias("attr_hash"),
    )
    w = Window.partitionBy("location_name").orderBy(F.col("batch_id").asc_nulls_last())
    with_prev = per_batch.withColumns({
        "previous_batch_id": F.lag("batch_id").over(w), "previous_hash": F.lag("attr_hash").over(w),
        "_first": F.row_number().over(w) == 1,
    })
    return with_prev.where(F.col("_first") | ~F.col("attr_hash").eqNullSafe(F.col("previous_hash"))).select(
        "location_name", "batch_id", "attr_hash", "previous_batch_id", "previous_hash"
    )


def rejected_key_report(spark: SparkSession, root: str, zone: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """Staged keys that typing rejects, per staging table, batch and reason.

    Observation keys fail on a humidity or cloud that is not a small integer, air-quality keys on a
    pollutant or index that is not a number; such keys stay out of the staging tables and the facts.
    """
    snap = raw.clean_snapshot(feed(spark, root))
    obs = staging.rejected(staging.stg_observation_all(snap)).select(
        F.lit("stg_weather_observation").alias("table_name"), "batch_id", "reject_reason")
    aq = staging.rejected(staging.stg_air_quality_all(snap, zone)).select(
        F.lit("stg_air_quality").alias("table_name"), "batch_id", "reject_reason")
    return obs.unionByName(aq).groupBy("table_name", "batch_id", F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("keys"))


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken run of landed days on which a catalogued station is missing from the day's file.

    Landed days are numbered; a run lies between two numbers on which the station was seen, with one
    before the first day and one after the last as bounds, so that stations and days are never paired.
    """
    f = feed(spark, root).select(snapshot_day("file_name").alias("day"), clean("location_code").alias("location_code"))
    days = f.agg(F.sort_array(F.collect_set("day")).alias("days")).scalar()  # one entry per calendar day at most
    stations = read_table(spark, root, "location_catalogue").select(clean("code").alias("location_code")).where(
        "location_code is not null").distinct()
    seen = f.where("day is not null").distinct().join(stations, "location_code", "left_semi").select(
        "location_code", F.array_position(days, F.col("day")).alias("nth"))
    bounded = seen.unionByName(stations.select("location_code", F.lit(0).cast("bigint").alias("nth")))
    following = F.lead("nth").over(Window.partitionBy("location_code").orderBy("nth"))
    gaps = bounded.withColumn("days_landed", days).withColumn(
        "next", F.coalesce(following, F.size("days_landed") + F.lit(1).cast("bigint"))).where("next - nth > 1")
    return gaps.select(
        "location_code", F.expr("days_landed[int(nth)]").alias("first_day"), F.expr("days_landed[int(next) - 2]").alias("last_day"),
        (F.col("next") - F.col("nth") - 1).alias("days"), (F.col("next") > F.size("days_landed")).alias("ongoing"))
