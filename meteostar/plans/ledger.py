"""The run ledger: process registry, run log, run ids, gates and status merges.

The ledger is a table like any other, so gates and id generation are joins and aggregations over it
rather than per-run lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions.temporal import wall_time
from meteostar.operators.dedup import latest_per_key
from meteostar.operators.keys import rank_keys

SUCCESS, FAILED, RUNNING = "success", "failed", "running"
UNIX_EPOCH = dt.datetime(1970, 1, 1)


def stage_of(process_name: str | Column) -> Column:
    """The stage whose prefix (followed literally by '_') begins the name, else NULL."""
    name = F.col(process_name) if isinstance(process_name, str) else process_name
    out = F.lit(None).cast("string")
    for stage in reversed(S.STAGES):
        out = F.when(name.startswith(stage + "_"), F.lit(stage)).otherwise(out)
    return out


def stage_prefix(process_name: str | Column) -> Column:
    """The name up to the underscore before its first eight-digit date."""
    name = F.col(process_name) if isinstance(process_name, str) else process_name
    return F.regexp_extract(name, r"^(.*?)_[0-9]{8}", 1)


def run_sequence(execution_id: str | Column) -> Column:
    """The integer after the last '_' or '-' of a run id; 0 when that field is not digits."""
    eid = F.col(execution_id) if isinstance(execution_id, str) else execution_id
    last = F.regexp_extract(eid, r"([^_-]*)\z", 1)
    return F.coalesce(F.when(last.rlike(r"^[0-9]+\z"), last.try_cast("int")), F.lit(0))


def runs_with_config(log: DataFrame, config: DataFrame, distinct: bool = True) -> DataFrame:
    """Log rows joined to their registered process (unregistered ids dropped), exact repeats once."""
    rows = log.select(*log.columns).distinct() if distinct else log
    return rows.join(config.select(
        "config_process_id", "process_name", "process_type", "is_active"), "config_process_id", "inner")


def daily_success_count(log: DataFrame, config: DataFrame) -> DataFrame:
    runs = runs_with_config(log, config).where(F.col("process_type") == "extract")
    per_day = runs.groupBy(F.to_date("start_time").alias("run_date")).agg(
        F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("success_count")
    )
    return per_day.withColumn("has_success", F.col("success_count") > 0)


def days_of(log: DataFrame) -> DataFrame:
    return log.select(F.to_date("start_time").alias("run_date")).distinct()


def dated_names(days: DataFrame) -> DataFrame:
    """Per (stage, run_date): the process name stage_yyyyMMdd and the day's snapshot file name."""
    ymd = F.date_format("run_date", "yyyyMMdd")
    per_stage = days.select("run_date", F.explode(F.array(*[F.lit(s) for s in S.STAGES])).alias("stage"))
    return per_stage.select(
        "stage", "run_date", F.concat_ws("_", "stage", ymd).alias("process_name"),
        F.concat(F.lit("weatherapi_"), ymd, F.lit(".csv")).alias("file_name"),
    )


def next_run_ids(log: DataFrame, config: DataFrame) -> DataFrame:
    """Per (process, day) with runs: highest sequence + 1 and the next id PREFIX_yyyyMMdd_NNN."""
    runs = log.select("config_process_id", "execution_id", "start_time").join(
        config.select("config_process_id", "process_name"), "config_process_id", "inner"
    )
    per_day = runs.groupBy("config_process_id", F.to_date("start_time").alias("run_date")).agg(
        (F.max(run_sequence("execution_id")) + 1).alias("next_seq"),
        F.any_value("process_name").alias("process_name"),
    )
    next_id = F.concat_ws(
        "_", stage_prefix("process_name"), F.date_format("run_date", "yyyyMMdd"),
        F.format_string("%03d", F.col("next_seq")),
    )
    return per_day.select("config_process_id", "run_date", "next_seq", next_id.alias("next_execution_id"))


def open_runs(next_ids: DataFrame, start_time: dt.datetime) -> DataFrame:
    """Log rows opening the given runs as running."""
    return next_ids.select(
        "config_process_id", F.col("next_execution_id").alias("execution_id"), F.lit(RUNNING).alias("status"),
        wall_time(start_time).alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"), F.lit(None).cast("int").alias("records_inserted"),
        F.lit(None).cast("int").alias("records_failed"), F.lit(None).cast("string").alias("error_message"),
    )


def daily_requests(first: dt.date, last: dt.date, spark) -> DataFrame:
    """Process names stage_yyyyMMdd for every stage and every day from first to last."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("run_date")
    )
    return dated_names(days).select("process_name")


def get_or_create(requests: DataFrame, config: DataFrame) -> DataFrame:
    """Resolve names to registry ids: existing names keep theirs; new names get max(id) + rank by name."""
    names = requests.select("process_name").distinct()
    known = config.groupBy("process_name").agg(F.min("config_process_id").alias("config_process_id"))
    found = names.join(known, "process_name", "inner").withColumn("created", F.lit(False))
    missing = names.join(known.select("process_name"), "process_name", "left_anti")
    top = config.agg(F.max("config_process_id").alias("_max"))
    created = rank_keys(missing, "process_name", base=top, out="config_process_id").withColumn("created", F.lit(True))
    return found.unionByName(created)


def registry_entries(resolved: DataFrame, process_type: Column | None = None) -> DataFrame:
    """Registry rows for the names created by get_or_create, with attributes derived from the stage."""
    stage = stage_of("process_name")
    types = F.create_map(*[x for s, t in zip(S.STAGES, ["extract", "load_staging", "transform", "load_warehouse"])
                           for x in (F.lit(s), F.lit(t))])
    return resolved.where("created").select(
        "config_process_id", "process_name", (process_type if process_type is not None else types[stage]).alias("process_type"),
        F.lit("").alias("source_path"), F.lit("").alias("target_database"), F.lit("").alias("target_table"),
        F.lit(True).alias("is_active"),
    )


def apply_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each log row takes the chosen outcome of its execution_id (latest end_time, then smallest status)."""
    chosen = latest_per_key(
        outcomes.distinct(), ["execution_id"],
        [F.col("end_time").desc_nulls_last(), F.col("status").asc_nulls_last(),
         F.col("records_inserted").asc_nulls_last(), F.col("records_failed").asc_nulls_last(),
         F.col("error_message").asc_nulls_last()],
    )
    fields = ["status", "end_time", "records_inserted", "records_failed", "error_message"]
    src = chosen.select("execution_id", *[F.col(c).alias(f"_o_{c}") for c in fields], F.lit(True).alias("_hit"))
    joined = log.join(src, "execution_id", "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        "config_process_id", "execution_id",
        *[F.when(hit, F.col(f"_o_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
          for c in ["status", "start_time", "end_time", "records_inserted", "records_failed", "error_message"]],
        hit.alias("applied"),
    )


def unknown_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes whose execution_id matches no log row."""
    return outcomes.join(log.select("execution_id").distinct(), "execution_id", "left_anti")


def stage_day_status(log: DataFrame, config: DataFrame) -> DataFrame:
    runs = runs_with_config(log, config).withColumn("stage", stage_of("process_name")).where(F.col("stage").isNotNull())
    # Latest start first, then smallest status: the minimum of (time before epoch, status).
    latest = F.struct(
        (wall_time(UNIX_EPOCH) - F.col("start_time")).alias("t"),
        F.col("status").alias("s"),
    )
    return runs.groupBy("stage", F.to_date("start_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("succeeded"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("failed"),
        F.count_if(F.col("status") == RUNNING).cast("bigint").alias("running"),
        F.min(latest)["s"].alias("last_status"),
    )


def success_gate(log: DataFrame, config: DataFrame) -> DataFrame:
    """Every (stage, day) between the first and last logged day, with whether a successful run exists."""
    bounds = log.agg(F.min(F.to_date("start_time")).alias("lo"), F.max(F.to_date("start_time")).alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("run_date")
    ).select(F.explode(F.array(*[F.lit(s) for s in S.STAGES])).alias("stage"), "run_date")
    done = (
        runs_with_config(log.where(F.col("status") == SUCCESS), config, distinct=False)
        .select(stage_of("process_name").alias("stage"), F.to_date("start_time").alias("run_date"))
        .where(F.col("stage").isNotNull()).distinct().withColumn("done", F.lit(True))
    )
    gate = grid.join(done, ["stage", "run_date"], "left").withColumn("done", F.coalesce("done", F.lit(False)))
    return gate.withColumn("pending", ~F.col("done"))


def close_extracts(log: DataFrame, outcomes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every log row, those of extract runs closed with the outcome of their batch.

    outcomes has one row per batch: execution_id, expected, succeeded, failed, failed_codes. A run with any
    failed station has failed as a whole and wrote nothing. Rows without an outcome keep their values.
    """
    known = F.col("failed").isNotNull()
    clean_run = F.col("failed") == 0
    message = F.concat(F.lit("Extract FAILED: "), F.col("failed").cast("string"), F.lit("/"), F.col("expected").cast("string"),
                       F.lit(" locations failed. STRICT MODE requires all locations to succeed."))
    closed = {
        "status": F.when(clean_run, SUCCESS).otherwise(FAILED), "end_time": wall_time(run_ts),
        "records_inserted": F.when(clean_run, F.col("succeeded")).otherwise(0).cast("int"),
        "records_failed": F.col("failed").cast("int"), "error_message": F.when(~clean_run, message),
    }
    both = log.join(outcomes.select("execution_id", "expected", "succeeded", "failed", "failed_codes"), "execution_id", "left")
    return both.select(
        *[F.when(known, closed[c]).otherwise(F.col(c)).alias(c) if c in closed else F.col(c)
          for c in ["config_process_id", "execution_id", "status", "start_time", "end_time", "records_inserted",
                    "records_failed", "error_message"]],
        "expected", "succeeded", "failed_codes")
