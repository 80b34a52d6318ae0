"""The daily stages run against stored tables: raw load, transform to the star, publish.

A deployment is a folder with three stores: `staging` (raw, staging, dimension and fact tables),
`warehouse` (published dimensions and facts) and `ledger` (process registry and run log). Every stage
opens a run in the ledger, is skipped when its (stage, day) already succeeded, and records success
with true row counts or failure with the error. Stages are idempotent: rerunning one rewrites the same
table versions or day partitions.

The Spark driver only orchestrates: it reads small ledger answers (one id, one flag) and the bounded list of
days; all row work runs as Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteostar import schemas as S
from meteostar.functions import parse_minute_time, strict_float, strict_int, strict_small_int
from meteostar.functions.temporal import wall_time
from meteostar.operators.merge import insert_missing, replay, state_on
from meteostar.plans import ledger, raw, staging, star
from meteostar.store import Store
from meteostar.workspace import shared_root

FACT_DAY = {"fact_weather_daily": "observation_date", "fact_air_quality_daily": "date_sk"}
CONCURRENT_ACTIONS = 4
STAGE_TYPES = dict(zip(S.STAGES, ["extract", "load_staging", "transform", "load_warehouse"]))


@dataclass
class Deployment:
    spark: SparkSession
    folder: str

    def __post_init__(self):
        self.staging = Store(self.spark, f"{self.folder}/staging")
        self.warehouse = Store(self.spark, f"{self.folder}/warehouse")
        self.ledger = Store(self.spark, f"{self.folder}/ledger")
        self.opened: dict[str, tuple[int, dt.datetime]] = {}
        sc = self.spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(f"{shared_root(self.spark)}/checkpoints")

    # Ledger -------------------------------------------------------------------------------------
    def init_ledger(self, config: DataFrame | None = None, log: DataFrame | None = None) -> None:
        if not self.ledger.exists("process_config"):
            self.ledger.write("process_config", config if config is not None else self.spark.createDataFrame([], S.PROCESS_CONFIG_DDL))
        if not self.ledger.exists("process_log"):
            self.ledger.write("process_log", log if log is not None else self.spark.createDataFrame([], S.PROCESS_LOG_DDL))

    def succeeded(self, stage: str, day: dt.date) -> bool:
        """Whether the day's process of this stage (STAGE_yyyyMMdd) has a successful run."""
        log, config = self.ledger.read("process_log"), self.ledger.read("process_config")
        ok = log.where(F.col("status") == ledger.SUCCESS)
        names = config.where(F.col("process_name") == F.lit(f"{stage}_{day:%Y%m%d}")).select("config_process_id")
        return ok.join(names, "config_process_id", "left_semi").limit(1).count() > 0

    def open_run(self, stage: str, day: dt.date, start: dt.datetime) -> str:
        """Register the day's process name if new, then log the next run id of that day as running."""
        config = self.ledger.read("process_config")
        name = f"{stage}_{day:%Y%m%d}"
        found = config.where(F.col("process_name") == F.lit(name)).agg(
            F.min("config_process_id").alias("id"), F.max(F.lit(1)).alias("hit")
        ).first()
        config_id = found["id"]
        if config_id is None:
            config_id = (config.agg(F.max("config_process_id")).first()[0] or 0) + 1
            entry = self.spark.createDataFrame(
                [(config_id, name, STAGE_TYPES[stage], "", "", "", True)], S.PROCESS_CONFIG_DDL
            )
            self.ledger.append("process_config", entry.select(*config.columns))
        log = self.ledger.read("process_log")
        # The process is the day's own (STAGE_yyyyMMdd), so all of its runs count towards the sequence.
        todays = log.where(F.col("config_process_id") == config_id)
        seq = todays.agg(F.max(ledger.run_sequence("execution_id"))).first()[0] or 0
        run_id = f"{stage}_{day:%Y%m%d}_{seq + 1:03d}"
        opened = self.spark.createDataFrame(
            [(config_id, run_id, ledger.RUNNING, start, None, None, None, None)], S.PROCESS_LOG_DDL
        )
        self.ledger.append("process_log", opened.select(*log.columns))
        self.opened[run_id] = (config_id, start)
        return run_id

    def close_run(self, run_id: str, status: str, end: dt.datetime, inserted: int, failed: int,
                  message: str | None = None) -> None:
        """Add the outcome of a run opened here as a further row of the log; nothing is rewritten."""
        config_id, start = self.opened.pop(run_id)
        row = self.spark.createDataFrame([(config_id, run_id, status, start, end, inserted, failed, message)], S.PROCESS_LOG_DDL)
        self.ledger.append("process_log", row.select(*self.ledger.read("process_log").columns))

    def run_log(self) -> DataFrame:
        """The log with each run in its latest state: `running` rows only of runs that have no outcome yet."""
        log, run = self.ledger.read("process_log"), ["config_process_id", "execution_id", "start_time"]
        over = log.where(F.col("status") != ledger.RUNNING).select(*run).distinct()
        return log.where(F.col("status") != ledger.RUNNING).unionByName(
            log.where(F.col("status") == ledger.RUNNING).join(over, run, "left_anti").select(*log.columns))

    def done_days(self, stage: str) -> set[dt.date]:
        """Every day whose process of this stage has a successful run (one small query)."""
        ok = self.ledger.read("process_log").where(F.col("status") == ledger.SUCCESS).select("config_process_id")
        config = self.ledger.read("process_config").where(F.col("process_name").rlike(rf"^{stage}_[0-9]{{8}}\z"))
        names = config.join(ok.distinct(), "config_process_id", "left_semi").select(
            F.to_date(F.regexp_extract("process_name", r"_([0-9]{8})\z", 1), "yyyyMMdd").alias("day")
        )
        return {r["day"] for r in names.collect() if r["day"] is not None}

    def run_stage(self, stage: str, day: dt.date, run_ts: dt.datetime, work, gated: bool = True) -> dict:
        """Run `work(run_id) -> (rows written, report)` as a recorded stage, skipped when already done.

        Callers that checked the ledger for many days at once pass gated=False.
        """
        if gated and self.succeeded(stage, day):
            return {"stage": stage, "run_date": day, "execution_id": None, "status": "skipped", "records": 0}
        run_id = self.open_run(stage, day, run_ts)
        try:
            written, report = work(run_id)
        except Exception as err:
            self.close_run(run_id, ledger.FAILED, run_ts, 0, 0, str(err))
            raise
        self.close_run(run_id, ledger.SUCCESS, run_ts, int(written), 0)
        return {"stage": stage, "run_date": day, "execution_id": run_id, "status": ledger.SUCCESS,
                "records": int(written), "report": report}

    def record(self, runs: list[tuple[str, dt.date, int]], run_ts: dt.datetime,
               errors: dict[dt.date, str] | None = None) -> list[str]:
        """Log finished runs (stage, day, records) with their next run ids, in one append; days with an error failed."""
        errors = errors or {}
        config = self.ledger.read("process_config")
        names = [(f"{stage}_{day:%Y%m%d}",) for stage, day, _ in runs]
        resolved = ledger.get_or_create(self.spark.createDataFrame(names, "process_name string"), config).checkpoint()
        self.ledger.append("process_config", ledger.registry_entries(resolved).select(*config.columns))
        log = self.ledger.read("process_log")
        used = log.groupBy("config_process_id").agg(F.max(ledger.run_sequence("execution_id")).alias("seq"))
        known = {r["process_name"]: r for r in resolved.join(used, "config_process_id", "left").collect()}
        ids = [f"{name}_{(known[name]['seq'] or 0) + 1:03d}" for (name,) in names]
        rows = [(known[name]["config_process_id"], run_id, ledger.FAILED if day in errors else ledger.SUCCESS, run_ts, run_ts,
                 int(n), 0, errors.get(day)) for (name,), run_id, (_, day, n) in zip(names, ids, runs)]
        self.ledger.append("process_log", self.spark.createDataFrame(rows, S.PROCESS_LOG_DDL).select(*log.columns))
        return ids

    # Tables -------------------------------------------------------------------------------------
    def table(self, store: Store, name: str) -> DataFrame:
        columns = {"fact_weather_daily": S.FACT_WEATHER_COLUMNS, "fact_air_quality_daily": S.FACT_AIR_COLUMNS,
                   "dim_location": S.DIM_LOCATION_COLUMNS, "dim_weather_condition": S.DIM_CONDITION_COLUMNS}
        df = store.read(name)
        return df.select(*columns[name]) if name in columns else df


# Stages ---------------------------------------------------------------------------------------

def concurrently(tasks: dict[str, callable]) -> dict:
    """Run independent Spark actions from a few Spark driver threads at once; results by name.

    The actions write different tables, so they can share the cluster; the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_ACTIONS, len(tasks)) or 1) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_raw(dep: Deployment, day_rows: DataFrame, run_id: str) -> DataFrame:
    """Replace the four raw tables with one day's snapshot rows; return rows written per table."""
    snap = raw.clean_snapshot(day_rows)
    tables = raw.raw_tables(snap, run_id)
    written = concurrently({name: (lambda n=name, t=table: dep.staging.write(n, t)) for name, table in tables.items()})
    counts = [(name, written[name]) for name in tables]
    return dep.spark.createDataFrame(counts, "table_name string, rows_written bigint")


def staged_raw(dep: Deployment, zone: str) -> dict[str, DataFrame]:
    """The staging tables of the current raw layer."""
    return staging.from_raw({name: dep.staging.read(name) for name in raw.RAW_TABLES}, zone)


COUNTED = ["rows_inserted", "rows_updated", "rows_unchanged", "rows_dropped"]


def _outcomes() -> list[Column]:
    """Rows that came from the source, by what became of them."""
    return [F.count_if(F.col("_from_source") & (F.col("action") == action)).alias(name)
            for name, action in zip(COUNTED, ["insert", "update", "unchanged"])]


def transform(dep: Deployment, staged: dict[str, DataFrame], run_ts: dt.datetime, latest_batch_wins: bool = False) -> DataFrame:
    """Staging tables (staged_raw, staging.from_snapshot) are stored, then merged into both dimensions, then into both facts.

    Each staging table is computed by its one write; those of observations and air quality have a partition `rejected` for
    keys that typing rejects, which go no further. Facts resolve keys against the dimensions just written. Only
    the days the staged facts touch are merged and rewritten. With latest_batch_wins, repeated weather keys from several
    batches keep the greatest batch_id (needed when one raw layer spans many batches); otherwise they are an error.
    Returns per-table counts.
    """
    st = dep.staging

    def store(name: str) -> tuple[DataFrame, int]:
        table = staged[name]
        if "reject_reason" not in table.columns:
            return table, st.write(name, table)
        seen = Observation(f"accepted_{name}")
        checked = table.withColumn("rejected", F.col("reject_reason").isNotNull()).observe(seen, F.count_if(~F.col("rejected")).alias("rows"))
        st.write(name, checked, partition_by="rejected")
        return table, int(seen.get.get("rows", 0))

    counts = {name: (n, 0, 0, 0) for name, (_, n) in concurrently({name: (lambda n=name: store(n)) for name in staged}).items()}

    def merge_dimension(name: str, upsert: Callable, staged_name: str) -> tuple:
        seen = Observation(f"merged_{name}")
        merged = upsert(dep.table(st, name), st.read(staged_name), run_ts, source_flag="_from_source").observe(seen, *_outcomes())
        st.write(name, merged.drop("action", "_from_source"))
        return *(int(seen.get.get(c, 0)) for c in COUNTED[:3]), 0

    counts |= concurrently({
        "dim_location": lambda: merge_dimension("dim_location", star.dim_location_upsert, "stg_location"),
        "dim_weather_condition": lambda: merge_dimension("dim_weather_condition", star.dim_condition_upsert, "stg_weather_condition"),
    })

    loc, cond, cal = dep.table(st, "dim_location"), dep.table(st, "dim_weather_condition"), st.read("dim_date")
    obs, aq = (st.read(name).where("not rejected") for name in ("stg_weather_observation", "stg_air_quality"))
    keyed = {"fact_weather_daily": star.weather_fact_rows(star.weather_star_lookup(obs, loc, cond, cal), run_ts),
             "fact_air_quality_daily": star.air_fact_rows(star.aq_star_lookup(aq, loc, cal), run_ts)}

    def merge_facts(name: str, rule: dict, staged_name: str, dedup: bool) -> tuple:
        source = keyed[name].checkpoint()
        dropped = counts[staged_name][0] - source.count()
        if dedup:
            source = star.latest_batch_per_key(source, rule["keys"])
        merged, _, _ = star.merge_touched_days(dep.table(st, name), source, source_flag="_from_source", **rule)
        merged = merged.checkpoint()  # the days that it replaces are among those it was read from
        st.replace_days(name, merged.drop("action", "_from_source"), None, FACT_DAY[name])
        return *merged.agg(*_outcomes()).first(), dropped

    counts |= concurrently({
        "fact_weather_daily": lambda: merge_facts("fact_weather_daily", star.WEATHER_MERGE, "stg_weather_observation", latest_batch_wins),
        # Two batches of one day can report a station with the same epoch.
        "fact_air_quality_daily": lambda: merge_facts("fact_air_quality_daily", star.AIR_MERGE, "stg_air_quality", True),
    })
    return dep.spark.createDataFrame([(name, *own) for name, own in counts.items()],
                                     "table_name string, " + ", ".join(f"{c} bigint" for c in COUNTED))


def transform_days(dep: Deployment, snap: DataFrame, run_ts: dt.datetime, zone: str,
                   committed: Callable[[dt.date, int], None] = lambda day, written: None) -> dict[dt.date, int]:
    """Transform several days' snapshots in order, with the result of transforming them one by one.

    snap has file_date, and so have the staging tables written here. All days are staged, keyed and compared together;
    then each day's state of the dimensions and facts is written by itself, and committed(day, rows written) is called
    before the next day begins. Returns the rows staged, inserted and updated per day.
    """
    st, per = dep.staging, ["file_date"]
    staged = {
        "stg_location": staging.stg_location(snap, zone, per),
        "stg_weather_condition": staging.stg_condition(snap, per),
        "stg_weather_observation": staging.accepted(staging.stg_observation_all(snap, per)).drop("last_updated"),
        "stg_air_quality": staging.accepted(staging.stg_air_quality_all(snap, zone, per)),
    }
    concurrently({name: (lambda n=name, df=df: st.write(n, df)) for name, df in staged.items()})
    staged = {name: st.read(name) for name in staged}

    def stored(name: str, replayed: DataFrame, partition_by: str | None = None) -> tuple[DataFrame, dict]:
        """The states of a table, written once so that each day reads only its own, and how many begin per day."""
        st.write(f"{name}_states", replayed, partition_by=partition_by)
        states = st.read(f"{name}_states")
        begun = states.where("file_date is not null").groupBy("file_date").count()
        return states, {r["file_date"]: r["count"] for r in begun.collect()}

    dimensions = {
        "dim_location": ("stg_location", S.DIM_LOCATION_COLUMNS, "location_sk", star.LOCATION_MERGE),
        "dim_weather_condition": ("stg_weather_condition", S.DIM_CONDITION_COLUMNS, "condition_sk", star.CONDITION_MERGE),
    }

    def replay_dimension(name: str) -> tuple[DataFrame, dict]:
        source, columns, sk, rule = dimensions[name]
        replayed = star.replayed_dimension(dep.table(st, name), staged[source], run_ts, "file_date", columns, sk, **rule)
        return stored(name, replayed)

    merged = concurrently({name: (lambda n=name: replay_dimension(n)) for name in dimensions})
    loc, cond = (state_on(merged[name][0], "file_date") for name in dimensions)
    cal = st.read("dim_date")
    stamp = lambda keyed, columns: keyed.withColumn("loaded_at", wall_time(run_ts)).select(*columns, "file_date")
    air = stamp(star.aq_star_lookup(staged["stg_air_quality"], loc, cal), S.FACT_AIR_COLUMNS)
    facts = {
        "fact_weather_daily": (stamp(star.weather_star_lookup(staged["stg_weather_observation"], loc, cond, cal),
                                     S.FACT_WEATHER_COLUMNS), star.WEATHER_MERGE),
        "fact_air_quality_daily": (star.latest_batch_per_key(air, [*star.AIR_MERGE["keys"], "file_date"]), star.AIR_MERGE),
    }
    touched: dict[str, dict[dt.date, list]] = {name: {} for name in facts}

    def replay_facts(name: str) -> tuple[DataFrame, dict]:
        (source, rule), target, day_col = facts[name], dep.table(st, name), FACT_DAY[name]
        source = source.checkpoint()
        days = source.select("file_date", rule["day_of"](source).alias("_day"), day_col).distinct().collect()  # days by days
        if not days:
            return source, {}
        for r in days:
            touched[name].setdefault(r["file_date"], []).append(r[day_col])
        marked = dep.spark.createDataFrame([(d,) for d in {r["_day"] for r in days}], "_day date")
        old = target.withColumn("_day", rule["day_of"](target)).join(F.broadcast(marked), "_day", "left_semi").drop("_day")
        return stored(name, replay(old, source, rule["keys"], "file_date", rule["watch"], rule["update"]), day_col)

    merged |= concurrently({name: (lambda n=name: replay_facts(n)) for name in facts})

    def write_day(name: str, day: dt.date) -> None:
        states = merged[name][0]
        if name in dimensions:
            st.write(name, state_on(states, "file_date", F.lit(day)).select(*dimensions[name][1]))
        else:
            columns = S.FACT_WEATHER_COLUMNS if name == "fact_weather_daily" else S.FACT_AIR_COLUMNS
            own = states.where(F.col(FACT_DAY[name]).isin(touched[name][day]))
            st.replace_days(name, state_on(own, "file_date", F.lit(day)).select(*columns), None, FACT_DAY[name])

    per_table = [df.groupBy("file_date").count() for df in staged.values()]
    written: dict[dt.date, int] = {}
    for r in reduce(DataFrame.unionByName, per_table).collect():
        written[r["file_date"]] = written.get(r["file_date"], 0) + r["count"]
    for day in sorted(written):
        changed = [name for name in merged if merged[name][1].get(day)]
        if changed:
            concurrently({name: (lambda n=name: write_day(n, day)) for name in changed})
        written[day] += sum(merged[name][1][day] for name in changed)
        committed(day, written[day])
    return written


def untyped_rows(snap: DataFrame, by: str) -> DataFrame:
    """Per value of `by`: the rows of a clean snapshot that hold any value that cannot be typed (bad_rows).

    These are a humidity or cloud that is no small integer, a pollutant or index that is no number, a
    condition code that is no integer, and an update time of ten characters or more that is no time.
    """
    oks = [strict_small_int(c)[1] for c in ("humidity", "cloud")] + [strict_float(c)[1] for c in S.POLLUTANTS]
    oks += [strict_int(c)[1] for c in ("aqi_us", "aqi_gb", "condition_code")]
    updated = F.trim("last_updated")
    oks.append(updated.isNull() | (F.length(updated) < 10) | parse_minute_time(updated).isNotNull())
    return snap.groupBy(by).agg(F.count_if(~reduce(Column.__and__, oks)).alias("bad_rows"))


def publish(dep: Deployment, day: dt.date) -> DataFrame:
    """New dimension members to the warehouse, then one day of each fact replaced there.

    Returns rows inserted and deleted per warehouse table, counted as each table is written.
    """
    st, wh = dep.staging, dep.warehouse

    def publish_dimension(name: str, key: str) -> tuple[str, int, int]:
        source = dep.table(st, name)
        if not wh.exists(name):
            return name, wh.write(name, source), 0
        new = insert_missing(dep.table(wh, name), source, [key]).where("inserted").drop("inserted").checkpoint()
        inserted = new.count()
        if inserted:
            wh.append(name, new)
        return name, inserted, 0

    start = wall_time(dt.datetime.combine(day, dt.time()))
    end = wall_time(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    in_day = {"fact_weather_daily": F.col("observation_date") == F.lit(day),
              "fact_air_quality_daily": (F.col("observation_time") >= start) & (F.col("observation_time") < end)}

    def publish_facts(name: str) -> tuple[str, int, int]:
        fresh = dep.table(st, name).where(in_day[name]).checkpoint()
        deleted = dep.table(wh, name).where(in_day[name]).count() if wh.exists(name) else 0
        wh.replace_days(name, fresh, [day if FACT_DAY[name] == "observation_date" else int(f"{day:%Y%m%d}")], FACT_DAY[name])
        return name, fresh.count(), deleted

    counts = concurrently({
        "dim_location": lambda: publish_dimension("dim_location", "location_id"),
        "dim_weather_condition": lambda: publish_dimension("dim_weather_condition", "condition_id"),
        **{name: (lambda n=name: publish_facts(n)) for name in in_day},
    })
    return dep.spark.createDataFrame(list(counts.values()), "table_name string, rows_inserted bigint, rows_deleted bigint")
