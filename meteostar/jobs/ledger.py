"""Jobs over the run ledger tables (`process_config`, `process_log`, `run_outcomes`)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from meteostar.plans import ledger
from meteostar.store import Store
from meteostar.tables import read_table
from meteostar.workspace import run_folder

REGISTRY_FIRST, REGISTRY_LAST = dt.date(2025, 11, 1), dt.date(2025, 12, 2)


def _ledger(spark: SparkSession, root: str):
    return read_table(spark, root, "process_log"), read_table(spark, root, "process_config")


def daily_success_count(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_success_count(*_ledger(spark, root))


def dated_names(spark: SparkSession, root: str) -> DataFrame:
    return ledger.dated_names(ledger.days_of(read_table(spark, root, "process_log")))


def next_run_id(spark: SparkSession, root: str, opened_at: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """Next run id per (process, day); the new runs are opened as running in a copy of the log."""
    log, config = _ledger(spark, root)
    ids = ledger.next_run_ids(log, config)
    store = Store(spark, run_folder(spark, "next_run_id"))
    store.write("process_log", log.unionByName(ledger.open_runs(ids, opened_at)))
    return ids


def registry_get_or_create(spark: SparkSession, root: str, first: dt.date = REGISTRY_FIRST,
                           last: dt.date = REGISTRY_LAST) -> DataFrame:
    requests = ledger.daily_requests(first, last, spark)
    config = read_table(spark, root, "process_config")
    resolved = ledger.get_or_create(requests, config)
    store = Store(spark, run_folder(spark, "registry"))
    store.write("process_config", config.unionByName(ledger.registry_entries(resolved).select(*config.columns)))
    return resolved


def run_status_merge(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with outcomes applied, written with the outcomes whose run id is unknown."""
    log, outcomes = read_table(spark, root, "process_log"), read_table(spark, root, "run_outcomes")
    merged = ledger.apply_outcomes(log, outcomes)
    store = Store(spark, run_folder(spark, "run_status"))
    store.write("process_log", merged.drop("applied"))
    store.write("unknown_outcomes", ledger.unknown_outcomes(log, outcomes))
    return merged


def stage_day_status_report(spark: SparkSession, root: str) -> DataFrame:
    return ledger.stage_day_status(*_ledger(spark, root))


def success_gate(spark: SparkSession, root: str) -> DataFrame:
    return ledger.success_gate(*_ledger(spark, root))
