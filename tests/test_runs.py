"""Stage runs: gated reruns, resuming a stopped backfill, and transform reruns that change nothing."""

from collections import Counter

import pytest
from meteostar.plans import raw, runs, staging
from meteostar.sources.snapshot_csv import write_daily_csv


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rows_with_values_that_cannot_be_typed(spark):
    # Snapshot values made up for the test.
    bad = [{"humidity": "81.5"}, {"cloud": "99999"}, {"co": "n/a"}, {"aqi_us": "1.0"}, {"condition_code": "x"},
           {"last_updated": "2025-13-01 10:00"}, {"last_updated": "2025-11-25 10:00:01"}]
    fine = [{}, {"humidity": " +81 "}, {"co": "1e3"}, {"last_updated": "10:00"}, {"last_updated": "2025-11-25"}]
    columns = ["humidity", "cloud", "co", "aqi_us", "condition_code", "last_updated", "file_name"]
    rows = [tuple({**r, "file_name": name}.get(c) for c in columns) for name, own in (("bad", bad), ("fine", fine)) for r in own]
    snap = raw.clean_snapshot(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert {r["file_name"]: r["bad_rows"] for r in runs.untyped_rows(snap, "file_name").collect()} == {"bad": len(bad), "fine": 0}
