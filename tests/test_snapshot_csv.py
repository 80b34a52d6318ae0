"""Daily CSV files hold what was written, exactly."""

import os
from collections import Counter

import pytest

from meteostar import schemas as S
from meteostar.sources.snapshot_csv import read_daily_csv, write_daily_csv
from meteostar.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_read_back_exactly_and_are_replaced_by_day(spark, data_dir, tmp_path, folder):
    feed = read_table(spark, f"{data_dir}/{folder}", "feed_rows").select(*S.SNAPSHOT_COLUMNS, "file_name")
    out = str(tmp_path / "days")
    write_daily_csv(feed, out)
    bag = lambda df: Counter(tuple(r) for r in df.select(*feed.columns).collect())
    assert bag(read_daily_csv(spark, out)) == bag(feed)
    names = {r[0] for r in feed.select("file_name").distinct().collect()}
    assert {n for n in os.listdir(out) if n.endswith(".csv")} == names and all(os.path.isfile(f"{out}/{n}") for n in names)
    day = min(names)
    write_daily_csv(feed.where(feed.file_name == day).limit(1), out)
    assert read_daily_csv(spark, out).count() == feed.where(feed.file_name != day).count() + 1
