"""The table store: versions, and day replacement that can leave a day empty."""

import datetime as dt
import tempfile

from meteostar.store import Store

DDL = "observation_date date, v int"


def test_versions_and_day_replacement(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    d1, d2, d3 = dt.date(2025, 11, 24), dt.date(2025, 11, 25), dt.date(2025, 11, 26)
    first = spark.createDataFrame([(d1, 1), (d2, 2), (d2, 3)], DDL)
    assert store.write("facts", first, partition_by="observation_date") == 3
    fresh = spark.createDataFrame([(d2, 9), (d3, 7)], DDL).checkpoint()
    store.replace_days("facts", fresh.where("v = 9"), [d2], "observation_date")
    rows = sorted((r.observation_date, r.v) for r in store.read("facts").collect())
    assert rows == [(d1, 1), (d2, 9)]
    store.replace_days("facts", fresh.where("v < 0"), [d1], "observation_date")
    rows = sorted((r.observation_date, r.v) for r in store.read("facts").collect())
    assert rows == [(d2, 9)]
    assert store.write("facts", first, partition_by="observation_date") == 3
    assert store.path("facts").endswith("v000002")


def test_attached_table_is_read_in_place(spark, tmp_path):
    given = spark.createDataFrame([(1, dt.date(2025, 11, 1)), (2, dt.date(2025, 11, 2)), (3, dt.date(2025, 11, 3))], "n int, day date")
    store = Store(spark, str(tmp_path / "attached"))
    store.attach("facts", given, "day")
    store.attach("names", given)
    assert store.read("facts").count() == 3
    store.replace_days("facts", given.where("n = 2").selectExpr("n + 20 as n", "day"), [dt.date(2025, 11, 2), dt.date(2025, 11, 3)], "day")
    assert {r["n"] for r in store.read("facts").collect()} == {1, 22}
    store.append("names", given.where("n = 1"))
    assert sorted(r["n"] for r in store.read("names").collect()) == [1, 1, 2, 3]
