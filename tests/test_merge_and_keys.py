"""Upserts, insert-missing, day replacement and surrogate keys on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from meteostar.operators.keys import assign_surrogate_keys, rank_keys
from meteostar.operators.merge import insert_missing, upsert

T_DDL = "k string, temp double, humidity int, note string"


def merge(spark, target, source):
    t = spark.createDataFrame(target, T_DDL)
    s = spark.createDataFrame(source, T_DDL)
    return upsert(t, s, keys=["k"], watch=["temp"], update=["temp", "humidity"])


def by_key(df):
    return {r["k"]: r.asDict() for r in df.collect()}


def test_upsert_labels_and_watch_rules(spark):
    out = by_key(merge(spark,
                       [("a", 1.0, 10, "t"), ("b", None, 20, "t"), ("c", 3.0, 30, "t"), ("d", 4.0, 40, "t")],
                       [("a", 1.0, 99, "s"), ("b", 20.0, 21, "s"), ("e", 5.0, 50, "s"), ("c", 3.5, 31, "s")]))
    # Only humidity changed: unchanged. NULL to 20 is a change. New key inserted. Target-only kept.
    assert out["a"]["action"] == "unchanged" and out["a"]["humidity"] == 10
    assert out["b"]["action"] == "update" and out["b"]["temp"] == 20.0 and out["b"]["note"] == "t"
    assert out["c"]["action"] == "update" and out["c"]["humidity"] == 31
    assert out["e"]["action"] == "insert" and out["e"]["note"] == "s"
    assert out["d"]["action"] == "unchanged"
    assert len(out) == 5


def test_upsert_rerun_changes_nothing(spark):
    first = merge(spark, [("a", 1.0, 1, "t")], [("a", 2.0, 2, "s"), ("b", 3.0, 3, "s")]).drop("action")
    again = upsert(first, spark.createDataFrame([("a", 2.0, 2, "s"), ("b", 3.0, 3, "s")], T_DDL),
                   keys=["k"], watch=["temp"], update=["temp", "humidity"])
    assert {r["action"] for r in again.collect()} == {"unchanged"}
    assert sorted(map(tuple, again.drop("action").collect())) == sorted(map(tuple, first.collect()))


def test_upsert_rejects_repeated_source_keys(spark):
    import pytest

    with pytest.raises(Exception, match="repeated key"):
        merge(spark, [], [("a", 1.0, 1, "s"), ("a", 2.0, 2, "s")]).collect()
    with pytest.raises(Exception, match="repeated key"):
        merge(spark, [], [("a", 1.0, 1, "s"), ("a", 2.0, 2, "s")]).count()


def test_a_null_key_is_inserted_once(spark):
    source = spark.createDataFrame([(None, 1.0, 1, "s"), ("a", 1.0, 1, "s")], T_DDL)
    rule = {"keys": ["k"], "watch": ["temp"], "update": ["temp"], "null_keys": True}
    first = upsert(spark.createDataFrame([], T_DDL), source, **rule)
    again = upsert(first.drop("action"), source, **rule).collect()
    assert len(again) == 2 and {r["action"] for r in again} == {"unchanged"}


def test_insert_missing_keeps_existing_members(spark):
    t = spark.createDataFrame([("a", 1.0, 1, "old")], T_DDL)
    s = spark.createDataFrame([("a", 9.0, 9, "new"), ("b", 2.0, 2, "new")], T_DDL)
    out = by_key(insert_missing(t, s, ["k"]))
    assert out["a"]["note"] == "old" and not out["a"]["inserted"]
    assert out["b"]["inserted"]



def test_rank_keys_matches_sorted_order_on_any_partitioning(spark):
    # Made-up station names for the test, with accents, case and a trailing space.
    names = ["Huế", "Hue", "Ắ", "a", "Z", "hà nội", "Hà Nội", "Trạm Trung Tâm", "Trạm Trung Tâm "] + [f"s{i:04d}" for i in range(300)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for parts in (1, 3, 16):
        got = {r["name"]: r["rank"] for r in rank_keys(df, "name", partitions=parts).collect()}
        expected = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
        assert got == expected


def test_surrogate_keys_keep_existing_and_follow_max(spark):
    existing = spark.createDataFrame([("b", 7), ("a", 2)], "location_id string, location_sk bigint")
    names = spark.createDataFrame([("c",), ("a",), ("d",), ("c",)], "location_id string")
    got = {r["location_id"]: (r["location_sk"], r["is_new"]) for r in
           assign_surrogate_keys(existing, names, "location_id", "location_sk").collect()}
    assert got == {"a": (2, False), "b": (7, False), "c": (8, True), "d": (9, True)}
    again = assign_surrogate_keys(spark.createDataFrame([(k, v[0]) for k, v in got.items()], "location_id string, location_sk bigint"),
                                  names, "location_id", "location_sk")
    assert {r["location_id"]: r["location_sk"] for r in again.collect()} == {k: v[0] for k, v in got.items()}


def test_ranks_are_distinct_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        names = spark.range(0, 400_000, 1, 16).select(F.md5(F.col("id").cast("string")).alias("name"))
        low, high, n = rank_keys(names, "name").agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (low, high, n) == (1, 400_000, 400_000)


def test_each_day_of_a_replay_is_a_filter_of_its_states(spark):
    from meteostar.operators.merge import replay, state_on

    target = spark.createDataFrame([("a", 1, "first")], "k string, v int, note string")
    source = spark.createDataFrame([("a", 1, "same", 1), ("a", 2, "later", 2), ("b", 5, "new", 2), ("b", 6, "newer", 3)],
                                   "k string, v int, note string, day int")
    states = replay(target, source, ["k"], "day", ["v"], ["v"]).localCheckpoint()
    on = lambda day: {tuple(r) for r in state_on(states, "day", day).select("k", "v", "note").collect()}
    assert on(F.lit(1)) == {("a", 1, "first")}
    assert on(F.lit(2)) == {("a", 2, "first"), ("b", 5, "new")}
    assert on(F.lit(3)) == on(None) == {("a", 2, "first"), ("b", 6, "new")}
    assert "Aggregate" not in state_on(states, "day", F.lit(2))._jdf.queryExecution().optimizedPlan().toString()
