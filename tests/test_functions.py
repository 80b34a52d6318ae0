"""Typing, cleaning, hashing and formatting rules on small made-up values, odd ones included."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from meteostar.functions.temporal import wall_time
from meteostar.functions import (
    absolute_url, clean, concat_md5, digits_long, epoch_or_sentinel, epoch_to_wallclock, fixed_decimals,
    flag_to_boolean, guarded_double, guarded_int, lenient_integer, plain_decimal, sentinel_time, strict_small_int,
)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_clean_trims_controls_and_blanks(spark):
    got = [r[0] for r in one_col(spark, ["", "  ", "\t", " a b ", "\x00x\x1f", None]).select(clean("v")).collect()]
    assert got == [None, None, None, "a b", "x", None]


def test_guarded_double(spark):
    vals = ["-3.5", "+2", ".5", "5.", "1e3", "NaN", "1,5", "N/A", "12.3.4", "3.5\n"]
    got = [r[0] for r in one_col(spark, vals).select(guarded_double("v")).collect()]
    assert got == [-3.5, 2.0, 0.5, None, None, None, None, None, None, None]


def test_guarded_integers(spark):
    got = [r[0] for r in one_col(spark, ["21.0", "+90", "-15", "99999999999"]).select(guarded_int("v")).collect()]
    assert got == [None, 90, -15, None]
    got = [r[0] for r in one_col(spark, ["-1", "1.76e9", "1762000000"]).select(digits_long("v")).collect()]
    assert got == [None, None, 1762000000]


def test_lenient_integer_defaults_missing_to_zero(spark):
    got = [r[0] for r in one_col(spark, [None, "abc", "-1", "7"]).select(lenient_integer("v")).collect()]
    assert got == [0, None, -1, 7]


def test_strict_small_int_flags_bad_values(spark):
    value, ok = strict_small_int("v")
    got = [(r[0], r[1]) for r in one_col(spark, ["abc", "40000", "55.5", None, "42"]).select(value, ok).collect()]
    assert got == [(None, False), (None, False), (None, False), (None, True), (42, True)]


def test_flag_to_boolean(spark):
    got = [r[0] for r in one_col(spark, ["1", "0", "2", "true", None]).select(flag_to_boolean("v")).collect()]
    assert got == [True, False, None, None, None]


def test_sentinel_time(spark):
    got = [r[0] for r in one_col(spark, ["n/a", None, "2025-11-25 19:30", "2025-11-25"]).select(sentinel_time("v")).collect()]
    assert got == [dt.datetime(1900, 1, 1), None, dt.datetime(2025, 11, 25, 19, 30), dt.datetime(2025, 11, 25)]


def test_epoch_to_wallclock_is_independent_of_session_zone(spark):
    df = one_col(spark, [1764074126, None], "bigint")
    got = df.select(epoch_to_wallclock("v", "Asia/Ho_Chi_Minh"), epoch_or_sentinel("v", "UTC")).collect()
    assert got[0][0] == dt.datetime(2025, 11, 25, 19, 35, 26)
    assert got[1][0] is None and got[1][1] == dt.datetime(1900, 1, 1)


def test_concat_md5_skips_nulls_without_separator(spark):
    df = spark.createDataFrame([("a", None, "b"), ("1", "23", None), ("12", "3", None)], "a string, b string, c string")
    got = [r[0] for r in df.select(concat_md5("a", "b", "c")).collect()]
    assert got[0] == "187ef4436122d1cc2f40dc2b92f0eba0"
    assert got[1] == got[2]


def test_absolute_url(spark):
    got = [r[0] for r in one_col(spark, ["//h/x.png", "https://h/y.png", None]).select(absolute_url("v")).collect()]
    assert got == ["https://h/x.png", "https://h/y.png", None]


def exact_half_up(x: float, n: int) -> str:
    q = decimal.Decimal(x).quantize(decimal.Decimal(1).scaleb(-n), decimal.ROUND_HALF_UP, decimal.Context(prec=60))
    text = format(q, "f")
    return text if text.startswith("-") or x >= 0 else "-" + text


def test_fixed_decimals_rounds_exact_value_half_away_from_zero(spark):
    random.seed(7)
    values = [100000000000000.05, 1e23, 2.0**80, 9.3e18, 4.7e18, 0.99999, -9.95, 999.99996, 900000000000000.25, -4503599627370495.5, 1e19, 0.00015, 0.00025, 10000000.35, 123456789.125, -1.5e-5, 3e20, 0.15, 0.25, 1.005, -0.04, 12.35, 1e7, 0.125, -0.05, 2.675, 1014.25, 0.0, 10.77655]
    values += [random.randint(-10 ** 7, 10 ** 7) / 10 ** random.randint(1, 5) for _ in range(2000)]
    df = one_col(spark, values, "double")
    rows = df.select("v", *[fixed_decimals("v", n).alias(f"f{n}") for n in (1, 2, 4)]).collect()
    for r in rows:
        for n in (1, 2, 4):
            assert r[f"f{n}"] == exact_half_up(r.v, n), (r.v, n)
    assert df.select(fixed_decimals(F.lit(None).cast("double"), 1)).first()[0] is None


def test_fixed_decimals_on_decimal_ties(spark):
    random.seed(11)
    values = []
    for n in (1, 2, 4):
        for _ in range(700):
            m = random.randint(-10 ** 6, 10 ** 6)
            values.append(((10 * m + 5) / 10 ** (n + 1), n))
    df = spark.createDataFrame(values, "v double, n int")
    for n in (1, 2, 4):
        rows = df.where(F.col("n") == n).select("v", fixed_decimals("v", n).alias("f")).collect()
        for r in rows:
            assert r.f == exact_half_up(r.v, n), (r.v, n)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Ho_Chi_Minh"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.createDataFrame([(1764000000, "2025-03-09 02:30")], "epoch bigint, text string").select(
            epoch_to_wallclock("epoch", "Asia/Ho_Chi_Minh").cast("string"), sentinel_time("text").cast("string"),
            wall_time(dt.datetime(2025, 3, 9, 2, 30)).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2025-11-24 23:00:00", "2025-03-09 02:30:00", "2025-03-09 02:30:00")


def test_plain_decimal_has_no_exponent(spark):
    values = [0.0005, 0.002, 10.0, -10.5, 1e7, 1.0e-7, 100.25, 0.0, None]
    got = [r[0] for r in one_col(spark, values, "double").select(plain_decimal("v")).collect()]
    assert got == ["0.0005", "0.002", "10", "-10.5", "10000000", "0.0000001", "100.25", "0", None]
