"""Which row of a station is staged when several of one batch differ, on made-up rows."""

from meteostar.plans import raw, staging


def staged(spark, rows):
    snap = raw.clean_snapshot(spark.createDataFrame([("E1", "Hue", *r) for r in rows], "execution_id string, location_name string, lat string, lon string"))
    return staging.stg_location(snap, "UTC").first()


def test_numbers_compare_in_plain_decimal_notation(spark):
    assert staged(spark, [("0.002", "1"), ("0.0005", "1")])["lat"] == 0.0005


def test_equal_numbers_are_told_apart_by_their_text(spark):
    rows = [("10.50", "1"), ("10.5", "1")]
    assert staged(spark, rows)["hash_key"] == staged(spark, rows[::-1])["hash_key"]
