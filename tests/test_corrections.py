import datetime as dt

from meteostar.jobs import corrections
from meteostar.jobs.feed import  snapshot

FACTS = {"weather": "fact_weather_daily", "air": "fact_air_quality_daily"}


def test_recovered_readings_are_added_once(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.01", f"{tmp_path}/deployment"
    added = corrections.recover_air_history(spark, root, folder=folder).count()
    assert added > 0 and corrections.recover_air_history(spark, root, folder=folder).count() == 0


def test_only_observations_of_the_given_days_are_staged_again(spark):
    rows = spark.createDataFrame([("2025-11-29 20:00",), ("2025-11-28 23:59",), ("soon",), (None,)], "last_updated string")
    found = lambda *days: {r[0] for r in corrections.observed_on(rows, list(days)).collect()}
    assert found(dt.date(2025, 11, 29)) == {"2025-11-29 20:00"}
    assert found(dt.date(1900, 1, 1), dt.date(2025, 11, 28)) == {"soon", "2025-11-28 23:59"}
    assert found() == set()
