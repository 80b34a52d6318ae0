"""Plan shape: no cartesian products or Python UDFs; dedup combines per map task before shuffling."""

import pytest

from meteostar.jobs import feed, reports, star
from meteostar.plans import staging


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feed.weather_fact_view, feed.stg_observation, feed.stg_air_quality,
                                 star.fact_weather_upsert, star.dim_location_upsert, reports.invalid_value_profile])
def test_no_cartesian_or_python(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_latest_per_key_limits_before_the_shuffle(spark, data_dir):
    text = plan_text(staging.stg_observation(feed.snapshot(spark, f"{data_dir}/sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(feed.guarded_double_job(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<temp_c:string,pm2_5:string>" in text
