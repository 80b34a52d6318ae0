"""Jobs compared with DuckDB statements of the same rules, on the small and the dirty tables."""

import pytest

from meteostar.jobs import feed, ledger, reports, statements as Q
from tests.compare import diff, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_keys_are_the_staged_keys_left_out(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    clean = "nullif(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"
    obs_keys = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT {clean.format(c='location_name')}, "
                       f"{clean.format(c='last_updated')} FROM feed_rows)").fetchall()[0][0]
    aq_keys = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT {clean.format(c='location_name')} AS n, "
                      f"{clean.format(c='execution_id')} AS b FROM feed_rows) WHERE n IS NOT NULL AND b IS NOT NULL"
                      ).fetchall()[0][0]
    obs_ok = con.sql(f"SELECT count(*) FROM ({Q.STG_OBSERVATION_SQL})").fetchall()[0][0]
    aq_ok = con.sql(f"SELECT count(*) FROM ({Q.STG_AIR_QUALITY_SQL})").fetchall()[0][0]
    report = {r["table_name"]: r["keys"] for r in
              reports.rejected_key_report(spark, root).groupBy("table_name").agg({"keys": "sum"})
              .withColumnRenamed("sum(keys)", "keys").collect()}
    assert report.get("stg_weather_observation", 0) == obs_keys - obs_ok
    assert report.get("stg_air_quality", 0) == aq_keys - aq_ok
