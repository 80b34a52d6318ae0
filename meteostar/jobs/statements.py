"""DuckDB statements that state what some jobs return, over the same tables registered as views.

They restate each job's rules in plain SQL so the Spark jobs can be checked against an independent
engine. Helper fragments are formatted into the statements once, at import.
"""

from __future__ import annotations


def _clean(c: str) -> str:
    # Trim characters U+0000..U+0020 at both ends; empty becomes NULL.
    return f"nullif(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def _plain_decimal(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[-+]?[0-9]*\\.?[0-9]+') THEN TRY_CAST({c} AS DOUBLE) END"


def _signed(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[-+]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"


def _decimal_number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"


def _lenient(c: str, t: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 0 ELSE {_signed(c, t)} END"


BLANK_TO_NULL_SQL = f"""
SELECT humidity AS humidity_raw, {_clean('humidity')} AS humidity, country AS country_raw, {_clean('country')} AS country
FROM feed_rows
"""

GUARDED_DOUBLE_SQL = f"""
SELECT temp_c AS temp_c_raw, {_plain_decimal(_clean('temp_c'))} AS temp_c,
       pm2_5 AS pm2_5_raw, {_plain_decimal(_clean('pm2_5'))} AS pm2_5
FROM feed_rows
"""

GUARDED_INTEGER_SQL = f"""
SELECT wind_degree AS wind_degree_raw, {_signed(_clean('wind_degree'), 'INTEGER')} AS wind_deg,
       localtime_epoch AS epoch_raw,
       CASE WHEN regexp_full_match({_clean('localtime_epoch')}, '[0-9]+') THEN TRY_CAST({_clean('localtime_epoch')} AS BIGINT) END AS epoch
FROM feed_rows
"""

FLAG_TO_BOOLEAN_SQL = f"""
SELECT is_day AS is_day_raw,
       CASE WHEN {_clean('is_day')} = '1' THEN true WHEN {_clean('is_day')} = '0' THEN false END AS is_day
FROM feed_rows
"""

LENIENT_PARSE_SQL = f"""
SELECT lat AS lat_raw, {_decimal_number(_clean('lat'))} AS lat,
       localtime_epoch AS epoch_raw, {_lenient(_clean('localtime_epoch'), 'BIGINT')} AS localtime_epoch,
       is_day AS is_day_raw, {_lenient(_clean('is_day'), 'INTEGER')} AS is_day
FROM feed_rows
"""

STRICT_CAST_SQL = f"""
WITH t AS (
  SELECT humidity AS humidity_raw, cloud AS cloud_raw, {_clean('humidity')} AS h, {_clean('cloud')} AS c FROM feed_rows
), v AS (
  SELECT *, {_signed('h', 'SMALLINT')} AS hv, {_signed('c', 'SMALLINT')} AS cv FROM t
), o AS (
  SELECT *, (h IS NULL OR hv IS NOT NULL) AS h_ok, (c IS NULL OR cv IS NOT NULL) AS c_ok FROM v
)
SELECT humidity_raw, CASE WHEN h_ok AND c_ok THEN hv END AS humidity_pct,
       cloud_raw, CASE WHEN h_ok AND c_ok THEN cv END AS cloud_pct, h_ok AND c_ok AS ok,
       CASE WHEN NOT h_ok THEN 'humidity' WHEN NOT c_ok THEN 'cloud' END AS reason
FROM o
"""

BUSINESS_KEY_HASH_SQL = f"""
SELECT location_name,
       md5(concat_ws('', {_clean('location_name')}, {_clean('last_updated')})) AS observation_id,
       md5(concat_ws('', {_clean('location_name')}, {_clean('execution_id')})) AS aq_id
FROM feed_rows
"""

ABSOLUTE_URL_SQL = f"""
WITH t AS (SELECT {_clean('condition_icon')} AS condition_icon FROM feed_rows)
SELECT condition_icon, CASE WHEN starts_with(condition_icon, '//') THEN 'https:' || condition_icon ELSE condition_icon END AS icon_url
FROM t
"""

STG_CONDITION_SQL = f"""
WITH c AS (
  SELECT {_clean('condition_code')} AS code, {_clean('condition_text')} AS text,
         {_clean('condition_icon')} AS icon, {_clean('execution_id')} AS batch_id
  FROM feed_rows
), w AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY batch_id DESC NULLS FIRST, text ASC NULLS LAST,
                                                   icon ASC NULLS LAST) AS rn
  FROM c
)
SELECT code AS condition_id, TRY_CAST(code AS INTEGER) AS code, text, icon, 'pending' AS record_status,
       md5(concat_ws('', code, text, icon)) AS hash_key, 'WeatherAPI' AS source_system, batch_id
FROM w WHERE rn = 1
"""

_OBS_TEXT = [
    ("last_updated", "last_updated"), ("temp_c", "temp_c"), ("temp_f", "temp_f"), ("feels_like_c", "feelslike_c"),
    ("feels_like_f", "feelslike_f"), ("humidity", "humidity"), ("cloud", "cloud"), ("vis_km", "vis_km"),
    ("vis_miles", "vis_miles"), ("uv", "uv"), ("gust_mph", "gust_mph"), ("gust_kph", "gust_kph"),
    ("wind_mph", "wind_mph"), ("wind_kph", "wind_kph"), ("wind_degree", "wind_degree"), ("wind_dir", "wind_dir"),
    ("pressure_mb", "pressure_mb"), ("pressure_in", "pressure_in"), ("precip_mm", "precip_mm"),
    ("precip_in", "precip_in"),
]
_MEASURES = [
    ("temp_c", "temp_c"), ("temp_f", "temp_f"), ("feelslike_c", "feelslike_c"), ("feelslike_f", "feelslike_f"),
    ("pressure_mb", "pressure_mb"), ("pressure_in", "pressure_in"), ("precip_mm", "precip_mm"),
    ("precip_in", "precip_in"), ("uv", "uv_index"), ("vis_km", "vis_km"), ("vis_miles", "vis_miles"),
    ("wind_kph", "wind_kph"), ("wind_mph", "wind_mph"), ("gust_kph", "gust_kph"), ("gust_mph", "gust_mph"),
]
_OBS_TIES = [d for _, d in _OBS_TEXT if d != "last_updated"] + ["is_day", "condition_code"]

def _stg_observation_sql(per_file: bool = False) -> str:
    """Staged observations; per_file stages each landed file on its own and keeps file_name."""
    extra = ", file_name" if per_file else ""
    part = "file_name, " if per_file else ""
    return f"""
WITH r AS (
  SELECT {', '.join(f"{_clean(s)} AS {d}" for s, d in _OBS_TEXT)},
         {_clean('location_name')} AS location_name, {_lenient(_clean('is_day'), 'INTEGER')} AS is_day,
         {_clean('execution_id')} AS batch_id, {_clean('condition_code')} AS condition_code{extra}
  FROM feed_rows
), w AS (
  SELECT *, row_number() OVER (PARTITION BY {part}location_name, last_updated
                               ORDER BY batch_id DESC NULLS FIRST,
                                        {', '.join(f"CAST({c} AS VARCHAR) ASC NULLS LAST" for c in _OBS_TIES)}) AS rn
  FROM r
), t AS (
  SELECT *, CASE WHEN last_updated IS NULL THEN NULL
                 WHEN length(trim(last_updated)) < 10 THEN TIMESTAMP '1900-01-01 00:00:00'
                 ELSE coalesce(try_strptime(trim(last_updated), '%Y-%m-%d %H:%M'),
                               try_strptime(trim(last_updated), '%Y-%m-%d')) END AS observed,
            {_signed('humidity', 'SMALLINT')} AS hv, {_signed('cloud', 'SMALLINT')} AS cv
  FROM w WHERE rn = 1
)
SELECT md5(concat_ws('', location_name, last_updated)) AS observation_id, location_name AS location_id,
       condition_code AS condition_id, CAST(observed AS DATE) AS observation_date, observed AS observation_time,
       CASE WHEN is_day = 1 THEN true WHEN is_day = 0 THEN false END AS is_day, hv AS humidity_pct,
       cv AS cloud_pct, {_signed('wind_degree', 'INTEGER')} AS wind_deg, wind_dir,
       {', '.join(f"{_plain_decimal(s)} AS {d}" for s, d in _MEASURES)},
       'pending' AS record_status,
       md5(concat_ws('', temp_c, humidity, precip_mm, uv, wind_kph, pressure_mb, vis_km, CAST(is_day AS VARCHAR))) AS hash_key,
       'WeatherAPI' AS source_system, batch_id{extra}
FROM t
WHERE (humidity IS NULL OR hv IS NOT NULL) AND (cloud IS NULL OR cv IS NOT NULL)
"""


STG_OBSERVATION_SQL = _stg_observation_sql()

LATEST_PER_KEY_SQL = """
WITH c AS (SELECT {cols} FROM feed_rows),
w AS (SELECT *, row_number() OVER (PARTITION BY location_name, last_updated
                                   ORDER BY execution_id DESC NULLS FIRST, {ties}) AS rn FROM c)
SELECT location_name, last_updated, execution_id, temp_c FROM w WHERE rn = 1
"""

_SNAPSHOT = [
    "execution_id", "location_name", "location_code", "region", "country", "lat", "lon", "tz_id",
    "localtime_epoch", "localtime", "temp_c", "temp_f", "feels_like_c", "feels_like_f", "humidity",
    "wind_kph", "wind_mph", "wind_degree", "wind_dir", "gust_kph", "gust_mph", "pressure_mb",
    "pressure_in", "precip_mm", "precip_in", "cloud", "uv", "vis_km", "vis_miles", "is_day",
    "condition_text", "condition_icon", "condition_code", "aqi_us", "aqi_gb", "pm2_5", "pm10", "co",
    "no2", "o3", "so2", "last_updated", "extract_time",
]
LATEST_PER_KEY_SQL = LATEST_PER_KEY_SQL.format(
    cols=", ".join(f'{_clean(c)} AS "{c}"' for c in _SNAPSHOT),
    ties=", ".join(f'"{c}" ASC NULLS LAST' for c in _SNAPSHOT if c not in ("execution_id", "location_name", "last_updated")),
)

DIM_DATE_CALENDAR_SQL = """
WITH d AS (SELECT min(strptime(regexp_extract(file_name, 'weatherapi_([0-9]{8})\\.csv', 1), '%Y%m%d')) AS lo,
                  max(strptime(regexp_extract(file_name, 'weatherapi_([0-9]{8})\\.csv', 1), '%Y%m%d')) AS hi
           FROM feed_rows)
SELECT CAST(strftime(g, '%Y%m%d') AS INTEGER) AS date_sk, CAST(g AS DATE) AS full_date
FROM d, generate_series(d.lo, d.hi, INTERVAL 1 DAY) AS s(g)
"""

CONDITION_TEXT_CONFLICTS_SQL = f"""
WITH c AS (SELECT {_clean('execution_id')} AS execution_id, {_clean('condition_code')} AS condition_code,
                  {_clean('condition_text')} AS text FROM feed_rows)
SELECT execution_id, condition_code, list_sort(list_distinct(list(text))) AS texts, count(*) AS rows
FROM c WHERE condition_code IS NOT NULL
GROUP BY execution_id, condition_code
HAVING count(DISTINCT text) >= 2
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH r AS (SELECT file_name, count(*) AS rows FROM feed_rows GROUP BY file_name),
d AS (SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM feed_rows) GROUP BY file_name),
k AS (SELECT file_name, count(*) AS keys, count(*) FILTER (WHERE nb >= 2) AS multi_batch_keys
      FROM (SELECT file_name, {_clean('location_name')} AS n, {_clean('last_updated')} AS u,
                   count(DISTINCT {_clean('execution_id')}) AS nb
            FROM feed_rows GROUP BY ALL) GROUP BY file_name)
SELECT r.file_name, rows, distinct_rows, keys, multi_batch_keys
FROM r JOIN d USING (file_name) JOIN k USING (file_name)
"""

DAY_SLICE_SQL = """
SELECT * FROM fact_air_quality_daily
WHERE observation_time >= TIMESTAMP '2025-11-25 00:00:00' AND observation_time < TIMESTAMP '2025-11-26 00:00:00'
"""

LOCATION_SCAN_SQL = """
SELECT coalesce(regexp_replace(code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS code,
       coalesce(regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS name,
       coalesce(regexp_replace(api_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS api_name,
       coalesce(regexp_replace(region, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS region
FROM location_catalogue
"""

DAILY_SUCCESS_COUNT_SQL = """
WITH l AS (SELECT DISTINCT * FROM process_log),
e AS (SELECT l.* FROM l JOIN process_config c USING (config_process_id) WHERE c.process_type = 'extract')
SELECT CAST(start_time AS DATE) AS run_date, count(*) FILTER (WHERE status = 'success') AS success_count,
       count(*) FILTER (WHERE status = 'success') > 0 AS has_success
FROM e GROUP BY 1
"""

DATED_NAMES_SQL = """
WITH d AS (SELECT DISTINCT CAST(start_time AS DATE) AS run_date FROM process_log),
s AS (SELECT unnest(['EXT', 'LOD_STG', 'TRF_STG', 'LOD_DW']) AS stage)
SELECT stage, run_date, stage || '_' || strftime(run_date, '%Y%m%d') AS process_name,
       'weatherapi_' || strftime(run_date, '%Y%m%d') || '.csv' AS file_name
FROM d, s
"""

SUCCESS_GATE_SQL = """
WITH b AS (SELECT min(CAST(start_time AS DATE)) AS lo, max(CAST(start_time AS DATE)) AS hi FROM process_log),
days AS (SELECT CAST(g AS DATE) AS run_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g)),
s AS (SELECT unnest(['EXT', 'LOD_STG', 'TRF_STG', 'LOD_DW']) AS stage),
ok AS (SELECT DISTINCT s.stage, CAST(l.start_time AS DATE) AS run_date
       FROM process_log l JOIN process_config c USING (config_process_id), s
       WHERE l.status = 'success' AND starts_with(c.process_name, s.stage || '_'))
SELECT s.stage, days.run_date, ok.stage IS NOT NULL AS done, ok.stage IS NULL AS pending
FROM s, days LEFT JOIN ok ON ok.stage = s.stage AND ok.run_date = days.run_date
"""

STAGE_DAY_STATUS_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM process_log),
j AS (SELECT l.*, CASE WHEN starts_with(c.process_name, 'EXT_') THEN 'EXT'
                       WHEN starts_with(c.process_name, 'LOD_STG_') THEN 'LOD_STG'
                       WHEN starts_with(c.process_name, 'TRF_STG_') THEN 'TRF_STG'
                       WHEN starts_with(c.process_name, 'LOD_DW_') THEN 'LOD_DW' END AS stage
      FROM l JOIN process_config c USING (config_process_id))
SELECT stage, CAST(start_time AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS succeeded, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       arg_min(status, (-epoch_us(start_time), status)) AS last_status
FROM j WHERE stage IS NOT NULL GROUP BY 1, 2
"""

ZONE_SQL = "'Asia/Ho_Chi_Minh'"

STG_LOCATION_SQL = f"""
WITH r AS (
  SELECT {_clean('location_name')} AS name, {_clean('region')} AS region, {_clean('country')} AS country,
         {_decimal_number(_clean('lat'))} AS lat, {_decimal_number(_clean('lon'))} AS lon, {_clean('tz_id')} AS tz_id,
         {_clean('"localtime"')} AS lt, {_lenient(_clean('localtime_epoch'), 'BIGINT')} AS epoch,
         {_clean('lat')} AS lat_text, {_clean('lon')} AS lon_text, {_clean('execution_id')} AS batch_id
  FROM feed_rows
), w AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_id DESC NULLS FIRST, region ASC NULLS LAST,
           country ASC NULLS LAST, CAST(lat AS VARCHAR) ASC NULLS LAST, CAST(lon AS VARCHAR) ASC NULLS LAST,
           tz_id ASC NULLS LAST, lt ASC NULLS LAST, CAST(epoch AS VARCHAR) ASC NULLS LAST,
           lat_text ASC NULLS LAST, lon_text ASC NULLS LAST) AS rn
  FROM r
)
SELECT name AS location_id, name AS city, region, country, lat, lon, tz_id,
       CASE WHEN epoch >= 0 THEN timezone({ZONE_SQL}, to_timestamp(epoch)) END AS "localtime",
       CASE WHEN epoch >= 0 THEN epoch END AS localtime_epoch, 'pending' AS record_status,
       md5(concat_ws('', name, region, country, lat_text, lon_text, lt)) AS hash_key,
       'WeatherAPI' AS source_system, batch_id
FROM w WHERE rn = 1
"""

_AIR = ["co", "no2", "o3", "so2", "pm2_5", "pm10"]


def _float_literal(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[-+]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?|[nN][aA][nN]|"
            f"[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST({c} AS DOUBLE) END")


STG_AIR_QUALITY_SQL = f"""
WITH r AS (
  SELECT {_clean('location_name')} AS name, {_clean('execution_id')} AS batch_id,
         {', '.join(f"{_clean(p)} AS {p}" for p in _AIR)}, {_clean('aqi_us')} AS us, {_clean('aqi_gb')} AS gb,
         {_lenient(_clean('localtime_epoch'), 'BIGINT')} AS epoch
  FROM feed_rows
), k AS (
  SELECT *, min(epoch) OVER (PARTITION BY name, batch_id) AS key_epoch,
         row_number() OVER (PARTITION BY name, batch_id ORDER BY
           {', '.join(f"{p} ASC NULLS LAST" for p in _AIR)}, us ASC NULLS LAST, gb ASC NULLS LAST) AS rn
  FROM r WHERE name IS NOT NULL AND batch_id IS NOT NULL
), t AS (
  SELECT *, {', '.join(f"{_float_literal(p)} AS v_{p}" for p in _AIR)},
         {_signed('us', 'INTEGER')} AS v_us, {_signed('gb', 'INTEGER')} AS v_gb
  FROM k WHERE rn = 1
)
SELECT md5(concat_ws('', name, batch_id)) AS aq_id, name AS location_id,
       coalesce(timezone({ZONE_SQL}, to_timestamp(key_epoch)), TIMESTAMP '1900-01-01 00:00:00') AS observation_time,
       {', '.join(f"v_{p} AS {p}" for p in _AIR)}, v_us AS us_epa_index, v_gb AS gb_defra_index,
       'pending' AS record_status, md5(concat_ws('', co, no2, pm2_5, pm10, us)) AS hash_key,
       'WeatherAPI' AS source_system, batch_id
FROM t
WHERE {' AND '.join(f"({p} IS NULL OR v_{p} IS NOT NULL)" for p in _AIR)}
  AND (us IS NULL OR v_us IS NOT NULL) AND (gb IS NULL OR v_gb IS NOT NULL)
"""

AQ_LOCATION_JOIN_SQL = f"""
WITH r AS (
  SELECT {_clean('location_name')} AS location_name, {_clean('execution_id')} AS batch_id,
         {_clean('pm2_5')} AS pm2_5, {_clean('co')} AS co,
         {_lenient(_clean('localtime_epoch'), 'BIGINT')} AS epoch
  FROM feed_rows
), e AS (
  SELECT batch_id, location_name, min(epoch) AS localtime_epoch FROM r
  WHERE batch_id IS NOT NULL AND location_name IS NOT NULL GROUP BY ALL
)
SELECT r.batch_id, r.location_name, e.localtime_epoch, r.pm2_5, r.co
FROM r JOIN e ON r.batch_id = e.batch_id AND r.location_name = e.location_name
"""

CHANGED_ROWS_SQL = f"""
WITH s AS ({STG_LOCATION_SQL})
SELECT s.location_id, (d.hash_key IS DISTINCT FROM s.hash_key OR d.localtime_epoch IS DISTINCT FROM s.localtime_epoch) AS changed
FROM s JOIN dim_location d ON d.location_id = s.location_id
"""

SURROGATE_KEYS_SQL = f"""
WITH s AS ({STG_LOCATION_SQL}),
n AS (SELECT DISTINCT location_id FROM s WHERE location_id NOT IN (SELECT location_id FROM dim_location))
SELECT location_id, location_sk, false AS is_new FROM dim_location
UNION ALL
SELECT location_id, (SELECT coalesce(max(location_sk), 0) FROM dim_location) + row_number() OVER (ORDER BY location_id) AS location_sk,
       true AS is_new
FROM n
"""

DIM_CONDITION_UPSERT_SQL = f"""
WITH s AS ({STG_CONDITION_SQL}),
n AS (SELECT condition_id, (SELECT coalesce(max(condition_sk), 0) FROM dim_weather_condition)
                           + row_number() OVER (ORDER BY condition_id) AS sk
      FROM s WHERE condition_id NOT IN (SELECT condition_id FROM dim_weather_condition)),
j AS (SELECT t.*, s.condition_id AS s_id, s.code AS s_code, s.text AS s_text, s.icon AS s_icon, s.hash_key AS s_hash,
             t.condition_id IS NOT NULL AS in_t, s.condition_id IS NOT NULL AS in_s
      FROM dim_weather_condition t FULL OUTER JOIN s ON t.condition_id = s.condition_id)
SELECT CASE WHEN NOT in_t THEN n.sk ELSE j.condition_sk END AS condition_sk,
       coalesce(j.condition_id, j.s_id) AS condition_id,
       CASE WHEN NOT in_t THEN s_code ELSE code END AS code,
       CASE WHEN NOT in_t OR (in_s AND hash_key IS DISTINCT FROM s_hash) THEN s_text ELSE text END AS text,
       CASE WHEN NOT in_t OR (in_s AND hash_key IS DISTINCT FROM s_hash) THEN s_icon ELSE icon END AS icon,
       CASE WHEN NOT in_t OR (in_s AND hash_key IS DISTINCT FROM s_hash) THEN s_hash ELSE hash_key END AS hash_key,
       CASE WHEN NOT in_t OR (in_s AND hash_key IS DISTINCT FROM s_hash) THEN TIMESTAMP '2025-12-01 00:00:00'
            ELSE updated_at END AS updated_at,
       CASE WHEN NOT in_t THEN 'insert' WHEN in_s AND hash_key IS DISTINCT FROM s_hash THEN 'update'
            ELSE 'unchanged' END AS action
FROM j LEFT JOIN n ON n.condition_id = j.s_id
"""

WEATHER_STAR_LOOKUP_SQL = f"""
WITH s AS ({STG_OBSERVATION_SQL})
SELECT s.observation_id, l.location_sk, c.condition_sk, d.date_sk, s.observation_time
FROM s JOIN dim_location l ON l.location_id = s.location_id
LEFT JOIN dim_weather_condition c ON c.condition_id = s.condition_id
JOIN dim_date d ON d.full_date = s.observation_date
"""

AQ_STAR_LOOKUP_SQL = f"""
WITH s AS ({STG_AIR_QUALITY_SQL})
SELECT s.aq_id, l.location_sk, d.date_sk, s.observation_time
FROM s JOIN dim_location l ON l.location_id = s.location_id
JOIN dim_date d ON d.full_date = CAST(s.observation_time AS DATE)
"""

_CALENDAR = """
SELECT CAST(strftime(g, '%Y%m%d') AS INTEGER) AS date_sk, CAST(g AS DATE) AS full_date
FROM (SELECT min(strptime(regexp_extract(file_name, 'weatherapi_([0-9]{8})\\.csv', 1), '%Y%m%d')) AS lo,
             max(strptime(regexp_extract(file_name, 'weatherapi_([0-9]{8})\\.csv', 1), '%Y%m%d')) AS hi
      FROM feed_rows) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS s(g)
"""

WEATHER_FACT_VIEW_SQL = f"""
WITH s AS ({STG_OBSERVATION_SQL}),
l AS (SELECT location_id, row_number() OVER (ORDER BY location_id) AS location_sk
      FROM (SELECT DISTINCT location_id FROM ({STG_LOCATION_SQL}) WHERE location_id IS NOT NULL)),
c AS (SELECT condition_id, row_number() OVER (ORDER BY condition_id) AS condition_sk
      FROM (SELECT DISTINCT condition_id FROM ({STG_CONDITION_SQL}) WHERE condition_id IS NOT NULL)),
d AS ({_CALENDAR})
SELECT s.observation_id, s.location_id, l.location_sk, c.condition_sk, d.date_sk, s.observation_date,
       s.observation_time, s.is_day, s.humidity_pct, s.cloud_pct, s.wind_deg, s.wind_dir, s.temp_c, s.temp_f,
       s.feelslike_c, s.feelslike_f, s.pressure_mb, s.pressure_in, s.precip_mm, s.precip_in, s.uv_index, s.vis_km,
       s.vis_miles, s.wind_kph, s.wind_mph, s.gust_kph, s.gust_mph, s.batch_id, s.source_system
FROM s JOIN l ON l.location_id = s.location_id
LEFT JOIN c ON c.condition_id = s.condition_id
JOIN d ON d.full_date = s.observation_date
"""

AIR_FACT_VIEW_SQL = f"""
WITH s AS ({STG_AIR_QUALITY_SQL}),
l AS (SELECT location_id, row_number() OVER (ORDER BY location_id) AS location_sk
      FROM (SELECT DISTINCT location_id FROM ({STG_LOCATION_SQL}) WHERE location_id IS NOT NULL)),
d AS ({_CALENDAR})
SELECT s.aq_id, s.location_id, l.location_sk, d.date_sk, s.observation_time, s.co, s.no2, s.o3, s.so2, s.pm2_5,
       s.pm10, s.us_epa_index, s.gb_defra_index, s.batch_id
FROM s JOIN l ON l.location_id = s.location_id
JOIN d ON d.full_date = CAST(s.observation_time AS DATE)
"""

DIM_LOCATION_UPSERT_SQL = f"""
WITH s AS ({STG_LOCATION_SQL}),
n AS (SELECT location_id, (SELECT coalesce(max(location_sk), 0) FROM dim_location)
                          + row_number() OVER (ORDER BY location_id) AS sk
      FROM s WHERE location_id NOT IN (SELECT location_id FROM dim_location)),
j AS (SELECT t.*, s.location_id AS s_id, s.city AS s_city, s.region AS s_region, s.country AS s_country,
             s.lat AS s_lat, s.lon AS s_lon, s.tz_id AS s_tz, s."localtime" AS s_lt,
             s.localtime_epoch AS s_epoch, s.hash_key AS s_hash,
             t.location_id IS NOT NULL AS in_t, s.location_id IS NOT NULL AS in_s
      FROM dim_location t FULL OUTER JOIN s ON t.location_id = s.location_id),
a AS (SELECT *, NOT in_t AS ins,
             in_t AND in_s AND (hash_key IS DISTINCT FROM s_hash OR localtime_epoch IS DISTINCT FROM s_epoch) AS upd
      FROM j)
SELECT CASE WHEN ins THEN n.sk ELSE location_sk END AS location_sk,
       coalesce(a.location_id, s_id) AS location_id,
       CASE WHEN ins OR upd THEN s_city ELSE city END AS city,
       CASE WHEN ins OR upd THEN s_region ELSE region END AS region,
       CASE WHEN ins THEN s_country ELSE country END AS country,
       CASE WHEN ins OR upd THEN s_lat ELSE lat END AS lat,
       CASE WHEN ins OR upd THEN s_lon ELSE lon END AS lon,
       CASE WHEN ins THEN s_tz ELSE tz_id END AS tz_id,
       CASE WHEN ins OR upd THEN s_lt ELSE "localtime" END AS "localtime",
       CASE WHEN ins OR upd THEN s_epoch ELSE localtime_epoch END AS localtime_epoch,
       CASE WHEN ins OR upd THEN s_hash ELSE hash_key END AS hash_key,
       CASE WHEN ins OR upd THEN TIMESTAMP '2025-12-01 00:00:00' ELSE updated_at END AS updated_at,
       CASE WHEN ins THEN 'insert' WHEN upd THEN 'update' ELSE 'unchanged' END AS action
FROM a LEFT JOIN n ON n.location_id = a.s_id
"""

_WEATHER = ["is_day", "humidity_pct", "cloud_pct", "wind_deg", "wind_dir", "temp_c", "temp_f", "feelslike_c",
            "feelslike_f", "pressure_mb", "pressure_in", "precip_mm", "precip_in", "uv_index", "vis_km", "vis_miles",
            "wind_kph", "wind_mph", "gust_kph", "gust_mph"]

FACT_WEATHER_UPSERT_SQL = f"""
WITH src AS (
  SELECT l.location_sk, c.condition_sk, d.date_sk, s.observation_date, s.observation_time,
         {', '.join(f's.{c}' for c in _WEATHER)}, s.source_system, s.batch_id
  FROM ({STG_OBSERVATION_SQL}) s JOIN dim_location l ON l.location_id = s.location_id
  LEFT JOIN dim_weather_condition c ON c.condition_id = s.condition_id
  JOIN dim_date d ON d.full_date = s.observation_date
), j AS (
  SELECT t.*, {', '.join(f'src.{c} AS s_{c}' for c in ['location_sk', 'observation_time', 'condition_sk', 'date_sk', 'observation_date', 'source_system', 'batch_id'] + _WEATHER)},
         t.location_sk IS NOT NULL AS in_t, src.location_sk IS NOT NULL AS in_s
  FROM fact_weather_daily t FULL OUTER JOIN src
    ON t.location_sk = src.location_sk AND t.observation_time = src.observation_time
), a AS (
  SELECT *, NOT in_t AS ins,
         in_t AND in_s AND (temp_c IS DISTINCT FROM s_temp_c OR condition_sk IS DISTINCT FROM s_condition_sk
                            OR pressure_mb IS DISTINCT FROM s_pressure_mb OR wind_kph IS DISTINCT FROM s_wind_kph) AS upd
  FROM j
)
SELECT coalesce(location_sk, s_location_sk) AS location_sk,
       CASE WHEN ins OR upd THEN s_condition_sk ELSE condition_sk END AS condition_sk,
       CASE WHEN ins THEN s_date_sk ELSE date_sk END AS date_sk,
       CASE WHEN ins THEN s_observation_date ELSE observation_date END AS observation_date,
       coalesce(observation_time, s_observation_time) AS observation_time,
       {', '.join(f'CASE WHEN ins OR upd THEN s_{c} ELSE {c} END AS {c}' for c in _WEATHER)},
       CASE WHEN ins THEN s_source_system ELSE source_system END AS source_system,
       CASE WHEN ins OR upd THEN s_batch_id ELSE batch_id END AS batch_id,
       CASE WHEN ins OR upd THEN TIMESTAMP '2025-12-01 00:00:00' ELSE loaded_at END AS loaded_at,
       CASE WHEN ins THEN 'insert' WHEN upd THEN 'update' ELSE 'unchanged' END AS action
FROM a
"""

RAW_LOCATION_SQL = f"""
SELECT {_clean('location_name')} AS name, {_clean('region')} AS region, {_clean('country')} AS country,
       {_decimal_number(_clean('lat'))} AS lat, {_decimal_number(_clean('lon'))} AS lon, {_clean('tz_id')} AS tz_id,
       {_clean('"localtime"')} AS "localtime", {_lenient(_clean('localtime_epoch'), 'BIGINT')} AS localtime_epoch,
       'WeatherAPI' AS source_system, {_clean('execution_id')} AS batch_id
FROM feed_rows
"""

RAW_CONDITION_SQL = f"""
SELECT {_clean('condition_code')} AS code, {_clean('condition_text')} AS text, {_clean('condition_icon')} AS icon,
       'WeatherAPI' AS source_system, {_clean('execution_id')} AS batch_id
FROM feed_rows
"""

RAW_AIR_QUALITY_SQL = f"""
SELECT {_clean('location_name')} AS location_name, {', '.join(f"{_clean(p)} AS {p}" for p in _AIR)},
       {_clean('aqi_us')} AS us_epa_index, {_clean('aqi_gb')} AS gb_defra_index,
       'WeatherAPI' AS source_system, {_clean('execution_id')} AS batch_id
FROM feed_rows
"""

RAW_OBSERVATION_SQL = f"""
SELECT {', '.join(f"{_clean(s)} AS {d}" for s, d in _OBS_TEXT)}, {_clean('location_name')} AS location_name,
       {_lenient(_clean('is_day'), 'INTEGER')} AS is_day, 'WeatherAPI' AS source_system,
       {_clean('execution_id')} AS batch_id
FROM feed_rows
"""

LINEAGE_STAMP_SQL = f"""
SELECT execution_id, location_name, last_updated, 'WeatherAPI' AS source_system,
       {_clean('execution_id')} AS batch_id, 'pending' AS record_status, TIMESTAMP '2025-12-01 00:00:00' AS loaded_at
FROM feed_rows
"""

LOAD_RAW_LAYER_SQL = """
WITH n AS (SELECT count(*) AS rows_written FROM feed_rows WHERE file_name = 'weatherapi_20251125.csv')
SELECT t.table_name, n.rows_written
FROM n, (VALUES ('raw_weather_location'), ('raw_weather_condition'), ('raw_air_quality'),
                ('raw_weather_observation')) AS t(table_name)
"""

PUBLISH_TO_WAREHOUSE_SQL = """
SELECT 'dim_location' AS table_name, count(*) AS rows_inserted, 0 AS rows_deleted FROM dim_location
UNION ALL SELECT 'dim_weather_condition', count(*), 0 FROM dim_weather_condition
UNION ALL SELECT 'fact_weather_daily', count(*), 0 FROM fact_weather_daily WHERE observation_date = DATE '2025-11-27'
UNION ALL SELECT 'fact_air_quality_daily', count(*), 0 FROM fact_air_quality_daily
          WHERE observation_time >= TIMESTAMP '2025-11-27 00:00:00' AND observation_time < TIMESTAMP '2025-11-28 00:00:00'
"""

NEXT_RUN_ID_SQL = """
WITH r AS (
  SELECT l.config_process_id, CAST(l.start_time AS DATE) AS run_date, c.process_name,
         coalesce(CASE WHEN regexp_full_match(regexp_extract(l.execution_id, '([^_-]*)$', 1), '[0-9]+')
                       THEN TRY_CAST(regexp_extract(l.execution_id, '([^_-]*)$', 1) AS INTEGER) END, 0) AS seq
  FROM process_log l JOIN process_config c USING (config_process_id)
), m AS (SELECT config_process_id, run_date, max(seq) + 1 AS next_seq, any_value(process_name) AS process_name
         FROM r GROUP BY ALL)
SELECT config_process_id, run_date, next_seq,
       regexp_extract(process_name, '^(.*?)_[0-9]{8}', 1) || '_' || strftime(run_date, '%Y%m%d') || '_'
       || lpad(CAST(next_seq AS VARCHAR), CAST(greatest(3, length(CAST(next_seq AS VARCHAR))) AS INTEGER), '0') AS next_execution_id
FROM m
"""

RUN_STATUS_MERGE_SQL = """
WITH o AS (SELECT DISTINCT * FROM run_outcomes),
w AS (SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY end_time DESC NULLS LAST, status ASC NULLS LAST,
                                   records_inserted ASC NULLS LAST, records_failed ASC NULLS LAST,
                                   error_message ASC NULLS LAST) AS rn FROM o),
c AS (SELECT * FROM w WHERE rn = 1)
SELECT l.config_process_id, l.execution_id,
       CASE WHEN c.execution_id IS NOT NULL THEN c.status ELSE l.status END AS status, l.start_time,
       CASE WHEN c.execution_id IS NOT NULL THEN c.end_time ELSE l.end_time END AS end_time,
       CASE WHEN c.execution_id IS NOT NULL THEN c.records_inserted ELSE l.records_inserted END AS records_inserted,
       CASE WHEN c.execution_id IS NOT NULL THEN c.records_failed ELSE l.records_failed END AS records_failed,
       CASE WHEN c.execution_id IS NOT NULL THEN c.error_message ELSE l.error_message END AS error_message,
       c.execution_id IS NOT NULL AS applied
FROM process_log l LEFT JOIN c ON c.execution_id = l.execution_id
"""

REGISTRY_GET_OR_CREATE_SQL = """
WITH d AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-11-01', DATE '2025-12-02', INTERVAL 1 DAY) t(g)),
req AS (SELECT DISTINCT s.stage || '_' || strftime(d.day, '%Y%m%d') AS process_name
        FROM d, (SELECT unnest(['EXT', 'LOD_STG', 'TRF_STG', 'LOD_DW']) AS stage) s),
known AS (SELECT process_name, min(config_process_id) AS id FROM process_config GROUP BY 1),
new AS (SELECT process_name FROM req WHERE process_name NOT IN (SELECT process_name FROM known))
SELECT r.process_name, k.id AS config_process_id, false AS created FROM req r JOIN known k USING (process_name)
UNION ALL
SELECT process_name, (SELECT max(config_process_id) FROM process_config) + row_number() OVER (ORDER BY process_name),
       true FROM new
"""

_GUARDED_SNAPSHOT = ["temp_c", "temp_f", "feels_like_c", "feels_like_f", "pressure_mb", "pressure_in", "precip_mm",
                     "precip_in", "uv", "vis_km", "vis_miles", "wind_kph", "wind_mph", "gust_kph", "gust_mph"]


def _invalid(c: str) -> str:
    v = _clean(c)
    if c in _GUARDED_SNAPSHOT:
        return f"NOT regexp_full_match({v}, '[-+]?[0-9]*\\.?[0-9]+')"
    if c == "wind_degree":
        return f"{_signed(v, 'INTEGER')} IS NULL"
    if c == "localtime_epoch":
        return f"TRY_CAST(CASE WHEN regexp_full_match({v}, '[0-9]+') THEN {v} END AS BIGINT) IS NULL"
    if c in ("humidity", "cloud"):
        return f"{_signed(v, 'SMALLINT')} IS NULL"
    if c == "is_day":
        return f"{v} NOT IN ('0', '1')"
    return f"length({v}) < 10"


INVALID_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT file_name, '{c}' AS column_name, count(*) FILTER (WHERE {_clean(c)} IS NOT NULL) AS present,
       count(*) FILTER (WHERE {_clean(c)} IS NOT NULL AND {_invalid(c)}) AS invalid
FROM feed_rows GROUP BY file_name HAVING count({c}) > 0"""
    for c in _GUARDED_SNAPSHOT + ["wind_degree", "localtime_epoch", "humidity", "cloud", "is_day", "last_updated"]
)

_FILE_DAY = "CAST(strptime(regexp_extract(file_name, 'weatherapi_([0-9]{8})\\.csv', 1), '%Y%m%d') AS DATE)"

LATE_OBSERVATIONS_UNPUBLISHED_SQL = f"""
WITH s AS ({_stg_observation_sql(per_file=True)})
SELECT {_FILE_DAY} AS file_date, observation_date, count(*) AS rows
FROM s
WHERE observation_date IS DISTINCT FROM {_FILE_DAY}
GROUP BY 1, 2
"""

LOCATION_CHANGE_LOG_SQL = f"""
WITH r AS (
  SELECT {_clean('location_name')} AS location_name, {_clean('execution_id')} AS batch_id,
         {_clean('region')} AS region, {_clean('country')} AS country,
         {_decimal_number(_clean('lat'))} AS lat, {_decimal_number(_clean('lon'))} AS lon, {_clean('tz_id')} AS tz_id,
         {_clean('"localtime"')} AS lt, {_lenient(_clean('localtime_epoch'), 'BIGINT')} AS epoch,
         {_clean('lat')} AS lat_text, {_clean('lon')} AS lon_text
  FROM feed_rows
), w AS (
  SELECT *, row_number() OVER (PARTITION BY location_name, batch_id ORDER BY region ASC NULLS LAST,
           country ASC NULLS LAST, CAST(lat AS VARCHAR) ASC NULLS LAST, CAST(lon AS VARCHAR) ASC NULLS LAST,
           tz_id ASC NULLS LAST, lt ASC NULLS LAST, CAST(epoch AS VARCHAR) ASC NULLS LAST,
           lat_text ASC NULLS LAST, lon_text ASC NULLS LAST) AS rn
  FROM r
), h AS (
  SELECT location_name, batch_id, md5(concat_ws('', region, country, lat_text, lon_text)) AS attr_hash FROM w WHERE rn = 1
), l AS (
  SELECT *, lag(batch_id) OVER (PARTITION BY location_name ORDER BY batch_id ASC NULLS LAST) AS previous_batch_id,
         lag(attr_hash) OVER (PARTITION BY location_name ORDER BY batch_id ASC NULLS LAST) AS previous_hash,
         row_number() OVER (PARTITION BY location_name ORDER BY batch_id ASC NULLS LAST) AS k
  FROM h
)
SELECT location_name, batch_id, attr_hash, previous_batch_id, previous_hash FROM l
WHERE k = 1 OR attr_hash IS DISTINCT FROM previous_hash
"""

_EPOCH_DIGITS = f"CASE WHEN regexp_full_match({_clean('localtime_epoch')}, '[0-9]+') THEN TRY_CAST({_clean('localtime_epoch')} AS BIGINT) END"

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT localtime_epoch AS epoch_raw, timezone({ZONE_SQL}, to_timestamp({_EPOCH_DIGITS})) AS location_time,
       coalesce(timezone({ZONE_SQL}, to_timestamp({_EPOCH_DIGITS})), TIMESTAMP '1900-01-01 00:00:00') AS air_time
FROM feed_rows
"""

SENTINEL_DATETIME_SQL = """
WITH t AS (SELECT last_updated AS last_updated_raw,
                  CASE WHEN last_updated IS NULL THEN NULL
                       WHEN length(trim(last_updated)) < 10 THEN TIMESTAMP '1900-01-01 00:00:00'
                       ELSE coalesce(try_strptime(trim(last_updated), '%Y-%m-%d %H:%M'),
                                     try_strptime(trim(last_updated), '%Y-%m-%d')) END AS observation_time
           FROM feed_rows)
SELECT last_updated_raw, CAST(observation_time AS DATE) AS observation_date, observation_time FROM t
"""

CHANGE_HASH_SQL = f"""
SELECT {_clean('condition_code')} AS condition_code,
       md5(concat_ws('', {_clean('condition_code')}, {_clean('condition_text')}, {_clean('condition_icon')})) AS condition_hash,
       md5(concat_ws('', {', '.join(_clean(c) for c in ['temp_c', 'humidity', 'precip_mm', 'uv', 'wind_kph', 'pressure_mb', 'vis_km', 'is_day'])})) AS observation_hash
FROM feed_rows
"""

JSON_FIELD_SQL = f"""
SELECT execution_id, location_name, {_clean('condition_code')} AS condition_id, {_clean('condition_icon')} AS icon
FROM feed_rows
"""

DROPPED_STAR_ROWS_SQL = f"""
WITH o AS ({STG_OBSERVATION_SQL}), a AS ({STG_AIR_QUALITY_SQL})
SELECT 'weather' AS kind, observation_id AS row_id, location_id, observation_time,
       CASE WHEN location_id NOT IN (SELECT location_id FROM dim_location) OR location_id IS NULL THEN 'unknown_location'
            ELSE 'unknown_date' END AS reason
FROM o
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM dim_location)
   OR observation_date IS NULL OR observation_date NOT IN (SELECT full_date FROM dim_date)
UNION ALL
SELECT 'air', aq_id, location_id, observation_time,
       CASE WHEN location_id NOT IN (SELECT location_id FROM dim_location) OR location_id IS NULL THEN 'unknown_location'
            ELSE 'unknown_date' END
FROM a
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM dim_location)
   OR CAST(observation_time AS DATE) NOT IN (SELECT full_date FROM dim_date)
"""

DIM_INSERT_MISSING_SQL = f"""
WITH u AS ({DIM_LOCATION_UPSERT_SQL})
SELECT location_sk, location_id, city, region, country, lat, lon, tz_id, "localtime", localtime_epoch, hash_key,
       updated_at, false AS inserted FROM dim_location
UNION ALL
SELECT location_sk, location_id, city, region, country, lat, lon, tz_id, "localtime", localtime_epoch, hash_key,
       updated_at, true FROM u WHERE location_id NOT IN (SELECT location_id FROM dim_location)
"""

LOAD_AUDIT_SQL = f"""
WITH u AS ({DIM_LOCATION_UPSERT_SQL}),
s AS (SELECT u.action FROM u WHERE u.location_id IN (SELECT location_id FROM ({STG_LOCATION_SQL}))),
a AS (SELECT * FROM (VALUES ('insert'), ('update'), ('unchanged')) t(action))
SELECT 'dim_location' AS table_name, a.action, (SELECT count(*) FROM s WHERE s.action = a.action) AS rows FROM a
UNION ALL SELECT 'dim_location', 'total', (SELECT count(*) FROM s)
"""

_AIR_ALL = _AIR + ["us_epa_index", "gb_defra_index"]

FACT_AQ_UPSERT_SQL = f"""
WITH src AS (
  SELECT l.location_sk, d.date_sk, s.observation_time, {', '.join(f's.{c}' for c in _AIR_ALL)}, s.source_system, s.batch_id
  FROM ({STG_AIR_QUALITY_SQL}) s JOIN dim_location l ON l.location_id = s.location_id
  JOIN dim_date d ON d.full_date = CAST(s.observation_time AS DATE)
  QUALIFY row_number() OVER (PARTITION BY l.location_sk, s.observation_time ORDER BY s.batch_id DESC) = 1
), j AS (
  SELECT t.*, {', '.join(f'src.{c} AS s_{c}' for c in ['location_sk', 'date_sk', 'observation_time', 'source_system', 'batch_id'] + _AIR_ALL)},
         t.location_sk IS NOT NULL AS in_t, src.location_sk IS NOT NULL AS in_s
  FROM fact_air_quality_daily t FULL OUTER JOIN src
    ON t.location_sk = src.location_sk AND t.observation_time = src.observation_time
), a AS (
  SELECT *, NOT in_t AS ins, in_t AND in_s AND (pm2_5 IS DISTINCT FROM s_pm2_5 OR co IS DISTINCT FROM s_co) AS upd FROM j
)
SELECT coalesce(location_sk, s_location_sk) AS location_sk, CASE WHEN ins THEN s_date_sk ELSE date_sk END AS date_sk,
       coalesce(observation_time, s_observation_time) AS observation_time,
       {', '.join(f'CASE WHEN ins OR upd THEN s_{c} ELSE {c} END AS {c}' for c in _AIR_ALL)},
       CASE WHEN ins THEN s_source_system ELSE source_system END AS source_system,
       CASE WHEN ins OR upd THEN s_batch_id ELSE batch_id END AS batch_id,
       CASE WHEN ins OR upd THEN TIMESTAMP '2025-12-01 00:00:00' ELSE loaded_at END AS loaded_at,
       CASE WHEN ins THEN 'insert' WHEN upd THEN 'update' ELSE 'unchanged' END AS action
FROM a
"""

FACT_REPLACE_DAY_SQL = f"""
WITH u AS ({FACT_WEATHER_UPSERT_SQL})
SELECT * EXCLUDE (action) FROM u WHERE observation_date = DATE '2025-11-25'
UNION ALL
SELECT * FROM fact_weather_daily WHERE observation_date IS DISTINCT FROM DATE '2025-11-25'
"""

_WEATHER_SOURCE_KEYS = f"""
SELECT l.location_sk, s.observation_time
FROM ({STG_OBSERVATION_SQL}) s JOIN dim_location l ON l.location_id = s.location_id
JOIN dim_date d ON d.full_date = s.observation_date
"""

PUBLISH_LATE_DAYS_SQL = f"""
WITH u AS ({FACT_WEATHER_UPSERT_SQL}),
k AS ({_WEATHER_SOURCE_KEYS}),
staged AS (SELECT u.* FROM u JOIN k ON k.location_sk = u.location_sk AND k.observation_time = u.observation_time),
days AS (SELECT DISTINCT observation_date FROM staged)
SELECT * EXCLUDE (action, loaded_at) FROM staged
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM fact_weather_daily
WHERE observation_date IS NULL OR observation_date NOT IN (SELECT observation_date FROM days)
"""

TABLE_COPY_SQL = "SELECT * FROM dim_location"

TRUNCATE_LOAD_SQL = """
SELECT 'raw_weather_observation' AS table_name, count(*) AS rows_written
FROM feed_rows WHERE file_name = 'weatherapi_20251125.csv'
"""

_FIELD_RE = '[^,"]*(?:"(?:[^"]|"")*")?'
_FIELDS = (f"list_transform(regexp_extract_all(',' || {{t}}, ',({_FIELD_RE})', 1), "
           "lambda x: CASE WHEN starts_with(x, '\"') THEN replace(x[2:-2], '\"\"', '\"') "
           "WHEN contains(x, '\"') THEN x[:strpos(x, '\"')] || replace(x[strpos(x, '\"') + 1:-2], '\"\"', '\"') || '\"' ELSE x END)")

_BOUND_LINES = f"""
WITH h AS (
  SELECT file_name, starts_with(text, chr(65279)) AS has_bom,
         list_transform({_FIELDS.format(t="regexp_replace(text, '^' || chr(65279), '')")}, lambda x: trim(x)) AS header
  FROM feed_lines WHERE line_no = 1
), d AS (
  SELECT file_name, line_no, text, regexp_full_match(text, '{_FIELD_RE}(?:,{_FIELD_RE})*') AS ok
  FROM feed_lines WHERE line_no > 1 AND text <> ''
), b AS (
  SELECT d.*, h.header, CASE WHEN d.ok THEN {_FIELDS.format(t="d.text")} END AS fields FROM d JOIN h USING (file_name)
)
"""

CSV_SCAN_BY_HEADER_SQL = _BOUND_LINES + "SELECT file_name, line_no, " + ", ".join(
    f'fields[list_position(header, \'{c}\')] AS "{c}"' for c in _SNAPSHOT
) + " FROM b WHERE ok"

DATED_FILE_SCAN_SQL = _BOUND_LINES + (
    "SELECT file_name, line_no, DATE '2025-11-25' AS file_date, "
    + ", ".join(f'fields[list_position(header, \'{c}\')] AS "{c}"' for c in _SNAPSHOT)
    + " FROM b WHERE ok AND regexp_extract(file_name, '([^/]*)$', 1) = 'weatherapi_20251125.csv'"
)

_LAYOUT_V3 = _SNAPSHOT
_LAYOUT_V2 = [c for c in _SNAPSHOT if c not in ("localtime_epoch", "is_day", "condition_icon")]
_LAYOUT_V1 = [c for c in _LAYOUT_V2 if c not in ("country", "lat", "lon", "tz_id", "localtime", "gust_kph", "gust_mph")]


def _list(cols: list[str]) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


LAYOUT_DRIFT_PROFILE_SQL = _BOUND_LINES.replace("JOIN h USING (file_name)", "LEFT JOIN h USING (file_name)") + f"""
SELECT h.file_name, CAST(len(h.header) AS INTEGER) AS header_columns,
       CASE WHEN h.header = {_list(_LAYOUT_V1)} THEN 'v1' WHEN h.header = {_list(_LAYOUT_V2)} THEN 'v2'
            WHEN h.header = {_list(_LAYOUT_V3)} THEN 'v3' ELSE 'other' END AS layout,
       h.has_bom,
       count(b.line_no) AS data_lines,
       count(*) FILTER (WHERE b.ok AND len(b.fields) < len(h.header)) AS short_lines,
       count(*) FILTER (WHERE b.ok AND len(b.fields) > len(h.header)) AS long_lines,
       count(*) FILTER (WHERE b.line_no IS NOT NULL AND NOT b.ok) AS bad_lines
FROM h LEFT JOIN b USING (file_name)
GROUP BY h.file_name, h.header, h.has_bom
"""

REQUEST_PLAN_SQL = """
SELECT coalesce(regexp_replace(code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS code,
       'https://api.weather.example/v1/current.json?key=API_KEY&q='
       || replace(coalesce(regexp_replace(api_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ''), ' ', '%20')
       || '&aqi=yes' AS url
FROM location_catalogue
"""

SNAPSHOT_CSV_SINK_SQL = """
SELECT file_name, count(*) AS data_lines FROM feed_rows GROUP BY 1
"""

_REQUIRED_PATHS = (
    [f"$.location.{f}" for f in ["country", "lat", "lon", "tz_id", "localtime_epoch", "localtime"]]
    + [f"$.current.{f}" for f in ["last_updated", "is_day", "humidity", "cloud", "wind_degree", "wind_dir", "temp_c",
                                  "temp_f", "feelslike_c", "feelslike_f", "wind_kph", "wind_mph", "gust_kph",
                                  "gust_mph", "pressure_mb", "pressure_in", "precip_mm", "precip_in", "uv", "vis_km",
                                  "vis_miles"]]
    + [f"$.current.condition.{f}" for f in ["text", "icon", "code"]]
    + [f'$.current.air_quality."{f}"' for f in ["us-epa-index", "gb-defra-index", "co", "no2", "o3", "so2", "pm2_5",
                                                "pm10"]]
)
_REASON = (
    "CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status' "
    "WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'parse_error' "
    "WHEN " + " OR ".join(f"json_extract_string(body, '{p}') IS NULL" for p in _REQUIRED_PATHS)
    + " THEN 'missing_field' END"
)

REJECT_SPLIT_SQL = f"""
SELECT execution_id, location_code, http_status, ({_REASON}) IS NULL AS accepted, {_REASON} AS reason
FROM api_responses
"""

BATCH_COMPLETENESS_SQL = f"""
WITH codes AS (SELECT DISTINCT coalesce(regexp_replace(code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS code
               FROM location_catalogue),
good AS (SELECT DISTINCT execution_id,
                coalesce(regexp_replace(location_code, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS code
         FROM api_responses WHERE ({_REASON}) IS NULL),
ok AS (SELECT g.execution_id, g.code FROM good g JOIN codes c ON c.code = g.code),
b AS (SELECT DISTINCT execution_id FROM api_responses),
s AS (SELECT b.execution_id, count(ok.code) AS succeeded FROM b LEFT JOIN ok USING (execution_id) GROUP BY 1),
f AS (SELECT b.execution_id, list_sort(list(c.code)) AS failed_codes FROM b, codes c
      WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.execution_id = b.execution_id AND ok.code = c.code)
      GROUP BY 1)
SELECT s.execution_id, (SELECT count(*) FROM codes) AS expected, s.succeeded,
       (SELECT count(*) FROM codes) - s.succeeded AS failed, coalesce(f.failed_codes, []) AS failed_codes,
       (SELECT count(*) FROM codes) - s.succeeded = 0 AS accepted,
       CASE WHEN (SELECT count(*) FROM codes) - s.succeeded = 0 THEN s.succeeded ELSE 0 END AS records
FROM s LEFT JOIN f USING (execution_id)
"""

_FINITE = "CASE WHEN isfinite({c}) THEN {c} END"
REGION_DAY_SUMMARY_SQL = f"""
WITH w AS (SELECT l.region, f.observation_date AS day, f.* FROM fact_weather_daily f JOIN dim_location l USING (location_sk)),
a AS (SELECT l.region, CAST(f.observation_time AS DATE) AS day, f.* FROM fact_air_quality_daily f JOIN dim_location l USING (location_sk)),
ws AS (SELECT region, day, avg(m) AS avg_temp_c FROM (
         SELECT region, day, location_sk, avg({_FINITE.format(c='temp_c')}) AS m FROM w GROUP BY ALL) GROUP BY ALL),
asn AS (SELECT region, day, avg(m) AS avg_pm2_5 FROM (
         SELECT region, day, location_sk, avg({_FINITE.format(c='pm2_5')}) AS m FROM a GROUP BY ALL) GROUP BY ALL),
wd AS (SELECT region, day, count(DISTINCT location_sk) AS n, min({_FINITE.format(c='temp_c')}) AS lo,
              max({_FINITE.format(c='temp_c')}) AS hi, max({_FINITE.format(c='precip_mm')}) AS rain FROM w GROUP BY ALL),
ad AS (SELECT region, day, count(DISTINCT location_sk) AS n, max(us_epa_index) AS epa FROM a GROUP BY ALL),
c AS (SELECT region, day, code, row_number() OVER (PARTITION BY region, day ORDER BY n DESC, code) AS r FROM (
        SELECT w.region, w.day, c.code, count(DISTINCT w.location_sk) AS n
        FROM w JOIN dim_weather_condition c USING (condition_sk) GROUP BY ALL)),
k AS (SELECT region, day FROM w UNION SELECT region, day FROM a)
SELECT k.region, k.day, coalesce(wd.n, 0) AS weather_stations, coalesce(ad.n, 0) AS air_stations, wd.lo AS min_temp_c,
       wd.hi AS max_temp_c, ws.avg_temp_c, wd.rain AS max_precip_mm, c.code AS main_condition_code, asn.avg_pm2_5,
       ad.epa AS max_us_epa_index
FROM k LEFT JOIN wd USING (region, day) LEFT JOIN ad USING (region, day) LEFT JOIN ws USING (region, day)
LEFT JOIN asn USING (region, day) LEFT JOIN c ON c.region = k.region AND c.day = k.day AND c.r = 1
"""

AIR_WITH_WEATHER_SQL = """
SELECT a.location_sk, a.observation_time, a.pm2_5, a.pm10, a.us_epa_index, w.observation_time AS weather_time,
       CAST(floor(epoch(a.observation_time - w.observation_time)) AS BIGINT) AS age_seconds, w.temp_c, w.humidity_pct,
       w.wind_kph, w.precip_mm, w.condition_sk
FROM fact_air_quality_daily a ASOF LEFT JOIN fact_weather_daily w
  ON a.location_sk = w.location_sk AND a.observation_time >= w.observation_time
"""

PUBLISH_HISTORY_SQL = """
WITH r AS (SELECT CAST(l.start_time AS DATE) AS day, l.* FROM (SELECT DISTINCT * FROM process_log) l
           JOIN process_config c USING (config_process_id)
           WHERE l.status = 'success' AND starts_with(c.process_name, 'LOD_DW_')),
n AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY start_time DESC, execution_id DESC, config_process_id DESC) AS back FROM r),
p AS (SELECT day, count(*) AS replacements, list(execution_id ORDER BY back DESC) AS run_ids,
             any_value(execution_id) FILTER (back = 1) AS last_run_id,
             any_value(config_process_id) FILTER (back = 1) AS last_config_process_id,
             any_value(start_time) FILTER (back = 1) AS last_replaced_at FROM n GROUP BY day),
w AS (SELECT observation_date AS day, count(*) AS weather_rows FROM fact_weather_daily GROUP BY 1),
a AS (SELECT CAST(observation_time AS DATE) AS day, count(*) AS air_rows FROM fact_air_quality_daily GROUP BY 1)
SELECT day, coalesce(replacements, 0) AS replacements, coalesce(run_ids, []) AS run_ids, last_run_id, last_config_process_id,
       last_replaced_at, coalesce(weather_rows, 0) AS weather_rows, coalesce(air_rows, 0) AS air_rows
FROM p FULL JOIN w USING (day) FULL JOIN a USING (day)
"""

_WATCHED = ["temp_c", "condition_sk", "pressure_mb", "wind_kph"]
_MEASURED = ["condition_sk", "is_day", "humidity_pct", "cloud_pct", "wind_deg", "wind_dir", "temp_c", "temp_f", "feelslike_c",
             "feelslike_f", "pressure_mb", "pressure_in", "precip_mm", "precip_in", "uv_index", "vis_km", "vis_miles",
             "wind_kph", "wind_mph", "gust_kph", "gust_mph"]


def _differ(columns: list[str]) -> str:
    return " OR ".join(f"s.{c} IS DISTINCT FROM e.{c}" for c in columns)


WEATHER_FACT_AUDIT_SQL = f"""
WITH o AS ({STG_OBSERVATION_SQL}),
k AS (SELECT l.location_sk, c.condition_sk, o.* FROM o JOIN dim_location l ON l.location_id = o.location_id
      LEFT JOIN dim_weather_condition c ON c.condition_id = o.condition_id JOIN dim_date d ON d.full_date = o.observation_date),
e AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY location_sk, observation_time
                                                ORDER BY batch_id DESC NULLS FIRST, observation_id) = 1),
m AS (SELECT coalesce(s.observation_date, e.observation_date) AS observation_date,
             CASE WHEN s.location_sk IS NULL THEN 'missing' WHEN e.location_sk IS NULL THEN 'extra'
                  WHEN {_differ(_WATCHED)} THEN 'stale' WHEN {_differ(_MEASURED)} THEN 'drifted' ELSE 'same' END AS mark
      FROM fact_weather_daily s FULL JOIN e ON s.location_sk = e.location_sk AND s.observation_time = e.observation_time)
SELECT observation_date, count(*) FILTER (mark = 'missing') AS missing, count(*) FILTER (mark = 'extra') AS extra,
       count(*) FILTER (mark = 'stale') AS stale, count(*) FILTER (mark = 'drifted') AS drifted,
       count(*) FILTER (mark = 'same') AS same
FROM m GROUP BY 1
"""

EXTRACT_RUN_CLOSE_SQL = f"""
WITH o AS ({BATCH_COMPLETENESS_SQL})
SELECT l.config_process_id, l.execution_id, l.start_time,
       CASE WHEN o.failed IS NULL THEN l.status WHEN o.failed = 0 THEN 'success' ELSE 'failed' END AS status,
       CASE WHEN o.failed IS NULL THEN l.end_time ELSE TIMESTAMP '2025-12-01 00:00:00' END AS end_time,
       CASE WHEN o.failed IS NULL THEN l.records_inserted ELSE o.records END AS records_inserted,
       CASE WHEN o.failed IS NULL THEN l.records_failed ELSE o.failed END AS records_failed,
       CASE WHEN o.failed IS NULL THEN l.error_message WHEN o.failed > 0 THEN format(
            'Extract FAILED: {{}}/{{}} locations failed. STRICT MODE requires all locations to succeed.', o.failed, o.expected)
       END AS error_message, o.expected, o.succeeded, o.failed_codes
FROM process_log l LEFT JOIN o ON o.execution_id = l.execution_id
"""

STATION_OUTAGES_SQL = f"""
WITH d AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (
             SELECT DISTINCT strptime(regexp_extract(file_name, 'weatherapi_([0-9]{{8}})\\.csv', 1), '%Y%m%d')::DATE AS day FROM feed_rows)),
s AS (SELECT DISTINCT {_clean('code')} AS location_code FROM location_catalogue WHERE {_clean('code')} IS NOT NULL),
seen AS (SELECT DISTINCT {_clean('location_code')} AS location_code,
                strptime(regexp_extract(file_name, 'weatherapi_([0-9]{{8}})\\.csv', 1), '%Y%m%d')::DATE AS day FROM feed_rows),
missing AS (SELECT s.location_code, d.day, d.n, d.n - row_number() OVER (PARTITION BY s.location_code ORDER BY d.n) AS run
            FROM s, d WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.location_code = s.location_code AND seen.day = d.day))
SELECT location_code, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       max(n) = (SELECT max(n) FROM d) AS ongoing
FROM missing GROUP BY location_code, run
"""

_TRIMMED = "coalesce(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"
_DEGREES = "[-+]?[0-9]*\\.?[0-9]+"
MISPLACED_STATIONS_SQL = f"""
WITH g AS (SELECT execution_id, {_TRIMMED.format(c='location_code')} AS location_code, json_extract_string(body, '$.location.country') AS country,
                  CAST(json_extract(body, '$.location.lat') AS DOUBLE) AS lat_value, CAST(json_extract(body, '$.location.lon') AS DOUBLE) AS lon_value
           FROM api_responses WHERE ({_REASON}) IS NULL),
t AS (SELECT *, format('{{:.4f}}', lat_value) AS lat, format('{{:.4f}}', lon_value) AS lon FROM g),
q AS (SELECT {_TRIMMED.format(c='code')} AS location_code,
             min(CASE WHEN regexp_full_match({_TRIMMED.format(c='api_name')}, '{_DEGREES},{_DEGREES}') THEN {_TRIMMED.format(c='api_name')} END) AS asked
      FROM location_catalogue GROUP BY 1),
p AS (SELECT t.location_code, t.country, t.lat, t.lon, any_value(q.asked) AS asked, count(DISTINCT t.execution_id) AS batches
      FROM t JOIN q USING (location_code) GROUP BY 1, 2, 3, 4),
r AS (SELECT *, radians(CAST(split_part(asked, ',', 1) AS DOUBLE)) AS la, radians(CAST(split_part(asked, ',', 2) AS DOUBLE)) AS lo,
             radians(CAST(lat AS DOUBLE)) AS lb, radians(CAST(lon AS DOUBLE)) AS lp FROM p),
k AS (SELECT *, CASE WHEN asked IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(pow(sin((lb - la) / 2), 2) + cos(la) * cos(lb) * pow(sin((lp - lo) / 2), 2)))) END AS distance_km FROM r)
SELECT location_code, country, lat, lon, country <> 'Vietnam' AS wrong_country, distance_km, batches
FROM k WHERE country <> 'Vietnam' OR distance_km > 25
"""

REPAIR_LOCATION_DIMENSION_SQL = f"""
WITH r AS (
  SELECT {_clean('location_name')} AS n, {_clean('execution_id')} AS b, {_clean('tz_id')} AS tz, {_clean('country')} AS c FROM feed_rows
), t AS (
  SELECT n, tz, row_number() OVER (PARTITION BY n ORDER BY b DESC NULLS FIRST, tz) AS k FROM r WHERE tz IS NOT NULL
), o AS (
  SELECT n, c, row_number() OVER (PARTITION BY n ORDER BY b DESC NULLS FIRST, c) AS k FROM r WHERE c IS NOT NULL
), m AS (
  SELECT d.*, coalesce(o.c, d.country) AS new_country, CASE WHEN t.tz IS NOT NULL THEN t.tz
         WHEN regexp_full_match(d.tz_id, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') THEN NULL ELSE d.tz_id END AS new_tz
  FROM dim_location d LEFT JOIN t ON t.n = d.location_id AND t.k = 1 LEFT JOIN o ON o.n = d.location_id AND o.k = 1
), f AS (SELECT *, new_country IS DISTINCT FROM country OR new_tz IS DISTINCT FROM tz_id AS corrected FROM m)
SELECT location_sk, location_id, new_country AS country, new_tz AS tz_id,
       CASE WHEN corrected THEN TIMESTAMP '2025-12-01 00:00:00' ELSE updated_at END AS updated_at, corrected
FROM f
"""

RECOVER_AIR_HISTORY_SQL = f"""
WITH r AS (
  SELECT {_clean('location_name')} AS n, {_clean('execution_id')} AS b, {_clean('"localtime"')} AS l, {_clean('extract_time')} AS e
  FROM feed_rows
), t AS (
  SELECT n, b, coalesce(
    min(CASE WHEN regexp_full_match(l, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST(l || ':00' AS TIMESTAMP) END),
    min(CASE WHEN regexp_full_match(e, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST(e AS TIMESTAMP) END)) AS at
  FROM r GROUP BY n, b
), w AS (
  SELECT d.location_sk, c.date_sk, t.at AS observation_time, s.* EXCLUDE (observation_time),
         row_number() OVER (PARTITION BY d.location_sk, t.at ORDER BY s.batch_id DESC, s.aq_id) AS k
  FROM ({STG_AIR_QUALITY_SQL}) s JOIN t ON t.n = s.location_id AND t.b = s.batch_id
  JOIN dim_location d ON d.location_id = s.location_id JOIN dim_date c ON c.full_date = CAST(t.at AS DATE)
  WHERE NOT EXISTS (SELECT 1 FROM dim_date x WHERE x.full_date = CAST(s.observation_time AS DATE))
    AND NOT EXISTS (SELECT 1 FROM fact_air_quality_daily f WHERE f.location_sk = d.location_sk AND f.observation_time = t.at)
)
SELECT location_sk, date_sk, observation_time, co, no2, o3, so2, pm2_5, pm10, us_epa_index, gb_defra_index, source_system, batch_id,
       TIMESTAMP '2025-12-01 00:00:00' AS loaded_at
FROM w WHERE k = 1
"""
