"""Column lists and types of the feed, the raw and staging layers, the star schema and the run ledger."""

from __future__ import annotations

# The daily snapshot columns in file order (the current, 43-column layout).
SNAPSHOT_COLUMNS = [
    "execution_id", "location_name", "location_code", "region", "country", "lat", "lon", "tz_id",
    "localtime_epoch", "localtime", "temp_c", "temp_f", "feels_like_c", "feels_like_f", "humidity",
    "wind_kph", "wind_mph", "wind_degree", "wind_dir", "gust_kph", "gust_mph", "pressure_mb",
    "pressure_in", "precip_mm", "precip_in", "cloud", "uv", "vis_km", "vis_miles", "is_day",
    "condition_text", "condition_icon", "condition_code", "aqi_us", "aqi_gb", "pm2_5", "pm10", "co",
    "no2", "o3", "so2", "last_updated", "extract_time",
]

# Columns missing from the older snapshot layouts.
V2_MISSING = ["localtime_epoch", "is_day", "condition_icon"]
V1_MISSING = V2_MISSING + ["country", "lat", "lon", "tz_id", "localtime", "gust_kph", "gust_mph"]

LAYOUTS = {
    "v1": [c for c in SNAPSHOT_COLUMNS if c not in V1_MISSING],
    "v2": [c for c in SNAPSHOT_COLUMNS if c not in V2_MISSING],
    "v3": list(SNAPSHOT_COLUMNS),
}

SOURCE_SYSTEM = "WeatherAPI"
PENDING = "pending"

# Measures typed by the guarded decimal rule: (snapshot column, staged column).
GUARDED_MEASURES = [
    ("temp_c", "temp_c"), ("temp_f", "temp_f"), ("feels_like_c", "feelslike_c"),
    ("feels_like_f", "feelslike_f"), ("pressure_mb", "pressure_mb"), ("pressure_in", "pressure_in"),
    ("precip_mm", "precip_mm"), ("precip_in", "precip_in"), ("uv", "uv_index"), ("vis_km", "vis_km"),
    ("vis_miles", "vis_miles"), ("wind_kph", "wind_kph"), ("wind_mph", "wind_mph"),
    ("gust_kph", "gust_kph"), ("gust_mph", "gust_mph"),
]

POLLUTANTS = ["co", "no2", "o3", "so2", "pm2_5", "pm10"]
AQ_INDEXES = ["us_epa_index", "gb_defra_index"]

RAW_LOCATION_COLUMNS = [
    "name", "region", "country", "lat", "lon", "tz_id", "localtime", "localtime_epoch",
    "source_system", "batch_id",
]
RAW_CONDITION_COLUMNS = ["code", "text", "icon", "source_system", "batch_id"]
RAW_AIR_QUALITY_COLUMNS = ["location_name"] + POLLUTANTS + AQ_INDEXES + ["source_system", "batch_id"]
# The text fields of a raw observation, in table order (feels_like_* renamed feelslike_*).
RAW_OBSERVATION_TEXT = [
    "last_updated", "temp_c", "temp_f", "feelslike_c", "feelslike_f", "humidity", "cloud", "vis_km",
    "vis_miles", "uv", "gust_mph", "gust_kph", "wind_mph", "wind_kph", "wind_degree", "wind_dir",
    "pressure_mb", "pressure_in", "precip_mm", "precip_in",
]
RAW_OBSERVATION_COLUMNS = RAW_OBSERVATION_TEXT + ["location_name", "is_day", "source_system", "batch_id"]

WEATHER_MEASURES = [
    "temp_c", "temp_f", "feelslike_c", "feelslike_f", "pressure_mb", "pressure_in", "precip_mm",
    "precip_in", "uv_index", "vis_km", "vis_miles", "wind_kph", "wind_mph", "gust_kph", "gust_mph",
]
WEATHER_COLUMNS = ["is_day", "humidity_pct", "cloud_pct", "wind_deg", "wind_dir"] + WEATHER_MEASURES

STG_LOCATION_COLUMNS = [
    "location_id", "city", "region", "country", "lat", "lon", "tz_id", "localtime", "localtime_epoch",
    "record_status", "hash_key", "source_system", "batch_id",
]
STG_CONDITION_COLUMNS = [
    "condition_id", "code", "text", "icon", "record_status", "hash_key", "source_system", "batch_id",
]
STG_OBSERVATION_COLUMNS = (
    ["observation_id", "location_id", "condition_id", "observation_date", "observation_time"]
    + WEATHER_COLUMNS + ["record_status", "hash_key", "source_system", "batch_id"]
)
STG_AIR_QUALITY_COLUMNS = (
    ["aq_id", "location_id", "observation_time"] + POLLUTANTS + AQ_INDEXES
    + ["record_status", "hash_key", "source_system", "batch_id"]
)

DIM_LOCATION_COLUMNS = [
    "location_sk", "location_id", "city", "region", "country", "lat", "lon", "tz_id", "localtime",
    "localtime_epoch", "hash_key", "updated_at",
]
DIM_CONDITION_COLUMNS = ["condition_sk", "condition_id", "code", "text", "icon", "hash_key", "updated_at"]
DIM_DATE_COLUMNS = ["date_sk", "full_date"]

FACT_WEATHER_COLUMNS = (
    ["location_sk", "condition_sk", "date_sk", "observation_date", "observation_time"]
    + WEATHER_COLUMNS + ["source_system", "batch_id", "loaded_at"]
)
FACT_AIR_COLUMNS = (
    ["location_sk", "date_sk", "observation_time"] + POLLUTANTS + AQ_INDEXES
    + ["source_system", "batch_id", "loaded_at"]
)

FACT_WEATHER_DDL = (
    "location_sk bigint, condition_sk bigint, date_sk int, observation_date date, "
    "observation_time timestamp_ntz, is_day boolean, humidity_pct smallint, cloud_pct smallint, "
    "wind_deg int, wind_dir string, temp_c double, temp_f double, feelslike_c double, "
    "feelslike_f double, pressure_mb double, pressure_in double, precip_mm double, precip_in double, "
    "uv_index double, vis_km double, vis_miles double, wind_kph double, wind_mph double, "
    "gust_kph double, gust_mph double, source_system string, batch_id string, loaded_at timestamp_ntz"
)
FACT_AIR_DDL = (
    "location_sk bigint, date_sk int, observation_time timestamp_ntz, co double, no2 double, "
    "o3 double, so2 double, pm2_5 double, pm10 double, us_epa_index int, gb_defra_index int, "
    "source_system string, batch_id string, loaded_at timestamp_ntz"
)
DIM_LOCATION_DDL = (
    "location_sk bigint, location_id string, city string, region string, country string, "
    "lat double, lon double, tz_id string, localtime timestamp_ntz, localtime_epoch bigint, "
    "hash_key string, updated_at timestamp_ntz"
)
DIM_CONDITION_DDL = (
    "condition_sk bigint, condition_id string, code int, text string, icon string, hash_key string, "
    "updated_at timestamp_ntz"
)
DIM_DATE_DDL = "date_sk int, full_date date"

PROCESS_LOG_DDL = (
    "config_process_id bigint, execution_id string, status string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, records_inserted int, records_failed int, error_message string"
)
PROCESS_CONFIG_DDL = (
    "config_process_id bigint, process_name string, process_type string, source_path string, "
    "target_database string, target_table string, is_active boolean"
)

# Stage prefixes of the daily process names.
STAGES = ["EXT", "LOD_STG", "TRF_STG", "LOD_DW"]
