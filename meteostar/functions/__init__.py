"""Column expressions for cleaning, typing, hashing, time and formatting of feed values."""

from meteostar.functions.casts import (
    decimal_number,
    digits_long,
    flag_to_boolean,
    float_literal,
    guarded_double,
    guarded_int,
    int_flag_to_boolean,
    lenient_integer,
    strict_float,
    strict_int,
    strict_small_int,
)
from meteostar.functions.formatting import fixed_decimals, plain_decimal
from meteostar.functions.hashing import concat_md5
from meteostar.functions.temporal import (
    date_key,
    day_range,
    day_seconds,
    epoch_or_sentinel,
    epoch_to_wallclock,
    parse_minute_time,
    sentinel_time,
)
from meteostar.functions.text import absolute_url, clean, clean_columns, col_of, optional_column, trim_to_empty

__all__ = [
    "absolute_url", "clean", "clean_columns", "col_of", "concat_md5", "date_key", "day_range", "day_seconds",
    "decimal_number", "digits_long", "epoch_or_sentinel", "epoch_to_wallclock", "fixed_decimals",
    "flag_to_boolean", "float_literal", "guarded_double", "guarded_int", "int_flag_to_boolean",
    "lenient_integer", "optional_column", "parse_minute_time", "plain_decimal", "sentinel_time", "strict_float",
    "strict_int", "strict_small_int", "trim_to_empty",
]
