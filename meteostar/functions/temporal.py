"""Time conversions, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteostar.functions.text import col_of

UNIX_EPOCH = dt.datetime(1970, 1, 1)
SENTINEL_DATE = dt.date(1900, 1, 1)
SENTINEL_TIME = dt.datetime(1900, 1, 1)
# Largest epoch second still inside year 9999; larger values are not usable times.
MAX_EPOCH_SECONDS = 253402300799
MIN_EPOCH_SECONDS = -62135596800


def wall_time(value: dt.datetime) -> Column:
    """A wall-clock time as timestamp_ntz, made from text so that no session time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_to_wallclock(epoch: str | Column, zone: str) -> Column:
    """Epoch seconds as the wall-clock time (timestamp_ntz) in the given zone; NULL stays NULL."""
    e = col_of(epoch)
    utc = F.timestamp_add("SECOND", e, wall_time(UNIX_EPOCH))
    usable = e.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(usable, F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def epoch_or_sentinel(epoch: str | Column, zone: str) -> Column:
    """Like epoch_to_wallclock, but 1900-01-01 00:00:00 where the epoch is missing."""
    return F.coalesce(epoch_to_wallclock(epoch, zone), wall_time(SENTINEL_TIME))


def parse_minute_time(text: str | Column) -> Column:
    """yyyy-MM-dd HH:mm text (or a date alone, at midnight) as timestamp_ntz; NULL when unreadable."""
    t = col_of(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?\z"), t.try_cast("timestamp_ntz"))


def sentinel_time(text: str | Column) -> Column:
    """Update-time text as a timestamp: NULL stays NULL, under 10 trimmed characters is 1900-01-01."""
    t = col_of(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(F.length(F.trim(t)) < 10, wall_time(SENTINEL_TIME))
        .otherwise(parse_minute_time(F.trim(t)))
    )


def date_key(d: str | Column) -> Column:
    """The yyyyMMdd integer key of a date."""
    return F.date_format(col_of(d), "yyyyMMdd").cast("int")


def day_range(day: dt.date | str) -> tuple[Column, Column]:
    """Half-open [day 00:00, next day 00:00) bounds as timestamp_ntz literals."""
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time())
    return wall_time(start), wall_time(start + dt.timedelta(days=1))


def day_seconds(interval: Column) -> Column:
    """Whole seconds of the difference of two timestamp_ntz values, fractions cut off."""
    return interval.cast("interval second").cast("bigint")
