"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    hour,
    lit,
    regexp_replace,
    replace,
    unix_micros,
    weekday,
    when,
)

# The resolution of a timestamp.
ONE_MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the number of the fixed-width time bucket that contains the timestamp."""
    return call_function("div", ts - timestamp_literal(datetime.min), lit(width))


def floor_time(ts: Column, width: timedelta) -> Column:
    """Round the timestamp down to the start of its fixed-width time bucket."""
    return timestamp_literal(datetime.min) + lit(width) * time_bucket(ts, width)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return call_function("div", end - start, lit(ONE_MICROSECOND)) / 1e6


def is_office_hours(ts: Column) -> Column:
    """Check whether the timestamp falls on Monday to Friday, from 08:00 to 18:00 (exclusive)."""
    return (weekday(ts) < 5) & hour(ts).between(8, 17)


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset to UTC. Return null for any other text."""
    pattern = (
        r"^([0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2}):?([0-9]{2})"
        r"(?::?([0-9]{2})(?:[.,]([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
    )
    normalized = regexp_replace(text, pattern, "$1-$2-$3 $4:$5:$6.$70$8")
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    micros = unix_micros(when(text.rlike(pattern), with_seconds).try_cast("timestamp"))
    return timestamp_literal(_EPOCH) + lit(ONE_MICROSECOND) * micros
