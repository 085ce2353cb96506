"""UTC time arithmetic.

Everything is computed from epoch microseconds, so results are independent of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp format of trade messages: UTC, whole seconds, no offset.
ISO_SECONDS_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def floor_time(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window of length ``duration`` that contains ``ts``."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def shift_time(ts: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_micros(ts), to_micros(DAY)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    return pmod(floor_div(unix_micros(ts), to_micros(HOUR)), lit(24)).cast("int")


def format_iso_seconds(ts: Column | str) -> Column:
    """Format ``ts`` in UTC as ``2024-02-27T02:13:20``, truncating fractional seconds."""
    ts_ntz = timestamp_add(
        "SECOND", unix_seconds(ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    return replace(ts_ntz.cast("string"), lit(" "), lit("T"))


def parse_iso_seconds(text: Column) -> Column:
    """Parse a UTC timestamp matching ``ISO_SECONDS_PATTERN``; null for other formats and invalid dates or times."""
    return when(
        text.rlike(ISO_SECONDS_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
