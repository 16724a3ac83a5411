"""ISO 8601 parsing and timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)"
_ISO_8601_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d(?:T{_TIME_PATTERN}(?:{_UTC_OFFSET_PATTERN})?)?\z"
)


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 date with optional time and offset, truncating to milliseconds. Invalid input gives null.

    Spark's cast is more lenient, requires seconds before an offset and defaults to the session time
    zone. The format is therefore validated first, and missing seconds and UTC are added explicitly.
    """
    with_seconds = f"""
        CASE WHEN substr({text}, 17, 1) = ':' THEN {text}
             WHEN length({text}) = 10 THEN {text} || 'T00:00:00'
             ELSE substr({text}, 1, 16) || ':00' || substr({text}, 17) END"""
    has_offset = f"endswith({text}, 'Z') OR contains({text}, '+') OR contains(substr({text}, 11), '-')"
    timestamp = (
        f"try_cast({with_seconds} || if({has_offset}, '', 'Z') AS timestamp_ltz)"
    )
    return F.when(
        F.col(text).rlike(_ISO_8601_PATTERN),
        F.expr(f"timestamp_millis(unix_millis({timestamp}))"),
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def shift_timestamp(timestamp: str, duration: timedelta) -> Column:
    """Add `duration` to the timestamp. Unlike adding an interval, this ignores daylight saving time."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)}L)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds, negative if `end` is before `start`."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def floor_div(dividend: str, divisor: int | str) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.expr(f"({dividend} - pmod({dividend}, {divisor})) div {divisor}")


def time_bucket(timestamp: str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of the given width that contains the timestamp."""
    return floor_div(f"unix_micros({timestamp})", to_micros(width))


def time_bucket_start(timestamp: str, width: timedelta) -> Column:
    """Return the start time of the epoch-aligned bucket that contains the timestamp."""
    return F.timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def utc_date(timestamp: str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: str) -> Column:
    """Return the timestamp's hour of the day in UTC, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, timedelta(hours=1)), F.lit(24)).cast("int")
