"""Strict parsers for job board dates and timestamps, plus UTC date arithmetic."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    overlay,
    regexp_extract,
    unix_micros,
    unix_seconds,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIMESTAMP = rf"\A({_DATE}(?:\z|{_TIME}))(?:Z|({_OFFSET}))?\z"
_SECONDS_PER_DAY = 86_400


def parse_instant(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[Thh:mm[:ss[.ffffff]][zone]]`` as a timestamp, returning null for invalid input.

    The zone defaults to UTC and the time to midnight. Spark's cast is too lenient (it accepts
    ``2025`` and padded text), so a regex validates the format and the cast only rejects invalid dates.
    """
    local_time = overlay(
        lit("0000-00-00T00:00:00"), regexp_extract(text, _ISO_TIMESTAMP, 1), 1
    )
    return concat(
        local_time, lit("UTC"), regexp_extract(text, _ISO_TIMESTAMP, 2)
    ).try_cast("timestamp")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null for invalid input."""
    return regexp_extract(text, rf"\A{_DATE}\z", 0).try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def within_utc_days(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows predicate pushdown."""
    bounds = datetime.combine(start_date, time.min, UTC), datetime.combine(
        end_date, time.max, UTC
    )
    return col(timestamp_col).between(
        *(lit(bound.isoformat()).cast("timestamp") for bound in bounds)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact difference between two ``timestamp_ntz`` columns in fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)")
