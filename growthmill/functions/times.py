"""Date and time helpers. All use ``timestamp_ntz`` and are independent of the session time zone."""

from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    convert_timezone,
    expr,
    floor,
    hour,
    lit,
    month,
    overlay,
    sequence,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

PACIFIC = "America/Los_Angeles"
EPOCH = datetime(1970, 1, 1)

GapMode = Literal["boundary", "elapsed"]

# ISO 8601 timestamp components: date and time to the minute, optional seconds, optional offset.
_ISO_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_MINUTE_LENGTH = len("2000-01-01T00:00")


def time_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are used as is; aware ones are converted to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit`` fails on years before 1000, which placeholder dates may use."""
    return lit(day.isoformat()).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return trunc(timestamp, "month")


def month_gap(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def date_spine(start: date, as_of: date) -> Column:
    """Return an array of month starts from ``start`` to the last complete month at ``as_of``."""
    first_month = start.replace(day=1)
    current_month = as_of.replace(day=1)
    if first_month >= current_month:
        return array().cast("array<date>")
    return sequence(
        lit(first_month), add_months(lit(current_month), -1), expr("interval 1 month")
    )


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(timestamp.cast("date")).cast("long") * 24 + hour(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a signed decimal."""
    return (end - start).cast("decimal(18,6)")


def hour_gap(start: Column, end: Column, gap_mode: GapMode = "boundary") -> Column:
    """Return the number of whole hours between two timestamps.

    ``boundary`` counts hour boundaries crossed and ``elapsed`` counts full hours elapsed. For
    example, 10:59 to 10:01 the next day gives 24 and 23, respectively.
    """
    if gap_mode == "boundary":
        return epoch_hour(end) - epoch_hour(start)
    if gap_mode == "elapsed":
        return floor((end - start).cast("long") / 3600)
    raise ValueError(f"gap_mode must be 'boundary' or 'elapsed', not {gap_mode!r}")


def epoch_millis_to_utc(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return _epoch_micros_to_utc(millis * 1000)


def _epoch_micros_to_utc(micros: Column) -> Column:
    return time_literal(EPOCH) + expr("interval '0.000001' second") * micros


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or null if invalid. A missing offset implies UTC."""
    normalized = (
        when(text.rlike(rf"\A{_ISO_MINUTE}{_ISO_SECONDS}{_ISO_OFFSET}\z"), text)
        .when(text.rlike(rf"\A{_ISO_MINUTE}{_ISO_SECONDS}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_ISO_MINUTE}\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"\A{_ISO_MINUTE}{_ISO_OFFSET}\z"),
            overlay(text, lit(":00"), _ISO_MINUTE_LENGTH + 1, 0),
        )
    )
    return _epoch_micros_to_utc(unix_micros(normalized.try_cast("timestamp_ltz")))


def local_time(utc_time: Column, zone: str = PACIFIC) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(zone), utc_time)
