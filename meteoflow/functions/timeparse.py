"""Reading-time text to an instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time accepted for reading times: date, 'T' or one space,
# time, optional 1-6 digit fraction, optional 'Z' or +HH:MM / -HH:MM offset,
# with nothing before or after.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_instant(text: Column) -> Column:
    """Parse ISO text into a UTC instant; NULL when the text is not of that shape.

    The offset is honoured and text without one is read as UTC, whatever the
    session time zone.  Impossible dates (Feb 30) give NULL.
    """
    has_offset = text.rlike(r"(Z|[+-]\d{2}:\d{2})\z")
    normalised = F.concat(
        F.replace(text, F.lit(" "), F.lit("T")),
        F.when(has_offset, F.lit("")).otherwise(F.lit("Z")),
    )
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(normalised))


def utc_wall_clock(instant: Column) -> Column:
    """The instant as a timestamp without time zone holding its UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def utc_instant(text: str) -> Column:
    """A literal time such as an ``as_of`` ('YYYY-MM-DD HH:MM:SS', optional offset), read as UTC."""
    return parse_instant(F.lit(text))


def utc_hour(instant: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(instant) / F.lit(hour_us)).cast("long") * F.lit(hour_us))
