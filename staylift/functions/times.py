"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    transform,
    trim,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from staylift.errors import InputError

OBSERVATION_END = date(2025, 7, 15)
MICROS_PER_DAY = 86_400_000_000

# Matches a date with an optional time, fractional seconds and UTC offset. Date validity is checked separately.
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return ((value - pmod(value, lit(divisor))) / divisor).cast("bigint")


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_micros(unix_date(lit(day)).cast("bigint") * MICROS_PER_DAY)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def as_utc_timestamp(df: DataFrame, name: str) -> Column:
    """Convert a column to a timestamp, treating dates as UTC midnight and naive timestamps as UTC."""
    column = col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return column
    if isinstance(data_type, DateType):
        return utc_midnight(column)
    if isinstance(data_type, TimestampNTZType):
        return concat(column.cast("string"), lit("Z")).cast("timestamp_ltz")
    raise InputError(
        f"column {name} must be a date or a timestamp, not {data_type.simpleString()}"
    )


def days_before(instant: Column, as_of: Column | date = OBSERVATION_END) -> Column:
    """Return whole days from ``instant`` to UTC midnight of ``as_of``: an hour before gives 0, an hour after -1."""
    return floor_divide(
        unix_micros(utc_midnight(as_of)) - unix_micros(instant), MICROS_PER_DAY
    )


def parse_utc(text: Column) -> Column:
    """Parse an ISO-style string as a timestamp truncated to microseconds, or return null if it is invalid.

    The UTC offset is applied manually because Spark's cast rejects offsets beyond 18 hours.
    """
    time_part = when(length(text) == 10, " 00:00:00").otherwise(
        regexp_extract(text, "[ T][0-9:.]{8,15}", 0)
    )
    unadjusted = concat(text.substr(1, 10), time_part, lit("Z")).try_cast(
        "timestamp_ltz"
    )
    sign = when(length(text) > 19, text.substr(-6, 1))
    minutes = text.substr(-5, 2).try_cast("bigint") * 60 + text.substr(-2, 2).try_cast(
        "bigint"
    )
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return when(
        text.rlike(TIME_PATTERN),
        timestamp_micros(unix_micros(unadjusted) - offset * 60_000_000),
    )


def parse_utc_loosely(text: Column) -> Column:
    """Parse like ``parse_utc``, also accepting other tools' ISO variants such as '2025-7-1 10:00' or offset '+02'."""
    # Wrapping the rarely needed fallback in a lambda keeps it out of the generated code that runs for every row.
    return coalesce(parse_utc(text), transform(array(text), _parse_fallback_formats)[0])


def _parse_fallback_formats(text: Column) -> Column:
    with_seconds = regexp_replace(
        trim(text), r"([ T][0-9]{1,2}:[0-9]{2})(?![0-9:])", "$1:00"
    )
    is_complete = with_seconds.rlike(
        r"\A[0-9]{4}(-[0-9]{1,2}){2}(\z|[ T][0-9]{1,2}(:[0-9]{2}){2})"
    )
    # The cast fails if the suffix adds a second zone or time, so the first successful parse is the correct one.
    candidates = [
        concat(with_seconds, lit(suffix)).try_cast("timestamp_ltz")
        for suffix in ("Z", " 00:00:00Z", "")
    ]
    return when(is_complete, coalesce(*candidates))


def parse_utc_as(text: Column, pattern: str) -> Column:
    """Parse ``text`` as UTC using a Spark datetime pattern without a zone, or return null if it does not match."""
    return try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))


def year_cohort(day: Column) -> Column:
    """Return the date's year as a string, or 'unknown' if the date is null."""
    return coalesce(year(day).cast("string"), lit("unknown"))


def quarter_cohort(day: Column) -> Column:
    """Return the date's quarter, formatted like '2024-Q3', or 'unknown' if the date is null."""
    quarter = concat(year(day).cast("string"), lit("-Q"), F.quarter(day).cast("string"))
    return coalesce(quarter, lit("unknown"))
