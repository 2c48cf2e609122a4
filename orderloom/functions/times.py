"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def count_elapsed_periods(elapsed_micros: Column, period: timedelta) -> Column:
    """Count elapsed periods using floor division, so negative values also round down."""
    period_micros = lit(to_micros(period))
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, period_micros), period_micros
    )


def period_start(period: timedelta, column: str = "publish_time") -> Column:
    """Truncate a timestamp to the start of its tumbling window of length ``period``."""
    epoch_micros = unix_micros(column)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_day(column: str = "publish_time") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        count_elapsed_periods(unix_micros(column), timedelta(days=1)).cast("int")
    )


def utc_month(column: str = "publish_time") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(column), "month")


def published_before(day: date) -> Column:
    """Return a pushdown predicate for messages published before the start of ``day`` in UTC."""
    return col("publish_time") < datetime.combine(day, time(), UTC)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD HH:MM:SS string as a UTC timestamp, or return null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
