"""Date and time arithmetic on timezone-naive (`timestamp_ntz`) values.

`date_trunc`, `date_format` and `unix_micros` first convert a `timestamp_ntz` to the session time
zone, which shifts timestamps that fall in a DST gap. These helpers are time zone independent.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_sub,
    expr,
    hour,
    length,
    lit,
    lower,
    lpad,
    overlay,
    unix_micros,
    weekday,
    when,
    window,
)

from footfall.functions.columns import ColumnOrName, to_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

UNIX_EPOCH = datetime(1970, 1, 1)

# Midnight on a Monday before any real timestamp, so bucket indexes are never negative.
_ORIGIN = datetime.min


def moment(value: datetime | date | None) -> Column:
    """Build a `timestamp_ntz` literal. `lit` would interpret a datetime in the system time zone."""
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Build a date literal. `lit` fails on years before 1000, which faulty clocks do produce."""
    return expr(f"DATE '{value.isoformat()}'")


def is_in_dates(date_col: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether a date is one of `dates`."""
    return to_column(date_col).isin([date_literal(value) for value in dates])


def is_in_date_range(
    date_col: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether a date is between `start` and `end` inclusive. None means unbounded."""
    return to_column(date_col).between(
        date_literal(start or date.min), date_literal(end or date.max)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert an instant, such as a broker timestamp, to a `timestamp_ntz` in UTC."""
    return moment(UNIX_EPOCH) + lit(MICROSECOND) * unix_micros(timestamp)


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole units from `start` to `end`, negative if `end` is earlier."""
    return call_function("div", to_column(end) - to_column(start), lit(unit))


def time_bucket_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the time bucket of size `duration` that contains `timestamp`."""
    return elapsed(moment(_ORIGIN), timestamp, duration)


def time_bucket_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `duration`. Weeks start on Monday."""
    return moment(_ORIGIN) + lit(duration) * time_bucket_index(timestamp, duration)


def window_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the Spark tumbling window that contains `timestamp`.

    Matches `time_bucket_start` for durations that evenly divide a day, but is much faster because
    it uses integer arithmetic. Spark allows only one window per transformation and drops rows
    with a null timestamp.
    """
    return window(timestamp, f"{duration // SECOND} seconds")["start"]


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the hour."""
    return day_start(timestamp) + lit(HOUR) * hour(timestamp)


def day_start(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to midnight."""
    return date_of(timestamp).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of `timestamp`."""
    return to_column(timestamp).cast("date")


def monday_of(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before `timestamp`."""
    return date_sub(date_of(timestamp), weekday(date_of(timestamp)))


def day_key(timestamp: ColumnOrName) -> Column:
    """Format `timestamp` as yyyy-MM-dd."""
    return date_of(timestamp).cast("string")


def hour_key(timestamp: ColumnOrName) -> Column:
    """Format `timestamp` as yyyy-MM-dd-HH."""
    return concat(
        day_key(timestamp), lit("-"), lpad(hour(timestamp).cast("string"), 2, "0")
    )


def parse_period_key(key: ColumnOrName) -> tuple[Column, Column]:
    """Parse an hour key or day key into the period's start and duration.

    The start is null for malformed keys and for invalid dates or hours.
    """
    key = to_column(key)
    is_well_formed = key.rlike(r"\A\d{4}-\d{2}-\d{2}(-\d{2})?\z")
    is_hour_key = length(key) == len("yyyy-MM-dd-HH")
    iso = when(is_hour_key, concat(overlay(key, lit("T"), 11), lit(":00"))).otherwise(
        key
    )
    return (
        when(is_well_formed, iso.try_cast("timestamp_ntz")),
        when(is_hour_key, lit(HOUR)).otherwise(lit(DAY)),
    )


def lookback_start(end: ColumnOrName, period: ColumnOrName) -> Column:
    """Subtract an hour, week or calendar month from `end`. Any other period defaults to one day."""
    end, period_name = to_column(end), lower(period)
    return (
        when(period_name == "hour", end - HOUR)
        .when(period_name == "week", end - WEEK)
        .when(period_name == "month", end - expr("INTERVAL 1 MONTH"))
        .otherwise(end - DAY)
    )
