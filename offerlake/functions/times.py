"""Timestamp arithmetic that is independent of the session time zone.

Spark's date functions, and even its day-time intervals, depend on the session time zone and its daylight
saving rules. These helpers use microseconds since the epoch instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.columns import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
MARKET_TIMEZONE = "America/Sao_Paulo"

_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Raise ValueError for a naive datetime rather than assume a time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    return F.lit(to_utc(dt))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Return the number of whole periods between two timestamps."""
    return F.call_function("div", micros_between(start, end), F.lit(to_micros(period)))


def shift_timestamp(time: ColumnOrName, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def descending_time_key(time: ColumnOrName) -> Column:
    """Return a sort key that orders timestamps newest first, for use inside a struct."""
    return -F.unix_micros(time)


def period_number(time: ColumnOrName, period: timedelta = HOUR) -> Column:
    """Return the number of whole periods from the epoch to the timestamp."""
    return F.floor(F.unix_seconds(time) / period.total_seconds())


def hour_start(time: ColumnOrName) -> Column:
    return F.timestamp_micros(period_number(time, HOUR) * to_micros(HOUR))


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def local_time(time: ColumnOrName, zone: str = MARKET_TIMEZONE) -> Column:
    """Convert a timestamp to wall-clock time (TIMESTAMP_NTZ) in `zone`."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def local_date(time: ColumnOrName, zone: str = MARKET_TIMEZONE) -> Column:
    return local_time(time, zone).cast("date")


def parse_zoned_time(text: ColumnOrName) -> Column:
    """Parse a valid ISO 8601 timestamp ending in Z or a UTC offset. Return null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    parsed = F.translate(with_seconds, ",", ".").try_cast("timestamp_ltz")
    return F.when(as_column(text).rlike(_ZONED_TIMESTAMP_PATTERN), parsed)
