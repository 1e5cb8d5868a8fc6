"""Business dates and time differences.

Timestamps are instants, and business dates use a fixed-offset time zone. All calculations use
epoch microseconds, so results are independent of the session and system time zones.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import floor_div

BUSINESS_ZONE = timezone(timedelta(hours=3))

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def business_date(timestamp: Column | str, zone: timezone = BUSINESS_ZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return F.date_from_unix_date(
        floor_div(_local_micros(timestamp, zone), to_micros(DAY)).cast("int")
    )


def business_month(timestamp: Column | str, zone: timezone = BUSINESS_ZONE) -> Column:
    """Return the first day of a timestamp's month in ``zone``."""
    return F.trunc(business_date(timestamp, zone), "month")


def business_hour(timestamp: Column | str, zone: timezone = BUSINESS_ZONE) -> Column:
    """Return the hour of day (0-23) of a timestamp in ``zone``."""
    return F.pmod(
        floor_div(_local_micros(timestamp, zone), to_micros(HOUR)), F.lit(24)
    ).cast("int")


def start_of_day(day: date, zone: timezone = BUSINESS_ZONE) -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``."""
    return F.lit(datetime.combine(day, time(), zone))


def within_days(
    column: str, start: date, days: int, zone: timezone = BUSINESS_ZONE
) -> Column:
    """Build a range filter for the ``days`` days beginning on ``start``, suitable for predicate pushdown."""
    timestamp = F.col(column)
    return (timestamp >= start_of_day(start, zone)) & (
        timestamp < start_of_day(start + days * DAY, zone)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return ``end`` minus ``start`` in whole units, rounded down."""
    return floor_div(micros_between(start, end), to_micros(unit))


def _local_micros(timestamp: Column | str, zone: timezone) -> Column:
    return F.unix_micros(timestamp) + to_micros(zone.utcoffset(None))
