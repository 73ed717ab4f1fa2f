"""Arithmetic on local timestamps (``timestamp_ntz``) and Unix epoch seconds.

``date_format``, ``date_trunc`` and ``timestampdiff`` interpret such timestamps in the session time
zone, which shifts readings that fall in a daylight saving time (DST) transition. These functions
are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
HOURS_PER_WEEK = 168
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Local timestamps are measured from this origin, which is a Monday at midnight.
ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
END_OF_YEAR_9999 = 253_402_300_799


def seconds(duration: int) -> Column:
    """Return an interval of ``duration`` seconds that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{duration:d}' SECOND")


def floor_divide(dividend: Column, divisor: int) -> Column:
    return F.floor(dividend / divisor)


def seconds_since_origin(ts: Column) -> Column:
    """Return the number of whole seconds since the origin."""
    return (ts - F.expr(ORIGIN)).cast("bigint")


def hour_number(ts: Column) -> Column:
    """Return the number of whole hours since the origin."""
    return floor_divide(seconds_since_origin(ts), HOUR)


def weeks_since_origin(ts: Column) -> Column:
    """Return the number of whole weeks (Monday to Sunday) since the origin."""
    return floor_divide(seconds_since_origin(ts), HOURS_PER_WEEK * HOUR)


def from_second_number(offset_seconds: Column) -> Column:
    return F.expr(ORIGIN) + offset_seconds.cast("interval second")


def from_hour_number(offset_hours: Column) -> Column:
    return from_second_number(offset_hours * HOUR)


def hour_of_week(hour: Column) -> Column:
    """Convert an hour number to the hour of the week: 0 is Monday 0:00, 167 is Sunday 23:00."""
    return F.pmod(hour, HOURS_PER_WEEK).cast("int")


def day_number(week_hour: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (week_hour / 24).cast("int") + 1


def day_name(week_hour: Column) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), day_number(week_hour) - 1)


def hour_string(week_hour: Column) -> Column:
    """Return the hour of the day as an unpadded string, so that "10" sorts before "2"."""
    return (week_hour % 24).cast("string")


def is_valid_epoch_seconds(epoch_seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return epoch_seconds.between(0, END_OF_YEAR_9999)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    days = floor_divide(epoch_seconds, DAY).cast("int")
    return F.when(is_valid_epoch_seconds(epoch_seconds), F.date_from_unix_date(days))
