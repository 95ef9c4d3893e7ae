"""UTC calendar arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from readmeter.functions.integers import floor_div, floor_to

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Hourly table partitions cover about sixty years from the start of 2010.
FIRST_PLAUSIBLE_HOUR = (date(2010, 1, 1) - date(1970, 1, 1)).days * 24
HOUR_PARTITIONS = 2**19


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(floor_to(unix_micros(timestamp), HOUR))


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor_div(unix_micros(timestamp), HOUR)


def hour_partition(epoch_micros: Column) -> Column:
    """Return the hourly partition id. Out-of-range hours from bad clocks are clamped to the first or last partition."""
    partition_id = floor_div(epoch_micros, HOUR) - FIRST_PLAUSIBLE_HOUR + 1
    return least(greatest(partition_id, lit(0)), lit(HOUR_PARTITIONS - 1))


def from_hour_number(hours: Column) -> Column:
    return timestamp_micros(hours * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_micros(unix_date(day) * DAY)
