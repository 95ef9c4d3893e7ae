"""Exact string formatting of timestamps and metrics using integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_number,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_replace,
    repeat,
    unix_micros,
    when,
)

from readmeter.functions.clock import DAY, HOUR, MINUTE, SECOND, utc_day
from readmeter.functions.integers import floor_div

SECONDS_PER_HOUR = 3600
SIGNIFICANT_DIGITS = 34


def _utc_parts(timestamp: Column | str) -> list[Column]:
    """Return the UTC date, hour, minute and second as strings."""
    epoch_micros = unix_micros(timestamp)
    units = ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, SECOND))
    time_parts = [
        floor_div(pmod(epoch_micros, lit(parent_unit)), unit)
        for parent_unit, unit in units
    ]
    return [
        utc_day(timestamp).cast("string"),
        *(lpad(part.cast("string"), 2, "0") for part in time_parts),
    ]


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-03-03T09:00:00Z``."""
    day, *time_parts = _utc_parts(timestamp)
    return concat(day, lit("T"), concat_ws(":", *time_parts), lit("Z"))


def format_minute(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with minute precision, e.g. ``2025-03-03 09:00``."""
    day, hour, minute, _ = _utc_parts(timestamp)
    return concat(day, lit(" "), hour, lit(":"), minute)


def format_exact_hours(seconds: Column) -> Column:
    """Format seconds as decimal hours: the shortest form if the decimal terminates, else 34 significant digits.

    Spark's decimal division lacks the precision for this. Since 3600 = 400 * 9, every quotient has four decimal places
    followed by a single repeating digit from 0 to 8, so rounding up the last digit never carries.
    """
    abs_seconds = F.abs(seconds)
    whole_hours = floor_div(abs_seconds, SECONDS_PER_HOUR).cast("string")
    scaled_remainder = abs_seconds % SECONDS_PER_HOUR * 10_000
    decimals = lpad(
        floor_div(scaled_remainder, SECONDS_PER_HOUR).cast("string"), 4, "0"
    )
    repeating = floor_div(scaled_remainder % SECONDS_PER_HOUR, 400)

    head = concat(when(seconds < 0, "-").otherwise(""), whole_hours, lit("."), decimals)
    digits_in_head = length(ltrim(concat(whole_hours, decimals), lit("0")))
    tail = repeat(repeating.cast("string"), SIGNIFICANT_DIGITS - 1 - digits_in_head)
    last_digit = when(repeating >= 5, repeating + 1).otherwise(repeating).cast("string")
    return when(repeating == 0, regexp_replace(head, r"\.?0+\z", "")).otherwise(
        concat(head, tail, last_digit)
    )


def format_rounded_hours(seconds: Column) -> Column:
    """Format seconds as hours with two decimals and thousands separators (``1,234.50``). Ties round away from zero."""
    seconds_per_hundredth = SECONDS_PER_HOUR // 100
    hundredths = floor_div(
        F.abs(seconds) + seconds_per_hundredth // 2, seconds_per_hundredth
    )
    return concat(
        when((seconds < 0) & (hundredths > 0), "-").otherwise(""),
        format_number(floor_div(hundredths, 100), 0),
        lit("."),
        lpad((hundredths % 100).cast("string"), 2, "0"),
    )
