"""Find the days or hours a table covers, so that a job can read only those.

One row per day or hour is collected to the driver.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence

from readmeter.functions.clock import hour_partition, utc_day


def arrival_days(df: DataFrame) -> list[date]:
    """Return the distinct UTC dates of ``received_at`` in ascending order."""
    return sorted(
        row[0] for row in df.select(utc_day("received_at")).distinct().collect()
    )


def filter_by_arrival_day(df: DataFrame, day: date) -> DataFrame:
    """Return the rows received on ``day``, using a range filter to allow predicate pushdown."""
    start = datetime.combine(day, time(), UTC)
    return df.filter(
        (col("received_at") >= start) & (col("received_at") < start + timedelta(days=1))
    )


def count_by_hour(df: DataFrame, start: Column, end: Column) -> dict[int, int]:
    """Count the rows whose time range overlaps each ``hour_partition``. Bounds are inclusive epoch microseconds."""
    hours = df.select(
        explode(sequence(hour_partition(start), hour_partition(end))).alias("hour")
    )
    return dict(hours.groupBy("hour").count().collect())
