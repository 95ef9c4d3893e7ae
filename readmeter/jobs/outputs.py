"""Helpers for the summary and reject tables that many jobs write to their output directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, unix_micros, when

from readmeter.functions.clock import hour_partition, utc_day
from readmeter.schemas import SUMMARY_SCHEMA
from readmeter.sources.files import Folder
from readmeter.sources.published import publish
from readmeter.sources.scratch import cached
from readmeter.sources.table import Table

# Bad device clocks can produce any number of days. Only the largest get their own partition; the rest share one.
MAX_DAY_FOLDERS = 4000
MIN_ROWS_PER_DAY_FOLDER = 48
OTHER_DAYS = "other"


def summary_table(
    spark: SparkSession, output: str, schema: str = SUMMARY_SCHEMA
) -> Table:
    """Return the incrementally maintained summary table, partitioned by hour."""
    return Table(
        spark,
        f"{output}/summaries",
        hour_partition(unix_micros("window_start")),
        schema,
    )


def reject_table(spark: SparkSession, output: str) -> Table:
    """Return the table of lines that a stream or incremental load could not decode, with rejection reasons."""
    return Table(spark, f"{output}/rejects")


def publish_by_day(summaries: DataFrame, output: str) -> DataFrame:
    """Publish the full ``summaries`` table partitioned by ``day``, and read it back without that column."""
    day = utc_day("window_start").cast("string")
    with cached(summaries):
        day_counts = (
            summaries.groupBy(day.alias("day"))
            .count()
            .filter(col("count") >= MIN_ROWS_PER_DAY_FOLDER)
        )
        top_days = [
            row["day"]
            for row in day_counts.orderBy(desc("count"), "day").take(MAX_DAY_FOLDERS)
        ]
        summaries_with_day = summaries.withColumn(
            "day", when(day.isin(top_days), day).otherwise(OTHER_DAYS)
        )
        return publish(
            summaries_with_day.hint("rebalance", "day"), output, "summaries", ["day"]
        ).drop("day")


def overwrite_day(summaries: DataFrame, output: str, day: date) -> DataFrame:
    """Overwrite one day of the table written by ``publish_by_day`` with ``summaries``, and read that day back."""
    spark = summaries.sparkSession
    overflow_partition = f"summaries/day={OTHER_DAYS}"
    published = publish(summaries, output, f"summaries/day={day}")
    if Folder(spark, output).has(overflow_partition):
        overflow_rows = spark.read.schema(SUMMARY_SCHEMA).parquet(
            f"{output}/{overflow_partition}"
        )
        is_stale = utc_day("window_start") == lit(day)
        if not overflow_rows.filter(is_stale).isEmpty():
            publish(overflow_rows.filter(~is_stale), output, overflow_partition)
    return published


def read_published_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Read the summaries written by ``publish_by_day``, without the partition column."""
    return (
        spark.read.schema(f"{SUMMARY_SCHEMA}, day string")
        .parquet(f"{output}/summaries")
        .drop("day")
    )
