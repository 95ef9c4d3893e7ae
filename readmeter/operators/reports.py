"""Format summaries as machine-readable lines and human-readable reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    format_number,
    lit,
    row_number,
    substring,
    timestamp_micros,
    unix_micros,
)

from readmeter.functions.clock import HOUR
from readmeter.functions.text import (
    format_exact_hours,
    format_timestamp,
    format_minute,
    format_rounded_hours,
)

SHORT_ID_LENGTH = 8


def format_summary_lines(summaries: DataFrame) -> DataFrame:
    """Format each summary as a comma-separated ``line``: document, start, end, visits, uniques, hours, completions."""
    fields = [
        col("document_id"),
        format_timestamp("window_start"),
        format_timestamp("window_end"),
        col("visits").cast("string"),
        col("uniques").cast("string"),
        format_exact_hours(col("engaged_seconds")),
        col("completions").cast("string"),
    ]
    return summaries.select(concat_ws(",", *fields).alias("line"))


def format_report(summaries: DataFrame) -> DataFrame:
    """Format hourly summaries for display, with end times on the hour. ``position`` 1 is a document's latest hour."""
    newest_first = Window.partitionBy("document_id").orderBy(desc("window_start"))
    return summaries.select(
        "document_id",
        row_number().over(newest_first).alias("position"),
        concat(substring("document_id", 1, SHORT_ID_LENGTH), lit("...")).alias(
            "document"
        ),
        format_minute("window_start").alias("start_time"),
        format_minute(timestamp_micros(unix_micros("window_start") + HOUR)).alias(
            "end_time"
        ),
        format_number("visits", 0).alias("visits"),
        format_number("uniques", 0).alias("uniques"),
        format_rounded_hours(col("engaged_seconds")).alias("engaged_hours"),
        format_number("completions", 0).alias("completions"),
    )
