"""Stage three: aggregate visits, readers, engaged time and completions per document and hour.

Distinct counts are exact. Spark partitions them by the counted id, so even a viral article is spread across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from readmeter.functions.clock import MINUTE, hour_start
from readmeter.functions.text import SECONDS_PER_HOUR
from readmeter.operators.decode import decode_lines
from readmeter.operators.sessions import DEFAULT_RULE, SessionRule, build_visits
from readmeter.schemas import SUMMARY_COLUMNS

# window_end labels the hour by its last whole minute. A visit created during that minute still belongs to the hour.
WINDOW_END_OFFSET = 59 * MINUTE


def creation_hour() -> Column:
    return hour_start("created_at").alias("window_start")


def engaged_hours() -> Column:
    return (col("engaged_seconds") / SECONDS_PER_HOUR).alias("engaged_hours")


def totals_to_summaries(totals: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Add ``window_end`` and ``engaged_hours`` to the hourly document totals and select the summary columns."""
    window_end = timestamp_micros(unix_micros("window_start") + WINDOW_END_OFFSET)
    summaries = totals.withColumns(
        {"window_end": window_end, "engaged_hours": engaged_hours()}
    )
    return summaries.select(*SUMMARY_COLUMNS, *extra_cols)


def explode_distinct_count_ids(visits: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each visit into two rows so one aggregation by ``is_reader`` and ``id`` serves both distinct counts.

    The user id row holds ``engaged_seconds`` and ``completed``; both are 0 on the visit id row.
    """

    def build_id_struct(is_reader: bool, id_column: str) -> Column:
        metrics = [
            (col(name) if is_reader else lit(0)).alias(name)
            for name in ("engaged_seconds", "completed")
        ]
        return struct(
            lit(is_reader).alias("is_reader"), col(id_column).alias("id"), *metrics
        )

    return visits.select(
        *columns,
        inline(
            array(build_id_struct(False, "visit_id"), build_id_struct(True, "user_id"))
        ),
    )


def summarise_visits(
    visits: DataFrame, ids_repeat: bool = True, **extra_aggs: Column
) -> DataFrame:
    """Aggregate visits by document and creation hour, attributing all of a visit's engagement to that hour.

    ``ids_repeat=False`` saves one distinct count, but requires visit ids to be unique within each hour.
    ``extra_aggs`` maps output column names to additional aggregates.
    """
    totals = visits.groupBy("document_id", creation_hour()).agg(
        (count_distinct("visit_id") if ids_repeat else count("*")).alias("visits"),
        count_distinct("user_id").alias("uniques"),
        F.sum("engaged_seconds").alias("engaged_seconds"),
        F.sum("completed").alias("completions"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return totals_to_summaries(totals, *extra_aggs)


def summarise_built_visits(visits: DataFrame, rule: SessionRule) -> DataFrame:
    """Summarise visits built with ``rule``.

    The hour anchor groups a visit id's creates within an hour into one session, so ids are then unique per hour.
    """
    return summarise_visits(visits, ids_repeat=rule.anchor != "hour")


def summarise_messages(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionise messages into visits and summarise them (stages two and three)."""
    return summarise_built_visits(build_visits(messages, rule), rule)


def summarise_lines(lines: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Decode, sessionise and summarise lines in one scan. Invalid lines are dropped; ``reject_lines`` returns them."""
    return summarise_messages(decode_lines(lines), rule)
