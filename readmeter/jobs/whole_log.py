"""Batch jobs that process a full log in one run. Each publishes plain Parquet in subfolders of an ``output`` folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from readmeter.functions.clock import to_micros, utc_day
from readmeter.jobs.outputs import publish_by_day, overwrite_day
from readmeter.operators.decode import (
    select_messages,
    classify_lines,
    select_rejects,
    drop_valid_text,
)
from readmeter.operators.reports import format_summary_lines
from readmeter.operators.sessions import (
    DEFAULT_RULE,
    VISIT_STATE_COLUMNS,
    SessionRule,
    merge_sessions,
    aggregate_by_slot,
    build_message_spans,
    sessions_to_visits,
)
from readmeter.operators.summaries import summarise_built_visits
from readmeter.sources.files import Folder
from readmeter.sources.logs import (
    pin_file_splits,
    number_lines,
    pack_seq,
    read_log,
    unpack_seq,
)
from readmeter.sources.published import publish
from readmeter.sources.scratch import cached
from readmeter.sources.table import RECEIPT_FOLDER


@contextmanager
def validated_messages(
    lines: DataFrame, output: str, rejects_table: str = "rejects"
) -> Iterator[DataFrame]:
    """Publish the rejected ``lines`` and yield the valid messages, reading and parsing each line only once."""
    with cached(unpack_seq(drop_valid_text(classify_lines(lines)))) as cached_df:
        classified = pack_seq(cached_df)
        publish(select_rejects(classified), output, rejects_table)
        yield select_messages(classified)


@contextmanager
def validated_visits(
    lines: DataFrame, output: str, rule: SessionRule, rejects_table: str = "rejects"
) -> Iterator[DataFrame]:
    """Like ``validated_messages``, but yield visits and cache only about one row per visit.

    Rejects pass through the message aggregation under their own grouping keys. Duplicate rejects are counted per task
    and then exploded back into individual rows.
    """
    is_rejected = isnotnull("reason")
    record = struct(*lines.columns, "reason", "detail")
    reject_keys = {
        "_reject": when(is_rejected, record),
        "_task": when(is_rejected, spark_partition_id()),
    }
    keys = ["visit_id", *reject_keys]
    spans = build_message_spans(
        classify_lines(lines).withColumns(reject_keys), rule.stamp(), keys
    )
    merged = aggregate_by_slot(
        spans.select(*VISIT_STATE_COLUMNS, *reject_keys),
        rule.gap,
        keys,
        count("*").cast("int").alias("lines"),
    )
    with cached(merged.select(*VISIT_STATE_COLUMNS, "_reject", "lines")) as cached_df:
        rejects = cached_df.filter(isnotnull("_reject")).select(
            "_reject", explode(array_repeat(lit(True), "lines"))
        )
        publish(select_rejects(rejects.select("_reject.*")), output, rejects_table)
        yield sessions_to_visits(
            merge_sessions(cached_df.filter(isnull("_reject")), to_micros(rule.gap))
        )


def publish_summaries(
    lines: DataFrame, output: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite the ``summaries`` and ``rejects`` tables from ``lines`` and return the published summaries."""
    with validated_visits(lines, output, rule) as visits:
        return publish_by_day(summarise_built_visits(visits, rule), output)


def publish_summary_lines(
    lines: DataFrame, output: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Write summaries as text to a new ``lines`` folder next to the ``rejects`` table, and read the text back."""
    target = f"{output}/lines"
    if Folder(lines.sparkSession, output).has("lines"):
        raise FileExistsError(f"{target} already exists.")
    with validated_visits(lines, output, rule) as visits:
        format_summary_lines(summarise_built_visits(visits, rule)).write.text(target)
    return lines.sparkSession.read.text(target).toDF("line")


def publish_line_table(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Overwrite the ``log`` table with the numbered, unparsed lines of the files at ``path``, and read it back."""
    with pin_file_splits(spark):
        return publish(number_lines(read_log(spark, path)), output, "log")


def backfill(
    lines: DataFrame, output: str, day: date, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Recompute one UTC day of a table written by ``publish_summaries``, and read that day back.

    Sessions have no maximum length and messages may arrive days late, so the date filter is applied only after visits
    have been built from all lines. Rows for other days are unchanged. Invalid lines go to ``backfill-rejects``.
    """
    if not Folder(lines.sparkSession, output).has("summaries"):
        raise FileNotFoundError(f"There is no summary table to backfill in {output}.")
    if Folder(lines.sparkSession, f"{output}/summaries").has(RECEIPT_FOLDER):
        raise ValueError(
            f"The summaries in {output} are kept current by loads or a stream; merge the lines instead."
        )
    with validated_visits(lines, output, rule, "backfill-rejects") as visits:
        day_visits = visits.filter(utc_day("created_at") == lit(day))
        return overwrite_day(summarise_built_visits(day_visits, rule), output, day)
