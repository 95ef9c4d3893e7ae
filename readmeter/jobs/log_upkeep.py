"""Maintenance jobs for a stored log of ``seq``, ``received_at`` and ``line``: compaction, erasure and recovery.

Each job publishes its results to an ``output`` directory and leaves its input unchanged.
"""

from pyspark.sql import DataFrame

from readmeter.jobs.whole_log import validated_messages, publish_summaries
from readmeter.operators.compaction import select_messages_to_retain
from readmeter.operators.decode import reject_lines
from readmeter.operators.erasure import find_lines_to_erase
from readmeter.operators.recovery import recover_messages
from readmeter.operators.sessions import DEFAULT_RULE, SessionRule
from readmeter.operators.skew import join_skew_aware
from readmeter.sources.files import Folder
from readmeter.sources.published import publish
from readmeter.sources.scratch import materialise


def compact_log(
    lines: DataFrame, output: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Publish the lines still needed to build visits as ``log``, and invalid lines as ``rejects``."""
    with validated_messages(lines, output) as messages:
        return publish(
            lines.join(select_messages_to_retain(messages, rule), "seq", "left_semi"),
            output,
            "log",
        )


def erase(
    lines: DataFrame, requests: DataFrame, output: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Publish ``log``, ``summaries`` and ``rejects`` without the lines of users who requested erasure.

    Returns the ``erased`` audit table, which has the ``seq`` and ``cause`` of every line ever erased from this output
    and no user identifiers. Nothing is physically deleted: to complete an erasure, expire the input,
    ``output/_replaced`` and the shared scratch directory.
    """
    spark = lines.sparkSession
    erased = find_lines_to_erase(lines, requests)
    if Folder(spark, output).has("erased"):
        erased = erased.union(spark.read.parquet(f"{output}/erased")).distinct()
    audit_log = publish(erased, output, "erased")
    remaining = join_skew_aware(
        lines,
        audit_log.select("seq"),
        ["seq"],
        "left_anti",
        fact_count=audit_log.count(),
    )
    publish_summaries(publish(remaining, output, "log"), output, rule)
    return audit_log


def recover(lines: DataFrame, output: str) -> DataFrame:
    """Publish messages extracted from invalid lines as ``recovered``, and unrecoverable lines as ``rejects``."""
    rejects = materialise(reject_lines(lines))
    recovered = publish(recover_messages(rejects), output, "recovered")
    publish(rejects.join(recovered, "seq", "left_anti"), output, "rejects")
    return recovered
