"""Audit the messages that are superseded, dropped or passed through unvalidated when building visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from readmeter.functions.clock import to_micros
from readmeter.functions.messages import is_create, is_update, nan_to_null
from readmeter.operators.decode import classify_lines
from readmeter.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    build_sessions,
    build_message_slots,
    floor_to_slot,
    with_session,
)
from readmeter.operators.skew import join_skew_aware, with_previous_row
from readmeter.schemas import MESSAGE_COLUMNS
from readmeter.sources.scratch import materialise


def _session_outcomes(messages: DataFrame, rule: SessionRule) -> DataFrame:
    """Return the session's first create, latest update and create count for each visit id and slot."""
    session_window = Window.partitionBy("visit_id", "session")
    return with_session(
        build_message_slots(messages, rule), to_micros(rule.gap)
    ).select(
        "visit_id",
        "slot",
        F.min("first_create").over(session_window).alias("kept_create"),
        F.max("latest_update").over(session_window).alias("kept_update"),
        F.sum("creates").over(session_window).alias("creates"),
    )


def _join_outcomes(
    messages: DataFrame, outcomes: DataFrame, rule: SessionRule
) -> DataFrame:
    return join_skew_aware(
        messages.withColumn("slot", floor_to_slot(rule.stamp(), rule.gap)),
        outcomes,
        ["visit_id", "slot"],
    )


def audit_line_outcomes(
    lines: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Label each line with its processing outcome. ``seq`` must be unique.

    The ``fate`` column is one of ``rejected``, ``used_create``, ``dropped_create``, ``used_update``,
    ``superseded_update`` or ``orphan_update``.
    """
    classified = materialise(
        classify_lines(lines).select("seq", *MESSAGE_COLUMNS, "reason")
    )
    messages = classified.filter(isnull("reason"))
    session_outcomes = _session_outcomes(messages, rule).select(
        "visit_id",
        "slot",
        col("kept_create.seq").alias("create_seq"),
        col("kept_update.seq").alias("update_seq"),
    )
    line_outcome = (
        when(col("seq") == col("create_seq"), "used_create")
        .when(is_create(), "dropped_create")
        .when(isnull("create_seq"), "orphan_update")
        .when(col("seq") == col("update_seq"), "used_update")
        .otherwise("superseded_update")
    )
    labelled = _join_outcomes(messages, session_outcomes, rule).select(
        "seq", "visit_id", line_outcome.alias("fate")
    )
    rejects = classified.filter(isnotnull("reason")).select(
        "seq", lit("rejected").alias("fate")
    )
    return labelled.unionByName(rejects, allowMissingColumns=True)


def sessions_without_create(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the sessions whose updates are dropped because the session has no create.

    ``cause`` is ``after_create``, ``before_create`` or ``no_create``.
    """
    visit_window = Window.partitionBy("visit_id").orderBy("first_stamp")
    running_creates = F.sum("creates").over(
        visit_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_creates = F.sum("creates").over(
        visit_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cause = (
        when(running_creates > 0, "after_create")
        .when(total_creates > 0, "before_create")
        .otherwise("no_create")
    )
    return (
        build_sessions(messages, rule)
        .withColumn("cause", cause)
        .filter(col("creates") == 0)
        .select(
            "visit_id",
            "first_updated_at",
            col("latest_update.updated_at").alias("last_updated_at"),
            "updates",
            "latest_update.engaged_seconds",
            "cause",
        )
    )


def overruled_creates(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return dropped creates that conflict with their session's first create, flagging the fields that differ."""
    duplicated = (
        _session_outcomes(messages, rule)
        .filter(col("creates") > 1)
        .select("visit_id", "slot", "kept_create")
    )
    flag_to_column = {
        "user_differs": "user_id",
        "document_differs": "document_id",
        "time_differs": "created_at",
    }
    return (
        _join_outcomes(messages.filter(is_create()), duplicated, rule)
        .select(
            "seq",
            "visit_id",
            col("kept_create.seq").alias("kept_seq"),
            *(
                (col(column) != col("kept_create")[column]).alias(flag)
                for flag, column in flag_to_column.items()
            ),
        )
        .filter(greatest(*flag_to_column))
    )


def anomalous_updates(messages: DataFrame) -> DataFrame:
    """Return one row per update and failed check (``problem``).

    The checks flag metrics that are missing, out of range or inconsistent with the visit id's previous update.
    """
    seconds = col("engaged_seconds")
    completion = col("completion")
    updates = messages.filter(is_update()).select(
        "visit_id",
        "updated_at",
        "seq",
        seconds,
        nan_to_null(completion).alias("completion"),
    )
    previous = col("previous")
    checks = {
        "negative_seconds": seconds < 0,
        "no_completion": completion.isNull(),
        "completion_range": ~completion.between(0, 1),
        "seconds_fell": seconds < previous["engaged_seconds"],
        "completion_fell": completion < previous["completion"],
        "tie_conflict": (col("updated_at") == previous["updated_at"])
        & (seconds != previous["engaged_seconds"]),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return (
        with_previous_row(
            updates,
            ["visit_id"],
            ["updated_at", "seq"],
            ["engaged_seconds", "completion"],
        )
        .select("seq", explode(failed_checks).alias("problem"), "visit_id")
        .filter(isnotnull("problem"))
    )
