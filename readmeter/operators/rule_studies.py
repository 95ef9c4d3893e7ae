"""Measure the engagement lost to sessionisation, and compare alternative session rules and tolerances."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from readmeter.functions.clock import HOUR, MINUTE, to_micros
from readmeter.functions.integers import floor_to
from readmeter.functions.messages import (
    is_create,
    is_within_tolerance,
    truncate_completion,
)
from readmeter.operators.sessions import (
    ANCHORS,
    DEFAULT_RULE,
    SessionRule,
    build_sessions,
    merge_sessions,
    aggregate_by_slot,
    build_message_spans,
    sessions_to_visits,
)
from readmeter.operators.summaries import creation_hour

GAP_MINUTES = (5, 15, 30, 59, 120)
TOLERANCE_MINUTES = (1, 10, 120, 1440)


def _sum_where(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def _repartition_for_fanout(
    fanout: int, slots: DataFrame, messages: DataFrame
) -> DataFrame:
    """Repartition slots by visit id ahead of an explode that multiplies their rows by ``fanout``.

    After the explode, each task holds about one input split of ``messages``. By default, Spark sizes partitions by
    shuffle bytes, which does not account for rows replicated after the shuffle.
    """
    return slots.repartition(
        fanout * max(messages.rdd.getNumPartitions(), 1), "visit_id"
    )


def engagement_lost_to_sessions(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Compare visits under ``rule`` with an unsessionised baseline (the ``plain_*`` columns), per document and hour.

    The baseline treats all messages of a visit id as one visit. Its create comes from one of that id's sessions, so
    both sets of metrics are computed from the same rows.
    """
    visit_window = Window.partitionBy("visit_id")
    sessions = build_sessions(messages, rule).withColumns(
        {
            "is_plain": col("first_create") == F.min("first_create").over(visit_window),
            "plain_update": F.max("latest_update").over(visit_window),
        }
    )
    return (
        sessions_to_visits(sessions, "is_plain", "plain_update")
        .groupBy("document_id", creation_hour())
        .agg(
            count("*").alias("visits"),
            F.sum("engaged_seconds").alias("engaged_seconds"),
            count_if("is_plain").alias("plain_visits"),
            _sum_where(col("is_plain"), "plain_update.engaged_seconds").alias(
                "plain_seconds"
            ),
        )
        .withColumn("lost_seconds", col("plain_seconds") - col("engaged_seconds"))
    )


def compare_rules(
    messages: DataFrame, gap_minutes: Sequence[int] = GAP_MINUTES
) -> DataFrame:
    """Compute feed-wide totals for every combination of gap and anchor.

    The feed is scanned once. Slots sized for the smallest gap are valid for all gaps. They are also valid for both
    anchors, because creates are aggregated into separate slots that never cross an hour boundary. Rows are therefore
    exploded only after the last large shuffle.
    """
    gaps = sorted(set(gap_minutes))
    finest_rule = SessionRule(timedelta(minutes=min(gaps)), "exact")
    keys = ["visit_id", "is_create"]
    spans = build_message_spans(
        messages.withColumn("is_create", is_create()), finest_rule.stamp(), keys
    )
    slots = _repartition_for_fanout(
        len(gaps) * len(ANCHORS),
        aggregate_by_slot(spans, finest_rule.gap, keys),
        messages,
    )
    hour_start = when(
        col("is_create") & (col("anchor") == "hour"), floor_to(col("first_stamp"), HOUR)
    )
    slots_per_rule = (
        slots.withColumn("anchor", explode(lit(list(ANCHORS))))
        .withColumns(
            {name: coalesce(hour_start, name) for name in ("first_stamp", "last_stamp")}
        )
        .withColumn("gap_minutes", explode(lit(gaps)))
    )
    is_visit = col("creates") > 0
    return (
        merge_sessions(
            slots_per_rule,
            col("gap_minutes").cast("bigint") * MINUTE,
            ["visit_id", "anchor", "gap_minutes"],
        )
        .groupBy("gap_minutes", "anchor")
        .agg(
            count_if(is_visit).alias("visits"),
            count_if(~is_visit).alias("orphan_sessions"),
            _sum_where(~is_visit, "updates").alias("orphan_updates"),
            _sum_where(is_visit, "latest_update.engaged_seconds").alias(
                "engaged_seconds"
            ),
        )
        .join(
            _build_rule_grid(messages, gap_minutes), ["gap_minutes", "anchor"], "right"
        )
        .fillna(0)
    )


def _build_rule_grid(messages: DataFrame, gap_minutes: Sequence[int]) -> DataFrame:
    """Return every combination of gap and anchor, so that an empty feed still produces zero-filled rows."""
    gaps = messages.sparkSession.range(1).select(
        explode(lit(sorted(set(gap_minutes)))).alias("gap_minutes")
    )
    return gaps.withColumn("anchor", explode(lit(list(ANCHORS))))


def compare_tolerances(
    messages: DataFrame,
    tolerance_minutes: Sequence[int] = TOLERANCE_MINUTES,
    rule: SessionRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute the totals a streaming job would report under each tolerance that accepts at least one message.

    The null tolerance accepts all messages. Messages are pre-aggregated by slot and by the number of tolerances they
    exceed, and only then exploded per tolerance.
    """
    tolerances = sorted(set(tolerance_minutes))
    exceeded_count = sum(
        (~is_within_tolerance(timedelta(minutes=minutes))).cast("int")
        for minutes in tolerances
    )
    keys = ["visit_id", "missed"]
    slots = aggregate_by_slot(
        build_message_spans(
            messages.withColumn("missed", exceeded_count), rule.stamp(), keys
        ),
        rule.gap,
        keys,
    )
    satisfied_tolerances = F.slice(
        lit([*tolerances, None]), col("missed") + 1, len(tolerances) + 1
    )
    slots = _repartition_for_fanout(len(tolerances) + 1, slots, messages)
    slots_per_tolerance = slots.withColumn(
        "tolerance_minutes", explode(satisfied_tolerances)
    )
    is_visit = col("creates") > 0
    return (
        merge_sessions(
            slots_per_tolerance, to_micros(rule.gap), ["visit_id", "tolerance_minutes"]
        )
        .withColumn("completed", truncate_completion(col("latest_update.completion")))
        .groupBy("tolerance_minutes")
        .agg(
            F.sum(col("creates") + col("updates")).alias("messages"),
            count_if(is_visit).alias("visits"),
            _sum_where(is_visit, "latest_update.engaged_seconds").alias(
                "engaged_seconds"
            ),
            _sum_where(is_visit, "completed").alias("completions"),
        )
    )
