"""Per-reader analytics. A reader may be a crawler, so no step shuffles all of one reader's visits to a single task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from readmeter.functions.clock import to_micros, utc_day
from readmeter.functions.messages import is_create
from readmeter.operators.graphs import connected_components
from readmeter.operators.sessions import (
    DEFAULT_GAP,
    aggregate_by_slot,
    floor_to_slot,
    with_session,
)
from readmeter.operators.skew import join_skew_aware
from readmeter.operators.summaries import creation_hour
from readmeter.sources.scratch import checkpoint

MAX_HUMAN_VISITS_PER_HOUR = 30


def exclude_automated_readers(
    visits: DataFrame, max_per_hour: int = MAX_HUMAN_VISITS_PER_HOUR
) -> DataFrame:
    """Filter out all visits by users who made more than ``max_per_hour`` visits in any one clock hour."""
    automated_users = checkpoint(
        visits.groupBy("user_id", creation_hour())
        .agg(count_distinct("visit_id").alias("visits"))
        .filter(col("visits") > max_per_hour)
        .select("user_id")
        .distinct()
    )
    return join_skew_aware(
        visits,
        automated_users,
        ["user_id"],
        "left_anti",
        fact_count=automated_users.count(),
    )


def build_reader_profiles(visits: DataFrame) -> DataFrame:
    """Aggregate engagement and activity metrics per reader, including the document with the most engaged time."""
    engagement = (
        visits.groupBy("user_id", "document_id")
        .agg(
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.sum("engaged_seconds").alias("engaged_seconds"),
            F.sum("completed").alias("completions"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("engaged_seconds").alias("engaged_seconds"),
            F.sum("completions").alias("completions"),
            F.min(struct(-col("engaged_seconds"), "document_id"))["document_id"].alias(
                "top_document_id"
            ),
        )
    )
    activity = visits.groupBy("user_id").agg(
        count_distinct("visit_id").alias("visits"),
        count_distinct(utc_day("created_at")).alias("active_days"),
    )
    return engagement.join(activity, "user_id").select(
        "user_id",
        "visits",
        "documents",
        "active_days",
        "first_seen",
        "last_seen",
        "engaged_seconds",
        "completions",
        "top_document_id",
    )


def compute_retention(visits: DataFrame) -> DataFrame:
    """Compute the count and share of readers first seen on each ``cohort_day`` and active ``day_offset`` days later."""
    return (
        visits.select("user_id", utc_day("created_at").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("readers"))
        .withColumn(
            "cohort_size", F.max("readers").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("readers") / col("cohort_size"))
    )


def sessionise_reader_visits(
    visits: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Group each reader's visits into sessions in which consecutive visits start at most ``gap`` apart.

    Visits are pre-aggregated by slot to find the session boundaries, as in message sessionisation.
    """
    created_micros = unix_micros("created_at")
    spans = visits.select(
        "user_id",
        created_micros.alias("first_stamp"),
        created_micros.alias("last_stamp"),
    )
    slots = with_session(
        aggregate_by_slot(spans, gap, ["user_id"]), to_micros(gap), ["user_id"]
    )
    visits_with_slot = visits.withColumn("slot", floor_to_slot(created_micros, gap))
    return (
        join_skew_aware(
            visits_with_slot,
            slots.select("user_id", "slot", "session"),
            ["user_id", "slot"],
        )
        .groupBy("user_id", timestamp_micros("session").alias("first_created_at"))
        .agg(
            F.max("created_at").alias("last_created_at"),
            count_distinct("visit_id").alias("visits"),
            count_distinct("document_id").alias("documents"),
            F.sum("engaged_seconds").alias("engaged_seconds"),
            F.sum("completed").alias("completions"),
        )
    )


def resolve_identities(messages: DataFrame) -> DataFrame:
    """Group user ids that are connected by shared visit ids, directly or transitively.

    Each user of a visit id is linked to that visit's smallest user id rather than pairwise, so a widely shared visit
    id produces only one edge per user.
    """
    visit_users = messages.filter(is_create()).select("visit_id", "user_id")
    shared_visits = (
        visit_users.groupBy("visit_id")
        .agg(F.min("user_id").alias("smallest"), F.max("user_id").alias("greatest"))
        .filter(col("smallest") != col("greatest"))
    )
    edges = join_skew_aware(visit_users, shared_visits, ["visit_id"]).select(
        col("user_id").alias("a"), col("smallest").alias("b")
    )
    user_groups = connected_components(edges).select(
        col("node").alias("user_id"),
        col("component").alias("group_id"),
        col("size").alias("group_size"),
    )
    return (
        visit_users.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .withColumns(
            {
                "group_id": coalesce("group_id", "user_id"),
                "group_size": coalesce("group_size", lit(1)),
            }
        )
    )
