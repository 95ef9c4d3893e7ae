"""Stage two: group each visit id's messages into event-time sessions, and convert sessions into visits.

A *span* summarises consecutive messages of one visit id using mergeable measures: first and last timestamp, counts,
first create and latest update. It can represent anything from a single message to a whole session. Sessions are built
in two steps, so that a hot key, such as an id embedded in a cached page, never sends all its messages to one task:

1. Spans that start in the same *slot*, a time bucket too short to contain a session gap, are merged by a regular
   aggregation, mostly map-side before the shuffle.
2. A window function links each id's slots into sessions. Under the default rule it processes at most two rows per id
   and hour, regardless of the message count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from readmeter.functions.clock import HOUR, MILLISECOND, to_micros
from readmeter.functions.integers import floor_to
from readmeter.functions.messages import (
    is_create,
    is_update,
    nan_to_null,
    event_time,
    truncate_completion,
)

DEFAULT_GAP = timedelta(minutes=59)
ANCHORS = ("hour", "exact")

# Maps each span measure to the aggregate function that merges it.
MEASURE_AGGREGATES = {
    "first_stamp": F.min,
    "last_stamp": F.max,
    "first_create": F.min,
    "latest_update": F.max,
    "creates": F.sum,
    "updates": F.sum,
    "first_updated_at": F.min,
    "depth": F.max,
    "least_lag": F.min,
}

# The minimal span state needed to build visits later.
VISIT_STATE_COLUMNS = [
    "visit_id",
    "first_stamp",
    "last_stamp",
    "first_create",
    "latest_update",
]


@dataclass(frozen=True)
class SessionRule:
    """Configuration for splitting a visit id's messages into sessions.

    A new session starts when consecutive timestamps are more than ``gap`` apart. Updates use their event time, floored
    to milliseconds. With the ``"hour"`` anchor, creates are floored to the start of their UTC hour, so a visit whose
    first update comes after minute 59 of that hour loses its updates. With ``"exact"``, creates are timestamped like
    updates.
    """

    gap: timedelta = DEFAULT_GAP
    anchor: str = "hour"

    def __post_init__(self) -> None:
        if self.gap <= timedelta(0):
            raise ValueError(f"The session gap must be positive, not {self.gap}.")
        if self.anchor not in ANCHORS:
            raise ValueError(
                f"The anchor must be one of {ANCHORS}, not {self.anchor!r}."
            )

    def __str__(self) -> str:
        return f"a gap of {self.gap} and the {self.anchor} anchor"

    def stamp(self) -> Column:
        """Return the event timestamp used to sessionise a message, in epoch microseconds."""
        event_micros = unix_micros(event_time())
        if self.anchor == "exact":
            return floor_to(event_micros, MILLISECOND)
        return when(is_create(), floor_to(event_micros, HOUR)).otherwise(
            floor_to(event_micros, MILLISECOND)
        )


DEFAULT_RULE = SessionRule()


def floor_to_slot(timestamp: Column, gap: timedelta) -> Column:
    """Floor a timestamp to its slot start. Timestamps in one slot are at most ``gap`` apart and in the same hour."""
    return timestamp - pmod(timestamp, lit(HOUR)) % (to_micros(gap) + 1)


def build_message_spans(
    messages: DataFrame, timestamp: Column, keys: Sequence[str] = ("visit_id",)
) -> DataFrame:
    """Convert each message to a single-message span.

    The ``seq`` column, of any sortable type, gives the arrival order. Merging keeps the first create to arrive and,
    among updates with equal timestamps, the last. If ``seq`` is missing or equal, the message fields break the tie.
    """
    seq = (col("seq") if "seq" in messages.columns else lit(0)).alias("seq")
    is_create_message = is_create()
    is_update_message = is_update()
    return messages.select(
        *keys,
        timestamp.alias("first_stamp"),
        timestamp.alias("last_stamp"),
        when(
            is_create_message, struct(seq, "created_at", "user_id", "document_id")
        ).alias("first_create"),
        when(
            is_update_message,
            struct("updated_at", seq, "engaged_seconds", "completion"),
        ).alias("latest_update"),
        is_create_message.cast("bigint").alias("creates"),
        is_update_message.cast("bigint").alias("updates"),
        when(is_update_message, col("updated_at")).alias("first_updated_at"),
        when(is_update_message, nan_to_null(col("completion"))).alias("depth"),
    )


def build_measure_aggregates(spans: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge the measure columns present in ``spans``."""
    return [
        agg_func(name).alias(name)
        for name, agg_func in MEASURE_AGGREGATES.items()
        if name in spans.columns
    ]


def aggregate_by_slot(
    spans: DataFrame,
    gap: timedelta,
    keys: Sequence[str] = ("visit_id",),
    *extra_aggs: Column,
) -> DataFrame:
    """Merge spans by key and the ``slot`` in which they start, also computing any ``extra_aggs``."""
    return spans.groupBy(
        *keys, floor_to_slot(col("first_stamp"), gap).alias("slot")
    ).agg(*build_measure_aggregates(spans), *extra_aggs)


def with_session(
    slots: DataFrame, gap_micros: Column | int, keys: Sequence[str] = ("visit_id",)
) -> DataFrame:
    """Add a ``session`` column holding the start timestamp of each slot's session."""
    window = Window.partitionBy(*keys).orderBy("first_stamp")
    previous_end = F.max("last_stamp").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("first_stamp") - previous_end <= gap_micros
    with_starts = slots.withColumn(
        "session", when(is_within_gap, None).otherwise(col("first_stamp"))
    )
    return with_starts.withColumn("session", F.max("session").over(window))


def merge_sessions(
    slots: DataFrame, gap_micros: Column | int, keys: Sequence[str] = ("visit_id",)
) -> DataFrame:
    """Merge slots into one span per key and session."""
    return (
        with_session(slots, gap_micros, keys)
        .groupBy(*keys, "session")
        .agg(*build_measure_aggregates(slots))
        .drop("session")
    )


def merge_spans(spans: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Merge arbitrary spans, such as single messages or sessions from earlier runs, into whole sessions."""
    return merge_sessions(aggregate_by_slot(spans, rule.gap), to_micros(rule.gap))


def build_message_slots(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate messages into one span per visit id and non-empty slot."""
    return aggregate_by_slot(build_message_spans(messages, rule.stamp()), rule.gap)


def build_sessions(messages: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Build one span per visit id and session, with or without a create. Spark prunes unused measure columns."""
    return merge_spans(build_message_spans(messages, rule.stamp()), rule)


def sessions_to_visits(sessions: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert each session that has a create to a visit. Metrics come from the latest update and default to 0."""
    return sessions.filter(isnotnull("first_create")).select(
        "visit_id",
        "first_create.created_at",
        "first_create.user_id",
        "first_create.document_id",
        coalesce("latest_update.engaged_seconds", lit(0))
        .cast("bigint")
        .alias("engaged_seconds"),
        truncate_completion(col("latest_update.completion")).alias("completed"),
        *extra_columns,
    )


def build_visits(messages: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Rebuild each visit from the first create and the latest update of its session."""
    return sessions_to_visits(build_sessions(messages, rule))


def compute_session_bounds(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return each session's start, end and message counts. A session ends one gap after its last timestamp."""
    return build_sessions(messages, rule).select(
        "visit_id",
        timestamp_micros("first_stamp").alias("session_start"),
        timestamp_micros(col("last_stamp") + to_micros(rule.gap)).alias("session_end"),
        "creates",
        "updates",
    )


def get_first_creates(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the first create of each session that has one."""
    return _select_session_message(build_sessions(messages, rule), "first_create")


def get_latest_updates(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the latest update of each session that has one."""
    return _select_session_message(build_sessions(messages, rule), "latest_update")


def _select_session_message(sessions: DataFrame, measure: str) -> DataFrame:
    session_start = timestamp_micros("first_stamp").alias("session_start")
    return sessions.filter(isnotnull(measure)).select(
        "visit_id", session_start, f"{measure}.*"
    )
