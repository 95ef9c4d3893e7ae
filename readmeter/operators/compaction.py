"""Compact each session to a minimal set of messages needed to rebuild it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_union,
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from readmeter.functions.clock import to_micros
from readmeter.functions.messages import is_create, is_update
from readmeter.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    floor_to_slot,
    with_session,
)


def select_messages_to_retain(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``seq`` of the messages needed to produce the same visits, regardless of what arrives later.

    Each session retains its first create, its latest update, and just enough other messages to preserve its first and
    last timestamps and prevent a gap from splitting it. No retained message is redundant. ``seq`` must be a unique
    integer.

    Only the first and last timestamps of each slot are considered, as these already keep the session connected. This
    limits the candidates collected into a session's row to four per hour, regardless of its message count.
    """
    timestamp, seq = col("stamp"), col("seq")
    message_key = struct(timestamp, seq)
    slots = (
        messages.withColumn("stamp", rule.stamp())
        .groupBy("visit_id", floor_to_slot(timestamp, rule.gap))
        .agg(
            F.min(timestamp).alias("first_stamp"),
            F.max(timestamp).alias("last_stamp"),
            array(
                F.min(message_key), min_by(message_key, struct(-timestamp, seq))
            ).alias("ends"),
            F.min(when(is_create(), struct(seq, message_key.alias("point")))).alias(
                "create"
            ),
            F.max(
                when(is_update(), struct("updated_at", seq, message_key.alias("point")))
            ).alias("update"),
        )
    )
    sessions = (
        with_session(slots, to_micros(rule.gap))
        .groupBy("visit_id", "session")
        .agg(
            flatten(collect_list("ends")).alias("ends"),
            array_compact(
                array(F.min("create")["point"], F.max("update")["point"])
            ).alias("needed"),
        )
    )
    optional_endpoints = F.filter(
        "ends", lambda endpoint: ~array_contains("needed.stamp", endpoint["stamp"])
    )

    def append_if_required(acc: Column, pair: Column) -> Column:
        gap = pair["next"]["stamp"] - try_element_at(acc, lit(-1))["stamp"]
        is_required = (
            gap.isNull()
            | (gap > to_micros(rule.gap))
            | array_contains("needed", pair["point"])
        )
        return when(is_required, array_append(acc, pair["point"])).otherwise(acc)

    adjacent_pairs = arrays_zip(
        col("chain").alias("point"), F.slice("chain", 2, size("chain")).alias("next")
    )
    empty_array = array().cast("array<struct<stamp: bigint, seq: bigint>>")
    candidates = sessions.withColumn(
        "chain", sort_array(array_union("needed", optional_endpoints))
    )
    return candidates.select(
        explode(
            aggregate(adjacent_pairs, empty_array, append_if_required)["seq"]
        ).alias("seq")
    )
