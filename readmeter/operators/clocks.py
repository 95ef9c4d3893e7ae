"""Correct visits for device clock skew, using the collector's clock as the reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, timestamp_micros, unix_micros, when

from readmeter.functions.clock import DAY, HOUR, SECOND, hour_number
from readmeter.functions.messages import event_time
from readmeter.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    merge_spans,
    build_message_spans,
    sessions_to_visits,
)
from readmeter.operators.summaries import summarise_visits

MAX_DELIVERY_DELAY = 30 * DAY
ZONE_TOLERANCE = 10 * SECOND


def corrected_visits(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return visits with ``created_at`` corrected for clock skew and the original value in ``reported_at``.

    A session's *lag* is the minimum of arrival time minus event time over its messages. Delivery delay can't explain
    a lag that is negative or over 30 days, and a lag within ten seconds of one or more whole hours suggests a time zone
    error. In these cases the lag is added to the creation time. Sessionisation runs before the correction, since
    timestamps from the same device are consistent with each other.
    """
    lag = col("least_lag")
    with_lag = messages.withColumn(
        "least_lag", unix_micros("received_at") - unix_micros(event_time())
    )
    visits = sessions_to_visits(
        merge_spans(
            build_message_spans(with_lag, rule.stamp(), ["visit_id", "least_lag"]), rule
        ),
        lag,
    )
    is_timezone_error = (lag >= HOUR - ZONE_TOLERANCE) & (
        (lag + ZONE_TOLERANCE) % HOUR <= 2 * ZONE_TOLERANCE
    )
    clock_offset = when(
        (lag < 0) | (lag > MAX_DELIVERY_DELAY) | is_timezone_error, lag
    ).otherwise(0)
    corrected_time = timestamp_micros(unix_micros("created_at") + clock_offset)
    return visits.withColumns(
        {"reported_at": col("created_at"), "created_at": corrected_time}
    ).drop("least_lag")


def corrected_summaries(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Summarise ``corrected_visits``, with ``moved_in`` counting the visits reassigned from another hour."""
    reassigned_count = count_if(hour_number("created_at") != hour_number("reported_at"))
    return summarise_visits(corrected_visits(messages, rule), moved_in=reassigned_count)
