"""Data quality metrics for the producer feed: rejects, ignored fields, arrival delays and redeliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    is_variant_null,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from readmeter.functions import wire
from readmeter.functions.clock import MILLISECOND, hour_start
from readmeter.functions.integers import floor_div
from readmeter.functions.messages import event_time
from readmeter.operators.decode import (
    INVALID_FIELD,
    REASONS,
    classify_lines,
    decode_lines,
)
from readmeter.operators.skew import compute_exact_percentiles, with_running_aggregate
from readmeter.schemas import CREATE, MESSAGE_COLUMNS, UPDATE
from readmeter.sources.scratch import materialise


def _received_hour() -> Column:
    return hour_start("received_at").alias("received_hour")


def compute_reject_rates(lines: DataFrame) -> DataFrame:
    """Compute total lines, accepted lines, rejects by reason and the reject rate per arrival hour."""
    counts = (
        classify_lines(lines)
        .groupBy(_received_hour())
        .agg(
            count("*").alias("lines"),
            count_if(isnull("reason")).alias("accepted"),
            *(count_if(col("reason") == reason).alias(reason) for reason in REASONS),
        )
    )
    return counts.withColumn(
        "reject_rate", (col("lines") - col("accepted")) / col("lines")
    )


def count_invalid_fields(lines: DataFrame) -> DataFrame:
    """Count ``absent``, ``null_value`` and ``bad_value`` errors per required field, with the first ``seq`` of each."""
    failures = []
    for field in wire.FIELDS:
        value = wire.member(col("payload"), field.member)
        error = (
            when(value.isNull(), "absent")
            .when(is_variant_null(value), "null_value")
            .otherwise("bad_value")
        )
        is_invalid = col("message_type").isin(*field.message_types) & isnull(
            field.column
        )
        failures.append(
            when(
                is_invalid,
                struct(lit(field.member).alias("field"), error.alias("problem")),
            )
        )
    return (
        classify_lines(lines)
        .filter(col("reason") == INVALID_FIELD)
        .withColumn(
            "payload", wire.member(wire.parse_object(col("line")), wire.PAYLOAD_KEY)
        )
        .select("seq", "message_type", inline(array_compact(array(*failures))))
        .groupBy("message_type", "field", "problem")
        .agg(count("*").alias("lines"), F.min("seq").alias("first_seq"))
    )


def count_extra_fields(lines: DataFrame) -> DataFrame:
    """Count the fields in valid lines that the decoder ignores, at the ``top`` level and directly under ``visit``."""

    def get_required_fields(message_type: str) -> Column:
        return lit([field.member for field in wire.get_fields(message_type)])

    message = col("message")
    required_fields = when(
        col("message_type") == CREATE, get_required_fields(CREATE)
    ).otherwise(get_required_fields(UPDATE))
    extra_fields_by_level = create_map(
        lit("top"),
        array_except(wire.object_keys(message), lit([wire.TYPE_KEY, wire.PAYLOAD_KEY])),
        lit("visit"),
        array_except(
            wire.object_keys(wire.member(message, wire.PAYLOAD_KEY)), required_fields
        ),
    )
    return (
        classify_lines(lines.filter(~wire.has_canonical_layout(col("line"))))
        .filter(isnull("reason"))
        .withColumn("message", wire.parse_object(col("line")))
        .select(
            "message_type",
            "received_at",
            explode(extra_fields_by_level).alias("level", "members"),
        )
        .withColumn("member", explode("members"))
        .groupBy("message_type", "level", "member")
        .agg(
            count("*").alias("lines"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and out-of-order counts per arrival hour and message type.

    A message is out of order if another message with the same visit id and a later event time arrived before it.
    """
    keys = ["received_hour", "message_type"]
    event_micros = unix_micros(event_time())
    delay_ms = floor_div(unix_micros("received_at") - event_micros, MILLISECOND).alias(
        "delay_ms"
    )
    delays = materialise(
        messages.select(
            "visit_id",
            "seq",
            _received_hour(),
            "message_type",
            event_micros.alias("sent"),
            delay_ms,
        )
    )
    out_of_order_counts = (
        with_running_aggregate(delays, ["visit_id"], ["seq"], F.max, col("sent"))
        .groupBy(*keys)
        .agg(
            count("*").alias("messages"),
            count_if(col("earlier") > col("sent")).alias("out_of_order"),
        )
    )
    percentiles = compute_exact_percentiles(
        delays,
        keys,
        "delay_ms",
        {"p50_delay_ms": 50, "p99_delay_ms": 99, "max_delay_ms": 100},
    )
    return out_of_order_counts.join(percentiles, keys)


def compute_redelivery_stats(lines: DataFrame) -> DataFrame:
    """Count distinct messages, redelivered messages and duplicates per hour of first arrival.

    ``max_wait_ms`` is the longest time between a message's first and last delivery.
    """
    redelivery_ms = floor_div(
        unix_micros(F.max("received_at")) - unix_micros(F.min("received_at")),
        MILLISECOND,
    )
    return (
        decode_lines(lines)
        .groupBy(*MESSAGE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            redelivery_ms.alias("wait_ms"),
            F.min("received_at").alias("received_at"),
        )
        .groupBy(_received_hour())
        .agg(
            count("*").alias("messages"),
            count_if(col("copies") > 1).alias("redelivered"),
            F.sum(col("copies") - 1).alias("extra_copies"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )
