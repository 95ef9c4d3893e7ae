"""Stage one: parse raw JSON lines into typed messages and assign a rejection reason to invalid lines.

Every function takes a batch or streaming DataFrame with a string column ``line`` and passes through its other columns,
such as ``seq``. There are no shuffles, and malformed input never fails the job.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from readmeter.functions import wire
from readmeter.schemas import CREATE, MESSAGE_COLUMNS, UPDATE

MALFORMED_JSON = "malformed_json"
MISSING_MESSAGE_TYPE = "missing_message_type"
UNKNOWN_MESSAGE_TYPE = "unknown_message_type"
MISSING_PAYLOAD = "missing_payload"
INVALID_FIELD = "invalid_field"

# A rejected line gets the first reason that applies.
REASONS = (
    MALFORMED_JSON,
    MISSING_MESSAGE_TYPE,
    UNKNOWN_MESSAGE_TYPE,
    MISSING_PAYLOAD,
    INVALID_FIELD,
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the message columns to each line, plus ``reason`` and ``detail``, which are null for valid lines."""
    wire.allow_duplicate_json_keys(lines.sparkSession)
    decoded = lines
    for name, expression in _decode_steps().items():
        decoded = decoded.withColumn(name, expression)
    # Wrap the result in a generator to stop Spark from duplicating the parse expression in each downstream filter.
    validated = decoded.select(
        *lines.columns,
        inline(array(struct("_read", _validation_error().alias("_problem")))),
    )
    return validated.select(
        *lines.columns, *(f"_read.{name}" for name in MESSAGE_COLUMNS), "_problem.*"
    )


def select_messages(classified: DataFrame) -> DataFrame:
    """Select the valid messages from classified lines."""
    return classified.filter(isnull("reason")).drop("line", "reason", "detail")


def select_rejects(classified: DataFrame) -> DataFrame:
    """Select the rejected records from classified lines."""
    return (
        classified.filter(isnotnull("reason"))
        .drop(*MESSAGE_COLUMNS)
        .withColumnRenamed("line", "raw_line")
    )


def drop_valid_text(classified: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid lines to save space. Only rejects still need their raw text."""
    return classified.withColumn("line", when(isnotnull("reason"), col("line")))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Return one typed message per valid line.

    Ids are lowercased, timestamps are truncated to microseconds, and a null completion becomes NaN.
    """
    return select_messages(classify_lines(lines))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Return one row per invalid line, with the original ``raw_line``, a ``reason`` and a human-readable ``detail``."""
    return select_rejects(classify_lines(lines))


@cache
def _decode_steps() -> dict[str, Column]:
    """Return the decoding expressions by column name, in evaluation order.

    Most lines have the producers' canonical layout and take a fast path that skips the JSON parser. Spark analyses
    these steps much faster separately than as a single expression. They are cached to avoid rebuilding them for every
    streaming micro-batch.
    """
    line = col("line")
    is_canonical = col("_is_usual")
    return {
        "_is_usual": wire.has_canonical_layout(line),
        "_parsed": when(~is_canonical, wire.parse_message(line)),
        "_read": when(is_canonical, wire.decode_canonical(line)).otherwise(
            wire.decode_parsed(col("_parsed"))
        ),
    }


@cache
def _validation_error() -> Column:
    def make_error(reason: str, detail: str, *detail_args: Column) -> Column:
        return struct(
            lit(reason).alias("reason"),
            concat(lit(detail), *detail_args).alias("detail"),
        )

    decoded = col("_read")
    message_type = decoded["message_type"]
    failures = [
        when(
            message_type.isin(*field.message_types) & decoded[field.column].isNull(),
            field.member,
        )
        for field in wire.FIELDS
    ]
    invalid_fields = concat_ws(", ", *failures)
    return (
        when(
            decoded.isNull(), make_error(MALFORMED_JSON, "not exactly one JSON object")
        )
        .when(
            message_type.isNull(),
            make_error(MISSING_MESSAGE_TYPE, "messageType is absent or null"),
        )
        .when(
            ~message_type.isin(CREATE, UPDATE),
            make_error(UNKNOWN_MESSAGE_TYPE, "unknown messageType: ", message_type),
        )
        .when(
            ~decoded["has_payload"],
            make_error(MISSING_PAYLOAD, "visit is absent or not an object"),
        )
        .when(
            coalesce(*failures).isNotNull(),
            make_error(INVALID_FIELD, "bad or missing: ", invalid_fields),
        )
    )
