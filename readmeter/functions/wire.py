"""JSON wire format of visit messages: the required fields of each message type and how they are decoded."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    instr,
    is_variant_null,
    lit,
    lower,
    ltrim,
    map_keys,
    octet_length,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from readmeter.functions.arrays import let
from readmeter.functions.large_json import MAX_PLAIN_CHARS, NUMBER_PATTERN, flatten_json
from readmeter.schemas import CREATE, UPDATE

UUID_LENGTH = 36
UUID_PATTERN = "-".join(rf"\p{{XDigit}}{{{digits}}}" for digits in (8, 4, 4, 4, 12))
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?Z"
INTEGER_PATTERN = r"-?(?:0|[1-9]\d*)"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^(?:{pattern})\z")


def _is_whole_number(text: Column) -> Column:
    """Check that the text is an integral JSON number by its digits, since a double could lose the fractional part."""
    mantissa = substring_index(lower(text), "e", 1)
    exponent = when(mantissa == text, 0.0).otherwise(
        substring_index(lower(text), "e", -1).try_cast("double")
    )
    digits = rtrim(translate(mantissa, "-.", ""), lit("0"))
    num_integer_digits = F.length(ltrim(substring_index(mantissa, ".", 1), lit("-")))
    is_integral = (digits == "") | (F.length(digits) <= num_integer_digits + exponent)
    return _matches(text, INTEGER_PATTERN) | (
        _matches(text, NUMBER_PATTERN) & is_integral
    )


@dataclass(frozen=True)
class FieldType:
    """A field's data type: a validator for raw text, a converter for valid text, and its canonical JSON format."""

    accepts: Callable[[Column], Column]
    convert: Callable[[Column], Column]
    usual_shape: str
    quote: str


ID = FieldType(lambda text: _matches(text, UUID_PATTERN), lower, UUID_PATTERN, '"')
TIMESTAMP = FieldType(
    lambda text: _matches(text, TIMESTAMP_PATTERN),
    lambda text: text.try_cast("timestamp"),
    TIMESTAMP_PATTERN,
    '"',
)
SECONDS = FieldType(
    _is_whole_number,
    lambda text: text.try_cast("double").try_cast("int"),
    INTEGER_PATTERN,
    "",
)
FRACTION = FieldType(
    lambda text: _matches(text, NUMBER_PATTERN),
    lambda text: text.try_cast("double"),
    NUMBER_PATTERN,
    "",
)


@dataclass(frozen=True)
class Field:
    member: str
    column: str
    kind: FieldType
    message_types: tuple[str, ...]


# Top-level message keys and required payload fields, in the order producers write them.
TYPE_KEY = "messageType"
PAYLOAD_KEY = "visit"
FIELDS = (
    Field("id", "visit_id", ID, (CREATE, UPDATE)),
    Field("userId", "user_id", ID, (CREATE,)),
    Field("documentId", "document_id", ID, (CREATE,)),
    Field("createdAt", "created_at", TIMESTAMP, (CREATE,)),
    Field("engagedTime", "engaged_seconds", SECONDS, (UPDATE,)),
    Field("completion", "completion", FRACTION, (UPDATE,)),
    Field("updatedAt", "updated_at", TIMESTAMP, (UPDATE,)),
)


def get_fields(message_type: str) -> list[Field]:
    return [field for field in FIELDS if message_type in field.message_types]


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make ``parse_object`` accept duplicate keys. Spark offers this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one strict JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own hash as a sentinel. The sentinel parses as the second element only if the text was a single value. Long
    input that the parser rejects is retried after ``flatten_json``.
    """
    sentinel = xxhash64(text).cast("string")
    sentinel_suffix = concat(lit(',"'), sentinel, lit('"'))

    def try_parse(parsed: Column, is_first_attempt: Column) -> Column:
        elements = when(is_first_attempt, concat(text, sentinel_suffix))
        elements = elements.when(
            octet_length(text) > MAX_PLAIN_CHARS, flatten_json(text, sentinel_suffix)
        )
        return coalesce(parsed, try_parse_json(concat(lit("["), elements, lit("]"))))

    def verify_and_unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        )

    initial_value = lit(None).cast("variant")
    return when(
        text.rlike(r"^[ \t\r\n]*\{"),
        aggregate(lit([True, False]), initial_value, try_parse, verify_and_unwrap),
    )


def member(json_object: Column, path: str) -> Column:
    """Return a field of a parsed object as a variant: SQL null if missing, variant null if explicitly null."""
    return try_variant_get(json_object, f"$.{path}", "variant")


def object_keys(json_object: Column) -> Column:
    return map_keys(json_object.try_cast("map<string, variant>"))


def has_canonical_layout(line: Column) -> Column:
    """Check that a line contains exactly the required fields, in order, with no whitespace or escapes."""
    layout_patterns = []
    for message_type in (CREATE, UPDATE):
        payload_pattern = ",".join(
            f'"{field.member}":{field.kind.quote}{field.kind.usual_shape}{field.kind.quote}'
            for field in get_fields(message_type)
        )
        layout_patterns.append(
            rf"\Q{_canonical_prefix(message_type)}\E{payload_pattern}\}}\}}"
        )
    return _matches(line, "|".join(layout_patterns))


def parse_message(line: Column) -> Column:
    """Parse a line with ``parse_object``, preserving the exact digits of its metrics."""
    return let(_quote_metrics(line), parse_object)


def decode_canonical(line: Column) -> Column:
    """Decode a canonical line like ``decode_parsed``, but with string functions that are several times cheaper."""
    is_create = line.startswith(_canonical_prefix(CREATE))
    return when(is_create, _extract_canonical_fields(line, CREATE)).otherwise(
        _extract_canonical_fields(line, UPDATE)
    )


def _build_message_struct(
    message_type: Column, has_payload: Column, values: dict[Field, Column]
) -> Column:
    field_columns = [
        values.get(field, lit(None)).alias(field.column) for field in FIELDS
    ]
    return struct(
        message_type.alias("message_type"),
        has_payload.alias("has_payload"),
        *field_columns,
    )


def _canonical_prefix(message_type: str) -> str:
    return f'{{"{TYPE_KEY}":"{message_type}","{PAYLOAD_KEY}":{{'


def _extract_canonical_fields(line: Column, message_type: str) -> Column:
    """Extract the fields of a canonical line by offset. The line is ASCII, so byte and character offsets match."""
    line_bytes = line.cast("binary")
    values = {}
    position = lit(len(_canonical_prefix(message_type)) + 1)
    for field in get_fields(message_type):
        quote = field.kind.quote
        start = position + len(f'"{field.member}":{quote}')
        if field.kind is ID:
            length = lit(UUID_LENGTH)
        else:
            length = instr(substr(line_bytes, start).cast("string"), quote or ",") - 1
        values[field] = field.kind.convert(
            substr(line_bytes, start, length).cast("string")
        )
        position = start + length + len(f"{quote},")
    return _build_message_struct(lit(message_type), lit(True), values)


def _quote_metrics(line: Column) -> Column:
    """Quote numeric metrics so the parser does not round them to doubles. Quoting does not change their meaning."""

    def build_key_pattern(key: str) -> str:
        return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)

    metric_key_pattern = "|".join(
        build_key_pattern(field.member) for field in FIELDS if not field.kind.quote
    )
    return regexp_replace(
        line, rf'("(?:{metric_key_pattern})"\s*:\s*)({NUMBER_PATTERN})', '$1"$2"'
    )


def decode_parsed(message: Column) -> Column:
    """Decode a parsed line into a message struct, or null if the line was not a JSON object.

    The struct has ``message_type``, ``has_payload`` and one typed value per field, which is null unless the field
    belongs to that type and is valid. Only a ``FRACTION`` field may be an explicit null, which becomes NaN.
    """
    payload_schema = ", ".join(f"{field.member}: string" for field in FIELDS)

    def decode_fields(raw_fields: Column) -> Column:
        message_type = raw_fields[TYPE_KEY]
        payload = raw_fields[PAYLOAD_KEY]
        values = {}
        for field in FIELDS:
            text = payload[field.member]
            value = when(field.kind.accepts(text), field.kind.convert(text))
            if field.kind is FRACTION:
                value = value.when(
                    is_variant_null(member(message, f"{PAYLOAD_KEY}.{field.member}")),
                    float("nan"),
                )
            values[field] = when(message_type.isin(*field.message_types), value)
        return _build_message_struct(message_type, payload.isNotNull(), values)

    raw_struct = message.try_cast(
        f"struct<{TYPE_KEY}: string, {PAYLOAD_KEY}: struct<{payload_schema}>>"
    )
    return when(message.isNotNull(), let(raw_struct, decode_fields))
