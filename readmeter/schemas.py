"""Schemas, column names and keys of the records passed between pipeline stages."""

# Valid values of a message's "messageType" field.
CREATE = "VisitCreate"
UPDATE = "VisitUpdate"

LOG_SCHEMA = "seq bigint, received_at timestamp, line string"

QUEUE_SCHEMA = "seq bigint, received_at timestamp, payload string"

FEED_SCHEMA = (
    "seq bigint, received_at timestamp, message_type string, visit_id string, user_id string, document_id string, "
    "created_at timestamp, engaged_seconds int, completion double, updated_at timestamp"
)

VISIT_SCHEMA = "visit_id string, created_at timestamp, user_id string, document_id string, engaged_seconds bigint, completed int"

SUMMARY_SCHEMA = (
    "document_id string, window_start timestamp, window_end timestamp, visits bigint, uniques bigint, "
    "engaged_seconds bigint, engaged_hours double, completions bigint"
)


def _parse_column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


MESSAGE_COLUMNS = [
    name
    for name in _parse_column_names(FEED_SCHEMA)
    if name not in ("seq", "received_at")
]
VISIT_COLUMNS = _parse_column_names(VISIT_SCHEMA)
VISIT_KEY = ["visit_id", "created_at"]
SUMMARY_COLUMNS = _parse_column_names(SUMMARY_SCHEMA)
SUMMARY_KEY = ["document_id", "window_start"]
