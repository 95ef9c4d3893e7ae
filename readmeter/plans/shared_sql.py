"""Common table expressions (CTEs) shared by the queries' reference SQL.

They favour simplicity over scalability, so that they share no logic with the Spark implementation.
"""

from readmeter.functions.wire import TIMESTAMP_PATTERN, NUMBER_PATTERN

ARCHIVE_CTE = """
archive AS (
    SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
           date_trunc('hour', make_timestamp(epoch_us(created_at))) AS window_start
    FROM visit_archive
)"""

COMPLETE_MESSAGES_CTE = """
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                      make_timestamp(epoch_us(created_at)) AS created_at,
                      make_timestamp(epoch_us(updated_at)) AS updated_at)
    FROM visit_messages
    WHERE message_type = 'VisitCreate' AND user_id IS NOT NULL AND document_id IS NOT NULL AND created_at IS NOT NULL
       OR message_type = 'VisitUpdate' AND engaged_seconds IS NOT NULL AND updated_at IS NOT NULL
)"""


def build_decode_ctes(source: str = "visit_log") -> str:
    """Build the ``classified`` and ``messages`` CTEs from a relation with a ``line`` column.

    DuckDB uses the first occurrence of a duplicate JSON key, so this is only correct for lines with unique keys.
    """

    def parse_field(field: str, pattern: str, sql_type: str) -> str:
        raw_value = f"(doc ->> '$.visit.{field}')"
        return f"CASE WHEN regexp_full_match({raw_value}, '{pattern}') THEN try_cast({raw_value} AS {sql_type}) END"

    uuid_pattern = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    return rf"""
parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') AND NOT regexp_matches(
                    regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]|(?i:nan|inf)')
                THEN line END AS doc
    FROM {source}
),
members AS (
    SELECT *, doc ->> '$.messageType' AS message_type,
           lower({parse_field("id", uuid_pattern, "VARCHAR")}) AS visit_id,
           lower({parse_field("userId", uuid_pattern, "VARCHAR")}) AS user_id,
           lower({parse_field("documentId", uuid_pattern, "VARCHAR")}) AS document_id,
           {parse_field("createdAt", TIMESTAMP_PATTERN, "TIMESTAMP")} AS created_at,
           {parse_field("engagedTime", NUMBER_PATTERN, "DOUBLE")} AS number,
           CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS engaged_seconds,
           CASE WHEN json_type(doc, '$.visit.completion') = 'NULL' THEN 'NaN'::DOUBLE
                ELSE {parse_field("completion", NUMBER_PATTERN, "DOUBLE")} END AS completion,
           {parse_field("updatedAt", TIMESTAMP_PATTERN, "TIMESTAMP")} AS updated_at
    FROM parsed
),
classified AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed_json'
                   WHEN message_type IS NULL THEN 'missing_message_type'
                   WHEN message_type NOT IN ('VisitCreate', 'VisitUpdate') THEN 'unknown_message_type'
                   WHEN json_type(doc, '$.visit') IS DISTINCT FROM 'OBJECT' THEN 'missing_payload'
                   WHEN visit_id IS NULL OR if(message_type = 'VisitCreate',
                                               user_id IS NULL OR document_id IS NULL OR created_at IS NULL,
                                               engaged_seconds IS NULL OR completion IS NULL OR updated_at IS NULL)
                   THEN 'invalid_field' END AS reason
    FROM members
),
messages AS (
    SELECT seq, received_at, message_type, visit_id, user_id, document_id, created_at
    FROM classified WHERE reason IS NULL AND message_type = 'VisitCreate'
    UNION ALL BY NAME
    SELECT seq, received_at, message_type, visit_id, engaged_seconds, completion, updated_at
    FROM classified WHERE reason IS NULL AND message_type = 'VisitUpdate'
)"""


def sessions(
    source: str = "messages", gap_minutes: int = 59, create_unit: str = "hour"
) -> str:
    """Build the ``placed`` (sessionised messages), ``first_creates``, ``latest_updates`` and ``visits`` CTEs."""
    return f"""
stamped AS (
    SELECT *, if(message_type = 'VisitCreate', date_trunc('{create_unit}', created_at),
                 date_trunc('millisecond', updated_at)) AS stamp
    FROM {source}
),
paused AS (
    SELECT *, epoch_ms(stamp) - epoch_ms(lag(stamp) OVER (PARTITION BY visit_id ORDER BY stamp)) AS pause FROM stamped
),
placed AS (
    SELECT *, max(if(pause <= {gap_minutes} * 60000, NULL, stamp))
                  OVER (PARTITION BY visit_id ORDER BY stamp) AS session_start
    FROM paused
),
first_creates AS (
    SELECT visit_id, session_start, seq, created_at, user_id, document_id FROM placed
    WHERE message_type = 'VisitCreate'
    QUALIFY row_number() OVER (PARTITION BY visit_id, session_start ORDER BY seq) = 1
),
latest_updates AS (
    SELECT visit_id, session_start, updated_at, seq, engaged_seconds, completion FROM placed
    WHERE message_type = 'VisitUpdate'
    QUALIFY row_number() OVER (PARTITION BY visit_id, session_start ORDER BY updated_at DESC, seq DESC) = 1
),
visits AS (
    SELECT visit_id, created_at, user_id, document_id, coalesce(engaged_seconds, 0)::BIGINT AS engaged_seconds,
           CASE WHEN completion IS NULL OR isnan(completion) THEN 0
                ELSE trunc(least(greatest(completion, -2147483648), 2147483647)) END::INTEGER AS completed
    FROM first_creates LEFT JOIN latest_updates USING (visit_id, session_start)
)"""


def build_summaries_cte(source: str = "visits") -> str:
    """Build the ``summaries`` CTE from a relation of visits."""
    return f"""
summaries AS (
    SELECT document_id, date_trunc('hour', created_at) AS window_start,
           date_trunc('hour', created_at) + INTERVAL 59 MINUTE AS window_end,
           count(DISTINCT visit_id) AS visits, count(DISTINCT user_id) AS uniques,
           sum(engaged_seconds)::BIGINT AS engaged_seconds, sum(engaged_seconds)::DOUBLE / 3600 AS engaged_hours,
           sum(completed)::BIGINT AS completions
    FROM {source} GROUP BY 1, 2, 3
)"""


FEED_SESSIONS_CTES = f"{COMPLETE_MESSAGES_CTE}, {sessions()}"
ARCHIVE_SUMMARIES_CTES = f"{ARCHIVE_CTE}, {build_summaries_cte('archive')}"
