"""Queries that run the three pipeline stages (decode, sessionise, summarise) individually and end to end."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.jobs.whole_log import publish_summaries
from readmeter.operators.decode import decode_lines, reject_lines
from readmeter.operators.reports import format_report
from readmeter.operators.sessions import (
    build_visits,
    get_first_creates,
    get_latest_updates,
    compute_session_bounds,
)
from readmeter.operators.summaries import summarise_lines, summarise_visits
from readmeter.plans.shared_sql import (
    ARCHIVE_SUMMARIES_CTES,
    FEED_SESSIONS_CTES,
    build_decode_ctes,
    build_summaries_cte,
    sessions,
)
from readmeter.sources.datasets import (
    read_complete_messages,
    read_queue_payloads,
    visit_archive,
    visit_log,
)
from readmeter.sources.logs import as_lines
from readmeter.sources.published import publish
from readmeter.sources.scratch import new_scratch_path


def summarise_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw log into visits, readers, engaged time and completions per document and hour."""
    return summarise_lines(visit_log(spark, data_dir))


SUMMARISE_LOG_SQL = f"WITH {build_decode_ctes()}, {sessions()}, {build_summaries_cte()} SELECT * FROM summaries"


def summarise_queue_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise queue payloads, which may be multiline or duplicated. Invalid payloads go to a reject table."""
    lines = as_lines(read_queue_payloads(spark, data_dir), "payload", "seq")
    return publish_summaries(lines, new_scratch_path(spark, "queue"))


SUMMARISE_QUEUE_PAYLOADS_SQL = f"""
WITH {build_decode_ctes("(SELECT *, payload AS line FROM queue_payloads)")}, {sessions()}, {build_summaries_cte()} SELECT * FROM summaries
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid log lines into typed messages."""
    return decode_lines(visit_log(spark, data_dir).select("seq", "line"))


DECODE_MESSAGES_SQL = (
    f"WITH {build_decode_ctes()} SELECT * EXCLUDE (received_at) FROM messages"
)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid log lines and their rejection reasons to a quarantine table for repair and replay."""
    rejects = reject_lines(visit_log(spark, data_dir).select("seq", "line"))
    return publish(rejects, new_scratch_path(spark, "quarantine"), "rejects")


REJECTED_LINES_SQL = f"""
WITH {build_decode_ctes()}
SELECT seq, line AS raw_line, reason, CASE reason
    WHEN 'malformed_json' THEN 'not exactly one JSON object'
    WHEN 'missing_message_type' THEN 'messageType is absent or null'
    WHEN 'unknown_message_type' THEN 'unknown messageType: ' || message_type
    WHEN 'missing_payload' THEN 'visit is absent or not an object'
    ELSE 'bad or missing: ' || concat_ws(', ',
        if(visit_id IS NULL, 'id', NULL),
        if(message_type = 'VisitCreate' AND user_id IS NULL, 'userId', NULL),
        if(message_type = 'VisitCreate' AND document_id IS NULL, 'documentId', NULL),
        if(message_type = 'VisitCreate' AND created_at IS NULL, 'createdAt', NULL),
        if(message_type = 'VisitUpdate' AND engaged_seconds IS NULL, 'engagedTime', NULL),
        if(message_type = 'VisitUpdate' AND completion IS NULL, 'completion', NULL),
        if(message_type = 'VisitUpdate' AND updated_at IS NULL, 'updatedAt', NULL)) END AS detail
FROM classified WHERE reason IS NOT NULL
"""


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-time sessions used to build visits, with their bounds and message counts."""
    return compute_session_bounds(read_complete_messages(spark, data_dir))


VISIT_SESSIONS_SQL = f"""
WITH {FEED_SESSIONS_CTES}
SELECT visit_id, session_start, max(stamp) + INTERVAL 59 MINUTE AS session_end,
       count(*) FILTER (message_type = 'VisitCreate') AS creates,
       count(*) FILTER (message_type = 'VisitUpdate') AS updates
FROM placed GROUP BY ALL
"""


def first_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first create message, which determines the visit's reader and document."""
    return get_first_creates(read_complete_messages(spark, data_dir))


FIRST_CREATE_SQL = f"WITH {FEED_SESSIONS_CTES} SELECT * FROM first_creates"


def latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's latest update message, which determines its engaged time and completion."""
    return get_latest_updates(read_complete_messages(spark, data_dir))


LATEST_UPDATE_SQL = f"WITH {FEED_SESSIONS_CTES} SELECT * FROM latest_updates"


def rebuild_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visits from the typed message feed."""
    return build_visits(read_complete_messages(spark, data_dir))


REBUILD_VISITS_SQL = f"WITH {FEED_SESSIONS_CTES} SELECT * FROM visits"


def document_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise archived visits per document and hour."""
    return summarise_visits(visit_archive(spark, data_dir))


DOCUMENT_HOURLY_SQL = f"WITH {ARCHIVE_SUMMARIES_CTES} SELECT * FROM summaries"


def document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each document's hourly summaries for display, numbered from newest to oldest."""
    return format_report(summarise_visits(visit_archive(spark, data_dir)))


DOCUMENT_REPORT_SQL = f"""
WITH {ARCHIVE_SUMMARIES_CTES},
scaled AS (SELECT *, (abs(engaged_seconds) * 200 + 3600) // 7200 AS hundredths FROM summaries)
SELECT document_id, (row_number() OVER (PARTITION BY document_id ORDER BY window_start DESC))::INTEGER AS position,
       left(document_id, 8) || '...' AS document,
       strftime(window_start, '%Y-%m-%d %H:%M') AS start_time,
       strftime(window_start + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M') AS end_time,
       printf('%,d', visits) AS visits, printf('%,d', uniques) AS uniques,
       if(engaged_seconds < 0 AND hundredths > 0, '-', '') || printf('%,d.%02d', hundredths // 100, hundredths % 100)
           AS engaged_hours,
       printf('%,d', completions) AS completions
FROM scaled
"""
