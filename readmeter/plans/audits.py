"""Data quality metrics for the feed, and audits of all records excluded from the summaries."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.operators.audits import (
    anomalous_updates,
    audit_line_outcomes,
    overruled_creates,
    sessions_without_create,
)
from readmeter.operators.feed_health import (
    compute_arrival_delays,
    count_extra_fields,
    count_invalid_fields,
    compute_redelivery_stats,
    compute_reject_rates,
)
from readmeter.plans.shared_sql import (
    COMPLETE_MESSAGES_CTE,
    FEED_SESSIONS_CTES,
    build_decode_ctes,
    sessions,
)
from readmeter.sources.datasets import read_complete_messages, visit_log

_REQUIRED_FIELDS_EXPR = """if(message_type = 'VisitCreate', ['id', 'userId', 'documentId', 'createdAt'],
                          ['id', 'engagedTime', 'completion', 'updatedAt'])"""


def reject_rates_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per arrival hour to detect broken producers."""
    return compute_reject_rates(visit_log(spark, data_dir))


REJECT_RATES_BY_HOUR_SQL = f"""
WITH {build_decode_ctes()}
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS received_hour, count(*) AS lines,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'malformed_json') AS malformed_json,
       count(*) FILTER (reason = 'missing_message_type') AS missing_message_type,
       count(*) FILTER (reason = 'unknown_message_type') AS unknown_message_type,
       count(*) FILTER (reason = 'missing_payload') AS missing_payload,
       count(*) FILTER (reason = 'invalid_field') AS invalid_field,
       count(reason) / count(*) AS reject_rate
FROM classified GROUP BY 1
"""


def invalid_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by message type, required field and failure type."""
    return count_invalid_fields(visit_log(spark, data_dir))


INVALID_FIELD_COUNTS_SQL = f"""
WITH {build_decode_ctes()},
checked AS (
    SELECT seq, message_type, doc, unnest({_REQUIRED_FIELDS_EXPR}) AS field,
           unnest(if(message_type = 'VisitCreate',
                     [visit_id IS NULL, user_id IS NULL, document_id IS NULL, created_at IS NULL],
                     [visit_id IS NULL, engaged_seconds IS NULL, completion IS NULL, updated_at IS NULL])) AS failed
    FROM classified WHERE reason = 'invalid_field'
)
SELECT message_type, field,
       CASE coalesce(json_type(doc, '$.visit.' || field), '')
           WHEN '' THEN 'absent' WHEN 'NULL' THEN 'null_value' ELSE 'bad_value' END AS problem,
       count(*) AS lines, min(seq) AS first_seq
FROM checked WHERE failed GROUP BY ALL
"""


def extra_member_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unexpected JSON fields, which the decoder ignores, to detect schema drift."""
    return count_extra_fields(visit_log(spark, data_dir))


EXTRA_MEMBER_CENSUS_SQL = f"""
WITH {build_decode_ctes()},
sent AS (
    SELECT message_type, received_at, 'top' AS level, unnest(json_keys(doc)) AS member,
           ['messageType', 'visit'] AS expected
    FROM classified WHERE reason IS NULL
    UNION ALL
    SELECT message_type, received_at, 'visit', unnest(json_keys(doc, '$.visit')), {_REQUIRED_FIELDS_EXPR}
    FROM classified WHERE reason IS NULL
)
SELECT message_type, level, member, count(*) AS lines, make_timestamp(min(epoch_us(received_at))) AS first_received,
       make_timestamp(max(epoch_us(received_at))) AS last_received
FROM sent WHERE NOT list_contains(expected, member) GROUP BY ALL
"""


def line_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log line as used, dropped, superseded, orphaned or rejected."""
    return audit_line_outcomes(visit_log(spark, data_dir))


LINE_FATES_SQL = f"""
WITH {build_decode_ctes()}, {sessions()}
SELECT p.seq, visit_id,
       CASE WHEN message_type = 'VisitCreate' THEN if(p.seq = c.seq, 'used_create', 'dropped_create')
            WHEN c.seq IS NULL THEN 'orphan_update'
            ELSE if(p.seq = u.seq, 'used_update', 'superseded_update') END AS fate
FROM placed p
LEFT JOIN first_creates c USING (visit_id, session_start) LEFT JOIN latest_updates u USING (visit_id, session_start)
UNION ALL SELECT seq, NULL, 'rejected' FROM classified WHERE reason IS NOT NULL
"""


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose updates are dropped because the create message is missing, with the cause."""
    return sessions_without_create(read_complete_messages(spark, data_dir))


ORPHAN_SESSIONS_SQL = f"""
WITH {FEED_SESSIONS_CTES},
earliest AS (SELECT visit_id, min(stamp) AS create_stamp FROM placed WHERE message_type = 'VisitCreate' GROUP BY 1)
SELECT visit_id, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at, count(*) AS updates,
       last(engaged_seconds ORDER BY updated_at, seq) AS engaged_seconds,
       CASE WHEN create_stamp IS NULL THEN 'no_create'
            WHEN create_stamp < session_start THEN 'after_create' ELSE 'before_create' END AS cause
FROM placed ANTI JOIN first_creates USING (visit_id, session_start) LEFT JOIN earliest USING (visit_id)
GROUP BY visit_id, session_start, create_stamp
"""


def conflicting_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped creates that conflict with the retained one. A visit should have only one create."""
    return overruled_creates(read_complete_messages(spark, data_dir))


CONFLICTING_CREATES_SQL = f"""
WITH {FEED_SESSIONS_CTES}
SELECT p.seq, visit_id, c.seq AS kept_seq, p.user_id <> c.user_id AS user_differs,
       p.document_id <> c.document_id AS document_differs, p.created_at <> c.created_at AS time_differs
FROM placed p JOIN first_creates c USING (visit_id, session_start)
WHERE message_type = 'VisitCreate' AND (user_differs OR document_differs OR time_differs)
"""


def update_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates with anomalous metrics, such as out-of-range or decreasing values."""
    return anomalous_updates(read_complete_messages(spark, data_dir))


UPDATE_ANOMALIES_SQL = f"""
WITH {COMPLETE_MESSAGES_CTE},
updates AS (
    SELECT *, if(isnan(completion), NULL, completion) AS known FROM messages WHERE message_type = 'VisitUpdate'
),
checks AS (
    SELECT seq, visit_id, engaged_seconds < 0 AS negative_seconds, known IS NULL AS no_completion,
           known < 0 OR known > 1 AS completion_range,
           engaged_seconds < lag(engaged_seconds) OVER w AS seconds_fell, known < lag(known) OVER w AS completion_fell,
           updated_at = lag(updated_at) OVER w AND engaged_seconds <> lag(engaged_seconds) OVER w AS tie_conflict
    FROM updates WINDOW w AS (PARTITION BY visit_id ORDER BY updated_at, seq)
)
SELECT seq, problem, visit_id
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (seq, visit_id)) INTO NAME problem VALUE shown) WHERE shown
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order messages to help set a streaming job's allowed lateness."""
    return compute_arrival_delays(read_complete_messages(spark, data_dir))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {COMPLETE_MESSAGES_CTE},
timed AS (SELECT *, if(message_type = 'VisitCreate', created_at, updated_at) AS sent FROM messages),
judged AS (
    SELECT *, floor((epoch_us(received_at) - epoch_us(sent)) / 1000)::BIGINT AS delay,
           sent < max(sent) OVER (PARTITION BY visit_id ORDER BY seq) AS overtaken
    FROM timed
),
hours AS (
    SELECT date_trunc('hour', received_at) AS received_hour, message_type, count(*) AS messages,
           count(*) FILTER (overtaken) AS out_of_order, list_sort(list(delay)) AS delays
    FROM judged GROUP BY 1, 2
)
SELECT * EXCLUDE (delays), delays[(messages * 50 + 99) // 100] AS p50_delay_ms,
       delays[(messages * 99 + 99) // 100] AS p99_delay_ms, delays[-1] AS max_delay_ms
FROM hours
"""


def redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile redelivery frequency and delay to help size a consumer's deduplication window."""
    return compute_redelivery_stats(visit_log(spark, data_dir))


REDELIVERY_PROFILE_SQL = f"""
WITH {build_decode_ctes()},
distinct_messages AS (
    SELECT * EXCLUDE (seq, received_at), count(*) AS copies, min(epoch_us(received_at)) AS first_copy,
           max(epoch_us(received_at)) AS last_copy
    FROM messages GROUP BY ALL
)
SELECT date_trunc('hour', make_timestamp(first_copy)) AS received_hour, count(*) AS messages,
       count(*) FILTER (copies > 1) AS redelivered, (sum(copies) - count(*))::BIGINT AS extra_copies,
       max(last_copy - first_copy) // 1000 AS max_wait_ms
FROM distinct_messages GROUP BY 1
"""
