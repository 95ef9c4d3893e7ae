"""Engaged time and read depth metrics, and their sensitivity to the session rule."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.operators.clocks import corrected_summaries
from readmeter.operators.engagement import (
    depth_funnel,
    engagement_by_update_hour,
    peak_concurrency,
    compute_reading_time_percentiles,
)
from readmeter.operators.rule_studies import (
    GAP_MINUTES,
    TOLERANCE_MINUTES,
    compare_rules,
    compare_tolerances,
    engagement_lost_to_sessions,
)
from readmeter.operators.sessions import SessionRule
from readmeter.operators.summaries import summarise_messages
from readmeter.plans.shared_sql import (
    ARCHIVE_CTE,
    COMPLETE_MESSAGES_CTE,
    FEED_SESSIONS_CTES,
    build_summaries_cte,
    sessions,
)
from readmeter.sources.datasets import read_complete_messages, visit_archive


def exact_anchor_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise with sessions anchored at the exact create time, so visits late in an hour keep their updates."""
    return summarise_messages(
        read_complete_messages(spark, data_dir), SessionRule(anchor="exact")
    )


EXACT_ANCHOR_SUMMARIES_SQL = f"""
WITH {COMPLETE_MESSAGES_CTE}, {sessions(create_unit="millisecond")}, {build_summaries_cte()} SELECT * FROM summaries
"""


def lost_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engaged time lost to sessionising each visit id's messages, per article and hour."""
    return engagement_lost_to_sessions(read_complete_messages(spark, data_dir))


LOST_ENGAGEMENT_SQL = f"""
WITH {FEED_SESSIONS_CTES}, {build_summaries_cte()},
plain_ids AS (
    SELECT first(document_id ORDER BY seq) FILTER (message_type = 'VisitCreate') AS document_id,
           first(date_trunc('hour', created_at) ORDER BY seq) FILTER (message_type = 'VisitCreate') AS window_start,
           last(engaged_seconds ORDER BY updated_at, seq) FILTER (message_type = 'VisitUpdate') AS seconds, visit_id
    FROM messages GROUP BY visit_id
)
SELECT document_id, window_start, visits, engaged_seconds, count(visit_id) AS plain_visits,
       coalesce(sum(seconds), 0)::BIGINT AS plain_seconds, plain_seconds - engaged_seconds AS lost_seconds
FROM summaries LEFT JOIN plain_ids USING (document_id, window_start) GROUP BY 1, 2, 3, 4
"""


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed totals across five session gaps and both anchors, to help choose the session rule."""
    return compare_rules(read_complete_messages(spark, data_dir))


SESSION_GAP_SWEEP_SQL = " UNION ALL ".join(
    f"""(
WITH {COMPLETE_MESSAGES_CTE}, {sessions(gap_minutes=gap, create_unit=unit)}
SELECT {gap} AS gap_minutes, '{anchor}' AS anchor, (SELECT count(*) FROM visits) AS visits,
       count(DISTINCT (visit_id, session_start)) AS orphan_sessions, count(*) AS orphan_updates,
       (SELECT coalesce(sum(engaged_seconds), 0)::BIGINT FROM visits) AS engaged_seconds
FROM placed ANTI JOIN first_creates USING (visit_id, session_start)
)"""
    for gap in GAP_MINUTES
    for anchor, unit in (("hour", "hour"), ("exact", "millisecond"))
)


def lateness_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the visits and engagement a streaming job would keep under each lateness tolerance and with no limit."""
    return compare_tolerances(read_complete_messages(spark, data_dir))


LATENESS_TOLERANCE_SWEEP_SQL = " UNION ALL ".join(f"""(
WITH {COMPLETE_MESSAGES_CTE},
admitted AS (
    SELECT * FROM messages WHERE (abs(epoch_us(if(message_type = 'VisitCreate', created_at, updated_at))
                                      - epoch_us(received_at)) > {minutes}::BIGINT * 60000000) IS NOT TRUE
),
{sessions("admitted")}
SELECT {minutes}::INTEGER AS tolerance_minutes, (SELECT count(*) FROM admitted) AS messages, count(*) AS visits,
       coalesce(sum(engaged_seconds), 0)::BIGINT AS engaged_seconds, coalesce(sum(completed), 0)::BIGINT AS completions
FROM visits HAVING EXISTS (SELECT * FROM admitted)
)""" for minutes in (*TOLERANCE_MINUTES, "NULL"))


def engagement_by_activity_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute engaged time to the hour of each update rather than to the visit's start hour."""
    return engagement_by_update_hour(read_complete_messages(spark, data_dir))


ENGAGEMENT_BY_ACTIVITY_HOUR_SQL = f"""
WITH {FEED_SESSIONS_CTES},
gains AS (
    SELECT c.document_id, visit_id, session_start, updated_at,
           engaged_seconds::BIGINT - lag(engaged_seconds, 1, 0) OVER w AS gain
    FROM placed p JOIN first_creates c USING (visit_id, session_start) WHERE message_type = 'VisitUpdate'
    WINDOW w AS (PARTITION BY visit_id, session_start ORDER BY updated_at, p.seq)
)
SELECT document_id, date_trunc('hour', updated_at) AS window_start,
       count(DISTINCT (visit_id, session_start)) AS active_visits, sum(gain)::BIGINT AS engaged_seconds
FROM gains GROUP BY ALL
"""


def read_depth_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that reach each read depth threshold, per article."""
    return depth_funnel(read_complete_messages(spark, data_dir))


READ_DEPTH_FUNNEL_SQL = f"""
WITH {FEED_SESSIONS_CTES},
depths AS (
    SELECT visit_id, session_start, max(completion) AS depth FROM placed
    WHERE message_type = 'VisitUpdate' AND NOT isnan(completion) GROUP BY ALL
)
SELECT document_id, count(*) AS visits, count(updated_at) AS updated,
       count(*) FILTER (depth >= 0.25) AS reached_25, count(*) FILTER (depth >= 0.5) AS reached_50,
       count(*) FILTER (depth >= 0.75) AS reached_75, count(*) FILTER (depth >= 1) AS reached_100,
       count(*) FILTER (completion >= 1 AND NOT isnan(completion)) AS ended_complete
FROM first_creates
LEFT JOIN latest_updates USING (visit_id, session_start) LEFT JOIN depths USING (visit_id, session_start)
GROUP BY ALL
"""


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's peak number of concurrent visits and when it occurred."""
    return peak_concurrency(read_complete_messages(spark, data_dir))


PEAK_CONCURRENT_VISITS_SQL = f"""
WITH {FEED_SESSIONS_CTES},
stays AS (
    SELECT document_id, created_at, greatest(created_at, updated_at) AS ended_at
    FROM first_creates LEFT JOIN latest_updates USING (visit_id, session_start)
),
edges AS (
    SELECT document_id, created_at AS instant, 1 AS change FROM stays
    UNION ALL SELECT document_id, ended_at, -1 FROM stays
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY document_id ORDER BY instant, change DESC) AS level FROM edges)
SELECT document_id, count(*) AS visits, max(level)::BIGINT AS peak_open,
       first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels WHERE change = 1 GROUP BY ALL
"""


def engaged_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 engaged time per article and day."""
    return compute_reading_time_percentiles(visit_archive(spark, data_dir))


ENGAGED_TIME_PERCENTILES_SQL = f"""
WITH {ARCHIVE_CTE},
days AS (
    SELECT document_id, created_at::DATE AS visit_day, count(*) AS records,
           count(*) FILTER (engaged_seconds = 0) AS idle_records, list_sort(list(engaged_seconds)) AS seconds
    FROM archive GROUP BY 1, 2
)
SELECT * EXCLUDE (seconds), seconds[(records * 50 + 99) // 100] AS p50_seconds,
       seconds[(records * 90 + 99) // 100] AS p90_seconds, seconds[(records * 99 + 99) // 100] AS p99_seconds
FROM days
"""


def clock_corrected_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise visits after correcting for device clock skew, so each counts in its actual start hour."""
    return corrected_summaries(read_complete_messages(spark, data_dir))


CLOCK_CORRECTED_SUMMARIES_SQL = f"""
WITH {FEED_SESSIONS_CTES},
lags AS (
    SELECT visit_id, session_start,
           min(epoch_us(received_at) - epoch_us(if(message_type = 'VisitCreate', created_at, updated_at))) AS lag
    FROM placed GROUP BY ALL
),
shifts AS (
    SELECT visit_id, created_at, round(lag / 3600e6)::BIGINT AS hours,
           if(lag < 0 OR lag > 30 * 86400e6 OR hours > 0 AND abs(lag - hours * 3600000000) <= 10e6, lag, 0) AS shift
    FROM lags JOIN first_creates USING (visit_id, session_start)
),
corrected AS (
    SELECT * REPLACE (make_timestamp(epoch_us(created_at) + shift) AS created_at), created_at AS reported_at
    FROM visits JOIN shifts USING (visit_id, created_at)
),
{build_summaries_cte("corrected")},
moves AS (
    SELECT document_id, date_trunc('hour', created_at) AS window_start,
           count(*) FILTER (date_trunc('hour', created_at) <> date_trunc('hour', reported_at)) AS moved_in
    FROM corrected GROUP BY 1, 2
)
SELECT * FROM summaries JOIN moves USING (document_id, window_start)
"""
