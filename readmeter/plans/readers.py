"""Reader-level analytics."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.operators import readers
from readmeter.operators.summaries import summarise_visits
from readmeter.plans.shared_sql import (
    ARCHIVE_CTE,
    COMPLETE_MESSAGES_CTE,
    build_summaries_cte,
)
from readmeter.sources.datasets import read_complete_messages, visit_archive


def summaries_without_automated_readers(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Summarise visits, excluding the crawlers and scrapers that inflate visit counts."""
    return summarise_visits(
        readers.exclude_automated_readers(visit_archive(spark, data_dir))
    )


SUMMARIES_WITHOUT_AUTOMATED_READERS_SQL = f"""
WITH {ARCHIVE_CTE},
automated AS (SELECT user_id FROM archive GROUP BY user_id, window_start HAVING count(DISTINCT visit_id) > 30),
{build_summaries_cte("archive ANTI JOIN automated USING (user_id)")}
SELECT * FROM summaries
"""


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each reader's activity, engagement and top article."""
    return readers.build_reader_profiles(visit_archive(spark, data_dir))


READER_PROFILES_SQL = f"""
WITH {ARCHIVE_CTE},
weighed AS (SELECT *, sum(engaged_seconds) OVER (PARTITION BY user_id, document_id) AS on_document FROM archive)
SELECT user_id, count(DISTINCT visit_id) AS visits, count(DISTINCT document_id) AS documents,
       count(DISTINCT created_at::DATE) AS active_days, min(created_at) AS first_seen, max(created_at) AS last_seen,
       sum(engaged_seconds)::BIGINT AS engaged_seconds, sum(completed)::BIGINT AS completions,
       first(document_id ORDER BY on_document DESC, document_id) AS top_document_id
FROM weighed GROUP BY user_id
"""


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new readers."""
    return readers.compute_retention(visit_archive(spark, data_dir))


READER_RETENTION_SQL = f"""
WITH {ARCHIVE_CTE},
cohorts AS (SELECT user_id, min(created_at)::DATE AS cohort_day FROM archive GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_day, (created_at::DATE - cohort_day)::INTEGER AS day_offset, count(DISTINCT user_id) AS readers,
       cohort_size, readers / cohort_size AS retention
FROM archive JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2, 4
"""


def reader_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each reader's visits and aggregate reading activity per session."""
    return readers.sessionise_reader_visits(visit_archive(spark, data_dir))


READER_SITTINGS_SQL = f"""
WITH {ARCHIVE_CTE},
paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 59 MINUTE AS opens
    FROM archive
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS sitting FROM paused)
SELECT user_id, min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       count(DISTINCT visit_id) AS visits, count(DISTINCT document_id) AS documents,
       sum(engaged_seconds)::BIGINT AS engaged_seconds, sum(completed)::BIGINT AS completions
FROM numbered GROUP BY user_id, sitting
"""


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked by shared visit ids, to find readers who are double-counted in uniques."""
    return readers.resolve_identities(read_complete_messages(spark, data_dir))


LINKED_USER_IDS_SQL = f"""
WITH RECURSIVE {COMPLETE_MESSAGES_CTE},
claims AS (SELECT DISTINCT visit_id, user_id FROM messages WHERE message_type = 'VisitCreate'),
labels(user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM claims
    UNION ALL
    SELECT theirs.user_id, min(labels.group_id)
    FROM labels JOIN claims mine USING (user_id) JOIN claims theirs USING (visit_id)
    JOIN recurring.labels known ON known.user_id = theirs.user_id AND known.group_id > labels.group_id
    GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""
