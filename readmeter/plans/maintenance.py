"""Incrementally loaded tables. Each query builds its tables in a new directory on shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from readmeter.jobs.incremental import SummaryLoader, VisitLoader
from readmeter.operators.changes import INSERT
from readmeter.operators.days import arrival_days
from readmeter.plans.shared_sql import (
    COMPLETE_MESSAGES_CTE,
    build_decode_ctes,
    build_summaries_cte,
    sessions,
)
from readmeter.schemas import SUMMARY_COLUMNS
from readmeter.sources.datasets import read_complete_messages, read_late_log, visit_log
from readmeter.sources.scratch import new_scratch_path

# Replicate each message for every load day on or after its arrival. The ids include the day to isolate each snapshot.
_DAILY_SNAPSHOT_CTES = """
load_days AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT received_at::DATE AS day FROM messages)
),
known AS (
    SELECT messages.* REPLACE ({'day': day, 'id': visit_id} AS visit_id, {'day': day, 'id': document_id} AS document_id)
    FROM messages JOIN load_days ON received_at::DATE <= day
)"""


def daily_incremental_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log incrementally by arrival day and return the summaries with the day each row last changed."""
    log = visit_log(spark, data_dir)
    loader = SummaryLoader(spark, new_scratch_path(spark, "daily-summaries"))
    for day in arrival_days(log):
        loader.load_day(log, day)
    return loader.summaries.read().select(
        *SUMMARY_COLUMNS, col("changed_by").cast("date").alias("last_changed")
    )


DAILY_INCREMENTAL_SUMMARIES_SQL = f"""
WITH {build_decode_ctes()}, {_DAILY_SNAPSHOT_CTES}, {sessions("known")}, {build_summaries_cte()},
states AS (
    SELECT * REPLACE (document_id.id AS document_id), document_id.day AS day,
           [visits, uniques, engaged_seconds, completions] AS figures
    FROM summaries
),
changes AS (
    SELECT document_id, window_start, figures, day FROM states
    EXCEPT SELECT document_id, window_start, figures, next_day FROM states JOIN load_days USING (day)
)
SELECT * EXCLUDE (day, figures)
FROM states JOIN (SELECT document_id, window_start, max(day) AS last_changed FROM changes GROUP BY ALL)
    USING (document_id, window_start)
WHERE day = (SELECT max(day) FROM load_days)
"""


def merge_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving lines into the log's summary table and return it with each row's merge status."""
    loader = SummaryLoader(spark, new_scratch_path(spark, "merged-summaries"))
    loader.merge_delivery(visit_log(spark, data_dir), "log")
    loader.merge_delivery(read_late_log(spark, data_dir), "late")
    status = (
        when(col("changed_by") != "late", "unchanged")
        .when(col("change_type") == INSERT, "inserted")
        .otherwise("updated")
    )
    return loader.summaries.read().select(*SUMMARY_COLUMNS, status.alias("status"))


MERGE_LATE_LINES_SQL = f"""
WITH both_logs AS (
    SELECT * REPLACE ([0, seq] AS seq) FROM visit_log UNION ALL SELECT * REPLACE ([1, seq] AS seq) FROM late_log
),
published AS (WITH {build_decode_ctes()}, {sessions()}, {build_summaries_cte()} SELECT * FROM summaries),
merged AS (WITH {build_decode_ctes("both_logs")}, {sessions()}, {build_summaries_cte()} SELECT * FROM summaries)
SELECT m.*, CASE WHEN p.visits IS NULL THEN 'inserted'
                 WHEN (p.visits, p.uniques, p.engaged_seconds, p.completions)
                    = (m.visits, m.uniques, m.engaged_seconds, m.completions) THEN 'unchanged'
                 ELSE 'updated' END AS status
FROM merged m LEFT JOIN published p USING (document_id, window_start)
"""


def upsert_visit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a visit table one arrival day at a time and return the change log."""
    messages = read_complete_messages(spark, data_dir)
    loader = VisitLoader(spark, new_scratch_path(spark, "daily-visits"))
    for day in arrival_days(messages):
        loader.load_day(messages, day)
    return loader.changes.read()


UPSERT_VISIT_TABLE_SQL = f"""
WITH {COMPLETE_MESSAGES_CTE}, {_DAILY_SNAPSHOT_CTES}, {sessions("known")},
states AS (SELECT visit_id.day AS day, * REPLACE (visit_id.id AS visit_id, document_id.id AS document_id) FROM visits),
carried AS (SELECT states.* REPLACE (next_day AS day) FROM states JOIN load_days USING (day) WHERE next_day IS NOT NULL)
SELECT day AS load_day, visit_id, created_at,
       CASE WHEN c.user_id IS NULL THEN 'insert' WHEN s.user_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       s.user_id, s.document_id, s.engaged_seconds, s.completed
FROM states s FULL JOIN carried c USING (day, visit_id, created_at)
WHERE (s.user_id, s.document_id, s.engaged_seconds, s.completed)
    IS DISTINCT FROM (c.user_id, c.document_id, c.engaged_seconds, c.completed)
"""
