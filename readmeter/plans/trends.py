"""Readership trends per article."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.operators import trends
from readmeter.plans.shared_sql import ARCHIVE_CTE, ARCHIVE_SUMMARIES_CTES
from readmeter.sources.datasets import visit_archive


def readership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits, uniques, engaged time and completions by day, week and month, per article and site-wide."""
    return trends.rollup_periods(visit_archive(spark, data_dir))


READERSHIP_ROLLUP_SQL = f"""
WITH {ARCHIVE_CTE},
grains AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM archive),
scopes AS (SELECT *, unnest(['document', 'site']) AS scope FROM grains)
SELECT scope, grain, if(scope = 'site', NULL, document_id) AS document_id,
       date_trunc(grain, created_at) AS period_start,
       count(DISTINCT visit_id) AS visits, count(DISTINCT user_id) AS uniques,
       sum(engaged_seconds)::BIGINT AS engaged_seconds, sum(engaged_seconds)::DOUBLE / 3600 AS engaged_hours,
       sum(completed)::BIGINT AS completions
FROM scopes GROUP BY 1, 2, 3, 4
"""


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time series for charting each article's active days, zero-filling missing hours."""
    return trends.fill_missing_hours(visit_archive(spark, data_dir))


DENSE_HOURLY_SERIES_SQL = f"""
WITH {ARCHIVE_SUMMARIES_CTES},
days AS (SELECT DISTINCT document_id, created_at::DATE AS day FROM archive),
grid AS (SELECT document_id, day + to_hours(unnest(range(24))) AS window_start FROM days)
SELECT g.*, coalesce(s.visits, 0) AS visits, coalesce(s.uniques, 0) AS uniques,
       coalesce(s.engaged_seconds, 0) AS engaged_seconds, coalesce(s.completions, 0) AS completions,
       coalesce(s.visits, 0) - coalesce(p.visits, 0) AS visits_change
FROM grid g
LEFT JOIN summaries s ON s.document_id = g.document_id AND s.window_start = g.window_start
LEFT JOIN summaries p ON p.document_id = g.document_id AND p.window_start = g.window_start - INTERVAL 1 HOUR
"""


def rolling_day_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact visit and unique reader counts per article over a rolling 24-hour window."""
    return trends.compute_rolling_totals(visit_archive(spark, data_dir))


ROLLING_DAY_UNIQUES_SQL = f"""
WITH {ARCHIVE_SUMMARIES_CTES}
SELECT s.document_id, s.window_start, count(DISTINCT visit_id) AS visits_24h, count(DISTINCT user_id) AS uniques_24h,
       sum(a.engaged_seconds)::BIGINT AS engaged_seconds_24h
FROM summaries s JOIN archive a
    ON a.document_id = s.document_id AND a.window_start BETWEEN s.window_start - INTERVAL 23 HOUR AND s.window_start
GROUP BY 1, 2
"""


def top_documents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited articles per hour, with their share of that hour's traffic."""
    return trends.get_top_documents(visit_archive(spark, data_dir))


TOP_DOCUMENTS_BY_HOUR_SQL = f"""
WITH {ARCHIVE_SUMMARIES_CTES}
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY visits DESC, document_id))::INTEGER AS position,
       document_id, visits, uniques, visits / sum(visits) OVER (PARTITION BY window_start) AS share
FROM summaries QUALIFY position <= 10
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which an article's visits far exceed its baseline from the previous 24 hours."""
    return trends.detect_spikes(visit_archive(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH {ARCHIVE_SUMMARIES_CTES}
SELECT s.document_id, s.window_start, s.visits, coalesce(sum(p.visits), 0) / 24 AS baseline,
       s.visits / nullif(baseline, 0) AS ratio
FROM summaries s LEFT JOIN summaries p ON p.document_id = s.document_id
    AND p.window_start >= s.window_start - INTERVAL 24 HOUR AND p.window_start < s.window_start
GROUP BY 1, 2, 3 HAVING s.visits >= 5 AND s.visits * 8 >= coalesce(sum(p.visits), 0)
"""


def cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new readers, returning readers and cumulative reach per article and hour."""
    return trends.compute_cumulative_reach(visit_archive(spark, data_dir))


CUMULATIVE_REACH_SQL = f"""
WITH {ARCHIVE_SUMMARIES_CTES},
first_hours AS (SELECT document_id, user_id, min(window_start) AS window_start FROM archive GROUP BY 1, 2)
SELECT document_id, window_start, count(user_id) AS new_readers, uniques - count(user_id) AS returning_readers,
       (sum(count(user_id)) OVER (PARTITION BY document_id ORDER BY window_start))::BIGINT AS reach
FROM summaries LEFT JOIN first_hours USING (document_id, window_start) GROUP BY document_id, window_start, uniques
"""


def document_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each article peaked and reached 50% and 90% of its visits, to tell news from evergreen content."""
    return trends.compute_document_lifecycles(visit_archive(spark, data_dir))


DOCUMENT_LIFECYCLE_SQL = f"""
WITH {ARCHIVE_SUMMARIES_CTES},
running AS (
    SELECT *, sum(visits) OVER (PARTITION BY document_id ORDER BY window_start) AS so_far,
           sum(visits) OVER (PARTITION BY document_id) AS total
    FROM summaries
)
SELECT document_id, total::BIGINT AS visits, count(*) AS active_hours, min(window_start) AS first_hour,
       max(window_start) AS last_hour, first(window_start ORDER BY r.visits DESC, window_start) AS peak_hour,
       max(r.visits) AS peak_visits, min(window_start) FILTER (so_far * 2 >= total) AS half_hour,
       min(window_start) FILTER (so_far * 10 >= total * 9) AS ninety_hour
FROM running r GROUP BY document_id, total
"""
