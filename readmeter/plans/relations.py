"""Relationships between articles, based on shared readers and navigation paths."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.operators.audiences import find_overlapping_audiences
from readmeter.operators.journeys import (
    compute_document_flows,
    rank_documents,
    cluster_documents,
)
from readmeter.plans.shared_sql import ARCHIVE_CTE
from readmeter.sources.datasets import visit_archive


def next_document_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reader transitions from each article to the next."""
    return compute_document_flows(visit_archive(spark, data_dir))


NEXT_DOCUMENT_FLOWS_SQL = f"""
WITH {ARCHIVE_CTE},
steps AS (
    SELECT user_id, document_id AS from_document_id, lead(document_id) OVER w AS to_document_id,
           lead(created_at) OVER w <= created_at + INTERVAL 59 MINUTE AS is_soon
    FROM (SELECT DISTINCT user_id, created_at, visit_id, document_id FROM archive)
    WINDOW w AS (PARTITION BY user_id ORDER BY created_at, visit_id, document_id)
)
SELECT from_document_id, to_document_id, count(*) AS moves, count(DISTINCT user_id) AS readers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_document_id) AS share
FROM steps WHERE is_soon AND from_document_id <> to_document_id GROUP BY 1, 2
"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all article pairs with at least three shared readers and a Jaccard similarity of at least 0.05."""
    return find_overlapping_audiences(visit_archive(spark, data_dir))


AUDIENCE_OVERLAP_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY document_id) AS readers
    FROM (SELECT DISTINCT document_id, user_id FROM visit_archive)
)
SELECT a.document_id AS document_a, b.document_id AS document_b, a.readers AS readers_a, b.readers AS readers_b,
       count(*) AS shared_readers, count(*) / (a.readers + b.readers - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.document_id < b.document_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3 AND count(*) * 20 >= a.readers + b.readers - count(*)
"""


def document_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by their centrality in the reader navigation graph."""
    return rank_documents(visit_archive(spark, data_dir))


def document_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into topics by reader transitions, since the log has article ids but no metadata."""
    return cluster_documents(visit_archive(spark, data_dir))
