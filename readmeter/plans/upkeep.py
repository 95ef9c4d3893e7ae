"""Maintenance jobs for the raw log. Each query publishes its tables in a new directory on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.functions.messages import is_create
from readmeter.jobs.log_upkeep import compact_log, erase, recover
from readmeter.operators.decode import decode_lines
from readmeter.plans.shared_sql import build_decode_ctes
from readmeter.sources.datasets import read_late_log, visit_log
from readmeter.sources.scratch import new_scratch_path


def compact_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the lines needed for replays and late-arriving data to produce the same visits."""
    return compact_log(visit_log(spark, data_dir), new_scratch_path(spark, "compacted"))


def erase_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an erasure request for every reader in the late log and return each erased line with its cause."""
    erasure_requests = decode_lines(read_late_log(spark, data_dir)).filter(is_create())
    return erase(
        visit_log(spark, data_dir), erasure_requests, new_scratch_path(spark, "erasure")
    )


ERASE_READERS_SQL = f"""
WITH requests AS (WITH {build_decode_ctes("late_log")} SELECT DISTINCT user_id FROM messages WHERE user_id IS NOT NULL),
{build_decode_ctes()},
creates AS (SELECT seq, visit_id FROM messages JOIN requests USING (user_id)),
ids AS (SELECT user_id AS id FROM requests UNION SELECT visit_id FROM creates)
SELECT seq, 'own_create' AS cause FROM creates
UNION ALL SELECT seq, 'own_update' FROM messages SEMI JOIN creates USING (visit_id) WHERE message_type = 'VisitUpdate'
UNION ALL SELECT seq, 'mention' FROM (FROM classified WHERE reason IS NOT NULL)
          SEMI JOIN ids ON contains(lower(line), id)
"""


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid messages from the log's rejected lines for replay."""
    return recover(visit_log(spark, data_dir), new_scratch_path(spark, "recovery"))
