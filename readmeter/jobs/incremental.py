"""Incremental load jobs. Each load reads only its own input and the stored state.

A load writes several tables in sequence, and each write is atomic and tagged with the load's label. If a run is
interrupted, the next run, whether a retry or a new load, first completes the missing writes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, unix_micros

from readmeter.functions.clock import hour_partition
from readmeter.jobs.outputs import reject_table, summary_table
from readmeter.jobs.session_store import SessionStore
from readmeter.operators.changes import is_deletion
from readmeter.operators.days import filter_by_arrival_day
from readmeter.operators.decode import (
    select_messages,
    classify_lines,
    select_rejects,
    drop_valid_text,
)
from readmeter.operators.sessions import DEFAULT_RULE, SessionRule
from readmeter.schemas import SUMMARY_SCHEMA, SUMMARY_KEY, VISIT_KEY
from readmeter.sources.scratch import cached
from readmeter.sources.table import Table

VISIT_CHANGES_SCHEMA = (
    "load_day date, visit_id string, created_at timestamp, change_type string, user_id string, document_id string, "
    "engaged_seconds bigint, completed int"
)


class SummaryLoader:
    """Incrementally loads raw lines into the ``summaries`` and ``rejects`` tables in ``output``.

    In addition to its metrics, each summary has ``changed_by``, the label of the last load that changed it, and the
    corresponding ``change_type``.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        self.rejects = reject_table(spark, output)
        self.sessions = SessionStore(spark, f"{output}/sessions", rule)
        self.summaries = summary_table(
            spark, output, f"{SUMMARY_SCHEMA}, change_type string, changed_by string"
        )

    def load_day(self, log: DataFrame, day: date) -> None:
        """Load the lines of ``log`` that were received on ``day``. ``seq`` is a global ordering across days."""
        self._load(filter_by_arrival_day(log, day), day.isoformat(), delivery=0)

    def merge_delivery(self, lines: DataFrame, label: str) -> None:
        """Load a delivery, ordered after the daily log and all earlier deliveries. ``seq`` is local to the delivery."""
        self._load(lines, label, delivery=1 + len(self.sessions.table.labels()))

    def _load(self, lines: DataFrame, label: str, delivery: int) -> None:
        with cached(
            drop_valid_text(classify_lines(lines.select("seq", "line")))
        ) as classified:
            self.rejects.append(
                select_rejects(classified).withColumn("load", lit(label)), label
            )
            sort_key = struct(lit(delivery).alias("delivery"), "seq")
            self.sessions.load(
                select_messages(classified).withColumn("seq", sort_key), label
            )
        published_labels = set(self.summaries.labels())
        for load_label in self.sessions.table.labels():
            if load_label not in published_labels:
                changes = self.sessions.summary_changes(load_label).withColumn(
                    "changed_by", lit(load_label)
                )
                self.summaries.upsert(
                    changes, SUMMARY_KEY, load_label, deleted=is_deletion()
                )


class VisitLoader:
    """Loads daily batches of messages into the ``visits`` table in ``output``, with a change log in ``changes``.

    A stored visit is the latest row of the change log for its ``visit_id`` and ``created_at``.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        self.sessions = SessionStore(spark, f"{output}/sessions", rule)
        self.changes = Table(spark, f"{output}/changes", schema=VISIT_CHANGES_SCHEMA)
        self.visits = Table(
            spark,
            f"{output}/visits",
            hour_partition(unix_micros("created_at")),
            VISIT_CHANGES_SCHEMA,
        )

    def load_day(self, messages: DataFrame, day: date) -> None:
        """Load the messages that were received on ``day``."""
        self.sessions.load(filter_by_arrival_day(messages, day), day.isoformat())
        published_labels = set(self.visits.labels())
        for load_label in self.sessions.table.labels():
            if load_label not in published_labels:
                load_day = lit(load_label).cast("date").alias("load_day")
                self.changes.append(
                    self.sessions.visit_changes(load_label).select(load_day, "*"),
                    load_label,
                )
                self.visits.upsert(
                    self.changes.written_by(load_label),
                    VISIT_KEY,
                    load_label,
                    deleted=is_deletion(),
                )
