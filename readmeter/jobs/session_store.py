"""Persistent session state for processing new messages without rereading earlier ones."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from readmeter.functions.clock import HOUR_PARTITIONS, hour_partition, to_micros
from readmeter.operators.changes import summary_changes, visit_changes
from readmeter.operators.days import count_by_hour
from readmeter.operators.sessions import (
    DEFAULT_RULE,
    VISIT_STATE_COLUMNS,
    SessionRule,
    merge_sessions,
    build_message_slots,
    sessions_to_visits,
)
from readmeter.operators.skew import filter_by_keys
from readmeter.operators.summaries import creation_hour
from readmeter.sources.files import Folder
from readmeter.sources.scratch import cached
from readmeter.sources.table import Table

RULE_FILE = "_rule"


def compute_summary_changes(
    visit_deltas: DataFrame, read_history: Callable[[Collection[int]], DataFrame]
) -> DataFrame:
    """Compute summary changes from a load's signed visit deltas and earlier visits for the same documents and hours.

    ``read_history`` must return at least the earlier signed deltas for visits created in the given hours.
    """
    affected_keys = visit_deltas.select("document_id", creation_hour())
    hour_micros = unix_micros("window_start")
    hour_counts = count_by_hour(affected_keys, hour_micros, hour_micros)
    history = read_history(hour_counts).select(*visit_deltas.columns, creation_hour())
    affected_visits = filter_by_keys(history, affected_keys, sum(hour_counts.values()))
    return summary_changes(affected_visits.drop("window_start"), visit_deltas)


class SessionStore:
    """Append-only store of the sessions for all loaded messages, including sessions with no create message.

    A load retracts the stored sessions that its messages may affect (``weight`` -1) and appends the merged sessions
    (``weight`` 1). Each load's rows therefore record its changes, even when a run is repeated much later.

    Sessions are partitioned by their first and last hour, so a load reads only partitions close in time to its
    messages, regardless of history size or session length. Late data is always accepted.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        first_hour, last_hour = (
            hour_partition(col(column)) for column in ("first_stamp", "last_stamp")
        )
        self.table = Table(spark, path, first_hour * HOUR_PARTITIONS + last_hour)
        self.rule = rule
        folder = Folder(spark, path)
        if not folder.has(RULE_FILE):
            folder.create_text(RULE_FILE, str(rule))
        elif (stored_rule := folder.read_text(RULE_FILE)) != str(rule):
            raise ValueError(
                f"The sessions at {path} were built with {stored_rule}, not {rule}."
            )

    def load(self, messages: DataFrame, label: str) -> None:
        """Merge ``messages`` into the stored sessions. No-op if ``label`` has already been loaded."""
        if self.table.has(label):
            return
        with cached(
            build_message_slots(messages, self.rule).select(VISIT_STATE_COLUMNS)
        ) as incoming:
            stored = (
                self._sessions_near(incoming)
                if self.table.labels()
                else incoming.limit(0)
            )
            merged = merge_sessions(
                incoming.unionByName(stored), to_micros(self.rule.gap)
            )
            deltas = merged.withColumn("weight", lit(1)).unionByName(
                stored.withColumn("weight", lit(-1))
            )
            self.table.append(deltas, label)

    def visit_changes(self, label: str) -> DataFrame:
        """Return the visits that the given load inserted, updated or deleted."""
        return visit_changes(sessions_to_visits(self.table.written_by(label), "weight"))

    def summary_changes(self, label: str) -> DataFrame:
        """Return the summaries that the given load inserted, updated or deleted."""
        return compute_summary_changes(
            sessions_to_visits(self.table.written_by(label), "weight"),
            lambda hours: sessions_to_visits(
                self.read_hours(hours, before=label), "weight"
            ),
        )

    def read_hours(
        self, hours: Collection[int], before: str | None = None
    ) -> DataFrame:
        """Read the signed deltas of sessions that overlap any of the given hours."""
        sorted_hours = sorted(hours)

        def overlaps_hours(partition: int) -> bool:
            first_hour, last_hour = divmod(partition, HOUR_PARTITIONS)
            return bisect_left(sorted_hours, first_hour) < bisect_right(
                sorted_hours, last_hour
            )

        return self.table.read(
            list(filter(overlaps_hours, self.table.partitions())), before
        )

    def _sessions_near(self, incoming: DataFrame) -> DataFrame:
        """Return current sessions for the visit ids in ``incoming``, from hours within one gap of its time ranges."""
        gap = to_micros(self.rule.gap)
        hour_counts = count_by_hour(
            incoming, col("first_stamp") - gap, col("last_stamp") + gap
        )
        return (
            filter_by_keys(
                self.read_hours(hour_counts),
                incoming.select("visit_id"),
                sum(hour_counts.values()),
            )
            .groupBy(*VISIT_STATE_COLUMNS)
            .agg(F.sum("weight").alias("weight"))
            .filter(col("weight") > 0)
            .drop("weight")
        )
