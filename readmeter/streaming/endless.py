"""Streaming jobs that can run indefinitely, because they close each session and evict its state.

This is safe only if lateness is bounded. A message whose event time differs from its ``received_at`` by more than
``tolerance`` is therefore routed to the ``untimely`` table, regardless of its batch. The source must deliver rows in
``received_at`` order, out of order by at most ``disorder``. Otherwise a message may arrive after its session has
closed. It can then no longer count towards that visit, and is also written to ``untimely``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from readmeter.functions.clock import hour_partition, to_micros
from readmeter.functions.messages import is_complete, is_within_tolerance
from readmeter.jobs.outputs import reject_table, summary_table
from readmeter.jobs.session_store import compute_summary_changes
from readmeter.operators.decode import (
    select_messages,
    classify_lines,
    select_rejects,
    drop_valid_text,
)
from readmeter.operators.sessions import (
    DEFAULT_RULE,
    VISIT_STATE_COLUMNS,
    SessionRule,
    build_measure_aggregates,
    build_message_spans,
    sessions_to_visits,
)
from readmeter.schemas import SUMMARY_COLUMNS, SUMMARY_KEY, VISIT_SCHEMA
from readmeter.sources.files import Folder
from readmeter.sources.table import Table
from readmeter.streaming.base import StreamJob, union_streams, select_stream_rows

DEFAULT_TOLERANCE = timedelta(hours=2)
END_OF_INPUT = "end-of-input"
END_OF_TIME = "9999-12-30T00:00:00Z"


class ClosedVisits(StreamJob):
    """Sessionises a message stream and appends each visit to the ``visits`` table once its session is final."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: SessionRule = DEFAULT_RULE,
        tolerance: timedelta = DEFAULT_TOLERANCE,
        disorder: timedelta = timedelta(0),
    ) -> None:
        super().__init__(spark, output)
        self.rule = rule
        self.tolerance = tolerance
        self.disorder = disorder
        self.visits = Table(
            spark,
            f"{output}/visits",
            hour_partition(unix_micros("created_at")),
            VISIT_SCHEMA,
        )
        self.untimely = Table(spark, f"{output}/untimely")
        self._signals = Folder(spark, f"{output}/signals")

    def transform(self, source: DataFrame) -> DataFrame:
        messages = source.filter(is_complete())
        return union_streams(visits=self._closed_visits(messages), messages=messages)

    def store(self, batch: DataFrame, label: str) -> None:
        self._set_aside(select_stream_rows(batch, "messages"), label)
        self.visits.append(select_stream_rows(batch, "visits"), label)

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        if self._signals.has(END_OF_INPUT):
            raise RuntimeError(
                f"The stream in {self.output} was finished, so it would drop all further messages."
            )
        return super().start(source, every)

    def finish(self, source: DataFrame) -> None:
        """Process the remaining input, then advance the watermark with a far-future sentinel to close all sessions."""
        if not self._signals.has(END_OF_INPUT):
            self.run(source)
            self._signals.create_text(END_OF_INPUT, END_OF_TIME)
        super().start(source).awaitTermination()

    def _set_aside(self, messages: DataFrame, label: str) -> None:
        is_late = self.rule.stamp() <= self.watermark_before(label)
        self.untimely.append(
            messages.filter(
                ~is_within_tolerance(self.tolerance).eqNullSafe(True) | is_late
            ),
            label,
        )

    def _closed_visits(self, messages: DataFrame) -> DataFrame:
        self._signals.create()
        signals = self.spark.readStream.text(f"{self.output}/signals")
        spans = build_message_spans(
            messages.filter(is_within_tolerance(self.tolerance)), self.rule.stamp()
        ).select(VISIT_STATE_COLUMNS)
        timestamped_spans = spans.withColumn(
            "stamp", timestamp_micros("first_stamp")
        ).unionByName(
            signals.select(
                lit(END_OF_INPUT).alias("visit_id"),
                col("value").cast("timestamp").alias("stamp"),
            ),
            allowMissingColumns=True,
        )
        # The maximum timestamp seen may lead arrival time by the tolerance. A create message yet to arrive may lag
        # arrival time by the tolerance, and its session timestamp can be up to an hour earlier still.
        watermark_delay = 2 * self.tolerance + timedelta(hours=1) + self.disorder
        sessions = (
            timestamped_spans.withWatermark(
                "stamp", f"{to_micros(watermark_delay)} microseconds"
            )
            .groupBy(
                "visit_id",
                session_window("stamp", f"{to_micros(self.rule.gap)} microseconds"),
            )
            .agg(*build_measure_aggregates(spans))
        )
        return sessions_to_visits(sessions)


class LiveSummaries(ClosedVisits):
    """Incrementally updates the ``summaries`` table from a stream of lines, counting each visit when it closes.

    An hour's summary can change after the hour ends: when a long visit closes, its hour is recomputed from the stored
    visits. A second streaming aggregation would drop such a visit as late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: SessionRule = DEFAULT_RULE,
        tolerance: timedelta = DEFAULT_TOLERANCE,
        disorder: timedelta = timedelta(0),
    ) -> None:
        super().__init__(spark, output, rule, tolerance, disorder)
        self.rejects = reject_table(spark, output)
        self.summaries = summary_table(spark, output)

    def transform(self, source: DataFrame) -> DataFrame:
        classified_df = classify_lines(source)
        return union_streams(
            visits=self._closed_visits(select_messages(classified_df)),
            lines=drop_valid_text(classified_df),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.rejects.append(select_rejects(select_stream_rows(batch, "lines")), label)
        self._set_aside(select_messages(select_stream_rows(batch, "lines")), label)
        self.visits.append(select_stream_rows(batch, "visits"), label)
        changes = compute_summary_changes(
            self.visits.written_by(label).withColumn("weight", lit(1)),
            lambda hours: self.visits.read(hours, before=label).withColumn(
                "weight", lit(1)
            ),
        )
        self.summaries.upsert(changes.select(SUMMARY_COLUMNS), SUMMARY_KEY, label)
