"""Streaming jobs that accept arbitrarily late data and produce the same results as a batch run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, unix_micros

from readmeter.functions.clock import hour_partition
from readmeter.functions.messages import is_complete, is_create
from readmeter.jobs.outputs import publish_by_day, reject_table, summary_table
from readmeter.jobs.session_store import SessionStore
from readmeter.operators.changes import is_deletion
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
    merge_spans,
    build_message_slots,
    sessions_to_visits,
)
from readmeter.operators.skew import filter_by_keys
from readmeter.operators.summaries import (
    totals_to_summaries,
    explode_distinct_count_ids,
    creation_hour,
    summarise_built_visits,
)
from readmeter.operators.trends import rank_top_by_visits
from readmeter.schemas import SUMMARY_SCHEMA, SUMMARY_COLUMNS, SUMMARY_KEY
from readmeter.sources.table import Table
from readmeter.streaming.base import StreamJob, deduplicate_stream


class BoundedSummaries(StreamJob):
    """Reads a bounded stream of lines and, on ``finish``, publishes its ``summaries`` as plain Parquet.

    No session can be closed until the input ends, so state grows with the log. It is therefore stored in the ``spans``
    table rather than on the executors: each batch appends its messages, pre-aggregated by visit id and time slot.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, output)
        self.rule = rule
        self.rejects = reject_table(spark, output)
        self.spans = Table(spark, f"{output}/spans")

    def transform(self, source: DataFrame) -> DataFrame:
        return drop_valid_text(classify_lines(source))

    def store(self, batch: DataFrame, label: str) -> None:
        self.rejects.append(select_rejects(batch), label)
        self.spans.append(
            build_message_slots(select_messages(batch), self.rule).select(
                VISIT_STATE_COLUMNS
            ),
            label,
        )

    def finish(self, source: DataFrame) -> None:
        self.run(source)
        publish_by_day(self.summaries(), self.output)

    def summaries(self) -> DataFrame:
        """Return summaries of all lines processed so far. Call this after ``run`` to write them to a custom sink."""
        if not self.spans.labels():
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return summarise_built_visits(
            sessions_to_visits(merge_spans(self.spans.read(), self.rule)), self.rule
        )


class ProvisionalSummaries(StreamJob):
    """Appends changed summaries to the ``revisions`` changelog after each batch of a message stream.

    Open visits are included. A row with ``change_type`` set to ``delete`` retracts an hour whose visits have all been
    merged into other visits. ``revision`` is the batch id.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, output)
        self.sessions = SessionStore(spark, f"{output}/sessions", rule)
        self.revisions = Table(spark, f"{output}/revisions")

    def transform(self, source: DataFrame) -> DataFrame:
        return source.filter(is_complete())

    def store(self, batch: DataFrame, label: str) -> None:
        self.sessions.load(batch, label)
        revision = lit(label).cast("bigint")
        self.revisions.append(
            self.sessions.summary_changes(label).withColumn("revision", revision), label
        )

    def current(self) -> DataFrame:
        """Return the latest revision of each summary, excluding deleted summaries."""
        revisions = self.revisions.read()
        latest_df = revisions.groupBy(*SUMMARY_KEY).agg(
            max_by(struct(*revisions.columns), "revision").alias("row")
        )
        return latest_df.select("row.*").filter(~is_deletion()).select(SUMMARY_COLUMNS)


class RunningSummaries(StreamJob):
    """Incrementally updates the ``summaries`` table from a stream of visits.

    State holds one entry per document, hour and id rather than a set per hour, so a hot document is spread across
    all tasks. Each batch adds its first-seen id counts and its additive measures to the stored totals.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.summaries = summary_table(spark, output)

    def transform(self, source: DataFrame) -> DataFrame:
        new_ids = deduplicate_stream(
            explode_distinct_count_ids(source, "document_id", creation_hour()),
            [*SUMMARY_KEY, "is_reader", "id"],
        )
        is_reader = col("is_reader").cast("bigint")
        counts = new_ids.select(
            *SUMMARY_KEY, (1 - is_reader).alias("visits"), is_reader.alias("uniques")
        )
        measures = source.select(
            "document_id", creation_hour(), "engaged_seconds", "completed"
        )
        return counts.unionByName(
            measures.withColumnRenamed("completed", "completions"),
            allowMissingColumns=True,
        )

    def store(self, batch: DataFrame, label: str) -> None:
        hour_partitions = self.summaries.partitions_of(batch)
        totals = (
            batch.unionByName(
                self.summaries.read(hour_partitions).select(batch.columns)
            )
            .groupBy(*SUMMARY_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in batch.columns
                    if name not in SUMMARY_KEY
                )
            )
        )
        self.summaries.replace(totals_to_summaries(totals), label, hour_partitions)


class SlidingTopDocuments(StreamJob):
    """Maintains ``leaders``, the top documents by new visits in each sliding window, from a message stream.

    The ``counts`` table accumulates each batch's first-seen visits per window and document. Only the windows affected
    by a batch are re-ranked.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        top: int = 5,
        window_minutes: int = 60,
        slide_minutes: int = 15,
    ) -> None:
        super().__init__(spark, output)
        self.top = top
        self.window_minutes = window_minutes
        self.slide_minutes = slide_minutes
        self.counts = Table(
            spark, f"{output}/counts", hour_partition(unix_micros("window_start"))
        )
        self.leaders = Table(
            spark, f"{output}/leaders", hour_partition(unix_micros("window_start"))
        )

    def transform(self, source: DataFrame) -> DataFrame:
        window = F.window(
            "created_at",
            f"{self.window_minutes} minutes",
            f"{self.slide_minutes} minutes",
        )
        windowed_visits = (
            source.filter(is_complete() & is_create())
            .select(window, "document_id", "visit_id")
            .select("window.*", "document_id", "visit_id")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        )
        return deduplicate_stream(windowed_visits, windowed_visits.columns).drop(
            "visit_id"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.counts.append(
            batch.groupBy(*batch.columns).agg(count("*").alias("visits")), label
        )
        hour_partitions = self.counts.partitions_of(batch)
        affected_windows = batch.select("window_start").distinct()
        totals = (
            filter_by_keys(
                self.counts.read(hour_partitions),
                affected_windows,
                affected_windows.count(),
            )
            .groupBy(*batch.columns)
            .agg(F.sum("visits").alias("visits"))
        )
        columns = ["window_start", "position", "window_end", "document_id", "visits"]
        self.leaders.upsert(
            rank_top_by_visits(totals, self.top).select(columns),
            ["window_start"],
            label,
        )
