"""Streaming jobs that validate, deduplicate and enrich individual messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, unix_micros, when

from readmeter.functions.clock import hour_partition
from readmeter.functions.messages import is_complete, is_create, is_update, event_time
from readmeter.jobs.outputs import reject_table
from readmeter.operators.days import count_by_hour
from readmeter.operators.decode import (
    select_messages,
    classify_lines,
    select_rejects,
    drop_valid_text,
)
from readmeter.operators.skew import join_skew_aware
from readmeter.schemas import MESSAGE_COLUMNS
from readmeter.sources.table import Table
from readmeter.streaming.base import (
    StreamJob,
    deduplicate_stream,
    is_single_batch,
    union_streams,
    select_stream_rows,
    with_batch_time,
)

UPDATE_VALUE_COLUMNS = ["updated_at", "engaged_seconds", "completion"]


class Quarantine(StreamJob):
    """Splits a stream of lines into the ``messages`` and ``rejects`` tables."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.messages = Table(spark, f"{output}/messages")
        self.rejects = reject_table(spark, output)

    def transform(self, source: DataFrame) -> DataFrame:
        return drop_valid_text(classify_lines(source))

    def store(self, batch: DataFrame, label: str) -> None:
        self.messages.append(select_messages(batch), label)
        self.rejects.append(select_rejects(batch), label)

    def destinations(self) -> DataFrame:
        """Return the union of both tables, with each line's ``sink`` and its message details or reject reason."""
        messages = self.messages.read().select(
            "seq",
            lit("messages").alias("sink"),
            "message_type",
            "visit_id",
            event_time().alias("message_time"),
        )
        rejects = self.rejects.read().select(
            "seq", lit("rejects").alias("sink"), "reason"
        )
        return messages.unionByName(rejects, allowMissingColumns=True)


class RedeliveryFilter(StreamJob):
    """Appends each message's first occurrence in a stream of lines to ``messages``, and invalid lines to ``rejects``.

    Duplicates are matched on decoded values, regardless of raw formatting or how far apart they arrive, so state
    holds one entry per distinct message.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.messages = Table(spark, f"{output}/messages")
        self.rejects = reject_table(spark, output)

    def transform(self, source: DataFrame) -> DataFrame:
        classified_df = classify_lines(source)
        deduplicated_df = deduplicate_stream(
            select_messages(classified_df), MESSAGE_COLUMNS, F.min("seq").alias("seq")
        )
        return union_streams(
            messages=deduplicated_df, rejects=select_rejects(classified_df)
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.rejects.append(select_stream_rows(batch, "rejects"), label)
        self.messages.append(
            select_stream_rows(batch, "messages").select("seq", *MESSAGE_COLUMNS), label
        )


class UpdateAttribution(StreamJob):
    """Enriches each update with the user and document from its visit's create message and appends it to ``attributed``.

    State holds one create message per visit id. Updates that arrive before their create are buffered in the ``held``
    table, so state does not grow with the number of pending updates. The batch containing the create reads them back,
    scanning only the hour partitions in which that id was seen.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.attributed = Table(spark, f"{output}/attributed")
        self.held = Table(
            spark, f"{output}/held", hour_partition(unix_micros("received_at"))
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Return each batch's updates, plus the aggregated state (``known``) of every visit id in the batch."""
        messages = source.filter(is_complete())
        create_batch_time = when(is_create(), col("batch_time"))
        state_struct = struct(
            F.min(
                when(is_create(), struct("seq", "user_id", "document_id", "created_at"))
            ).alias("create"),
            when(
                is_single_batch(create_batch_time) & ~is_single_batch(),
                F.max(create_batch_time),
            ).alias("released_in"),
            F.min(unix_micros("received_at")).alias("first_received"),
            F.max(unix_micros("received_at")).alias("last_received"),
        )
        visit_states = with_batch_time(
            with_batch_time(messages)
            .groupBy("visit_id")
            .agg(state_struct.alias("known"))
        )
        updates = messages.filter(is_update()).select(
            "received_at", "seq", "visit_id", *UPDATE_VALUE_COLUMNS
        )
        return visit_states.unionByName(updates, allowMissingColumns=True)

    def store(self, batch: DataFrame, label: str) -> None:
        updates = batch.filter(isnull("known")).drop("known", "batch_time")
        creates = batch.filter(isnotnull("known.create")).select(
            "visit_id", "batch_time", "known.*"
        )
        self.held.append(
            join_skew_aware(updates, creates, ["visit_id"], "left_anti"), label
        )

        late_creates = creates.filter(col("released_in") == col("batch_time"))
        hour_counts = count_by_hour(
            late_creates, col("first_received"), col("last_received")
        )
        released_updates = join_skew_aware(
            self.held.read(hour_counts),
            late_creates,
            ["visit_id"],
            fact_count=sum(hour_counts.values()),
        )
        attributed_updates = join_skew_aware(
            updates, creates, ["visit_id"]
        ).unionByName(released_updates)
        create_cols = ["create.user_id", "create.document_id", "create.created_at"]
        self.attributed.append(
            attributed_updates.select(
                "seq", "visit_id", *create_cols, *UPDATE_VALUE_COLUMNS
            ),
            label,
        )
