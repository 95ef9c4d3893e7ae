"""Shared building blocks for streaming jobs: exactly-once writes, restart recovery and deduplication."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from readmeter.functions.clock import MILLISECOND
from readmeter.session import override_config, unset
from readmeter.sources.files import Folder
from readmeter.sources.scratch import cached

STATE_DEFAULTS = {
    # Keep state off-heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each task before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under one ``output`` directory.

    Every table write is labelled with its batch id, so a batch replayed after a restart performs only the writes
    that have not been committed yet.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``source``."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the output of ``transform``."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is a trigger interval such as ``"10 minutes"``. Without it, the query processes all available data
        and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with override_config(self.spark, unset(self.spark, STATE_DEFAULTS)):
            return (
                self.transform(source)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output}/checkpoint")
                .foreachBatch(self._handle)
                .trigger(**trigger)
                .start()
            )

    def run(self, source: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(source, every).awaitTermination()

    def finish(self, source: DataFrame) -> None:
        """Process the rest of a bounded input and write any output deferred until the end of the input."""
        self.run(source)

    def watermark_before(self, label: str) -> int:
        """Return the checkpointed watermark, in epoch microseconds, up to which windows had closed before a batch."""
        if label == "0":
            return 0
        offset_log = Folder(self.spark, f"{self.output}/checkpoint/offsets").read_text(
            str(int(label) - 1)
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"] * MILLISECOND

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the writes need it to split hot keys.
        with cached(batch), override_config(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            # count() evaluates the whole batch, committing its state even if every write is skipped as already done.
            # Write the first batch even if it is empty, so that the tables are created.
            if batch.count() or batch_id == 0:
                self.store(batch, str(batch_id))


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams so they share one checkpoint, nesting each in a struct column named after it."""
    nested_streams = [
        df.select(struct(*df.columns).alias(name)) for name, df in streams.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        nested_streams,
    )


def select_stream_rows(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a batch produced by ``union_streams``."""
    return batch.filter(isnotnull(name)).select(f"{name}.*")


def with_batch_time(rows: DataFrame) -> DataFrame:
    """Add ``batch_time``, which identifies each micro-batch by the time it was first planned."""
    return rows.withColumn("batch_time", current_timestamp())


def is_single_batch(batch_time: Column | str = "batch_time") -> Column:
    """Return an aggregate that checks whether a key's rows so far all came in one batch, ignoring null batch times."""
    return F.min(batch_time) == F.max(batch_time)


def deduplicate_stream(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and can aggregate over those in that batch.
    """
    aggregated_df = (
        with_batch_time(rows)
        .groupBy(*keys)
        .agg(is_single_batch().alias("is_new"), *aggregates)
    )
    return aggregated_df.filter("is_new").drop("is_new")
