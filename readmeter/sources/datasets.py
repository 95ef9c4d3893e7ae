"""Readers for a data directory's input tables, each stored as ``<name>.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from readmeter import schemas
from readmeter.functions.messages import is_complete
from readmeter.sources.logs import repartition_small_scan


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines as received by the collector."""
    return repartition_small_scan(
        _read(spark, data_dir, "visit_log", schemas.LOG_SCHEMA)
    )


def read_late_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines that arrived after the log was closed."""
    return _read(spark, data_dir, "late_log", schemas.LOG_SCHEMA)


def read_queue_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payloads consumed from a queue with at-least-once delivery."""
    return _read(spark, data_dir, "queue_payloads", schemas.QUEUE_SCHEMA)


def read_message_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed feed unfiltered, including unknown message types and missing values."""
    return _read(spark, data_dir, "visit_messages", schemas.FEED_SCHEMA)


def read_complete_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages that have a known type and all required fields."""
    return read_message_feed(spark, data_dir).filter(is_complete())


def visit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived visits, which may contain duplicate rows and visit ids."""
    return _read(spark, data_dir, "visit_archive", schemas.VISIT_SCHEMA)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
