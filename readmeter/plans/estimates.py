"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from readmeter.operators import sketches
from readmeter.operators.audiences import find_similar_audiences
from readmeter.sources.datasets import read_message_feed, visit_archive
from readmeter.sources.scratch import materialise


def approx_uniques_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique readers per article by hour, day and week, using only materialised hourly sketches."""
    hourly_sketches = materialise(
        sketches.build_reader_sketches(visit_archive(spark, data_dir))
    )
    return sketches.estimate_uniques_from_sketches(hourly_sketches)


def approx_engaged_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reading time quantiles over each article's lifetime."""
    return sketches.estimate_reading_time_quantiles(visit_archive(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (stuck visit ids, crawlers, viral articles) that each make up at least 0.5% of the feed."""
    return sketches.find_frequent_values(
        read_message_feed(spark, data_dir), ["visit_id", "user_id", "document_id"]
    )


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with highly similar audiences, at a per-article cost independent of audience size."""
    return find_similar_audiences(visit_archive(spark, data_dir))
