"""Model training and inference on the visit archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readmeter.models.automation import score_readers
from readmeter.models.completion import predict_completion
from readmeter.models.forecast import forecast_next_hour
from readmeter.models.recommendations import (
    build_reading_histories,
    recommend,
    hold_out_latest_read,
)
from readmeter.models.segments import segment_readers
from readmeter.sources.datasets import visit_archive

# Train/test split date: models train on visits before this day and predict on the rest.
FIRST_PREDICTED_DAY = date(2025, 2, 24)


def completion_model(
    spark: SparkSession, data_dir: str, split_date: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the probability, at the start of a visit, that the reader will finish the article."""
    return predict_completion(visit_archive(spark, data_dir), split_date)


def next_hour_forecast(
    spark: SparkSession, data_dir: str, split_date: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Forecast the next hour's visits for each active article."""
    return forecast_next_hour(visit_archive(spark, data_dir), split_date)


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readers into five segments by visit frequency, reading time and completion rate."""
    return segment_readers(visit_archive(spark, data_dir))


def document_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unread articles per reader, holding out each reader's latest article for evaluation."""
    return recommend(
        hold_out_latest_read(build_reading_histories(visit_archive(spark, data_dir)))
    )


def automated_reader_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reader for bot-like behaviour based on timing, breadth of reading and engagement."""
    return score_readers(visit_archive(spark, data_dir))
