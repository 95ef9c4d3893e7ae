"""Score readers for bot-like behaviour, to detect crawlers that stay under fixed rate limits."""

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    pmod,
    stddev_samp,
    try_divide,
)

from readmeter.functions.clock import SECOND, hour_number
from readmeter.operators.journeys import build_reading_steps
from readmeter.operators.trends import HOURS_PER_DAY

# Minimum plausible time for a human to read an article.
MIN_READING_SECONDS = 10
# A human's visits rarely cover more distinct hours of the day than this.
WAKING_HOURS = 18
# Distinct document count at which the breadth signal reaches 0.5.
BREADTH_THRESHOLD = 50
# Visit count at which the confidence weight applied to the score reaches 0.5.
FULL_CONFIDENCE_VISITS = 15
# Moderate signals are common among humans, so signals are raised to this power to dampen them.
SIGNAL_POWER = 4

SIGNALS = ("timing", "idle_share", "breadth", "sleeplessness")


def score_readers(visits: DataFrame) -> DataFrame:
    """Return each reader's ``score`` from 0 (human) to 1 (bot) and its component signals, each from 0 to 1.

    ``timing``: intervals between visits are too short for reading, or too regular.
    ``idle_share``: fraction of visits with no engaged time.
    ``breadth``: a large number of distinct documents.
    ``sleeplessness``: activity at all hours of the day.

    A single strong signal produces a high score, provided the reader has enough visits. A crawler therefore cannot
    evade detection just by slowing down.
    """
    interval = col("pause") / SECOND
    hour_of_day = pmod(hour_number("created_at"), lit(HOURS_PER_DAY))
    regularity = 1 - try_divide(stddev_samp(interval), avg(interval))
    short_interval_share = avg((interval < MIN_READING_SECONDS).cast("double"))
    active_hours = bit_count(bit_or(F.pow(2, hour_of_day).cast("bigint")))
    timing_stats = (
        build_reading_steps(visits)
        .groupBy("user_id")
        .agg(
            count("*").alias("visits"),
            _clamp_non_negative(greatest(regularity, short_interval_share)).alias(
                "timing"
            ),
            _clamp_non_negative(
                (active_hours - WAKING_HOURS) / (HOURS_PER_DAY - WAKING_HOURS)
            ).alias("sleeplessness"),
        )
    )
    reading_stats = visits.groupBy("user_id").agg(
        count_distinct("document_id").alias("documents"),
        avg((col("engaged_seconds") <= 0).cast("double")).alias("idle_share"),
    )
    confidence = col("visits") / (col("visits") + FULL_CONFIDENCE_VISITS)
    score = confidence * (
        1 - prod(1 - col(signal) ** SIGNAL_POWER for signal in SIGNALS)
    )
    return (
        timing_stats.join(reading_stats, "user_id")
        .withColumn(
            "breadth", col("documents") / (col("documents") + BREADTH_THRESHOLD)
        )
        .select("user_id", "visits", "documents", *SIGNALS, score.alias("score"))
    )


def _clamp_non_negative(value: Column) -> Column:
    return greatest(value, lit(0.0))
