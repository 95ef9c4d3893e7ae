"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from readmeter.functions.clock import utc_day
from readmeter.operators.summaries import creation_hour
from readmeter.operators.trends import truncate_to_period

# 2 ** 13 registers give a standard error of about 1.2%.
READER_SKETCH_BITS = 13
QUANTILE_PERCENTS = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
# Bounds the count error at 1 / 25 of the requested frequency threshold.
COUNTERS_PER_FREQUENT_VALUE = 50
MERGE_GROUPS = 256


def build_reader_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the readers per document and hour. Each sketch is at most 8 KB."""
    sketch = hll_sketch_agg(xxhash64("user_id"), READER_SKETCH_BITS).alias("sketch")
    return visits.groupBy("document_id", creation_hour()).agg(sketch)


def estimate_uniques_from_sketches(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Estimate unique readers per document by hour and at the coarser ``grains``, without rescanning visits."""
    periods = [truncate_to_period(utc_day("window_start"), grain) for grain in grains]
    rollups = (
        sketches.select("document_id", "sketch", inline(array(*periods)))
        .groupBy("grain", "document_id", "period_start")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    hourly = sketches.select(lit("hour"), "document_id", "window_start", "sketch")
    return (
        rollups.union(hourly)
        .withColumn("uniques", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def estimate_reading_time_quantiles(
    visits: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate percentiles of engaged ``seconds``, one row per document and ``percent``. Each is an observed value."""
    quantiles = percentile_approx(
        "engaged_seconds", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        visits.groupBy("document_id")
        .agg(
            count("*").alias("records"),
            map_from_arrays(lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("percent", "seconds"))
        .select("document_id", "percent", "records", "seconds")
    )


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a field's non-null rows, in one scan with fixed memory.

    The result may also include values down to 90% of that threshold. Per-task sketches are merged in two stages, so
    the final merge stays small regardless of the number of tasks.
    """
    counter_count = ceil(COUNTERS_PER_FREQUENT_VALUE / min_share)
    cutoff = 0.9 * min_share
    values = df.unpivot([], list(fields), "field", "value").filter(isnotnull("value"))
    partial_sketches = (
        values.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(value, {counter_count})").alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("field").agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {counter_count})").alias("sketch"),
    )
    return (
        merged_sketches.select(
            "field",
            "total",
            inline(expr(f"approx_top_k_estimate(sketch, {ceil(2 / cutoff)})")),
        )
        .filter(col("count") >= cutoff * col("total"))
        .select(
            "field",
            col("item").alias("value"),
            col("count").alias("occurrences"),
            "total",
        )
    )
