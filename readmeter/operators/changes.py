"""Compute change data capture (CDC) records for a load.

The inputs are *signed* visits: ``weight`` is 1 for an added visit and -1 for a retracted one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when

from readmeter.operators.summaries import (
    totals_to_summaries,
    explode_distinct_count_ids,
    creation_hour,
)
from readmeter.schemas import SUMMARY_KEY, VISIT_COLUMNS, VISIT_KEY

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def is_deletion() -> Column:
    return col("change_type") == DELETE


def _extract_changes(before_after: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys, change type and new values of rows whose ``before`` and ``after`` structs differ.

    A null struct means that the row does not exist on that side.
    """
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return before_after.filter(~before.eqNullSafe(after)).select(
        *keys, change_type.alias("change_type"), "after.*"
    )


def visit_changes(load: DataFrame) -> DataFrame:
    """Return one row per visit that ``load`` inserts, updates or deletes, with its new values."""
    values = struct(*(name for name in VISIT_COLUMNS if name not in VISIT_KEY))
    before_after = load.groupBy(*VISIT_KEY).agg(
        F.max(when(col("weight") < 0, values)).alias("before"),
        F.max(when(col("weight") > 0, values)).alias("after"),
    )
    return _extract_changes(before_after, VISIT_KEY)


def summary_changes(history: DataFrame, load: DataFrame) -> DataFrame:
    """Return one row per summary that ``load`` inserts, updates or deletes, with its new values.

    ``history`` must contain all previous signed visits for the documents and hours affected by the load.
    """
    sides = ("before", "after")
    weighted = history.withColumn("before", col("weight")).unionByName(
        load.withColumn("before", lit(0))
    )
    exploded = explode_distinct_count_ids(
        weighted, "document_id", creation_hour(), "before", col("weight").alias("after")
    )

    def aggregate_by_id(side: str) -> Column:
        weighted_sums = [
            F.sum(col(name) * col(side)).alias(name)
            for name in ("engaged_seconds", "completed")
        ]
        return struct((F.sum(side) > 0).alias("present"), *weighted_sums).alias(side)

    def aggregate_by_hour(side: str) -> Column:
        is_present = col(side)["present"]
        totals = struct(
            count_if(is_present & ~col("is_reader")).alias("visits"),
            count_if(is_present & col("is_reader")).alias("uniques"),
            F.sum(col(side)["engaged_seconds"]).alias("engaged_seconds"),
            F.sum(col(side)["completed"]).alias("completions"),
        )
        return when(bool_or(is_present), totals).alias(side)

    before_after = (
        exploded.withColumn("completed", col("completed").cast("bigint"))
        .groupBy(*SUMMARY_KEY, "is_reader", "id")
        .agg(*map(aggregate_by_id, sides))
        .groupBy(*SUMMARY_KEY)
        .agg(*map(aggregate_by_hour, sides))
    )
    return totals_to_summaries(
        _extract_changes(before_after, SUMMARY_KEY), "change_type"
    )
