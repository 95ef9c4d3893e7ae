"""Reading time and read depth metrics, in more detail than the hourly summaries provide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from readmeter.functions.clock import SECOND, hour_start, to_micros, utc_day
from readmeter.functions.integers import floor_div
from readmeter.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    build_sessions,
    build_message_slots,
    sessions_to_visits,
    with_session,
)
from readmeter.operators.skew import compute_exact_percentiles

DEPTH_PERCENTS = (25, 50, 75, 100)
READING_TIME_PERCENTILES = (50, 90, 99)
# Balances the two sweep passes: at most ten million timestamps per bucket, and about three million buckets per year.
SWEEP_BUCKET_WIDTH = 10 * SECOND


def engagement_by_update_hour(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute active visits and incremental engaged seconds per document and update hour.

    The deltas of consecutive updates sum to the difference between the last update and the one preceding the first,
    so only the latest update in each slot is needed.
    """
    session_window = Window.partitionBy("visit_id", "session").orderBy("slot")
    full_session_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slots = with_session(
        build_message_slots(messages, rule), to_micros(rule.gap)
    ).select(
        F.min("first_create").over(full_session_window).alias("create"),
        F.max("latest_update")
        .over(session_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous"),
        "latest_update",
    )
    hour = hour_start("latest_update.updated_at")
    is_first_in_hour = ~hour.eqNullSafe(hour_start("previous.updated_at"))
    delta = col("latest_update.engaged_seconds").cast("bigint") - coalesce(
        "previous.engaged_seconds", lit(0)
    )
    return (
        slots.filter(isnotnull("create") & isnotnull("latest_update"))
        .groupBy("create.document_id", hour.alias("window_start"))
        .agg(
            count_if(is_first_in_hour).alias("active_visits"),
            F.sum(delta).alias("engaged_seconds"),
        )
    )


def depth_funnel(messages: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count each document's visits that sent an update, reached each 25% depth milestone, and ended complete."""
    return (
        sessions_to_visits(build_sessions(messages, rule), "updates", "depth")
        .groupBy("document_id")
        .agg(
            count("*").alias("visits"),
            count_if(col("updates") > 0).alias("updated"),
            *(
                count_if(col("depth") >= percent / 100).alias(f"reached_{percent}")
                for percent in DEPTH_PERCENTS
            ),
            count_if(col("completed") >= 1).alias("ended_complete"),
        )
    )


def peak_concurrency(
    messages: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return each document's peak number of concurrent visits and the earliest time it was reached.

    A visit is open from its creation through its latest update. This is a two-pass sweep-line algorithm: the first pass
    processes open and close events in short time buckets, in parallel, and the second combines only each bucket's peak
    and net change.
    """
    open_time = unix_micros("created_at")
    close_time = greatest(open_time, unix_micros("updated_at")) + 1
    events = array(
        struct(open_time.alias("instant"), lit(1).alias("change")),
        struct(close_time.alias("instant"), lit(-1).alias("change")),
    )
    deltas = (
        sessions_to_visits(build_sessions(messages, rule), "latest_update.updated_at")
        .select("document_id", inline(events))
        .groupBy("document_id", "instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("visits")
        )
        .withColumns(
            {
                "peak": col("change"),
                "stretch": floor_div(col("instant"), SWEEP_BUCKET_WIDTH),
            }
        )
    )
    document_peaks = _merge_interval_peaks(
        _merge_interval_peaks(deltas, ["document_id", "stretch"]), ["document_id"]
    )
    return document_peaks.select(
        "document_id",
        "visits",
        col("peak").alias("peak_open"),
        timestamp_micros("instant").alias("peak_at"),
    )


def _merge_interval_peaks(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive time intervals into one per key.

    Each interval has a net ``change`` and a ``peak``, relative to its starting count, that is reached at ``instant``.
    """
    running_total = F.sum("change").over(Window.partitionBy(*keys).orderBy("instant"))
    peak_sort_key = struct((-col("peak")).alias("below_zero"), "instant")
    return (
        intervals.withColumn("peak", running_total - col("change") + col("peak"))
        .groupBy(*keys)
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min(peak_sort_key)["instant"].alias("instant"),
        )
    )


def compute_reading_time_percentiles(visits: DataFrame) -> DataFrame:
    """Compute exact percentiles of engaged seconds per document and day. Percentiles are robust to outliers."""
    reading_times = visits.select(
        "document_id", utc_day("created_at").alias("visit_day"), "engaged_seconds"
    )
    return compute_exact_percentiles(
        reading_times,
        ["document_id", "visit_day"],
        "engaged_seconds",
        {f"p{percent}_seconds": percent for percent in READING_TIME_PERCENTILES},
        F.sum("occurrences").alias("records"),
        F.sum(when(col("engaged_seconds") == 0, col("occurrences")).otherwise(0)).alias(
            "idle_records"
        ),
    )
