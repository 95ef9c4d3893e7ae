"""Per-document time series computed from a table of visits.

Visits are always aggregated before a window is applied, so a window partition has at most one row per calendar hour,
regardless of document or reader skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from readmeter.functions.clock import day_start, from_hour_number, hour_number, utc_day
from readmeter.functions.integers import floor_to
from readmeter.operators.summaries import (
    explode_distinct_count_ids,
    engaged_hours,
    summarise_visits,
)

HOURS_PER_DAY = 24
GRAINS = ("day", "week", "month")


def _hour() -> Column:
    return hour_number("created_at").alias("hour")


def _window_start() -> Column:
    return from_hour_number(col("hour")).alias("window_start")


def _summarise_by_hour(visits: DataFrame) -> DataFrame:
    return summarise_visits(visits).withColumn("hour", hour_number("window_start"))


def _document_window() -> WindowSpec:
    return Window.partitionBy("document_id").orderBy("hour")


def truncate_to_period(day: Column, grain: str) -> Column:
    """Truncate a UTC date to its day, week (from Monday) or month, as a struct of ``grain`` and ``period_start``."""
    period_start = day_start(day if grain == "day" else trunc(day, grain))
    return struct(lit(grain).alias("grain"), period_start.alias("period_start"))


def rollup_periods(visits: DataFrame) -> DataFrame:
    """Roll up visits, readers, engaged time and completions by day, week and month, per document and site-wide.

    Distinct counts are not additive. To avoid one shuffle per grain, each id is reduced to the set of calendar days
    on which it occurs and counted only on the first of those days in each period. These counts are additive.
    """
    day = utc_day("created_at").alias("day")
    active_days = sort_array(collect_set("day")).alias("days")
    per_document = (
        explode_distinct_count_ids(visits, "document_id", day)
        .groupBy("document_id", "is_reader", "id")
        .agg(active_days)
    )
    per_site = (
        per_document.withColumn("day", explode("days"))
        .groupBy("is_reader", "id")
        .agg(active_days)
    )
    periods = {grain: truncate_to_period(col("day"), grain) for grain in GRAINS}
    previous_active_day = get("days", col("index") - 1)
    is_first = {
        grain: period != truncate_to_period(previous_active_day, grain)
        for grain, period in periods.items()
    }
    first_seen_counts = (
        per_document.withColumn("scope", lit("document"))
        .unionByName(
            per_site.withColumn("scope", lit("site")), allowMissingColumns=True
        )
        .select("*", posexplode("days").alias("index", "day"))
        .groupBy("scope", "document_id", "day", "is_reader")
        .agg(
            struct(
                *(
                    count_if(condition).alias(grain)
                    for grain, condition in is_first.items()
                )
            ).alias("firsts")
        )
    )
    daily_totals = (
        visits.groupBy("document_id", day)
        .agg(
            F.sum("engaged_seconds").alias("engaged_seconds"),
            F.sum("completed").alias("completions"),
        )
        .withColumn("scope", explode(lit(["document", "site"])))
        .withColumn("document_id", when(col("scope") == "document", col("document_id")))
    )
    period_structs = [
        period.withField("ids", col("firsts")[grain])
        for grain, period in periods.items()
    ]
    keys = ["scope", "grain", "document_id", "period_start"]
    return (
        first_seen_counts.unionByName(daily_totals, allowMissingColumns=True)
        .select("*", inline(array(*period_structs)))
        .groupBy(*keys)
        .agg(
            F.sum(when(~col("is_reader"), col("ids"))).alias("visits"),
            F.sum(when(col("is_reader"), col("ids"))).alias("uniques"),
            F.sum("engaged_seconds").alias("engaged_seconds"),
            F.sum("completions").alias("completions"),
        )
        .select(
            *keys,
            "visits",
            "uniques",
            "engaged_seconds",
            engaged_hours(),
            "completions",
        )
    )


def fill_missing_hours(visits: DataFrame) -> DataFrame:
    """Return all 24 hours of each day on which a document was visited, with the hour-over-hour change in visits.

    Each active hour zero-fills the gap before it. The last active hour of a day also fills the rest of that day.
    """
    active_hour = col("active_hour")
    hour = col("hour")
    window = _document_window()
    start_of_day = floor_to(hour, HOURS_PER_DAY)
    end_of_day = start_of_day + HOURS_PER_DAY - 1
    metrics = ["visits", "uniques", "engaged_seconds", "completions"]
    fill_ranges = _summarise_by_hour(visits).select(
        "document_id",
        *metrics,
        hour.alias("active_hour"),
        lag("hour").over(window).alias("previous_hour"),
        lag("visits").over(window).alias("previous_visits"),
        greatest(lag("hour").over(window) + 1, start_of_day).alias("first"),
        when(lead("hour").over(window) <= end_of_day, hour)
        .otherwise(end_of_day)
        .alias("last"),
    )
    filled_metrics = {
        name: when(hour == active_hour, col(name)).otherwise(0) for name in metrics
    }
    previous_hour_visits = (
        when(hour - 1 == active_hour, col("visits"))
        .when(hour - 1 == col("previous_hour"), col("previous_visits"))
        .otherwise(0)
    )
    return fill_ranges.withColumn("hour", explode(sequence("first", "last"))).select(
        "document_id",
        _window_start(),
        *(value.alias(name) for name, value in filled_metrics.items()),
        (filled_metrics["visits"] - previous_hour_visits).alias("visits_change"),
    )


def compute_rolling_totals(visits: DataFrame, hours: int = HOURS_PER_DAY) -> DataFrame:
    """Compute exact visits, readers and engaged seconds over the trailing ``hours``, per document and active hour.

    To avoid replicating rows into every overlapping window, each occurrence of an id emits +1 at its hour and -1
    when it expires, unless another occurrence keeps the id in the window. A running sum of the deltas gives the counts.
    """
    hour = col("hour")
    is_reader = col("is_reader")
    id_window = Window.partitionBy("document_id", "is_reader", "id").orderBy("hour")
    hourly_ids = (
        explode_distinct_count_ids(visits, "document_id", _hour())
        .groupBy("document_id", "is_reader", "id", "hour")
        .agg(F.sum("engaged_seconds").alias("seconds"))
        .withColumns(
            {
                "enters": when(
                    hour - lag("hour").over(id_window) <= hours, 0
                ).otherwise(1),
                "leaves": when(
                    lead("hour").over(id_window) - hour <= hours, 0
                ).otherwise(1),
            }
        )
    )

    def build_delta(
        at_hour: Column, id_delta: Column, seconds_delta: Column, is_active: bool
    ) -> Column:
        return struct(
            at_hour.alias("hour"),
            id_delta.alias("ids"),
            seconds_delta.alias("seconds"),
            lit(is_active).alias("active"),
        )

    entry_delta = build_delta(hour, col("enters"), col("seconds"), True)
    expiry_delta = build_delta(hour + hours, -col("leaves"), -col("seconds"), False)
    metrics = {
        f"visits_{hours}h": when(~is_reader, col("ids")),
        f"uniques_{hours}h": when(is_reader, col("ids")),
        f"engaged_seconds_{hours}h": col("seconds"),
    }
    return (
        hourly_ids.select(
            "document_id", is_reader, inline(array(entry_delta, expiry_delta))
        )
        .groupBy("document_id", "hour")
        .agg(
            bool_or("active").alias("active"),
            *(F.sum(delta).alias(name) for name, delta in metrics.items()),
        )
        .withColumns({name: F.sum(name).over(_document_window()) for name in metrics})
        .filter("active")
        .select("document_id", _window_start(), *metrics)
    )


def rank_top_by_visits(visit_counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` documents by ``visits`` for each ``window_start``, with their rank in ``position``.

    Spark applies the limit in every task before the shuffle, so no task sorts all documents of an hour.
    """
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("visits"), "document_id"
    )
    return visit_counts.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= top_n
    )


def get_top_documents(visits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most visited documents of each hour, with their share of that hour's visits."""
    # To avoid a second pass, the hourly total is ranked as a row with a null document_id, which sorts first.
    with_totals = (
        summarise_visits(visits)
        .groupingSets(
            [["window_start", "document_id"], ["window_start"]],
            "window_start",
            "document_id",
        )
        .agg(F.sum("visits").alias("visits"), F.sum("uniques").alias("uniques"))
    )
    ranked_df = rank_top_by_visits(with_totals, top_n + 1).select(
        "window_start",
        (col("position") - 1).alias("position"),
        "document_id",
        "visits",
        "uniques",
        (
            col("visits") / F.max("visits").over(Window.partitionBy("window_start"))
        ).alias("share"),
    )
    return ranked_df.filter(col("position") > 0)


def detect_spikes(visits: DataFrame, min_visits: int = 5, factor: int = 3) -> DataFrame:
    """Return the hours in which a document had at least ``factor`` times its mean visits over the previous 24 hours."""
    current_visits = col("visits")
    trailing_visits = col("day_before")
    trailing_sum = F.sum("visits").over(
        _document_window().rangeBetween(-HOURS_PER_DAY, -1)
    )
    return (
        _summarise_by_hour(visits)
        .withColumn("day_before", coalesce(trailing_sum, lit(0)))
        .filter(
            (current_visits >= min_visits)
            & (current_visits * HOURS_PER_DAY >= trailing_visits * factor)
        )
        .select(
            "document_id",
            "window_start",
            current_visits,
            (trailing_visits / HOURS_PER_DAY).alias("baseline"),
        )
        .withColumn("ratio", try_divide("visits", "baseline"))
    )


def compute_cumulative_reach(visits: DataFrame) -> DataFrame:
    """Count new, returning and cumulative unique readers per document and hour."""
    is_new = col("hour") == F.min("hour").over(
        Window.partitionBy("document_id", "user_id")
    )
    return (
        visits.select("document_id", "user_id", _hour())
        .distinct()
        .withColumn("is_new", is_new)
        .groupBy("document_id", "hour")
        .agg(
            count_if("is_new").alias("new_readers"),
            count_if(~col("is_new")).alias("returning_readers"),
        )
        .withColumn("reach", F.sum("new_readers").over(_document_window()))
        .select(
            "document_id", _window_start(), "new_readers", "returning_readers", "reach"
        )
    )


def compute_document_lifecycles(visits: DataFrame) -> DataFrame:
    """Return each document's first, last and peak hour, and the hours in which it reached 50% and 90% of its visits."""
    unbounded_window = _document_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def first_hour_reaching(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("total") * percent, col("window_start"))
        )

    return (
        _summarise_by_hour(visits)
        .withColumns(
            {
                "so_far": F.sum("visits").over(_document_window()),
                "total": F.sum("visits").over(unbounded_window),
            }
        )
        .groupBy("document_id")
        .agg(
            F.sum("visits").alias("visits"),
            count("*").alias("active_hours"),
            F.min("window_start").alias("first_hour"),
            F.max("window_start").alias("last_hour"),
            max_by("window_start", struct("visits", -col("hour"))).alias("peak_hour"),
            F.max("visits").alias("peak_visits"),
            first_hour_reaching(50).alias("half_hour"),
            first_hour_reaching(90).alias("ninety_hour"),
        )
    )
