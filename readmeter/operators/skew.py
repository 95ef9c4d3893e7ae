"""Skew-aware joins and ordered windows that stay parallel when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from readmeter.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 500_000

# Session config: the minimum number of rows for a hot-key bucket to justify its own task.
MIN_PIECE_ROWS_SETTING = "spark.readmeter.minPieceRows"
MIN_PIECE_ROWS = 250_000
MAX_PIECES = 2**15
PIECES_PER_PARTITION = 4
DRAWS_PER_PIECE = 8


def join_skew_aware(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fact_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table without sending all rows of a hot key to one task.

    The lookup table, assumed to be narrow, is broadcast if ``fact_count``, an upper bound on its row count, is small
    enough. Otherwise both sides are shuffled and adaptive query execution (AQE) splits the skewed partition. AQE only
    does so if both sides come directly from a shuffle, but the lookup table is usually aggregated by the join keys,
    so a regular join would reuse its partitioning. The null-safe join condition prevents that reuse.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if fact_count is not None and fact_count <= MAX_BROADCAST_ROWS:
        lookup_df = broadcast(lookup_df)
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return rows.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_values: Sequence,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``join_skew_aware``, salting known ``hot_values`` to spread their rows across all tasks even without AQE."""
    if not hot_values:
        return join_skew_aware(rows, lookup_df, [key], how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(
        col(key).isin(*hot_values), PIECES_PER_PARTITION * num_partitions
    ).otherwise(1)
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_skew_aware(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def get_min_bucket_rows(spark: SparkSession) -> int:
    """Return this session's minimum number of rows for a hot-key bucket to justify its own task."""
    return int(spark.conf.get(MIN_PIECE_ROWS_SETTING, str(MIN_PIECE_ROWS)))


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, max_key_rows: int) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys_df``, which has at most ``max_key_rows`` rows counting duplicates."""
    lookup_df = keys_df if max_key_rows <= MAX_BROADCAST_ROWS else keys_df.distinct()
    return join_skew_aware(rows, lookup_df, keys_df.columns, "left_semi", max_key_rows)


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    value: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``value`` over each key's preceding rows as ``earlier`` and over all its rows as ``overall``.

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``, and ``order_cols`` must uniquely identify a row within its key.
    ``earlier`` is null on a key's first row.

    A regular window sorts all rows of a key in one task. Here a hot key is range-partitioned into buckets that are
    sorted in parallel. Each bucket starts with an extra offset row holding the aggregate of the preceding buckets,
    so the result does not depend on the bucket boundaries. Boundaries are sampled from ``like``, a table with the
    same key and order columns that is cheaper to read, or from ``rows`` by default.
    """
    values_df = rows.withColumn("_value", value)
    bucketed_df = _split_hot_keys(
        values_df, keys, order_cols, rows if like is None else like
    )
    if bucketed_df is None:
        return _apply_running_aggregate(values_df, keys, order_cols, agg_func).drop(
            "_value"
        )

    bucket_totals = (
        bucketed_df.filter("_is_hot")
        .groupBy(*keys, "_piece")
        .agg(agg_func("_value").alias("_value"))
    )
    offsets_df = _apply_running_aggregate(
        bucket_totals, keys, ["_piece"], agg_func
    ).select(
        *keys,
        "_piece",
        col("earlier").alias("_value"),
        col("overall").alias("_overall"),
    )
    combined_df = bucketed_df.withColumn("_is_row", lit(True)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    bucket_keys = [*keys, "_piece"]
    offset_first_order = ["_is_row", *order_cols]
    key_total = first("_overall").over(
        _running_window(bucket_keys, offset_first_order, Window.unboundedFollowing)
    )
    return (
        _apply_running_aggregate(combined_df, bucket_keys, offset_first_order, agg_func)
        .withColumn("overall", coalesce(key_total, "overall"))
        .filter("_is_row")
        .select(*rows.columns, "earlier", "overall")
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the ``order_cols`` and ``extra_cols`` of the preceding row for the same key.

    See ``with_running_aggregate``.
    """
    running_df = with_running_aggregate(
        rows, keys, order_cols, F.max, struct(*order_cols, *extra_cols), like
    )
    return running_df.select(*rows.columns, col("earlier").alias("previous"))


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value`` for each key.

    ``percentiles`` maps output column names to percentages. Each result is the smallest value that is greater than
    or equal to at least that percentage of the key's rows.

    ``extra_aggs`` are evaluated over the key's distinct values, each of which has its count in ``occurrences``.
    """
    value_counts = rows.groupBy(*keys, value).agg(count("*").alias("occurrences"))
    running_df = with_running_aggregate(
        value_counts, keys, [value], F.sum, col("occurrences"), like=rows
    )
    cumulative_count = coalesce("earlier", lit(0)) + col("occurrences")
    percentile_aggs = [
        F.min(
            when(cumulative_count * 100 >= col("overall") * percent, col(value))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return running_df.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)


def _running_window(
    keys: Sequence[str], order_cols: Sequence[str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _apply_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    return rows.withColumns(
        {
            "earlier": agg_func("_value").over(_running_window(keys, order_cols, -1)),
            "overall": agg_func("_value").over(
                _running_window(keys, order_cols, Window.unboundedFollowing)
            ),
        }
    )


def _split_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], like: DataFrame
) -> DataFrame | None:
    """Range-partition hot keys into buckets, or return None if no key needs splitting.

    Adds ``_is_hot`` and the bucket index ``_piece``, which is the number of boundaries at or before the row.
    """
    conf = rows.sparkSession.conf
    row_count = like.count()
    num_buckets = min(
        row_count // get_min_bucket_rows(rows.sparkSession),
        PIECES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_PIECES,
    )
    if num_buckets < 2:
        return None

    # Every eighth sampled row of a key is a boundary. The limit caps the broadcast at 2 * num_buckets boundaries.
    sample_size = num_buckets * DRAWS_PER_PIECE
    sample_df = (
        like.select(*keys, struct(*order_cols).alias("place"))
        .sample(min(1.0, sample_size / row_count), seed=0)
        .limit(2 * sample_size)
    )
    bounds = F.filter(
        sort_array(collect_list("place")),
        lambda _, index: (index + 1) % DRAWS_PER_PIECE == 0,
    )
    bounds_df = checkpoint(
        sample_df.groupBy(*keys).agg(bounds.alias("_cuts")).filter(size("_cuts") > 0)
    )
    max_bounds_per_key = bounds_df.agg(F.max(size("_cuts"))).first()[0]
    if not max_bounds_per_key:
        return None

    # Binary search the key's boundaries, resolving one bit of the bucket index per step.
    bucketed_df = join_skew_aware(
        rows, bounds_df, keys, "left", fact_count=2 * num_buckets
    )
    bucketed_df = bucketed_df.withColumns(
        {"_place": struct(*order_cols), "_piece": lit(0)}
    )
    for bit in reversed(range(max_bounds_per_key.bit_length())):
        candidate = col("_piece") + 2**bit
        meets_bound = get("_cuts", candidate - 1) <= col("_place")
        bucketed_df = bucketed_df.withColumn(
            "_piece", when(meets_bound, candidate).otherwise(col("_piece"))
        )
    return bucketed_df.withColumn("_is_hot", isnotnull("_cuts")).drop("_cuts", "_place")
