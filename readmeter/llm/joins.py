"""Lookup joins that avoid shuffling corpus text where possible, and mitigate skew otherwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from readmeter.llm.columns import unique_column_name
from readmeter.operators.skew import with_running_aggregate
from readmeter.sources.scratch import materialise

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_BYTES = 64
ROWS_PER_SALT = 20_000
MAX_SALTED_KEYS = 100_000


def join_lookup(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    name: str,
    spread_by: Column,
    extra_bytes: Column | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left join ``lookup`` on ``key`` (null-safe) and add its value as column ``name``, or null if unmatched.

    ``lookup`` has one row per ``key``, with the value in ``fact`` and the number of matching rows in ``rows``. It is
    broadcast if its measured size allows; ``extra_bytes`` is the size of a key and value beyond the fixed row overhead.
    Otherwise both sides are shuffled, and hot keys are salted with a hash of ``spread_by``.
    """
    lookup = materialise(lookup.select("key", "fact", "rows"))
    entry_bytes = (
        lit(ROW_BYTES)
        if extra_bytes is None
        else ROW_BYTES + coalesce(extra_bytes, lit(0))
    )
    lookup_bytes, row_count = (
        total or 0 for total in lookup.agg(F.sum(entry_bytes), F.sum("rows")).first()
    )
    key_col, value_col, hot_key_col, num_salts_col, salt_col = (
        unique_column_name(rows, f"_{base}")
        for base in ("key", "fact", "hot_key", "salts", "salt")
    )
    lookup_cols = [col("key").alias(key_col), col("fact").alias(value_col)]
    join_condition = key.eqNullSafe(col(key_col))
    if may_broadcast and lookup_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(
            broadcast(lookup.select(*lookup_cols)), join_condition, "left"
        )
    else:
        # At most MAX_SALTED_KEYS keys can exceed this row count, which bounds the hot key broadcast below.
        rows_per_salt = max(ROWS_PER_SALT, row_count // MAX_SALTED_KEYS + 1)
        num_salts = ceil(col("rows") / rows_per_salt)
        hot_keys = lookup.filter(num_salts > 1).select(
            col("key").alias(hot_key_col), num_salts.alias(num_salts_col)
        )
        salted = rows.join(
            broadcast(hot_keys), key.eqNullSafe(col(hot_key_col)), "left"
        )
        row_salt = pmod(xxhash64(spread_by), coalesce(num_salts_col, lit(1)))
        replicated = lookup.select(
            *lookup_cols, explode(sequence(lit(0), num_salts - 1)).alias(salt_col)
        )
        joined = salted.join(
            replicated, join_condition & (row_salt == col(salt_col)), "left"
        )
    return joined.drop(
        key_col, hot_key_col, num_salts_col, salt_col, name
    ).withColumnRenamed(value_col, name)


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``rows`` with a ``"semi"`` or ``"anti"`` join of ``key`` against the single numeric column of ``keys``."""
    key_col = unique_column_name(rows, "_key")
    keys = materialise(keys.toDF(key_col).distinct())
    if keys.count() * ROW_BYTES <= MAX_BROADCAST_BYTES:
        keys = broadcast(keys)
    return rows.join(keys, key.eqNullSafe(col(key_col)), how)


def with_prefix_sum(rows: DataFrame, order_by: list[str], value: Column) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` over the whole table. Large tables are summed in chunks."""
    running = with_running_aggregate(
        rows.withColumn("_table", lit(0)), ["_table"], order_by, F.sum, value
    )
    return running.select(*rows.columns, coalesce("earlier", lit(0)).alias("before"))
