import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from readmeter.operators import skew
from readmeter.operators.skew import (
    join_skew_aware,
    join_salted,
    with_previous_row,
    with_running_aggregate,
)
from readmeter.session import override_config
from tests.brute_force import group_by
from tests.compare import assert_rows, get_executed_plan
from tests.made_up import make_df

SCHEMA = "key string, time int, seq int, amount int"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about a third share one key and time, and some have a null key."""
    rng = random.Random(2)
    keys = [
        rng.choice(["hot", "hot", "warm", None, str(rng.randrange(200)), str(seq)])
        for seq in range(3000)
    ]
    return [
        (key, 7 if key == "hot" else rng.randrange(50), seq, rng.randrange(-9, 9))
        for seq, key in enumerate(keys)
    ]


def group_and_sort(rows):
    return [
        sorted(group, key=lambda row: row[1:3])
        for group in group_by(rows, lambda row: row[0]).values()
    ]


@pytest.mark.parametrize(
    ("combine", "plain"), [(F.sum, int.__add__), (F.max, max), (F.min, min)]
)
def test_running_aggregates_span_hot_key_splits(
    spark, small_pieces, rows, combine, plain
):
    expected = []
    for group in group_and_sort(rows):
        totals = list(accumulate((row[3] for row in group), plain))
        expected += [
            (*row, previous_total, totals[-1])
            for row, previous_total in zip(group, [None, *totals])
        ]
    assert_rows(
        with_running_aggregate(
            make_df(spark, rows, SCHEMA),
            ["key"],
            ["time", "seq"],
            combine,
            col("amount"),
        ),
        expected,
    )


def test_previous_row_is_found_across_hot_key_splits(spark, small_pieces, rows):
    expected = [
        (row[2], previous and previous[2])
        for group in group_and_sort(rows)
        for previous, row in zip([None, *group], group)
    ]
    result = with_previous_row(make_df(spark, rows, SCHEMA), ["key"], ["time", "seq"])
    assert_rows(result.select("seq", col("previous.seq").alias("previous")), expected)


def test_hot_key_splits_have_bounded_size(spark, small_pieces, rows):
    df = make_df(spark, rows, SCHEMA)
    split_df = skew._split_hot_keys(df, ["key"], ["time", "seq"], df)
    assert (
        split_df.groupBy("key", "_piece").count().agg(F.max("count")).first()[0]
        < len(rows) / 10
    )


def test_hot_key_is_split_when_joined_with_own_aggregate(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with override_config(spark, settings):
        skewed_df = spark.range(90_000).withColumn(
            "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
        )
        joined = join_skew_aware(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "SortMergeJoin(skew=true)" in get_executed_plan(joined)


@pytest.mark.parametrize(
    ("fact_count", "is_broadcast"),
    [(10, True), (skew.MAX_BROADCAST_ROWS + 1, False), (None, False)],
)
def test_lookup_is_broadcast_only_when_known_to_be_small(
    spark, fact_count, is_broadcast
):
    with override_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_skew_aware(
            spark.range(100), spark.range(10), ["id"], fact_count=fact_count
        )
        assert ("Broadcast" in get_executed_plan(joined)) == is_broadcast


def test_salted_join_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(3000).select(
        col("id").alias("key"), (col("id") + 1).alias("fact")
    )
    with override_config(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = join_salted(skewed_df, lookup_df, "key", [0], "id", "left")
        assert_rows(joined, join_skew_aware(skewed_df, lookup_df, ["key"], "left"))
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < 1500
