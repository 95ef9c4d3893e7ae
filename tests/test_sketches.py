from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    log2,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from readmeter import plans
from readmeter.operators.sketches import estimate_uniques_from_sketches
from readmeter.sources import scratch
from readmeter.sources.datasets import read_message_feed, visit_archive
from tests.brute_force import group_by, truncate_to_hour
from tests.compare import assert_rows, collect_rows


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write tables whose cardinality far exceeds sketch capacity and return their directory."""
    output_dir = tmp_path_factory.mktemp("large")
    row_id = col("id")
    df = spark.range(200_000, numPartitions=12).select(
        when(row_id % 200 == 0, -1)
        .when(row_id % 251 == 1, -2)
        .otherwise(row_id)
        .cast("string")
        .alias("visit_id"),
        timestamp_seconds(1_717_200_000 + row_id % 7 * 40_000).alias("created_at"),
        (row_id % 90_001).cast("string").alias("user_id"),
        floor(log2(row_id + 1)).cast("string").alias("document_id"),
        pmod(xxhash64(row_id), 1 + row_id % 5000).alias("engaged_seconds"),
    )
    for name in ("visit_archive", "visit_messages"):
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    period_user_pairs = set()
    for _, created_at, user, document, *_ in collect_rows(visit_archive(spark, folder)):
        day = truncate_to_hour(created_at).replace(hour=0)
        periods = {
            "hour": truncate_to_hour(created_at),
            "day": day,
            "week": day - timedelta(days=day.weekday()),
        }
        period_user_pairs |= {
            ((grain, document, start), user) for grain, start in periods.items()
        }
    exact_counts = Counter(period for period, _ in period_user_pairs)

    estimates = collect_rows(plans.approx_uniques_rollup(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(exact_counts)
    assert all(
        abs(row[3] - exact_counts[row[:3]]) <= max(1, 0.05 * exact_counts[row[:3]])
        for row in estimates
    )


def test_sketches_are_stored_as_unpartitioned_parquet(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    uniques = plans.approx_uniques_rollup(spark, awkward_dir)
    (sketch_dir,) = tmp_path.iterdir()
    assert not [entry.name for entry in sketch_dir.iterdir() if entry.is_dir()]
    assert_rows(
        estimate_uniques_from_sketches(spark.read.parquet(str(sketch_dir))), uniques
    )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    rows = collect_rows(
        visit_archive(spark, folder).select("document_id", "engaged_seconds")
    )
    values = {
        document: sorted(row[1] for row in group)
        for document, group in group_by(rows, lambda row: row[0]).items()
    }
    quantiles = collect_rows(plans.approx_engaged_quantiles(spark, folder))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 5 * len(values)
    assert sorted(quantiles) == sorted(
        quantiles, key=lambda row: (row[0], row[3], row[1])
    )
    for document, percentile, row_count, seconds in quantiles:
        lower_rank = bisect_left(values[document], seconds)
        upper_rank = bisect_right(values[document], seconds)
        assert row_count == len(values[document]) and lower_rank < upper_rank
        assert (
            100 * upper_rank >= (percentile - 1) * row_count
            and 100 * lower_rank <= (percentile + 1) * row_count
        )


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, folder):
    heavy_hitters = group_by(
        collect_rows(plans.approx_frequent_keys(spark, folder)), lambda row: row[0]
    )
    for field in ("visit_id", "user_id", "document_id"):
        exact_counts = Counter(
            value
            for (value,) in collect_rows(
                read_message_feed(spark, folder).select(field).dropna()
            )
        )
        row_count = exact_counts.total()
        assert {
            value for value, count in exact_counts.items() if count >= 0.005 * row_count
        } <= {row[1] for row in heavy_hitters[field]}
        for _, value, occurrences, total in heavy_hitters[field]:
            assert (
                total == row_count
                and exact_counts[value] >= 0.004 * row_count
                and abs(occurrences - exact_counts[value]) <= 0.001 * row_count
            )
