"""Tests for physical plan properties that determine performance at scale."""

import pytest

from readmeter import plans
from readmeter.operators.days import filter_by_arrival_day
from readmeter.sources.datasets import visit_log
from tests.compare import get_executed_plan
from tests.made_up import ts

EXPECTED_SHUFFLE_COUNTS = {
    "decode_messages": 0,
    "reject_rates_by_hour": 1,
    "rebuild_visits": 2,
    "orphan_sessions": 2,
    "document_hourly": 2,
    "approx_frequent_keys": 2,
    "lost_engagement": 3,
    "engagement_by_activity_hour": 3,
    "dense_hourly_series": 3,
    "document_lifecycle": 3,
    "summarise_log": 4,
    "top_documents_by_hour": 4,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_single_scan_and_no_joins_or_python_udfs(spark, data_dir, name):
    plan = get_executed_plan(getattr(plans, name)(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not any(keyword in plan for keyword in ("Join", "Python", "SinglePartition"))


def test_lines_are_parsed_once(spark, data_dir):
    assert (
        get_executed_plan(plans.summarise_log(spark, data_dir)).count("parseJson") == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    assert "row_number(), 11, Partial" in get_executed_plan(
        plans.top_documents_by_hour(spark, data_dir)
    )


def test_unused_columns_are_pruned(spark, data_dir):
    assert "completion" not in get_executed_plan(plans.visit_sessions(spark, data_dir))
    assert "user_id" not in get_executed_plan(plans.traffic_spikes(spark, data_dir))


def test_arrival_day_filter_is_pushed_down(spark, data_dir):
    plan = get_executed_plan(
        filter_by_arrival_day(visit_log(spark, data_dir), ts("00:00").date())
    )
    assert "GreaterThanOrEqual(received_at" in plan.split("PushedFilters")[1]
