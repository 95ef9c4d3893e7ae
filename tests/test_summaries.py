"""End-to-end tests of parsing, sessionization and aggregation on logs small enough to verify by hand."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readmeter import (
    SessionRule,
    as_lines,
    build_visits,
    summarise_lines,
    summarise_messages,
    summarise_visits,
)
from readmeter.schemas import FEED_SCHEMA, LOG_SCHEMA, SUMMARY_SCHEMA, VISIT_SCHEMA
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import (
    to_json_line,
    generate_edge_case_messages,
    create,
    make_df,
    to_log_rows,
    numbered,
    summary,
    update,
    make_visit,
)

CASES = {
    "a night of reading across midnight": (
        [
            create("2015-05-18 23:55:30.254", visit=1, user=1),
            create("2015-05-18 23:55:40.254", visit=2, user=2),
            create("2015-05-18 23:55:49.254", visit=3, user=2),
            update("2015-05-18 23:56:54.357", 300, 0.2, visit=3),
            update("2015-05-19 00:50:55.357", 600, 0.4, visit=3),
            update("2015-05-19 00:51:54.357", 900, 1, visit=3),
            create("2015-05-19 00:55:49.254", visit=4, user=3),
            create("2015-05-19 01:55:50.254", visit=5, user=3, document=2),
            update("2015-05-19 01:55:51.254", 1800, 0.2, visit=5),
        ],
        [
            summary("2015-05-18 23:00", 3, 2, 900, 1),
            summary("2015-05-19 00:00", 1, 1, 0, 0),
            summary("2015-05-19 01:00", 1, 1, 1800, 0, document=2),
        ],
    ),
    "a line of unknown type gives nothing": (
        [update("10:00", 5, 1)._replace(message_type="OTHER")],
        [],
    ),
    "an update without a create is dropped": (
        [update("09:56", 300, 0.2, visit=2), create("10:55")],
        [summary("10:00", 1, 1, 0, 0)],
    ),
    "exactly the gap joins": (
        [create("10:30"), update("10:59", 60, 1)],
        [summary("10:00", 1, 1, 60, 1)],
    ),
    "less than a millisecond more still joins": (
        [create("10:30"), update("10:59:00.000999", 60, 1)],
        [summary("10:00", 1, 1, 60, 1)],
    ),
    "a millisecond more splits": (
        [create("10:58:50"), update("10:59:00.001", 60, 1)],
        [summary("10:00", 1, 1, 0, 0)],
    ),
    "sessions chain over hours": (
        [
            create("10:05"),
            update("10:50", 10, 0.1),
            update("11:40", 20, 0.5),
            update("12:30", 30, 1),
        ],
        [summary("10:00", 1, 1, 30, 1)],
    ),
    "a long pause loses the tail": (
        [create("10:05"), update("10:10", 10, 0.1), update("11:10", 99, 1)],
        [summary("10:00", 1, 1, 10, 0)],
    ),
    "the latest update wins, not the largest or the last": (
        [create("10:05"), update("10:20", 5, 0.3), update("10:10", 50, 1)],
        [summary("10:00", 1, 1, 5, 0)],
    ),
    "of tied updates the last wins": (
        [create("10:05"), update("10:10", 50, 1), update("10:10", 7, 0)],
        [summary("10:00", 1, 1, 7, 0)],
    ),
    "an update may predate its create": (
        [update("09:30", 40, 1), create("10:45")],
        [summary("10:00", 1, 1, 40, 1)],
    ),
    "the first create wins, not the earliest": (
        [create("10:40"), create("10:10", user=2, document=2)],
        [summary("10:00", 1, 1, 0, 0)],
    ),
    "one id in two hours is two visits": (
        [create("10:40"), create("11:10")],
        [summary("10:00", 1, 1, 0, 0), summary("11:00", 1, 1, 0, 0)],
    ),
    "an update between them makes them one": (
        [create("10:40"), update("10:45", 9, 0), create("11:10")],
        [summary("10:00", 1, 1, 9, 0)],
    ),
    "completions are truncated and nothing is range-checked": (
        [create("10:00", visit=visit_id) for visit_id in (1, 2, 3)]
        + [
            update("10:01", 1, 0.99, 1),
            update("10:01", 1, 2.5, 2),
            update("10:01", -5, -1.5, 3),
        ],
        [summary("10:00", 3, 1, -3, 1)],
    ),
    "a huge completion is clamped and a null one is 0": (
        [
            create("10:00"),
            update("10:01", 1, 1e12),
            create("11:59:30", 2),
            update("11:30", 2, None, 2),
        ],
        [summary("10:00", 1, 1, 1, 2**31 - 1), summary("11:00", 1, 1, 2, 0)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_log_summaries_match_expected(spark, case):
    messages, expected = CASES[case]
    summaries_df = summarise_lines(
        make_df(spark, to_log_rows(numbered(messages)), LOG_SCHEMA)
    )
    assert summaries_df.dtypes == make_df(spark, [], SUMMARY_SCHEMA).dtypes
    assert_rows(summaries_df, expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    gap=st.sampled_from([0.5, 1, 15, 29, 59, 60, 61, 150]).map(
        lambda minutes: timedelta(minutes=minutes)
    ),
    anchor=st.sampled_from(["hour", "exact"]),
)
def test_results_match_brute_force_for_any_session_rule(spark, seed, gap, anchor):
    messages = generate_edge_case_messages(seed)
    shuffled_df = make_df(spark, messages, FEED_SCHEMA).repartition(5)
    expected_visits = brute_force.expected_visits(messages, gap, anchor)
    assert_rows(build_visits(shuffled_df, SessionRule(gap, anchor)), expected_visits)
    assert_rows(
        summarise_messages(shuffled_df, SessionRule(gap, anchor)),
        brute_force.expected_summaries(expected_visits),
    )


def test_log_replay_is_idempotent(spark):
    messages = generate_edge_case_messages(5)
    replayed_df = make_df(spark, to_log_rows(numbered(messages + messages)), LOG_SCHEMA)
    assert_rows(
        summarise_lines(replayed_df),
        brute_force.expected_log_summaries(to_log_rows(messages)),
    )


def test_ties_are_broken_by_value_without_arrival_order(spark):
    messages = [
        create("10:40"),
        create("10:10", document=2),
        update("10:10", 50, 1),
        update("10:10", 7, 0),
    ]
    for ordered_messages in (messages, messages[::-1]):
        records_df = make_df(
            spark,
            [(to_json_line(message),) for message in ordered_messages],
            "value string",
        )
        lines_df = as_lines(
            records_df.withColumn("value", records_df.value.cast("binary")), "value"
        )
        assert_rows(
            summarise_lines(lines_df), [summary("10:00", 1, 1, 50, 1, document=2)]
        )


def test_duplicate_visits_are_counted_once_but_included_in_sums(spark):
    visits = [
        make_visit("10:00", 1, seconds=5),
        make_visit("10:00", 1, seconds=5),
        make_visit("10:59:59", 2, user=2, completed=1),
    ]
    assert_rows(
        summarise_visits(make_df(spark, visits, VISIT_SCHEMA)),
        [summary("10:00", 2, 2, 10, 1)],
    )


@pytest.mark.parametrize("options", [{"gap": timedelta(0)}, {"anchor": "day"}])
def test_invalid_session_rule_raises(options):
    with pytest.raises(ValueError):
        SessionRule(**options)
