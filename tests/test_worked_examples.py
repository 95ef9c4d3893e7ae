"""Boundary tests for the analytics queries, using small inputs and hand-computed expected results."""

from datetime import date, timedelta
from math import nan

import pytest

from readmeter import plans
from readmeter.schemas import CREATE, FEED_SCHEMA, LOG_SCHEMA, UPDATE, VISIT_SCHEMA
from tests.compare import assert_rows
from tests.made_up import (
    to_json_line,
    ts,
    create,
    numbered,
    summary,
    update,
    make_uuid,
    make_visit,
    write_rows,
)

ONE, TWO, THREE = map(make_uuid, (1, 2, 3))
MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)


def make_runner_fixture(table_name, schema, prepare_rows=list):
    @pytest.fixture
    def fixture(spark, tmp_path):
        def run(query, *rows):
            write_rows(tmp_path / f"{table_name}.parquet", prepare_rows(rows), schema)
            return query(spark, str(tmp_path))

        return run

    return fixture


on_messages = make_runner_fixture("visit_messages", FEED_SCHEMA, numbered)
on_visits = make_runner_fixture("visit_archive", VISIT_SCHEMA)
on_lines = make_runner_fixture(
    "visit_log",
    LOG_SCHEMA,
    lambda rows: [(seq, ts(time), line) for seq, (time, line) in enumerate(rows)],
)


def make_visits(count, time, **kwargs):
    return [make_visit(time, visit_id, **kwargs) for visit_id in range(count)]


def with_arrival_delay(message, **delay):
    return message._replace(received_at=message.sent_at + timedelta(**delay))


def test_session_splits_when_gap_exceeds_59_minutes_by_one_millisecond(on_messages):
    messages = [
        create("10:30"),
        update("10:59:00.000999", 1, 0),
        update("11:58:00.001", 2, 0),
    ]
    assert_rows(
        on_messages(plans.visit_sessions, *messages),
        [
            (ONE, ts("10:00"), ts("11:58"), 1, 1),
            (ONE, ts("11:58:00.001"), ts("12:57:00.001"), 0, 1),
        ],
    )


def test_first_create_is_selected_by_arrival_order(on_messages):
    result_df = on_messages(
        plans.first_create, create("10:40", user=2), create("10:10")
    )
    assert_rows(result_df, [(ONE, ts("10:00"), 0, ts("10:40"), TWO, ONE)])


def test_latest_update_is_selected_by_event_time_then_arrival_order(on_messages):
    result_df = on_messages(
        plans.latest_update,
        update("10:20", 90, 1),
        update("10:20", 7, 0),
        update("10:10", 99, 1),
    )
    assert_rows(result_df, [(ONE, ts("10:10"), ts("10:20"), 1, 7, 0.0)])


def test_flows_count_transitions_between_different_documents_within_59_minutes(
    on_visits,
):
    first_user_views = [
        ("10:00", 1),
        ("10:00", 1),
        ("10:59", 2),
        ("11:00", 2),
        ("11:01", 1),
        ("11:02", 2),
        ("12:01:00.000001", 3),
    ]
    rows = [make_visit(time, 1, 1, document) for time, document in first_user_views] + [
        make_visit("10:00", 2, 2),
        make_visit("10:01", 3, 2, 3),
    ]
    assert_rows(
        on_visits(plans.next_document_flows, *rows),
        [(ONE, TWO, 2, 1, 2 / 3), (ONE, THREE, 1, 1, 1 / 3), (TWO, ONE, 1, 1, 1.0)],
    )


def test_rejects_are_counted_by_arrival_hour(on_lines):
    # Synthetic invalid lines.
    invalid_lines = [None, "", "{}", '{"messageType":7}']
    invalid_lines += [
        '{"messageType":"VisitCreate"}',
        '{"messageType":"VisitCreate","visit":{}}',
    ]
    valid_line = to_json_line(create("08:00"))
    first_hour_rows = [
        ("10:59:59.999999", line) for line in [*invalid_lines, valid_line, valid_line]
    ]
    assert_rows(
        on_lines(plans.reject_rates_by_hour, *first_hour_rows, ("11:00", valid_line)),
        [
            (ts("10:00"), 8, 2, 2, 1, 1, 1, 1, 0.75),
            (ts("11:00"), 1, 1, 0, 0, 0, 0, 0, 0.0),
        ],
    )


def test_redeliveries_are_matched_on_parsed_fields(on_lines):
    message = create("10:00")
    duplicates = [
        ("10:59", to_json_line(message)),
        ("11:00", to_json_line(message, extra=1)),
        ("11:01:00.0009", to_json_line(message)),
    ]
    profile_df = on_lines(
        plans.redelivery_profile,
        *duplicates,
        ("10:00", to_json_line(create("10:00", user=2))),
    )
    assert_rows(profile_df, [(ts("10:00"), 2, 1, 2, 120_000)])


def test_delays_are_floored_and_equal_timestamps_are_not_out_of_order(on_messages):
    delays = [("10:10", -1), ("10:10", 1999), ("10:09", 2000), ("10:09:30", 9000)]
    messages = [
        with_arrival_delay(update(time, 1, 0), microseconds=delay)
        for time, delay in delays
    ]
    assert_rows(
        on_messages(
            plans.arrival_delay_profile,
            with_arrival_delay(create("10:05"), microseconds=-1),
            *messages,
        ),
        [(ts("10:00"), CREATE, 1, 0, -1, -1, -1), (ts("10:00"), UPDATE, 4, 2, 1, 9, 9)],
    )


def test_rollup_starts_weeks_on_monday_and_counts_distinct_readers_per_period(
    on_visits,
):
    rows = [
        make_visit("2024-06-02 23:59:59", 1, seconds=5),
        make_visit("00:00", 2, seconds=-2),
        make_visit("00:00", 2, document=2),
    ]
    rollup_df = on_visits(plans.readership_rollup, *rows)
    assert_rows(
        rollup_df.filter("scope = 'site'").select(
            "grain", "period_start", "visits", "uniques", "engaged_seconds"
        ),
        [
            ("day", ts("2024-06-02"), 1, 1, 5),
            ("day", ts("2024-06-03"), 1, 1, -2),
            ("week", ts("2024-05-27"), 1, 1, 5),
            ("week", ts("2024-06-03"), 1, 1, -2),
            ("month", ts("2024-06-01"), 2, 1, 3),
        ],
    )
    assert_rows(
        rollup_df.groupBy("document_id").count(), [(None, 5), (ONE, 5), (TWO, 3)]
    )


def test_dense_series_zero_fills_active_days_and_computes_deltas_across_midnight(
    on_visits,
):
    series_df = on_visits(
        plans.dense_hourly_series,
        *make_visits(3, "23:10"),
        make_visit("2024-06-04 00:00", 9, seconds=4),
    )
    metrics_by_hour = {23: (3, 1, 0, 0, 3), 24: (1, 1, 4, 0, -2), 25: (0, 0, 0, 0, -1)}
    assert_rows(
        series_df,
        [
            (ONE, ts("00:00") + timedelta(hours=n), *metrics_by_hour.get(n, (0,) * 5))
            for n in range(48)
        ],
    )


def test_rolling_day_window_covers_current_and_previous_23_hours(on_visits):
    rows = [
        make_visit("00:59", 1, 1, seconds=1),
        make_visit("23:59", 2, 2, seconds=10),
        make_visit("2024-06-04", 3, 2, seconds=100),
    ]
    assert_rows(
        on_visits(plans.rolling_day_uniques, *rows),
        [
            (ONE, ts("00:00"), 1, 1, 1),
            (ONE, ts("23:00"), 2, 2, 11),
            (ONE, ts("2024-06-04"), 2, 1, 110),
        ],
    )


def test_top_documents_break_ties_by_id_and_compute_share_over_all_documents(on_visits):
    rows = [
        make_visit("10:00", 1, document=document) for document in [*range(1, 12), 11]
    ] + make_visits(5, "10:30", document=12)
    assert_rows(
        on_visits(plans.top_documents_by_hour, *rows).drop("window_start"),
        [
            (1, make_uuid(12), 5, 1, 5 / 16),
            *((n + 1, make_uuid(n), 1, 1, 1 / 16) for n in range(1, 10)),
        ],
    )


def test_spike_requires_five_visits_and_three_times_trailing_24_hour_average(on_visits):
    counts_by_document = {1: (48, 6), 2: (49, 6), 3: (4, 5)}
    rows = [
        row
        for document, counts in counts_by_document.items()
        for count, time in zip(counts, ("2024-06-02 10:00", "10:00"))
        for row in make_visits(count, time, document=document)
    ]
    rows += make_visits(99, "2024-06-02 09:59", document=4) + make_visits(
        5, "10:00", document=4
    )
    rows += make_visits(4, "11:00", document=5)
    spikes_df = (
        on_visits(plans.traffic_spikes, *rows)
        .filter("visits < 10")
        .drop("window_start")
    )
    assert_rows(
        spikes_df,
        [(ONE, 6, 2.0, 3.0), (THREE, 5, 4 / 24, 30.0), (make_uuid(4), 5, 0.0, None)],
    )


def test_reach_counts_reader_as_new_only_in_first_hour(on_visits):
    user_activity = [
        ("10:00", 1),
        ("10:59", 1),
        ("11:00", 1),
        ("11:00", 2),
        ("15:00", 2),
    ]
    rows = [make_visit(time, 1, user) for time, user in user_activity]
    assert_rows(
        on_visits(plans.cumulative_reach, *rows),
        [
            (ONE, ts("10:00"), 1, 0, 1),
            (ONE, ts("11:00"), 1, 1, 2),
            (ONE, ts("15:00"), 0, 1, 2),
        ],
    )


def test_lifecycle_uses_earliest_peak_and_inclusive_share_thresholds(on_visits):
    rows = [
        row
        for hour, count in enumerate([2, 3, 3, 1, 1])
        for row in make_visits(count, f"1{hour}:30")
    ]
    assert_rows(
        on_visits(plans.document_lifecycle, *rows, rows[0]),
        [
            (
                ONE,
                10,
                5,
                ts("10:00"),
                ts("14:00"),
                ts("11:00"),
                3,
                ts("11:00"),
                ts("13:00"),
            )
        ],
    )


def test_engagement_deltas_are_attributed_to_update_hour(on_messages):
    updates = [
        update("10:58", 30, 0),
        update("11:00", 100, 0),
        update("11:00", 20, 0),
        update("13:00", 999, 0),
    ]
    assert_rows(
        on_messages(plans.engagement_by_activity_hour, create("10:50"), *updates),
        [(ONE, ts("10:00"), 1, 30), (ONE, ts("11:00"), 1, -10)],
    )


def test_funnel_uses_max_depth_and_latest_completion(on_messages):
    completions_by_visit = {
        1: [],
        2: [nan],
        3: [0.25, None],
        4: [0.7499],
        5: [1.0, 0.75],
        6: [0.1, 1.0],
    }
    updates = [
        update("10:10", 1, completion, visit_id)
        for visit_id, completions in completions_by_visit.items()
        for completion in completions
    ]
    funnel_df = on_messages(
        plans.read_depth_funnel,
        *(create("10:00", visit_id) for visit_id in completions_by_visit),
        *updates,
    )
    assert_rows(funnel_df, [(ONE, 6, 5, 4, 3, 2, 2, 1)])


def test_visits_sharing_boundary_timestamp_are_concurrent(on_messages):
    messages = [
        create("10:00"),
        update("10:10", 1, 0),
        create("10:10", 2),
        update("10:05", 1, 0, 2),
    ]
    messages += [create("10:10:00.000001", 3), create("10:30", 4), create("10:30", 5)]
    assert_rows(
        on_messages(plans.peak_concurrent_visits, *messages), [(ONE, 5, 2, ts("10:10"))]
    )


def test_percentiles_are_not_interpolated(on_visits):
    rows = [
        make_visit("23:59", 1, seconds=seconds)
        for seconds in (-3, 0, 0, 4, 5, 60, 70, 80, 90, 1000)
    ]
    assert_rows(
        on_visits(
            plans.engaged_time_percentiles,
            *rows,
            make_visit("2024-06-04", 1, seconds=7),
        ),
        [(ONE, MONDAY, 10, 2, 5, 90, 1000), (ONE, TUESDAY, 1, 0, 7, 7, 7)],
    )


def test_reader_profile_sums_duplicates_and_breaks_ties_by_id(on_visits):
    rows = [
        make_visit("10:00", 1, 1, 3, 10),
        *[make_visit("23:59", 2, 1, 2, 5, 1)] * 2,
        make_visit("2024-06-04", 3, 1, 1, -1),
    ]
    assert_rows(
        on_visits(plans.reader_profiles, *rows),
        [(ONE, 3, 3, 2, ts("10:00"), ts("2024-06-04"), 19, 2, TWO)],
    )


def test_retention_uses_calendar_days(on_visits):
    user_activity = [
        ("23:59", 1),
        ("2024-06-04", 1),
        ("00:00", 2),
        ("23:00", 2),
        ("2024-06-06", 2),
        ("2024-06-04", 3),
    ]
    assert_rows(
        on_visits(
            plans.reader_retention,
            *(make_visit(time, 1, user) for time, user in user_activity),
        ),
        [
            (MONDAY, 0, 2, 2, 1.0),
            (MONDAY, 1, 1, 2, 0.5),
            (MONDAY, 3, 1, 2, 0.5),
            (TUESDAY, 0, 1, 1, 1.0),
        ],
    )


def test_reader_session_splits_when_gap_exceeds_59_minutes_by_one_microsecond(
    on_visits,
):
    next_session_start = ts("11:58:00.000001")
    rows = [
        *[make_visit("10:00", 1, seconds=3)] * 2,
        make_visit("10:59", 2, document=2, completed=1),
        make_visit(next_session_start, 3),
    ]
    assert_rows(
        on_visits(plans.reader_sittings, *rows),
        [
            (ONE, ts("10:00"), ts("10:59"), 2, 2, 6, 1),
            (ONE, next_session_start, next_session_start, 1, 1, 0, 0),
        ],
    )


def test_users_are_linked_transitively_by_shared_visit_ids(on_messages):
    creates = [
        create("10:00", 1, 4),
        create("2020-01-01", 1, 3),
        create("10:00", 2, 3),
        create("11:00", 2, 2),
    ]
    groups_df = on_messages(plans.linked_user_ids, *creates, create("10:00", 3, 1))
    assert_rows(
        groups_df,
        [(ONE, ONE, 1), (TWO, TWO, 3), (THREE, TWO, 3), (make_uuid(4), TWO, 3)],
    )


def test_readers_with_over_30_visits_in_an_hour_are_excluded_as_bots(on_visits):
    human_visits = make_visits(30, "10:59", user=1) * 2 + [make_visit("11:00", 99, 1)]
    bot_visits = make_visits(30, "10:00", user=2) + [
        make_visit("10:59", 99, 2, document=2),
        make_visit("15:00", 1, 2),
    ]
    summaries_df = on_visits(
        plans.summaries_without_automated_readers, *human_visits, *bot_visits
    )
    assert_rows(
        summaries_df, [summary("10:00", 30, 1, 0, 0), summary("11:00", 1, 1, 0, 0)]
    )


def test_each_line_has_exactly_one_processing_outcome(on_lines):
    messages = [
        create("10:40"),
        create("10:10"),
        update("10:59", 9, 0),
        update("10:59", 9, 0),
        update("11:59", 9, 0),
    ]
    outcomes = [
        "used_create",
        "dropped_create",
        "superseded_update",
        "used_update",
        "orphan_update",
    ]
    assert_rows(
        on_lines(
            plans.line_fates,
            *(("12:00", to_json_line(message)) for message in messages),
            ("12:00", None),
        ),
        [
            *((seq, ONE, outcome) for seq, outcome in enumerate(outcomes)),
            (5, None, "rejected"),
        ],
    )


def test_orphan_sessions_are_classified_by_cause(on_messages):
    messages = [
        update("09:00:59", 1, 0),
        create("10:59:30"),
        update("11:00", 8, 0),
        update("11:05", 2, 0),
    ]
    assert_rows(
        on_messages(
            plans.orphan_sessions, *messages, create("15:00"), update("10:00", 3, 0, 2)
        ),
        [
            (ONE, ts("09:00:59"), ts("09:00:59"), 1, 1, "before_create"),
            (ONE, ts("11:00"), ts("11:05"), 2, 2, "after_create"),
            (TWO, ts("10:00"), ts("10:00"), 1, 3, "no_create"),
        ],
    )


def test_creates_conflict_only_when_they_differ_within_a_session(on_messages):
    conflicting_creates = [
        create("10:30"),
        create("10:29:59.999999"),
        *[create("10:30", user=2)] * 2,
        create("10:30", document=2),
    ]
    assert_rows(
        on_messages(
            plans.conflicting_creates,
            create("10:30"),
            *conflicting_creates,
            create("11:00", user=3),
        ).drop("visit_id"),
        [
            (2, 0, False, False, True),
            *((seq, 0, True, False, False) for seq in (3, 4)),
            (5, 0, False, True, False),
        ],
    )


def test_anomaly_detection_compares_consecutive_updates(on_messages):
    update_args = [
        ("10:00", 0, 0.0),
        ("10:01", 5, 1.0),
        ("10:01", 5, 1.0),
        ("10:01", 6, nan),
        ("15:00", -1, 0.5),
    ]
    anomalies_df = on_messages(
        plans.update_anomalies,
        *(update(*args) for args in update_args),
        update("15:01", 0, -0.1),
    )
    assert_rows(
        anomalies_df.drop("visit_id"),
        [
            *((3, anomaly) for anomaly in ("no_completion", "tie_conflict")),
            *((4, anomaly) for anomaly in ("negative_seconds", "seconds_fell")),
            *((5, anomaly) for anomaly in ("completion_range", "completion_fell")),
        ],
    )


def test_engagement_is_dropped_by_hour_anchor_or_reattributed_by_second_create(
    on_messages,
):
    messages = [create("10:59:30"), update("11:00", 40, 0)]
    messages += [create("12:00", 2), create("14:00", 2), update("14:01", 7, 0, 2)]
    assert_rows(
        on_messages(plans.lost_engagement, *messages),
        [
            (ONE, ts("10:00"), 1, 0, 1, 40, 40),
            (ONE, ts("12:00"), 1, 0, 1, 7, 7),
            (ONE, ts("14:00"), 1, 7, 0, 0, -7),
        ],
    )


def test_exact_anchor_allows_two_visits_per_id_in_one_hour(on_messages):
    messages = [
        create("10:00"),
        create("10:59:30", user=2),
        update("11:58:30", 40, 2.5),
    ]
    assert_rows(
        on_messages(plans.exact_anchor_summaries, *messages),
        [summary("10:00", 1, 2, 40, 2)],
    )


def test_gap_and_anchor_determine_whether_update_is_orphaned(on_messages):
    sweep_df = on_messages(
        plans.session_gap_sweep, create("10:44"), update("10:59", 9, 0)
    )
    min_gap_by_anchor = {"exact": 15, "hour": 59}
    rules = [
        (gap, anchor) for gap in (5, 15, 30, 59, 120) for anchor in min_gap_by_anchor
    ]
    assert_rows(
        sweep_df,
        [
            (
                gap,
                anchor,
                1,
                *((0, 0, 9) if gap >= min_gap_by_anchor[anchor] else (1, 1, 0)),
            )
            for gap, anchor in rules
        ],
    )


def test_lateness_tolerance_is_inclusive_and_symmetric(on_messages):
    messages = [
        with_arrival_delay(create("10:00"), minutes=-10),
        with_arrival_delay(update("10:05", 5, 0), minutes=10, microseconds=1),
    ]
    assert_rows(
        on_messages(
            plans.lateness_tolerance_sweep,
            *messages,
            with_arrival_delay(update("10:09", 9, 1), days=2),
        ),
        [(10, 1, 1, 0, 0), (120, 2, 1, 5, 0), (1440, 2, 1, 5, 0), (None, 3, 1, 9, 1)],
    )


def test_clock_skew_correction_ignores_lag_explained_by_delivery_delay(on_messages):
    hour_by_lag = {
        -1: "09:00",
        10: "10:00",
        3589: "10:00",
        7190: "11:00",
        7210: "12:00",
        7211: "10:00",
    }
    hour_by_lag |= {30 * 86400 - 11: "10:00", 30 * 86400 + 11: "2024-07-03 10:00"}
    creates = [
        with_arrival_delay(create("10:00", n, 1, n), seconds=lag)
        for n, lag in enumerate(hour_by_lag)
    ]
    delayed_messages = [
        with_arrival_delay(create("10:00", 9, 1, 9), hours=1),
        with_arrival_delay(update("10:01", 0, 0, 9), seconds=2),
    ]
    assert_rows(
        on_messages(plans.clock_corrected_summaries, *creates, *delayed_messages),
        [
            (*summary(hour, 1, 1, 0, 0, n), hour != "10:00")
            for n, hour in [*enumerate(hour_by_lag.values()), (9, "10:00")]
        ],
    )
