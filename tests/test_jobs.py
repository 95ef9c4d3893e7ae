"""Tests for batch jobs: idempotent reruns, crash recovery and incremental updates to published data."""

from datetime import date, timedelta

import pytest

from readmeter import SessionRule, read_log
from readmeter.functions.clock import FIRST_PLAUSIBLE_HOUR
from readmeter.jobs.incremental import SummaryLoader, VisitLoader
from readmeter.jobs.outputs import publish_by_day
from readmeter.jobs.session_store import SessionStore
from readmeter.jobs.whole_log import backfill, publish_summaries, publish_summary_lines
from readmeter.schemas import (
    FEED_SCHEMA,
    LOG_SCHEMA,
    SUMMARY_SCHEMA,
    SUMMARY_COLUMNS,
    VISIT_COLUMNS,
)
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import (
    to_json_line,
    ts,
    generate_edge_case_log,
    create,
    make_df,
    to_log_rows,
    numbered,
    summary,
    update,
    make_uuid,
    make_visit,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 6, day) for day in (3, 4, 5))


def make_log_df(spark, *messages):
    return make_df(spark, to_log_rows(numbered(messages)), LOG_SCHEMA)


def with_received_day(day, message):
    return message._replace(received_at=ts(f"{day} 00:00"))


def test_publish_summaries_is_idempotent(spark, tmp_path):
    log = generate_edge_case_log(4)
    for _ in range(2):
        assert_rows(
            publish_summaries(make_df(spark, log, LOG_SCHEMA), str(tmp_path)),
            brute_force.expected_log_summaries(log),
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/summaries").drop("day"),
        brute_force.expected_log_summaries(log),
    )
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    assert_rows(
        rejects.select("seq", "raw_line", "reason"), brute_force.expected_rejects(log)
    )


def test_identical_rejects_are_not_deduplicated(spark, tmp_path):
    # All lines but the first are synthetic invalid input. The last variant shares the first line's visit ID.
    valid_line = to_json_line(create("10:00"))
    invalid_lines = (
        [None] * 40 + ["not json"] * 3 + [valid_line.replace("userId", "user")] * 2
    )
    lines = make_df(
        spark, [(line,) for line in [valid_line, *invalid_lines]], "line string"
    ).repartition(3)
    assert_rows(publish_summaries(lines, str(tmp_path)), [summary("10:00", 1, 1, 0, 0)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("raw_line"),
        [(line,) for line in invalid_lines],
    )


def test_rejects_record_source_file(spark, tmp_path):
    # The second line is synthetic invalid input.
    (tmp_path / "monday.log").write_text(f"{to_json_line(create('10:00'))}\nnot json\n")
    summaries = publish_summaries(
        read_log(spark, str(tmp_path / "monday.log")), str(tmp_path / "out")
    )
    assert_rows(summaries, [summary("10:00", 1, 1, 0, 0)])
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects")
    assert rejects.columns == ["seq", "raw_line", "reason", "detail"]
    assert_rows(
        rejects.select("seq.file", "raw_line"),
        [(f"file:{tmp_path}/monday.log", "not json")],
    )


def test_jobs_handle_extreme_timestamps(spark, tmp_path):
    times = [
        "0001-01-01 00:00:01",
        "1582-10-10 12:30",
        "1899-12-31 23:10",
        "9999-12-31 23:58",
    ]
    creates = [create(time, visit=i) for i, time in enumerate(times)]
    log = to_log_rows(
        numbered(
            [*creates, *(update(time, 9, 1, visit=i) for i, time in enumerate(times))]
        )
    )
    expected = brute_force.expected_log_summaries(log)
    assert_rows(
        publish_summaries(make_df(spark, log, LOG_SCHEMA), str(tmp_path / "whole")),
        expected,
    )

    loader = SummaryLoader(spark, str(tmp_path / "loaded"))
    loader.merge_delivery(make_df(spark, log[:4], LOG_SCHEMA), "creates")
    loader.merge_delivery(make_df(spark, log[4:], LOG_SCHEMA), "updates")
    assert_rows(loader.summaries.read().select(SUMMARY_COLUMNS), expected)

    expected_lines = [
        (f"{make_uuid(1)},{start.isoformat()}Z,{end.isoformat()}Z,1,1,0.0025,1",)
        for _, start, end, *_ in expected
    ]
    assert_rows(
        publish_summary_lines(make_df(spark, log, LOG_SCHEMA), str(tmp_path / "text")),
        expected_lines,
    )


def test_backfill_overwrites_only_target_day(spark, tmp_path):
    sunday = [
        summary("2024-06-02 23:00", 9, 9, 9, 9, document) for document in range(50)
    ]
    monday = [summary("05:00", 7, 7, 7, 7, document) for document in range(50)]
    wednesday = summary("2024-06-05 01:00", 1, 1, 1, 1)
    outlier = summary("1970-01-01 00:00", 1, 1, 1, 1)
    publish_by_day(
        make_df(spark, [*sunday, *monday, wednesday, outlier], SUMMARY_SCHEMA),
        str(tmp_path),
    )
    sunday_files = set(tmp_path.glob("summaries/day=2024-06-02/*"))
    messages = [
        create("23:30"),
        update("23:50", 5, 0),
        with_received_day(WEDNESDAY, update("2024-06-04 00:40", 60, 1)),
    ]
    log = make_df(
        spark,
        [*to_log_rows(numbered(messages)), (9, ts("23:00"), "made-up junk")],
        LOG_SCHEMA,
    )
    for _ in range(2):
        assert_rows(
            backfill(log, str(tmp_path), MONDAY), [summary("23:00", 1, 1, 60, 1)]
        )
    assert_rows(backfill(log, str(tmp_path), WEDNESDAY), [])
    stored_summaries = spark.read.parquet(f"{tmp_path}/summaries").drop("day")
    assert_rows(stored_summaries, [*sunday, outlier, summary("23:00", 1, 1, 60, 1)])
    assert (
        sunday_files
        and set(tmp_path.glob("summaries/day=2024-06-02/*")) == sunday_files
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/backfill-rejects").select("seq"), [(9,)]
    )


def test_outlier_days_share_one_partition(spark, tmp_path):
    log = make_log_df(
        spark, *(create(ts("10:00") - timedelta(days=i), i) for i in range(1000))
    )
    assert publish_summaries(log, str(tmp_path / "whole")).count() == 1000
    SummaryLoader(spark, str(tmp_path / "loaded")).merge_delivery(log, "all")
    assert len(list(tmp_path.rglob("*.parquet"))) < 10


def test_backfill_requires_existing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        backfill(make_log_df(spark), str(tmp_path), MONDAY)


def test_late_batch_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    loader = SummaryLoader(spark, str(tmp_path))
    loader.merge_delivery(
        make_log_df(spark, create("08:00", 2), create("10:40"), create("11:10")), "log"
    )
    late_batch = make_log_df(
        spark,
        create("10:05", document=9),
        update("10:45", 9, 0),
        create("12:00", 3),
        create("08:00", 2),
    )
    for _ in range(2):
        loader.merge_delivery(late_batch, "late")
        assert_rows(
            loader.summaries.read(),
            [
                (*summary("08:00", 1, 1, 0, 0), "insert", "log"),
                (*summary("10:00", 1, 1, 9, 0), "update", "late"),
                (*summary("12:00", 1, 1, 0, 0), "insert", "late"),
            ],
        )


def test_daily_load_recovers_from_crash_before_each_write(
    spark, tmp_path, crash_before_write
):
    rows = [
        row
        for row in generate_edge_case_log(6, 300)
        if row[1].date() <= date(2024, 4, 1)
    ]
    log = make_df(spark, rows, LOG_SCHEMA)
    loader = SummaryLoader(spark, str(tmp_path))
    for table in (loader.rejects, loader.sessions.table, loader.summaries):
        crash_before_write(table)
        with pytest.raises(RuntimeError, match="simulated crash"):
            SummaryLoader(spark, str(tmp_path)).load_day(log, date(2024, 3, 31))
    for day in (date(2024, 4, 1), date(2024, 3, 31)):
        SummaryLoader(spark, str(tmp_path)).load_day(log, day)
        assert_rows(
            loader.summaries.read().select(SUMMARY_COLUMNS),
            brute_force.expected_log_summaries(rows),
        )
        assert_rows(
            loader.rejects.read().select("seq", "raw_line", "reason"),
            brute_force.expected_rejects(rows),
        )


def test_visit_table_stays_consistent_with_change_log(
    spark, tmp_path, crash_before_write
):
    messages = make_df(
        spark,
        numbered(
            [
                create("10:40"),
                create("11:10"),
                with_received_day(TUESDAY, update("10:45", 9, 1.0)),
            ]
        ),
        FEED_SCHEMA,
    )
    loader = VisitLoader(spark, str(tmp_path))
    loader.load_day(messages, MONDAY)
    assert_rows(
        loader.visits.read().select(VISIT_COLUMNS),
        [make_visit("10:40", 1), make_visit("11:10", 1)],
    )
    crash_before_write(loader.visits)
    with pytest.raises(RuntimeError, match="simulated crash"):
        loader.load_day(messages, TUESDAY)
    for day in (TUESDAY, TUESDAY, MONDAY):
        loader.load_day(messages, day)
    assert_rows(
        loader.visits.read().select(VISIT_COLUMNS),
        [make_visit("10:40", 1, seconds=9, completed=1)],
    )
    assert_rows(
        loader.changes.read(),
        [
            (
                MONDAY,
                make_uuid(1),
                ts("10:40"),
                "insert",
                make_uuid(1),
                make_uuid(1),
                0,
                0,
            ),
            (
                MONDAY,
                make_uuid(1),
                ts("11:10"),
                "insert",
                make_uuid(1),
                make_uuid(1),
                0,
                0,
            ),
            (
                TUESDAY,
                make_uuid(1),
                ts("10:40"),
                "update",
                make_uuid(1),
                make_uuid(1),
                9,
                1,
            ),
            (TUESDAY, make_uuid(1), ts("11:10"), "delete", None, None, None, None),
        ],
    )


def test_late_update_merges_into_multi_day_session(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    multi_day_updates = [
        update(ts("10:30") + timedelta(minutes=50 * step), step, 0.0)
        for step in range(150)
    ]
    overnight_updates = [
        update(ts("2024-06-02 23:10") + timedelta(minutes=50 * step), 1, 0.0, 2)
        for step in range(14)
    ]
    initial_batch = numbered(
        [create("10:20"), *multi_day_updates, *overnight_updates, create("10:00", 2, 2)]
    )
    store.load(make_df(spark, initial_batch, FEED_SCHEMA), "early")
    store.load(
        make_df(
            spark,
            numbered([update(multi_day_updates[-1].updated_at, 500, 1.0)], 1000),
            FEED_SCHEMA,
        ),
        "late",
    )
    assert_rows(
        store.summary_changes("late"), [(*summary("10:00", 2, 2, 501, 1), "update")]
    )


def test_load_updates_only_sessions_in_affected_hours(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark, numbered([create("2024-05-01 10:00"), create("23:30")]), FEED_SCHEMA
        ),
        "early",
    )
    last_hour = (
        (ts("23:00") - ts("1970-01-01 00:00")) // timedelta(hours=1)
        - FIRST_PLAUSIBLE_HOUR
        + 1
    )
    assert [
        store.read_hours([hour]).count() for hour in (last_hour - 1, last_hour)
    ] == [0, 1]
    store.load(
        make_df(
            spark,
            numbered([update("23:59", 5, 0.0), update("2024-06-04 00:58", 7, 0.0)], 2),
            FEED_SCHEMA,
        ),
        "late",
    )
    session_deltas = store.table.written_by("late").select(
        "first_create.created_at", "weight"
    )
    assert_rows(session_deltas, [(ts("23:30"), -1), (ts("23:30"), 1)])


def test_incremental_loads_match_full_run_with_custom_session_rule(spark, tmp_path):
    rule = SessionRule(timedelta(minutes=10), "exact")
    log = generate_edge_case_log(8)
    loader = SummaryLoader(spark, str(tmp_path), rule)
    loader.merge_delivery(make_df(spark, log[:350], LOG_SCHEMA), "first")
    loader.merge_delivery(make_df(spark, log[350:], LOG_SCHEMA), "second")
    visits = brute_force.expected_visits(
        brute_force.expected_messages(log), rule.gap, rule.anchor
    )
    assert_rows(
        loader.summaries.read().select(SUMMARY_COLUMNS),
        brute_force.expected_summaries(visits),
    )
    with pytest.raises(ValueError, match="exact anchor"):
        SummaryLoader(spark, str(tmp_path))
