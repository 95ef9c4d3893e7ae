"""Tests for log compaction, user data erasure and message recovery. The malformed lines here are synthetic."""

import random
from datetime import timedelta
from itertools import pairwise

from readmeter.jobs.log_upkeep import compact_log, erase, recover
from readmeter.schemas import CREATE, LOG_SCHEMA, UPDATE
from tests import brute_force
from tests.brute_force import group_by
from tests.compare import assert_rows, collect_rows
from tests.made_up import (
    GAP,
    to_json_line,
    ts,
    generate_edge_case_log,
    create,
    make_df,
    to_log_rows,
    numbered,
    update,
    make_uuid,
)


def make_log_rows(lines):
    return [(seq, ts("12:00"), line) for seq, line in enumerate(lines)]


def expected_session_states(messages):
    """Return the first and last event time, first create and latest update for each session of one visit ID."""

    def get_event_time(message):
        if message.message_type == CREATE:
            return brute_force.truncate_to_hour(message.created_at)
        return message.updated_at - timedelta(
            microseconds=message.updated_at.microsecond % 1000
        )

    sessions = []
    for previous, message in pairwise([None, *sorted(messages, key=get_event_time)]):
        if previous is None or get_event_time(message) - get_event_time(previous) > GAP:
            sessions.append([])
        sessions[-1].append(message)
    return [
        (
            get_event_time(session[0]),
            get_event_time(session[-1]),
            min(
                (row.seq for row in session if row.message_type == CREATE), default=None
            ),
            max(
                (
                    (row.updated_at, row.seq)
                    for row in session
                    if row.message_type == UPDATE
                ),
                default=None,
            ),
        )
        for session in sessions
    ]


def test_compaction_preserves_sessions_and_removes_all_redundant_lines(spark, tmp_path):
    long_visit_updates = [
        update(ts("00:00") + timedelta(minutes=7 * step), step, 0.5, visit=999)
        for step in range(500)
    ]
    log = generate_edge_case_log(20) + to_log_rows(
        numbered([*long_visit_updates, create("09:59", 999)], 5000)
    )
    compacted_df = compact_log(make_df(spark, log, LOG_SCHEMA), str(tmp_path))
    compacted_rows = collect_rows(compacted_df)
    assert set(compacted_rows) <= set(log) and len(set(compacted_rows)) == len(
        compacted_rows
    ) == len(brute_force.expected_messages(compacted_rows))
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert_rows(
        rejects_df.select("seq", "raw_line", "reason"),
        brute_force.expected_rejects(log),
    )

    original_by_visit, compacted_by_visit = (
        group_by(brute_force.expected_messages(rows), lambda row: row.visit_id)
        for rows in (log, compacted_rows)
    )
    for visit_id, messages in original_by_visit.items():
        retained = compacted_by_visit[visit_id]
        assert expected_session_states(retained) == expected_session_states(messages)
        assert all(
            expected_session_states(retained[:i] + retained[i + 1 :])
            != expected_session_states(retained)
            for i in range(len(retained))
        )
    assert_rows(compact_log(compacted_df, str(tmp_path)), compacted_rows)


def test_erasure_removes_creates_updates_and_mentions_idempotently(spark, tmp_path):
    cause_by_line = {
        to_json_line(create("10:00", visit=11, user=7)).replace(
            "abcd", "ABCD"
        ): "own_create",
        to_json_line(update("2024-01-01 10:00", 5, 1, visit=11)): "own_update",
        f"lost f{make_uuid(7).upper()}0 and {make_uuid(7)}": "mention",
        to_json_line(update("10:05", 5, 1, visit=11))[:-3]: "mention",
        make_uuid(3)[:-8] + make_uuid(11): "mention",
        to_json_line(create("10:30", visit=11, user=8), note=make_uuid(7)): None,
        to_json_line(update("10:40", 5, 1, visit=12)): None,
        f"junk about {make_uuid(8)}": None,
        None: None,
    }
    log = make_log_rows(cause_by_line)
    expected_erased = [
        (seq, cause_by_line[line]) for seq, _, line in log if cause_by_line[line]
    ]
    expected_remaining = [row for row in log if not cause_by_line[row[2]]]
    requests_df = make_df(
        spark,
        zip([make_uuid(7).upper(), make_uuid(7), make_uuid(99), None]),
        "user_id string",
    )
    lines_df = make_df(spark, log, LOG_SCHEMA)
    for _ in range(2):
        assert_rows(erase(lines_df, requests_df, str(tmp_path)), expected_erased)
        lines_df = spark.read.parquet(f"{tmp_path}/log")
        assert_rows(lines_df, expected_remaining)
        assert_rows(
            spark.read.parquet(f"{tmp_path}/summaries").drop("day"),
            brute_force.expected_log_summaries(expected_remaining),
        )
        assert_rows(
            spark.read.parquet(f"{tmp_path}/rejects").select("seq"), [(7,), (8,)]
        )


def find_valid_substrings(line):
    start = 0
    while (start := line.find("{", start)) >= 0:
        candidates = (
            line[start : end + 1] for end in range(start, len(line)) if line[end] == "}"
        )
        valid_substring = next(
            (
                text
                for text in candidates
                if isinstance(brute_force.decode(text), tuple)
            ),
            None,
        )
        if valid_substring:
            yield valid_substring
        start += len(valid_substring or "{")


def test_recovery_extracts_valid_messages_and_keeps_unrecoverable_rejects(
    spark, tmp_path
):
    rng = random.Random(1)
    plain_json = to_json_line(create("10:00"))
    escaped_json = to_json_line(
        update("10:05", 5, None), (", ", " : "), note='} \\" {'
    ).replace("messageT", r"message\u0054")
    nested_json = f'{plain_json[:-1]},"😀":{escaped_json}}}'
    fragments = [
        plain_json,
        escaped_json,
        nested_json,
        plain_json[:70],
        plain_json[:-1],
        plain_json.replace('"', "'"),
        '{"data":',
        *'{}[],"\\é ',
    ]
    log = make_log_rows(
        [
            None,
            "",
            "{" * 50_000,
            *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(600)),
        ]
    )
    rejects = brute_force.expected_rejects(log)
    expected_recovered = [
        (seq, *match)
        for seq, line, _ in rejects[3:]
        for match in enumerate(find_valid_substrings(line), 1)
    ]
    assert_rows(
        recover(make_df(spark, log, LOG_SCHEMA), str(tmp_path)), expected_recovered
    )
    unrecoverable_rows = [
        row for row in rejects if row[0] not in {seq for seq, *_ in expected_recovered}
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("seq", "raw_line", "reason"),
        unrecoverable_rows,
    )
