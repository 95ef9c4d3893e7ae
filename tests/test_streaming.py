"""Tests for streaming jobs with incremental input, restarts between batches and mid-batch failures."""

import os
from collections import Counter
from contextlib import nullcontext
from datetime import UTC, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from readmeter import Table, stream_log
from readmeter.schemas import (
    CREATE,
    FEED_SCHEMA,
    LOG_SCHEMA,
    SUMMARY_COLUMNS,
    UPDATE,
    VISIT_SCHEMA,
)
from readmeter.session import override_config
from readmeter.sources.datasets import stream_parquet
from readmeter.sources.published import read_output
from readmeter.streaming import base
from readmeter.streaming.complete import (
    BoundedSummaries,
    ProvisionalSummaries,
    RunningSummaries,
    SlidingTopDocuments,
)
from readmeter.streaming.endless import ClosedVisits, LiveSummaries
from readmeter.streaming.intake import Quarantine, RedeliveryFilter, UpdateAttribution
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import (
    to_json_line,
    ts,
    generate_edge_case_log,
    generate_edge_case_messages,
    generate_edge_case_visits,
    create,
    to_log_rows,
    numbered,
    summary,
    update,
    make_visit,
    write_rows,
)


class StreamHarness:
    """Write rows to an input directory and process them with a new job instance on each run."""

    def __init__(self, spark, folder, job_class, schema):
        self._inbox = folder / "inbox"
        self._schema = schema
        self._inbox.mkdir()
        self._new_job = lambda: job_class(spark, str(folder / "output"))
        self.job = self._new_job()
        self.source = stream_parquet(spark, str(self._inbox), schema, files_per_batch=1)

    def deliver(self, rows):
        file_number = len(list(self._inbox.iterdir())) + 1
        write_rows(self._inbox / f"{file_number}.parquet", rows, self._schema)
        os.utime(self._inbox / f"{file_number}.parquet", (file_number, file_number))

    def process(self, rows):
        self.deliver(rows)
        self._new_job().run(self.source)


@pytest.fixture
def feed(spark, tmp_path):
    with override_config(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda job_class, schema: StreamHarness(
            spark, tmp_path, job_class, schema
        )


@pytest.fixture
def run_with_crash(feed, crash_before_write):
    """Run a job over three batches, injecting a failure in the second just before it writes to the named table."""

    def run(job_class, rows, schema, failing_table):
        harness = feed(job_class, schema)
        batch_size = len(rows) // 3
        harness.process(rows[:batch_size])
        crash_before_write(getattr(harness.job, failing_table))
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            harness.process(rows[batch_size : 2 * batch_size])
        harness.deliver(rows[2 * batch_size :])
        harness.job.finish(harness.source)
        return harness.job

    return run


def is_within_tolerance(message):
    return abs(message.sent_at - message.received_at) <= timedelta(hours=2)


def sort_by_arrival(rows):
    return sorted(rows, key=lambda row: row[1])


def test_quarantine_routes_each_line_to_messages_or_rejects(run_with_crash):
    log = generate_edge_case_log(10)
    job = run_with_crash(Quarantine, log, LOG_SCHEMA, "rejects")
    assert_rows(job.messages.read(), brute_force.expected_messages(log))
    assert_rows(
        job.rejects.read().select("seq", "raw_line", "reason"),
        brute_force.expected_rejects(log),
    )
    assert_rows(job.destinations().select("seq"), [row[:1] for row in log])


def test_bounded_stream_matches_batch_result_regardless_of_batch_order(run_with_crash):
    log = generate_edge_case_log(11)
    job = run_with_crash(BoundedSummaries, log[::-1], LOG_SCHEMA, "spans")
    assert_rows(job.summaries(), brute_force.expected_log_summaries(log))
    assert_rows(
        job.spark.read.parquet(f"{job.output}/summaries").drop("day"), job.summaries()
    )
    assert_rows(
        job.rejects.read().select("seq", "raw_line", "reason"),
        brute_force.expected_rejects(log),
    )


@pytest.mark.parametrize("job_class", [BoundedSummaries, LiveSummaries])
def test_streamed_text_files_preserve_line_order(spark, feed, tmp_path, job_class):
    (tmp_path / "logs").mkdir()
    files = {
        "1.log": [create("10:40", document=2), create("10:30", document=3)],
        "2.log": [create("10:10"), update("10:45", 50, 1), update("10:45", 9, 1)],
    }
    for name, messages in files.items():
        (tmp_path / "logs" / name).write_text("\n\n".join(map(to_json_line, messages)))
    (tmp_path / "logs" / "0.log").write_text(
        f"\ufeff{to_json_line(create('10:00', document=4))}", encoding="utf-8"
    )
    for index, path in enumerate(sorted((tmp_path / "logs").iterdir())):
        mtime = ts("10:50").replace(tzinfo=UTC).timestamp() + index
        os.utime(path, (mtime, mtime))
    job = job_class(spark, str(tmp_path / "output"))
    job.finish(stream_log(spark, str(tmp_path / "logs"), files_per_batch=2))
    assert job.rejects.labels()[:2] == ["0", "1"]
    summaries_df = read_output(spark, f"{job.output}/summaries").select(SUMMARY_COLUMNS)
    assert_rows(summaries_df, [summary("10:00", 1, 1, 9, 1, document=2)])


def test_redelivery_filter_keeps_first_occurrence_of_each_message(run_with_crash):
    log = generate_edge_case_log(12)
    log += [
        (seq + 5000, received_at, line and f" {line}")
        for seq, received_at, line in log[::3]
    ]
    job = run_with_crash(RedeliveryFilter, log, LOG_SCHEMA, "messages")
    messages_by_payload = brute_force.group_by(
        brute_force.expected_messages(log), lambda message: str(message[2:])
    )
    assert_rows(
        job.messages.read(),
        [(first.seq, *first[2:]) for first, *_ in messages_by_payload.values()],
    )
    assert_rows(
        job.rejects.read().select("seq", "raw_line", "reason"),
        brute_force.expected_rejects(log),
    )


def test_updates_are_attributed_to_first_create_per_visit_id(run_with_crash):
    messages = generate_edge_case_messages(13)
    job = run_with_crash(UpdateAttribution, messages, FEED_SCHEMA, "attributed")
    creates = {
        row.visit_id: row[3:7]
        for row in reversed(messages)
        if row.message_type == CREATE
    }
    updates = [
        row
        for row in messages
        if row.message_type == UPDATE and row.visit_id in creates
    ]
    expected = [
        (
            row.seq,
            *creates[row.visit_id],
            row.updated_at,
            row.engaged_seconds,
            row.completion,
        )
        for row in updates
    ]
    assert_rows(job.attributed.read(), expected)


def test_update_is_buffered_until_its_create_arrives(feed):
    harness = feed(UpdateAttribution, FEED_SCHEMA)
    early_update, first_create, conflicting_create = numbered(
        [update("10:05", 5, 0.1), create("10:00"), create("09:00", user=2)]
    )
    for message, expected_count in (
        (early_update, 0),
        (first_create, 1),
        (conflicting_create, 1),
    ):
        harness.process([message])
        assert harness.job.attributed.read().count() == expected_count


def test_running_summaries_count_distinct_ids_across_batches(run_with_crash):
    visits = generate_edge_case_visits(14)
    job = run_with_crash(RunningSummaries, visits, VISIT_SCHEMA, "summaries")
    assert_rows(job.summaries.read(), brute_force.expected_summaries(visits))
    assert_rows(
        job.summaries.read(before="1"),
        brute_force.expected_summaries(visits[: len(visits) // 3]),
    )


def test_ranks_top_documents_per_sliding_window(run_with_crash):
    messages = generate_edge_case_messages(15)
    job = run_with_crash(SlidingTopDocuments, messages, FEED_SCHEMA, "leaders")
    slide = timedelta(minutes=15)
    windowed_visits = {
        (
            row.created_at - (row.created_at - ts("00:00")) % slide - offset * slide,
            row.document_id,
            row.visit_id,
        )
        for row in messages
        if row.message_type == CREATE
        for offset in range(4)
    }
    expected = []
    for start, rows in brute_force.group_by(
        windowed_visits, lambda row: row[0]
    ).items():
        ranked = sorted(
            Counter(document for _, document, _ in rows).items(),
            key=lambda item: (-item[1], item[0]),
        )
        expected += [
            (start, rank, start + timedelta(hours=1), *item)
            for rank, item in enumerate(ranked[:5], 1)
        ]
    assert_rows(job.leaders.read(), expected)


def test_provisional_summaries_converge_to_batch_result(run_with_crash):
    messages = generate_edge_case_messages(16)
    job = run_with_crash(ProvisionalSummaries, messages[::-1], FEED_SCHEMA, "revisions")
    assert_rows(
        job.current(),
        brute_force.expected_summaries(brute_force.expected_visits(messages)),
    )


def test_hourly_summary_is_retracted_when_visits_merge(feed):
    harness = feed(ProvisionalSummaries, FEED_SCHEMA)
    messages = numbered([create("10:40"), create("11:10"), update("10:45", 9, 0.0)])
    harness.deliver(messages[:2])
    harness.process(messages[2:])
    assert_rows(
        harness.job.revisions.read().select(
            "revision", "change_type", "window_start", "engaged_seconds"
        ),
        [
            (0, "insert", ts("10:00"), 0),
            (0, "insert", ts("11:00"), 0),
            (1, "update", ts("10:00"), 9),
            (1, "delete", ts("11:00"), None),
        ],
    )


def test_closed_visits_use_only_messages_within_tolerance(run_with_crash):
    messages = sort_by_arrival(generate_edge_case_messages(17))
    job = run_with_crash(ClosedVisits, messages, FEED_SCHEMA, "visits")
    assert_rows(
        job.visits.read(),
        brute_force.expected_visits(filter(is_within_tolerance, messages)),
    )
    assert_rows(
        job.untimely.read(),
        [message for message in messages if not is_within_tolerance(message)],
    )


def test_visit_is_emitted_and_evicted_from_state_only_when_final(spark, feed):
    harness = feed(ClosedVisits, FEED_SCHEMA)
    now = ts("13:59:59.999")
    clock_skewed_update = update(now + timedelta(hours=2), 1, 0.0, visit=3)._replace(
        received_at=now
    )
    max_lateness_create = create(now - timedelta(hours=2), visit=2)._replace(
        received_at=now
    )
    messages = numbered(
        [
            create("05:00"),
            update("10:01", 30, 1.0, visit=2),
            clock_skewed_update,
            max_lateness_create,
        ]
    )

    harness.process(messages[:3])
    assert_rows(harness.job.visits.read(), [make_visit("05:00", 1)])
    assert (
        spark.read.format("statestore").load(f"{harness.job.output}/checkpoint").count()
        == 2
    )

    harness.deliver(messages[3:])
    harness.job.finish(harness.source)
    assert_rows(
        harness.job.visits.read(),
        [
            make_visit("05:00", 1),
            make_visit("11:59:59.999", 2, seconds=30, completed=1),
        ],
    )
    with pytest.raises(RuntimeError, match="finished"):
        harness.job.start(harness.source)


def test_recomputing_batch_after_cache_loss_gives_same_result(feed, monkeypatch):
    """Without caching, every write recomputes the stateful step, as it would after executor loss."""
    monkeypatch.setattr(base, "cached", nullcontext)
    harness = feed(RunningSummaries, VISIT_SCHEMA)
    visits = generate_edge_case_visits(19)
    harness.deliver(visits[:500])
    harness.process(visits[500:])
    assert_rows(harness.job.summaries.read(), brute_force.expected_summaries(visits))


def test_messages_behind_watermark_are_routed_to_untimely_table(feed):
    harness = feed(ClosedVisits, FEED_SCHEMA)
    first_create, late_create, on_time_create = numbered(
        [create("20:00"), create("03:00", visit=2), create("16:00", visit=3)]
    )
    harness.process([first_create])
    harness.deliver([late_create, on_time_create])
    harness.job.finish(harness.source)
    assert_rows(harness.job.untimely.read(), [late_create])
    assert_rows(
        harness.job.visits.read(), [make_visit("20:00", 1), make_visit("16:00", 3)]
    )


@pytest.mark.parametrize(
    ("job_class", "schema", "hours"),
    [
        (RunningSummaries, VISIT_SCHEMA, 24),
        (SlidingTopDocuments, FEED_SCHEMA, 6),
        (ProvisionalSummaries, FEED_SCHEMA, 6),
        (LiveSummaries, LOG_SCHEMA, 12),
    ],
)
def test_batch_io_scales_with_changed_rows_not_table_size(
    feed, tmp_path, monkeypatch, job_class, schema, hours
):
    harness = feed(job_class, schema)
    original_scan = Table._scan
    rows_scanned = []

    def counting_scan(table, folders):
        df = original_scan(table, folders)
        rows_scanned.append(
            sum(pq.read_metadata(path).num_rows for path in df.inputFiles())
        )
        return df

    monkeypatch.setattr(Table, "_scan", counting_scan)
    for hour in range(hours):
        creates = numbered(
            [create(f"{hour:02}:30", 5 * hour + n, document=n) for n in range(5)],
            5 * hour,
        )
        harness.deliver(
            {
                FEED_SCHEMA: creates,
                LOG_SCHEMA: to_log_rows(creates),
                VISIT_SCHEMA: brute_force.expected_visits(creates),
            }[schema]
        )
    harness.job.run(harness.source)
    rows_written = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("output/*/0*/*.parquet")
    ]
    rows_per_hour = 20 if job_class is SlidingTopDocuments else 5
    assert 0 < max(rows_scanned + rows_written) <= 2 * rows_per_hour


def test_live_summaries_use_only_messages_within_tolerance(run_with_crash):
    log = sort_by_arrival(generate_edge_case_log(18))
    messages = brute_force.expected_messages(log)
    job = run_with_crash(LiveSummaries, log, LOG_SCHEMA, "summaries")
    assert_rows(
        job.summaries.read(),
        brute_force.expected_summaries(
            brute_force.expected_visits(filter(is_within_tolerance, messages))
        ),
    )
    assert_rows(
        job.untimely.read(),
        [message for message in messages if not is_within_tolerance(message)],
    )
    assert_rows(
        job.rejects.read().select("seq", "raw_line", "reason"),
        brute_force.expected_rejects(log),
    )


def test_published_summary_is_updated_when_long_visit_closes(feed):
    harness = feed(LiveSummaries, LOG_SCHEMA)
    long_visit_updates = [
        update(ts("10:30") + timedelta(minutes=50 * step), step, 0.0, visit=2)
        for step in range(12)
    ]
    harness.process(
        to_log_rows(
            numbered([create("10:00"), create("10:10", visit=2), *long_visit_updates])
        )
    )
    assert_rows(
        harness.job.summaries.read().select(SUMMARY_COLUMNS),
        [summary("10:00", 1, 1, 0, 0)],
    )
    harness.process(to_log_rows(numbered([create("2024-06-04 09:00", visit=3)], 100)))
    assert_rows(
        harness.job.summaries.read().select(SUMMARY_COLUMNS),
        [summary("10:00", 2, 1, 11, 0)],
    )
