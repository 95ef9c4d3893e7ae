"""Test data builders. All IDs, messages and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from readmeter import schemas
from readmeter.schemas import CREATE, UPDATE

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
GAP = timedelta(minutes=59)


class Message(NamedTuple):
    seq: int | None
    received_at: datetime | None
    message_type: str
    visit_id: str
    user_id: str | None = None
    document_id: str | None = None
    created_at: datetime | None = None
    engaged_seconds: int | None = None
    completion: float | None = None
    updated_at: datetime | None = None

    @property
    def sent_at(self) -> datetime:
        return self.created_at if self.message_type == CREATE else self.updated_at


def make_uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-000000000000"


def ts(time: str | datetime) -> datetime:
    """Return a naive UTC datetime, using a fixed default date if only a time of day is given."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"2024-06-03 {time}")


def create(
    time: str | datetime, visit: int = 1, user: int = 1, document: int = 1
) -> Message:
    return Message(
        None,
        ts(time),
        CREATE,
        make_uuid(visit),
        make_uuid(user),
        make_uuid(document),
        ts(time),
    )


def update(
    time: str | datetime, seconds: int, completion: float | None, visit: int = 1
) -> Message:
    return Message(
        None,
        ts(time),
        UPDATE,
        make_uuid(visit),
        None,
        None,
        None,
        seconds,
        completion,
        ts(time),
    )


def make_visit(
    time: str | datetime,
    number: int,
    user: int = 1,
    document: int = 1,
    seconds: int = 0,
    completed: int = 0,
):
    return (
        make_uuid(number),
        ts(time),
        make_uuid(user),
        make_uuid(document),
        seconds,
        completed,
    )


def summary(
    hour: str,
    visits: int,
    uniques: int,
    seconds: int,
    completions: int,
    document: int = 1,
) -> tuple:
    return (
        make_uuid(document),
        ts(hour),
        ts(hour) + GAP,
        visits,
        uniques,
        seconds,
        seconds / 3600,
        completions,
    )


def numbered(messages: Iterable[Message], first: int = 0) -> list[Message]:
    return [message._replace(seq=seq) for seq, message in enumerate(messages, first)]


def to_json_line(
    message: Message, separators: tuple[str, str] = (",", ":"), **extra
) -> str:
    timestamp = f"{message.sent_at.isoformat()}Z"
    if message.message_type == CREATE:
        fields = {
            "userId": message.user_id,
            "documentId": message.document_id,
            "createdAt": timestamp,
        }
    else:
        fields = {
            "engagedTime": message.engaged_seconds,
            "completion": message.completion,
            "updatedAt": timestamp,
        }
    record = {
        "messageType": message.message_type,
        "visit": {"id": message.visit_id, **fields, **extra},
        **extra,
    }
    return json.dumps(record, separators=separators)


def to_log_rows(messages: Iterable[Message]) -> list[tuple]:
    return [
        (message.seq, message.received_at, to_json_line(message))
        for message in messages
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_rows(path: Path, rows: Iterable[tuple], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def _random_boundary_time(rng: random.Random, hours: int) -> datetime:
    """Return a random timestamp biased toward hour and gap boundaries, occasionally near the Unix epoch."""
    start = (
        datetime(1969, 12, 31, 22) if rng.random() < 0.08 else datetime(2024, 3, 31, 19)
    )
    minute = rng.choice([0, 0, 1, 5, 15, 30, 57, 58, 59, 59, rng.randrange(60)])
    offset_micros = rng.choice([0, 0, 0, 1, -1, 999, 1000, -1000, 30_000_000])
    return start + timedelta(
        hours=rng.randrange(hours), minutes=minute, microseconds=offset_micros
    )


def _random_skewed_int(rng: random.Random, cardinality: int) -> int:
    """Return a random integer in ``range(cardinality)``, with a third of samples forced to the hot key 0."""
    return 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)


def generate_edge_case_messages(seed: int, count: int = 600) -> list[Message]:
    """Generate a few days of well-formed messages with ties, duplicates, conflicting creates and extreme metrics."""
    rng = random.Random(seed)
    messages = []
    for _ in range(count):
        event_time = _random_boundary_time(rng, 9)
        visit_number = _random_skewed_int(rng, max(1, count // 10))
        if rng.random() < 0.35:
            message = create(
                event_time,
                visit_number,
                rng.randrange(max(1, count // 2)),
                _random_skewed_int(rng, 12),
            )
        else:
            seconds = rng.choice([0, 7, 18, 60, 900, -5, 2**31 - 1, -(2**31)])
            completion = rng.choice(
                [0.0, 0.25, 0.5, 0.99, 1.0, 1.0, 2.5, -1.5, 1e12, None]
            )
            message = update(event_time, seconds, completion, visit_number)
        delay = timedelta(
            minutes=rng.choice([0, 0, 1, 45, 120, -120, 121, 1500]),
            microseconds=rng.choice([0, 0, 1]),
        )
        received_at = max(event_time, datetime(2024, 3, 31, 19)) + delay
        messages += [message._replace(received_at=received_at)] * rng.choice(
            [1, 1, 1, 1, 2]
        )
    return numbered(messages)


def generate_edge_case_log(seed: int, count: int = 600) -> list[tuple]:
    """Generate edge-case messages as JSON log rows, some unusually formatted and some deliberately malformed."""
    rng = random.Random(seed)
    serializers = [
        *[to_json_line] * 12,
        lambda message: to_json_line(message, (", ", ": ")),
        lambda message: to_json_line(message, referrer=None, größe={"id": 1}),
        lambda message: to_json_line(message).replace("abcd", "ABCD"),
        lambda message: to_json_line(message).replace(
            "abcd", "wxyz", rng.randrange(1, 3)
        ),
        lambda message: to_json_line(message).replace('"id":', '"Id":'),
        lambda message: to_json_line(message, id=None),
        lambda message: to_json_line(message).replace("Visit", "Page"),
        lambda message: to_json_line(message).replace("messageType", "type"),
        lambda message: to_json_line(message).replace('"visit"', '"payload"'),
        lambda message: to_json_line(message)[:-1],
        lambda message: None,
    ]
    return [
        (row.seq, row.received_at, rng.choice(serializers)(row))
        for row in generate_edge_case_messages(seed, count)
    ]


def generate_edge_case_visits(seed: int, count: int = 900) -> list[tuple]:
    rng = random.Random(seed)
    visits = []
    for _ in range(count):
        row = make_visit(
            _random_boundary_time(rng, rng.choice([3, 60])),
            _random_skewed_int(rng, count),
            user=_random_skewed_int(rng, 120),
            document=_random_skewed_int(rng, 25),
            seconds=rng.choice([0, 0, 18, -18, -7, 2**31 - 1, rng.randrange(500)]),
            completed=rng.choice([0, 0, 1, 1, -1, 2**31 - 1]),
        )
        visits += [row] * rng.choice([1, 1, 1, 2])
    return visits


def generate_edge_case_feed(seed: int, count: int = 600) -> list[Message]:
    """Generate a typed feed with NaNs, unknown message types, nulls and fields of the other message type."""
    rng = random.Random(seed)
    overrides = [
        *[{}] * 20,
        {"completion": float("nan")},
        {"message_type": "visitupdate"},
        {"user_id": None, "engaged_seconds": None},
        {"updated_at": datetime(2024, 4, 1), "engaged_seconds": 3},
        {"created_at": datetime(2024, 4, 1), "user_id": make_uuid(5)},
    ]
    return [
        message._replace(**rng.choice(overrides))
        for message in generate_edge_case_messages(seed, count)
    ]


def write_edge_case_tables(output_dir: Path, seed: int, count: int = 600) -> None:
    queue_rows = generate_edge_case_log(seed + 2, count)
    write_rows(
        output_dir / "visit_log.parquet",
        generate_edge_case_log(seed, count),
        schemas.LOG_SCHEMA,
    )
    write_rows(
        output_dir / "late_log.parquet",
        generate_edge_case_log(seed + 1, count // 2),
        schemas.LOG_SCHEMA,
    )
    write_rows(
        output_dir / "queue_payloads.parquet",
        queue_rows + queue_rows[::7],
        schemas.QUEUE_SCHEMA,
    )
    write_rows(
        output_dir / "visit_messages.parquet",
        generate_edge_case_feed(seed + 3, count),
        schemas.FEED_SCHEMA,
    )
    write_rows(
        output_dir / "visit_archive.parquet",
        generate_edge_case_visits(seed, count * 3 // 2),
        schemas.VISIT_SCHEMA,
    )
