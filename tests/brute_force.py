"""Brute-force reference implementations of the core rules, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from math import isnan

from readmeter.schemas import CREATE, UPDATE
from tests.made_up import GAP, Message


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _raise_invalid(text: str):
    raise ValueError(text)


def _require_match(value, pattern: str) -> str:
    return (
        value
        if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)
        else _raise_invalid(str(value))
    )


def _parse_id(value) -> str:
    return _require_match(
        value, "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    ).lower()


def _parse_timestamp(value) -> datetime:
    return datetime.fromisoformat(
        _require_match(value, r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,9})?Z")[:-1]
    )


def _parse_number(value) -> Decimal:
    return (
        value
        if isinstance(value, Decimal)
        else Decimal(_require_match(value, r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"))
    )


def _parse_seconds(value) -> int:
    number = _parse_number(value)
    return (
        int(number)
        if -(2**31) <= number < 2**31 and number == int(number)
        else _raise_invalid(str(value))
    )


def decode(line: str | None) -> tuple | str:
    """Parse a log line and return its message columns, or the rejection reason if it is invalid."""
    try:
        message = json.loads(
            line or "",
            parse_constant=_raise_invalid,
            parse_int=Decimal,
            parse_float=Decimal,
        )
    except ValueError:
        return "malformed_json"
    if not isinstance(message, dict):
        return "malformed_json"
    message_type = message.get("messageType")
    payload = message.get("visit")
    if message_type is None:
        return "missing_message_type"
    if message_type not in (CREATE, UPDATE):
        return "unknown_message_type"
    if not isinstance(payload, dict):
        return "missing_payload"
    try:
        if message_type == CREATE:
            ids = [_parse_id(payload[name]) for name in ("id", "userId", "documentId")]
            return (
                message_type,
                *ids,
                _parse_timestamp(payload["createdAt"]),
                None,
                None,
                None,
            )
        completion = (
            float("nan")
            if payload["completion"] is None
            else float(_parse_number(payload["completion"]))
        )
        metrics = (
            _parse_seconds(payload["engagedTime"]),
            completion,
            _parse_timestamp(payload["updatedAt"]),
        )
        return (message_type, _parse_id(payload["id"]), None, None, None, *metrics)
    except (KeyError, ValueError):
        return "invalid_field"


def expected_messages(log: Iterable[tuple]) -> list[Message]:
    decoded = [(seq, received_at, decode(line)) for seq, received_at, line in log]
    return [
        Message(seq, received_at, *values)
        for seq, received_at, values in decoded
        if isinstance(values, tuple)
    ]


def expected_rejects(log: Iterable[tuple]) -> list[tuple]:
    """Return ``(seq, line, reason)`` for each invalid line."""
    return [
        (seq, line, decode(line))
        for seq, _, line in log
        if isinstance(decode(line), str)
    ]


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def expected_visits(
    messages: Iterable[Message], gap: timedelta = GAP, anchor: str = "hour"
) -> list[tuple]:
    def get_event_time(message: Message) -> datetime:
        if message.message_type == CREATE and anchor == "hour":
            return truncate_to_hour(message.created_at)
        return message.sent_at - timedelta(
            microseconds=message.sent_at.microsecond % 1000
        )

    sessions = []
    for visit_messages in group_by(messages, lambda message: message.visit_id).values():
        visit_messages.sort(key=get_event_time)
        for previous, message in zip([None, *visit_messages], visit_messages):
            if (
                previous is None
                or get_event_time(message) - get_event_time(previous) > gap
            ):
                sessions.append({CREATE: [], UPDATE: []})
            sessions[-1][message.message_type].append(message)

    visits = []
    for session in sessions:
        if session[CREATE]:
            first = min(session[CREATE], key=lambda message: message.seq)
            latest = max(
                session[UPDATE],
                key=lambda message: (message.updated_at, message.seq),
                default=None,
            )
            completion = (
                latest.completion
                if latest and latest.completion and not isnan(latest.completion)
                else 0
            )
            metrics = (
                latest.engaged_seconds if latest else 0,
                int(max(-(2**31), min(2**31 - 1, completion))),
            )
            visits.append(
                (
                    first.visit_id,
                    first.created_at,
                    first.user_id,
                    first.document_id,
                    *metrics,
                )
            )
    return visits


def expected_summaries(visits: Iterable[tuple]) -> list[tuple]:
    summaries = []
    for (document_id, hour), rows in group_by(
        visits, lambda row: (row[3], truncate_to_hour(row[1]))
    ).items():
        visit_ids, _, user_ids, _, seconds, completed = zip(*rows)
        metrics = (
            len(set(visit_ids)),
            len(set(user_ids)),
            sum(seconds),
            sum(seconds) / 3600,
            sum(completed),
        )
        summaries.append((document_id, hour, hour + GAP, *metrics))
    return summaries


def expected_log_summaries(log: Iterable[tuple]) -> list[tuple]:
    return expected_summaries(expected_visits(expected_messages(log)))
