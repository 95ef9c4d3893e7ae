"""Tests for decoding log lines. All malformed lines are synthetic."""

import json
import random

import pytest

from readmeter import decode_lines, reject_lines
from readmeter.operators.decode import classify_lines
from readmeter.operators.feed_health import count_extra_fields, count_invalid_fields
from readmeter.schemas import CREATE, LOG_SCHEMA, UPDATE
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.made_up import to_json_line, ts, create, make_df, update, make_uuid

CREATE_LINE = to_json_line(
    create("2015-04-22 11:42:07.602", visit=1, user=2, document=3)
)
UPDATE_LINE = to_json_line(update("2015-04-22 11:42:35.122", 25, 0.4))


def line_with_type(text):
    return CREATE_LINE.replace(f'"{CREATE}"', text)


def line_with_seconds(text):
    return UPDATE_LINE.replace(":25,", f":{text},")


def completion(text):
    return UPDATE_LINE.replace(":0.4,", f":{text},")


def line_with_created_at(text):
    return CREATE_LINE.replace("2015-04-22T11:42:07.602000Z", text)


LINES_BY_REASON = {
    None: [
        CREATE_LINE,
        UPDATE_LINE,
        f" \t{UPDATE_LINE}\r\n",
        json.dumps(json.loads(CREATE_LINE), indent=2, sort_keys=True),
        CREATE_LINE.replace("abcd", "AbCD"),
        CREATE_LINE.replace("userId", r"\u0075serId").replace("11:", r"11\u003a"),
        CREATE_LINE[:-2]
        + ',"engagedTime":"n/a","note":{"a":1,"a":"]}"}},"trace":"'
        + "é" * 70_000
        + '"}',
        '{"messageType":"Other","visit":7,' + CREATE_LINE[1:],
        UPDATE_LINE[:-2] + ',"engagedTime":26}}',
        *map(
            line_with_seconds,
            [
                "25.0",
                "2.5e1",
                "250E-1",
                '"25"',
                '"2.50e+1"',
                "-0",
                '"0e999"',
                "2147483647",
                "-2147483648",
            ],
        ),
        *map(
            completion,
            [
                "null",
                "1",
                '"0.4"',
                "-1.5",
                "1e12",
                "1e400",
                '"-1e400"',
                "0.30000000000000004",
            ],
        ),
        *map(
            line_with_created_at,
            [
                "2024-02-29T23:59:59Z",
                "1969-12-31T23:59:59.999999999Z",
                "2024-06-03T00:00:00.5Z",
            ],
        ),
    ],
    "malformed_json": [
        *[
            None,
            "",
            "  ",
            "null",
            "7",
            '"text"',
            "upstream timed out",
            "{",
            "\ufeff" + CREATE_LINE,
        ],
        *(
            CREATE_LINE + suffix
            for suffix in [
                CREATE_LINE,
                " ok",
                ",",
                "}",
                "]",
                ',"0"]',
                ',"x":1',
                "\x0c",
                "\x00",
            ]
        ),
        *[
            CREATE_LINE[:-1],
            f"[{CREATE_LINE}]",
            CREATE_LINE.replace('"', "'"),
            CREATE_LINE[:-2] + ",}}",
        ],
        *[
            CREATE_LINE.replace("abcd", "ab\tcd"),
            CREATE_LINE.replace("abcd", r"\x"),
            CREATE_LINE[:-1] + "/* note */}",
        ],
        *map(completion, ["NaN", "Infinity", ".4", "4.", "+4", "04"]),
    ],
    "missing_message_type": [
        "{}",
        CREATE_LINE.replace("messageType", "MessageType"),
        line_with_type("null"),
    ],
    "unknown_message_type": [
        *map(
            line_with_type,
            ['"other"', '"visitcreate"', '"VisitCreate "', '""', "1", "[]"],
        ),
        CREATE_LINE[:-1] + ',"messageType":"Other"}',
    ],
    "missing_payload": [
        '{"messageType":"VisitCreate"}',
        *(
            f'{{"messageType":"VisitUpdate","visit":{payload}}}'
            for payload in ["null", "[]", "[{}]", "3", '"{}"']
        ),
        CREATE_LINE[:-1] + ',"visit":null}',
    ],
    "invalid_field": [
        '{"messageType":"VisitUpdate","visit":{}}',
        CREATE_LINE.replace(CREATE, UPDATE),
        UPDATE_LINE.replace('"completion":0.4,', ""),
        UPDATE_LINE[:-2] + ',"id":null}}',
        *(
            CREATE_LINE.replace(make_uuid(2), text)
            for text in [
                "",
                "undefined",
                make_uuid(2) + r"\n",
                f" {make_uuid(2)}",
                make_uuid(2)[1:],
            ]
        ),
        *map(
            line_with_seconds,
            [
                "25.5",
                "null",
                "true",
                "2147483648",
                "-2147483649",
                "1e400",
                "25.000000000000000001",
                "[25]",
            ],
        ),
        *map(
            line_with_seconds, ["1e-400", "2.50000000000000000001e1", f"25.{'0' * 40}1"]
        ),
        *map(
            line_with_seconds,
            [
                '""',
                '" 25"',
                '"25d"',
                '"25.5"',
                '"1e-999"',
                '"٢٥"',
                '"2.50000000000000000001e1"',
            ],
        ),
        *map(
            completion,
            [
                '"NaN"',
                '"Infinity"',
                '"null"',
                '"40%"',
                '"0,4"',
                '"0.4 "',
                "true",
                "[0.4]",
                "{}",
            ],
        ),
        *map(
            line_with_created_at,
            [
                "2024-06-03",
                "2024-06-03T11:42:07",
                "2024-06-03 11:42:07Z",
                "2024-06-03T11:42:07+00:00",
            ],
        ),
        *map(
            line_with_created_at,
            [
                "2024-02-30T11:42:07Z",
                "2023-02-29T11:42:07Z",
                "2024-06-03T24:00:00Z",
                "2024-06-03T11:42:60Z",
            ],
        ),
        *map(
            line_with_created_at,
            [
                "2024-06-03T11:42:07.Z",
                "2024-06-03T11:42:07.1234567890Z",
                "2024-06-03t11:42:07z",
            ],
        ),
    ],
}
ALL_LINES = [line for lines in LINES_BY_REASON.values() for line in lines]


def make_lines_df(spark, lines):
    return make_df(spark, enumerate(lines), "seq bigint, line string").repartition(4)


def assert_decodes_like_brute_force(spark, lines):
    results = list(enumerate(map(brute_force.decode, lines)))
    messages = [(seq, *result) for seq, result in results if isinstance(result, tuple)]
    rejects = [
        (seq, lines[seq], result) for seq, result in results if isinstance(result, str)
    ]
    assert_rows(reject_lines(make_lines_df(spark, lines)).drop("detail"), rejects)
    assert_rows(decode_lines(make_lines_df(spark, lines)), messages)


def test_both_message_types_are_decoded(spark):
    assert_rows(
        decode_lines(make_lines_df(spark, [CREATE_LINE, UPDATE_LINE])),
        [
            (
                0,
                CREATE,
                make_uuid(1),
                make_uuid(2),
                make_uuid(3),
                ts("2015-04-22 11:42:07.602"),
                None,
                None,
                None,
            ),
            (
                1,
                UPDATE,
                make_uuid(1),
                None,
                None,
                None,
                25,
                0.4,
                ts("2015-04-22 11:42:35.122"),
            ),
        ],
    )


@pytest.mark.parametrize("reason", LINES_BY_REASON)
def test_classifies_lines_by_reject_reason(spark, reason):
    lines = LINES_BY_REASON[reason]
    assert_rows(
        classify_lines(make_lines_df(spark, lines)).select("line", "reason"),
        [(line, reason) for line in lines],
    )


@pytest.mark.parametrize("indent", ["", " "], ids=["usual layout", "parser only"])
def test_decoded_values_are_independent_of_json_formatting(spark, indent):
    assert_decodes_like_brute_force(
        spark, [line and indent + line for line in ALL_LINES]
    )


def test_randomly_corrupted_lines_match_brute_force(spark):
    rng = random.Random(3)
    base_lines = [line for line in ALL_LINES if line and len(line) < 500] + [
        CREATE_LINE,
        UPDATE_LINE,
    ] * 60
    lines = []
    for _ in range(20_000):
        line = rng.choice(base_lines)
        pos = rng.randrange(len(line))
        lines.append(
            line[:pos]
            + rng.choice(["", *'{}[]",:.\\ \n-+0129aeEFZ'])
            + line[pos + rng.randrange(2) :]
        )
    assert_decodes_like_brute_force(spark, lines)


def test_decodes_unicode_escaped_metric_names(spark):
    lines = [
        line_with_seconds("1e-400"),
        line_with_seconds("25.000000000000000001"),
        completion("1e400"),
        line_with_seconds("2.5e1"),
    ]
    escaped = [
        line.replace("engaged", r"e\u006Egaged").replace("comp", r"\u0063om\u0070")
        for line in lines
    ]
    assert_decodes_like_brute_force(spark, escaped)


def test_decodes_lines_exceeding_parser_limits(spark):
    rng = random.Random(5)
    deeply_nested = '[1,{"a]":' * 550 + "null" + '},"["]' * 550
    oversized_fields = [
        f'"deep":{deeply_nested}',
        f'"{"n" * 55_000}" : 1',
        f'"long":-{"7" * 1200}.5',
    ]
    lines = [
        f"{CREATE_LINE[:-depth]},{field}{'}' * depth}"
        for field in oversized_fields
        for depth in (1, 2)
    ]
    lines += [f"{{{oversized_fields[2]},{line[1:]}" for line in ALL_LINES if line]
    lines += [
        line_with_seconds(f"25.{'0' * 60_000}"),
        line_with_seconds("[" * 1100 + "]" * 1100),
        line_with_type("[" * 1100 + "]" * 1099 + "}"),
    ]
    nested = ',"x":{"a":[[],{"b":[1,-2.5e3,{"c":"}"}],"d":true},[[null]]]}'
    for _ in range(1500):
        pos = rng.randrange(len(nested))
        corrupted = (
            nested[:pos]
            + rng.choice(["", *'{}[]",:\\ -0'])
            + nested[pos + rng.randrange(2) :]
        )
        lines.append(f"{UPDATE_LINE[:-1]},{oversized_fields[2]}{corrupted}}}")
    assert all(isinstance(brute_force.decode(line), tuple) for line in lines[:6])
    assert_decodes_like_brute_force(spark, lines)


def test_reject_detail_identifies_unknown_type_and_invalid_fields(spark):
    lines = [
        CREATE_LINE.replace(CREATE, "PageView"),
        line_with_seconds("null").replace(make_uuid(1), "x"),
    ]
    details = dict(
        collect_rows(reject_lines(make_lines_df(spark, lines)).select("seq", "detail"))
    )
    assert "PageView" in details[0]
    assert details[1].endswith("id, engagedTime")


def test_duplicate_json_keys_are_counted_once_using_last_value(spark):
    lines = [
        CREATE_LINE[:-2] + r',"t\u0061g":1,"tag":null},"":0}',
        UPDATE_LINE[:-2] + ',"id":null}}',
    ]
    log_df = make_df(
        spark, [(seq, ts("12:00"), line) for seq, line in enumerate(lines)], LOG_SCHEMA
    )
    assert_rows(
        count_extra_fields(log_df).select("level", "member", "lines"),
        [("visit", "tag", 1), ("top", "", 1)],
    )
    assert_rows(count_invalid_fields(log_df), [(UPDATE, "id", "null_value", 1, 1)])
